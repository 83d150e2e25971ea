"""Find secrets in documents: known shapes, and tokens that look random.

Known shapes are assignments to names such as ``password`` or ``api_key``, access keys
and long hexadecimal runs. Further tokens go through a battery of randomness tests over
the alphabet of their inferred encoding:

* chi-squared uniformity of the symbol counts,
* runs of the character class (digit, upper case, lower case, other),
* serial correlation of neighbouring symbols.

A token is reported when no test rejects randomness and when it is unlikely to be a word
or a path. How unlikely follows from controlling the false-discovery rate in each class of
token lengths over the whole corpus, as short tokens look random by chance more often.

Everything is a DataFrame expression. Null text counts as empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_documents, text_or_empty
from loanlens.session import store

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEXADECIMAL = r"[0-9a-f]{16,}"
#: A run of 20 or more encoding characters that has a digit, or a capital after its start.
ENCODED = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9]|[A-Za-z0-9+/_-]+[A-Z])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

ALPHABETS = {
    "hex": "0123456789abcdef",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
}
#: Encoding characters and the class of each: capital, small letter, digit or other.
CHARACTER_CLASSES = (ALPHABETS["base64"], "U" * 26 + "l" * 26 + "0" * 10 + "--")
#: Chance that two letters of a text are equal, and that neighbours in a word differ in character class.
TEXT_COINCIDENCE = 0.065
TEXT_CLASS_CHANGE = 0.1
#: Deviations from randomness at which a test rejects it.
REJECT_AT = 3.5
FALSE_DISCOVERY_RATE = 0.01
LENGTH_CLASSES = (24, 32, 48, 64, 128)


def bound(body: Callable[..., Column], *values: Column) -> Column:
    """``body`` of the values, each computed once however often ``body`` uses it, also inside its own lambdas."""
    row = F.struct(*[v.alias(f"v{k}") for k, v in enumerate(values)])
    return F.transform(F.array(row), lambda r: body(*[r[f"v{k}"] for k in range(len(values))]))[0]


def in_blocks(items: Column) -> Column:
    """The array ``items`` cut into about as many blocks as a block has elements."""
    def cut(all_items: Column, n: Column) -> Column:
        width = F.ceil(F.sqrt(n)).cast("int")
        return F.when(n > 0, F.transform(F.sequence(F.lit(1), n, width), lambda at: F.slice(all_items, at, width))
                      ).otherwise(F.slice(F.array(all_items), 1, 0))
    return bound(lambda a: bound(lambda n: cut(a, n), F.size(a)), items)


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """All leftmost non-overlapping matches with their ``start`` and ``end`` in code points and the group's ``value``.

    The pieces between the matches, from splitting at the same pattern, give the positions.
    They are added up block by block, as every array that grows is copied at each step.
    """
    found = "array<struct<start:int,end:int,value:string>>"

    def add_match(done: Column, part: Column) -> Column:
        start = done["at"] + part["gap"]
        end = start + F.length(part["whole"])
        one = F.struct(start.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(one)).alias("found"))

    def add_block(done: Column, block: Column) -> Column:
        begin = F.struct(done["at"].alias("at"), F.array().cast(found).alias("found"))
        return bound(lambda b: F.struct(b["at"].alias("at"), F.concat(done["blocks"], F.array(b["found"])).alias("blocks")),
                     F.aggregate(block, begin, add_match))

    def placed(whole: Column) -> Column:
        gaps = F.transform(F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)), F.length)
        value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
        parts = F.arrays_zip(gaps.alias("gap"), whole.alias("whole"), value.alias("value"))
        begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{found}>").alias("blocks"))
        return F.flatten(F.aggregate(in_blocks(parts), begin, add_block)["blocks"])

    return F.when(text.rlike(pattern), bound(placed, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
                  ).otherwise(F.array().cast(found))


def uniformity(plain: Column, alphabet: Column) -> Column:
    """Chi-squared statistic of the symbol counts against equal shares."""
    n, symbols = F.length(plain).cast("double"), F.length(alphabet).cast("double")
    return bound(lambda text, size: symbols / size * F.aggregate(
        F.split(alphabet, ""), F.lit(0.0),
        lambda total, s: total + F.pow(size - F.length(F.replace(text, s, F.lit(""))), 2.0)) - size, plain, n)


def serial_correlation(plain: Column, alphabet: Column) -> Column:
    """Correlation of neighbouring symbols by their places in the alphabet, in standard deviations."""
    def correlated(values: Column, n: Column, mean: Column) -> Column:
        spread = F.aggregate(values, F.lit(0.0), lambda a, x: a + (x - mean) * (x - mean))
        products = F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), F.slice(values, F.lit(2), F.size(values) - 1),
                              lambda x, y: (x - mean) * (y - mean))
        together = F.aggregate(products, F.lit(0.0), lambda a, x: a + x)
        return bound(lambda s: F.when(s > 0, together / s * F.sqrt(n)).otherwise(F.sqrt(n)), spread)

    values = bound(lambda a: F.transform(F.filter(F.split(plain, ""), lambda c: c != ""),
                                         lambda c: F.instr(a, c).cast("double")), alphabet)
    return bound(lambda v: bound(lambda n, total: bound(lambda mean: correlated(v, n, mean), total / n),
                                 F.size(v).cast("double"), F.aggregate(v, F.lit(0.0), lambda a, x: a + x)), values)


def randomness(token: Column) -> Column:
    """``rejected`` (a test rules out randomness) and ``p`` (chance that text gives such a token)."""
    encoding = (F.when(token.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit("hex"))
                .when(token.rlike("^[A-Z2-7]+$"), F.lit("base32")).otherwise(F.lit("base64")))

    def measured(encoding: Column) -> Column:
        plain = F.when(encoding == "hex", F.lower(token)).otherwise(F.translate(token, "-_", "+/"))
        alphabet = F.element_at(F.create_map(*[F.lit(x) for pair in ALPHABETS.items() for x in pair]), encoding)
        return bound(lambda p, a: bound(judged, F.length(p).cast("double"), F.length(a).cast("double"), uniformity(p, a),
                                        serial_correlation(p, a), F.translate(p, *CHARACTER_CLASSES)), plain, alphabet)

    def judged(n: Column, symbols: Column, chi: Column, serial: Column, classes: Column) -> Column:
        changes = F.length(F.regexp_replace(classes, r"(.)\1*", "x")).cast("double") - 1
        shares = [(n - F.length(F.replace(classes, F.lit(c), F.lit("")))) / n for c in "Ul0-"]
        return bound(lambda changes, change: verdict(n, symbols, chi, serial, changes, change),
                     changes, 1 - sum(s * s for s in shares))

    def verdict(n: Column, symbols: Column, chi: Column, serial: Column, changes: Column, change: Column) -> Column:
        uniform = (chi - (symbols - 1)) / F.sqrt(2 * (symbols - 1) * (n - 1) / n)
        runs = F.when(change > 0, (changes - change * (n - 1)) / F.sqrt(change * (1 - change) * (n - 1))).otherwise(0.0)
        as_text = (chi - (symbols * (1 + (n - 1) * TEXT_COINCIDENCE) - n)) / (symbols * (2 * TEXT_COINCIDENCE) ** 0.5)
        changed_as_text = ((changes - TEXT_CLASS_CHANGE * (n - 1))
                           / F.sqrt(TEXT_CLASS_CHANGE * (1 - TEXT_CLASS_CHANGE) * (n - 1)))
        rejected = (uniform > REJECT_AT) | (runs < -REJECT_AT) | (F.abs(serial) > REJECT_AT)
        # the usual logistic approximation of the normal distribution
        return bound(lambda z: F.struct(rejected.alias("rejected"), (1 / (1 + F.exp(-1.5976 * z - 0.07056 * z * z * z))).alias("p")),
                     (as_text - changed_as_text) / 2 ** 0.5)

    return bound(measured, encoding)


def length_class(token: Column) -> Column:
    return sum((F.length(token) >= n).cast("int") for n in LENGTH_CLASSES)


def discovery_limits(tested: DataFrame) -> dict[int, int]:
    """For each length class, the least surprise (``-10 log10 p``, whole numbers) that counts as a discovery.

    Benjamini-Hochberg on a histogram: of the tokens at or above a surprise, the share
    expected from text alone stays below the false-discovery rate.
    """
    bins = tested.groupBy("length_class", "surprise").agg(F.count("*").alias("n")).collect()  # at most 6 x 301 rows
    limits = {}
    for k in {b["length_class"] for b in bins}:
        own = sorted((b["surprise"], b["n"]) for b in bins if b["length_class"] == k)
        total = sum(n for _, n in own)
        above = total
        for surprise, n in own:
            if total * 10 ** (-surprise / 10) <= FALSE_DISCOVERY_RATE * above:
                limits[k] = surprise
                break
            above -= n
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``secrets``: structs of ``start``, ``rank`` (position in ``KINDS``), ``end`` and ``kind``, in order."""
    text = text_or_empty()
    assigned = F.filter(matches(text, ASSIGNMENT, 1), lambda m: F.length(m["value"]) >= 12)
    tested = F.transform(matches(text, ENCODED), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), length_class(m["value"]).alias("length_class"),
        randomness(m["value"]).alias("test")))
    scanned = store(docs.select("doc_id", assigned.alias("assign"), matches(text, ACCESS_KEY).alias("access"),
                                matches(text, HEXADECIMAL).alias("hex"), tested.alias("tokens")), "secrets")

    surprise = lambda t: F.least(F.lit(300), F.floor(-10 * F.log10(F.greatest(t["test"]["p"], F.lit(1e-30))))).cast("int")
    limits = discovery_limits(scanned.select(F.explode("tokens").alias("t"))
                              .select("t.length_class", surprise(F.col("t")).alias("surprise")))

    def spans(kind: str, found: Column) -> Column:
        return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
                                                     m["end"].alias("end"), F.lit(kind).alias("kind")))

    def discovered(t: Column) -> Column:
        limit = F.lit(None).cast("int")
        for k, least in limits.items():
            limit = F.when(t["length_class"] == k, F.lit(least)).otherwise(limit)
        return ~t["test"]["rejected"] & F.coalesce(surprise(t) >= limit, F.lit(False))

    def meets(places: Column, t: Column) -> Column:
        """Whether a token overlaps one of the places; whole blocks of them are passed over."""
        return F.exists(places, lambda block: (block[0]["start"] < t["end"]) & (t["start"] < F.element_at(block, -1)["end"])
                        & F.exists(block, lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))

    base = [spans(kind, F.col(kind)) for kind in KINDS[:3]]
    random = bound(lambda places: F.filter("tokens", lambda t: discovered(t) & ~meets(places, t)),
                   F.concat(*[in_blocks(b) for b in base]))
    return (scanned.withColumn("base", F.concat(*base))
            .select("doc_id", F.array_sort(F.concat("base", spans("random", random))).alias("secrets")))


def secret_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets, by kind, with a digest of the known shapes' places."""
    def places(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(places(F.filter("secrets", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        places(F.col("secrets")).alias("spans"), count("random").alias("n_random"))
