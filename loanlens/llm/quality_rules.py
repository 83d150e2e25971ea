"""Quality rules for documents, kept as a ledger of failure bits and measurements.

Every text is measured once and every rule is evaluated once; a document's row in the ledger
holds the measurements and one bit per failed rule. A policy is a versioned set of rules.
Applying a policy, comparing two, or asking what a rule adds to a policy are then bitwise
operations on the ledger, and no text is read again.

A null or empty text has no words and fails ``few_words``. Columns of the input with the
names of the ledger are replaced.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_documents, text_or_empty
from loanlens.llm.words import shingle_hashes, split_words, text_function

SAME_BYTES = bytes(range(256))
SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
#: Words whose repetition counts.
WINDOW = 3

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_words")


def _above(part: str, percent: int, whole: str) -> Callable[[], Column]:
    return lambda: F.col(part) * 100 > F.col(whole) * percent


#: Rule name -> when a document fails it. A rule's bit is its place, so new rules go to the end.
RULES: dict[str, Callable[[], Column]] = {
    "few_words": lambda: F.col("n_words") < 50,
    "repeated_words": _above("n_repeat_words", 50, "n_words"),
    "short_words": lambda: F.col("word_chars") < F.col("n_words") * 2,
    "long_words": lambda: F.col("word_chars") > F.col("n_words") * 15,
    "symbols": _above("n_symbols", 10, "n_words"),
    "repeated_lines": _above("n_dup_lines", 30, "n_lines"),
    "few_letters": lambda: F.col("n_letter_words") * 100 < F.col("n_words") * 70,
}

#: Policy version -> the rules that a document must pass.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}


def rule_bits(rules: tuple[str, ...]) -> int:
    """The mask of some rules."""
    places = list(RULES)
    return sum(1 << places.index(rule) for rule in set(rules))


def _repeated(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which entries have an equal one in their group, and which have an equal one before them."""
    order = np.lexsort((value, group))
    same = (group[order][1:] == group[order][:-1]) & (value[order][1:] == value[order][:-1])
    again = np.zeros(len(value), bool)
    again[order[1:]] = same
    either = again.copy()
    either[order[:-1]] |= same
    return either, again


def _measure(texts: pa.Array) -> pa.Array:
    """Word and line counts of each text that need a look at its other words or lines."""
    size = len(texts)
    words = split_words(texts, SAME_BYTES)
    count = np.diff(words.starts)
    windows, starts = shingle_hashes(words, WINDOW)
    of = np.repeat(np.arange(size), np.diff(starts))
    found = np.flatnonzero(_repeated(of, windows)[0])
    covered = np.zeros(len(words.codes) + WINDOW, bool)
    first = words.starts[of[found]] + found - starts[of[found]]
    for k in range(WINDOW):
        covered[first + k] = True
    repeated = np.bincount(words.text_of[covered[:len(words.codes)]], minlength=size)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
    letters = np.bincount(words.text_of[has_letter[words.codes]], minlength=size) if len(words.codes) else count

    split = pc.split_pattern(pc.fill_null(texts.cast(pa.large_string()), ""), "\n")
    lines, line_of = split.flatten(), pc.list_parent_indices(split)
    full = pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]")
    codes = lines.filter(full).dictionary_encode().indices.to_numpy()
    line_of = line_of.filter(full).to_numpy()
    again = _repeated(line_of, codes)[1]
    columns = {"n_words": count, "n_repeat_words": repeated, "n_letter_words": letters,
               "n_lines": np.bincount(line_of, minlength=size), "n_dup_lines": np.bincount(line_of[again], minlength=size)}
    return pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in columns.values()], list(columns))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``docs`` without ``text``, with the measurements and ``failed_rules``, a bit per failed rule."""
    text = text_or_empty()
    measure = text_function(_measure, "n_words long, n_repeat_words long, n_letter_words long, n_lines long, n_dup_lines long")
    keep = [c for c in docs.columns if c.lower() not in {*MEASURES, "text", "failed_rules", "measured"}]
    inked = F.length(F.translate(text, SPACES, ""))
    measured = docs.select(*keep, measure(text).alias("measured"), inked.cast("long").alias("word_chars"),
                           (inked - F.length(F.translate(text, SPACES + SYMBOLS, ""))).cast("long").alias("n_symbols"))
    flat = measured.select(*keep, "word_chars", "n_symbols", "measured.*").select(*keep, *MEASURES)
    bits = [F.when(fails(), F.lit(1 << place)).otherwise(F.lit(0)) for place, fails in enumerate(RULES.values())]
    return flat.withColumn("failed_rules", sum(bits[1:], bits[0]).cast("long"))


def passes(policy: str) -> Column:
    """Whether a row of the ledger passes a policy."""
    return F.col("failed_rules").bitwiseAND(F.lit(rule_bits(POLICIES[policy]))) == 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it (``failed``), and that fail nothing else
    (``only_this``), which is what the policy would keep more without the rule.
    """
    rules = POLICIES[policy]
    counts = (ledger.groupBy(F.col("failed_rules").bitwiseAND(F.lit(rule_bits(rules))).alias("bits"))
              .agg(F.count(F.lit(1)).alias("documents")))
    each = counts.select(
        "bits", "documents", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(rule_bits((r,))).alias("bit"))
                                                 for r in rules])).alias("r"))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(hit, F.col("documents")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("documents")).otherwise(0)).alias("only_this"))


def quality_rules_job(spark: SparkSession, data_dir: str, policy: str = "v1") -> DataFrame:
    """Measurements, failed rules and verdict for every document."""
    ledger = rule_ledger(read_documents(spark, data_dir).select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         (~passes("base")).alias("base_failed"), (passes("base") & passes(policy)).alias("kept"),
                         "failed_rules")
