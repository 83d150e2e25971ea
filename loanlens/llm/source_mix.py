"""Mix sources to target weights by repeating documents.

Every source has a target number of words. A document of a source is emitted
``floor(rate)`` times, plus once more with a probability equal to the rate's fraction,
where the rate is target / source size. The draw is a hash of the document and a seed,
so reruns agree. All of it is DataFrame code.

Null text has no words. A null source is a source of its own and comes last. Sources
without words have target 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import fresh_name, read_documents, text_key, text_or_empty
from loanlens.operators.ordered import cumulative_totals
from loanlens.session import store

#: No source is repeated more often than this.
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)


def word_count(column: str = "text"):
    return F.regexp_count(text_or_empty(column), F.lit(r"[^\x20\x09-\x0D]+")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``source``, ``source_size``, ``target`` for documents with ``source`` and ``size``.

    The weights repeat over the sources in code-point order. Targets share all words by
    weight, no target exceeds ``most_repeats`` times its source, and what a capped source
    leaves over goes to the others by weight: each target is ``min(cap, level * weight)``
    for the one level at which the targets add up.
    """
    sources = store(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    named = sources.filter("source is not null").withColumn("one", F.lit(1))
    ranks = (cumulative_totals(named, [], "source", weights=["one"]).select("source", F.col("cum_one").alias("rank"))
             .unionByName(sources.filter("source is null")
                          .select("source", F.lit(named.count() + 1).cast("long").alias("rank"))))
    by_rank = F.array(*[F.lit(float(w)) for w in weights])
    weighed = store(
        sources.join(ranks, sources["source"].eqNullSafe(ranks["source"])).drop(ranks["source"])
        .withColumn("weight", F.element_at(by_rank, ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * float(most_repeats))
        .withColumn("fills_at", F.col("cap") / F.col("weight")), "source-weights")

    totals = weighed.agg(F.sum("source_size").alias("words"), F.sum("weight").alias("weight")).first()
    if not totals["words"]:
        return weighed.select("source", "source_size", F.lit(0.0).alias("target"))
    words, weight = float(totals["words"]), totals["weight"]
    # sources that fill up at a level at which all targets together are still below the total
    full = (cumulative_totals(weighed, [], "fills_at", weights=["cap", "weight"])
            .filter(F.col("cum_cap") + F.col("fills_at") * (weight - F.col("cum_weight")) <= words)
            .agg(F.max("cum_cap").alias("cap"), F.max("cum_weight").alias("weight")).first())
    level = (words - (full["cap"] or 0.0)) / (weight - (full["weight"] or 0.0))
    return weighed.select("source", "source_size", F.least("cap", F.lit(level) * F.col("weight")).alias("target"))


def plan_copies(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """``docs`` with ``size``, ``source_size``, ``target`` and the number of ``copies`` the mix takes.

    Existing columns of these names are replaced.
    """
    docs = docs.drop("size", "source_size", "target", "copies")
    targets = store(source_targets(docs.select("source", word_count().alias("size")), **options), "source-targets")
    of = fresh_name(docs, "of_source")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", text_key()), 11) / float(1 << 53)
    return (docs.withColumn("size", word_count())
            .join(targets.withColumnRenamed("source", of), docs["source"].eqNullSafe(F.col(of)), "left").drop(of)
            .withColumn("copies", (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")))


def mix_sources(docs: DataFrame, seed: int = 0, **options) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, once, or repeated."""
    planned = plan_copies(docs, seed, **options)
    copy = fresh_name(planned, "copy")
    return (planned.filter("copies > 0")
            .withColumn(copy, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*docs.columns))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    docs = read_documents(spark, data_dir).select("doc_id", "source", "text")
    return plan_copies(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
