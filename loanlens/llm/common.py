"""Helpers shared by the document operators: fresh column names and row selection by decision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.session import store


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def fresh_name(df: DataFrame, base: str) -> str:
    """``base``, extended until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while base.lower() in taken:
        base += "_"
    return base


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str = "text") -> Column:
    """With ``doc_id`` this names a row even where document ids repeat."""
    return F.xxhash64(text_or_empty(column))


def apply_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``decisions`` (``doc_id``, ``text_key``, ``kept``; one row
    per document row) keeps, with all their columns.

    Of rows with the same id and text, as many as were kept stay when that is all or
    none, and one otherwise.
    """
    groups = store(
        decisions.groupBy("doc_id", "text_key")
        .agg(F.count("*").alias("n"), F.sum(F.col("kept").cast("long")).alias("n_kept"))
        .filter("n_kept < n")
        .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "n_kept"),
        "decisions")
    key = fresh_name(docs, "row_key")
    keyed = docs.withColumn(key, text_key())
    same = keyed["doc_id"].eqNullSafe(F.col("_id")) & (keyed[key] == F.col("_key"))
    kept = keyed.join(groups, same, "left_anti")
    partly = groups.filter("n_kept > 0")
    if not partly.isEmpty():
        kept = kept.unionByName(keyed.join(partly, same, "left_semi").dropDuplicates(["doc_id", key]))
    return kept.drop(key)
