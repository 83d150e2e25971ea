"""From raw documents to a training mix, stage by stage.

Each stage takes the documents that the one before it kept and decides on all of them; the
result is written as Parquet and read again, so a lost executor never repeats an earlier
stage. Every stage but the last returns the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens.llm.common import read_documents
from loanlens.llm.decontaminate import drop_contaminated
from loanlens.llm.exact_dedup import drop_copies
from loanlens.llm.near_dedup import drop_near_duplicates
from loanlens.llm.quality import keep_good
from loanlens.llm.source_mix import mix_sources
from loanlens.session import store


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier keeps."""
    return keep_good(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def one_of_similar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word shingles overlap by at least 80 %."""
    return drop_near_duplicates(docs, width=5, percent=80)


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out until the sources have their target weights."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", one_of_equal_texts),
    ("near dedup", one_of_similar_texts),
    ("benchmark decontamination", free_of_benchmarks),
    ("source mix", weighted_mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training mix of the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
