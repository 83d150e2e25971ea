"""Streaming jobs over the score_requests table, run to completion.

Each job reads the requests as a stream, processes everything
available, stops, and returns the table it wrote. Running it again
on the same output folder resumes from the checkpoints.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens import credit
from loanlens.session import new_work_dir
from loanlens.streaming import requests as S


def request_files(data_dir: str) -> str:
    """A pattern that only the request table matches, be it one Parquet file or a folder of them.

    A stream source must be a folder or a pattern, not a single file.
    """
    return f"{data_dir}/{credit.SCORE_REQUESTS[:-1]}[{credit.SCORE_REQUESTS[-1]}].parquet"


def score_request_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests scored as they arrive, appended exactly once to a results table."""
    out = new_work_dir(spark, "request-stream")
    rules = S.load_rules(spark, data_dir)
    S.score_request_stream(spark, request_files(data_dir), rules, out).awaitTermination()
    return S.stream_results(spark, out)


def unique_request_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request scored once as it arrives, however often it is delivered."""
    out = new_work_dir(spark, "unique-requests")
    S.unique_request_stream(spark, request_files(data_dir), S.load_rules(spark, data_dir), out).awaitTermination()
    return spark.read.parquet(f"{out}/unique")


def stream_decision_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count and share of requests per outcome over the request stream."""
    out = new_work_dir(spark, "decision-counts")
    rules = S.load_rules(spark, data_dir)
    S.decision_count_stream(spark, request_files(data_dir), rules, out).awaitTermination()
    return S.latest_counts(spark, out)
