"""Streaming jobs: stream equals batch, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd

from loanlens.plans import streams
from loanlens.streaming import requests as S


def test_remembered_ids_are_forgotten_in_time(spark, sf0001):
    """Made-up requests, one per half day and file: the state holds about a day of ids, not all of them."""
    src, out = tempfile.mkdtemp(prefix="requests-"), tempfile.mkdtemp(prefix="stream-out-")
    times = pd.date_range("2024-01-01", periods=8, freq="12h", tz="UTC")
    for k, time in enumerate(times):
        pd.DataFrame({"request_id": [k], "channel": ["web"], "sent_at": [time], "received_at": [time], "payload": ["{}"]}).to_parquet(
            os.path.join(src, f"part-{k}.parquet"), coerce_timestamps="us")
        os.utime(os.path.join(src, f"part-{k}.parquet"), (1e9 + k, 1e9 + k))
    query = S.unique_request_stream(spark, src, S.load_rules(spark, sf0001), out, files_per_trigger=1)
    query.awaitTermination()
    assert spark.read.parquet(f"{out}/unique").count() == 8
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 4


def test_stream_from_table_folder(spark, sf001):
    # the request table stored as a folder of Parquet files instead of one file
    root = tempfile.mkdtemp(prefix="folder-table-")
    for name in ("risk_model",):
        shutil.copy(f"{sf001}/{name}.parquet", os.path.join(root, f"{name}.parquet"))
    os.makedirs(os.path.join(root, "score_requests.parquet"))
    reqs = pd.read_parquet(f"{sf001}/score_requests.parquet")
    reqs.iloc[:100].to_parquet(os.path.join(root, "score_requests.parquet", "part-0.parquet"))
    reqs.iloc[100:].to_parquet(os.path.join(root, "score_requests.parquet", "part-1.parquet"))
    got = streams.score_request_stream_job(spark, root)
    assert got.count() == len(reqs)
