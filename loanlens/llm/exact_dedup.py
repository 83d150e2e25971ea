"""Exact deduplication with frequent texts taken out of the shuffle.

Texts are equal when they are identical after lower-casing A-Z. Each task keeps a
Misra-Gries summary of its digests; the merged summaries name the few digests that may
hold a large share of all rows. Those are counted exactly and joined back by broadcast,
so a text that fills a third of the corpus never meets in one task. All other digests
take an ordinary grouped join.

Null text counts as empty text. Of equal texts the row with the largest ``doc_id`` stays
(null ids rank lowest); if that id repeats, exactly one of its rows stays.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import apply_decisions, read_documents, text_key
from loanlens.llm.words import LOWER, map_pieces, mapped_bytes
from loanlens.session import store

#: Counters of a summary. No more than this many digests are ever broadcast.
COUNTERS = 1000


def _digests(batch: pa.RecordBatch) -> pa.RecordBatch:
    data, offsets = mapped_bytes(batch.column("text"), LOWER)
    view = memoryview(data)
    digests = [hashlib.sha256(view[a:b]).digest() for a, b in zip(offsets, offsets[1:])]
    return pa.RecordBatch.from_arrays(
        [batch.column("doc_id"), batch.column("text_key"), pa.array(digests, pa.binary())],
        ["doc_id", "text_key", "digest"])


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, the SHA-256 ``digest`` of the lower-cased text and a ``row`` number."""
    return (docs.select(F.col("doc_id").cast("long"), "text", text_key().alias("text_key"))
            .mapInArrow(map_pieces(_digests), "doc_id long, text_key long, digest binary")
            .withColumn("row", F.monotonically_increasing_id()))


def frequent_digests(digests: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """At most ``counters`` digests, among them all that fill over ``2 / counters`` of the rows.

    A task's summary undercounts a digest by at most ``1 / counters`` of the task's rows.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summary: Counter = Counter()
        for batch in batches:
            summary.update(batch.column("digest").to_pylist())
            if len(summary) >= counters:
                cut = int(np.partition(np.fromiter(summary.values(), np.int64), -counters)[-counters])
                summary = Counter({d: n - cut for d, n in summary.items() if n > cut})
        yield pa.RecordBatch.from_arrays([pa.array(list(summary), pa.binary()),
                                          pa.array(list(summary.values()), pa.int64())], ["digest", "n"])

    rows = digests.count()
    return (digests.select("digest").mapInArrow(summarise, "digest binary, n long")
            .groupBy("digest").agg(F.sum("n").alias("n"))
            .filter((F.col("n") * counters > rows) & (F.col("n") > 1)).select("digest"))


def _winners(digests: DataFrame) -> DataFrame:
    return digests.groupBy("digest").agg(F.max(F.struct("doc_id", "row")).alias("keep"),
                                         F.count("*").alias("group_size"))


def mark_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``, ``text_key``.
    """
    digests = store(text_digests(docs), "digests")
    frequent = store(_winners(digests.join(F.broadcast(frequent_digests(digests, counters)), "digest")),
                     "frequent-texts")
    marked = digests.join(F.broadcast(frequent), "digest", "left")
    rest = marked.filter("keep is null").drop("keep", "group_size")
    return (marked.filter("keep is not null").unionByName(rest.join(_winners(rest), "digest"))
            .select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                    (F.col("row") == F.col("keep.row")).alias("kept"),
                    F.lower(F.hex("digest")).alias("text_sha256"), "text_key"))


def drop_copies(docs: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """``docs`` with one row of each group of equal texts."""
    return apply_decisions(docs, mark_copies(docs, counters))


def exact_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are copies of another text, and which row of each group stays."""
    return mark_copies(read_documents(spark, data_dir)).drop("text_key")


#: The same result, stated plainly.
EXACT_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                  'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
