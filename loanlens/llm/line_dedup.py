"""Delete runs of lines that also stand earlier in the corpus.

Prefix doubling names every run of lines by its content: the name of ``2 m`` lines comes
from the names of their two halves, and any other length from two overlapping halves.
Names are hashes, so tasks agree on them without a global sort. Suffixes of the line
sequence that share a name form an interval of common prefixes; an interval with more than
one suffix is a repeated run.

A run counts from ``fewest_words`` words on. For each line the shortest such run that
starts there and the shortest that ends there are looked up; together these cover every
maximal repeated run exactly. The first copy stays (smallest ``doc_id``, then place in the
text), later copies go. Blank lines neither break nor make a run. Null text is empty. Rows
that are equal in id and text are one document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import fresh_name, read_documents, text_key
from loanlens.llm.words import map_pieces, mapped_bytes, mix
from loanlens.session import store

FEWEST_WORDS = 50
#: 1 for bytes of words, 0 for white space.
IN_WORD = bytes(b not in b" \t\n\v\f\r" for b in range(256))


def run_names(lines: np.ndarray, lengths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Names of the runs of ``lengths[i]`` lines at ``starts[i]``, by prefix doubling."""
    names, width = lines.copy(), 1
    result = np.zeros(len(starts), np.uint64)
    while True:
        now = (lengths >= width) & (lengths < 2 * width)
        at = starts[now]
        result[now] = mix(mix(names[at]) + names[at + lengths[now] - width] + lengths[now].astype(np.uint64))
        if not (lengths >= 2 * width).any():
            return result
        names = mix(mix(names[:-width]) + names[width:]) if len(names) > width else names[:0]
        width *= 2


def shortest_runs(words: np.ndarray, text_of: np.ndarray, fewest_words: int) -> tuple[np.ndarray, np.ndarray]:
    """``starts``, ``ends`` of all runs within a text that lose the needed words when their first or their last line goes."""
    total = np.concatenate([[0], np.cumsum(words)])
    lines = np.arange(len(words))
    forward = np.stack([lines, np.searchsorted(total, total[:-1] + fewest_words)], 1)
    backward = np.stack([np.searchsorted(total, total[1:] - fewest_words, side="right") - 1, lines + 1], 1)
    runs = np.concatenate([forward, backward])
    runs = runs[(runs[:, 0] >= 0) & (runs[:, 1] <= len(words))]
    runs = runs[text_of[runs[:, 0]] == text_of[runs[:, 1] - 1]]
    both = np.unique(runs[:, 0] << 32 | runs[:, 1])
    return both >> 32, both & 0xFFFFFFFF


def _words_per_line(lines: pa.Array) -> np.ndarray:
    data, offsets = mapped_bytes(lines, IN_WORD)
    inside = np.frombuffer(data, np.bool_)
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < offsets[1:]]
    first[begins] = inside[begins]
    return np.diff(np.concatenate([[0], np.cumsum(first)])[offsets])


def _runs(fewest_words: int):
    def convert(piece: pa.RecordBatch) -> pa.RecordBatch:
        lists = pc.split_pattern(pc.fill_null(piece.column("text").cast(pa.large_string()), ""), "\n")
        lines, text_of = lists.flatten(), pc.list_parent_indices(lists).to_numpy()
        number = np.arange(len(lines)) - (lists.offsets.to_numpy()[:-1] - lists.offsets[0].as_py())[text_of]
        words = _words_per_line(lines)
        full = np.flatnonzero(words)
        text = pc.ascii_trim_whitespace(lines.take(pa.array(full))).to_numpy(zero_copy_only=False).astype(object)
        start, end = shortest_runs(words[full], text_of[full], fewest_words)
        names = run_names(pd.util.hash_array(text, categorize=False), end - start, start) if len(start) else np.zeros(0, np.uint64)
        of = pa.array(text_of[full][start])
        return pa.RecordBatch.from_arrays(
            [piece.column("doc_id").take(of), piece.column("text_key").take(of), pa.array(names.view(np.int64)),
             pa.array(number[full][start]), pa.array(number[full][end - 1] + 1)], ["doc_id", "text_key", "name", "start", "end"])
    return map_pieces(convert)


def repeated_runs(docs: DataFrame, fewest_words: int = FEWEST_WORDS) -> DataFrame:
    """``doc_id``, ``text_key``, ``start``, ``end``: lines that stand earlier in the corpus, as overlapping runs."""
    rows = docs.select(F.col("doc_id").cast("long"), text_key().alias("text_key"), "text")
    runs = store(rows.mapInArrow(_runs(fewest_words),
                                 "doc_id long, text_key long, name long, start long, end long"), "line-runs")
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "start")
    first = (runs.groupBy("name").agg(F.min(place).alias("first"), F.max(place).alias("last"))
             .filter("first <> last").select("name", "first"))
    return runs.join(first, "name").filter(place != F.col("first")).select("doc_id", "text_key", "start", "end")


def _cut(text: str | None, runs: list[dict] | None) -> tuple[str | None, int]:
    if not runs:
        return text, 0
    lines = text.split("\n")
    gone = np.zeros(len(lines) + 1, np.int64)
    np.add.at(gone, [r["start"] for r in runs], 1)
    np.add.at(gone, [r["end"] for r in runs], -1)
    gone = np.cumsum(gone)[:-1] > 0
    return "\n".join(line for line, drop in zip(lines, gone) if not drop), int(gone.sum())


def drop_repeated_lines(docs: DataFrame, fewest_words: int = FEWEST_WORDS, removed: str = "lines_removed") -> DataFrame:
    """``docs`` with later copies of repeated runs cut from ``text``, and the number of lines ``removed``."""
    @F.arrow_udf("text string, removed long")
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        done = [_cut(t, r) for t, r in zip(texts.to_pylist(), runs.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([t for t, _ in done], pa.string()),
                                           pa.array([n for _, n in done], pa.int64())], ["text", "removed"])

    by_row = store(repeated_runs(docs, fewest_words).distinct().groupBy("doc_id", "text_key")
                   .agg(F.collect_list(F.struct("start", "end")).alias("runs"))
                   .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "runs"), "repeated-lines")
    runs, result = fresh_name(docs, "repeated_runs"), fresh_name(docs, "without_repeats")
    joined = docs.join(by_row.withColumnRenamed("runs", runs),
                       docs["doc_id"].eqNullSafe(F.col("_id")) & (text_key() == F.col("_key")), "left").drop("_id", "_key")
    return (joined.withColumn(result, cut(F.col("text"), F.col(runs)))
            .withColumn("text", F.col(result)["text"]).withColumn(removed, F.col(result)["removed"]).drop(runs, result))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the passages of 50 or more words that stand earlier in the corpus."""
    return drop_repeated_lines(read_documents(spark, data_dir).select("doc_id", "text"))
