"""Find benchmark items in documents, up to a budget of word edits.

An item of ``m`` words with a budget of ``e`` edits is cut into ``e + 1`` pieces. Whatever
the edits, one piece stays whole, so exact hits of a piece name every place to look at. A
bit-parallel edit distance (Myers) over the words around the hit then decides.

Words are compared in lower case and without punctuation. Items of fewer than five words
have no budget and are found where they stand unchanged. Null texts, and items without a
word, match nothing.

The benchmark is read in slices of bounded size. Each is matched against all documents and
its matches are written before the next one is read, so the driver never holds more than a slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import fresh_name, read_documents, text_key
from loanlens.llm.words import ALPHANUMERIC, split_words, text_function
from loanlens.session import store

#: Edits allowed per word of an item.
EDIT_SHARE = 0.2
#: A document that shares a shorter item than this, such as a one-word answer, need not come from the benchmark.
TELLING_WORDS = 5
#: Text of the benchmark that is sent to the tasks at once.
SLICE_BYTES = 8 << 20

MATCHES = "array<struct<item_id:bigint,distance:int,start:int,end:int,item_words:int>>"


def best_match(item: np.ndarray, words: np.ndarray) -> tuple[int, int]:
    """The least edit distance between ``item`` and any run of ``words``, and where that run ends."""
    rows = {}
    for k, word in enumerate(item.tolist()):
        rows[word] = rows.get(word, 0) | 1 << k
    every, top = (1 << len(item)) - 1, 1 << len(item) - 1
    rise, fall, score = every, 0, len(item)
    best = (score, 0)
    for at, word in enumerate(words.tolist()):
        same = rows.get(word, 0)
        diagonal = (((same & rise) + rise) ^ rise) | same | fall
        up, down = fall | (every & ~(diagonal | rise)), rise & diagonal
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & every, down << 1 & every
        rise, fall = down | (every & ~(diagonal | up)), up & diagonal
        best = min(best, (score, at + 1))
    return best


class BenchmarkIndex:
    """The pieces of some items, found by their first words."""

    def __init__(self, item_ids: list[int], texts: list[str]):
        words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC)
        self.vocabulary = words.vocabulary
        self.items, self.budget, self.item_ids = [], [], []
        pieces = []
        for item_id, start, end in zip(item_ids, words.starts, words.starts[1:]):
            item = words.codes[start:end].astype(np.int64)
            if not len(item):
                continue
            budget = int(len(item) * EDIT_SHARE)
            cuts = np.linspace(0, len(item), budget + 2).astype(int)
            pieces += [(self._keys(item[a:min(a + 2, b)])[0], len(self.items), a, b) for a, b in zip(cuts, cuts[1:])]
            self.items.append(item)
            self.budget.append(budget)
            self.item_ids.append(item_id)
        pieces.sort()
        self.keys = np.array([p[0] for p in pieces], np.int64)
        self.pieces = [p[1:] for p in pieces]

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        """A number for each pair of neighbouring words; a single word pairs with a code that no word has."""
        if len(codes) == 1:
            codes = np.append(codes, len(self.vocabulary))
        return codes[:-1] * (len(self.vocabulary) + 1) + codes[1:]

    def _places(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a piece may start, and its key there."""
        known = codes >= 0
        pairs, single = np.flatnonzero(known[:-1] & known[1:]), np.flatnonzero(known)
        alone = codes[single] * (len(self.vocabulary) + 1) + len(self.vocabulary)
        wanted = np.isin(alone, self.keys)
        return (np.concatenate([pairs, single[wanted]]),
                np.concatenate([codes[pairs] * (len(self.vocabulary) + 1) + codes[pairs + 1], alone[wanted]]))

    def matches(self, texts: pa.Array) -> pa.Array:
        """For each text the items it contains, each with its closest place."""
        words = split_words(texts, ALPHANUMERIC)
        known = pc.fill_null(pc.index_in(words.vocabulary, self.vocabulary), -1).to_numpy().astype(np.int64)
        codes = known[words.codes] if len(words.codes) else np.zeros(0, np.int64)
        places, keys = self._places(codes)
        low = np.searchsorted(self.keys, keys)
        hit = low < len(self.keys)
        hit[hit] = self.keys[low[hit]] == keys[hit]
        found: list[dict] = [{} for _ in range(len(texts))]
        text_of = words.text_of
        tried = set()
        for at, key, first in zip(places[hit].tolist(), keys[hit].tolist(), low[hit].tolist()):
            while first < len(self.keys) and self.keys[first] == key:
                k, a, b = self.pieces[first]
                first += 1
                item, budget = self.items[k], self.budget[k]
                if not np.array_equal(codes[at:at + b - a], item[a:b]):
                    continue
                text, begin = int(text_of[at]), at - a
                if (text, k, begin) in tried or at + b - a > words.starts[text + 1]:
                    continue
                tried.add((text, k, begin))
                low_word = max(int(words.starts[text]), begin - budget)
                high_word = min(int(words.starts[text + 1]), begin + len(item) + budget)
                distance, end = best_match(item, codes[low_word:high_word])
                if distance <= budget:
                    end += low_word - int(words.starts[text])
                    place = (distance, max(0, end - len(item)), end)
                    found[text][k] = min(found[text].get(k, place), place)
        return pa.array([[{"item_id": self.item_ids[k], "distance": d, "start": a, "end": b, "item_words": len(self.items[k])}
                          for k, (d, a, b) in sorted(f.items())] for f in found],
                        pa.list_(pa.struct([("item_id", pa.int64()), ("distance", pa.int32()),
                                            ("start", pa.int32()), ("end", pa.int32()),
                                            ("item_words", pa.int32())])))


def benchmark_slices(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """The items of ``benchmark``, about ``SLICE_BYTES`` of text at a time."""
    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = size // SLICE_BYTES + 1
    for k in range(slices):
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).collect()  # about SLICE_BYTES of text
        yield BenchmarkIndex([r["item_id"] for r in rows], [r["text"] for r in rows])


def find_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that its text contains.

    Columns: ``doc_id``, ``text_key``, ``item_id``, the edit ``distance``, the words ``start`` to
    ``end`` of the closest place, and the item's length ``item_words``.
    """
    texts = docs.select("doc_id", text_key().alias("text_key"), "text")
    return reduce(DataFrame.unionByName, (
        store(texts.select("doc_id", "text_key", F.inline(text_function(index.matches, MATCHES)("text"))), "benchmark-matches")
        for index in benchmark_slices(benchmark)))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, telling_words: int = TELLING_WORDS) -> DataFrame:
    """``docs`` without the rows whose text contains a benchmark item of ``telling_words`` words or more."""
    found = (find_matches(docs, benchmark).filter(F.col("item_words") >= telling_words)
             .select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct())
    key = fresh_name(docs, "row_key")
    keyed = docs.withColumn(key, text_key())
    return keyed.join(found, keyed["doc_id"].eqNullSafe(F.col("_id")) & (keyed[key] == F.col("_key")), "left_anti").drop(key)


def benchmark_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that documents contain, one row per document and item."""
    return find_matches(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")).drop("text_key")
