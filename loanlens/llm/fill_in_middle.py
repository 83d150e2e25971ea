"""Rearrange texts so that a language model learns to fill in a missing middle.

A text is cut at two token boundaries (a token is a run of ASCII letters or any other
single character) into prefix, middle and suffix, and written as prefix-suffix-middle
(``psm``) or suffix-prefix-middle (``spm``) between markers. Some texts stay ``plain``.
Draws come from a seeded hash of ``doc_id``, so reruns agree.

A cut is given as a boundary's rank, and its character offset comes from a learned index:
straight pieces are fitted to all boundary offsets of the texts so that no offset is further
than ``ERROR`` characters off, and one byte per boundary keeps the rest. A lookup
takes the prediction of its piece and adds that rest, so it is exact.

Null texts are empty; empty texts and those that contain a marker stay plain. A null
``doc_id`` draws like an empty one. Columns of the input with the names that this
operator adds are replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_documents, text_or_empty
from loanlens.llm.words import text_function

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SEED = 1
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20

#: Furthest that a predicted offset may be off, so that the rest fits a signed byte.
ERROR = 127
#: Text that is handled at once; its code points and boundaries take some 20 times as much memory.
PIECE_BYTES = 2 << 20


@dataclass
class RankIndex:
    """Character offsets of ranked boundaries: a straight piece starts at each of ``ranks``."""

    ranks: np.ndarray
    offsets: np.ndarray
    slopes: np.ndarray
    residuals: np.ndarray

    @staticmethod
    def fit(offsets: np.ndarray, texts: np.ndarray) -> "RankIndex":
        """Fit to ascending ``offsets``; no piece crosses one of the ranks ``texts``, where a text starts.

        A piece joins its first and last offset. Pieces with a larger error are halved until none is left.
        """
        starts = np.unique(texts[texts < len(offsets)])
        slopes = np.zeros(len(starts))
        residuals = np.zeros(len(offsets), np.int64)
        todo = np.ones(len(starts), bool)
        while todo.any():
            ends = np.append(starts[1:], len(offsets))
            length = ends - starts
            slopes = (offsets[ends - 1] - offsets[starts]) / np.maximum(length - 1, 1)
            size = length[todo]
            first = np.repeat(starts[todo], size)
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            rank = first + step
            residuals[rank] = offsets[rank] - offsets[first] - np.rint(np.repeat(slopes[todo], size) * step).astype(np.int64)
            worst = np.maximum.reduceat(np.abs(residuals[rank]), np.cumsum(size) - size)
            wide = np.flatnonzero(todo)[worst > ERROR]
            middles = starts[wide] + length[wide] // 2
            todo = np.isin(np.union1d(starts, middles), np.concatenate([starts[wide], middles]))
            starts = np.union1d(starts, middles)
        return RankIndex(starts, offsets[starts], slopes, residuals.astype(np.int8))

    def __getitem__(self, rank: np.ndarray) -> np.ndarray:
        piece = np.searchsorted(self.ranks, rank, "right") - 1
        return (self.offsets[piece] + np.rint(self.slopes[piece] * (rank - self.ranks[piece])).astype(np.int64)
                + self.residuals[rank])


def boundary_index(texts: list[str]) -> tuple[RankIndex, np.ndarray]:
    """An index of the boundaries of all texts, and each text's first rank.

    A text of ``n`` tokens has ``n + 1`` ranks: 0 stands for its start, the others for its tokens' ends.
    Offsets count from the start of the text.
    """
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.array([len(t) for t in texts], np.int64)
    begin = np.cumsum(lengths) - lengths
    letter = ((points | 32) >= 97) & ((points | 32) <= 122)
    joined = letter[:-1] & letter[1:]
    joined[(begin[(begin > 0) & (begin < len(points))]) - 1] = False  # no token crosses into the next text
    ends = np.flatnonzero(~np.append(joined, False)[:len(points)]) + 1
    of = np.searchsorted(begin + lengths, ends, "left")
    count = np.bincount(of, minlength=len(texts)) + 1
    first = np.cumsum(count) - count
    offsets = np.zeros(count.sum(), np.int64)
    offsets[np.arange(len(ends)) + of + 1] = ends - begin[of]
    return RankIndex.fit(offsets, first), np.append(first, len(offsets))


def _cuts(texts: pa.Array, one: pa.Array, two: pa.Array) -> pa.Array:
    """Token count and the two cuts' character offsets; ``one`` and ``two`` are draws from 0 to 2^32."""
    index, first = boundary_index(texts.to_pylist())
    count = np.diff(first)
    ranks = np.sort([np.asarray(d) % count for d in (one, two)], axis=0)
    start, end = [index[first[:-1] + r] for r in ranks]
    return pa.StructArray.from_arrays([pa.array(v.astype(np.int64)) for v in (count - 1, start, end)], ["n", "start", "end"])


def draw(number: int, seed: int = SEED) -> Column:
    """The ``number``-th (from 1) unsigned 32-bit draw of a document."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number - 7, 8), 16, 10).cast("long")


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """``docs`` with ``n`` (tokens), ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged text as ``output``."""
    added = ("n", "form", "prefix_chars", "middle_chars", "output")
    docs = docs.drop(*added, "cuts")
    text = text_or_empty()
    cuts = text_function(_cuts, "n long, start long, end long", PIECE_BYTES)
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when((text == "") | marked | (draw(3, seed) % 100 >= 100 - PLAIN_PERCENT), "plain")
            .when(draw(4, seed) % 100 < SUFFIX_FIRST_PERCENT, "spm").otherwise("psm"))
    cut = docs.withColumn("cuts", cuts(text, draw(1, seed), draw(2, seed))).withColumn("form", form)
    start, end = F.col("cuts.start").cast("int"), F.col("cuts.end").cast("int")
    prefix = F.substring(text, F.lit(1), start)
    middle = F.substring(text, start + 1, end - start)
    suffix = F.substring(text, end + 1, F.length(text))
    whole = F.col("form") == "plain"
    output = (F.when(whole, text)
              .when(F.col("form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
              .otherwise(F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle)))
    return (cut.withColumn("n", F.col("cuts.n"))
            .withColumn("prefix_chars", F.when(~whole, F.col("cuts.start")))
            .withColumn("middle_chars", F.when(~whole, F.col("cuts.end") - F.col("cuts.start")))
            .withColumn("output", output).select(*docs.columns, *added))


def restored_text(output: Column, form: Column) -> Column:
    """The text before it was rearranged, from the output and its form alone."""
    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring_index(output, left, -1), right, 1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .otherwise(F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX))))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and digests of every rearranged document, and the digest of the text restored from it."""
    made = fill_in_middle(read_documents(spark, data_dir).select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
