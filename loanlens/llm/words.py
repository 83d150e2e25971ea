"""Words and shingles of Arrow text batches, as NumPy arrays.

A byte table first maps every ASCII byte to itself, to a lower-case letter or to a
space; multi-byte characters keep their bytes, so text offsets stay valid. Arrow then
splits and encodes the words, and only distinct words are ever handled one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F

LOWER = bytes(range(256)).lower()
#: Lower-case letters, digits and non-ASCII characters stay; the rest separates words.
ALPHANUMERIC = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in LOWER)
#: Text that is handled at once; the arrays made from it take some 25 times as much memory.
PIECE_BYTES = 4 << 20


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds about ``size`` bytes of text, or one row."""
    for batch in batches:
        each = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(each, dtype=np.int64) // size
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(each)]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)
        pa.default_memory_pool().release_unused()  # what the next step of the task may need


def map_pieces(convert: Callable[[pa.RecordBatch], pa.RecordBatch]):
    """A ``mapInArrow`` function that converts each piece on its own."""
    def run(batches):
        for piece in pieces(batches):
            yield convert(piece)
    return run


def mapped_bytes(texts: pa.Array, table: bytes) -> tuple[bytes, np.ndarray]:
    """The texts' bytes after the byte table, and where each text starts and ends. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    data = texts.buffers()[2]
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] \
        if len(texts) else np.zeros(1, np.int64)
    raw = memoryview(data)[offsets[0]:offsets[-1]].tobytes() if data is not None else b""
    return raw.translate(table), offsets - offsets[0]


@dataclass
class Words:
    """``codes[starts[i]:starts[i + 1]]`` are the words of text ``i`` as positions in ``vocabulary``."""

    codes: np.ndarray
    starts: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word, the same in every process."""
        return pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False).astype(object), categorize=False)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))


def split_words(texts: pa.Array, table: bytes = LOWER) -> Words:
    data, offsets = mapped_bytes(texts, table)
    array = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets.tobytes()), pa.py_buffer(data))
    lists = pc.ascii_split_whitespace(array)
    words, of = lists.flatten(), pc.list_parent_indices(lists)
    full = pc.greater(pc.binary_length(words), 0)
    words, of = words.filter(full).dictionary_encode(), of.filter(full).to_numpy()
    starts = np.concatenate([[0], np.cumsum(np.bincount(of, minlength=len(texts)), dtype=np.int64)])
    return Words(words.indices.to_numpy(), starts, words.dictionary)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, and where each text's runs start and end.

    A text with fewer words has its whole sequence as its one run.
    """
    value = words.hashes()[words.codes] if len(words.codes) else np.zeros(0, np.uint64)
    count = np.diff(words.starts)
    end = np.repeat(words.starts[1:], count)
    at = np.arange(len(value))
    total = np.zeros(len(value), np.uint64)
    for k in range(width):
        there = at + k < end
        total[there] = mix(total[there] + value[at[there] + k] + np.uint64(k + 1))
    first = np.repeat(words.starts[:-1], count)
    keep = (at + width <= end) | ((at == first) & (end - first < width))
    runs = np.where(count > 0, np.maximum(count - width + 1, 1), 0)
    return total[keep], np.concatenate([[0], np.cumsum(runs)])


def text_function(convert: Callable[..., pa.Array], return_type: str, size: int = PIECE_BYTES):
    """A column function whose first argument is a text column; ``convert`` gets about ``size`` bytes of text at a time."""
    def run(*columns: pa.Array) -> pa.Array:
        if not len(columns[0]):
            return convert(*columns)
        batch = pa.RecordBatch.from_arrays(list(columns), ["text", *[str(k) for k in range(1, len(columns))]])
        return pa.concat_arrays([convert(*piece.columns) for piece in pieces(iter([batch]), size=size)])
    return F.arrow_udf(run, return_type)
