"""Score texts with a probabilistic suffix tree over words.

The tree predicts each word's symbol from up to ``DEPTH`` symbols before it. A longer context
is retained only where its next symbols diverge enough from those of the shorter one; every
distribution is smoothed towards its parent's, and the longest retained suffix decides.

In these contexts the most frequent words are symbols of their own. All others share a symbol
with the words that are about as frequent, in which a word's share is its count. Words that were
never seen count as one more word among those seen once, so how often new words come is learned
from these. Each text ends with an end token.

Which word follows which is counted for all words, however rare: after a word, those that
followed it in the texts to learn from get their share of its occurrences, and the tree spreads
the rest over all words. The probabilities of all words that may come next add up to 1.

Texts are encoded in blocks of about 16 MB with a dictionary each. The counts of words and word
pairs are summed over all blocks in parts of bounded size and go back to the blocks that hold
them, so neither is ever broadcast. Only the tree is, and its size is fixed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_documents
from loanlens.llm.words import mix, pieces, split_words, text_function
from loanlens.session import store

#: Distinct symbols: the end token, rare words (seen once or never), classes of words by count, and frequent words.
SYMBOLS = 56
#: Words seen 2-3 times, 4-7 times and so on; the last class takes all higher counts.
COUNT_CLASSES = 20
#: Longest context in words.
DEPTH = 3
#: Weight of the parent's distribution, in observations.
SMOOTHING = 8.0
#: Evidence (in nats) that a context needs to be retained.
DIVERGENCE = 10.0
END, RARE = 0, 1
#: A word that occurs n times is followed by about n to this power different words.
FOLLOWERS = 0.75
#: Bytes of a word pair's name. Each part holds about as many pairs as a block, whatever the
#: number of texts, so about one pair in a million shares its name with another.
PAIR_BYTES = 5
END_HASH = int(pd.util.hash_array(np.array([""], object), categorize=False)[0])
#: Text that shares one dictionary.
BLOCK_BYTES = 16 << 20
#: Tokens whose figures are worked out at once; these take some 60 times as many bytes.
PART_TOKENS = 1 << 19


def _little(values: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` low bytes of each value, one row per value."""
    return np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width])


def _planes(values: np.ndarray) -> bytes:
    """First the lowest bytes of all values, then the next, compressed: high bytes are alike.

    A block's codes are one value, which Spark copies whole at every step that it passes.
    """
    return pa.compress(np.ascontiguousarray(values.astype("<u4").view(np.uint8).reshape(-1, 4).T), "zstd", asbytes=True)


def _from_planes(data: bytes) -> np.ndarray:
    planes = pa.input_stream(pa.py_buffer(data), compression="zstd").read()
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<i4").ravel()


def _cut(rows: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The bytes of the first ``sizes[0]`` rows, of the next ``sizes[1]`` and so on."""
    ends = np.concatenate([[0], np.cumsum(sizes)]) * rows.itemsize * (rows.shape[1] if rows.ndim > 1 else 1)
    return pa.BinaryArray.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer(ends.astype(np.int32).tobytes()), pa.py_buffer(rows.tobytes())])


def _joined(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def cut_counts(counts: np.ndarray, sizes: np.ndarray) -> tuple[pa.Array, pa.Array]:
    """As :func:`_cut`, in a byte per count, as most are small; those from 255 on stand in full in the second array."""
    large = np.flatnonzero(counts >= 255)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    return (_cut(np.minimum(counts, 255).astype(np.uint8), sizes),
            _cut(counts[large].astype(np.int64), np.diff(np.searchsorted(large, ends))))


def joined_counts(small: pa.ChunkedArray, large: pa.ChunkedArray) -> np.ndarray:
    """The counts that :func:`cut_counts` cut."""
    counts = _joined(small, np.uint8).astype(np.int64)
    counts[counts == 255] = _joined(large, np.int64)
    return counts


def number_words(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The codes of all tokens, the hashes they number in ascending order, and each text's length in tokens.

    Words are split a piece at a time, as that takes many times the memory of the codes.
    """
    codes, hashes, lengths = [], [], []
    for piece in pieces(iter([texts])):
        words = split_words(piece.column("text"))
        codes.append(np.insert(words.codes, words.starts[1:], len(words.vocabulary)).astype(np.int32))
        hashes.append(np.append(words.hashes(), np.uint64(END_HASH)))
        lengths.append(np.diff(words.starts) + 1)
        del words
    together = np.unique(np.concatenate(hashes))
    return (np.concatenate([np.searchsorted(together, h).astype(np.int32)[c] for h, c in zip(hashes, codes)]),
            together, np.concatenate(lengths))


def encode_blocks(docs: DataFrame, learn: Column) -> DataFrame:
    """One row per block of texts: their ``doc_id``, ``learn`` and ``length`` in tokens, their ``codes`` one after
    the other, and the hashes of the ``words`` that the codes number, in ascending order."""
    def encode(batches):
        for k, piece in enumerate(pieces(batches, size=BLOCK_BYTES)):
            codes, hashes, lengths = number_words(piece)
            one = pa.array([0, piece.num_rows], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array([(TaskContext.get().partitionId() << 32) + k]),
                 *[pa.ListArray.from_arrays(one, v) for v in (piece.column("doc_id"), piece.column("learn"), pa.array(lengths, pa.int64()))],
                 pa.array([_planes(codes)]), pa.array([hashes.tobytes()])],
                ["block", "doc_id", "learn", "length", "codes", "words"])

    return store(docs.select(F.col("doc_id").cast("long"), learn.alias("learn"), "text").mapInArrow(
        encode, "block long, doc_id array<long>, learn array<boolean>, length array<long>, codes binary, words binary"), "encoded-texts")


def previous(codes: np.ndarray, first: int) -> np.ndarray:
    """The code before each one; ``first`` stands before all."""
    return np.concatenate([np.array([first], codes.dtype), codes[:-1]])


def word_pairs(codes: np.ndarray, end: int, part: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different pairs of a token and the one before it, in an order that depends on the codes alone.

    Returns each token's pair, a token of each pair, and how many pairs go to each part. ``part`` is that of
    each code; a pair's part depends on both, so the pairs of a frequent word are spread over all parts.
    """
    before = previous(codes, end)
    key = part[before]
    key += part[codes]
    key %= parts
    for code in (before, codes):  # in place: a block has millions of tokens
        key *= len(part)
        key += code
    order = np.argsort(key)
    key = key[order]
    new = np.concatenate([[True], key[1:] != key[:-1]])
    sizes = np.bincount(key[new] // len(part) ** 2, minlength=parts)
    del key, before
    pair = np.empty(len(codes), np.int32)
    pair[order] = np.cumsum(new, dtype=np.int32) - np.int32(1)
    return pair, order[new], sizes


def add_up(names: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every name the sum of ``n`` over all its places, and whether it is the name's first place."""
    order = np.argsort(names, kind="stable")
    new = np.concatenate([[True], np.diff(names[order]) != 0])[:len(order)]
    total, first = np.empty(len(order), np.int64), np.empty(len(order), bool)
    sums = np.add.reduceat(n[order], np.flatnonzero(new)) if len(order) else n
    total[order] = sums[np.cumsum(new, dtype=np.int32) - np.int32(1)]
    first[order] = new
    return total, first


def count_words(blocks: DataFrame, parts: int) -> DataFrame:
    """How often each block's words and word pairs occur in all texts to learn from.

    Every part of the names is added up on its own. Rows with a ``block`` hold its counts of one part; those
    without one hold the part's most frequent words (``top``, ``n``), its tokens by class and, last, its words.
    """
    def send(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                codes, hashes = (batch.column(c)[row].as_py() for c in ("codes", "words"))
                codes, hashes = _from_planes(codes), np.frombuffer(hashes, np.uint64)
                learned = np.repeat(batch.column("learn")[row].values.to_numpy(zero_copy_only=False).astype(bool),
                                    batch.column("length")[row].values.to_numpy())
                part = ((hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
                end = int(np.searchsorted(hashes, np.uint64(END_HASH)))
                pair, at, sizes = word_pairs(codes, end, part, parts)
                names = mix(mix(hashes[np.where(at > 0, codes[at - 1], end)]) + hashes[codes[at]])
                own = np.bincount(part, minlength=parts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(parts)), pa.array(np.full(parts, batch.column("block")[row].as_py())), _cut(hashes, own),
                     _cut(np.bincount(codes[learned], minlength=len(hashes)), own), _cut(_little(names, PAIR_BYTES), sizes),
                     *cut_counts(np.bincount(pair[learned], minlength=len(at)), sizes)],
                    ["part", "block", "words", "n", "pairs", "pair_n", "pair_large"])

    def sum_part(group: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the part before took
        words, pairs = _joined(group["words"], np.uint64), _joined(group["pairs"], np.uint8).reshape(-1, PAIR_BYTES)
        total, first = add_up(words, _joined(group["n"], np.int64))
        names = np.zeros((len(pairs), 8), np.uint8)
        names[:, :PAIR_BYTES] = pairs
        together, _ = add_up(names.view("<u8").ravel(), joined_counts(group["pair_n"], group["pair_large"]))
        seen = np.flatnonzero(first & (total > 0))
        classes = np.zeros(SYMBOLS + 1, np.int64)
        np.add.at(classes, np.where(words[seen] == END_HASH, END, count_class(total[seen])), total[seen])
        classes[-1] = len(seen)
        seen = seen[words[seen] != END_HASH]
        top = seen[np.lexsort([words[seen].view(np.int64), -total[seen]])][:SYMBOLS]
        sizes = [pc.binary_length(group[c]).to_numpy() // width for c, width in (("words", 8), ("pairs", PAIR_BYTES))]
        small, large = cut_counts(together, sizes[1])
        rows = pa.table({"block": group["block"], "part": group["part"], "counts": _cut(total, sizes[0]), "pair_counts": small, "pair_large": large})
        figures = pa.table({"top": pa.array([words[top].view(np.int64)], pa.list_(pa.int64())), "n": pa.array([total[top]], pa.list_(pa.int64())),
                            "classes": pa.array([classes], pa.list_(pa.int64()))})
        return pa.concat_tables([rows, figures], promote_options="default").select(
            ["block", "part", "counts", "pair_counts", "pair_large", "top", "n", "classes"])

    sent = blocks.select("block", "learn", "length", "codes", "words").mapInArrow(
        send, "part long, block long, words binary, n binary, pairs binary, pair_n binary, pair_large binary")
    return store(sent.groupBy("part").applyInArrow(
        sum_part, "block long, part long, counts binary, pair_counts binary, pair_large binary, "
                  "top array<long>, n array<long>, classes array<long>"), "word-counts")


def count_class(count: np.ndarray) -> np.ndarray:
    """The symbol of words that occur ``count`` times."""
    return RARE + np.minimum(np.log2(np.maximum(count, 1)).astype(np.int64), COUNT_CLASSES)


def expected_followers(count: np.ndarray) -> np.ndarray:
    """About how many different words follow one that occurs ``count`` times: what the tree weighs after it."""
    return 1.0 + count ** FOLLOWERS


def contexts(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A number for each symbol together with the ``DEPTH`` before it; ends stand before a text's start."""
    at = np.arange(len(symbols)) - np.repeat(starts[:-1], np.diff(starts))
    number = symbols.astype(np.int64)
    for k in range(1, DEPTH + 1):
        before = np.concatenate([np.zeros(k, np.int64), symbols[:-k]])[:len(symbols)]
        number += np.where(at >= k, before, END) * SYMBOLS ** k
    return number


def fit_tree(numbers: np.ndarray, n: np.ndarray) -> np.ndarray:
    """log10 of the next symbol's probability for every number of :func:`contexts`, given how often each occurred."""
    counts = np.zeros(SYMBOLS ** (DEPTH + 1), np.float32)
    counts[numbers] = n
    levels = [counts.reshape(SYMBOLS, -1, SYMBOLS)]
    for _ in range(DEPTH - 1):
        levels.append(levels[-1].sum(axis=0).reshape(SYMBOLS, -1, SYMBOLS))
    root = levels[-1].sum(axis=(0, 1))[None] + 1
    nodes = root / root.sum()
    for level in reversed(levels):
        result = np.empty_like(level)
        for oldest, own in enumerate(level):
            smoothed = (own + SMOOTHING * nodes) / (own.sum(axis=-1, keepdims=True) + SMOOTHING)
            divergence = (own * np.log(smoothed / nodes)).sum(axis=-1, keepdims=True)
            result[oldest] = np.where(divergence > DIVERGENCE, smoothed, nodes)
        nodes = result.reshape(-1, SYMBOLS)
    return np.log10(nodes).ravel().astype(np.float32)


def _symbols(blocks: DataFrame) -> DataFrame:
    """Each text's ``symbols``, the weight of each token's word pair (``pairs``), the log10 share of the words
    ``within`` their symbols, and the text's figures by word counts."""
    parts = max(blocks.count(), 1)
    counted = count_words(blocks, parts)
    figures = counted.filter("block is null")
    sums = {r["pos"]: r["n"] for r in figures.select(F.posexplode("classes")).groupBy("pos").agg(F.sum("col").alias("n")).collect()}
    types = sums.pop(SYMBOLS, 0)
    tokens = sum(sums.values())
    class_size = np.array([sums.get(k, 0) for k in range(SYMBOLS)], float)
    frequent = (figures.select(F.explode(F.arrays_zip("top", "n")).alias("w")).select("w.top", "w.n")
                .orderBy(F.desc("n"), "top").limit(SYMBOLS - COUNT_CLASSES - 2).collect())
    for r in frequent:
        class_size[count_class(np.array([r["n"]]))] -= r["n"]
    class_size[RARE] += 1 if class_size[RARE] else 0  # the unseen word
    class_size = np.maximum(class_size, 1)
    own = np.append(np.uint64(END_HASH), np.array([r["top"] for r in frequent], np.int64).view(np.uint64))

    @F.arrow_udf("array<int>")
    def own_codes(words: pa.Array) -> pa.Array:
        """The codes of the words that are symbols of their own; -1 where the block lacks one."""
        found = []
        for data in words:
            hashes = np.frombuffer(data.as_py(), np.uint64)
            at = np.searchsorted(hashes, own)
            found.append(np.where(hashes[np.minimum(at, len(hashes) - 1)] == own, at, -1))
        return pa.array(found, pa.list_(pa.int32()))

    def convert(texts: pa.Table, counts: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()  # what the block before took
        counts = counts.sort_by("part")
        count = _joined(counts["counts"], np.int64)
        part = np.repeat(counts["part"].to_numpy(), pc.binary_length(counts["counts"]).to_numpy() // 8)
        codes, own = _from_planes(texts["codes"][0].as_py()), texts["own"][0].values.to_numpy()
        pair, _, _ = word_pairs(codes, own[0], part, parts)
        together = joined_counts(counts["pair_counts"], counts["pair_large"])
        symbol = count_class(count)
        shares = np.maximum(count, 1) / class_size[symbol]
        for k in np.flatnonzero(own >= 0):
            symbol[own[k]], shares[own[k]] = (RARE + COUNT_CLASSES + k if k else END), 1.0
        rest = expected_followers(count)
        symbol, known, base = symbol.astype(np.uint8), count > 0, np.log10((count + 1) / (tokens + types + 1))
        share, kept = np.log10(shares), np.log10(rest / (count + rest))
        lengths = texts["length"][0].values.to_numpy()
        starts = np.concatenate([[0], np.cumsum(lengths)])

        def part_of(first: int, last: int) -> pa.Table:
            """The rows of the texts from ``first`` to before ``last``."""
            at = slice(starts[first], starts[last])
            here, before = codes[at], previous(codes[at], codes[at.start - 1] if first else own[0])

            def summed(values: np.ndarray) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(values)])[starts[first:last + 1] - at.start])

            return pa.table({
                "n_tokens": lengths[first:last], "n_known": summed(known[here].astype(np.int64)),
                "train_tokens": np.full(last - first, tokens), "base_score": summed(base[here]), "within": summed(share[here] + kept[before]),
                "symbols": _cut(symbol[here], lengths[first:last]),
                "pairs": _cut((together[pair[at]] / (rest[before] * shares[here])).astype(np.float32), lengths[first:last])})

        # a part of the texts at a time: the figures of all tokens take many times the memory of their codes
        cuts = [0, *(np.flatnonzero(np.diff(starts[:-1] // PART_TOKENS)) + 1).tolist(), len(lengths)]
        # and goes back to Spark as a batch of its own
        found = pa.concat_tables([part_of(*cut) for cut in zip(cuts, cuts[1:])])
        return found.add_column(0, "learn", texts["learn"][0].values).add_column(0, "doc_id", texts["doc_id"][0].values)

    texts = blocks.select("block", "doc_id", "learn", "length", "codes", own_codes("words").alias("own"))
    returned = counted.filter("block is not null").select("block", "part", "counts", "pair_counts", "pair_large")
    return store(texts.groupBy("block").cogroup(returned.groupBy("block")).applyInArrow(
        convert, "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, "
                 "base_score double, within double, symbols binary, pairs binary"), "text-symbols")


def _text_contexts(symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    starts = np.concatenate([[0], np.cumsum(pc.binary_length(symbols).to_numpy(), dtype=np.int64)])
    return contexts(np.frombuffer(b"".join(symbols.to_pylist()), np.uint8), starts), starts


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Score every text with what the rows where ``learn`` holds teach. Null text is empty.

    Columns: ``doc_id``, ``learn``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (word
    counts plus one) and ``score`` (this model), both as log10 probabilities.
    """
    texts = _symbols(encode_blocks(docs, learn))

    def count(batches):
        for piece in pieces(batches, "symbols", PART_TOKENS):
            found, n = np.unique(_text_contexts(piece.column("symbols"))[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["number", "n"])

    counts = (texts.filter("learn").select("symbols").mapInArrow(count, "number long, n long")
              .groupBy("number").agg(F.sum("n").alias("n")).toArrow())  # at most SYMBOLS ** (DEPTH + 1) rows
    tree = docs.sparkSession.sparkContext.broadcast(10.0 ** fit_tree(counts["number"].to_numpy(), counts["n"].to_numpy()))

    def score(symbols: pa.Array, pairs: pa.Array, within: pa.Array) -> pa.Array:
        number, starts = _text_contexts(symbols)
        chances = np.log10(tree.value[number] + _joined(pairs, np.float32).astype(float))
        running = np.concatenate([[0.0], np.cumsum(chances)])
        return pa.array(within.to_numpy() + np.diff(running[starts]))

    return texts.withColumn("score", text_function(score, "double", PART_TOKENS)("symbols", "pairs", "within")).drop("within", "symbols", "pairs")


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of the others; a seventh of them is never learned from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2
    return (score_texts(read_documents(spark, data_dir), ~held_out)
            .select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"))
