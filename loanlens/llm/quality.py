"""Quality classification by co-training two views of a document, and a filter for toxic texts.

One classifier sees the text's character n-grams, the other only metadata: source,
language, size and layout. Both start from a bounded sample of labelled documents. In each
round either one labels the unlabelled documents it is most sure of for the other to learn
from. Their probabilities are calibrated on labelled documents kept aside, averaged, and
computed for every document.

Toxic texts are told by their words. A few words among hundreds decide, and they come with
many endings, which shares of short n-grams blur. So a third classifier sees which beginnings
of words a text has at all, of those that are much more or less frequent in toxic texts.

Null text is empty. Without labels of both classes a classifier scores every document 1.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import fresh_name, read_documents
from loanlens.llm.linear import (FEATURES, NGRAM_BYTES, Example, distinct_features, feature_sums, fit_temperature,
                                 ngram_features, softmax, train_ftrl)
from loanlens.llm.words import ALPHANUMERIC, Words, mapped_bytes, pieces, split_words, text_function

#: Labelled documents, and unlabelled ones, that the classifiers are fitted on.
LABELLED_ROWS = 4000
UNLABELLED_ROWS = 4000
CALIBRATION_SHARE = 0.25
ROUNDS = 3
#: Share of the unlabelled documents that a view labels in a round, if it is at least this sure of them.
PER_ROUND = 0.1
SURE = 0.95
#: Longest beginning of a word, in characters, that tells toxic texts.
LONGEST_BEGINNING = 10
#: Evidence (in nats) that a beginning needs to be used.
EVIDENCE = 10.0
#: Documents below this probability of good quality, or of not being toxic, are rejected.
KEEP_FROM = 0.5
#: Brings shares of a text's n-grams to the size that the penalties are set for.
SCALE = 30.0

AS_IS = bytes(range(256))
_UPPER, _DIGIT, _SYMBOL, _LINE = 1, 2, 3, 4
LAYOUT = bytes(_LINE if b == 10 else 0 if b >= 128 or b <= 32 or chr(b).islower() else _UPPER if chr(b).isupper()
               else _DIGIT if chr(b).isdigit() else _SYMBOL for b in range(256))


def text_view(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return ngram_features(texts, AS_IS)


def metadata_view(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One hashed feature per property and value; measures are cut into bins."""
    data, offsets = mapped_bytes(texts, LAYOUT)
    kinds, size = np.frombuffer(data, np.uint8), np.diff(offsets)

    def count(kind: int) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(kinds == kind)])[offsets])

    def bins(value: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.round(20 * value / np.maximum(total, 1)).astype(np.int64)

    def names(column: pa.Array) -> np.ndarray:
        return pd.util.hash_array(np.array([v or "" for v in column.to_pylist()], object), categorize=False).view(np.int64)

    words = split_words(texts)
    n_words, lines = np.diff(words.starts), count(_LINE) + 1
    distinct = np.unique(words.text_of * (len(words.vocabulary) + 1) + words.codes) // (len(words.vocabulary) + 1)
    properties = [names(sources), names(langs), np.log2(size + 1).astype(np.int64), np.log2(lines).astype(np.int64),
                  np.log2(n_words / lines + 1).astype(np.int64), bins(count(_UPPER), size), bins(count(_DIGIT), size),
                  bins(count(_SYMBOL), size), bins(np.bincount(distinct, minlength=len(texts)), n_words)]
    ids = np.stack([(p * 0x9E3779B1 + k * 0x85EBCA6B) % 0x7FFFFFFF % FEATURES for k, p in enumerate(properties)], axis=1)
    return ids.ravel(), np.arange(len(texts) + 1) * len(properties)


VIEWS: tuple[Callable, ...] = (text_view, metadata_view)


def telling_beginnings(words: Words, labels: np.ndarray) -> pa.Array:
    """Beginnings of words that are in clearly more or fewer of the texts labelled 1 than of those labelled 0."""
    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return seen * np.log(np.maximum(seen, 1) / np.maximum(expected, 1e-9))

    length, text_of, share = pc.utf8_length(words.vocabulary).to_numpy(), words.text_of, labels.mean()
    found = []
    for k in range(1, LONGEST_BEGINNING + 1):
        starts = pc.utf8_slice_codeunits(words.vocabulary, 0, k).dictionary_encode()
        long = length[words.codes] >= k
        pairs = np.unique(text_of[long] * len(starts.dictionary) + starts.indices.to_numpy()[words.codes[long]])
        texts, start = np.divmod(pairs, max(len(starts.dictionary), 1))
        n = np.bincount(start, minlength=len(starts.dictionary))
        ones = np.bincount(start, labels[texts], len(starts.dictionary))
        without, ones_without = len(labels) - n, labels.sum() - ones
        evidence = (part(ones, n * share) + part(n - ones, n * (1 - share))
                    + part(ones_without, without * share) + part(without - ones_without, without * (1 - share)))
        found.append(starts.dictionary.filter(pa.array(evidence > EVIDENCE)))
    return pa.concat_arrays(found)


def beginnings_of(words: Words, known: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a text and one of the ``known`` beginnings that it has, each once and in order."""
    pairs = []
    for k in range(1, LONGEST_BEGINNING + 1):
        start = pc.fill_null(pc.index_in(pc.utf8_slice_codeunits(words.vocabulary, 0, k), known), -1).to_numpy()
        at = np.flatnonzero((start >= 0)[words.codes])
        pairs.append((np.searchsorted(words.starts, at, side="right") - 1) * len(known) + start[words.codes[at]])
    return np.divmod(np.unique(np.concatenate(pairs)), max(len(known), 1))


class ToxicWords:
    """A logistic model of which beginnings of words a text has."""

    def __init__(self, words: Words, labels: np.ndarray):
        self.known = telling_beginnings(words, labels)
        texts, start = beginnings_of(words, self.known)
        cuts = np.searchsorted(texts, np.arange(len(labels) + 1))
        always = len(self.known)  # a feature of every text
        examples = [Example(np.append(start[a:b], always), np.ones(b - a + 1), int(label))
                    for a, b, label in zip(cuts, cuts[1:], labels)]
        self.weights = np.diff(train_ftrl(examples, 2, l1=0.5, l2=0.1, passes=5)[:always + 1])[:, 0]

    def clean_share(self, texts: pa.Array) -> np.ndarray:
        """Each text's probability of not being toxic."""
        text, start = beginnings_of(split_words(texts, ALPHANUMERIC), self.known)
        return 1 / (1 + np.exp(self.weights[-1] + np.bincount(text, self.weights[start], len(texts))))


def _sample_features(docs: DataFrame) -> DataFrame:
    """Both views' features of each row, its labels (-1: none), and its distinct words if it has a toxic label."""
    def convert(batches):
        for piece in pieces(batches, size=NGRAM_BYTES):
            columns = [piece.column("row"), piece.column("label")]
            for view in VIEWS:
                found = distinct_features(*view(*[piece.column(c) for c in ("text", "source", "lang")]))
                columns += [pa.array([i for i, _ in found], pa.list_(pa.int32())),
                            pa.array([n / max(n.sum(), 1) for _, n in found], pa.list_(pa.float32()))]
            words = split_words(piece.column("text"), ALPHANUMERIC)
            own = [words.vocabulary.take(pa.array(np.unique(words.codes[a:b]))).to_pylist() if toxic >= 0 else []
                   for a, b, toxic in zip(words.starts, words.starts[1:], piece.column("toxic").to_pylist())]
            columns += [piece.column("toxic"), pa.array(own, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["row", "label", "ids_0", "values_0", "ids_1", "values_1", "toxic", "words"])

    row = F.xxhash64("text", "source", "lang", "label", "toxic").alias("row")
    return docs.select(row, "label", "toxic", "text", "source", "lang").mapInArrow(
        convert, "row long, label int, ids_0 array<int>, values_0 array<float>, ids_1 array<int>, values_1 array<float>, "
                 "toxic int, words array<string>")


def _examples(rows: pa.Table) -> tuple[list[list[Example]], np.ndarray, Words, np.ndarray]:
    """Both views' examples and the rows' labels (-1: none); the distinct words of the rows with a toxic
    label, and these labels."""
    labels = rows["label"].to_numpy()
    marked = rows.select(["toxic", "words"]).filter(pc.greater_equal(rows["toxic"], 0)).combine_chunks()
    lists = pa.concat_arrays([pa.array([], pa.list_(pa.string())), *marked["words"].chunks])
    flat = lists.flatten().dictionary_encode()
    words = Words(flat.indices.to_numpy(), np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())]).astype(np.int64),
                  flat.dictionary)
    return [[Example(i.values.to_numpy(), SCALE * v.values.to_numpy(), int(label))
             for i, v, label in zip(rows[f"ids_{k}"], rows[f"values_{k}"], labels)] for k in range(len(VIEWS))], \
        labels, words, marked["toxic"].to_numpy()


def co_train(examples: list[list[Example]], labels: np.ndarray, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Calibrated weights (features x 2) of each view."""
    order = np.random.default_rng(0).permutation(np.flatnonzero(labels >= 0))
    held, learned = np.split(order, [int(len(order) * CALIBRATION_SHARE)])
    known = [{int(k): int(labels[k]) for k in learned} for _ in examples]
    pool = np.flatnonzero(labels < 0)

    def fit(view: int) -> np.ndarray:
        return train_ftrl([Example(examples[view][k].ids, examples[view][k].values, y) for k, y in known[view].items()],
                          2, l1=0.02, l2=0.1, passes=2)

    def scores(view: int, weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
        return np.array([examples[view][k].values @ weights[examples[view][k].ids] for k in rows]).reshape(len(rows), 2)

    weights = [fit(view) for view in range(len(examples))]
    for _ in range(rounds):
        for view in range(len(examples)):
            other = 1 - view
            open_rows = np.array([k for k in pool if k not in known[other]], int)
            share = softmax(scores(view, weights[view], open_rows))
            for label in (0, 1):
                sure = np.argsort(-share[:, label])[:int(len(pool) * PER_ROUND)]
                known[other].update({int(open_rows[k]): label for k in sure if share[k, label] >= SURE})
        weights = [fit(view) for view in range(len(examples))]
    return [w * fit_temperature(scores(view, w, held), labels[held]) for view, w in enumerate(weights)]


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The weights of both views and the toxic words, fitted on all rows of a partition."""
    found = list(batches)
    if found:
        examples, known, words, toxic = _examples(pa.Table.from_batches(found))
        weights = [(SCALE * w).astype(np.float32) for w in co_train(examples, known)] if {0, 1} <= set(known.tolist()) else []
        insults = ToxicWords(words, toxic) if {0, 1} <= set(toxic.tolist()) else None
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((weights, insults))], pa.binary())], ["model"])


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded number of labelled documents, and of others: ``label``, ``toxic`` (-1: none), ``text``, ``source``, ``lang``."""
    known = [F.when(F.col(c).isin(0, 1), F.col(c)).cast("int").alias(c) for c in ("quality", "toxic")]
    labels = (labels.filter("doc_id is not null").select("doc_id", *known).filter("quality is not null or toxic is not null")
              .groupBy("doc_id").agg(F.coalesce(F.min("quality"), F.lit(-1)).alias("label"),
                                     F.coalesce(F.max("toxic"), F.lit(-1)).alias("toxic")))
    others = (docs.select("doc_id").filter("doc_id is not null").distinct().join(labels, "doc_id", "left_anti")
              .select("doc_id", F.lit(-1).alias("label"), F.lit(-1).alias("toxic")))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 30)) / float(1 << 30)
    chosen = (labels.filter(draw < LABELLED_ROWS / max(labels.count(), 1))
              .unionByName(others.filter(draw < UNLABELLED_ROWS / max(others.count(), 1))))
    return (docs.select("doc_id", "text", "source", "lang").join(F.broadcast(chosen), "doc_id")
            .select("label", "toxic", "text", "source", "lang"))


def quality_score(docs: DataFrame, labels: DataFrame) -> Column:
    """The probability of good quality, or of not being toxic if that is lower, for the columns ``text``,
    ``source`` and ``lang``.

    ``labels`` has ``doc_id``, ``quality`` (1: good, 0: bad) and ``toxic`` (1: toxic, 0: not); it need not
    cover all documents, and either label can be missing.
    """
    model = (_sample_features(training_sample(docs, labels)).repartition(1).sortWithinPartitions("row")
             .mapInArrow(_train, "model binary").first())  # the sample is bounded, and one task holds it, not the driver
    weights, insults = pickle.loads(model["model"]) if model else ([], None)
    if not weights and not insults:
        return F.lit(1.0)

    def convert(*columns: pa.Array) -> pa.Array:
        shares = [softmax(feature_sums(w, *view(*columns)))[:, 1] for w, view in zip(weights, VIEWS)]
        good = np.mean(shares, axis=0) if shares else np.ones(len(columns[0]))
        return pa.array(np.minimum(good, insults.clean_share(columns[0])) if insults else good)

    return text_function(convert, "double", NGRAM_BYTES)("text", "source", "lang")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that the classifier rejects."""
    score = fresh_name(docs, "quality_score")
    return docs.withColumn(score, quality_score(docs, labels)).filter(F.col(score) >= KEEP_FROM).drop(score)


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's probability of good quality (or of not being toxic, if lower), and whether it is kept."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return (docs.select("doc_id", quality_score(docs, labels).alias("score"))
            .withColumn("kept", F.col("score") >= KEEP_FROM))
