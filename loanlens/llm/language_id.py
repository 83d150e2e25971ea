"""Language identification by sparse multinomial logistic regression.

Features are hashed character n-grams, weighted by how rare they are over all documents to
learn from. The model is fitted with follow-the-regularised-leader and elastic-net
penalties on a bounded sample, spread evenly over the languages, and its probabilities are
calibrated with a temperature on a part of the sample that it did not see.

Texts that are null or hold no letter get ``und`` with score 0, as does every text when
there is nothing to learn from.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.common import read_documents
from loanlens.llm.linear import (FEATURES, NGRAM_BYTES, Example, distinct_features, feature_sums, fit_temperature,
                                 ngram_features, softmax, train_ftrl)
from loanlens.llm.words import LOWER, pieces, text_function

#: Documents the weights are fitted on, over all languages.
SAMPLE_ROWS = 4000
CALIBRATION_SHARE = 0.2
UNKNOWN = "und"
#: Brings shares of a text's n-grams to the size that the penalties are set for.
SCALE = 30.0


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each hashed n-gram occurs, over all rows."""
    def count(batches):
        total = np.zeros(FEATURES, np.int64)
        for piece in pieces(batches, size=NGRAM_BYTES):
            for ids, _ in distinct_features(*ngram_features(piece.column("text"), LOWER)):
                total[ids] += 1
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["feature", "n"])

    rows = (texts.select("text").mapInArrow(count, "feature long, n long")
            .groupBy("feature").agg(F.sum("n").alias("n")).toArrow())  # at most one row per hashed feature
    result = np.zeros(FEATURES)
    result[rows["feature"].to_numpy()] = rows["n"].to_numpy()
    return result


class LanguageModel:
    def __init__(self, languages: list[str], weights: np.ndarray):
        self.languages, self.weights = languages, weights

    def predict(self) -> Column:
        """``lang`` and its probability ``score`` for the column ``text``."""
        def convert(texts: pa.Array) -> pa.Array:
            share = softmax(feature_sums(self.weights, *ngram_features(texts, LOWER)))
            best = share.argmax(axis=1)
            return pa.StructArray.from_arrays([pa.array([self.languages[k] for k in best], pa.string()),
                                               pa.array(share.max(axis=1))], ["lang", "score"])

        unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
        if not self.languages:
            return unknown
        found = text_function(convert, "lang string, score double", NGRAM_BYTES)("text")
        return F.when(F.col("text").rlike(r"\p{L}"), found).otherwise(unknown)


def train_language_model(labelled: DataFrame, sample_rows: int = SAMPLE_ROWS, l1: float = 0.02, l2: float = 0.1) -> LanguageModel:
    """Fit on ``text`` and ``lang``; rows where either is null are left out."""
    labelled = labelled.filter("text is not null and lang is not null").select("text", "lang")
    counts = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0)))
    rarity = np.log((1 + sum(counts.values())) / (1 + document_frequencies(labelled))) + 1

    each = max(1, sample_rows // len(languages))
    chance = F.element_at(F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, each / n))]), F.col("lang"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)

    def convert(batches):
        for piece in pieces(batches, size=NGRAM_BYTES):
            found = distinct_features(*ngram_features(piece.column("text"), LOWER))
            yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array([i for i, _ in found], pa.list_(pa.int32())),
                                              pa.array([n for _, n in found], pa.list_(pa.int64()))], ["lang", "ids", "counts"])

    sample = labelled.filter(draw < chance).mapInArrow(convert, "lang string, ids array<int>, counts array<long>").toArrow()
    examples = []
    for lang, ids, n in zip(sample["lang"].to_pylist(), sample["ids"], sample["counts"]):
        if ids.values is not None and len(ids.values):
            ids, n = ids.values.to_numpy(), n.values.to_numpy()
            examples.append(Example(ids, SCALE * rarity[ids] * n / n.sum(), languages.index(lang)))
    shuffled = [examples[k] for k in np.random.default_rng(0).permutation(len(examples))]
    held = int(len(shuffled) * CALIBRATION_SHARE)
    weights = train_ftrl(shuffled[held:], len(languages), l1, l2)
    scores = np.array([e.values @ weights[e.ids] for e in shuffled[:held]]).reshape(held, len(languages))
    factor = fit_temperature(scores, np.array([e.label for e in shuffled[:held]], int))
    return LanguageModel(languages, (factor * SCALE * rarity[:, None] * weights).astype(np.float32))


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a fifth of them is never learned from."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0
    model = train_language_model(docs.filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), model.predict().alias("found"))
            .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score")))
