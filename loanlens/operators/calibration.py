"""Calibration: turn a model's scores into true default probabilities.

The mapping is the isotonic regression of the outcome on the score: of all
non-decreasing functions, the one closest to the outcomes in squares. MLlib
pools neighbouring scores inside ordered partitions and then across their
borders. It gets one row per distinct score with its rate and count, so that a
score shared by very many applicants is one row, and only the pooled steps
reach the driver. ``n`` outcomes of 0 and 1 make fewer than ``2 n^(2/3)``
steps per partition, because the steps' rates are different fractions whose
denominators add up to ``n`` at most.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import col


def fit_calibration(scores: DataFrame, label: str, score: str, output: str = "probability") -> IsotonicRegressionModel:
    """Fit the mapping from score to probability; rows without label or score take no part."""
    rates = (scores.where(col(score).isNotNull() & col(label).isNotNull()).groupBy(col(score).alias(score))
             .agg(F.avg(col(label)).alias("_rate"), F.count(F.lit(1)).cast("double").alias("_rows")))
    return IsotonicRegression(featuresCol=score, labelCol="_rate", weightCol="_rows", predictionCol=output).fit(rates)


def load_calibration(path: str) -> IsotonicRegressionModel:
    """A mapping saved with ``model.save(path)``; ``transform`` adds the probability to scored rows.

    A score between two learned ones gets a probability between theirs.
    """
    return IsotonicRegressionModel.load(path)
