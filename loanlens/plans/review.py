"""Evidence for the manual review of applicants.

A reviewer sees how the loans of the most similar applicants ended. Two applicants are
similar when the model's inputs differ little, each weighted by its coefficient: what
hardly moves the score hardly counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col
from loanlens.operators import metrics as M
from loanlens.operators import preprocess as PP
from loanlens.operators.neighbours import nearest_neighbours
from loanlens.plans.evaluation import unfilled_inputs
from loanlens.session import store
from loanlens.sources.bundle import ModelBundle
from loanlens.sources.tables import CreditTables

SIMILAR = 10


def weighted_inputs(inputs: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Id, label, ``score`` and ``place``: the filled model inputs times their coefficients.

    An input without any value in the table, or with one that is not finite, counts as 0.
    """
    inputs = store(inputs, "model-inputs")
    filled = PP.median_impute(inputs, PP.exact_medians(inputs, bundle.names))
    parts = [F.lit(f.coefficient) * bundle.scaled_input(f, col(f.feature)) for f in bundle.features]
    finite = [F.when(F.abs(p) < float("inf"), p + F.lit(0.0)).otherwise(F.lit(0.0)) for p in parts]
    return filled.select(credit.APP_KEY, credit.LABEL, bundle.probability(col).alias("score"), F.array(*finite).alias("place"))


def similar_applicants(applicants: DataFrame, k: int = SIMILAR) -> DataFrame:
    """The ``k`` most similar applicants of each one that the serving policy sends to manual review.

    ``applicants`` comes from :func:`weighted_inputs`.
    """
    points = applicants.select(
        col(credit.APP_KEY).alias("id"), "place", col(credit.LABEL).cast("int").alias("label"),
        F.coalesce(M.serving_decision(col("score")) == F.lit(credit.REVIEW), F.lit(False)).alias("wanted"))
    return nearest_neighbours(points, k).select(
        col("id").alias(credit.APP_KEY), "rank", "similar_id", "distance", col("label").alias("similar_target"))


def similar_applicants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each applicant under manual review, the ten most similar ones and how their loans ended."""
    t = CreditTables(spark, data_dir)
    bundle = ModelBundle.from_frame(t.risk_model)
    return similar_applicants(weighted_inputs(unfilled_inputs(t, bundle), bundle))
