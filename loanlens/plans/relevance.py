"""What the prepared features say about default, and about each other.

All features are handled at once in long form; no job runs per feature.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.stat import Correlation
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col
from loanlens.operators.metrics import roc_auc
from loanlens.plans.preparation import FeatureState, prepare_features, to_long
from loanlens.session import store
from loanlens.sources.tables import CreditTables

#: Decimals of a strength; features that differ by less share it and go by name.
STRENGTH_DECIMALS = 9
CORRELATION_DECIMALS = 6


def feature_relevance(wide: DataFrame, state: FeatureState) -> DataFrame:
    """Every feature's AUC as a score of its own, its strength ``|2 auc - 1|`` and its rank.

    The table is reduced to the distinct values of each feature before anything is
    sorted. The last window ranks one row per feature.
    """
    aucs = roc_auc(to_long(wide, state), credit.LABEL, "value", ["feature"])
    strength = F.round(F.abs(col("auc") * 2 - 1), STRENGTH_DECIMALS)
    order = Window.orderBy(col("strength").desc_nulls_last(), col("feature").cast("binary"))
    return (aucs.select("feature", "auc", strength.alias("strength"))
            .withColumn("rank", F.row_number().over(order)))


def feature_correlations(wide: DataFrame, state: FeatureState) -> DataFrame:
    """Pearson correlation of every pair of features, null where one of them never varies.

    MLlib sums the products of all pairs in the tasks; one number per pair reaches the driver,
    as the number of features is set by the table's columns. Whether a feature varies is read from
    its extremes, not from a variance that rounding may keep above 0.
    """
    ends = wide.agg(*[F.struct(F.min(col(f.column)), F.max(col(f.column))).alias(f"e{i}") for i, f in enumerate(state.features)]).first()
    varying = [f for i, f in enumerate(state.features) if ends[i][0] != ends[i][1]]
    place = {f.feature: i for i, f in enumerate(varying)}
    matrix = None
    if varying:
        vectors = VectorAssembler(inputCols=[f"x{i}" for i in range(len(varying))], outputCol="x").transform(
            wide.select(*[col(f.column).alias(f"x{i}") for i, f in enumerate(varying)])).select("x")
        matrix = Correlation.corr(vectors, "x").first()[0].toArray()

    def pair(a: str, b: str) -> tuple[str, str, float | None]:
        if a not in place or b not in place:
            return a, b, None
        value = min(1.0, max(-1.0, float(matrix[place[a], place[b]])))
        return a, b, round(value, CORRELATION_DECIMALS) + 0.0

    names = sorted(state.names, key=lambda n: n.encode())
    return wide.sparkSession.createDataFrame([pair(a, b) for a, b in combinations(names, 2)],
                                             "feature_a string, feature_b string, correlation double")


def feature_correlations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each pair of prepared features says the same thing."""
    t = CreditTables(spark, data_dir)
    wide, state = prepare_features(t.application, t.bureau, t.bureau_balance, t.previous)
    return feature_correlations(store(wide, "features"), state)


def feature_relevance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared features from the one that separates defaulters best to the one that says least."""
    t = CreditTables(spark, data_dir)
    return feature_relevance(*prepare_features(t.application, t.bureau, t.bureau_balance, t.previous))
