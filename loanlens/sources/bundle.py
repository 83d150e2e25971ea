"""The model bundle: an ordered list of features with scaling statistics,
coefficients and the intercept, kept as a small table between jobs.

A bundle has one row per model feature, so it is collected to the driver once
when a job starts and turned into a literal scoring expression; scoring itself
is a projection that runs in every task without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.columns import balanced_sum, col, sigmoid

SCHEMA = ("position long, feature string, scaled boolean, mean double, std double, "
          "coefficient double, intercept double")


@dataclass(frozen=True)
class BundleFeature:
    position: int
    feature: str
    scaled: bool
    mean: float | None
    std: float | None
    coefficient: float


@dataclass(frozen=True)
class ModelBundle:
    features: tuple
    intercept: float

    @staticmethod
    def from_frame(df: DataFrame) -> "ModelBundle":
        """Read a bundle table (one row per feature); the order is ``position``."""
        rows = sorted(df.select("position", "feature", "scaled", "mean", "std", "coefficient", "intercept")
                      .collect(), key=lambda r: r.position)
        if not rows:
            raise ValueError("the model bundle has no features")
        intercepts = {r.intercept for r in rows}
        if len(intercepts) != 1:
            raise ValueError("the model bundle holds more than one intercept")
        feats = tuple(BundleFeature(int(r.position), r.feature, bool(r.scaled), r.mean, r.std, float(r.coefficient))
                      for r in rows)
        return ModelBundle(feats, float(rows[0].intercept))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "ModelBundle":
        return ModelBundle.from_frame(spark.read.parquet(path))

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(f.position, f.feature, f.scaled, f.mean, f.std, f.coefficient, self.intercept)
                for f in self.features]
        return spark.createDataFrame(rows, SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        self.to_frame(spark).coalesce(1).write.mode("errorifexists").parquet(path)

    @property
    def names(self) -> list[str]:
        return [f.feature for f in self.features]

    @property
    def scaled_count(self) -> int:
        return sum(1 for f in self.features if f.scaled)

    def scaled_input(self, f: BundleFeature, value: Column) -> Column:
        v = value.cast("double")
        return (v - F.lit(float(f.mean))) / F.lit(float(f.std)) if f.scaled else v

    def linear(self, value_of: Callable[[str], Column]) -> Column:
        """``intercept + sum(coefficient * x)``; x is standardised where scaled."""
        terms = [F.lit(f.coefficient) * self.scaled_input(f, value_of(f.feature)) for f in self.features]
        return F.lit(self.intercept) + balanced_sum(terms)

    def probability(self, value_of: Callable[[str], Column] = col) -> Column:
        """P(default) = 1 / (1 + exp(-z))."""
        return sigmoid(self.linear(value_of))
