"""Compare two samples of the same values, many features at once.

Both samples are reduced to one row per feature and distinct value with a count
per sample. Running totals over those rows give each sample's share at or below a
value, and from it the distance and the medians of every feature in one pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import col
from loanlens.operators.ordered import cumulative_totals

SIDES = ("first", "second")


def usable(value: Column) -> Column:
    """The value, or null if it is NaN or infinite."""
    return F.when(F.abs(value) < F.lit(float("inf")), value)


def compare_samples(first: DataFrame, second: DataFrame, features: list[str]) -> DataFrame:
    """Per feature, the missing share and exact median of each sample, and their distance.

    ``first`` and ``second`` hold numeric columns named as in ``features``. Null, NaN and
    infinite values are missing. The distance is the largest difference between the two
    samples' shares of values at or below any number (Kolmogorov-Smirnov). A sample
    without rows has a null share, one without values a null median and distance.
    """
    def long(sample: DataFrame, side: int) -> DataFrame:
        values = sample.select(*[usable(col(f).cast("double")).alias(f) for f in features])
        return values.unpivot([], [col(f) for f in features], "feature", "value").select(
            "feature", "value", *[F.lit(int(k == side)).cast("long").alias(name) for k, name in enumerate(SIDES)])

    counted = (long(first, 0).unionByName(long(second, 1)).groupBy("feature", "value")
               .agg(*[F.sum(s).alias(s) for s in SIDES]))
    cum = cumulative_totals(counted, ["feature"], "value", weights=SIDES, pre_aggregated=True)
    totals = counted.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_rows") for s in SIDES],
        *[F.coalesce(F.sum(F.when(col("value").isNotNull(), col(s))), F.lit(0)).alias(f"{s}_values") for s in SIDES])

    def middle(side: str) -> Column:
        n, below, here = col(f"{side}_values"), col(f"cum_{side}") - col(side), col(f"cum_{side}")
        low, high = [F.max(F.when((below <= rank) & (rank < here), col("value")))
                     for rank in (F.floor((n - 1) / 2), F.floor(n / 2))]
        return (low + high) / 2

    share = [F.try_divide(col(f"cum_{s}").cast("double"), col(f"{s}_values")) for s in SIDES]
    found = (cum.join(F.broadcast(totals), "feature").groupBy("feature")
             .agg(*[middle(s).alias(f"{s}_median") for s in SIDES], F.max(F.abs(share[0] - share[1])).alias("distance")))
    names = first.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    return names.join(totals, "feature", "left").join(found, "feature", "left").select(
        "feature", *[F.try_divide((col(f"{s}_rows") - col(f"{s}_values")).cast("double"), col(f"{s}_rows")).alias(f"{s}_missing")
                     for s in SIDES], *[f"{s}_median" for s in SIDES], "distance")
