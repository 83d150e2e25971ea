"""Profiling aggregates: shapes of keys, class shares, missing values, fan-out,
default rates by segment, the employment sentinel and class densities.

Every operator is one or two aggregates whose output is bounded by the number
of columns, classes or category levels, never by the number of rows.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import col, equals_flag
from loanlens.operators.ordered import group_quantiles, number_in_order
from loanlens.operators.preprocess import NAME, null_shares


def key_cardinality(df: DataFrame, table_name: str, keys: Sequence[str]) -> DataFrame:
    """Row count and distinct non-null count of each key column of one table."""
    agg = df.agg(F.count(F.lit(1)).alias("rows"),
                 *[F.count_distinct(col(k)).alias(f"_k{i}") for i, k in enumerate(keys)])
    parts = [agg.select(F.lit(table_name).alias("table_name"), F.lit(k).alias("key_column"),
                        "rows", col(f"_k{i}").alias("distinct_keys")) for i, k in enumerate(keys)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_distribution(df: DataFrame, column: str, count_name: str = "rows") -> DataFrame:
    """Rows and percentage (0-100) per non-null value, ranked largest first.

    Ties rank by the smaller value. The ranking window runs over the grouped
    rows (one per class), not over the input.
    """
    counts = df.where(col(column).isNotNull()).groupBy(col(column)).agg(F.count(F.lit(1)).alias(count_name))
    total = F.sum(count_name).over(Window.partitionBy())
    order = Window.orderBy(F.desc(count_name), col(column))
    return counts.select(col(column), col(count_name),
                         (col(count_name) * 100.0 / total).alias("pct"),
                         F.row_number().over(order).alias("rank"))


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Nulls (NaN included) and their percentage (0-100) per column."""
    columns = list(columns) if columns is not None else df.columns
    return null_shares(df, columns).select(
        NAME, "nulls", (col("null_share") * 100.0).alias("pct"))


def top_missing_columns(profile: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` columns with the largest positive null percentage, ranked.

    ``profile`` is the output of :func:`null_profile` (one row per column).
    Ties rank by column name in byte order.
    """
    order = Window.orderBy(F.desc("pct"), col(NAME))
    return (profile.where(col("pct") > 0)
            .select(F.row_number().over(order).alias("rank"), NAME, "pct")
            .where(col("rank") <= k))


def fanout_summary(children: dict[str, DataFrame], key: str) -> DataFrame:
    """``describe`` of child rows per parent key, one row per child table.

    Quartiles interpolate linearly between sorted group sizes (position
    ``p * (n - 1)``); they come from the distributed exact order statistics.
    """
    sizes = None
    for name, df in children.items():
        part = (df.where(col(key).isNotNull()).groupBy(col(key)).agg(F.count(F.lit(1)).alias("size"))
                .select(F.lit(name).alias("child_table"), "size"))
        sizes = part if sizes is None else sizes.unionByName(part)
    moments = sizes.groupBy("child_table").agg(
        F.count(F.lit(1)).alias("groups"), F.avg("size").alias("mean"),
        F.stddev_samp("size").alias("std"), F.min("size").alias("min"), F.max("size").alias("max"))
    quart = group_quantiles(sizes, ["child_table"], "size", [0.25, 0.5, 0.75])
    return (moments.join(quart, "child_table", "left")
            .select("child_table", "groups", "mean", "std", "min",
                    col("q0").alias("q25"), col("q1").alias("q50"), col("q2").alias("q75"), "max"))


def approx_fanout_quartiles(children: dict[str, DataFrame], key: str, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of child rows per parent, with a bounded sketch.

    ``percentile_approx`` keeps a fixed-size sketch per table (rank error at
    most ``groups / accuracy``), merged map-side; min, max and the group
    count are exact.
    """
    sizes = None
    for name, df in children.items():
        part = (df.where(col(key).isNotNull()).groupBy(col(key)).agg(F.count(F.lit(1)).alias("size"))
                .select(F.lit(name).alias("child_table"), "size"))
        sizes = part if sizes is None else sizes.unionByName(part)
    q = F.percentile_approx("size", [0.25, 0.5, 0.75], accuracy)
    return (sizes.groupBy("child_table")
            .agg(F.count(F.lit(1)).alias("groups"), F.min("size").alias("min"), q.alias("q"),
                 F.max("size").alias("max"))
            .select("child_table", "groups", "min", col("q")[0].alias("q25"), col("q")[1].alias("q50"),
                    col("q")[2].alias("q75"), "max"))


def target_rate_by_category(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Applicants and mean label per (string column, exact level), ranked per column.

    Nulls form no group. The rank orders levels by rate descending, then level
    in byte order.
    """
    long = (df.select(col(label), *[col(c) for c in columns])
            .unpivot([label], [col(c) for c in columns], NAME, "level"))
    rates = (long.where(col("level").isNotNull()).groupBy(NAME, "level")
             .agg(F.count(F.lit(1)).alias("applicants"), F.avg(col(label)).alias("default_rate")))
    return number_in_order(rates, NAME, [F.desc("default_rate"), col("level")], "rank").withColumn("rank", col("rank").cast("int"))


def target_rate_by_level(df: DataFrame, column: str, label: str) -> DataFrame:
    """Applicants and default rate per exact level of one column, ranked riskiest first."""
    return (target_rate_by_category(df, [column], label)
            .select(col("level").alias(column), "applicants", "default_rate", "rank"))


def sentinel_prevalence(df: DataFrame, column: str, value) -> DataFrame:
    """Rows equal to the sentinel, all rows, and their percentage."""
    return (df.agg(F.count_if(col(column) == F.lit(value)).alias("sentinel_rows"),
                   F.count(F.lit(1)).alias("total_rows"))
            .withColumn("pct", F.try_divide(col("sentinel_rows") * 100.0, col("total_rows"))))


def target_rate_by_flag(df: DataFrame, column: str, value, label: str) -> DataFrame:
    """Applicants and default rate with the sentinel (flag 1) and without (flag 0)."""
    return (df.select(equals_flag(col(column), value).alias("flag"), col(label))
            .groupBy("flag").agg(F.count(F.lit(1)).alias("applicants"),
                                 F.avg(col(label)).alias("default_rate")))


def class_density(df: DataFrame, value: str, label: str, grid: int = 200, cut: float = 3.0) -> DataFrame:
    """Gaussian kernel density of ``value`` per class on an evenly spaced grid.

    Per class: bandwidth ``h = s * n^(-1/5)`` (Scott's rule with the sample
    deviation); the grid runs from ``min - cut*h`` to ``max + cut*h``. Values
    are first reduced to distinct values with counts, so the kernel sum costs
    ``grid`` evaluations per distinct value, and the grid (``grid`` rows per
    class) is broadcast. A class with fewer than two values or no spread gives
    no rows.
    """
    vals = df.where(col(value).isNotNull() & col(label).isNotNull()).select(
        col(label).alias("cls"), col(value).cast("double").alias("v"))
    stats = (vals.groupBy("cls").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"),
                                     F.min("v").alias("lo"), F.max("v").alias("hi"))
             .where((col("n") >= 2) & (col("s") > 0))
             .withColumn("h", col("s") * F.pow(col("n").cast("double"), F.lit(-0.2))))
    points = (stats.select("cls", "n", "h",
                           (col("lo") - cut * col("h")).alias("x0"),
                           ((col("hi") - col("lo") + 2 * cut * col("h")) / (grid - 1)).alias("dx"),
                           F.explode(F.sequence(F.lit(0), F.lit(grid - 1))).alias("i"))
              .withColumn("x", col("x0") + col("i") * col("dx")))
    distinct = vals.groupBy("cls", "v").agg(F.count(F.lit(1)).alias("c"))
    norm = math.sqrt(2 * math.pi)
    kernels = (distinct.join(F.broadcast(points), "cls")
               .select("cls", "i", "x", "n", "h",
                       (col("c") * F.exp(-0.5 * F.pow((col("x") - col("v")) / col("h"), 2))).alias("k")))
    return (kernels.groupBy("cls", "i", "x", "n", "h").agg(F.sum("k").alias("ksum"))
            .select(col("cls").alias(label), col("i").cast("int").alias("i"), "x",
                    (col("ksum") / (col("n") * col("h") * F.lit(norm))).alias("density")))
