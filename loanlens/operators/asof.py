"""What was on record before a moment: running totals over another table's earlier rows.

A join of every question with every earlier record would grow with the product of
both sides for a key that has many of each. Here questions and records become rows of
one timeline per key, reduced to one row per key and day before the running totals
are taken, so a key costs as many rows as it has different days.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import col


def totals_before(events: DataFrame, key: str, day: str, sums: Mapping[str, Column], latest: str | None = None) -> DataFrame:
    """Per key and day of ``events``, the sums over all rows of earlier days.

    ``sums`` maps output names to the value that a row adds from its day on. With
    ``latest`` that column gets the last earlier day with a row whose first sum
    is not 0. Rows without a day are ignored.
    """
    names = list(sums)
    per_day = events.where(col(day).isNotNull()).groupBy(col(key), col(day)).agg(*[F.sum(v).alias(n) for n, v in sums.items()])
    before = Window.partitionBy(col(key)).orderBy(col(day)).rowsBetween(Window.unboundedPreceding, -1)
    out = [F.coalesce(F.sum(col(n)).over(before), F.lit(0)).alias(n) for n in names]
    if latest:
        out.append(F.max(F.when(col(names[0]) != 0, col(day))).over(before).alias(latest))
    return per_day.select(col(key), col(day), *out)
