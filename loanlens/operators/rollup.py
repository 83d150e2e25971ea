"""Keyed rollups of one-to-many child tables, and the joins that attach them.

A rollup reduces a child table to one row per key with one ``groupBy().agg()``.
Every aggregate used here (min, max, sum, avg, count, count_if) has a map-side
partial form, so a hot key that holds a large share of the rows costs one
partial row per map task in the shuffle, not one row per input row. The one
distinct count is planned by Spark as a two-level aggregate keyed by (key,
value) first, which also spreads a hot key.

Null rules follow the feature definitions: ``size`` counts all rows, ``count``
counts non-null values, ``nunique`` counts distinct non-null values, ``sum`` is
0 when every value is null, and mean/min/max skip nulls (null when none remain).
"""

from __future__ import annotations

from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col, equals_flag


def aggregate_expr(column: str | None, function: str) -> Column:
    """One rollup aggregate by name."""
    if function == "size":
        return F.count(F.lit(1))
    c = col(column)
    if function == "min":
        return F.min(c)
    if function == "max":
        return F.max(c)
    if function == "mean":
        return F.avg(c)
    if function == "sum":
        return F.sum(c)
    if function == "count":
        return F.count(c)
    if function == "nunique":
        return F.count_distinct(c)
    raise ValueError(f"unknown rollup function {function!r}")


def rollup(df: DataFrame, key: str, spec: Sequence[tuple[str, Sequence[str]]], prefix: str,
           count_name: str | None = None) -> DataFrame:
    """Reduce ``df`` to one row per non-null ``key``.

    ``spec`` lists ``(column, functions)`` in output order; outputs are named
    ``{prefix}_{column}_{FUNCTION}``. A ``count_name`` adds the row count.
    Sums over only nulls are 0, as the feature definitions require.
    """
    aggs: list[Column] = []
    sums: list[str] = []
    for column, functions in spec:
        for function in functions:
            name = f"{prefix}_{column}_{function.upper()}"
            aggs.append(aggregate_expr(column, function).alias(name))
            if function == "sum":
                sums.append(name)
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.where(col(key).isNotNull()).groupBy(col(key)).agg(*aggs)
    if sums:
        out = out.select(*[
            F.coalesce(col(c.name), F.lit(0).cast(c.dataType)).alias(c.name) if c.name in sums
            else col(c.name) for c in out.schema.fields])
    return out


def balance_rollup(balance: DataFrame, key: str = credit.BUREAU_KEY,
                   month: str = "MONTHS_BALANCE") -> DataFrame:
    """Per credit: earliest and latest non-null balance month and the row count.

    ``BB_SIZE`` counts every row of the credit, duplicates and null months
    included.
    """
    return (balance.where(col(key).isNotNull())
            .groupBy(col(key))
            .agg(F.min(col(month)).alias("BB_MONTHS_MIN"),
                 F.max(col(month)).alias("BB_MONTHS_MAX"),
                 F.count(F.lit(1)).alias("BB_SIZE")))


def join_balance(bureau: DataFrame, rollup_df: DataFrame, key: str = credit.BUREAU_KEY) -> DataFrame:
    """Attach the balance rollup to each credit; a credit without history gets nulls.

    The rollup is unique per key, so the left join keeps the credit count.
    """
    return bureau.join(rollup_df, on=key, how="left")


def credit_with_balance(bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Each credit with its balance-history summary (nulls when it has none)."""
    return join_balance(
        bureau.select(credit.BUREAU_KEY, credit.APP_KEY),
        balance_rollup(balance))


def bureau_features(bureau: DataFrame, balance: DataFrame,
                    spec=credit.BUREAU_SPEC) -> DataFrame:
    """Two-level rollup month -> credit -> applicant: 13 credit-history features.

    One row per distinct applicant key in ``bureau``. Balance rows of credits
    absent from ``bureau`` drop out in the left join.
    """
    needs_balance = any(column.startswith("BB_") for column, _ in spec)
    credits = bureau
    if needs_balance:
        sizes = balance_rollup(balance).select(credit.BUREAU_KEY, "BB_SIZE")
        credits = join_balance(bureau, sizes)
    return rollup(credits, credit.APP_KEY, spec, credit.BUREAU_PREFIX, credit.BUREAU_COUNT)


def status_indicators(df: DataFrame, column: str, levels: Iterable[str]) -> list[Column]:
    """0/1 indicator per exact level, named ``{column}_{level}``; null gives 0."""
    return [equals_flag(col(column), level).alias(f"{column}_{level}") for level in levels]


def previous_features(prev: DataFrame, spec=credit.PREV_SPEC) -> DataFrame:
    """One-level rollup of earlier applications: 16 features per applicant.

    Status counts are sums of exact-match indicators, so a level that never
    occurs still yields a column of zeros.
    """
    levels = [column[len(credit.PREV_STATUS_COLUMN) + 1:] for column, _ in spec
              if column.startswith(credit.PREV_STATUS_COLUMN + "_")]
    wanted = {column for column, _ in spec if not column.startswith(credit.PREV_STATUS_COLUMN + "_")}
    base = prev.select(credit.APP_KEY, *[col(c) for c in sorted(wanted)],
                       *status_indicators(prev, credit.PREV_STATUS_COLUMN, levels))
    return rollup(base, credit.APP_KEY, spec, credit.PREV_PREFIX, credit.PREV_COUNT)


def previous_status_counts(prev: DataFrame, levels=credit.PREV_STATUS_LEVELS) -> DataFrame:
    """Per applicant: exact-match counts of each status level and all rows."""
    spec = tuple((f"{credit.PREV_STATUS_COLUMN}_{level}", ("sum",)) for level in levels)
    return previous_features(prev, spec)


def group_sizes(df: DataFrame, key: str, name: str = "rows") -> DataFrame:
    """Child rows per parent key; parents without children do not appear."""
    return df.where(col(key).isNotNull()).groupBy(col(key)).agg(F.count(F.lit(1)).alias(name))


def attach(parent: DataFrame, features: DataFrame, key: str = credit.APP_KEY) -> DataFrame:
    """Left-join a per-key feature table to its parent, keeping the parent's rows.

    The feature table is unique per key, so the join keeps the row count; a
    parent without children gets nulls in every feature, counts included.
    Adaptive execution picks broadcast or sort-merge at run time, since both
    sides grow with the data.
    """
    return parent.join(features, on=key, how="left")
