"""Fitted column transforms: null shares, exact medians, distinct counts,
standard scaling and one-hot encoding.

Per-column statistics are computed in long form: the wide table is unpivoted to
``(column_name, value)`` and grouped once by ``(column_name, value)``. That one
distinct-value table yields, for every column together, the null count, the
number of distinct values, the exact median (via the distributed running sums
of :mod:`loanlens.operators.ordered`) and the moments needed for scaling. The
job count therefore does not grow with the number of columns, and no column's
values ever sit in a single aggregation buffer.

Fitting returns small per-column tables (one row per column or per category
level); applying a fit is a single projection with literal statistics.
"""

from __future__ import annotations

import math
from typing import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlens.functions.columns import col, equals_flag, is_float_type, is_numeric_type, is_string_type
from loanlens.operators.ordered import select_ranks

NAME = "column_name"
VALUE = "value"


def numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_numeric_type(f.dataType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields if is_string_type(f.dataType) and f.name not in skip]


def long_values(df: DataFrame, columns: Sequence[str], as_double: bool = True) -> DataFrame:
    """Unpivot ``columns`` to rows ``(column_name, value)``; NaN becomes null."""
    types = {f.name: f.dataType for f in df.schema.fields}

    def prep(c: str) -> Column:
        v = col(c)
        if is_float_type(types[c]):
            v = F.when(~F.isnan(v), v)
        return (v.cast("double") if as_double else v).alias(c)

    narrow = df.select(*[prep(c) for c in columns])
    return narrow.unpivot([], [col(c) for c in columns], NAME, VALUE)


def null_shares(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per column: ``rows``, ``nulls`` (null or NaN) and ``null_share`` (0 to 1).

    One aggregate over the table counts every column at once.
    """
    types = {f.name: f.dataType for f in df.schema.fields}

    def is_missing(c: str) -> Column:
        v = col(c)
        return (v.isNull() | F.isnan(v)) if is_float_type(types[c]) else v.isNull()

    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count_if(is_missing(c)).alias(f"_n{i}") for i, c in enumerate(columns)])
    pairs = [F.struct(F.lit(c).alias(NAME), col(f"_n{i}").alias("nulls")) for i, c in enumerate(columns)]
    return (counts.select(col("_rows").alias("rows"), F.explode(F.array(*pairs)).alias("p"))
            .select(F.col("p." + NAME).alias(NAME), "rows", F.col("p.nulls").alias("nulls"))
            .withColumn("null_share", F.try_divide(col("nulls").cast("double"), col("rows").cast("double"))))


PROFILE_SCHEMA = (f"{NAME} string, rows long, values long, nulls long, distinct long, median double, "
                  "filled_distinct long, mean double, std double")


def numeric_profile(df: DataFrame, columns: Sequence[str], buckets: int | None = None,
                    moments: bool = True) -> DataFrame:
    """Exact per-column statistics of numeric ``columns`` (NaN counts as null).

    One row per column with: ``rows``; ``values`` (non-null) and ``nulls``;
    ``distinct`` (distinct non-null values); ``median`` (exact, mean of the two
    middle values for an even count; null with no value); ``filled_distinct``
    (distinct values after filling nulls with the median, which adds one value
    when the median is new); ``mean`` and ``std`` (population deviation) of the
    median-filled column (null unless ``moments``).

    The input's distinct ``(column, value)`` counts are range-bucketed and stored.
    Small jobs over that stored table then give the per-bucket totals, the two
    middle values (sorting only the buckets that hold them) and, with
    ``moments``, the centred second moments. Only one row per column and
    bucket reaches the driver.
    """
    spark = df.sparkSession
    present = (long_values(df, columns).where(col(VALUE).isNotNull())
               .groupBy(NAME, VALUE).agg(F.count(F.lit(1)).alias("rows")))

    def middle(_column: str, n: int) -> dict:
        return {"lo": (n - 1) // 2, "hi": n // 2} if n else {}

    sums, mids, stored = select_ranks(present, NAME, VALUE, "rows", middle, buckets,
                                      {"s1": col(VALUE) * col("rows")})
    rows_total = df.count()
    stats = {}
    for c in columns:
        r = sums.get(c)
        n = r["n"] if r else 0
        nulls = rows_total - n
        if not n:
            stats[c] = [c, rows_total, 0, nulls, 0, None, 0, None, None]
            continue
        lo, hi = mids[c]["lo"], mids[c]["hi"]
        median = (lo + hi) / 2
        new = nulls > 0 and lo != hi and median not in (lo, hi)
        mean = (r["s1"] + nulls * median) / rows_total if moments else None
        stats[c] = [c, rows_total, n, nulls, r["distinct"], median, r["distinct"] + int(new), mean, None]
    means = [(c, v[7]) for c, v in stats.items() if v[7] is not None]
    if moments and means:
        mdf = spark.createDataFrame(means, f"{NAME} string, mean double")
        for r in (stored.join(F.broadcast(mdf), NAME).groupBy(NAME)
                  .agg(F.sum(col("rows") * F.pow(col(VALUE) - col("mean"), 2)).alias("ss")).collect()):
            v = stats[r[NAME]]
            v[8] = math.sqrt((r["ss"] + v[3] * (v[5] - v[7]) ** 2) / rows_total)
    return spark.createDataFrame([tuple(stats[c]) for c in columns], PROFILE_SCHEMA)


def exact_medians(df: DataFrame, columns: Sequence[str], buckets: int | None = None) -> dict[str, float | None]:
    """Exact median per column, collected (one value per column)."""
    prof = numeric_profile(df, columns, buckets, moments=False).select(NAME, "median").collect()
    found = {r[NAME]: r["median"] for r in prof}
    return {c: found.get(c) for c in columns}


def median_impute(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Fill nulls (and NaN) of the given columns with their medians, as double.

    Integer columns are cast to double first, so a fractional median is kept.
    Columns whose median is None stay as they are.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in df.schema.fields:
        m = medians.get(f.name, "absent")
        if m == "absent" or m is None:
            out.append(col(f.name))
            continue
        v = col(f.name)
        if is_float_type(types[f.name]):
            v = F.when(~F.isnan(v), v)
        out.append(F.coalesce(v.cast("double"), F.lit(float(m))).alias(f.name))
    return df.select(*out)


def category_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per ``(column_name, level)`` of string columns; nulls form no level."""
    long = df.select(*[col(c) for c in columns]).unpivot([], [col(c) for c in columns], NAME, "level")
    return (long.where(col("level").isNotNull())
            .groupBy(NAME, "level").agg(F.count(F.lit(1)).alias("rows")))


def flag_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def level_counts(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, int]]:
    """Rows per distinct level of each string column, levels in byte order, collected.

    Each level becomes a column, so leave free-text columns out of ``columns``.
    Levels are exact text: ``Higher education`` and ``higher education`` are
    two levels (callers that select flags by name must rename them first, see
    :func:`loanlens.plans.preparation.slotted`).
    """
    counts: dict[str, dict[str, int]] = {c: {} for c in columns}
    if columns:
        for r in sorted(category_levels(df, columns).collect(), key=lambda r: r["level"].encode("utf-8")):
            counts[r[NAME]][r["level"]] = r["rows"]
    return counts


def collect_levels(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """The levels of :func:`level_counts` alone."""
    return {c: list(counts) for c, counts in level_counts(df, columns).items()}


def flag_profile(rows: int, ones: int) -> dict:
    """The statistics of :func:`numeric_profile` for a 0/1 column without nulls."""
    share = ones / rows
    median = sum(r >= rows - ones for r in ((rows - 1) // 2, rows // 2)) / 2
    return {"rows": rows, "nulls": 0, "median": median, "filled_distinct": len({0, ones, rows}) - 1,
            "mean": share, "std": math.sqrt(share * (1 - share))}


def one_hot_encode(df: DataFrame, levels: Mapping[str, Iterable[str]]) -> DataFrame:
    """Replace each encoded string column by 0/1 flags ``{column}_{level}``.

    Flags go after all other columns, by column then level; a null or an
    unseen level gives all zeros.
    """
    keep = [col(f.name) for f in df.schema.fields if f.name not in levels]
    flags = [equals_flag(col(c), lv).alias(flag_name(c, lv)) for c in levels for lv in levels[c]]
    return df.select(*keep, *flags)
