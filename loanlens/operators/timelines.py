"""What was going on at the same time, and for how long without a break.

Rows are first reduced to one per key and day (or month), which combines
map-side. A window then reads a key's days in order, so a key with a large
share of all rows costs as many rows as it has different days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import col, nan_to_null

#: An end day from here on never comes.
NEVER = 1e15


def peak_overlap(df: DataFrame, key: str, start: str, end: str, amount: str) -> DataFrame:
    """Per key: the most rows open on one day (``peak_rows``), the first such day
    (``peak_day``) and the largest total ``amount`` open on one day (``peak_amount``).

    A row is open on the whole days from ``start`` to ``end``, both included,
    and for ever without an end. A row without a start, or that ends before it
    starts, is never open. A missing amount counts as 0. Every key of ``df`` has
    a row; if nothing was ever open it has 0, null and 0.
    """
    last = F.floor(nan_to_null(col(end).cast("double")))
    is_open = col(start).isNotNull() & F.coalesce(last >= col(start), F.lit(True))
    value = F.coalesce(nan_to_null(col(amount).cast("double")), F.lit(0.0))

    def change(day: Column, rows: int) -> Column:
        return F.struct(day.cast("long").alias("day"), F.lit(rows).cast("long").alias("rows"), (value * rows).alias("amount"))

    closes = F.when(last < NEVER, change(last + 1, -1))
    changes = F.when(is_open, F.array(change(col(start), 1), closes)).otherwise(F.array(change(F.lit(0), 0)))
    per_day = (df.select(col(key), F.explode(changes).alias("c")).where("c is not null")
               .groupBy(col(key), F.col("c.day").alias("day"))
               .agg(F.sum("c.rows").alias("rows"), F.sum("c.amount").alias("amount")))
    so_far = Window.partitionBy(col(key)).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = per_day.select(col(key), "day", F.sum("rows").over(so_far).alias("rows"), F.sum("amount").over(so_far).alias("amount"))
    peaks = running.groupBy(col(key)).agg(F.max(F.struct("rows", (-F.col("day")).alias("before"))).alias("most"),
                                          F.max("amount").alias("amount"))
    return peaks.select(col(key), F.col("most.rows").alias("peak_rows"),
                        F.when(F.col("most.rows") > 0, -F.col("most.before")).alias("peak_day"),
                        F.greatest("amount", F.lit(0.0)).alias("peak_amount"))


def spells(df: DataFrame, key: str, month: str, is_hit: Column) -> DataFrame:
    """Per key: months with a hit (``months``), runs of such months (``spells``), the length of
    the longest run (``longest``) and its first month (``longest_from``, of equally long runs the latest).

    A month counts once however many rows it has; rows without a month are ignored.
    Every key of ``df`` has a row.
    """
    hit = F.coalesce(is_hit, F.lit(False)) & col(month).isNotNull()
    months = df.groupBy(col(key), col(month).alias("month")).agg(F.max(hit).alias("hit"))
    # hits come first, so within a run the month and the row number rise together
    number = F.row_number().over(Window.partitionBy(col(key)).orderBy(F.col("hit").desc(), "month"))
    runs = (months.select(col(key), "hit", "month", F.when(F.col("hit"), F.col("month") - number).alias("run"))
            .groupBy(col(key), "run").agg(F.count_if("hit").alias("length"), F.min("month").alias("first")))
    real = F.col("run").isNotNull()
    longest = F.max(F.when(real, F.struct("length", "first")))
    return runs.groupBy(col(key)).agg(
        F.sum("length").alias("months"), F.count_if(real).alias("spells"),
        F.coalesce(longest["length"], F.lit(0)).alias("longest"), longest["first"].alias("longest_from"))
