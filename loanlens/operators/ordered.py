"""Exact order statistics and running totals that stay distributed.

Spark's exact ``median`` / ``percentile`` keep every distinct value of a group
in one buffer, and a window without ``partitionBy`` sorts all rows in one task.
Both break when one column or one class holds billions of values. The helpers
here get exact answers with ordinary shuffles instead:

1. Reduce the rows to distinct ``(group, value)`` pairs with their counts (or
   sums of weight columns); this aggregate combines map-side.
2. Range-partition those pairs on ``(group, value)``. Each resulting partition
   is a contiguous run of the sort order, so its id is an ordered bucket.
   Sampled range bounds only affect balance, never the result. The bucketed
   table is checkpointed once, because the steps below read it twice and a
   second range sampling could cut the buckets differently.
3. Take running sums inside each bucket with a window partitioned by bucket.
4. Add, per bucket, the totals of all earlier buckets of the same group. That
   table has at most one row per (bucket, group) and is broadcast.

Callers that read the running totals in several branches can store them
once more, so that the windows do not run again in every branch.
"""

from __future__ import annotations

from typing import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlens.functions.columns import col
from loanlens.session import reliable_checkpoint

BUCKET = "_bucket"


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets:
        return buckets
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def ordered_buckets(distinct: DataFrame, groups: Sequence[str], value: str,
                    buckets: int | None = None) -> DataFrame:
    """Range-partition rows on ``(groups, value)`` and store them with their bucket id.

    Buckets are contiguous runs of the sort order. The table is checkpointed,
    so every later reader sees the same cut even if the range bounds would be
    sampled differently on a second run.
    """
    order = [col(g) for g in groups] + [col(value)]
    return reliable_checkpoint(
        distinct.repartitionByRange(_bucket_count(distinct, buckets), *order)
        .withColumn(BUCKET, F.spark_partition_id()))


def select_ranks(distinct: DataFrame, group: str, value: str, weight: str,
                 ranks: Callable[[object, int], dict], buckets: int | None = None,
                 extra_sums: dict | None = None):
    """Values at given zero-based ranks per group, found bucket by bucket.

    ``distinct`` holds one row per ``(group, value)`` with a count ``weight``.
    One small job collects each bucket's total per group; the driver locates
    the bucket of every wanted rank; a second job sorts only those buckets.
    ``ranks(group, n)`` returns ``{tag: rank}`` for a group of ``n`` rows. Returns
    ``(per_group, picked, stored)``: per group its total ``n``, distinct count
    and any ``extra_sums`` (name -> Column summed per bucket); per group the
    value at each tag; and the stored bucketed table for further passes.
    """
    ranged = ordered_buckets(distinct.where(col(value).isNotNull()), [group], value, buckets)
    extra_sums = extra_sums or {}
    rows = ranged.groupBy(BUCKET, group).agg(
        F.sum(col(weight)).alias("_t"), F.count(F.lit(1)).alias("_d"),
        *[F.sum(e).alias(k) for k, e in extra_sums.items()]).collect()
    per_group: dict = {}
    spans: dict = {}
    for r in sorted(rows, key=lambda r: (r[group], r[BUCKET])):
        g = r[group]
        acc = per_group.setdefault(g, {"n": 0, "distinct": 0, **{k: 0.0 for k in extra_sums}})
        spans.setdefault(g, []).append((r[BUCKET], acc["n"], r["_t"]))
        acc["n"] += r["_t"]
        acc["distinct"] += r["_d"]
        for k in extra_sums:
            acc[k] += r[k] or 0.0
    wanted = []
    for g, acc in per_group.items():
        for tag, rank in ranks(g, acc["n"]).items():
            for b, start, total in spans[g]:
                if start <= rank < start + total:
                    wanted.append((b, g, rank - start, tag))
                    break
    picked: dict = {}
    if wanted:
        spark = distinct.sparkSession
        gtype = distinct.schema[group].dataType.simpleString()
        targets = spark.createDataFrame(wanted, f"{BUCKET} int, `{group}` {gtype}, _r long, _tag string")
        inside = Window.partitionBy(BUCKET, group).orderBy(col(value)) \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        local = (ranged.join(F.broadcast(targets.select(BUCKET, group).distinct()), [BUCKET, group], "left_semi")
                 .withColumn("_cum", F.sum(col(weight)).over(inside)))
        hits = local.join(F.broadcast(targets), [BUCKET, group]).where(
            (col("_cum") - col(weight) <= col("_r")) & (col("_r") < col("_cum")))
        for r in hits.select(group, "_tag", value).collect():
            picked.setdefault(r[group], {})[r["_tag"]] = r[value]
    return per_group, picked, ranged


def cumulative_totals(df: DataFrame, groups: Sequence[str], value: str,
                      weights: Sequence[str] | None = None, buckets: int | None = None,
                      with_previous: bool = False, pre_aggregated: bool = False,
                      store: bool = False, keep_bucket: bool = False) -> DataFrame:
    """Running totals per distinct value, in ascending value order within each group.

    Returns one row per distinct non-null ``(groups..., value)`` with, for each
    weight ``w`` (or a row count ``rows`` when no weights are given), ``w`` (its
    total at this value) and ``cum_w`` (the total over values <= this one).
    With ``with_previous`` it also returns ``prev_w``: the weight total at the
    next smaller value of the same group (null for the smallest).

    Group columns must not be null; rows with a null value are ignored. With
    ``pre_aggregated`` the input already holds one row per ``(groups, value)``
    with its weight columns, and the first aggregation is skipped. With
    ``store`` the result is checkpointed too, for callers that read it in
    several branches of one plan. With ``keep_bucket`` the ordered bucket of each
    row stays as column ``BUCKET``, for :func:`number_from_top`.
    """
    groups = list(groups)
    names = list(weights) if weights else ["rows"]
    aggs = ([F.sum(col(w)).alias(w) for w in names] if weights
            else [F.count(F.lit(1)).alias("rows")])
    distinct = df.where(col(value).isNotNull())
    if not pre_aggregated:
        distinct = distinct.groupBy(*[col(g) for g in groups], col(value)).agg(*aggs)
    ranged = ordered_buckets(distinct, groups, value, buckets)

    part = [BUCKET] + groups
    inside = Window.partitionBy(*part).orderBy(col(value))
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = [F.sum(col(w)).over(running).alias(f"_local_{w}") for w in names]
    if with_previous:
        local += [F.lag(col(w)).over(inside).alias(f"_lag_{w}") for w in names]
    locals_ = ranged.select(*[col(c) for c in ranged.columns], *local)

    totals = ranged.groupBy(*[col(c) for c in part]).agg(
        *[F.sum(col(w)).alias(f"_total_{w}") for w in names],
        *([F.max_by(col(w), col(value)).alias(f"_last_{w}") for w in names] if with_previous else []))
    earlier = (Window.partitionBy(*[col(g) for g in groups]) if groups else Window) \
        .orderBy(col(BUCKET))
    before = earlier.rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *[col(c) for c in part],
        *[F.coalesce(F.sum(col(f"_total_{w}")).over(before), F.lit(0)).alias(f"_offset_{w}")
          for w in names],
        *([F.lag(col(f"_last_{w}")).over(earlier).alias(f"_carry_{w}") for w in names]
          if with_previous else []))

    joined = locals_.join(offsets, on=part, how="inner")
    out = [col(g) for g in groups] + [col(value)] + [col(w) for w in names]
    out += [(col(f"_local_{w}") + col(f"_offset_{w}")).alias(f"cum_{w}") for w in names]
    if with_previous:
        out += [F.coalesce(col(f"_lag_{w}"), col(f"_carry_{w}")).alias(f"prev_{w}") for w in names]
    result = joined.select(*out, *([col(BUCKET)] if keep_bucket else []))
    return reliable_checkpoint(result) if store else result


def number_from_top(df: DataFrame, value: str, name: str) -> DataFrame:
    """``df`` with its rows numbered in ``name`` from the largest ``value`` (1) down.

    ``df`` holds rows of :func:`cumulative_totals` with their ordered bucket, so
    each bucket is numbered on its own and shifted by the rows in higher buckets.
    """
    higher = Window.orderBy(col(BUCKET).desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (df.groupBy(BUCKET).agg(F.count(F.lit(1)).alias("_rows"))
               .select(BUCKET, F.coalesce(F.sum("_rows").over(higher), F.lit(0)).alias("_above")))
    inside = Window.partitionBy(BUCKET).orderBy(col(value).desc())
    return (df.withColumn(name, F.row_number().over(inside)).join(offsets, BUCKET)
            .withColumn(name, col(name) + col("_above")).drop("_above", BUCKET))


def number_in_order(df: DataFrame, group: str, order: Sequence[Column], name: str, buckets: int | None = None) -> DataFrame:
    """``df`` with the rows of each group numbered from 1 in ``name``, in the given order.

    Each ordered bucket is numbered on its own and shifted by the group's rows in
    earlier buckets, so a group with very many rows is not sorted in one task.
    """
    ranged = reliable_checkpoint(df.repartitionByRange(_bucket_count(df, buckets), col(group), *order)
                                 .withColumn(BUCKET, F.spark_partition_id()))
    earlier = Window.partitionBy(col(group)).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(BUCKET, group).agg(F.count(F.lit(1)).alias("_rows"))
               .select(BUCKET, group, F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    inside = Window.partitionBy(BUCKET, group).orderBy(*order)
    return (ranged.withColumn(name, F.row_number().over(inside)).join(F.broadcast(offsets), [BUCKET, group])
            .withColumn(name, col(name) + col("_before")).select(*df.columns, name))


def values_at_ranks(cum: DataFrame, groups: Sequence[str], value: str,
                    targets: DataFrame, rank: str = "rank") -> DataFrame:
    """The value at each zero-based ``rank`` of ``targets`` (one row per target).

    ``cum`` is the output of :func:`cumulative_totals` without weights. The
    targets table is small (a few ranks per group) and is broadcast; every
    distinct value is compared only with the targets of its own group.
    """
    groups = list(groups)
    cond = [(F.col(f"c.`{g}`") == F.col(f"t.`{g}`")) for g in groups]
    cond += [F.col("c.cum_rows") - F.col("c.rows") <= F.col(f"t.`{rank}`"),
             F.col(f"t.`{rank}`") < F.col("c.cum_rows")]
    joined = cum.alias("c").join(F.broadcast(targets.alias("t")), on=cond, how="inner")
    keep = [F.col(f"t.`{c}`") for c in targets.columns]
    return joined.select(*keep, F.col(f"c.`{value}`").alias(value))


def group_quantiles(df: DataFrame, groups: Sequence[str], value: str,
                    probabilities: Sequence[float], buckets: int | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation (position ``p * (n - 1)``).

    One row per group: ``n`` (non-null values), then ``q0, q1, ...`` in the
    order of ``probabilities``. The median is ``probabilities=[0.5]``; for an
    even count it is the mean of the two middle values.
    """
    groups = list(groups)
    cum = cumulative_totals(df, groups, value, buckets=buckets, store=True)
    counts = cum.groupBy(*[col(g) for g in groups]).agg(F.sum("rows").alias("n"))
    rows = []
    for i, p in enumerate(probabilities):
        pos = (col("n") - 1) * F.lit(float(p))
        rows.append(counts.select(*[col(g) for g in groups], col("n"), F.lit(i).alias("q"),
                                  F.floor(pos).cast("long").alias("rank"),
                                  (pos - F.floor(pos)).alias("frac"), F.lit("lo").alias("end")))
        rows.append(counts.select(*[col(g) for g in groups], col("n"), F.lit(i).alias("q"),
                                  F.ceil(pos).cast("long").alias("rank"),
                                  (pos - F.floor(pos)).alias("frac"), F.lit("hi").alias("end")))
    targets = rows[0]
    for r in rows[1:]:
        targets = targets.unionByName(r)
    picked = values_at_ranks(cum, groups, value, targets)
    per_q = (picked.groupBy(*[col(g) for g in groups], "n", "q", "frac")
             .agg(F.max(F.when(col("end") == "lo", col(value).cast("double"))).alias("lo"),
                  F.max(F.when(col("end") == "hi", col(value).cast("double"))).alias("hi"))
             .select(*[col(g) for g in groups], "n", "q",
                     (col("lo") + (col("hi") - col("lo")) * col("frac")).alias("qv")))
    wide = per_q.groupBy(*[col(g) for g in groups], "n").pivot("q", list(range(len(probabilities)))) \
        .agg(F.first("qv"))
    return wide.select(*[col(g) for g in groups], "n",
                       *[col(str(i)).alias(f"q{i}") for i in range(len(probabilities))])
