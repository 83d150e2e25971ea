"""Overlaps and runs against SQL and against day-by-day and month-by-month counts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from loanlens.operators import timelines
from loanlens.plans import history


def test_peaks_equal_a_count_of_every_day(spark):
    draw = random.Random(1)
    rows = [(1, -100, -50.0, 10.0), (1, -50, -10.0, 20.0), (1, -9, None, 50.0), (2, 5, 4.0, 9.0), (3, None, None, 1.0),
            (4, 0, float("nan"), float("nan")), (4, 3, 3.5, None), (5, 0, 1e300, 2.0)]
    rows += [(10 + draw.randrange(20), draw.randrange(30), draw.choice([None, float(draw.randrange(40))]),
              draw.choice([None, 1.5, 20.0, -3.0])) for _ in range(200)]
    got = {r[0]: tuple(r)[1:] for r in timelines.peak_overlap(
        spark.createDataFrame(rows, "id long, a long, b double, amount double"), "id", "a", "b", "amount").collect()}
    assert got[1] == (2, -50, 50.0) and got[2] == got[3] == (0, None, 0.0)
    for key in {r[0] for r in rows}:
        days = []
        for day in range(-101, 50):
            there = [r for r in rows if r[0] == key and r[1] is not None and r[1] <= day
                     and (r[2] is None or r[2] != r[2] or r[2] >= day)]
            days.append((len(there), -day, sum(r[3] for r in there if r[3] is not None and r[3] == r[3])))
        most, before, _ = max(days)
        assert got[key] == (most, -before if most else None, pytest.approx(max(0.0, *[d[2] for d in days]))), key


def test_runs_of_months(spark):
    rows = [(1, m, "1") for m in (-9, -8, -5, -4, -1)] + [(1, -8, "X"), (1, -8, "1"), (1, -3, "X"), (1, None, "5"), (2, 0, "C"), (3, None, "2")]
    got = timelines.spells(spark.createDataFrame(rows, "id long, m long, s string"), "id", "m", F.col("s").isin("1", "2", "5"))
    assert {tuple(r) for r in got.collect()} == {(1, 5, 3, 2, -5), (2, 0, 0, 0, None), (3, 0, 0, 0, None)}


def test_nothing_of_the_decision_day_counts(spark):
    prev = spark.createDataFrame([(1, 7, -400, "Refused"), (2, 7, -400, "Refused"), (3, 7, -100, "refused"), (4, 8, -1, None)],
                                 "SK_ID_PREV long, SK_ID_CURR long, DAYS_DECISION long, NAME_CONTRACT_STATUS string")
    bureau = spark.createDataFrame([(7, -900, -500.0, 10.0), (7, -400, -450.0, None), (7, -300, -100.0, 5.0), (7, -300, None, 1.0)],
                                   "SK_ID_CURR long, DAYS_CREDIT long, DAYS_CREDIT_ENDDATE double, AMT_CREDIT_SUM double")
    got = {r["SK_ID_PREV"]: tuple(r)[4:] for r in history.history_at_decision(prev, bureau).collect()}
    assert got == {1: (1, 10.0, 0, 500, 0, 0), 2: (1, 10.0, 0, 500, 0, 0), 3: (4, 16.0, 2, 200, 2, 2), 4: (0, 0.0, 0, None, 0, 0)}
