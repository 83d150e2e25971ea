"""Refreshed credit features against features over all rows at once. All rows are made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from loanlens import credit
from loanlens.operators.rollup import bureau_features
from loanlens.plans.refresh import deliver_credits

CREDITS = ("SK_ID_BUREAU long, SK_ID_CURR long, DAYS_CREDIT long, AMT_CREDIT_SUM_DEBT double, AMT_CREDIT_SUM double, "
           "CREDIT_TYPE string, CREDIT_ACTIVE string")
BALANCES = "SK_ID_BUREAU long, MONTHS_BALANCE long, STATUS string"


def test_three_deliveries(spark, tmp_path):
    draw = random.Random(2)
    credits = [(k, draw.randrange(25), -draw.randrange(900), draw.choice([None, 0.0, 12.5]), draw.choice([None, 100.0]),
                draw.choice(["Car", "car", None]), draw.choice(["Active", None])) for k in range(80)]
    balances = [(draw.randrange(100), draw.choice([None, 0, -1, -2]), "0") for _ in range(300)]
    # credits 60 to 79 come last, but some of their balances before; 80 to 99 never come
    parts = [(credits[:50], balances[:150]), ([], balances[150:160]), (credits[50:], balances[160:])]
    folders = []
    for number, (new_credits, new_balances) in enumerate(parts):
        out = str(tmp_path / f"delivery-{number}")
        got = deliver_credits(spark.createDataFrame(new_credits, CREDITS), spark.createDataFrame(new_balances, BALANCES), out, folders)
        folders.append(out)
        all_credits = [c for p in parts[:number + 1] for c in p[0]]
        all_balances = [b for p in parts[:number + 1] for b in p[1]]
        expected = bureau_features(spark.createDataFrame(all_credits, CREDITS), spark.createDataFrame(all_balances, BALANCES))
        rows = {r[credit.APP_KEY]: r for r in got.collect()}
        assert got.columns == [*expected.columns, "refreshed"]
        assert {k: tuple(r)[:-1] for k, r in rows.items()} == {r[credit.APP_KEY]: tuple(r) for r in expected.collect()}
        touched = {c[1] for c in new_credits} | {c[1] for c in all_credits if c[0] in {b[0] for b in new_balances}}
        assert {k for k, r in rows.items() if r["refreshed"]} == touched
        assert number != 1 or 0 < len(touched) < len(rows)


def test_other_applicants_keep_their_stored_row(spark, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    credits = [(1, 1, -50, 1.0, 2.0, "Car", "Active"), (2, 2, -60, 1.0, 2.0, "Car", "Active")]
    none = spark.createDataFrame([], BALANCES)
    deliver_credits(spark.createDataFrame(credits, CREDITS), none, first)
    # a stored row that differs from what the credits give shows whether it was computed again
    marked = spark.read.parquet(f"{first}/features").withColumn("BUREAU_CREDIT_COUNT", F.lit(77).cast("long"))
    marked.write.parquet(str(tmp_path / "marked" / "features"))
    for name in ("credits", "balance_sizes"):
        spark.read.parquet(f"{first}/{name}").write.parquet(str(tmp_path / "marked" / name))
    got = deliver_credits(spark.createDataFrame([(3, 2, -1, None, None, None, None)], CREDITS), none, second, [str(tmp_path / "marked")])
    assert {r["SK_ID_CURR"]: (r["BUREAU_CREDIT_COUNT"], r["refreshed"]) for r in got.collect()} == {1: (77, False), 2: (2, True)}
