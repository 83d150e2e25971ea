"""Profiling jobs against plain SQL, plus hand-sized cases."""

from __future__ import annotations

import pytest
from loanlens.operators import profile as P
from loanlens.operators.ordered import group_quantiles
from loanlens.plans import profiling as J

CASES = [
    (J.key_cardinality_job, J.KEY_CARDINALITY_SQL, ["table_name", "key_column"], {}),
    (J.class_distribution_job, J.CLASS_DISTRIBUTION_SQL, ["TARGET"], {}),
    (J.fanout_summary_job, J.FANOUT_SUMMARY_SQL, ["child_table"], {}),
    (J.target_rate_by_education_job, J.TARGET_RATE_BY_EDUCATION_SQL, ["NAME_EDUCATION_TYPE"], {}),
    (J.sentinel_prevalence_job, J.SENTINEL_PREVALENCE_SQL, None, {}),
    (J.target_rate_by_sentinel_job, J.TARGET_RATE_BY_SENTINEL_SQL, ["flag"], {}),
    (J.sentinel_applicants_job, J.SENTINEL_APPLICANTS_SQL, ["SK_ID_CURR"], {}),
    (J.ext_source_density_job, J.EXT_SOURCE_DENSITY_SQL, ["TARGET", "i"], {"rel": 1e-7}),
]


def test_fanout_quartiles_hand_case(spark):
    df = spark.createDataFrame([("t", v) for v in (1, 2, 3, 10)], "g string, v long")
    r = group_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], buckets=3).collect()[0]
    assert (r.q0, r.q1, r.q2) == (1.75, 2.5, 4.75)


def test_quantiles_independent_of_bucket_count(spark):
    rows = [("a", (i * 37) % 101) for i in range(500)] + [("b", i % 7) for i in range(333)]
    df = spark.createDataFrame(rows, "g string, v long")
    results = [sorted(tuple(r) for r in group_quantiles(df, ["g"], "v", [0.1, 0.5, 0.9], buckets=b).collect())
               for b in (1, 2, 7, 31)]
    assert all(r == results[0] for r in results)


def test_target_rate_exact_levels(spark):
    df = spark.createDataFrame(
        [("Higher education", 1), ("Higher education ", 0), ("higher education", 1), (None, 1),
         ("Higher education", 0)], "NAME_EDUCATION_TYPE string, TARGET int")
    rows = {r.NAME_EDUCATION_TYPE: r for r in P.target_rate_by_level(df, "NAME_EDUCATION_TYPE", "TARGET").collect()}
    assert set(rows) == {"Higher education", "Higher education ", "higher education"}
    assert rows["Higher education"].default_rate == 0.5 and rows["higher education"].rank == 1


def test_density_integrates_to_one(spark, sf001):
    import numpy as np
    pdf = J.ext_source_density_job(spark, sf001).toPandas()
    for _, g in pdf.groupby("TARGET"):
        g = g.sort_values("i")
        assert abs(np.trapezoid(g.density, g.x) - 1.0) < 1e-3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_null_profile_matches_pandas(spark, request, folder):
    import pandas as pd
    data_dir = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{data_dir}/application.parquet")
    got = {r.column_name: (r.nulls, r.pct) for r in J.null_profile_job(spark, data_dir).collect()}
    assert set(got) == set(raw.columns)
    for c in raw.columns:
        n = int(raw[c].isna().sum())
        assert got[c][0] == n and abs(got[c][1] - n * 100.0 / len(raw)) < 1e-9
    top = J.top_missing_columns_job(spark, data_dir).orderBy("rank").collect()
    expected = sorted([(-got[c][1], c) for c in got if got[c][1] > 0])[:20]
    assert [(r.column_name, r.rank) for r in top] == [(c, i + 1) for i, (_, c) in enumerate(expected)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_target_rate_by_category_matches_pandas(spark, request, folder):
    import pandas as pd
    data_dir = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{data_dir}/application.parquet")
    got = J.target_rate_by_category_job(spark, data_dir).toPandas()
    strings = [c for c in raw.columns if raw[c].dtype == object]
    expected = []
    for c in strings:
        g = raw.dropna(subset=[c]).groupby(c).TARGET.agg(["count", "mean"]).reset_index()
        g = g.sort_values(c, key=lambda s: s.map(lambda v: v.encode())).sort_values("mean", ascending=False,
                                                                                  kind="stable")
        for rank, row in enumerate(g.itertuples(index=False), start=1):
            expected.append((c, row[0], row[1], row[2], rank))
    rows = sorted((r.column_name, r.level, r.applicants, r.default_rate, r.rank) for r in got.itertuples())
    assert len(rows) == len(expected)
    for a, e in zip(rows, sorted(expected)):
        assert a[:3] == e[:3] and abs(a[3] - e[3]) < 1e-12 and a[4] == e[4], (a, e)
