"""Feature preparation: hand-sized cases and brute-force checks with pandas."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from loanlens.operators import preprocess as PP
from loanlens.plans import preparation as J

NUMERIC = ["AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "REGION_POPULATION_RELATIVE",
           "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "CNT_CHILDREN",
           "CNT_FAM_MEMBERS", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "COMMONAREA_AVG",
           "LANDAREA_AVG", "YEARS_BUILD_AVG"]


def test_median_profile_hand_cases(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (10, 10.0), (None, None)], "a long, b double")
    prof = {r.column_name: r for r in PP.numeric_profile(df, ["a", "b"], buckets=3).collect()}
    assert prof["a"].median == 2.5 and prof["a"].values == 4 and prof["a"].nulls == 1
    filled = PP.median_impute(df, {"a": 2.5}).collect()
    assert sorted(r.a for r in filled) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_new_fill_value_counts_as_distinct(spark):
    rows = [(float(v),) for v in range(1, 51)]
    df1 = spark.createDataFrame(rows, "x double")
    df2 = spark.createDataFrame(rows + [(None,)], "x double")
    assert PP.numeric_profile(df1, ["x"]).collect()[0].filled_distinct == 50
    p2 = PP.numeric_profile(df2, ["x"]).collect()[0]
    assert p2.median == 25.5 and p2.filled_distinct == 51


def test_scaler_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x double")
    p = PP.numeric_profile(df, ["x"]).collect()[0]
    assert p.mean == 4.0 and math.isclose(p.std, 3.5355339059327378)


def test_one_hot_levels_and_nulls(spark):
    df = spark.createDataFrame([("b",), ("a",), (None,)], "c string")
    levels = PP.collect_levels(df, ["c"])
    assert levels == {"c": ["a", "b"]}
    rows = PP.one_hot_encode(df, levels).collect()
    assert [(r.c_a, r.c_b) for r in rows] == [(0, 1), (1, 0), (0, 0)]


def test_sparse_threshold(spark):
    rows = [(None if i < 13 else 1.0, None if i < 14 else 1.0) for i in range(20)]
    df = spark.createDataFrame(rows, "a double, b double")
    shares = {r.column_name: r.null_share for r in PP.null_shares(df, ["a", "b"]).collect()}
    assert shares["a"] == 0.65 and not shares["a"] > 0.65 and shares["b"] > 0.65


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_column_statistics_match_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{data_dir}/application.parquet")
    med = {r.column_name: r for r in J.median_fill_values_job(spark, data_dir).collect()}
    cont = {r.column_name: r for r in J.continuous_columns_job(spark, data_dir).collect()}
    stats = {r.column_name: r for r in J.scaler_stats_job(spark, data_dir).collect()}
    assert set(med) == set(NUMERIC)
    for c in NUMERIC:
        s = raw[c].astype("float64")
        m = s.median()
        assert med[c].values == s.notna().sum()
        assert (math.isnan(m) and med[c].median is None) or math.isclose(med[c].median, m)
        filled = s.fillna(m)
        assert cont[c].distinct_values == filled.nunique()
        assert cont[c].scaled == (filled.nunique() > 50)
        if cont[c].scaled:
            sd = filled.std(ddof=0) or 1.0
            assert math.isclose(stats[c].mean, filled.mean(), rel_tol=1e-9)
            assert math.isclose(stats[c].std, sd, rel_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clean_application_matches_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{data_dir}/application.parquet").set_index("SK_ID_CURR")
    got = J.clean_application_job(spark, data_dir).toPandas().set_index("SK_ID_CURR")
    assert len(got) == len(raw)
    anom = (raw.DAYS_EMPLOYED == 365243).astype(int)
    assert (got.DAYS_EMPLOYED_ANOM == anom.loc[got.index]).all()
    for k in (1, 2, 3):
        c = f"EXT_SOURCE_{k}"
        assert (got[c + "_IS_NULL"] == raw[c].isna().astype(int).loc[got.index]).all()
        assert np.allclose(got[c], raw[c].fillna(raw[c].median()).loc[got.index])
    inc = raw.AMT_INCOME_TOTAL.where(raw.AMT_INCOME_TOTAL != 0)
    ratio = (raw.AMT_CREDIT / inc).loc[got.index]
    assert np.allclose(got.CREDIT_INCOME_RATIO.astype(float), ratio, equal_nan=True)


def test_export_csv_round_trip(spark, sf001):
    back = J.export_feature_csv_job(spark, sf001).toPandas().set_index("SK_ID_CURR").sort_index()
    clean = J.clean_application_job(spark, sf001).toPandas().set_index("SK_ID_CURR").sort_index()
    assert list(back.columns) == list(clean.columns)
    for c in clean.columns:
        a, b = back[c].astype("float64"), clean[c].astype("float64")
        assert ((a == b) | (a.isna() & b.isna())).all(), c


def test_one_hot_levels_positions(spark, sf001):
    rows = J.one_hot_levels_job(spark, sf001).orderBy("position").collect()
    assert [r.position for r in rows] == list(range(len(rows)))
    raw = pd.read_parquet(f"{sf001}/application.parquet")
    strings = [c for c in raw.columns if raw[c].dtype == object]
    expected = [(c, lv) for c in strings for lv in sorted(raw[c].dropna().unique(), key=lambda s: s.encode())]
    assert [(r.column_name, r.level) for r in rows] == expected
    assert all(r.flag_column == f"{r.column_name}_{r.level}" for r in rows)


SQL_CASES = [
    (J.employment_sentinel_cleaning_job, J.EMPLOYMENT_SENTINEL_CLEANING_SQL),
    (J.ratio_features_job, J.RATIO_FEATURES_SQL),
    (J.missing_indicators_job, J.MISSING_INDICATORS_SQL),
    (J.clean_application_job, J.CLEAN_APPLICATION_SQL),
]


@pytest.mark.parametrize("ones", range(1, 9))
def test_flag_statistics_equal_a_profile(spark, ones):
    df = spark.createDataFrame([(int(k < ones),) for k in range(8)], "x int")
    expected = PP.numeric_profile(df, ["x"]).collect()[0].asDict()
    got = PP.flag_profile(8, ones)
    assert {k: pytest.approx(expected[k]) for k in got} == got
