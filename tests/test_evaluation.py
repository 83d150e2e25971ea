"""Scoring with the stored model and its evaluation, against pandas and NumPy."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from loanlens.operators import metrics as M
from loanlens.plans import evaluation as J

SENTINEL = 365243


def brute_force_scores(data_dir: str) -> pd.DataFrame:
    app = pd.read_parquet(f"{data_dir}/application.parquet")
    bureau = pd.read_parquet(f"{data_dir}/bureau.parquet")
    prev = pd.read_parquet(f"{data_dir}/previous_application.parquet")
    model = pd.read_parquet(f"{data_dir}/risk_model.parquet").sort_values("position")
    x = pd.DataFrame({"SK_ID_CURR": app.SK_ID_CURR, "TARGET": app.TARGET})
    days = app.DAYS_EMPLOYED.astype("float64")
    x["DAYS_EMPLOYED_ANOM"] = (days == SENTINEL).astype(float)
    x["DAYS_EMPLOYED"] = days.where(days != SENTINEL)
    inc = app.AMT_INCOME_TOTAL.where(app.AMT_INCOME_TOTAL != 0)
    x["CREDIT_INCOME_RATIO"] = app.AMT_CREDIT / inc
    for k in (1, 2, 3):
        c = f"EXT_SOURCE_{k}"
        x[c + "_IS_NULL"] = app[c].isna().astype(float)
        x[c] = app[c].fillna(app[c].median())
    x["DAYS_BIRTH"] = app.DAYS_BIRTH.astype(float)
    x["AMT_ANNUITY"] = app.AMT_ANNUITY
    x["NAME_EDUCATION_TYPE_Higher education"] = (app.NAME_EDUCATION_TYPE == "Higher education").astype(float)
    x["BUREAU_CREDIT_COUNT"] = app.SK_ID_CURR.map(bureau.groupby("SK_ID_CURR").size()).astype(float)
    refused = (prev.NAME_CONTRACT_STATUS == "Refused").groupby(prev.SK_ID_CURR).sum()
    x["PREV_NAME_CONTRACT_STATUS_Refused_SUM"] = app.SK_ID_CURR.map(refused).astype(float)
    z = np.full(len(x), model.intercept.iloc[0])
    for _, f in model.iterrows():
        v = x[f.feature].astype(float)
        v = v.fillna(v.median())
        if f.scaled:
            v = (v - f["mean"]) / f["std"]
        z = z + f.coefficient * v.to_numpy()
    x["score"] = 1 / (1 + np.exp(-z))
    return x[["SK_ID_CURR", "TARGET", "score"]]


def exact_auc(labels, scores):
    pos = scores[labels == 1]
    neg = scores[labels != 1]
    if len(pos) == 0 or len(neg) == 0:
        return None
    wins = sum((p > neg).sum() + 0.5 * (p == neg).sum() for p in pos)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scores_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = J.score_applicants_job(spark, data_dir).toPandas().set_index("SK_ID_CURR").sort_index()
    exp = brute_force_scores(data_dir).set_index("SK_ID_CURR").sort_index()
    assert len(got) == len(exp)
    assert np.allclose(got.score, exp.score, rtol=1e-9, atol=1e-12)
    auc = J.roc_auc_job(spark, data_dir).collect()[0]
    assert math.isclose(auc.auc, exact_auc(exp.TARGET.to_numpy(), exp.score.to_numpy()), rel_tol=1e-12)
    approx = J.approx_roc_auc_job(spark, data_dir).collect()[0]
    assert abs(approx.auc - auc.auc) <= 0.005 and approx.positives == auc.positives


def test_bundle_roundtrip_scores_unchanged(spark, sf001):
    a = J.model_bundle_roundtrip_job(spark, sf001).toPandas().set_index("SK_ID_CURR").sort_index()
    b = J.score_applicants_job(spark, sf001).toPandas().set_index("SK_ID_CURR").sort_index()
    assert np.array_equal(a.score.to_numpy(), b.score.to_numpy())


@pytest.fixture()
def scored(spark):
    # positives at 0.9, 0.8, 0.7, 0.3 and negatives at 0.5, 0.3, 0.25, 0.2, 0.1, 0.05
    rows = [(1, 0.9), (1, 0.8), (1, 0.7), (1, 0.3), (0, 0.5), (0, 0.3), (0, 0.25), (0, 0.2), (0, 0.1), (0, 0.05)]
    return spark.createDataFrame(rows, "TARGET int, score double")


def test_hand_metrics(spark, scored):
    cm = {(r.actual, r.predicted): r.applicants for r in M.confusion_matrix(scored, "TARGET", "score", 0.3).collect()}
    assert cm == {(0, 0): 4, (0, 1): 2, (1, 0): 0, (1, 1): 4}
    rp = M.recall_precision(scored, "TARGET", "score", 0.3).collect()[0]
    assert rp.recall == 1.0 and math.isclose(rp.precision, 2 / 3)
    assert M.roc_auc(scored, "TARGET", "score").collect()[0].auc == 0.9375
    curve = sorted((r.idx, r.threshold, r.fpr, r.tpr) for r in M.roc_curve(scored, "TARGET", "score").collect())
    expected = [(math.inf, 0, 0), (0.9, 0, 1), (0.7, 0, 3), (0.5, 1, 3), (0.3, 2, 4), (0.05, 6, 4)]
    assert [(t, round(f * 6), round(p * 4)) for _, t, f, p in curve] == expected
    assert [i for i, *_ in curve] == list(range(6))


def test_policies(spark, scored):
    from pyspark.sql import functions as F
    ev = scored.select(M.evaluation_decision(F.col("score")).alias("d")).groupBy("d").count().collect()
    assert {r.d: r["count"] for r in ev} == {"RECHAZAR": 8, "APROBAR": 2}
    sv = scored.select(M.serving_decision(F.col("score")).alias("d")).groupBy("d").count().collect()
    assert {r.d: r["count"] for r in sv} == {"APROBAR": 6, "RECHAZAR": 4}
    swapped = scored.select(M.evaluation_decision(F.col("score"), 0.5, 0.3).alias("d")).groupBy("d").count()
    assert {r.d: r["count"] for r in swapped.collect()} == {"RECHAZAR": 4, "REVISIÓN MANUAL": 2, "APROBAR": 4}


def test_auc_by_group_and_sweep(spark, sf001):
    exp = brute_force_scores(sf001)
    app = pd.read_parquet(f"{sf001}/application.parquet")[["SK_ID_CURR", "NAME_EDUCATION_TYPE"]]
    exp = exp.merge(app, on="SK_ID_CURR")
    got = {r.NAME_EDUCATION_TYPE: r for r in J.roc_auc_by_education_job(spark, sf001).collect()}
    for level, g in exp.dropna(subset=["NAME_EDUCATION_TYPE"]).groupby("NAME_EDUCATION_TYPE"):
        a = exact_auc(g.TARGET.to_numpy(), g.score.to_numpy())
        assert (a is None and got[level].auc is None) or math.isclose(got[level].auc, a, rel_tol=1e-12)
    sweep = {r.threshold: r for r in J.threshold_sweep_job(spark, sf001).collect()}
    assert sorted(sweep) == [round(0.05 * k, 2) for k in range(1, 20)]
    r = sweep[0.3]
    assert r.tp == int(((exp.score >= 0.3) & (exp.TARGET == 1)).sum())
    assert r.fp == int(((exp.score >= 0.3) & (exp.TARGET != 1)).sum())
    ev = {x.metric: x.value for x in J.evaluate_model_job(spark, sf001).collect()}
    assert ev["tp"] == r.tp and ev["share_revision"] == 0.0


def test_model_input_projection_and_scaling(spark, odd):
    app = pd.read_parquet(f"{odd}/application.parquet").set_index("SK_ID_CURR")
    model = pd.read_parquet(f"{odd}/risk_model.parquet")
    in_app = model[model.feature.isin(app.columns)]
    long = J.select_model_features_job(spark, odd).toPandas()
    assert len(long) == len(app) * len(in_app)
    for r in long.sample(200, random_state=1).itertuples():
        raw = app.loc[r.SK_ID_CURR, r.feature]
        assert (pd.isna(raw) and pd.isna(r.value)) or float(raw) == r.value
        assert r.position == int(model.set_index("feature").position[r.feature])
    scaled = J.scale_model_inputs_job(spark, odd).toPandas().set_index("SK_ID_CURR").sort_index()
    for f in in_app[in_app.scaled].itertuples():
        exp = (app[f.feature].astype(float) - f.mean) / f.std
        assert np.allclose(scaled[f.feature], exp.loc[scaled.index], equal_nan=True)
