"""The full feature preparation against a pandas brute force of the same steps."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from loanlens.plans import preparation as J
from loanlens.session import new_work_dir

SENTINEL = 365243


def brute_force(data_dir: str):
    app = pd.read_parquet(f"{data_dir}/application.parquet")
    bureau = pd.read_parquet(f"{data_dir}/bureau.parquet")
    bb = pd.read_parquet(f"{data_dir}/bureau_balance.parquet")
    prev = pd.read_parquet(f"{data_dir}/previous_application.parquet")
    a = app.copy()
    days = a.DAYS_EMPLOYED.astype("float64")
    a["DAYS_EMPLOYED"] = days.where(days != SENTINEL)
    a["DAYS_EMPLOYED_ANOM"] = (days == SENTINEL).astype(int)
    a["YEARS_EMPLOYED"] = a.DAYS_EMPLOYED / -365
    inc = a.AMT_INCOME_TOTAL.where(a.AMT_INCOME_TOTAL != 0)
    fam = a.CNT_FAM_MEMBERS.where(a.CNT_FAM_MEMBERS != 0)
    a["CREDIT_INCOME_RATIO"] = a.AMT_CREDIT / inc
    a["ANNUITY_INCOME_RATIO"] = a.AMT_ANNUITY / inc
    a["CREDIT_PER_PERSON"] = a.AMT_CREDIT / fam
    for k in (1, 2, 3):
        c = f"EXT_SOURCE_{k}"
        a[f"{c}_IS_NULL"] = a[c].isna().astype(int)
        a[c] = a[c].fillna(a[c].median())
    sizes = bb.groupby("SK_ID_BUREAU").size().rename("BB_SIZE")
    b = bureau.join(sizes, on="SK_ID_BUREAU")
    g = b.groupby("SK_ID_CURR")
    bf = pd.DataFrame({
        "BUREAU_DAYS_CREDIT_MIN": g.DAYS_CREDIT.min(), "BUREAU_DAYS_CREDIT_MAX": g.DAYS_CREDIT.max(),
        "BUREAU_DAYS_CREDIT_MEAN": g.DAYS_CREDIT.mean(), "BUREAU_DAYS_CREDIT_SUM": g.DAYS_CREDIT.sum(),
        "BUREAU_AMT_CREDIT_SUM_DEBT_SUM": g.AMT_CREDIT_SUM_DEBT.sum(),
        "BUREAU_AMT_CREDIT_SUM_DEBT_MEAN": g.AMT_CREDIT_SUM_DEBT.mean(),
        "BUREAU_AMT_CREDIT_SUM_SUM": g.AMT_CREDIT_SUM.sum(), "BUREAU_AMT_CREDIT_SUM_MEAN": g.AMT_CREDIT_SUM.mean(),
        "BUREAU_BB_SIZE_MEAN": g.BB_SIZE.mean(), "BUREAU_BB_SIZE_SUM": g.BB_SIZE.sum(),
        "BUREAU_CREDIT_TYPE_NUNIQUE": g.CREDIT_TYPE.nunique(), "BUREAU_CREDIT_ACTIVE_COUNT": g.CREDIT_ACTIVE.count(),
        "BUREAU_CREDIT_COUNT": g.size()})
    p = prev.copy()
    for lv in ("Approved", "Refused", "Canceled"):
        p[f"NAME_CONTRACT_STATUS_{lv}"] = (p.NAME_CONTRACT_STATUS == lv).astype(int)
    g = p.groupby("SK_ID_CURR")
    pf = pd.DataFrame({
        "PREV_AMT_ANNUITY_MEAN": g.AMT_ANNUITY.mean(), "PREV_AMT_ANNUITY_MIN": g.AMT_ANNUITY.min(),
        "PREV_AMT_ANNUITY_MAX": g.AMT_ANNUITY.max(), "PREV_AMT_APPLICATION_MEAN": g.AMT_APPLICATION.mean(),
        "PREV_AMT_APPLICATION_MIN": g.AMT_APPLICATION.min(), "PREV_AMT_APPLICATION_MAX": g.AMT_APPLICATION.max(),
        "PREV_AMT_APPLICATION_SUM": g.AMT_APPLICATION.sum(), "PREV_DAYS_DECISION_MIN": g.DAYS_DECISION.min(),
        "PREV_DAYS_DECISION_MAX": g.DAYS_DECISION.max(), "PREV_DAYS_DECISION_MEAN": g.DAYS_DECISION.mean(),
        **{f"PREV_NAME_CONTRACT_STATUS_{lv}_SUM": g[f"NAME_CONTRACT_STATUS_{lv}"].sum()
           for lv in ("Approved", "Refused", "Canceled")},
        "PREV_CNT_PAYMENT_MEAN": g.CNT_PAYMENT.mean(), "PREV_CNT_PAYMENT_SUM": g.CNT_PAYMENT.sum(),
        "PREV_COUNT": g.size()})
    df = a.merge(bf, left_on="SK_ID_CURR", right_index=True, how="left")
    df = df.merge(pf, left_on="SK_ID_CURR", right_index=True, how="left")
    strings = [c for c in df.columns if df[c].dtype == object]
    flags = []
    for c in strings:
        for lv in sorted(df[c].dropna().unique(), key=lambda s: s.encode()):
            flags.append((f"{c}_{lv}", (df[c] == lv).astype(float)))
    df = pd.concat([df.drop(columns=strings), pd.DataFrame(dict(flags), index=df.index)], axis=1)
    feats = [c for c in df.columns if c not in ("SK_ID_CURR", "TARGET")]
    kept = [c for c in feats if df[c].isna().sum() / len(df) <= 0.65]
    out, state = {}, []
    for c in kept:
        v = df[c].astype(float)
        m = v.median()
        v = v.fillna(m)
        scaled = v.nunique() > 50
        mean, std = (v.mean(), v.std(ddof=0) or 1.0) if scaled else (None, None)
        out[c] = (v - mean) / std if scaled else v
        state.append((c, m, scaled, mean, std))
    return pd.DataFrame(out).set_index(df.SK_ID_CURR), state


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feature_table_matches_pandas(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exp, exp_state = brute_force(data_dir)
    stored, state = J.prepare_feature_table(spark, data_dir, new_work_dir(spark, "feature-test"))
    assert [f.feature for f in state.features] == [s[0] for s in exp_state]
    for f, (name, m, scaled, mean, std) in zip(state.features, exp_state):
        assert f.scaled == scaled, name
        assert math.isclose(f.fill_value, m, rel_tol=1e-12, abs_tol=1e-12), name
        if scaled:
            assert math.isclose(f.mean, mean, rel_tol=1e-9) and math.isclose(f.std, std, rel_tol=1e-9), name
    long = J.to_long(stored, state).toPandas()
    got = long.pivot(index="SK_ID_CURR", columns="feature", values="value")[exp.columns].sort_index()
    assert np.allclose(got.to_numpy(), exp.sort_index().to_numpy(), rtol=1e-9, atol=1e-9)
