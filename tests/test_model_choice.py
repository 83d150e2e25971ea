"""Correlations of features against NumPy, and the choice between three models."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from loanlens.plans import challenge, preparation, relevance, training


@pytest.fixture(scope="module")
def features(spark, sf001):
    t = preparation.CreditTables(spark, sf001)
    wide, state = preparation.prepare_features(t.application, t.bureau, t.bureau_balance, t.previous)
    return preparation.store(wide, "features"), state


def test_correlations(spark, features):
    wide, state = features
    table = wide.toPandas()
    found = relevance.feature_correlations(wide, state).toPandas()
    n = len(state.features)
    assert len(found) == n * (n - 1) // 2 and (found.feature_a.map(str.encode) < found.feature_b.map(str.encode)).all()
    values = {f.feature: table[f.column].to_numpy() for f in state.features}
    constant = {k for k, v in values.items() if v.min() == v.max()}
    with np.errstate(invalid="ignore"):
        expected = pd.DataFrame(np.corrcoef(np.stack(list(values.values()))), list(values), list(values))
    for r in found.itertuples():
        if {r.feature_a, r.feature_b} & constant:
            assert pd.isna(r.correlation)
        else:
            assert r.correlation == pytest.approx(expected.loc[r.feature_a, r.feature_b], abs=1.1e-6)
    pair = found[(found.feature_a == "DAYS_EMPLOYED") & (found.feature_b == "YEARS_EMPLOYED")]
    assert pair.correlation.tolist() == [-1.0]


def test_correlations_without_rows_or_variation(spark, features):
    wide, state = features
    for rows in (wide.limit(0), wide.limit(1)):
        assert relevance.feature_correlations(rows, state).where("correlation is not null").count() == 0


def test_champion_has_the_largest_auc(spark, sf001, features, tmp_path):
    wide, state = features
    frozen = challenge.score_applicants(challenge.CreditTables(spark, sf001))
    rows = challenge.compare_models(frozen, wide, state, str(tmp_path / "models")).toPandas()
    held_out = training.split_applicants(wide).where("side = 'test'").select("SK_ID_CURR").toPandas()
    assert set(rows.SK_ID_CURR) == set(held_out.SK_ID_CURR) and rows.champion.nunique() == 1
    aucs = {}
    for model in challenge.MODELS:
        scores = rows[f"{model}_score"]
        assert scores.between(0, 1).all()
        bad, good = scores[rows.TARGET == 1].to_numpy()[:, None], scores[rows.TARGET == 0].to_numpy()
        aucs[model] = (bad > good).mean() + (bad == good).mean() / 2
    saved = {r["model"]: (r["auc"], r["champion"]) for r in spark.read.parquet(str(tmp_path / "models" / "champion")).collect()}
    assert saved == {m: (pytest.approx(a), m == rows.champion[0]) for m, a in aucs.items()}
    assert aucs[rows.champion[0]] == max(aucs.values())
    assert training.ModelBundle.load(spark, str(tmp_path / "models" / "retrained" / "bundle")).names == state.names


def test_challenger_does_not_follow_its_trees_again_at_every_depth(features, monkeypatch):
    monkeypatch.setattr(challenge, "TREES", 3)
    wide, state = features
    forest = challenge.fit_challenger(wide, state).stages[-1]
    assert forest.getCacheNodeIds() and forest.getNumTrees == 3
