"""Results of jobs that summarise or reshape others, value by value."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from loanlens.operators.model import split_quotas
from loanlens.plans import evaluation, preparation, training

EVALUATION = ((0.20, "RECHAZAR"), (0.30, "REVISIÓN MANUAL"), (-1.0, "APROBAR"))


def decided(score: float) -> tuple[str, str]:
    """Evaluation and serving decision."""
    serving_decision = "APROBAR" if score <= 0.30 else "REVISIÓN MANUAL" if score < 0.50 else "RECHAZAR"
    return next(name for cut, name in EVALUATION if score >= cut), serving_decision


def test_decision_tables(spark, sf001):
    scores = evaluation.score_applicants_job(spark, sf001).toPandas().score
    pairs = pd.Series([decided(s) for s in scores]).value_counts()
    cross = {(r[0], r[1]): r["applicants"] for r in evaluation.policy_disagreement_job(spark, sf001).collect()}
    assert cross == pairs.to_dict()
    shares = {r["decision"]: (r["applicants"], r["pct"]) for r in evaluation.decision_distribution_job(spark, sf001).collect()}
    counts = pd.Series([decided(s)[0] for s in scores]).value_counts()
    assert shares == {d: (n, pytest.approx(100 * n / len(scores))) for d, n in counts.items()}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_encoded_columns(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    app = pd.read_parquet(f"{data_dir}/application.parquet")
    strings = [c for c in app.columns if app[c].dtype == object or str(app[c].dtype).startswith("str")]
    levels = [(c, v) for c in strings for v in sorted(app[c].dropna().unique(), key=lambda v: v.encode())]
    rows = sorted(preparation.one_hot_levels_job(spark, data_dir).collect(), key=lambda r: r["position"])
    assert [tuple(r) for r in rows] == [(c, v, f"{c}_{v}", int((app[c] == v).sum()), k) for k, (c, v) in enumerate(levels)]
    encoded = preparation.one_hot_encode_job(spark, data_dir).toPandas().sort_values("SK_ID_CURR", kind="stable")
    assert encoded.shape == (len(app), len(app.columns) - len(strings) + len(levels))
    flags = encoded.iloc[:, -len(levels):]
    order = app.sort_values("SK_ID_CURR", kind="stable")
    if app.SK_ID_CURR.is_unique:
        for k, (c, v) in enumerate(levels):
            assert (flags.iloc[:, k].to_numpy() == (order[c] == v).to_numpy().astype(int)).all(), (c, v)
    sparse = {r[0]: (r[1], r[2]) for r in preparation.sparse_columns_job(spark, data_dir).collect()}
    shares = app.drop(columns=["SK_ID_CURR", "TARGET"]).isna().mean()
    assert sparse == {c: (pytest.approx(s), s > 0.65) for c, s in shares.items()}


def test_new_applicants_get_the_scores_of_training(spark, sf001, tmp_path):
    holdout = training.train_model(spark, sf001, str(tmp_path / "model")).toPandas().set_index("SK_ID_CURR").score
    scores = training.score_new_applicants(spark, sf001, str(tmp_path / "model")).toPandas().set_index("SK_ID_CURR").score
    assert len(scores) == len(pd.read_parquet(f"{sf001}/application.parquet"))
    assert np.allclose(scores[holdout.index], holdout, atol=1e-9)


def test_leak_free_training_ignores_held_out_values(spark, sf001):
    app = pd.read_parquet(f"{sf001}/application.parquet")
    scores = training.train_model_leak_free_job(spark, sf001).toPandas()
    held_out = training.stratified_split_job(spark, sf001).where("side = 'test'").toPandas()
    assert set(scores.SK_ID_CURR) == set(held_out.SK_ID_CURR) and scores.score.between(0, 1).all()
    assert scores.TARGET.value_counts().to_dict() == split_quotas(app.TARGET.value_counts().to_dict(), 0.2)
    bad, good = scores.score[scores.TARGET == 1].to_numpy(), scores.score[scores.TARGET == 0].to_numpy()
    assert (bad[:, None] > good).mean() >= 0.65
