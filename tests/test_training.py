"""Split, class weights and the penalised logistic regression against NumPy."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loanlens.operators import model as ML
from loanlens.operators import preprocess as PP
from loanlens.plans import preparation
from loanlens.plans import training as J


def test_quotas_largest_remainder():
    assert ML.split_quotas({0: 1379, 1: 121}, 0.2) == {0: 276, 1: 24}


def test_class_weights_hand_case(spark):
    df = spark.createDataFrame([(i, 1 if i < 2 else 0) for i in range(10)], "id long, TARGET int")
    w = {r.TARGET: r.weight for r in ML.balanced_weights(df, "TARGET").collect()}
    assert w == {0: 0.625, 1: 2.5}


def test_split_laws(spark, sf001):
    s = J.stratified_split_job(spark, sf001).toPandas()
    app = pd.read_parquet(f"{sf001}/application.parquet")
    assert len(s) == len(app) and s.SK_ID_CURR.is_unique
    counts = app.TARGET.value_counts().to_dict()
    quotas = ML.split_quotas(counts, 0.2)
    got = s[s.side == "test"].TARGET.value_counts().to_dict()
    assert got == {k: v for k, v in quotas.items() if v}
    again = J.stratified_split_job(spark, sf001).toPandas()
    assert set(again[again.side == "test"].SK_ID_CURR) == set(s[s.side == "test"].SK_ID_CURR)


def newton(X, y, s, C):
    Xb = np.hstack([X, np.ones((len(X), 1))])
    t = np.where(y == 1, 1.0, -1.0)
    theta = np.zeros(Xb.shape[1])
    for _ in range(100):
        m = t * (Xb @ theta)
        p = 1 / (1 + np.exp(m))
        grad = theta - C * Xb.T @ (s * t * p)
        H = np.eye(len(theta)) + C * (Xb * (s * p * (1 - p))[:, None]).T @ Xb
        step = np.linalg.solve(H, grad)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_logistic_matches_newton(spark, sf001):
    got = {r.term: r.coefficient for r in J.logistic_fit_job(spark, sf001).collect()}
    rows = J.logistic_inputs(J.CreditTables(spark, sf001).application).toPandas()
    y = rows.TARGET.to_numpy()
    n1 = (y == 1).sum()
    s = np.where(y == 1, len(y) / (2 * n1), len(y) / (2 * (len(y) - n1)))
    theta = newton(rows[list(J.LOGISTIC_FEATURES)].to_numpy(float), y, s, 0.01)
    exp = dict(zip(list(J.LOGISTIC_FEATURES) + ["intercept"], theta))
    for k in exp:
        assert abs(got[k] - exp[k]) < 1e-8, (k, got[k], exp[k])


def test_train_model_holdout(spark, sf001):
    scores = J.train_model_job(spark, sf001).toPandas()
    app = pd.read_parquet(f"{sf001}/application.parquet")
    quotas = ML.split_quotas(app.TARGET.value_counts().to_dict(), 0.2)
    assert scores.TARGET.value_counts().to_dict() == {k: v for k, v in quotas.items() if v}
    assert scores.score.between(0, 1).all()
    from tests_auc import auc
    assert auc(scores.TARGET.to_numpy(), scores.score.to_numpy()) >= 0.65


def test_newton_and_lbfgs_agree(spark, sf001):
    rows = ML.balanced_weights(J.logistic_inputs(J.CreditTables(spark, sf001).application), "TARGET")
    a = ML.fit_logistic_newton(rows, J.LOGISTIC_FEATURES, "TARGET", "weight", 0.01)
    b = ML.fit_logistic_lbfgs(rows, J.LOGISTIC_FEATURES, "TARGET", "weight", "SK_ID_CURR", 0.01)
    assert np.allclose(a[0] + [a[1]], b[0] + [b[1]], atol=1e-5)
    plain = ML.fit_logistic_newton(rows, J.LOGISTIC_FEATURES, "TARGET", "weight", 0.01, penalize_intercept=False)
    mllib = ML.fit_logistic_lbfgs(rows, J.LOGISTIC_FEATURES, "TARGET", "weight", "SK_ID_CURR", 0.01,
                                  penalize_intercept=False)
    assert np.allclose(plain[0] + [plain[1]], mllib[0] + [mllib[1]], atol=1e-5)


def test_evaluate_trained_model_report(spark, sf001):
    report = {r.metric: r.value for r in J.evaluate_trained_model_job(spark, sf001).collect()}
    assert set(report) == {"auc", "recall", "precision", "tn", "fp", "fn", "tp",
                           "share_rechazar", "share_revision", "share_aprobar"}
    app = pd.read_parquet(f"{sf001}/application.parquet")
    quotas = ML.split_quotas(app.TARGET.value_counts().to_dict(), 0.2)
    assert report["tp"] + report["fn"] == quotas[1] and report["tn"] + report["fp"] == quotas[0]
    assert report["auc"] >= 0.65 and report["share_revision"] == 0.0
    assert abs(report["share_rechazar"] + report["share_aprobar"] - 100.0) < 1e-9


def test_stages_work_from_stored_tables(spark, sf0001, tmp_path):
    features, model = str(tmp_path / "features"), str(tmp_path / "model")
    with pytest.raises(ValueError, match="prepare the features first"):
        J.train_stored_features(spark, features, model)
    preparation.prepare_feature_table(spark, sf0001, features)
    with pytest.raises(ValueError, match="train it first"):
        J.evaluate_saved_model(spark, features, model, str(tmp_path / "none"))
    bundle = J.train_stored_features(spark, features, model)
    wide, state = J.load_features(spark, features)
    assert bundle.count() == len(state.features) == len(wide.columns) - 2
    held = {r["SK_ID_CURR"]: r["score"] for r in J.train_model_job(spark, sf0001).collect()}
    saved = {r["SK_ID_CURR"]: r["score"] for r in spark.read.parquet(f"{model}/holdout_scores").collect()}
    assert saved == pytest.approx(held, abs=1e-6)
    report = {r["metric"]: r["value"] for r in J.evaluate_saved_model(spark, features, model, str(tmp_path / "report")).collect()}
    assert report["tn"] + report["fp"] + report["fn"] + report["tp"] == len(held)
    assert spark.read.parquet(str(tmp_path / "report" / "roc_curve")).count() > 1


def test_levels_are_not_capped(spark):
    table = spark.range(10_001).selectExpr("concat('level', id) AS name")
    assert len(PP.collect_levels(table, ["name"])["name"]) == 10_001


def test_partial_sums_over_many_partitions(spark):
    parts = spark.range(3000).selectExpr("id AS part", "id % 2 AS row", "array(1D, CAST(id AS double)) AS `values`")
    found = {r["row"]: list(r["values"]) for r in ML._sum_partials(parts, 3000, 2).collect()}
    assert found == {0: [1500.0, sum(range(0, 3000, 2))], 1: [1500.0, sum(range(1, 3000, 2))]}


def test_folds_differ_by_one_row_per_class(spark):
    df = spark.createDataFrame([(i, int(i % 7 == 0)) for i in range(103)] + [(1000 + i, 2) for i in range(3)], "id long, y int")
    fold = ML.fold_number(df, "id", "y", 5, 1)
    rows = df.withColumn("fold", fold).toPandas()
    for _, part in rows.groupby("y"):
        sizes = part.fold.value_counts().reindex(range(5), fill_value=0)
        assert sizes.max() - sizes.min() <= 1
    again = df.repartition(3).withColumn("fold", ML.fold_number(df.repartition(3), "id", "y", 5, 1)).toPandas()
    assert rows.set_index("id").fold.sort_index().equals(again.set_index("id").fold.sort_index())


def test_cross_validation_equals_separate_fits(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 3))
    y = (rng.random(400) < 1 / (1 + np.exp(1.5 - x @ [1.0, -0.5, 0.0]))).astype(int)
    df = spark.createDataFrame([(i, *map(float, r), int(t)) for i, (r, t) in enumerate(zip(x, y))], "id long, a double, b double, c double, y int")
    got = {(r.C, r.fold): r.auc for r in ML.cross_validate(df.repartition(3), ["a", "b", "c"], "id", "y", [0.001, 1.0], 4, 9).collect()}
    fold = df.select("id", ML.fold_number(df, "id", "y", 4, 9).alias("fold")).toPandas().set_index("id").fold.sort_index().to_numpy()
    assert len(got) == 8
    for (C, f), auc in got.items():
        there, out = fold != f, fold == f
        n1 = y[there].sum()
        s = np.where(y[there] == 1, there.sum() / (2 * n1), there.sum() / (2 * (there.sum() - n1)))
        z = x[out] @ newton(x[there], y[there], s, C)[:-1]
        wins = (z[y[out] == 1][:, None] > z[y[out] == 0]).mean() + (z[y[out] == 1][:, None] == z[y[out] == 0]).mean() / 2
        assert auc == pytest.approx(wins, abs=1e-9)


def test_fits_of_many_rows_start_near_the_solution(spark, monkeypatch):
    """The result is that of all rows, and few passes over them need the Hessian."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(4000, 3))
    y = (rng.random(4000) < 1 / (1 + np.exp(2.5 - x @ [2.0, -1.5, 0.5]))).astype(int)
    df = spark.createDataFrame([(*map(float, r), int(t), 1.0) for r, t in zip(x, y)], "a double, b double, c double, y int, w double")
    monkeypatch.setattr(ML, "START_ROWS", 900)
    passes, advance = [], ML.NewtonSteps.advance

    def record(steps, gradient, hessian, loss):
        passes.append((steps.tol, hessian is not None))
        advance(steps, gradient, hessian, loss)

    monkeypatch.setattr(ML.NewtonSteps, "advance", record)
    found = ML.fit_logistic_many(df.repartition(3), ["a", "b", "c"], "y", [ML.Fit("w", 0.01), ML.Fit("w", 1.0)])
    for theta, C in zip(found, (0.01, 1.0)):
        assert theta == pytest.approx(newton(x, y, np.ones(len(y)), C), abs=1e-8)
    assert sum(hessian for tol, hessian in passes if tol == 1e-10) <= 2 * 3


def test_tuned_model_is_saved(spark, sf001, tmp_path):
    t = J.CreditTables(spark, sf001)
    wide, state = preparation.prepare_features(t.application, t.bureau, t.bureau_balance, t.previous)
    rows = J.tune_regularisation(J.store(wide, "features"), state, str(tmp_path / "model")).collect()
    assert [r.C for r in rows] == [0.0001, 0.001, 0.01, 0.1, 1.0] and sum(r.chosen for r in rows) == 1
    best = next(r for r in rows if r.chosen)
    assert best.mean_auc == max(r.mean_auc for r in rows) >= 0.65 and best.min_auc <= best.mean_auc
    saved = J.ModelBundle.load(spark, str(tmp_path / "model" / "bundle"))
    assert saved.names == state.names


def test_a_pass_over_the_rows_multiplies_bounded_blocks():
    """However large the batches that arrive, a task's products hold a bounded number of rows."""
    n = 3 * ML.BLOCK_ROWS + 5
    x = np.arange(2.0 * n)
    batch = pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * 2, pa.int32()), pa.array(x))], ["y", "x"])
    blocks = list(ML._blocks(iter([batch]), "x"))
    assert max(len(y) for y, _ in blocks) == ML.BLOCK_ROWS
    assert (np.concatenate([y for y, _ in blocks]) == np.arange(n)).all()
    assert (np.concatenate([part for _, part in blocks]) == x.reshape(n, 2)).all()
