"""Calibration against a plain pool-adjacent-violators fit, and score explanations against the scores."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from loanlens.operators.calibration import load_calibration
from loanlens.plans import evaluation
from loanlens.sources.bundle import BundleFeature, ModelBundle


def pooled(scores: list[float], outcomes: list[int]) -> dict[float, float]:
    """Score -> probability: join neighbours for as long as a lower one has the higher rate."""
    blocks: list[list] = []
    for score in sorted(set(scores)):
        at = [y for s, y in zip(scores, outcomes) if s == score]
        blocks.append([sum(at), len(at), [score]])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            total, count, members = blocks.pop()
            blocks[-1] = [blocks[-1][0] + total, blocks[-1][1] + count, blocks[-1][2] + members]
    return {s: total / count for total, count, members in blocks for s in members}


def test_calibration_equals_pooling(spark, tmp_path):
    draw = random.Random(4)
    cases = {"example": [(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)], "one class": [(0.2, 1), (0.7, 1)], "one score": [(0.5, 0), (0.5, 1)],
             "falling": [(k / 10, int(k < 5)) for k in range(10)],
             "random": [(s, int(draw.random() < s)) for s in [round(draw.random(), 3) for _ in range(3000)]]}
    for name, rows in cases.items():
        frame = spark.createDataFrame([(k, y, s) for k, (s, y) in enumerate(rows)], "SK_ID_CURR long, TARGET int, score double")
        expected = pooled(*map(list, zip(*rows)))
        got = evaluation.calibrate_scores(frame.repartition(5), str(tmp_path / name)).collect()
        assert len(got) == len(rows)
        for r in got:
            assert r["probability"] == pytest.approx(expected[r["score"]], abs=1e-12), name
    later = spark.createDataFrame([(0.0,), (0.15,), (0.9,), (None,)], "score double")
    probabilities = [r["probability"] for r in load_calibration(str(tmp_path / "example")).transform(later).collect()]
    assert probabilities[3] is None and probabilities[:3] == pytest.approx([0.0, 0.25, 1.0])


def test_calibration_of_nothing(spark, tmp_path):
    with pytest.raises(ValueError):
        evaluation.calibrate_scores(spark.createDataFrame([], "SK_ID_CURR long, TARGET int, score double"), str(tmp_path / "none"))


def test_calibrated_applicants(spark, sf001):
    frame = evaluation.calibrate_scores_job(spark, sf001).toPandas()
    outcomes = evaluation.score_applicants_job(spark, sf001).toPandas()
    assert len(frame) == len(outcomes) and frame.columns.tolist() == ["SK_ID_CURR", "score", "probability"]
    assert frame.probability.mean() == pytest.approx(outcomes.TARGET.mean(), abs=1e-12)
    ordered = frame.sort_values("score").probability.to_numpy()
    assert (np.diff(ordered) >= 0).all() and 0 <= ordered[0] and ordered[-1] <= 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_explanations_add_up_to_the_scores(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    rows = evaluation.explain_applicant_scores_job(spark, data_dir).toPandas()
    scores = evaluation.score_applicants_job(spark, data_dir).toPandas()
    model = spark.read.parquet(f"{data_dir}/risk_model.parquet").toPandas()
    assert len(rows) == len(scores) * len(model)
    if scores.SK_ID_CURR.is_unique:
        total = rows.groupby("SK_ID_CURR").contribution.sum() + model.intercept[0]
        expected = scores.set_index("SK_ID_CURR").score
        assert np.allclose(1 / (1 + np.exp(-total)), expected[total.index], atol=1e-12)
        ranked = rows.sort_values(["SK_ID_CURR", "contribution", "position"], ascending=[True, False, True])
        assert (ranked["rank"].to_numpy() == np.tile(np.arange(1, len(model) + 1), len(scores))).all()
    filled = rows[rows.filled].groupby("position").value.nunique()
    assert (filled == 1).all() and not rows.value.isna().any()


def test_equal_contributions_go_by_position(spark):
    bundle = ModelBundle(tuple(BundleFeature(k, f"x{k}", False, None, None, c) for k, c in enumerate([-1.0, 1.0, 2.0])), 0.5)
    inputs = spark.createDataFrame([(1, 0, 0.0, 0.0, None), (2, 0, 1.0, 1.0, 3.0)], "SK_ID_CURR long, TARGET int, x0 double, x1 double, x2 double")
    rows = evaluation.explain_scores(inputs, bundle).orderBy("SK_ID_CURR", "rank").collect()
    assert [(r["position"], r["filled"]) for r in rows] == [(2, True), (0, False), (1, False), (2, False), (1, False), (0, False)]
    assert math.isclose(rows[0]["contribution"], 6.0)
