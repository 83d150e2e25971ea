"""Nearest neighbours against comparing every pair of a small table."""

from __future__ import annotations

import numpy as np
import pytest

from loanlens import credit
from loanlens.operators import neighbours
from loanlens.operators.neighbours import nearest_neighbours
from loanlens.plans import evaluation, review
from loanlens.sources.bundle import ModelBundle
from loanlens.sources.tables import CreditTables

SCHEMA = "id long, place array<double>, label int, wanted boolean"


def all_pairs(rows: list[tuple], k: int) -> dict[int, list[tuple[int, float]]]:
    ids, places = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    nearest = {}
    for own, place, _, wanted in rows:
        if wanted:
            distance = np.sqrt(((places - np.array(place)) ** 2).sum(axis=1))
            order = [j for j in np.lexsort((ids, distance)) if ids[j] != own]
            nearest[own] = [(int(ids[j]), float(distance[j])) for j in order[:k]]
    return nearest


def found(frame) -> dict[int, list[tuple[int, float]]]:
    result: dict = {}
    for r in sorted(frame.collect(), key=lambda r: (r[0], r["rank"])):
        result.setdefault(r[0], []).append((r["similar_id"], r["distance"]))
        assert r["rank"] == len(result[r[0]])
    return result


@pytest.mark.parametrize("cell_points", [20, 100_000])
def test_neighbours_match_all_pairs(spark, cell_points):
    """Three clusters, an axis of zeros and ones, an axis that never varies, and 80 points at one place."""
    draw = np.random.default_rng(4)
    places = np.column_stack([draw.normal(size=400) + 5 * draw.integers(0, 3, 400), draw.integers(0, 2, 400),
                              np.full(400, 7.0), draw.normal(size=400)])
    places[100:180] = places[100]
    order = draw.permutation(400)
    rows = [(int(i), places[i].tolist(), int(i) % 2, bool(i % 3)) for i in order]
    frame = nearest_neighbours(spark.createDataFrame(rows, SCHEMA), 10, cell_points)
    expected, actual = all_pairs(rows, 10), found(frame)
    assert actual.keys() == expected.keys()
    for own, near in expected.items():
        assert [i for i, _ in actual[own]] == [i for i, _ in near]
        assert [d for _, d in actual[own]] == pytest.approx([d for _, d in near])
    assert all(r["label"] == r["similar_id"] % 2 for r in frame.collect())


def test_fewer_points_than_neighbours(spark):
    rows = [(1, [0.0, 1.0], 0, True), (2, [0.0, 3.0], 1, True), (3, [4.0, 1.0], 1, False)]
    assert found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), 10, 1)) == {1: [(2, 2.0), (3, 4.0)], 2: [(1, 2.0), (3, 20 ** 0.5)]}
    assert found(nearest_neighbours(spark.createDataFrame(rows[:1], SCHEMA), 10)) == {}
    assert found(nearest_neighbours(spark.createDataFrame([], SCHEMA), 10)) == {}


def test_similar_applicants(spark, sf0001):
    t = CreditTables(spark, sf0001)
    bundle = ModelBundle.from_frame(t.risk_model)
    applicants = review.weighted_inputs(evaluation.unfilled_inputs(t, bundle), bundle).collect()
    rows = [(r[credit.APP_KEY], r["place"], r[credit.LABEL], 0.3 < r["score"] < 0.5) for r in applicants]
    for r in applicants:  # the places are the parts of the score
        assert 1 / (1 + np.exp(-bundle.intercept - sum(r["place"]))) == pytest.approx(r["score"])
    expected, frame = all_pairs(rows, 10), review.similar_applicants_job(spark, sf0001)
    assert frame.columns == ["SK_ID_CURR", "rank", "similar_id", "distance", "similar_target"]
    actual = found(frame)
    assert actual.keys() == expected.keys() and expected
    for own, near in expected.items():
        assert [d for _, d in actual[own]] == pytest.approx([d for _, d in near])
    labels = {r[0]: r[2] for r in rows}
    assert all(r["similar_target"] == labels[r["similar_id"]] for r in frame.collect())


def test_a_crowded_cell_is_searched_in_bounded_groups(spark, monkeypatch):
    """No task gets more query points at once than one copy of a cell takes, and nothing is lost."""
    draw = np.random.default_rng(5)
    rows = [(i, draw.normal(size=3).tolist(), i % 2, True) for i in range(600)]
    monkeypatch.setattr(neighbours, "VISITORS", 50)
    groups = spark.sparkContext.accumulator(0)
    search = neighbours._search

    def counted(*how):
        nearest = search(*how)

        def count(queries, points):
            groups.add(1)
            assert len(queries) < 120  # 50 on average, dealt by hash
            return nearest(queries, points)
        return count

    monkeypatch.setattr(neighbours, "_search", counted)
    actual = found(nearest_neighbours(spark.createDataFrame(rows, SCHEMA), 10, 300))
    assert groups.value > 12
    for own, near in all_pairs(rows, 10).items():
        assert [i for i, _ in actual[own]] == [i for i, _ in near]
