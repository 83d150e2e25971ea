"""Drift of requests and relevance of features against brute-force counts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from loanlens.operators.drift import compare_samples
from loanlens.plans import preparation, relevance


def plain(first: pd.Series, second: pd.Series) -> tuple:
    """Missing shares, medians and the largest difference of the two distributions."""
    sides = [np.asarray(s.astype(float)) for s in (first, second)]
    values = [s[np.isfinite(s)] for s in sides]
    missing = [1 - len(v) / len(s) if len(s) else None for v, s in zip(values, sides)]
    medians = [float(np.median(v)) if len(v) else None for v in values]
    points = np.concatenate(values)
    distance = max(abs((values[0] <= p).mean() - (values[1] <= p).mean()) for p in points) if all(map(len, values)) else None
    return (*missing, *medians, distance)


def same(got: tuple, expected: tuple) -> bool:
    return all(e is None and g is None or e is not None and g == pytest.approx(e, abs=1e-12) for g, e in zip(got, expected))


def test_samples(spark):
    nan, inf = float("nan"), float("inf")
    one = pd.DataFrame({"a": [1.0, 2.0, 2.0, None, nan], "b": [1.0, 2.0, 3.0, 4.0, 5.0], "c": [None, nan, inf, None, None], "d": [0.0, -0.0, 1.0, 1.0, 1.0]})
    two = pd.DataFrame({"a": [2.0, 3.0, inf], "b": [6.0, 7.0, 9.0], "c": [1.0, 2.0, 3.0], "d": [0.0, 1.0, 365243.0]})
    schema = "a double, b double, c double, d double"
    frames = [spark.createDataFrame(p.astype(object).where(p.notna(), None).values.tolist(), schema) for p in (one, two)]
    got = {r["feature"]: tuple(r)[1:] for r in compare_samples(*frames, list("abcd")).collect()}
    for f in "abcd":
        assert same(got[f], plain(one[f], two[f])), f
    assert got["b"][4] == 1.0
    empty = {r["feature"]: tuple(r)[1:] for r in compare_samples(frames[0], spark.createDataFrame([], schema), list("ab")).collect()}
    assert empty["b"] == (0.0, None, 3.0, None, None)
    nothing = compare_samples(spark.createDataFrame([], schema), spark.createDataFrame([], schema), ["a"]).collect()
    assert [tuple(r) for r in nothing] == [("a", None, None, None, None, None)]


def test_relevance_equals_counting_pairs(spark, sf0001):
    t = preparation.CreditTables(spark, sf0001)
    wide, state = preparation.prepare_features(t.application, t.bureau, t.bureau_balance, t.previous)
    rows = relevance.feature_relevance(wide, state).toPandas()
    table = wide.toPandas()
    assert sorted(rows.feature) == sorted(state.names) and rows["rank"].tolist() == list(range(1, len(rows) + 1))
    for f in state.features:
        bad, good = [table.loc[table.TARGET == k, f.column].to_numpy() for k in (1, 0)]
        pairs = (bad[:, None] > good).mean() + (bad[:, None] == good).mean() / 2
        row = rows[rows.feature == f.feature].iloc[0]
        assert row.auc == pytest.approx(pairs, abs=1e-12) and row.strength == pytest.approx(abs(2 * pairs - 1), abs=1e-9)
    order = sorted(range(len(rows)), key=lambda k: (-rows.strength[k], rows.feature[k].encode()))
    assert order == list(range(len(rows)))
