"""The sketch-based queries stay within their stated error of the exact ones."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from loanlens.plans import preparation, profiling


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_continuous_columns(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {r.column_name: r for r in preparation.continuous_columns_job(spark, data_dir).collect()}
    approx = {r.column_name: r for r in preparation.approx_continuous_columns_job(spark, data_dir).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        if e.distinct_values <= 100:
            assert a.distinct_values == e.distinct_values, c
        else:
            assert abs(a.distinct_values - e.distinct_values) <= 0.05 * e.distinct_values, c
        assert a.scaled == e.scaled, c


def test_approx_median_rank_error(spark, sf001):
    raw = pd.read_parquet(f"{sf001}/application.parquet")
    for r in preparation.approx_median_fill_values_job(spark, sf001).collect():
        v = np.sort(raw[r.column_name].dropna().astype(float).to_numpy())
        assert r.values == len(v)
        lo = np.searchsorted(v, r.median, "left")
        hi = np.searchsorted(v, r.median, "right")
        middle = len(v) / 2
        assert lo - 0.001 * len(v) - 1 <= middle <= hi + 0.001 * len(v) + 1, r.column_name


def test_approx_fanout_quartiles(spark, sf001):
    exact = {r.child_table: r for r in profiling.fanout_summary_job(spark, sf001).collect()}
    for r in profiling.approx_fanout_quartiles_job(spark, sf001).collect():
        e = exact[r.child_table]
        assert (r.groups, r.min, r.max) == (e.groups, e.min, e.max)
        assert e.q25 - 1 <= r.q25 <= e.q25 + 1 and e.q75 - 1 <= r.q75 <= e.q75 + 1
