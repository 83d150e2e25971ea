"""Shared fixtures: one local Spark session, the test-data folders and a DuckDB
comparison helper."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="loanlens-test-")
    session = (SparkSession.builder.master("local[4]")
               .appName("loanlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", scratch + "/checkpoints")
               .config("spark.sql.warehouse.dir", scratch + "/warehouse")
               .config("spark.driver.memory", "4g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str] | None = None,
                        rel: float = 1e-9, abs_tol: float = 1e-9):
    """Same columns, same row count and equal values (floats within tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    cols = key or list(actual.columns)
    a = actual.sort_values(cols, kind="mergesort", na_position="first").reset_index(drop=True)
    e = expected.sort_values(cols, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in actual.columns:
        for i, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                assert x is None and y is None, (c, i, x, y, a.iloc[i].to_dict())
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (c, i, x, y)
            else:
                assert x == y, (c, i, x, y)
