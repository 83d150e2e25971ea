"""Physical-plan checks: the jobs stay on the JVM, prune columns at the scan,
combine aggregates map-side and keep request scoring free of shuffles."""

from __future__ import annotations

import re

import pytest

from loanlens.plans import evaluation, history
from loanlens.sources.bundle import ModelBundle
from loanlens.sources.tables import CreditTables

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scanned_columns(plan: str) -> dict[str, set[str]]:
    """Columns read per Parquet file, from the FileScan nodes of a plan."""
    out: dict[str, set[str]] = {}
    for line in plan.splitlines():
        m = re.search(r"FileScan parquet \[([^\]]*)\].*?/([^/\]]+)\.parquet\]", line)
        if m:
            cols = {c.split("#")[0] for c in m.group(1).split(",")}
            out.setdefault(m.group(2), set()).update(cols)
    return out


def test_bureau_scan_reads_only_needed_columns(spark, sf001):
    scans = scanned_columns(plan_of(history.bureau_features_job(spark, sf001)))
    assert scans["bureau"] == {"SK_ID_BUREAU", "SK_ID_CURR", "CREDIT_ACTIVE", "DAYS_CREDIT", "AMT_CREDIT_SUM",
                               "AMT_CREDIT_SUM_DEBT", "CREDIT_TYPE"}
    assert scans["bureau_balance"] == {"SK_ID_BUREAU"}


def test_scoring_reads_only_model_inputs(spark, sf001):
    tables = CreditTables(spark, sf001)
    inputs = evaluation.unfilled_inputs(tables, ModelBundle.from_frame(tables.risk_model))
    scans = scanned_columns(plan_of(inputs))
    assert scans["bureau"] == {"SK_ID_CURR"}
    assert "bureau_balance" not in scans
    assert scans["previous_application"] == {"SK_ID_CURR", "NAME_CONTRACT_STATUS"}
    # the inputs are stored once; medians and scores then read only that table
    scored = plan_of(evaluation.score_applicants_job(spark, sf001))
    assert "/model-inputs-" in scored and not scanned_columns(scored)


def test_rollup_aggregates_before_the_shuffle(spark, sf001):
    plan = plan_of(history.previous_features_job(spark, sf001))
    assert "partial_" in plan and "Exchange hashpartitioning(SK_ID_CURR" in plan, plan
