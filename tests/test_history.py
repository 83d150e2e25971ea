"""Rollups of credits, balances and earlier applications against plain SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from loanlens.operators import rollup as R
from loanlens.plans import history as H

CASES = [
    (H.balance_rollup_job, H.BALANCE_ROLLUP_SQL, ["SK_ID_BUREAU"]),
    (H.credit_with_balance_job, H.CREDIT_WITH_BALANCE_SQL, ["SK_ID_BUREAU"]),
    (H.bureau_features_job, H.BUREAU_FEATURES_SQL, ["SK_ID_CURR"]),
    (H.previous_features_job, H.PREVIOUS_FEATURES_SQL, ["SK_ID_CURR"]),
    (H.previous_status_counts_job, H.PREVIOUS_STATUS_COUNTS_SQL, ["SK_ID_CURR"]),
    (H.credits_per_applicant_job, H.CREDITS_PER_APPLICANT_SQL, ["SK_ID_CURR"]),
    (H.applicant_credit_history_job, H.APPLICANT_CREDIT_HISTORY_SQL, ["SK_ID_CURR"]),
    (H.applicant_previous_history_job, H.APPLICANT_PREVIOUS_HISTORY_SQL, ["SK_ID_CURR"]),
    (H.arrears_default_rate_job, H.ARREARS_DEFAULT_RATE_SQL, ["worst_status"]),
]


def test_balance_rollup_hand_case(spark):
    bb = spark.createDataFrame([(1, -2), (1, None), (1, 0)], "SK_ID_BUREAU long, MONTHS_BALANCE long")
    row = R.balance_rollup(bb).collect()[0]
    assert (row.BB_MONTHS_MIN, row.BB_MONTHS_MAX, row.BB_SIZE) == (-2, 0, 3)


def test_bureau_features_null_rules(spark):
    bureau = spark.createDataFrame(
        [(10, 1, -5, None, 100.0, "Car", "Active"),
         (11, 1, -7, None, 50.0, "Car", "Closed"),
         (12, 1, -9, None, None, None, None)],
        "SK_ID_BUREAU long, SK_ID_CURR long, DAYS_CREDIT long, AMT_CREDIT_SUM_DEBT double, "
        "AMT_CREDIT_SUM double, CREDIT_TYPE string, CREDIT_ACTIVE string")
    bb = spark.createDataFrame([(10, -1), (10, -2), (10, -2), (99, 0)],
                               "SK_ID_BUREAU long, MONTHS_BALANCE long")
    r = R.bureau_features(bureau, bb).collect()[0]
    assert r.BUREAU_AMT_CREDIT_SUM_DEBT_SUM == 0.0
    assert r.BUREAU_AMT_CREDIT_SUM_DEBT_MEAN is None
    assert r.BUREAU_BB_SIZE_MEAN == 3.0 and r.BUREAU_BB_SIZE_SUM == 3
    assert r.BUREAU_CREDIT_ACTIVE_COUNT == 2 and r.BUREAU_CREDIT_COUNT == 3
    assert r.BUREAU_CREDIT_TYPE_NUNIQUE == 1


def test_previous_status_exact_levels(spark):
    prev = spark.createDataFrame(
        [(1, 1, "Approved"), (2, 1, "Unused offer"), (3, 1, None), (4, 1, "APPROVED"), (5, 1, "Refused ")],
        "SK_ID_PREV long, SK_ID_CURR long, NAME_CONTRACT_STATUS string")
    r = R.previous_status_counts(prev).collect()[0]
    assert r == Row(SK_ID_CURR=1, PREV_NAME_CONTRACT_STATUS_Approved_SUM=1,
                    PREV_NAME_CONTRACT_STATUS_Refused_SUM=0,
                    PREV_NAME_CONTRACT_STATUS_Canceled_SUM=0, PREV_COUNT=5)


def test_attach_keeps_applicants_without_credit(spark, sf001):
    from loanlens.sources.tables import CreditTables
    t = CreditTables(spark, sf001)
    out = H.applicant_credit_history(t.application, t.bureau, t.bureau_balance)
    assert out.count() == t.application.count()
    missing = out.where("BUREAU_CREDIT_COUNT IS NULL")
    assert missing.where("BUREAU_DAYS_CREDIT_SUM IS NOT NULL").count() == 0
