"""The credit schema and the constants of the credit-risk jobs.

This is the only module that knows table names, key columns, the employment
sentinel and the rollup recipes; operators take all of these as arguments.
"""

from __future__ import annotations

# Input table names (one Parquet file or folder per table below a data folder).
APPLICATION = "application"
BUREAU = "bureau"
BUREAU_BALANCE = "bureau_balance"
PREVIOUS = "previous_application"
SCORE_REQUESTS = "score_requests"
RISK_MODEL = "risk_model"

CREDIT_TABLES = (APPLICATION, BUREAU, BUREAU_BALANCE, PREVIOUS)

# Keys and label.
APP_KEY = "SK_ID_CURR"
BUREAU_KEY = "SK_ID_BUREAU"
PREV_KEY = "SK_ID_PREV"
LABEL = "TARGET"

# The unique key of each table (bureau_balance has none).
TABLE_KEYS = {APPLICATION: APP_KEY, BUREAU: BUREAU_KEY, BUREAU_BALANCE: None, PREVIOUS: PREV_KEY}

# DAYS_EMPLOYED holds this value for applicants who are not employed.
EMPLOYMENT_SENTINEL = 365243
DAYS_PER_YEAR = -365.0

EXT_SOURCES = ("EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3")

# Ratio features: output -> (numerator, denominator).
RATIOS = {
    "CREDIT_INCOME_RATIO": ("AMT_CREDIT", "AMT_INCOME_TOTAL"),
    "ANNUITY_INCOME_RATIO": ("AMT_ANNUITY", "AMT_INCOME_TOTAL"),
    "CREDIT_PER_PERSON": ("AMT_CREDIT", "CNT_FAM_MEMBERS"),
}

# Credits rolled up per applicant, in output order: column -> functions.
BUREAU_SPEC = (
    ("DAYS_CREDIT", ("min", "max", "mean", "sum")),
    ("AMT_CREDIT_SUM_DEBT", ("sum", "mean")),
    ("AMT_CREDIT_SUM", ("sum", "mean")),
    ("BB_SIZE", ("mean", "sum")),
    ("CREDIT_TYPE", ("nunique",)),
    ("CREDIT_ACTIVE", ("count",)),
)
BUREAU_PREFIX = "BUREAU"
BUREAU_COUNT = "BUREAU_CREDIT_COUNT"

# Earlier-application statuses counted per applicant (exact text).
PREV_STATUS_COLUMN = "NAME_CONTRACT_STATUS"
PREV_STATUS_LEVELS = ("Approved", "Refused", "Canceled")

# Earlier applications rolled up per applicant, in output order. Status levels
# appear as indicator columns NAME_CONTRACT_STATUS_{level} that are summed.
PREV_SPEC = (
    ("AMT_ANNUITY", ("mean", "min", "max")),
    ("AMT_APPLICATION", ("mean", "min", "max", "sum")),
    ("DAYS_DECISION", ("min", "max", "mean")),
    ("NAME_CONTRACT_STATUS_Approved", ("sum",)),
    ("NAME_CONTRACT_STATUS_Refused", ("sum",)),
    ("NAME_CONTRACT_STATUS_Canceled", ("sum",)),
    ("CNT_PAYMENT", ("mean", "sum")),
)
PREV_PREFIX = "PREV"
PREV_COUNT = "PREV_COUNT"

# Monthly balance statuses that mean arrears, from mild to severe.
ARREARS = ("1", "2", "3", "4", "5")

# Feature preparation defaults.
SPARSE_THRESHOLD = 0.65      # drop a column whose null share is strictly above this
CONTINUOUS_ABOVE = 50        # scale a column with strictly more distinct values

# Modelling defaults.
TEST_SIZE = 0.2
SPLIT_SEED = 42
PENALTY_C = 0.01
PENALTY_CHOICES = (0.0001, 0.001, 0.01, 0.1, 1.0)

# Decision policies. Evaluation tests the reject cut before the review cut, so
# with these defaults manual review never occurs there; serving approves at or
# below 0.30 and rejects from 0.50.
APPROVE = "APROBAR"
REVIEW = "REVISIÓN MANUAL"
REJECT = "RECHAZAR"
EVAL_REJECT_AT = 0.20
EVAL_REVIEW_AT = 0.30
EVAL_THRESHOLD = 0.30
SERVE_APPROVE_UPTO = 0.30
SERVE_REJECT_FROM = 0.50


def table_path(data_dir: str, name: str) -> str:
    """Path of one input table below a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
