"""Profiling jobs over the applicant and credit tables.

They answer the first questions about the data: how keys fan out, how
imbalanced the outcome is, which columns are mostly missing, which segments
default more often, how common the not-employed sentinel is, and how an
external score separates the classes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col
from loanlens.operators import profile as P
from loanlens.operators.preprocess import string_columns
from loanlens.sources.tables import CreditTables


def key_cardinality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and distinct keys of each credit table, to see the one-to-many shapes."""
    t = CreditTables(spark, data_dir)
    parts = [
        P.key_cardinality(t.application, credit.APPLICATION, [credit.APP_KEY]),
        P.key_cardinality(t.bureau, credit.BUREAU, [credit.APP_KEY, credit.BUREAU_KEY]),
        P.key_cardinality(t.bureau_balance, credit.BUREAU_BALANCE, [credit.BUREAU_KEY]),
        P.key_cardinality(t.previous, credit.PREVIOUS, [credit.APP_KEY, credit.PREV_KEY]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of repaid and defaulted applicants."""
    app = CreditTables(spark, data_dir).application
    return P.class_distribution(app, credit.LABEL, "applicants")


def null_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentage of missing values (null or NaN) in every applicant column."""
    raw = CreditTables(spark, data_dir).table(credit.APPLICATION, nan_to_null_floats=False)
    return P.null_profile(raw)


def top_missing_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty applicant columns with the most missing values."""
    return P.top_missing_columns(null_profile_job(spark, data_dir), 20)


def _children(t: CreditTables) -> dict[str, DataFrame]:
    return {credit.BUREAU: t.bureau.select(credit.APP_KEY),
            credit.PREVIOUS: t.previous.select(credit.APP_KEY)}


def fanout_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribution of credits and of earlier applications per applicant."""
    return P.fanout_summary(_children(CreditTables(spark, data_dir)), credit.APP_KEY)


def approx_fanout_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based quartiles of the same fan-out, for very large histories."""
    return P.approx_fanout_quartiles(_children(CreditTables(spark, data_dir)), credit.APP_KEY)


def target_rate_by_education_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per education level, riskiest first."""
    app = CreditTables(spark, data_dir).application
    return P.target_rate_by_level(app, "NAME_EDUCATION_TYPE", credit.LABEL)


def target_rate_by_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate per level of every categorical applicant column."""
    app = CreditTables(spark, data_dir).application
    return P.target_rate_by_category(app, string_columns(app, [credit.APP_KEY]), credit.LABEL)


def sentinel_prevalence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many applicants carry the not-employed sentinel, and their share."""
    app = CreditTables(spark, data_dir).application
    return P.sentinel_prevalence(app, "DAYS_EMPLOYED", credit.EMPLOYMENT_SENTINEL)


def target_rate_by_sentinel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default rate with and without the not-employed sentinel."""
    app = CreditTables(spark, data_dir).application
    return P.target_rate_by_flag(app, "DAYS_EMPLOYED", credit.EMPLOYMENT_SENTINEL, credit.LABEL)


def sentinel_applicants_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants whose employment days hold the sentinel, with the raw years value."""
    app = CreditTables(spark, data_dir).application
    rows = app.where(col("DAYS_EMPLOYED") == F.lit(credit.EMPLOYMENT_SENTINEL))
    return rows.select(credit.APP_KEY, credit.LABEL, "NAME_INCOME_TYPE",
                       (col("DAYS_EMPLOYED") / F.lit(credit.DAYS_PER_YEAR)).alias("DAYS_EMPLOYED_YEARS"))


def ext_source_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of EXT_SOURCE_3 per outcome class on a 200-point grid."""
    app = CreditTables(spark, data_dir).application
    return P.class_density(app, "EXT_SOURCE_3", credit.LABEL)


# --- Reference SQL --------------------------------------------------------

KEY_CARDINALITY_SQL = """
SELECT 'application' AS table_name, 'SK_ID_CURR' AS key_column, count(*) AS rows,
       count(DISTINCT SK_ID_CURR) AS distinct_keys FROM application
UNION ALL SELECT 'bureau', 'SK_ID_CURR', count(*), count(DISTINCT SK_ID_CURR) FROM bureau
UNION ALL SELECT 'bureau', 'SK_ID_BUREAU', count(*), count(DISTINCT SK_ID_BUREAU) FROM bureau
UNION ALL SELECT 'bureau_balance', 'SK_ID_BUREAU', count(*), count(DISTINCT SK_ID_BUREAU) FROM bureau_balance
UNION ALL SELECT 'previous_application', 'SK_ID_CURR', count(*), count(DISTINCT SK_ID_CURR)
          FROM previous_application
UNION ALL SELECT 'previous_application', 'SK_ID_PREV', count(*), count(DISTINCT SK_ID_PREV)
          FROM previous_application
"""

CLASS_DISTRIBUTION_SQL = """
SELECT TARGET, count(*) AS applicants, count(*) * 100.0 / sum(count(*)) OVER () AS pct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, TARGET) AS INTEGER) AS rank
FROM application WHERE TARGET IS NOT NULL GROUP BY TARGET
"""

FANOUT_SUMMARY_SQL = """
WITH sizes AS (
  SELECT 'bureau' AS child_table, count(*) AS size FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
  UNION ALL
  SELECT 'previous_application', count(*) FROM previous_application
  WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
)
SELECT child_table, count(*) AS groups, avg(size) AS mean, stddev_samp(size) AS std, min(size) AS min,
       quantile_cont(size, 0.25) AS q25, quantile_cont(size, 0.5) AS q50, quantile_cont(size, 0.75) AS q75,
       max(size) AS max
FROM sizes GROUP BY child_table
"""

TARGET_RATE_BY_EDUCATION_SQL = """
SELECT NAME_EDUCATION_TYPE, count(*) AS applicants, avg(TARGET) AS default_rate,
       CAST(row_number() OVER (ORDER BY avg(TARGET) DESC, NAME_EDUCATION_TYPE) AS INTEGER) AS rank
FROM application WHERE NAME_EDUCATION_TYPE IS NOT NULL GROUP BY NAME_EDUCATION_TYPE
"""

SENTINEL_PREVALENCE_SQL = """
SELECT count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) AS sentinel_rows, count(*) AS total_rows,
       count(*) FILTER (WHERE DAYS_EMPLOYED = 365243) * 100.0 / count(*) AS pct
FROM application
"""

TARGET_RATE_BY_SENTINEL_SQL = """
SELECT CAST(CASE WHEN DAYS_EMPLOYED = 365243 THEN 1 ELSE 0 END AS INTEGER) AS flag,
       count(*) AS applicants, avg(TARGET) AS default_rate
FROM application GROUP BY 1
"""

SENTINEL_APPLICANTS_SQL = """
SELECT SK_ID_CURR, TARGET, NAME_INCOME_TYPE, DAYS_EMPLOYED / -365.0 AS DAYS_EMPLOYED_YEARS
FROM application WHERE DAYS_EMPLOYED = 365243
"""

EXT_SOURCE_DENSITY_SQL = """
WITH v AS (
  SELECT TARGET AS cls, (CASE WHEN isnan(EXT_SOURCE_3) THEN NULL ELSE EXT_SOURCE_3 END) AS v FROM application
), s AS (
  SELECT cls, count(v) AS n, stddev_samp(v) AS sd, min(v) AS lo, max(v) AS hi FROM v
  WHERE v IS NOT NULL AND cls IS NOT NULL GROUP BY cls HAVING count(v) >= 2 AND stddev_samp(v) > 0
), g AS (
  SELECT cls, n, sd * pow(n, -0.2) AS h, lo, hi FROM s
), pts AS (
  SELECT cls, n, h, i, (lo - 3 * h) + i * ((hi - lo + 6 * h) / 199) AS x
  FROM g, range(0, 200) r(i)
)
SELECT CAST(pts.cls AS INTEGER) AS TARGET, CAST(i AS INTEGER) AS i, x,
       sum(exp(-0.5 * pow((x - v.v) / h, 2))) / (n * h * sqrt(2 * pi())) AS density
FROM pts JOIN v ON v.cls = pts.cls AND v.v IS NOT NULL
GROUP BY pts.cls, i, x, n, h
"""
