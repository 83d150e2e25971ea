"""Credit-history jobs: roll bureau credits, their monthly balances and earlier
applications up to one row per applicant, and attach them to the applicants.

Each ``*_job(spark, data_dir)`` reads the tables below ``data_dir`` and returns
a DataFrame. The ``*_SQL`` constants state the same results in plain SQL over
the raw tables (NaN is turned into NULL with ``isnan``); the tests run them in
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import equals_flag, safe_ratio
from loanlens.operators import rollup as R
from loanlens.operators import timelines
from loanlens.operators.asof import totals_before
from loanlens.sources.tables import CreditTables


def balance_rollup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credit in bureau_balance: earliest and latest month, and its row count."""
    return R.balance_rollup(CreditTables(spark, data_dir).bureau_balance)


def credit_with_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bureau credit with its balance-history summary, null when it has none."""
    t = CreditTables(spark, data_dir)
    return R.credit_with_balance(t.bureau, t.bureau_balance)


def bureau_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 credit-history features per applicant found in bureau."""
    t = CreditTables(spark, data_dir)
    return R.bureau_features(t.bureau, t.bureau_balance)


def previous_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16 earlier-application features per applicant found in previous_application."""
    return R.previous_features(CreditTables(spark, data_dir).previous)


def previous_status_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approved, refused and canceled earlier applications per applicant."""
    return R.previous_status_counts(CreditTables(spark, data_dir).previous)


def credits_per_applicant_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of bureau credits per applicant that has any."""
    return R.group_sizes(CreditTables(spark, data_dir).bureau, credit.APP_KEY, "credits")


def applicant_credit_history(application: DataFrame, bureau: DataFrame,
                             balance: DataFrame) -> DataFrame:
    """Outcome, credit-to-income ratio and the credit-history features per applicant."""
    base = application.select(
        credit.APP_KEY, credit.LABEL,
        safe_ratio(F.col("AMT_CREDIT"), F.col("AMT_INCOME_TOTAL")).alias("CREDIT_INCOME_RATIO"))
    return R.attach(base, R.bureau_features(bureau, balance))


def applicant_credit_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicant with outcome, debt burden and credit history side by side."""
    t = CreditTables(spark, data_dir)
    return applicant_credit_history(t.application, t.bureau, t.bureau_balance)


def applicant_previous_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every applicant with outcome and the 16 earlier-application features."""
    t = CreditTables(spark, data_dir)
    base = t.application.select(credit.APP_KEY, credit.LABEL)
    return R.attach(base, R.previous_features(t.previous))


def arrears_default_rate(application: DataFrame, bureau: DataFrame, balance: DataFrame) -> DataFrame:
    """Default rate by each applicant's worst monthly arrears status.

    A month's ``STATUS`` of 0 to 5 is its arrears bucket (C closed and X
    unknown carry none). The worst bucket is taken per credit, then per
    applicant, both as partial-aggregated rollups, so the hot credit with a
    large share of the balance rows adds one row per task. Applicants with no
    graded month fall in ``none``.
    """
    graded = (balance.where(F.col("STATUS").rlike("^[0-5]$"))
              .groupBy(credit.BUREAU_KEY).agg(F.max(F.col("STATUS").cast("int")).alias("worst")))
    per_applicant = (bureau.select(credit.BUREAU_KEY, credit.APP_KEY).join(graded, credit.BUREAU_KEY)
                     .groupBy(credit.APP_KEY).agg(F.max("worst").alias("worst")))
    rows = R.attach(application.select(credit.APP_KEY, credit.LABEL), per_applicant)
    return (rows.select(F.coalesce(F.col("worst").cast("string"), F.lit("none")).alias("worst_status"),
                        credit.LABEL)
            .groupBy("worst_status").agg(F.count(F.lit(1)).alias("applicants"),
                                          F.avg(credit.LABEL).alias("default_rate")))


def arrears_default_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicants and default rate per worst arrears bucket in their credit history."""
    t = CreditTables(spark, data_dir)
    return arrears_default_rate(t.application, t.bureau, t.bureau_balance)


def peak_open_credits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per applicant, the most credits and the largest credit total open at the same time."""
    peaks = timelines.peak_overlap(CreditTables(spark, data_dir).bureau, credit.APP_KEY, "DAYS_CREDIT",
                                   "DAYS_CREDIT_ENDDATE", "AMT_CREDIT_SUM")
    return peaks.withColumnRenamed("peak_rows", "peak_credits")


def arrears_spells_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credit, how many months were in arrears, in how many runs, and the longest run."""
    balance = CreditTables(spark, data_dir).bureau_balance
    found = timelines.spells(balance, credit.BUREAU_KEY, "MONTHS_BALANCE", F.col("STATUS").isin(*credit.ARREARS))
    return found.withColumnsRenamed({"months": "arrears_months", "longest": "longest_spell"})


def history_at_decision(prev: DataFrame, bureau: DataFrame) -> DataFrame:
    """Each earlier application with what was on record before its decision day.

    Records of the decision day itself do not count. A credit adds to the open ones on its
    first day and leaves them on its last; one that ends before it starts leaves at once.
    """
    none = F.lit(0)
    start, end = F.col("DAYS_CREDIT"), F.floor("DAYS_CREDIT_ENDDATE")
    opened = bureau.select(credit.APP_KEY, start.alias("day"), F.lit(1).alias("credits"),
                           F.coalesce("AMT_CREDIT_SUM", F.lit(0.0)).alias("amount"), F.lit(1).alias("open"))
    closed = bureau.where(end < timelines.NEVER).select(
        credit.APP_KEY, F.greatest(start, end).cast("long").alias("day"), none.alias("credits"), F.lit(0.0).alias("amount"),
        F.lit(-1).alias("open"))
    decided = prev.select(credit.APP_KEY, F.col("DAYS_DECISION").alias("day"), F.lit(1).alias("decisions"),
                          equals_flag(F.col(credit.PREV_STATUS_COLUMN), "Refused").alias("refused"))
    events = opened.unionByName(closed).unionByName(decided, allowMissingColumns=True)
    sums = {"BUREAU_CREDIT_COUNT": "credits", "BUREAU_AMT_CREDIT_SUM_SUM": "amount", "BUREAU_OPEN_COUNT": "open",
            "PREV_COUNT": "decisions", "PREV_NAME_CONTRACT_STATUS_Refused_SUM": "refused"}
    known = totals_before(events, credit.APP_KEY, "day", {n: F.coalesce(F.col(c), none) for n, c in sums.items()}, "last_credit")
    return (prev.select(credit.PREV_KEY, credit.APP_KEY, "DAYS_DECISION", credit.PREV_STATUS_COLUMN)
            .join(known.withColumnRenamed("day", "DAYS_DECISION"), [credit.APP_KEY, "DAYS_DECISION"], "left")
            .select(credit.PREV_KEY, credit.APP_KEY, "DAYS_DECISION", credit.PREV_STATUS_COLUMN, "BUREAU_CREDIT_COUNT",
                    "BUREAU_AMT_CREDIT_SUM_SUM", "BUREAU_OPEN_COUNT",
                    (F.col("DAYS_DECISION") - F.col("last_credit")).alias("DAYS_SINCE_CREDIT"),
                    "PREV_COUNT", "PREV_NAME_CONTRACT_STATUS_Refused_SUM"))


def history_at_decision_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of an applicant before each earlier decision."""
    t = CreditTables(spark, data_dir)
    return history_at_decision(t.previous, t.bureau)


# --- Reference SQL --------------------------------------------------------

BALANCE_ROLLUP_SQL = """
SELECT SK_ID_BUREAU, min(MONTHS_BALANCE) AS BB_MONTHS_MIN, max(MONTHS_BALANCE) AS BB_MONTHS_MAX,
       count(*) AS BB_SIZE
FROM bureau_balance WHERE SK_ID_BUREAU IS NOT NULL GROUP BY SK_ID_BUREAU
"""

CREDIT_WITH_BALANCE_SQL = f"""
SELECT b.SK_ID_BUREAU, b.SK_ID_CURR, r.BB_MONTHS_MIN, r.BB_MONTHS_MAX, r.BB_SIZE
FROM bureau b LEFT JOIN ({BALANCE_ROLLUP_SQL}) r ON b.SK_ID_BUREAU = r.SK_ID_BUREAU
"""

BUREAU_FEATURES_SQL = """
WITH bb AS (
  SELECT SK_ID_BUREAU, count(*) AS BB_SIZE FROM bureau_balance GROUP BY SK_ID_BUREAU
), b AS (
  SELECT b.SK_ID_CURR, b.DAYS_CREDIT,
         (CASE WHEN isnan(b.AMT_CREDIT_SUM_DEBT) THEN NULL ELSE b.AMT_CREDIT_SUM_DEBT END) AS debt,
         (CASE WHEN isnan(b.AMT_CREDIT_SUM) THEN NULL ELSE b.AMT_CREDIT_SUM END) AS amt,
         bb.BB_SIZE, b.CREDIT_TYPE, b.CREDIT_ACTIVE
  FROM bureau b LEFT JOIN bb ON b.SK_ID_BUREAU = bb.SK_ID_BUREAU
)
SELECT SK_ID_CURR,
  min(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MIN,
  max(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MAX,
  avg(DAYS_CREDIT) AS BUREAU_DAYS_CREDIT_MEAN,
  CAST(coalesce(sum(DAYS_CREDIT), 0) AS BIGINT) AS BUREAU_DAYS_CREDIT_SUM,
  coalesce(sum(debt), 0) AS BUREAU_AMT_CREDIT_SUM_DEBT_SUM,
  avg(debt) AS BUREAU_AMT_CREDIT_SUM_DEBT_MEAN,
  coalesce(sum(amt), 0) AS BUREAU_AMT_CREDIT_SUM_SUM,
  avg(amt) AS BUREAU_AMT_CREDIT_SUM_MEAN,
  avg(BB_SIZE) AS BUREAU_BB_SIZE_MEAN,
  CAST(coalesce(sum(BB_SIZE), 0) AS BIGINT) AS BUREAU_BB_SIZE_SUM,
  count(DISTINCT CREDIT_TYPE) AS BUREAU_CREDIT_TYPE_NUNIQUE,
  count(CREDIT_ACTIVE) AS BUREAU_CREDIT_ACTIVE_COUNT,
  count(*) AS BUREAU_CREDIT_COUNT
FROM b WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

PREVIOUS_FEATURES_SQL = """
WITH p AS (
  SELECT SK_ID_CURR, (CASE WHEN isnan(AMT_ANNUITY) THEN NULL ELSE AMT_ANNUITY END) AS ann,
         (CASE WHEN isnan(AMT_APPLICATION) THEN NULL ELSE AMT_APPLICATION END) AS app, DAYS_DECISION,
         (CASE WHEN isnan(CNT_PAYMENT) THEN NULL ELSE CNT_PAYMENT END) AS cnt, NAME_CONTRACT_STATUS AS st
  FROM previous_application WHERE SK_ID_CURR IS NOT NULL
)
SELECT SK_ID_CURR,
  avg(ann) AS PREV_AMT_ANNUITY_MEAN, min(ann) AS PREV_AMT_ANNUITY_MIN, max(ann) AS PREV_AMT_ANNUITY_MAX,
  avg(app) AS PREV_AMT_APPLICATION_MEAN, min(app) AS PREV_AMT_APPLICATION_MIN,
  max(app) AS PREV_AMT_APPLICATION_MAX, coalesce(sum(app), 0) AS PREV_AMT_APPLICATION_SUM,
  min(DAYS_DECISION) AS PREV_DAYS_DECISION_MIN, max(DAYS_DECISION) AS PREV_DAYS_DECISION_MAX,
  avg(DAYS_DECISION) AS PREV_DAYS_DECISION_MEAN,
  count(*) FILTER (WHERE st = 'Approved') AS PREV_NAME_CONTRACT_STATUS_Approved_SUM,
  count(*) FILTER (WHERE st = 'Refused') AS PREV_NAME_CONTRACT_STATUS_Refused_SUM,
  count(*) FILTER (WHERE st = 'Canceled') AS PREV_NAME_CONTRACT_STATUS_Canceled_SUM,
  avg(cnt) AS PREV_CNT_PAYMENT_MEAN, coalesce(sum(cnt), 0) AS PREV_CNT_PAYMENT_SUM,
  count(*) AS PREV_COUNT
FROM p GROUP BY SK_ID_CURR
"""

PREVIOUS_STATUS_COUNTS_SQL = """
SELECT SK_ID_CURR,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Approved') AS PREV_NAME_CONTRACT_STATUS_Approved_SUM,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Refused') AS PREV_NAME_CONTRACT_STATUS_Refused_SUM,
  count(*) FILTER (WHERE NAME_CONTRACT_STATUS = 'Canceled') AS PREV_NAME_CONTRACT_STATUS_Canceled_SUM,
  count(*) AS PREV_COUNT
FROM previous_application WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

CREDITS_PER_APPLICANT_SQL = """
SELECT SK_ID_CURR, count(*) AS credits FROM bureau WHERE SK_ID_CURR IS NOT NULL GROUP BY SK_ID_CURR
"""

APPLICANT_CREDIT_HISTORY_SQL = f"""
SELECT a.SK_ID_CURR, a.TARGET,
  (CASE WHEN isnan(a.AMT_CREDIT) THEN NULL ELSE a.AMT_CREDIT END)
    / nullif((CASE WHEN isnan(a.AMT_INCOME_TOTAL) THEN NULL ELSE a.AMT_INCOME_TOTAL END), 0) AS CREDIT_INCOME_RATIO,
  f.* EXCLUDE (SK_ID_CURR)
FROM application a LEFT JOIN ({BUREAU_FEATURES_SQL}) f ON a.SK_ID_CURR = f.SK_ID_CURR
"""

APPLICANT_PREVIOUS_HISTORY_SQL = f"""
SELECT a.SK_ID_CURR, a.TARGET, f.* EXCLUDE (SK_ID_CURR)
FROM application a LEFT JOIN ({PREVIOUS_FEATURES_SQL}) f ON a.SK_ID_CURR = f.SK_ID_CURR
"""

ARREARS_DEFAULT_RATE_SQL = """
WITH graded AS (
  SELECT SK_ID_BUREAU, max(CAST(STATUS AS INTEGER)) AS worst FROM bureau_balance
  WHERE regexp_matches(STATUS, '^[0-5]$') GROUP BY SK_ID_BUREAU
), per_applicant AS (
  SELECT b.SK_ID_CURR, max(g.worst) AS worst FROM bureau b JOIN graded g ON b.SK_ID_BUREAU = g.SK_ID_BUREAU
  GROUP BY b.SK_ID_CURR
)
SELECT coalesce(CAST(p.worst AS VARCHAR), 'none') AS worst_status, count(*) AS applicants,
       avg(a.TARGET) AS default_rate
FROM application a LEFT JOIN per_applicant p ON a.SK_ID_CURR = p.SK_ID_CURR
GROUP BY 1
"""

# The most is reached on a day on which a credit opens, the largest total there or (with
# negative amounts) on the day after one ends.
PEAK_OPEN_CREDITS_SQL = """
WITH c AS (
  SELECT SK_ID_CURR, DAYS_CREDIT AS d1, CASE WHEN isnan(DAYS_CREDIT_ENDDATE) THEN NULL ELSE DAYS_CREDIT_ENDDATE END AS d2,
         CASE WHEN AMT_CREDIT_SUM IS NULL OR isnan(AMT_CREDIT_SUM) THEN 0 ELSE AMT_CREDIT_SUM END AS amount
  FROM bureau
), days AS (
  SELECT SK_ID_CURR, d1 AS day FROM c UNION SELECT SK_ID_CURR, CAST(floor(d2) AS BIGINT) + 1 FROM c WHERE d2 IS NOT NULL
), per_day AS (
  SELECT d.SK_ID_CURR, d.day, count(c.d1) AS credits, coalesce(sum(c.amount), 0) AS amount
  FROM days d LEFT JOIN c ON c.SK_ID_CURR = d.SK_ID_CURR AND c.d1 <= d.day AND (c.d2 IS NULL OR c.d2 >= d.day)
  GROUP BY d.SK_ID_CURR, d.day
), most AS (SELECT SK_ID_CURR, max(credits) AS peak_credits, greatest(max(amount), 0) AS peak_amount FROM per_day GROUP BY 1)
SELECT m.SK_ID_CURR, m.peak_credits,
       (SELECT min(p.day) FROM per_day p
        WHERE p.SK_ID_CURR = m.SK_ID_CURR AND p.credits = m.peak_credits AND m.peak_credits > 0) AS peak_day,
       m.peak_amount
FROM most m
"""

# A run starts at a month in arrears whose previous month is not, and has as many months up to the next start.
ARREARS_SPELLS_SQL = """
WITH late AS (
  SELECT DISTINCT SK_ID_BUREAU AS id, MONTHS_BALANCE AS m FROM bureau_balance
  WHERE STATUS IN ('1', '2', '3', '4', '5') AND MONTHS_BALANCE IS NOT NULL
), starts AS (
  SELECT id, m, lead(m) OVER (PARTITION BY id ORDER BY m) AS next_start
  FROM late l WHERE NOT EXISTS (SELECT 1 FROM late b WHERE b.id = l.id AND b.m = l.m - 1)
), runs AS (
  SELECT s.id, s.m, count(*) AS n FROM starts s
  JOIN late l ON l.id = s.id AND l.m >= s.m AND (s.next_start IS NULL OR l.m < s.next_start) GROUP BY s.id, s.m
)
SELECT b.SK_ID_BUREAU, CAST(coalesce(sum(r.n), 0) AS BIGINT) AS arrears_months, count(r.n) AS spells,
       coalesce(max(r.n), 0) AS longest_spell, max(r.m) FILTER (WHERE r.n = t.n) AS longest_from
FROM (SELECT DISTINCT SK_ID_BUREAU FROM bureau_balance) b LEFT JOIN runs r ON r.id = b.SK_ID_BUREAU
LEFT JOIN (SELECT id, max(n) AS n FROM runs GROUP BY id) t ON t.id = b.SK_ID_BUREAU
GROUP BY b.SK_ID_BUREAU
"""

HISTORY_AT_DECISION_SQL = """
WITH c AS (
  SELECT p.SK_ID_PREV, count(b.DAYS_CREDIT) AS credits,
         coalesce(sum(CASE WHEN NOT isnan(b.AMT_CREDIT_SUM) THEN b.AMT_CREDIT_SUM END), 0) AS amount,
         count(b.DAYS_CREDIT) FILTER (WHERE b.DAYS_CREDIT_ENDDATE IS NULL OR isnan(b.DAYS_CREDIT_ENDDATE)
                                        OR b.DAYS_CREDIT_ENDDATE >= p.DAYS_DECISION) AS still_open,
         p.DAYS_DECISION - max(b.DAYS_CREDIT) AS since
  FROM previous_application p LEFT JOIN bureau b ON b.SK_ID_CURR = p.SK_ID_CURR AND b.DAYS_CREDIT < p.DAYS_DECISION
  GROUP BY p.SK_ID_PREV, p.DAYS_DECISION
), d AS (
  SELECT p.SK_ID_PREV, count(e.SK_ID_PREV) AS decisions,
         count(e.SK_ID_PREV) FILTER (WHERE e.NAME_CONTRACT_STATUS = 'Refused') AS refused
  FROM previous_application p
  LEFT JOIN previous_application e ON e.SK_ID_CURR = p.SK_ID_CURR AND e.DAYS_DECISION < p.DAYS_DECISION
  GROUP BY p.SK_ID_PREV
)
SELECT p.SK_ID_PREV, p.SK_ID_CURR, p.DAYS_DECISION, p.NAME_CONTRACT_STATUS, c.credits AS BUREAU_CREDIT_COUNT,
       c.amount AS BUREAU_AMT_CREDIT_SUM_SUM, c.still_open AS BUREAU_OPEN_COUNT, c.since AS DAYS_SINCE_CREDIT,
       d.decisions AS PREV_COUNT, d.refused AS PREV_NAME_CONTRACT_STATUS_Refused_SUM
FROM previous_application p JOIN c ON p.SK_ID_PREV = c.SK_ID_PREV JOIN d ON p.SK_ID_PREV = d.SK_ID_PREV
"""
