"""Ingestion checks of the raw credit tables.

``ingest_credit_tables`` loads the four tables, counts NaN cells, duplicate
keys and duplicate rows, refuses tables whose key repeats, and writes typed
copies with NaN as null for the later jobs. ``validate_credit_keys`` counts
rows whose parent key is missing.

Every check first reduces the child table to one row per key with its row
count (a map-side combined aggregate), so a key that holds a large share of
the rows never lands whole in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens import credit
from loanlens.functions.columns import col, is_float_type
from loanlens.session import new_work_dir
from loanlens.sources.tables import CreditTables, nan_as_null


def orphan_check(name: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``child`` whose key has no row in ``parent``: one summary row."""
    per_key = child.groupBy(col(child_key).alias("_k")).agg(F.count(F.lit(1)).alias("_rows"))
    keys = (parent.select(col(parent_key).alias("_k")).where(col("_k").isNotNull()).distinct()
            .withColumn("_found", F.lit(True)))
    linked = per_key.join(keys, "_k", "left")
    orphan = col("_found").isNull()
    return linked.agg(
        F.lit(name).alias("check_name"),
        F.coalesce(F.sum(F.when(orphan, col("_rows"))), F.lit(0)).alias("bad_rows"),
        F.coalesce(F.sum("_rows"), F.lit(0)).alias("checked_rows"),
        F.count(F.when(orphan, col("_k"))).alias("distinct_keys"))


def validate_credit_keys(t: CreditTables) -> DataFrame:
    checks = [
        orphan_check("bureau_without_applicant", t.bureau, credit.APP_KEY, t.application, credit.APP_KEY),
        orphan_check("balance_without_credit", t.bureau_balance, credit.BUREAU_KEY, t.bureau, credit.BUREAU_KEY),
        orphan_check("previous_without_applicant", t.previous, credit.APP_KEY, t.application, credit.APP_KEY),
        orphan_check("applicant_without_credit", t.application, credit.APP_KEY, t.bureau, credit.APP_KEY),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out


def validate_credit_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that point to a missing applicant or credit, per link between the tables."""
    return validate_credit_keys(CreditTables(spark, data_dir))


def table_quality(raw: DataFrame, key: str | None) -> dict:
    """Rows, NaN cells, duplicate keys and duplicate rows of one raw table (collected)."""
    floats = [f.name for f in raw.schema.fields if is_float_type(f.dataType)]
    first = raw.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count_if(F.isnan(col(c))).alias(f"_nan{i}") for i, c in enumerate(floats)],
                    *([F.count_distinct(col(key)).alias("_keys"), F.count_if(col(key).isNull()).alias("_nullkeys")]
                      if key else [])).collect()[0]
    rows = first["rows"]
    nan = sum(first[f"_nan{i}"] for i in range(len(floats)))
    dup_keys = None
    if key:
        distinct_keys = first["_keys"] + (1 if first["_nullkeys"] else 0)
        dup_keys = rows - distinct_keys
    # rows with unique keys cannot repeat
    distinct_rows = rows if dup_keys == 0 else nan_as_null(raw).groupBy(*[col(c) for c in raw.columns]).count().count()
    return {"rows": rows, "nan_values": nan, "duplicate_keys": dup_keys, "duplicate_rows": rows - distinct_rows}


def ingest_credit_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Check the four credit tables, then write them; a repeated key fails before anything is written."""
    t = CreditTables(spark, data_dir)
    summary = []
    for name in credit.CREDIT_TABLES:
        raw = t.table(name, nan_to_null_floats=False)
        key = credit.TABLE_KEYS[name]
        q = table_quality(raw, key)
        if key and q["duplicate_keys"]:
            raise ValueError(f"{name}: {q['duplicate_keys']} rows repeat a {key} value")
        summary.append((name, q["rows"], q["nan_values"], q["duplicate_keys"], q["duplicate_rows"]))
    for name in credit.CREDIT_TABLES:
        t.table(name).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.createDataFrame(
        summary, "table_name string, rows long, nan_values long, duplicate_keys long, duplicate_rows long")


def ingest_credit_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per credit table: rows, NaN cells made null, duplicate keys and duplicate rows."""
    return ingest_credit_tables(spark, data_dir, new_work_dir(spark, "ingested"))


VALIDATE_CREDIT_KEYS_SQL = """
SELECT 'bureau_without_applicant' AS check_name,
       count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application
                                                      WHERE SK_ID_CURR IS NOT NULL)) AS bad_rows,
       count(*) AS checked_rows,
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application
                                                      WHERE SK_ID_CURR IS NOT NULL)) AS distinct_keys
FROM bureau
UNION ALL
SELECT 'balance_without_credit',
       count(*) FILTER (WHERE SK_ID_BUREAU IS NULL OR SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau
                                                      WHERE SK_ID_BUREAU IS NOT NULL)),
       count(*),
       count(DISTINCT SK_ID_BUREAU) FILTER (WHERE SK_ID_BUREAU NOT IN (SELECT SK_ID_BUREAU FROM bureau
                                                      WHERE SK_ID_BUREAU IS NOT NULL))
FROM bureau_balance
UNION ALL
SELECT 'previous_without_applicant',
       count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application
                                                      WHERE SK_ID_CURR IS NOT NULL)),
       count(*),
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM application
                                                      WHERE SK_ID_CURR IS NOT NULL))
FROM previous_application
UNION ALL
SELECT 'applicant_without_credit',
       count(*) FILTER (WHERE SK_ID_CURR IS NULL OR SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM bureau
                                                      WHERE SK_ID_CURR IS NOT NULL)),
       count(*),
       count(DISTINCT SK_ID_CURR) FILTER (WHERE SK_ID_CURR NOT IN (SELECT SK_ID_CURR FROM bureau
                                                      WHERE SK_ID_CURR IS NOT NULL))
FROM application
"""
