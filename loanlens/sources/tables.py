"""Parquet scans of the credit tables.

Float columns may hold NaN, which every job treats as missing; the scan turns
NaN into null once so that later aggregates, comparisons and joins follow SQL
null rules (in Spark NaN is not null, and ``NaN >= 0.3`` is true).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanlens import credit
from loanlens.functions.columns import col, is_float_type, nan_to_null


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float column, keeping names, order and types."""
    if not any(is_float_type(f.dataType) for f in df.schema.fields):
        return df
    return df.select(*[
        nan_to_null(col(f.name)).alias(f.name) if is_float_type(f.dataType) else col(f.name)
        for f in df.schema.fields
    ])


def scan_parquet(spark: SparkSession, path: str, nan_to_null_floats: bool = True) -> DataFrame:
    """Read one Parquet table; by default NaN in float columns becomes null."""
    df = spark.read.parquet(path)
    return nan_as_null(df) if nan_to_null_floats else df


def read_table(spark: SparkSession, data_dir: str, name: str,
               nan_to_null_floats: bool = True) -> DataFrame:
    """Read the table ``name`` from a data folder holding ``{name}.parquet``."""
    return scan_parquet(spark, credit.table_path(data_dir, name), nan_to_null_floats)


class CreditTables:
    """Lazy access to the credit tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def table(self, name: str, nan_to_null_floats: bool = True) -> DataFrame:
        return read_table(self.spark, self.data_dir, name, nan_to_null_floats)

    @property
    def application(self) -> DataFrame:
        return self.table(credit.APPLICATION)

    @property
    def bureau(self) -> DataFrame:
        return self.table(credit.BUREAU)

    @property
    def bureau_balance(self) -> DataFrame:
        return self.table(credit.BUREAU_BALANCE)

    @property
    def previous(self) -> DataFrame:
        return self.table(credit.PREVIOUS)

    @property
    def score_requests(self) -> DataFrame:
        return self.table(credit.SCORE_REQUESTS)

    @property
    def risk_model(self) -> DataFrame:
        return self.table(credit.RISK_MODEL)
