"""CSV export and import of feature tables.

CSV is kept only as an exchange format; jobs pass tables to each other as
Parquet. Doubles are written in their shortest round-trip form, and an empty
field reads back as null, so a write followed by a read loses nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def sink_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header line.

    ``mode`` follows ``DataFrameWriter.mode``; pass ``"overwrite"`` only for a
    folder that the caller owns.
    """
    (df.write.mode(mode)
     .option("header", True)
     .option("escape", '"')
     .option("nullValue", "")
     .csv(path))


def scan_csv(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a CSV folder with a header, with the given schema or inferred types."""
    reader = spark.read.option("header", True).option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
