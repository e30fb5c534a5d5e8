"""Read the Parquet tables a job works on.

A table ``name`` lives at ``<base>/<name>.parquet``. Reading through
``spark.read.parquet`` lets Catalyst prune columns and push filters into the
scan, so callers select only what they need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def landed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Landed user JSON lines: line_id, file_name, line_no, value, landed_at."""
    return read_table(spark, base, "user_json")


def user_rows(spark: SparkSession, base: str) -> DataFrame:
    """User records after a JSON scan: age, id, name."""
    return read_table(spark, base, "user_rows")
