"""Functions registered for SQL.

A function whose body is a SQL expression is registered as a temporary SQL
function; Catalyst inlines its body into the plan, so calls cost the same as
writing the expression out and stay inside code generation. Plain Python
functions are registered as Arrow-batched UDFs.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from rowsmith.functions.text import NULL_TEXT
from rowsmith.session import ship_library


def register_sql_function(
    spark: SparkSession, name: str, params: str, return_type: str, body: str
) -> None:
    """Register ``name(params) RETURNS return_type RETURN body`` for this session,
    replacing any earlier function of that name."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) "
        f"RETURNS {return_type} RETURN {body}"
    )


def register_prefix_function(spark: SparkSession, name: str = "prefixName", label: str = "Name:") -> None:
    """Register ``name(s)``: ``label`` followed by ``s`` unchanged, or by 'null'
    when ``s`` is null (as Java's string concatenation prints it)."""
    quoted = label.replace("'", "''")
    register_sql_function(
        spark, name, "s STRING", "STRING", f"concat('{quoted}', coalesce(s, '{NULL_TEXT}'))"
    )


def register_python_function(
    spark: SparkSession, name: str, fn: Callable[..., Any], return_type: DataType | str
) -> None:
    """Register a plain Python scalar function under ``name`` with a declared
    return type; it runs on the executors over Arrow batches."""
    ship_library(spark)
    spark.udf.register(name, F.udf(fn, return_type, useArrow=True))
