"""Jobs over stored lists (tables ``name_list`` and ``int_list``: pos, value)."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from rowsmith.operators.projections import add_constant, map_values, to_null
from rowsmith.session import new_dir
from rowsmith.sinks.text import read_text_folder, write_text_folder
from rowsmith.sources.collections import in_list_order, list_table
from rowsmith.sources.tables import read_table

# ---------------------------------------------------------------------------
# SQL stating the expected result of each job (run in DuckDB).

NAME_LIST_SQL = "SELECT pos, value FROM name_list"

NAME_LIST_LINES_SQL = (
    "SELECT unnest(string_split(coalesce(value, 'null'), chr(10))) AS value FROM name_list"
)

INTS_PLUS_TWO_SQL = "SELECT pos, value + 2 AS value FROM int_list ORDER BY pos"

INTS_AS_NULL_SQL = "SELECT pos, CAST(NULL AS INTEGER) AS value FROM int_list"

INTS_PARITY_SQL = """
SELECT pos, CASE WHEN value IS NULL THEN NULL WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS value
FROM int_list
"""


def distribute_names(spark: SparkSession, base: str) -> DataFrame:
    """The name list as a table spread over the scan's partitions: pos, value."""
    return list_table(read_table(spark, base, "name_list"))


def names_to_text_folder(
    spark: SparkSession, base: str, out: str | None = None, num_partitions: int | None = None
) -> DataFrame:
    """Save the name list as a new text folder, one line per element and one
    file per partition, elements in list order within and across files; null
    is written as 'null'. Returns the folder read back, one row per line."""
    names = in_list_order(list_table(read_table(spark, base, "name_list")), num_partitions)
    path = write_text_folder(names, out or new_dir(spark, "names_text"))
    return read_text_folder(spark, path)


def ints_add_two(spark: SparkSession, base: str) -> DataFrame:
    """Every integer plus 2 as INT, in list order; an overflow fails the job."""
    ints = read_table(spark, base, "int_list")
    return ints.select("pos", add_constant("value", 2, "int").alias("value")).orderBy("pos")


def ints_to_null(spark: SparkSession, base: str) -> DataFrame:
    """One null INT per element, keyed by position."""
    ints = read_table(spark, base, "int_list")
    return ints.select("pos", to_null(ints, "value"))


def parity(v: int | None) -> str | None:
    """'even' or 'odd' for an integer, null for null."""
    if v is None:
        return None
    return "even" if v % 2 == 0 else "odd"


def map_ints(
    spark: SparkSession,
    base: str,
    fn: Callable[[Any], Any] = parity,
    return_type: str | None = "string",
) -> DataFrame:
    """Apply a caller-supplied one-to-one function to every integer, lazily,
    with a declared result type (text by default, from ``parity``)."""
    return map_values(read_table(spark, base, "int_list"), fn, return_type)


def fetch_in_order(df: DataFrame, key: str = "pos"):
    """Iterate over the rows in ``key`` order, holding one partition on the
    caller at a time."""
    return df.orderBy(key).toLocalIterator()

