"""Plain lists as distributed, one-column tables.

A list keeps its order through a ``pos`` column. Lists held in memory by the
caller are small by nature and are distributed with ``createDataFrame``; lists
too large for one machine are stored as tables (``pos``, ``value``) and read
with their natural file splits, so nothing passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType


def distribute(
    spark: SparkSession,
    values: Sequence[Any],
    element_type: DataType | str,
    num_slices: int | None = None,
) -> DataFrame:
    """Distribute an in-memory list as rows ``pos, value`` over ``num_slices``
    partitions (the default parallelism when not given).

    The element type is declared, so integers stay INT rather than widening to
    BIGINT. Consecutive elements share a partition, as in a parallelized list.
    """
    if isinstance(element_type, str):
        schema: StructType | str = f"pos bigint, value {element_type}"
    else:
        schema = StructType(
            [StructField("pos", LongType(), False), StructField("value", element_type, True)]
        )
    rows = [(i, v) for i, v in enumerate(values)]
    if num_slices is None:
        # A local relation is sliced over the default parallelism in order.
        return spark.createDataFrame(rows, schema)
    # Explicit slicing: element i goes to slice i * n_slices // n, in order.
    sliced = spark.sparkContext.parallelize(rows, max(1, num_slices))
    return spark.createDataFrame(sliced, schema)


def list_table(df: DataFrame, value_col: str = "value") -> DataFrame:
    """A stored list as ``pos, value``: every element once, nulls, empty strings
    and repeats kept, spread over the scan's partitions."""
    return df.select(F.col("pos"), F.col(value_col).alias("value"))


def in_list_order(df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Place a list's elements over partitions in list order.

    Range partitioning on ``pos`` gives each partition a contiguous run of the
    list, and partition i precedes partition i + 1; sorting within partitions
    puts each run in order. The sort runs in parallel, one partition per task.
    Without ``num_partitions`` adaptive execution merges neighbouring ranges
    into partitions of its advisory size, which keeps the order and avoids a
    file per handful of elements.
    """
    if num_partitions is None:
        placed = df.repartitionByRange(F.col("pos"))
    else:
        placed = df.repartitionByRange(num_partitions, F.col("pos"))
    return placed.sortWithinPartitions("pos")
