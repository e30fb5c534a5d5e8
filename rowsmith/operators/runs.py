"""Runs of consecutive rows, numbered for each key without bringing a key's rows together."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.session import checkpoint


def number_runs(
    rows: DataFrame, key: str, order: Sequence[str], state: Sequence[str], continues: Callable[[Column, Column], Column], firsts: bool = False
) -> DataFrame:
    """``rows`` with ``run``: from 1 in each ``key``, one more wherever a row doesn't continue the one before it.

    ``continues`` gets the ``state`` columns of the row before and of the row itself
    as structs. Rows without a key are left out.

    With ``firsts``, only the first row of each run is returned, with ``length``, the
    number of rows in the run, and ``next``, the first ``order`` column of the next run's
    first row. All rows of a run must then have the same state.

    The rows are sorted into ranges of equal size, so a key with very many of them is
    spread over tasks. Runs are numbered in each range. Only the first and the last key of
    a range can have rows in other ranges, and for these few keys the first and last row in
    each range decide how the numbers go on.
    """
    now, place = F.struct(*state), F.struct(*order)

    def follows(before: Column, row: Column) -> Column:
        return (before.isNotNull() & F.coalesce(continues(before, row), F.lit(False))).cast("int")

    ranged = rows.where(F.col(key).isNotNull()).repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id())
    within = Window.partitionBy(key, "_range").orderBy(*order)
    # Each column is looked up by itself: a struct of them would be sorted along with the rows.
    before = F.when(F.row_number().over(within) > 1, F.struct(*[F.lag(c).over(within).alias(c) for c in state]))
    local = ranged.withColumn("_new", 1 - follows(before, now))
    if firsts:
        size = F.count("*").over(within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        local = local.withColumns({"_at": F.row_number().over(within), "_end": size + 1}).where("_new = 1")
        length = F.coalesce(F.lead("_at").over(within), "_end") - F.col("_at")
        local = local.withColumns({"length": length, "next": F.lead(order[0]).over(within)}).drop("_at", "_end")
    edge = (F.row_number().over(within) == 1) | F.lead(F.lit(1)).over(within).isNull()
    local = checkpoint(local.withColumns({"_run": F.sum("_new").over(within), "_edge": edge}).drop("_new"))

    outer = local.groupBy("_range").agg(F.array(F.min(key), F.max(key)).alias("_keys")).select("_range", F.explode("_keys").alias(key))
    edges = checkpoint(local.where("_edge").join(F.broadcast(outer), [key, "_range"], "left_semi"))
    ranges = edges.groupBy(key, "_range").agg(
        F.max("_run").alias("_runs"), F.min_by(now, place).alias("_first"), F.max_by(now, place).alias("_last"), F.min(order[0]).alias("_start")
    )
    across = Window.partitionBy(key).orderBy("_range")
    ranges = ranges.withColumn("_joined", follows(F.lag("_last").over(across), F.col("_first")))
    earlier = F.sum(F.col("_runs") - F.col("_joined")).over(across.rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select(
        key, "_range", (F.coalesce(earlier, F.lit(0)) - F.col("_joined")).alias("_before"), F.lead("_start").over(across).alias("_later")
    )

    def numbered(some: DataFrame) -> DataFrame:
        found = some.join(F.broadcast(ranges), [key, "_range"], "left")
        return found.withColumn("run", F.coalesce("_before", F.lit(0)) + F.col("_run"))

    if not firsts:
        return numbered(local).select(*rows.columns, "run")
    # A run that goes on in further ranges has a first row in each of them.
    whole = numbered(local).where("_before is null or not _edge")
    parts = numbered(edges).withColumn("next", F.coalesce("next", "_later")).groupBy(key, "run").agg(
        F.min_by(F.struct(*rows.columns), "_range").alias("_row"), F.sum("length").alias("length"), F.max_by("next", "_range").alias("next")
    )
    return whole.select(*rows.columns, "run", "length", "next").unionByName(parts.select("_row.*", "run", "length", "next"))
