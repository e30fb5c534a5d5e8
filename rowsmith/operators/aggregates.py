"""Mergeable aggregates: a state with zero, reduce, merge and finish steps.

Two forms share one interface.

* Native. When the state is made of built-in aggregates (a sum and a count),
  Spark folds every partition into one state row map-side (partial aggregate),
  shuffles only those rows, merges them and finishes with an expression. This
  is the default and the fastest path; the integer mean is built this way.

* Python. A ``MergeableAggregate`` subclass supplies the four steps over Arrow
  batches. ``aggregate_column`` runs it at scale: ``mapInArrow`` folds each
  partition into one state per group without a shuffle, only states cross the
  shuffle, and an Arrow aggregate UDF merges them and finishes. A group's merge
  sees at most one state per input partition, however skewed the keys are.
  ``register_aggregate`` makes the same aggregate callable by name in SQL.
"""

from __future__ import annotations

import decimal
import warnings
from collections.abc import Iterator, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import ArrowUDFType
from pyspark.sql.types import DataType, DecimalType, LongType, StructField, StructType

from rowsmith.session import ship_library

# Exact type for totals: 38 digits hold any sum of 64-bit values over more
# rows than a cluster will ever hold (2^64 * 10^19 < 10^38).
EXACT_TOTAL = "decimal(38,0)"


# ---------------------------------------------------------------------------
# Native integer mean


def exact_total(c: str | Column) -> Column:
    """Sum of the non-null values in exact decimal arithmetic (no overflow)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast(EXACT_TOTAL))


def finish_mean(total: str, count: str) -> Column:
    """``total div count``: the quotient truncated toward zero as BIGINT, NULL
    when the count is 0."""
    return F.expr(f"CAST(`{total}` AS {EXACT_TOTAL}) div nullif(`{count}`, 0)").cast("bigint")


def mean_state(df: DataFrame, column: str) -> DataFrame:
    """The mergeable mean state over ``column`` and its finished value.

    One row, also for an empty input: ``total`` (exact sum of non-null values,
    0 when there are none), ``count`` (number of non-null values) and
    ``avg_age``-style ``mean``. Spark folds each partition into one partial
    (sum, count) state before the single-row exchange, then merges the states;
    the plan has no Python step.
    """
    state = df.agg(
        F.coalesce(exact_total(column), F.lit(0).cast(EXACT_TOTAL)).alias("total"),
        F.count(column).alias("count"),
    )
    return state.select("total", "count", finish_mean("total", "count").alias("mean"))


def integer_mean(df: DataFrame, column: str, alias: str = "mean") -> DataFrame:
    """Whole-table mean of an integral column as a BIGINT truncated toward zero."""
    return mean_state(df, column).select(F.col("mean").alias(alias))


# ---------------------------------------------------------------------------
# Python mergeable aggregates


class MergeableAggregate:
    """A user-defined aggregate given by its state type, result type and steps.

    Subclasses set ``state_schema`` (a DDL string or StructType), ``result_type``
    and implement:

    * ``zero()`` -> state: the state of no input.
    * ``reduce(state, values)`` -> state: fold a ``pyarrow.Array`` of input
      values (a batch, nulls included) into the state.
    * ``merge(a, b)`` -> state: combine two states; must be associative and
      commutative, since states merge in any grouping and order.
    * ``finish(state)`` -> result.

    A state is a dict keyed by the state schema's field names.
    """

    state_schema: str | StructType = ""
    result_type: str | DataType = ""
    # Optional: how each state field merges when every field merges on its own
    # by a built-in aggregate ("sum", "min" or "max"). States then merge with
    # Spark's own aggregates, partial step included, and only ``finish`` runs
    # in Python.
    field_merges: dict[str, str] | None = None

    def zero(self) -> dict[str, Any]:
        raise NotImplementedError

    def reduce(self, state: dict[str, Any], values: pa.Array) -> dict[str, Any]:
        raise NotImplementedError

    def merge(self, a: dict[str, Any], b: dict[str, Any]) -> dict[str, Any]:
        raise NotImplementedError

    def finish(self, state: dict[str, Any]) -> Any:
        raise NotImplementedError

    # Derived helpers -------------------------------------------------------

    def state_struct(self) -> StructType:
        """The state schema; DDL is parsed once on the driver and kept, so
        executors never need a session to read it."""
        s = self.state_schema
        if not isinstance(s, StructType):
            s = StructType.fromDDL(s)
            self.state_schema = s
        return s

    def state_names(self) -> list[str]:
        return self.state_struct().names

    def fold(self, batches: Iterator[pa.Array]) -> dict[str, Any]:
        state = self.zero()
        for values in batches:
            state = self.reduce(state, values)
        return state

    def merge_all(self, columns: Sequence[pa.Array]) -> dict[str, Any]:
        """Merge a batch of states given as one Arrow column per state field."""
        names = self.state_names()
        out = self.zero()
        for row in zip(*[c.to_pylist() for c in columns]):
            out = self.merge(out, dict(zip(names, row)))
        return out


class IntegerMean(MergeableAggregate):
    """Mean of integer values as a whole number.

    State ``total`` is the exact sum of non-null values and ``count`` their
    number; the result is total divided by count truncated toward zero, or
    NULL when the count is 0. Batches are summed as 38-digit decimals by Arrow,
    so no Python code runs per value and no sum overflows.
    """

    state_schema = StructType(
        [StructField("total", DecimalType(38, 0)), StructField("count", LongType())]
    )
    result_type = LongType()
    field_merges = {"total": "sum", "count": "sum"}

    def zero(self) -> dict[str, Any]:
        return {"total": decimal.Decimal(0), "count": 0}

    def reduce(self, state: dict[str, Any], values: pa.Array) -> dict[str, Any]:
        n = pc.count(values).as_py()
        if n == 0:
            return state
        total = pc.sum(values.cast(pa.decimal128(38, 0))).as_py()
        return {"total": state["total"] + total, "count": state["count"] + n}

    def merge(self, a: dict[str, Any], b: dict[str, Any]) -> dict[str, Any]:
        return {"total": a["total"] + b["total"], "count": a["count"] + b["count"]}

    def finish(self, state: dict[str, Any]) -> int | None:
        if not state["count"]:
            return None
        total, count = int(state["total"]), int(state["count"])
        q = abs(total) // count
        return q if total >= 0 else -q


# Column name the value takes inside the fold.
_VALUE = "__value"
# Slice of a group's values folded at a time by the one-call SQL form.
_FOLD_SLICE = 1 << 16
# Group states a partition's fold holds before it hands them on; merging is
# associative, so emitting a group's state early only adds one more state.
MAX_FOLD_STATES = 100_000


def _state_batch(agg: MergeableAggregate, keys: list[tuple], states: list[dict], key_names, schema):
    cols = {}
    for i, k in enumerate(key_names):
        cols[k] = [key[i] for key in keys]
    for name in agg.state_names():
        cols[name] = [s[name] for s in states]
    return pa.RecordBatch.from_pydict(cols, schema=schema)


def fold_partitions(
    df: DataFrame, agg: MergeableAggregate, column: str | Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Fold every partition into state rows per group, map-side.

    No shuffle happens here. Without grouping each partition yields exactly
    one state (the zero state for a partition with no rows). With grouping a
    partition yields one state per group it holds, emitted early whenever
    ``MAX_FOLD_STATES`` groups are held, so memory stays bounded however many
    distinct keys a partition has.
    """
    keys = list(group_by)
    agg.state_struct()  # resolve the state layout before the closure ships
    ship_library(df.sparkSession)
    value = F.col(column) if isinstance(column, str) else column
    src = df.select(*keys, value.alias(_VALUE))
    key_fields = [f for f in src.schema.fields if f.name in keys]
    out_schema = StructType(key_fields + list(agg.state_struct().fields))

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrow_schema = pa.schema(
            [pa.field(f.name, _arrow_type(f.dataType)) for f in out_schema.fields]
        )
        if not keys:
            state = agg.zero()
            for b in batches:
                state = agg.reduce(state, b.column(_VALUE))
            yield _state_batch(agg, [()], [state], keys, arrow_schema)
            return
        states: dict[tuple, dict] = {}
        for b in batches:
            if b.num_rows == 0:
                continue
            table = pa.Table.from_batches([b])
            grouped = table.group_by(keys, use_threads=False).aggregate([(_VALUE, "list")])
            key_cols = [grouped.column(k).to_pylist() for k in keys]
            lists = grouped.column(f"{_VALUE}_list")
            for i in range(grouped.num_rows):
                key = tuple(c[i] for c in key_cols)
                values = lists[i].values
                state = states.get(key)
                states[key] = agg.reduce(agg.zero() if state is None else state, values)
            if len(states) >= MAX_FOLD_STATES:
                yield _state_batch(agg, list(states), list(states.values()), keys, arrow_schema)
                states = {}
        if states:
            yield _state_batch(agg, list(states), list(states.values()), keys, arrow_schema)

    return src.mapInArrow(fold, out_schema)


def _arrow_type(t: DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(t)


def merge_udf(agg: MergeableAggregate):
    """An Arrow aggregate UDF over the state columns that merges and finishes."""
    agg.state_struct()

    def merge_finish(*columns: pa.Array) -> Any:
        return agg.finish(agg.merge_all(columns))

    return _grouped_agg_udf(merge_finish, agg.result_type)


def finish_udf(agg: MergeableAggregate):
    """An Arrow scalar UDF that finishes merged states, one Arrow batch at a time."""
    agg.state_struct()
    names = agg.state_names()
    result = agg.result_type

    def finish_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*[c.to_pylist() for c in columns])
        values = [agg.finish(dict(zip(names, row))) for row in rows]
        return pa.array(values, type=_arrow_type(_as_type(result)))

    with warnings.catch_warnings():
        warnings.simplefilter("ignore", UserWarning)
        return F.arrow_udf(finish_batch, result, ArrowUDFType.SCALAR)


def _as_type(t: str | DataType) -> DataType:
    return t if isinstance(t, DataType) else StructType.fromDDL(f"v {t}").fields[0].dataType


def _grouped_agg_udf(fn, result_type):
    """An Arrow grouped-aggregate UDF. The type is given explicitly because a
    variadic state merge has no type-hint form; PySpark's notice about
    preferring type hints is therefore expected and silenced here."""
    with warnings.catch_warnings():
        warnings.simplefilter("ignore", UserWarning)
        return F.arrow_udf(fn, result_type, ArrowUDFType.GROUPED_AGG)


def aggregate_column(
    df: DataFrame,
    agg: MergeableAggregate,
    column: str | Column,
    group_by: Sequence[str] = (),
    alias: str = "result",
) -> DataFrame:
    """Run a Python mergeable aggregate over a column, optionally per group.

    Partitions fold to states map-side, states shuffle on the group keys and
    merge, and ``finish`` gives one row per group (exactly one row without
    grouping, also for an empty input).
    """
    keys = list(group_by)
    states = fold_partitions(df, agg, column, keys)
    cols = [F.col(c) for c in agg.state_names()]
    if agg.field_merges and set(agg.field_merges) == set(agg.state_names()):
        # Native merge: built-in aggregates combine the states (map-side first),
        # and the finish runs over Arrow batches of merged states.
        if not keys:
            zero = agg.zero()
            zero_row = df.sparkSession.createDataFrame(
                [tuple(zero[n] for n in agg.state_names())], agg.state_struct()
            )
            states = states.unionByName(zero_row)
        merges = [
            getattr(F, agg.field_merges[n])(n).cast(agg.state_struct()[n].dataType).alias(n)
            for n in agg.state_names()
        ]
        merged = states.groupBy(*keys).agg(*merges)
        return merged.select(*keys, finish_udf(agg)(*cols).alias(alias))
    if not keys:
        spark = df.sparkSession
        zero = agg.zero()
        zero_row = spark.createDataFrame([tuple(zero[n] for n in agg.state_names())], agg.state_struct())
        states = states.unionByName(zero_row)
        return states.agg(merge_udf(agg)(*cols).alias(alias))
    return states.groupBy(*keys).agg(merge_udf(agg)(*cols).alias(alias))


def fold_udtf(agg: MergeableAggregate):
    """An Arrow table function that folds its input into one state per input
    partition: ``name_fold(TABLE(SELECT x FROM v))`` in SQL. The last column of
    the table argument is the value. It runs in the scan's tasks, so raw rows
    never cross a shuffle; each partition with rows emits exactly one state
    row (an empty partition emits none: its state is the zero, which merging
    ignores, and Spark cannot attach a table function's final rows to a
    partition that had no input)."""
    agg.state_struct()
    names = agg.state_names()
    arrow_types = [_arrow_type(f.dataType) for f in agg.state_struct().fields]

    class Fold:
        def __init__(self):
            self.state = agg.zero()
            self.seen = False

        def eval(self, batch: pa.RecordBatch):
            self.seen = True
            self.state = agg.reduce(self.state, batch.column(batch.num_columns - 1))
            return iter(())

        def terminate(self):
            if not self.seen:
                return
            yield pa.table(
                {n: pa.array([self.state[n]], t) for n, t in zip(names, arrow_types)}
            )

    return F.arrow_udtf(Fold, returnType=agg.state_struct())


def fold_by_udtf(agg: MergeableAggregate, key_schema: str | StructType):
    """An Arrow table function that folds its input into one state per group
    key and input partition: ``name_fold_by(TABLE(SELECT k1, ..., x FROM v))``,
    keys first and the value last, key types as declared in ``key_schema``.

    It runs in the scan's tasks, so raw rows never cross a shuffle; a hot key
    yields one state per partition. States are emitted early whenever
    ``MAX_FOLD_STATES`` groups are held, so memory stays bounded.
    """
    agg.state_struct()
    keys = key_schema if isinstance(key_schema, StructType) else StructType.fromDDL(key_schema)
    key_names = keys.names
    out = StructType(list(keys.fields) + list(agg.state_struct().fields))
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in out.fields])
    max_states = MAX_FOLD_STATES

    class FoldBy:
        def __init__(self):
            self.states: dict[tuple, dict] = {}

        def eval(self, batch: pa.RecordBatch):
            table = pa.Table.from_batches([batch]).rename_columns([*key_names, _VALUE])
            grouped = table.group_by(key_names, use_threads=False).aggregate([(_VALUE, "list")])
            key_cols = [grouped.column(k).to_pylist() for k in key_names]
            lists = grouped.column(f"{_VALUE}_list")
            for i in range(grouped.num_rows):
                key = tuple(c[i] for c in key_cols)
                state = self.states.get(key)
                self.states[key] = agg.reduce(agg.zero() if state is None else state, lists[i].values)
            if len(self.states) >= max_states:
                yield self._emit()

        def terminate(self):
            if self.states:
                yield self._emit()

        def _emit(self) -> pa.Table:
            states, self.states = self.states, {}
            batch = _state_batch(agg, list(states), list(states.values()), key_names, arrow_schema)
            return pa.Table.from_batches([batch])

    return F.arrow_udtf(FoldBy, returnType=out)


def register_aggregate(
    spark: SparkSession,
    name: str,
    agg: MergeableAggregate,
    key_schema: str | StructType | None = None,
) -> None:
    """Make ``agg`` callable by name in SQL.

    * ``name(x)`` aggregates raw values in one call per group. Spark gives a
      Python aggregate no partial step, so each group's values reach one task,
      where they are folded slice by slice into states that are then merged.
      Use it for bounded groups.
    * ``name_fold(TABLE(...))`` folds each input partition into one state with
      no shuffle, and ``name_merge(s1, ..., sk)`` merges states and finishes:
      ``SELECT name_merge(s1, ..., sk) FROM name_fold(TABLE(SELECT x FROM v))``
      handles inputs of any size, since only one state per partition reaches
      the merge. ``name_finish(s1, ..., sk)`` finishes states merged by SQL's
      own aggregates, for aggregates whose fields merge on their own (such as
      ``name_finish(sum(total), sum(count))``).
    * With ``key_schema`` (the group keys' DDL, such as ``"id bigint"``), also
      ``name_fold_by(TABLE(SELECT k, x FROM v))``, which folds per key and
      partition; merge its states with ``GROUP BY k`` and ``name_merge`` or
      ``name_finish``.
    """
    agg.state_struct()
    ship_library(spark)

    def one_call(values: pa.Array) -> Any:
        slices = (values.slice(i, _FOLD_SLICE) for i in range(0, len(values), _FOLD_SLICE))
        partials = [agg.reduce(agg.zero(), s) for s in slices]
        state = agg.zero()
        for p in partials:
            state = agg.merge(state, p)
        return agg.finish(state)

    spark.udf.register(name, _grouped_agg_udf(one_call, agg.result_type))
    spark.udf.register(f"{name}_merge", merge_udf(agg))
    spark.udf.register(f"{name}_finish", finish_udf(agg))
    if key_schema is not None:
        spark.udtf.register(f"{name}_fold_by", fold_by_udtf(agg, key_schema))
    spark.udtf.register(f"{name}_fold", fold_udtf(agg))
