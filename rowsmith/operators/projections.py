"""Row-preserving operators: projection, positional fields, record binding and maps.

Each operator keeps one output row per input row and is a narrow projection,
so Spark runs it inside the scan's stage with no shuffle. Type changes that
can lose data are checked explicitly with ``raise_error`` instead of relying on
the session's ANSI setting, so a job fails the same way on every cluster.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from rowsmith.session import ship_library

# Value ranges of the integral SQL types a column can be narrowed to.
INTEGRAL_RANGES: dict[str, tuple[int, int]] = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "bigint": (-(2**63), 2**63 - 1),
}
_ALIASES = {"integer": "int", "long": "bigint", "short": "smallint", "byte": "tinyint"}


def _norm_type(t: str) -> str:
    t = t.strip().lower()
    return _ALIASES.get(t, t)


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pick and reorder columns by name; values, nulls and repeats unchanged."""
    return df.select(*[F.col(n) for n in names])


def checked_cast(c: Column, to_type: str, what: str) -> Column:
    """Cast to an integral type, failing the job with an overflow error when a
    non-null value lies outside the target range. Other casts are plain casts."""
    t = _norm_type(to_type)
    if t not in INTEGRAL_RANGES:
        return c.cast(t)
    lo, hi = INTEGRAL_RANGES[t]
    message = F.concat(
        F.lit(f"CAST_OVERFLOW: {what} value "),
        c.cast("string"),
        F.lit(f" does not fit {t.upper()}"),
    )
    return F.when(c.isNotNull() & ~c.between(lo, hi), F.raise_error(message)).otherwise(
        c.cast(t)
    )


def fits(c: Column, to_type: str) -> Column:
    """True when the value is non-null and lies in the range of an integral type."""
    lo, hi = INTEGRAL_RANGES[_norm_type(to_type)]
    return c.isNotNull() & c.between(lo, hi)


def field_at(df: DataFrame, position: int, to_type: str, alias: str | None = None) -> Column:
    """The column at a zero-based position of ``df``'s schema, as ``to_type``.

    Positions follow the DataFrame's own column order. A value that does not
    fit the type gives null and the row is kept.
    """
    names = df.columns
    if not 0 <= position < len(names):
        raise IndexError(f"position {position} is outside the {len(names)} columns {names}")
    name = names[position]
    return F.col(name).try_cast(to_type).alias(alias or name)


def bind_record(df: DataFrame, record: Mapping[str, str] | StructType) -> DataFrame:
    """Bind columns to a declared record type by name, not by position.

    Output columns follow the record's order and types. Narrowing to a smaller
    integral type fails the job on overflow; any other type changes use plain
    casts (a BIGINT age becomes its decimal text). A record field missing from
    the input is an error that names it.
    """
    fields = _record_fields(record)
    missing = [n for n, _ in fields if n not in df.columns]
    if missing:
        raise ValueError(
            f"record field(s) {missing} missing from the input columns {df.columns}"
        )
    return df.select(*[checked_cast(F.col(n), t, n).alias(n) for n, t in fields])


def bindable(df: DataFrame, record: Mapping[str, str] | StructType) -> Column:
    """True for rows whose values all fit the record: integral fields must be
    present and in range, so a null or overflowing key cannot be bound."""
    checks = [
        fits(F.col(n), t) for n, t in _record_fields(record) if _norm_type(t) in INTEGRAL_RANGES
    ]
    out = F.lit(True)
    for c in checks:
        out = out & c
    return out


def _record_fields(record: Mapping[str, str] | StructType) -> list[tuple[str, str]]:
    if isinstance(record, StructType):
        return [(f.name, f.dataType.simpleString()) for f in record.fields]
    return list(record.items())


def add_constant(c: str | Column, k: int, to_type: str = "int") -> Column:
    """``c + k`` in ``to_type``; the job fails with ARITHMETIC_OVERFLOW when a
    result leaves the type's range. Null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    lo, hi = INTEGRAL_RANGES[_norm_type(to_type)]
    wide = col.cast("decimal(38,0)") + F.lit(k)
    message = F.concat(
        F.lit("ARITHMETIC_OVERFLOW: "),
        col.cast("string"),
        F.lit(f" + {k} leaves the {to_type.upper()} range"),
    )
    return F.when(wide.isNotNull() & ~wide.between(lo, hi), F.raise_error(message)).otherwise(
        wide.cast(to_type)
    )


def to_null(df: DataFrame, column: str) -> Column:
    """A null of the column's own type, one per row."""
    return F.lit(None).cast(df.schema[column].dataType).alias(column)


def map_values(
    df: DataFrame,
    fn: Callable[[Any], Any],
    return_type: DataType | str | None = None,
    column: str = "value",
    keep: Sequence[str] = ("pos",),
) -> DataFrame:
    """Apply a one-to-one function to every element, lazily.

    With no ``return_type``, ``fn`` takes and returns a Column and runs as a
    JVM expression. With a ``return_type``, ``fn`` is plain Python over one
    value and runs as an Arrow-batched UDF; the declared type may differ from
    the input's. Nothing runs until an action asks for the rows.
    """
    if return_type is None:
        out = fn(F.col(column))
        if not isinstance(out, Column):
            raise TypeError("without a return_type, fn must map a Column to a Column")
    else:
        ship_library(df.sparkSession)
        out = F.udf(fn, return_type, useArrow=True)(F.col(column))
    return df.select(*keep, out.alias(column))
