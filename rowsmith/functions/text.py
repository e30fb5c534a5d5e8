"""Render values as text the way a JVM program prints them.

All helpers return Columns built from Spark expressions, so they stay inside
whole-stage code generation and never start a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text printed for a missing value, as Java's string conversion writes it.
NULL_TEXT = "null"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_text(c: str | Column) -> Column:
    """The value as text: numbers in decimal, strings unchanged, null as 'null'."""
    return F.coalesce(_col(c).cast("string"), F.lit(NULL_TEXT))


def prefixed(c: str | Column, label: str = "Name:") -> Column:
    """``label`` followed by the value's text, so 'Alice' becomes 'Name:Alice'."""
    return F.concat(F.lit(label), as_text(c))


def joined_line(cols: Sequence[str | Column], sep: str = ",") -> Column:
    """Fields joined by ``sep`` with no quoting or escaping; null is written 'null'."""
    return F.concat_ws(sep, *[as_text(c) for c in cols])


def row_text(cols: Sequence[str | Column]) -> Column:
    """A whole row printed as '[v1,v2,...]', fields in the order given."""
    return F.concat(F.lit("["), joined_line(cols, ","), F.lit("]"))


def shorten(c: str | Column, width: int = 20) -> Column:
    """Text longer than ``width`` code points becomes its first ``width - 3`` plus '...'.

    Shorter text, line breaks and spaces included, is unchanged and null stays
    null. Spark counts and slices strings by code point.
    """
    if width < 4:
        raise ValueError("width must leave room for the '...' marker")
    col = _col(c)
    return F.when(
        F.length(col) > width, F.concat(F.substring(col, 1, width - 3), F.lit("..."))
    ).otherwise(col)
