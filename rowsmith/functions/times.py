"""Dates that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(moment: str | Column) -> Column:
    """The UTC date of a timestamp."""
    column = F.col(moment) if isinstance(moment, str) else moment
    return F.date_from_unix_date(F.floor(F.unix_seconds(column.cast("timestamp")) / 86400).cast("int"))


def monday(day: Column) -> Column:
    """The Monday of a date's week."""
    return F.date_sub(day, F.weekday(day))
