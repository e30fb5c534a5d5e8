"""Previews: the first rows of a table in a fixed order, with long cells shortened.

A preview is a top-k: Spark keeps only k rows per partition and merges them
(TakeOrderedAndProject), so it never sorts the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.functions.text import as_text, shorten

PREVIEW_ROWS = 20
CELL_WIDTH = 20


def first_rows(df: DataFrame, order: Sequence[Column], n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows in ``order`` (all rows if fewer)."""
    return df.orderBy(*order).limit(n)


def first_by_key(
    df: DataFrame, key: str, n: int = PREVIEW_ROWS, where: Column | None = None
) -> DataFrame:
    """The ``n`` rows with the smallest non-null ``key`` (among rows passing
    ``where``), reading wide columns only where they are needed.

    A top-k over the key column alone finds a cut-off; the rows at or below it
    are then selected with a plain comparison that reaches the Parquet scan,
    so row groups and pages beyond it are skipped instead of decoding every
    wide cell (a document's text, a raw line). When ``where`` drops rows below
    the cut-off, the cut-off widens until n rows pass. Only cut-off values and
    counts reach the driver.
    """
    keys = df.select(key).where(F.col(key).isNotNull())
    k = n
    while True:
        row = keys.orderBy(key).limit(k).agg(F.max(key), F.count(F.lit(1))).first()
        cutoff, seen = row[0], row[1]
        if cutoff is None:
            return df.limit(0)
        candidates = df.where(F.col(key) <= F.lit(cutoff))
        if where is not None:
            candidates = candidates.where(where)
        if where is None or seen < k or candidates.count() >= n:
            return candidates.orderBy(key).limit(n)
        k *= 4


def text_cells(cols: Sequence[str], width: int = CELL_WIDTH) -> list[Column]:
    """Cells shown as text, null as 'null', shortened past ``width`` code points."""
    return [shorten(as_text(c), width).alias(c) for c in cols]


def ranked_preview(
    df: DataFrame,
    order: Sequence[Column],
    cols: Sequence[str],
    n: int = PREVIEW_ROWS,
    width: int = CELL_WIDTH,
) -> DataFrame:
    """The first ``n`` rows numbered from 1 as ``rank``, each cell as short text."""
    top = first_rows(df, order, n)
    # The window sees only the n kept rows.
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), *text_cells(cols, width))
