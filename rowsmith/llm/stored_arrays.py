"""Sorted arrays in the shared folder, one file for each range of the 64-bit keys.

Tasks send rows of packed arrays, cut by key range; the task that merges a range
stores it, and later tasks map the files into memory. So an index can outgrow every
machine's memory, and a lost executor leaves nothing to rebuild but its own task.
"""

from __future__ import annotations

import functools
import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.session import new_dir


def new_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the session's shared one, which has to be mounted on every machine."""
    folder = new_dir(spark, label)
    if "://" in folder:
        raise ValueError(f"workers map the arrays into memory, so they need a mounted folder, not {folder}")
    os.makedirs(folder)
    return folder


def ranges(rows: DataFrame) -> int:
    """Into how many ranges an index over a table is cut: as many as it has splits at least, so that a range doesn't
    grow with the table."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.rdd.getNumPartitions())


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of the 64-bit numbers each key is in."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def schema(names: list[str]) -> str:
    return ", ".join(["part int", *(f"{n} binary" for n in names)])


def packed_rows(part: np.ndarray, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each part that occurs, with its values of every column as bytes, in their order."""
    if (part[1:] < part[:-1]).any():
        order = np.argsort(part, kind="stable")
        part, columns = part[order], {n: c[order] for n, c in columns.items()}
    firsts = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1]])) if len(part) else np.zeros(0, np.int64)
    ends = np.append(firsts[1:], len(part))
    packed = [pa.array([c[a:b].tobytes() for a, b in zip(firsts, ends, strict=False)], pa.binary()) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(part[firsts], pa.int32()), *packed], ["part", *columns])


def every_part(spark: SparkSession, parts: int, names: list[str]) -> DataFrame:
    """An empty row for each part, so that each is merged and stored."""
    return spark.range(parts).select(F.col("id").cast("int").alias("part"), *[F.lit(b"").alias(n) for n in names])


def joined(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """The values of one column of packed rows."""
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def save(folder: str, name: str, part: int, array: np.ndarray) -> None:
    """Put an array in place in one step; a repeated task puts the same one there again."""
    path = os.path.join(folder, f"{name}-{part}.npy")
    own = f"{path}.{uuid.uuid4().hex}"
    with open(own, "wb") as out:
        np.save(out, array)
    os.replace(own, path)


@functools.lru_cache(maxsize=None)
def load(folder: str, name: str, part: int) -> np.ndarray:
    return np.load(os.path.join(folder, f"{name}-{part}.npy"), mmap_mode="r")


def find_in(folder: str, name: str, part: int, keys: np.ndarray, values: tuple[str, ...] = ()) -> tuple[np.ndarray, list[np.ndarray]]:
    """Which keys one part stores under ``name``, and their ``values`` (0 for the others)."""
    stored = load(folder, name, part)
    if not len(stored):
        return np.zeros(len(keys), bool), [np.zeros(len(keys), np.uint64) for _ in values]
    at = np.minimum(np.searchsorted(stored, keys), len(stored) - 1)
    known = stored[at] == keys
    return known, [np.where(known, load(folder, column, part)[at], 0) for column in values]


def find(folder: str, name: str, parts: int, keys: np.ndarray) -> np.ndarray:
    """Which of sorted keys are stored under ``name``, in parts by the key itself."""
    known, part = np.zeros(len(keys), bool), part_of(keys, parts)
    for p in np.unique(part).tolist():
        own = slice(*np.searchsorted(part, [p, p + 1]))
        known[own] = find_in(folder, name, p, keys[own])[0]
    return known


def store(df: DataFrame, folder: str, name: str, parts: int) -> None:
    """Store a table of BIGINT columns: the first, whose values differ, as sorted keys under ``name``, each other one
    under ``name_column``. Signed and unsigned numbers have the same bits here."""
    key, *others = df.columns

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {c: batch.column(i).to_numpy(zero_copy_only=False).view(np.uint64) for i, c in enumerate([key, *others])}
            yield packed_rows(part_of(columns[key], parts), columns)

    def merge(table: pa.Table) -> pa.Table:
        part, keys = table["part"][0].as_py(), joined(table[key], "<u8")
        order = np.argsort(keys)
        save(folder, name, part, keys[order])
        for column in others:
            save(folder, f"{name}_{column}", part, joined(table[column], "<u8")[order])
        return pa.table({"part": pa.array([part], pa.int32())})

    packed = df.mapInArrow(pack, schema(df.columns)).unionByName(every_part(df.sparkSession, parts, df.columns))
    packed.groupBy("part").applyInArrow(merge, "part int").agg(F.count("*")).collect()
