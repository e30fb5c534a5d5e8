"""Tables written so that a rerun after a failure leaves them as one clean run.

A job writes each of its tables into a fresh version folder and, only after
all of them are written, adds a commit marker naming that version. Readers
follow the newest marker, so a run that failed half-way is never visible and
a rerun simply commits a new, complete version. Nothing is overwritten or
deleted.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_COMMITS = "_commits"
# What a marker holds: a row for each table of the version.
_COMMIT = "id string, name string, fields string"

_OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
_SETTING = threading.RLock()


@contextmanager
def unsorted_partitions(spark: SparkSession, folders: int = 2) -> Iterator[None]:
    """Within it, tasks write partitioned tables with a file open in each of up to ``folders`` folders.

    Otherwise Spark first sorts all rows of a task by folder, which takes memory for
    all of them. It still sorts the rest where a task has rows for more folders.
    Spark reads the setting more than once during a write, so threads take turns.
    """
    with _SETTING:
        before = spark.conf.get(_OPEN_FILES, None)
        spark.conf.set(_OPEN_FILES, folders)
        try:
            yield
        finally:
            if before is None:
                spark.conf.unset(_OPEN_FILES)
            else:
                spark.conf.set(_OPEN_FILES, before)


def new_version() -> str:
    """A version id that sorts after every earlier one."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def version_path(root: str, table: str, version: str) -> str:
    return f"{root.rstrip('/')}/{table}/v={version}"


def commit_tables(
    spark: SparkSession,
    root: str,
    tables: Mapping[str, DataFrame],
    partition_by: Mapping[str, list[str]] | None = None,
) -> str:
    """Write every table into a new version, then commit the version."""
    version = new_version()
    for name, df in tables.items():
        writer = df.write.mode("errorifexists")
        cols = (partition_by or {}).get(name)
        if cols:
            with unsorted_partitions(df.sparkSession):
                writer.partitionBy(*cols).parquet(version_path(root, name, version))
        else:
            writer.parquet(version_path(root, name, version))
    mark_committed(spark, root, version, {name: df.schema for name, df in tables.items()})
    return version


def mark_committed(spark: SparkSession, root: str, version: str, schemas: Mapping[str, StructType]) -> None:
    """Record ``version`` as complete, with the schema of each of its tables: a
    partitioned table without rows has no file that would tell it."""
    rows = [(version, name, schema.json()) for name, schema in schemas.items()]
    marker = f"{root.rstrip('/')}/{_COMMITS}/version={version}"
    spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("errorifexists").json(marker)


def is_committed(spark: SparkSession, root: str) -> bool:
    """Whether any version under ``root`` is complete."""
    try:
        return latest_commit(spark, root)[0] is not None
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def latest_commit(spark: SparkSession, root: str) -> tuple[str, dict[str, StructType]]:
    """The newest committed version under ``root`` and the schemas of its tables."""
    marks = spark.read.schema(_COMMIT).json(f"{root.rstrip('/')}/{_COMMITS}/version=*")
    newest = marks.agg(F.max("id")).first()[0]
    rows = marks.where(F.col("id") == newest).collect()
    return newest, {r["name"]: StructType.fromJson(json.loads(r["fields"])) for r in rows}


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The table as of the newest commit."""
    version, schemas = latest_commit(spark, root)
    return spark.read.schema(schemas[table]).parquet(version_path(root, table, version))
