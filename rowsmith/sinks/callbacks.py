"""Per-row callbacks that run on the workers.

``deliver`` hands every row of a DataFrame to a callback inside the tasks
(``foreachPartition``), so rows never travel to the caller. A task that fails
and is retried hands its rows over again, so callbacks must make repeated
deliveries harmless.

``FileRecorder`` is such a callback: it records what it receives as Parquet
files under a shared folder, a file per chunk of rows, so a task holds at most one
chunk in memory. Each task attempt has a folder of its own and leaves a marker when
it has seen all its rows; ``read_recorded`` reads one completed attempt of each
partition, so rows of failed or repeated attempts never count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from rowsmith.session import make_dir, ship_library

# Rows buffered before a recorder writes a file.
_FLUSH_ROWS = 50_000
# Folder of the completed attempts' markers; Spark passes over it when it reads the rows.
_COMPLETED = "_completed"


def deliver(df: DataFrame, callback: Callable[[Row], Any]) -> None:
    """Call ``callback(row)`` for every row, on the workers.

    If the callback has ``open(partition_id, attempt)`` and ``close()``
    methods, they run at the start and end of every task attempt.
    """

    def run(rows: Iterable[Row]) -> None:
        from pyspark import TaskContext

        ctx = TaskContext.get()
        opener = getattr(callback, "open", None)
        handler = opener(ctx.partitionId(), ctx.attemptNumber()) if opener else callback
        for row in rows:
            handler(row)
        closer = getattr(handler, "close", None)
        if closer:
            closer()

    ship_library(df.sparkSession)
    df.foreachPartition(run)


class FileRecorder:
    """Records every row it is handed as Parquet files under ``folder``.

    ``folder`` is created where Spark would look for it, so executors on any node
    write to the same place. ``schema`` names the columns to record. A task holds
    at most ``flush_rows`` rows before writing them out.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, flush_rows: int = _FLUSH_ROWS):
        self.folder = make_dir(spark, folder)
        make_dir(spark, f"{folder}/{_COMPLETED}")
        self.schema = to_arrow_schema(schema)
        self.flush_rows = flush_rows

    def open(self, partition_id: int, attempt: int) -> _AttemptRecorder:
        return _AttemptRecorder(self, partition_id, attempt)


class _AttemptRecorder:
    """Records one task attempt's rows, a file per chunk, and marks its completion."""

    def __init__(self, owner: FileRecorder, partition_id: int, attempt: int):
        self.owner = owner
        self.partition = partition_id
        self.name = f"{partition_id:05d}-{attempt}-{uuid.uuid4().hex}"
        self.rows: list[tuple] = []
        self.chunks = 0
        self.fs, self.root = fs.FileSystem.from_uri(owner.folder)

    def __call__(self, row: Row) -> None:
        self.rows.append(tuple(row[c] for c in self.owner.schema.names))
        if len(self.rows) >= self.owner.flush_rows:
            self._flush()

    def _flush(self) -> None:
        if not self.rows:
            return
        columns = [pa.array(c, t) for c, t in zip(zip(*self.rows), self.owner.schema.types)]
        folder = f"{self.root}/attempt={self.name}"
        self.fs.create_dir(folder, recursive=True)
        table = pa.table(columns, schema=self.owner.schema)
        pq.write_table(table, f"{folder}/{self.chunks:05d}.parquet", filesystem=self.fs)
        self.rows = []
        self.chunks += 1

    def close(self) -> None:
        """Write the rows still held, then the marker: a row in a file moved into place."""
        self._flush()
        marker = pa.table({"partition": pa.array([self.partition], pa.int32()), "attempt": [self.name]})
        folder = f"{self.root}/{_COMPLETED}"
        pq.write_table(marker, f"{folder}/_{self.name}", filesystem=self.fs)
        self.fs.move(f"{folder}/_{self.name}", f"{folder}/{self.name}.parquet")


def read_recorded(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """What a FileRecorder recorded of one delivery: every row once, whatever was retried.

    The names of the attempts to read, one for each partition, pass through the driver.
    """
    markers = spark.read.schema("partition int, attempt string").parquet(f"{folder}/{_COMPLETED}")
    kept = [r[0] for r in markers.groupBy("partition").agg(F.min("attempt")).select("min(attempt)").collect()]
    stored = StructType([*schema.fields, StructField("attempt", StringType())])
    rows = spark.read.schema(stored).parquet(folder)
    return rows.where(F.col("attempt").isin(kept)).select(*schema.names)
