"""Stream ingest over lines that land in several steps, with restarts."""

import glob
import os
import time

from pyspark.sql import functions as F

from rowsmith.plans import landed
from rowsmith.session import new_dir
from rowsmith.sources.tables import landed_lines
from rowsmith.streaming.ingest import (
    LANDED_SCHEMA,
    await_all,
    current_mean_age,
    quarantine_table,
    start_ingest,
    start_mean_age,
    users_table,
)


def test_stream_ingest_survives_restarts(spark, sf001):
    root = new_dir(spark, "t_stream")
    lines = landed_lines(spark, sf001)
    # Land the lines in three steps by line_id; each step is followed by a run
    # that processes what has landed and stops.
    for lo, hi in [(0, 10_000), (10_000, 25_000), (25_000, 10**12)]:
        lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)).write.mode("append").parquet(
            f"{root}/landing"
        )
        await_all([start_ingest(spark, f"{root}/landing", f"{root}/out", f"{root}/ck")])
        await_all([start_mean_age(spark, f"{root}/landing", f"{root}/mean", f"{root}/ck_mean")])
    # A run with nothing new changes nothing.
    await_all([start_ingest(spark, f"{root}/landing", f"{root}/out", f"{root}/ck")])
    batch = landed.ingest_users(spark, sf001)
    streamed = users_table(spark, f"{root}/out")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0
    rejected = quarantine_table(spark, f"{root}/out")
    assert rejected.count() == landed.quarantine(spark, sf001).count()
    state = current_mean_age(spark, f"{root}/mean").first()
    expected = landed.mean_age_sql(spark, sf001).first()["avg_age"]
    assert state["avg_age"] == expected


def test_running_stream_takes_in_new_files_and_resumes(spark, sf001):
    root = new_dir(spark, "t_stream_run")
    lines = landed_lines(spark, sf001)
    steps = [(0, 15_000), (15_000, 30_000), (30_000, 10**12)]

    def land(lo, hi):
        lines.where((F.col("line_id") >= lo) & (F.col("line_id") < hi)).write.mode("append").parquet(
            f"{root}/landing"
        )

    land(*steps[0])
    query = start_ingest(
        spark, f"{root}/landing", f"{root}/out", f"{root}/ck",
        available_now=False, processing_time="1 second",
    )
    query.processAllAvailable()
    land(*steps[1])
    query.processAllAvailable()
    query.stop()
    # Files that land while nothing runs are taken in by the next start.
    land(*steps[2])
    await_all([start_ingest(spark, f"{root}/landing", f"{root}/out", f"{root}/ck")])
    batch = landed.ingest_users(spark, sf001)
    streamed = users_table(spark, f"{root}/out")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0


def test_files_with_old_timestamps_are_taken_in(spark, tmp_path):
    """Two landings made up for the test; the second keeps timestamps ten days older than the first."""
    landing, old = str(tmp_path / "landing"), time.time() - 10 * 86_400
    for start in (0, 3):
        lines = [(start + i, "f", i + 1, f'{{"id": {start + i}, "name": "n", "age": {start + i}}}', None) for i in range(3)]
        before = set(glob.glob(f"{landing}/*.parquet"))
        spark.createDataFrame(lines, LANDED_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        for path in set(glob.glob(f"{landing}/*.parquet")) - before if start else ():
            os.utime(path, (old, old))
        await_all([start_ingest(spark, landing, str(tmp_path / "out"), str(tmp_path / "ck"))])
        await_all([start_mean_age(spark, landing, str(tmp_path / "mean"), str(tmp_path / "ck_mean"))])
    assert users_table(spark, str(tmp_path / "out")).count() == 6
    assert current_mean_age(spark, str(tmp_path / "mean")).first()["count"] == 6
