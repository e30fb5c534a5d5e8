"""Ingest landed user lines as a stream, surviving stops and restarts.

Landed lines arrive as Parquet files (line_id, file_name, line_no, value,
landed_at) in a landing folder; files that land late are taken in whenever
they appear. Every query keeps its progress in a checkpoint folder, so a
restart resumes where the last run stopped and no file is read twice.

* ``start_ingest`` validates each line (``rowsmith.operators.validation``) and
  appends accepted lines to the users table and rejected lines to the
  quarantine table, the two outcome partitions of one file sink. The sink
  commits each micro-batch through its own log, so readers see every
  committed line exactly once.
* ``start_mean_age`` keeps the running (total, count) state of all ages in the
  state store, which the checkpoint preserves across restarts, and appends the
  state after every micro-batch to an output table keyed by batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowsmith.operators.aggregates import EXACT_TOTAL, exact_total, finish_mean
from rowsmith.operators.validation import (
    ACCEPTED,
    REJECTED,
    accepted,
    rejected,
    validated_lines,
    with_outcome,
)
from rowsmith.session import make_dir
from rowsmith.sources.json_lines import user_records

# Schema of a landed line.
LANDED_SCHEMA = "line_id bigint, file_name string, line_no int, value string, landed_at timestamp"

# Schema of a validated line, as the ingest query stores it.
VALIDATED_SCHEMA = (
    "line_id bigint, file_name string, line_no int, value string, "
    "id int, name string, age bigint, reason string, outcome string"
)

# Longer than any file has lain: none counts as too old.
ANY_AGE = "36500d"


def landed_stream(
    spark: SparkSession,
    landing: str,
    max_files_per_trigger: int | None = None,
    max_file_age: str = ANY_AGE,
) -> DataFrame:
    """Landed lines as a stream over the Parquet files in ``landing``.

    A file counts as new when it appears, so a file that lands days late is
    taken in like any other, whatever its timestamp. Spark can skip files older
    than ``max_file_age`` before the newest one it has seen, and then forgets
    their names sooner; by default it skips none.
    """
    reader = spark.readStream.schema(LANDED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.option("maxFileAge", max_file_age).parquet(landing)


def start_ingest(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Start the ingest query.

    Each line is parsed and validated once; accepted and rejected lines are
    appended to one file sink partitioned by outcome, whose two partitions
    are the users table and the quarantine table (``users_table`` and
    ``quarantine_table`` read them through the sink's commit log). With
    ``available_now`` the query processes what has landed and stops;
    otherwise it runs on a ``processing_time`` trigger until stopped.
    """
    make_dir(spark, out)  # there to be read before the first line has landed
    checked = with_outcome(validated_lines(landed_stream(spark, landing, max_file_age=max_file_age)))
    writer = (
        checked.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def users_table(spark: SparkSession, out: str) -> DataFrame:
    """Accepted lines committed by the ingest query: line_id, id, name, age."""
    return accepted(spark.read.schema(VALIDATED_SCHEMA).parquet(out).where(F.col("outcome") == ACCEPTED))


def quarantine_table(spark: SparkSession, out: str) -> DataFrame:
    """Rejected lines committed by the ingest query, with their reason."""
    return rejected(spark.read.schema(VALIDATED_SCHEMA).parquet(out).where(F.col("outcome") == REJECTED))


def start_mean_age(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    processing_time: str | None = None,
    max_file_age: str = ANY_AGE,
) -> StreamingQuery:
    """Start the running mean-age query.

    The aggregate is global, so its state is one (total, count) row whatever
    the data size; each micro-batch folds its lines into it.
    """
    recs = user_records(landed_stream(spark, landing, max_file_age=max_file_age))
    state = recs.agg(
        F.coalesce(exact_total("age"), F.lit(0).cast(EXACT_TOTAL)).alias("total"),
        F.count("age").alias("count"),
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Complete mode hands over the whole state; a replayed batch writes the
        # same row under the same batch id, which readers treat as one.
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("append").parquet(out)

    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    return _trigger(writer, available_now, processing_time).start()


def current_mean_age(spark: SparkSession, out: str) -> DataFrame:
    """The latest published state: total, count and avg_age (one row)."""
    latest = spark.read.parquet(out).orderBy(F.col("batch_id").desc()).limit(1)
    return latest.select("total", "count", finish_mean("total", "count").alias("avg_age"))


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for queries started with ``available_now`` to finish their work."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _trigger(writer, available_now: bool, processing_time: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=processing_time or "10 seconds")


def main(argv: list[str] | None = None) -> int:
    """Run the ingest and mean-age streams over a landing folder.

    ``python -m rowsmith.streaming.ingest LANDING OUT [--once] [--every 30s]``
    writes the validated lines to ``OUT/validated`` and the running mean to
    ``OUT/mean_age``, keeping checkpoints under ``OUT/_checkpoints``.
    """
    import argparse

    from rowsmith.session import build_session

    parser = argparse.ArgumentParser(description="Ingest landed user lines as a stream.")
    parser.add_argument("landing", help="folder the landed Parquet files arrive in")
    parser.add_argument("out", help="folder for the tables and checkpoints")
    parser.add_argument("--once", action="store_true", help="process what has landed, then stop")
    parser.add_argument("--every", default="30 seconds", help="trigger interval when running on")
    parser.add_argument("--master", help="Spark master, for runs outside spark-submit")
    args = parser.parse_args(argv)
    spark = build_session("rowsmith-stream-ingest", args.master)
    out = args.out.rstrip("/")
    try:
        queries = [
            start_ingest(spark, args.landing, f"{out}/validated", f"{out}/_checkpoints/ingest",
                         args.once, args.every),
            start_mean_age(spark, args.landing, f"{out}/mean_age", f"{out}/_checkpoints/mean_age",
                           args.once, args.every),
        ]
        if args.once:
            await_all(queries)
        else:
            spark.streams.awaitAnyTermination()
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    import sys

    sys.exit(main())
