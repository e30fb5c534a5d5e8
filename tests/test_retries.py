"""Retried tasks: a callback attempt that fails part-way leaves recorded rows
behind, and the retry records them again; reading back still gives every row
once. Runs in its own Spark process whose master allows task retries."""

import os
import subprocess
import sys
import textwrap


SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark import TaskContext
    from pyspark.sql import SparkSession

    from rowsmith.sinks.callbacks import FileRecorder, deliver, read_recorded

    spark = (SparkSession.builder.master("local[2,3]")
             .config("spark.ui.enabled", "false")
             .config("spark.checkpoint.dir", sys.argv[1]).getOrCreate())
    folder = sys.argv[1] + "/recorded"
    df = spark.range(0, 1000, numPartitions=2).selectExpr("id AS line_id", "CAST(id AS STRING) AS value")
    recorder = FileRecorder(spark, folder, df.schema, flush_rows=100)

    class FailingOnce:
        def open(self, partition_id, attempt):
            inner = recorder.open(partition_id, attempt)
            seen = [0]

            def handle(row):
                inner(row)
                seen[0] += 1
                if attempt == 0 and partition_id == 0 and seen[0] == 350:
                    raise RuntimeError("task lost part-way (made up for the test)")

            handle.close = inner.close
            return handle

    deliver(df, FailingOnce())
    got = read_recorded(spark, folder, df.schema)
    names = __import__("os").listdir(folder)
    attempts = sorted(n.split("-")[1] for n in names if n.startswith("attempt=00000"))
    print("RESULT", got.count(), got.selectExpr("count(DISTINCT line_id)").first()[0], ",".join(attempts))
    spark.stop()
    """
)


def test_recorder_survives_a_retried_task(tmp_path):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    proc = subprocess.run(
        [sys.executable, "-c", SCRIPT, str(tmp_path)],
        capture_output=True, text=True, timeout=600, env=env,
    )
    lines = [line for line in proc.stdout.splitlines() if line.startswith("RESULT")]
    assert lines, proc.stderr[-3000:]
    _, total, distinct, attempts = lines[0].split()
    assert (int(total), int(distinct)) == (1000, 1000)
    assert attempts == "0,1"  # the first attempt left chunks behind, the retry wrote all
