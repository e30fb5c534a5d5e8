"""What tasks hold and send on: the ingest writes its tables as the lines come,
without holding a task's rows in memory to sort them, and the history sends each
line on only while it looks for versions. Each job runs in its own Spark process,
whose event log tells the figures of each task."""

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession

    from rowsmith.plans import accounts, landed

    root, job = sys.argv[1:]
    spark = (SparkSession.builder.master("local[2]")
             .config("spark.ui.enabled", "false")
             .config("spark.checkpoint.dir", root + "/shared")
             .config("spark.eventLog.enabled", "true")
             .config("spark.eventLog.compress", "false")
             .config("spark.eventLog.rolling.enabled", "false")
             .config("spark.eventLog.dir", "file://" + root + "/events").getOrCreate())
    before = spark.conf.getAll
    # Made up for the test: every third line is cut off.
    value = "if(id % 3 = 0, '{', concat('{\\"id\\": ', id, '}'))"
    lines = spark.range(3000).selectExpr("id AS line_id", "'f' AS file_name", "int(id) AS line_no", value + " AS value", "timestamp_seconds(id) AS landed_at")
    lines.write.parquet(root + "/user_json.parquet")
    users = {"ingest": landed.ingest_users, "history": accounts.user_versions}[job](spark, root)
    assert spark.conf.getAll == before
    print("RESULT", len(users.collect()))
    spark.stop()
    """
)


def _tasks(tmp_path, job):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    (tmp_path / "events").mkdir()
    proc = subprocess.run([sys.executable, "-c", SCRIPT, str(tmp_path), job], capture_output=True, text=True, timeout=600, env=env)
    assert "RESULT 2000" in proc.stdout, proc.stderr[-3000:]
    events = [json.loads(line) for log in (tmp_path / "events").iterdir() if log.is_file() for line in log.open()]
    return [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]


def test_ingest_sorts_no_rows(tmp_path):
    tasks = _tasks(tmp_path, "ingest")
    assert max(t["Peak Execution Memory"] for t in tasks if t["Output Metrics"]["Records Written"]) == 0


def test_history_sends_lines_on_twice_and_versions_never(tmp_path):
    tasks = _tasks(tmp_path, "history")
    sent = sum(t["Shuffle Write Metrics"]["Shuffle Records Written"] for t in tasks)
    assert 2 * 2000 <= sent < 2.5 * 2000
