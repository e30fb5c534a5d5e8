"""Where jobs write when the session names no shared folder (a local run)."""

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent(
    """
    import sys
    from pyspark.sql import SparkSession
    from rowsmith.plans import lists
    from rowsmith.session import shared_dir

    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    assert spark.conf.get("spark.checkpoint.dir", None) is None
    first = shared_dir(spark)
    assert shared_dir(spark) == first and first.startswith("/")
    rows = lists.names_to_text_folder(spark, sys.argv[1]).count()
    print("RESULT", rows, first)
    spark.stop()
    """
)


def test_local_session_without_a_shared_folder(tmp_path, data_root):
    conf = tmp_path / "conf"
    conf.mkdir()
    (conf / "spark-defaults.conf").write_text("spark.ui.enabled false\n")
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, SPARK_CONF_DIR=str(conf), PYTHONPATH=root + os.pathsep + os.environ.get("PYTHONPATH", ""))
    proc = subprocess.run(
        [sys.executable, "-c", SCRIPT, os.path.join(data_root, "sf0.001")],
        capture_output=True, text=True, timeout=600, env=env,
    )
    lines = [line for line in proc.stdout.splitlines() if line.startswith("RESULT")]
    assert lines, proc.stderr[-3000:]
    assert int(lines[0].split()[1]) > 0
