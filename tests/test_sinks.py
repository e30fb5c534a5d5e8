import os
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row

from rowsmith.session import new_dir
from rowsmith.sinks.callbacks import FileRecorder, deliver, read_recorded
from rowsmith.sinks.tables import commit_tables, read_committed
from rowsmith.sinks.text import read_lines_in_order, read_text_folder, write_text_folder
from rowsmith.sources.collections import distribute, in_list_order


def test_names_to_text_folder_in_order(spark):
    path = new_dir(spark, "t_names")
    names = distribute(spark, ["ochre", "teal", "umber"], "string", num_slices=2)
    write_text_folder(names, path)
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert len(files) == 2
    lines = [open(os.path.join(path, f)).read() for f in files]
    assert lines == ["ochre\n", "teal\number\n"]


def test_text_folder_nulls_and_line_breaks(spark):
    path = new_dir(spark, "t_lines")
    df = distribute(spark, ["a", None, "b\nc", "", "d,e"], "string")
    write_text_folder(df, path)
    got = sorted(r.value for r in read_text_folder(spark, path).collect())
    assert got == sorted(["a", "null", "b", "c", "", "d,e"])


def test_text_folder_refuses_existing_path(spark):
    path = new_dir(spark, "t_exists")
    df = distribute(spark, ["x"], "string")
    write_text_folder(df, path)
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_text_folder(df, path)


def test_order_across_files(spark):
    path = new_dir(spark, "t_order")
    df = distribute(spark, [f"n{i:03d}" for i in range(100)], "string")
    write_text_folder(in_list_order(df.repartition(7), 4), path)
    rows = read_lines_in_order(spark, path).collect()
    by_file = sorted(rows, key=lambda r: r.file)
    assert len({r.file for r in rows}) == 4
    # Within each file lines are in list order, and files follow each other.
    ordered = []
    for f in sorted({r.file for r in rows}):
        with open(urlparse(f).path) as fh:
            ordered += fh.read().splitlines()
    assert ordered == [f"n{i:03d}" for i in range(100)]
    assert len(by_file) == 100


def test_recorder_keeps_one_attempt_per_partition(spark):
    folder = new_dir(spark, "t_rec")
    df = spark.createDataFrame([(i, f"v{i}") for i in range(50)], "line_id long, value string")
    rec = FileRecorder(spark, folder, df.schema)
    deliver(df, rec)
    deliver(df, rec)  # a second delivery stands in for retried tasks
    got = read_recorded(spark, folder, df.schema)
    assert "Exchange" not in got._jdf.queryExecution().executedPlan().toString()
    assert got.count() == 50
    assert sorted(r.line_id for r in got.collect()) == list(range(50))


def test_recorder_keeps_repeated_and_null_rows(spark):
    df = spark.createDataFrame([(1, None), (1, None), (None, None)], "line_id long, value string")
    folder = new_dir(spark, "t_rec")
    deliver(df, FileRecorder(spark, folder, df.schema))
    got = read_recorded(spark, folder, df.schema).collect()
    assert sorted(map(str, got)) == sorted(map(str, df.collect()))


def test_plain_callback_runs_on_workers(spark):
    df = spark.createDataFrame([Row(x=1), Row(x=2)])
    acc = spark.sparkContext.accumulator(0)

    def add(row):
        acc.add(row.x)

    deliver(df, add)
    assert acc.value == 3


def test_commit_tables_rerun_gives_one_clean_version(spark):
    root = new_dir(spark, "t_commit")
    df = spark.createDataFrame([(1,), (2,)], "x long")
    commit_tables(spark, root, {"t": df})
    commit_tables(spark, root, {"t": df})
    assert sorted(r.x for r in read_committed(spark, root, "t").collect()) == [1, 2]


def test_failed_run_stays_invisible(spark):
    from pyspark.sql import functions as F

    root = new_dir(spark, "t_fail")
    good = spark.createDataFrame([(1,), (2,)], "x long")
    # The second table's job fails after the first table is written.
    bad = good.select(F.when(F.col("x") == 2, F.raise_error(F.lit("lost (made up for the test)"))).otherwise(F.col("x")).alias("x"))
    commit_tables(spark, root, {"a": good})
    with pytest.raises(PySparkException):
        commit_tables(spark, root, {"a": good.select((F.col("x") * 10).alias("x")), "b": bad})
    # Readers still see the last complete run.
    assert sorted(r.x for r in read_committed(spark, root, "a").collect()) == [1, 2]
    commit_tables(spark, root, {"a": good, "b": good})
    assert sorted(r.x for r in read_committed(spark, root, "b").collect()) == [1, 2]
