"""Session-level helpers: where jobs put the folders they create.

Jobs that write folders (text sinks, callback records, tables, stream
checkpoints) place them under the cluster's shared checkpoint folder, named by
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor loses nothing. The setting is read from the session; only when it is
unset (a local run, as in tests) does the library choose its own folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "rowsmith", master: str | None = None) -> SparkSession:
    """A session for command-line runs; cluster settings come from spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs, as URI or path, without a trailing slash.

    Reads ``spark.checkpoint.dir``, or the checkpoint folder already set on the
    context. When neither is set in a local session, creates a fresh local
    folder and makes it the context's checkpoint folder, so later calls find
    it. A cluster session must name a shared folder: a folder on the driver's
    disk is not visible to executors on other machines.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return _plain(configured)
    current = sc.getCheckpointDir()
    if current:
        return _plain(current)
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder every executor can reach "
            "(HDFS, object store or shared mount) before running jobs that write"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rowsmith-"))
    return _plain(sc.getCheckpointDir())


def checkpoint(df: DataFrame) -> DataFrame:
    """The same rows read back from the shared folder, so that a lost executor costs no recomputation."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def _plain(path: str) -> str:
    """A local ``file:`` URI as a plain path; other URIs and paths unchanged."""
    if path.startswith("file:"):
        path = "/" + path[len("file:"):].lstrip("/")
    return path.rstrip("/")


def new_dir(spark: SparkSession, label: str) -> str:
    """A path under the shared folder that no earlier run has used."""
    return f"{shared_dir(spark)}/rowsmith/{label}/{uuid.uuid4().hex}"


def make_dir(spark: SparkSession, path: str) -> str:
    """Create the folder if it is missing and return its full URI. A path without
    a scheme is on the cluster's default file system, as in Spark's own readers."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    filesystem.mkdirs(hadoop_path)
    uri = filesystem.makeQualified(hadoop_path).toString()
    return "file://" + _plain(uri) if uri.startswith("file:") else uri


def path_on_store(spark: SparkSession, path: str) -> str:
    """The whole path as its file system names it, without scheme and host."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return filesystem.makeQualified(hadoop_path).toUri().getPath()


_SHIPPED: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this package importable by the Python workers, once per application.

    Python functions defined here (UDFs, folds, callbacks) are pickled by
    module path, so executors must import ``rowsmith``. The package is zipped
    into the shared folder and handed to ``addPyFile``, which makes every
    executor fetch it.
    """
    import io
    import os
    import zipfile

    from pyarrow import fs

    import rowsmith

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(rowsmith.__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith(".py"):
                    full = os.path.join(root, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = new_dir(spark, "pyfiles")
    uri = target if "://" in target else "file://" + os.path.abspath(target)
    filesystem, root = fs.FileSystem.from_uri(uri)
    filesystem.create_dir(root, recursive=True)
    with filesystem.open_output_stream(f"{root}/rowsmith.zip") as out:
        out.write(buffer.getvalue())
    sc.addPyFile(f"{target}/rowsmith.zip")
    _SHIPPED.add(sc.applicationId)
