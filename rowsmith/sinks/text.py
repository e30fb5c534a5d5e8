"""Text folders: one line per element, one file per partition.

Writing goes through Spark's ``text`` source, so every task writes its own
part file and the job commits them together; nothing passes through the
driver. The folder must be new: writing into an existing folder fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.functions.text import as_text


def write_text_folder(df: DataFrame, path: str, line: str | Column = "value") -> str:
    """Write one line per row (null written as 'null') to a new folder.

    Each partition becomes one part file, in partition order, with rows in the
    partition's order. Fails with PATH_ALREADY_EXISTS if ``path`` exists.
    """
    df.select(as_text(line).alias("value")).write.mode("errorifexists").text(path)
    return path


def read_text_folder(spark: SparkSession, path: str) -> DataFrame:
    """A text folder read back, one row per line, column ``value``.

    A written element that contains a line break comes back as several lines.
    """
    return spark.read.text(path, lineSep="\n")


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """A text folder read back with each line's file and place, so the order in
    which the lines were written can be checked: ``file``, ``value``."""
    return spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_path").alias("file"), "value")
