"""Text files under given names, each with its lines in a given order."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.session import make_dir, ship_library


def write_line_files(lines: DataFrame, folder: str, file_col: str = "file_name", order_col: str = "line_no", value_col: str = "value") -> int:
    """Write each line to the file that it names below ``folder``; returns the number of lines.

    A file is written by one task, line by line, beside its place and then moved there,
    so a repeated task or run puts the same file there again. A null value is an empty line.
    """
    uri = make_dir(lines.sparkSession, folder)
    ship_library(lines.sparkSession)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        name, out, written = None, None, 0

        def finish() -> None:
            if out:
                out.close()
                filesystem.move(out_path, f"{root}/{name}")

        for batch in batches:
            for file_name, value in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if file_name != name:
                    finish()
                    if ".." in file_name.split("/"):
                        raise ValueError(f"file name leads out of the folder: {file_name}")
                    name, parent = file_name, posixpath.dirname(f"{root}/{file_name}")
                    filesystem.create_dir(parent, recursive=True)
                    out_path = f"{parent}/_{uuid.uuid4().hex}"
                    out = filesystem.open_output_stream(out_path, compression=None)
                out.write((value or "").encode() + b"\n")
                written += 1
        finish()
        yield pa.RecordBatch.from_pydict({"lines": pa.array([written], pa.int64())})

    dealt = lines.select(file_col, order_col, value_col).repartition(file_col).sortWithinPartitions(file_col, order_col)
    return dealt.select(file_col, value_col).mapInArrow(write, "lines bigint").agg(F.sum("lines")).first()[0] or 0
