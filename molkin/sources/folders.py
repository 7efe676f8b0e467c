"""Recursively list or read the files in a directory as a DataFrame.

Spark's built-in readers skip empty files and paths with a component that starts with ``_`` or ``.``.
These functions use PyArrow instead, which supports local, HDFS, S3, Google Cloud and Azure paths.
"""

from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession

from molkin.files import qualify_path
from molkin.frames import create_local_df

_BYTES_PER_TASK = 64 * 1024 * 1024


def open_file_system(path: str) -> tuple[FileSystem, str]:
    """Resolve a URI from `qualify_path` to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(quote(path, "/:@").replace("s3a://", "s3://", 1))


def list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List each file's relative ``file_name``, ``uploaded_at`` and ``n_bytes`` without opening it."""
    fs, root = open_file_system(qualify_path(spark, directory))
    files = (
        info
        for info in fs.get_file_info(FileSelector(root, recursive=True))
        if info.is_file
    )
    rows = [
        (info.path.removeprefix(f"{root}/"), info.mtime, info.size) for info in files
    ]
    return create_local_df(
        spark, rows, "file_name string, uploaded_at timestamp, n_bytes bigint"
    )


def read_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read files into ``file_name, uploaded_at, content`` rows. Each executor task reads one file at a time."""
    listing = list_files(spark, directory)
    uri = qualify_path(spark, directory)

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = open_file_system(uri)
        for file_row in (
            batch.slice(i, 1) for batch in batches for i in range(len(batch))
        ):
            with fs.open_input_file(f"{root}/{file_row['file_name'][0]}") as stream:
                yield file_row.append_column(
                    "content", pa.array([stream.read()], pa.binary())
                )

    total_bytes = listing.selectExpr("zeroifnull(sum(n_bytes))").first()[0]
    files = listing.drop("n_bytes").repartition(
        1 + total_bytes // _BYTES_PER_TASK, "file_name"
    )
    return files.mapInArrow(
        read_contents, "file_name string, uploaded_at timestamp, content binary"
    )
