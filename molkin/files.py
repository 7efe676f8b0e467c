"""File system helpers built on the Hadoop FileSystem API, so they support any path Spark can read."""

import hashlib
import uuid
from contextlib import closing
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class Written(NamedTuple):
    """The result of a write: a DataFrame over the output files, its row count and the observed metrics."""

    rows: DataFrame
    n_rows: int
    measures: dict[str, Any]

    @classmethod
    def counted(cls, rows: DataFrame) -> "Written":
        """Build a result for previously written data. The row count comes from the Parquet footers."""
        return cls(rows, rows.count(), {})


def write_parquet(
    rows: DataFrame,
    path: str,
    rows_per_file: int = 0,
    subfolder: Column | None = None,
    **measures: Column,
) -> Written:
    """Write Parquet to a new directory, collecting the ``measures`` metrics in the same pass.

    If ``subfolder`` is given, the output is partitioned into ``of=<subfolder>`` directories.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in measures.items()]
    observed_df = rows.observe(
        observation, F.count("*").alias("n_rows"), *metric_columns
    )
    writer = (
        observed_df.write
        if subfolder is None
        else observed_df.withColumn("of", subfolder).write.partitionBy("of")
    )
    writer.option("maxRecordsPerFile", rows_per_file).parquet(path)
    metrics = dict(observation.get)
    return Written(
        read_parquet(rows.sparkSession, rows.schema, path),
        metrics.pop("n_rows"),
        metrics,
    )


def read_parquet(spark: SparkSession, schema: StructType, *paths: str) -> DataFrame:
    """Recursively read all Parquet files at or under the given paths."""
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute, unescaped path including its scheme, as Spark's readers report it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def hash_file_listing(spark: SparkSession, paths: list[str]) -> str:
    """Hash the file listing of the given paths. The hash changes when a file is added, removed or rewritten."""
    resolved_paths = (_get_fs_and_path(spark, path) for path in paths)
    statuses = (
        status
        for fs, hadoop_path in resolved_paths
        for status in fs.listStatus(hadoop_path)
    )
    listing = sorted(
        (status.getPath().getName(), status.getLen(), status.getModificationTime())
        for status in statuses
    )
    return hashlib.sha256(repr(listing).encode()).hexdigest()[:16]


def list_child_names(spark: SparkSession, parent: str) -> list[str]:
    fs, pattern = _get_fs_and_path(spark, f"{parent}/*")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or [])


def list_folders_with_marker(
    spark: SparkSession, parent: str, marker: str
) -> list[str]:
    """Return the sorted names of the subdirectories of ``parent`` that contain the ``marker`` file."""
    fs, pattern = _get_fs_and_path(spark, f"{parent}/*/{marker}")
    return sorted(
        status.getPath().getParent().getName()
        for status in fs.globStatus(pattern) or []
    )


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small text file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def change_suffixes(
    spark: SparkSession, directory: str, old_suffix: str, new_suffix: str
) -> None:
    """Recursively change the suffix of newly written Spark output files in ``directory``, skipping empty files."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    directories = [hadoop_path]
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    for status in (
        status for parent in directories for status in fs.listStatus(parent)
    ):
        path = status.getPath()
        if status.isDirectory():
            directories.append(path)
        elif (name := path.toString()).endswith(old_suffix) and status.getLen():
            if not fs.rename(
                path, path_class(name.removesuffix(old_suffix) + new_suffix)
            ):
                raise OSError(f"Could not rename {name}")


class TemporaryFolder:
    """A randomly named temporary directory under ``parent``, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
