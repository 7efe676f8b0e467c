"""Materialise intermediate results as Parquet in the shared checkpoint directory.

A staged result survives executor loss, truncates the lineage of iterative jobs, supports column
pruning, and gives Spark accurate size statistics for choosing a join strategy.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession

from molkin.files import TemporaryFolder, Written, write_parquet
from molkin.session import get_checkpoint_dir

_PREFIX = "molkin-staging"

_scope: ContextVar[TemporaryFolder | None] = ContextVar("staging_scope", default=None)
_application_folders: dict[str, TemporaryFolder] = {}


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialise ``rows`` once. Files are kept until the `staging_scope` (or, if none, the application) ends."""
    return stage_measured(rows).rows


def stage_measured(rows: DataFrame, **measures: Column) -> Written:
    """Like `stage`, but also return the row count and the named aggregates without an extra pass."""
    folder = _scope.get() or _get_application_folder(rows.sparkSession)
    return write_parquet(rows, f"{folder.path}/{uuid.uuid4().hex}", **measures)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the files staged within the block on exit, so that they do not accumulate in a long-running application."""
    folder = TemporaryFolder(spark, get_checkpoint_dir(spark), _PREFIX)
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    checkpoint_dir = get_checkpoint_dir(spark)
    if checkpoint_dir not in _application_folders:
        _application_folders[checkpoint_dir] = TemporaryFolder(
            spark, checkpoint_dir, _PREFIX
        )
    return _application_folders[checkpoint_dir]
