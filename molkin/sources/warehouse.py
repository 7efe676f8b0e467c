"""Versioned Parquet output tables with atomic commits.

Plain Parquet has no transactions, so a failed overwrite loses the existing data. Each write therefore
goes to a new directory, ``<table>/<number>-<kind>-<tag>-<attempt>``, which becomes visible only once
it has a commit marker. A table consists of its latest full snapshot plus subsequent deltas, excluding the
files those deltas replace. Files are never modified or deleted. Each table supports one writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from molkin import limits
from molkin.files import (
    Written,
    list_child_names,
    exists,
    list_folders_with_marker,
    read_parquet,
    read_text,
    write_parquet,
    write_text,
)
from molkin.operators.latest import latest
from molkin.operators.skew import broadcast_or_salted_join
from molkin.session import get_checkpoint_dir

Check = Callable[[DataFrame], None]

_log = logging.getLogger("molkin")

_MARKER = "_COMMITTED"
_SCHEMA = "_SCHEMA"
_REPLACED = "_REPLACED"
_FULL = "full"
_ADDITION = "more"
_REVISION = "revised"
_UNTAGGED, _JOINT = "untagged", "joint_"


class _Version(NamedTuple):
    number: int
    kind: str
    tag: str
    path: str


@dataclass(frozen=True)
class Table:
    """A versioned output table. With a ``tag`` it accepts one idempotent write, so a retry after a restart is a no-op."""

    spark: SparkSession
    root: str
    name: str
    tag: str | None

    @property
    def path(self) -> str:
        return f"{self.root}/{self.name}"

    def exists(self) -> bool:
        return bool(self._versions())

    def last_tag(self) -> str | None:
        versions = self._versions()
        return versions[-1].tag if versions else None

    def folders(self, as_of: str | None = None) -> list[str]:
        """Return the active version directories, either now or as of the last write tagged ``as_of``."""
        return [version.path for version in self._current(as_of)]

    def paths(self) -> list[str]:
        """Return the paths to scan: the `folders`, with partially replaced ones expanded to their remaining files."""
        return self._paths_of(self._current())

    def read(self, as_of: str | None = None) -> DataFrame:
        """Read the table. Columns missing from a version are null in that version's rows."""
        versions = self._current(as_of)
        if not versions:
            raise FileNotFoundError(f"No committed version below {self.path}")
        return read_parquet(
            self.spark, self._schema_at(versions[-1].path), *self._paths_of(versions)
        )

    def read_or(self, default: DataFrame) -> DataFrame:
        return self.read() if self.exists() else default

    def replace(
        self, df: DataFrame, check: Check | None = None, rows_per_file: int = 0
    ) -> Written:
        """Overwrite the table with ``df``. The commit is aborted if ``check`` raises on the written data."""
        return self._commit(df, _FULL, check, rows_per_file)

    def append(self, df: DataFrame, subfolder: Column | None = None) -> Written:
        """Append ``df`` atomically, writing separate files for each ``subfolder`` value."""
        return self._commit(df, _ADDITION, subfolder=subfolder)

    def extend(self, df: DataFrame) -> Written:
        """Like `append`, but compact the table into one version once the number of deltas reaches the limit."""
        if len(self.folders()) <= limits.TABLE_ADDITIONS.of(self.spark):
            return self.append(df)
        return self.replace(self._merged(Table.read(self).unionByName(df)))

    def revise(self, stale_keys: Written, key: str, df: DataFrame) -> Written:
        """Replace the rows whose ``key`` is in ``stale_keys`` with ``df``, rewriting only the affected files."""
        existing_df = self.read()
        file_col = F.regexp_extract("_metadata.file_path", r"[^/]+/[^/]+\z", 0).alias(
            "file"
        )
        affected_files_df = (
            broadcast_or_salted_join(
                existing_df.select(key, file_col), stale_keys, key, "left_semi"
            )
            .select("file")
            .distinct()
        )
        if not (files := [row.file for row in affected_files_df.collect()]):
            return self.append(df)
        file_rows_df = read_parquet(
            self.spark, existing_df.schema, *(f"{self.path}/{name}" for name in files)
        )
        retained_df = broadcast_or_salted_join(
            file_rows_df, stale_keys, key, "left_anti"
        )
        return self._commit(
            df.unionByName(retained_df, allowMissingColumns=True),
            _REVISION,
            replaced=files,
        )

    def _merged(self, df: DataFrame) -> DataFrame:
        return df

    def _commit(
        self,
        df: DataFrame,
        kind: str,
        check: Check | None = None,
        rows_per_file: int = 0,
        subfolder: Column | None = None,
        replaced: Sequence[str] = (),
    ) -> Written:
        last_version = max(self._versions(), default=None)
        if last_version and last_version.tag == self.tag:
            return Written.counted(
                read_parquet(self.spark, df.schema, last_version.path)
            )
        number = last_version.number + 1 if last_version else 1
        version_dir = f"{self.path}/{number:08d}-{kind}-{self.tag or _UNTAGGED}-{uuid.uuid4().hex[:8]}"
        schema = (
            _merge_schemas(self._schema_at(last_version.path), df.schema)
            if last_version and kind != _FULL
            else df.schema
        )
        written = write_parquet(df, version_dir, rows_per_file, subfolder)
        if check:
            check(written.rows)
        if replaced:
            write_text(self.spark, f"{version_dir}/{_REPLACED}", "\n".join(replaced))
        write_text(self.spark, f"{version_dir}/{_SCHEMA}", schema.json())
        write_text(self.spark, f"{version_dir}/{_MARKER}")
        return written

    def _schema_at(self, version_dir: str) -> StructType:
        """Read the table schema stored with a version, which avoids merging schemas from Parquet footers."""
        return StructType.fromJson(
            json.loads(read_text(self.spark, f"{version_dir}/{_SCHEMA}"))
        )

    def _versions(self) -> list[_Version]:
        versions = []
        for name in list_folders_with_marker(self.spark, self.path, _MARKER):
            number, kind, tag = name.rpartition("-")[0].split("-", 2)
            if not tag.startswith(_JOINT) or exists(
                self.spark, f"{self.root}/{_MARKER}/{tag}"
            ):
                versions.append(_Version(int(number), kind, tag, f"{self.path}/{name}"))
        return versions

    def _current(self, as_of: str | None = None) -> list[_Version]:
        versions: list[_Version] = []
        for version in reversed(self._versions()):
            if versions or as_of in (None, version.tag):
                versions.insert(0, version)
                if version.kind == _FULL:
                    break
        return versions

    def _paths_of(self, versions: list[_Version]) -> list[str]:
        manifests = (
            read_text(self.spark, f"{path}/{_REPLACED}")
            for _, kind, _, path in versions
            if kind == _REVISION
        )
        replaced = {
            f"{self.path}/{name}"
            for manifest in manifests
            for name in manifest.splitlines()
        }
        affected_dirs = {path.rpartition("/")[0] for path in replaced}
        files = {
            f"{path}/{name}"
            for path in affected_dirs
            for name in list_child_names(self.spark, path)
            if name[0] not in "._"
        }
        return sorted(
            ({version.path for version in versions} - affected_dirs)
            | (files - replaced)
        )


@dataclass(frozen=True)
class KeyedTable(Table):
    """A merge-on-read table that keeps the row with the highest ``sequence`` per key, regardless of write order.

    An upsert writes only the incoming rows. Reads deduplicate by key, and deltas are periodically
    compacted to keep reads cheap.
    """

    keys: Sequence[str]
    sequence: str

    def read(self, as_of: str | None = None) -> DataFrame:
        df = super().read(as_of)
        return (
            latest(df, self.keys, self.sequence) if len(self.folders(as_of)) > 1 else df
        )

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Return the latest row for each key in ``keys_df``, filtering before deduplication."""
        df = (
            super()
            .read()
            .join(keys_df.select(*self.keys), list(self.keys), "left_semi")
        )
        return latest(df, self.keys, self.sequence)

    def upsert(self, df: DataFrame) -> Written:
        """Insert or replace the rows in ``df``, which must have unique keys."""
        return self.extend(df)

    def _merged(self, df: DataFrame) -> DataFrame:
        return latest(df, self.keys, self.sequence)


class Warehouse:
    """A job's output directory. ``root`` defaults to a new directory under the checkpoint directory."""

    def __init__(
        self, spark: SparkSession, root: str | None = None, tag: str | None = None
    ):
        self.spark = spark
        self.root = (
            str(root).rstrip("/")
            if root
            else f"{get_checkpoint_dir(spark)}/molkin-warehouse-{uuid.uuid4().hex}"
        )
        self.tag = tag

    def tagged(self, tag: str) -> "Warehouse":
        """Return this warehouse scoped to a unit of work, such as a micro-batch, that writes each table at most once."""
        return Warehouse(self.spark, self.root, tag)

    @contextmanager
    def all_or_nothing(self) -> Iterator["Warehouse"]:
        """Open a multi-table transaction with one write per table. Writes become visible when the block succeeds."""
        txn = self.tagged(_JOINT + uuid.uuid4().hex[:12])
        yield txn
        write_text(self.spark, f"{self.root}/{_MARKER}/{txn.tag}")

    def table(self, name: str) -> Table:
        return Table(self.spark, self.root, name, self.tag)

    def keyed_table(self, name: str, keys: Sequence[str], sequence: str) -> KeyedTable:
        return KeyedTable(self.spark, self.root, name, self.tag, keys, sequence)

    def quarantine(self, name: str) -> Table:
        """Return a quarantine table for rejected rows and their rejection reasons."""
        return self.table(f"quarantine/{name}")

    def report(self, step: str, **metrics: int | float | None) -> None:
        """Log a step's metrics and save them as a JSON file under ``reports``."""
        now = datetime.now(timezone.utc)
        line = json.dumps({"step": step, "at": now.isoformat(), **metrics})
        _log.info("%s: %s", self.root, line)
        write_text(
            self.spark,
            f"{self.root}/reports/{now:%Y%m%dT%H%M%S%f}-{step}.json",
            line + "\n",
        )


def _merge_schemas(schema: StructType, incoming_schema: StructType) -> StructType:
    for field in incoming_schema:
        if (
            field.name in schema.names
            and field.simpleString() != schema[field.name].simpleString()
        ):
            raise ValueError(
                f"Cannot append {field.simpleString()} to {schema[field.name].simpleString()}"
            )
    return StructType(
        [
            *schema,
            *(field for field in incoming_schema if field.name not in schema.names),
        ]
    )
