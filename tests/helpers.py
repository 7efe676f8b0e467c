"""Helpers for writing small input tables and comparing results row by row."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from molkin import limits
from molkin.files import write_text
from molkin.schemas import INPUT_TABLES

# Low enough that a few hundred rows exercise the code paths meant for billions: salting, range sorts, tiling, merges.
LOW_LIMIT_SETTINGS = {
    limits.SMALL_INPUT_BYTES.setting: "0",
    limits.KEY_ROWS.setting: "12",
    limits.TILE_FINGERPRINTS.setting: "9",
    limits.BUCKET_ROWS.setting: "7",
    limits.TABLE_ADDITIONS.setting: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "23",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def at(hours: float) -> datetime:
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def to_bit_string(positions, n_bits=2048) -> str:
    set_bits = set(positions)
    return "".join("1" if position in set_bits else "0" for position in range(n_bits))


def response(
    fetch_id, offset, body, endpoint="molecule", status=200, limit=10, attempt=1
):
    """Build an ``api_pages`` row. A list ``body`` is serialised as a well-formed JSON page of those records."""
    text = (
        json.dumps({f"{endpoint}s": body, "page_meta": {"offset": offset}})
        if isinstance(body, list)
        else body
    )
    return (
        fetch_id,
        endpoint,
        offset,
        limit,
        attempt,
        at(fetch_id * 0.37 % 5),
        status,
        text,
    )


def write_tables(data_dir: Path, **tables) -> str:
    """Append one Parquet file to each named table. Rows are dicts, or tuples that may omit trailing columns."""
    for name, rows in tables.items():
        schema = pa.schema(
            (column, _ARROW_TYPES[data_type])
            for column, data_type in INPUT_TABLES[name].items()
        )
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        n_files = len(list(table_dir.iterdir()))
        pq.write_table(
            pa.Table.from_pylist(records, schema), table_dir / f"part-{n_files}.parquet"
        )
    return str(data_dir)


def read_input_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def run_sql(data_dir: str, sql: str, **table_overrides: pa.Table) -> pa.Table:
    """Run a DuckDB query against the input tables, optionally overriding tables by name."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in INPUT_TABLES and path.stem not in table_overrides:
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        for name, table in table_overrides.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table()


def to_tuples(table: pa.Table) -> list[tuple]:
    """Return the rows as tuples, converting timestamps to naive UTC datetimes."""
    columns = (
        c.cast(pa.timestamp("us")) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    )
    return list(zip(*(column.to_pylist() for column in columns)))


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, allowing for floating-point summation error."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    for got, wanted in zip(actual, expected):
        if len(got) != len(wanted) or not all(map(_values_match, got, wanted)):
            raise AssertionError(f"got {got}, wanted {wanted}")
    assert len(actual) == len(expected)


def reports(warehouse, step: str) -> list[dict]:
    paths = sorted(Path(warehouse.root, "reports").glob(f"[0-9]*-{step}.json"))
    return [json.loads(path.read_text()) for path in paths]


@contextmanager
def stopped_at(table: str, after_commit: bool = False):
    """Inject a failure just before or after a version of ``table`` is committed, and expect the block to raise."""

    def failing_write_text(spark, path, text=""):
        is_target_table = f"/warehouse/{table}/" in path
        if after_commit or not is_target_table:
            write_text(spark, path, text)
        if is_target_table:
            raise InterruptedError("stopped by the test")

    with patch(
        "molkin.sources.warehouse.write_text", failing_write_text
    ), pytest.raises(Exception, match="stopped by the test"):
        yield


def _sort_key(row: tuple):
    non_floats = (value for value in row if type(value) is not float)
    float_keys = (
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if type(value) is float
    )
    return list(map(repr, non_floats)), list(float_keys)


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
