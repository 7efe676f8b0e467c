"""Test that warehouse writes are atomic and retries are idempotent."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from molkin.frames import create_local_df
from molkin.operators.staging import stage, staging_scope
from molkin.session import run_concurrently, get_checkpoint_dir
from tests.helpers import stopped_at


def test_interrupted_or_rejected_write_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("numbers")
    table.replace(spark.range(3))
    with stopped_at("numbers"):
        table.replace(spark.range(5))
    with pytest.raises(ValueError):
        table.replace(spark.range(5), check=Mock(side_effect=ValueError))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.append(spark.range(5).selectExpr("1 div (id - 4) as id"))
    assert table.read().count() == 3


def test_append_evolves_schema_and_replace_retains_old_files(spark, warehouse):
    table = warehouse.table("numbers")
    table.append(spark.range(1))
    table.append(spark.range(1, 2).selectExpr("id", "'x' as extra"))
    assert sorted(table.read().collect()) == [(0, None), (1, "x")]
    files_before = set(Path(table.path).rglob("*"))
    table.replace(table.read().filter("id = 1"))
    assert table.read().collect() == [(1, "x")]
    assert files_before < set(Path(table.path).rglob("*"))


def test_append_rejects_column_type_change(spark, warehouse):
    warehouse.table("numbers").append(spark.range(1))
    with pytest.raises(ValueError, match="id:string to id:bigint"):
        warehouse.table("numbers").append(spark.range(1).selectExpr("string(id) as id"))


def test_tagged_write_is_idempotent_and_supports_time_travel(spark, warehouse):
    for tag in ("batch-1", "batch-1", "batch-2"):
        assert warehouse.tagged(tag).table("numbers").append(spark.range(3)).n_rows == 3
    assert warehouse.table("numbers").read().count() == 6
    assert warehouse.table("numbers").read(as_of="batch-1").count() == 3


def test_upserts_keep_latest_row_by_sequence_and_are_compacted(
    spark, warehouse, tight_limits
):
    table = warehouse.keyed_table("latest", ["id"], "seq")
    for rows in ([("a", 5), ("b", None)], [("a", 1), ("b", 1)], [("c", 2)]):
        table.upsert(create_local_df(spark, rows, "id string, seq int"))
    assert sorted(table.read().collect()) == [("a", 5), ("b", 1), ("c", 2)]
    assert len(table.folders()) == 1


def test_reading_missing_table_raises_file_not_found(warehouse):
    with pytest.raises(FileNotFoundError, match="absent"):
        warehouse.table("absent").read()


def test_staging_scope_deletes_only_its_own_files(spark):
    def files_exist(df):
        return {Path(urlparse(file).path).exists() for file in df.inputFiles()}

    unscoped_df = stage(spark.range(3))
    with staging_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: stage(unscoped_df))
        assert files_exist(scoped_df) == {True}
    assert files_exist(scoped_df) == {False} and files_exist(unscoped_df) == {True}


def test_cluster_requires_configured_checkpoint_dir():
    def mock_cluster_session(checkpoint_dir):
        return Mock(
            **{
                "conf.get.return_value": checkpoint_dir,
                "sparkContext.getCheckpointDir.return_value": None,
            }
        )

    assert (
        get_checkpoint_dir(mock_cluster_session("hdfs:///shared/")) == "hdfs:///shared"
    )
    unconfigured_session = mock_cluster_session(None)
    unconfigured_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(unconfigured_session)
