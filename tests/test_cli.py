"""Tests for the command-line interface."""

from unittest.mock import patch

import pytest

from molkin.cli import main
from molkin.plans.mart import read_mart, view_mean_similarity
from molkin.registry import all_jobs
from molkin.sources.warehouse import Warehouse
from tests import brute_force
from tests.helpers import assert_same_rows, read_input_rows, reports, write_tables


@pytest.fixture(autouse=True)
def shared_session(spark):
    with patch("molkin.cli.build_session", return_value=spark):
        yield


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(all_jobs()) <= set(capsys.readouterr().out.split())


def test_job_parameter_is_exposed_as_cli_option(spark, odd_dir, tmp_path):
    main(
        [
            "probe_top_ten",
            "--data-dir",
            odd_dir,
            "--k",
            "3",
            "--result",
            str(tmp_path / "result"),
        ]
    )
    assert {
        row.rank for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {1, 2, 3}


def test_job_that_writes_requires_output_dir(odd_dir, warehouse, capsys):
    with pytest.raises(SystemExit):
        main(["clean_molecule_dictionary", "--data-dir", odd_dir])
    main(
        [
            "clean_molecule_dictionary",
            "--data-dir",
            odd_dir,
            "--output-dir",
            warehouse.root,
        ]
    )
    assert (
        "parent_id" in capsys.readouterr().out
        and warehouse.table("molecule_dictionary").exists()
    )


def test_jobs_chained_in_one_directory_match_end_to_end_pipeline(
    spark, odd_dir, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        **{
            name: read_input_rows(odd_dir, name)
            for name in ("api_pages", "input_files")
        }
    )
    for step in (
        "append_ragged_records",
        "clean_molecule_dictionary",
        "extract_and_upsert",
        "fingerprint_library",
        "score_input_files --reuse-fingerprints",
        "top_ten_from_score_files",
        "build_fact_similarities",
    ):
        main([*step.split(), "--data-dir", data_dir, "--output-dir", data_dir])
    expected = brute_force.pages_to_mart(odd_dir)
    warehouse = Warehouse(spark, data_dir)
    assert_same_rows(
        view_mean_similarity(spark, data_dir).collect(),
        [(row[0], row[3]) for row in expected],
    )
    assert read_mart(warehouse).facts.count() == sum(row[2] for row in expected) > 0
    assert len(reports(warehouse, "write_fingerprint_files")) == 1


def test_missing_table_error_includes_table_name(tmp_path):
    with pytest.raises(FileNotFoundError, match="no table molecule_similarities"):
        main(["view_mean_similarity", "--data-dir", str(tmp_path)])
