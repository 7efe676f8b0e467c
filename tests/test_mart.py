"""Tests for the persisted data mart: schemas, keys, views, refreshes and recovery from interrupted runs."""

from pathlib import Path

import pytest

from molkin.operators.constraints import ConstraintViolation
from molkin.plans import mart
from molkin.plans.end_to_end import pages_to_mart, probes_to_mart
from molkin.plans.quality import dropped_pairs
from molkin.schemas import DIMENSION_COLUMNS, FACT_COLUMNS
from tests.expectations import check_result
from tests.helpers import (
    assert_same_rows,
    read_input_rows,
    reports,
    stopped_at,
    write_tables,
)


def keys(warehouse):
    return dict(
        mart.read_mart(warehouse)
        .dimension.select("molecule_id", "molecule_key")
        .collect()
    )


def facts(warehouse):
    return mart.read_mart(warehouse).facts_with().collect()


def folders(warehouse):
    return {
        marker.parent.relative_to(warehouse.root)
        for marker in Path(warehouse.root).rglob("_SUCCESS")
    }


def test_mart_matches_declared_schemas_and_reports_dropped_pairs(
    spark, odd_dir, warehouse
):
    mart.build_fact_similarities(spark, odd_dir, warehouse.root)
    saved_mart = mart.read_mart(warehouse)
    assert saved_mart.dimension.dtypes == list(DIMENSION_COLUMNS.items())
    assert saved_mart.facts.dtypes == list(FACT_COLUMNS.items())
    n_dropped = sum(row.n_rows for row in dropped_pairs(spark, odd_dir).collect())
    assert reports(warehouse, "build_facts")[0]["n_pairs_left_out"] == n_dropped > 0
    assert reports(warehouse, "build_dimension")[0]["n_conflicting_types"] > 0


def test_duplicate_property_rows_violate_unique_constraint(spark, odd_dir, warehouse):
    similarities_df, properties_df, dictionary_df = mart.read_mart_inputs(
        spark, odd_dir
    )
    with pytest.raises(
        ConstraintViolation, match="dim_molecules.molecule_id breaks unique"
    ):
        mart.build_mart(
            similarities_df,
            properties_df.union(properties_df.filter("molecule_id = 'M20'")),
            dictionary_df,
            warehouse,
        )
    assert not warehouse.table(mart.DIMENSION).exists()


def test_interrupted_rebuild_or_refresh_preserves_mart_and_surrogate_keys(
    spark, odd_dir, warehouse
):
    similarities_df, properties_df, dictionary_df = mart.read_mart_inputs(
        spark, odd_dir
    )
    mart.build_mart(similarities_df, properties_df, dictionary_df, warehouse)
    old_keys = keys(warehouse)
    old_facts = facts(warehouse)
    with stopped_at(mart.FACTS):
        mart.build_mart(
            similarities_df.filter("source_id = 'M21'"),
            properties_df,
            dictionary_df,
            warehouse,
        )
    with stopped_at(mart.FACTS):
        mart.refresh_mart(spark, odd_dir, warehouse.root)
    assert keys(warehouse) == old_keys
    assert_same_rows(facts(warehouse), old_facts)

    for _ in range(2):
        check_result(
            "refresh_mart",
            mart.refresh_mart(spark, odd_dir, warehouse.root).toArrow(),
            odd_dir,
        )
        assert keys(warehouse).items() > old_keys.items()


def test_both_views_can_be_queried_by_name(spark, odd_dir, warehouse):
    probes_to_mart(spark, odd_dir, warehouse.root)
    means_df = spark.sql(
        "SELECT origin_molecule_id, mean_similarity FROM mol_similarity_averages"
    )
    assert dict(means_df.collect())["empty"] == 0
    assert (
        spark.sql(
            "SELECT avg_lipophilicity_difference FROM molecule_lipophilicity_comparisons"
        ).count()
        > 0
    )


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, odd_dir, tmp_path, warehouse
):
    responses = read_input_rows(odd_dir, "api_pages")
    files = read_input_rows(odd_dir, "input_files")
    data_dir = write_tables(
        tmp_path / "tables", api_pages=responses[:3], input_files=files
    )
    pages_to_mart(spark, data_dir, warehouse.root)

    write_tables(Path(data_dir), api_pages=responses[3:])
    for table in ("compound_properties", mart.FACTS):
        with stopped_at(table):
            pages_to_mart(spark, data_dir, warehouse.root)
    folders_before = folders(warehouse)
    for _ in range(2):
        check_result(
            "pages_to_mart",
            pages_to_mart(spark, data_dir, warehouse.root).toArrow(),
            odd_dir,
        )
    assert [folder.parent.name for folder in folders(warehouse) - folders_before] == [
        mart.FACTS
    ]
    assert (
        len(reports(warehouse, "load_id_lookup"))
        == len(reports(warehouse, "write_fingerprint_files"))
        == 2
    )
    assert len(reports(warehouse, "prepare_uploads")) == 1
