"""Tests for the ML jobs: label leakage, training edge cases and outputs written to the warehouse."""

import pytest

from molkin.plans.learning import (
    learn_alogp,
    learn_library_regions,
    learn_property_map,
    learn_species,
)
from tests.helpers import at, to_bit_string, read_input_rows, reports, write_tables


@pytest.mark.parametrize(
    "learn, label, other",
    [(learn_alogp, "alogp", 99.0), (learn_species, "molecular_species", "X")],
)
def test_held_out_labels_do_not_affect_predictions(
    spark, odd_dir, tmp_path, learn, label, other
):
    properties = read_input_rows(odd_dir, "compound_properties")
    relabelled = [
        row | {label: other} if row["molecule_id"][-1] in "01" else row
        for row in properties
    ]
    relabelled_dir = write_tables(
        tmp_path,
        compound_properties=relabelled,
        fingerprints=read_input_rows(odd_dir, "fingerprints"),
    )
    before, after = (
        {row[0]: row[3] for row in learn(spark, data_dir).collect()}
        for data_dir in (odd_dir, relabelled_dir)
    )
    assert after == pytest.approx(before, abs=1e-9)


@pytest.fixture
def two_molecules(tmp_path):
    constant_features = dict.fromkeys(
        ["mw_freebase", "psa", "cx_logp", "aromatic_rings", "heavy_atoms"], 1
    )
    return write_tables(
        tmp_path,
        fingerprints=[
            ("M1", to_bit_string([]), 1, at(0)),
            ("M2", to_bit_string([2]), 1, at(0)),
        ],
        compound_properties=[
            {
                "molecule_id": "M1",
                "alogp": 1.0,
                "molecular_species": "ACID",
                **constant_features,
            },
            {
                "molecule_id": "M2",
                "alogp": 3.0,
                "molecular_species": "BASE",
                **constant_features,
            },
        ],
    )


def test_single_training_label_gives_constant_predictions_and_reports_metrics(
    spark, two_molecules, warehouse
):
    assert {
        row[3] for row in learn_alogp(spark, two_molecules, warehouse.root).collect()
    } == {3.0}
    assert {
        row[3] for row in learn_species(spark, two_molecules, warehouse.root).collect()
    } == {"BASE"}
    assert reports(warehouse, "predict_alogp")[0]["rmse"] == 2.0
    assert reports(warehouse, "predict_species")[0]["error_rate"] == 1.0


def test_writes_centroid_of_each_region(spark, two_molecules, warehouse):
    regions = dict(
        learn_library_regions(spark, two_molecules, warehouse.root)
        .drop("distance")
        .collect()
    )
    centroids = {
        row.region: row.mean for row in warehouse.table("region_means").read().collect()
    }
    assert centroids == {
        regions["M1"]: [0] * 2048,
        regions["M2"]: list(map(int, to_bit_string([2]))),
    }


def test_constant_features_do_not_affect_projection(spark, two_molecules):
    coordinates = [
        value
        for row in sorted(learn_property_map(spark, two_molecules).collect())
        for value in row[1:]
    ]
    assert coordinates == pytest.approx([-(0.5**0.5), 0, 0.5**0.5, 0])


def test_species_classifier_supports_hundreds_of_classes(spark, tmp_path):
    bit_by_id = {f"m{bit}x": bit for bit in range(257)}
    data_dir = write_tables(
        tmp_path,
        fingerprints=[
            (mol_id, to_bit_string([bit]), 1, at(0))
            for mol_id, bit in bit_by_id.items()
        ],
        compound_properties=[
            {"molecule_id": mol_id, "molecular_species": f"kind of {mol_id}"}
            for mol_id in bit_by_id
        ],
    )
    assert (
        learn_species(spark, data_dir)
        .filter("predicted_species = molecular_species")
        .count()
        == 257
    )
