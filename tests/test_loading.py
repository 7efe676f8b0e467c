"""Tests for ingestion and extraction outputs, reports and reruns. The API pages and malformed JSON are synthetic."""

import json

import pytest

from molkin.plans.dictionary import (
    DICTIONARY,
    clean_molecule_dictionary,
    flatten_synonyms,
)
from molkin.plans.extraction import (
    PROPERTIES,
    extract_and_upsert,
    extract_quarantine,
    parse_raw,
)
from molkin.plans.ingest import append_ragged_records, ingest_molecules
from molkin.schemas import INPUT_TABLES
from molkin.sources.tables import read_table
from tests.expectations import check_result
from tests.helpers import (
    assert_same_rows,
    at,
    reports,
    response,
    stopped_at,
    write_tables,
)


def make_page(*ids, **fields):
    return [{"molecule_id": molecule_id, **fields} for molecule_id in ids]


def test_ingest_preserves_raw_values(spark, tmp_path):
    body = """{"molecules": ["{}", {"molecule_id": "x", "molecule_id": "\\u004d1", "pref_name": "[a\\": 1.50,",
        "max_phase": 2.50, "first_approval": 1E3, "oral": false, "molecule_type": -0,
        "molecule_hierarchy": {"deep": [0.12345678901234567890, "{"]}}]}"""
    data_dir = write_tables(tmp_path, api_pages=[response(1, 0, body)])
    nested_json = '{"deep":[0.12345678901234567890,"{"]}'
    assert ingest_molecules(spark, data_dir).collect() == [
        (
            0,
            2,
            "M1",
            '[a": 1.50,',
            "-0",
            "2.50",
            "1E3",
            "false",
            nested_json,
            None,
            None,
            None,
        )
    ]


def test_incremental_loads_add_pages_evolve_schema_and_replace_revised_pages(
    spark, tmp_path, warehouse
):
    def load(*responses):
        loaded_df = ingest_molecules(
            spark, write_tables(tmp_path, api_pages=responses), warehouse.root
        )
        failed_df = warehouse.quarantine("molecule_pages").read()
        return sorted(row.molecule_id for row in loaded_df.collect()), [
            row.page_offset for row in failed_df.collect()
        ]

    assert load(
        response(1, 0, make_page("a", "b")), response(2, 10, None, status=502)
    ) == (["a", "b"], [10])
    assert load() == (["a", "b"], [10])
    with stopped_at("molecule"):
        load(response(3, 10, make_page("c", novel=1)), response(4, 0, None, status=502))
    assert load() == (["a", "b", "c"], [])
    assert load(response(5, 0, make_page("d"))) == (["c", "d"], [])
    assert load(response(6, 10, [])) == (["d"], [])
    assert load() == (["d"], [])
    assert "novel" in warehouse.table("molecule").read().columns
    assert [report["n_records"] for report in reports(warehouse, "load_molecule")] == [
        2,
        0,
        1,
        1,
        0,
        0,
    ]


def test_loads_pages_from_saved_response_bodies(spark, tmp_path, warehouse):
    pages_dir = tmp_path / "api_pages" / "molecule"
    pages_dir.mkdir(parents=True)
    (pages_dir / "0-10.json").write_text(json.dumps({"molecules": make_page("a")}))
    (pages_dir / "10-10.json").write_text("<html>")
    (pages_dir / "notes.txt").write_text("not a page")
    ingest_molecules(spark, str(tmp_path), warehouse.root)
    assert warehouse.table("molecule").read().drop("fetch_id").collect() == [
        (0, 1, "a")
    ]
    assert reports(warehouse, "load_molecule")[0]["n_failed_pages"] == 1
    assert warehouse.quarantine("unread_api_pages").read().collect() == [
        ("molecule/notes.txt", "misnamed")
    ]


def test_revised_page_rewrites_only_affected_file(spark, tmp_path, warehouse):
    def ingest_and_get_paths(*responses):
        ingest_molecules(
            spark, write_tables(tmp_path, api_pages=responses), warehouse.root
        )
        rows = (
            warehouse.table("molecule")
            .read()
            .select("molecule_id", "_metadata.file_path")
            .collect()
        )
        assert len(rows) == len(dict(rows))
        return dict(rows)

    before = ingest_and_get_paths(
        *(response(n, 10 * n, make_page(f"m{n}")) for n in range(40))
    )
    after = ingest_and_get_paths(response(40, 70, make_page("revised")))
    assert after.keys() == before.keys() - {"m7"} | {"revised"}
    rewritten_ids = {mol_id for mol_id in before if after.get(mol_id) != before[mol_id]}
    assert (
        rewritten_ids == {mol_id for mol_id in before if before[mol_id] == before["m7"]}
        and 1 < len(rewritten_ids) < 20
    )


def test_ingests_record_with_thousands_of_keys(spark, tmp_path, warehouse):
    wide_page = make_page("a", **{f"key{n}": n for n in range(4_096)})
    ingest_molecules(
        spark,
        write_tables(tmp_path, api_pages=[response(1, 0, wide_page)]),
        warehouse.root,
    )
    assert warehouse.table("molecule").read().select("key4095").collect() == [("4095",)]


def test_refetched_page_replaces_previously_appended_rows(spark, tmp_path, warehouse):
    write_tables(tmp_path, molecule_raw=[(1, at(0), "earlier")])
    for api_response in response(1, 0, make_page("a", "b")), response(
        2, 0, make_page("a", "c")
    ):
        append_ragged_records(
            spark, write_tables(tmp_path, api_pages=[api_response]), warehouse.root
        )
    raw_df = read_table(spark, warehouse.root, "molecule_raw").orderBy("load_seq")
    assert [row.molecule_id for row in raw_df.collect()] == ["earlier", "a", "c"]


def test_duplicate_json_key_does_not_drop_synonyms(spark, tmp_path):
    synonyms = r"""[{"molecule_synonym": "[11C]good", "syn_type": "T"}, {"molecule_synonym": "dup", "x": 1, "x": 2},
        "{\"molecule_synonym\": \"only a string\"}", {"molecule_synonym": 5}, null]"""
    data_dir = write_tables(
        tmp_path,
        molecule_raw=[
            {"load_seq": 1, "molecule_id": "m", "molecule_synonyms": synonyms}
        ],
    )
    assert_same_rows(
        flatten_synonyms(spark, data_dir).collect(),
        [("m", "[11C]good", "T", 1), ("m", "dup", None, 1)],
    )


def test_append_is_idempotent_and_preserves_existing_rows(spark, odd_dir, warehouse):
    for _ in range(2):
        check_result(
            "append_ragged_records",
            append_ragged_records(spark, odd_dir, warehouse.root).toArrow(),
            odd_dir,
        )
    raw_df = spark.read.parquet(f"{odd_dir}/molecule_raw.parquet")
    result_df = warehouse.table("molecule_raw").read()
    assert_same_rows(
        result_df.filter("fetch_id is null").select(raw_df.columns).collect(),
        raw_df.collect(),
    )
    new_seqs = [
        row.load_seq
        for row in result_df.filter("fetch_id > 0")
        .orderBy("page_offset", "record_no")
        .collect()
    ]
    assert new_seqs == sorted(set(new_seqs)) and new_seqs[0] > max(
        row.load_seq for row in raw_df.collect()
    )


def test_extraction_writes_both_tables_and_is_idempotent(spark, odd_dir, warehouse):
    with stopped_at("compound_properties"):
        extract_and_upsert(spark, odd_dir, warehouse.root)
    assert not warehouse.table("compound_properties").exists()
    for _ in range(2):
        extract_and_upsert(spark, odd_dir, warehouse.root)
        check_result(
            "extract_structures",
            warehouse.table("compound_structures").read().toArrow(),
            odd_dir,
        )
        check_result(
            "extract_properties",
            warehouse.table("compound_properties").read().toArrow(),
            odd_dir,
        )
    check_result(
        "extract_quarantine",
        warehouse.quarantine("molecule_raw").read().drop("text").toArrow(),
        odd_dir,
    )


def test_initial_extraction_creates_typed_tables_and_quarantines_invalid_values(
    spark, tmp_path, warehouse
):
    row = {"load_seq": 1, "loaded_at": at(0), "molecule_id": "a"}
    row |= {
        "molecule_structures": '{"a":',
        "molecule_properties": '{"alogp": "1,31", "hba": "2"}',
    }
    data_dir = write_tables(tmp_path, molecule_raw=[row])
    assert extract_and_upsert(spark, data_dir, warehouse.root).collect() == [
        (PROPERTIES.table, "a", "inserted", 1, 1)
    ]
    for name in ("compound_structures", "compound_properties"):
        assert warehouse.table(name).read().dtypes == list(INPUT_TABLES[name].items())
    assert (
        reports(warehouse, "extract")[0].items()
        >= {"n_rows": 1, "n_faults": 2, "n_bad_numbers": 1}.items()
    )

    extract_quarantine(spark, data_dir, warehouse.root)
    quarantined_df = (
        warehouse.quarantine("molecule_raw").read().select("reason", "text")
    )
    assert sorted(quarantined_df.collect()) == [
        ("bad_number", "1,31"),
        ("broken_json", '{"a":'),
    ]


def test_parse_raw_raises_on_missing_json_column(spark):
    with pytest.raises(ValueError, match="lacks the columns molecule_properties"):
        parse_raw(
            spark.range(1).selectExpr("id as load_seq", "'a' as molecule_id"),
            [PROPERTIES],
        )


def test_dictionary_merge_is_atomic_and_idempotent(spark, odd_dir, warehouse):
    clean_molecule_dictionary(spark, odd_dir, warehouse.root)
    with stopped_at(DICTIONARY):
        clean_molecule_dictionary(spark, odd_dir, warehouse.root)
    for df in (
        warehouse.table(DICTIONARY).read(),
        clean_molecule_dictionary(spark, odd_dir, warehouse.root),
    ):
        check_result("clean_molecule_dictionary", df.toArrow(), odd_dir)
