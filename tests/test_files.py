"""Tests for similarity search file I/O: uploads, fingerprint chunks and score files."""

import csv
from collections import Counter, defaultdict
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from molkin.frames import create_local_df
from molkin.plans.fingerprinting import (
    get_fingerprint_table,
    pack_fingerprints,
    write_fingerprint_files,
)
from molkin.plans.input_search import (
    write_top_k_from_score_files,
    input_file_report,
    load_folder,
    read_input_molecules,
    score_input_files,
)
from molkin.plans.methods import morgan_score_input_files
from molkin.plans.probe_search import ranked_probe_scores
from molkin.plans.score_history import get_latest_top_k
from molkin.plans.score_lists import write_whole_lists
from molkin.sources.score_files import read_score_files, score_file_index
from molkin.sources.tables import read_table
from molkin.streaming.searches import stream_input_searches
from tests import brute_force
from tests.expectations import check_result
from tests.helpers import at, read_input_rows, reports, write_tables
from tests.odd_tables import UPLOADS


def read_csv_files(warehouse):
    """Return the parsed rows of each CSV score file, grouped by source ID."""

    def read_rows(path):
        with path.open(newline="", encoding="utf-8") as file:
            return list(csv.reader(file))

    return {
        entry.source_id: list(
            map(
                read_rows,
                sorted(
                    Path(warehouse.root, "score_files", entry.folder).glob("part-*")
                ),
            )
        )
        for entry in score_file_index(warehouse).read().collect()
    }


def expected_lines(data_dir):
    scores_by_source = defaultdict(list)
    for name, target, score, _ in brute_force.score_input_files(data_dir):
        scores_by_source[name].append((target, score))
    return scores_by_source


def test_reference_upload_reader_matches_handwritten_expectations(odd_dir):
    assert brute_force.uploads(odd_dir) == {
        name: outcome[1:] for name, outcome in UPLOADS.items()
    }


def test_upload_errors_are_quarantined_with_reasons(spark, odd_dir, warehouse):
    read_input_molecules(spark, odd_dir, warehouse.root)
    quarantined = warehouse.quarantine("uploads").read().collect()
    file_errors = {"empty": 1, "unsupported": 1, "unreadable": 2, "missing_columns": 4}
    record_errors = {
        "overlong": 2,
        "incomplete": 5,
        "smiles_parentheses": 1,
        "smiles_bad_character": 1,
    }
    assert Counter(row.reason for row in quarantined) == {
        **file_errors,
        **record_errors,
        "repeated_name": 3,
    }
    assert all(row.file_name in UPLOADS for row in quarantined)
    assert reports(warehouse, "prepare_uploads")[0]["n_skipped_files"] == sum(
        file_errors.values()
    )


@pytest.mark.parametrize(
    "job", [input_file_report, read_input_molecules, stream_input_searches]
)
def test_reads_uploads_from_directory(spark, tmp_path, odd_dir, warehouse, job):
    files = {name: content for name, (content, _, _) in UPLOADS.items()}
    hidden_files = dict.fromkeys(
        ["_batch.csv", ".inbox/a b%20.csv"], b"Molecule Name,SMILES\nhidden,CCO\n"
    )
    for name, content in (files | hidden_files).items():
        path = tmp_path / "as files/input_files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    structures = read_input_rows(odd_dir, "compound_structures")
    data_dir = write_tables(tmp_path / "as files", compound_structures=structures)
    if job is stream_input_searches:
        result_df = job(spark, data_dir, warehouse.root)
        unread = dict(warehouse.quarantine("unread_input_files").read().collect())
        assert unread == dict.fromkeys(hidden_files, "hidden") | {
            name: "empty" for name in files if not files[name]
        }
    else:
        result_df, files = job(spark, data_dir), files | hidden_files
    rows = [(name, at(0), content) for name, content in files.items()]
    table_dir = write_tables(
        tmp_path / "table", input_files=rows, compound_structures=structures
    )
    check_result(job.__name__, result_df.toArrow(), table_dir)


def test_empty_directory_reports_zero_counts(spark, tmp_path, warehouse):
    (tmp_path / "inbox").mkdir()
    assert load_folder(str(tmp_path / "inbox"), warehouse).isEmpty()
    assert (
        reports(warehouse, "prepare_uploads")[0].items()
        >= {"n_files": 0, "n_fingerprints": 0}.items()
    )


def test_bare_carriage_return_is_not_a_line_break_and_long_files_are_numbered_continuously(
    spark, tmp_path
):
    content = b"Molecule Name,SMILES\r\nab\rcd,CC\r\n" + b"x,C\n" * 25_000 + b"last,N"
    records_df = read_input_molecules(
        spark, write_tables(tmp_path, input_files=[("a.csv", at(0), content)])
    )
    expected = [("a.csv", 1, "ab\rcd", "CC"), ("a.csv", 25_002, "last", "N")]
    assert sorted(records_df.filter("molecule_name != 'x'").collect()) == expected


def test_fingerprint_files_respect_row_limit_and_rerun_adds_no_duplicates(
    spark, odd_dir, warehouse
):
    for _ in range(2):
        written = write_fingerprint_files(
            read_table(spark, odd_dir, "compound_structures"), warehouse, per_file=10
        )
    (folder,) = get_fingerprint_table(warehouse).folders()
    row_counts = [
        pq.read_metadata(path).num_rows for path in Path(folder).glob("part-*")
    ]
    assert (
        max(row_counts) == 10
        and sum(row_counts) == written.n_rows == written.rows.distinct().count()
    )


def test_fingerprint_table_keeps_schema_with_no_valid_molecules(spark, warehouse):
    write_fingerprint_files(
        create_local_df(
            spark, [("a", "C(")], "molecule_id string, canonical_smiles string"
        ),
        warehouse,
    )
    fingerprints_df = get_fingerprint_table(warehouse).read()
    assert (
        fingerprints_df.columns == ["molecule_id", "words"]
        and fingerprints_df.isEmpty()
    )


def test_packing_quarantines_malformed_fingerprints(spark, odd_dir, warehouse):
    pack_fingerprints(spark, odd_dir, warehouse.root)
    reasons = {
        row.reason for row in warehouse.quarantine("fingerprints").read().collect()
    }
    assert reasons == {"missing", "wrong_length", "bad_character"}


def test_writes_one_csv_per_input_sorted_by_score_desc(spark, odd_dir, warehouse):
    score_input_files(spark, odd_dir, warehouse.root)
    files = read_csv_files(warehouse)
    expected = expected_lines(odd_dir)
    assert files.keys() == expected.keys() >= {"a/b", "a_b", "été"}
    for name, ((header, *rows),) in files.items():
        assert header == ["target_id", "score"]
        assert [(target, float(score)) for target, score in rows] == expected[name]


@pytest.mark.parametrize("job", [morgan_score_input_files, score_input_files])
def test_score_file_write_plan_has_no_python_udfs(spark, tmp_path, capsys, job):
    upload = ("a.csv", at(0), b"Molecule Name,SMILES\nethanol,CCO\n")
    structure = {"molecule_id": "m", "canonical_smiles": "CCO"}
    with patch.object(
        DataFrameWriter, "text", autospec=True, side_effect=DataFrameWriter.text
    ) as write_spy:
        ranked_df = job(
            spark,
            write_tables(
                tmp_path, input_files=[upload], compound_structures=[structure]
            ),
        )
    write_spy.call_args.args[0]._df.explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Python" not in plan and "Arrow" not in plan
    assert ranked_df.collect() == [("ethanol", "m", 1.0, 1)]


def test_large_score_list_is_sorted_across_tasks_into_one_file(
    spark, warehouse, tight_limits
):
    sources_df = create_local_df(
        spark, [("S", [255])], "source_id string, words array<bigint>"
    )
    targets_df = spark.range(256).selectExpr(
        "string(1000 + id) as target_id", "array(id) as words"
    )
    ranked_df = write_whole_lists(sources_df, targets_df, 256, warehouse, "csv")
    ((header, *rows),) = read_csv_files(warehouse)["S"]
    expected_ids = [
        str(1000 + word)
        for word in sorted(range(256), key=lambda word: -word.bit_count())
    ]
    assert header == ["target_id", "score"] and [row[0] for row in rows] == expected_ids
    assert sorted(ranked_df.select("rank", "target_id").collect()) == list(
        enumerate(expected_ids, 1)
    )
    assert len(ranked_df.inputFiles()) > 1


def test_rerun_overwrites_only_files_of_rescored_sources(spark, warehouse):
    def write_scores(sources, targets, file_format):
        dfs = (
            create_local_df(spark, rows, "id string, words array<bigint>")
            for rows in (sources, targets)
        )
        renamed_dfs = (
            df.toDF(id_col, "words")
            for df, id_col in zip(dfs, ("source_id", "target_id"))
        )
        write_whole_lists(*renamed_dfs, len(targets), warehouse, file_format)

    write_scores(
        [("kept", [1]), ("rescored", [1])], [(' x,"\n', [1]), ("", [3])], "csv"
    )
    write_scores([("rescored", [3])], [("new", [1])], "parquet")
    scores_df = read_score_files(warehouse).drop("written_at")
    assert sorted(scores_df.collect()) == [
        ("kept", "", 0.5, 1),
        ("kept", ' x,"\n', 1.0, 1),
        ("rescored", "new", 0.5, 2),
    ]
    with pytest.raises(ValueError, match="csv or parquet"):
        write_scores([], [], "xlsx")


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_top_ten_from_score_files_matches_direct_search(
    spark, odd_dir, warehouse, file_format
):
    ranked_probe_scores(spark, odd_dir, warehouse.root, file_format)
    check_result(
        "probe_top_ten",
        get_latest_top_k(read_score_files(warehouse)).toArrow(),
        odd_dir,
    )
    assert reports(warehouse, "check_fingerprints")[0]["n_malformed_targets"] >= 15
    assert (
        warehouse.quarantine("fingerprint_ids")
        .read()
        .filter("id = 'twice'")
        .first()
        .n_rows
        == 3
    )


def test_top_k_handles_unsorted_score_files(spark, warehouse, tight_limits):
    sources_df = create_local_df(
        spark, [("S", [1])], "source_id string, words array<bigint>"
    )
    write_whole_lists(
        sources_df, sources_df.toDF("target_id", "words"), 1, warehouse, "csv"
    )
    folder = Path(
        warehouse.root, "score_files", score_file_index(warehouse).read().first().folder
    )
    lines = [
        "target_id,score",
        "unscored,",
        *(f"t{99 - i:02},{i // 10 / 10}" for i in range(100)),
    ]
    (folder / "added.csv").write_text("\n".join(lines))
    top_k_df = (
        write_top_k_from_score_files(warehouse, warehouse, 3)
        .orderBy("rank")
        .drop("source_id")
    )
    assert top_k_df.collect() == [
        ("S", 1.0, 1, False, 102),
        ("t00", 0.9, 2, True, 102),
        ("t01", 0.9, 3, True, 102),
    ]
