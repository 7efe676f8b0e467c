"""Test that streaming jobs match their batch equivalents regardless of arrival order or interruptions."""

import random
import time
from pathlib import Path

import pytest

from molkin import limits
from molkin.registry import all_jobs
from molkin.sources.tables import stream_table
from molkin.streaming.molecules import stream_upsert_properties
from molkin.streaming.pages import read_landed_records, stream_ingest_pages
from molkin.streaming.scores import build_score_lists_writer, read_score_lists
from molkin.streaming.searches import stream_input_searches, stream_probe_top_ten
from tests.expectations import check_result
from tests.helpers import at, to_bit_string, response, stopped_at, write_tables
from tests.odd_tables import make_edge_case_tables

# Job name -> (source table, one of its sink tables).
STREAMS = {
    "stream_fetch_progress": ("api_pages", "fetch_progress"),
    "stream_fingerprint_updates": ("molecule_raw", "live_fingerprints"),
    "stream_ingest_pages": ("api_pages", "landed_records"),
    "stream_input_searches": ("input_files", "upload_answers"),
    "stream_mean_similarity": ("molecule_similarities", "live_mean_similarity"),
    "stream_probe_top_ten": ("fingerprints", "live_probe_lists"),
    "stream_similarity_alerts": ("fingerprints", "similarity_alerts"),
    "stream_top_ten_from_scores": ("score_rows", "live_score_lists"),
    "stream_upsert_properties": ("molecule_raw", "live_properties"),
}


@pytest.fixture
def frequent_merges(spark):
    spark.conf.set(limits.TABLE_ADDITIONS.setting, "2")
    yield
    spark.conf.unset(limits.TABLE_ADDITIONS.setting)


def test_every_stream_is_covered():
    assert set(STREAMS) == {name for name in all_jobs() if name.startswith("stream_")}


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_out_of_order_rows_and_failures_before_and_after_commit(
    spark, tmp_path, warehouse, frequent_merges, name
):
    source_table, sink_table = STREAMS[name]
    tables = make_edge_case_tables()
    rows = tables.pop(source_table)
    random.Random(0).shuffle(rows)
    data_dir = write_tables(tmp_path / "tables", **tables)

    def run_stream(new_rows=None):
        if new_rows:
            write_tables(Path(data_dir), **{source_table: new_rows})
        return all_jobs()[name](spark, data_dir, warehouse.root)

    run_stream(rows[0::3])
    with stopped_at(sink_table):
        run_stream(rows[1::3])
    with stopped_at(sink_table, after_commit=True):
        run_stream()
    check_result(name, run_stream(rows[2::3]).toArrow(), data_dir)

    sink_dirs = warehouse.table(sink_table).folders()
    check_result(name, run_stream().toArrow(), data_dir)
    assert warehouse.table(sink_table).folders() == sink_dirs


def test_updating_top_k_fingerprints_promotes_previously_unranked_molecules(
    spark, tmp_path, warehouse
):
    write_tables(tmp_path, probes=[(1, "probe", to_bit_string(range(100)))])
    initial_rows = [
        (f"m{n:02}", to_bit_string(range(100 - n)), 2, at(0)) for n in range(30)
    ]
    updated_rows = [(f"m{n:02}", to_bit_string([2000]), 3, at(1)) for n in range(15)]
    late_stale_rows = [("m00", to_bit_string(range(100)), 1, at(2))]
    for batch in (initial_rows, updated_rows, late_stale_rows):
        top_k_df = stream_probe_top_ten(
            spark, write_tables(tmp_path, fingerprints=batch), warehouse.root
        )
    assert [row.target_id for row in top_k_df.orderBy("rank").collect()] == [
        f"m{n}" for n in range(15, 25)
    ]


def test_probe_stream_restart_raises_if_probes_changed(spark, tmp_path, warehouse):
    write_tables(
        tmp_path,
        probes=[(1, "first", to_bit_string([1]))],
        fingerprints=[("m", to_bit_string([1]), 1, at(0))],
    )
    stream_probe_top_ten(spark, str(tmp_path), warehouse.root)
    with pytest.raises(ValueError, match="probes have changed"):
        stream_probe_top_ten(
            spark,
            write_tables(tmp_path, probes=[(2, "second", to_bit_string([2]))]),
            warehouse.root,
        )


def test_restarted_upload_stream_searches_current_structures(
    spark, tmp_path, warehouse
):
    def upload_and_get_top_hit(file_name, *structures):
        upload = file_name, at(0), b"Molecule Name,SMILES\nx,NCCN"
        write_tables(tmp_path, input_files=[upload], compound_structures=structures)
        results = stream_input_searches(spark, str(tmp_path), warehouse.root)
        return (
            results.filter(f"rank = 1 and file_name = '{file_name}'").first().target_id
        )

    assert [
        upload_and_get_top_hit("1.csv", ("old", "O")),
        upload_and_get_top_hit("2.csv", ("new", "NCCN")),
    ] == ["old", "new"]
    library_dirs = warehouse.table("fingerprints_by_tokens").folders()
    assert (
        upload_and_get_top_hit("3.csv") == "new"
        and warehouse.table("fingerprints_by_tokens").folders() == library_dirs
    )


def test_landed_records_are_partitioned_by_endpoint(spark, tmp_path, warehouse):
    responses = [response(n, 0, [{}], endpoint=f"service/{n}") for n in range(30)]
    stream_ingest_pages(
        spark, write_tables(tmp_path, api_pages=responses), warehouse.root
    )
    assert (
        len({Path(path).parent for path in read_landed_records(warehouse).inputFiles()})
        == 30
    )
    assert [
        row.fetch_id for row in read_landed_records(warehouse, "service/7").collect()
    ] == [7]


def test_failed_responses_and_malformed_rows_are_quarantined(
    spark, tmp_path, warehouse
):
    # The error page and the truncated JSON are synthetic test data.
    data_dir = write_tables(
        tmp_path,
        api_pages=[response(1, 0, "<html>"), response(2, 0, [{}])],
        molecule_raw=[{"load_seq": 1, "molecule_id": "a", "molecule_properties": "{"}],
    )
    stream_ingest_pages(spark, data_dir, warehouse.root)
    stream_upsert_properties(spark, data_dir, warehouse.root)
    assert warehouse.quarantine("responses").read().select(
        "fetch_id", "body"
    ).collect() == [(1, "<html>")]
    assert warehouse.quarantine("live_properties").read().select(
        "reason", "text"
    ).collect() == [("broken_json", "{")]


def test_running_stream_processes_new_files(spark, tmp_path, warehouse):
    data_dir = write_tables(tmp_path, score_rows=[("s", "a", 0.5, 1, at(0))])
    query = build_score_lists_writer(
        stream_table(spark, data_dir, "score_rows"), warehouse
    ).start()
    try:
        query.processAllAvailable()
        assert [row.target_id for row in read_score_lists(warehouse).collect()] == ["a"]
        # Write outside the source directory first so the running stream never reads a partial file.
        write_tables(tmp_path / "next", score_rows=[("s", "b", 0.1, 2, at(1))])
        (tmp_path / "score_rows.parquet/next.parquet").hardlink_to(
            tmp_path / "next/score_rows.parquet/part-0.parquet"
        )
        deadline = time.monotonic() + 60
        while (
            read_score_lists(warehouse).first().run_id == 1
            and time.monotonic() < deadline
        ):
            query.processAllAvailable()
        assert [row.target_id for row in read_score_lists(warehouse).collect()] == ["b"]
    finally:
        query.stop()
