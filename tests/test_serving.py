"""Test mart consistency across sessions, loads and interruptions, and the purge of retired molecules."""

from molkin.plans.curation import MOLECULE_COLUMNS, purge_retired_molecules
from molkin.plans.mart import DIMENSION, FACTS, LIPOPHILICITY_VIEW, MEAN_SIMILARITY_VIEW
from molkin.plans.serving import apply_load_to_mart, open_mart, reopen_mart_for_sql
from molkin.sources.tables import read_table
from tests.helpers import at, stopped_at, write_tables


def test_load_is_atomic_across_sessions_and_preserves_keys(spark, tmp_path, warehouse):
    def make_raw_record(load_seq, molecule_id, alogp):
        return {
            "load_seq": load_seq,
            "molecule_id": molecule_id,
            "molecule_properties": f'{{"alogp": {alogp}}}',
        }

    def query_mart_in_new_session():
        open_mart(session := spark.newSession(), warehouse.root)
        names = DIMENSION, FACTS, MEAN_SIMILARITY_VIEW, LIPOPHILICITY_VIEW
        return {
            name: sorted(session.sql(f"select * from {name}").collect())
            for name in names
        }

    data_dir = write_tables(
        tmp_path,
        molecule_similarities=[
            ("a", "b", 0.5),
            ("a", "waiting", 0.7),
            ("a", "waiting", 0.7),
        ],
        molecule_dictionary=[("a",), ("b",)],
        compound_properties=[("a", 1.0), ("b", 2.0)],
        molecule_raw=[make_raw_record(1, "b", 4), make_raw_record(2, "waiting", 4)],
    )
    reopen_mart_for_sql(spark, data_dir, warehouse.root)
    before = query_mart_in_new_session()
    with stopped_at(FACTS):
        apply_load_to_mart(spark, data_dir, warehouse.root)
    assert query_mart_in_new_session() == before and before[LIPOPHILICITY_VIEW] == [
        ("a", 1.0)
    ]

    changes = apply_load_to_mart(spark, data_dir, warehouse.root).select(
        "molecule_id", "action", "n_new_facts"
    )
    assert sorted(changes.collect()) == [
        ("a", "unchanged", 2),
        ("b", "changed", 0),
        ("waiting", "added", 0),
    ]
    after = query_mart_in_new_session()
    assert (
        after[LIPOPHILICITY_VIEW] == [("a", 3.0)] and after[FACTS][:1] == before[FACTS]
    )
    assert [row[:2] for row in after[DIMENSION][:2]] == [
        row[:2] for row in before[DIMENSION]
    ]
    apply_load_to_mart(spark, data_dir, warehouse.root)
    assert query_mart_in_new_session() == after


def test_purge_is_atomic_and_idempotent(spark, tmp_path):
    tables = dict.fromkeys(MOLECULE_COLUMNS, [("gone",), ("stays",)]) | {
        "id_lookup": [("gone", "COMPOUND", "OBS")]
    }
    tables["score_rows"] = [
        ("stays", "gone", 0.5, 1, at(0)),
        ("stays", None, 0.5, 1, at(0)),
    ]
    warehouse_dir = write_tables(tmp_path / "warehouse", **tables)

    def get_row_counts():
        return {
            read_table(spark, warehouse_dir, name).count() for name in MOLECULE_COLUMNS
        }

    with stopped_at("score_rows"):
        purge_retired_molecules(spark, warehouse_dir, warehouse_dir)
    assert get_row_counts() == {2}
    assert purge_retired_molecules(
        spark, warehouse_dir, warehouse_dir
    ).count() == 6 and get_row_counts() == {1}
    assert purge_retired_molecules(spark, warehouse_dir, warehouse_dir).isEmpty()
