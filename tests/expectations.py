"""Expected results for every job, defined by reference SQL, a brute-force implementation, or invariant checks."""

import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from molkin.plans import (
    analytics_sql,
    curation_sql,
    dictionary_sql,
    end_to_end_sql,
    extraction_sql,
    fingerprinting_sql,
    ingest_sql,
    library_search_sql,
    mart_sql,
    probe_search_sql,
    quality_sql,
    score_history_sql,
    serving_sql,
)
from molkin.streaming import molecules_sql, pages_sql, scores_sql, searches_sql
from tests import brute_force
from tests.helpers import assert_same_rows, read_input_rows, run_sql, to_tuples

REFERENCE_SQL = {
    "ingest_molecules": ingest_sql.MOLECULE_RECORDS,
    "ingest_id_lookup": ingest_sql.LOOKUP_RECORDS,
    "append_ragged_records": ingest_sql.COLUMN_COMPLETENESS,
    "missing_page_ranges": ingest_sql.OFFSET_GAPS,
    "page_field_census": ingest_sql.FIELD_PROFILE,
    "extract_structures": extraction_sql.UPSERTED_STRUCTURES,
    "extract_properties": extraction_sql.UPSERTED_PROPERTIES,
    "extract_and_upsert": extraction_sql.UPSERT_ACTIONS,
    "extract_quarantine": extraction_sql.RAW_PARSE_ERRORS,
    "property_changes": extraction_sql.PENDING_PROPERTY_CHANGES,
    "clean_molecule_dictionary": dictionary_sql.CLEAN_DICTIONARY,
    "flatten_synonyms": dictionary_sql.SYNONYM_INDEX,
    "fingerprint_library": fingerprinting_sql.TOKEN_FINGERPRINTS,
    "invalid_structures": fingerprinting_sql.SMILES_ERRORS,
    "pack_fingerprints": fingerprinting_sql.PACKED_LIBRARY,
    "fold_fingerprints": fingerprinting_sql.FOLDED_LIBRARY,
    "sign_fingerprints": fingerprinting_sql.SIGN_BITS,
    "ranked_probe_scores": probe_search_sql.RANKED_SCORES,
    "probe_top_ten": probe_search_sql.NEAREST_TEN,
    "threshold_search": probe_search_sql.CLOSE_HITS,
    "filtered_top_ten": probe_search_sql.NEAREST_ELIGIBLE,
    "top_ten_distinct_parents": probe_search_sql.NEAREST_PARENTS,
    "containment_search": probe_search_sql.CONTAINING_TARGETS,
    "fused_probe_ranking": probe_search_sql.FUSED_RANKING,
    "probe_score_histogram": probe_search_sql.SCORE_HISTOGRAM,
    "top_ten_from_score_files": score_history_sql.LATEST_TOP_TEN,
    "consolidate_score_files": score_history_sql.CONSOLIDATED_SCORES,
    "best_hit_significance": score_history_sql.HIT_SIGNIFICANCE,
    "top_ten_run_drift": score_history_sql.LIST_DRIFT,
    "view_mean_similarity": mart_sql.MEAN_SIMILARITIES,
    "view_alogp_deviation": mart_sql.LIPOPHILICITY_DIFFERENCES,
    "reopen_mart_for_sql": serving_sql.SOURCE_SUMMARIES,
    "purge_retired_molecules": curation_sql.PURGED_ROWS,
    "audit_similarity_lists": curation_sql.LIST_AUDIT,
    "probes_to_mart": end_to_end_sql.PROBE_FACTS,
    "staging_row_counts": quality_sql.ROW_COUNTS,
    "referenced_molecules": quality_sql.LISTED_MOLECULES,
    "constraint_violations": quality_sql.VIOLATIONS,
    "dropped_pairs": quality_sql.UNMATCHED_PAIRS,
    "fingerprint_chunk_audit": quality_sql.CHUNK_AUDIT,
    "coverage_gaps": quality_sql.COVERAGE_GAPS,
    "duplicate_structures": quality_sql.SHARED_SKELETONS,
    "rescore_listed_pairs": analytics_sql.RESCORED_PAIRS,
    "property_profile": analytics_sql.PROPERTY_PROFILE,
    "property_deviations": analytics_sql.NEIGHBOUR_DIFFERENCES,
    "similarity_rollup": analytics_sql.FACT_ROLLUP,
    "property_cliffs": analytics_sql.CLIFFS,
    "bit_statistics": analytics_sql.BIT_SUMMARY,
    "neighbour_alogp_estimate": analytics_sql.ALOGP_FROM_NEIGHBOURS,
    "stream_ingest_pages": pages_sql.LANDED_RECORDS,
    "stream_fetch_progress": pages_sql.HOURLY_PROGRESS,
    "stream_upsert_properties": extraction_sql.UPSERTED_PROPERTIES,
    "stream_fingerprint_updates": molecules_sql.FINGERPRINT_STORE,
    "stream_probe_top_ten": probe_search_sql.NEAREST_TEN,
    "stream_similarity_alerts": searches_sql.ALERTS,
    "stream_top_ten_from_scores": scores_sql.TOP_TEN_WITH_RUN,
    "stream_mean_similarity": scores_sql.RUNNING_MEANS,
}

BRUTE_FORCE = {
    function.__name__: function
    for function in (
        brute_force.butina_clusters,
        brute_force.diverse_subset,
        brute_force.fingerprint_method_agreement,
        brute_force.input_file_report,
        brute_force.molfile_circular_fingerprints,
        brute_force.morgan_fingerprint_library,
        brute_force.morgan_score_input_files,
        brute_force.neighbourhood_hops,
        brute_force.pages_to_mart,
        brute_force.read_input_molecules,
        brute_force.resolve_input_names,
        brute_force.score_input_files,
        brute_force.shared_neighbour_clusters,
        brute_force.similarity_centrality,
        brute_force.similarity_components,
        brute_force.stream_input_searches,
        brute_force.top_ten_for_input_files,
        brute_force.top_ten_of_written_score_files,
    )
}

INVARIANT_CHECKS = {}


def check_result(name: str, result: pa.Table, data_dir: str) -> None:
    if name in REFERENCE_SQL:
        expected = run_sql(data_dir, REFERENCE_SQL[name])
        assert _get_column_types(result) == _get_column_types(expected)
        assert_same_rows(to_tuples(result), to_tuples(expected))
    elif name in BRUTE_FORCE:
        assert_same_rows(to_tuples(result), BRUTE_FORCE[name](data_dir))
    else:
        INVARIANT_CHECKS[name](result, data_dir)


def _get_column_types(table):
    return [(field.name, field.type.id) for field in table.schema]


def _promise(check):
    INVARIANT_CHECKS[check.__name__] = check
    return check


def _assert_matches_sql_columns(result, data_dir, sql):
    expected = run_sql(data_dir, sql)
    assert_same_rows(
        to_tuples(result.select(expected.column_names)), to_tuples(expected)
    )


def _assert_consecutive_keys(keys):
    assert sorted(keys.to_pylist()) == list(range(1, len(keys) + 1))


def _validate_molecule_keys(facts):
    """Assert that molecule IDs and keys map one-to-one across sources and targets, and return the mapping."""
    projections = (
        facts.select([f"{role}_id", f"{role}_molecule_key"])
        for role in ("source", "target")
    )
    pairs = {pair for projection in projections for pair in to_tuples(projection)}
    assert len(pairs) == len(dict(pairs)) == len({key for _, key in pairs})
    return dict(pairs)


def _build_fingerprint_matrix(data_dir, ids):
    library = brute_force.stored_library(data_dir)
    packed = b"".join(library[molecule].to_bytes(256, "little") for molecule in ids)
    return (
        np.unpackbits(np.frombuffer(packed, np.uint8), bitorder="little")
        .reshape(-1, 2048)
        .astype(float)
    )


@_promise
def build_dim_molecules(result, data_dir):
    _assert_matches_sql_columns(result, data_dir, mart_sql.DIMENSION_WITHOUT_KEYS)
    _assert_consecutive_keys(result["molecule_key"])


@_promise
def build_fact_similarities(result, data_dir):
    _assert_matches_sql_columns(result, data_dir, mart_sql.FACTS_WITHOUT_KEYS)
    _assert_consecutive_keys(result["similarity_key"])
    n_molecules = len(run_sql(data_dir, mart_sql.DIMENSION_WITHOUT_KEYS))
    assert all(
        1 <= key <= n_molecules for key in _validate_molecule_keys(result).values()
    )


@_promise
def refresh_mart(result, data_dir):
    _assert_matches_sql_columns(result, data_dir, mart_sql.REFRESHED_FACTS_WITHOUT_KEYS)
    existing_ids = set(
        run_sql(data_dir, mart_sql.DIMENSION_WITHOUT_KEYS)["molecule_id"].to_pylist()
    )
    assert all(
        (key <= len(existing_ids)) == (molecule in existing_ids)
        for molecule, key in _validate_molecule_keys(result).items()
    )


@_promise
def apply_load_to_mart(result, data_dir):
    _assert_matches_sql_columns(
        result, data_dir, serving_sql.LOADED_DIMENSION_WITHOUT_KEYS
    )
    _assert_consecutive_keys(result["molecule_key"])
    _assert_consecutive_keys(result["previous_key"].drop_null())
    for key, previous_key, action in to_tuples(
        result.select(["molecule_key", "previous_key", "action"])
    ):
        assert previous_key == (None if action == "added" else key)


@_promise
def approx_similar_pairs(result, data_dir):
    expected = set(
        to_tuples(
            run_sql(data_dir, library_search_sql.CLOSE_PAIRS).drop_columns("n_common")
        )
    )
    actual = set(to_tuples(result))
    assert len(actual) == len(result) and actual <= expected
    assert len(expected - actual) <= max(3, 0.05 * len(expected))
    assert all(score < 1 for _, _, score in expected - actual)


@_promise
def approx_library_top_ten(result, data_dir):
    library = brute_force.stored_library(data_dir)
    neighbours = defaultdict(list)
    for source, target, score, rank in to_tuples(result.sort_by("rank")):
        assert source != target and score == brute_force.tanimoto(
            library[source], library[target]
        )
        neighbours[source].append((-score, target))
        assert rank == len(neighbours[source]) <= 10
    assert all(entries == sorted(set(entries)) for entries in neighbours.values())
    columns = ["source_id", "rank", "score"]
    exact_rows = to_tuples(
        run_sql(data_dir, library_search_sql.NEAREST_NEIGHBOURS).select(columns)
    )
    high_score_rows = {row for row in exact_rows if row[2] >= 0.6}
    assert len(high_score_rows & set(to_tuples(result.select(columns)))) >= 0.9 * len(
        high_score_rows
    )


@_promise
def approx_score_quantiles(result, data_dir):
    sql = "SELECT run_id, list(score) FROM score_rows WHERE score BETWEEN 0 AND 1 GROUP BY run_id"
    scores_by_run = {
        run: np.array(scores) for run, scores in to_tuples(run_sql(data_dir, sql))
    }
    assert sorted(result["run_id"].to_pylist()) == sorted(scores_by_run)
    for run, n_scores, *estimates in to_tuples(result):
        scores, tolerance = scores_by_run[run], 0.002 + 1 / n_scores
        assert n_scores == len(scores) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in scores
            assert (
                (scores < estimate).mean() - tolerance
                <= quantile
                <= (scores <= estimate).mean() + tolerance
            )


@_promise
def approx_run_coverage(result, data_dir):
    runs, seen_pairs = defaultdict(list), set()
    for row in read_input_rows(data_dir, "score_rows"):
        if row["target_id"] is not None:
            runs[row["run_id"]].append((row["source_id"], row["target_id"]))
    assert sorted(result["run_id"].to_pylist()) == sorted(runs)
    for run, n_rows, *estimates in sorted(to_tuples(result)):
        seen_pairs.update(runs[run])
        assert n_rows == len(runs[run])
        assert estimates == pytest.approx(
            [len(dict(runs[run])), len(set(runs[run])), len(seen_pairs)],
            rel=0.05,
            abs=2,
        )


@_promise
def approx_library_diversity(result, data_dir):
    library = brute_force.stored_library(data_dir)
    ids_by_species = defaultdict(list)
    for row in read_input_rows(data_dir, "compound_properties"):
        if row["molecular_species"] is not None and library.get(row["molecule_id"]):
            ids_by_species[row["molecular_species"]].append(row["molecule_id"])
    matrices = {
        name: _build_fingerprint_matrix(data_dir, ids)
        for name, ids in ids_by_species.items()
    }
    expected = {}
    for a, b in (
        (a, b)
        for a in ids_by_species
        for b in ids_by_species
        if a < b or (a == b and len(ids_by_species[a]) > 1)
    ):
        n_common = matrices[a] @ matrices[b].T
        scores = n_common / (
            matrices[a].sum(axis=1)[:, None] + matrices[b].sum(axis=1) - n_common
        )
        scores = scores[np.triu_indices(len(scores), 1)] if a == b else scores
        expected[a, b] = (scores.size, pytest.approx(scores.mean(), abs=0.005))
    assert (
        len(result) == len(expected)
        and {row[:2]: row[2:] for row in to_tuples(result)} == expected
    )


def _validate_train_test_split(result, data_dir, label_column):
    """Validate split assignments and labels, then return the training labels and test (label, prediction) pairs."""
    library = brute_force.stored_library(data_dir)
    raw_labels = {
        row["molecule_id"]: row[label_column]
        for row in read_input_rows(data_dir, "compound_properties")
    }
    labels = {
        m: value
        for m, value in raw_labels.items()
        if not isinstance(value, float) or math.isfinite(value)
    }
    splits = {
        m: (
            "unlabelled"
            if labels.get(m) is None
            else "test" if m[-1:] in ("0", "1") else "train"
        )
        for m in library
    }
    rows = to_tuples(result)
    assert_same_rows(
        [row[:3] for row in rows],
        [(m, split, labels.get(m)) for m, split in splits.items()],
    )
    assert len({(library[row[0]], row[3]) for row in rows}) == len(
        set(library.values())
    )
    train = [row[2] for row in rows if row[1] == "train"]
    assert all((row[3] is not None) == bool(train) for row in rows)
    return train, [row[2:] for row in rows if row[1] == "test"]


@_promise
def learn_alogp(result, data_dir):
    train, test = _validate_train_test_split(result, data_dir, "alogp")
    assert not train or np.isfinite(result["predicted_alogp"]).all()
    if len(train) >= 500:
        actual, predicted = np.array(test).T
        assert np.linalg.norm(actual - predicted) <= 0.6 * np.linalg.norm(
            actual - np.mean(train)
        )


@_promise
def learn_species(result, data_dir):
    train, test = _validate_train_test_split(result, data_dir, "molecular_species")
    assert set(result["predicted_species"].drop_null().to_pylist()) <= set(train)
    if len(train) >= 500:
        majority_class = Counter(train).most_common(1)[0][0]
        assert sum(actual != predicted for actual, predicted in test) <= 0.7 * sum(
            actual != majority_class for actual, _ in test
        )


@_promise
def learn_library_regions(result, data_dir):
    library = brute_force.stored_library(data_dir)
    ids = result["molecule_id"].to_pylist()
    assert sorted(ids) == sorted(library)
    if not ids:
        return
    vectors = _build_fingerprint_matrix(data_dir, ids)
    regions = result["region"].to_numpy()
    region_ids, region_indices, sizes = np.unique(
        regions, return_inverse=True, return_counts=True
    )
    distances = np.stack(
        [
            np.square(vectors - vectors[regions == region].mean(axis=0)).sum(axis=1)
            for region in region_ids
        ]
    )
    assert 0 <= region_ids.min() and region_ids.max() < 32
    assert len(set(zip(map(library.get, ids), regions))) == len(set(library.values()))
    assert np.allclose(
        result["distance"], distances[region_indices, np.arange(len(ids))]
    )
    assert (
        result["distance"].to_numpy() <= distances.min(axis=0) + 1e-9
    ).mean() >= 0.95
    if len(set(library.values())) >= 500:
        assert len(region_ids) >= 16 and sizes.max() <= 0.8 * len(ids)


@_promise
def learn_property_map(result, data_dir):
    features = [
        "alogp",
        "mw_freebase",
        "psa",
        "cx_logp",
        "aromatic_rings",
        "heavy_atoms",
    ]
    all_finite = " AND ".join(f"isfinite({name}::DOUBLE)" for name in features)
    rows = to_tuples(
        run_sql(data_dir, f"FROM compound_properties WHERE {all_finite}").select(
            ["molecule_id", *features]
        )
    )
    expected = []
    if rows:
        values = np.array([row[1:] for row in rows])
        standardised = (values - values.mean(axis=0)) * (np.ptp(values, axis=0) > 0)
        standardised *= np.sqrt(len(rows) - 1) / np.maximum(
            np.linalg.norm(standardised, axis=0), 1e-300
        )
        components = np.linalg.svd(standardised.T @ standardised).Vh[:2]
        projections = standardised @ (components * np.sign(components[:, :1])).T
        expected = [
            (row[0], *coordinates)
            for row, coordinates in zip(rows, projections.tolist())
        ]
    assert_same_rows(to_tuples(result), expected)
