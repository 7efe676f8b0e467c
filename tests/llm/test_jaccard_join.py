import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from molkin.llm import jaccard_verification
from molkin.llm.jaccard_join import (
    drop_near_duplicates,
    similarity_components,
    similarity_links,
)
from molkin.llm.partition_signatures import (
    MATCHING_ROLES,
    PROBE_ROLES,
    SEEKS_DELETION,
    FrequentSignatures,
    ShingleSets,
    build_index_entries,
    compute_index_signatures,
    build_shingle_sets,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    collect_by_id,
    make_documents_df,
    lower_ascii,
    generate_text,
)


def shingles(text, width):
    words = split_on_whitespace(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(a, b, percent):
    return bool(a) and 100 * len(a & b) >= percent * (len(a) + len(b) - len(a & b))


def compute_expected_clusters(texts, width, percent):
    sets, component_ids = [shingles(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        if component_ids[a] != component_ids[b] and meets_jaccard_threshold(
            sets[a], sets[b], percent
        ):
            root_id, merged_id = sorted([component_ids[a], component_ids[b]])
            component_ids = [
                root_id if label == merged_id else label for label in component_ids
            ]
    return dict(enumerate(zip(map(len, sets), component_ids)))


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = [
            f"new{rng.randrange(10**6)}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def make_edge_case_corpus():
    """Generate variants around the threshold, a transitive chain, a shared passage, duplicates and edge cases."""
    rng = random.Random(6)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "two  WORDS",
        LONG_TEXT,
        LONG_TEXT + " end",
    ]
    for n_words in (5, 9, 14, 25, 40, 80, 150, 600):
        original = generate_text(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 2 + n_words // 25))
            for _ in range(30)
        ]
    chain = generate_text(rng, 400).split()
    passage = generate_text(rng, 100)
    texts += [" ".join(chain[start : start + 100]) for start in range(0, 300, 6)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("percent", [50, 80, 85, 100])
def test_similar_sets_are_candidates_regardless_of_signature_costs(percent):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 60), 100, 333]:
        universe = rng.integers(0, 2**64, 2 * size, np.uint64).tolist()
        max_diff = size * (100 - percent) // percent
        removal_counts = 0, max_diff // 3, max_diff // 2
        sets = [
            set(universe[n_removed : size + n_added])
            for n_removed in removal_counts
            for n_added in (0, n_removed, max_diff)
        ]
        shingle_sets = ShingleSets(
            np.array([len(s) for s in sets]),
            np.array([h for s in sets for h in s], np.uint64),
        )
        signatures = np.unique(compute_index_signatures(shingle_sets, percent))
        costs = FrequentSignatures(
            signatures,
            rng.integers(0, 1_000, len(signatures))
            * (rng.random(len(signatures)) < 0.15),
        )
        entries = defaultdict(set)
        for row, signature, roles, _ in zip(
            *build_index_entries(shingle_sets, percent, costs)
        ):
            for role in (
                role for pair in MATCHING_ROLES for role in pair if roles & role
            ):
                entries[row, role].add(signature)
        for a, b in combinations(range(len(sets)), 2):
            small, large = sorted([a, b], key=lambda row: len(sets[row]))
            is_candidate = any(
                entries[large, probe_role] & entries[small, index_role]
                for probe_role, index_role in MATCHING_ROLES
            )
            assert is_candidate or not meets_jaccard_threshold(
                sets[a], sets[b], percent
            )


def test_deletion_probes_avoid_long_posting_lists():
    rng = random.Random(7)
    passage = generate_text(rng, 200)
    sets = build_shingle_sets(
        pa.array([f"{passage} {generate_text(rng, 200)}" for _ in range(300)]), 4
    )
    signatures, lengths = np.unique(
        compute_index_signatures(sets, 85), return_counts=True
    )
    frequent_signatures = FrequentSignatures(
        signatures[lengths > 1], lengths[lengths > 1]
    )

    def count_candidates(costs):
        _, signature, roles, _ = build_index_entries(sets, 85, costs)
        assert (roles & SEEKS_DELETION).any()
        return frequent_signatures.lengths_of(signature[roles & PROBE_ROLES > 0]).sum()

    assert 3 * count_candidates(frequent_signatures) < count_candidates(
        FrequentSignatures(signatures[:0], lengths[:0])
    )


@pytest.mark.parametrize(
    "width, percent, limits",
    [
        (4, 85, {}),
        (5, 80, {"chunk_shingles": 1_100, "max_long_lists": 200}),
        (2, 60, {"max_long_lists": 0}),
    ],
)
def test_components_match_brute_force(spark, width, percent, limits):
    texts = make_edge_case_corpus()
    result_df = similarity_components(
        make_documents_df(spark, texts), width, percent, **limits
    )
    assert collect_by_id(
        result_df, "n_shingles", "component_id"
    ) == compute_expected_clusters(texts, width, percent)


@pytest.mark.parametrize(
    "width, percent, limits", [(4, 85, {}), (2, 60, {"chunk_shingles": 1_100})]
)
def test_link_counts_match_brute_force(spark, width, percent, limits):
    texts = make_edge_case_corpus()
    pairs = combinations(enumerate(shingles(text, width) for text in texts), 2)
    n_links = Counter(
        doc_id
        for (a, set_a), (b, set_b) in pairs
        if meets_jaccard_threshold(set_a, set_b, percent)
        for doc_id in (a, b)
    )
    expected = {
        doc_id: (*row, n_links[doc_id])
        for doc_id, row in compute_expected_clusters(texts, width, percent).items()
    }
    result_df = similarity_links(
        make_documents_df(spark, texts), width, percent, **limits
    )
    assert collect_by_id(result_df, "n_shingles", "component_id", "n_links") == expected


def test_counts_links_per_row_with_duplicate_or_null_ids(spark):
    words = [f"w{i}" for i in range(24)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:20], words[5:])
    )
    rows = [
        (3, full_text, 2),
        (3, full_text, 2),
        (3, below_threshold, 1),
        (4, at_threshold, 2),
        (2, below_threshold, 1),
        (None, full_text, 0),
        (6, "", 0),
    ]
    ids, texts, n_links = zip(*rows)
    result_df = similarity_links(make_documents_df(spark, texts, ids))
    assert Counter((row.doc_id, row.n_links) for row in result_df.collect()) == Counter(
        zip(ids, n_links)
    )
    assert similarity_links(make_documents_df(spark, [])).collect() == []


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch, tight_limits):
    rng = random.Random(8)
    tile_row_counts = []
    original_tiles = jaccard_verification._tiles

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(jaccard_verification, "_tiles", tiles_spy)
    original = generate_text(rng, 200)
    texts = [f"{apply_random_edits(rng, original, 1)} {i}" for i in range(1_000)]
    result_df = similarity_components(
        make_documents_df(spark, texts), chunk_shingles=8_192
    )
    assert set(collect_by_id(result_df, "component_id").values()) == {0}
    assert sum(tile_row_counts) < 3 * len(texts)


def test_deduplication_uses_inclusive_threshold_and_keeps_one_document_per_cluster(
    spark,
):
    words = [f"w{i}" for i in range(24)]
    full_text, at_threshold, below_threshold = (
        " ".join(part) for part in (words, words[:20], words[5:])
    )
    rows = [
        (3, full_text),
        (3, full_text),
        (4, at_threshold),
        (5, below_threshold),
        (None, full_text),
        (6, None),
        (7, None),
        (9, below_threshold),
    ]
    ids, texts = zip(*rows)
    documents_df = make_documents_df(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [3, 5, None, 6, 7]
    )


def test_empty_input_returns_no_components(spark):
    assert similarity_components(make_documents_df(spark, [])).collect() == []
