"""Property-based tests comparing the NumPy kernels with pure-Python references on generated fingerprints."""

import hashlib
import random
import tracemalloc
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from molkin.kernels import morgan, pairs
from molkin.kernels.bits import pack_bit_strings, to_position_lists, to_word_matrix
from molkin.kernels.graph import merge_edges
from molkin.kernels.hashing import hash_token_neighbourhoods
from tests.brute_force import find_connected_components
from tests.helpers import to_bit_string, to_tuples

WIDTH = 128

hypothesis_settings = settings(max_examples=150, deadline=None, derandomize=True)
bit_sets = st.frozensets(st.integers(0, WIDTH - 1))
sparse_bit_set_lists = st.lists(
    st.frozensets(st.sampled_from([0, 1, 2, 63, 64, 127])), min_size=1, max_size=40
)


def words(fingerprints, width=WIDTH):
    return pack_bit_strings(
        pa.array([to_bit_string(bits, width) for bits in fingerprints]), width
    )


def make_fingerprint_table(role, fingerprints, width=WIDTH, **columns):
    ids = [f"{i * 7919 % 100_003:06}" for i in range(len(fingerprints))]
    return pa.table({f"{role}_id": ids, "words": words(fingerprints, width), **columns})


def collect_scores(tables):
    return sorted(
        row
        for table in tables
        for row in to_tuples(table.select(["source_id", "target_id", "score"]))
    )


def compute_expected_scores(sources, targets):
    """Yield each source row with its (target row, score) pairs, sorted by descending score, then target ID."""
    left, right = (
        zip(t.to_pylist(), map(set, to_position_lists(t["words"]).to_pylist()))
        for t in (sources, targets)
    )
    right = list(right)
    for source, a in left:
        scored_targets = [
            (target, len(a & b) / len(a | b)) for target, b in right if a | b
        ]
        yield source, sorted(
            scored_targets, key=lambda entry: (-entry[1], entry[0]["target_id"])
        )


def compute_expected_top_k(sources, targets, k):
    rows = []
    for source, scored_targets in compute_expected_scores(sources, targets):
        best_by_group = {}
        for target, score in scored_targets:
            group = target.get("target_group", target["target_id"])
            if score >= source.get("floor", 0) and group != source.get("source_group"):
                best_by_group.setdefault(
                    group, (source["source_id"], target["target_id"], score)
                )
        rows += list(best_by_group.values())[:k]
    return sorted(rows)


@hypothesis_settings
@given(st.lists(bit_sets, min_size=1))
def test_packing_preserves_all_bits(fingerprints):
    assert to_position_lists(words(fingerprints)).to_pylist() == [
        sorted(bits) for bits in fingerprints
    ]


def test_packs_only_valid_bit_strings_in_sliced_arrays():
    valid = to_bit_string([0, 63], 64)
    bit_strings = pa.array(
        [
            valid[::-1],
            None,
            valid,
            "",
            valid + "0",
            valid[1:] + "\n",
            "é" + valid[2:],
            "2" * 64,
            valid,
        ]
    )
    packed = [1 - 2**63]
    assert pack_bit_strings(bit_strings[1:], 64).to_pylist() == [
        None,
        packed,
        None,
        None,
        None,
        None,
        None,
        packed,
    ]
    assert pack_bit_strings(bit_strings[3:5], 64).to_pylist() == [None, None]


@hypothesis_settings
@given(
    sparse_bit_set_lists,
    sparse_bit_set_lists,
    st.sampled_from([0, 0.25, 1 / 3, 0.6, 1]),
)
def test_returns_exactly_the_pairs_at_or_above_threshold(left, right, threshold):
    sources = make_fingerprint_table(
        "source", left, floor=[float(threshold)] * len(left)
    )
    targets = make_fingerprint_table("target", right)
    assert collect_scores(
        pairs.pairs_scoring(sources, targets, threshold)
    ) == compute_expected_top_k(sources, targets, len(right))


@hypothesis_settings
@given(
    sparse_bit_set_lists,
    sparse_bit_set_lists,
    st.integers(1, 4),
    st.booleans(),
    st.randoms(),
)
def test_top_k_respects_ties_thresholds_and_groups(left, right, k, one_per_group, rng):
    sources = make_fingerprint_table(
        "source", left, floor=[rng.choice([0.0, 0.0, 0.2, 0.5]) for _ in left]
    )
    targets = make_fingerprint_table("target", right)
    if one_per_group:
        sources = sources.append_column(
            "source_group", [rng.choices("abcdefgz", k=len(left))]
        )
        targets = targets.append_column(
            "target_group", [rng.choices("aaabcdefg", k=len(right))]
        )
    assert collect_scores(
        pairs.best_pairs(sources, targets, k, one_per_group)
    ) == compute_expected_top_k(sources, targets, k)


def test_high_threshold_drops_only_pairs_below_it():
    rng = random.Random(0)
    base_fingerprints = [rng.sample(range(2048), size) for size in (5, 10, 60, 60, 400)]
    matrix = to_word_matrix(
        words(
            [rng.sample(bits, len(bits) * 4 // 5) for bits in base_fingerprints * 40]
            + [[]] * 2,
            2048,
        )
    )
    unfiltered, filtered = (
        sorted(zip(*pairs.find_bidirectional_top_k(matrix, 90, 30, threshold)))
        for threshold in (0.0, 0.6)
    )
    assert filtered == [pair for pair in unfiltered if pair[2] >= 0.6] and 0.6 in {
        pair[2] for pair in filtered
    }


@pytest.mark.parametrize("n_left", [1_200, 70])
def test_thresholded_top_k_breaks_ties_by_lowest_index_across_blocks(n_left):
    rng = random.Random(n_left)
    matrix = to_word_matrix(
        words([rng.sample(range(0, 2048, 128), 13) for _ in range(1_200)], 2048)
    )
    unfiltered, filtered = (
        sorted(zip(*pairs.find_bidirectional_top_k(matrix, n_left, 5, threshold)))
        for threshold in (0.0, 0.6)
    )
    assert filtered == unfiltered


@pytest.mark.parametrize("n_left", [300, 130])
def test_bidirectional_top_k_computes_each_block_once(n_left, monkeypatch):
    rng = random.Random(n_left)
    pair_counts = []
    original_fn = pairs._slabs_of_words
    fingerprints = [
        frozenset(
            rng.sample(range(12 if n % 3 else 320), rng.randrange(9) if n % 3 else 290)
        )
        for n in range(300)
    ]
    monkeypatch.setattr(pairs, "_SLAB_TARGETS", 100)
    monkeypatch.setattr(
        pairs,
        "_slabs_of_words",
        lambda a, b: pair_counts.append(len(a) * len(b)) or original_fn(a, b),
    )

    def compute_row_top_k(row):
        candidates = (
            other
            for other in range(300)
            if n_left == 300 or (other < n_left) != (row < n_left)
        )
        scores = {
            n: len(fingerprints[row] & fingerprints[n])
            / len(fingerprints[row] | fingerprints[n])
            for n in candidates
            if fingerprints[row] | fingerprints[n]
        }
        return [
            (row, other, scores[other])
            for other in sorted(scores, key=lambda other: -scores[other])[:5]
        ]

    actual = pairs.find_bidirectional_top_k(
        to_word_matrix(words(fingerprints, 320)), n_left, 5, 0.0
    )
    assert sorted(zip(*actual)) == sorted(
        pair for row in range(300) for pair in compute_row_top_k(row)
    )
    assert sum(pair_counts) == (130 * 170 if n_left == 130 else 6 * 100 * 100)


def test_top_k_handles_many_blocks_and_over_255_common_bits():
    rng = random.Random(0)
    fingerprints = [
        rng.sample(range(512), rng.choice([0, 3, 40, 250, 400])) for _ in range(3000)
    ] * 3
    sources = make_fingerprint_table("source", fingerprints[:70], 512)
    targets = make_fingerprint_table("target", fingerprints, 512)
    assert collect_scores(
        pairs.best_pairs(sources, targets, 11, False)
    ) == compute_expected_top_k(sources, targets, 11)


@hypothesis_settings
@given(
    st.lists(st.none() | st.lists(st.sampled_from(["C", "Cl", "[é ]"])), min_size=1),
    st.integers(0, 3),
)
def test_token_neighbourhoods_do_not_cross_molecule_boundaries(molecules, radius):
    def compute_expected(tokens):
        neighbourhoods = [
            " ".join(tokens[max(i - r, 0) : i + r + 1])
            for i in range(len(tokens))
            for r in range(radius + 1)
        ]
        return words(
            [
                {
                    int(hashlib.md5(text.encode()).hexdigest()[:8], 16) % WIDTH
                    for text in neighbourhoods
                }
            ]
        )[0].as_py()

    hashed = hash_token_neighbourhoods(
        pa.array(molecules, pa.list_(pa.string())), radius, WIDTH
    )
    assert hashed.to_pylist() == [
        compute_expected(tokens) if tokens else None for tokens in molecules
    ]


def test_token_hashing_peak_memory_does_not_scale_with_batch_size():
    molecules = [list("CNO" * 200), None, list("ccS" * 150), []]
    expected = hash_token_neighbourhoods(pa.array(molecules), 2, WIDTH).to_pylist()

    def measure_peak_bytes(n_copies):
        batch = pa.array(molecules * n_copies)
        tracemalloc.start()
        try:
            hashed = hash_token_neighbourhoods(batch, 2, WIDTH)
            peak = tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
        assert hashed.to_pylist() == expected * n_copies
        return peak

    assert measure_peak_bytes(1_000) < 1.5 * measure_peak_bytes(100)


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.integers(0, 30).map(str), st.integers(0, 30).map(str)), min_size=1
    )
)
def test_merge_edges_returns_one_root_per_connected_component(edges):
    (batch,) = merge_edges(iter([pa.record_batch(list(zip(*edges)), names=["a", "b"])]))
    roots = dict(to_tuples(batch))
    assert find_connected_components(roots, roots.items()) == find_connected_components(
        roots, edges
    )
    assert all(roots[root] == root for root in roots.values())


def test_repeated_tokens_are_parsed_once_and_isolated_rings_skip_search():
    cyclohexylbenzene = [*"c1 c c c c c1".split(), *"C2 C C C C C2".split()]
    with (
        patch.object(morgan, "_STEP_PARTS", wraps=morgan._STEP_PARTS) as regex_spy,
        patch.object(
            morgan, "_searched_rings", wraps=morgan._searched_rings
        ) as search_spy,
    ):
        graphs = morgan.build_molecular_graphs(pa.array([cyclohexylbenzene] * 20))
    assert regex_spy.match.call_count == 4 and not any(
        call.args[0] for call in search_spy.call_args_list
    )
    assert (
        sorted(bond_type for *_, bonds in graphs[-1] for _, _, bond_type in bonds)
        == [1] * 14 + [4] * 12
    )


@hypothesis_settings
@given(
    st.sets(st.sampled_from(list(combinations(range(12), 2))), min_size=6, max_size=17)
)
def test_searching_only_fused_cycles_finds_all_rings(edges):
    bonds = {
        atom: {sum(edge) - atom: 1 for edge in edges if atom in edge}
        for atom in range(12)
    }
    assert morgan._find_smallest_rings(bonds) == morgan._searched_rings(
        {atom: set(bonds[atom]) for atom in bonds}
    )
