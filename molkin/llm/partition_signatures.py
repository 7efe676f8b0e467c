"""Partition-based signatures. Any two shingle sets with high Jaccard similarity are guaranteed to share one.

Based on Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity joins", 2015.

Similar sets differ in at most ``h`` shingles, where ``h`` is derived from their sizes. Within a size band,
all shingles are hash-partitioned into the same segments. A set *indexes* its subset in each segment of its
own band and, in some segments, also the 1-deletions (the subset minus one shingle). It *probes* every band
that could hold a match of equal or smaller size, at a depth of 0, 1 or 2 per segment: depth 1 finds equal
subsets, and depth 2 also finds those that differ by one shingle. If the depths sum to more than ``h``, at
least one probe must match by the pigeonhole principle. Depths are allocated where posting lists are shortest.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from molkin.llm.hashing import mix64
from molkin.llm.words import (
    WHITE_SPACE,
    sizes_to_offsets,
    expand_ranges,
    split_words,
    build_shingles,
)

# Bit flags for how a set uses a signature: to index (OFFERS_*) or to probe (SEEKS_*).
OFFERS_WHOLE = 1
OFFERS_DELETION = 2
SEEKS_WHOLE = 4
SEEKS_DELETION = 8
PROBE_ROLES = SEEKS_WHOLE | SEEKS_DELETION
MATCHING_ROLES = ((SEEKS_WHOLE, OFFERS_WHOLE), (SEEKS_DELETION, OFFERS_DELETION))

# Minimum set size of each band. Each band is a third wider than the previous one.
_BAND_STARTS = np.unique(((4 / 3) ** np.arange(90)).astype(np.int64))

# Deletions cost one index entry per shingle, so limit them to a band's first few segments plus another fifth.
_FIRST_DEEP_SEGMENTS, _DEEP_SEGMENT_DIVISOR = 8, 5

# Cost model, in expected candidate pairs: the cost of one lookup, and the selectivity of each shingle in a subset.
_LOOKUP_COST, _RARITY_PER_SHINGLE = 0.002, 0.25


class ShingleSets(NamedTuple):
    """The exact size of each text's shingle set, and the shingle hashes flattened in text order."""

    sizes: np.ndarray
    hashes: np.ndarray


def build_shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    words = split_words(texts, WHITE_SPACE, lower=True)
    shingles = build_shingles(words, width, pad_short=True)
    is_first = ~pd.Index(shingles.keys(per_text=True)).duplicated()
    vocabulary = words.vocabulary.cast(pa.large_binary()).to_pylist()
    word_hashes = np.array([*map(xxhash.xxh3_64_intdigest, vocabulary), 0], np.uint64)
    hashes = sum(
        mix64(word_hashes + position)[ids[is_first]]
        for position, ids in enumerate(shingles.places)
    )
    return ShingleSets(
        np.bincount(shingles.owner[is_first], minlength=len(texts)), mix64(hashes)
    )


class FrequentSignatures(NamedTuple):
    """Signatures indexed by many sets, sorted ascending, with their approximate posting list lengths."""

    signatures: np.ndarray
    lengths: np.ndarray

    def lengths_of(self, signatures: np.ndarray) -> np.ndarray:
        """Return the posting list length of each signature, or zero if it is not frequent."""
        if not len(self.signatures):
            return np.zeros(len(signatures), np.int64)
        idx = np.searchsorted(self.signatures, signatures).clip(
            max=len(self.signatures) - 1
        )
        return np.where(self.signatures[idx] == signatures, self.lengths[idx], 0)


class _SegmentedSets(NamedTuple):
    """Partitioned sets: each segment's set index, size and signature, and each deletion's segment and signature."""

    owner: np.ndarray
    size: np.ndarray
    whole: np.ndarray
    deleted_from: np.ndarray
    deletion: np.ndarray


def compute_index_signatures(sets: ShingleSets, percent: int) -> np.ndarray:
    rows = np.flatnonzero(sets.sizes)
    segments = _partition(sets, rows, _get_size_band(sets.sizes[rows]), percent)
    return np.concatenate([segments.whole, segments.deletion])


def build_index_entries(
    sets: ShingleSets, percent: int, long_lists: FrequentSignatures
) -> tuple[np.ndarray, ...]:
    """Return each index or probe entry's row, signature, role flags, and whether its signature is frequent."""
    own_band = _get_size_band(sets.sizes)
    lowest_band = _get_size_band(-(-sets.sizes * percent // 100))
    rows, bands = expand_ranges(
        lowest_band, np.where(sets.sizes > 0, own_band - lowest_band + 1, 0)
    )
    segments = _partition(sets, rows, bands, percent)
    whole_lengths = long_lists.lengths_of(segments.whole)
    deletion_lengths = long_lists.lengths_of(segments.deletion)

    max_candidate_size = np.minimum(sets.sizes[rows], _BAND_STARTS[bands + 1] - 1)
    max_differences = (
        (sets.sizes[rows] + max_candidate_size) * (100 - percent) // (100 + percent)
    )
    total_depth = np.minimum(max_differences + 1, _n_segments(bands, percent))
    depth = _choose_probe_depths(segments, whole_lengths, deletion_lengths, total_depth)

    is_indexed = (bands == own_band[rows])[segments.owner]
    whole_roles = (
        OFFERS_WHOLE * is_indexed
        + SEEKS_WHOLE * (depth > 0)
        + SEEKS_DELETION * (depth > 1)
    )
    deletion_roles = (OFFERS_DELETION * is_indexed + SEEKS_WHOLE * (depth > 1))[
        segments.deleted_from
    ]
    roles = np.concatenate([whole_roles, deletion_roles]).astype(np.int8)
    has_role = roles > 0
    return (
        rows[
            np.concatenate([segments.owner, segments.owner[segments.deleted_from]])[
                has_role
            ]
        ],
        np.concatenate([segments.whole, segments.deletion])[has_role],
        roles[has_role],
        np.concatenate([whole_lengths, deletion_lengths])[has_role] > 0,
    )


def _get_size_band(sizes: np.ndarray) -> np.ndarray:
    return np.searchsorted(_BAND_STARTS, sizes, "right") - 1


def _n_segments(bands: np.ndarray, percent: int) -> np.ndarray:
    """Return each band's segment count: the maximum symmetric difference between its sets and a match, plus one."""
    return (_BAND_STARTS[bands + 1] - 1) * (100 - percent) // percent + 1


def _partition(
    sets: ShingleSets, rows: np.ndarray, bands: np.ndarray, percent: int
) -> _SegmentedSets:
    """Partition set ``rows[i]`` into the segments of ``bands[i]``. Signatures sum hashes, so a deletion subtracts one."""
    n_segments = _n_segments(bands, percent)
    set_idx, segment_no = expand_ranges(np.zeros_like(rows), n_segments)
    shingle_set_idx, shingle_idx = expand_ranges(
        sizes_to_offsets(sets.sizes)[rows], sets.sizes[rows]
    )
    hashes = sets.hashes[shingle_idx]
    segment_idx = sizes_to_offsets(n_segments)[shingle_set_idx] + (
        (hashes >> 33).astype(np.int64) * n_segments[shingle_set_idx] >> 31
    )

    signatures = mix64(bands[set_idx] << 32 | segment_no)
    np.add.at(signatures, segment_idx, hashes)
    has_deletion = (
        segment_no < _FIRST_DEEP_SEGMENTS + n_segments[set_idx] // _DEEP_SEGMENT_DIVISOR
    )[segment_idx]
    deletions = signatures[segment_idx[has_deletion]] - hashes[has_deletion]
    sizes = np.bincount(segment_idx, minlength=len(set_idx))
    return _SegmentedSets(
        set_idx,
        sizes,
        signatures.view(np.int64),
        segment_idx[has_deletion],
        deletions.view(np.int64),
    )


def _choose_probe_depths(
    segments: _SegmentedSets,
    whole_lengths: np.ndarray,
    deletion_lengths: np.ndarray,
    total_depth: np.ndarray,
) -> np.ndarray:
    """Allocate depths greedily by cost, which is optimal as a segment's second step never costs less than its first."""
    first_cost = whole_lengths + _LOOKUP_COST + _RARITY_PER_SHINGLE**segments.size
    n_deletions = np.bincount(segments.deleted_from, minlength=len(segments.owner))
    depth2_idx = np.flatnonzero(n_deletions)
    deletion_cost = np.bincount(
        segments.deleted_from, deletion_lengths, len(segments.owner)
    )[depth2_idx]
    deletion_cost = deletion_cost + n_deletions[depth2_idx] * (
        _LOOKUP_COST + _RARITY_PER_SHINGLE ** (n_deletions[depth2_idx] - 1)
    )

    segment_idx = np.concatenate([np.arange(len(segments.owner)), depth2_idx])
    cost = np.concatenate([first_cost, first_cost[depth2_idx] + deletion_cost])
    segment_idx = segment_idx[np.lexsort([cost, segments.owner[segment_idx]])]
    set_idx = segments.owner[segment_idx]
    rank = np.arange(len(segment_idx)) - sizes_to_offsets(np.bincount(set_idx))[set_idx]
    return np.bincount(
        segment_idx[rank < total_depth[set_idx]], minlength=len(segments.owner)
    )
