"""Kernels that score blocks of source and target fingerprints, then filter or aggregate the pairs.

Fingerprints are sparse, so a source's intersection counts with all targets are the sum of a few rows
of the transposed target bit matrix. This is about eight times faster than matrix multiplication.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from molkin.kernels.bits import (
    bit_counts,
    index_within_runs,
    find_set_bits,
    to_word_matrix,
)
from molkin.kernels.close_pairs import best_close_pairs

# Sized so that one block of counts fits in the CPU cache.
_SOURCES_PER_BLOCK = 64
_SLAB_TARGETS = 4096
_NO_SCORE = -1.0
# Up to this many candidates per top-k slot are sorted directly, without further pruning.
_SPARE_PAIRS = 4
_ROUNDING_TOLERANCE = 0.01
# At or above this threshold, a digest of a few words filters out nearly all dissimilar pairs.
_DIGEST_MIN_THRESHOLD = 0.5


class _PairBlock(NamedTuple):
    """Intersection counts for a block of sources (rows) and targets (columns), with their slices and bit counts."""

    rows: slice
    columns: slice
    common: np.ndarray
    source_bits: np.ndarray
    target_bits: np.ndarray

    def either(self, dtype: type) -> np.ndarray:
        return (
            self.source_bits.astype(dtype)[:, None]
            + self.target_bits.astype(dtype)
            - self.common
        )

    def scores(self, dtype: type) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            scores = self.common / self.either(dtype)
        scores[np.ix_(self.source_bits == 0, self.target_bits == 0)] = _NO_SCORE
        return scores

    def may_reach(self, thresholds: np.ndarray) -> np.ndarray:
        """Return a cheap prefilter mask of all pairs that meet their source's threshold, with few false positives.

        Uses the narrow dtype of the counts; rounding and overflow can only loosen the filter.
        """
        ratio = thresholds / (1 + thresholds)
        source_term = (ratio * self.source_bits).astype(int).astype(self.common.dtype)
        target_term = (
            (ratio.min() * self.target_bits).astype(int).astype(self.common.dtype)
        )
        return self.common >= source_term[:, None] + target_term

    def nearly_reaches(self, thresholds: np.ndarray) -> np.ndarray:
        """Return a nearly exact prefilter mask, at a higher cost than `may_reach`."""
        ratio = (thresholds / (1 + thresholds)).astype(np.float32)[:, None]
        source_term = (
            ratio * self.source_bits.astype(np.float32)[:, None] - _ROUNDING_TOLERANCE
        )
        return self.common >= source_term + ratio * self.target_bits.astype(np.float32)

    def pairs(self, mask: np.ndarray) -> np.ndarray:
        """Return one column per selected pair: source index, target index, and common, source and target bit counts."""
        row, column = np.divmod(np.flatnonzero(mask), mask.shape[1])
        counts = [
            self.common[row, column],
            self.source_bits[row],
            self.target_bits[column],
        ]
        return np.stack(
            [row + self.rows.start, column + self.columns.start, *counts],
            dtype=np.int32,
        )


def pairs_scoring(
    sources: pa.Table, targets: pa.Table, at_least: float
) -> Iterator[pa.Table]:
    """Yield pairs with a score >= ``at_least``."""
    for block in _iter_pair_blocks(sources, targets):
        pairs = block.pairs(block.may_reach(np.array(at_least)))
        yield _build_pair_table(
            sources, targets, pairs.compress(_exact_scores(pairs) >= at_least, axis=1)
        )


def pairs_containing(
    sources: pa.Table, targets: pa.Table, at_least: float
) -> Iterator[pa.Table]:
    """Yield pairs where the fraction of source bits also set in the target is >= ``at_least``."""
    for block in _iter_pair_blocks(sources, targets):
        with np.errstate(invalid="ignore"):
            containment = block.common / block.source_bits[:, None]
        yield _build_pair_table(sources, targets, block.pairs(containment >= at_least))


class _TopKAccumulator:
    """Track the top ``k`` pairs per source. Each source's targets must arrive in ascending id order."""

    def __init__(
        self,
        k: int,
        thresholds: np.ndarray,
        groups: tuple[np.ndarray, np.ndarray] | None = None,
    ):
        self._k, self._floors = k, thresholds
        self._source_groups, self._target_groups = groups or (None, None)
        self._kept: dict[int, np.ndarray] = {}

    def offer(self, block: _PairBlock) -> None:
        k = self._k
        thresholds = self._floors
        target_groups = self._target_groups
        mask = block.may_reach(thresholds[block.rows])
        if target_groups is not None:
            mask &= (
                self._source_groups[block.rows, None] != target_groups[block.columns]
            )
        if (
            np.count_nonzero(mask) > _SPARE_PAIRS * k * len(mask)
            and thresholds[block.rows].any()
        ):
            mask &= block.nearly_reaches(thresholds[block.rows])
        if np.count_nonzero(mask) > _SPARE_PAIRS * k * len(mask):
            mask = _prune_candidates(block, mask, k, target_groups)
        pairs = block.pairs(mask)
        pairs = pairs[:, _exact_scores(pairs) >= thresholds[pairs[0]]]
        pairs = np.hstack([self._kept.get(block.rows.start, pairs[:, :0]), pairs])
        # The sort is stable, so tied scores stay in id order.
        pairs = pairs[:, np.lexsort((-_exact_scores(pairs), pairs[0]))]
        if target_groups is not None:
            dedup_keys = (
                pairs[0].astype(np.int64) * len(target_groups) + target_groups[pairs[1]]
            )
            pairs = pairs[:, np.sort(np.unique(dedup_keys, return_index=True)[1])]
        ranks = index_within_runs(pairs[0])
        self._kept[block.rows.start], kth_pairs = (
            pairs[:, ranks < k],
            pairs[:, ranks == k - 1],
        )
        # Later targets have higher ids and lose ties, so they must exceed the current k-th score.
        thresholds[kth_pairs[0]] = np.nextafter(_exact_scores(kth_pairs), np.inf)

    def pairs(self) -> np.ndarray:
        return np.hstack(list(self._kept.values()))


def best_pairs(
    sources: pa.Table, targets: pa.Table, k: int, one_per_group: bool
) -> Iterator[pa.Table]:
    """Yield the top ``k`` targets per source that meet its optional ``floor`` score, breaking ties by lowest id."""
    targets = targets.sort_by("target_id")
    top_k = _TopKAccumulator(
        k,
        _get_column_or_default(sources, "floor", 0),
        _encode_groups(sources, targets) if one_per_group else None,
    )
    for block in _iter_pair_blocks(sources, targets):
        top_k.offer(block)
    yield _build_pair_table(sources, targets, top_k.pairs())


def find_bidirectional_top_k(
    words: np.ndarray, n_left: int, k: int, floor: float
) -> tuple[np.ndarray, ...]:
    """Return source indices, target indices and scores for each row's top ``k`` matches with a score >= ``floor``.

    The first ``n_left`` rows are compared with the remaining rows, or with each other if none remain.
    Intersection counts are reused for both directions. Ties are broken by lowest row index.
    """
    if floor >= _DIGEST_MIN_THRESHOLD:
        return best_close_pairs(words, n_left, k, floor)
    popcounts = bit_counts(words)
    top_k = _TopKAccumulator(k, np.full(len(words), floor))
    left = _split_range(0, n_left, _SLAB_TARGETS)
    right = _split_range(n_left, len(words), _SLAB_TARGETS)
    for columns in right or left:
        for rows in (rows for rows in left if rows.start <= columns.start):
            transposed = np.empty(
                (len(popcounts[columns]), len(popcounts[rows])),
                np.min_scalar_type(popcounts[rows].max()),
            )
            blocks = _slabs_of_words(words[rows], words[columns])
            for block, block_rows in zip(
                blocks, _split_range(rows.start, rows.stop, _SOURCES_PER_BLOCK)
            ):
                top_k.offer(block._replace(rows=block_rows, columns=columns))
                if rows != columns:
                    transposed[:, block.rows] = block.common.T
            for block_rows in (
                _split_range(columns.start, columns.stop, _SOURCES_PER_BLOCK)
                if rows != columns
                else ()
            ):
                common = transposed[
                    block_rows.start - columns.start : block_rows.stop - columns.start
                ]
                top_k.offer(
                    _PairBlock(
                        block_rows, rows, common, popcounts[block_rows], popcounts[rows]
                    )
                )
    pairs = top_k.pairs()
    return pairs[0], pairs[1], _exact_scores(pairs)


def score_histogram(
    sources: pa.Table, targets: pa.Table, n_buckets: int
) -> Iterator[pa.Table]:
    """Count targets per source and score bucket. Integer division avoids rounding errors at bucket boundaries."""
    counts = np.zeros((len(sources), n_buckets), np.int64)
    for block in _iter_pair_blocks(sources, targets):
        union_counts = block.either(np.int32)
        buckets = np.minimum(
            block.common.astype(np.int32) * n_buckets // np.maximum(union_counts, 1),
            n_buckets - 1,
        )
        flat_indices = (buckets + n_buckets * np.arange(len(buckets))[:, None])[
            union_counts > 0
        ]
        counts[block.rows] += np.bincount(
            flat_indices, minlength=len(buckets) * n_buckets
        ).reshape(-1, n_buckets)
    row, bucket = np.nonzero(counts)
    ids = sources["source_id"].take(row)
    yield pa.table(
        {
            "source_id": ids,
            "bucket": bucket.astype(np.int32),
            "n_targets": counts[row, bucket],
        }
    )


def target_summaries(
    sources: pa.Table, targets: pa.Table, at_least: float
) -> Iterator[pa.Table]:
    """Aggregate scores >= ``at_least`` per target: maximum, lowest source id with that maximum, sum and count.

    The sum and count are weighted by the sources' ``weight`` column, if present.
    """
    sources = sources.sort_by("source_id")
    weights = _get_column_or_default(sources, "weight", 1)
    best_score = np.full(len(targets), _NO_SCORE)
    best_source = np.zeros(len(targets), np.int64)
    total = np.zeros(len(targets))
    count = np.zeros(len(targets))
    for block in _iter_pair_blocks(sources, targets):
        scores = block.scores(np.float64)
        block_max = scores.max(axis=0)
        meets_threshold = scores >= at_least
        improved = np.flatnonzero(block_max > best_score[block.columns])
        best_score[block.columns][improved] = block_max[improved]
        best_source[block.columns][improved] = (
            scores[:, improved].argmax(axis=0) + block.rows.start
        )
        total[block.columns] += weights[block.rows] @ (scores * meets_threshold)
        count[block.columns] += weights[block.rows] @ meets_threshold
    ids = sources["source_id"].take(best_source)
    summary = {
        "best_source_id": ids,
        "best_score": best_score,
        "score_sum": total,
        "n_scores": count.astype(np.int64),
    }
    yield pa.table({**_get_metadata_columns(targets), **summary}).filter(count > 0)


def select_diverse_subset(fingerprints: pa.Table, threshold: float) -> pa.Table:
    """Greedily select rows in order, dropping any that score >= ``threshold`` against an already selected row."""
    words = to_word_matrix(fingerprints["words"])
    keep_mask = np.ones(len(fingerprints), bool)
    for row in range(len(words)):
        if keep_mask[row]:
            keep_mask[row + 1 :] &= (
                score_against_source(words[row], words[row + 1 :]) < threshold
            )
    return fingerprints.filter(keep_mask)


def score_against_source(source: np.ndarray, target_words: np.ndarray) -> np.ndarray:
    """Score each target against one non-empty fingerprint. Transposing the targets is not worth it for one source."""
    return bit_counts(target_words & source) / bit_counts(target_words | source)


def max_score_per_target(
    source_words: np.ndarray, target_words: np.ndarray
) -> np.ndarray:
    """Return each target's maximum score across all sources."""
    max_scores = np.full(len(target_words), _NO_SCORE)
    for block in _slabs_of_words(source_words, target_words):
        max_scores[block.columns] = np.maximum(
            max_scores[block.columns], block.scores(np.float64).max(axis=0)
        )
    return max_scores


def _split_range(start: int, stop: int, length: int) -> list[slice]:
    return [
        slice(offset, min(offset + length, stop))
        for offset in range(start, stop, length)
    ]


def _iter_pair_blocks(sources: pa.Table, targets: pa.Table) -> Iterator[_PairBlock]:
    return _slabs_of_words(
        to_word_matrix(sources["words"]), to_word_matrix(targets["words"])
    )


def _slabs_of_words(
    source_words: np.ndarray, target_words: np.ndarray
) -> Iterator[_PairBlock]:
    source_bits = bit_counts(source_words)
    target_bits = bit_counts(target_words)
    positions = np.split(find_set_bits(source_words)[1], np.cumsum(source_bits)[:-1])
    for target_start in range(0, len(target_words), _SLAB_TARGETS):
        columns = slice(target_start, target_start + _SLAB_TARGETS)
        byte_matrix = np.ascontiguousarray(target_words[columns].view(np.uint8).T)
        bit_matrix = (
            byte_matrix[:, None] >> np.arange(8, dtype=np.uint8)[:, None] & 1
        ).reshape(-1, byte_matrix.shape[1])
        for source_start in range(0, len(source_words), _SOURCES_PER_BLOCK):
            rows = slice(source_start, source_start + _SOURCES_PER_BLOCK)
            # For speed, use the narrowest dtype that cannot overflow.
            dtype = np.min_scalar_type(source_bits[rows].max())
            common = np.stack(
                [
                    np.add.reduce(bit_matrix.take(bits, axis=0), dtype=dtype)
                    for bits in positions[rows]
                ]
            )
            yield _PairBlock(
                rows, columns, common, source_bits[rows], target_bits[columns]
            )


def _get_column_or_default(table: pa.Table, name: str, default: float) -> np.ndarray:
    return (
        table[name].to_numpy().astype(float)
        if name in table.column_names
        else np.full(len(table), float(default))
    )


def _encode_groups(
    sources: pa.Table, targets: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    distinct_groups = pc.unique(targets["target_group"])
    source_codes = pc.index_in(sources["source_group"], distinct_groups).fill_null(-1)
    return (
        source_codes.to_numpy(),
        pc.index_in(targets["target_group"], distinct_groups).to_numpy(),
    )


def _prune_candidates(
    block: _PairBlock, mask: np.ndarray, k: int, target_groups: np.ndarray | None
) -> np.ndarray:
    """Return ``mask`` without the pairs that score below ``k`` candidate targets from distinct groups."""
    scores = candidate_scores = block.scores(np.float32)
    if target_groups is not None:
        first_per_group = np.unique(target_groups[block.columns], return_index=True)[1]
        candidate_scores = np.where(mask, scores, _NO_SCORE)[:, first_per_group]
    if candidate_scores.shape[1] < k:
        return mask
    return mask & (scores >= np.partition(candidate_scores, -k, axis=1)[:, -k, None])


def _exact_scores(pairs: np.ndarray) -> np.ndarray:
    """Compute Tanimoto scores with a single division of two integers, so equal fractions give equal doubles.

    0/0 gives NaN, which fails every threshold check.
    """
    with np.errstate(invalid="ignore"):
        return pairs[2] / (pairs[3] + pairs[4] - pairs[2])


def _get_metadata_columns(table: pa.Table) -> dict[str, pa.ChunkedArray]:
    return {name: table[name] for name in table.column_names if name != "words"}


def _build_pair_table(
    sources: pa.Table, targets: pa.Table, pairs: np.ndarray
) -> pa.Table:
    return pa.table(
        {
            name: column.take(pairs[0])
            for name, column in _get_metadata_columns(sources).items()
        }
        | {
            name: column.take(pairs[1])
            for name, column in _get_metadata_columns(targets).items()
        }
        | {
            "n_common": pairs[2],
            "n_source": pairs[3],
            "n_target": pairs[4],
            "score": _exact_scores(pairs),
        }
    )
