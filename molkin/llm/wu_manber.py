"""Wu-Manber multi-pattern search for equal-length patterns in an integer sequence.

Based on Wu and Manber, "A fast algorithm for multi-pattern searching", 1994.
"""

import numpy as np

from molkin.llm.words import sizes_to_offsets, expand_ranges

_LANE_LENGTH = 256
_COMPARISON_BATCH_SIZE = 500_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WuManber:
    """Multi-pattern matcher built from a matrix with one distinct pattern per row.

    ``shifts`` maps the hash of the symbol block ending at a position to the minimum distance to a possible
    match end. When the shift is zero, the same hash identifies the bucket of candidate patterns to verify.
    """

    def __init__(self, patterns: np.ndarray):
        self.patterns = patterns
        self.length = patterns.shape[1]
        self.block = min(3, (self.length + 1) // 2)
        self.hash_bits = min(22, (4 * patterns.size).bit_length())

        max_shift = self.length - self.block + 1
        pattern_ends = np.arange(1, len(patterns) + 1) * self.length - 1
        self.shifts = np.full(
            1 << self.hash_bits, max_shift, np.min_scalar_type(max_shift)
        )
        for shift in reversed(range(max_shift)):
            self.shifts[self._hash(patterns.ravel(), pattern_ends - shift)] = shift

        suffix_hashes = self._hash(patterns.ravel(), pattern_ends)
        self.by_suffix = np.argsort(suffix_hashes)
        self.suffix_hashes = suffix_hashes[self.by_suffix]

    def find(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and pattern index of every match, including overlapping matches."""
        ends = self._possible_ends(symbols)
        hashes = self._hash(symbols, ends)
        bucket_starts = np.searchsorted(self.suffix_hashes, hashes)
        bucket_sizes = (
            np.searchsorted(self.suffix_hashes, hashes, "right") - bucket_starts
        )

        matches = []
        split_points = (
            np.flatnonzero(
                np.diff(sizes_to_offsets(bucket_sizes)[1:] // _COMPARISON_BATCH_SIZE)
            )
            + 1
        )
        for batch in np.split(np.arange(len(ends)), split_points):
            candidate_indices, suffix_indices = expand_ranges(
                bucket_starts[batch], bucket_sizes[batch]
            )
            starts = ends[batch][candidate_indices] - self.length + 1
            pattern_ids = self.by_suffix[suffix_indices]
            for offset in range(self.length):
                is_match = (
                    symbols[starts + offset] == self.patterns[pattern_ids, offset]
                )
                starts = starts[is_match]
                pattern_ids = pattern_ids[is_match]
            matches.append((starts, pattern_ids))
        start_batches, pattern_id_batches = zip(*matches)
        return np.concatenate(start_batches), np.concatenate(pattern_id_batches)

    def _possible_ends(self, symbols: np.ndarray) -> np.ndarray:
        """Find candidate match ends using the shift table, in a vectorized scan with one cursor per segment."""
        cursors = np.arange(self.length - 1, len(symbols), _LANE_LENGTH)
        stops = np.minimum(cursors + _LANE_LENGTH, len(symbols))
        ends = [cursors[:0]]
        while len(cursors):
            shift = self.shifts[self._hash(symbols, cursors)]
            ends.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            is_active = cursors < stops
            cursors = cursors[is_active]
            stops = stops[is_active]
        return np.concatenate(ends)

    def _hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(ends), np.uint64)
        for offset in range(self.block):
            hashes = (
                hashes + symbols[ends - offset].astype(np.uint64)
            ) * _HASH_MULTIPLIER
        return (hashes >> np.uint64(64 - self.hash_bits)).astype(np.int32)
