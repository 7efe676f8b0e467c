"""Conversions between Arrow columns and matrices of packed fingerprints."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view


def to_word_matrix(words: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length, non-null word lists to a matrix."""
    return pc.list_flatten(words).to_numpy().view(np.uint64).reshape(len(words), -1)


def bit_counts(matrix: np.ndarray) -> np.ndarray:
    return np.bitwise_count(matrix).sum(axis=1, dtype=np.int32)


def find_set_bits(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and position of every set bit, sorted by row and then position."""
    bits = np.unpackbits(matrix.view(np.uint8), bitorder="little").view(bool)
    return np.divmod(np.flatnonzero(bits), 64 * matrix.shape[1])


def to_list_array(
    values: np.ndarray | pa.Array,
    lengths: np.ndarray,
    is_null: np.ndarray | None = None,
) -> pa.Array:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
    return pa.ListArray.from_arrays(
        offsets, values, mask=None if is_null is None else pa.array(is_null)
    )


def index_within_runs(keys: np.ndarray) -> np.ndarray:
    """Return each key's zero-based index within its run of equal keys. The keys must be sorted."""
    index = np.arange(len(keys))
    is_run_start = np.diff(keys, prepend=keys[:1]) != 0
    return index - np.maximum.accumulate(index * is_run_start)


def pack_bits(bits: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    """Pack each row of a 0/1 matrix into a word list, returning null for invalid rows."""
    words = np.packbits(bits, axis=1, bitorder="little").view(np.int64)
    return to_list_array(words[is_valid].ravel(), is_valid * words.shape[1], ~is_valid)


def pack_bit_strings(bit_strings: pa.Array, n_bits: int) -> pa.Array:
    """Pack bit strings into word lists, returning null for any that are not exactly ``n_bits`` 0/1 characters."""
    has_valid_length = np.array(
        pc.equal(pc.binary_length(bit_strings), n_bits).fill_null(False)
    )
    if not has_valid_length.any():
        return pa.nulls(len(bit_strings), pa.list_(pa.int64()))
    bit_strings = bit_strings.cast(pa.large_binary())
    _, offsets, chars = bit_strings.buffers()
    starts = np.frombuffer(offsets, np.int64)[
        bit_strings.offset + np.flatnonzero(has_valid_length)
    ]
    digits = sliding_window_view(np.frombuffer(chars, np.uint8), n_bits)[starts]
    digits ^= ord("0")
    return _scatter_with_nulls(
        pack_bits(digits, digits.max(axis=1) <= 1), has_valid_length
    )


def unpack_bit_strings(words: pa.Array) -> pa.Array:
    """Unpack each word list into a bit string, preserving nulls."""
    if words.null_count == len(words):
        return pa.nulls(len(words), pa.string())
    chars = np.unpackbits(
        to_word_matrix(words.drop_null()).view(np.uint8), axis=1, bitorder="little"
    ) | ord("0")
    bit_strings = pa.Array.from_buffers(
        pa.binary(chars.shape[1]), len(chars), [None, pa.py_buffer(chars)]
    )
    return _scatter_with_nulls(
        bit_strings.cast(pa.string()), np.array(words.is_valid())
    )


def to_position_lists(words: pa.Array) -> pa.Array:
    matrix = to_word_matrix(words)
    return to_list_array(find_set_bits(matrix)[1].astype(np.int32), bit_counts(matrix))


def to_sparse_vectors(words: pa.Array) -> pa.Array:
    """Convert fingerprints to the struct representation of MLlib sparse vectors."""
    indices = to_position_lists(words)
    ones = pa.ListArray.from_arrays(indices.offsets, np.ones(len(indices.values)))
    vector_types = np.zeros(len(words), np.int8)
    sizes = np.full(len(words), 64 * len(words[0]), np.int32)
    return pa.StructArray.from_arrays(
        [vector_types, sizes, indices, ones], ["type", "size", "indices", "values"]
    )


def squared_distances(
    words: pa.Array, assignments: pa.Array, points: np.ndarray
) -> pa.Array:
    """Compute the squared Euclidean distance from each fingerprint to its assigned row of ``points``."""
    point_indices, (rows, positions) = assignments.to_numpy(), find_set_bits(
        to_word_matrix(words)
    )
    set_bit_terms = np.bincount(
        rows, 1 - 2 * points[point_indices[rows], positions], len(point_indices)
    )
    return pa.array(
        np.maximum(np.square(points).sum(axis=1)[point_indices] + set_bit_terms, 0)
    )


def _scatter_with_nulls(values: pa.Array, is_present: np.ndarray) -> pa.Array:
    """Scatter ``values`` to the positions where ``is_present`` is true, filling the rest with null."""
    return values.take(pa.array(np.cumsum(is_present) - 1, mask=~is_present))
