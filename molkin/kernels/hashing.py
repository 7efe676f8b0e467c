"""Hash the neighbourhoods of a batch of molecules into fingerprints.

Molecules share most of their neighbourhoods, so each distinct one in a batch or chunk is hashed only once.
A neighbourhood's bit position is the first four bytes of its string's MD5, modulo the fingerprint length.
"""

import hashlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from molkin.kernels.bits import to_list_array, pack_bits, index_within_runs

_TOKENS_PER_SLICE = 50_000


def hash_token_neighbourhoods(
    token_lists: pa.Array, radius: int, n_bits: int
) -> pa.Array:
    """Hash the windows around each token into packed fingerprints, returning null for molecules with no tokens.

    Hashing uses over 100 bytes of memory per token, so the batch is processed in chunks of whole molecules.
    """
    cumulative_tokens = np.cumsum(
        pc.list_value_length(token_lists).fill_null(0).to_numpy()
    )
    split_points = np.flatnonzero(np.diff(cumulative_tokens // _TOKENS_PER_SLICE)) + 1
    chunks = (
        token_lists[start:end]
        for start, end in pairwise([0, *split_points, len(token_lists)])
    )
    return pa.concat_arrays(
        [_hash_token_windows(chunk, radius, n_bits) for chunk in chunks]
    )


def _hash_token_windows(token_lists: pa.Array, radius: int, n_bits: int) -> pa.Array:
    tokens, row_indices, lengths = _unnest(token_lists)
    windows = tokens = tokens.cast(pa.string())
    index = np.arange(len(row_indices))
    positions = index_within_runs(row_indices)
    bits = np.zeros((len(lengths), n_bits), np.uint8)
    for distance in range(radius + 1):
        if distance:
            left_tokens = tokens.take(
                pa.array(index - distance, mask=positions < distance)
            )
            right_tokens = tokens.take(
                pa.array(
                    index + distance, mask=positions + distance >= lengths[row_indices]
                )
            )
            windows = pc.binary_join_element_wise(
                left_tokens, windows, right_tokens, " ", null_handling="skip"
            )
        _set_bits(bits, row_indices, windows)
    return pack_bits(bits, lengths > 0)


def hash_atom_neighbourhoods(
    symbol_lists: pa.Array, bond_lists: pa.Array, radius: int, n_bits: int
) -> pa.Array:
    """Hash atom labels into packed fingerprints, treating the batch as one graph with batch-wide atom indices."""
    symbols, row_indices, n_atoms = _unnest(symbol_lists)
    bonds, bond_row_indices, _ = _unnest(bond_lists)
    atom_offsets = (np.cumsum(n_atoms) - n_atoms)[bond_row_indices]
    first, second = (
        atom_offsets + bonds.field(endpoint).to_numpy() - 1
        for endpoint in ("first", "second")
    )
    atom_indices = np.concatenate([first, second])
    neighbour_indices = np.concatenate([second, first])
    bond_types = pa.concat_arrays([bonds.field("type").cast(pa.string())] * 2)
    n_bonds = np.bincount(atom_indices, minlength=len(symbols))

    bits = np.zeros((len(n_atoms), n_bits), np.uint8)
    texts = pc.binary_join_element_wise(
        symbols.cast(pa.string()), pa.array(n_bonds).cast(pa.string()), ":"
    )
    labels = _set_bits(bits, row_indices, texts).dictionary_decode()
    for _ in range(radius):
        bond_labels = pc.binary_join_element_wise(
            bond_types, labels.take(neighbour_indices), ":"
        ).dictionary_encode()
        order = np.lexsort(
            (pc.rank(bond_labels.dictionary).take(bond_labels.indices), atom_indices)
        )
        neighbourhoods = pc.binary_join(
            to_list_array(
                bond_labels.take(order).dictionary_decode(), n_bonds, n_bonds == 0
            ),
            ",",
        )
        texts = pc.binary_join_element_wise(
            labels, neighbourhoods, ",", null_handling="skip"
        )
        labels = _set_bits(bits, row_indices, texts).dictionary_decode()
    return pack_bits(bits, n_atoms > 0)


def _unnest(lists: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Flatten a list array, returning its elements, each element's row index and each list's length."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return pc.list_flatten(lists), np.repeat(np.arange(len(lengths)), lengths), lengths


def _set_bits(
    bits: np.ndarray, row_indices: np.ndarray, texts: pa.Array
) -> pa.DictionaryArray:
    """Hash each string, set its bit in the corresponding row of ``bits`` in place, and return the hex digests."""
    encoded = texts.dictionary_encode()
    distinct_texts = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    digests = [hashlib.md5(text).hexdigest() for text in distinct_texts]
    positions = (
        np.frombuffer(bytes.fromhex("".join(digests)), ">u4")[::4] % bits.shape[1]
    )
    bits[row_indices, positions[encoded.indices.to_numpy()]] = 1
    return pa.DictionaryArray.from_arrays(
        encoded.indices, pa.array(digests, pa.string())
    )
