"""Tokenize batches of texts into words and shingles, stored as flat NumPy arrays."""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

# Word separator bytes. Both sets are ASCII-only, so multi-byte UTF-8 characters are never split.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())


def to_utf8_buffer(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the texts as one contiguous byte buffer and the ``len(texts) + 1`` offsets that delimit them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def byte_mask(data: bytes, target_bytes: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``target_bytes``."""
    return np.frombuffer(
        data.translate(bytes(byte in target_bytes for byte in range(256))), bool
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten integer ranges, returning the range index and value of each element."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def group_into_lists(
    group_ids: np.ndarray, values: pa.Array | np.ndarray, n_groups: int
) -> pa.ListArray:
    """Collect ``values`` into one list per group. ``group_ids`` must be sorted in ascending order."""
    return pa.ListArray.from_arrays(
        np.searchsorted(group_ids, np.arange(n_groups + 1)).astype(np.int32), values
    )


class TokenizedTexts(NamedTuple):
    """A tokenized batch in which text ``i`` spans words ``bounds[i]:bounds[i + 1]``.

    Each word has a vocabulary id and a byte range.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(
    texts: pa.Array, separators: bytes, lower: bool = False
) -> TokenizedTexts:
    """Tokenize ``texts`` by splitting on ``separators``. If ``lower`` is set, lowercase ASCII letters only."""
    data, text_offsets = to_utf8_buffer(texts)
    is_word_byte = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1

    word_bytes = np.frombuffer(data.lower() if lower else data, np.uint8)[is_word_byte]
    buffers = pa.py_buffer(sizes_to_offsets(ends - starts)), pa.py_buffer(word_bytes)
    encoded = pa.LargeStringArray.from_buffers(
        len(starts), *buffers
    ).dictionary_encode()
    return TokenizedTexts(
        encoded.indices.to_numpy(),
        encoded.dictionary,
        np.searchsorted(starts, text_offsets),
        starts,
        ends,
    )


class Shingles(NamedTuple):
    """Word n-grams, stored as text indices, first-word indices and one array of word ids per n-gram position."""

    owner: np.ndarray
    first_word: np.ndarray
    places: list[np.ndarray]

    def keys(self, per_text: bool = False) -> np.ndarray:
        """Return integer keys that are equal if and only if the shingles are. ``per_text`` scopes keys to each text."""
        keys = self.owner if per_text else np.zeros_like(self.owner)
        for word_ids in self.places:
            radix = int(word_ids.max(initial=0)) + 2
            if int(keys.max(initial=0)) >= np.iinfo(np.int64).max // radix:
                keys = pd.factorize(keys)[0]
            keys = keys * radix + (word_ids + 1)
        return keys


def build_shingles(
    words: TokenizedTexts, width: int, pad_short: bool = False
) -> Shingles:
    """Build all shingles of ``width`` words. With ``pad_short``, a shorter non-empty text yields one shingle padded with -1."""
    n_shingles = np.maximum(words.counts - width + 1, (words.counts > 0) & pad_short)
    text_indices, starts = expand_ranges(words.bounds[:-1], n_shingles)
    padded_ids = np.insert(words.ids, np.repeat(words.bounds[1:], width), -1)
    padded_starts = starts + text_indices * width
    return Shingles(
        text_indices,
        starts,
        [padded_ids[offset:][padded_starts] for offset in range(width)],
    )
