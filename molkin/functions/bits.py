"""Column expressions for bit fingerprints.

Jobs represent a fingerprint as ``words``, an array of 64-bit integers in which position ``p`` is
bit ``p % 64`` of word ``p // 64``. Bit strings are eight times as large and used only for input and output.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from molkin.kernels.bits import pack_bit_strings, to_position_lists, unpack_bit_strings

N_BITS = 2048
RADIUS = 2

# Minimum Tanimoto similarity for two molecules to count as close analogues.
CLOSE_ANALOGUE_THRESHOLD = 0.7


def validate_n_bits(n_bits: int) -> None:
    if n_bits <= 0 or n_bits % 64:
        raise ValueError(
            f"A fingerprint's length must be a positive multiple of 64, not {n_bits}"
        )


def text_to_words(text: Column, n_bits: int = N_BITS) -> Column:
    """Pack a bit string (bit 0 first) into words. Return null unless it is exactly ``n_bits`` 0/1 characters.

    Packing whole Arrow batches is several times faster than calling ``conv`` on every word.
    """
    validate_n_bits(n_bits)

    @F.arrow_udf("array<bigint>")
    def pack(bit_strings: pa.Array) -> pa.Array:
        return pack_bit_strings(bit_strings, n_bits)

    return pack(text)


def is_bit_string(text: Column, n_bits: int = N_BITS) -> Column:
    """Check whether the text is valid input for `text_to_words`. The result is never null."""
    # Fingerprints are mostly runs of zeros, and removing those first is faster than matching them with the regex.
    remaining = F.replace(text, F.lit("0" * 10))
    return F.coalesce(
        (F.octet_length(text) == n_bits) & remaining.rlike(r"\A[01]*+\z"), F.lit(False)
    )


def words_to_text(words: Column) -> Column:
    """Unpack words into a bit string, the inverse of `text_to_words`.

    Unpacking whole Arrow batches is three times as fast as calling ``bin`` on every word.
    """

    @F.arrow_udf("string")
    def unpack(packed: pa.Array) -> pa.Array:
        return unpack_bit_strings(packed)

    return unpack(words)


def words_to_positions(words: Column) -> Column:
    """Return the positions of the set bits in ascending order. The fingerprint must not be null."""

    @F.arrow_udf("array<int>")
    def extract_positions(packed: pa.Array) -> pa.Array:
        return to_position_lists(packed)

    return extract_positions(words)


def count_bits(words: Column) -> Column:
    return F.aggregate(words, F.lit(0), lambda acc, word: acc + F.bit_count(word))


def count_ones(text: Column) -> Column:
    """Count the set bits in a bit string."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("1")))


def count_common_bits(left: Column, right: Column) -> Column:
    return count_bits(F.zip_with(left, right, lambda a, b: a.bitwiseAND(b)))


def tanimoto(n_common: Column, n_left: Column, n_right: Column) -> Column:
    """Compute Tanimoto similarity (intersection over union) from bit counts; null if both fingerprints are empty."""
    return F.try_divide(n_common, n_left + n_right - n_common)


def fold_in_half(words: Column) -> Column:
    """Fold a fingerprint to half its length by taking the bitwise OR of its two halves."""
    half = (F.size(words) / 2).cast("int")
    return F.zip_with(
        F.slice(words, 1, half),
        F.slice(words, half + 1, half),
        lambda a, b: a.bitwiseOR(b),
    )


def to_sign_bit_string(vector: Column) -> Column:
    """Binarize a vector into a bit string: 1 for positive components and 0 otherwise, including NaN and null."""
    return F.array_join(
        F.transform(
            vector, lambda x: F.when((x > 0) & ~F.isnan(x), "1").otherwise("0")
        ),
        "",
    )
