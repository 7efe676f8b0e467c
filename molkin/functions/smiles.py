"""SMILES tokenization, validation and token-based fingerprints."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from molkin.functions.bits import N_BITS, RADIUS, validate_n_bits
from molkin.kernels.hashing import hash_token_neighbourhoods

_BRACKET_ATOM = r"\[[^\]]*+\]"
# A SMILES token is a bracket atom, a two-letter halogen, a two-digit ring label or a single character.
_TOKEN = rf"{_BRACKET_ATOM}|Cl|Br|%\d\d|[BCNOPSFIbcnops0-9=#:/\\().\-]"


def tokens(smiles: Column) -> Column:
    return F.regexp_extract_all(smiles, F.lit(_TOKEN), 0)


def smiles_fault(smiles: Column) -> Column:
    """Return the validation error code for a SMILES, or null if it is valid. Case-sensitive, with no trimming."""
    without_bracket_atoms = F.regexp_replace(smiles, _BRACKET_ATOM, "")
    return (
        F.when(smiles.isNull() | (smiles == ""), "missing")
        .when(~smiles.rlike(rf"\A(?:{_TOKEN})++\z"), "bad_character")
        .when(~_has_balanced_parentheses(without_bracket_atoms), "parentheses")
        .when(~_has_paired_ring_closures(without_bracket_atoms), "open_ring")
    )


def smiles_fingerprint(
    smiles: Column, radius: int = RADIUS, n_bits: int = N_BITS
) -> Column:
    """Return the `token_fingerprint` of a SMILES, or null if it fails validation."""
    return token_fingerprint(
        F.when(smiles_fault(smiles).isNull(), tokens(smiles)), radius, n_bits
    )


def token_fingerprint(
    token_list: Column, radius: int = RADIUS, n_bits: int = N_BITS
) -> Column:
    """Return the packed fingerprint of a token sequence, or null if there are no tokens.

    For every token and distance up to ``radius``, the tokens within that distance are joined with
    spaces. The first four bytes of that string's MD5, modulo ``n_bits``, give the bit position to set.
    """
    validate_n_bits(n_bits)

    @F.arrow_udf("array<bigint>")
    def compute_fingerprints(token_lists: pa.Array) -> pa.Array:
        return hash_token_neighbourhoods(token_lists, radius, n_bits)

    return compute_fingerprints(token_list)


def _has_balanced_parentheses(without_bracket_atoms: Column) -> Column:
    # An unmatched closing parenthesis sets the depth to null, which propagates to the result.
    depth = F.aggregate(
        F.regexp_extract_all(without_bracket_atoms, F.lit("[()]"), 0),
        F.lit(0),
        lambda acc, paren: F.when(paren == "(", acc + 1).when(acc > 0, acc - 1),
    )
    return depth.eqNullSafe(0)


def _has_paired_ring_closures(without_bracket_atoms: Column) -> Column:
    labels = F.array_join(
        F.sort_array(
            F.regexp_extract_all(without_bracket_atoms, F.lit(r"%\d\d|\d"), 0)
        ),
        "",
    )
    return labels.rlike(r"\A(?:(%\d\d|\d)\1)*+\z")
