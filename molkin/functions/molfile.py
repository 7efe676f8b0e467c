"""Parse V2000 molfiles into bond graphs and compute their circular fingerprints.

The format allows at most 999 atoms and bonds, so each molecule is processed within a single row.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from molkin.functions.bits import N_BITS, RADIUS, validate_n_bits
from molkin.functions.evaluation import let
from molkin.kernels.hashing import hash_atom_neighbourhoods

_HEADER_LINES = 4


def bond_graph(molfile: Column) -> Column:
    """Parse a molfile into a struct of ``symbols`` and ``bonds`` (``first``, ``second``, ``type``); null if invalid."""
    return let(
        F.split(F.replace(molfile, F.lit("\r\n"), F.lit("\n")), "\n"), _parse_lines
    )


def circular_fingerprint(
    graph: Column, radius: int = RADIUS, n_bits: int = N_BITS
) -> Column:
    """Compute the packed fingerprint of a `bond_graph`, setting a bit per atom label at each distance up to ``radius``.

    An atom's initial label is the MD5 of ``symbol:number of bonds``. Each subsequent label is the MD5 of its
    previous label and its bonds' sorted ``type:neighbour's label``, joined by commas. The result is
    therefore independent of atom order.
    """
    validate_n_bits(n_bits)

    @F.arrow_udf("array<bigint>")
    def compute_fingerprints(graphs: pa.Array) -> pa.Array:
        return hash_atom_neighbourhoods(*graphs.flatten(), radius, n_bits)

    return compute_fingerprints(graph)


def _parse_lines(lines: Column) -> Column:
    counts_line = _validate_numeric_prefix(F.get(lines, _HEADER_LINES - 1), 6)
    n_atoms = _extract_field(counts_line, 1).try_cast("int")
    n_bonds = _extract_field(counts_line, 4).try_cast("int")
    atom_lines = F.slice(lines, _HEADER_LINES + 1, n_atoms)
    bond_lines = F.slice(lines, n_atoms + (_HEADER_LINES + 1), n_bonds)

    def parse_bond(line: Column) -> Column:
        return F.struct(
            _extract_field(_validate_numeric_prefix(line, 9), 1)
            .try_cast("int")
            .alias("first"),
            _extract_field(line, 4).try_cast("int").alias("second"),
            _extract_field(line, 7).alias("type"),
        )

    def validate_graph(graph: Column) -> Column:
        symbols, bonds = graph["symbols"], graph["bonds"]
        n_parsed_atoms = F.size(symbols)

        def is_valid_bond(bond: Column) -> Column:
            has_type = bond["type"].try_cast("int").isNotNull()
            return (
                bond["first"].between(1, n_parsed_atoms)
                & bond["second"].between(1, n_parsed_atoms)
                & has_type
            )

        is_complete = (
            (n_parsed_atoms > 0)
            & (n_parsed_atoms == n_atoms)
            & (F.size(bonds) == n_bonds)
        )
        return F.when(
            is_complete
            & ~F.array_contains(symbols, "")
            & F.forall(bonds, is_valid_bond),
            graph,
        )

    symbols = F.transform(atom_lines, lambda line: _extract_field(line, 32))
    return let(
        F.struct(
            symbols.alias("symbols"), F.transform(bond_lines, parse_bond).alias("bonds")
        ),
        validate_graph,
    )


def _extract_field(line: Column, start: int) -> Column:
    return F.trim(F.substring(line, start, 3))


def _validate_numeric_prefix(line: Column, length: int) -> Column:
    """Return the line if its prefix has only digits and spaces, otherwise null. A cast alone would accept signs."""
    return F.when(
        F.btrim(F.substring(line, 1, length), F.lit(" 0123456789")) == "", line
    )
