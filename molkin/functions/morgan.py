"""Morgan fingerprints computed from the molecular graph, independent of how the SMILES is written.

An Arrow UDF parses the atoms and typed bonds. Label iteration, deduplication and bit packing are Spark
expressions over each molecule's atom array, so they need no shuffle.
"""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from molkin.functions.bits import N_BITS, RADIUS, validate_n_bits
from molkin.functions.evaluation import let
from molkin.kernels.morgan import build_molecular_graphs

# Element symbols, ordered by atomic number.
_ELEMENTS = """
    H He Li Be B C N O F Ne Na Mg Al Si P S Cl Ar K Ca Sc Ti V Cr Mn Fe Co Ni Cu Zn Ga Ge As Se Br Kr
    Rb Sr Y Zr Nb Mo Tc Ru Rh Pd Ag Cd In Sn Sb Te I Xe Cs Ba La Ce Pr Nd Pm Sm Eu Gd Tb Dy Ho Er Tm Yb Lu
    Hf Ta W Re Os Ir Pt Au Hg Tl Pb Bi Po At Rn Fr Ra Ac Th Pa U Np Pu Am Cm Bk Cf Es Fm Md No Lr
    Rf Db Sg Bh Hs Mt Ds Rg Cn Nh Fl Mc Lv Ts Og
""".split()

# The OpenSMILES grammar, except for parenthesis nesting. Each token includes any leading parentheses
# and bond symbol, one atom, and that atom's ring closures.
_CHIRALITY = r"@(?:@|TH[12]|AL[12]|SP[1-3]|TB\d\d?|OH\d\d?)?"
_SYMBOL = "|".join([*_ELEMENTS, "se", "as", "[bcnops*]"])
_BRACKET_ATOM = (
    rf"\[\d*(?:{_SYMBOL})(?:{_CHIRALITY})?(?:H\d?)?(?:\+\+|--|[+-]\d?\d?)?(?::\d+)?]"
)
_BOND = r"[-=#$:/\\]"
_ATOM_WITH_RINGS = (
    rf"(?:Cl|Br|[BCNOPSFIbcnops*]|{_BRACKET_ATOM})(?:{_BOND}?(?:\d|%\d\d))*+"
)
_ATOM_TOKEN = rf"\)*+\(?(?:{_BOND}|\.)?{_ATOM_WITH_RINGS}"
_SMILES = rf"\A\s*+{_ATOM_WITH_RINGS}(?:{_ATOM_TOKEN})*+\)*+\s*+\z"

_GRAPH_SCHEMA = """array<struct<
    element: string, hydrogens: int, charge: int, isotope: string, in_ring: boolean,
    bonds: array<struct<other: int, number: int, type: int>>
>>"""
_MOLECULES_PER_SLICE = 500


def smiles_graph(smiles: Column) -> Column:
    """Parse a SMILES into atoms with their typed bonds. Return null unless the trimmed text is valid OpenSMILES."""
    graph_type = DataType.fromDDL(_GRAPH_SCHEMA)
    arrow_type = to_arrow_type(graph_type)

    @F.arrow_udf(graph_type)
    def parse_graphs(token_lists: pa.Array) -> pa.Array:
        chunks = (
            token_lists.slice(i, _MOLECULES_PER_SLICE)
            for i in range(0, len(token_lists), _MOLECULES_PER_SLICE)
        )
        graphs = [
            pa.array(build_molecular_graphs(chunk), arrow_type) for chunk in chunks
        ]
        return pa.chunked_array(graphs, arrow_type).combine_chunks()

    return parse_graphs(
        F.when(
            smiles.rlike(_SMILES),
            F.regexp_extract_all(smiles, F.lit(rf"{_ATOM_TOKEN}|\)++"), 0),
        )
    )


def morgan_fingerprint(
    smiles: Column, radius: int = RADIUS, n_bits: int = N_BITS
) -> Column:
    """Compute a packed Morgan fingerprint. Return null unless the trimmed text is valid OpenSMILES.

    An atom's initial label is the MD5 of ``element:neighbours:hydrogens:charge:isotope:ring``. Each subsequent
    label is the MD5 of its previous label and its bonds' sorted ``type:neighbour's label``, where aromatic bonds
    have type 4. Among subsequent labels covering the same bonds, only the lowest by radius, then hash, sets a bit.
    Stereochemistry is ignored. Bit positions are not compatible with external toolkits.
    """
    validate_n_bits(n_bits)

    def compute_fingerprint(atoms: Column) -> Column:
        labels = F.array_distinct(
            _deduplicate_labels(
                _expand_labels(atoms, F.transform(atoms, _initial_atom_label), radius)
            )
        )
        positions = F.transform(
            labels,
            lambda label: F.conv(F.substring(label, 1, 8), 16, 10).cast("bigint")
            % n_bits,
        )
        return F.when(
            atoms.isNotNull(), _pack_bit_positions(positions.cast("array<int>"), n_bits)
        )

    return let(smiles_graph(smiles), compute_fingerprint)


def _make_label(covered_bonds: Column, radius: Column, text: Column) -> Column:
    """Build a label struct whose field order sorts labels by covered bond numbers, then radius, then hash."""
    return F.struct(
        covered_bonds.alias("cover"), radius.alias("radius"), F.md5(text).alias("label")
    )


def _join_with_colons(*parts: Column) -> Column:
    """Join the parts with colons. Avoids ``concat_ws``, which is slow in lambdas because they are interpreted."""
    return F.array_join(F.array(*(part.cast("string") for part in parts)), ":")


def _initial_atom_label(atom: Column) -> Column:
    invariants = (
        atom.element,
        F.size(atom.bonds),
        atom.hydrogens,
        atom.charge,
        atom.isotope,
        atom.in_ring.cast("int"),
    )
    return _make_label(
        F.array().cast("array<int>"), F.lit(0), _join_with_colons(*invariants)
    )


def _expand_labels(atoms: Column, labels: Column, n_iterations: int) -> Column:
    """Return ``labels`` followed by the labels from each of the next ``n_iterations`` Morgan iterations."""

    def run_iteration(prev_labels: Column) -> Column:
        def update_label(atom: Column, current: Column) -> Column:
            bond_labels = F.transform(
                atom.bonds,
                lambda bond: _join_with_colons(
                    bond.type, prev_labels[bond.other].label
                ),
            )
            neighbour_bonds = F.flatten(
                F.transform(atom.bonds, lambda bond: prev_labels[bond.other].cover)
            )
            covered_bonds = F.sort_array(
                F.when(current.radius == 0, atom.bonds.number).otherwise(
                    F.array_distinct(neighbour_bonds)
                )
            )
            return _make_label(
                covered_bonds,
                current.radius + 1,
                F.concat_ws(",", current.label, F.sort_array(bond_labels)),
            )

        return F.concat(
            prev_labels,
            _expand_labels(
                atoms, F.zip_with(atoms, prev_labels, update_label), n_iterations - 1
            ),
        )

    return let(labels, run_iteration) if n_iterations > 0 else labels


def _deduplicate_labels(labels: Column) -> Column:
    """Keep all radius-0 labels and deduplicate the rest by their set of covered bonds."""

    def drop_duplicates(sorted_labels: Column) -> Column:
        return F.filter(
            sorted_labels,
            lambda x, i: (x.radius == 0)
            | (x.cover != F.get(sorted_labels, i - 1).cover),
        )

    return let(F.sort_array(labels), drop_duplicates).label


def _pack_bit_positions(positions: Column, n_bits: int) -> Column:
    """Pack bit positions into 64-bit words. Sorting lets each word aggregate a slice instead of filtering them all."""

    def set_bit(word: Column, position: Column) -> Column:
        return word.bitwiseOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), position.bitwiseAND(63)
            )
        )

    def build_words(sorted_positions: Column, word_indices: Column) -> Column:
        def build_word(index: Column) -> Column:
            start = F.greatest(F.array_position(word_indices, index), F.lit(1)).cast(
                "int"
            )
            word_positions = F.slice(
                sorted_positions,
                start,
                F.size(word_indices) - F.size(F.array_remove(word_indices, index)),
            )
            return F.aggregate(word_positions, F.lit(0).cast("bigint"), set_bit)

        return F.transform(F.sequence(F.lit(0), F.lit(n_bits // 64 - 1)), build_word)

    def pack_sorted(sorted_positions: Column) -> Column:
        return let(
            F.transform(sorted_positions, lambda x: F.shiftright(x, 6)),
            lambda indices: build_words(sorted_positions, indices),
        )

    return let(F.sort_array(positions), pack_sorted)
