"""Parse validated SMILES tokens into molecular graphs of atoms and typed bonds."""

import re
from collections import Counter
from collections.abc import Callable, Iterable
from functools import cache
from itertools import chain, combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Standard valences of the elements that can be aromatic or written without brackets, followed by bond orders.
_VALENCES = {
    "B": (3,),
    "C": (4,),
    "N": (3, 5),
    "O": (2,),
    "P": (3, 5),
    "S": (2, 4, 6),
    "As": (3,),
    "Se": (2,),
}
_VALENCES |= dict.fromkeys(("F", "Cl", "Br", "I"), (1,))
_BOND_ORDERS = {"=": 2, "#": 3, "$": 4}
_AROMATIC = 4

_STEP_PARTS = re.compile(r"(\)*)(\(?)([-=#$:/\\.]?)(\[.*]|[A-Za-z*]*)(.*)")
_ATOM_PARTS = re.compile(
    r"\[?(\d*)(.[a-z]?)(?:@(?:@|[A-Z]{2}\d+)?)?(H\d?)?([+-]*)(\d*)"
)
_RING_BOND = re.compile(r"([^%\d]?)(%\d\d|\d)")

# Adjacency map: atom -> neighbour -> bond order.
_Bonds = dict[int, dict[int, int]]


class _Atom(NamedTuple):
    element: str
    is_lower_case: bool
    hydrogens: int
    charge: int
    isotope: int


def build_molecular_graphs(token_lists: pa.Array) -> list[list[tuple] | None]:
    """Return a list of atoms for each molecule, or None if the molecule is invalid.

    Each atom is ``(element, hydrogens, charge, isotope, in_ring, bonds)``, and each bond is
    ``(neighbour index, bond id, bond type)``.
    """
    # There are few distinct tokens and atoms, so cache the parsed results.
    parse_token = cache(_parse_atom_token)
    parse_atom = cache(_parse_atom)
    molecules = token_lists.to_numpy(zero_copy_only=False)
    graphs = (
        None if tokens is None else _connect(map(parse_token, tokens), parse_atom)
        for tokens in molecules
    )
    return [_assign_atom_types(*graph) if graph else None for graph in graphs]


def _connect(
    tokens: Iterable[tuple], parse_atom: Callable[[str, int], _Atom]
) -> tuple[dict[int, _Atom], _Bonds] | None:
    """Build the atoms and adjacency map from parsed tokens.

    Return None for unbalanced parentheses, unclosed rings, and conflicting, duplicate or self-loop ring bonds.
    """
    atom_texts = []
    bonds = {}
    branch_stack = []
    open_rings = {}
    previous = None
    for atom, (n_closed, opens_branch, order, text, ring_bonds) in enumerate(tokens):
        if n_closed:
            if n_closed > len(branch_stack):
                return None
            previous = branch_stack[-n_closed]
            del branch_stack[-n_closed:]
        if not text:
            break
        if opens_branch:
            branch_stack.append(previous)
        atom_bonds = bonds[atom] = {}
        if atom and order:
            atom_bonds[previous] = bonds[previous][atom] = order
        for symbol, ring_id in ring_bonds:
            if ring_id not in open_rings:
                open_rings[ring_id] = atom, symbol
                continue
            other, other_symbol = open_rings.pop(ring_id)
            if (
                other == atom
                or other in atom_bonds
                or (
                    symbol
                    and other_symbol
                    and _BOND_ORDERS.get(symbol) != _BOND_ORDERS.get(other_symbol)
                )
            ):
                return None
            atom_bonds[other] = bonds[other][atom] = _BOND_ORDERS.get(
                symbol or other_symbol, 1
            )
        atom_texts.append(text)
        previous = atom
    if branch_stack or open_rings:
        return None
    return _remove_hydrogens(
        {
            atom: parse_atom(atom_texts[atom], sum(bonds[atom].values()))
            for atom in bonds
        },
        bonds,
    )


def _parse_atom_token(
    step: str,
) -> tuple[int, bool, int, str, tuple[tuple[str, int], ...]]:
    """Parse a token into (branches closed, opens a branch, bond order or 0 after a dot, atom text, ring bonds)."""
    close_parens, open_paren, symbol, text, ring_text = _STEP_PARTS.match(step).groups()
    ring_bonds = tuple(
        (ring_symbol, int(label.lstrip("%")))
        for ring_symbol, label in _RING_BOND.findall(ring_text)
    )
    return (
        len(close_parens),
        bool(open_paren),
        0 if symbol == "." else _BOND_ORDERS.get(symbol, 1),
        text,
        ring_bonds,
    )


def _parse_atom(text: str, valence: int) -> _Atom:
    isotope, symbol, explicit_hydrogens, signs, digits = _ATOM_PARTS.match(
        text
    ).groups()
    standard_valences = _VALENCES.get(symbol.capitalize(), (0,))
    if text[0] == "[":
        hydrogens = int(explicit_hydrogens[1:] or 1) if explicit_hydrogens else 0
    elif symbol.islower():
        hydrogens = max(0, standard_valences[0] - valence - 1)
    else:
        hydrogens = next(
            (
                standard - valence
                for standard in standard_valences
                if standard >= valence
            ),
            0,
        )
    charge = int(digits or len(signs)) * (-1 if "-" in signs else 1)
    return _Atom(
        symbol.capitalize(), symbol.islower(), hydrogens, charge, int(isotope or 0)
    )


def _remove_hydrogens(
    atoms: dict[int, _Atom], bonds: _Bonds
) -> tuple[dict[int, _Atom], _Bonds]:
    for hydrogen in [atom for atom in atoms if atoms[atom].element == "H"]:
        if len(bonds[hydrogen]) == 1:
            (neighbour,) = bonds.pop(hydrogen)
            del atoms[hydrogen], bonds[neighbour][hydrogen]
            atoms[neighbour] = atoms[neighbour]._replace(
                hydrogens=atoms[neighbour].hydrogens + 1
            )
    return atoms, bonds


def _find_fundamental_cycles(bonds: _Bonds) -> list[frozenset[int]]:
    """Return the cycle closed by each bond outside a spanning forest. Together they cover every ring atom."""
    parents, visit_order, cycles = {}, {}, []
    for root in (atom for atom in bonds if atom not in parents):
        parents[root] = None
        for atom in (queue := [root]):
            visit_order[atom] = len(visit_order)
            for neighbour in bonds[atom]:
                if neighbour not in parents:
                    parents[neighbour] = atom
                    queue.append(neighbour)
                elif neighbour in visit_order and neighbour != parents[atom]:
                    cycle = {atom, neighbour}
                    later = atom
                    earlier = neighbour
                    while (later := parents[later]) != earlier:
                        cycle.add(later)
                        if visit_order[later] < visit_order[earlier]:
                            later, earlier = earlier, later
                    cycles.append(frozenset(cycle))
    return cycles


def _find_smallest_rings(bonds: _Bonds) -> set[frozenset[int]]:
    """Return the shortest cycles through each bond. Isolated cycles are already minimal and skip the search."""
    cycles = _find_fundamental_cycles(bonds)
    shared_atoms = {
        atom for atom, n_cycles in Counter(chain(*cycles)).items() if n_cycles > 1
    }
    isolated_rings = {cycle for cycle in cycles if shared_atoms.isdisjoint(cycle)}
    fused_atoms = set().union(
        *(cycle for cycle in cycles if cycle not in isolated_rings)
    )
    return isolated_rings | _searched_rings(
        {atom: fused_atoms.intersection(bonds[atom]) for atom in fused_atoms}
    )


def _searched_rings(core: dict[int, set[int]]) -> set[frozenset[int]]:
    rings = set()
    for start, goal in (
        (start, goal) for start in core for goal in core[start] if start < goal
    ):
        levels = [{start}, core[start] - {goal}]
        while levels[-1] and goal not in levels[-1]:
            levels.append(
                set().union(*map(core.get, levels[-1])) - levels[-1] - levels[-2]
            )
        ring = frontier = levels.pop() & {goal}
        while frontier and levels:
            frontier = levels.pop() & set().union(*map(core.get, frontier))
            ring = ring | frontier
        rings.add(frozenset(ring))
    return rings - {frozenset()}


def _count_pi_electrons(
    atom: _Atom,
    atom_bonds: dict[int, int],
    ring_atoms: set[int],
    atoms: dict[int, _Atom],
) -> float:
    """Count a ring atom's pi electrons for Huckel's rule, in any Kekule form. Return NaN if it breaks conjugation."""
    multiply_bonded = [
        neighbour for neighbour, order in atom_bonds.items() if order > 1
    ]
    total_degree = len(atom_bonds) + atom.hydrogens
    if total_degree > 3 or len(multiply_bonded) > 1 or atom.element not in _VALENCES:
        return np.nan
    if multiply_bonded:
        is_carbonyl = atom.element == "C" != atoms[multiply_bonded[0]].element
        return 1 if multiply_bonded[0] in ring_atoms else 0 if is_carbonyl else np.nan
    valence = _VALENCES[atom.element][0] + {
        "B": -atom.charge,
        "C": -abs(atom.charge),
    }.get(atom.element, atom.charge)
    if total_degree != valence:
        return 1 if atom.is_lower_case else np.nan
    return 0 if atom.element in ("B", "C") and atom.charge >= 0 else 2


def _find_aromatic_rings(
    atoms: dict[int, _Atom], bonds: _Bonds, rings: set[frozenset[int]]
) -> set[frozenset[int]]:
    """Return rings that are written in lower case or have 4n + 2 pi electrons, alone or with one fused ring."""
    explicit_aromatic = {
        ring for ring in rings if all(atoms[atom].is_lower_case for atom in ring)
    }
    # A ring with a saturated atom cannot be aromatic, so electron counting can usually be skipped.
    if all(
        any(len(bonds[atom]) + atoms[atom].hydrogens > 3 for atom in ring)
        for ring in rings - explicit_aromatic
    ):
        return explicit_aromatic
    ring_members: dict[int, set[int]] = {}
    for ring in rings:
        for atom in ring:
            ring_members.setdefault(atom, set()).update(ring)
    electrons = {
        atom: _count_pi_electrons(atoms[atom], bonds[atom], ring_members[atom], atoms)
        for atom in ring_members
    }
    systems = [
        *zip(rings, rings),
        *(
            (left, right)
            for left, right in combinations(rings, 2)
            if len(left & right) == 2
        ),
    ]
    huckel_aromatic = {
        ring
        for pair in systems
        if sum(map(electrons.get, pair[0] | pair[1])) % 4 == 2
        for ring in pair
    }
    return huckel_aromatic | explicit_aromatic


def _assign_atom_types(atoms: dict[int, _Atom], bonds: _Bonds) -> list[tuple]:
    rings = _find_smallest_rings(bonds)
    ring_atoms = set().union(*rings)
    for ring in _find_aromatic_rings(atoms, bonds, rings):
        for atom in ring:
            for other in ring.intersection(bonds[atom]):
                bonds[atom][other] = _AROMATIC

    indices = {atom: index for index, atom in enumerate(atoms)}
    bond_ids = {}
    typed_atoms = []
    for atom, (element, _, hydrogens, charge, isotope) in atoms.items():
        atom_bonds = [
            (
                indices[other],
                bond_ids.setdefault(
                    (atom, other) if atom < other else (other, atom), len(bond_ids)
                ),
                bond_type,
            )
            for other, bond_type in bonds[atom].items()
        ]
        typed_atoms.append(
            (element, hydrogens, charge, str(isotope), atom in ring_atoms, atom_bonds)
        )
    return typed_atoms
