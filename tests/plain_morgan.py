"""Unoptimized reference implementation of Morgan fingerprints for SMILES with lowercase aromatic notation."""

import hashlib
import re
from functools import cache

_TOKEN_PATTERN = r"\[(\d*)([A-Z][a-z]?|[a-z])@*(H\d?)?(\+\d?|-\d?)?]|(Cl|Br|[BCNOPSFIbcnops*])|(%\d\d|\d)|([-=#:/\\.()])"
_VALENCES = {
    "B": [3],
    "C": [4],
    "N": [3, 5],
    "O": [2],
    "P": [3, 5],
    "S": [2, 4, 6],
    "*": [0],
}


def _parse_smiles(smiles):
    """Return the atom tokens and bond orders, or None if the SMILES is invalid."""
    tokens, atoms, bonds, stack, open_rings, bond_symbol = (
        list(re.finditer(_TOKEN_PATTERN, smiles)),
        [],
        {},
        [None],
        {},
        ".",
    )
    token_types = "".join(
        "a" if token[2] or token[5] else "r" if token[6] else token[7]
        for token in tokens
    )
    token_types, n_branches = re.sub(r"[-=#:/\\]", "-", token_types), 1
    while n_branches:
        token_types, n_branches = re.subn(r"\(([-.]?a(-?r)*B*)+\)", "B", token_types)
    if "".join(token[0] for token in tokens) != smiles or not re.fullmatch(
        r"(?=a)([-.]?a(-?r)*B*)+", token_types
    ):
        return None
    for token in tokens:
        if token[0] in "()":
            stack = [*stack, stack[-1]] if token[0] == "(" else stack[:-1]
        elif token[6] and token[6] not in open_rings:
            open_rings[token[6]] = stack[-1], bond_symbol
        elif token[6]:
            opening_atom, opening_symbol = open_rings.pop(token[6])
            if (
                opening_atom == stack[-1]
                or frozenset([opening_atom, stack[-1]]) in bonds
            ):
                return None
            bonds[frozenset([opening_atom, stack[-1]])] = bond_symbol or opening_symbol
        elif not token[7]:
            bonds |= (
                {}
                if bond_symbol == "."
                else {frozenset([stack[-1], len(atoms)]): bond_symbol}
            )
            stack[-1], atoms = len(atoms), [*atoms, token]
        bond_symbol = token[7]
    return (
        None
        if open_rings
        else (
            atoms,
            {
                bond: {"=": 2, "#": 3}.get(bond_symbol, 1)
                for bond, bond_symbol in bonds.items()
            },
        )
    )


def _is_ring_bond(bond, bonds_by_atom, allowed_atoms):
    start, target = bond
    visited = [start]
    for atom in visited:
        visited += {
            end
            for other in bonds_by_atom[atom] - {bond}
            for end in other
            if end in allowed_atoms
        } - set(visited)
        if target in visited:
            return start in allowed_atoms
    return False


def _md5(text):
    return hashlib.md5(text.encode()).hexdigest()


@cache
def morgan_bits(smiles: str | None) -> int | None:
    if not (graph := _parse_smiles((smiles or "").strip())):
        return None
    tokens, bond_orders = graph
    atoms = range(len(tokens))
    bonds_by_atom = [{bond for bond in bond_orders if atom in bond} for atom in atoms]
    aromatic_atoms = {
        atom for atom in atoms if (tokens[atom][2] or tokens[atom][5]).islower()
    }
    ring_atoms = {
        atom
        for bond in bond_orders
        if _is_ring_bond(bond, bonds_by_atom, atoms)
        for atom in bond
    }
    bond_types = {
        bond: 4 if _is_ring_bond(bond, bonds_by_atom, aromatic_atoms) else order
        for bond, order in bond_orders.items()
    }

    def hash_atom_invariants(atom):
        isotope, bracket_symbol, hydrogens, charge, organic_symbol = tokens[
            atom
        ].groups("")[:5]
        element = (bracket_symbol or organic_symbol).capitalize()
        used_valence = sum(map(bond_orders.get, bonds_by_atom[atom])) + (
            atom in aromatic_atoms
        )
        free_valences = [
            valence - used_valence
            for valence in _VALENCES.get(element, [1])[
                : 1 if atom in aromatic_atoms else 3
            ]
        ]
        n_hydrogens = (
            min([n for n in free_valences if n >= 0], default=0)
            if organic_symbol
            else int(hydrogens[1:] or bool(hydrogens))
        )
        charge = int(charge.ljust(2, "1")) if charge else 0
        return _md5(
            f"{element}:{len(bonds_by_atom[atom])}:{n_hydrogens}:{charge}:{isotope or 0}:{int(atom in ring_atoms)}"
        )

    labels, environments = [hash_atom_invariants(atom) for atom in atoms], {}
    initial_labels = set(labels)
    for radius in (1, 2):
        neighbor_labels = [
            sorted(
                f"{bond_types[bond]}:{labels[sum(bond) - atom]}"
                for bond in bonds_by_atom[atom]
            )
            for atom in atoms
        ]
        labels = [
            _md5(",".join([labels[atom], *neighbor_labels[atom]])) for atom in atoms
        ]
        for atom in atoms:
            neighborhood = {atom} if radius == 1 else set().union(*bonds_by_atom[atom])
            if covered_bonds := frozenset(
                bond for other in neighborhood for bond in bonds_by_atom[other]
            ):
                environments[covered_bonds] = min(
                    environments.get(covered_bonds, (9, "")), (radius, labels[atom])
                )
    return sum(
        {
            1 << int(label[:8], 16) % 2048
            for label in initial_labels | {label for _, label in environments.values()}
        }
    )
