"""Compile regular expressions over bytes into a single minimal deterministic finite automaton (DFA).

Patterns may use literals, ``\\xHH``, ``\\d``, ``\\s``, ``\\w``, classes, groups, ``(?i:...)``, ``|``, ``*``, ``+``,
``?`` and ``{m,n}``. Any other syntax, such as anchors or backreferences, raises ``ValueError``.
"""

import re
from collections.abc import Iterator, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np

# This byte never occurs in UTF-8 and no pattern matches it, so placing it between texts resets the automaton.
SEPARATOR = b"\xff"

_LANE_BYTES = 512
_SINGLE_BYTE_PATTERN = (
    r"\[\^?(?:\\.|[^\]\\])+\]|\\x[0-9A-Fa-f]{2}|\\[dswDSWnrt\W]|[^\\\[(){}|*+?^$]"
)
_TOKEN = re.compile(
    rf"\((?:\?i?:)?|[)|]|[*+?]|\{{\d+(?:,\d*)?\}}|{_SINGLE_BYTE_PATTERN}"
)
_QUANTIFIER_BOUNDS = {"*": (0, None), "+": (1, None), "?": (0, 1)}

# A syntax tree node is ("byte", byte set), ("all", concatenated nodes), ("any", alternatives) or ("loop", [node]).
_Tree = tuple[str, frozenset[int] | list]
_EMPTY: _Tree = ("all", [])


class Automaton(NamedTuple):
    """A DFA with start state 0. Bit ``i`` of ``accepts[state]`` is set if the state accepts pattern ``i``."""

    byte_classes: bytes
    transitions: np.ndarray
    accepts: np.ndarray
    dead_state: int | None

    def step(self, state: int, byte: int) -> int:
        return self.transitions.item(state, self.byte_classes[byte])

    def match_ends(self, data: bytes, start: int) -> list[int]:
        """Return the end offsets of all matches that begin at ``start``, shortest first."""
        ends, state, position = [], 0, start
        while state != self.dead_state:
            if self.accepts[state]:
                ends.append(position)
            if position == len(data):
                break
            state = self.step(state, data[position])
            position = position + 1
        return ends

    def states_after(self, data: bytes) -> np.ndarray:
        """Return the state after each byte of a single scan over ``data``.

        The data is split into lanes that are scanned in lockstep, each from the start state. A lane that should
        have started in another state is then rescanned until the states converge, usually within a byte or two.
        """
        padded = (data + SEPARATOR * (-len(data) % _LANE_BYTES)).translate(
            self.byte_classes
        )
        lanes = np.frombuffer(padded, np.uint8).reshape(-1, _LANE_BYTES).T.copy()
        table = self.transitions.ravel()
        n_classes = self.transitions.shape[1]
        states = np.empty(lanes.shape, np.int32)
        current = np.zeros(lanes.shape[1], np.int32)
        for offset, classes in enumerate(lanes):
            current = states[offset] = table[current * n_classes + classes]

        states = states.T.ravel()[: len(data)]
        for position in range(_LANE_BYTES, len(data), _LANE_BYTES):
            state = states.item(position - 1)
            while position < len(data) and (
                state := self.step(state, data[position])
            ) != states.item(position):
                states[position] = state
                position += 1
        return states


def compile_patterns(
    patterns: Sequence[str], searching: bool = False, backwards: bool = False
) -> Automaton:
    """Compile ``patterns`` into one DFA anchored at the scan start. With ``backwards``, match them in reverse.

    With ``searching``, matches may begin anywhere and are not extended past their first accepting state.
    The DFA still accepts at least once for every offset where a match begins, but does not need a state
    for each combination of patterns that could keep matching.
    """
    nfa = _GlushkovAutomaton()
    final_sets = [nfa.add_pattern(_parse(pattern), backwards) for pattern in patterns]
    if searching:
        for position in _iter_set_bits(reduce(or_, final_sets, 0)):
            nfa.follow[position] = 0

    byte_masks = [
        sum(1 << p for p, byte_set in enumerate(nfa.reads) if byte in byte_set)
        for byte in range(256)
    ]
    class_masks = list(dict.fromkeys(byte_masks))
    subsets, transitions = _subset_construction(
        nfa.follow, class_masks, always=int(searching)
    )
    accepts = [
        sum(1 << i for i, finals in enumerate(final_sets) if subset & finals)
        for subset in subsets
    ]
    transitions, accepts = _minimise_dfa(
        transitions, np.array(accepts, np.min_scalar_type(1 << len(patterns)))
    )

    is_dead = (transitions == np.arange(len(accepts))[:, None]).all(axis=1) & (
        accepts == 0
    )
    dead_state = int(is_dead.argmax()) if is_dead.any() else None
    return Automaton(
        bytes(map(class_masks.index, byte_masks)), transitions, accepts, dead_state
    )


def _parse(pattern: str) -> _Tree:
    tokens = _TOKEN.findall(pattern)[::-1]
    syntax_error = ValueError(
        f"The pattern {pattern!r} uses syntax that the automaton does not support."
    )

    def parse_alternation(flags: int) -> _Tree:
        branches: list[list[_Tree]] = [[]]
        while tokens and tokens[-1] != ")":
            if (token := tokens.pop()) == "|":
                branches.append([])
            else:
                node = parse_atom(token, flags)
                branches[-1].append(
                    _expand_quantifier(node, tokens.pop())
                    if tokens and tokens[-1][0] in "*+?{"
                    else node
                )
        return "any", [("all", branch) for branch in branches]

    def parse_atom(token: str, flags: int) -> _Tree:
        if token[0] in "*+?{":
            raise syntax_error
        if token[0] != "(":
            return "byte", frozenset(
                b"".join(re.findall(token.encode(), bytes(range(SEPARATOR[0])), flags))
            )
        group = parse_alternation(re.IGNORECASE if token == "(?i:" else flags)
        if not tokens:
            raise syntax_error
        tokens.pop()
        return group

    if not pattern.isascii() or sum(map(len, tokens)) != len(pattern):
        raise syntax_error
    tree = parse_alternation(0)
    if tokens:
        raise syntax_error
    return tree


def _expand_quantifier(node: _Tree, quantifier: str) -> _Tree:
    bounds = quantifier[1:-1].split(",")
    min_count, max_count = _QUANTIFIER_BOUNDS.get(quantifier) or (
        int(bounds[0]),
        int(bounds[-1]) if bounds[-1] else None,
    )
    optional_tail = ("loop", [node]) if max_count is None else _EMPTY
    for _ in range(min_count, max_count or 0):
        optional_tail = ("any", [("all", [node, optional_tail]), _EMPTY])
    return "all", [node] * min_count + [optional_tail]


class _GlushkovAutomaton:
    """A Glushkov NFA with start state 0 and one state per byte set in the patterns. State sets are bitmasks."""

    def __init__(self):
        self.reads: list[frozenset[int]] = [frozenset()]
        self.follow = [0]

    def add_pattern(self, tree: _Tree, backwards: bool) -> int:
        """Add a pattern and return its final states."""
        nullable, first, last = self._add(tree, backwards)
        self.follow[0] |= first
        return last | nullable

    def _add(self, tree: _Tree, backwards: bool) -> tuple[bool, int, int]:
        kind, content = tree
        if kind == "byte":
            state = 1 << len(self.reads)
            self.reads.append(content)
            self.follow.append(0)
            return False, state, state
        children = [
            self._add(child, backwards)
            for child in (reversed(content) if backwards else content)
        ]
        if kind == "any":
            return tuple(reduce(or_, values) for values in zip(*children))

        nullable, first, last = True, 0, 0
        for child_nullable, child_first, child_last in children:
            self._connect(last, child_first)
            first |= child_first if nullable else 0
            last = child_last | (last if child_nullable else 0)
            nullable &= child_nullable
        if kind == "loop":
            self._connect(last, first)
        return nullable or kind == "loop", first, last

    def _connect(self, sources: int, targets: int) -> None:
        for source in _iter_set_bits(sources):
            self.follow[source] |= targets


def _iter_set_bits(mask: int) -> Iterator[int]:
    while mask:
        yield (mask & -mask).bit_length() - 1
        mask &= mask - 1


def _subset_construction(
    follow: list[int], class_masks: list[int], always: int
) -> tuple[list[int], np.ndarray]:
    subsets, state_ids, transitions = [1], {1: 0}, []
    for subset in subsets:
        reachable = reduce(
            or_, (follow[position] for position in _iter_set_bits(subset)), 0
        )
        targets = [reachable & class_mask | always for class_mask in class_masks]
        for target in targets:
            if target not in state_ids:
                state_ids[target] = len(subsets)
                subsets.append(target)
        transitions.append([state_ids[target] for target in targets])
    return subsets, np.array(transitions, np.int32)


def _minimise_dfa(
    transitions: np.ndarray, accepts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise the DFA using Moore's partition refinement.

    Groups are split until all states in a group accept the same patterns and transition to the same groups.
    """

    def assign_ids(keys: Sequence) -> np.ndarray:
        ids: dict = {}
        return np.array([ids.setdefault(key, len(ids)) for key in keys], np.int32)

    group_ids, refined_ids = None, assign_ids(accepts.tolist())
    while not np.array_equal(group_ids, refined_ids):
        group_ids = refined_ids
        refined_ids = assign_ids(
            [
                row.tobytes()
                for row in np.column_stack([group_ids, group_ids[transitions]])
            ]
        )
    _, representatives = np.unique(group_ids, return_index=True)
    return group_ids[transitions[representatives]], accepts[representatives]
