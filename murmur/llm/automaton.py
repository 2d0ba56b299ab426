"""One deterministic automaton for a list of regular expressions, run over bytes.

The expressions use literals, classes, groups, alternatives and greedy repeats. Each finds its
own leftmost, non-overlapping matches, as ``re.finditer`` would: while a match of a rule is
under way no later start of that rule is followed. A match must be complete wherever it can be
continued, so an expression ends in a repeated class or in fixed text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from re import _parser as parser

import numpy as np

MATCH = -1


class Graph:
    """Nondeterministic states of one expression: byte sets with a next state, or branches."""

    def __init__(self, pattern: str, backwards: bool = False) -> None:
        self.moves: dict[int, tuple[frozenset[int], int]] = {}
        self.branches: dict[int, list[int]] = {}
        self.backwards = backwards
        self.size = 0
        self.start = self.sequence(parser.parse(pattern), MATCH, False)

    def new(self) -> int:
        self.size += 1
        return self.size

    def sequence(self, items, then: int, any_case: bool) -> int:
        for op, value in items if self.backwards else reversed(list(items)):
            then = self.item(str(op), value, then, any_case)
        return then

    def item(self, op: str, value, then: int, any_case: bool) -> int:
        at = self.new()
        if op == "SUBPATTERN":
            _, added, _, inner = value
            return self.sequence(inner, then, any_case or bool(added & re.IGNORECASE))
        if op == "BRANCH":
            self.branches[at] = [self.sequence(x, then, any_case) for x in value[1]]
        elif op == "MAX_REPEAT":
            least, most, inner = value
            if most == parser.MAXREPEAT:
                self.branches[at] = [self.sequence(inner, at, any_case), then]
            else:
                for _ in range(most - least):
                    self.branches[at := self.new()] = [self.sequence(inner, then, any_case), then]
                    then = at
            for _ in range(least):
                at = self.sequence(inner, at if most > least else then, any_case)
                then = at
            return at
        else:
            self.moves[at] = (self.bytes_of([(op, value)] if op == "LITERAL" else value, any_case), then)
        return at

    @staticmethod
    def bytes_of(members, any_case: bool) -> frozenset[int]:
        found = {c for op, v in members for c in ([v] if str(op) == "LITERAL" else range(v[0], v[1] + 1))}
        if any_case:
            found |= {ord(chr(c).swapcase()) for c in found}
        return frozenset(found)

    def reach(self, states: list[int]) -> tuple[int, ...]:
        """The byte sets and the match that ``states`` lead to, by preference; none after a match."""
        found: dict[int, None] = {}
        todo, seen = list(reversed(states)), set()
        while todo:
            at = todo.pop()
            if at in seen:
                continue
            seen.add(at)
            if at in self.branches:
                todo.extend(reversed(self.branches[at]))
                continue
            found[at] = None
            if at == MATCH:
                break
        return tuple(found)

    def step(self, states: tuple[int, ...], byte: int) -> tuple[int, ...]:
        return self.reach([self.moves[s][1] for s in states if s != MATCH and byte in self.moves[s][0]])


def search_step(graph: Graph, states: tuple[int, ...], byte: int) -> tuple[int, ...]:
    """The next states of a search; a new start joins unless a match is under way."""
    if MATCH in states:
        return graph.step(states, byte) or graph.step(graph.reach([graph.start]), byte)
    return graph.step(graph.reach([*states, graph.start]), byte)


def determinise(graphs: list[Graph], first: tuple, step) -> tuple[np.ndarray, np.ndarray]:
    """Subset construction: next state by state and byte, and the rules that match in a state."""
    sets = [members for g in graphs for members, _ in g.moves.values()]
    alike: dict[tuple, int] = {}
    kind = [alike.setdefault(tuple(b in s for s in sets), len(alike)) for b in range(256)]
    sample = [kind.index(k) for k in range(len(alike))]
    states, table, at = {first: 0}, [], 0
    order = [first]
    while at < len(order):
        row = []
        for byte in sample:
            after = tuple(step(g, s, byte) for g, s in zip(graphs, order[at]))
            if after not in states:
                states[after] = len(order)
                order.append(after)
            row.append(states[after])
        table.append(row)
        at += 1
    matching = np.array([sum(1 << r for r, s in enumerate(x) if MATCH in s) for x in order])
    return minimise(np.array(table), matching, np.array(kind))


def minimise(table: np.ndarray, matching: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge states that no input tells apart; those without a match come first."""
    block = np.unique(matching, return_inverse=True)[1]
    while True:
        refined = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)[1].ravel()
        if refined.max() == block.max():
            break
        block = refined
    kept = np.unique(block, return_index=True)[1]
    kept = kept[np.lexsort((kept, matching[kept] > 0))]
    number = np.empty(len(kept), int)
    number[block[kept]] = np.arange(len(kept))
    return number[block[table[kept]]][:, kind], matching[kept]


class Scanner:
    """Finds the matches of all ``patterns`` in one pass over a text's bytes."""

    def __init__(self, patterns: list[str]) -> None:
        graphs = [Graph(p) for p in patterns]
        table, matching = determinise(graphs, tuple(() for _ in graphs), search_step)
        self.rows = [tuple(row) for row in table.tolist()]
        self.matching = matching.tolist()
        self.quiet = int((matching == 0).sum())
        # ``minimise`` keeps the lowest state of each block first, so the start has number 0.
        self.reverse = []
        for p in patterns:
            graph = Graph(p, backwards=True)
            back, ends = determinise([graph], (graph.reach([graph.start]),), Graph.step)
            self.reverse.append(([tuple(row) for row in back.tolist()], ends.tolist()))

    def ends(self, data: bytes) -> Iterator[tuple[int, int]]:
        """``rule, end`` of every match, in order of the ends."""
        rows, matching, quiet, state = self.rows, self.matching, self.quiet, 0
        steps = enumerate(data)
        for _, byte in steps:
            state = rows[state][byte]
            if state < quiet:
                continue
            under_way = matching[state]
            for at, byte in steps:
                state = rows[state][byte]
                if over := under_way & ~matching[state]:
                    yield from ((rule, at) for rule in range(over.bit_length()) if over >> rule & 1)
                under_way = matching[state]
                if not under_way:
                    break
            else:
                yield from ((rule, len(data)) for rule in range(under_way.bit_length()) if under_way >> rule & 1)

    def matches(self, data: bytes) -> Iterator[tuple[int, int, int]]:
        """``rule, start, end`` in bytes of every match. The start is found by reading back."""
        last = [0] * len(self.reverse)
        for rule, end in self.ends(data):
            rows, ends = self.reverse[rule]
            state, start = 0, end
            for at in range(end - 1, last[rule] - 1, -1):
                after = rows[state][data[at]]
                if after == state and not ends[state] and all(x == state for x in rows[state]):
                    break
                state = after
                if ends[state]:
                    start = at
            last[rule] = end
            yield rule, start, end
