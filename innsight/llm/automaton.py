"""One deterministic automaton for many patterns, over bytes.

Patterns are regular expressions of ASCII characters, classes, groups,
alternatives and repeats.  Subset construction turns them into one automaton,
minimisation merges states that behave alike, and the result is one row of 256
transitions for each state.
"""

from __future__ import annotations

import re
from re import _constants as ops
from re import _parser

import numpy as np


class _Builder:
    """States with free moves and moves on a set of bytes."""

    def __init__(self, reverse: bool):
        self.reverse, self.free, self.moves = reverse, [], []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, parsed, start: int, fold: bool = False) -> int:
        """Append the items of a parsed pattern behind ``start``; the state reached."""
        for op, arg in reversed(list(parsed)) if self.reverse else parsed:
            start = self._item(op, arg, start, fold)
        return start

    def _item(self, op, arg, start: int, fold: bool) -> int:
        if op is ops.SUBPATTERN:
            return self.add(arg[3], start, fold or bool(arg[1] & re.IGNORECASE))
        if op is ops.BRANCH:
            end = self.state()
            for choice in arg[1]:
                self.free[self.add(choice, start, fold)].append(end)
            return end
        if op is ops.MAX_REPEAT:
            least, most, part = arg
            for _ in range(least):
                start = self.add(part, start, fold)
            if most is ops.MAXREPEAT:
                loop = self.state()
                self.free[start].append(loop)
                self.free[self.add(part, loop, fold)].append(loop)
                return loop
            end = self.state()
            self.free[start].append(end)
            for _ in range(most - least):
                start = self.add(part, start, fold)
                self.free[start].append(end)
            return end
        wanted = self._bytes(op, arg)
        if fold:
            wanted |= {ord(chr(b).swapcase()) for b in wanted}
        end = self.state()
        self.moves[start].append((frozenset(wanted), end))
        return end

    def _bytes(self, op, arg) -> set[int]:
        if op is ops.LITERAL and arg < 128:
            return {arg}
        if op is ops.RANGE and arg[1] < 128:
            return set(range(arg[0], arg[1] + 1))
        if op is ops.IN and arg[0][0] is not ops.NEGATE:
            return set().union(*(self._bytes(*x) for x in arg))
        raise ValueError(f"not an ASCII pattern: {op} {arg}")


def compile_patterns(patterns: list[str], reverse: bool = False, anywhere: bool = False
                     ) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """(transitions, accepts): row s of ``transitions`` has the next state for
    each byte, ``accepts[s]`` the numbers of the patterns that end in state s.

    State 0 is the start.  ``reverse`` reads the patterns from their end;
    ``anywhere`` lets matches start at every byte."""
    nfa = _Builder(reverse)
    root = nfa.state()
    ends = {nfa.add(_parser.parse(p), root_of(nfa, root)): k for k, p in enumerate(patterns)}

    def closed(states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for s in nfa.free[todo.pop()]:
                if s not in seen:
                    seen.add(s)
                    todo.append(s)
        return frozenset(seen)

    # Bytes that no pattern tells apart share a column.
    sets = list({wanted for moves in nfa.moves for wanted, _ in moves})
    alike = {}
    for byte in range(256):
        alike.setdefault(tuple(byte in wanted for wanted in sets), []).append(byte)
    first = [same[0] for same in alike.values()]
    start = closed({root})
    known, order, table = {start: 0}, [start], []
    for states in order:
        row = []
        for byte in first:
            after = {end for s in states for wanted, end in nfa.moves[s] if byte in wanted}
            following = closed(after | {root} if anywhere else after)
            if following not in known:
                known[following] = len(order)
                order.append(following)
            row.append(known[following])
        table.append(row)
    accepts = [tuple(sorted(ends[s] for s in states if s in ends)) for states in order]
    table, accepts = _minimised(np.array(table), accepts)
    transitions = np.zeros((len(table), 256), np.int32)
    for column, same in enumerate(alike.values()):
        transitions[:, same] = table[:, [column]]
    return transitions, accepts


def root_of(nfa: _Builder, root: int) -> int:
    """A fresh first state for one pattern, reached freely from the root."""
    nfa.free[root].append(own := nfa.state())
    return own


def _minimised(table: np.ndarray, accepts: list[tuple[int, ...]]) -> tuple[np.ndarray, list[tuple[int, ...]]]:
    """Merge states until those left differ in what they accept or lead to."""
    names = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
    kind = np.array([names[a] for a in accepts])
    while True:
        seen: dict[tuple, int] = {}
        finer = np.array([seen.setdefault(tuple(row), len(seen)) for row in np.column_stack([kind, kind[table]]).tolist()])
        if len(seen) == kind.max() + 1:
            break
        kind = finer
    # ``finer`` numbers the classes in order of their first state, so state 0 stays first.
    _, at = np.unique(finer, return_index=True)
    return finer[table[at]], [accepts[i] for i in at]


def linked(transitions: np.ndarray, accepts: list[tuple[int, ...]]) -> list:
    """The start state as a list: item b is the state after byte b, a list of the
    same kind; item 256 is what the state accepts, item 257 whether it can't be
    left and accepts nothing."""
    states: list[list] = [[] for _ in accepts]
    for i, (row, accepted) in enumerate(zip(transitions.tolist(), accepts)):
        states[i] += [*(states[s] for s in row), accepted, not accepted and set(row) == {i}]
    return states[0]
