"""Deterministic automata over bytes for a set of regular expressions.

Expressions may use literals, escapes, classes, groups, ``|``, ``?``, ``*``,
``+`` and ``{m}``, ``{m,}``, ``{m,n}``. They become one nondeterministic
automaton, then by subset construction and minimisation one array of
transitions, so a scan takes one step per byte however many rules there are.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

_TOKEN = re.compile(rb"\\x[0-9a-fA-F]{2}|\\.|\[(?:\\.|[^\\\]])+\]|\{\d+(?:,\d*)?\}|.", re.S)


def _byte(token: bytes) -> int:
    if token.startswith(b"\\x"):
        return int(token[2:], 16)
    return {b"\\n": 10, b"\\r": 13, b"\\t": 9}.get(token, token[-1])


def _byte_set(token: bytes) -> frozenset[int]:
    if token == b".":
        return frozenset(range(256)) - {10}
    if not token.startswith(b"[") or len(token) < 2:
        return frozenset([_byte(token)])
    inner = token[1:-1]
    negated = inner.startswith(b"^")
    parts = re.findall(rb"\\x[0-9a-fA-F]{2}|\\.|.", inner[negated:], re.S)
    found: set[int] = set()
    while parts:
        low = _byte(parts.pop(0))
        if len(parts) > 1 and parts[0] == b"-":
            found.update(range(low, _byte(parts[1]) + 1))
            parts = parts[2:]
        else:
            found.add(low)
    return frozenset(range(256)) - found if negated else frozenset(found)


class _Network:
    """States with free moves and moves on byte sets, grown one expression at a time."""

    def __init__(self, any_case: bool = False):
        self.free: list[set[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.any_case = any_case

    def state(self) -> int:
        self.free.append(set())
        self.moves.append([])
        return len(self.free) - 1

    def choice(self, tokens: list[bytes], at: int, start: int) -> tuple[int, int]:
        """Add alternatives from ``tokens[at]`` on; returns where they stop and their end state."""
        end = self.state()
        while True:
            here = start
            while at < len(tokens) and tokens[at] not in (b"|", b")"):
                at, here = self.repeated(tokens, at, here)
            self.free[here].add(end)
            if at == len(tokens) or tokens[at] == b")":
                return at, end
            at += 1

    def single(self, tokens: list[bytes], at: int, start: int) -> tuple[int, int]:
        if tokens[at] == b"(":
            stop, end = self.choice(tokens, at + 1, start)
            return stop + 1, end
        letters = _byte_set(tokens[at])
        if self.any_case:
            letters |= {x ^ 32 for x in letters if 65 <= x & ~32 <= 90}
        end = self.state()
        self.moves[start].append((letters, end))
        return at + 1, end

    def repeated(self, tokens: list[bytes], at: int, start: int) -> tuple[int, int]:
        first = self.state()
        self.free[start].add(first)
        after, end = self.single(tokens, at, first)
        sign = tokens[after] if after < len(tokens) else b""
        if sign in (b"?", b"*", b"+"):
            least, most = {b"?": (0, 1), b"*": (0, None), b"+": (1, None)}[sign]
        elif sign.startswith(b"{") and len(sign) > 1:
            low, comma, high = sign[1:-1].partition(b",")
            least, most = int(low), (int(high) if high else None) if comma else int(low)
        else:
            return after, end
        done = self.state()
        if least == 0:
            self.free[first].add(done)
        for n in range(2, max(least, most or 1) + 1):
            if n > least:
                self.free[end].add(done)
            first = self.state()
            self.free[end].add(first)
            _, end = self.single(tokens, at, first)
        if most is None:
            self.free[end].add(first)
        self.free[end].add(done)
        return after + 1, done


@dataclass
class Automaton:
    """``table[state, kind[byte]]`` is the next state. State 0 is where a scan starts.

    ``accepts`` has a bit for each expression that ends in a state, ``alive`` for
    each that still can.
    """

    kind: np.ndarray
    table: np.ndarray
    accepts: np.ndarray
    alive: np.ndarray

    def breaks(self, rest: int) -> np.ndarray:
        """Which bytes lead to state ``rest`` from every state that accepts nothing yet."""
        return (self.table[self.accepts == 0] == rest).all(axis=0)[self.kind]


def compile_expressions(expressions: Iterable[tuple[str, bool]], anywhere: bool) -> Automaton:
    """One minimal automaton for (expression, any case?) pairs.

    With ``anywhere`` it looks for matches beginning at any byte and stays in the
    state in which it first found one; otherwise matches begin at the first byte.
    """
    net, ends = _Network(), []
    root = net.state()
    for text, any_case in expressions:
        net.any_case = any_case
        tokens = _TOKEN.findall(text.encode())
        stop, end = net.choice(tokens, 0, root_of := net.state())
        if stop != len(tokens):
            raise ValueError(f"unbalanced expression: {text}")
        net.free[root].add(root_of)
        ends.append(end)

    bits = {end: 1 << i for i, end in enumerate(ends)}

    def closed(state: int) -> frozenset[int]:
        """Where free moves lead from ``state``, as far as it matters."""
        seen, todo = {state}, [state]
        while todo:
            for x in net.free[todo.pop()] - seen:
                seen.add(x)
                todo.append(x)
        return frozenset(s for s in seen if net.moves[s] or s in bits)

    closures = [closed(s) for s in range(len(net.free))]
    letters = list({letters for moves in net.moves for letters, _ in moves})
    marks = np.array([[b in x for x in letters] for b in range(256)])
    _, example, kind = np.unique(marks, axis=0, return_index=True, return_inverse=True)
    kind = kind.reshape(-1)
    targets = [
        [frozenset().union(*(closures[t] for x, t in moves if byte in x)) for byte in example.tolist()]
        for moves in net.moves
    ]

    start = closures[root]
    found = frozenset(bits)  # stands for every accepting set when matches may begin anywhere
    numbers, order, rows = {start: 0}, [start], []
    for states in order:
        row = []
        for byte in range(len(example)):
            if anywhere and states == found:
                after = found
            else:
                after = frozenset().union(*(targets[s][byte] for s in states), start if anywhere else ())
                if anywhere and not found.isdisjoint(after):
                    after = found
            if after not in numbers:
                numbers[after] = len(order)
                order.append(after)
            row.append(numbers[after])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum(bits.get(s, 0) for s in states) for states in order])

    groups = np.unique(accepts > 0 if anywhere else accepts, return_inverse=True)[1].reshape(-1)
    while True:
        finer = np.unique(np.column_stack([groups, groups[table]]), axis=0, return_inverse=True)[1].reshape(-1)
        if finer.max() == groups.max():
            break
        groups = finer
    # The start's group becomes state 0.
    groups = np.where(groups == groups[0], 0, np.where(groups == 0, groups[0], groups))
    _, member = np.unique(groups, return_index=True)
    table, accepts = groups[table[member]], accepts[member]
    alive = accepts.copy()
    while True:
        more = alive | np.bitwise_or.reduce(alive[table], axis=1)
        if (more == alive).all():
            return Automaton(kind, table.astype(np.int32), accepts, alive)
        alive = more
