"""Cheapest repairs of many turn sequences at once, over a grammar that they share.

A conversation is a string with one symbol for each turn: who speaks, and what is wrong with the turn. Re-Pair
replaces the most frequent pair of neighbouring symbols by a new one until no pair is left twice, so whatever
conversations have in common becomes a rule of one grammar. Each symbol has a transfer matrix: for each pair of states of the
dialogue (before and after it), the cheapest edits and their record, the audit. A rule's matrix is the min-plus product
of the two it stands for, computed once and used by every conversation with that rule. Audits are ropes: trees that share
their parts and compare in logarithmic time through hashes.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

import numpy as np

ROLES = "sua-"  # system, user, assistant, anything else
FAULTS = "okay blank duplicate truncated".split()
# States of a dialogue: nothing said, system has spoken, user has spoken, assistant has spoken.
START, SYSTEM, USER, ASSISTANT = range(4)
FINAL = (START, ASSISTANT)
KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
TRUNCATED_COST = 3
STEPS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
_BASE, _PRIME = 0x5DEECE66D, (1 << 61) - 1


class Rope:
    """An immutable string as a tree; equal strings have equal lengths and hashes."""

    __slots__ = ("hash", "left", "power", "right", "size", "text")

    def __init__(self, text: str = "", left: Rope | None = None, right: Rope | None = None):
        self.text, self.left, self.right = text, left, right
        if left is None:
            self.size, self.power, self.hash = len(text), pow(_BASE, len(text), _PRIME), 0
            for c in text:
                self.hash = (self.hash * _BASE + ord(c)) % _PRIME
        else:
            self.size, self.power = left.size + right.size, left.power * right.power % _PRIME
            self.hash = (left.hash * right.power + right.hash) % _PRIME

    def __add__(self, other: Rope) -> Rope:
        if not self.size or not other.size:
            return self if self.size else other
        return Rope("", self, other)

    def __str__(self) -> str:
        parts, waiting = [], [self]
        while waiting:
            rope = waiting.pop()
            if rope.left is None:
                parts.append(rope.text)
            else:
                waiting += (rope.right, rope.left)
        return "".join(parts)

    def __lt__(self, other: Rope) -> bool:
        mine, others = [self], [other]
        while mine and others:
            a, b = mine.pop(), others.pop()
            if a is b or (a.size == b.size and a.hash == b.hash):
                continue
            if a.left is not None and (a.size >= b.size or b.left is None):
                mine += (a.right, a.left)
                others.append(b)
            elif b.left is not None:
                others += (b.right, b.left)
                mine.append(a)
            else:
                n = min(a.size, b.size)
                if a.text[:n] != b.text[:n]:
                    return a.text < b.text
                if a.size > n:
                    mine.append(Rope(a.text[n:]))
                if b.size > n:
                    others.append(Rope(b.text[n:]))
        return bool(others)


# A matrix maps (state before, state after) to the cost and audit of the best way; impossible pairs are missing.
Matrix = dict[tuple[int, int], tuple[int, Rope]]


def product(first: Matrix, second: Matrix) -> Matrix:
    """Do ``first``, then ``second``: the cheapest way through any state between, ties to the smallest audit."""
    ways: dict[tuple[int, int], list[tuple[int, int, int]]] = {}
    for i, j in first:
        for k in range(4):
            if (j, k) in second:
                ways.setdefault((i, k), []).append((first[i, j][0] + second[j, k][0], j, k))
    out = {}
    for (i, k), options in ways.items():
        least = min(options)[0]
        audits = [first[i, j][1] + second[j, k][1] for cost, j, _ in options if cost == least]
        out[i, k] = least, min(audits)
    return out


def _insertions() -> Matrix:
    """Any number of inserted turns; more than two only repeat a state."""
    one = {(i, j): (COSTS[INSERT], Rope(INSERT)) for (i, role), j in STEPS.items() if role != "s"}
    found = {(i, i): (0, Rope()) for i in range(4)}
    for way in (one, product(one, one)):
        found = {**way, **found}
    return found


INSERTIONS = _insertions()


@functools.cache
def turn_matrix(role: str, fault: str) -> Matrix:
    """Insertions, then what may happen to one turn. Blank and duplicate turns have to go."""
    options = [(i, i, COSTS[DELETE], DELETE) for i in range(4)]
    if fault in ("okay", "truncated"):
        more = TRUNCATED_COST if fault == "truncated" else 0
        for (i, spoken), j in STEPS.items():
            if spoken == role:
                options.append((i, j, COSTS[KEEP] + more, KEEP))
            elif spoken != "s":
                options.append((i, j, COSTS[REROLE] + more, REROLE))
    return product(INSERTIONS, {(i, j): (cost, Rope(edit)) for i, j, cost, edit in options})


def re_pair(sequences: list[np.ndarray], symbols: int) -> tuple[list[tuple[int, int]], list[np.ndarray]]:
    """Compress ``sequences`` of numbers below ``symbols``: the rules (rule ``r`` is written ``symbols + r``) and what is left.

    Each round takes the most frequent pairs that have no symbol in common, which cannot get in each other's way.
    """
    ends = np.cumsum([len(s) + 1 for s in sequences])
    text = np.full(int(ends[-1]) if len(ends) else 0, -1, dtype=np.int64)
    for end, s in zip(ends, sequences):
        text[end - 1 - len(s) : end - 1] = s
    rules: list[tuple[int, int]] = []
    while len(text) > 1:
        size = symbols + len(rules)
        inner = np.flatnonzero((text[:-1] >= 0) & (text[1:] >= 0))
        pairs, counts = np.unique(text[inner] * size + text[inner + 1], return_counts=True)
        taken, new = set(), {}
        for k in np.argsort(-counts, kind="stable")[: int((counts > 1).sum())].tolist():
            a, b = divmod(int(pairs[k]), size)
            if a not in taken and b not in taken:
                taken |= {a, b}
                new[a, b] = len(new)
        if not new:
            break
        partner, name = np.full(size, -2, dtype=np.int64), np.zeros(size, dtype=np.int64)
        for (a, b), k in new.items():
            partner[a], name[a] = b, size + k
        hits = inner[partner[text[inner]] == text[inner + 1]]
        # In a run of one symbol every other position begins a pair.
        alike = text[hits] == text[hits + 1]
        fresh = np.ones(len(hits), dtype=bool)
        fresh[1:] = ~(alike[1:] & (hits[1:] == hits[:-1] + 1))
        first = np.maximum.accumulate(np.where(fresh, np.arange(len(hits)), 0))
        hits = hits[(np.arange(len(hits)) - first) % 2 == 0]
        text[hits] = name[text[hits]]
        text = np.delete(text, hits + 1)
        rules += new
    return rules, np.split(text, np.flatnonzero(text < 0) + 1)[: len(sequences)]


def repairs(conversations: Iterable[str]) -> dict[str, tuple[int, str]]:
    """Cost and audit of the cheapest repair of each distinct conversation, a string of ``turn_symbol`` letters."""
    distinct = sorted(set(conversations))
    rules, rest = re_pair([np.frombuffer(c.encode(), dtype=np.uint8) - ord("A") for c in distinct], len(ROLES) * len(FAULTS))
    matrices = [turn_matrix(role, fault) for role in ROLES for fault in FAULTS]
    for a, b in rules:
        matrices.append(product(matrices[a], matrices[b]))
    out = {}
    for conversation, symbols in zip(distinct, rest):
        parts = [*(matrices[s] for s in symbols.tolist() if s >= 0), INSERTIONS]
        while len(parts) > 1:
            parts = [product(*parts[i : i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        cost, audit = min(parts[0][START, end] for end in FINAL if (START, end) in parts[0])
        out[conversation] = cost, str(audit)
    return out


def turn_symbol(role: int, fault: int) -> str:
    """The letter for a turn with the ``role``-th of ``ROLES`` and the ``fault``-th of ``FAULTS``."""
    return chr(ord("A") + len(FAULTS) * role + fault)
