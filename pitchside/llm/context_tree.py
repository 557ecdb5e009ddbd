"""Context-tree weighting over bytes, trained from counts of byte sequences.

A byte is coded as eight binary decisions. For each decision and each number of preceding bytes (0 to ``DEPTH``) there
is a node with a Krichevsky-Trofimov estimate; the weighting mixes the estimates of all depths by how well each would
have coded the training text. A context that training never met ends the path at its longest known suffix.
"""

from __future__ import annotations

import numpy as np

# Seven preceding bytes and the byte itself fill a 64-bit number.
DEPTH = 7
# Contexts of this many bytes split the tree into parts that are computed apart.
SPLIT = 2
END = 0xFF  # ends a text; never occurs in UTF-8
_HALF = np.log(0.5)


def sequences(data: np.ndarray) -> np.ndarray:
    """Each byte with its ``DEPTH`` predecessors as one number: the nearest predecessor first, the byte itself last.

    ``data`` is texts joined by ``END`` bytes; the first byte of a text sees only those before it, so ``data`` must
    start with ``DEPTH`` bytes that are not coded, and texts must be set apart by as many.
    """
    n = len(data) - DEPTH
    wide = data.astype(np.uint64)
    packed = np.zeros(n, dtype=np.uint64)
    for back in range(1, DEPTH + 1):
        packed = (packed << np.uint64(8)) | wide[DEPTH - back : DEPTH - back + n]
    return (packed << np.uint64(8)) | wide[DEPTH:]


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log(Gamma(n + 1/2) / Gamma(1/2)) for whole numbers."""
    x = n + 0.5
    shifted = x + 6
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + 1 / (12 * shifted) - 1 / (360 * shifted**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)) - 0.5 * np.log(np.pi)


def _log_factorial(n: np.ndarray) -> np.ndarray:
    shifted = n + 7.0
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.5 * np.log(2 * np.pi) + 1 / (12 * shifted) - 1 / (360 * shifted**3)
    return series - np.log((n + 1.0) * (n + 2) * (n + 3) * (n + 4) * (n + 5) * (n + 6))


def log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability of a sequence with these counts under the Krichevsky-Trofimov estimator."""
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - _log_factorial(zeros + ones)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, dtype=int)
    return keys[first], *(np.add.reduceat(v[order], first) if len(first) else v for v in values)


def decisions(packed: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The deepest nodes: context and decision in one number, with the counts of zeros and ones."""
    context, byte = packed & ~np.uint64(0xFF), packed & np.uint64(0xFF)
    keys, zeros, ones = [], [], []
    for bit in range(8):
        node, zero, one = _summed(
            context | np.uint64(1 << bit) | (byte >> np.uint64(8 - bit)),
            *(np.where(((byte >> np.uint64(7 - bit)) & np.uint64(1)) == side, counts, 0) for side in (0, 1)),
        )
        keys.append(node)
        zeros.append(zero)
        ones.append(one)
    return _summed(np.concatenate(keys), np.concatenate(zeros), np.concatenate(ones))


def parent(keys: np.ndarray) -> np.ndarray:
    """The node of the same decision with one preceding byte less."""
    return (keys >> np.uint64(16) << np.uint64(8)) | (keys & np.uint64(0xFF))


class Level:
    """All nodes of one depth: sorted keys, counts and the log probability of their training bits."""

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, children: np.ndarray | None = None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        estimate = log_estimate(zeros, ones)
        self.weighted = estimate if children is None else np.logaddexp(_HALF + estimate, _HALF + children)
        # The weight of stopping here rather than looking further back.
        self.stop = np.ones(len(keys)) if children is None else np.exp(_HALF + estimate - self.weighted)

    def shorter(self) -> Level:
        return Level(*_summed(parent(self.keys), self.zeros, self.ones, self.weighted))

    def predict(self, known: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Probability of a one, and what deeper nodes build on, from the parents' mixed part and left weight."""
        one = (self.ones + 0.5) / (self.zeros + self.ones + 1.0)
        return known + left * one, known + left * self.stop * one, left * (1 - self.stop)


def levels_between(deepest: Level, depth: int, top: int) -> list[Level]:
    """``deepest`` (of ``depth`` bytes) and all shorter levels down to ``top`` bytes, the shortest first."""
    levels = [deepest]
    for _ in range(depth - top):
        levels.append(levels[-1].shorter())
    return levels[::-1]


def predictions(
    levels: list[Level], known: np.ndarray, left: np.ndarray
) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray, np.ndarray]:
    """For each level its keys and probabilities, without nodes that predict as their parent does.

    ``known`` and ``left`` belong to the first level. Also returns them for what follows the last level.
    """
    tables = []
    for i, level in enumerate(levels):
        probability, known, left = level.predict(known, left)
        if i == 0:
            new = np.ones(len(level.keys), dtype=bool)
        else:
            # A context that always had the same longer form has equal counts there, and equal predictions.
            above = levels[i - 1]
            at = np.searchsorted(above.keys, parent(level.keys))
            new = above.zeros[at] + above.ones[at] != level.zeros + level.ones
        tables.append((level.keys[new], probability[new].astype(np.float32)))
        if i + 1 < len(levels):
            at = np.searchsorted(level.keys, parent(levels[i + 1].keys))
            known, left = known[at], left[at]
    return tables, known, left


def code_lengths(packed: np.ndarray, tables: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Natural log probability of each of the sorted sequences; ``tables`` hold depths 0 to ``DEPTH``."""
    byte = packed & np.uint64(0xFF)
    total = np.zeros(len(packed))
    for bit in range(8):
        decision = np.uint64(1 << bit) | (byte >> np.uint64(8 - bit))
        one = np.full(len(packed), 0.5)
        open_ = np.arange(len(packed))
        for depth in range(DEPTH, -1, -1):
            keys, probability = tables[depth]
            if not len(keys) or not len(open_):
                continue
            context = packed[open_] >> np.uint64(8 * (DEPTH + 1 - depth)) << np.uint64(8)
            node = context | decision[open_]
            at = np.minimum(np.searchsorted(keys, node), len(keys) - 1)
            hit = keys[at] == node
            one[open_[hit]] = probability[at[hit]]
            open_ = open_[~hit]
        taken = (byte >> np.uint64(7 - bit)) & np.uint64(1)
        total += np.log(np.where(taken == 1, one, 1 - one))
    return total
