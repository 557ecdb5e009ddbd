"""Suffix trees of integer sequences, and how long two suffixes agree.

Ukkonen's algorithm builds the tree in one pass over the sequence. A walk through the tree (its Euler tour) visits the
leaves in the order of their suffixes; the shallowest node visited between two leaves is their lowest common ancestor,
and its depth is the length on which the two suffixes agree. A sparse table over the tour answers that in constant time,
for whole arrays of questions at once.
"""

from __future__ import annotations

import numpy as np


class SuffixTree:
    """The suffix tree of ``codes`` (numbers of 1 and above) with 0 as the end mark."""

    def __init__(self, codes: np.ndarray):
        self.n = len(codes)
        self.width = int(codes.max(initial=0)) + 1
        self.depth, self.first_leaf, keys, nodes = _build([*codes.tolist(), 0], self.width)
        self.parents, self.symbols, self.nodes = keys // self.width, keys % self.width, nodes
        self.order, between = self._tour(self.symbols)
        self.rank = np.empty(self.n + 1, dtype=np.int64)
        self.rank[self.order] = np.arange(self.n + 1)
        self.levels = [between]
        while 2 << len(self.levels) - 1 <= len(between):
            half = 1 << len(self.levels) - 1
            self.levels.append(np.minimum(self.levels[-1][:-half], self.levels[-1][half:]))

    def _tour(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of the tour that takes children by ``symbols``, and the least depth between neighbours."""
        n_nodes = len(self.depth)
        # Children lie on a stack, so the last one pushed is visited first.
        by = np.lexsort((-symbols, self.parents))
        children = self.nodes[by].tolist()
        bounds = np.searchsorted(self.parents[by], np.arange(n_nodes + 1)).tolist()
        stack, visited = [0], []
        while stack:
            node = stack.pop()
            visited.append(node)
            first, last = bounds[node], bounds[node + 1]
            if last > first:
                stack += children[first:last]
        visits = np.array(visited)
        parent = np.zeros(n_nodes, dtype=np.int64)
        parent[self.nodes] = self.parents
        suffix = self.first_leaf[visits]
        # The tour passes through a node's parent just before it.
        above = self.depth[parent[visits]]
        leaves = np.flatnonzero(suffix >= 0)
        between = np.minimum.reduceat(above, leaves[:-1] + 1) if len(leaves) > 1 else above[:0]
        return suffix[leaves], between.astype(np.int32)

    def ranks_reversed(self) -> np.ndarray:
        """Ranks of the suffixes when larger symbols come first; the end mark still comes before all."""
        order, _ = self._tour(np.where(self.symbols == 0, 0, self.width - self.symbols))
        ranks = np.empty(self.n + 1, dtype=np.int64)
        ranks[order] = np.arange(self.n + 1)
        return ranks

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """On how many symbols the suffixes at ``a`` and at ``b`` agree (``a`` and ``b`` differ everywhere)."""
        low, high = np.sort([self.rank[a], self.rank[b]], axis=0)
        level = np.frexp((high - low).astype(float))[1] - 1
        out = np.zeros(len(low), dtype=np.int64)
        for k, table in enumerate(self.levels):
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
        return out


def _build(text: list[int], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Depth of each node, its suffix (-1: no leaf), and each edge as ``parent * width + first symbol`` and child."""
    n = len(text)
    starts, ends, depths, links, suffixes = [0], [0], [0], [0], [-1]
    edges: dict[int, int] = {}
    # The active point: ``length`` symbols below ``node``, on the edge that begins like ``text[edge:]``.
    node = edge = length = waiting = suffix = 0
    for i, symbol in enumerate(text):
        waiting += 1
        unlinked = 0
        while waiting:
            if not length:
                edge = i
            key = node * width + text[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(starts)
                above = node
            else:
                begin = starts[child]
                span = ends[child] - begin
                if length >= span:
                    edge += span
                    length -= span
                    node = child
                    continue
                if text[begin + length] == symbol:
                    length += 1
                    if unlinked:
                        links[unlinked] = node
                    break
                above = len(starts)
                edges[key] = above
                starts.append(begin)
                ends.append(begin + length)
                depths.append(waiting - 1)
                links.append(0)
                suffixes.append(-1)
                starts[child] = begin + length
                edges[above * width + text[begin + length]] = child
                edges[above * width + symbol] = len(starts)
            starts.append(i)
            ends.append(n)
            depths.append(n - suffix)
            links.append(0)
            suffixes.append(suffix)
            suffix += 1
            if unlinked:
                links[unlinked] = above
            unlinked = above
            waiting -= 1
            if node:
                node = links[node]
            elif length:
                length -= 1
                edge = i - waiting + 1
    keys = np.fromiter(edges.keys(), dtype=np.int64, count=len(edges))
    nodes = np.fromiter(edges.values(), dtype=np.int64, count=len(edges))
    return np.array(depths), np.array(suffixes), keys, nodes
