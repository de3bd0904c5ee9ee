"""Longest common extensions of a sequence's suffixes, from its suffix tree."""

from __future__ import annotations

import numpy as np


def _tree(symbols: list[int], alphabet: int) -> tuple[dict[int, int], list[int], list[int]]:
    """Ukkonen's tree of ``symbols``, whose last one occurs nowhere else.

    Gives the edges as a node's number times ``alphabet`` plus the edge's first
    symbol, each with the node it leads to, and where every node's edge label
    begins and ends in ``symbols``.
    """
    n = len(symbols)
    edges: dict[int, int] = {}
    begin, end, link = [0], [0], [0]
    node = edge = depth = waiting = 0  # the active point, and the suffixes still to be added
    for i, symbol in enumerate(symbols):
        waiting += 1
        fresh = 0  # an inner node of this step that lacks its link
        while waiting:
            if not depth:
                edge = i
            key = node * alphabet + symbols[edge]
            child = edges.get(key)
            if child is None:
                edges[key] = len(begin)
                begin.append(i)
                end.append(n)
                link.append(0)
                link[fresh] = node if fresh else 0
                fresh = 0
            else:
                size = end[child] - begin[child]
                if depth >= size:
                    node, edge, depth = child, edge + size, depth - size
                    continue
                start = begin[child]
                if symbols[start + depth] == symbol:
                    link[fresh] = node if fresh else 0
                    depth += 1
                    break
                inner = len(begin)
                begin += start, i
                end += start + depth, n
                link += 0, 0
                begin[child] = start + depth
                edges[key] = inner
                edges[inner * alphabet + symbol] = inner + 1
                edges[inner * alphabet + symbols[start + depth]] = child
                link[fresh] = inner if fresh else 0
                fresh = inner
            waiting -= 1
            if node:
                node = link[node]
            elif depth:
                depth, edge = depth - 1, i - waiting + 1
    return edges, begin, end


class Extensions:
    """How many symbols the suffixes at any two places of ``codes`` have in common.

    ``codes`` are numbers from 1 to ``largest``. A tour of the tree visits the
    suffixes in order; the highest node between two of them is their lowest
    common ancestor, and a table of minima over powers of two finds it in
    constant time. ``rank`` is each suffix's place in the order, the empty one
    at the end included.
    """

    def __init__(self, codes: np.ndarray, largest: int):
        n = len(codes) + 1
        edges, begin, end = _tree([*codes.tolist(), 0], largest + 1)
        keys = np.fromiter(edges.keys(), np.int64, len(edges))
        children = np.fromiter(edges.values(), np.int64, len(edges))
        del edges
        order = np.argsort(keys)
        parents, children = keys[order] // (largest + 1), children[order].tolist()
        bounds = np.searchsorted(parents, np.arange(len(begin) + 1)).tolist()
        length = [b - a for a, b in zip(begin, end)]
        # The tour: a node's depth is known when its parent has been left, and a
        # child after the first is reached through the parent.
        suffixes, shared = [], []
        stack, highest = [(0, 0, 0)], 0
        while stack:
            node, above, through = stack.pop()
            highest = min(highest, through)
            first, last = bounds[node], bounds[node + 1]
            depth = above + length[node]
            if first == last:
                suffixes.append(n - depth)
                shared.append(highest)
                highest = n
                continue
            stack += [(children[k], depth, depth) for k in range(last - 1, first, -1)]
            stack.append((children[first], depth, n))
        self.rank = np.empty(n, np.int64)
        self.rank[suffixes] = np.arange(n)
        self.minima = [np.array(shared, np.int32)]
        width = 1
        while 2 * width <= n:
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-width], last[width:]))
            width *= 2

    def of(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For different places ``a`` and ``b``, the length of what both suffixes begin with."""
        a, b = self.rank[a], self.rank[b]
        low, high = np.minimum(a, b) + 1, np.maximum(a, b) + 1
        level = np.log2(high - low).astype(np.int64)
        out = np.empty(len(a), np.int64)
        for k in np.unique(level).tolist():
            at = np.flatnonzero(level == k)
            out[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return out
