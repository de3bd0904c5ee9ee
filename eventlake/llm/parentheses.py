"""A forest as balanced parentheses: subtrees by matching, leaves by rank."""

from __future__ import annotations

import numpy as np

BLOCK = 32


class Parentheses:
    """The forest whose nodes open with +1 and close with -1 in ``steps``, numbered as they open.

    The excess is the number of open nodes. Its smallest value in every block,
    and in twice as many blocks on each level above, leads to where a node closes.
    """

    def __init__(self, steps: np.ndarray):
        self.opens = np.flatnonzero(steps > 0)
        excess = np.cumsum(steps)
        padded = np.full(BLOCK << max(0, int(-(-len(steps) // BLOCK) - 1).bit_length()), -1, np.int64)
        padded[: len(excess)] = excess
        self.excess = padded
        self.lowest = [padded.reshape(-1, BLOCK).min(axis=1)]
        while len(self.lowest[-1]) > 1:
            self.lowest.append(self.lowest[-1].reshape(-1, 2).min(axis=1))
        leaf = np.zeros(len(steps) + 1, np.int64)
        leaf[1:-1] = (steps[:-1] > 0) & (steps[1:] < 0)
        self.leaf_rank = np.cumsum(leaf)
        self.closes = self._find_close(self.opens)

    def _scan(self, places: np.ndarray, below: np.ndarray) -> np.ndarray:
        """The first place of the block from ``places`` on with an excess less than ``below``, or -1."""
        out = np.full(len(places), -1)
        alive, at = np.arange(len(places)), places
        while len(alive):
            low = self.excess[at] < below[alive]
            out[alive[low]] = at[low]
            going = ~low & ((at + 1) % BLOCK > 0)
            alive, at = alive[going], at[going] + 1
        return out

    def _find_close(self, places: np.ndarray) -> np.ndarray:
        below = self.excess[places]
        out = self._scan(places, below)
        far = np.flatnonzero(out < 0)
        block, below = places[far] // BLOCK, below[far]
        found = np.full(len(far), -1)
        for level, lowest in enumerate(self.lowest[:-1]):
            right = np.flatnonzero((found < 0) & (block % 2 == 0))
            right = right[lowest[block[right] + 1] < below[right]]
            found[right] = level
            block[right] += 1
            block[found < 0] //= 2
        for level in range(len(self.lowest) - 2, 0, -1):
            down = np.flatnonzero(found >= level)
            left = 2 * block[down]
            block[down] = left + (self.lowest[level - 1][left] >= below[down])
        out[far] = self._scan(block * BLOCK, below)
        return out

    def sizes(self) -> np.ndarray:
        """The number of nodes in every node's subtree."""
        return (self.closes - self.opens + 1) // 2

    def leaves(self) -> np.ndarray:
        """The number of childless nodes in every node's subtree."""
        return self.leaf_rank[self.closes] - self.leaf_rank[self.opens]

    def parents(self) -> np.ndarray:
        """Every node's parent, -1 for the roots: the last node before it that is one level up."""
        depth = self.excess[self.opens]
        nodes = np.arange(len(depth))
        order = np.lexsort((nodes, depth))
        keys = depth * len(depth) + nodes
        above = np.searchsorted(keys[order], keys - len(depth)) - 1
        return np.where(depth > 1, order[above], -1)
