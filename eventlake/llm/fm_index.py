"""A full-text index of integer sequences: Burrows-Wheeler transform, wavelet ranks, sampled positions."""

from __future__ import annotations

import numpy as np

SAMPLE_STEP = 8


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Starts of the suffixes of ``codes`` in order; every 0 ends a sequence and differs from every other 0.

    Prefix doubling: ranks by the first 2^k symbols give those by 2^(k+1).
    """
    n = len(codes)
    ends = np.flatnonzero(codes == 0)
    rank = codes.astype(np.int64) + len(ends)
    rank[ends] = np.arange(len(ends))
    step = 1
    while True:
        after = np.zeros(n, np.int64)
        after[: max(0, n - step)] = rank[step:] + 1
        key = rank * (int(rank.max(initial=0)) + int(after.max(initial=0)) + 2) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        changes = np.concatenate(([0], np.cumsum(ordered[1:] != ordered[:-1])))
        rank = np.empty(n, np.int64)
        rank[order] = changes
        if n == 0 or changes[-1] == n - 1:
            return order
        step *= 2


class WaveletRanks:
    """How often a symbol occurs before a place, for many symbols and places at once."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.levels = []
        for bit in reversed(range(max(1, int(largest).bit_length()))):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(symbols) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            self.levels.append((bit, before, len(symbols) - int(before[-1])))
            symbols = np.concatenate((symbols[~ones], symbols[ones]))

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            place = np.where(one, zeros + before[place], place - before[place])
        return place - start


class FMIndex:
    """Finds phrases in sequences of symbols 1..``largest``, each ended by a 0."""

    def __init__(self, codes: np.ndarray, largest: int):
        order = suffix_array(codes)
        self.transform = codes[order - 1].astype(np.int64)  # the last code is a 0, so is what precedes the first
        self.ranks = WaveletRanks(self.transform, largest)
        self.first = np.concatenate(([0], np.cumsum(np.bincount(codes, minlength=largest + 1))))
        # Walks back from an occurrence end at a sampled position; each sequence's start is one.
        self.sampled = (order % SAMPLE_STEP == 0) | (self.transform == 0)
        self.positions = np.where(self.sampled, order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First row and end row of each phrase (a row of ``phrases``), matched from its last symbol backwards."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), len(self.transform))
        alive = np.arange(len(phrases))
        for symbols in phrases.T[::-1]:
            s = symbols[alive]
            low[alive] = self.first[s] + self.ranks.rank(s, low[alive])
            high[alive] = self.first[s] + self.ranks.rank(s, high[alive])
            alive = alive[low[alive] < high[alive]]
        found = np.zeros(len(phrases), bool)
        found[alive] = True
        return np.where(found, low, 0), np.where(found, high, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The positions in ``codes`` of the suffixes in ``rows``."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        while len(far := np.flatnonzero(~self.sampled[rows])):
            s = self.transform[rows[far]]
            rows[far] = self.first[s] + self.ranks.rank(s, rows[far])
            steps[far] += 1
        return self.positions[rows] + steps


def long_prefixes(transform: np.ndarray, least: int) -> np.ndarray:
    """Whether each row's suffix shares ``least`` or more symbols with that of the row before it.

    Derives the lengths of common prefixes by increasing value, breadth first,
    from the transform alone. Rows that part at length n split the intervals
    of suffixes with n equal symbols; extending every interval backward by each
    symbol before it shows which rows part at n + 1. It stops at ``least``:
    rows that nothing has parted by then share at least as much. Suffixes that
    start with a 0 share nothing.
    """
    n = len(transform)
    # Row r of the sorted transform is the suffix that extends row source[r] by one symbol in front.
    source = np.argsort(transform, kind="stable").astype(np.int32)
    front = transform[source]
    parted = np.ones(n, bool)
    parted[1:] = (front[1:] != front[:-1]) | (front[1:] == 0)
    new, still = np.flatnonzero(parted), np.flatnonzero(~parted)
    for _ in range(1, least):
        if not len(new) or not len(still):
            break
        before = np.zeros(n + 1, np.int32)
        before[new + 1] = 1
        np.cumsum(before, out=before)
        parts = before[source[still] + 1] > before[source[still - 1] + 1]
        new, still = still[parts], still[~parts]
    out = np.zeros(n, bool)
    out[still] = True
    return out
