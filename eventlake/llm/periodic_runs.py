"""Passages that repeat the same words over and over, and texts without the repeats.

A run is a stretch of words with a period: words that far apart are the same,
and no neighbouring word continues it. By the theory of runs, the longest
Lyndon word that starts at some place of a run, in one of two opposite orders
of the words, is exactly one period long. So each place gives two candidates,
the distances to the next smaller and the next greater suffix. Suffix trees of
the words and of their reversal tell in constant time how far a candidate's
period reaches to the right and to the left.

Only words that can belong to a run go into the trees: in one that repeats at
least four times, any three consecutive words occur at least three times.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.suffix_tree import Extensions
from eventlake.llm.tables import annotate

# Passages share trees of about this many words; a longer one has its own.
TREE_WORDS = 60_000


def _next_smaller(values: list[int]) -> np.ndarray:
    """For each value the place of the next smaller one, or its own place if there is none."""
    out, open_places = np.arange(len(values)), []
    for i, value in enumerate(values):
        while open_places and values[open_places[-1]] > value:
            out[open_places.pop()] = i
        open_places.append(i)
    return out


def runs_of(codes: np.ndarray, min_length: int = 6, min_times: int = 4) -> np.ndarray:
    """First place, length and smallest period of every run of ``codes``, by place, then period."""
    n = len(codes)
    if n < min_length:
        return np.zeros((0, 3), np.int64)
    different, dense = np.unique(codes, return_inverse=True)
    dense = dense + 1
    right = Extensions(dense, len(different))
    rank = right.rank
    ends = np.concatenate((_next_smaller(rank.tolist())[:n], _next_smaller((-rank).tolist())[:n]))
    places = np.tile(np.arange(n), 2)
    periods = ends - places
    # A Lyndon root begins within the run's first period, so that enough of it follows.
    tried = np.flatnonzero((periods > 0) & (periods * min_times <= n) & (ends < n))
    tried = tried[dense[places[tried]] == dense[ends[tried]]]
    places, ends, periods = places[tried], ends[tried], periods[tried]
    after = right.of(places, ends)
    del right
    enough = after >= periods * (min_times - 2)
    places, ends, periods, after = places[enough], ends[enough], periods[enough], after[enough]
    if not len(places):
        return np.zeros((0, 3), np.int64)
    before = Extensions(dense[::-1], len(different)).of(n - places, n - ends)
    lengths = before + periods + after
    found = np.column_stack((places - before, lengths, periods))[lengths >= np.maximum(min_length, min_times * periods)]
    found = np.unique(found, axis=0)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _passages(codes: np.ndarray, texts: np.ndarray, min_length: int) -> np.ndarray:
    """First and last place of every stretch of words of one text in which all triples occur three times."""
    if len(codes) < min_length:
        return np.zeros((0, 2), np.int64)
    factors = np.random.default_rng(7).integers(1 << 62, size=4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    words = codes.astype(np.uint64)
    keys = words[:-2] * factors[0] + words[1:-1] * factors[1] + words[2:] * factors[2] + texts[2:].astype(np.uint64) * factors[3]
    order = np.argsort(keys)
    ordered = keys[order]
    often = np.zeros(len(keys) + 2, bool)
    thrice = np.flatnonzero(ordered[2:] == ordered[:-2])
    for i in range(3):
        often[order[thrice + i] + 1] = True
    often[1:-1] &= texts[2:] == texts[:-2]
    edges = np.flatnonzero(often[1:] != often[:-1])
    starts, ends = edges[::2], edges[1::2] + 2
    return np.column_stack((starts, ends))[ends - starts >= min_length]


def _all_runs(codes: np.ndarray, texts: np.ndarray, min_length: int, min_times: int) -> np.ndarray:
    passages, found = _passages(codes, texts, min_length), [np.zeros((0, 3), np.int64)]
    while len(passages):
        # Each passage is followed by a code of its own, which no run can contain.
        sizes = passages[:, 1] - passages[:, 0] + 1
        ends = np.cumsum(sizes)
        taken = max(1, int(np.searchsorted(ends, TREE_WORDS)))
        (starts, sizes, ends), passages = (passages[:taken, 0], sizes[:taken], ends[:taken]), passages[taken:]
        shift = np.repeat(starts - (ends - sizes), sizes)
        joined = codes[np.minimum(np.arange(ends[-1]) + shift, len(codes) - 1)]
        joined[ends - 1] = -1 - np.arange(taken)
        runs = runs_of(joined, min_length, min_times)
        runs[:, 0] += shift[runs[:, 0]]
        found.append(runs)
    return np.concatenate(found)


def find_runs(
    docs: DataFrame, min_length: int = 6, min_times: int = 4, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """``docs`` with ``runs``, every run of the text, and ``collapsed``, the text without the repeats.

    Words are cut at ASCII white space. A run has at least ``min_length`` words
    and ``min_times`` of its smallest period; runs come by first word (from 0),
    then period. ``collapsed`` has one space between words and lacks every word
    that follows the first period of a run it is in. Null, empty and short
    texts have no runs, repeated rows stay, an empty table gives no rows.
    Columns of ``docs`` named as the added ones give way. A text's repeated
    passages need about a thousand bytes of memory a word.
    """
    if min_length < 6 or min_times < 4:
        raise ValueError("runs need at least 6 words and 4 periods")

    def find(data: list[bytes]) -> dict[str, list]:
        number: defaultdict[bytes, int] = defaultdict(count().__next__)
        words = [x.split() for x in data]
        bounds = np.concatenate(([0], np.cumsum([len(w) for w in words])))
        codes = np.concatenate([np.fromiter(map(number.__getitem__, w), np.int64, len(w)) for w in words])
        texts = np.repeat(np.arange(len(words)), np.diff(bounds))
        runs = _all_runs(codes, texts, min_length, min_times)
        edges = np.searchsorted(runs[:, 0], bounds)
        out, collapsed = [], []
        for own, first, a, b in zip(words, bounds.tolist(), edges, edges[1:]):
            found = [(start - first, length, period) for start, length, period in runs[a:b].tolist()]
            kept = np.ones(len(own), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            out.append([{"start": s, "length": n, "period": p} for s, n, p in found])
            collapsed.append(b" ".join([own[i] for i in np.flatnonzero(kept).tolist()] if found else own).decode())
        return {"runs": out, "collapsed": collapsed}

    added = "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return annotate(docs, added, lambda: find, docs.columns if keep is None else keep, text)


def report_runs(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep``, how many runs each text has, and the one with the most periods.

    ``start``, ``length``, ``period`` and ``exponent_milli``, thousandths of a
    period, describe the run of greatest length / period, compared exactly;
    of equals the one with the first start, then the smallest period. They are
    null without runs. ``runs_sha256`` is the digest of all runs, one a line,
    ``collapsed_sha256`` that of the text without the repeats.
    """
    found = find_runs(docs, text=text, keep=keep)
    no_run = F.lit(None).cast("struct<start: long, length: long, period: long>")
    best = F.reduce(
        "runs",
        no_run,
        lambda most, run: F.when(most.isNull() | (run["length"] * most["period"] > most["length"] * run["period"]), run).otherwise(most),
    )
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    rows = found.select(
        *keep,
        F.size("runs").cast("long").alias("n_runs"),
        best.alias("best"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
    exponent = F.expr("best.length * 1000 div best.period")
    return rows.select(*keep, "n_runs", "best.start", "best.length", "best.period", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
