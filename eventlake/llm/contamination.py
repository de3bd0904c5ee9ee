"""Benchmark passages inside training documents, found and cut out.

Words are runs of digits, letters a-z (A-Z lower-cased) and non-ASCII bytes.
A benchmark item gives its windows of consecutive words, or itself when it is
shorter. Each task indexes its documents shard by shard and searches all
windows in the index at once; only stretches of words that the benchmark uses
enter it, since nothing else can match. A benchmark larger than
``BLOCK_BYTES`` is searched in blocks of that size, each over all documents.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from itertools import repeat

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.fm_index import FMIndex
from eventlake.llm.tables import annotate

BLOCK_BYTES = 32_000_000

_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words_of(data: bytes) -> list[bytes]:
    return data.translate(_LETTERS).split()


class Phrases:
    """The windows of benchmark items as symbols, by length, and the items each comes from."""

    def __init__(self, items: list[tuple[str, bytes]], window: int):
        self.code: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set[str]] = defaultdict(set)
        for item, data in items:
            codes = [self.code.setdefault(w, len(self.code) + 1) for w in words_of(data)]
            for i in range(max(1, len(codes) - window + 1)) if codes else ():
                owners[tuple(codes[i : i + window])].add(item)
        by_length = defaultdict(list)
        for phrase in owners:
            by_length[len(phrase)].append(phrase)
        self.groups = [(n, np.array(p, np.int64), [sorted(owners[x]) for x in p]) for n, p in sorted(by_length.items())]

    def hits(self, texts: list[bytes]) -> dict[str, list]:
        """Of each text its words, the places of those inside a found window, and the items found."""
        counts, parts = [], []
        for data in texts:
            words = words_of(data)
            counts.append(len(words))
            parts.append(np.fromiter(map(self.code.get, words, repeat(0)), np.int32, len(words)))
            parts.append(np.zeros(1, np.int32))
        codes = np.concatenate(parts)
        starts = np.concatenate(([0], np.cumsum(np.array(counts) + 1)))
        covered = np.zeros(len(codes) + 1, np.int64)
        items: list[set[str]] = [set() for _ in texts]
        if self.groups:
            shortest = self.groups[0][0]
            edges = np.flatnonzero(codes == 0)
            runs = np.diff(np.concatenate(([-1], edges)))  # each with the 0 that ends it
            places = np.flatnonzero(np.repeat(runs > shortest, runs))
            if len(places):
                index = FMIndex(codes[places], len(self.code))
                for length, phrases, owners in self.groups:
                    low, high = index.search(phrases)
                    found = np.flatnonzero(high > low)
                    sizes = (high - low)[found]
                    rows = np.repeat(low[found] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                    at = places[index.locate(rows)]
                    np.add.at(covered, at, 1)
                    np.add.at(covered, at + length, -1)
                    texts_hit = np.searchsorted(starts, at, "right") - 1
                    for text, phrase in set(zip(texts_hit.tolist(), np.repeat(found, sizes).tolist())):
                        items[text].update(owners[phrase])
        inside = np.flatnonzero(np.cumsum(covered) > 0)
        bounds = np.searchsorted(inside, starts)
        hits = [(inside[a:b] - s).tolist() for a, b, s in zip(bounds, bounds[1:], starts)]
        return {"n_words": counts, "items": list(map(sorted, items)), "hits": hits}


def spans_of(data: bytes, hits: list[int]) -> list[tuple[int, int]]:
    """The byte ranges that reach from the first to the last word of each run of ``hits``."""
    if not hits:
        return []
    words = [m.span() for m in _WORD.finditer(data)]
    out: list[tuple[int, int]] = []
    for n, before in zip(hits, [-2, *hits]):
        out.append((out.pop()[0] if n == before + 1 else words[n][0], words[n][1]))
    return out


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, keep: list[str] | None = None, text: str = "text", clean: bool = False
) -> DataFrame:
    """Every row's columns ``keep`` (all) with ``n_words``, ``n_hit``, ``items`` and ``spans``.

    ``items`` are the ids, as strings, of the benchmark items with a window in
    the text, ``n_hit`` counts the words inside such windows and ``spans`` are
    the merged byte ranges to remove. With ``clean`` the text comes back
    without them. Null and wordless texts have no words; benchmark items
    without an id or words are passed over; repeated rows and nulls stay, a
    column with the name of an added one gives way. An empty benchmark finds
    nothing.
    """
    final = "n_words long, n_hit long, items array<string>, spans array<struct<start:long,end:long>>" + f", {text} string" * clean
    rows = benchmark.where("item_id is not null and text is not null").select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    out = docs
    for block in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect()
        phrases = docs.sparkSession.sparkContext.broadcast(Phrases([(r[0], bytes(r[1])) for r in part], window))
        last = block == blocks - 1
        search = _search(phrases, text if clean else None, last)
        so_far = ["_hits", "_items"] if block else []
        if last:
            return annotate(out, final, search, keep or docs.columns, text, so_far)
        out = annotate(out, "_hits array<long>, _items array<string>", search, docs.columns, text, so_far)
    return out


def _search(phrases: Broadcast, cleaned: str | None, last: bool) -> Callable[[], Callable[..., dict[str, list]]]:
    """Adds one block's finds to the earlier ones; the ``last`` block's search gives the final columns."""

    def compute(texts: list[bytes], hits: list | None = None, items: list | None = None) -> dict[str, list]:
        found = phrases.value.hits(texts)
        if hits is not None:
            found["hits"] = [sorted({*a, *b}) for a, b in zip(found["hits"], hits)]
            found["items"] = [sorted({*a, *b}) for a, b in zip(found["items"], items)]
        if not last:
            return {"_hits": found["hits"], "_items": found["items"]}
        spans = [spans_of(data, places) for data, places in zip(texts, found["hits"])]
        out = {"n_words": found["n_words"], "n_hit": list(map(len, found["hits"])), "items": found["items"]}
        out["spans"] = [[{"start": a, "end": b} for a, b in s] for s in spans]
        if cleaned:
            out[cleaned] = [without(data, s).decode() for data, s in zip(texts, spans)]
        return out

    return lambda: compute


def without(data: bytes, spans: list[tuple[int, int]]) -> bytes:
    """``data`` without the byte ranges ``spans``, which are in order and apart."""
    edges = [0, *[x for span in spans for x in span], len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
