"""Removal of word passages that occur earlier in the documents.

A passage of ``window`` words is removed wherever it starts again after its
first start. Comparing all windows would send every word ``window`` times, so
shorter anchors are compared first, and only at the places of a difference
cover: for any two places there is a shift, smaller than the cover's period, that
brings both onto the cover. Two equal windows therefore have an anchor at the
same distance from their starts. Only windows with an anchor that occurs
elsewhere are then compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from eventlake.llm.packed import (
    Group,
    bucket_count,
    by_bucket,
    each_group,
    exchange,
    joined,
    own_bucket,
    pack_documents,
    same_as_before,
    with_marks,
)

# Perfect difference covers: every difference modulo the period occurs once.
COVERS = {31: (1, 5, 11, 24, 25, 27), 13: (0, 1, 3, 9), 7: (1, 2, 4), 3: (0, 1), 1: (0,)}
MARKS = "group long, places binary"


def cover_for(window: int) -> tuple[int, tuple[int, ...]]:
    """The period and places of the cover whose anchors have at least a third of the window's words."""
    return next((period, places) for period, places in COVERS.items() if 3 * (window - period + 1) >= window)


class Words:
    """A group's words and their hashes; ``bounds`` are the documents' places among them."""

    def __init__(self, group: Group):
        texts = [data.split() for data in group.texts()]
        self.words = [w for words in texts for w in words]
        self.bounds = np.concatenate(([0], np.cumsum([len(words) for words in texts]))).astype(np.int64)
        sizes = np.diff(self.bounds)
        self.document = np.repeat(np.arange(len(texts)), sizes)
        self.place = np.arange(len(self.words)) - np.repeat(self.bounds[:-1], sizes)
        self.room = np.repeat(sizes, sizes) - self.place

    def hashes(self, length: int, seed: int) -> np.ndarray:
        """Of the ``length`` words from each place on; false at the end of a document, see ``room``."""
        hashed = xxhash.xxh64_intdigest
        own = np.fromiter((hashed(w, seed) for w in self.words), np.uint64, len(self.words))
        own = np.concatenate((own, np.zeros(length, np.uint64)))
        factor, total = np.uint64(0x9E3779B97F4A7C15), np.zeros(len(self.words), np.uint64)
        for i in range(length):
            total = total * factor + own[i : i + len(total)]
            total ^= total >> np.uint64(29)
        return total


def drop_repeated_passages(docs: DataFrame, window: int = 20, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words left joined by one space.

    Words are cut at ASCII white space. The first start of a passage is that in
    the row of the smallest id, and there the leftmost; rows with the same id
    are in a fixed order, rows without one come last. Windows are judged on the
    input, not on what is left. Null, empty and short texts lose nothing;
    other columns are ignored, an empty table gives no rows.
    """
    period, cover = cover_for(window)
    anchor = window - period + 1
    packed = pack_documents(docs, doc_id, text)
    buckets = bucket_count(packed)

    def anchors(group: Group) -> Iterator[tuple]:
        words = Words(group)
        at = np.flatnonzero(np.isin(words.place % period, cover) & (words.room >= anchor))
        keys = words.hashes(anchor, 1)[at]
        order = np.argsort(keys, kind="stable")
        same = same_as_before(keys[order])
        again = same | np.append(same[1:], False)
        yield own_bucket(group), group.number, b"", np.sort(at[order][again]).astype(np.uint32).tobytes()
        keys, at = keys[order][~same], at[order][~same].astype(np.uint32)
        # Half of the key tells anchors of a bucket apart well enough: a chance match costs one comparison.
        for bucket, (key, place) in by_bucket(keys, buckets, (keys >> np.uint64(32)).astype(np.uint32), at):
            yield bucket, group.number, key, place

    def shared(rows: pd.DataFrame) -> pd.DataFrame:
        keys, part = joined(rows["keys"], np.uint32)
        order = np.argsort(keys, kind="stable")
        same = same_as_before(keys[order])
        again = np.zeros(len(keys), bool)
        again[order] = same | np.append(same[1:], False)
        return _answers(rows, part, again)

    def candidates(group: Group) -> Iterator[tuple]:
        words = Words(group)
        marked = np.zeros(len(words.words) + period + 1, np.int32)
        marked[group.marks.astype(np.int64) + 1] = 1
        marked = np.cumsum(marked)
        n = len(words.words)
        at = np.flatnonzero((marked[period : period + n] > marked[:n]) & (words.room >= window))
        first, second = words.hashes(window, 2)[at], words.hashes(window, 3)[at]
        order = np.lexsort((at, second, first))
        first, second, at = first[order], second[order], at[order]
        same = same_as_before(first, second)
        yield own_bucket(group), group.number, b"", b"", b"", at[same].astype(np.uint32).tobytes()
        first, second, at = first[~same], second[~same], at[~same]
        ids = group.order()[words.document[at]]
        for bucket, columns in by_bucket(first, buckets, first, second, ids, at.astype(np.uint32)):
            yield bucket, group.number, *columns

    def later(rows: pd.DataFrame) -> pd.DataFrame:
        first, part = joined(rows["keys"], np.uint64)
        second, ids, places = joined(rows["more"], np.uint64)[0], joined(rows["ids"], np.int64)[0], joined(rows["places"], np.uint32)[0]
        order = np.lexsort((places, rows["group"].to_numpy()[part], ids, second, first))
        again = np.zeros(len(first), bool)
        again[order] = same_as_before(first[order], second[order])
        return _answers(rows, part, again)

    def cut(group: Group) -> Iterator[tuple]:
        words = Words(group)
        change = np.zeros(len(words.words) + 1, np.int64)
        starts = group.marks.astype(np.int64)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + window, -1)
        gone = np.cumsum(change)[:-1] > 0
        for key, a, b in zip(group.ids, words.bounds, words.bounds[1:]):
            removed = int(gone[a:b].sum())
            left = words.words[a:b] if not removed else [words.words[i] for i in np.flatnonzero(~gone[a:b]) + a]
            yield key, int(b - a), removed, b" ".join(left).decode()

    found = exchange(each_group(packed, anchors, "bucket long, group long, keys binary, places binary"), shared, MARKS)
    sent = each_group(with_marks(packed, found), candidates, "bucket long, group long, keys binary, more binary, ids binary, places binary")
    return each_group(with_marks(packed, exchange(sent, later, MARKS)), cut, "doc_id long, n_words long, n_removed long, text string")


def _answers(rows: pd.DataFrame, part: np.ndarray, chosen: np.ndarray) -> pd.DataFrame:
    """For each row the places of its ``chosen`` keys."""
    places = joined(rows["places"], np.uint32)[0][chosen]
    edges = np.searchsorted(part[chosen], np.arange(len(rows) + 1))
    out = [places[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({"group": rows["group"].to_numpy(), "places": out})[np.diff(edges) > 0]
