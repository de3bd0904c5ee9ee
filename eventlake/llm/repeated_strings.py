"""Removal of every string of bytes that occurs more than once in the documents.

All starts of a string of ``length`` bytes must meet in one place to be
compared. Each string has an anchor, the smallest hash of its short substrings,
and equal strings have equal anchors. Consecutive strings mostly share their
anchor, so a document falls into regions, each with one anchor. Regions that
are equal as a whole are settled by their hash. The different regions of an
anchor meet in a task that builds the Burrows-Wheeler transform of their texts
and derives from it which suffixes share ``length`` bytes or more.

An anchor with more than ``MOST_REGIONS`` different regions, as at the edge of
a passage that very many documents share, would fill its task. The strings of
such regions are compared one by one through their 128-bit hashes instead,
which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.fm_index import long_prefixes, suffix_array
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
from eventlake.llm.tables import free_name
from eventlake.session import stored

MOST_REGIONS = 2000
REGION_BYTES = 1_500_000  # of different regions compared in one task at a time
PART_BYTES = 1_000_000  # of a group hashed at a time, which bounds the arrays this needs
WHOLE, COMPARED, SPREAD = 1, 2, 4
MARKS = "group long, places binary"

_MASK = np.uint64((1 << 31) - 1)


@lru_cache(maxsize=2)
def _powers(seed: int, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values of the bytes, and the powers of an odd number and of its inverse modulo 2^64."""
    r = np.random.default_rng(seed)
    factor = int(r.integers(1 << 62)) * 2 + 1
    up, down = np.full(size, factor, np.uint64), np.full(size, pow(factor, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return r.integers(0, 1 << 63, 256, np.uint64), np.multiply.accumulate(up), np.multiply.accumulate(down)


class Hashes:
    """64-bit hashes of any substrings of ``data``."""

    def __init__(self, data: np.ndarray, seed: int):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        values, up, self.down = _powers(seed, size)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=self.sums[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        found = (self.sums[starts + lengths] - self.sums[starts]) * self.down[starts]
        found ^= found >> np.uint64(32)
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found ^ (found >> np.uint64(32))


def regions(hashes: Hashes, bounds: np.ndarray, length: int, short: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First string, number of strings and anchor's place of each region of the documents between ``bounds``."""
    n, width = int(bounds[-1]), length - short + 1
    strings = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(n) >= length
    starts = np.flatnonzero(strings)
    if not len(starts):
        return starts, starts, starts
    places = np.arange(n - short + 1)
    keys = (hashes.of(places, short) & ~_MASK) | places.astype(np.uint64)
    # The smallest key of every run of ``width``: the smaller of a rest and a beginning of two adjacent blocks.
    padded = np.full(-(-len(keys) // width) * width, np.iinfo(np.uint64).max)
    padded[: len(keys)] = keys
    blocks = padded.reshape(-1, width)
    begun = np.minimum.accumulate(blocks, axis=1).ravel()
    rest = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchors = (np.minimum(rest[starts], begun[starts + width - 1]) & _MASK).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], (np.diff(anchors) != 0) | (np.diff(starts) != 1))))
    return starts[first], np.diff(np.append(first, len(starts))), anchors[first]


def parts_of(group: Group) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive documents of about ``PART_BYTES``, or a longer one: where they begin, their bytes and bounds."""
    data, first = np.frombuffer(group.data, np.uint8), 0
    while first < len(group.bounds) - 1:
        begin = group.bounds[first]
        last = max(first + 1, int(np.searchsorted(group.bounds, begin + PART_BYTES, "right")) - 1)
        yield int(begin), data[begin : group.bounds[last]], group.bounds[first : last + 1] - begin
        first = last


def _marks(*columns: np.ndarray) -> bytes:
    return np.column_stack(columns).astype(np.uint32).tobytes()


def drop_repeated_strings(
    docs: DataFrame, length: int = 200, doc_id: str = "doc_id", text: str = "text", keep_first: bool = False, characters: bool = False
) -> DataFrame:
    """Every row's ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``data``, the UTF-8 bytes left.

    Removes each byte inside a string of ``length`` bytes that starts anywhere
    else too, in the same text or another; all its occurrences go. With
    ``keep_first`` only bytes inside a string that also starts earlier go, so
    that one copy of a passage stays; the order of texts is fixed but arbitrary.
    Strings are judged on the input, not on what is left, and never reach across texts. A
    removed span may end inside a character; with ``characters`` what is left
    of it goes too. Null, empty and short texts lose
    nothing; a repeated row is another text; other columns are ignored, an
    empty table gives no rows.
    """
    short = max(1, 4 * length // 25)
    packed = pack_documents(docs, doc_id, text)
    buckets = bucket_count(packed)

    def removed(same: np.ndarray) -> np.ndarray:
        """Which of some strings, sorted with equal ones in their order, go for an equal one."""
        return same if keep_first else same | np.append(same[1:], False)

    def anchored(group: Group) -> Iterator[tuple]:
        found = []
        for begin, data, bounds in parts_of(group):
            hashes = Hashes(data, 1)
            starts, counts, anchors = regions(hashes, bounds, length, short)
            found.append((hashes.of(anchors, short), hashes.of(starts, counts + length - 1), starts + begin, counts))
        keys, whole, starts, counts = map(np.concatenate, zip(*found))
        order = np.lexsort((starts, whole, keys))
        keys, whole, starts, counts = keys[order], whole[order], starts[order], counts[order]
        same = same_as_before(keys, whole)
        again = removed(same)
        yield own_bucket(group), group.number, b"", b"", _marks(starts[again], counts[again], np.full(again.sum(), WHOLE), starts[again])
        kept = ~same
        places = np.column_stack((starts, counts, again))[kept].astype(np.uint32)  # a first copy is not marked if it stays
        for bucket, columns in by_bucket(keys[kept], buckets, keys[kept], whole[kept], places):
            yield bucket, group.number, *columns

    def sorted_out(rows: pd.DataFrame) -> pd.DataFrame:
        keys, part = joined(rows["keys"], np.uint64)
        whole = joined(rows["more"], np.uint64)[0]
        starts, counts, again = joined(rows["places"], np.uint32)[0].reshape(-1, 3).T
        order = np.lexsort((starts, rows["group"].to_numpy()[part], whole, keys))
        keys, whole, part, starts, counts, again = (x[order] for x in (keys, whole, part, starts, counts, again))
        same = same_as_before(keys, whole)
        repeated = removed(same) | (again > 0)
        anchor = np.cumsum(~same_as_before(keys)) - 1
        different = np.bincount(anchor, ~same)[anchor]
        # One of each region's copies stands for it where the anchor has others.
        how = np.where(different > MOST_REGIONS, SPREAD, COMPARED) * (~same & (different > 1))
        kind = how + WHOLE * repeated
        return _answers(rows, part, kind > 0, starts, counts, kind, keys >> np.uint64(32))

    anchors = each_group(packed, anchored, "bucket long, group long, keys binary, more binary, places binary")
    marked = stored(exchange(anchors, sorted_out, MARKS), "marked-regions")
    with_regions = with_marks(packed, marked)

    def sent(group: Group) -> Iterator[tuple]:
        starts, counts, kinds, keys = group.marks.reshape(-1, 4).astype(np.int64).T
        whole = (kinds & WHOLE) > 0
        yield own_bucket(group), group.number, b"", b"", _marks(starts[whole], counts[whole])
        at = np.flatnonzero(kinds & COMPARED)
        for bucket, (which,) in by_bucket(keys[at].astype(np.uint64), parts, at):
            which = np.frombuffer(which, np.int64)
            texts = b"".join(group.data[s : s + c + length - 1] for s, c in zip(starts[which].tolist(), counts[which].tolist()))
            yield bucket, group.number, texts, b"", _marks(starts[which], counts[which])
        at = np.flatnonzero(kinds & SPREAD)
        if len(at):
            every = np.repeat(starts[at], counts[at]) + np.arange(counts[at].sum()) - np.repeat(np.cumsum(counts[at]) - counts[at], counts[at])
            every.sort()
            hashed = []
            for begin, data, bounds in parts_of(group):
                places = every[np.searchsorted(every, begin) : np.searchsorted(every, begin + len(data))]
                if len(places):
                    hashed.append((Hashes(data, 2).of(places - begin, length), Hashes(data, 3).of(places - begin, length), places))
            first, second, places = map(np.concatenate, zip(*hashed))
            order = np.lexsort((places, second, first))
            first, second, places = first[order], second[order], places[order]
            same = same_as_before(first, second)
            again = removed(same)
            yield own_bucket(group), group.number, b"", b"", _marks(places[again], np.ones(again.sum()))
            for bucket, columns in by_bucket(first[~same], buckets, first[~same], second[~same], places[~same].astype(np.uint32)):
                yield parts + bucket, group.number, *columns

    def compared(rows: pd.DataFrame) -> pd.DataFrame:
        if rows["bucket"].iloc[0] >= parts:
            first, part = joined(rows["keys"], np.uint64)
            second, places = joined(rows["more"], np.uint64)[0], joined(rows["places"], np.uint32)[0]
            order = np.lexsort((places, rows["group"].to_numpy()[part], second, first))
            same = same_as_before(first[order], second[order])
            again = np.zeros(len(first), bool)
            again[order] = removed(same)
            return _answers(rows, part, again, places, np.ones(len(places)))
        marks, part = joined(rows["places"], np.uint64)  # a start and a count each
        starts, counts = marks.view(np.uint32).reshape(-1, 2).astype(np.int64).T
        sizes = counts + length - 1
        ends = np.cumsum(sizes + 1) - 1
        codes = np.zeros(ends[-1] + 1, np.int64)
        inside = np.ones(len(codes), bool)
        inside[ends] = False
        codes[inside] = np.frombuffer(b"".join(rows["keys"]), np.uint8).astype(np.int64) + 1
        order = suffix_array(codes)
        equal = long_prefixes(codes[order - 1], length)
        at = order[equal | np.append(equal[1:], False)]
        if keep_first and len(at):
            # Of the suffixes that share a string, the first by group and place stays.
            region = np.searchsorted(ends, at)
            sharing = np.cumsum(~equal)[equal | np.append(equal[1:], False)]
            place = starts[region] + at - (ends - sizes)[region]
            in_turn = np.lexsort((place, rows["group"].to_numpy()[part[region]], sharing))
            at = at[in_turn][same_as_before(sharing[in_turn])]
        at = np.sort(at)
        region = np.searchsorted(ends, at)
        first = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(region) != 0)))) if len(at) else at
        own = region[first]
        places = starts[own] + at[first] - (ends - sizes)[own]
        return _answers(rows, part[own], np.ones(len(first), bool), places, np.diff(np.append(first, len(at))))

    def cut(group: Group) -> Iterator[tuple]:
        starts, counts = group.marks.reshape(-1, 2).astype(np.int64).T
        change = np.zeros(len(group.data) + 1, np.int32)
        np.add.at(change, starts, 1)
        np.add.at(change, starts + counts + length - 1, -1)
        gone = np.cumsum(change)[:-1] > 0
        data = np.frombuffer(group.data, np.uint8)
        for key, a, b in zip(group.ids, group.bounds, group.bounds[1:]):
            out = gone[a:b]
            removed = int(out.sum())
            spans = int(np.count_nonzero(out[1:] & ~out[:-1]) + out[0]) if removed else 0
            left = data[a:b][~out].tobytes() if removed else group.data[a:b]
            yield key, int(b - a), removed, spans, left.decode(errors="ignore").encode() if characters and removed else left

    # Different regions have at most twice the bytes of a string and its anchor's reach.
    compared_regions = marked.select(F.sum(F.length("places"))).first()[0] or 0
    parts = max(buckets, int(compared_regions / 16 * 1.5 * length / REGION_BYTES))
    found = each_group(with_regions, sent, "bucket long, group long, keys binary, more binary, places binary")
    answers = exchange(found, compared, MARKS)
    return each_group(with_marks(packed, answers), cut, "doc_id long, n_bytes long, n_removed long, n_spans long, data binary")


def _answers(rows: pd.DataFrame, part: np.ndarray, chosen: np.ndarray, *columns: np.ndarray) -> pd.DataFrame:
    """For each row the ``columns`` of what was ``chosen`` of it, as marks."""
    order = np.flatnonzero(chosen)
    order = order[np.argsort(part[order], kind="stable")]
    marks = np.column_stack([c[order] for c in columns]).astype(np.uint32)
    edges = np.searchsorted(part[order], np.arange(len(rows) + 1))
    out = [marks[a:b].tobytes() for a, b in zip(edges, edges[1:])]
    return pd.DataFrame({"group": rows["group"].to_numpy(), "places": out})[np.diff(edges) > 0]


def cut_repeated_strings(docs: DataFrame, length: int = 200, text: str = "text", keep_first: bool = False) -> DataFrame:
    """``docs`` with the repeats of every string of ``length`` bytes cut out of ``text``; characters cut in part go whole.

    With ``keep_first`` one copy of a repeated passage stays.
    Rows and other columns stay as they are, also null, empty and short texts
    and repeated rows; an empty table gives no rows.
    """
    row, none = free_name(docs, "row"), free_name(docs, "none")
    rows = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    found = drop_repeated_strings(rows, length, row, text, keep_first, characters=True)
    # The texts come back from there, so that the other columns join them without the old ones.
    left = found.select(F.col("doc_id").alias(row), F.col("data").cast("string").alias(text))
    others = rows.withColumn(none, F.col(text).isNull()).drop(text)
    return others.join(left, row).withColumn(text, F.when(~F.col(none), F.col(text))).select(*docs.columns)
