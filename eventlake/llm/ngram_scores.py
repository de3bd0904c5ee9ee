"""Log-probabilities of texts under a bigram model held in a Bloom filter.

The model keeps every learned one- and two-word sequence by the logarithm of
its count: a sequence seen 2^n times is in the filter once for each level up to
n, so asking level after level until one is missing gives its count back. The
filter grows with the number of different sequences. It is cut into blocks of
about ``BLOCK_BYTES``, and tasks hold one at a time. Each sequence is in one
block, so a block's answers cover its own sequences alone, and all blocks
together store two small numbers for every token.

The plain unigram score beside it is exact. Counts of words that make up at
least one part in ``MOST_GRAMS`` of all learned tokens, of which there can't be
more than ``MOST_GRAMS``, go to all tasks; those of rarer words are summed by
bucket, where each document's share of its score is computed too.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.packed import Group, bucket_count, by_bucket, each_group, exchange, joined, own_bucket, pack_documents, with_marks
from eventlake.session import stored

MOST_GRAMS = 2_000_000
BLOCK_BYTES = 64_000_000
BITS_EACH, PROBES = 12, 4
WORD = r"[^\x20\x09-\x0D]+"
END = np.uint64(0x5851F42D4C957F2D)
SCORES = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _mixed(keys: np.ndarray) -> np.ndarray:
    keys = (keys ^ (keys >> np.uint64(31))) * np.uint64(0x9FB21C651E98DF25)
    return keys ^ (keys >> np.uint64(28))


def _pairs(keys: np.ndarray) -> np.ndarray:
    """The key of each token with the one before it; a text's first token follows an end."""
    before = np.concatenate(([END], keys[:-1]))
    return _mixed(before * np.uint64(0xC2B2AE3D27D4EB4F) + keys)


def tokens_of(group: Group) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the lower-cased words of each text, an end after each, and each token's text."""
    hashed, parts, sizes = xxhash.xxh64_intdigest, [], []
    for data in group.texts():
        words = data.lower().split()
        parts += [np.fromiter(map(hashed, words), np.uint64, len(words)), np.array([END])]
        sizes.append(len(words) + 1)
    return np.concatenate(parts), np.repeat(np.arange(len(sizes)), sizes)


def _probes(keys: np.ndarray, level: int, sizes: np.ndarray | int) -> Iterator[np.ndarray]:
    first = _mixed(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = _mixed(first) | np.uint64(1)
    for i in range(PROBES):
        yield ((first + np.uint64(i) * step) % np.uint64(sizes)).astype(np.int64)


def log_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """A filter with each key at the levels 1 to 1 + log2(count)."""
    levels = 1 + np.floor(np.log2(counts)).astype(np.int64)
    size = 8 * (BITS_EACH * int(levels.sum()) // 8 + 1)
    bits = np.zeros(size, np.uint8)
    for level in range(1, int(levels.max(initial=0)) + 1):
        for at in _probes(keys[levels >= level], level, size):
            bits[at] = 1
    return np.packbits(bits)


class Filters:
    """The filters of some parts: a bucket's words, or its pairs, whose parts follow those of all words."""

    def __init__(self, rows: list, buckets: int):
        self.buckets = buckets
        self.sizes, self.starts = np.zeros(2 * buckets, np.uint64), np.zeros(2 * buckets, np.int64)
        held, at = [np.zeros(0, np.uint8)], 0
        for r in rows:
            self.sizes[r.part], self.starts[r.part] = 8 * len(r.filter), at
            held.append(np.frombuffer(r.filter, np.uint8))
            at += len(r.filter)
        self.bits = np.concatenate(held)

    def levels(self, keys: np.ndarray, pairs: int) -> np.ndarray:
        """How many levels hold each key, from the first on; 0 for what the filters lack."""
        keys, back = np.unique(keys, return_inverse=True)
        part = (keys % np.uint64(self.buckets)).astype(np.int64) + pairs * self.buckets
        level, alive = np.zeros(len(keys), np.uint32), np.flatnonzero(self.sizes[part])
        while len(alive):
            own = part[alive]
            held = np.ones(len(alive), bool)
            for at in _probes(keys[alive], int(level[alive[0]]) + 1, self.sizes[own]):
                held &= (self.bits[self.starts[own] + (at >> 3)] >> (7 - (at & 7)) & 1).astype(bool)
            alive = alive[held]
            level[alive] += 1
        return level[back]

    def answers(self, keys: np.ndarray, ends: tuple[int, int]) -> np.ndarray:
        """The levels of the tokens, then of the pairs, whose parts lie between ``ends``."""
        words, pairs = held(keys, ends, self.buckets)
        return np.concatenate((self.levels(keys[words], 0), self.levels(_pairs(keys)[pairs], 1))).astype(np.uint8)


def held(keys: np.ndarray, ends: tuple[int, int], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The places of the tokens, and of the pairs, whose parts lie between ``ends``."""
    part = (keys % np.uint64(buckets)).astype(np.int64)
    pair_part = (_pairs(keys) % np.uint64(buckets)).astype(np.int64) + buckets
    return tuple(np.flatnonzero((p >= ends[0]) & (p <= ends[1])) for p in (part, pair_part))


def _all_levels(keys: np.ndarray, marks: np.ndarray, blocks: list[tuple[int, int]], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Every token's and every pair's level, from the packed answers of all blocks in any order."""
    levels, at = np.zeros((2, len(keys)), np.int64), 0
    while at < len(marks):
        block, size = marks[at : at + 2].tolist()
        stored_bytes = marks[at + 2 : at + 2 + -(-size // 4)].tobytes()[:size]
        found = np.frombuffer(zstandard.ZstdDecompressor().decompress(stored_bytes), np.uint8)
        words, pairs = held(keys, blocks[block], buckets)
        levels[0, words], levels[1, pairs] = found[: len(words)], found[len(words) :]
        at += 2 + -(-size // 4)
    return levels[0], levels[1]


def counts_at(levels: np.ndarray) -> np.ndarray:
    """The middle of the counts that a level stands for; the lowest is a count of one."""
    return np.where(levels > 1, np.sqrt(2) * 2.0 ** (levels.astype(float) - 1), levels)


def log_probabilities(alone: np.ndarray, pairs: np.ndarray, tokens: int, words: int, weight: float = 20.0) -> np.ndarray:
    """Of each token after the one before it: its share there, smoothed with its share of all tokens."""
    alone = counts_at(alone)
    plain = (alone + 0.5) / (tokens + 0.5 * (words + 1))
    before = np.roll(alone, 1)  # the last token is an end, as is what the first one follows
    both = np.minimum(counts_at(pairs), before)
    return np.log10((both + weight * plain) / (before + weight))


class Frequent:
    """Exact counts of frequent words."""

    def __init__(self, rows: list):
        keys = np.concatenate([np.frombuffer(r.keys, np.uint64) for r in rows] + [np.zeros(0, np.uint64)])
        counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in rows] + [np.zeros(0, np.int64)])
        order = np.argsort(keys)
        self.keys, self.counts = keys[order], counts[order]

    def exact(self, keys: np.ndarray) -> np.ndarray:
        """Counts of frequent words, -1 for others."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.counts[at], -1)


def _blocks(filters: DataFrame) -> list[tuple[int, int]]:
    """The first and last parts of blocks of at most ``BLOCK_BYTES``, or a single part."""
    out: list[tuple[int, int]] = []
    room = 0
    for part, size in sorted(filters.select("part", F.length("filter")).collect()):
        if out and size <= room:
            out[-1] = out[-1][0], part
        else:
            out.append((part, part))
            room = BLOCK_BYTES
        room -= size
    return out or [(0, 0)]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts


def score_texts(docs: DataFrame, learned: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's token count, known tokens and log10-probabilities; learns from rows where ``learned`` is true.

    Gives ``SCORES``: ``n_known`` tokens occur in learned texts,
    ``train_tokens`` is the number of learned tokens, ``base_score`` the exact
    unigram score and ``score`` that of the model. Tokens are words cut at ASCII
    white space, A-Z lower-cased, and an end, which is all that null and empty
    texts have. Repeated rows and null ids stay, other columns are ignored, an
    empty table gives no rows.
    """
    packed = pack_documents(docs, doc_id, text, learned)
    buckets = bucket_count(packed, 16_000_000)
    share = docs.sparkSession.sparkContext.broadcast

    def counted(grams: np.ndarray) -> Iterator[tuple]:
        found, counts = np.unique(grams, return_counts=True)
        for bucket, columns in by_bucket(found, buckets, found, counts.astype(np.uint32)):
            yield bucket, *columns

    def single(group: Group) -> Iterator[tuple]:
        keys, texts = tokens_of(group)
        return counted(keys[group.flags[texts]])

    columns = "bucket int, keys binary, counts binary"
    learned_words = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    tokens = docs.where(learned).agg(F.sum(learned_words + 1)).first()[0] or 0
    least = max(1.0, tokens / MOST_GRAMS)

    def merged(rows: pd.DataFrame) -> pd.DataFrame:
        keys, counts = _summed(joined(rows["keys"], np.uint64)[0], joined(rows["counts"], np.uint32)[0].astype(np.int64))
        kept = counts >= least
        out = (rows["bucket"].iloc[0], len(keys), log_filter(keys, counts).tobytes(), keys[kept].tobytes(), counts[kept].tobytes())
        return pd.DataFrame([out], columns=["part", "different", "filter", "keys", "counts"])

    def double(group: Group) -> Iterator[tuple]:
        keys, texts = tokens_of(group)
        return counted(_pairs(keys)[group.flags[texts]])

    result = "part int, different long, filter binary, keys binary, counts binary"
    alone = stored(each_group(packed, single, columns).groupBy("bucket").applyInPandas(merged, result), "word-filters")
    both = stored(each_group(packed, double, columns).groupBy("bucket").applyInPandas(merged, result).select("part", "filter"), "pair-filters")
    words = alone.agg(F.sum("different")).first()[0] or 0
    frequent = share(Frequent(alone.select("keys", "counts").collect()))  # at most MOST_GRAMS in all
    filters = alone.select("part", "filter").union(both.select(F.col("part") + buckets, "filter"))

    blocks = _blocks(filters)

    def probed(number: int, block: Broadcast) -> Callable[[Group], Iterator[tuple]]:
        def answer(group: Group) -> Iterator[tuple]:
            found = zstandard.ZstdCompressor(level=3).compress(block.value.answers(tokens_of(group)[0], blocks[number]).tobytes())
            head = np.array([number, len(found)], np.uint32).tobytes()
            yield group.number, head + found + bytes(-len(found) % 4)

        return answer

    found = []
    for number, ends in enumerate(blocks):
        block = share(Filters(filters.where(F.col("part").between(*ends)).collect(), buckets))
        found.append(stored(each_group(packed, probed(number, block), "group long, places binary"), "levels"))
        block.destroy()
    packed = with_marks(packed, reduce(DataFrame.union, found))

    def scored(group: Group) -> Iterator[tuple]:
        keys, texts = tokens_of(group)
        n = len(group.ids)
        exact = frequent.value.exact(keys)
        common = exact >= 0
        base = np.bincount(texts[common], np.log10(exact[common] + 0.5), n)
        known = np.bincount(texts[common], minlength=n)
        scores = np.bincount(texts, log_probabilities(*_all_levels(keys, group.marks, blocks, buckets), tokens, words), n)
        ids = np.array([x if x is not None else 0 for x in group.ids], np.int64)
        own = np.rec.fromarrays([ids, [x is None for x in group.ids], np.bincount(texts, minlength=n), scores], names="id,none,tokens,score")
        yield own_bucket(group), group.number, own.tobytes(), np.arange(n, dtype=np.uint32).tobytes(), base.tobytes(), known.astype(np.int64).tobytes()
        rare, texts = keys[~common], texts[~common]
        order = np.lexsort((texts, rare))
        rare, texts = rare[order], texts[order]
        first = np.flatnonzero(np.concatenate(([True], (np.diff(rare) != 0) | (np.diff(texts) != 0)))) if len(rare) else order
        times = np.diff(np.append(first, len(rare))).astype(np.uint32)
        rare, texts = rare[first], texts[first]
        for bucket, columns in by_bucket(rare, buckets, rare, texts.astype(np.uint32), times, group.flags[texts]):
            yield bucket, group.number, *columns

    def shares(rows: pd.DataFrame) -> pd.DataFrame:
        keys, part = joined(rows["keys"], np.uint64)
        texts, times, known = joined(rows["texts"], np.uint32)[0], joined(rows["times"], np.uint32)[0].astype(np.int64), joined(rows["learned"], bool)[0]
        _, which = np.unique(keys, return_inverse=True)
        counts = np.bincount(which, times * known)[which]
        out = []
        edges = np.searchsorted(part, np.arange(len(rows) + 1))
        for group, a, b in zip(rows["group"], edges, edges[1:]):
            own, at = np.unique(texts[a:b], return_inverse=True)
            base = np.bincount(at, times[a:b] * np.log10(counts[a:b] + 0.5))
            out.append((group, b"", own.tobytes(), base.tobytes(), np.bincount(at, times[a:b] * (counts[a:b] > 0)).astype(np.int64).tobytes()))
        return pd.DataFrame(out, columns=list(rows.columns[1:]))

    scale = np.log10(tokens + 0.5 * (words + 1))

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        kind = np.dtype([("id", np.int64), ("none", bool), ("tokens", np.int64), ("score", float)])
        own = np.frombuffer(next(k for k in rows["keys"] if k), kind)
        texts = joined(rows["texts"], np.uint32)[0]
        base = np.bincount(texts, joined(rows["times"], float)[0], len(own)) - own["tokens"] * scale
        known = np.bincount(texts, joined(rows["learned"], np.int64)[0], len(own)).astype(np.int64)
        ids = pd.array(own["id"].copy(), "Int64")
        ids[own["none"]] = pd.NA
        return pd.DataFrame(
            {"doc_id": ids, "n_tokens": own["tokens"], "n_known": known, "train_tokens": tokens, "base_score": base, "score": own["score"]}
        )

    sums = "group long, keys binary, texts binary, times binary, learned binary"
    sent = each_group(packed, scored, f"bucket long, {sums}")
    return exchange(sent, shares, sums).groupBy("group").applyInPandas(added, SCORES)
