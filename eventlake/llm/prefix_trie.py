"""The trie of conversations that begin alike, and the tokens saved by storing shared turns once.

Every turn gets a 128-bit key of all turns up to it, so a node of the trie is a
key. A conversation is the list of its keys, cut into segments of bounded
length, each with the last key before it in front. Sorted by keys, the
segments are dealt to shards of even size, whatever they share. A shard writes
its part of the trie as balanced parentheses and reads off each node's
subtree: where it closes, how many leaves it has, what it saves.

A subtree that lies in one shard is finished there. The others hang from spines:
the paths at a shard's edges and those that go on in a further segment. Their
parts are added up by key, and sums over subtrees follow from one chosen path
for each node.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.parentheses import Parentheses
from eventlake.session import stored

WORD = r"[^\x20\x09-\x0D]+"
FINISHED, PART, PATH = 0, 1, 2
NODES = (
    "kind int, key binary, parent binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, words long, ends string, shard int"
)
TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
SCHEMA = pa.schema([(name, TYPES[kind]) for name, kind in (column.split() for column in NODES.split(", "))])
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
EMPTY = sha256(b"").hexdigest()


def _segments(turns: DataFrame, conversations: DataFrame | None, segment_turns: int) -> DataFrame:
    """Each conversation's ``part`` numbers, ``keys``, ``words`` and whether it ``ends`` there."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turn = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        F.xxhash64(role, text).alias("first"),
        F.xxhash64(F.lit(1), text, role).alias("second"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "first", "second")
    placed = turn.withColumn("place", F.row_number().over(order)).withColumn("ends", F.lead(F.lit(1)).over(order).isNull())
    # A turn's hash depends on its place, so that the exclusive or of several stands for their order too.
    own = [F.xxhash64(F.lit(seed), "place", "first", "second") for seed in (2, 3)]
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = placed.withColumn("own", F.struct(own[0].alias("a"), own[1].alias("b")))
    keyed = keyed.withColumn("key", F.struct(F.bit_xor("own.a").over(so_far).alias("a"), F.bit_xor("own.b").over(so_far).alias("b")))
    before = F.struct(F.col("key.a").bitwiseXOR(F.col("own.a")).alias("a"), F.col("key.b").bitwiseXOR(F.col("own.b")).alias("b"))
    part = F.floor((F.col("place") - 1) / segment_turns).cast("long")
    rows = keyed.select("conv_id", part.alias("part"), "place", "key", before.alias("before"), "words", "ends")
    grouped = rows.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(F.struct("place", "key", "before", "words"))).alias("t"), F.bool_or("ends").alias("ends")
    )
    found = grouped.select(
        "conv_id", "part", F.concat(F.array(F.col("t")[0]["before"]), F.col("t.key")).alias("keys"), F.col("t.words").alias("words"), "ends"
    )
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    without = ids.join(turn.select("conv_id"), "conv_id", "left_anti")
    zero = F.struct(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    return found.union(
        without.select("conv_id", F.lit(0).cast("long"), F.array(zero), F.array().cast("array<long>"), F.lit(True))
    )


def _shard(convs: np.ndarray, depths: np.ndarray, going_on: np.ndarray, keys: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> pd.DataFrame:
    """The nodes of sorted segments; a segment has ``sizes`` rows of ``keys`` and its first key at ``depths``."""
    n, bounds = len(convs), np.concatenate(([0], np.cumsum(sizes)))
    segment = np.repeat(np.arange(n), sizes)
    place = np.arange(len(keys)) - bounds[segment]
    earlier = np.minimum(place + bounds[np.maximum(segment - 1, 0)], len(keys) - 1)
    same = (segment > 0) & (place < sizes[segment - 1]) & (keys == keys[earlier]).all(axis=1)
    differ = np.append(np.flatnonzero(~same), len(keys))
    shared = np.minimum(differ[np.searchsorted(differ, bounds[:-1])] - bounds[:-1], sizes)
    fresh = np.flatnonzero(place >= shared[segment])  # the turns that open a node
    closing = np.append(0, sizes[:-1]) - shared
    steps = np.repeat(np.tile([-1, 1], n + 1), np.append(np.column_stack((closing, sizes - shared)).ravel(), (sizes[-1], 0)))
    tree = Parentheses(steps)
    size, leaves, parent = tree.sizes(), tree.leaves(), tree.parents()
    nodes = np.arange(len(fresh))
    ends = np.cumsum(sizes - shared) - 1  # every segment's last node
    low, high = np.searchsorted(ends, nodes), np.searchsorted(ends, nodes + size)
    top = place[fresh] == 0
    continued = top & (depths[segment[fresh]] > 0)  # counted where the segment before it ends
    members = np.where(continued, 0, high - low)
    smallest = np.minimum.reduceat(np.append(convs, np.iinfo(np.int64).max), np.column_stack((low, high)).ravel())[::2]
    saved = np.concatenate(([0], np.cumsum(np.maximum(members - 1, 0) * words[fresh])))
    spines = going_on.copy()
    spines[[0, -1]] = True
    on_spine = np.concatenate(([0], np.cumsum(spines)))
    pending = top | (on_spine[high] > on_spine[low])
    hung = np.flatnonzero(~pending & pending[parent])
    inner = np.zeros((len(nodes), 3), np.int64)
    np.add.at(inner, parent[hung], np.column_stack((np.ones(len(hung), np.int64), leaves[hung], saved[hung + size[hung]] - saved[hung])))
    children = np.bincount(parent[parent >= 0], minlength=len(nodes))
    packed = [k.tobytes() for k in keys]
    final = ~pending
    out = pd.DataFrame(
        {
            "kind": np.where(final, FINISHED, PART),
            "key": [packed[i] if p else None for i, p in zip(fresh.tolist(), pending)],
            "parent": [packed[i - 1] if p and not t else None for i, p, t in zip(fresh.tolist(), pending | pending[parent], top)],
            "conv_id": smallest,
            "depth": depths[segment[fresh]] + place[fresh],
            "parent_conv_id": pd.array(smallest[parent], "Int64"),
            "n_convs": members,
            "n_children": np.where(final, children, inner[:, 0]),
            "n_leaves": np.where(final, leaves, inner[:, 1]),
            "saved_tokens": np.where(final, saved[nodes + size] - saved[nodes], inner[:, 2]),
            "words": words[fresh],
            "ends": "",
        }
    )
    out.loc[pending | pending[parent], "parent_conv_id"] = pd.NA
    stop = ~going_on
    at, listed = ends[stop], convs[stop].tolist()
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1])) if len(at) else at
    texts = {int(at[a]): ",".join(map(str, listed[a:b])) for a, b in zip(first.tolist(), [*first[1:].tolist(), len(at)])}
    column = [""] * len(nodes)
    for node, text in texts.items():
        column[node] = text
    out["ends"] = [sha256(t.encode()).hexdigest() if f and t else t for t, f in zip(column, final)]
    paths = np.flatnonzero(spines[segment] & ((place > 0) | (depths[segment] == 0)))
    spine = pd.DataFrame({"kind": PATH, "key": [packed[i] for i in paths.tolist()], "conv_id": convs[segment[paths]], "depth": (depths[segment] + place)[paths]})
    return pd.concat([out, spine], ignore_index=True)


def _digests(rows: DataFrame) -> DataFrame:
    """``key`` and the digest of its ``ends``, joined in the order of shards; they stream through, whatever their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, sha256()
        for batch in batches:
            done = []
            for own, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
                if own == key:
                    state.update(b"," + ends.encode())
                    continue
                if key is not None:
                    done.append((key, state.hexdigest()))
                key, state = own, sha256(ends.encode())
            yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())], names=["key", "digest"])
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([key], pa.binary()), pa.array([state.hexdigest()])], names=["key", "digest"])

    ordered = rows.where("ends != ''").select("key", "shard", "ends").repartition("key").sortWithinPartitions("key", "shard")
    return ordered.mapInArrow(run, "key binary, digest string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, segment_turns: int = 1000, shard_turns: int = 400_000) -> DataFrame:
    """One row for every different sequence of first turns (role and text) of the conversations.

    ``turns`` has ``conv_id``, ``turn`` (its order, null first), ``role`` and
    ``text``; a null role or text is an empty one, turns of equal order come in
    a fixed one, other columns are ignored. ``conversations`` may name further
    ``conv_id``s, which have no turns. The root is the empty sequence. A node's
    ``conv_id`` is the smallest of the ``n_convs`` that begin with it;
    ``parent_conv_id`` is its parent's, null for the root; ``n_children`` and
    ``n_leaves`` count nodes below it (a leaf counts itself); ``saved_tokens``
    sums, over its subtree, the words of the last text times the conversations
    that needn't repeat it; ``ends_sha256`` is the digest of the ids of the
    conversations that have no further turn. An empty table gives no rows.
    """
    segments = stored(_segments(turns, conversations, segment_turns), "conversation-segments")
    total = segments.agg(F.sum(F.size("keys"))).first()[0] or 0
    # Ids within equal keys spread copies of one conversation over as many shards as they need.
    dealt = segments.repartitionByRange(1 + total // shard_turns, "keys", "conv_id").sortWithinPartitions("keys", "conv_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        if not len(table):
            return
        keys = table.column("keys").combine_chunks()
        flat = keys.flatten()
        sizes = np.diff(keys.offsets.to_numpy())
        pairs = np.column_stack([flat.field(i).to_numpy() for i in range(2)])
        words = np.zeros(len(pairs), np.int64)
        tops = np.cumsum(sizes) - sizes
        inner = np.ones(len(pairs), bool)
        inner[tops] = False
        words[inner] = table.column("words").combine_chunks().flatten().to_numpy()
        depths = table.column("part").to_numpy() * segment_turns
        found = _shard(table.column("conv_id").to_numpy(), depths, ~table.column("ends").to_numpy(), pairs, sizes, words)
        found["shard"] = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pandas(found, schema=SCHEMA, preserve_index=False)

    nodes = stored(dealt.mapInArrow(run, NODES), "trie-nodes")
    parts = nodes.where(F.col("kind") == PART)
    paths = nodes.where(F.col("kind") == PATH).select("key", "depth", F.col("conv_id").alias("path"))
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    spine = parts.groupBy("key").agg(F.max("parent").alias("parent"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"), *sums)
    below = spine.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count(F.lit(1)).alias("more"))
    chosen = paths.groupBy("key").agg(F.min("path").alias("chosen"))
    spine = spine.join(below, "key", "left").join(chosen, "key").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    spine = spine.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long"))
    spine = stored(spine.withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("words")), "trie-spines")
    # Each node's own sums count on its chosen path alone; from the far end on they give those of subtrees.
    upward = Window.partitionBy("path").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    on_path = paths.join(spine.select("key", "chosen", "n_leaves", "saved_tokens"), "key")
    own = [F.sum(F.when(F.col("path") == F.col("chosen"), F.col(c)).otherwise(0)).over(upward).alias(c) for c in ("n_leaves", "saved_tokens")]
    totals = on_path.select("key", *own).groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    above = spine.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    merged = (
        spine.drop("n_leaves", "saved_tokens")
        .join(totals, "key")
        .join(above, "parent", "left")
        .join(_digests(parts), "key", "left")
        .withColumn("ends_sha256", F.coalesce("digest", F.lit(EMPTY)))
    )
    finished = nodes.where(F.col("kind") == FINISHED).withColumn("ends_sha256", F.when(F.col("ends") == "", EMPTY).otherwise(F.col("ends")))
    inside, hanging = finished.where("parent is null"), finished.where("parent is not null").drop("parent_conv_id").join(above, "parent")
    return inside.select(*COLUMNS).union(hanging.select(*COLUMNS)).union(merged.select(*COLUMNS))
