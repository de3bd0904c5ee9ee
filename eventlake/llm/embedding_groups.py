"""Near-duplicate embeddings by a forest of random projections.

Every tree splits the vectors again and again at the median of a random
projection, until a leaf has few of them. Vectors near a split go to both
sides (spill), and several trees split differently, so close vectors are very
likely to share a leaf somewhere. Within a leaf all cosines are computed in
double precision.

The directions are drawn from a seed and the medians come from a bounded
sample; all vectors are then indexed. Equal vectors are one node of the forest
with a weight. A leaf larger than ``BLOCK`` is compared block against block,
so no group of close vectors has to fit one task. A pair that shares several
leaves counts in the first alone, which allows counting links without listing
them: each comparison gives one row per vector, not per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.components import connected_components
from eventlake.session import stored

BLOCK = 1024
SAMPLE = 20_000


class Forest:
    """Random split trees over vectors of ``size`` components."""

    def __init__(self, sample: np.ndarray, size: int, total: int, trees: int, leaf: int, spill: float, seed: int = 7):
        self.depth = max(0, int(np.ceil(np.log2(max(1, total) / leaf))))
        self.directions = np.random.default_rng(seed).standard_normal((trees, self.depth, size))
        self.directions /= np.linalg.norm(self.directions, axis=2, keepdims=True)
        self.trees, self.spill = trees, spill
        # Medians of nodes that few sampled vectors reach are left out; those nodes split at zero.
        self.medians: dict[tuple[int, int], float] = {}
        for tree in range(trees):
            nodes = np.ones(len(sample), np.int64)
            for level in range(self.depth):
                at = sample @ self.directions[tree, level]
                order = np.argsort(nodes, kind="stable")
                ids, starts = np.unique(nodes[order], return_index=True)
                for node, rows in zip(ids.tolist(), np.split(order, starts[1:])):
                    if len(rows) >= 16:
                        self.medians[tree, node] = float(np.median(at[rows]))
                cuts = np.array([self.medians.get((tree, n), 0.0) for n in ids.tolist()])
                nodes = nodes * 2 + (at > cuts[np.searchsorted(ids, nodes)])

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of ``vectors`` and the leaves they fall into, numbered across all trees."""
        rows_out, leaves_out = [], []
        for tree in range(self.trees):
            rows, nodes = np.arange(len(vectors)), np.ones(len(vectors), np.int64)
            for level in range(self.depth):
                ids, which = np.unique(nodes, return_inverse=True)
                cuts = np.array([self.medians.get((tree, n), 0.0) for n in ids.tolist()])
                at = (vectors @ self.directions[tree, level])[rows] - cuts[which]
                low, high = at <= self.spill, at > -self.spill
                rows, nodes = np.concatenate((rows[low], rows[high])), np.concatenate((nodes[low] * 2, nodes[high] * 2 + 1))
            rows_out.append(rows)
            leaves_out.append(nodes * self.trees + tree)
        return np.concatenate(rows_out), np.concatenate(leaves_out)


def _unit(raw: pd.Series) -> np.ndarray:
    vectors = np.stack([np.frombuffer(x, np.float64) for x in raw])
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _compare(group: pd.DataFrame, min_cosine: float) -> pd.DataFrame:
    """Each node's linked weight in one leaf, or pair of blocks of it, and the smallest node of its part."""
    vectors, nodes, weights = _unit(group["vector"]), group["node"].to_numpy(), group["weight"].to_numpy()
    leaf = group["leaf"].iloc[0]
    links = vectors @ vectors.T >= min_cosine
    np.fill_diagonal(links, False)
    if group["a"].iloc[0] != group["b"].iloc[0]:
        block = group["block"].to_numpy()
        links &= block[:, None] != block[None, :]
    touched = np.flatnonzero(links.any(axis=1))
    links, nodes, weights = links[np.ix_(touched, touched)], nodes[touched], weights[touched]
    earlier = [x[x < leaf] for x in (np.asarray(group["leaves"].iloc[i]) for i in touched)]
    known, column = np.unique(np.concatenate([*earlier, np.zeros(0, np.int64)]), return_inverse=True)
    member = np.zeros((len(touched), len(known)), np.float32)
    member[np.repeat(np.arange(len(touched)), list(map(len, earlier))), column] = 1
    first = links & (member @ member.T == 0)
    label = nodes.copy()
    while len(label):
        lower = np.minimum(label, np.where(links, label[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (lower == label).all():
            break
        label = lower
    return pd.DataFrame({"node": nodes, "linked": first @ weights, "low": label})


def link_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    trees: int = 6,
    leaf: int = 512,
    spill: float = 0.03,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
) -> DataFrame:
    """Every row's ``vec_id``, ``n_links`` and ``component_id``.

    ``n_links`` counts the other rows found with a cosine of ``min_cosine`` or
    more; ``component_id`` is the smallest id reachable over such links.
    Vectors that are null, empty, zero, or hold a null, infinite or NaN
    component link with nothing, and vectors of different sizes never link.
    Rows without an id take part and get an id's component only from others;
    repeated rows are rows of their own. Other columns are ignored, an empty
    table gives no rows.
    """
    values = F.col(embedding).cast("array<double>")
    sound = F.coalesce(
        F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0), F.lit(False)
    )
    rows = stored(
        vectors.select(F.col(vec_id).cast("long").alias("vec_id"), F.when(sound, values).alias("v")).withColumn("_row", F.monotonically_increasing_id()),
        "vectors",
    )
    keyed = rows.where("v is not null").withColumn("key", F.sha2(F.to_json("v").cast("binary"), 256))
    # Rows of equal vectors are one node, numbered by one of its rows.
    groups = stored(
        keyed.groupBy("key").agg(F.min("_row").alias("node"), F.count(F.lit(1)).alias("weight"), F.min("vec_id").alias("first_id")), "vector-nodes"
    )
    nodes = stored(
        keyed.join(groups.select(F.col("node").alias("_row"), "weight"), "_row").select(F.col("_row").alias("node"), "weight", "v"), "distinct-vectors"
    )
    per_size = nodes.groupBy(F.size("v").alias("size")).count().collect()
    found = None
    for size, total in per_size:
        part = _links(nodes.where(F.size("v") == size), size, total, min_cosine, trees, leaf, spill)
        found = part if found is None else found.unionByName(part)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    found = stored(found, "vector-links")
    counts = found.groupBy("node").agg(F.sum("linked").cast("long").alias("linked"))
    parts = connected_components(found.select(F.col("node").alias("a"), F.col("low").alias("b")))
    labelled = (
        groups.join(counts, "node", "left")
        .join(parts, "node", "left")
        .select("key", "first_id", (F.coalesce("linked", F.lit(0)) + F.col("weight") - 1).alias("n_links"), F.coalesce("component", "node").alias("component"))
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    result = labelled.join(smallest, "component").select("key", "n_links", "component_id")
    linked = keyed.select("vec_id", "key").join(result, "key").select("vec_id", "n_links", "component_id")
    alone = rows.where("v is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone)


def _links(nodes: DataFrame, size: int, total: int, min_cosine: float, trees: int, leaf: int, spill: float) -> DataFrame:
    share = min(1.0, SAMPLE / total)
    drawn = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) / float(1 << 30) < share).select("v").limit(2 * SAMPLE).collect()
    sample = _unit(pd.Series([np.array(r["v"], np.float64).tobytes() for r in drawn])) if drawn else np.zeros((0, size))
    forest = nodes.sparkSession.sparkContext.broadcast(Forest(sample, size, total, trees, leaf, spill))

    def plant(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), 2000):
                part = batch.iloc[at : at + 2000]
                raw = pd.Series([np.asarray(v, np.float64).tobytes() for v in part["v"]])
                if not len(raw):
                    continue
                rows, leaves = forest.value.leaves(_unit(raw))
                order = np.lexsort((leaves, rows))
                own = np.split(leaves[order], np.cumsum(np.bincount(rows, minlength=len(part)))[:-1])
                yield pd.DataFrame({"node": part["node"].to_numpy(), "weight": part["weight"].to_numpy(), "vector": raw, "leaves": own})

    planted = stored(nodes.mapInPandas(plant, "node long, weight long, vector binary, leaves array<long>"), "planted-vectors")
    placed = planted.withColumn("leaf", F.explode("leaves"))
    sizes = placed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    blocks = placed.join(sizes, "leaf").withColumn("block", F.pmod(F.hash("node"), F.col("blocks")))
    pairs = blocks.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = pairs.withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")}).drop("other", "blocks")
    return pairs.groupBy("leaf", "a", "b").applyInPandas(lambda group: _compare(group, min_cosine), "node long, linked long, low long")
