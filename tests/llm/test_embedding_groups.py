"""Links found by the forest agree with all cosines computed at once."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from eventlake.llm import embedding_groups


def test_recall_near_the_threshold(spark):
    r = np.random.default_rng(5)
    base = r.standard_normal((3000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    cosine = r.uniform(0.9, 0.99, (3000, 1))
    away = r.standard_normal((3000, 64))
    away -= (away * base).sum(axis=1, keepdims=True) * base
    away /= np.linalg.norm(away, axis=1, keepdims=True)
    x = np.concatenate((base, cosine * base + np.sqrt(1 - cosine**2) * away))
    links = (x @ x.T >= 0.9).sum(axis=1) - 1
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = {g.vec_id: g.n_links for g in embedding_groups.link_embeddings(vectors, leaf=64).collect()}
    assert all(found[i] <= n for i, n in enumerate(links))
    assert sum(found.values()) >= 0.95 * links.sum() > 5000


def test_counts_and_components_are_exact_in_small_leaves(spark, monkeypatch):
    monkeypatch.setattr(embedding_groups, "BLOCK", 16)
    r = np.random.default_rng(3)
    centres = r.standard_normal((12, 8))
    x = np.concatenate([centres[r.integers(0, 12, 150)] + 0.15 * r.standard_normal((150, 8)), np.repeat(centres[:2], 20, axis=0)])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [float("inf")] + [1.0] * 7, [1.0, 2.0]]
    frame = spark.createDataFrame(rows + [(1000 + i, v) for i, v in enumerate(odd)], "vec_id long, embedding array<double>")
    got = {g.vec_id: (g.n_links, g.component_id) for g in embedding_groups.link_embeddings(frame.withColumn("node", F.lit("x")), leaf=64, spill=9.0).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = unit @ unit.T >= 0.9
    label = np.arange(len(x))
    for _ in range(len(x)):
        label = np.where(links, label[None, :], len(x)).min(axis=1)
    want = {i: (int(links[i].sum()) - 1, int(label[i])) for i in range(len(x))} | {1000 + i: (0, 1000 + i) for i in range(len(odd))}
    assert got == want
    assert embedding_groups.link_embeddings(frame.where("false")).collect() == []
