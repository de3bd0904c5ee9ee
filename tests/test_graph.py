"""Graph jobs agree with a brute-force computation on the collected edges."""

from __future__ import annotations


from pyspark.sql import functions as F

from eventlake import runs
from eventlake.operators import graph as GR
from tests.conftest import sample_dir

FOLDER = sample_dir("sf0.01")


def _edges(silver):
    return [(r["actor_login"], r["repo_name"]) for r in GR.human_edges(silver).collect()]


def test_components_match_union_find(spark):
    silver = runs.silver(spark, FOLDER)
    repos = [r["repo_name"] for r in silver.select("repo_name").distinct().collect()]
    parent = {("r", x): ("r", x) for x in repos}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for actor, repo in _edges(silver):
        parent.setdefault(("a", actor), ("a", actor))
        ra, rb = find(("a", actor)), find(("r", repo))
        if ra != rb:
            parent[ra] = rb
    groups: dict = {}
    for x in repos:
        groups.setdefault(find(("r", x)), []).append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r["repo_name"]: (r["component"], r["component_size"]) for r in GR.repo_connected_components(silver).collect()}
    assert got == expected


def test_components_on_small_made_up_graph(spark):
    # Made-up rows: two chains joined through one shared actor, a bot edge
    # that must not connect, and a repository with only an empty login.
    rows = [("u1", "a/1"), ("u1", "a/2"), ("u2", "a/2"), ("u2", "b/1"), ("x[bot]", "b/1"), ("x[bot]", "c/1"),
            ("", "d/1"), ("u3", "c/1"), ("u3", "c/2")]
    silver = spark.createDataFrame(rows, "actor_login string, repo_name string")
    got = {r["repo_name"]: (r["component"], r["component_size"]) for r in GR.repo_connected_components(silver).collect()}
    assert got == {"a/1": ("a/1", 3), "a/2": ("a/1", 3), "b/1": ("a/1", 3), "c/1": ("c/1", 2), "c/2": ("c/1", 2),
                   "d/1": ("d/1", 1)}


def test_pagerank_matches_power_iteration(spark):
    import numpy as np

    rows = [("u1", "a/1"), ("u1", "a/2"), ("u2", "a/2"), ("u2", "b/1"), ("u3", "b/1"), ("u3", "a/1"), ("u4", "c/1")]
    silver = spark.createDataFrame(rows, "actor_login string, repo_name string")
    nodes = sorted({("a", a) for a, _ in rows} | {("r", r) for _, r in rows})
    idx = {n: i for i, n in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for a, r in rows:
        m[idx[("r", r)], idx[("a", a)]] = 1
        m[idx[("a", a)], idx[("r", r)]] = 1
    m = m / m.sum(axis=0)
    pr = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        nxt = 0.15 / len(nodes) + 0.85 * m @ pr
        if np.abs(nxt - pr).sum() < 1e-12:
            break
        pr = nxt
    got = {r["repo_name"]: r["score"] for r in GR.repo_pagerank(silver).collect()}
    for (kind, name), i in idx.items():
        if kind == "r":
            assert abs(got[name] - pr[i]) < 1e-8


def test_pagerank_needs_few_rounds(spark, monkeypatch):
    # Made-up activity: a chain of repositories, in which plain rounds shrink the change by 0.85 only.
    rows = [(f"u{i}", f"a/{i + j}") for i in range(40) for j in (0, 1)]
    written = []
    monkeypatch.setattr(GR, "stored", lambda df, name, keep=GR.stored: written.append(name) or keep(df, name))
    scores = GR.repo_pagerank(spark.createDataFrame(rows, "actor_login string, repo_name string"))
    assert 2 < written.count("ranks") <= 2 + 2 * 22
    assert scores.count() == 41
