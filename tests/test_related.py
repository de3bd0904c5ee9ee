"""Related repositories and recommendations on small made-up activity."""

from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

from pyspark.sql import functions as F

from eventlake.operators.numbering import numbered
from eventlake.operators.related import repo_co_contributors_top, repo_recommendations, shared_counts

SCHEMA = "actor_login string, repo_name string"


def test_shared_counts_whatever_the_block_length(spark):
    random = Random(5)
    edges = {(a, r) for a in range(12) for r in range(40) if random.random() < (0.9 if a == 0 else 0.2)}
    wanted = Counter(p for a in range(12) for p in combinations(sorted(r for b, r in edges if a == b), 2))
    for block in (1, 7, 100):
        found = shared_counts(spark.createDataFrame(sorted(edges), "actor long, repo long"), block).collect()
        assert len(found) == len(wanted) and {(r.a, r.b): r.shared for r in found} == wanted


def test_ties_bots_and_repeated_events(spark):
    rows = [("ann", "b/x"), ("ann", "B/x"), ("ann", "a/é"), ("ann", "b/x"), ("bo", "b/x"), ("bo", "a/é"), ("", "a/é"), ("", "c/c"), ("ci[bot]", "c/c"), ("ci[bot]", "b/x")]
    found = repo_co_contributors_top(spark.createDataFrame(rows, SCHEMA), k=1).collect()
    assert sorted(map(tuple, found)) == [("B/x", 1, "a/é", 1), ("a/é", 1, "b/x", 2), ("b/x", 1, "a/é", 2)]
    assert repo_co_contributors_top(spark.createDataFrame([], SCHEMA)).collect() == []


def test_recommendations_find_held_out_activity(spark):
    # Made-up activity: four circles of actors, each with twelve repositories of its own, and one that all work on.
    random = Random(3)
    all_rows = [(f"actor{a}", f"circle{a % 4}/repo{r}") for a in range(80) for r in random.sample(range(12), 7)]
    held = [row for n, row in enumerate(all_rows) if n % 7 == 0]
    seen = sorted(set(all_rows) - set(held)) + [(f"actor{a}", "all/all") for a in range(80)] + [("new", "lone/repo"), ("ci[bot]", "all/all")]
    found = [tuple(r) for r in repo_recommendations(spark.createDataFrame(seen, SCHEMA), k=6).collect()]
    pairs = {(actor, repo) for actor, _, repo, _ in found}
    assert len(pairs & set(held)) >= 0.9 * len(held)  # the busiest repositories alone would find an eighth
    assert not pairs & set(seen) and len(pairs) == len(found) == 6 * 81
    assert {repo for actor, rank, repo, _ in found if actor == "new" and rank == 1} == {"all/all"}
    assert repo_recommendations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_numbers_are_dense(spark):
    rows = spark.range(1000).repartition(7).where("id % 3 = 0")
    found = numbered(rows, start=5).collect()
    assert sorted(r.number for r in found) == list(range(5, 5 + 334)) and len({r.id for r in found}) == 334
    assert numbered(rows.where(F.lit(False))).collect() == []


def test_only_the_best_pairs_leave_a_block(spark):
    # Made-up activity: three actors on all of 300 repositories, who make 89,700 pairs.
    edges = spark.createDataFrame([(a, r) for a in range(3) for r in range(300)], "actor long, repo long")
    found = shared_counts(edges, block=100, k=2).collect()
    assert len(found) == 300 * 3 * 2 and {r.shared for r in found} == {3}
    assert sorted(r.b for r in found if r.a == 0) == [1, 2, 100, 101, 200, 201]
