"""Related repositories by shared contributors, and recommendations built on them.

Counting the contributors that two repositories share is a product of the
sparse contributor-repository matrix with itself. It is computed in cells: the
repositories are cut into blocks by number, and every two blocks meet in a task
of their own, which holds the activity on these two alone. Pairs of
repositories so never leave their task, but for the best ones of each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.operators.graph import human_edges
from eventlake.operators.numbering import numbered
from eventlake.operators.silver import SILVER_CTE
from eventlake.session import stored

BLOCK = 1 << 16  # repositories in one block, at most
LEAST_SLICES = 32  # blocks that few repositories are cut into on one side, to keep a cluster busy
MET_AT_ONCE = 1 << 22  # meetings of two repositories at a contributor that are counted together


def _met(a_actor: np.ndarray, a_repo: np.ndarray, b_actor: np.ndarray, b_repo: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``a, b, shared`` of the pairs of two blocks, each ``a`` whole in one of the results."""
    order = np.argsort(b_actor, kind="stable")
    b_actor, (names, places) = b_actor[order], np.unique(b_repo[order], return_inverse=True)
    order = np.argsort(a_repo, kind="stable")
    a_actor, a_repo = a_actor[order], a_repo[order]
    first = np.searchsorted(b_actor, a_actor)
    sizes = np.searchsorted(b_actor, a_actor, "right") - first
    starts = np.flatnonzero(np.r_[True, a_repo[1:] != a_repo[:-1]])
    ends = np.r_[starts[1:], len(a_repo)]
    total = np.r_[0, np.cumsum(sizes)]
    row = 0
    while row < len(starts):
        after = max(row + 1, int(np.searchsorted(total[ends], total[starts[row]] + MET_AT_ONCE, "right")))
        edges = slice(starts[row], ends[after - 1])
        n = sizes[edges]
        number = np.int32 if max((after - row) * len(names), n.sum(), len(places)) < 2**31 else np.int64
        at = np.repeat((first[edges] - (total[edges] - total[edges.start])).astype(number), n) + np.arange(n.sum(), dtype=number)
        rows = np.repeat(np.arange(after - row) * len(names), ends[row:after] - starts[row:after])
        pairs, shared = np.unique(np.repeat(rows.astype(number), n) + places[at].astype(number), return_counts=True)
        a, b = a_repo[starts[row + pairs // len(names)]], names[pairs % len(names)]
        yield a[a != b], b[a != b], shared[a != b]
        row = after


def _best(a: np.ndarray, b: np.ndarray, shared: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` pairs of each ``a`` are that share most, equal ones by ``b``; pairs come in order of ``a, b``."""
    heads = np.flatnonzero(np.r_[True, a[1:] != a[:-1]]) if len(a) else np.zeros(0, int)
    lengths = np.diff(np.r_[heads, len(a)])
    # Most pairs share one actor; of these only the first k of each a can be among the best.
    single = np.r_[0, np.cumsum(shared == 1)]
    near = np.flatnonzero((shared > 1) | (single[:-1] - np.repeat(single[heads], lengths) < k))
    group = np.repeat(np.arange(len(heads)), lengths)[near]
    most = shared.max(initial=0) + 1
    order = np.argsort(group * most + (most - 1 - shared[near]), kind="stable")
    return near[order[np.arange(len(near)) - np.searchsorted(group, group) < k]]


def shared_counts(edges: DataFrame, block: int = BLOCK, k: int | None = None) -> DataFrame:
    """``a, b, shared``: how many actors each two linked repositories share, for ``a < b``.

    ``edges`` has one row for each ``actor`` and ``repo``, both numbers; the
    repositories' should be dense. With ``k``, pairs stand both ways, and of
    those of an ``a`` with one block only the ``k`` that share most, equal ones
    by ``b``: the best ``k`` of all are among them.
    """
    low, high = edges.agg(F.min("repo"), F.max("repo")).first()
    if low is None:
        return edges.select(F.col("repo").alias("a"), F.col("repo").alias("b"), F.lit(0).cast("long").alias("shared"))
    width = min(block, (high - low) // LEAST_SLICES + 1)

    def count(cell: pa.Table) -> pa.Table:
        first, actor, repo = (cell[c].to_numpy() for c in ("first", "actor", "repo"))
        found = [[np.zeros(0, np.int64)] * 3]
        if first.any() and not first.all():
            for a, b, shared in _met(actor[first], repo[first], actor[~first], repo[~first]):
                keep = np.flatnonzero(a < b) if k is None else _best(a, b, shared, k)
                found.append([a[keep], b[keep], shared[keep]])
        return pa.table([np.concatenate(c).astype(np.int64) for c in zip(*found)], names=["a", "b", "shared"])

    def block_of(size: int):
        return F.floor((F.col("repo") - low) / size).cast("int")

    def blocks(size: int):
        return F.explode(F.sequence(F.lit(0), F.lit((high - low) // size)))

    sent = edges.select("actor", "repo", F.lit(True).alias("first"), block_of(width).alias("i"), blocks(block).alias("j"))
    others = edges.select("actor", "repo", F.lit(False).alias("first"), blocks(width).alias("i"), block_of(block).alias("j"))
    return sent.unionByName(others).groupBy("i", "j").applyInArrow(count, "a long, b long, shared long")


def _related(silver: DataFrame, k: int, block: int = BLOCK) -> tuple[DataFrame, DataFrame, DataFrame, DataFrame]:
    """Numbered repositories, in the order of their names, numbered actors, who works on what, and ``repo, rank, related, shared``."""
    edges = human_edges(silver)
    repos = stored(numbered(edges.select("repo_name").distinct().orderBy("repo_name"), "repo"), "repositories")
    links = stored(edges.join(repos, "repo_name").select("actor_login", "repo"), "contributions")
    actors = stored(links.select("actor_login").distinct().withColumn("actor", F.monotonically_increasing_id()), "contributors")
    links = stored(links.join(actors, "actor_login").select("actor", "repo"), "links")
    best = Window.partitionBy("a").orderBy(F.desc("shared"), "b")
    top = shared_counts(links, block, k).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return repos, actors, links, top.select(F.col("a").alias("repo"), "rank", F.col("b").alias("related"), "shared")


def repo_co_contributors_top(silver: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """For each repository the ``k`` that share the most human contributors with it.

    Equal ones rank by name. Repositories are numbered in the order of their
    names, so that pairs are counted and ranked as numbers; names return for
    the ranked rows alone.
    """
    repos, _, _, top = _related(silver, k, block)
    related = repos.select(F.col("repo").alias("related"), F.col("repo_name").alias("related_repo"))
    return top.join(repos, "repo").join(related, "related").select("repo_name", "rank", "related_repo", "shared")


def repo_recommendations(silver: DataFrame, k: int = 10, neighbours: int = 50) -> DataFrame:
    """Up to ``k`` repositories for each human contributor that it hasn't been active on.

    A repository scores the contributors it shares with each of the actor's
    own, as far as it is among the ``neighbours`` most related ones of them.
    Where these don't fill the list, the repositories with the most
    contributors follow, with a score of 0. Returns ``actor_login, rank,
    repo_name, score``.

    Everything known of an actor meets once, as numbers: the related
    repositories, the busiest ones, and its own, which drop out.
    """
    repos, actors, links, top = _related(silver, neighbours)
    near = links.join(top, "repo").select("actor", F.col("related").alias("repo"), "shared")
    busiest = links.groupBy("repo").count().orderBy(F.desc("count"), "repo").limit(2 * k).collect()
    numbers = F.array(*[F.lit(r["repo"]) for r in busiest]).cast("array<long>")
    popular = actors.select("actor", F.posexplode(numbers).alias("place", "repo"))
    own = links.withColumn("own", F.lit(True))
    found = near.unionByName(popular, allowMissingColumns=True).unionByName(own, allowMissingColumns=True).repartition("actor")
    fresh = found.groupBy("actor", "repo").agg(F.coalesce(F.sum("shared"), F.lit(0)).alias("score"), F.min("place").alias("place"), F.max("own").alias("own"))
    best = Window.partitionBy("actor").orderBy(F.desc("score"), F.asc_nulls_last("place"), "repo")
    ranked = fresh.where("own IS NULL").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.join(actors, "actor").join(repos, "repo").select("actor_login", "rank", "repo_name", "score")


# Reference SQL (DuckDB).
REPO_CO_CONTRIBUTORS_TOP_SQL = SILVER_CTE + """,
e AS (SELECT DISTINCT actor_login, repo_name FROM silver WHERE actor_login <> '' AND NOT ends_with(actor_login, '[bot]')),
s AS (SELECT a.repo_name, b.repo_name AS related_repo, count(*) AS shared
      FROM e a JOIN e b ON a.actor_login = b.actor_login AND a.repo_name <> b.repo_name GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY repo_name ORDER BY shared DESC, related_repo) AS INTEGER) AS rank FROM s)
SELECT repo_name, rank, related_repo, shared FROM r WHERE rank <= 10
"""
