"""Graph analytics over the actor-repository activity graph.

The graph is bipartite: an edge joins a human contributor (non-empty login
without the ``[bot]`` suffix) and a repository the actor has events on.
Both jobs iterate joins of the edge list with a per-node table and never
expand an actor's repositories into repository pairs, so an actor active on
many repositories costs one edge per repository. Each iteration's node table
is written to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute from the last iteration only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions import events as E
from eventlake.operators.components import connected_components
from eventlake.session import stored

LIST_LENGTH = 1000  # neighbours of a node in one list, about


def human_edges(silver: DataFrame) -> DataFrame:
    """Distinct (actor_login, repo_name) pairs of human contributors."""
    return silver.where(E.is_human_contributor(F.col("actor_login"))).select("actor_login", "repo_name").distinct()


def _numbered(silver: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Every repository's ``repo`` number, and the edges as (actor, repo) numbers; actors' numbers are negative."""
    repos = stored(silver.select("repo_name").distinct().withColumn("repo", F.monotonically_increasing_id()), "repositories")
    edges = human_edges(silver)
    actors = stored(edges.select("actor_login").distinct().withColumn("actor", -1 - F.monotonically_increasing_id()), "contributors")
    return repos, stored(edges.join(repos, "repo_name").join(actors, "actor_login").select("actor", "repo"), "edges")


def repo_connected_components(silver: DataFrame) -> DataFrame:
    """Each repository's component (its smallest repository name) and component size.

    The number of rounds grows with the logarithm of the longest chain of
    repositories; one without human contributors is a component of its own.
    """
    repos, edges = _numbered(silver)
    parts = connected_components(edges, "actor", "repo").withColumnRenamed("node", "repo")
    placed = repos.join(parts, "repo", "left").select("repo_name", F.coalesce("component", "repo").alias("part"))
    sizes = placed.groupBy("part").agg(F.min("repo_name").alias("component"), F.count(F.lit(1)).alias("component_size"))
    return placed.join(sizes, "part").select("repo_name", "component", "component_size")


def _sent_lists(edges: DataFrame, sender: str, receiver: str) -> DataFrame:
    """``sender, degree, receivers``: each sender's receivers, in several lists if there are many."""
    degree = edges.groupBy(sender).agg(F.count(F.lit(1)).alias("degree"))
    part = F.pmod(F.xxhash64(receiver), F.ceil(F.col("degree") / LIST_LENGTH))
    lists = edges.join(degree, sender).groupBy(F.col(sender).alias("sender"), "degree", part.alias("part"))
    return stored(lists.agg(F.collect_list(receiver).alias("receivers")).drop("part"), "neighbours")


def repo_pagerank(silver: DataFrame, damping: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """PageRank of repository nodes on the undirected actor-repository graph.

    Uniform teleport over all nodes; every node has an edge, so no rank leaks.
    Repositories are ranked from the actors and then actors from the
    repositories, in turn, until the ranks that follow from the others differ
    from the present ones by less than ``tolerance`` in total.

    A side moves beyond the ranks that follow, by the factors of the cyclic
    Chebyshev iteration. At a damping of 0.85 a round so shrinks the change to
    a third, where plain rounds leave 85 % of it, and the fixed point is the same.
    """
    repos, edges = _numbered(silver)
    sides = {"repo": _sent_lists(edges, "actor", "repo"), "actor": _sent_lists(edges, "repo", "actor")}
    ranks = {side: edges.select(F.col(side).alias("node")).distinct() for side in sides}
    n = sum(nodes.count() for nodes in ranks.values())
    if n == 0:
        return silver.sparkSession.createDataFrame([], "repo_name string, score double")
    ranks = {side: stored(nodes.withColumn("score", F.lit(1.0 / n)), "ranks") for side, nodes in ranks.items()}
    factor, step, delta = 1.0, 0, tolerance
    while delta >= tolerance:
        delta = 0.0
        for side, other in (("repo", "actor"), ("actor", "repo")):
            senders = ranks[other].select(F.col("node").alias("sender"), "score").hint("shuffle_hash")
            sent = sides[side].join(senders, "sender").select(F.explode("receivers").alias("node"), (F.col("score") / F.col("degree")).alias("share"))
            follows = F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("incoming")
            received = sent.groupBy("node").agg(F.sum("share").alias("incoming")).select("node", follows.alias("follows"))
            moved = received.join(ranks[side].hint("shuffle_hash"), "node").withColumn("change", F.col("follows") - F.col("score"))
            ranks[side] = stored(moved.select("node", (F.col("score") + F.lit(factor) * F.col("change")).alias("score"), F.abs("change").alias("change")), "ranks")
            delta += ranks[side].agg(F.sum("change")).first()[0]
            step += 1
            factor = 1.0 / (1.0 - damping**2 * factor / (2.0 if step == 1 else 4.0))
    return repos.join(ranks["repo"].withColumnRenamed("node", "repo"), "repo").select("repo_name", "score")
