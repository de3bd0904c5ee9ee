"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each linked node with the smallest node it reaches: ``node``, ``component``.

    ``links`` holds one row per undirected link between two numeric node ids;
    rows with a null end and loops are ignored, repeated rows are harmless.
    Nodes without a link are not in the result.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at the smallest node it knows, then its smaller ones. The
    number of rounds grows with the logarithm of the longest path, and no node
    ever gathers its neighbours in one task: the smallest neighbour is
    aggregated before the shuffle, and the join back splits a node with many
    links. Each round is checkpointed, so a lost executor costs one round.
    """
    edges = (
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"), F.col(a).alias("a"), F.col(b).alias("b"))
        .where("a <> b")
        .select("u", "v")
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        outward = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        nearest = outward.groupBy("u").agg(F.min("v").alias("m"))
        edges = (
            outward.join(nearest, "u")
            .select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v"))
            .distinct()
            .checkpoint()
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            found = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
        before = state
