"""Approximate analytics: sketches, quantiles, samples and heavy hitters.

Distinct counts use DataSketches HLL sketches (``hll_sketch_agg``): a sketch
is a few kilobytes whatever the data size, merges across tasks and across
days, and keeps small counts as exact coupons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions import events as E

LG_K = 14


def _sketch(col: str, lg_k: int = LG_K):
    return F.hll_sketch_agg(E.sketch_key(F.col(col)), lg_k)


def approx_distinct_actors_hourly(silver: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Per batch hour: exact events and estimated distinct actors and repositories."""
    return silver.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(_sketch("actor_login", lg_k)).alias("actors_estimate"),
        F.hll_sketch_estimate(_sketch("repo_name", lg_k)).alias("repos_estimate"),
    )


def approx_daily_active_actors(silver: DataFrame, lg_k: int = LG_K) -> DataFrame:
    """Estimated distinct actors per event day and over that day and the six before it.

    One sketch per day; each day's sketch is sent to the seven days whose
    rolling week contains it and unioned there, so no day is joined to another.
    """
    daily = (
        silver.where(F.col("created_at").isNotNull())
        .groupBy(F.to_date("created_at").alias("day"))
        .agg(_sketch("actor_login", lg_k).alias("sketch"))
    )
    spread = daily.select(
        "sketch", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("offset"), "day"
    ).select(F.date_add("day", F.col("offset")).alias("day"), "offset", "sketch")
    return (
        spread.groupBy("day")
        .agg(
            F.hll_union_agg(F.when(F.col("offset") == 0, F.col("sketch"))).alias("dau"),
            F.hll_union_agg("sketch").alias("wau"),
            F.count_if(F.col("offset") == 0).alias("present"),
        )
        .where(F.col("present") > 0)
        .select("day", F.hll_sketch_estimate("dau").alias("dau_estimate"), F.hll_sketch_estimate("wau").alias("wau_estimate"))
    )


def approx_actor_event_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of events per actor."""
    per_actor = silver.groupBy("actor_login").agg(F.count(F.lit(1)).alias("n"))
    qs = [0.5, 0.9, 0.99]
    row = per_actor.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return row.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("value"))).alias("z")
    ).select(F.col("z.q").alias("q"), F.col("z.value").cast("bigint").alias("value"))


def stratified_event_sample(silver: DataFrame, fractions: dict[str, float] | None = None, seed: int = 42,
                            default_fraction: float = 0.01) -> DataFrame:
    """Each row kept independently with its category's fraction (default 1% each).

    A row is drawn by a hash of the seed, its values and its number among
    identical rows, so file splits and partitions never change the sample.
    """
    cols = silver.columns
    cats = [*E.EVENT_CATEGORIES, E.OTHER_CATEGORY]
    share = F.create_map(*[F.lit(x) for c in cats for x in (c, float((fractions or {}).get(c, default_fraction)))])
    copies = silver.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    # Copies are numbered in blocks, so a row repeated very often never makes one long array.
    block, last = F.lit(4096), F.col("_copies") - 1
    numbered = copies.withColumn("_start", F.explode(F.sequence(F.lit(0).cast("long"), last, block.cast("long"))))
    numbered = numbered.withColumn("_copy", F.explode(F.sequence("_start", F.least(last, F.col("_start") + block - 1))))
    drawn = F.xxhash64(F.lit(seed), *cols, *[F.col(c).isNull() for c in cols], "_copy")
    return numbered.where(F.pmod(drawn, F.lit(1 << 52)) / float(1 << 52) < F.element_at(share, F.col("event_category"))).select(*cols)


def approx_top_repos(silver: DataFrame, threshold_fraction: float = 0.01, sample_hits: int = 2000,
                     seed: int = 7) -> DataFrame:
    """Repositories holding at least ``threshold_fraction`` of all events.

    A Bernoulli sample sized so a repository at the threshold expects
    ``sample_hits`` sampled rows finds the candidates (sampled share at least
    half the threshold). The sampled shares sum to one, so there are at most
    2 / threshold_fraction candidates whatever the data size; only they are
    counted exactly, through a semi-join with that short list, so
    the estimates are exact counts and no group-by runs over every repository.
    """
    n = silver.count()
    if n == 0:
        return silver.sparkSession.createDataFrame([], "repo_name string, events_estimate bigint")
    threshold = threshold_fraction * n
    p = min(1.0, sample_hits / threshold)
    sampled = silver.sample(False, p, seed) if p < 1.0 else silver
    candidates = (
        sampled.groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("hits"))
        .where(F.col("hits") >= 0.5 * threshold * p)
        .select("repo_name")
    )
    return (
        silver.join(candidates, "repo_name", "left_semi")
        .groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("events_estimate"))
        .where(F.col("events_estimate") >= threshold)
    )
