"""Gold: the five aggregate tables built from silver rows.

Each is one ``groupBy`` whose conditional counts fuse into a single partial
and final hash aggregate. Exact distinct counts are planned by Spark as a
(group, value) de-duplication followed by a count, so a hot repository or
actor is split by its distinct values before the final merge rather than
collected in one task. The top-100 cuts run as ``TakeOrderedAndProject``:
each partition keeps its own best 100 and only those reach the final sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.silver import SILVER_CTE

TOP_K = 100


def _is(type_name: str):
    return F.col("type") == type_name


def top_repos(silver: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most active repositories, ties by name in binary order."""
    return (
        silver.groupBy("repo_name")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(_is("PushEvent")).alias("push_count"),
            F.count_if(_is("WatchEvent")).alias("star_count"),
            F.count_if(_is("ForkEvent")).alias("fork_count"),
            F.count_if(_is("PullRequestEvent")).alias("pr_count"),
            F.count_distinct("actor_login").alias("unique_contributors"),
        )
        .orderBy(F.desc("total_events"), F.asc("repo_name"))
        .limit(k)
    )


def event_distribution(silver: DataFrame) -> DataFrame:
    """Events per (type, category), largest first, ties by type."""
    return (
        silver.groupBy("type", "event_category")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.desc("count"), F.asc("type"))
    )


def hourly_activity(silver: DataFrame) -> DataFrame:
    """Events, pushes and distinct actors per hour of day of the event time; null hour last."""
    return (
        silver.groupBy("hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_if(_is("PushEvent")).alias("push_count"),
            F.count_distinct("actor_login").alias("unique_actors"),
        )
        .orderBy(F.asc_nulls_last("hour_of_day"))
    )


def top_contributors(silver: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k most active actors, automation accounts included, ties by login."""
    return (
        silver.groupBy("actor_login")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("repo_name").alias("unique_repos"),
            F.count_if(_is("PushEvent")).alias("push_count"),
            F.count_if(F.col("is_org_event")).alias("org_events"),
        )
        .orderBy(F.desc("total_events"), F.asc("actor_login"))
        .limit(k)
    )


def org_summary(silver: DataFrame) -> DataFrame:
    """Events, distinct actors and distinct repositories on each side of the org flag."""
    return silver.groupBy("is_org_event").agg(
        F.count(F.lit(1)).alias("total_events"),
        F.count_distinct("actor_login").alias("unique_actors"),
        F.count_distinct("repo_name").alias("unique_repos"),
    )


# Builders of the published tables, by table name.
GOLD_BUILDERS = {
    "top_repos": top_repos,
    "event_distribution": event_distribution,
    "hourly_activity": hourly_activity,
    "top_contributors": top_contributors,
    "org_summary": org_summary,
}


def gold_tables(silver: DataFrame) -> dict[str, DataFrame]:
    """All five gold tables over one batch of silver rows (a range is one batch)."""
    return {name: build(silver) for name, build in GOLD_BUILDERS.items()}


# Reference SQL (DuckDB) of the gold tables over the silver rows.
TOP_REPOS_SQL = SILVER_CTE + """
SELECT repo_name, count(*) AS total_events,
       count_if(type = 'PushEvent') AS push_count, count_if(type = 'WatchEvent') AS star_count,
       count_if(type = 'ForkEvent') AS fork_count, count_if(type = 'PullRequestEvent') AS pr_count,
       count(DISTINCT actor_login) AS unique_contributors
FROM silver GROUP BY repo_name ORDER BY total_events DESC, repo_name LIMIT 100
"""

EVENT_DISTRIBUTION_SQL = SILVER_CTE + """
SELECT type, event_category, count(*) AS count FROM silver
GROUP BY type, event_category ORDER BY count DESC, type
"""

HOURLY_ACTIVITY_SQL = SILVER_CTE + """
SELECT hour_of_day, count(*) AS total_events, count_if(type = 'PushEvent') AS push_count,
       count(DISTINCT actor_login) AS unique_actors
FROM silver GROUP BY hour_of_day ORDER BY hour_of_day NULLS LAST
"""

TOP_CONTRIBUTORS_SQL = SILVER_CTE + """
SELECT actor_login, count(*) AS total_events, count(DISTINCT repo_name) AS unique_repos,
       count_if(type = 'PushEvent') AS push_count, count_if(is_org_event) AS org_events
FROM silver GROUP BY actor_login ORDER BY total_events DESC, actor_login LIMIT 100
"""

ORG_SUMMARY_SQL = SILVER_CTE + """
SELECT is_org_event, count(*) AS total_events, count(DISTINCT actor_login) AS unique_actors,
       count(DISTINCT repo_name) AS unique_repos
FROM silver GROUP BY is_org_event
"""
