"""Reports served from the published gold tables, and small silver roll-ups.

The page readers sort a table of at most a hundred rows, so they answer in
well under a second whatever the size of the archive behind it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.silver import SILVER_CTE

MAX_PAGE = 100


def _check_limit(limit, low: int = 1, high: int | None = MAX_PAGE) -> int:
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise ValueError(f"limit must be an integer, got {limit!r}")
    if limit < low or (high is not None and limit > high):
        bound = f"{low} to {high}" if high is not None else f"at least {low}"
        raise ValueError(f"limit must be {bound}, got {limit}")
    return limit


def top_repos_page(top_repos: DataFrame, limit: int = 10) -> DataFrame:
    """First ``limit`` (1-100) rows of the top repositories table."""
    n = _check_limit(limit)
    return top_repos.orderBy(F.desc("total_events"), F.asc("repo_name")).limit(n)


def top_contributors_page(top_contributors: DataFrame, limit: int = 10) -> DataFrame:
    """First ``limit`` (1-100) rows of the top contributors table."""
    n = _check_limit(limit)
    return top_contributors.orderBy(F.desc("total_events"), F.asc("actor_login")).limit(n)


def event_distribution_report(event_distribution: DataFrame, limit: int | None = None) -> DataFrame:
    """All types by count descending, ties by type; optionally only the first ``limit``."""
    out = event_distribution.orderBy(F.desc("count"), F.asc("type"))
    if limit is not None:
        out = out.limit(_check_limit(limit, high=None))
    return out


def hourly_activity_report(hourly_activity: DataFrame) -> DataFrame:
    """All hours ascending, the null hour last."""
    return hourly_activity.orderBy(F.asc_nulls_last("hour_of_day"))


def summary_stats(event_distribution: DataFrame, top_repos: DataFrame, top_contributors: DataFrame) -> DataFrame:
    """One headline row over the published tables.

    The repository and contributor totals are the row counts of the capped
    top tables (at most 100 each), not true distinct counts. Empty input gives
    0, 0, 0 and a null most common type.
    """
    tagged = (
        event_distribution.select(F.lit("dist").alias("src"), "type", "count")
        .unionByName(top_repos.select(F.lit("repos").alias("src"), F.lit(None).cast("string").alias("type"), F.lit(None).cast("bigint").alias("count")))
        .unionByName(top_contributors.select(F.lit("actors").alias("src"), F.lit(None).cast("string").alias("type"), F.lit(None).cast("bigint").alias("count")))
    )
    is_dist = F.col("src") == "dist"
    rank_key = F.when(is_dist, F.struct((-F.col("count")).alias("neg_count"), F.col("type").alias("type")))
    return tagged.agg(
        F.coalesce(F.sum(F.when(is_dist, F.col("count"))), F.lit(0)).cast("bigint").alias("total_events"),
        F.count_if(F.col("src") == "repos").alias("total_repos_tracked"),
        F.count_if(F.col("src") == "actors").alias("total_contributors_tracked"),
        F.min_by(F.when(is_dist, F.col("type")), rank_key).alias("most_common_event"),
    )


def category_totals(silver: DataFrame) -> DataFrame:
    """Events per event category."""
    return silver.groupBy("event_category").agg(F.count(F.lit(1)).alias("count"))


def org_event_counts(silver: DataFrame) -> DataFrame:
    """Organisation events and all events as one row; zeros on empty input."""
    return silver.agg(
        F.count_if(F.col("is_org_event")).alias("org_events"),
        F.count(F.lit(1)).alias("total_events"),
    )


# Reference SQL (DuckDB) of the reports: the page and summary readers run on
# gold tables that are themselves computed from the silver rows.
CATEGORY_TOTALS_SQL = SILVER_CTE + """
SELECT event_category, count(*) AS count FROM silver GROUP BY event_category
"""

ORG_EVENT_COUNTS_SQL = SILVER_CTE + """
SELECT count_if(is_org_event) AS org_events, count(*) AS total_events FROM silver
"""

GOLD_CTE = SILVER_CTE + """,
dist AS (SELECT type, event_category, count(*) AS count FROM silver GROUP BY type, event_category),
repos AS (
  SELECT repo_name, count(*) AS total_events,
         count_if(type = 'PushEvent') AS push_count, count_if(type = 'WatchEvent') AS star_count,
         count_if(type = 'ForkEvent') AS fork_count, count_if(type = 'PullRequestEvent') AS pr_count,
         count(DISTINCT actor_login) AS unique_contributors
  FROM silver GROUP BY repo_name ORDER BY total_events DESC, repo_name LIMIT 100
),
actors AS (
  SELECT actor_login, count(*) AS total_events, count(DISTINCT repo_name) AS unique_repos,
         count_if(type = 'PushEvent') AS push_count, count_if(is_org_event) AS org_events
  FROM silver GROUP BY actor_login ORDER BY total_events DESC, actor_login LIMIT 100
),
hours AS (
  SELECT hour_of_day, count(*) AS total_events, count_if(type = 'PushEvent') AS push_count,
         count(DISTINCT actor_login) AS unique_actors
  FROM silver GROUP BY hour_of_day
)
"""

SUMMARY_STATS_SQL = GOLD_CTE + """
SELECT (SELECT coalesce(sum(count), 0) FROM dist) AS total_events,
       (SELECT count(*) FROM repos) AS total_repos_tracked,
       (SELECT count(*) FROM actors) AS total_contributors_tracked,
       (SELECT type FROM dist ORDER BY count DESC, type LIMIT 1) AS most_common_event
"""

TOP_REPOS_PAGE_SQL = GOLD_CTE + "SELECT * FROM repos ORDER BY total_events DESC, repo_name LIMIT 10"

TOP_CONTRIBUTORS_PAGE_SQL = GOLD_CTE + "SELECT * FROM actors ORDER BY total_events DESC, actor_login LIMIT 10"

EVENT_DISTRIBUTION_REPORT_SQL = GOLD_CTE + "SELECT * FROM dist ORDER BY count DESC, type"

HOURLY_ACTIVITY_REPORT_SQL = GOLD_CTE + "SELECT * FROM hours ORDER BY hour_of_day NULLS LAST"
