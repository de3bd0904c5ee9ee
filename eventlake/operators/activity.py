"""Activity analytics over silver rows: distributions, roll-ups and breakdowns.

All are single aggregations (hash aggregate with a map-side partial step),
so the shuffle carries one partial row per group and task, not the events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions import events as E
from eventlake.operators.silver import SILVER_CTE

WEEKDAY_COLUMNS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def events_per_actor_histogram(silver: DataFrame) -> DataFrame:
    """Actors and their events in power-of-two buckets of events per actor."""
    per_actor = silver.groupBy("actor_login").agg(F.count(F.lit(1)).alias("n"))
    bucket = F.expr("shiftleft(1L, CAST(floor(log2(n)) AS INT))")
    # log2 of an exact power of two can round below the integer; correct upward.
    bucket = F.when(bucket * 2 <= F.col("n"), bucket * 2).otherwise(bucket)
    return (
        per_actor.select(bucket.alias("bucket"), "n")
        .groupBy("bucket")
        .agg(F.count(F.lit(1)).alias("actors"), F.sum("n").cast("bigint").alias("events"))
    )


def repo_activity_percentiles(silver: DataFrame) -> DataFrame:
    """Nearest-rank percentiles of events per repository, per category and for 'all'.

    Per-repository counts are aggregated first; the percentile aggregate then
    keeps a map of distinct count values per group, which stays small.
    """
    per_cat = silver.groupBy("event_category", "repo_name").agg(F.count(F.lit(1)).alias("n"))
    per_all = silver.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("all").alias("event_category"), "repo_name", "n"
    )
    counts = per_cat.unionByName(per_all)
    return counts.groupBy("event_category").agg(
        F.count(F.lit(1)).alias("repos"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n)").cast("bigint").alias("p50"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY n)").cast("bigint").alias("p90"),
        F.expr("percentile_disc(0.99) WITHIN GROUP (ORDER BY n)").cast("bigint").alias("p99"),
        F.max("n").alias("max_events"),
    )


def owner_repo_rollup(silver: DataFrame) -> DataFrame:
    """Events and distinct actors rolled up repository -> owner -> grand total."""
    g = (
        silver.rollup("repo_owner", "repo_name")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("actor_login").alias("actors"),
            F.grouping_id().alias("gid"),
        )
    )
    level = F.when(F.col("gid") == 0, "repo").when(F.col("gid") == 1, "owner").otherwise("total")
    return g.select(level.alias("level"), "repo_owner", "repo_name", "events", "actors")


def category_org_cube(silver: DataFrame) -> DataFrame:
    """Events, actors and repositories for every subset of (category, org flag)."""
    return silver.cube("event_category", "is_org_event").agg(
        F.grouping("event_category").cast("boolean").alias("all_category"),
        F.grouping("is_org_event").cast("boolean").alias("all_org"),
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("actor_login").alias("actors"),
        F.count_distinct("repo_name").alias("repos"),
    ).select("event_category", "is_org_event", "all_category", "all_org", "events", "actors", "repos")


def type_by_weekday_pivot(silver: DataFrame) -> DataFrame:
    """Events per type with one column per ISO weekday, unknown day and total."""
    dow = F.col("day_of_week")
    return silver.groupBy("type").agg(
        *[F.count_if(dow == i + 1).alias(name) for i, name in enumerate(WEEKDAY_COLUMNS)],
        F.count_if(dow.isNull()).alias("unknown_day"),
        F.count(F.lit(1)).alias("total"),
    )


def org_activity_share_hourly(silver: DataFrame) -> DataFrame:
    """Per batch hour: events, organisation events, their share and distinct orgs."""
    return silver.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("is_org_event")).alias("org_events"),
        (F.count_if(F.col("is_org_event")) / F.count(F.lit(1))).alias("org_share"),
        F.count_distinct("org").alias("orgs"),
    )


def top_orgs(silver: DataFrame, k: int = 50) -> DataFrame:
    """The k most active organisations, ties by name."""
    return (
        silver.where(F.col("org").isNotNull())
        .groupBy("org")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("repo_name").alias("repos"),
            F.count_distinct("actor_login").alias("actors"),
            F.count_if(F.col("type") == "PushEvent").alias("push_count"),
        )
        .orderBy(F.desc("events"), F.asc("org"))
        .limit(k)
    )


def weekday_hour_heatmap(silver: DataFrame) -> DataFrame:
    """Events, distinct actors and pushes per (weekday, hour of day) of the event time."""
    return (
        silver.where(F.col("created_at").isNotNull())
        .groupBy("day_of_week", "hour_of_day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("actor_login").alias("actors"),
            F.count_if(F.col("type") == "PushEvent").alias("push_count"),
        )
    )


def uncategorized_types(silver: DataFrame) -> DataFrame:
    """Types in the catch-all category, with the categorised type they equal ignoring case."""
    lowered = {t.lower(): t for t in E.CATEGORIZED_TYPES}
    mapping = F.create_map(*[x for k, v in lowered.items() for x in (F.lit(k), F.lit(v))])
    return (
        silver.where(F.col("event_category") == E.OTHER_CATEGORY)
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("repo_name").alias("repos"))
        .withColumn("case_match", F.try_element_at(mapping, F.lower("type")))
    )


def repo_name_anomalies(silver: DataFrame) -> DataFrame:
    """Repository names not of the form owner/name, with the kind of problem."""
    name = F.col("repo_name")
    slashes = F.length(name) - F.length(F.regexp_replace(name, "/", ""))
    issue = (
        F.when(slashes == 0, "no_slash")
        .when(slashes >= 2, "extra_segments")
        .when(name.startswith("/") | name.endswith("/"), "empty_part")
    )
    return (
        silver.groupBy("repo_name")
        .agg(F.count(F.lit(1)).alias("events"))
        .withColumn("issue", issue)
        .where(F.col("issue").isNotNull())
        .select("repo_name", "issue", "events")
    )


def repo_case_variants(silver: DataFrame) -> DataFrame:
    """Repository names spelled with different letter case, with their spellings."""
    per_name = silver.groupBy("repo_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_name.groupBy(F.lower("repo_name").alias("name_lower"))
        .agg(F.sort_array(F.collect_list("repo_name")).alias("spellings"), F.sum("n").cast("bigint").alias("events"))
        .where(F.size("spellings") > 1)
    )


def actor_daily_activity(silver: DataFrame) -> DataFrame:
    """Per actor and event day: events, repositories, first and last time, categories."""
    return (
        silver.where(F.col("created_at").isNotNull())
        .groupBy("actor_login", F.to_date("created_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("repo_name").alias("repos"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
            F.sort_array(F.collect_set("event_category")).alias("categories"),
        )
    )


def late_events(silver: DataFrame) -> DataFrame:
    """Events delivered in a batch hour other than the clock hour they happened in."""
    batch = E.batch_hour(F.col("date"), F.col("hour"))
    event_hour = E.hour_start(F.col("created_at"))
    gap = F.abs(E.seconds_between(batch, F.col("created_at")))
    return (
        silver.where(F.col("created_at").isNotNull())
        .select(batch.alias("batch_hour"), event_hour.alias("event_hour"), gap.alias("gap"))
        .where(F.col("batch_hour") != F.col("event_hour"))
        .groupBy("batch_hour", "event_hour")
        .agg(F.count(F.lit(1)).alias("events"), F.max("gap").cast("bigint").alias("max_gap_seconds"))
    )


def hourly_volume_zscores(silver: DataFrame) -> DataFrame:
    """Per type and batch hour, the z-score of the hour's volume among that type's hours."""
    from pyspark.sql import Window

    per_hour = silver.groupBy("type", "date", "hour").agg(F.count(F.lit(1)).alias("events"))
    w = Window.partitionBy("type")
    mean = F.avg("events").over(w)
    sd = F.stddev_pop("events").over(w)
    z = F.when(sd != 0, (F.col("events") - mean) / sd)
    return per_hour.withColumn("zscore", z).withColumn(
        "unusual", F.coalesce(F.abs(F.col("zscore")) >= 3, F.lit(False))
    )


# Reference SQL (DuckDB) over the silver rows.
EVENTS_PER_ACTOR_HISTOGRAM_SQL = SILVER_CTE + """,
per_actor AS (SELECT actor_login, count(*) AS n FROM silver GROUP BY actor_login)
SELECT CAST(pow(2, floor(log2(n))) AS BIGINT) AS bucket, count(*) AS actors, CAST(sum(n) AS BIGINT) AS events
FROM per_actor GROUP BY 1
"""

REPO_ACTIVITY_PERCENTILES_SQL = SILVER_CTE + """,
counts AS (
  SELECT event_category, repo_name, count(*) AS n FROM silver GROUP BY event_category, repo_name
  UNION ALL
  SELECT 'all', repo_name, count(*) FROM silver GROUP BY repo_name
)
SELECT event_category, count(*) AS repos,
       list_sort(list(n))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS p50,
       list_sort(list(n))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS p90,
       list_sort(list(n))[CAST(ceil(0.99 * count(*)) AS BIGINT)] AS p99, max(n) AS max_events
FROM counts GROUP BY event_category
"""

OWNER_REPO_ROLLUP_SQL = SILVER_CTE + """
SELECT CASE grouping(repo_owner, repo_name) WHEN 0 THEN 'repo' WHEN 1 THEN 'owner' ELSE 'total' END AS level,
       repo_owner, repo_name, count(*) AS events, count(DISTINCT actor_login) AS actors
FROM silver GROUP BY ROLLUP (repo_owner, repo_name)
"""

CATEGORY_ORG_CUBE_SQL = SILVER_CTE + """
SELECT event_category, is_org_event,
       grouping(event_category) = 1 AS all_category, grouping(is_org_event) = 1 AS all_org,
       count(*) AS events, count(DISTINCT actor_login) AS actors, count(DISTINCT repo_name) AS repos
FROM silver GROUP BY CUBE (event_category, is_org_event)
"""

TYPE_BY_WEEKDAY_PIVOT_SQL = SILVER_CTE + """
SELECT type, count_if(day_of_week = 1) AS mon, count_if(day_of_week = 2) AS tue, count_if(day_of_week = 3) AS wed,
       count_if(day_of_week = 4) AS thu, count_if(day_of_week = 5) AS fri, count_if(day_of_week = 6) AS sat,
       count_if(day_of_week = 7) AS sun, count_if(day_of_week IS NULL) AS unknown_day, count(*) AS total
FROM silver GROUP BY type
"""

ORG_ACTIVITY_SHARE_HOURLY_SQL = SILVER_CTE + """
SELECT date, hour, count(*) AS events, count_if(is_org_event) AS org_events,
       count_if(is_org_event) / count(*) AS org_share, count(DISTINCT org) AS orgs
FROM silver GROUP BY date, hour
"""

TOP_ORGS_SQL = SILVER_CTE + """
SELECT org, count(*) AS events, count(DISTINCT repo_name) AS repos, count(DISTINCT actor_login) AS actors,
       count_if(type = 'PushEvent') AS push_count
FROM silver WHERE org IS NOT NULL GROUP BY org ORDER BY events DESC, org LIMIT 50
"""

WEEKDAY_HOUR_HEATMAP_SQL = SILVER_CTE + """
SELECT day_of_week, hour_of_day, count(*) AS events, count(DISTINCT actor_login) AS actors,
       count_if(type = 'PushEvent') AS push_count
FROM silver WHERE created_at IS NOT NULL GROUP BY day_of_week, hour_of_day
"""

UNCATEGORIZED_TYPES_SQL = SILVER_CTE + """,
named(t) AS (VALUES ('PushEvent'), ('CreateEvent'), ('DeleteEvent'), ('PullRequestEvent'),
  ('PullRequestReviewEvent'), ('PullRequestReviewCommentEvent'), ('IssuesEvent'), ('IssueCommentEvent'),
  ('WatchEvent'), ('ForkEvent'), ('PublicEvent')),
agg AS (SELECT type, count(*) AS events, count(DISTINCT repo_name) AS repos
        FROM silver WHERE event_category = 'other' GROUP BY type)
SELECT agg.type, events, repos, named.t AS case_match
FROM agg LEFT JOIN named ON lower(agg.type) = lower(named.t)
"""

REPO_NAME_ANOMALIES_SQL = SILVER_CTE + """,
agg AS (SELECT repo_name, count(*) AS events, length(repo_name) - length(replace(repo_name, '/', '')) AS slashes
        FROM silver GROUP BY repo_name)
SELECT repo_name,
       CASE WHEN slashes = 0 THEN 'no_slash' WHEN slashes >= 2 THEN 'extra_segments' ELSE 'empty_part' END AS issue,
       events
FROM agg WHERE slashes <> 1 OR starts_with(repo_name, '/') OR ends_with(repo_name, '/')
"""

REPO_CASE_VARIANTS_SQL = SILVER_CTE + """,
per_name AS (SELECT repo_name, count(*) AS n FROM silver GROUP BY repo_name)
SELECT lower(repo_name) AS name_lower, list_sort(list(repo_name)) AS spellings, CAST(sum(n) AS BIGINT) AS events
FROM per_name GROUP BY lower(repo_name) HAVING count(*) > 1
"""

ACTOR_DAILY_ACTIVITY_SQL = SILVER_CTE + """
SELECT actor_login, CAST(created_at AS DATE) AS day, count(*) AS events, count(DISTINCT repo_name) AS repos,
       min(created_at) AS first_at, max(created_at) AS last_at, list_sort(list(DISTINCT event_category)) AS categories
FROM silver WHERE created_at IS NOT NULL GROUP BY actor_login, CAST(created_at AS DATE)
"""

LATE_EVENTS_SQL = SILVER_CTE + """,
t AS (SELECT CAST(date AS TIMESTAMP) + to_hours(hour) AS batch_hour, date_trunc('hour', created_at) AS event_hour, created_at
      FROM silver WHERE created_at IS NOT NULL)
SELECT batch_hour, event_hour, count(*) AS events,
       CAST(max(abs(epoch(created_at) - epoch(batch_hour))) AS BIGINT) AS max_gap_seconds
FROM t WHERE batch_hour <> event_hour GROUP BY batch_hour, event_hour
"""

HOURLY_VOLUME_ZSCORES_SQL = SILVER_CTE + """,
per_hour AS (SELECT type, date, hour, count(*) AS events FROM silver GROUP BY type, date, hour),
stats AS (SELECT type, avg(events) AS m, stddev_pop(events) AS sd FROM per_hour GROUP BY type)
SELECT p.type, date, hour, events, CASE WHEN sd <> 0 THEN (events - m) / sd END AS zscore,
       coalesce(abs(CASE WHEN sd <> 0 THEN (events - m) / sd END) >= 3, false) AS unusual
FROM per_hour p JOIN stats s ON p.type = s.type
"""
