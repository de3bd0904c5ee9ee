"""Re-delivered events: finding them, removing them and restating counts by event time.

Archives deliver some events more than once: the same line again in the same
or the next hour's file, and rarely the same id with different content. The
operators here key on the event id. An id has few copies, so grouping by id
spreads evenly, and a partial step before the exchange would remove next to
nothing: rows are dealt by id first, which leaves one sort within partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import events as E
from eventlake.operators.bronze import CLASSIFIED_CTE
from eventlake.operators.silver import SILVER_CTE


def _first_delivery_key():
    """Ordering of copies: earliest batch hour, then created_at (null last), type, actor, repo."""
    return F.struct(
        F.col("date"),
        F.col("hour"),
        F.col("created_at").isNull(),
        F.col("created_at"),
        F.col("type"),
        F.col("actor_login"),
        F.col("repo_name"),
    )


def dedupe_events(silver: DataFrame) -> DataFrame:
    """One row per non-null id, the first delivery kept; rows with null id all stay."""
    cols = schemas.SILVER_COLUMNS
    keyed = silver.where(F.col("id").isNotNull()).repartition("id")
    first = keyed.groupBy("id").agg(F.min_by(F.struct(*cols), _first_delivery_key()).alias("r")).select("r.*")
    return first.unionByName(silver.where(F.col("id").isNull()).select(*cols))


def latest_by_id(silver: DataFrame) -> DataFrame:
    """One row per non-null id: the copy from the latest batch hour.

    Within that hour the largest by created_at (null first), then type, actor
    and repo. This is the state a keyed table reaches when hours are merged in
    ascending order with later deliveries replacing earlier ones.
    """
    cols = schemas.SILVER_COLUMNS
    key = F.struct(
        F.col("date"),
        F.col("hour"),
        F.col("created_at").isNotNull(),
        F.col("created_at"),
        F.col("type"),
        F.col("actor_login"),
        F.col("repo_name"),
    )
    return (
        silver.where(F.col("id").isNotNull())
        .repartition("id")
        .groupBy("id")
        .agg(F.max_by(F.struct(*cols), key).alias("r"))
        .select("r.*")
    )


def duplicate_event_ids(bronze: DataFrame) -> DataFrame:
    """Ids delivered in more than one row: copies, batch hours and distinct versions."""
    version = F.struct("type", "actor_login", "repo_name", "created_at", "public", "org")
    return (
        bronze.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("occurrences"),
            F.count_distinct(F.struct("date", "hour")).alias("batch_hours"),
            F.count_distinct(version).alias("versions"),
        )
        .where(F.col("occurrences") > 1)
    )


def event_time_hourly_counts(deduped: DataFrame) -> DataFrame:
    """Deduplicated events per clock hour of created_at and type, with late arrivals."""
    event_hour = E.hour_start(F.col("created_at"))
    batch = E.batch_hour(F.col("date"), F.col("hour"))
    return (
        deduped.where(F.col("created_at").isNotNull())
        .select("type", event_hour.alias("event_hour"), batch.alias("batch_hour"))
        .groupBy("event_hour", "type")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count_if(F.col("batch_hour") > F.col("event_hour")).alias("late_events"),
            F.count_distinct("batch_hour").alias("batch_hours"),
        )
    )


# Reference SQL (DuckDB) over the silver rows.
DEDUPED_CTE = SILVER_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY date, hour, created_at NULLS LAST, type, actor_login, repo_name) AS rn
  FROM silver WHERE id IS NOT NULL
),
deduped AS (
  SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
  UNION ALL
  SELECT * FROM silver WHERE id IS NULL
)
"""

DEDUPE_EVENTS_SQL = DEDUPED_CTE + "SELECT * FROM deduped"

SILVER_UPSERT_BY_ID_SQL = SILVER_CTE + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY date DESC, hour DESC, created_at DESC NULLS LAST,
                                                     type DESC, actor_login DESC, repo_name DESC) AS rn
  FROM silver WHERE id IS NOT NULL
)
SELECT * EXCLUDE (rn) FROM ranked WHERE rn = 1
"""

DUPLICATE_EVENT_IDS_SQL = CLASSIFIED_CTE + """
SELECT id, count(*) AS occurrences, count(DISTINCT (date, hour)) AS batch_hours,
       count(DISTINCT (coalesce(type, '\\0'), coalesce(actor_login, '\\0'), coalesce(repo_name, '\\0'),
                       coalesce(CAST(created_at AS VARCHAR), '\\0'), coalesce(CAST(public AS VARCHAR), '\\0'),
                       coalesce(org, '\\0'))) AS versions
FROM bronze WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

EVENT_TIME_HOURLY_COUNTS_SQL = DEDUPED_CTE + """,
t AS (SELECT type, date_trunc('hour', created_at) AS event_hour, CAST(date AS TIMESTAMP) + to_hours(hour) AS batch_hour
      FROM deduped WHERE created_at IS NOT NULL)
SELECT event_hour, type, count(*) AS events, count_if(batch_hour > event_hour) AS late_events,
       count(DISTINCT batch_hour) AS batch_hours
FROM t GROUP BY event_hour, type
"""
