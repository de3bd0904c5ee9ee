"""When actors first appear, and how many come back.

Days and hours are those of the archive files (``date``, ``hour``), so events
delivered late or more than once never move an actor's first appearance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.silver import SILVER_CTE


def actor_first_seen(silver: DataFrame) -> DataFrame:
    """Each actor's first batch hour, and the repository of its earliest event in that hour.

    Events without a time come after the others; ties go to the smallest name.
    """
    first = F.min(F.struct("date", "hour", F.col("created_at").isNull().alias("untimed"), "created_at", "repo_name"))
    return (
        silver.groupBy("actor_login")
        .agg(first.alias("first"))
        .select(
            "actor_login",
            F.col("first.date").alias("first_date"),
            F.col("first.hour").alias("first_hour"),
            F.col("first.repo_name").alias("first_repo"),
        )
    )


def actor_retention(silver: DataFrame) -> DataFrame:
    """For actors first seen on a day, how many are active on each day from then to the last one.

    An actor's days are gathered as a set, which the calendar bounds, so one
    exchange by actor is enough; all later steps work on counts a day.
    """
    days = silver.groupBy("actor_login").agg(F.collect_set("date").alias("days"))
    active = (
        days.select(F.array_min("days").alias("cohort_date"), F.explode("days").alias("date"))
        .groupBy("cohort_date", "date")
        .agg(F.count(F.lit(1)).alias("active_actors"))
    )
    last = silver.agg(F.max("date")).first()[0]
    cohorts = active.where("cohort_date = date").select("cohort_date", F.col("active_actors").alias("cohort_size"))
    offsets = F.sequence(F.lit(0), F.date_diff(F.lit(last).cast("date"), F.col("cohort_date").cast("date")))
    grid = cohorts.withColumn("day_offset", F.explode(offsets)).withColumn(
        "date", F.date_add(F.col("cohort_date").cast("date"), F.col("day_offset")).cast("string")
    )
    seen = F.coalesce("active_actors", F.lit(0).cast("long"))
    return grid.join(active, ["cohort_date", "date"], "left").select(
        "cohort_date", "day_offset", "cohort_size", seen.alias("active_actors"), (seen / F.col("cohort_size")).alias("retention")
    )


# Reference SQL (DuckDB) over the silver rows.
ACTOR_FIRST_SEEN_SQL = SILVER_CTE + """
SELECT actor_login, date AS first_date, hour AS first_hour, repo_name AS first_repo
FROM silver
QUALIFY row_number() OVER (PARTITION BY actor_login ORDER BY date, hour, created_at NULLS LAST, repo_name) = 1
"""

ACTOR_RETENTION_SQL = SILVER_CTE + """,
firsts AS (SELECT actor_login, min(date) AS cohort_date FROM silver GROUP BY actor_login),
sizes AS (SELECT cohort_date, count(*) AS cohort_size FROM firsts GROUP BY cohort_date),
grid AS (
  SELECT cohort_date, cohort_size, CAST(unnest(range(0, 1 + date_diff('day', CAST(cohort_date AS DATE),
         (SELECT max(CAST(date AS DATE)) FROM silver)))) AS INTEGER) AS day_offset
  FROM sizes
),
active AS (
  SELECT cohort_date, date_diff('day', CAST(cohort_date AS DATE), CAST(date AS DATE)) AS day_offset,
         count(DISTINCT actor_login) AS n
  FROM silver JOIN firsts USING (actor_login) GROUP BY ALL
)
SELECT cohort_date, day_offset, cohort_size, coalesce(n, 0) AS active_actors, coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_date, day_offset)
"""
