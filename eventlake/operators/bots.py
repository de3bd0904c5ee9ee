"""Automation accounts: excluding them from rankings and measuring their share.

An actor is automation when its login ends with ``[bot]`` or when a label
with that exact login marks it as a bot. Events are aggregated per actor
before the label join, so the join sees one row per actor (or per actor and
hour), never the events of a hot automation account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions import events as E
from eventlake.operators.silver import SILVER_CTE


def labelled_bot_logins(labels: DataFrame) -> DataFrame:
    return labels.where(F.col("is_bot")).select(F.col("login").alias("actor_login")).distinct()


def top_contributors_humans(silver: DataFrame, labels: DataFrame, k: int = 100) -> DataFrame:
    """The top contributors ranking with automation accounts removed."""
    per_actor = (
        silver.where(~E.is_bot_login(F.col("actor_login")))
        .groupBy("actor_login")
        .agg(
            F.count(F.lit(1)).alias("total_events"),
            F.count_distinct("repo_name").alias("unique_repos"),
            F.count_if(F.col("type") == "PushEvent").alias("push_count"),
            F.count_if(F.col("is_org_event")).alias("org_events"),
        )
    )
    humans = per_actor.join(labelled_bot_logins(labels), "actor_login", "left_anti")
    return humans.orderBy(F.desc("total_events"), F.asc("actor_login")).limit(k)


def bot_activity_share(silver: DataFrame, labels: DataFrame) -> DataFrame:
    """Per batch hour and category: events, events by automation accounts, share and bots."""
    per_actor = silver.groupBy("date", "hour", "event_category", "actor_login").agg(F.count(F.lit(1)).alias("n"))
    flagged = per_actor.join(
        labelled_bot_logins(labels).withColumn("labelled", F.lit(True)), "actor_login", "left"
    ).withColumn("is_bot", E.is_bot_login(F.col("actor_login")) | F.coalesce(F.col("labelled"), F.lit(False)))
    return flagged.groupBy("date", "hour", "event_category").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("n"))), F.lit(0)).cast("bigint").alias("bot_events"),
        (F.coalesce(F.sum(F.when(F.col("is_bot"), F.col("n"))), F.lit(0)) / F.sum("n")).alias("bot_share"),
        F.count_if(F.col("is_bot")).alias("bots"),
    )


# Reference SQL (DuckDB).
_BOTS_CTE = SILVER_CTE + """,
bot_logins AS (SELECT DISTINCT login AS actor_login FROM actor_labels WHERE is_bot),
flagged AS (
  SELECT s.*, ends_with(s.actor_login, '[bot]') OR b.actor_login IS NOT NULL AS is_bot
  FROM silver s LEFT JOIN bot_logins b ON s.actor_login = b.actor_login
)
"""

TOP_CONTRIBUTORS_HUMANS_SQL = _BOTS_CTE + """
SELECT actor_login, count(*) AS total_events, count(DISTINCT repo_name) AS unique_repos,
       count_if(type = 'PushEvent') AS push_count, count_if(is_org_event) AS org_events
FROM flagged WHERE NOT is_bot GROUP BY actor_login ORDER BY total_events DESC, actor_login LIMIT 100
"""

BOT_ACTIVITY_SHARE_SQL = _BOTS_CTE + """
SELECT date, hour, event_category, count(*) AS events, count(*) FILTER (WHERE is_bot) AS bot_events,
       (count(*) FILTER (WHERE is_bot)) / count(*) AS bot_share,
       count(DISTINCT CASE WHEN is_bot THEN actor_login END) AS bots
FROM flagged GROUP BY date, hour, event_category
"""
