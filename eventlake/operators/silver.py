"""Silver: cleaned bronze rows with repository parts, time features and category.

A narrow transform: one filter and one projection, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import events as E
from eventlake.operators.bronze import CLASSIFIED_CTE

REQUIRED = ["actor_login", "repo_name", "type"]


def has_required() -> Column:
    """Whether a bronze row is a silver row."""
    return F.col("actor_login").isNotNull() & F.col("repo_name").isNotNull() & F.col("type").isNotNull()


def derived_columns() -> list[Column]:
    """The columns that silver adds to bronze, in their order."""
    repo, ts = F.col("repo_name"), F.col("created_at")
    return [
        E.repo_owner(repo).alias("repo_owner"),
        E.repo_short_name(repo).alias("repo_short_name"),
        F.hour(ts).alias("hour_of_day"),
        E.day_of_week(ts).alias("day_of_week"),
        E.event_category(F.col("type")).alias("event_category"),
        F.col("org").isNotNull().alias("is_org_event"),
    ]


def silver_events(bronze: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keep rows with actor, repo and type, then add the derived columns.

    Empty strings, private events, repeated ids and null timestamps stay. Time
    features come from ``created_at`` as written, never shifted by a zone.
    Columns named in ``keep`` are carried through after the silver columns.
    """
    return bronze.dropna(subset=REQUIRED).select(*schemas.BRONZE_COLUMNS, *derived_columns(), *keep)


# Reference SQL (DuckDB) for silver rows, built on the bronze classification.
SILVER_CTE = CLASSIFIED_CTE + """,
silver AS (
  SELECT id, type, actor_login, repo_name, created_at, public, org, date, hour,
         split_part(repo_name, '/', 1) AS repo_owner,
         CASE WHEN strpos(repo_name, '/') > 0 THEN split_part(repo_name, '/', 2) END AS repo_short_name,
         CAST(hour(created_at) AS INTEGER) AS hour_of_day,
         CAST(isodow(created_at) AS INTEGER) AS day_of_week,
         CASE WHEN type IN ('PushEvent', 'CreateEvent', 'DeleteEvent') THEN 'code'
              WHEN type IN ('PullRequestEvent', 'PullRequestReviewEvent', 'PullRequestReviewCommentEvent') THEN 'review'
              WHEN type IN ('IssuesEvent', 'IssueCommentEvent') THEN 'issues'
              WHEN type IN ('WatchEvent', 'ForkEvent', 'PublicEvent') THEN 'social'
              ELSE 'other' END AS event_category,
         org IS NOT NULL AS is_org_event
  FROM bronze
  WHERE actor_login IS NOT NULL AND repo_name IS NOT NULL AND type IS NOT NULL
)
"""

SILVER_EVENTS_SQL = SILVER_CTE + "SELECT * FROM silver"
