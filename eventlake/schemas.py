"""Declared schemas and column orders of every layer.

Every layer has a fixed schema; nothing is inferred. ``date`` is a
``YYYY-MM-DD`` string and ``hour`` an int because both come from the
archive file name, not from the event time.
"""

from __future__ import annotations

from pyspark.sql import types as T

# One raw text line of a landed archive file.
ARCHIVE_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("line", T.StringType(), False),
    ]
)

BRONZE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("actor_login", T.StringType()),
        T.StructField("repo_name", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("public", T.BooleanType()),
        T.StructField("org", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

SILVER = T.StructType(
    BRONZE.fields
    + [
        T.StructField("repo_owner", T.StringType()),
        T.StructField("repo_short_name", T.StringType()),
        T.StructField("hour_of_day", T.IntegerType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("event_category", T.StringType()),
        T.StructField("is_org_event", T.BooleanType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
    ]
)

BRONZE_COLUMNS = [f.name for f in BRONZE.fields]
SILVER_COLUMNS = [f.name for f in SILVER.fields]
PARTITION_COLUMNS = ["date", "hour"]

# A batch hour's events and its actors' numbers, one bitmap for each bucket of numbers.
ACTOR_SUMMARIES = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("hour", T.IntegerType()),
        T.StructField("bucket", T.LongType()),
        T.StructField("events", T.LongType()),
        T.StructField("actors", T.BinaryType()),
    ]
)

TOP_REPOS = "repo_name string, total_events bigint, push_count bigint, star_count bigint, fork_count bigint, pr_count bigint, unique_contributors bigint"
EVENT_DISTRIBUTION = "type string, event_category string, count bigint"
HOURLY_ACTIVITY = "hour_of_day int, total_events bigint, push_count bigint, unique_actors bigint"
TOP_CONTRIBUTORS = "actor_login string, total_events bigint, unique_repos bigint, push_count bigint, org_events bigint"
ORG_SUMMARY = "is_org_event boolean, total_events bigint, unique_actors bigint, unique_repos bigint"

# The five published aggregate tables, in the order they are built.
GOLD_TABLES = {
    "top_repos": TOP_REPOS,
    "event_distribution": EVENT_DISTRIBUTION,
    "hourly_activity": HOURLY_ACTIVITY,
    "top_contributors": TOP_CONTRIBUTORS,
    "org_summary": ORG_SUMMARY,
}

LANDED_FILES = "path string, modified_at timestamp, byte_size bigint"
FLOW_RUNS = (
    "run_id bigint, task string, year int, month int, day int, hour int, attempt int, "
    "state string, started_at timestamp, ended_at timestamp, message string"
)
ACTOR_LABELS = "actor_id bigint, login string, is_bot boolean, labeled_at timestamp, labeler string"
