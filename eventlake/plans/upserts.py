"""Keyed tables kept up to date batch by batch.

``merge_by_id`` keeps one row per event id, the latest delivery winning. The
table is a log partitioned by batch hour: merging an hour writes that hour's
rows and nothing else, merging it again replaces them by the same rows, and
reading keeps the latest row of each id. ``compact_keyed_table`` drops the
rows that later hours have replaced.

``upsert_daily_repo_counts`` keeps per-day, per-repository counts partitioned
by day; processing a day replaces that day's partition only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.operators.delivery import latest_by_id
from eventlake.operators.silver import SILVER_CTE
from eventlake.session import stored

DAILY_REPO_COUNTS = "date string, repo_name string, events bigint, push_count bigint, unique_actors bigint"


def read_keyed_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest row of every id merged so far, in silver column order."""
    return latest_by_id(spark.read.schema(schemas.SILVER).parquet(path))


def _replace_hours(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date", "hour").parquet(path)


def merge_by_id(path: str, batch: DataFrame) -> None:
    """Merge the silver rows of one whole batch hour into the keyed table at ``path``.

    Rows with null id are not merged.
    """
    _replace_hours(latest_by_id(batch), path)


def compact_keyed_table(spark: SparkSession, path: str) -> None:
    """Rewrite the keyed table without replaced rows; reading it gives the same before and after.

    The rows are stored aside first, since the write replaces the files they come from.
    """
    _replace_hours(stored(read_keyed_table(spark, path), "compacted"), path)


def daily_repo_counts(silver_day: DataFrame) -> DataFrame:
    return silver_day.groupBy("date", "repo_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("type") == "PushEvent").alias("push_count"),
        F.count_distinct("actor_login").alias("unique_actors"),
    )


def upsert_daily_repo_counts(spark: SparkSession, path: str, silver: DataFrame, date: str) -> None:
    """Replace one batch date's rows of the per-day repository table with counts from silver."""
    counts = daily_repo_counts(silver.where(F.col("date") == date))
    obs = Observation("daily_repo_counts")
    counts = counts.observe(obs, F.count(F.lit(1)).alias("rows"))
    (
        counts.select("repo_name", "events", "push_count", "unique_actors", "date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("date")
        .parquet(path)
    )
    if not obs.get.get("rows"):
        empty = spark.createDataFrame([], "repo_name string, events bigint, push_count bigint, unique_actors bigint")
        empty.write.mode("overwrite").parquet(f"{path}/date={date}")


def read_daily_repo_counts(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DAILY_REPO_COUNTS).parquet(path).select(
        "date", "repo_name", "events", "push_count", "unique_actors"
    )


# Reference SQL (DuckDB) of the per-day repository table once every date is processed.
DAILY_REPO_COUNTS_UPSERT_SQL = SILVER_CTE + """
SELECT date, repo_name, count(*) AS events, count_if(type = 'PushEvent') AS push_count,
       count(DISTINCT actor_login) AS unique_actors
FROM silver GROUP BY date, repo_name
"""
