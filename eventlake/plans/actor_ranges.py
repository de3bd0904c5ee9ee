"""Exact numbers of distinct actors over any range of batch hours, from stored summaries.

Every login gets a lasting number when it is first seen. An hour's summary is
the set of its actors' numbers, as bitmaps of 32,768 numbers each. Sets of
hours merge by a bitwise or, so any range is answered without its events, and
a rerun hour replaces its own summary alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import events as E
from eventlake.operators.numbering import numbered
from eventlake.operators.silver import SILVER_CTE
from eventlake.plans import layers as L

NUMBERS = "actor_numbers"
WHOLE_DAY = -1


def _actor_numbers(spark: SparkSession, root: str) -> DataFrame:
    schema = "actor_login string, number bigint"
    if not L.layer_exists(spark, root, NUMBERS):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(L.layer_path(root, NUMBERS))


def summarize_hours(silver: DataFrame, root: str, hours=None) -> None:
    """Store the summaries of the batch hours in ``silver``, replacing theirs and no others.

    ``silver`` holds all rows of these hours. Of ``hours``, those that have no
    rows any more lose their summary. One call at a time may run on a ``root``.
    """
    spark = silver.sparkSession
    known = _actor_numbers(spark, root)
    new = silver.select("actor_login").distinct().join(known, "actor_login", "left_anti")
    last = known.agg(F.max("number")).first()[0] or 0
    numbered(new, "number", last + 1).write.mode("append").parquet(L.layer_path(root, NUMBERS))
    counts = silver.groupBy("date", "hour", "actor_login").agg(F.count(F.lit(1)).alias("events"))
    placed = counts.join(_actor_numbers(spark, root), "actor_login")
    summaries = placed.groupBy("date", "hour", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.sum("events").alias("events"), F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("actors")
    )
    L.write_hours(summaries.hint("rebalance", "date", "hour"), root, L.ACTOR_SUMMARIES, hours)


def trailing_ranges(spark: SparkSession, root: str, lengths: tuple[int, ...] = (24, 168)) -> DataFrame:
    """For every clock hour between the first and last summary, the ranges of ``lengths`` hours that end with it."""
    at = E.batch_hour(F.col("date"), F.col("hour"))
    bounds = L.read_layer(spark, root, L.ACTOR_SUMMARIES).agg(F.min(at).alias("lo"), F.max(at).alias("hi")).where("lo is not null")
    ends = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias("last_hour"))
    back = F.explode(F.array(*[F.lit(n - 1) for n in lengths]))
    return ends.withColumn("_back", back).select((F.col("last_hour") - F.make_dt_interval(hours="_back")).alias("first_hour"), "last_hour")


def distinct_actors(spark: SparkSession, root: str, ranges: DataFrame) -> DataFrame:
    """``events`` and distinct ``actors`` of each range from ``first_hour`` to ``last_hour``, both inclusive.

    Days that lie in a range as a whole are merged once for all ranges. An
    hour without a summary adds nothing.
    """
    ranges = ranges.select("first_hour", "last_hour").distinct()
    hours = L.read_layer(spark, root, L.ACTOR_SUMMARIES)
    merged = [F.sum("events").alias("events"), F.bitmap_or_agg("actors").alias("actors")]
    days = hours.groupBy("date", F.lit(WHOLE_DAY).alias("hour"), "bucket").agg(*merged)
    each = ranges.withColumn("at", F.explode(F.sequence("first_hour", "last_hour", F.expr("interval 1 hour"))))
    day = F.to_timestamp_ntz(F.to_date("at"))
    whole = (F.col("first_hour") <= day) & (F.col("last_hour") >= day + F.make_dt_interval(hours=F.lit(23)))
    parts = each.select(
        "first_hour", "last_hour", F.to_date("at").cast("string").alias("date"), F.when(whole, WHOLE_DAY).otherwise(F.hour("at")).alias("hour")
    ).distinct()
    found = hours.unionByName(days).join(parts, ["date", "hour"]).groupBy("first_hour", "last_hour", "bucket").agg(*merged)
    totals = found.groupBy("first_hour", "last_hour").agg(F.sum("events").alias("events"), F.sum(F.bitmap_count("actors")).alias("actors"))
    return ranges.join(totals, ["first_hour", "last_hour"], "left").fillna(0, ["events", "actors"])


# Reference SQL (DuckDB) of the trailing ranges over all hours.
DISTINCT_ACTORS_ANY_RANGE_SQL = SILVER_CTE + """,
s AS (SELECT CAST(date AS TIMESTAMP) + to_hours(hour) AS batch, actor_login FROM silver),
h AS (SELECT unnest(generate_series(min(batch), max(batch), INTERVAL 1 HOUR)) AS last_hour FROM s),
r AS (SELECT last_hour - to_hours(n - 1) AS first_hour, last_hour FROM h, (VALUES (24), (168)) AS l(n))
SELECT first_hour, last_hour, count(batch) AS events, count(DISTINCT actor_login) AS actors
FROM r LEFT JOIN s ON batch BETWEEN first_hour AND last_hour GROUP BY ALL
"""
