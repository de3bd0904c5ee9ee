"""Live event-time aggregates over landing archive files.

The stream applies the silver rules to newly landed files, then aggregates by
clock hour of ``created_at`` with a watermark: a window is final once the
largest event time seen is more than the allowed lateness past its end, it is
written once in append mode, and later events for it are dropped. Windows and
sessions stay open until the stream moves past them; a heartbeat line (an
object with only a ``created_at`` past the lateness) closes the last ones when
a source goes quiet, and silver drops it like any event without an actor.

Watermarks need an instant (TIMESTAMP), so the zoneless ``created_at`` is
read as UTC microseconds for the watermark and converted back for output;
the session time zone plays no part.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import events as E
from eventlake.functions.hours import to_hour
from eventlake.operators.bronze import bronze_rows, classify_lines
from eventlake.operators.delivery import dedupe_events
from eventlake.operators.silver import derived_columns, has_required, silver_events
from eventlake.session import stored
from eventlake.sources.archive import select_hours
from eventlake.streaming.ingest import archive_stream

LATENESS = "6 hours"


def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def as_instant(ntz: Column) -> Column:
    """A zoneless timestamp as the instant with the same UTC wall time."""
    return F.timestamp_micros(E.epoch_micros(ntz))


def as_zoneless(instant: Column) -> Column:
    """An instant as the zoneless timestamp of its UTC wall time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), _epoch())


def silver_stream(
    spark: SparkSession,
    landing_dir: str,
    max_files_per_trigger: int | None = None,
    lateness: str = LATENESS,
) -> DataFrame:
    """Bronze rows of newly landed files with the silver columns, an ``is_silver``
    flag and a watermarked event time ``event_ts``.

    Rows that silver would drop stay in the stream with ``is_silver`` false:
    a filter before the stateful step would be pushed below the watermark and
    hide a heartbeat from it, so each aggregate counts silver rows itself and
    filters its output. Rows without a timestamp are dropped.
    """
    lines = archive_stream(spark, landing_dir, max_files_per_trigger)
    bronze = bronze_rows(classify_lines(select_hours(lines))).where(F.col("created_at").isNotNull())
    timed = bronze.withColumn("event_ts", as_instant(F.col("created_at"))).withWatermark("event_ts", lateness)
    return timed.select(*schemas.BRONZE_COLUMNS, *derived_columns(), has_required().alias("is_silver"), "event_ts")


def _silver_count():
    return F.count_if(F.col("is_silver")).alias("events")


def type_counts(stream: DataFrame) -> DataFrame:
    """Silver events per (event-time hour, type), each window emitted once when final."""
    agg = stream.groupBy(F.window("event_ts", "1 hour"), "type").agg(_silver_count()).where(F.col("events") > 0)
    return agg.select(
        as_zoneless(F.col("window.start")).alias("window_start"),
        as_zoneless(F.col("window.end")).alias("window_end"),
        "type",
        "events",
    )


def repo_counts(stream: DataFrame) -> DataFrame:
    """Silver events per (event-time hour, repository), emitted when the hour is final."""
    agg = stream.groupBy(F.window("event_ts", "1 hour"), "repo_name").agg(_silver_count()).where(F.col("events") > 0)
    return agg.select(as_zoneless(F.col("window.start")).alias("window_start"), "repo_name", "events")


def rank_final_hours(counts: DataFrame, k: int = 10) -> DataFrame:
    """Top k repositories of each final hour in one micro-batch of final counts.

    All counts of a window become final in the same micro-batch, so ranking
    inside the batch ranks the whole hour.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("window_start").orderBy(F.desc("events"), F.asc("repo_name"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("window_start", "rank", "repo_name", "events")
    )


def distinct_actors(stream: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct actors and exact silver events per event-time hour.

    The estimate is an HLL sketch of 2^lg_k buckets (about 1.6% standard
    error at lg_k 12); small counts are kept as exact coupons.
    """
    agg = stream.groupBy(F.window("event_ts", "1 hour")).agg(
        F.hll_sketch_agg(F.when(F.col("is_silver"), E.sketch_key(F.col("actor_login"))), lg_k).alias("sketch"),
        _silver_count(),
    ).where(F.col("events") > 0)
    return agg.select(
        as_zoneless(F.col("window.start")).alias("window_start"),
        F.hll_sketch_estimate("sketch").alias("actors_estimate"),
        "events",
    )


def sessions(stream: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Actor sessions of silver rows by event time; a gap of exactly ``gap_minutes`` continues one."""
    gap = f"{gap_minutes} minutes 1 microsecond"
    # Silver and other rows form separate sessions; the filter is on an
    # aggregate so that it stays above the watermark.
    agg = stream.groupBy(F.session_window("event_ts", gap), "actor_login", "is_silver").agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        _silver_count(),
    )
    return agg.where(F.col("events") > 0).select("actor_login", "session_start", "session_end", "events")


def start_to_parquet(df: DataFrame, output_dir: str, checkpoint_dir: str, partition_by=None, available_now: bool = True):
    """Write an append-mode stream to a Parquet file sink (exactly once through its commit log)."""
    w = df.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start(output_dir)


def start_dedupe(spark: SparkSession, landing_dir: str, output_dir: str, checkpoint_dir: str, horizon_hours: int = 24, available_now: bool = True):
    """Write each non-null id once, at its first delivery; rows without an id all pass.

    Files must land in ascending hour order, any number in a batch. What was
    written for the last ``horizon_hours`` before a batch is all that its ids
    are compared with, so the work of a batch stays bounded. A batch that is
    run again replaces its own rows.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        rows = stored(dedupe_events(silver_events(batch)), "first-deliveries")
        first = rows.agg(F.min(F.struct("date", "hour"))).first()[0]
        if first is None:
            return
        since = to_hour(f"{first['date']} {first['hour']:02d}") - timedelta(hours=horizon_hours)
        if batch_id:
            earlier = own.read.schema("id string, batch int, date string, hour int").parquet(output_dir)
            hour = F.col("hour") >= since.hour
            recent = earlier.where((F.col("batch") < batch_id) & ((F.col("date") > f"{since:%Y-%m-%d}") | ((F.col("date") == f"{since:%Y-%m-%d}") & hour)))
            rows = rows.join(recent.select("id"), "id", "left_anti").select(*schemas.SILVER_COLUMNS)
        rows.write.mode("overwrite").partitionBy("date", "hour").parquet(f"{output_dir}/batch={batch_id}")

    bronze = bronze_rows(classify_lines(select_hours(archive_stream(spark, landing_dir))))
    w = bronze.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def start_top_repos_hourly(counts: DataFrame, output_dir: str, checkpoint_dir: str, k: int = 10, available_now: bool = True):
    """Rank each final hour and write it once; a replayed batch overwrites its own folder."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rank_final_hours(batch, k).write.mode("overwrite").parquet(f"{output_dir}/batch={batch_id}")

    w = counts.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir).outputMode("append")
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="1 minute")
    return w.start()


def read_top_repos_hourly(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.schema("window_start timestamp_ntz, rank int, repo_name string, events bigint").parquet(
        output_dir
    ).select("window_start", "rank", "repo_name", "events")
