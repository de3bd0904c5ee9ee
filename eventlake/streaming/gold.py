"""The published gold tables, kept current while archive files land.

Each micro-batch stores its lines as bronze, quarantine and silver rows, adds
its counts to the stored state and publishes the five tables anew. The state
holds one row per repository and actor, hour of day and actor, and event type:
enough for exact distinct counts, and for a repository outside the top 100 to
enter it later with its full counts, without reading silver again.

All that a batch writes lies in partitions named for its number. A batch that
is run again after a stop replaces them, so each line counts once. Readers see
the tables of the last committed batch; one small file commits all five.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.operators.bronze import classify_lines
from eventlake.operators.gold import TOP_K
from eventlake.operators.silver import silver_events
from eventlake.plans import layers as L
from eventlake.sources.archive import select_hours
from eventlake.streaming.ingest import archive_stream

COUNTS = {
    "events": None,
    "pushes": "PushEvent",
    "stars": "WatchEvent",
    "forks": "ForkEvent",
    "pull_requests": "PullRequestEvent",
}
# The keys and counts of each part of the state.
STATE = {
    "pairs": (["repo_name", "actor_login", "is_org_event"], list(COUNTS)),
    "hours": (["hour_of_day", "actor_login"], ["events", "pushes"]),
    "types": (["type", "event_category"], ["events"]),
}
# After this many batches the state is merged into one set of files.
MERGE_EVERY = 16


def _count(name: str):
    own_type = COUNTS[name]
    return (F.count(F.lit(1)) if own_type is None else F.count_if(F.col("type") == own_type)).alias(name)


def _state(spark: SparkSession, root: str, part: str, batch_id: int) -> DataFrame:
    """One part of the state after a batch: the last merged files and those of the batches since."""
    keys, counts = STATE[part]
    path = f"{root}/state/{part}"
    merged = (batch_id - 1) // MERGE_EVERY * MERGE_EVERY
    paths = [f"{path}/batch={i}" for i in range(merged + 1, batch_id + 1)] if merged > 0 else [f"{path}/batch={i}" for i in range(batch_id + 1)]
    if merged > 0:
        paths.append(f"{path}/merged={merged}")
    return spark.read.parquet(*paths).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in counts])


def gold_from_state(pairs: DataFrame, hours: DataFrame, types: DataFrame, k: int = TOP_K) -> dict[str, DataFrame]:
    """The five gold tables of the silver rows that the state counts."""
    total = F.sum("events").alias("total_events")
    pushes = F.sum("pushes").alias("push_count")
    repos = pairs.groupBy("repo_name").agg(
        total,
        pushes,
        F.sum("stars").alias("star_count"),
        F.sum("forks").alias("fork_count"),
        F.sum("pull_requests").alias("pr_count"),
        F.count_distinct("actor_login").alias("unique_contributors"),
    )
    actors = pairs.groupBy("actor_login").agg(
        total,
        F.count_distinct("repo_name").alias("unique_repos"),
        pushes,
        F.sum(F.when(F.col("is_org_event"), F.col("events")).otherwise(0)).alias("org_events"),
    )
    return {
        "top_repos": repos.orderBy(F.desc("total_events"), "repo_name").limit(k),
        "event_distribution": types.select("type", "event_category", F.col("events").alias("count")),
        "hourly_activity": hours.groupBy("hour_of_day").agg(total, pushes, F.count_distinct("actor_login").alias("unique_actors")),
        "top_contributors": actors.orderBy(F.desc("total_events"), "actor_login").limit(k),
        "org_summary": pairs.groupBy("is_org_event").agg(
            total, F.count_distinct("actor_login").alias("unique_actors"), F.count_distinct("repo_name").alias("unique_repos")
        ),
    }


def update_gold(classified: DataFrame, batch_id: int, root: str) -> None:
    """Carry one batch of classified lines through all layers and commit the gold tables that include it."""
    spark = classified.sparkSession
    L.write_batch(classified, root, batch_id)
    silver = silver_events(L.read_batch(spark, root, L.BRONZE, batch_id))
    L.write_batch_silver(silver, root, batch_id)
    rows = L.read_batch(spark, root, L.SILVER, batch_id)
    for part, (keys, counts) in STATE.items():
        rows.groupBy(*keys).agg(*[_count(c) for c in counts]).write.mode("overwrite").parquet(f"{root}/state/{part}/batch={batch_id}")
    state = {part: _state(spark, root, part, batch_id) for part in STATE}
    if batch_id and batch_id % MERGE_EVERY == 0:
        for part in STATE:
            state[part].write.mode("overwrite").parquet(f"{root}/state/{part}/merged={batch_id}")
            state[part] = spark.read.parquet(f"{root}/state/{part}/merged={batch_id}")
    for name, table in gold_from_state(**state).items():
        table.coalesce(1).write.mode("overwrite").parquet(f"{root}/published/{name}/batch={batch_id}")
    spark.range(1).coalesce(1).write.mode("overwrite").parquet(f"{root}/published/commits/batch={batch_id}")


def publish_views(spark: SparkSession, root: str, database: str) -> None:
    """Catalog views of the five tables, which always show the last committed batch.

    Needs one committed batch; further ones show without publishing again.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    last = f"(SELECT max(batch) FROM parquet.`{root}/published/commits`)"
    for name, columns in schemas.GOLD_TABLES.items():
        listed = ", ".join(column.split()[0] for column in columns.split(", "))
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT {listed} FROM parquet.`{root}/published/{name}` WHERE batch = {last}")


def start_gold(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    checkpoint_dir: str,
    database: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Keep the gold tables of ``database`` current with the files of a landing folder.

    ``root`` is the stream's own folder. With ``available_now`` the query takes
    every file present, then stops; otherwise it keeps running.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        update_gold(batch, batch_id, root)
        publish_views(batch.sparkSession, root, database)

    classified = classify_lines(select_hours(archive_stream(spark, landing_dir, max_files_per_trigger)))
    writer = classified.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# The key of each table's rows in the report below.
ROW_KEYS = {
    "top_repos": "repo_name",
    "event_distribution": "type",
    "hourly_activity": "hour_of_day",
    "top_contributors": "actor_login",
    "org_summary": "is_org_event",
}


def gold_measures(tables: dict[str, DataFrame]) -> DataFrame:
    """Every count of the gold tables as ``table_name, row_key, measure, value``."""
    parts = []
    for name, key in ROW_KEYS.items():
        table = tables[name]
        counts = [field.name for field in table.schema if field.name not in (key, "event_category")]
        long = table.select(F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"), *counts)
        parts.append(long.unpivot(["table_name", "row_key"], counts, "measure", "value"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("value", F.col("value").cast("long"))
