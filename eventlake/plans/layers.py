"""Reading and writing the hour-partitioned layers and the gold tables.

Bronze, silver and quarantine are Parquet datasets partitioned by
``date, hour``; bronze and quarantine are the outcomes of one dataset, so that
one write stores both. A write replaces exactly the batch hours it was asked for:
hours that received rows are replaced by dynamic partition overwrite, and
requested hours that produced no rows are overwritten with an empty file
set, so a rerun that now yields nothing still clears the hour. Other hours
are never touched.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake import schemas
from eventlake.functions.hours import to_hour

BRONZE = "bronze"
SILVER = "silver"
QUARANTINE = "quarantine"
GOLD = "gold"
ACTOR_SUMMARIES = "actor_summaries"
INGESTED = "ingested"
OUTCOME_KEYS = ["outcome", *schemas.PARTITION_COLUMNS]

LAYER_SCHEMAS = {
    BRONZE: schemas.BRONZE,
    SILVER: schemas.SILVER,
    QUARANTINE: schemas.QUARANTINE,
    ACTOR_SUMMARIES: schemas.ACTOR_SUMMARIES,
}


def layer_path(root: str, layer: str) -> str:
    parent = f"{root.rstrip('/')}/{INGESTED}/outcome=" if layer in (BRONZE, QUARANTINE) else f"{root.rstrip('/')}/"
    return parent + layer


def gold_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{GOLD}/{table}"


def read_layer(spark: SparkSession, root: str, layer: str, start=None, end=None) -> DataFrame:
    """Read a layer with its declared schema, pruned to the batch hours of [start, end].

    Partition values are read as declared (``date`` stays a string) and the
    columns come back in layer order, not with partition columns last.
    """
    schema = LAYER_SCHEMAS[layer]
    df = spark.read.schema(schema).parquet(layer_path(root, layer))
    if start is not None or end is not None:
        df = df.where(range_filter(to_hour(start), to_hour(end)))
    return df.select(*[f.name for f in schema.fields])


def range_filter(first: datetime, last: datetime) -> Column:
    """A partition filter for the batch hours from first to last, of the same size for any range."""
    date, hour = F.col("date"), F.col("hour")
    low, high = f"{first:%Y-%m-%d}", f"{last:%Y-%m-%d}"
    return date.between(low, high) & ((date > low) | (hour >= first.hour)) & ((date < high) | (hour <= last.hour))


def hour_filter(hours) -> Column:
    """A partition filter for a set of batch hours: one range for each run of consecutive hours."""
    runs: list[list[datetime]] = []
    for h in sorted(hours):
        if runs and h - runs[-1][1] <= timedelta(hours=1):
            runs[-1][1] = h
        else:
            runs.append([h, h])
    parts = [range_filter(*run) for run in runs] or [F.lit(False)]
    while len(parts) > 1:  # joined in pairs, so that the expression stays shallow
        parts = [a | b for a, b in zip(parts[::2], parts[1::2])] + parts[len(parts) & ~1 :]
    return parts[0]


def layer_exists(spark: SparkSession, root: str, layer: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(layer_path(root, layer))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def write_hours(df: DataFrame, root: str, layer: str, requested_hours=None) -> set[tuple[str, int]]:
    """Write rows partitioned by date and hour, replacing exactly the requested hours.

    ``requested_hours`` is the list of batch hours this write stands for; those
    that received no rows are cleared. Returns the (date, hour) pairs written.
    The set of written hours is gathered with an observed metric during the
    write itself, so the data is scanned once; it is bounded by the number of
    hours in the range.
    """
    columns = [f.name for f in LAYER_SCHEMAS[layer].fields]
    written = {tuple(h) for h in _replace_partitions(df.select(*columns), layer_path(root, layer), schemas.PARTITION_COLUMNS)}
    _clear_hours(df.sparkSession, root, layer, requested_hours or [], written)
    return written


def write_ingested(classified: DataFrame, root: str, requested_hours) -> None:
    """Write the bronze and the quarantined rows of classified lines, replacing exactly the requested hours.

    The rows are dealt by outcome and hour before the write, so that an hour
    has one file and not one from every task that met it; an hour too large
    for a task is split over several.
    """
    written = _replace_partitions(_outcomes(classified), f"{root.rstrip('/')}/{INGESTED}", OUTCOME_KEYS)
    for layer in (BRONZE, QUARANTINE):
        _clear_hours(classified.sparkSession, root, layer, requested_hours, {(d, h) for outcome, d, h in written if outcome == layer})


def _outcomes(classified: DataFrame) -> DataFrame:
    kept = F.col("reason").isNull()
    rows = classified.select(
        F.when(kept, BRONZE).otherwise(QUARANTINE).alias("outcome"),
        *[c for c in schemas.BRONZE_COLUMNS if c not in schemas.PARTITION_COLUMNS],
        F.when(~kept, F.col("file_name")).alias("file_name"),
        F.when(~kept, F.col("line")).alias("line"),
        "reason",
        *schemas.PARTITION_COLUMNS,
    )
    return rows.hint("rebalance", *OUTCOME_KEYS)


def write_batch(classified: DataFrame, root: str, batch_id: int) -> None:
    """Add a streamed batch's bronze and quarantined rows; the same batch again replaces its own."""
    rows = _outcomes(classified).withColumn("batch", F.lit(batch_id))
    _replace_partitions(rows, f"{root.rstrip('/')}/{INGESTED}", [*OUTCOME_KEYS, "batch"])


def write_batch_silver(silver: DataFrame, root: str, batch_id: int) -> None:
    """Add a streamed batch's silver rows; the same batch again replaces its own."""
    _replace_partitions(silver.withColumn("batch", F.lit(batch_id)), layer_path(root, SILVER), [*schemas.PARTITION_COLUMNS, "batch"])


def read_batch(spark: SparkSession, root: str, layer: str, batch_id: int) -> DataFrame:
    """The rows that one streamed batch added to a layer."""
    schema = LAYER_SCHEMAS[layer]
    if not layer_exists(spark, root, layer):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch", T.IntegerType())])).parquet(layer_path(root, layer))
    return rows.where(F.col("batch") == batch_id).select(*[f.name for f in schema.fields])


def _replace_partitions(rows: DataFrame, path: str, keys: list[str]) -> list:
    """Write ``rows`` partitioned by ``keys``, replacing the partitions that get rows; returns those."""
    seen = Observation()
    observed = rows.observe(seen, F.collect_set(F.struct(*keys)).alias("partitions"))
    observed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*keys).parquet(path)
    return seen.get.get("partitions") or []


def _clear_hours(spark: SparkSession, root: str, layer: str, requested_hours, written: set[tuple[str, int]]) -> None:
    """Empty the requested hours that an earlier run stored and this one gave no rows."""
    path = layer_path(root, layer)
    data_schema = T.StructType([f for f in LAYER_SCHEMAS[layer].fields if f.name not in schemas.PARTITION_COLUMNS])
    empty = spark.createDataFrame([], data_schema)
    jvm = spark.sparkContext._jvm
    fs = jvm.org.apache.hadoop.fs.Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    for h in requested_hours:
        key = (f"{h:%Y-%m-%d}", h.hour)
        target = f"{path}/date={key[0]}/hour={key[1]}"
        if key not in written and fs.exists(jvm.org.apache.hadoop.fs.Path(target)):
            empty.write.mode("overwrite").parquet(target)


def write_gold(tables: dict[str, DataFrame], root: str) -> dict[str, str]:
    """Write each gold table whole, replacing what was there. Returns table paths."""
    paths = {}
    for name, df in tables.items():
        p = gold_path(root, name)
        df.coalesce(1).write.mode("overwrite").parquet(p)
        paths[name] = p
    return paths


def read_gold(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.schema(schemas.GOLD_TABLES[table]).parquet(gold_path(root, table))


def hour_counts(spark: SparkSession, root: str, layer: str, start=None, end=None) -> DataFrame:
    """Rows stored per (date, hour) of a layer; only partition columns are read."""
    return read_layer(spark, root, layer, start, end).groupBy("date", "hour").count()
