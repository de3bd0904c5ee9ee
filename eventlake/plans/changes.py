"""Rerunning hours and reporting what the rerun changed in silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.hours import hours_between
from eventlake.operators.silver import silver_events
from eventlake.plans import jobs as J
from eventlake.plans import layers as L

CHANGES = "silver_changes"


def compare_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row whose number of copies differs, with ``change`` (added or removed) and ``copies``.

    Nulls are equal to each other. One aggregation does it; copies are added
    up before the exchange.
    """
    both = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    moved = both.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    return moved.select(*before.columns, F.when(F.col("_n") > 0, "added").otherwise("removed").alias("change"), F.abs("_n").alias("copies"))


def read_changes(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The silver rows that the rerun named ``run`` added and removed."""
    names = [f.name for f in schemas.SILVER.fields]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schemas.SILVER.fields)
    stored = spark.read.schema(f"{schema}, change string, copies bigint").parquet(f"{L.layer_path(root, CHANGES)}/run={run}")
    return stored.select(*names, "change", "copies")


def rerun_hours(lines: DataFrame, root: str, run: str, start=None, end=None) -> DataFrame:
    """Run bronze and silver of [start, end] again and return what changed in silver.

    The range defaults to the hours of the canonically named files in
    ``lines``. The changes are stored under the name ``run`` before silver is
    replaced. After a failure, call again with the same name: changes already
    stored stay as they are, and the rest is done again.
    """
    spark = lines.sparkSession
    bounds = J.resolve_range(lines, start, end)
    path = f"{L.layer_path(root, CHANGES)}/run={run}"
    if not L.layer_exists(spark, root, f"{CHANGES}/run={run}/_SUCCESS"):
        before = J.stored_silver(spark, root, *(bounds or ()))
        after = spark.createDataFrame([], schemas.SILVER)
        if bounds is None:
            before = after
        else:
            J.run_bronze(lines, root, *bounds)
            if L.layer_exists(spark, root, L.BRONZE):
                after = silver_events(L.read_layer(spark, root, L.BRONZE, *bounds))
        compare_rows(before, after).write.mode("overwrite").parquet(path)
    if bounds is not None:
        J.run_silver(spark, root, *bounds, hours=hours_between(*bounds))
    return read_changes(spark, root, run)
