"""Sources: archive lines, the hour manifest and the landing-folder listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import events as E
from eventlake.functions.hours import ntz_literal, to_hour

ARCHIVE_URL_PREFIX = "https://data.gharchive.org/"


def read_archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Archive lines stored as a table of (file_name, line)."""
    return spark.read.schema(schemas.ARCHIVE_LINES).parquet(path)


def read_archive_files(spark: SparkSession, paths) -> DataFrame:
    """Archive lines read straight from landed ``.json.gz`` files.

    Gzip does not split, so each file is one task; the file name comes from the
    scan's metadata column, not from a per-row lookup.
    """
    return spark.read.text(paths).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("value").alias("line")
    )


def select_hours(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Lines of canonically named files of [start, end], with their batch date and hour.

    With bounds, those of the file names are pushed to the scan, whatever the
    length of the range; the exact hours are checked on the rows that remain.
    """
    if start is not None or end is not None:
        if start is None or end is None:
            raise ValueError("give both the first and the last hour, or neither")
        first, last = to_hour(start), to_hour(end)
        if last < first:
            raise ValueError(f"last hour {last} is before first hour {first}")
        # A date's file names follow the date itself and come before the date and a full stop.
        lines = lines.where(F.col("file_name").between(f"{first:%Y-%m-%d}", f"{last:%Y-%m-%d}."))
    found = (
        lines.withColumn("date", E.file_date(F.col("file_name")))
        .withColumn("hour", E.file_hour(F.col("file_name")))
        .where(F.col("date").isNotNull())
    )
    if start is None:
        return found
    date, hour = F.col("date"), F.col("hour")
    return found.where(
        ((date > f"{first:%Y-%m-%d}") | (hour >= first.hour)) & ((date < f"{last:%Y-%m-%d}") | (hour <= last.hour))
    )


def hour_manifest(spark: SparkSession, start, end) -> DataFrame:
    """One row per batch hour of [start, end]: date, hour, file_name and download url."""
    first, last = to_hour(start), to_hour(end)
    hours = spark.sql(
        f"SELECT explode(sequence({ntz_literal(first)}, {ntz_literal(last)}, INTERVAL 1 HOUR)) AS h"
    )
    date = F.col("h").cast("date").cast("string")
    return hours.select(
        date.alias("date"),
        F.hour("h").alias("hour"),
        E.file_name_for(date, F.hour("h")).alias("file_name"),
    ).withColumn("url", F.concat(F.lit(ARCHIVE_URL_PREFIX), F.col("file_name")))


def read_landed_files(spark: SparkSession, path: str) -> DataFrame:
    """A stored listing of the landing folder: path, modified_at, byte_size."""
    return spark.read.schema(schemas.LANDED_FILES).parquet(path)


def list_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List a landing folder with the binaryFile source, without reading contents."""
    return (
        spark.read.format("binaryFile")
        .load(folder)
        .select(
            F.col("path"),
            F.col("modificationTime").alias("modified_at"),
            F.col("length").alias("byte_size"),
        )
    )


def landed_archives(landed: DataFrame) -> DataFrame:
    """Canonically named files of a listing, with their batch date, hour and size."""
    name = F.regexp_extract(F.col("path"), r"([^/]*)$", 1)
    return (
        landed.select(name.alias("file_name"), "byte_size", "modified_at")
        .withColumn("date", E.file_date(F.col("file_name")))
        .withColumn("hour", E.file_hour(F.col("file_name")))
        .where(F.col("date").isNotNull())
    )


def pending_hours(manifest: DataFrame, landed: DataFrame) -> DataFrame:
    """Hours of the manifest whose exact file name is not the last segment of a landed path."""
    names = landed.select(F.regexp_extract(F.col("path"), r"([^/]*)$", 1).alias("file_name"))
    return manifest.join(names, "file_name", "left_anti").select("date", "hour", "file_name")
