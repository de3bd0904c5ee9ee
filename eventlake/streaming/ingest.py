"""Continuous ingest of archive files as they land, with Structured Streaming.

The landing folder is a file source: each micro-batch takes new files, and
the checkpoint records which files were taken, so a restarted query resumes
where it stopped and never reads a file twice or skips one. Output goes to a
Parquet file sink, whose commit log makes each batch's files visible exactly
once. One sink holds both outcomes of a line, partitioned by
``outcome, date, hour``: the kept rows (``bronze`` or ``silver``) and the
``quarantine`` rows, so each line is parsed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.operators.bronze import classify_lines
from eventlake.operators.silver import derived_columns, has_required
from eventlake.sources.archive import select_hours

QUARANTINE = "quarantine"


def archive_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files landing in a folder, as (file_name, line), oldest files first and none skipped for its age.

    An archive may also land as a subfolder ``file_name=<its name>`` of several files.
    """
    # By default the source passes over files a week older than the newest one.
    reader = spark.readStream.format("text").option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder = F.nullif(F.regexp_extract("_metadata.file_path", "/file_name=([^/]+)/[^/]+$", 1), F.lit(""))
    return reader.load(landing_dir).select(
        F.coalesce(folder, F.col("_metadata.file_name")).alias("file_name"), F.col("value").alias("line")
    )


def _outcomes(classified: DataFrame, layer: str) -> DataFrame:
    """One projection carrying kept rows and quarantine rows in one schema."""
    kept = F.col("reason").isNull()
    cols = [F.when(kept, F.col(c)).alias(c) for c in schemas.BRONZE_COLUMNS if c not in ("date", "hour")]
    out = classified.select(
        F.when(kept, F.lit(layer)).otherwise(F.lit(QUARANTINE)).alias("outcome"),
        "date",
        "hour",
        F.when(~kept, F.col("file_name")).alias("file_name"),
        F.when(~kept, F.col("line")).alias("line"),
        "reason",
        *cols,
    )
    if layer == "silver":
        out = out.where(~kept | has_required()).select("*", *derived_columns())
    return out


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    layer: str = "bronze",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    """Start the ingest query; ``layer`` is ``bronze`` or ``silver``.

    With ``available_now`` the query takes every file present, in batches of
    ``max_files_per_trigger`` files, then stops; otherwise it keeps running.
    """
    if layer not in ("bronze", "silver"):
        raise ValueError(f"layer must be bronze or silver, got {layer!r}")
    classified = classify_lines(select_hours(archive_stream(spark, landing_dir, max_files_per_trigger)))
    writer = (
        _outcomes(classified, layer)
        .writeStream.format("parquet")
        .partitionBy("outcome", "date", "hour")
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start(output_dir)


def read_ingested(spark: SparkSession, output_dir: str, layer: str = "bronze") -> DataFrame:
    """Rows committed by the ingest query: the kept layer, or ``quarantine``."""
    df = spark.read.parquet(output_dir).where(F.col("outcome") == layer)
    if layer == QUARANTINE:
        return df.select("file_name", "line", "reason")
    cols = schemas.BRONZE_COLUMNS if layer == "bronze" else schemas.SILVER_COLUMNS
    types = {f.name: f.dataType for f in (schemas.BRONZE if layer == "bronze" else schemas.SILVER).fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) for c in cols])
