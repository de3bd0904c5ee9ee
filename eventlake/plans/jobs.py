"""The batch jobs: bronze, silver and gold for a range of hours, and publishing.

Each stage reads only the partitions of its hours and writes partitioned
Parquet, replacing exactly those hours; a rerun of the same range gives the
same stored data. Counts reported are read back from what was stored, so a
retried task can never inflate them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions.hours import hours_between, to_hour
from eventlake.operators import gold as G
from eventlake.operators.bronze import CLASSIFIED_CTE, classify_lines
from eventlake.operators.reports import GOLD_CTE
from eventlake.operators.silver import SILVER_CTE, silver_events
from eventlake.plans import layers as L
from eventlake.session import stored
from eventlake.sources.archive import landed_archives, select_hours

log = logging.getLogger(__name__)


def present_hour_bounds(lines: DataFrame):
    """(first, last) batch hour among canonically named files of the lines, or None."""
    r = (
        select_hours(lines.select("file_name"))
        .select(F.min(F.struct("date", "hour")).alias("lo"), F.max(F.struct("date", "hour")).alias("hi"))
        .first()
    )
    if r is None or r["lo"] is None:
        return None
    fmt = "{} {:02d}"
    return fmt.format(r["lo"]["date"], r["lo"]["hour"]), fmt.format(r["hi"]["date"], r["hi"]["hour"])


def resolve_range(lines: DataFrame, start=None, end=None):
    if start is None and end is None:
        return present_hour_bounds(lines)
    if start is None or end is None:
        raise ValueError("give both the first and the last hour, or neither")
    return start, end


def run_bronze(lines: DataFrame, root: str, start, end, hours=None) -> int:
    """Parse the lines of [start, end] into bronze and quarantine, replacing those hours.

    ``hours`` narrows the run to a subset of the range's batch hours. One parse
    feeds one write.
    """
    hours = hours if hours is not None else hours_between(start, end)
    selected = select_hours(lines, min(hours), max(hours)).where(L.hour_filter(hours))
    L.write_ingested(classify_lines(selected), root, hours)
    return _stored_rows(lines.sparkSession, root, L.BRONZE, hours)


def run_silver(spark: SparkSession, root: str, start, end, hours=None) -> int:
    """Clean bronze of [start, end] into silver, replacing those hours."""
    hours = hours if hours is not None else hours_between(start, end)
    if L.layer_exists(spark, root, L.BRONZE):
        bronze = L.read_layer(spark, root, L.BRONZE).where(L.hour_filter(hours))
    else:  # no line of any run was an event
        bronze = spark.createDataFrame([], schemas.BRONZE)
    L.write_hours(silver_events(bronze), root, L.SILVER, hours)
    return _stored_rows(spark, root, L.SILVER, hours)


def run_gold(spark: SparkSession, root: str, start, end) -> DataFrame:
    """Build the five gold tables from silver of [start, end] as one batch.

    Returns ``table_name, row_count`` of what was written.
    """
    silver = stored_silver(spark, root, start, end)
    L.write_gold(G.gold_tables(silver), root)
    return gold_row_counts(spark, root)


def stored_silver(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    if not L.layer_exists(spark, root, L.SILVER):
        return spark.createDataFrame([], schemas.SILVER)
    return L.read_layer(spark, root, L.SILVER, start, end)


def gold_row_counts(spark: SparkSession, root: str) -> DataFrame:
    parts = [
        L.read_gold(spark, root, name).select(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
        for name in schemas.GOLD_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _stored_rows(spark: SparkSession, root: str, layer: str, hours) -> int:
    if not L.layer_exists(spark, root, layer):
        return 0
    return L.read_layer(spark, root, layer).where(L.hour_filter(hours)).count()


def run_hours(lines: DataFrame, root: str, start=None, end=None) -> DataFrame:
    """Run bronze, then silver, then gold for [start, end] (default: all hours present).

    A stage starts only after the previous one succeeded. Returns
    ``layer, table_name, row_count``; all counts are 0 if there is no
    canonically named file.
    """
    spark = lines.sparkSession
    bounds = resolve_range(lines, start, end)
    n_bronze = n_silver = 0
    if bounds is None:
        L.write_gold(G.gold_tables(spark.createDataFrame([], schemas.SILVER)), root)
        gold = gold_row_counts(spark, root)
    else:
        n_bronze = run_bronze(lines, root, *bounds)
        n_silver = run_silver(spark, root, *bounds)
        gold = run_gold(spark, root, *bounds)
    layers = spark.createDataFrame(
        [("bronze", "events", n_bronze), ("silver", "events", n_silver)],
        "layer string, table_name string, row_count bigint",
    )
    return layers.unionByName(gold.select(F.lit("gold").alias("layer"), "table_name", "row_count"))


def publish_gold(spark: SparkSession, root: str, database: str | None = None) -> DataFrame:
    """Publish each stored gold table as a catalog table holding a snapshot of its rows.

    A table whose stored data is missing is skipped with a warning and any
    older catalog table of that name stays. Returns ``table_name, row_count``.
    """
    rows = []
    for name in schemas.GOLD_TABLES:
        src = L.gold_path(root, name)
        if not L.layer_exists(spark, root, f"{L.GOLD}/{name}"):
            log.warning("gold table %s has no stored data at %s; skipped", name, src)
            continue
        qualified = f"{database}.{name}" if database else name
        (
            L.read_gold(spark, root, name)
            .write.mode("overwrite")
            .option("path", f"{root.rstrip('/')}/published/{name}")
            .saveAsTable(qualified)
        )
        rows.append((name, spark.table(qualified).count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def sql_query(spark: SparkSession, statement: str, args: dict | None = None) -> DataFrame:
    """Run a caller's SQL statement over the published tables, with named parameters."""
    return spark.sql(statement, args=args)


def is_published(spark: SparkSession, root: str) -> bool:
    """Whether the catalog tables are those published from the gold tables under ``root``."""
    for name in schemas.GOLD_TABLES:
        if not spark.catalog.tableExists(name):
            return False
        detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        if not detail.get("Location", "").endswith(f"{root.rstrip('/').rpartition('/')[2]}/published/{name}"):
            return False
    return True


def finished_hours(flow_runs: DataFrame) -> DataFrame:
    """The ``date, hour`` of batch hours whose stages are all done in the run log."""
    from eventlake.operators.operations import STAGES, stage_status

    done = stage_status(flow_runs).where("done").groupBy("date", "hour").agg(F.count_distinct("task").alias("n"))
    return done.where(F.col("n") == len(STAGES)).select("date", "hour")


def backfill_range(
    lines: DataFrame, flow_runs: DataFrame, root: str, start=None, end=None
) -> DataFrame:
    """Backfill [start, end] (default: the hours of the canonically named files present).

    An hour is skipped when the run log has all its stages done and its rows are
    stored under ``root``, or when it has no lines. The rest go through bronze
    and silver one batch date at a time. Each hour that had lines is then
    recorded under ``root``, so an interrupted or extended backfill runs only
    the hours still missing. Gold is rebuilt from silver of the whole range.
    Returns ``date, hour, action``.
    """
    from eventlake.sources.archive import hour_manifest

    spark = lines.sparkSession
    bounds = resolve_range(lines, start, end)
    if bounds is None:
        return spark.createDataFrame([], "date string, hour int, action string")
    start, end = bounds
    done_hours = finished_hours(flow_runs)
    grid = hour_manifest(spark, start, end).select("date", "hour")
    done = {(r["date"], r["hour"]) for r in grid.join(done_hours, ["date", "hour"], "left_semi").collect()}
    present = {(r["date"], r["hour"]) for r in select_hours(lines, start, end).select("date", "hour").distinct().collect()}
    known = set()
    for layer in (L.BRONZE, L.QUARANTINE):  # each line of an hour is in one of them
        if L.layer_exists(spark, root, layer):
            known |= {(r["date"], r["hour"]) for r in L.hour_counts(spark, root, layer, start, end).collect()}
    skipped = {h for h in done if h in known or h not in present}
    progress_path = f"{root.rstrip('/')}/_progress/backfill"
    recorded = set()
    if L.layer_exists(spark, root, "_progress/backfill"):
        recorded = {(r["date"], r["hour"]) for r in spark.read.schema("date string, hour int").parquet(progress_path).collect()}
    todo_by_date: dict[str, list] = {}
    for h in hours_between(start, end):
        key = (f"{h:%Y-%m-%d}", h.hour)
        if key in present and key not in skipped and key not in recorded:
            todo_by_date.setdefault(key[0], []).append(h)
    for date in sorted(todo_by_date):
        hours = todo_by_date[date]
        run_bronze(lines, root, start, end, hours=hours)
        run_silver(spark, root, start, end, hours=hours)
        finished = [(date, h.hour) for h in hours]
        spark.createDataFrame(finished, "date string, hour int").write.mode("append").parquet(progress_path)
    run_gold(spark, root, start, end)
    counts = spark.createDataFrame([], "date string, hour int, n long")
    if L.layer_exists(spark, root, L.BRONZE):
        counts = L.hour_counts(spark, root, L.BRONZE, start, end).withColumnRenamed("count", "n")
    skipped_df = spark.createDataFrame(sorted(skipped), "date string, hour int").withColumn("skip", F.lit(True))
    return (
        grid.join(skipped_df, ["date", "hour"], "left")
        .join(counts, ["date", "hour"], "left")
        .select(
            "date",
            "hour",
            F.when(F.col("skip"), "skipped").when(F.col("n") > 0, "ingested").otherwise("empty").alias("action"),
        )
    )


def refresh_stale_hours(lines: DataFrame, landed: DataFrame, flow_runs: DataFrame, root: str, start=None, end=None) -> DataFrame:
    """Rerun the hours of [start, end] whose archive file landed again after they were ingested.

    The range defaults to the hours of the canonically named files in
    ``landed``. Bronze, quarantine and silver under ``root`` are replaced for
    the stale hours only; gold is rebuilt from silver of the whole range.
    Returns each stale hour's ``date, hour, landed_at, ingested_at,
    bronze_rows, silver_rows``.
    """
    from eventlake.operators.operations import stale_hours

    spark = lines.sparkSession
    columns = "date string, hour int, landed_at timestamp, ingested_at timestamp, bronze_rows bigint, silver_rows bigint"
    bounds = resolve_range(landed_archives(landed), start, end)
    if bounds is None:
        return spark.createDataFrame([], columns)
    stale = stored(stale_hours(landed, flow_runs, *bounds), "stale-hours")
    hours = [to_hour(f"{r['date']} {r['hour']:02d}") for r in stale.collect()]  # at most those of the range
    if hours:
        run_bronze(lines, root, *bounds, hours=hours)
        run_silver(spark, root, *bounds, hours=hours)
    run_gold(spark, root, *bounds)
    for layer in (L.BRONZE, L.SILVER):
        rows = spark.createDataFrame([], "date string, hour int, count bigint")
        if L.layer_exists(spark, root, layer):
            rows = L.hour_counts(spark, root, layer, *bounds)
        stale = stale.join(rows.withColumnRenamed("count", f"{layer}_rows"), ["date", "hour"], "left")
    return stale.fillna(0, ["bronze_rows", "silver_rows"])


REFRESH_STALE_HOURS_SQL = SILVER_CTE + """,
landed AS (SELECT regexp_extract(path, '([^/]*)$', 1) AS name, max(modified_at) AS landed_at FROM landed_files GROUP BY 1),
ingested AS (SELECT printf('%04d-%02d-%02d', year, month, day) AS date, hour, max(started_at) AS ingested_at FROM flow_runs
             WHERE task = 'ingest-to-bronze' AND state = 'COMPLETED' GROUP BY ALL)
SELECT date, hour, landed_at, ingested_at,
       (SELECT count(*) FROM bronze b WHERE b.date = i.date AND b.hour = i.hour) AS bronze_rows,
       (SELECT count(*) FROM silver s WHERE s.date = i.date AND s.hour = i.hour) AS silver_rows
FROM ingested i JOIN landed ON name = date || '-' || hour || '.json.gz'
WHERE landed_at > ingested_at
"""


# Reference SQL (DuckDB) of a fresh backfill over the hours of the canonically named files.
BACKFILL_RANGE_SQL = CLASSIFIED_CTE + """,
runs AS (SELECT printf('%04d-%02d-%02d', year, month, day) AS date, hour, task, state FROM flow_runs),
done AS (SELECT date, hour FROM runs WHERE state = 'COMPLETED' GROUP BY date, hour HAVING count(DISTINCT task) = 3),
bounds AS (SELECT min(CAST(date AS TIMESTAMP) + to_hours(hour)) AS lo, max(CAST(date AS TIMESTAMP) + to_hours(hour)) AS hi FROM canon),
grid AS (SELECT strftime(h, '%Y-%m-%d') AS date, CAST(hour(h) AS INTEGER) AS hour
         FROM bounds, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS g(h)),
b AS (SELECT date, hour, count(*) AS n FROM bronze GROUP BY date, hour)
SELECT g.date, g.hour,
       CASE WHEN d.date IS NOT NULL THEN 'skipped' WHEN coalesce(b.n, 0) > 0 THEN 'ingested' ELSE 'empty' END AS action
FROM grid g
LEFT JOIN done d ON d.date = g.date AND d.hour = g.hour
LEFT JOIN b ON b.date = g.date AND b.hour = g.hour
"""


# Reference SQL (DuckDB) of the row counts the pipeline reports for every hour present.
_GOLD_COUNTS = """
SELECT 'top_repos' AS table_name, count(*) AS row_count FROM repos
UNION ALL SELECT 'event_distribution', count(*) FROM dist
UNION ALL SELECT 'hourly_activity', count(*) FROM hours
UNION ALL SELECT 'top_contributors', count(*) FROM actors
UNION ALL SELECT 'org_summary', count(*) FROM (SELECT DISTINCT is_org_event FROM silver)
"""

GOLD_TABLES_SQL = GOLD_CTE + _GOLD_COUNTS

PUBLISH_GOLD_SQL = GOLD_TABLES_SQL

RUN_HOURS_SQL = GOLD_CTE + """,
gold_counts AS (""" + _GOLD_COUNTS + """)
SELECT 'bronze' AS layer, 'events' AS table_name, (SELECT count(*) FROM bronze) AS row_count
UNION ALL SELECT 'silver', 'events', (SELECT count(*) FROM silver)
UNION ALL SELECT 'gold', table_name, row_count FROM gold_counts
"""
