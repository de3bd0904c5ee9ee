"""Operational views: what landed, what ran, what is left, and archive quality.

These read the landing-folder listing, the orchestrator's run log and the
classified lines. Per-hour tables are bounded by the number of hours in the
range, so the joins between them are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import events as E
from eventlake.operators.bronze import BAD_TIMESTAMP, BLANK, CLASSIFIED_CTE, MALFORMED
from eventlake.sources.archive import hour_manifest, landed_archives, select_hours

STAGES = ["ingest-to-bronze", "transform-to-silver", "aggregate-to-gold"]
COMPLETED = "COMPLETED"


def run_date(flow_runs: DataFrame):
    return F.format_string("%04d-%02d-%02d", "year", "month", "day")


def stage_status(flow_runs: DataFrame) -> DataFrame:
    """Per (date, hour, task): whether any attempt completed and the latest attempt's state."""
    return flow_runs.groupBy(run_date(flow_runs).alias("date"), F.col("hour"), F.col("task")).agg(
        F.bool_or(F.col("state") == COMPLETED).alias("done"),
        F.max_by("state", "run_id").alias("last_state"),
    )


def _bounds(df: DataFrame, date_col: str = "date", hour_col: str = "hour"):
    r = df.select(
        F.min(F.struct(date_col, hour_col)).alias("lo"), F.max(F.struct(date_col, hour_col)).alias("hi")
    ).first()
    if r is None or r["lo"] is None:
        return None
    return r["lo"], r["hi"]


def _fmt(h) -> str:
    return f"{h[0]} {h[1]:02d}"


def scheduled_bounds(flow_runs: DataFrame, landed: DataFrame):
    """(first, last) hour over canonically named landed files and hours named in the run log."""
    a = _bounds(landed_archives(landed))
    r = _bounds(flow_runs.select(run_date(flow_runs).alias("date"), "hour"))
    found = [b for b in (a, r) if b is not None]
    if not found:
        return None
    return _fmt(min(b[0] for b in found)), _fmt(max(b[1] for b in found))


def resume_hours(spark: SparkSession, flow_runs: DataFrame, landed: DataFrame, start=None, end=None) -> DataFrame:
    """For each hour with an unfinished stage: the first stage never completed.

    Default range: the earliest canonically named landed file's hour to the
    latest hour of such a file or named in the run log.
    """
    archives = landed_archives(landed)
    if start is None and end is None:
        landed_b = _bounds(archives)
        runs_b = _bounds(flow_runs.select(run_date(flow_runs).alias("date"), "hour"))
        if landed_b is None:
            return spark.createDataFrame([], "date string, hour int, resume_task string, last_state string, landed boolean")
        lo = landed_b[0]
        hi = max(landed_b[1], runs_b[1]) if runs_b else landed_b[1]
        start, end = _fmt(lo), _fmt(hi)
    status = stage_status(flow_runs)
    per_hour = status.groupBy("date", "hour").agg(
        *[F.bool_or(F.when(F.col("task") == t, F.col("done"))).alias(f"done_{i}") for i, t in enumerate(STAGES)],
        *[F.max(F.when(F.col("task") == t, F.col("last_state"))).alias(f"last_{i}") for i, t in enumerate(STAGES)],
    )
    grid = hour_manifest(spark, start, end).select("date", "hour")
    landed_hours = archives.select("date", "hour").distinct().withColumn("landed", F.lit(True))
    j = grid.join(per_hour, ["date", "hour"], "left").join(landed_hours, ["date", "hour"], "left")
    done = [F.coalesce(F.col(f"done_{i}"), F.lit(False)) for i in range(len(STAGES))]
    resume = None
    last = None
    for i, t in enumerate(STAGES):
        cond = ~done[i]
        resume = F.when(cond, F.lit(t)) if resume is None else resume.when(cond, F.lit(t))
        last = F.when(cond, F.col(f"last_{i}")) if last is None else last.when(cond, F.col(f"last_{i}"))
    return (
        j.select(
            "date",
            "hour",
            resume.alias("resume_task"),
            last.alias("last_state"),
            F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
        ).where(F.col("resume_task").isNotNull())
    )


def task_run_stats(flow_runs: DataFrame) -> DataFrame:
    """Attempts, failures, retries and nearest-rank run times per task."""
    hour = F.struct("year", "month", "day", "hour")
    seconds = (F.unix_micros("ended_at") - F.unix_micros("started_at")) / F.lit(1_000_000.0)
    return (
        flow_runs.withColumn("seconds", seconds)
        .groupBy("task")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.count_distinct(hour).alias("hours"),
            F.count_distinct(F.when(F.col("state") == COMPLETED, hour)).alias("completed_hours"),
            F.count_if(F.col("state") == "FAILED").alias("failed_attempts"),
            F.count_if(F.col("state").isin("RUNNING", "CRASHED")).alias("unfinished"),
            F.count_distinct(F.when(F.col("attempt") > 1, hour)).alias("retried_hours"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seconds)").cast("double").alias("p50_seconds"),
            F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY seconds)").cast("double").alias("p95_seconds"),
        )
    )


def stage_latency(flow_runs: DataFrame, landed: DataFrame) -> DataFrame:
    """For each landed batch hour, the seconds until each stage first completed.

    A stage that never completed gives null, one that completed before the
    listed landing a negative value.
    """
    files = landed_archives(landed).groupBy("date", "hour").agg(F.min("modified_at").alias("landed_at"))
    done = (
        flow_runs.where(F.col("state") == COMPLETED)
        .groupBy(run_date(flow_runs).alias("date"), "hour")
        .agg(*[F.min(F.when(F.col("task") == task, F.col("ended_at"))).alias(task) for task in STAGES])
    )
    seconds = [
        ((F.unix_micros(F.col(f"`{task}`")) - F.unix_micros("landed_at")) / 1e6).alias(name)
        for task, name in zip(STAGES, ("bronze_seconds", "silver_seconds", "gold_seconds"))
    ]
    return files.join(done, ["date", "hour"], "left").select("date", "hour", "landed_at", *seconds)


def hour_coverage(
    spark: SparkSession, landed: DataFrame, lines: DataFrame, classified: DataFrame, start=None, end=None
) -> DataFrame:
    """Per hour: landed or not, file size, lines, bronze rows and silver rows."""
    archives = landed_archives(landed)
    if start is None and end is None:
        b = _bounds(archives)
        if b is None:
            return spark.createDataFrame(
                [], "date string, hour int, landed boolean, byte_size bigint, line_count bigint, bronze_rows bigint, silver_rows bigint"
            )
        start, end = _fmt(b[0]), _fmt(b[1])
    grid = hour_manifest(spark, start, end).select("date", "hour", "file_name")
    sizes = archives.groupBy("file_name").agg(F.max("byte_size").alias("byte_size"), F.lit(True).alias("landed"))
    line_counts = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("line_count"))
    rows = classified.where(F.col("reason").isNull()).groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("bronze_rows"),
        F.count_if(F.col("actor_login").isNotNull() & F.col("repo_name").isNotNull() & F.col("type").isNotNull()).alias(
            "silver_rows"
        ),
    )
    j = (
        grid.join(sizes, "file_name", "left")
        .join(line_counts, "file_name", "left")
        .join(rows, ["date", "hour"], "left")
    )
    zero = F.lit(0).cast("bigint")
    return j.select(
        "date",
        "hour",
        F.coalesce(F.col("landed"), F.lit(False)).alias("landed"),
        "byte_size",
        F.coalesce(F.col("line_count"), zero).alias("line_count"),
        F.coalesce(F.col("bronze_rows"), zero).alias("bronze_rows"),
        F.coalesce(F.col("silver_rows"), zero).alias("silver_rows"),
    )


def archive_quality_report(classified: DataFrame) -> DataFrame:
    """Per canonically named file: lines by outcome, distinct ids and events outside its hour."""
    reason = F.col("reason")
    kept = reason.isNull()
    start = E.batch_hour(F.col("date"), F.col("hour"))
    end = start + F.make_dt_interval(hours=F.lit(1))
    silver_ok = kept & F.col("actor_login").isNotNull() & F.col("repo_name").isNotNull() & F.col("type").isNotNull()
    return classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(reason == BLANK).alias("blank_lines"),
        F.count_if(reason == MALFORMED).alias("malformed_lines"),
        F.count_if(reason == BAD_TIMESTAMP).alias("bad_timestamp_lines"),
        F.count_if(kept).alias("bronze_rows"),
        F.count_if(silver_ok).alias("silver_rows"),
        F.count_distinct(F.when(kept, F.col("id"))).alias("distinct_ids"),
        F.count_if(kept & (F.col("created_at") < start)).alias("late_events"),
        F.count_if(kept & (F.col("created_at") >= end)).alias("early_events"),
        F.count_if(kept & F.col("created_at").isNull()).alias("null_created_at"),
    )


def stale_hours(landed: DataFrame, flow_runs: DataFrame, start, end) -> DataFrame:
    """Hours of [start, end] whose latest canonical file landed after their latest completed ingest began."""
    files = select_hours(landed_archives(landed), start, end).groupBy("date", "hour").agg(F.max("modified_at").alias("landed_at"))
    ingests = flow_runs.where((F.col("task") == STAGES[0]) & (F.col("state") == COMPLETED))
    ingested = ingests.groupBy(run_date(flow_runs).alias("date"), "hour").agg(F.max("started_at").alias("ingested_at"))
    return files.join(ingested, ["date", "hour"]).where("landed_at > ingested_at")


# Reference SQL (DuckDB).
TASK_RUN_STATS_SQL = """
WITH r AS (SELECT *, epoch(ended_at) - epoch(started_at) AS seconds FROM flow_runs)
SELECT task, count(*) AS attempts,
       count(DISTINCT (year, month, day, hour)) AS hours,
       count(DISTINCT CASE WHEN state = 'COMPLETED' THEN (year, month, day, hour) END) AS completed_hours,
       count_if(state = 'FAILED') AS failed_attempts,
       count_if(state IN ('RUNNING', 'CRASHED')) AS unfinished,
       count(DISTINCT CASE WHEN attempt > 1 THEN (year, month, day, hour) END) AS retried_hours,
       CAST(list_sort(list(seconds) FILTER (WHERE seconds IS NOT NULL))[CAST(ceil(0.5 * count(seconds)) AS BIGINT)] AS DOUBLE) AS p50_seconds,
       CAST(list_sort(list(seconds) FILTER (WHERE seconds IS NOT NULL))[CAST(ceil(0.95 * count(seconds)) AS BIGINT)] AS DOUBLE) AS p95_seconds
FROM r GROUP BY task
"""

ARCHIVE_QUALITY_REPORT_SQL = CLASSIFIED_CTE + """,
c AS (SELECT *, CAST(date AS TIMESTAMP) + to_hours(hour) AS start_ts FROM classified)
SELECT file_name, count(*) AS total_lines,
       count(*) FILTER (WHERE reason = 'blank') AS blank_lines, count(*) FILTER (WHERE reason = 'malformed') AS malformed_lines,
       count(*) FILTER (WHERE reason = 'bad_timestamp') AS bad_timestamp_lines, count(*) FILTER (WHERE reason IS NULL) AS bronze_rows,
       count(*) FILTER (WHERE reason IS NULL AND actor_login IS NOT NULL AND repo_name IS NOT NULL AND type IS NOT NULL) AS silver_rows,
       count(DISTINCT CASE WHEN reason IS NULL THEN id END) AS distinct_ids,
       count(*) FILTER (WHERE reason IS NULL AND created_at < start_ts) AS late_events,
       count(*) FILTER (WHERE reason IS NULL AND created_at >= start_ts + INTERVAL 1 HOUR) AS early_events,
       count(*) FILTER (WHERE reason IS NULL AND created_at IS NULL) AS null_created_at
FROM c GROUP BY file_name
"""

_CANON_LANDED = r"""
landed AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS file_name, byte_size
  FROM landed_files
),
canon_landed AS (
  SELECT file_name, byte_size, substr(file_name, 1, 10) AS date,
         CAST(regexp_extract(file_name, '^\d{4}-\d{2}-\d{2}-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz$', 1) AS INTEGER) AS hour
  FROM landed
  WHERE regexp_matches(file_name, '^\d{4}-\d{2}-\d{2}-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz$')
    AND TRY_CAST(substr(file_name, 1, 10) AS DATE) IS NOT NULL
)
"""

RESUME_HOURS_SQL = "WITH " + _CANON_LANDED + """,
runs AS (SELECT printf('%04d-%02d-%02d', year, month, day) AS date, hour, task, state, run_id FROM flow_runs),
bounds AS (
  SELECT (SELECT min(CAST(date AS TIMESTAMP) + to_hours(hour)) FROM canon_landed) AS lo,
         greatest((SELECT max(CAST(date AS TIMESTAMP) + to_hours(hour)) FROM canon_landed),
                  (SELECT max(CAST(date AS TIMESTAMP) + to_hours(hour)) FROM runs)) AS hi
),
grid AS (SELECT strftime(h, '%Y-%m-%d') AS date, CAST(hour(h) AS INTEGER) AS hour
         FROM bounds, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS g(h)),
st AS (SELECT date, hour, task, bool_or(state = 'COMPLETED') AS done, arg_max(state, run_id) AS last_state
       FROM runs GROUP BY date, hour, task),
g2 AS (
  SELECT g.date, g.hour,
    coalesce((SELECT done FROM st WHERE st.date = g.date AND st.hour = g.hour AND task = 'ingest-to-bronze'), false) AS d0,
    coalesce((SELECT done FROM st WHERE st.date = g.date AND st.hour = g.hour AND task = 'transform-to-silver'), false) AS d1,
    coalesce((SELECT done FROM st WHERE st.date = g.date AND st.hour = g.hour AND task = 'aggregate-to-gold'), false) AS d2,
    (SELECT last_state FROM st WHERE st.date = g.date AND st.hour = g.hour AND task = 'ingest-to-bronze') AS l0,
    (SELECT last_state FROM st WHERE st.date = g.date AND st.hour = g.hour AND task = 'transform-to-silver') AS l1,
    (SELECT last_state FROM st WHERE st.date = g.date AND st.hour = g.hour AND task = 'aggregate-to-gold') AS l2,
    EXISTS (SELECT 1 FROM canon_landed c WHERE c.date = g.date AND c.hour = g.hour) AS landed
  FROM grid g
)
SELECT date, hour,
       CASE WHEN NOT d0 THEN 'ingest-to-bronze' WHEN NOT d1 THEN 'transform-to-silver' ELSE 'aggregate-to-gold' END AS resume_task,
       CASE WHEN NOT d0 THEN l0 WHEN NOT d1 THEN l1 ELSE l2 END AS last_state,
       landed
FROM g2 WHERE NOT (d0 AND d1 AND d2)
"""

HOUR_COVERAGE_SQL = CLASSIFIED_CTE + ", " + _CANON_LANDED + """,
bounds AS (SELECT min(CAST(date AS TIMESTAMP) + to_hours(hour)) AS lo, max(CAST(date AS TIMESTAMP) + to_hours(hour)) AS hi FROM canon_landed),
grid AS (SELECT strftime(h, '%Y-%m-%d') AS date, CAST(hour(h) AS INTEGER) AS hour,
                strftime(h, '%Y-%m-%d') || '-' || CAST(hour(h) AS VARCHAR) || '.json.gz' AS file_name
         FROM bounds, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS g(h)),
lc AS (SELECT file_name, count(*) AS line_count FROM archive_lines GROUP BY file_name),
rc AS (SELECT date, hour, count(*) AS bronze_rows,
              count_if(actor_login IS NOT NULL AND repo_name IS NOT NULL AND type IS NOT NULL) AS silver_rows
       FROM bronze GROUP BY date, hour)
SELECT g.date, g.hour, cl.file_name IS NOT NULL AS landed, cl.byte_size,
       coalesce(lc.line_count, 0) AS line_count, coalesce(rc.bronze_rows, 0) AS bronze_rows,
       coalesce(rc.silver_rows, 0) AS silver_rows
FROM grid g
LEFT JOIN canon_landed cl ON cl.file_name = g.file_name
LEFT JOIN lc ON lc.file_name = g.file_name
LEFT JOIN rc ON rc.date = g.date AND rc.hour = g.hour
"""

_HOUR_GRID = """
grid AS (
  SELECT strftime(h, '%Y-%m-%d') AS date, CAST(hour(h) AS INTEGER) AS hour,
         strftime(h, '%Y-%m-%d') || '-' || CAST(hour(h) AS VARCHAR) || '.json.gz' AS file_name
  FROM bounds, LATERAL unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS g(h)
)
"""

PENDING_HOURS_SQL = "WITH " + _CANON_LANDED + """,
bounds AS (SELECT min(CAST(date AS TIMESTAMP) + to_hours(hour)) AS lo, max(CAST(date AS TIMESTAMP) + to_hours(hour)) AS hi FROM canon_landed),""" + _HOUR_GRID + """
SELECT date, hour, file_name FROM grid
WHERE file_name NOT IN (SELECT file_name FROM landed)
"""

HOUR_MANIFEST_SQL = "WITH " + _CANON_LANDED + """,
runs AS (SELECT printf('%04d-%02d-%02d', year, month, day) AS date, hour FROM flow_runs),
bounds AS (
  SELECT least((SELECT min(CAST(date AS TIMESTAMP) + to_hours(hour)) FROM canon_landed),
               (SELECT min(CAST(date AS TIMESTAMP) + to_hours(hour)) FROM runs)) AS lo,
         greatest((SELECT max(CAST(date AS TIMESTAMP) + to_hours(hour)) FROM canon_landed),
                  (SELECT max(CAST(date AS TIMESTAMP) + to_hours(hour)) FROM runs)) AS hi
),""" + _HOUR_GRID + """
SELECT date, hour, file_name, 'https://data.gharchive.org/' || file_name AS url FROM grid
"""

STAGE_LATENCY_SQL = r"""
WITH files AS (
  SELECT regexp_extract(path, '([^/]*)$', 1) AS name, min(modified_at) AS landed_at FROM landed_files GROUP BY 1
),
landed AS (
  SELECT substr(name, 1, 10) AS date, CAST(regexp_extract(name, '-(\d+)\.json\.gz$', 1) AS INTEGER) AS hour, landed_at
  FROM files WHERE regexp_full_match(name, '\d{4}-\d{2}-\d{2}-(\d|1\d|2[0-3])\.json\.gz')
),
done AS (
  SELECT printf('%04d-%02d-%02d', year, month, day) AS date, hour, task, min(ended_at) AS ended_at
  FROM flow_runs WHERE state = 'COMPLETED' GROUP BY ALL
)
SELECT date, hour, landed_at,
       max(epoch_us(ended_at) - epoch_us(landed_at)) FILTER (task = 'ingest-to-bronze') / 1e6 AS bronze_seconds,
       max(epoch_us(ended_at) - epoch_us(landed_at)) FILTER (task = 'transform-to-silver') / 1e6 AS silver_seconds,
       max(epoch_us(ended_at) - epoch_us(landed_at)) FILTER (task = 'aggregate-to-gold') / 1e6 AS gold_seconds
FROM landed LEFT JOIN done USING (date, hour) GROUP BY date, hour, landed_at
"""
