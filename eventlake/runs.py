"""Ready-to-run jobs over a folder of input tables.

Each function takes a ``SparkSession`` and a folder holding the input tables
as Parquet (``archive_lines``, ``landed_files``, ``flow_runs``,
``actor_labels``), runs one job over the whole of them and returns its result
as a DataFrame. Jobs that store layers write under a fresh folder inside the
cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake import session as S
from eventlake.operators import activity as AC
from eventlake.operators import approx as AP
from eventlake.operators import bots as BT
from eventlake.operators import bronze as B
from eventlake.operators import change_points as CP
from eventlake.operators import cohorts as CO
from eventlake.operators import delivery as DL
from eventlake.operators import fields as FI
from eventlake.operators import graph as GR
from eventlake.operators import learning as ML
from eventlake.operators import operations as OP
from eventlake.operators import gold as G
from eventlake.operators import payloads as PL
from eventlake.operators import related as RE
from eventlake.operators import reports as R
from eventlake.operators import sequences as SQ
from eventlake.plans import actor_ranges as AR
from eventlake.plans import jobs as J
from eventlake.plans import layers as L
from eventlake.plans import upserts as U
from eventlake.sources import archive as A


def _table(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def archive_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.read_archive_lines(spark, _table(data_dir, "archive_lines"))


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.read_landed_files(spark, _table(data_dir, "landed_files"))


def flow_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    from eventlake import schemas

    return spark.read.schema(schemas.FLOW_RUNS).parquet(_table(data_dir, "flow_runs"))


def actor_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    from eventlake import schemas

    return spark.read.schema(schemas.ACTOR_LABELS).parquet(_table(data_dir, "actor_labels"))


# Stored layers built in this session, by input: (application, folder, size,
# modification time) -> workspace root.
_LAYERS: dict[tuple, str] = {}
# Gold tables built for publishing, by the same key -> (root, report).
_PUBLISHED: dict[tuple, tuple] = {}


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(_table(data_dir, "archive_lines"))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(path)
    status = fs.getFileStatus(path)
    return (spark.sparkContext.applicationId, data_dir, summary.getLength(), status.getModificationTime())


def stored_layers(spark: SparkSession, data_dir: str) -> str:
    """Root of the bronze, quarantine and silver layers built from a folder's archive lines.

    The layers are built once per session and input, as partitioned Parquet in
    the shared checkpoint folder; later jobs read them with partition pruning
    instead of parsing the raw lines again.
    """
    key = _fingerprint(spark, data_dir)
    root = _LAYERS.get(key)
    if root is None:
        root = S.new_workspace(spark, "layers")
        lines = archive_lines(spark, data_dir)
        bounds = J.resolve_range(lines)
        if bounds is not None:
            J.run_bronze(lines, root, *bounds)
            J.run_silver(spark, root, *bounds)
        _LAYERS[key] = root
    return root


def _layer(spark: SparkSession, data_dir: str, layer: str) -> DataFrame:
    root = stored_layers(spark, data_dir)
    if not L.layer_exists(spark, root, layer):
        return spark.createDataFrame([], L.LAYER_SCHEMAS[layer])
    return L.read_layer(spark, root, layer)


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows of every canonically named archive file of the folder."""
    return _layer(spark, data_dir, L.BRONZE)


def silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of every canonically named archive file of the folder."""
    return _layer(spark, data_dir, L.SILVER)


# Layers and ingest checks


def bronze_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return bronze(spark, data_dir)


def silver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver(spark, data_dir)


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _layer(spark, data_dir, L.QUARANTINE).select("file_name", "line", "reason")


def classified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line's outcome, rebuilt from the stored bronze and quarantine layers."""
    return B.classified_from_layers(_layer(spark, data_dir, L.BRONZE), _layer(spark, data_dir, L.QUARANTINE))


def raw_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.raw_type_counts_from_layers(_layer(spark, data_dir, L.BRONZE), _layer(spark, data_dir, L.QUARANTINE))


def bronze_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.bronze_null_profile(bronze(spark, data_dir))


# Gold tables


def top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_repos(silver(spark, data_dir))


def event_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.event_distribution(silver(spark, data_dir))


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.hourly_activity(silver(spark, data_dir))


def top_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.top_contributors(silver(spark, data_dir))


def org_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.org_summary(silver(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.category_totals(silver(spark, data_dir))


def org_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.org_event_counts(silver(spark, data_dir))


# Stored layers, published tables and the reports served from them


def run_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze, silver and gold over every hour present, into a fresh workspace."""
    root = S.new_workspace(spark, "run_hours")
    return J.run_hours(archive_lines(spark, data_dir), root)


def gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five gold tables of all silver rows and report their row counts."""
    root = S.new_workspace(spark, "gold_tables")
    L.write_gold(G.gold_tables(silver(spark, data_dir)), root)
    return J.gold_row_counts(spark, root)


def published(spark: SparkSession, data_dir: str) -> tuple[str, DataFrame]:
    """Build the gold tables of every hour present and publish them.

    Within a session the catalog tables are reused while they still are those
    published from the same input.
    """
    key = _fingerprint(spark, data_dir)
    root, report = _PUBLISHED.get(key, (None, None))
    if root is None:
        root = S.new_workspace(spark, "publish")
        L.write_gold(G.gold_tables(silver(spark, data_dir)), root)
    if report is None or not J.is_published(spark, root):
        report = J.publish_gold(spark, root)
        report = spark.createDataFrame(report.collect(), report.schema)
        _PUBLISHED[key] = (root, report)
    return root, report


def publish_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return published(spark, data_dir)[1]


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    published(spark, data_dir)
    return R.summary_stats(spark.table("event_distribution"), spark.table("top_repos"), spark.table("top_contributors"))


def top_repos_page(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    published(spark, data_dir)
    return R.top_repos_page(spark.table("top_repos"), limit)


def top_contributors_page(spark: SparkSession, data_dir: str, limit: int = 10) -> DataFrame:
    published(spark, data_dir)
    return R.top_contributors_page(spark.table("top_contributors"), limit)


def event_distribution_report(spark: SparkSession, data_dir: str, limit: int | None = None) -> DataFrame:
    published(spark, data_dir)
    return R.event_distribution_report(spark.table("event_distribution"), limit)


def hourly_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    published(spark, data_dir)
    return R.hourly_activity_report(spark.table("hourly_activity"))


# A caller's statement over the published tables; the default lists the
# busiest repositories with their share of pushes.
DEFAULT_STATEMENT = (
    "SELECT repo_name, total_events, push_count, "
    "round(push_count / total_events, 4) AS push_share "
    "FROM top_repos ORDER BY total_events DESC, repo_name LIMIT :n"
)


def sql_query(spark: SparkSession, data_dir: str, statement: str = DEFAULT_STATEMENT, args: dict | None = None) -> DataFrame:
    published(spark, data_dir)
    return J.sql_query(spark, statement, args if args is not None else {"n": 20})


# Activity analytics over silver


def events_per_actor_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.events_per_actor_histogram(silver(spark, data_dir))


def repo_activity_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.repo_activity_percentiles(silver(spark, data_dir))


def owner_repo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.owner_repo_rollup(silver(spark, data_dir))


def category_org_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.category_org_cube(silver(spark, data_dir))


def type_by_weekday_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.type_by_weekday_pivot(silver(spark, data_dir))


def org_activity_share_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.org_activity_share_hourly(silver(spark, data_dir))


def top_orgs(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.top_orgs(silver(spark, data_dir))


def weekday_hour_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.weekday_hour_heatmap(silver(spark, data_dir))


def uncategorized_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.uncategorized_types(silver(spark, data_dir))


def repo_name_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.repo_name_anomalies(silver(spark, data_dir))


def repo_case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.repo_case_variants(silver(spark, data_dir))


def actor_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.actor_daily_activity(silver(spark, data_dir))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.late_events(silver(spark, data_dir))


def activity_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return CP.activity_change_points(silver(spark, data_dir))


def hourly_volume_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    return AC.hourly_volume_zscores(silver(spark, data_dir))


# Re-deliveries


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return DL.dedupe_events(silver(spark, data_dir))


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return DL.duplicate_event_ids(bronze(spark, data_dir))


def event_time_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return DL.event_time_hourly_counts(DL.dedupe_events(silver(spark, data_dir)))


# Operations


def task_run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return OP.task_run_stats(flow_runs(spark, data_dir))


def stage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    return OP.stage_latency(flow_runs(spark, data_dir), landed_files(spark, data_dir))


def resume_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return OP.resume_hours(spark, flow_runs(spark, data_dir), landed_files(spark, data_dir))


def pending_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours between the first and the last landed file whose own file has not landed."""
    landed = landed_files(spark, data_dir)
    bounds = J.resolve_range(A.landed_archives(landed))
    if bounds is None:
        return spark.createDataFrame([], "date string, hour int, file_name string")
    return A.pending_hours(A.hour_manifest(spark, *bounds), landed)


def hour_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = archive_lines(spark, data_dir)
    return OP.hour_coverage(spark, landed_files(spark, data_dir), lines, classified(spark, data_dir))


def archive_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return OP.archive_quality_report(classified(spark, data_dir))


# Rankings and sequences


def daily_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.daily_top_repos(silver(spark, data_dir))


def top_repos_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.top_repos_per_category(silver(spark, data_dir))


def top_repos_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.top_repos_per_hour(silver(spark, data_dir))


def repo_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.repo_hourly_series(silver(spark, data_dir))


def repo_star_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.repo_star_growth(DL.dedupe_events(silver(spark, data_dir)))


def first_time_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.first_time_contributors(silver(spark, data_dir))


def actor_active_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.actor_active_streaks(DL.dedupe_events(silver(spark, data_dir)))


def actor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.actor_sessions(DL.dedupe_events(silver(spark, data_dir)))


def last_push_before_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.last_push_before_star(DL.dedupe_events(silver(spark, data_dir)))


def contribution_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.contribution_paths(silver(spark, data_dir))


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SQ.type_transitions(DL.dedupe_events(silver(spark, data_dir)))


# Cohorts, commits and pull requests


def actor_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.actor_first_seen(silver(spark, data_dir))


def actor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return CO.actor_retention(silver(spark, data_dir))


def silver_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commits of all push events, stored as a table and read back."""
    return S.stored(PL.commits(archive_lines(spark, data_dir)), "commits")


def pull_request_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    return PL.pull_request_lifecycle(archive_lines(spark, data_dir))


# Automation accounts


def top_contributors_humans(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.top_contributors_humans(silver(spark, data_dir), actor_labels(spark, data_dir))


def bot_activity_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return BT.bot_activity_share(silver(spark, data_dir), actor_labels(spark, data_dir))


# Keyed and incremental tables


def _batch_dates(df: DataFrame) -> list[str]:
    """Distinct batch dates of a layer; bounded by the days it covers."""
    return sorted(r["date"] for r in df.select("date").distinct().collect())


def silver_upsert_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge silver into a table keyed by id one batch hour at a time, ascending, and read the table."""
    rows = silver(spark, data_dir)
    path = f"{S.new_workspace(spark, 'keyed')}/silver_by_id"
    hours = sorted((r["date"], r["hour"]) for r in rows.select("date", "hour").distinct().collect())
    for date, hour in hours:
        U.merge_by_id(path, rows.where((F.col("date") == date) & (F.col("hour") == hour)))
    if not hours:
        return spark.createDataFrame([], rows.schema)
    return U.read_keyed_table(spark, path)


def daily_repo_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every batch date, newest first and the newest once more, into the per-day table."""
    rows = silver(spark, data_dir)
    path = f"{S.new_workspace(spark, 'daily')}/daily_repo_counts"
    dates = sorted(_batch_dates(rows), reverse=True)
    for d in dates + dates[:1]:
        U.upsert_daily_repo_counts(spark, path, rows, d)
    if not dates:
        return spark.createDataFrame([], U.DAILY_REPO_COUNTS)
    return U.read_daily_repo_counts(spark, path)


def distinct_actors_any_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise every batch hour, then count the actors of the day and the week that end with each."""
    root = S.new_workspace(spark, "actor-ranges")
    AR.summarize_hours(silver(spark, data_dir), root)
    return AR.distinct_actors(spark, root, AR.trailing_ranges(spark, root))


def backfill_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every hour present, starting from stored layers of the hours the run log has as done."""
    root = S.new_workspace(spark, "backfill")
    done = J.finished_hours(flow_runs(spark, data_dir))
    L.write_ingested(classified(spark, data_dir).join(done, ["date", "hour"], "left_semi"), root, [])
    L.write_hours(silver(spark, data_dir).join(done, ["date", "hour"], "left_semi"), root, L.SILVER)
    return J.backfill_range(archive_lines(spark, data_dir), flow_runs(spark, data_dir), root)


def refresh_stale_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the stale hours in layers that hold every hour as first ingested."""
    root = S.new_workspace(spark, "refresh")
    L.write_ingested(classified(spark, data_dir), root, [])
    L.write_hours(silver(spark, data_dir), root, L.SILVER)
    return J.refresh_stale_hours(archive_lines(spark, data_dir), landed_files(spark, data_dir), flow_runs(spark, data_dir), root)


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return FI.raw_field_profile(archive_lines(spark, data_dir))


def hour_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive file names and download urls of every hour the schedule covers."""
    bounds = OP.scheduled_bounds(flow_runs(spark, data_dir), landed_files(spark, data_dir))
    if bounds is None:
        return spark.createDataFrame([], "date string, hour int, file_name string, url string")
    return A.hour_manifest(spark, *bounds)


# Approximate analytics


def approx_distinct_actors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_distinct_actors_hourly(silver(spark, data_dir))


def approx_daily_active_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_daily_active_actors(silver(spark, data_dir))


def approx_actor_event_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_actor_event_quantiles(silver(spark, data_dir))


def stratified_event_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.stratified_event_sample(silver(spark, data_dir))


def approx_top_repos(spark: SparkSession, data_dir: str) -> DataFrame:
    return AP.approx_top_repos(silver(spark, data_dir))


# Graph analytics


def repo_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.repo_connected_components(silver(spark, data_dir))


def repo_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return GR.repo_pagerank(silver(spark, data_dir))


def repo_co_contributors_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return RE.repo_co_contributors_top(silver(spark, data_dir))


def repo_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return RE.repo_recommendations(silver(spark, data_dir))


# Learned views


def bot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bot scores of every active actor; the held-out precision and recall are logged."""
    scores, metrics = ML.bot_classifier(silver(spark, data_dir), actor_labels(spark, data_dir))
    m = metrics.first()
    ML.log.info("bot classifier on %s held-out actors: precision %.3f recall %.3f", m["held_out"], m["precision"], m["recall"])
    return scores


def bot_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of the bot classifier on the held-out fifth of labelled actors."""
    return ML.bot_classifier(silver(spark, data_dir), actor_labels(spark, data_dir))[1]


def actor_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.actor_profile_clusters(silver(spark, data_dir))


def hourly_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return ML.hourly_volume_forecast(spark, silver(spark, data_dir))
