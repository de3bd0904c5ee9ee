"""Reference SQL of the queries that have one, by query name.

Each statement runs on DuckDB over the input tables registered as views under
their own names, and states what the Spark job of that name returns.
"""

from eventlake.plans import actor_ranges, jobs, upserts
from eventlake.operators import activity, bots, bronze, cohorts, delivery, gold, operations, payloads, related, reports, sequences, silver

ORACLE_SQL = {
    "bronze_events": bronze.BRONZE_EVENTS_SQL,
    "quarantined_lines": bronze.QUARANTINED_LINES_SQL,
    "raw_type_counts": bronze.RAW_TYPE_COUNTS_SQL,
    "bronze_null_profile": bronze.BRONZE_NULL_PROFILE_SQL,
    "silver_events": silver.SILVER_EVENTS_SQL,
    "top_repos": gold.TOP_REPOS_SQL,
    "event_distribution": gold.EVENT_DISTRIBUTION_SQL,
    "hourly_activity": gold.HOURLY_ACTIVITY_SQL,
    "top_contributors": gold.TOP_CONTRIBUTORS_SQL,
    "org_summary": gold.ORG_SUMMARY_SQL,
    "category_totals": reports.CATEGORY_TOTALS_SQL,
    "org_event_counts": reports.ORG_EVENT_COUNTS_SQL,
    "summary_stats": reports.SUMMARY_STATS_SQL,
    "top_repos_page": reports.TOP_REPOS_PAGE_SQL,
    "top_contributors_page": reports.TOP_CONTRIBUTORS_PAGE_SQL,
    "event_distribution_report": reports.EVENT_DISTRIBUTION_REPORT_SQL,
    "hourly_activity_report": reports.HOURLY_ACTIVITY_REPORT_SQL,
    "events_per_actor_histogram": activity.EVENTS_PER_ACTOR_HISTOGRAM_SQL,
    "repo_activity_percentiles": activity.REPO_ACTIVITY_PERCENTILES_SQL,
    "owner_repo_rollup": activity.OWNER_REPO_ROLLUP_SQL,
    "category_org_cube": activity.CATEGORY_ORG_CUBE_SQL,
    "type_by_weekday_pivot": activity.TYPE_BY_WEEKDAY_PIVOT_SQL,
    "org_activity_share_hourly": activity.ORG_ACTIVITY_SHARE_HOURLY_SQL,
    "top_orgs": activity.TOP_ORGS_SQL,
    "weekday_hour_heatmap": activity.WEEKDAY_HOUR_HEATMAP_SQL,
    "uncategorized_types": activity.UNCATEGORIZED_TYPES_SQL,
    "repo_name_anomalies": activity.REPO_NAME_ANOMALIES_SQL,
    "repo_case_variants": activity.REPO_CASE_VARIANTS_SQL,
    "actor_daily_activity": activity.ACTOR_DAILY_ACTIVITY_SQL,
    "late_events": activity.LATE_EVENTS_SQL,
    "hourly_volume_zscores": activity.HOURLY_VOLUME_ZSCORES_SQL,
    "dedupe_events": delivery.DEDUPE_EVENTS_SQL,
    "duplicate_event_ids": delivery.DUPLICATE_EVENT_IDS_SQL,
    "event_time_hourly_counts": delivery.EVENT_TIME_HOURLY_COUNTS_SQL,
    "actor_first_seen": cohorts.ACTOR_FIRST_SEEN_SQL,
    "actor_retention": cohorts.ACTOR_RETENTION_SQL,
    "silver_commits": payloads.SILVER_COMMITS_SQL,
    "pull_request_lifecycle": payloads.PULL_REQUEST_LIFECYCLE_SQL,
    "stage_latency": operations.STAGE_LATENCY_SQL,
    "task_run_stats": operations.TASK_RUN_STATS_SQL,
    "resume_hours": operations.RESUME_HOURS_SQL,
    "pending_hours": operations.PENDING_HOURS_SQL,
    "hour_coverage": operations.HOUR_COVERAGE_SQL,
    "archive_quality_report": operations.ARCHIVE_QUALITY_REPORT_SQL,
    "daily_top_repos": sequences.DAILY_TOP_REPOS_SQL,
    "top_repos_per_category": sequences.TOP_REPOS_PER_CATEGORY_SQL,
    "top_repos_per_hour": sequences.TOP_REPOS_PER_HOUR_SQL,
    "repo_hourly_series": sequences.REPO_HOURLY_SERIES_SQL,
    "repo_star_growth": sequences.REPO_STAR_GROWTH_SQL,
    "first_time_contributors": sequences.FIRST_TIME_CONTRIBUTORS_SQL,
    "actor_active_streaks": sequences.ACTOR_ACTIVE_STREAKS_SQL,
    "actor_sessions": sequences.ACTOR_SESSIONS_SQL,
    "last_push_before_star": sequences.LAST_PUSH_BEFORE_STAR_SQL,
    "contribution_paths": sequences.CONTRIBUTION_PATHS_SQL,
    "repo_co_contributors_top": related.REPO_CO_CONTRIBUTORS_TOP_SQL,
    "distinct_actors_any_range": actor_ranges.DISTINCT_ACTORS_ANY_RANGE_SQL,
    "type_transitions": sequences.TYPE_TRANSITIONS_SQL,
    "top_contributors_humans": bots.TOP_CONTRIBUTORS_HUMANS_SQL,
    "bot_activity_share": bots.BOT_ACTIVITY_SHARE_SQL,
    "silver_upsert_by_id": delivery.SILVER_UPSERT_BY_ID_SQL,
    "daily_repo_counts_upsert": upserts.DAILY_REPO_COUNTS_UPSERT_SQL,
    "backfill_range": jobs.BACKFILL_RANGE_SQL,
    "refresh_stale_hours": jobs.REFRESH_STALE_HOURS_SQL,
    "hour_manifest": operations.HOUR_MANIFEST_SQL,
    "gold_tables": jobs.GOLD_TABLES_SQL,
    "publish_gold": jobs.PUBLISH_GOLD_SQL,
    "run_hours": jobs.RUN_HOURS_SQL,
}
