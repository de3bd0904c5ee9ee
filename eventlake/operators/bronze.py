"""Bronze: raw archive lines to typed event rows, and the lines set aside.

Each line is parsed once by ``from_json`` in the JVM. Every line of a
canonically named file ends up in exactly one of two places: a bronze row, or
a quarantine row with the reason it was rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.functions import events as E
from eventlake.sources.archive import select_hours

BLANK = "blank"
MALFORMED = "malformed"
BAD_TIMESTAMP = "bad_timestamp"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse lines that carry ``file_name, line, date, hour`` and label each one.

    Output columns: ``file_name, line, date, hour, reason`` (null for a bronze
    row, else blank / malformed / bad_timestamp) and the bronze fields.
    A repeated key keeps its last value, also inside actor, repo and org.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parse sits in a generator so that filters on its fields are not
    # pushed below it: a pushed filter would inline from_json once per
    # reference and parse each line many times over.
    parsed = lines.select(
        "file_name",
        "line",
        "date",
        "hour",
        F.inline_outer(F.array(F.struct(E.parse_record(F.col("line")).alias("_rec")))),
    )
    f = E.classify_record(F.col("_rec"), F.col("line"))
    reason = (
        F.when(E.is_blank(F.col("line")), F.lit(BLANK))
        .when(~f["valid"], F.lit(MALFORMED))
        .when(f["created_at_text"].isNotNull() & f["created_at"].isNull(), F.lit(BAD_TIMESTAMP))
    )
    return parsed.select(
        "file_name",
        "line",
        "date",
        "hour",
        reason.alias("reason"),
        *[f[c].alias(c) for c in ("id", "type", "actor_login", "repo_name", "created_at", "public", "org")],
    )


def bronze_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*schemas.BRONZE_COLUMNS)


def quarantine_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select("file_name", "line", "reason", "date", "hour")


def classify_archive(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Classified lines of the canonically named files of [start, end] (default all)."""
    return classify_lines(select_hours(lines, start, end))


def bronze_events(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Typed bronze rows, stamped with their file's date and hour."""
    return bronze_rows(classify_archive(lines, start, end))


def quarantined_lines(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Every rejected line with its file name and reason."""
    return quarantine_rows(classify_archive(lines, start, end)).select("file_name", "line", "reason")


def raw_type_counts(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Events per parsed type before cleaning; a missing type is its own group.

    Counts every line parsed into an event: bronze rows and lines set aside
    only for their timestamp shape.
    """
    classified = classify_archive(lines, start, end)
    return (
        classified.where(F.col("reason").isNull() | (F.col("reason") == BAD_TIMESTAMP))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def classified_from_layers(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The outcome of every line, from stored bronze and quarantine rows.

    A batch hour has exactly one canonical file, so a bronze row's file name
    follows from its date and hour.
    """
    kept = bronze.select(
        E.file_name_for(F.col("date"), F.col("hour")).alias("file_name"),
        F.lit(None).cast("string").alias("line"),
        "date",
        "hour",
        F.lit(None).cast("string").alias("reason"),
        *[c for c in schemas.BRONZE_COLUMNS if c not in ("date", "hour")],
    )
    rejected = quarantine.select(
        "file_name",
        "line",
        "date",
        "hour",
        "reason",
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schemas.BRONZE.fields if f.name not in ("date", "hour")],
    )
    return kept.unionByName(rejected)


def raw_type_counts_from_layers(bronze: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Raw type counts from stored layers: bronze types plus the types of lines
    set aside only for their timestamp, which are parsed again (they are few)."""
    late = classify_lines(quarantine.where(F.col("reason") == BAD_TIMESTAMP).select("file_name", "line", "date", "hour"))
    return (
        bronze.select("type")
        .unionByName(late.select("type"))
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def bronze_null_profile(bronze: DataFrame) -> DataFrame:
    """Rows and nulls per column for each batch hour of bronze (empty strings are not null)."""
    cols = ["id", "type", "actor_login", "repo_name", "created_at", "public", "org"]
    return bronze.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in cols],
    )


# Reference SQL (DuckDB) for the classification of archive lines, used to test
# the Spark plan. A repeated key keeps its last value: the value list of an
# object is indexed at the last position of the key in its key list.
def _last_value(obj: str, key: str) -> str:
    return f"({obj}_vs)[len({obj}_ks) + 1 - list_position(list_reverse({obj}_ks), '{key}')]"


CLASSIFIED_CTE = rf"""
WITH canon AS (
  SELECT file_name, line,
         regexp_extract(file_name, '^(\d{{4}}-\d{{2}}-\d{{2}})-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz$', 1) AS date,
         CAST(regexp_extract(file_name, '^(\d{{4}}-\d{{2}}-\d{{2}})-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz$', 2) AS INTEGER) AS hour
  FROM archive_lines
  WHERE regexp_matches(file_name, '^(\d{{4}}-\d{{2}}-\d{{2}})-(0|[1-9]|1[0-9]|2[0-3])\.json\.gz$')
    AND TRY_CAST(substr(file_name, 1, 10) AS DATE) IS NOT NULL
),
typed AS (
  SELECT *, regexp_matches(line, '^\s*$') AS blank,
         CASE WHEN NOT regexp_matches(line, '^\s*$') AND json_valid(line) THEN json_type(line) END AS top_type
  FROM canon
),
top AS (
  SELECT *,
         CASE WHEN top_type = 'OBJECT' THEN json_keys(line) END AS t_ks,
         CASE WHEN top_type = 'OBJECT' THEN json_extract(line, '$.*') END AS t_vs
  FROM typed
),
fields AS (
  SELECT file_name, line, date, hour, blank, top_type,
         {_last_value('t', 'id')} AS j_id,
         {_last_value('t', 'type')} AS j_type,
         {_last_value('t', 'actor')} AS j_actor,
         {_last_value('t', 'repo')} AS j_repo,
         {_last_value('t', 'created_at')} AS j_ca,
         {_last_value('t', 'public')} AS j_public,
         {_last_value('t', 'org')} AS j_org
  FROM top
),
nested AS (
  SELECT *,
         CASE WHEN json_type(j_actor) = 'OBJECT' THEN json_keys(j_actor) END AS a_ks,
         CASE WHEN json_type(j_actor) = 'OBJECT' THEN json_extract(j_actor, '$.*') END AS a_vs,
         CASE WHEN json_type(j_repo) = 'OBJECT' THEN json_keys(j_repo) END AS r_ks,
         CASE WHEN json_type(j_repo) = 'OBJECT' THEN json_extract(j_repo, '$.*') END AS r_vs,
         CASE WHEN json_type(j_org) = 'OBJECT' THEN json_keys(j_org) END AS o_ks,
         CASE WHEN json_type(j_org) = 'OBJECT' THEN json_extract(j_org, '$.*') END AS o_vs,
         CASE WHEN json_type(j_ca) = 'VARCHAR' THEN json_extract_string(j_ca, '$') END AS ca_text
  FROM fields
),
classified AS (
  SELECT file_name, line, date, hour,
         CASE
           WHEN blank THEN 'blank'
           WHEN NOT coalesce(top_type = 'OBJECT'
                 AND (j_id IS NULL OR json_type(j_id) IN ('NULL', 'VARCHAR', 'BIGINT', 'UBIGINT'))
                 AND (j_actor IS NULL OR json_type(j_actor) IN ('NULL', 'OBJECT'))
                 AND (j_repo IS NULL OR json_type(j_repo) IN ('NULL', 'OBJECT'))
                 AND (j_org IS NULL OR json_type(j_org) IN ('NULL', 'OBJECT'))
                 AND (j_public IS NULL OR json_type(j_public) IN ('NULL', 'BOOLEAN'))
                 AND (j_ca IS NULL OR json_type(j_ca) IN ('NULL', 'VARCHAR')), false) THEN 'malformed'
           WHEN ca_text IS NOT NULL AND NOT coalesce(regexp_full_match(ca_text, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z')
                 AND try_strptime(ca_text, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL, false) THEN 'bad_timestamp'
         END AS reason,
         json_extract_string(j_id, '$') AS id,
         json_extract_string(j_type, '$') AS type,
         json_extract_string({_last_value('a', 'login')}, '$') AS actor_login,
         json_extract_string({_last_value('r', 'name')}, '$') AS repo_name,
         CAST(CASE WHEN regexp_full_match(ca_text, '\d{{4}}-\d{{2}}-\d{{2}}T\d{{2}}:\d{{2}}:\d{{2}}Z')
              THEN try_strptime(ca_text, '%Y-%m-%dT%H:%M:%SZ') END AS TIMESTAMP) AS created_at,
         CASE WHEN j_public IS NULL THEN true
              WHEN json_type(j_public) = 'BOOLEAN' THEN CAST(json_extract_string(j_public, '$') AS BOOLEAN) END AS public,
         json_extract_string({_last_value('o', 'login')}, '$') AS org
  FROM nested
),
bronze AS (
  SELECT id, type, actor_login, repo_name, created_at, public, org, date, hour
  FROM classified WHERE reason IS NULL
)
"""

BRONZE_EVENTS_SQL = CLASSIFIED_CTE + "SELECT * FROM bronze"

QUARANTINED_LINES_SQL = CLASSIFIED_CTE + "SELECT file_name, line, reason FROM classified WHERE reason IS NOT NULL"

RAW_TYPE_COUNTS_SQL = CLASSIFIED_CTE + """
SELECT type, count(*) AS count FROM classified
WHERE reason IS NULL OR reason = 'bad_timestamp' GROUP BY type
"""

BRONZE_NULL_PROFILE_SQL = CLASSIFIED_CTE + """
SELECT date, hour, count(*) AS rows,
       count_if(id IS NULL) AS null_id, count_if(type IS NULL) AS null_type,
       count_if(actor_login IS NULL) AS null_actor_login, count_if(repo_name IS NULL) AS null_repo_name,
       count_if(created_at IS NULL) AS null_created_at, count_if(public IS NULL) AS null_public,
       count_if(org IS NULL) AS null_org
FROM bronze GROUP BY date, hour
"""
