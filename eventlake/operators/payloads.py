"""Tables built from what events carry: pushed commits and pull requests.

Bronze leaves the payload out, so these jobs read the archive lines. A line
counts when it gives a silver row; only lines of the wanted type have their
payload parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions import events as E
from eventlake.operators import bronze as B
from eventlake.operators.silver import REQUIRED, SILVER_CTE


def _with_payload(lines: DataFrame, event_type: str, start, end) -> DataFrame:
    events = B.classify_archive(lines, start, end).where(F.col("reason").isNull() & (F.col("type") == event_type)).dropna(subset=REQUIRED)
    record = F.get(E.parse_record(F.col("line"), "array<struct<payload variant>>"), 0)
    # In a generator, so that each payload is parsed once however many fields are read.
    return events.select("*", F.inline(F.array(F.struct(record["payload"].alias("payload")))))


def _text(value: Column, path: str) -> Column:
    """The JSON string at ``path``, null when there is none or it is of another type."""
    found = F.try_variant_get(value, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.variant_get(found, "$", "string"))


def commits(lines: DataFrame, start=None, end=None) -> DataFrame:
    """One row per repository and commit of the push events, as its first push gave it.

    The first push has the smallest time (none: last), then the smallest id.
    """
    pushes = _with_payload(lines, "PushEvent", start, end)
    listed = pushes.withColumn("commit", F.explode(F.try_variant_get("payload", "$.commits", "array<variant>")))
    commit = F.col("commit")
    found = listed.select(
        "repo_name",
        _text(commit, "$.sha").alias("sha"),
        F.struct(F.col("created_at").isNull(), "created_at", F.col("id").isNull(), "id").alias("push"),
        F.struct(
            F.col("created_at").alias("pushed_at"),
            F.col("actor_login").alias("pushed_by"),
            _text(commit, "$.author.name").alias("author_name"),
            _text(commit, "$.author.email").alias("author_email"),
            _text(commit, "$.message").alias("message"),
        ).alias("details"),
    )
    return found.where("sha <> ''").groupBy("repo_name", "sha").agg(F.min_by("details", "push").alias("d")).select("repo_name", "sha", "d.*")


def pull_request_lifecycle(lines: DataFrame, start=None, end=None) -> DataFrame:
    """Each pull request's present state, its opening and closing and the seconds between.

    The latest event decides the state; at equal times a closing counts as later.
    """
    events = _with_payload(lines, "PullRequestEvent", start, end)
    number = F.try_variant_get("payload", "$.number", "variant")
    changes = events.select(
        "repo_name",
        F.when(F.schema_of_variant(number) == "BIGINT", F.variant_get(number, "$", "bigint")).alias("number"),
        _text(F.col("payload"), "$.action").alias("action"),
        "created_at",
    ).where(F.col("number").isNotNull() & F.col("created_at").isNotNull() & F.col("action").isin("opened", "closed", "reopened"))
    latest = changes.groupBy("repo_name", "number").agg(
        F.max(F.struct("created_at", (F.col("action") == "closed").alias("closed"))).alias("last"),
        F.min(F.when(F.col("action") == "opened", F.col("created_at"))).alias("opened_at"),
    )
    return latest.select(
        "repo_name",
        "number",
        F.when(F.col("last.closed"), "closed").otherwise("open").alias("state"),
        "opened_at",
        F.when(F.col("last.closed"), F.col("last.created_at")).alias("closed_at"),
    ).withColumn("seconds_to_close", E.seconds_between(F.col("opened_at"), F.col("closed_at")))


# Reference SQL (DuckDB) over the classified lines.
SILVER_COMMITS_SQL = SILVER_CTE + """,
pushes AS (
  SELECT repo_name, created_at, id, actor_login, unnest(CAST(json_extract(line, '$.payload.commits') AS JSON[])) AS c
  FROM classified
  WHERE reason IS NULL AND type = 'PushEvent' AND actor_login IS NOT NULL AND repo_name IS NOT NULL
    AND json_type(line, '$.payload.commits') = 'ARRAY'
)
SELECT repo_name, json_extract_string(c, '$.sha') AS sha, created_at AS pushed_at, actor_login AS pushed_by,
       CASE WHEN json_type(c, '$.author.name') = 'VARCHAR' THEN json_extract_string(c, '$.author.name') END AS author_name,
       CASE WHEN json_type(c, '$.author.email') = 'VARCHAR' THEN json_extract_string(c, '$.author.email') END AS author_email,
       CASE WHEN json_type(c, '$.message') = 'VARCHAR' THEN json_extract_string(c, '$.message') END AS message
FROM pushes
WHERE json_type(c, '$.sha') = 'VARCHAR' AND json_extract_string(c, '$.sha') <> ''
QUALIFY row_number() OVER (PARTITION BY repo_name, json_extract_string(c, '$.sha')
                           ORDER BY created_at NULLS LAST, id NULLS LAST) = 1
"""

PULL_REQUEST_LIFECYCLE_SQL = SILVER_CTE + """,
changes AS (
  SELECT repo_name, CAST(json_extract(line, '$.payload.number') AS BIGINT) AS number,
         json_extract_string(line, '$.payload.action') AS action, created_at
  FROM classified
  WHERE reason IS NULL AND type = 'PullRequestEvent' AND actor_login IS NOT NULL AND repo_name IS NOT NULL
    AND created_at IS NOT NULL AND json_type(line, '$.payload.number') IN ('BIGINT', 'UBIGINT')
    AND json_extract_string(line, '$.payload.action') IN ('opened', 'closed', 'reopened')
),
latest AS (
  SELECT repo_name, number, max((created_at, action = 'closed')) AS last,
         min(created_at) FILTER (action = 'opened') AS opened_at
  FROM changes GROUP BY repo_name, number
)
SELECT repo_name, number, CASE WHEN last[2] THEN 'closed' ELSE 'open' END AS state, opened_at,
       CASE WHEN last[2] THEN last[1] END AS closed_at,
       date_diff('second', opened_at, CASE WHEN last[2] THEN last[1] END) AS seconds_to_close
FROM latest
"""
