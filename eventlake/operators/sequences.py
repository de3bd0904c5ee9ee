"""Per-group rankings and per-actor sequences: top-k lists, running totals, sessions.

Rankings rank aggregated counts, never events: the window sees one row per
(group, repository), and Spark puts a partial group limit before the
exchange, so each task ships only its own top k per group.

Per-actor sequences (sessions, transitions) must not sort all of one actor's
events in a single task: an automation account can hold a large share of all
events. Each actor's timeline is cut into ten-minute buckets; events are
ordered within (actor, bucket), which spreads a hot actor over many tasks,
and the buckets are stitched together through a per-bucket summary that has
one row per (actor, bucket).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions import events as E
from eventlake.operators.delivery import DEDUPED_CTE
from eventlake.operators.silver import SILVER_CTE


def _rank_within(counts: DataFrame, group_cols: list[str], k: int) -> DataFrame:
    w = Window.partitionBy(*group_cols).orderBy(F.desc("events"), F.asc("repo_name"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_top_repos(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most active repositories of each batch date, ranked."""
    counts = silver.groupBy("date", "repo_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_if(F.col("type") == "PushEvent").alias("push_count")
    )
    return _rank_within(counts, ["date"], k).select("date", "rank", "repo_name", "events", "push_count")


def top_repos_per_category(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k most active repositories within each event category."""
    counts = silver.groupBy("event_category", "repo_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("actor_login").alias("actors")
    )
    return _rank_within(counts, ["event_category"], k).select("event_category", "rank", "repo_name", "events", "actors")


def top_repos_per_hour(silver: DataFrame, k: int = 5) -> DataFrame:
    """The k most active repositories of every batch hour, with their share of the hour."""
    counts = silver.groupBy("date", "hour", "repo_name").agg(F.count(F.lit(1)).alias("events"))
    totals = silver.groupBy("date", "hour").agg(F.count(F.lit(1)).alias("hour_events"))
    top = _rank_within(counts, ["date", "hour"], k)
    return top.join(totals, ["date", "hour"]).select(
        "date", "hour", "rank", "repo_name", "events", (F.col("events") / F.col("hour_events")).alias("share")
    )


def repo_hourly_series(silver: DataFrame) -> DataFrame:
    """Events per repository and clock hour of created_at, with a running total."""
    counts = (
        silver.where(F.col("created_at").isNotNull())
        .groupBy("repo_name", E.hour_start(F.col("created_at")).alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    w = Window.partitionBy("repo_name").orderBy("event_hour").rowsBetween(Window.unboundedPreceding, 0)
    return counts.withColumn("cumulative_events", F.sum("events").over(w).cast("bigint"))


def repo_star_growth(deduped: DataFrame) -> DataFrame:
    """Daily new stars per repository and the running star total."""
    daily = (
        deduped.where((F.col("type") == "WatchEvent") & F.col("created_at").isNotNull())
        .groupBy("repo_name", F.to_date("created_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("stars"), F.count_distinct("actor_login").alias("stargazers"))
    )
    w = Window.partitionBy("repo_name").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("total_stars", F.sum("stars").over(w).cast("bigint")).select(
        "repo_name", "day", "stars", "total_stars", "stargazers"
    )


def first_time_contributors(silver: DataFrame) -> DataFrame:
    """Per repository and day, actors seen on the repository for the first time."""
    firsts = (
        silver.where(F.col("created_at").isNotNull())
        .groupBy("repo_name", "actor_login")
        .agg(F.min("created_at").alias("first_at"))
    )
    return firsts.groupBy("repo_name", F.to_date("first_at").alias("day")).agg(
        F.count(F.lit(1)).alias("new_actors"), F.count_if(E.is_bot_login(F.col("actor_login"))).alias("new_bots")
    )


def actor_active_streaks(deduped: DataFrame) -> DataFrame:
    """Maximal runs of consecutive clock hours with activity, per actor.

    Events are first reduced to one row per (actor, hour), so the window over
    an actor holds at most one row per hour of the data.
    """
    hours = (
        deduped.where(F.col("created_at").isNotNull())
        .groupBy("actor_login", E.hour_start(F.col("created_at")).alias("event_hour"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.partitionBy("actor_login").orderBy("event_hour")
    epoch_hour = F.floor(E.epoch_micros(F.col("event_hour")) / F.lit(3_600_000_000))
    island = epoch_hour - F.row_number().over(w)
    return (
        hours.withColumn("island", island)
        .groupBy("actor_login", "island")
        .agg(
            F.min("event_hour").alias("streak_start"),
            F.count(F.lit(1)).alias("streak_hours"),
            F.sum("n").cast("bigint").alias("events"),
        )
        .drop("island")
    )


# Width of the time buckets an actor's timeline is cut into for ordering.
BUCKET_MINUTES = 10


def _bucketed(df: DataFrame, key: str, ts: str, minutes: int = BUCKET_MINUTES) -> DataFrame:
    """Add ``_bucket``: the number of the ``minutes``-wide slot of the zoneless timestamp."""
    return df.withColumn("_bucket", F.floor(E.epoch_micros(F.col(ts)) / F.lit(60_000_000 * minutes)))


def gap_sessions(df: DataFrame, key: str, ts: str, gap_seconds: int) -> DataFrame:
    """Label each row with the start of its session: a new session begins at a
    key's first row and at every row more than ``gap_seconds`` after the previous.

    Rows are ordered within (key, time bucket); whether a bucket's first
    row starts a session, and which session it continues otherwise, comes from
    the summary of the key's earlier buckets.
    """
    b = _bucketed(df, key, ts).withColumn("_us", E.epoch_micros(F.col(ts)))
    w_in = Window.partitionBy(key, "_bucket").orderBy(ts)
    prev = F.lag("_us").over(w_in)
    gap_after_prev = (F.col("_us") - prev) > F.lit(gap_seconds * 1_000_000)
    b = b.withColumn("_inner_start", F.when(prev.isNotNull() & gap_after_prev, F.col(ts)))
    b = b.withColumn(
        "_running_start",
        F.max("_inner_start").over(w_in.rowsBetween(Window.unboundedPreceding, 0)),
    )
    summary = b.groupBy(key, "_bucket").agg(
        F.min(ts).alias("_min"),
        F.min("_us").alias("_min_us"),
        F.max("_us").alias("_max_us"),
        F.max("_inner_start").alias("_last_inner"),
    )
    w_b = Window.partitionBy(key).orderBy("_bucket")
    prev_max = F.lag("_max_us").over(w_b)
    first_is_start = prev_max.isNull() | ((F.col("_min_us") - prev_max) > F.lit(gap_seconds * 1_000_000))
    summary = summary.withColumn("_first_is_start", first_is_start)
    summary = summary.withColumn(
        "_end_state", F.coalesce(F.col("_last_inner"), F.when(F.col("_first_is_start"), F.col("_min")))
    )
    carried = F.last("_end_state", ignorenulls=True).over(w_b.rowsBetween(Window.unboundedPreceding, -1))
    summary = summary.withColumn(
        "_carry_in", F.when(F.col("_first_is_start"), F.col("_min")).otherwise(carried)
    ).select(key, "_bucket", "_carry_in")
    return (
        b.join(summary, [key, "_bucket"])
        .withColumn("session_start", F.coalesce(F.col("_running_start"), F.col("_carry_in")))
        .drop("_bucket", "_us", "_inner_start", "_running_start", "_carry_in")
    )


def actor_sessions(deduped: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each actor split at idle gaps longer than ``gap_minutes``."""
    rows = deduped.where(F.col("created_at").isNotNull()).select("actor_login", "created_at", "repo_name")
    labelled = gap_sessions(rows, "actor_login", "created_at", gap_minutes * 60)
    return (
        labelled.groupBy("actor_login", "session_start")
        .agg(
            F.max("created_at").alias("session_end"),
            F.count(F.lit(1)).alias("events"),
            F.count_distinct("repo_name").alias("repos"),
        )
        .withColumn("duration_seconds", E.seconds_between(F.col("session_start"), F.col("session_end")))
    )


def type_transitions(deduped: DataFrame) -> DataFrame:
    """Counts of one event type following another in the same actor's activity.

    Order: created_at, then id ascending with null last, then type. Pairs inside
    a time bucket come from a window over the bucket; the pair across a
    bucket boundary joins the previous bucket's last event to this bucket's
    first, both read from the per-bucket summary.
    """
    rows = deduped.where(F.col("created_at").isNotNull()).select("actor_login", "created_at", "id", "type")
    b = _bucketed(rows, "actor_login", "created_at")
    order = [F.col("created_at"), F.col("id").asc_nulls_last(), F.col("type")]
    w_in = Window.partitionBy("actor_login", "_bucket").orderBy(*order)
    inner = (
        b.select("actor_login", F.lag("type").over(w_in).alias("from_type"), F.col("type").alias("to_type"),
                 F.row_number().over(w_in).alias("_pos"))
        .where(F.col("_pos") > 1)
        .drop("_pos")
    )
    key = F.struct(F.col("created_at"), F.col("id").isNull(), F.col("id"), F.col("type"))
    summary = b.groupBy("actor_login", "_bucket").agg(
        F.min_by("type", key).alias("_first"), F.max_by("type", key).alias("_last")
    )
    w_b = Window.partitionBy("actor_login").orderBy("_bucket")
    boundary = (
        summary.select("actor_login", F.lag("_last").over(w_b).alias("from_type"), F.col("_first").alias("to_type"),
                       F.row_number().over(w_b).alias("_pos"))
        .where(F.col("_pos") > 1)
        .drop("_pos")
    )
    pairs = inner.unionByName(boundary)
    return pairs.groupBy("from_type", "to_type").agg(
        F.count(F.lit(1)).alias("transitions"), F.count_distinct("actor_login").alias("actors")
    )


def last_push_before_star(events: DataFrame) -> DataFrame:
    """Every star with the latest push its repository had received by then; null if none.

    ``events`` has each event once. Stars look for a push within their own
    clock hour first, and else take the last one of the hours before, which
    comes from one row an hour and repository. A busy repository is thus
    sorted hour by hour, never as a whole.
    """
    timed = events.where(F.col("created_at").isNotNull()).withColumn("clock_hour", E.hour_start(F.col("created_at")))
    pushes = (
        timed.where(F.col("type") == "PushEvent")
        .groupBy("repo_name", "clock_hour", "created_at")
        .agg(F.min("actor_login").alias("pushed_by"))
        .withColumn("push", F.struct(F.col("created_at").alias("pushed_at"), "pushed_by"))
    )
    stars = timed.where(F.col("type") == "WatchEvent").select(
        "repo_name", "clock_hour", "created_at", F.struct("id", F.col("actor_login").alias("starred_by")).alias("star")
    )
    both = pushes.select("repo_name", "clock_hour", "created_at", "push").unionByName(stars, allowMissingColumns=True)
    # A push in the same second comes before the star.
    in_hour = Window.partitionBy("repo_name", "clock_hour").orderBy("created_at", F.col("star").isNotNull())
    own = both.withColumn("own", F.last("push", ignorenulls=True).over(in_hour.rowsBetween(Window.unboundedPreceding, 0))).where("star is not null")
    hours = both.groupBy("repo_name", "clock_hour").agg(F.max("push").alias("latest"))
    earlier = Window.partitionBy("repo_name").orderBy("clock_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = hours.select("repo_name", "clock_hour", F.last("latest", ignorenulls=True).over(earlier).alias("earlier"))
    push = F.coalesce("own", "earlier")
    return own.join(before, ["repo_name", "clock_hour"]).select(
        F.col("star.id").alias("star_id"),
        "repo_name",
        "star.starred_by",
        F.col("created_at").alias("starred_at"),
        push["pushed_at"].alias("pushed_at"),
        push["pushed_by"].alias("pushed_by"),
        E.seconds_between(push["pushed_at"], F.col("created_at")).alias("seconds_since_push"),
    )


def _next_time(starts: DataFrame, at: str, times: DataFrame, keys: list[str], name: str) -> DataFrame:
    """``starts`` with ``name``, the earliest ``created_at`` of ``times`` with the same keys from ``at`` on.

    Looks within the clock hour of ``at`` first and else takes the first time
    of the hours after, which come from one row an hour and key. Null if there
    is none or ``at`` is null.
    """
    rows = starts.select(*keys, F.col(at).alias("_at"), F.struct(*starts.columns).alias("_start"))
    both = rows.unionByName(times.select(*keys, F.col("created_at").alias("_at"), F.col("created_at").alias("_time")).distinct(), allowMissingColumns=True)
    both = both.withColumn("_hour", E.hour_start(F.col("_at")))
    # Backwards in time, and at the same time the start comes last.
    in_hour = Window.partitionBy(*keys, "_hour").orderBy(F.desc("_at"), F.col("_start").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    own = both.withColumn("_own", F.min("_time").over(in_hour)).where("_start is not null")
    after = Window.partitionBy(*keys).orderBy(F.desc("_hour")).rowsBetween(Window.unboundedPreceding, -1)
    hours = both.where("_hour is not null").groupBy(*keys, "_hour").agg(F.min("_time").alias("_first"))
    later = hours.select(*keys, "_hour", F.min("_first").over(after).alias("_later"))
    return own.join(later, [*keys, "_hour"], "left").select("_start.*", F.coalesce("_own", "_later").alias(name))


def contribution_paths(silver: DataFrame) -> DataFrame:
    """How far each actor came from forking a repository over pushing work to proposing it back.

    One row for each actor and forked repository: the first fork, the actor's
    first push to any repository from then on, and the first pull request on
    the forked repository from that push on; null for steps not reached.
    """
    timed = silver.where((F.col("actor_login") != "") & F.col("created_at").isNotNull())
    forks = timed.where(F.col("type") == "ForkEvent").groupBy("actor_login", "repo_name").agg(F.min("created_at").alias("forked_at"))
    pushed = _next_time(forks, "forked_at", timed.where(F.col("type") == "PushEvent"), ["actor_login"], "pushed_at")
    return _next_time(pushed, "pushed_at", timed.where(F.col("type") == "PullRequestEvent"), ["actor_login", "repo_name"], "proposed_at")


# Reference SQL (DuckDB).
DAILY_TOP_REPOS_SQL = SILVER_CTE + """,
c AS (SELECT date, repo_name, count(*) AS events, count_if(type = 'PushEvent') AS push_count FROM silver GROUP BY date, repo_name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY date ORDER BY events DESC, repo_name) AS INTEGER) AS rank FROM c)
SELECT date, rank, repo_name, events, push_count FROM r WHERE rank <= 10
"""

TOP_REPOS_PER_CATEGORY_SQL = SILVER_CTE + """,
c AS (SELECT event_category, repo_name, count(*) AS events, count(DISTINCT actor_login) AS actors FROM silver GROUP BY event_category, repo_name),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY event_category ORDER BY events DESC, repo_name) AS INTEGER) AS rank FROM c)
SELECT event_category, rank, repo_name, events, actors FROM r WHERE rank <= 10
"""

TOP_REPOS_PER_HOUR_SQL = SILVER_CTE + """,
c AS (SELECT date, hour, repo_name, count(*) AS events FROM silver GROUP BY date, hour, repo_name),
t AS (SELECT date, hour, count(*) AS n FROM silver GROUP BY date, hour),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY date, hour ORDER BY events DESC, repo_name) AS INTEGER) AS rank FROM c)
SELECT r.date, r.hour, rank, repo_name, events, events / n AS share
FROM r JOIN t ON r.date = t.date AND r.hour = t.hour WHERE rank <= 5
"""

REPO_HOURLY_SERIES_SQL = SILVER_CTE + """,
c AS (SELECT repo_name, date_trunc('hour', created_at) AS event_hour, count(*) AS events
      FROM silver WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT repo_name, event_hour, events,
       CAST(sum(events) OVER (PARTITION BY repo_name ORDER BY event_hour ROWS UNBOUNDED PRECEDING) AS BIGINT) AS cumulative_events
FROM c
"""

REPO_STAR_GROWTH_SQL = DEDUPED_CTE + """,
c AS (SELECT repo_name, CAST(created_at AS DATE) AS day, count(*) AS stars, count(DISTINCT actor_login) AS stargazers
      FROM deduped WHERE type = 'WatchEvent' AND created_at IS NOT NULL GROUP BY 1, 2)
SELECT repo_name, day, stars,
       CAST(sum(stars) OVER (PARTITION BY repo_name ORDER BY day ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total_stars,
       stargazers
FROM c
"""

FIRST_TIME_CONTRIBUTORS_SQL = SILVER_CTE + """,
f AS (SELECT repo_name, actor_login, min(created_at) AS first_at FROM silver WHERE created_at IS NOT NULL GROUP BY 1, 2)
SELECT repo_name, CAST(first_at AS DATE) AS day, count(*) AS new_actors,
       count(*) FILTER (WHERE ends_with(actor_login, '[bot]')) AS new_bots
FROM f GROUP BY 1, 2
"""

ACTOR_ACTIVE_STREAKS_SQL = DEDUPED_CTE + """,
h AS (SELECT actor_login, date_trunc('hour', created_at) AS event_hour, count(*) AS n
      FROM deduped WHERE created_at IS NOT NULL GROUP BY 1, 2),
i AS (SELECT *, CAST(epoch(event_hour) / 3600 AS BIGINT) - row_number() OVER (PARTITION BY actor_login ORDER BY event_hour) AS island FROM h)
SELECT actor_login, min(event_hour) AS streak_start, count(*) AS streak_hours, CAST(sum(n) AS BIGINT) AS events
FROM i GROUP BY actor_login, island
"""

ACTOR_SESSIONS_SQL = DEDUPED_CTE + """,
e AS (SELECT actor_login, created_at, repo_name,
             lag(created_at) OVER (PARTITION BY actor_login ORDER BY created_at) AS prev
      FROM deduped WHERE created_at IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR epoch(created_at) - epoch(prev) > 1800 THEN 1 ELSE 0 END)
                OVER (PARTITION BY actor_login ORDER BY created_at ROWS UNBOUNDED PRECEDING) AS sid FROM e)
SELECT actor_login, min(created_at) AS session_start, max(created_at) AS session_end, count(*) AS events,
       count(DISTINCT repo_name) AS repos, CAST(epoch(max(created_at)) - epoch(min(created_at)) AS BIGINT) AS duration_seconds
FROM s GROUP BY actor_login, sid
"""

TYPE_TRANSITIONS_SQL = DEDUPED_CTE + """,
e AS (SELECT actor_login, type,
             lag(type) OVER (PARTITION BY actor_login ORDER BY created_at, id NULLS LAST, type) AS prev_type,
             row_number() OVER (PARTITION BY actor_login ORDER BY created_at, id NULLS LAST, type) AS pos
      FROM deduped WHERE created_at IS NOT NULL)
SELECT prev_type AS from_type, type AS to_type, count(*) AS transitions, count(DISTINCT actor_login) AS actors
FROM e WHERE pos > 1 GROUP BY 1, 2
"""

LAST_PUSH_BEFORE_STAR_SQL = DEDUPED_CTE + """,
pushes AS (SELECT repo_name, created_at AS pushed_at, min(actor_login) AS pushed_by FROM deduped
           WHERE type = 'PushEvent' AND created_at IS NOT NULL GROUP BY ALL)
SELECT s.id AS star_id, s.repo_name, s.actor_login AS starred_by, s.created_at AS starred_at, p.pushed_at, p.pushed_by,
       CAST(epoch(s.created_at) - epoch(p.pushed_at) AS BIGINT) AS seconds_since_push
FROM (SELECT * FROM deduped WHERE type = 'WatchEvent' AND created_at IS NOT NULL) s
ASOF LEFT JOIN pushes p ON s.repo_name = p.repo_name AND s.created_at >= p.pushed_at
"""

CONTRIBUTION_PATHS_SQL = SILVER_CTE + """,
e AS (SELECT DISTINCT actor_login, repo_name, type, created_at FROM silver WHERE actor_login <> '' AND created_at IS NOT NULL),
f AS (SELECT actor_login, repo_name, min(created_at) AS forked_at FROM e WHERE type = 'ForkEvent' GROUP BY ALL),
p AS (SELECT f.actor_login, f.repo_name, forked_at, min(e.created_at) AS pushed_at
      FROM f LEFT JOIN e ON e.actor_login = f.actor_login AND type = 'PushEvent' AND e.created_at >= forked_at GROUP BY ALL)
SELECT p.actor_login, p.repo_name, forked_at, pushed_at, min(e.created_at) AS proposed_at
FROM p LEFT JOIN e ON e.actor_login = p.actor_login AND e.repo_name = p.repo_name AND type = 'PullRequestEvent' AND e.created_at >= pushed_at
GROUP BY ALL
"""
