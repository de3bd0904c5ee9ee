"""Parsing, cleaning, layer and report rules on small rows built here."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventlake import schemas
from eventlake.operators import bronze as B
from eventlake.operators import gold as G
from eventlake.operators import reports as R
from eventlake.operators.silver import silver_events
from eventlake.plans import jobs as J
from eventlake.plans import layers as L
from eventlake.sources import archive as A

# Made-up archive lines for the test: valid events, deliberately broken JSON
# and wrongly shaped objects, all in the file of 2024-01-08 hour 0.
DIRTY = [
    '{"id":"1","type":"PushEvent","actor":{"login":"ana"},"repo":{"name":"acme/web"},"created_at":"2024-01-07T23:59:59Z","public":false,"org":{"login":"acme"},"payload":{"size":2}}',
    '{"id":2,"type":"WatchEvent","actor":{"login":"bo"},"repo":{"name":"solo"},"created_at":"2024-01-08T00:00:00Z"}',
    '{"id":"3","type":"GollumEvent","actor":{"login":"bo"},"repo":{"name":"a/b/c"},"created_at":"2024-01-08T00:00:01Z","public":null,"org":{}}',
    '{"id":"4","type":"ForkEvent","repo":{"name":"acme/web"},"created_at":"2024-01-08T00:00:02Z","org":null}',
    '{"id":"5","type":"PushEvent","actor":{"login":""},"repo":{"name":"acme/"}}',
    "{}",
    '{"id":"7","type":',
    "",
    "{'id':'9'}",
    "[1,2]",
    '{"id":"11","type":"PushEvent","actor":null}',
    '{"id":"12"} x',
    '{"id":"13","x":NaN}',
    '{"id":"14a","id":"14b"}',
    '{"id":"15","created_at":"2024-01-08T00:00:00.123Z"}',
    '{"id":"16","actor":"bob"}',
    '{"id":"17","public":1}',
    '{"id":1.5}',
    "   ",
]
FILE = "2024-01-08-0.json.gz"


@pytest.fixture()
def dirty(spark):
    rows = [(FILE, line) for line in DIRTY] + [("2024-01-08-00.json.gz", DIRTY[0]), ("notes.txt", DIRTY[0])]
    return spark.createDataFrame(rows, schemas.ARCHIVE_LINES)


def test_dirty_archive_outcomes(spark, dirty):
    classified = {r["line"]: r for r in B.classify_archive(dirty).collect()}
    assert len(classified) == len(DIRTY)
    reasons = {line: classified[line]["reason"] for line in DIRTY}
    kept = [i for i, line in enumerate(DIRTY, 1) if reasons[line] is None]
    assert kept == [1, 2, 3, 4, 5, 6, 11, 13, 14]
    assert reasons[""] == "blank" and reasons["   "] == "blank"
    for i in (7, 9, 10, 12, 16, 17, 18):
        assert reasons[DIRTY[i - 1]] == "malformed", DIRTY[i - 1]
    assert reasons[DIRTY[14]] == "bad_timestamp"


def test_dirty_archive_bronze_and_silver_values(spark, dirty):
    bronze = B.bronze_events(dirty)
    assert bronze.columns == schemas.BRONZE_COLUMNS
    rows = {r["id"]: r for r in bronze.collect()}
    assert set(rows) == {"1", "2", "3", "4", "5", None, "11", "13", "14b"}
    assert all(r["date"] == "2024-01-08" and r["hour"] == 0 for r in rows.values())
    assert rows["1"]["public"] is False and rows["1"]["org"] == "acme"
    assert rows["2"]["public"] is True
    assert rows["3"]["public"] is None and rows["3"]["org"] is None
    assert rows[None]["public"] is True and rows[None]["type"] is None
    silver = {r["id"]: r for r in silver_events(bronze).collect()}
    assert set(silver) == {"1", "2", "3", "5"}
    assert (silver["1"]["hour_of_day"], silver["1"]["day_of_week"], silver["1"]["is_org_event"]) == (23, 7, True)
    assert (silver["2"]["repo_owner"], silver["2"]["repo_short_name"]) == ("solo", None)
    assert (silver["3"]["repo_owner"], silver["3"]["repo_short_name"], silver["3"]["event_category"]) == ("a", "b", "other")
    assert (silver["5"]["actor_login"], silver["5"]["repo_short_name"], silver["5"]["hour_of_day"]) == ("", "", None)


def test_lines_must_be_one_whole_object(spark):
    """Made-up lines with text after the object, odd white space, or a newline inside the timestamp."""
    lines = {
        '{"id":"1"}]{}': "malformed",
        '{"id":"1"},{"id":"2"}': "malformed",
        '{"id":"1"}, {"end of line": true}': "malformed",
        '{"id":"1","created_at":"2024-01-08T00:00:00Z\\n"}': "bad_timestamp",
        '{"id":"1"}\x0b': None,
        ' \t{"id":"1"} ': None,
    }
    found = B.classify_archive(spark.createDataFrame([(FILE, line) for line in lines], schemas.ARCHIVE_LINES))
    assert {r["line"]: r["reason"] for r in found.collect()} == lines


def test_quarantine_and_bronze_cover_every_line(spark, dirty):
    classified = B.classify_archive(dirty)
    assert B.bronze_rows(classified).count() + B.quarantine_rows(classified).count() == len(DIRTY)


def test_time_features_ignore_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # Made-up event at 02:30 on the night the New York clocks skip 02:00-03:00.
        line = '{"id":"1","type":"PushEvent","actor":{"login":"a"},"repo":{"name":"o/r"},"created_at":"2024-03-10T02:30:00Z"}'
        df = spark.createDataFrame([("2024-03-10-2.json.gz", line)], schemas.ARCHIVE_LINES)
        r = silver_events(B.bronze_events(df)).first()
        assert r["created_at"] == datetime(2024, 3, 10, 2, 30)
        assert (r["hour_of_day"], r["day_of_week"]) == (2, 7)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_monday_is_one(spark):
    line = '{"type":"PushEvent","actor":{"login":"a"},"repo":{"name":"o/r"},"created_at":"2024-01-01T05:00:00Z"}'
    df = spark.createDataFrame([("2024-01-01-5.json.gz", line)], schemas.ARCHIVE_LINES)
    assert silver_events(B.bronze_events(df)).first()["day_of_week"] == 1


def _silver_fixture(spark):
    rows = [
        ("11", "ForkEvent", "lena", "harbor/crane", None, 6),
        ("12", "PushEvent", "lena", "harbor/crane", "harbor", 6),
        ("13", "PushEvent", "omar", "harbor/crane", "harbor", 9),
        ("14", "PushEvent", "omar", "harbor/crane", "harbor", 9),
        ("15", "WatchEvent", "kim", "tide/pool", None, 22),
        ("16", "IssueCommentEvent", "lena", "tide/pool", None, 22),
    ]
    bronze = spark.createDataFrame(
        [(i, t, a, r, datetime(2024, 1, 1, h), True, o, "2024-01-01", h) for i, t, a, r, o, h in rows], schemas.BRONZE
    )
    return silver_events(bronze)


def test_gold_tables_exact_rows(spark):
    silver = _silver_fixture(spark)
    got = {name: [tuple(r) for r in df.collect()] for name, df in G.gold_tables(silver).items()}
    assert got["top_repos"] == [("harbor/crane", 4, 3, 0, 1, 0, 2), ("tide/pool", 2, 0, 1, 0, 0, 2)]
    assert got["event_distribution"] == [
        ("PushEvent", "code", 3), ("ForkEvent", "social", 1), ("IssueCommentEvent", "issues", 1), ("WatchEvent", "social", 1)
    ]
    assert got["hourly_activity"] == [(6, 2, 1, 1), (9, 2, 2, 1), (22, 2, 0, 2)]
    assert got["top_contributors"] == [("lena", 3, 2, 1, 1), ("omar", 2, 1, 2, 2), ("kim", 1, 1, 0, 0)]
    assert sorted(got["org_summary"]) == [(False, 3, 2, 2), (True, 3, 2, 1)]
    gold = G.gold_tables(silver)
    summary = R.summary_stats(gold["event_distribution"], gold["top_repos"], gold["top_contributors"]).first()
    assert tuple(summary) == (6, 2, 3, "PushEvent")
    assert sorted(tuple(r) for r in R.category_totals(silver).collect()) == [("code", 3), ("issues", 1), ("social", 2)]


def test_summary_of_empty_tables(spark):
    empty = _silver_fixture(spark).where(F.lit(False))
    gold = G.gold_tables(empty)
    r = R.summary_stats(gold["event_distribution"], gold["top_repos"], gold["top_contributors"]).first()
    assert tuple(r) == (0, 0, 0, None)
    assert tuple(R.org_event_counts(empty).first()) == (0, 0)


def test_page_limits_are_checked(spark):
    top = G.top_repos(_silver_fixture(spark))
    for bad in (0, 101, "10", True, 2.5):
        with pytest.raises(ValueError):
            R.top_repos_page(top, bad)
    assert R.top_repos_page(top, 2).count() == 2
    assert R.event_distribution_report(G.event_distribution(_silver_fixture(spark)), 1).count() == 1


def _lines(spark, files: dict[str, list[str]]):
    return spark.createDataFrame([(f, line) for f, ls in files.items() for line in ls], schemas.ARCHIVE_LINES)


EVENT = '{"id":"%s","type":"PushEvent","actor":{"login":"a"},"repo":{"name":"o/r"},"created_at":"2024-01-01T%02d:10:00Z"}'


def test_rerun_replaces_only_requested_hours(spark, workdir):
    first = _lines(spark, {
        "2024-01-01-1.json.gz": [EVENT % ("1", 1), EVENT % ("2", 1)],
        "2024-01-01-2.json.gz": [EVENT % ("3", 2)],
        "2024-01-01-3.json.gz": [EVENT % ("4", 3)],
    })
    J.run_bronze(first, workdir, "2024-01-01 01", "2024-01-01 03")
    # The rerun of hours 1-2 now finds hour 2 with only a broken line.
    again = _lines(spark, {"2024-01-01-1.json.gz": [EVENT % ("1", 1)], "2024-01-01-2.json.gz": ['{"broken']})
    n = J.run_bronze(again, workdir, "2024-01-01 01", "2024-01-01 02")
    assert n == 1
    stored = {(r["hour"], r["id"]) for r in L.read_layer(spark, workdir, L.BRONZE).collect()}
    assert stored == {(1, "1"), (3, "4")}
    q = L.read_layer(spark, workdir, L.QUARANTINE).collect()
    assert [(r["hour"], r["reason"]) for r in q] == [(2, "malformed")]
    J.run_bronze(again, workdir, "2024-01-01 01", "2024-01-01 02")
    assert {(r["hour"], r["id"]) for r in L.read_layer(spark, workdir, L.BRONZE).collect()} == stored


def test_layers_keep_declared_schema_and_order(spark, workdir):
    lines = _lines(spark, {"2024-01-01-1.json.gz": [EVENT % ("1", 1)]})
    report = {(r["layer"], r["table_name"]): r["row_count"] for r in J.run_hours(lines, workdir).collect()}
    assert report[("bronze", "events")] == 1 and report[("silver", "events")] == 1
    assert report[("gold", "top_repos")] == 1 and report[("gold", "org_summary")] == 1
    silver = L.read_layer(spark, workdir, L.SILVER, "2024-01-01 01", "2024-01-01 01")
    assert silver.schema == schemas.SILVER
    published = {r["table_name"]: r["row_count"] for r in J.publish_gold(spark, workdir).collect()}
    assert published["top_repos"] == 1
    assert J.sql_query(spark, "SELECT count(*) AS n FROM top_repos").first()["n"] == 1


def test_hour_manifest_names_are_not_padded(spark):
    rows = A.hour_manifest(spark, "2024-03-09 22", "2024-03-10 01").collect()
    assert [r["file_name"] for r in rows] == ["2024-03-09-22.json.gz", "2024-03-09-23.json.gz",
                                              "2024-03-10-0.json.gz", "2024-03-10-1.json.gz"]
    assert rows[0]["url"].endswith("/2024-03-09-22.json.gz")


def test_plans_parse_once_in_the_jvm_and_prune(spark, workdir):
    lines = _lines(spark, {"2024-01-01-1.json.gz": [EVENT % ("1", 1)]})
    plan = B.bronze_events(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    # Each line's record is parsed once; only for a number beyond 64 bits is its id read again, as text.
    assert plan.count("from_json(ArrayType") == 1
    top = G.top_repos(silver_events(B.bronze_events(lines)))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in top
    J.run_hours(lines, workdir)
    pruned = L.read_layer(spark, workdir, L.SILVER, "2024-01-01 01", "2024-01-01 01")
    assert "PartitionFilters: [" in pruned._jdf.queryExecution().executedPlan().toString()


def test_event_time_reports_ignore_session_zone(spark):
    from eventlake.operators import activity, sequences

    # Made-up events around the New York clock change, one delivered late.
    lines = [
        ("2024-03-10-3.json.gz", EVENT % ("1", 1)),
        ("2024-03-10-3.json.gz", '{"id":"2","type":"PushEvent","actor":{"login":"a"},"repo":{"name":"o/r"},"created_at":"2024-03-10T02:40:00Z"}'),
        ("2024-03-10-3.json.gz", '{"id":"3","type":"PushEvent","actor":{"login":"a"},"repo":{"name":"o/r"},"created_at":"2024-03-10T03:05:00Z"}'),
    ]
    df = spark.createDataFrame(lines, schemas.ARCHIVE_LINES)

    def results():
        silver = silver_events(B.bronze_events(df))
        return (
            sorted(map(tuple, activity.late_events(silver).collect())),
            sorted(map(tuple, sequences.actor_sessions(silver).collect())),
            sorted(map(tuple, sequences.actor_active_streaks(silver).collect())),
        )

    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = results()
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert results() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    late = {(r[0].hour, r[1].hour): (r[2], r[3]) for r in utc[0]}
    assert late[(3, 2)] == (1, 1200)


def test_actor_sequences_order_within_actor_and_bucket(spark):
    from eventlake.operators import sequences

    lines = spark.createDataFrame([("2024-01-01-1.json.gz", EVENT % ("1", 1))], schemas.ARCHIVE_LINES)
    silver = silver_events(B.bronze_events(lines))
    plan = sequences.actor_sessions(silver)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(actor_login#" in plan and "_bucket#" in plan


def test_range_file_names_reach_the_scan(spark, workdir):
    import os

    path = os.path.join(workdir, "lines")
    files = {f"2024-01-01-{h}.json.gz": [EVENT % (str(h), h)] for h in (1, 2, 3)}
    _lines(spark, files).write.parquet(path)
    lines = A.read_archive_lines(spark, path)
    df = B.bronze_events(lines, "2024-01-01 01", "2024-01-01 02")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(file_name,2024-01-01)" in plan
    assert "ReadSchema: struct<file_name:string,line:string>" in plan
    assert df.count() == 2
