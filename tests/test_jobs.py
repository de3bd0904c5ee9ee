"""Incremental jobs: keyed merges, per-day upserts, backfill and publishing."""

from __future__ import annotations

import os
import time
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventlake import runs, schemas
from eventlake.operators.delivery import latest_by_id
from eventlake.operators.gold import gold_tables
from eventlake.operators.silver import silver_events
from eventlake.plans import jobs as J
from eventlake.plans import layers as L
from eventlake.plans import upserts as U
from eventlake.sources import archive as A
from eventlake.streaming.ingest import archive_stream


def _silver(spark, rows):
    bronze = spark.createDataFrame(
        [(i, t, a, r, ts, True, None, d, h) for i, t, a, r, ts, d, h in rows], schemas.BRONZE
    )
    return silver_events(bronze)


# Made-up deliveries: id 1 three times (a later copy one second off), id 2
# once, and a row without id.
ROWS = [
    ("1", "PushEvent", "a", "o/r", datetime(2024, 1, 1, 1, 5), "2024-01-01", 1),
    ("1", "PushEvent", "a", "o/r", datetime(2024, 1, 1, 1, 5), "2024-01-01", 2),
    ("1", "PushEvent", "a", "o/r", datetime(2024, 1, 1, 1, 6), "2024-01-02", 0),
    ("2", "WatchEvent", "b", "o/s", None, "2024-01-01", 2),
    (None, "ForkEvent", "c", "o/t", datetime(2024, 1, 1, 2, 0), "2024-01-01", 2),
]


def test_hour_by_hour_merge_equals_one_merge_and_is_idempotent(spark, workdir):
    silver = _silver(spark, ROWS)
    path = os.path.join(workdir, "keyed")
    for d, h in [("2024-01-01", 1), ("2024-01-01", 2), ("2024-01-02", 0), ("2024-01-01", 2)]:
        U.merge_by_id(path, silver.where((F.col("date") == d) & (F.col("hour") == h)))
    merged = sorted(map(tuple, U.read_keyed_table(spark, path).collect()), key=str)
    expected = sorted(map(tuple, latest_by_id(silver).collect()), key=str)
    assert merged == expected
    assert [r[0] for r in merged] == ["1", "2"]
    assert {r[0]: r[7] for r in merged}["1"] == "2024-01-02"
    U.compact_keyed_table(spark, path)
    assert sorted(map(tuple, U.read_keyed_table(spark, path).collect()), key=str) == expected


def test_merging_an_hour_leaves_the_files_of_other_hours(spark, workdir):
    silver = _silver(spark, ROWS)
    path = os.path.join(workdir, "keyed")
    U.merge_by_id(path, silver.where("date = '2024-01-01' and hour = 1"))
    before = set(spark.read.parquet(path).inputFiles())
    U.merge_by_id(path, silver.where("date = '2024-01-02'"))
    assert before < set(spark.read.parquet(path).inputFiles())


def test_daily_upsert_replaces_one_day(spark, workdir):
    path = os.path.join(workdir, "daily")
    first = _silver(spark, ROWS)
    for d in ("2024-01-02", "2024-01-01"):
        U.upsert_daily_repo_counts(spark, path, first, d)
    before = {(r["date"], r["repo_name"]) for r in U.read_daily_repo_counts(spark, path).collect()}
    assert before == {("2024-01-01", "o/r"), ("2024-01-01", "o/s"), ("2024-01-01", "o/t"), ("2024-01-02", "o/r")}
    # Rerunning 2024-01-01 with only one repository left removes the others of that day.
    second = _silver(spark, [r for r in ROWS if r[3] == "o/s"])
    U.upsert_daily_repo_counts(spark, path, second, "2024-01-01")
    after = {(r["date"], r["repo_name"]): r["events"] for r in U.read_daily_repo_counts(spark, path).collect()}
    assert after == {("2024-01-01", "o/s"): 1, ("2024-01-02", "o/r"): 1}
    # A day with no rows left is emptied.
    U.upsert_daily_repo_counts(spark, path, second, "2024-01-02")
    assert {r["date"] for r in U.read_daily_repo_counts(spark, path).collect()} == {"2024-01-01"}


EVENT = '{"id":"%s","type":"PushEvent","actor":{"login":"a"},"repo":{"name":"o/r"},"created_at":"2024-01-01T%02d:10:00Z"}'


def test_backfill_skips_done_hours_and_resumes(spark, workdir):
    lines = spark.createDataFrame(
        [("2024-01-01-1.json.gz", EVENT % ("1", 1)), ("2024-01-01-3.json.gz", EVENT % ("3", 3))], schemas.ARCHIVE_LINES
    )
    log = spark.createDataFrame(
        [(i, t, 2024, 1, 1, 1, 1, "COMPLETED", datetime(2024, 1, 1, 2), datetime(2024, 1, 1, 2, 1), None)
         for i, t in enumerate(["ingest-to-bronze", "transform-to-silver", "aggregate-to-gold"])],
        schemas.FLOW_RUNS,
    )
    actions = {(r["hour"]): r["action"] for r in J.backfill_range(lines, log, workdir).collect()}
    # Hour 1 is done in the run log, but nothing of it is stored here yet.
    assert actions == {1: "ingested", 2: "empty", 3: "ingested"}
    assert {r["hour"] for r in L.read_layer(spark, workdir, L.SILVER).collect()} == {1, 3}
    # A second, longer run takes the hours that are new and skips those done and stored.
    more = lines.unionByName(
        spark.createDataFrame([(f"2024-01-01-{h}.json.gz", EVENT % (h, h)) for h in (2, 4, 5)], schemas.ARCHIVE_LINES)
    )
    actions = {(r["hour"]): r["action"] for r in J.backfill_range(more, log, workdir).collect()}
    assert actions == {1: "skipped", 2: "ingested", 3: "ingested", 4: "ingested", 5: "ingested"}
    assert sum(r["total_events"] for r in L.read_gold(spark, workdir, "hourly_activity").collect()) == 5


def test_ten_years_of_hours_plan_quickly(spark, workdir):
    lines = spark.createDataFrame([("2024-01-01-1.json.gz", EVENT % ("1", 1))], schemas.ARCHIVE_LINES)
    J.run_bronze(lines, workdir, "2024-01-01 01", "2024-01-01 01")
    began = time.time()
    found = L.read_layer(spark, workdir, L.BRONZE, "2015-01-01", "2024-12-31 23")
    assert found.count() == 1 and A.select_hours(lines, "2015-01-01", "2024-12-31 23").count() == 1
    assert time.time() - began < 20
    scattered = L.hour_filter([datetime(2024, 1, 1) + timedelta(hours=2 * i + 1) for i in range(2000)])
    assert L.read_layer(spark, workdir, L.BRONZE).where(scattered).count() == 1


def test_reports_come_from_their_own_archive(spark, workdir):
    """Another archive's tables, published in between, are never served."""
    for name, rows in (("a", [("2024-01-01-1.json.gz", EVENT % ("1", 1))]), ("b", []), ("c", [("notes.txt", "x")])):
        spark.createDataFrame(rows, schemas.ARCHIVE_LINES).write.parquet(f"{workdir}/{name}/archive_lines.parquet")
    assert runs.top_repos_page(spark, f"{workdir}/a").count() == 1
    assert runs.top_repos_page(spark, f"{workdir}/b").count() == 0
    assert runs.summary_stats(spark, f"{workdir}/c").count() == 1
    assert runs.top_repos_page(spark, f"{workdir}/a").count() == 1


def test_stream_takes_files_of_any_age(spark, workdir):
    def land(name, day):
        path = f"{workdir}/landing/{name}"
        with open(path, "w") as f:
            f.write("made-up line")
        os.utime(path, (day, day))

    def run():
        stream = archive_stream(spark, f"{workdir}/landing").writeStream.option("checkpointLocation", f"{workdir}/state")
        stream.trigger(availableNow=True).format("parquet").start(f"{workdir}/out").awaitTermination()
        return sorted(r["file_name"] for r in spark.read.parquet(f"{workdir}/out").collect())

    os.makedirs(f"{workdir}/landing")
    day = 24 * 3600
    land("new.txt", 400 * day)
    assert run() == ["new.txt"]
    land("old.txt", 300 * day)
    assert run() == ["new.txt", "old.txt"]


def test_publish_skips_missing_gold_and_keeps_older_table(spark, workdir):
    silver = _silver(spark, ROWS)
    first = os.path.join(workdir, "first")
    L.write_gold(gold_tables(silver), first)
    J.publish_gold(spark, first).collect()
    before = spark.table("org_summary").count()
    second = os.path.join(workdir, "second")
    tables = gold_tables(silver.where(F.col("repo_name") == "o/r"))
    L.write_gold({k: v for k, v in tables.items() if k != "org_summary"}, second)
    report = {r["table_name"]: r["row_count"] for r in J.publish_gold(spark, second).collect()}
    assert "org_summary" not in report and report["top_repos"] == 1
    assert spark.table("org_summary").count() == before
    # The published tables are snapshots: rewriting gold does not change them.
    L.write_gold({"top_repos": tables["top_repos"].where(F.lit(False))}, second)
    assert spark.table("top_repos").count() == 1
