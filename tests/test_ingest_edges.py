"""Odd archives: unusual ids, hours without events and inputs without files. All lines are made up."""

from __future__ import annotations

from datetime import datetime

from eventlake import schemas
from eventlake.operators import learning
from eventlake.operators.bronze import bronze_events, quarantined_lines
from eventlake.plans import jobs as J
from eventlake.plans import layers as L

FILE = "2024-01-01-1.json.gz"
EVENT = '{"id":"1","type":"PushEvent","actor":{"login":"a"},"repo":{"name":"o/r"},"created_at":"2024-01-01T01:10:00Z"}'


def test_ids(spark):
    kept = {
        '{"id":123456789012345678901234567890123456789012345}': "123456789012345678901234567890123456789012345",
        '{"id":-99999999999999999999}': "-99999999999999999999",
        '{"id":1.0,"id":7}': "7",
        '{"id":1.5,"id":"1.5"}': "1.5",
        '{"id":7.5,"id":null}': None,
    }
    rejected = ['{"id":7,"id":1.0}', '{"id":1.0}', '{"id":1e40}', '{"id":NaN}', '{"id":true}', '{"id":{"id":7}}', '{"id":7,"id":[7]}']
    lines = spark.createDataFrame([(FILE, x) for x in [*kept, *rejected]], schemas.ARCHIVE_LINES)
    assert sorted(map(str, (r.id for r in bronze_events(lines).collect()))) == sorted(map(str, kept.values()))
    assert sorted(r.line for r in quarantined_lines(lines).collect()) == sorted(rejected)


def test_no_archive_files(spark, workdir):
    lines = spark.createDataFrame([("notes.txt", EVENT)], schemas.ARCHIVE_LINES)
    report = J.run_hours(lines, workdir).collect()
    assert len(report) == 7 and all(r.row_count == 0 for r in report)
    silver = spark.createDataFrame([], schemas.SILVER)
    labels = spark.createDataFrame([], schemas.ACTOR_LABELS)
    scores, metrics = learning.bot_classifier(silver, labels)
    assert scores.count() == 0 and metrics.first().held_out == 0
    assert learning.actor_profile_clusters(silver).count() == 0


def test_finished_hour_of_malformed_lines_is_skipped(spark, workdir):
    lines = spark.createDataFrame([(FILE, "{"), ("2024-01-01-2.json.gz", EVENT)], schemas.ARCHIVE_LINES)
    stages = ["ingest-to-bronze", "transform-to-silver", "aggregate-to-gold"]
    ran = datetime(2024, 1, 1, 2)
    runs = [(i, stage, 2024, 1, 1, 1, 1, "COMPLETED", ran, ran, None) for i, stage in enumerate(stages)]
    log = spark.createDataFrame(runs, schemas.FLOW_RUNS)
    J.run_bronze(lines, workdir, "2024-01-01 01", "2024-01-01 01")
    assert {r.hour: r.action for r in J.backfill_range(lines, log, workdir).collect()} == {1: "skipped", 2: "ingested"}


def test_one_file_for_an_hour_and_outcome(spark, workdir):
    rows = [(f"2024-01-01-{i % 3}.json.gz", EVENT if i % 5 else "x") for i in range(600)]
    J.run_bronze(spark.createDataFrame(rows, schemas.ARCHIVE_LINES).repartition(7), workdir, "2024-01-01 00", "2024-01-01 02")
    for layer, count in ((L.BRONZE, 480), (L.QUARANTINE, 120)):
        stored = L.read_layer(spark, workdir, layer)
        assert stored.count() == count and len(stored.inputFiles()) == 3
    # A rerun that finds only malformed lines in an hour clears its events.
    again = spark.createDataFrame([("2024-01-01-1.json.gz", "x")], schemas.ARCHIVE_LINES)
    assert J.run_bronze(again, workdir, "2024-01-01 01", "2024-01-01 01") == 0
    assert L.read_layer(spark, workdir, L.BRONZE).count() == 320 and L.read_layer(spark, workdir, L.QUARANTINE).count() == 81
