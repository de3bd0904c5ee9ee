"""Gold tables kept current batch by batch equal those built at once; the events are made up."""

from __future__ import annotations

import json
import random
from datetime import datetime

from eventlake import schemas
from eventlake.operators.bronze import classify_archive
from eventlake.operators.gold import gold_tables
from eventlake.plans import jobs as J
from eventlake.plans import layers as L
from eventlake.streaming import gold


def _lines(r, n):
    for _ in range(n):
        hour = r.randrange(24)
        event = {
            "id": str(r.randrange(50)),
            "type": r.choice(["PushEvent", "WatchEvent", "ForkEvent", "PullRequestEvent", "OtherEvent"]),
            "actor": {"login": f"a{r.randrange(8)}"},
            "repo": {"name": f"o/r{r.randrange(12)}"},
            "created_at": None if r.random() < 0.1 else f"2024-01-01T{hour:02d}:00:00Z",
            "org": r.choice([None, {"login": "o"}]),
        }
        yield f"2024-01-01-{hour}.json.gz", json.dumps(event) if r.random() < 0.9 else "x"


def test_batches_restarts_and_merged_state(spark, workdir, monkeypatch):
    monkeypatch.setattr(gold, "MERGE_EVERY", 2)
    r = random.Random(6)
    lines, database = [], "live_" + workdir.rpartition("-")[2].lower()
    for number in range(4):
        rows = list(_lines(r, 40)) if number != 3 else [("2024-01-01-1.json.gz", "x")]
        lines += rows
        batch = classify_archive(spark.createDataFrame(rows, schemas.ARCHIVE_LINES))
        gold.update_gold(batch, number, workdir)
        if number in (1, 2):  # stopped after its work, and run again
            gold.update_gold(batch, number, workdir)
        if number == 0:
            gold.publish_views(spark, workdir, database)
        classified = classify_archive(spark.createDataFrame(lines, schemas.ARCHIVE_LINES))
        whole = f"{workdir}/whole-{number}"
        L.write_ingested(classified, whole, [])
        J.run_silver(spark, whole, datetime(2024, 1, 1), datetime(2024, 1, 1, 23))
        for name, table in gold_tables(L.read_layer(spark, whole, L.SILVER)).items():
            assert sorted(map(str, spark.table(f"{database}.{name}").collect())) == sorted(map(str, table.collect())), (number, name)
        for layer in (L.BRONZE, L.QUARANTINE, L.SILVER):
            assert L.read_layer(spark, workdir, layer).count() == L.read_layer(spark, whole, layer).count()
