"""Rerun hours replace their own rows and summaries and report what changed."""

from __future__ import annotations

import json

from eventlake import schemas
from eventlake.plans import actor_ranges as AR
from eventlake.plans import changes as CH
from eventlake.plans import jobs as J


def archive(spark, hours: dict[int, list[tuple[str, str]]]):
    """Made-up archive lines: the events' ids and logins by hour."""
    rows = [
        (f"2024-01-01-{h}.json.gz", json.dumps({"id": i, "type": "PushEvent", "actor": {"login": a}, "repo": {"name": "a/b"}, "created_at": f"2024-01-01T{h:02d}:00:00Z"}))
        for h, events in hours.items()
        for i, a in events
    ]
    return spark.createDataFrame(rows, schemas.ARCHIVE_LINES)


def changed(df) -> list[tuple]:
    return sorted((r.id, r.actor_login, r.hour, r.change, r.copies) for r in df.collect())


def test_changes_of_a_rerun(spark, workdir):
    first = archive(spark, {1: [("1", "ann"), ("2", "bo"), ("2", "bo"), ("2", "bo")], 2: [("3", "ann")], 3: [("9", "cy")]})
    later = archive(spark, {1: [("2", "bo"), ("1", "ann"), ("4", "ann"), ("4", "ann")], 2: [("3", "ANN")]})
    assert changed(CH.rerun_hours(first, workdir, "first")) == [("1", "ann", 1, "added", 1), ("2", "bo", 1, "added", 3), ("3", "ann", 2, "added", 1), ("9", "cy", 3, "added", 1)]
    wanted = [("2", "bo", 1, "removed", 2), ("3", "ANN", 2, "added", 1), ("3", "ann", 2, "removed", 1), ("4", "ann", 1, "added", 2)]
    assert changed(CH.rerun_hours(later, workdir, "second")) == wanted
    assert sorted((r.id, r.hour) for r in J.stored_silver(spark, workdir).collect()) == [("1", 1), ("2", 1), ("3", 2), ("4", 1), ("4", 1), ("9", 3)]
    # Called again under its name, as after a failure, a rerun keeps the changes it has stored.
    assert changed(CH.rerun_hours(later, workdir, "second")) == wanted
    assert changed(CH.rerun_hours(later, workdir, "third")) == []
    assert changed(CH.rerun_hours(archive(spark, {}), workdir, "empty")) == []


def test_summaries_answer_any_range(spark, workdir):
    def silver(hours):
        return spark.createDataFrame([("2024-01-0" + str(1 + h // 24), h % 24, a) for h, actors in hours.items() for a in actors], "date string, hour int, actor_login string")

    hours = {h: ["ann", "ann", f"actor{h % 5}", ""] for h in range(60) if h != 30}
    AR.summarize_hours(silver({h: a for h, a in hours.items() if h < 40}), workdir)
    AR.summarize_hours(silver({h: a for h, a in hours.items() if h >= 40}), workdir)
    hours[10] = ["new", "NEW"]
    AR.summarize_hours(silver({10: hours[10]}), workdir)
    spans = [(0, 59), (10, 10), (30, 30), (9, 11), (-5, 3), (24, 47), (23, 48), (55, 90), (24, 47)]
    stamp = "timestamp_ntz'2024-01-01 00:00:00' + make_dt_interval(0, {})"
    ranges = spark.createDataFrame(spans, "f int, l int").selectExpr(f"{stamp.format('f')} as first_hour", f"{stamp.format('l')} as last_hour")
    found = sorted((str(r.first_hour), str(r.last_hour), r.events, r.actors) for r in AR.distinct_actors(spark, workdir, ranges).collect())
    within = [[a for h, actors in hours.items() if f <= h <= l for a in actors] for f, l in spans[:-1]]
    assert len(found) == len(within)
    assert sorted(x[2:] for x in found) == sorted((len(w), len(set(w))) for w in within)
    # An hour rerun without rows loses its summary.
    AR.summarize_hours(silver({}), workdir, [J.to_hour("2024-01-01 10")])
    one = AR.distinct_actors(spark, workdir, ranges.where("first_hour = last_hour and hour(first_hour) = 10")).first()
    assert (one.events, one.actors) == (0, 0)
