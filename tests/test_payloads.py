"""Commits, pull requests and cohorts, worked out by hand on a few lines made up for these tests."""

from __future__ import annotations

import json
from datetime import datetime

from eventlake import schemas
from eventlake.operators import cohorts as CO
from eventlake.operators import payloads as PL


def _event(kind, time, payload, id="1", actor="ann", repo="o/r"):
    created = time and f"2024-01-01T{time}:00Z"
    return json.dumps({"id": id, "type": kind, "actor": {"login": actor}, "repo": {"name": repo}, "created_at": created, "payload": payload})


def _lines(spark, events):
    return spark.createDataFrame([("2024-01-01-5.json.gz", e) for e in events], schemas.ARCHIVE_LINES)


def test_a_commit_keeps_its_first_push(spark):
    commit = {"sha": "c1", "message": " first\n", "author": {"name": "Ann", "email": 5}}
    events = [
        _event("PushEvent", "05:10", {"commits": [{**commit, "message": "again"}]}, id="9", actor="bob"),
        _event("PushEvent", "05:05", {"commits": [commit, {"sha": ""}, {"sha": 7}, "text", None]}),
        _event("PushEvent", "05:05", {"commits": [commit]}, repo="o/s"),
        _event("PushEvent", None, {"commits": [{"sha": "c1"}, {"sha": "c2"}]}, id="0"),
        _event("PushEvent", "05:01", {"commits": {"sha": "c3"}}),
        _event("PushEvent", "05:01", None),
        _event("ForkEvent", "05:01", {"commits": [{"sha": "c4"}]}),
    ]
    at = datetime(2024, 1, 1, 5, 5)
    assert sorted(map(tuple, PL.commits(_lines(spark, events)).collect())) == [
        ("o/r", "c1", at, "ann", "Ann", None, " first\n"),
        ("o/r", "c2", None, "ann", None, None, None),
        ("o/s", "c1", at, "ann", "Ann", None, " first\n"),
    ]


def test_pull_requests_follow_their_latest_event(spark):
    steps = [
        (1, "opened", "05:00"), (1, "closed", "05:02"), (1, "closed", "05:02"),
        (2, "opened", "05:00"), (2, "closed", "05:01"), (2, "reopened", "05:03"),
        (3, "reopened", "05:04"), (3, "closed", "05:04"),
        (4, "labeled", "05:00"), ("5", "opened", "05:00"), (6, "opened", None), (7.5, "opened", "05:00"),
    ]
    events = [_event("PullRequestEvent", t, {"number": n, "action": a}) for n, a, t in steps]

    def at(minute):
        return datetime(2024, 1, 1, 5, minute)

    assert sorted(map(tuple, PL.pull_request_lifecycle(_lines(spark, events)).collect())) == [
        ("o/r", 1, "closed", at(0), at(2), 120),
        ("o/r", 2, "open", at(0), None, None),
        ("o/r", 3, "closed", None, at(4), None),
    ]


def test_retention_counts_days_without_activity(spark):
    rows = [("ann", "2024-02-28"), ("ann", "2024-02-28"), ("bob", "2024-02-28"), ("ann", "2024-03-01"), ("cem", "2024-03-01")]
    silver = spark.createDataFrame(rows, "actor_login string, date string")
    assert sorted(map(tuple, CO.actor_retention(silver).collect())) == [
        ("2024-02-28", 0, 2, 2, 1.0), ("2024-02-28", 1, 2, 0, 0.0), ("2024-02-28", 2, 2, 1, 0.5), ("2024-03-01", 0, 1, 1, 1.0)
    ]
    assert CO.actor_retention(silver.limit(0)).count() == 0
