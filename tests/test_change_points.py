"""Change points agree with trying every hour of every part."""

from __future__ import annotations

from random import Random

import numpy as np

from eventlake.operators.change_points import activity_change_points, split_places


def every_hour(series: list[int], threshold: float, start: int = 0) -> list[int]:
    n, best, cut = len(series), -1, 0
    for t in range(1, n):
        stray = abs(n * sum(series[:t]) - t * sum(series))
        if stray > best:
            best, cut = stray, t
    if len(set(series)) < 2 or best / n < threshold * n**0.5 * np.std(series):
        return []
    return [*every_hour(series[:cut], threshold, start), start + cut, *every_hour(series[cut:], threshold, start + cut)]


def test_places_agree_with_trying_every_hour():
    random = Random(11)
    for _ in range(400):
        levels = [random.choice([0, 0, 1, 4, 20]) for _ in range(random.randint(1, 5))]
        series = [max(0, level + random.randint(-1, 2)) for level in levels for _ in range(random.randint(1, 30))]
        at = np.flatnonzero(series)
        assert split_places(at, np.array(series)[at], len(series), 1.358) == every_hour(series, 1.358)


def test_a_lasting_change_counts_and_a_busy_hour_does_not(spark):
    # Made-up hours: one repository moves from 1 to 5 events an hour at noon, one has a single busy hour.
    rows = [("a/moves", "2024-01-01", h) for h in range(24) for _ in range(5 if h >= 12 else 1)]
    rows += [("a/burst", "2024-01-01", h) for h in range(24) for _ in range(50 if h == 7 else 1)] + [("a/once", "2024-01-01", 3)]
    found = activity_change_points(spark.createDataFrame(rows, "repo_name string, date string, hour int")).collect()
    assert [(r.repo_name, str(r.changed_at), r.mean_before, r.mean_after) for r in found] == [("a/moves", "2024-01-01 12:00:00", 1.0, 5.0)]
    assert activity_change_points(spark.createDataFrame([], "repo_name string, date string, hour int")).collect() == []
