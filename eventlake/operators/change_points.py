"""Lasting changes in the hourly activity of repositories.

A series is cut where the running total of its events strays furthest from a
straight line, if it strays further than chance would let it; both parts are
then examined alike. Between two hours with events the distance from the line
can only be largest at an end, so only hours with events and those after them
are looked at, and a quiet repository costs little however long the range is.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions import events as E

CHANGES = "repo_name string, changed_at timestamp_ntz, mean_before double, mean_after double"


def split_places(at: np.ndarray, events: np.ndarray, hours: int, threshold: float) -> list[int]:
    """The places, ascending, at which a series of ``hours`` hours moves to a new level.

    ``at`` are the hours with events, ascending, and ``events`` their numbers.
    """
    places, parts = [], [(0, hours)]
    while parts:
        start, end = parts.pop()
        first, last = np.searchsorted(at, (start, end))
        n, own, counts = end - start, at[first:last] - start, events[first:last]
        total = int(counts.sum())
        spread = n * int((counts * counts).sum()) - total * total  # n * n times the variance
        if spread <= 0:
            continue
        tried = np.unique(np.concatenate([own, own + 1]))
        tried = tried[(tried > 0) & (tried < n)]
        before = np.concatenate([[0], np.cumsum(counts)])[np.searchsorted(own, tried)]
        strays = np.abs(n * before - tried * total)  # n times the distance from the line
        best = int(np.argmax(strays))
        if int(strays[best]) >= threshold * math.sqrt(n) * math.sqrt(spread):
            cut = start + int(tried[best])
            places.append(cut)
            parts += [(start, cut), (cut, end)]
    return sorted(places)


def activity_change_points(silver: DataFrame, threshold: float = 1.358) -> DataFrame:
    """When each repository's events an hour moved to a lasting new level, with the means around it.

    The series cover every batch hour with rows of any repository; a
    repository's missing hours count as 0. 1.358 is the distance that a level
    series passes once in twenty times.
    """
    hourly = silver.groupBy("repo_name", E.batch_hour(F.col("date"), F.col("hour")).alias("at")).agg(F.count(F.lit(1)).alias("events"))
    # One value for each hour of the range.
    hours = np.array(sorted(r["at"] for r in silver.select("date", "hour").distinct().select(E.batch_hour(F.col("date"), F.col("hour")).alias("at")).collect()), "datetime64[us]")
    series = hourly.groupBy("repo_name").agg(F.sort_array(F.collect_list(F.struct("at", "events"))).alias("s")).select("repo_name", "s.at", "s.events")

    def changes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for name, times, events in zip(batch["repo_name"], batch["at"], batch["events"]):
                at, events = np.searchsorted(hours, np.asarray(times, "datetime64[us]")), np.asarray(events, np.int64)
                places = split_places(at, events, len(hours), threshold)
                edges = [0, *places, len(hours)]
                sums = np.diff(np.concatenate([[0], np.cumsum(events)])[np.searchsorted(at, edges)])
                means = sums / np.diff(edges)
                out += [(name, hours[p], means[i], means[i + 1]) for i, p in enumerate(places)]
            yield pd.DataFrame(out, columns=["repo_name", "changed_at", "mean_before", "mean_after"]).astype({"changed_at": "datetime64[us]"})

    return series.mapInPandas(changes, CHANGES)
