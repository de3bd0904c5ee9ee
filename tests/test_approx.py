"""Approximate queries stay within their error bounds of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from eventlake import runs
from eventlake.operators import approx as AP
from tests.conftest import sample_dir

FOLDER = sample_dir("sf0.01")


def test_distinct_actors_hourly_within_error(spark):
    silver = runs.silver(spark, FOLDER)
    est = AP.approx_distinct_actors_hourly(silver)
    exact = silver.groupBy("date", "hour").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("actor_login").alias("a"), F.count_distinct("repo_name").alias("r"))
    rows = est.join(exact, ["date", "hour"], "full").collect()
    assert rows and all(r["events"] == r["n"] for r in rows)
    for est_col, true_col in (("actors_estimate", "a"), ("repos_estimate", "r")):
        errs = [abs(r[est_col] - r[true_col]) / r[true_col] for r in rows]
        assert max(errs) <= 0.15
        assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_daily_active_actors_within_error(spark):
    silver = runs.silver(spark, FOLDER).where(F.col("created_at").isNotNull())
    est = {r["day"]: r for r in AP.approx_daily_active_actors(silver).collect()}
    days = silver.select(F.to_date("created_at").alias("day"), "actor_login")
    exact_days = {r["day"]: r["a"] for r in days.groupBy("day").agg(F.count_distinct("actor_login").alias("a")).collect()}
    assert set(est) == set(exact_days)
    for day, r in est.items():
        assert abs(r["dau_estimate"] - exact_days[day]) <= 0.05 * exact_days[day]
        week = days.where((F.col("day") <= F.lit(day)) & (F.col("day") >= F.date_sub(F.lit(day), 6)))
        true_wau = week.select("actor_login").distinct().count()
        assert abs(r["wau_estimate"] - true_wau) <= 0.05 * true_wau
        assert r["wau_estimate"] >= 0.9 * r["dau_estimate"]


def test_actor_event_quantiles_within_rank_error(spark):
    silver = runs.silver(spark, FOLDER)
    counts = sorted(r["n"] for r in silver.groupBy("actor_login").agg(F.count(F.lit(1)).alias("n")).collect())
    n = len(counts)
    rows = sorted(AP.approx_actor_event_quantiles(silver).collect(), key=lambda r: r["q"])
    assert [r["q"] for r in rows] == [0.5, 0.9, 0.99]
    assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
    for r in rows:
        target = math.ceil(r["q"] * n)
        positions = [i + 1 for i, c in enumerate(counts) if c == r["value"]]
        assert positions and min(abs(p - target) for p in positions) <= max(1, 0.01 * n)


def test_stratified_sample_sizes_and_reproducibility(spark):
    silver = runs.silver(spark, FOLDER)
    fractions = {"code": 0.2, "review": 0.3, "issues": 0.5, "social": 0.1, "other": 0.05}
    a = AP.stratified_event_sample(silver, fractions, seed=5)
    b = AP.stratified_event_sample(silver, fractions, seed=5)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.exceptAll(silver).count() == 0
    moved = AP.stratified_event_sample(silver.repartition(5, "repo_name"), fractions, seed=5)
    assert sorted(map(str, a.collect())) == sorted(map(str, moved.collect()))
    sizes = {r["event_category"]: r["c"] for r in a.groupBy("event_category").agg(F.count(F.lit(1)).alias("c")).collect()}
    totals = {r["event_category"]: r["c"] for r in silver.groupBy("event_category").agg(F.count(F.lit(1)).alias("c")).collect()}
    for cat, n in totals.items():
        f = fractions[cat]
        assert abs(sizes.get(cat, 0) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1


def test_approx_top_repos_heavy_hitters(spark):
    silver = runs.silver(spark, FOLDER)
    n = silver.count()
    threshold = 0.01 * n
    exact = {r["repo_name"]: r["c"] for r in silver.groupBy("repo_name").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["repo_name"]: r["events_estimate"] for r in AP.approx_top_repos(silver).collect()}
    for repo, c in exact.items():
        if c >= 1.2 * threshold:
            assert repo in got
        if c < 0.8 * threshold:
            assert repo not in got
    for repo, e in got.items():
        assert abs(e - exact[repo]) <= 0.001 * n
    assert "orbit-dynamics/fleet-config" in got
