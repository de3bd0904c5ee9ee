"""Learned views: held-out quality of the bot classifier, shapes of the others."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventlake import runs
from eventlake.operators import learning as ML
from tests.conftest import sample_dir


def test_bot_classifier_held_out_quality(spark):
    folder = sample_dir("sf0.1")
    scores, metrics = ML.bot_classifier(runs.silver(spark, folder), runs.actor_labels(spark, folder))
    m = metrics.first()
    assert m["held_out"] > 50
    assert m["precision"] >= 0.7 and m["recall"] >= 0.7
    silver_actors = runs.silver(spark, folder).select("actor_login").distinct().count()
    assert scores.count() == silver_actors
    assert scores.where((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0


def test_clusters_cover_every_actor(spark):
    folder = sample_dir("sf0.01")
    silver = runs.silver(spark, folder)
    out = ML.actor_profile_clusters(silver)
    assert out.count() == silver.select("actor_login").distinct().count()
    assert out.select("cluster").distinct().count() > 1


def test_forecast_has_every_category_and_hour_in_any_session_zone(spark):
    silver = runs.silver(spark, sample_dir("sf0.01"))
    last = silver.agg(F.max(F.struct("date", "hour"))).first()[0]
    end = datetime.fromisoformat(last["date"]) + timedelta(hours=last["hour"])
    categories = {r[0] for r in silver.select("event_category").distinct().collect()}
    zone = spark.conf.get("spark.sql.session.timeZone")
    found = []
    try:
        for other in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", other)
            rows = ML.hourly_volume_forecast(spark, silver, horizon=6).collect()
            found.append({(r[0], r[1]): round(r[2], 6) for r in rows})
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert found[0] == found[1]
    assert set(found[0]) == {(c, end + timedelta(hours=h)) for c in categories for h in range(1, 7)}
    assert min(found[0].values()) >= 0


def test_forecast_of_a_steady_history_repeats_it(spark):
    # Made-up history: two events an hour for ten days, but for one hour that never landed.
    hours = [datetime(2024, 1, 1) + timedelta(hours=h) for h in range(240) if h != 100]
    rows = [("code", f"{h:%Y-%m-%d}", h.hour) for h in hours for _ in range(2)]
    silver = spark.createDataFrame(rows, "event_category string, date string, hour int")
    assert [round(r[2], 6) for r in ML.hourly_volume_forecast(spark, silver, horizon=30).collect()] == [2.0] * 30


def test_labelled_actors_are_joined_once(spark, capsys):
    folder = sample_dir("sf0.001")
    scores, metrics = ML.bot_classifier(runs.silver(spark, folder), runs.actor_labels(spark, folder))
    metrics.explain()
    scores.explain()
    assert "Join" not in capsys.readouterr().out
