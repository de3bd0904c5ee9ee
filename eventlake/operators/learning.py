"""Learned views of actors and volumes, with Spark ML.

Features are aggregated per actor (or per category and hour) with Spark
first; the models then train on one row per actor, which is small next to
the events and is partitioned like any DataFrame.
"""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions import events as E
from eventlake.session import stored

log = logging.getLogger(__name__)

CATEGORIES = list(E.EVENT_CATEGORIES) + [E.OTHER_CATEGORY]
# Login words that automation accounts often carry besides the [bot] suffix.
AUTOMATION_WORDS = ["bot", "deploy", "sync", "ci", "auto", "build", "release", "nightly"]
FEATURES = (
    ["log_events", "log_repos", "active_hours_share", "events_per_active_hour", "hour_spread", "org_share", "push_share"]
    + [f"{c}_share" for c in CATEGORIES]
    + ["bot_suffix", "automation_word", "hyphen_number", "login_digits", "login_length"]
)


def actor_features(silver: DataFrame) -> DataFrame:
    """One row per actor_login with activity and login features."""
    n = F.count(F.lit(1))
    per_actor = silver.groupBy("actor_login").agg(
        n.alias("events"),
        F.count_distinct("repo_name").alias("repos"),
        F.count_distinct(E.hour_start(F.col("created_at"))).alias("active_hours"),
        F.count_distinct("hour_of_day").alias("hours_of_day"),
        F.count_if(F.col("is_org_event")).alias("org_events"),
        F.count_if(F.col("type") == "PushEvent").alias("pushes"),
        *[F.count_if(F.col("event_category") == c).alias(f"n_{c}") for c in CATEGORIES],
    )
    span_hours = silver.agg(F.count_distinct(E.hour_start(F.col("created_at")))).first()[0] or 1
    # Whole words of the login (split at separators and digits), so that "ci"
    # matches ci-relay but not a name that merely contains the letters.
    tokens = F.split(F.lower(F.regexp_replace("actor_login", r"\[bot\]$", "")), r"[^a-z]+")
    word = F.arrays_overlap(tokens, F.array(*[F.lit(w) for w in AUTOMATION_WORDS]))
    return per_actor.select(
        "actor_login",
        "events",
        F.log1p("events").alias("log_events"),
        F.log1p("repos").alias("log_repos"),
        (F.col("active_hours") / F.lit(float(span_hours))).alias("active_hours_share"),
        (F.col("events") / F.greatest(F.col("active_hours"), F.lit(1))).alias("events_per_active_hour"),
        (F.col("hours_of_day") / F.lit(24.0)).alias("hour_spread"),
        (F.col("org_events") / F.col("events")).alias("org_share"),
        (F.col("pushes") / F.col("events")).alias("push_share"),
        *[(F.col(f"n_{c}") / F.col("events")).alias(f"{c}_share") for c in CATEGORIES],
        E.is_bot_login(F.col("actor_login")).cast("double").alias("bot_suffix"),
        word.cast("double").alias("automation_word"),
        F.col("actor_login").rlike(r"-[0-9]+$").cast("double").alias("hyphen_number"),
        (F.length(F.regexp_replace("actor_login", r"[^0-9]", "")) / F.greatest(F.length("actor_login"), F.lit(1))).alias(
            "login_digits"
        ),
        F.length("actor_login").cast("double").alias("login_length"),
    )


def _holdout(actor_id) -> F.Column:
    """A fixed fifth of labelled actors, chosen by a hash of actor_id."""
    return F.pmod(F.xxhash64(actor_id), F.lit(5)) == 0


def bot_classifier(silver: DataFrame, labels: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, DataFrame]:
    """Score every active actor as automation; returns (scores, held-out metrics).

    Labels join on exact login. A fifth of the labelled actors with events,
    chosen by actor_id, is held out before training; a logistic regression on
    standardised features is fitted on the rest. Metrics are precision and
    recall of ``is_bot`` on the held-out actors.
    """
    feats = stored(actor_features(silver), "actor-features")
    lab = labels.groupBy("login").agg(F.max("is_bot").alias("is_bot"), F.min("actor_id").alias("actor_id"))
    # Stored once: training goes over these few rows many times, and would else
    # join, and collect one side of the join in the driver, every time.
    known = feats.join(lab.withColumnRenamed("login", "actor_login").hint("shuffle_hash"), "actor_login")
    labelled = stored(known.withColumn("label", F.col("is_bot").cast("double")), "labelled-actors")
    train = labelled.where(~_holdout(F.col("actor_id")))
    test = labelled.where(_holdout(F.col("actor_id")))
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=0.01),
        ]
    )
    if train.isEmpty():  # nothing to learn from: every actor scores one half
        mean = std = weights = [0.0] * len(FEATURES)
        intercept = 0.0
    else:
        model = pipeline.fit(train)
        scaler, lr = model.stages[1], model.stages[2]
        mean, std = scaler.mean.toArray(), scaler.std.toArray()
        weights, intercept = lr.coefficients.toArray(), lr.intercept
    # Scoring is the fitted logistic function written as column arithmetic, so
    # it runs in generated code with no vector conversion per row.
    margin = F.lit(float(intercept))
    for name, m, sd, w in zip(FEATURES, mean, std, weights):
        if sd > 0:
            margin = margin + F.lit(float(w)) * (F.col(name) - F.lit(float(m))) / F.lit(float(sd))

    def score(df: DataFrame) -> DataFrame:
        return df.withColumn("bot_score", F.lit(1.0) / (F.lit(1.0) + F.exp(-margin)))

    scored_test = score(test).withColumn("pred", F.col("bot_score") >= threshold)
    metrics = scored_test.agg(
        F.count_if(F.col("pred") & (F.col("label") == 1)).alias("tp"),
        F.count_if(F.col("pred") & (F.col("label") == 0)).alias("fp"),
        F.count_if(~F.col("pred") & (F.col("label") == 1)).alias("fn"),
        F.count(F.lit(1)).alias("held_out"),
    ).select(
        "held_out",
        (F.col("tp") / F.greatest(F.col("tp") + F.col("fp"), F.lit(1))).alias("precision"),
        (F.col("tp") / F.greatest(F.col("tp") + F.col("fn"), F.lit(1))).alias("recall"),
    )
    scores = score(feats).select(
        "actor_login", F.col("bot_score").cast("double").alias("bot_score"), (F.col("bot_score") >= threshold).alias("is_bot_predicted")
    )
    return scores, metrics


def actor_profile_clusters(silver: DataFrame, k: int = 6, seed: int = 11) -> DataFrame:
    """K-means groups of actors by category mix and time-of-day pattern.

    Features: the share of each event category, the share of events in each
    quarter of the day, the spread over hours of the day and log volume.
    """
    quarters = [F.count_if(F.floor(F.col("hour_of_day") / 6) == q).alias(f"q{q}") for q in range(4)]
    per_actor = silver.groupBy("actor_login").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("hour_of_day").alias("hours_of_day"),
        *[F.count_if(F.col("event_category") == c).alias(f"n_{c}") for c in CATEGORIES],
        *quarters,
    )
    cols = [f"{c}_share" for c in CATEGORIES] + [f"q{q}_share" for q in range(4)] + ["hour_spread", "log_events"]
    feats = per_actor.select(
        "actor_login",
        "events",
        *[(F.col(f"n_{c}") / F.col("events")).alias(f"{c}_share") for c in CATEGORIES],
        *[(F.col(f"q{q}") / F.col("events")).alias(f"q{q}_share") for q in range(4)],
        (F.col("hours_of_day") / F.lit(24.0)).alias("hour_spread"),
        (F.log1p("events") / F.lit(10.0)).alias("log_events"),
    )
    pipeline = Pipeline(
        stages=[VectorAssembler(inputCols=cols, outputCol="features"), KMeans(k=k, seed=seed, featuresCol="features")]
    )
    if feats.isEmpty():
        return feats.select("actor_login", F.lit(0).alias("cluster"), "events", *cols)
    out = pipeline.fit(feats).transform(feats)
    return out.select("actor_login", F.col("prediction").alias("cluster"), "events", *cols)


def hourly_volume_forecast(spark: SparkSession, silver: DataFrame, horizon: int = 6, half_life_days: float = 7.0) -> DataFrame:
    """Events of every category in each of the ``horizon`` hours after the last batch hour.

    Seasonal average: the mean volume of the category at that hour of day,
    scaled by how the last 24 hours compare with that mean. All history counts,
    an hour half as much for every ``half_life_days`` of age. Hours without any
    row never landed, so they are left out of the means instead of counting as
    quiet; an hour of day that never landed takes the category's overall mean.
    """
    hourly = stored(silver.groupBy("event_category", "date", "hour").agg(F.count(F.lit(1)).alias("events")), "hourly-volume")
    last = hourly.agg(F.max(F.struct("date", "hour"))).first()[0]
    if last is None:
        return spark.createDataFrame([], "event_category string, forecast_hour timestamp_ntz, forecast_events double")
    end = E.batch_hour(F.lit(last["date"]), F.lit(last["hour"]))
    age_hours = E.seconds_between(E.batch_hour(F.col("date"), F.col("hour")), end) / 3600.0
    hourly = hourly.withColumns({"weight": F.pow(F.lit(0.5), age_hours / (24.0 * half_life_days)), "recent": (age_hours < 24).cast("int")})

    landed = hourly.select("date", "hour", "weight", "recent").distinct()
    slots = landed.groupBy("hour").agg(F.sum("weight").alias("hours"), F.sum("recent").alias("recent_hours"))
    all_hours = slots.agg(F.sum("hours")).first()[0]
    profile = hourly.groupBy("event_category", "hour").agg(
        F.sum(F.col("weight") * F.col("events")).alias("volume"), F.sum(F.col("recent") * F.col("events")).alias("recent_events")
    )
    typical = F.sum(F.col("volume") / F.col("hours") * F.col("recent_hours"))
    level = profile.join(slots, "hour").groupBy("event_category").agg(
        (F.sum("volume") / all_hours).alias("mean_events"),
        F.coalesce(F.try_divide(F.sum("recent_events"), typical), F.lit(1.0)).alias("scale"),
    )
    ahead = level.withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    ahead = ahead.withColumn("forecast_hour", end + F.make_dt_interval(hours=F.col("step"))).withColumn("hour", F.hour("forecast_hour"))
    at_hour = F.try_divide(F.coalesce("volume", F.lit(0.0)), F.col("hours"))
    return (
        ahead.join(slots, "hour", "left")
        .join(profile, ["event_category", "hour"], "left")
        .select("event_category", "forecast_hour", (F.coalesce(at_hour, "mean_events") * F.col("scale")).alias("forecast_events"))
    )
