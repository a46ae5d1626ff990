"""Learned models over event records, trained and applied with Spark ML.

Features come only from what is known when an event is recorded: actor
countries, event codes, quad class, Goldstein score, tone, root flag and the
news host. Counts of mentions, sources and articles (the targets and their
close relatives) and the event id are never features. String features are
hashed into a fixed-width sparse vector, so the model size does not grow
with the number of distinct codes, and training runs as distributed
gradient steps over the partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.functions.columns import is_present, url_host
from eventrank.operators.quality import deduplicate_events

# Last export day of the training rows; later export days are scored.
TRAIN_UNTIL = dt.date(2016, 11, 15)
HASH_FEATURES = 1 << 16

CATEGORICAL = [
    "event_code", "event_root_code", "quad_class", "is_root_event", "root_quad", "goldstein_step",
    "actor1_country", "actor2_country", "host",
]
NUMERIC = ["goldstein", "avg_tone", "abs_tone", "abs_goldstein"]


def event_features(events: DataFrame) -> DataFrame:
    """Feature columns of each event, without any mention, source or article count."""
    return events.select(
        "global_event_id",
        "num_mentions",
        F.to_date("added_at").alias("export_day"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in (
            "actor1_country", "actor2_country", "event_code", "event_root_code", "quad_class",
            "action_country", "is_root_event")],
        F.coalesce(url_host("source_url"), F.lit("")).alias("host"),
        F.round("goldstein").cast("string").alias("goldstein_step"),
        F.concat_ws("/", "event_root_code", F.col("quad_class").cast("string")).alias("root_quad"),
        F.col("goldstein").cast("double").alias("goldstein"),
        F.col("avg_tone").cast("double").alias("avg_tone"),
        F.abs("avg_tone").alias("abs_tone"),
        F.abs("goldstein").alias("abs_goldstein"),
    )


def _hasher() -> FeatureHasher:
    return FeatureHasher(
        inputCols=CATEGORICAL + NUMERIC,
        outputCol="features",
        numFeatures=HASH_FEATURES,
        categoricalCols=CATEGORICAL,
    )


def _split(events: DataFrame, train_until: dt.date):
    rows = event_features(deduplicate_events(events)).where(F.col("num_mentions").isNotNull())
    train = rows.where(F.col("export_day") <= F.lit(train_until))
    score = rows.where(F.col("export_day") > F.lit(train_until))
    return train, score


def high_attention_scores(
    events: DataFrame, threshold: int = 10, train_until: dt.date = TRAIN_UNTIL
) -> DataFrame:
    """``(global_event_id, score)``: probability that a later event draws ``threshold``+ mentions."""
    train, score = _split(events, train_until)
    label = (F.col("num_mentions") >= threshold).cast("double").alias("label")
    model = Pipeline(
        stages=[_hasher(), LogisticRegression(maxIter=50, regParam=0.02, elasticNetParam=0.0)]
    ).fit(train.select("*", label))
    scored = model.transform(score)
    return scored.select(
        "global_event_id", vector_to_array("probability")[1].alias("score")
    )


def mention_volume_predictions(events: DataFrame, train_until: dt.date = TRAIN_UNTIL) -> DataFrame:
    """``(global_event_id, predicted)``: predicted ``ln(1 + num_mentions)`` of later events."""
    train, score = _split(events, train_until)
    target = F.log1p(F.col("num_mentions").cast("double")).alias("label")
    model = Pipeline(
        stages=[_hasher(), LinearRegression(maxIter=50, regParam=0.02, elasticNetParam=0.0)]
    ).fit(train.select("*", target))
    return model.transform(score).select("global_event_id", F.col("prediction").alias("predicted"))


def interaction_profiles(events: DataFrame) -> DataFrame:
    """One numeric profile per first-actor country.

    Shares of its events in each quad class, share of events with a partner
    country, share of self-pairs, mean Goldstein score and tone, and the log
    of its event count.
    """
    rows = events.where(is_present("actor1_country"))
    n = F.count(F.lit(1))
    quad_shares = [
        (F.count(F.when(F.col("quad_class") == q, 1)) / n).alias(f"quad_{q}") for q in (1, 2, 3, 4)
    ]
    return rows.groupBy(F.col("actor1_country").alias("actor")).agg(
        *quad_shares,
        (F.count(F.when(is_present("actor2_country"), 1)) / n).alias("with_partner"),
        (F.count(F.when(F.col("actor2_country") == F.col("actor1_country"), 1)) / n).alias("self_share"),
        F.avg("goldstein").alias("goldstein"),
        F.avg("avg_tone").alias("tone"),
        F.log1p(n).alias("log_events"),
        n.alias("events"),
    )


def role_clusters(events: DataFrame, k: int = 5, seed: int = 7) -> DataFrame:
    """``(actor, cluster, events)``: countries grouped by their standardised profiles."""
    profiles = interaction_profiles(events).na.fill(0.0)
    cols = [c for c in profiles.columns if c not in ("actor", "events")]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    return model.transform(profiles).select(
        "actor", F.col("cluster").cast("int").alias("cluster"), "events"
    )


def daily_count_forecast(events: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Forecast each country's daily event counts for the days after the data ends.

    Seasonal weekday mean: the forecast for a future day is the country's
    mean count on the same weekday over all export days of the data (days
    without events count as zero). Every country of the data gets a forecast;
    a weekday that the data does not reach counts as zero. Columns: ``actor,
    day, forecast_events``.
    """
    rows = events.where(is_present("actor1_country")).select(
        F.col("actor1_country").alias("actor"), F.to_date("added_at").alias("day")
    )
    first_day, last_day = rows.agg(F.min("day"), F.max("day")).first()
    if last_day is None:
        return events.sparkSession.createDataFrame([], "actor string, day date, forecast_events double")
    # Days of each weekday in the data's span, Sunday first.
    span = (last_day - first_day).days + 1
    starts = (first_day.isoweekday() % 7 + i for i in range(7))
    seen = {start % 7: len(range(i, span, 7)) for i, start in enumerate(starts)}
    weekday = F.dayofweek("day")
    days_seen = F.element_at(F.array(*(F.lit(float(max(1, seen[k]))) for k in range(7))), F.col("weekday"))
    per_weekday = rows.groupBy("actor", weekday.alias("weekday")).agg(F.count(F.lit(1)).alias("n"))
    per_weekday = per_weekday.select("actor", "weekday", (F.col("n") / days_seen).alias("forecast_events"))
    future = [F.lit(last_day + dt.timedelta(days=i)) for i in range(1, horizon_days + 1)]
    grid = rows.select("actor").distinct().select("actor", F.explode(F.array(*future)).alias("day"))
    grid = grid.withColumn("weekday", F.dayofweek("day"))
    return grid.join(per_weekday, ["actor", "weekday"], "left").select(
        "actor", "day", F.coalesce("forecast_events", F.lit(0.0)).alias("forecast_events")
    )
