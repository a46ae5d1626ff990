"""Learned models reach their held-out quality; forecasts and clusters are well formed."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from eventrank.operators import learning, url_review
from eventrank.plans import event_jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def labelled(spark, folder):
    events = spark.read.parquet(f"{folder}/event_records.parquet")
    return events.dropDuplicates(["global_event_id"]).where(F.col("num_mentions").isNotNull())


def test_high_attention_scores_rank_held_out_events(spark, folder):
    scores = event_jobs.high_attention_classifier(spark, folder)
    truth = labelled(spark, folder).select(
        "global_event_id", (F.col("num_mentions") >= 10).cast("double").alias("label")
    )
    joined = scores.join(truth, "global_event_id")
    assert joined.count() == scores.count()
    assert joined.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.65


def test_mention_volume_beats_the_training_mean(spark, folder):
    rows = labelled(spark, folder)
    mean = rows.where(F.to_date("added_at") <= "2016-11-15").agg(
        F.avg(F.log1p("num_mentions"))
    ).first()[0]
    pred = event_jobs.mention_volume_model(spark, folder)
    joined = pred.join(rows.select("global_event_id", F.log1p("num_mentions").alias("y")), "global_event_id")
    r = joined.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("y")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.lit(mean) - F.col("y")) ** 2)).alias("base"),
    ).first()
    assert r.model <= 0.92 * r.base


def test_forecast_covers_the_next_week(spark, folder):
    rows = event_jobs.daily_event_forecast(spark, folder).collect()
    days = sorted({r.day for r in rows})
    assert len(days) == 7 and all(r.forecast_events >= 0 for r in rows)


def test_every_country_gets_one_cluster(spark, folder):
    rows = event_jobs.actor_role_clusters(spark, folder, k=4).collect()
    assert len({r.actor for r in rows}) == len(rows)
    assert {r.cluster for r in rows} <= {0, 1, 2, 3}


def test_forecast_is_the_mean_of_the_same_weekday(spark):
    """Ten days from a Saturday: two Saturdays, Sundays and Mondays, one of every other weekday."""
    counts = [("AAA", 1, 3), ("AAA", 8, 1), ("AAA", 4, 4), ("BBB", 10, 1)]
    rows = [(actor, dt.datetime(2016, 10, number)) for actor, number, n in counts for _ in range(n)]
    events = spark.createDataFrame(rows, "actor1_country string, added_at timestamp_ntz")
    forecast = {(r.actor, r.day.day): r.forecast_events for r in learning.daily_count_forecast(events).collect()}
    expected = {(actor, number): 0.0 for actor in ("AAA", "BBB") for number in range(11, 18)}
    assert forecast == expected | {("AAA", 11): 4.0, ("AAA", 15): 2.0, ("BBB", 17): 0.5}


def test_clusters_part_friendly_from_hostile_countries(spark):
    kinds = {"friendly": (1, 5.0, 2.0), "hostile": (4, -8.0, -5.0)}
    rows = [(f"{kind}{k}", "XXX", *kinds[kind]) for kind in kinds for k in range(3) for _ in range(5 + k)]
    schema = "actor1_country string, actor2_country string, quad_class int, goldstein double, avg_tone double"
    found = learning.role_clusters(spark.createDataFrame(rows, schema), k=2).collect()
    clusters = {kind: {r.cluster for r in found if r.actor.startswith(kind)} for kind in kinds}
    assert len(found) == 6 and sorted(map(len, clusters.values())) == [1, 1]
    assert clusters["friendly"] != clusters["hostile"]


def test_reviewed_urls_on_later_reviews_and_new_hosts(spark, data_dir):
    reviews = spark.read.parquet(f"{data_dir}/sf0.1/labelled_urls.parquet")
    host = F.lower(F.regexp_extract("url", r"://(?:[^/?]*@)?([^/?]*)", 1))
    early = reviews.where(F.col("review_day") <= F.lit(url_review.TRAIN_UNTIL)).select(host.alias("host")).distinct()
    scored = url_review.score_reviewed_urls(reviews).join(reviews.withColumn("host", host), "review_id")
    assert scored.count() == reviews.where(F.col("review_day") > F.lit(url_review.TRAIN_UNTIL)).count()
    for rows in (scored, scored.join(early, "host", "left_anti")):
        for score, label, least in (("unwanted_score", "unwanted", 0.8), ("leak_score", "secret is not null", 0.9)):
            area = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label")
            assert area.evaluate(rows.selectExpr(f"{score} score", f"cast({label} as double) label")) >= least


def test_reviewed_urls_with_nothing_to_learn(spark):
    schema = "review_id long, review_day date, url string, unwanted boolean, secret string"
    rows = [(1, dt.date(2016, 11, 20), None, True, None), (2, dt.date(2016, 11, 21), "https://a.example/x", False, None)]
    scored = url_review.score_reviewed_urls(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r) for r in scored} == {(1, 0.0, 0.0), (2, 0.0, 0.0)}
