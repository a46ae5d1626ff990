"""Verdicts of the trees on hosts that they were not trained on."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from eventrank.llm import url_filter


def test_trees_learn_from_labelled_urls(spark):
    rng = random.Random(14)
    word = lambda n: "".join(rng.choice("aeioulmnrst") for _ in range(n))

    def url(blocked: bool) -> str:
        if blocked:
            return f"https://{word(5)}{rng.randrange(1000)}.{rng.choice(['top', 'net'])}/{rng.randrange(10**9)}?a={rng.randrange(10**6)}&b={word(3)}"
        return f"https://www.{word(8)}.{rng.choice(['net', 'info'])}/{word(6)}/{word(9)}-{word(7)}.html"

    known = [(url(b), b) for b in (rng.random() < 0.4 for _ in range(900))] + [(None, True), ("nothing", None)]
    asked = [(k, url(k % 2 == 0)) for k in range(300)]
    found = url_filter.judge_urls(spark.createDataFrame(asked, "page_id long, url string"), labelled=spark.createDataFrame(known, "url string, blocked boolean"))
    right = [r for r in found.collect() if (r.verdict == "block") == (r.page_id % 2 == 0)]
    assert len(right) > 0.95 * len(asked)


def test_reviewed_urls_of_new_hosts(spark, data_dir):
    """On real reviews, most of them of new hosts, the trees beat the commoner verdict."""
    reviews = spark.read.parquet(f"{data_dir}/sf0.1/labelled_urls.parquet").withColumn("host", url_filter.url_host(F.col("url")))
    early = reviews.where("review_day <= date '2016-11-15'")
    new = reviews.where("review_day > date '2016-11-15'").join(early.select("host").distinct(), "host", "left_anti")
    judged = url_filter.judge_urls(new.select(F.col("review_id").alias("page_id"), "url"), {}, early.select("url", F.col("unwanted").alias("blocked")))
    shares = judged.join(new, judged.page_id == new.review_id).agg(F.avg(((F.col("verdict") == "block") == F.col("unwanted")).cast("double")), F.avg((~F.col("unwanted")).cast("double"))).first()
    assert shares[0] > shares[1] + 0.05


def test_empty_and_repeated_pages(spark):
    schema = "page_id long, url string"
    assert url_filter.judge_urls(spark.createDataFrame([], schema)).count() == 0
    rows = url_filter.judge_urls(spark.createDataFrame([(1, "http://a.org/x")] * 2, schema)).collect()
    assert len(rows) == 2 and rows[0] == rows[1]
