"""Approximate summaries with stated error bounds.

* Distinct counts use HyperLogLog++ (``approx_count_distinct``), a fixed-size
  sketch per group merged across tasks.
* Quantiles use Spark's ``percentile_approx`` (a Greenwald-Khanna style
  sketch) whose rank error is at most ``N / accuracy``; it returns values
  that occur in the data.
* Heavy pairs use Spark's frequent-items sketch (``approx_top_k``): each task
  keeps a fixed number of counters, and every estimate is within a known
  additive error of the exact count. No exact count of every pair is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.functions.columns import is_present

# Relative standard deviation of the distinct-count sketch. Estimates within
# 5% of the exact count hold with very high probability at 1%.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most N / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_per_key(df: DataFrame, key: str, value, out: str) -> DataFrame:
    """``(key, out)``: estimated distinct present values per present key."""
    v = F.col(value) if isinstance(value, str) else value
    rows = df.where(is_present(key)).select(F.col(key).alias("actor"), v.alias("_v"))
    return (
        rows.where(is_present("_v"))
        .groupBy("actor")
        .agg(F.approx_count_distinct("_v", rsd=DISTINCT_RSD).cast("bigint").alias(out))
    )


def approx_quantiles_per_key(
    df: DataFrame, key: str, value: str, quantiles=(0.5, 0.9), names=("p50", "p90")
) -> DataFrame:
    """``(actor, n, p50, p90)``: exact count and sketched quantiles of non-null values."""
    rows = df.where(is_present(key) & F.col(value).isNotNull()).select(
        F.col(key).alias("actor"), F.col(value).cast("double").alias("_v")
    )
    agg = rows.groupBy("actor").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", list(quantiles), QUANTILE_ACCURACY).alias("_q"),
    )
    return agg.select(
        "actor", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(names)]
    )


def heavy_pairs(edges: DataFrame, phi: float = 0.001, epsilon: float = 0.0002) -> DataFrame:
    """Pairs whose weight may reach ``phi * N``, with bounded overestimates.

    ``edges`` has one ``(src, dst)`` row per edge; ``N`` is their number.
    Every pair with ``w >= phi*N`` is returned, none with
    ``w < (phi - epsilon)*N``, and ``w <= est_weight <= w + epsilon*N``.

    The frequent-items sketch overestimates by at most ``3.5 / size`` of all
    rows, so its size follows from ``epsilon``, which must be 3.5e-6 or more
    and less than half of ``phi``.
    """
    tracked = math.ceil(3.5 / epsilon)
    # At most this many pairs can have an estimate of phi * N.
    most = math.ceil(1 / (phi - epsilon))
    summary = edges.select(F.to_json(F.array("src", "dst")).alias("pair")).agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(pair, {most}, {tracked})").alias("top")
    )
    found = summary.select("n", F.inline("top")).where(F.col("count") >= F.ceil(F.lit(phi) * F.col("n")))
    pair = F.from_json("item", "array<string>")
    return found.select(pair[0].alias("src"), pair[1].alias("dst"), F.col("count").alias("est_weight"))
