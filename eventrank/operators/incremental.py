"""Rankings of an edge list that grows by deliveries.

Each delivery's new edges and the ranks after every round are saved. When new
edges arrive, a round's rank can only change where an edge leads to from a vertex
whose own rank changed in the round before, or which has new outgoing edges. Only
those ranks are computed anew, each from all edges that lead to it; the others are
taken from the saved round. The more local a delivery, the less there is to do.

``state_dir`` holds one folder per delivery (``edges``, ``degrees`` and ``rounds``)
and a log. A delivery counts once it stands in the log, so an update that was cut
short is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventrank.operators.placed import place_edges
from eventrank.operators.ranking import DAMPING, DEFAULT_ITERATIONS
from eventrank.session import checkpoint

LOG = "delivery INT, folder STRING"
# Sums of the same numbers in another order differ by less than this share.
ROUNDING = 1e-13


def _log(spark: SparkSession, state_dir: str) -> list[str]:
    """Folders of the finished deliveries, in order; their number is that of deliveries with new edges."""
    try:
        rows = spark.read.schema(LOG).parquet(f"{state_dir}/log").collect()
    except AnalysisException:
        return []
    return [r.folder for r in sorted(rows, key=lambda r: r.delivery)]


def saved_ranks(spark: SparkSession, state_dir: str, round_: int, delivery: int = -1) -> DataFrame | None:
    """``(vertex, rank)`` after a round, as of the last or another delivery; None if there is none."""
    folders = _log(spark, state_dir)
    return spark.read.parquet(f"{folders[delivery]}/rounds/{round_}") if folders else None


def add_delivery(
    edges: DataFrame,
    state_dir: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING,
    **plan_options,
) -> DataFrame:
    """Rank all edges delivered so far: ``(vertex, rank)`` after the last round.

    An edge ``(src, dst)`` counts once, however often and in how many deliveries it
    comes. A delivery without new edges changes and saves nothing. The number of
    rounds and the damping must stay those of the first delivery.
    """
    spark, state_dir = edges.sparkSession, state_dir.rstrip("/")
    done = _log(spark, state_dir)
    fresh = edges.select("src", "dst").distinct()
    if done:
        known = spark.read.parquet(*(f"{folder}/edges" for folder in done))
        fresh = fresh.join(known, ["src", "dst"], "left_anti")
    folder = f"{state_dir}/delivery-{len(done)}"

    def save(table: DataFrame, name: str) -> DataFrame:
        table.write.mode("overwrite").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    fresh = save(fresh, "edges")
    if done and fresh.isEmpty():
        return saved_ranks(spark, state_dir, iterations)
    every = known.union(fresh) if done else fresh
    before = lambda name: spark.read.parquet(f"{done[-1]}/{name}") if done else None
    new_degrees = fresh.groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))
    degrees = new_degrees.union(before("degrees")).groupBy("vertex").agg(F.sum("degree").alias("degree")) if done else new_degrees
    degrees = save(degrees, "degrees")

    leading_out = place_edges(every, **plan_options)
    leading_in = place_edges(every.select(F.col("dst").alias("src"), F.col("src").alias("dst")), **plan_options)
    spreading = checkpoint(new_degrees.select("vertex"))
    ranks = save(degrees.select("vertex", F.lit(1.0).alias("rank")), "rounds/0")
    changed = spreading
    for k in range(1, iterations + 1):
        senders = changed.union(spreading).distinct().withColumnRenamed("vertex", "src")
        touched = checkpoint(leading_out.with_values(senders).select(F.col("dst").alias("src")).distinct())
        # Of all edges, only those that lead to a touched vertex meet the ranks.
        arriving = leading_in.with_values(touched).select(F.col("src").alias("target"), F.col("dst").alias("vertex"))
        shares = ranks.join(degrees, "vertex").select("vertex", (F.col("rank") / F.col("degree")).alias("share"))
        inflow = arriving.join(shares, "vertex").groupBy(F.col("target").alias("vertex")).agg(F.sum("share").alias("inflow"))
        anew = checkpoint(inflow.select("vertex", (F.lit(damping) * F.col("inflow") + F.lit(round(1 - damping, 15))).alias("rank")))
        if done:
            old = before(f"rounds/{k}")
            compared = anew.join(old.withColumnRenamed("rank", "old"), "vertex", "left")
            changed = compared.where(f"old is null or abs(rank - old) > {ROUNDING} * rank").select("vertex")
            ranks = save(old.join(anew, "vertex", "left_anti").union(anew), f"rounds/{k}")
        else:
            changed, ranks = anew.select("vertex"), save(anew, f"rounds/{k}")
    spark.createDataFrame([(len(done), folder)], LOG).write.mode("append").parquet(f"{state_dir}/log")
    return ranks
