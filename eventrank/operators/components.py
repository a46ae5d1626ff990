"""Connected components of an undirected graph given as an edge table.

Edges are rewired towards the smallest vertex they can reach: in one step each
vertex hands its larger neighbours to its smallest one, in the next its smaller
neighbours. Stars remain after a number of rounds that grows with the logarithm
of the graph's size. All work is grouping and joining of edge rows; each
round's edges are checkpointed, so a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.session import checkpoint


def _fingerprint(edges: DataFrame) -> tuple:
    """Number of edges and an order-free sum of their hashes; equal when nothing changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """One row per vertex: vertex, component (its smallest vertex).

    Edges may repeat and point either way; those with a missing end are left
    out. A vertex whose only edge leads to itself is a component of its own.
    """
    known = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).where("u is not null and v is not null")
    vertices = known.select("u").union(known.select("v")).distinct()
    # From here on u > v.
    star = checkpoint(known.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    state = _fingerprint(star)
    while True:
        both = star.union(star.select("v", "u"))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        larger = both.join(smallest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        joined = larger.join(smallest, "u")
        smaller = joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).union(smallest.select("u", F.col("m").alias("v")))
        star = checkpoint(smaller.distinct())
        previous, state = state, _fingerprint(star)
        if state == previous:
            break
    return vertices.join(star, "u", "left").select(F.col("u").alias("vertex"), F.coalesce("v", "u").alias("component"))
