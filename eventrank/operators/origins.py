"""Influence as seen from single origins, directly or through others.

A walk starts at an origin and goes on with probability 0.85 along an edge, chosen
by weight. An actor's score is the chance that the walk ends there. Long walks are
joined from two halves, so a few joins cover walks of any length that matters.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrank.operators.graph import transition_table
from eventrank.operators.ranking import DAMPING
from eventrank.session import checkpoint

# Walks of 48 steps or more hold 0.85 ** 48 = 0.0004 of all chances.
DOUBLINGS = 4


def _followed(walks: DataFrame, further: DataFrame, *, and_themselves: bool = False) -> DataFrame:
    """Chances of where walks end that go on with others, and of their own ends too if asked.

    Both tables have one row per start: its place ``a`` and the chances of all ends as a vector.
    """
    ends = walks.select("a", F.posexplode(vector_to_array("chances")).alias("x", "chance")).where("chance > 0")
    weighted = ends.join(further.withColumnRenamed("a", "x"), "x").select("a", "chance", "chances")
    if and_themselves:
        weighted = weighted.unionByName(walks.withColumn("chance", F.lit(1.0)))
    return checkpoint(weighted.groupBy("a").agg(Summarizer.sum(F.col("chances"), F.col("chance")).alias("chances")))


def influence_by_origin(weights: DataFrame, origins: DataFrame | None = None, damping: float = DAMPING) -> DataFrame:
    """``(origin, actor, score)`` for the origins in column ``origin``, by default all with an outgoing edge.

    Each score lies at most 0.0005 below the exact one. Actors that an origin cannot
    reach have no row. What actors without outgoing edges would pass on is lost. The
    result has a row for each two actors, and a row on the way a number for each
    actor, which suits graphs of codes, not of millions of vertices.
    """
    steps = checkpoint(transition_table(weights))
    actors = steps.select(F.explode(F.array("src", "dst")).alias("actor")).distinct()
    actors = checkpoint(actors.select("actor", (F.row_number().over(Window.orderBy("actor")) - 1).alias("place")))
    n = actors.count()
    place = lambda end, name: actors.select(F.col("actor").alias(end), F.col("place").alias(name))
    vector = lambda value: array_to_vector(F.transform(F.sequence(F.lit(0), F.lit(max(n - 1, 0))), value))
    chances = F.map_from_entries(F.collect_list(F.struct("b", F.lit(damping) * F.col("share"))))
    steps = steps.join(place("src", "a"), "src").join(place("dst", "b"), "dst").groupBy("a").agg(chances.alias("to"))
    steps = checkpoint(steps.select("a", vector(lambda k: F.coalesce(F.try_element_at("to", k), F.lit(0.0))).alias("chances")))
    starts = steps.select("a")
    if origins is not None:
        chosen = origins.select(F.col("origin").alias("actor")).distinct()
        starts = starts.join(actors.join(chosen, "actor").select(F.col("place").alias("a")), "a")
    # ``covered`` sums all walks that are shorter than those in ``steps``.
    covered = starts.select("a", vector(lambda k: (k == F.col("a")).cast("double")).alias("chances"))
    for _ in range(DOUBLINGS):
        covered = _followed(covered, steps, and_themselves=True)
        steps = _followed(steps, steps)
    # From 16 steps to 32 and 48: what 16 steps cover, and that again behind 16 and behind 32 steps.
    behind = _followed(covered, steps)
    every = covered.union(behind).union(_followed(behind, steps))
    ends = every.select("a", F.posexplode(vector_to_array("chances")).alias("b", "chance")).where("chance > 0")
    scores = ends.groupBy("a", "b").agg((F.lit(round(1 - damping, 15)) * F.sum("chance")).alias("score"))
    named = scores.join(place("origin", "a"), "a").join(place("actor_", "b"), "b")
    return named.select("origin", F.col("actor_").alias("actor"), "score")
