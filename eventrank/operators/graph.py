"""The interaction graph: edges, weights, transitions and degree summaries.

Events become directed edges from the first actor to the second. Parallel
edges are collapsed to one weighted row per ordered pair as early as
possible, with map-side partial aggregation, so every later step touches one
row per distinct pair instead of one per event.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.functions.columns import is_present

ACTOR1 = "actor1_country"
ACTOR2 = "actor2_country"


def interaction_edges(
    events: DataFrame, src: str = ACTOR1, dst: str = ACTOR2, *, keep_self_loops: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """One ``(src, dst)`` row per event with both ends present.

    Null and ``''`` both mean missing; codes are compared exactly, so case
    and spaces matter. Self-loops are dropped unless ``keep_self_loops``. Columns
    named in ``keep`` stay beside the ends.
    """
    cond = is_present(src) & is_present(dst)
    if not keep_self_loops:
        cond = cond & (F.col(src) != F.col(dst))
    return events.where(cond).select(F.col(src).alias("src"), F.col(dst).alias("dst"), *keep)


def drop_self_loops(edges: DataFrame) -> DataFrame:
    """Drop edges whose two ends are equal."""
    return edges.where(F.col("src") != F.col("dst"))


def drop_blank_endpoints(edges: DataFrame) -> DataFrame:
    """Drop edges with a missing (null or empty) source or target."""
    return edges.where(is_present("src") & is_present("dst"))


def distinct_edges(edges: DataFrame) -> DataFrame:
    """One row per distinct ``(src, dst)``, compared exactly; self-loops kept."""
    return edges.select("src", "dst").distinct()


def edge_weights(edges: DataFrame, *, distinct: bool = False) -> DataFrame:
    """``(src, dst, weight)``: the number of parallel edges of each pair.

    With ``distinct`` every pair weighs 1, which is the simple graph.
    """
    counted = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))
    if distinct:
        return counted.select("src", "dst", F.lit(1).cast("bigint").alias("weight"))
    return counted


def out_degree(weights: DataFrame) -> DataFrame:
    """``(src, out_degree)``: each source's total outgoing weight ``W(src)``."""
    return weights.groupBy("src").agg(F.sum("weight").cast("bigint").alias("out_degree"))


def transition_table(weights: DataFrame) -> DataFrame:
    """``(src, dst, weight, share)`` with ``share = weight / W(src)``.

    The source totals are summed with partial aggregation, so a hot source costs
    one row per task; the join leaves their size to adaptive execution. Shares of
    each source sum to 1.
    """
    joined = weights.join(out_degree(weights), "src")
    return joined.select("src", "dst", "weight", (F.col("weight") / F.col("out_degree")).alias("share"))


def adjacency_lists(edges: DataFrame) -> DataFrame:
    """``(src, neighbors)``: every edge's target, repeats kept, sorted by bytes.

    Pairs are counted before grouping, so what reaches a source's group is
    one entry per distinct target with its multiplicity rather than one per
    edge; the list is expanded from those counts after sorting.
    """
    pairs = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    grouped = pairs.groupBy("src").agg(
        F.sort_array(F.collect_list(F.struct("dst", "n"))).alias("_targets")
    )
    return grouped.select(
        "src",
        F.flatten(
            F.transform("_targets", lambda t: F.array_repeat(t["dst"], t["n"].cast("int")))
        ).alias("neighbors"),
    )


def vertex_roles(weights: DataFrame) -> DataFrame:
    """``(vertex, sends, receives, in_weight, senders)`` for every vertex.

    Built from one union of the two edge ends and one aggregation, so the
    edge table is scanned once and shuffled once.
    """
    outgoing = weights.select(
        F.col("src").alias("vertex"),
        F.lit(1).alias("o"),
        F.lit(0).alias("i"),
        F.lit(0).cast("bigint").alias("w_in"),
        F.lit(None).cast("string").alias("sender"),
    )
    incoming = weights.select(
        F.col("dst").alias("vertex"),
        F.lit(0).alias("o"),
        F.lit(1).alias("i"),
        F.col("weight").cast("bigint").alias("w_in"),
        F.col("src").alias("sender"),
    )
    return (
        outgoing.unionByName(incoming)
        .groupBy("vertex")
        .agg(
            (F.max("o") == 1).alias("sends"),
            (F.max("i") == 1).alias("receives"),
            F.sum("w_in").alias("in_weight"),
            F.count("sender").alias("senders"),
        )
    )


def dead_ends(weights: DataFrame) -> DataFrame:
    """Vertices with incoming edges and no outgoing edge: their inflow is lost.

    Columns: ``actor, in_weight`` (incoming edges), ``senders`` (distinct sources).
    """
    roles = vertex_roles(weights)
    return roles.where(F.col("receives") & ~F.col("sends")).select(
        F.col("vertex").alias("actor"), "in_weight", "senders"
    )


def edge_list_profile(parsed_lines: DataFrame) -> DataFrame:
    """One-row profile of an edge list.

    ``parsed_lines`` has one row per input line with ``src`` and ``dst``
    (both null on a malformed line). Columns: ``line_count,
    malformed_lines, edge_rows, distinct_edges, self_loop_rows, vertices,
    pure_sources, dead_ends``; a self-loop makes its vertex both a sender
    and a receiver. Each part is an aggregate over the lines, the distinct
    edges or the vertices, and the parts are combined by a union of
    one-row results, never by a cross join.
    """
    is_edge = F.col("src").isNotNull()
    line_part = parsed_lines.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count(F.when(~is_edge, 1)).alias("malformed_lines"),
        F.count(F.when(is_edge, 1)).alias("edge_rows"),
        F.count(F.when(is_edge & (F.col("src") == F.col("dst")), 1)).alias("self_loop_rows"),
    )
    weights = edge_weights(parsed_lines.where(is_edge))
    edge_part = weights.agg(F.count(F.lit(1)).alias("distinct_edges"))
    roles = vertex_roles(weights)
    vertex_part = roles.agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count(F.when(F.col("sends") & ~F.col("receives"), 1)).alias("pure_sources"),
        F.count(F.when(F.col("receives") & ~F.col("sends"), 1)).alias("dead_ends"),
    )
    names = [
        "line_count", "malformed_lines", "edge_rows", "distinct_edges",
        "self_loop_rows", "vertices", "pure_sources", "dead_ends",
    ]

    def as_metrics(df: DataFrame) -> DataFrame:
        cols = df.columns
        return df.select(
            F.explode(
                F.array(*[F.struct(F.lit(c).alias("m"), F.col(c).cast("bigint").alias("v")) for c in cols])
            ).alias("kv")
        ).select("kv.m", "kv.v")

    metrics = as_metrics(line_part).unionByName(as_metrics(edge_part)).unionByName(
        as_metrics(vertex_part)
    )
    return metrics.agg(
        *[F.coalesce(F.max(F.when(F.col("m") == n, F.col("v"))), F.lit(0)).alias(n) for n in names]
    )
