"""The shape of a link graph: clustering, cores, mutual reachability and reach.

Each measure takes edges ``(src, dst)`` with string ends and returns one row per
vertex. Vertices with very many links are common, so nothing gathers a vertex's
neighbours in one place: what arrives at a vertex is always reduced on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrank.operators.placed import PlacedEdges, place_edges
from eventrank.session import checkpoint

# 2 to this power counters per reach sketch; the relative error is about 1.04 / sqrt(counters).
SKETCH_LOG2 = 11


def neighbour_pairs(edges: DataFrame) -> DataFrame:
    """``(a, b)`` with ``a < b`` for each two different vertices that an edge joins, whatever its direction."""
    ends = edges.where("src != dst")
    return ends.select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").union(pairs.select("b", "a")).toDF("src", "dst")


def clustering(edges: DataFrame) -> DataFrame:
    """``(vertex, degree, triangles, clustering)``: how many of a vertex's neighbours are neighbours.

    Every pair points from the vertex with fewer neighbours to the one with more.
    Then no vertex has more than the square root of twice the number of pairs
    ahead of it, so a hub meets few of its neighbours' pairs, and each triangle is
    found once, at its vertex with the fewest. There are many more pairs of neighbours
    than edges, so vertices go by number there, whatever the length of their names.
    """
    pairs = checkpoint(neighbour_pairs(edges))
    degrees = _both_ways(pairs).groupBy(F.col("src").alias("vertex")).agg(F.count(F.lit(1)).alias("degree"))
    # Sorted first, so that a vertex with fewer neighbours has the lower number.
    numbered = checkpoint(degrees.orderBy("degree", "vertex").withColumn("number", F.monotonically_increasing_id()))
    of = lambda end: numbered.select(F.col("vertex").alias(end), F.col("number").alias(f"{end}_number"))
    ordered = pairs.join(of("a"), "a").join(of("b"), "b")
    ahead = checkpoint(ordered.select(F.least("a_number", "b_number").alias("u"), F.greatest("a_number", "b_number").alias("v")))
    wedges = ahead.alias("x").join(ahead.alias("y"), F.col("x.u") == F.col("y.u")).where("x.v < y.v")
    wedges = wedges.select("x.u", "x.v", F.col("y.v").alias("w"))
    closed = wedges.join(ahead.select(F.col("u").alias("v"), F.col("v").alias("w")), ["v", "w"])
    triangles = closed.select(F.explode(F.array("u", "v", "w")).alias("number")).groupBy("number").agg(F.count(F.lit(1)).alias("triangles"))
    possible = F.col("degree") * (F.col("degree") - 1) / 2
    found = numbered.join(triangles, "number", "left").fillna(0, ["triangles"]).drop("number")
    return found.withColumn("clustering", F.when(F.col("degree") > 1, F.col("triangles") / possible))


def core_numbers(edges: DataFrame, **plan_options) -> DataFrame:
    """``(vertex, core)``: the largest k with a set around the vertex in which all have k neighbours.

    Every vertex starts with its number of neighbours and then takes, again and
    again, the largest k such that k of its neighbours stand at k or more. These
    numbers only fall, and they come to rest at the core numbers. Only how many
    neighbours stand at each number reaches a vertex, so a hub costs few rows.
    """
    placed = place_edges(_both_ways(neighbour_pairs(edges)), **plan_options)
    cores = placed.sources.select("src", F.col("targets").alias("core"))
    high = Window.partitionBy("dst").orderBy(F.col("core").desc()).rangeBetween(Window.unboundedPreceding, 0)
    while True:
        told = placed.with_values(cores).groupBy("dst", "core").agg(F.count(F.lit(1)).alias("n"))
        # Of the n neighbours at a number or above it, as many as stand there support that number.
        supported = told.withColumn("support", F.least("core", F.sum("n").over(high)))
        lowered = supported.groupBy(F.col("dst").alias("src")).agg(F.max("support").alias("core"))
        following = checkpoint(lowered, keep_partitioning=True)
        before = cores.withColumnRenamed("core", "before")
        settled = following.join(before, "src").where("core != before").isEmpty()
        cores = following
        if settled:
            return cores.select(F.col("src").alias("vertex"), F.col("core").cast("long").alias("core"))


def reach(edges: DataFrame, steps: int = 3, **plan_options) -> DataFrame:
    """``(vertex, reach)``: about how many other vertices a path of at most ``steps`` edges leads to.

    Each vertex holds a distinct-count sketch of what it reaches, of fixed size,
    and in each step takes in those of its targets. Small numbers are exact.
    """
    edges = checkpoint(edges.select("src", "dst").where("src != dst").distinct())
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    own = checkpoint(vertices.groupBy("vertex").agg(F.hll_sketch_agg("vertex", F.lit(SKETCH_LOG2)).alias("sketch")))
    # Sketches travel against the edges: from each target to all that lead to it.
    placed = place_edges(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")), **plan_options)
    known = own
    for _ in range(steps):
        told = placed.with_values(known.withColumnRenamed("vertex", "src")).select(F.col("dst").alias("vertex"), "sketch")
        known = checkpoint(told.union(own).groupBy("vertex").agg(F.hll_union_agg("sketch").alias("sketch")), keep_partitioning=True)
    # A vertex itself is always in its sketch.
    return known.select("vertex", F.greatest(F.hll_sketch_estimate("sketch") - 1, F.lit(0)).cast("long").alias("reach"))


def _grow(placed: PlacedEdges, members: DataFrame) -> DataFrame:
    """All vertices that edges lead to from ``members``, over any number of steps, and these themselves."""
    found = new = checkpoint(members)
    while not new.isEmpty():
        next_ones = placed.with_values(new.withColumnRenamed("vertex", "src")).select(F.col("dst").alias("vertex")).distinct()
        new = checkpoint(next_ones.join(found, "vertex", "left_anti"))
        found = checkpoint(found.union(new))
    return found


def _trimmed(edges: DataFrame) -> DataFrame:
    """Edges left when those that begin where nothing arrives, or end where nothing goes on, fall away again and again."""
    edges = checkpoint(edges)
    n = edges.count()
    while n:
        entered, left = edges.select(F.col("dst").alias("src")).distinct(), edges.select(F.col("src").alias("dst")).distinct()
        edges = checkpoint(edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"))
        n, before = edges.count(), n
        if n == before:
            break
    return edges


def _lowest_origins(edges: DataFrame, **plan_options) -> DataFrame:
    """``(vertex, color)``: the smallest vertex from which edges lead to each vertex."""
    placed = place_edges(edges, **plan_options)
    colors = checkpoint(edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct().withColumn("color", F.col("vertex")))
    while True:
        told = placed.with_values(colors.withColumnRenamed("vertex", "src")).select(F.col("dst").alias("vertex"), "color")
        lower = checkpoint(colors.union(told).groupBy("vertex").agg(F.min("color").alias("color"), F.max("color").alias("highest")), keep_partitioning=True)
        before, colors = colors.withColumnRenamed("color", "before"), lower.select("vertex", "color")
        if colors.join(before, "vertex").where("color != before").isEmpty():
            return colors


def strong_parts(edges: DataFrame, **plan_options) -> DataFrame:
    """``(vertex, part, size, lasting)``: the vertices that reach each other, named by the smallest.

    ``lasting`` tells whether a vertex lies on a cycle or behind one. Such vertices
    alone keep a rank however many rounds run.

    Vertices that lie on no cycle fall away first. Each other one takes the name of
    the smallest vertex that leads to it. The part of such a vertex is what leads
    back to it among those that took its name. Found parts are removed, as are edges
    between names, which no part crosses, and the rest is searched again.
    """
    edges = checkpoint(edges.select("src", "dst").distinct())
    vertices = edges.select(F.explode(F.array("src", "dst")).alias("vertex")).distinct()
    rest = _trimmed(edges.where("src != dst"))
    parts = None
    while not rest.isEmpty():
        colors = checkpoint(_lowest_origins(rest, **plan_options))
        named = lambda end: colors.select(F.col("vertex").alias(end), F.col("color").alias(f"{end}_color"))
        inner = checkpoint(rest.join(named("src"), "src").join(named("dst"), "dst").where("src_color = dst_color").select("src", "dst"))
        backwards = place_edges(inner.select(F.col("dst").alias("src"), F.col("src").alias("dst")), **plan_options)
        members = _grow(backwards, colors.where("vertex = color").select("vertex"))
        found = checkpoint(members.join(colors, "vertex").select("vertex", F.col("color").alias("part")))
        parts = found if parts is None else parts.union(found)
        gone = lambda end: found.select(F.col("vertex").alias(end))
        rest = _trimmed(inner.join(gone("src"), "src", "left_anti").join(gone("dst"), "dst", "left_anti").select("src", "dst"))
    if parts is None:
        parts = vertices.limit(0).select("vertex", F.col("vertex").alias("part"))
    sized = checkpoint(vertices.join(parts, "vertex", "left").select("vertex", F.coalesce("part", "vertex").alias("part")))
    sizes = sized.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    sized = checkpoint(sized.join(sizes, "part").select("vertex", "part", "size"))
    cyclic = sized.where("size > 1").select("vertex").union(edges.where("src = dst").select("src")).distinct()
    lasting = _grow(place_edges(edges, **plan_options), cyclic).withColumn("lasting", F.lit(True))
    return sized.join(lasting, "vertex", "left").fillna(False, ["lasting"])
