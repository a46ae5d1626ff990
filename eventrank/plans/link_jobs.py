"""Jobs on the structure and the deliveries of link graphs.

Like the rankings in :mod:`eventrank.plans.edge_jobs`, they read whitespace-separated
edge lines and write lines with fewer than two pieces to the ``quarantine`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.operators import graph, incremental, ranking, structure
from eventrank.plans import sinks
from eventrank.plans.edge_jobs import HUB_LINKS, LINKS, read_edge_list
from eventrank.session import checkpoint, fresh_dir
from eventrank.sources.edges import read_edge_list as parse_edge_lines
from eventrank.sources.lines import read_line_files


def link_clustering(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """How closely each vertex's neighbours are linked among themselves."""
    return structure.clustering(graph.drop_blank_endpoints(read_edge_list(spark, folder, quarantine)))


def link_core_numbers(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """How deep each vertex sits among well-connected others."""
    return structure.core_numbers(graph.drop_blank_endpoints(read_edge_list(spark, folder, quarantine)))


def strong_link_parts(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """The parts whose vertices all reach each other, and the vertices that never lose their rank."""
    return structure.strong_parts(read_edge_list(spark, folder, quarantine))


def reach_within_steps(spark: SparkSession, folder: str, steps: int = 3, quarantine: str | None = None) -> DataFrame:
    """About how many others each vertex reaches within a few steps, where a hub opens the way to most."""
    edges = read_edge_list(spark, folder, quarantine, table=HUB_LINKS)
    return structure.reach(graph.drop_blank_endpoints(edges), steps)


def publish_link_ranks(
    spark: SparkSession,
    path_pattern: str,
    iterations: int = 10,
    output: str | None = None,
    files: int = 8,
    quarantine: str | None = None,
) -> DataFrame:
    """Rank the edge lists in the text files that match a pattern and publish the ranks as text files.

    Writes ``vertex<TAB>rank`` lines in full precision to about ``files`` files, in
    ascending order of rank within each file and from file to file. Returns the
    written lines as ``(part, vertex, rank)``, ``part`` being the file's position by
    name. Fails if the output path exists.
    """
    parsed = parse_edge_lines(read_line_files(spark, path_pattern))
    edges = sinks.accepted_rows(parsed, quarantine)
    ranks = checkpoint(ranking.pagerank(graph.edge_weights(edges, distinct=True), iterations))
    path = output or fresh_dir(spark, "published-ranks")
    # A fixed number of range partitions is never merged, and their order is that of the file names.
    dealt = ranks.repartitionByRange(max(files, 2), "rank", "vertex").sortWithinPartitions("rank", "vertex")
    dealt.select(F.concat_ws("\t", "vertex", F.col("rank").cast("string"))).write.mode("errorifexists").text(path)
    return read_published_ranks(spark, path)


def read_published_ranks(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder of published ranks as ``(part, vertex, rank)``."""
    lines = spark.read.text(path, lineSep="\n").select(F.col("_metadata.file_name").alias("file"), "value")
    # There are as many rows here as files.
    parts = lines.select("file").distinct().withColumn("part", F.row_number().over(Window.orderBy("file")))
    rank = F.substring_index("value", "\t", -1)
    vertex = F.expr("left(value, length(value) - length(substring_index(value, '\t', -1)) - 1)")
    return lines.join(parts, "file").select("part", vertex.alias("vertex"), rank.cast("double").alias("rank"))


def update_link_ranks(
    spark: SparkSession,
    folder: str,
    iterations: int = 10,
    state: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Bring the ranks of an edge list up to date with its last file: ``(vertex, rank_before, rank)``.

    ``state`` keeps every round's ranks for this delivery and the next. Where it is
    empty, the earlier files are ranked first.
    """
    edges = checkpoint(read_edge_list(spark, folder, quarantine))
    state = state or fresh_dir(spark, "rank-state")
    last = edges.agg(F.max("file_name")).first()[0]
    before = incremental.saved_ranks(spark, state, iterations)
    if before is None:
        before = incremental.add_delivery(edges.where(F.col("file_name") < last), state, iterations)
    now = incremental.add_delivery(edges.where(F.col("file_name") == last), state, iterations)
    return before.withColumnRenamed("rank", "rank_before").join(now, "vertex", "full_outer")
