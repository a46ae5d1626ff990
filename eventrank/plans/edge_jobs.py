"""Jobs over whitespace-separated edge lists (the tables ``link_lines`` and ``hub_link_lines``).

Lines split on runs of whitespace without trimming; the first two pieces
are source and target. Lines with fewer than two pieces are malformed and
written to the ``quarantine`` table by default (``on_malformed="fail"`` stops
the job instead).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.operators import graph, ranking
from eventrank.operators.components import connected_components
from eventrank.plans import sinks
from eventrank.session import checkpoint, fresh_dir
from eventrank.sources.edges import read_edge_list as parse_edge_lines
from eventrank.sources.tables import read_table

LINKS = "link_lines"
HUB_LINKS = "hub_link_lines"


def _edges(
    spark: SparkSession,
    folder: str,
    on_malformed: str = "quarantine",
    quarantine: str | None = None,
    table: str = LINKS,
) -> DataFrame:
    parsed = parse_edge_lines(read_table(spark, folder, table), on_malformed=on_malformed)
    return sinks.accepted_rows(parsed, quarantine, on_malformed)


def read_edge_list(spark: SparkSession, folder: str, quarantine: str | None = None, table: str = LINKS) -> DataFrame:
    """``(file_name, line_no, src, dst)`` for every line with two or more pieces."""
    return _edges(spark, folder, quarantine=quarantine, table=table)


def distinct_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct edge once, self-loops kept."""
    return graph.distinct_edges(_edges(spark, folder))


def adjacency_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each source's targets, repeats kept, as one sorted list."""
    return graph.adjacency_lists(_edges(spark, folder))


def graph_profile(spark: SparkSession, folder: str) -> DataFrame:
    """One-row profile: lines, malformed lines, edges, distinct edges, loops, vertex roles."""
    parsed = parse_edge_lines(read_table(spark, folder, LINKS))
    every_line = parsed.rows.select("src", "dst").unionByName(
        parsed.rejected.select(
            F.lit(None).cast("string").alias("src"), F.lit(None).cast("string").alias("dst")
        )
    )
    return graph.edge_list_profile(every_line)


def pagerank_weighted(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Ranks with repeated edges as weight, self-loops and blank ends dropped."""
    edges = graph.drop_blank_endpoints(graph.drop_self_loops(_edges(spark, folder)))
    return ranking.pagerank(graph.edge_weights(edges), iterations)


def hub_edge_ranking(
    spark: SparkSession, folder: str, iterations: int = 10, quarantine: str | None = None
) -> DataFrame:
    """The weighted ranking of an edge list in which one source sends a third of all edges."""
    edges = _edges(spark, folder, quarantine=quarantine, table=HUB_LINKS)
    edges = graph.drop_blank_endpoints(graph.drop_self_loops(edges))
    return ranking.pagerank(graph.edge_weights(edges), iterations)


def link_components(spark: SparkSession, folder: str) -> DataFrame:
    """The connected part each vertex belongs to, named by its smallest vertex, and that part's size."""
    edges = graph.drop_blank_endpoints(_edges(spark, folder))
    members = checkpoint(connected_components(edges))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select("vertex", "component", "size")


def edge_list_ranking(
    spark: SparkSession,
    folder: str,
    iterations: int = 10,
    output: str | None = None,
    on_malformed: str = "quarantine",
    quarantine: str | None = None,
) -> DataFrame:
    """Ranks over the distinct edges (self-loops kept), printed as sentences.

    Writes ``<vertex> has rank: <rank>.`` lines to a text folder and returns
    ``(vertex, rank)``.
    """
    edges = _edges(spark, folder, on_malformed, quarantine)
    ranks = checkpoint(ranking.pagerank(graph.edge_weights(edges, distinct=True), iterations))
    sinks.write_report_lines(
        ranks,
        output or fresh_dir(spark, "edge-list-ranks"),
        "sentence",
        key="vertex",
        single_file=False,
    )
    return ranks
