"""Edges that stay in place while values of their vertices change round by round.

Iterative graph jobs join the edge table with one value per source, combine what
arrives at each target, and start again. Here the edges are partitioned on their
source once and written to the checkpoint folder with that partitioning. What a
round computes per vertex comes out of its aggregation partitioned the same way,
so the join of the next round moves no edge.

A source with very many targets would fill one task. Sources are therefore counted
first, with partial sums that cost one row per task, and the edges of wide ones
are spread over several salt values before they are moved for the first time.
Their few values are repeated to match in each round.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.session import checkpoint

# Largest number of rows that is sent to every executor; these rows are well under 100 bytes.
DEFAULT_BROADCAST_ROWS = 2_000_000
# Targets per salt value of a wide source.
DEFAULT_ROWS_PER_SALT = 1_000_000


@dataclass(frozen=True)
class PlacedEdges:
    """Edges partitioned on their source, or on source and salt where some source is wide."""

    edges: DataFrame  # src, dst, further columns[, salt]
    sources: DataFrame  # src, targets, total; one row per source
    partitions: int
    wide: DataFrame | None  # src, salts; None when no source is split

    @property
    def salted(self) -> bool:
        return self.wide is not None

    def with_values(self, values: DataFrame) -> DataFrame:
        """Every edge whose source has a row in ``values``, which has a column ``src`` and one row per vertex."""
        keys = ["src"]
        if self.wide is not None:
            salts = F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - F.lit(1))
            repeated = values.join(self.wide, "src", "left").withColumn("salt", F.explode(salts)).drop("salts")
            keys = ["src", "salt"]
            values = repeated.repartition(self.partitions, *keys)
        return self.edges.join(values.hint("shuffle_hash"), keys)


def place_edges(
    edges: DataFrame,
    *,
    weight: str | None = None,
    partitions: int | None = None,
    rows_per_salt: int = DEFAULT_ROWS_PER_SALT,
    broadcast_rows: int | None = None,
) -> PlacedEdges:
    """Partition edges ``(src, dst, ...)`` for rounds of joins on their source.

    ``sources`` counts each source's edges and sums their ``weight``; with a weight,
    edges also get their ``share`` of their source's total. ``partitions``
    defaults to ``spark.sql.shuffle.partitions``, so that the aggregations of the
    rounds give the partitioning their next join needs.
    """
    parts = partitions or int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limit = DEFAULT_BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    edges = checkpoint(edges)
    total = F.sum(weight) if weight else F.count(F.lit(1))
    sources = edges.groupBy("src").agg(F.count(F.lit(1)).alias("targets"), total.alias("total"))
    wide = sources.where(F.col("targets") > rows_per_salt)
    wide = wide.select("src", F.ceil(F.col("targets") / F.lit(rows_per_salt)).cast("int").alias("salts"))
    n_wide = wide.count()
    if n_wide:
        # There are at most as many wide sources as edges divided by rows_per_salt.
        wide = F.broadcast(checkpoint(wide)) if n_wide <= limit else checkpoint(wide)
        placed = PlacedEdges(spread_edges(edges, wide, parts), sources, parts, wide)
    else:
        placed = PlacedEdges(edges.repartition(parts, "src"), sources, parts, None)
    if weight:
        # Divided once here, after the edges are spread, and not in every round.
        shared = placed.with_values(sources.select("src", "total"))
        placed = replace(placed, edges=shared.withColumn("share", F.col(weight) / F.col("total")).drop("total"))
    return replace(placed, edges=checkpoint(placed.edges, keep_partitioning=True))


def spread_edges(edges: DataFrame, wide: DataFrame, partitions: int) -> DataFrame:
    """Edges partitioned on source and salt, where ``wide`` gives the number of salts of wide sources."""
    salt = F.when(F.col("salts").isNull(), 0).otherwise(F.pmod(F.xxhash64("dst"), F.col("salts"))).cast("int")
    return edges.join(wide, "src", "left").withColumn("salt", salt).drop("salts").repartition(partitions, "src", "salt")
