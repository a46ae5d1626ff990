"""Reports joining actor ranks with actor statistics.

All reports start from a pair summary (see
:func:`eventrank.operators.stats.pair_summary`), which is checkpointed once:
the graph weights and the per-actor statistics both roll up from it, so the
raw events are scanned a single time per report. The ranks and statistics
are both at most one row per actor, and the join between them is left to
adaptive execution, which broadcasts whichever side it measures as small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventrank.operators.ranking import DAMPING, DEFAULT_ITERATIONS, pagerank
from eventrank.operators.stats import stats_from_pairs, weights_from_pairs
from eventrank.session import checkpoint


def order_by_rank(df: DataFrame, key: str = "actor") -> DataFrame:
    """Ascending rank (the most influential actor comes last), ties by key."""
    return df.orderBy(F.col("rank").asc(), F.col(key).asc())


def ranked_stats(
    pairs: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING,
    *,
    materialize: bool = True,
    **plan_options,
) -> DataFrame:
    """Ranks after ``iterations`` rounds joined with every per-actor statistic.

    Only actors that are ranked after the last round and appear as a first
    actor are kept. Columns: ``actor, rank, event_count, mention_rows,
    sum_mentions, total_mentions, avg_mentions``.
    """
    if materialize:
        pairs = checkpoint(pairs)
    ranks = pagerank(weights_from_pairs(pairs), iterations, damping, **plan_options)
    stats = stats_from_pairs(pairs)
    return ranks.select(F.col("vertex").alias("actor"), "rank").join(stats, "actor", "inner")


def influence_report(pairs: DataFrame, iterations: int = DEFAULT_ITERATIONS, **options) -> DataFrame:
    """``(actor, rank, avg_mentions)`` ordered by rank ascending, ties by actor."""
    report = ranked_stats(pairs, iterations, **options)
    return order_by_rank(report.select("actor", "rank", "avg_mentions"))


def activity_report(pairs: DataFrame, iterations: int = DEFAULT_ITERATIONS, **options) -> DataFrame:
    """``(actor, rank, event_count)`` ordered by rank ascending, ties by actor."""
    report = ranked_stats(pairs, iterations, **options)
    return order_by_rank(report.select("actor", "rank", "event_count"))


def full_report(pairs: DataFrame, iterations: int = DEFAULT_ITERATIONS, **options) -> DataFrame:
    """Rank with event count and summed, truncated-total and mean mentions."""
    report = ranked_stats(pairs, iterations, **options)
    return order_by_rank(
        report.select(
            "actor", "rank", "event_count", "sum_mentions", "total_mentions", "avg_mentions"
        )
    )


def first_row(report: DataFrame, key: str = "actor") -> DataFrame:
    """The single row with the smallest rank, ties to the smallest key.

    A distributed top-1: each task keeps its own best row before the merge.
    """
    return report.orderBy(F.col("rank").asc(), F.col(key).asc()).limit(1)


def top_ranked(report: DataFrame, k: int = 10, key: str = "actor") -> DataFrame:
    """The ``k`` highest ranks with their 1-based positions.

    The limit runs as a distributed top-k (each task keeps its best ``k``),
    so the numbering window only ever sees ``k`` rows.
    """
    order = [F.col("rank").desc(), F.col(key).asc()]
    top = report.select(key, "rank").orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("position"), key, "rank")
