"""PageRank over a weighted directed graph, one Spark job per round.

This is not textbook PageRank. With ``w(u, v)`` the weight of edge ``u -> v`` and ``W(u)`` its
sum over ``v``,

* round 0 gives 1.0 to each vertex with an outgoing edge;
* round k+1 ranks only the vertices receiving an edge from a vertex ranked in
  round k: ``r(v) = 0.15 + 0.85 * sum_u r_k(u) * w(u, v) / W(u)``;
* a vertex that receives nothing drops out, rank sent to a vertex without
  outgoing edges is lost, nothing is normalised, and ``n <= 0`` rounds
  return round 0.

Execution plan. The edge table ``(src, dst, weight)`` is partitioned on its
source once, each with its share of the source's weight (see
:mod:`eventrank.operators.placed`). Every round multiplies these shares by the
sources' ranks and sums the contributions per target with map-side partial
aggregation, so a hub target costs one row per task, not one per edge. The rank
vector comes out of that aggregation partitioned on the vertex, as the next
join needs it, so the edge table never moves; the only shuffle per round carries
the partial sums. The edges of a source with very many targets are spread over
several tasks before they are moved for the first time.

Each round's state is written to the session's reliable checkpoint folder,
which cuts the lineage and lets a lost executor be replaced without
recomputing earlier rounds.
"""

from __future__ import annotations

from typing import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from eventrank.operators.placed import PlacedEdges, place_edges
from eventrank.session import checkpoint

DAMPING = 0.85
DEFAULT_ITERATIONS = 10

STATE_SCHEMA = T.StructType(
    [
        T.StructField("vertex", T.StringType()),
        T.StructField("inflow", T.DoubleType()),
        T.StructField("rank", T.DoubleType()),
    ]
)


def prepare_graph(weights: DataFrame, **plan_options) -> PlacedEdges:
    """Place the edges ``(src, dst, weight)`` for the rounds; for the options see :func:`place_edges`."""
    return place_edges(weights.select("src", "dst", "weight"), weight="weight", **plan_options)


def initial_ranks(graph: PlacedEdges) -> DataFrame:
    """Round 0: rank 1.0 for every vertex with an outgoing edge; no inflow."""
    return graph.sources.select(
        F.col("src").alias("vertex"), F.lit(None).cast("double").alias("inflow"), F.lit(1.0).alias("rank")
    )


def advance(graph: PlacedEdges, ranks: DataFrame, damping: float = DAMPING) -> DataFrame:
    """One round: ``(vertex, rank)`` of round k to ``(vertex, inflow, rank)`` of k+1."""
    base = round(1.0 - damping, 15)
    inflow = (
        graph.with_values(ranks.select(F.col("vertex").alias("src"), "rank"))
        .select("dst", (F.col("rank") * F.col("share")).alias("c"))
        .groupBy("dst")
        .agg(F.sum("c").alias("inflow"))
    )
    return inflow.select(
        F.col("dst").alias("vertex"),
        "inflow",
        (F.col("inflow") * F.lit(damping) + F.lit(base)).alias("rank"),
    )


def iterate_ranks(
    graph: PlacedEdges,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING,
    *,
    start: DataFrame | None = None,
    first_round: int = 0,
    checkpoint_every: int = 1,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(round, state)`` for rounds ``first_round..iterations``.

    States have columns ``vertex, inflow, rank``. Each state is checkpointed
    (every ``checkpoint_every`` rounds and always the last one) before the
    next round is planned, so the Python loop only counts rounds and each
    round's plan stays one join and one aggregation deep.
    """
    if start is None:
        state = checkpoint(initial_ranks(graph), keep_partitioning=True)
    else:
        state = start
    yield first_round, state
    for k in range(first_round + 1, iterations + 1):
        state = advance(graph, state, damping)
        if (k - first_round) % max(checkpoint_every, 1) == 0 or k == iterations:
            state = checkpoint(state, keep_partitioning=True)
        yield k, state


def pagerank(
    weights: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING,
    **plan_options,
) -> DataFrame:
    """``(vertex, rank)`` after ``iterations`` rounds over ``(src, dst, weight)``."""
    graph = prepare_graph(weights, **plan_options)
    state = None
    for _, state in iterate_ranks(graph, iterations, damping):
        pass
    return state.select("vertex", "rank")


def pagerank_trace(
    weights: DataFrame,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING,
    **plan_options,
) -> DataFrame:
    """Every round's state: ``(iteration, vertex, inflow, rank)``, rounds 0 to n.

    ``inflow`` is null at round 0. The rounds are checkpointed states, so
    the union reads them back instead of recomputing the iteration.
    """
    graph = prepare_graph(weights, **plan_options)
    states = [
        state.select(F.lit(k).cast("int").alias("iteration"), "vertex", "inflow", "rank")
        for k, state in iterate_ranks(graph, iterations, damping)
    ]
    out = states[0]
    for s in states[1:]:
        out = out.unionByName(s)
    return out


def vanished_vertices(trace: DataFrame, iterations: int) -> DataFrame:
    """Vertices ranked in round 0 but not after the last round.

    Columns: ``actor, last_round`` (the last round in which it held a rank).
    """
    last = max(iterations, 0)
    per_vertex = trace.groupBy("vertex").agg(
        F.max(F.when(F.col("iteration") == 0, F.lit(True))).alias("at_start"),
        F.max("iteration").alias("last_round"),
    )
    return per_vertex.where(F.col("at_start") & (F.col("last_round") < last)).select(
        F.col("vertex").alias("actor"), F.col("last_round").cast("int").alias("last_round")
    )


def _round_changes(states: dict[int, DataFrame], rounds: list[int]) -> dict[int, tuple[bool, float]]:
    """For each round k, whether it ranks the same vertices as round k-1 and
    the largest rank change, computed for all given rounds in one job."""
    parts = []
    for k in rounds:
        a = states[k - 1].select("vertex", F.col("rank").alias("a"))
        b = states[k].select("vertex", F.col("rank").alias("b"))
        parts.append(
            a.join(b, "vertex", "full_outer").agg(
                F.lit(k).alias("k"),
                F.count(F.when(F.col("a").isNull() | F.col("b").isNull(), 1)).alias("diff"),
                F.max(F.abs(F.col("a") - F.col("b"))).alias("delta"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return {
        r.k: (r.diff == 0, float(r.delta) if r.delta is not None else 0.0) for r in out.collect()
    }


def pagerank_to_tolerance(
    weights: DataFrame,
    *,
    tolerance: float = 1e-9,
    max_rounds: int = 100,
    damping: float = DAMPING,
    check_every: int = 5,
    **plan_options,
) -> DataFrame:
    """Iterate until the ranked set is unchanged and no rank moves more than
    ``tolerance``, or until ``max_rounds``.

    Columns: ``vertex, rank, rounds`` where ``rounds`` is the first round
    meeting the rule (or the cap). Every round is checkpointed; the
    comparisons of ``check_every`` consecutive rounds run together in one
    small job, and the result is the checkpointed state of the first round
    that met the rule, so checking in blocks never changes the answer.
    """
    graph = prepare_graph(weights, **plan_options)
    states: dict[int, DataFrame] = {}
    pending: list[int] = []
    reached = None
    for k, state in iterate_ranks(graph, max_rounds, damping):
        states[k] = state
        if k >= 1:
            pending.append(k)
        if pending and (len(pending) >= max(check_every, 1) or k == max_rounds):
            changes = _round_changes(states, pending)
            met = [r for r in pending if changes[r][0] and changes[r][1] <= tolerance]
            pending = []
            if met:
                reached = min(met)
                break
    if reached is None:
        reached = max(states)
    return states[reached].select("vertex", "rank", F.lit(reached).cast("int").alias("rounds"))


def _last_saved_round(spark, progress_dir: str) -> int | None:
    try:
        row = spark.read.parquet(progress_dir).agg(F.max("round").alias("r")).first()
    except AnalysisException:
        return None
    return None if row is None or row.r is None else int(row.r)


def resumable_pagerank(
    weights: DataFrame,
    state_dir: str,
    iterations: int = DEFAULT_ITERATIONS,
    damping: float = DAMPING,
    *,
    stop_after: int | None = None,
    **plan_options,
) -> DataFrame | None:
    """PageRank that saves every round and restarts from the last saved one.

    Round k's state is written to ``<state_dir>/rounds/round=k`` and, once
    that write has committed, ``k`` is appended to ``<state_dir>/progress``.
    A restart reads the largest committed round and continues from its
    saved state, so no round is ever applied twice; a round whose write was
    cut short is recomputed from its predecessor and overwritten.

    ``stop_after`` ends the run after that round has been saved and returns
    None, as an interrupted job would. Otherwise returns ``(vertex, rank)``
    after ``iterations`` rounds.
    """
    spark = weights.sparkSession
    graph = prepare_graph(weights, **plan_options)
    rounds_dir = f"{state_dir.rstrip('/')}/rounds"
    progress_dir = f"{state_dir.rstrip('/')}/progress"

    def save(k: int, state: DataFrame) -> DataFrame:
        path = f"{rounds_dir}/round={k}"
        state.select("vertex", "inflow", "rank").write.mode("overwrite").parquet(path)
        spark.createDataFrame([(k,)], "round INT").write.mode("append").parquet(progress_dir)
        return spark.read.schema(STATE_SCHEMA).parquet(path)

    last = _last_saved_round(spark, progress_dir)
    if last is None:
        last = 0
        state = save(0, initial_ranks(graph))
    else:
        last = min(last, max(0, iterations))
        state = spark.read.schema(STATE_SCHEMA).parquet(f"{rounds_dir}/round={last}")
    if stop_after is not None and last >= stop_after:
        return None
    for k in range(last + 1, iterations + 1):
        state = save(k, advance(graph, state, damping))
        if stop_after is not None and k >= stop_after and k < iterations:
            return None
    return state.select("vertex", "rank")
