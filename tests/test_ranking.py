"""Ranking semantics on small hand-made graphs with exact expected values."""

from __future__ import annotations

import pytest

from eventrank.operators import graph, ranking

STAR = [("1", "2"), ("1", "3"), ("1", "4"), ("2", "1"), ("3", "1"), ("4", "1")]


def ranks_of(df) -> dict[str, float]:
    return {r.vertex: r.rank for r in df.collect()}


def weights(spark, edges, distinct=False):
    df = spark.createDataFrame(edges, "src string, dst string")
    return graph.edge_weights(df, distinct=distinct)


@pytest.mark.parametrize(
    "rounds,hub,leaf",
    [(0, 1.0, 1.0), (1, 2.7, 0.433333333333), (2, 1.255, 0.915),
     (10, 1.738007304119, 0.753997565294), (11, 2.072693791499, 0.642435402834), (-3, 1.0, 1.0)],
)
def test_star_graph_oscillates_without_normalisation(spark, rounds, hub, leaf):
    got = ranks_of(ranking.pagerank(weights(spark, STAR), rounds))
    assert got["1"] == pytest.approx(hub, abs=1e-9)
    for v in "234":
        assert got[v] == pytest.approx(leaf, abs=1e-9)


@pytest.mark.parametrize("rounds,ranked", [(0, "ABC"), (1, "BCD"), (2, "CD"), (3, "D"), (4, "")])
def test_chain_loses_vertices_that_receive_nothing(spark, rounds, ranked):
    got = ranks_of(ranking.pagerank(weights(spark, [("A", "B"), ("B", "C"), ("C", "D")]), rounds))
    assert sorted(got) == list(ranked)
    assert all(v == pytest.approx(1.0) for v in got.values())


F3 = [("A", "B")] * 3 + [("A", "C"), ("A", "A"), ("B", "A"), ("C", "A")]


def test_simple_graph_counts_duplicates_once_and_keeps_self_loops(spark):
    got = ranks_of(ranking.pagerank(weights(spark, F3, distinct=True), 10))
    assert got["A"] == pytest.approx(1.720934478411, abs=1e-9)
    assert got["B"] == pytest.approx(0.639532760794, abs=1e-9)
    assert got["C"] == pytest.approx(0.639532760794, abs=1e-9)


def test_weighted_graph_uses_repeats_as_weight(spark):
    edges = graph.drop_self_loops(spark.createDataFrame(F3, "src string, dst string"))
    w = graph.edge_weights(edges)
    one = ranks_of(ranking.pagerank(w, 1))
    assert one == pytest.approx({"A": 1.85, "B": 0.7875, "C": 0.3625})
    ten = ranks_of(ranking.pagerank(w, 10))
    assert ten["A"] == pytest.approx(1.369003652060, abs=1e-9)
    assert ten["B"] == pytest.approx(1.148247260955, abs=1e-9)
    assert ten["C"] == pytest.approx(0.482749086985, abs=1e-9)


def test_salted_plan_gives_the_same_ranks(spark):
    # A hub source with many targets is split over salt values.
    edges = [("h", f"t{i}") for i in range(40)] + [(f"t{i}", "h") for i in range(40)] + STAR
    w = weights(spark, edges)
    plain = ranks_of(ranking.pagerank(w, 7))
    graph_salted = ranking.prepare_graph(w, rows_per_salt=3)
    assert graph_salted.salted
    salted = None
    for _, salted in ranking.iterate_ranks(graph_salted, 7):
        pass
    got = ranks_of(salted)
    assert got.keys() == plain.keys()
    for k, v in plain.items():
        assert got[k] == pytest.approx(v, abs=1e-12)


def test_repeating_every_edge_k_times_changes_nothing(spark):
    base = ranks_of(ranking.pagerank(weights(spark, F3), 6))
    tripled = ranks_of(ranking.pagerank(weights(spark, F3 * 3), 6))
    assert tripled == pytest.approx(base)


def test_trace_and_vanished_vertices(spark):
    w = weights(spark, [("A", "B"), ("B", "C"), ("C", "D"), ("X", "Y"), ("Y", "X")])
    trace = ranking.pagerank_trace(w, 4)
    rows = {(r.iteration, r.vertex): (r.inflow, r.rank) for r in trace.collect()}
    assert rows[(0, "A")] == (None, 1.0)
    assert rows[(1, "B")] == pytest.approx((1.0, 1.0))
    assert (4, "D") not in rows and (3, "D") in rows
    gone = {r.actor: r.last_round for r in ranking.vanished_vertices(trace, 4).collect()}
    assert gone == {"A": 0, "B": 1, "C": 2}


def test_to_tolerance_stops_on_a_fixed_point(spark):
    w = weights(spark, [("A", "B"), ("B", "A")])
    rows = ranking.pagerank_to_tolerance(w).collect()
    assert {r.vertex for r in rows} == {"A", "B"}
    assert all(r.rounds == 1 and r.rank == pytest.approx(1.0) for r in rows)


def test_resume_after_a_stop_equals_an_uninterrupted_run(spark, scratch):
    w = weights(spark, STAR + [("2", "3"), ("4", "2")])
    full = ranks_of(ranking.pagerank(w, 9))
    state = f"{scratch}/state"
    assert ranking.resumable_pagerank(w, state, 9, stop_after=4) is None
    assert ranking.resumable_pagerank(w, state, 9, stop_after=6) is None
    resumed = ranks_of(ranking.resumable_pagerank(w, state, 9))
    assert resumed == pytest.approx(full)
    rounds = sorted(r["round"] for r in spark.read.parquet(f"{state}/progress").collect())
    assert rounds == list(range(10))


def test_one_round_from_a_saved_state(spark):
    w = weights(spark, STAR)
    g = ranking.prepare_graph(w)
    state = spark.createDataFrame([("1", 2.7), ("2", 0.433333333333333)], "vertex string, rank double")
    got = ranks_of(ranking.advance(g, state))
    # Only 1 and 2 send: 1 sends 2.7/3 to each leaf, 2 sends 0.4333 to 1.
    assert got["1"] == pytest.approx(0.15 + 0.85 * 0.433333333333333)
    assert got["3"] == pytest.approx(0.15 + 0.85 * 0.9)
