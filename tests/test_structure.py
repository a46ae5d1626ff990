"""Graph structure against plain searches, on random graphs with a hub, loops and repeats."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from eventrank.operators import graph, incremental, origins, ranking, structure


def random_edges(seed: int, vertices: int = 40, edges: int = 70) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    ends = [str(k) for k in range(vertices)]
    found = [(rng.choice(ends), rng.choice(ends)) for _ in range(edges)]
    return found + found[:9] + [("3", "3"), *(("0", str(k)) for k in range(0, vertices, 3))]


def frame(spark, edges):
    return spark.createDataFrame(edges, "src string, dst string")


@pytest.fixture(scope="module", params=[1, 2])
def edges(request):
    return random_edges(request.param)


def neighbours(edges):
    out: dict[str, set[str]] = {}
    for a, b in edges:
        if a != b:
            out.setdefault(a, set()).add(b)
            out.setdefault(b, set()).add(a)
    return out


def reached(edges, start, steps=10**9, itself=False):
    ahead: dict[str, set[str]] = {}
    for a, b in edges:
        ahead.setdefault(a, set()).add(b)
    seen, new = set(), {start}
    while new and steps:
        new = {b for a in new for b in ahead.get(a, ())} - seen
        seen |= new
        steps -= 1
    return seen if itself else seen - {start}


def test_clustering(spark, edges):
    near = neighbours(edges)
    want = {}
    for v, own in near.items():
        triangles = sum(b in near[a] for a, b in combinations(own, 2))
        want[v] = (len(own), triangles, triangles / (len(own) * (len(own) - 1) / 2) if len(own) > 1 else None)
    assert {r.vertex: tuple(r)[1:] for r in structure.clustering(frame(spark, edges)).collect()} == want


def test_a_hub_meets_few_pairs_of_its_neighbours(spark):
    star = [("hub", f"v{k}") for k in range(300)] + [("v1", "v2"), ("v2", "v3"), ("v3", "v1")]
    found = {r.vertex: r for r in structure.clustering(frame(spark, star)).collect()}
    assert (found["hub"].degree, found["hub"].triangles, found["v1"].triangles) == (300, 3, 3)


def test_clustering_skips_missing_ends_loops_and_repeats(spark):
    odd = [(None, "a"), ("a", None), ("a", "a"), ("z", "z"), ("a", "b"), ("b", "a"), ("a", "b"), ("", "a"), ("b", "")]
    want = {("", 2, 1, 1.0), ("a", 2, 1, 1.0), ("b", 2, 1, 1.0)}
    assert {tuple(r) for r in structure.clustering(frame(spark, odd)).collect()} == want
    assert structure.clustering(frame(spark, odd[:4])).isEmpty()


@pytest.mark.parametrize("rows_per_salt", [1_000_000, 5])
def test_core_numbers(spark, edges, rows_per_salt):
    near, want, k = neighbours(edges), {}, 1
    while near:
        low = [v for v, own in near.items() if len(own) < k]
        for v in low:
            want[v] = k - 1
            for o in near.pop(v):
                near[o].discard(v) if o in near else None
        k += not low
    found = structure.core_numbers(frame(spark, edges), rows_per_salt=rows_per_salt).collect()
    assert {r.vertex: r.core for r in found} == want


def test_strong_parts(spark, edges):
    edges = edges + [("", "1"), ("7", "")]
    behind = {v: reached(edges, v, itself=True) for e in edges for v in e}
    want = {}
    for v in behind:
        part = {o for o in behind[v] if v in behind[o]} | {v}
        want[v] = (min(part), len(part), any(o in behind[o] and (v == o or v in behind[o]) for o in behind))
    found = structure.strong_parts(frame(spark, edges)).collect()
    assert len(found) == len(want) and {r.vertex: (r.part, r["size"], r.lasting) for r in found} == want


def test_strong_parts_without_a_cycle(spark):
    found = structure.strong_parts(frame(spark, [("a", "b"), ("b", "c")])).collect()
    assert {tuple(r) for r in found} == {(v, v, 1, False) for v in "abc"}


def test_reach_with_a_hub(spark):
    edges = random_edges(5, 3000, 4000) + [("0", str(k)) for k in range(1, 3000, 2)]
    found = {r.vertex: r.reach for r in structure.reach(frame(spark, edges), 3, rows_per_salt=400).collect()}
    errors = []
    for v in found:
        exact = len(reached(edges, v, 3))
        errors.append(0 if abs(found[v] - exact) <= 1 else abs(found[v] - exact) / exact)
    assert len(found) == len({v for e in edges for v in e})
    assert max(errors) < 0.2 and sorted(errors)[len(errors) * 9 // 10] < 0.08


def test_influence_by_origin(spark, edges):
    weights = graph.edge_weights(graph.drop_self_loops(frame(spark, edges)))
    rows = weights.collect()
    total: dict[str, int] = {}
    for r in rows:
        total[r.src] = total.get(r.src, 0) + r.weight
    want = {}
    for origin in total:
        score, state = {}, {origin: 0.15}
        for _ in range(200):
            for v, p in state.items():
                score[v] = score.get(v, 0) + p
            new: dict[str, float] = {}
            for r in rows:
                if r.src in state:
                    new[r.dst] = new.get(r.dst, 0) + 0.85 * state[r.src] * r.weight / total[r.src]
            state = new
        want |= {(origin, v): p for v, p in score.items()}
    found = {(r.origin, r.actor): r.score for r in origins.influence_by_origin(weights).collect()}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - want[k]) <= 0.0005 for k in want)
    chosen = origins.influence_by_origin(weights, spark.createDataFrame([("0",), ("nobody",)], "origin string"))
    assert {(r.origin, r.actor) for r in chosen.collect()} == {k for k in want if k[0] == "0"}


def test_deliveries_give_the_ranks_of_one_run(spark, edges, scratch):
    parts = [edges[:50], edges[50:] + [("new", "0")], edges[10:40]]
    for k, part in enumerate(parts):
        found = {r.vertex: r.rank for r in incremental.add_delivery(frame(spark, part), scratch, 4).collect()}
        whole = graph.edge_weights(frame(spark, [e for p in parts[: k + 1] for e in p]), distinct=True)
        assert found == pytest.approx({r.vertex: r.rank for r in ranking.pagerank(whole, 4).collect()}, rel=1e-9)
    # The third delivery only repeats edges, so nothing was saved for it.
    assert spark.read.parquet(f"{scratch}/log").count() == 2


def test_a_local_delivery_leaves_other_ranks_alone(spark, scratch, monkeypatch):
    computed = []
    ring = lambda name, n: [(f"{name}{k}", f"{name}{(k + 1) % n}") for k in range(n)]
    incremental.add_delivery(frame(spark, ring("a", 60) + ring("b", 9)), scratch, 3)
    count = incremental.checkpoint
    monkeypatch.setattr(incremental, "checkpoint", lambda df: computed.append(df.count()) or count(df))
    incremental.add_delivery(frame(spark, [("b0", "b5")]), scratch, 3)
    assert computed and max(computed) < 9
