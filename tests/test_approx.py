"""Approximate summaries stay within their stated bounds (checked by brute force)."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from eventrank.operators import approx
from eventrank.plans import event_jobs


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def events_sql(folder):
    return f"read_parquet('{folder}/event_records.parquet')"


def within(estimate, exact):
    return abs(estimate - exact) <= max(1, 0.05 * exact)


def test_distinct_partners(spark, folder):
    exact = dict(duckdb.sql(
        f"select actor1_country, count(distinct actor2_country) from {events_sql(folder)} "
        "where actor1_country <> '' and actor2_country <> '' group by 1").fetchall())
    got = {r.actor: r.partners for r in event_jobs.approx_distinct_partners(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[a], exact[a]) for a in exact)


def test_distinct_hosts(spark, folder):
    exact = dict(duckdb.sql(
        f"select actor1_country, count(distinct lower(regexp_extract(source_url, '://([^/]*)', 1))) "
        f"from {events_sql(folder)} where actor1_country <> '' and source_url like '%://%' group by 1"
    ).fetchall())
    got = {r.actor: r.hosts for r in event_jobs.approx_distinct_hosts(spark, folder).collect()}
    assert got.keys() == exact.keys()
    assert all(within(got[a], exact[a]) for a in exact)


def test_mention_quantiles_pick_values_near_the_exact_position(spark, folder):
    lists = dict(duckdb.sql(
        f"select actor1_country, list(num_mentions order by num_mentions) from {events_sql(folder)} "
        "where actor1_country <> '' and num_mentions is not null group by 1").fetchall())
    rows = event_jobs.approx_mention_quantiles(spark, folder).collect()
    assert {r.actor for r in rows} == lists.keys()
    for r in rows:
        values = lists[r.actor]
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            positions = [i + 1 for i, x in enumerate(values) if x == v]
            assert positions
            assert min(abs(p - math.ceil(q * n)) for p in positions) <= max(1, 0.01 * n)


def test_heavy_pairs_bounds(spark, folder):
    sql = (f"select actor1_country, actor2_country, count(*) from {events_sql(folder)} "
           "where actor1_country <> '' and actor2_country <> '' and actor1_country <> actor2_country "
           "group by 1, 2")
    w = {(a, b): c for a, b, c in duckdb.sql(sql).fetchall()}
    n = sum(w.values())
    got = {(r.src, r.dst): r.est_weight for r in event_jobs.approx_heavy_pairs(spark, folder).collect()}
    assert {p for p, c in w.items() if c >= 0.001 * n} <= got.keys()
    for p, est in got.items():
        assert w[p] >= (0.001 - 0.0002) * n
        assert w[p] <= est <= w[p] + 0.0002 * n


def test_heavy_pairs_with_a_tight_counter_budget(spark):
    # 1000 edges: a hot pair, a warm pair and many one-off pairs.
    edges = [("H", "X")] * 300 + [("W", "Y")] * 60 + [(f"s{i}", f"t{i}") for i in range(640)]
    df = spark.createDataFrame(edges, "src string, dst string").repartition(4)
    got = {(r.src, r.dst): r.est_weight for r in approx.heavy_pairs(df, phi=0.05, epsilon=0.01).collect()}
    assert set(got) == {("H", "X"), ("W", "Y")}
    assert 300 <= got[("H", "X")] <= 310 and 60 <= got[("W", "Y")] <= 70
