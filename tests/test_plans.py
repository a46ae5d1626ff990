"""Physical plans: pruned scans, no Python in the hot path, one shuffle per round."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from eventrank.operators import graph, placed, quality, ranking, stats, structure
from eventrank.plans import edge_jobs, event_jobs, reports
from eventrank.session import session_conf
from eventrank.sources import daily


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_pair_summary_reads_three_columns(spark, folder, capsys):
    events = spark.read.parquet(f"{folder}/event_records.parquet")
    text = plan_text(stats.pair_summary(events), capsys)
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"actor1_country", "actor2_country", "num_mentions"}
    assert "PushedFilters: [IsNotNull(actor1_country), Not(EqualTo(actor1_country,))]" in text


def test_flagship_has_no_python_evaluation(spark, folder, capsys):
    events = spark.read.parquet(f"{folder}/event_records.parquet")
    report = reports.influence_report(stats.pair_summary(events), materialize=False)
    text = plan_text(report, capsys)
    assert "event_records" in text
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_a_round_shuffles_only_partial_sums(spark, folder, capsys):
    events = spark.read.parquet(f"{folder}/event_records.parquet")
    g = ranking.prepare_graph(event_jobs.country_weights(events))
    state = None
    for _, state in ranking.iterate_ranks(g, 2):
        pass
    text = plan_text(ranking.advance(g, state), capsys)
    exchanges = re.findall(r"^\(\d+\) Exchange", text, re.M)
    assert len(exchanges) == 1
    assert "partial_sum" in text


def test_salted_round_leaves_the_edge_table_in_place(spark, capsys):
    edges = spark.createDataFrame(
        [("h", f"t{i}") for i in range(30)] + [(f"t{i}", "h") for i in range(30)], "src string, dst string"
    )
    g = ranking.prepare_graph(graph.edge_weights(edges), rows_per_salt=4)
    assert g.salted
    state = None
    for _, state in ranking.iterate_ranks(g, 1):
        pass
    text = plan_text(ranking.advance(g, state), capsys)
    # One exchange replicates the rank vector to the salted keys, one carries partial sums.
    assert len(re.findall(r"^\(\d+\) Exchange", text, re.M)) == 2


def test_day_filters_reach_the_scan(spark, folder, capsys):
    days = (dt.date(2016, 11, 1), dt.date(2016, 11, 2))
    merged = daily.union_daily_exports(spark.read.parquet(f"{folder}/export_lines.parquet"), [days])
    assert "GreaterThanOrEqual(file_name,20161101), LessThan(file_name,20161103)" in plan_text(merged, capsys)
    events = spark.read.parquet(f"{folder}/event_records.parquet").where(stats.exported_from_to(*days))
    assert "GreaterThanOrEqual(added_at,2016-11-01T00:00), LessThan(added_at,2016-11-03T00:00)" in plan_text(events, capsys)


def test_a_wide_source_is_spread_before_its_edges_move(spark, folder, capsys):
    edges = edge_jobs.read_edge_list(spark, folder, table=edge_jobs.HUB_LINKS)
    weights = graph.edge_weights(graph.drop_self_loops(edges))
    g = placed.place_edges(weights, weight="weight", partitions=8, rows_per_salt=20)
    hub = g.wide.orderBy("salts", ascending=False).first()
    assert hub.src == "500" and hub.salts > 2
    moved = re.findall(r"Arguments: (hashpartitioning\([^)]*\))", plan_text(placed.spread_edges(weights, g.wide, 8), capsys))
    names = [re.findall(r"[a-z]+(?=#)", m) for m in moved]
    assert sorted(names) == [["src", "dst"], ["src", "salt"]]
    # The hub's edges lie in several partitions.
    places = g.edges.where("src = '500'").selectExpr("spark_partition_id() p").distinct().count()
    assert places > 1


def test_pairs_of_neighbours_move_as_numbers(spark, capsys):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("c", "d")], "src string, dst string")
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        text = plan_text(structure.clustering(edges), capsys)
    moved = re.findall(r"\) Exchange\nInput \[3\]: \[(.*)\]\nArguments: hashpartitioning\(v#\w+, w#", text)
    # Spark marks columns of whole numbers with an L.
    assert len(moved) == 1 and all(re.fullmatch(r"[uvw]#\d+L", column) for column in moved[0].split(", "))


def test_unrepeated_lines_move_once(spark, folder, capsys):
    with session_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        text = plan_text(quality.repeated_lines(spark.read.parquet(f"{folder}/export_lines.parquet")), capsys)
    # Operators are listed from the scans upwards; lines are grouped by their text above the join.
    below = re.split(r"^\(\d+\) SortMergeJoin", text, flags=re.M)
    assert len(below) == 2
    moved = re.findall(r"\) Exchange\nInput \[\d\]: \[(.*)\]", below[0])
    assert sorted("line#" in columns for columns in moved) == [False, True]
