"""Jobs on small tables made up for these tests, against rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from eventrank.operators import quality
from eventrank.plans import edge_jobs, event_jobs, export_jobs

EVENT = (
    "global_event_id long, event_day date, added_at timestamp_ntz, actor1_country string, actor2_country string, "
    "action_country string, quad_class int, goldstein double, avg_tone double, num_mentions int"
)


def day(month: int, number: int) -> dt.date:
    return dt.date(2016, month, number)


def event(key, happened, exported, actor1, actor2, action="USA", quad=1, score=0.0, tone=0.0, mentions=1) -> tuple:
    added = dt.datetime.combine(exported, dt.time(12))
    return (key, happened, added, actor1, actor2, action, quad, score, tone, mentions)


def rows(result) -> set[tuple]:
    """The rows of a result, none of which may come twice."""
    found = [tuple(r) for r in result.collect()]
    assert len(set(found)) == len(found)
    return set(found)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    delivered_twice = event(1, day(10, 1), day(10, 1), "USA", "GBR", "USA", 1, 2.0, 1.0, 3)
    events = [
        delivered_twice,
        delivered_twice,
        event(2, day(9, 28), day(10, 1), "USA", "GBR", "", 4, -4.0, 0.0, None),
        event(3, day(10, 1), day(10, 2), "GBR", "FRA", "usa", 3, -1.0, 2.0, 5),
        event(4, day(10, 2), day(10, 2), None, "FRA", "XXX"),
        event(5, day(10, 2), day(10, 2), "USA", "USA", None, mentions=7),
    ]
    links = ["1 2", "1\t2", "2  3", "4 4", "5", "", " 6 7", "8 9 extra"]
    exports = {"a.CSV": ["x\ty", "x\ty", ""], "b.csv": ["id,Actor1CountryCode", "x\ty", "\r"], "d.CSV": ["z"]}
    listed = [("a.CSV", day(11, 9), "tab"), ("b.csv", day(11, 9), "comma"), ("c.CSV", day(11, 10), "tab")]
    numbered = [(name, k, line) for name, lines in exports.items() for k, line in enumerate(lines, 1)]
    tables = {
        "event_records": (events, EVENT),
        "countries": ([("USA",), ("GBR",), ("FRA",)], "country_code string"),
        "link_lines": ([("l", k, line) for k, line in enumerate(links, 1)], "file_name string, line_no long, line string"),
        "export_lines": (numbered, "file_name string, line_no long, line string"),
        "export_files": (listed, "file_name string, export_date date, layout string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_actors_that_only_receive(spark, folder):
    assert rows(event_jobs.dead_end_actors(spark, folder).select("actor", "in_weight", "senders")) == {("FRA", 1, 1)}


def test_late_events_are_more_than_a_day_old(spark, folder):
    assert rows(event_jobs.late_event_share(spark, folder)) == {(day(10, 1), 3, 1, 1 / 3), (day(10, 2), 3, 0, 0.0)}


def test_unknown_codes_are_compared_exactly(spark, folder):
    assert rows(event_jobs.unknown_country_codes(spark, folder)) == {("usa", 1), ("XXX", 1)}


def test_relations_by_month_of_the_event(spark, folder):
    assert rows(event_jobs.bilateral_relations(spark, folder)) == {
        ("USA", "GBR", day(9, 1), 1, 0, 1, -4.0, 0.0),
        ("USA", "GBR", day(10, 1), 2, 2, 0, 2.0, 1.0),
        ("GBR", "FRA", day(10, 1), 1, 0, 1, -1.0, 2.0),
    }


def test_each_event_once(spark, folder):
    assert {r[0] for r in rows(event_jobs.event_deduplication(spark, folder))} == {1, 2, 3, 4, 5}


def test_daily_statistics_and_a_day_that_became_empty(spark, folder, scratch):
    table = f"{scratch}/daily"
    first = {(day(10, 1), "USA", 3, 6)}
    merged = event_jobs.upsert_daily_actor_stats(spark, folder, table).select("export_day", "actor", "event_count", "sum_mentions")
    assert rows(merged) == first | {(day(10, 2), "GBR", 1, 5), (day(10, 2), "USA", 1, 7)}
    early = spark.read.parquet(f"{folder}/event_records.parquet").where("added_at < '2016-10-02'")
    event_jobs.merge_daily_actor_stats(early, [day(10, 2)], table)
    again = event_jobs.read_daily_actor_stats(spark, table)
    assert rows(again.select("export_day", "actor", "event_count", "sum_mentions")) == first


def test_surges_against_the_week_before(spark, scratch):
    def events(actor: str, number: int, count: int) -> list[tuple]:
        return [event(0, day(10, number), day(10, number), actor, "GBR")] * count

    content = [e for number in range(1, 8) for e in events("AAA", number, 1)] + events("AAA", 8, 5)
    content += events("BBB", 8, 4)  # too few events
    content += events("CCC", 7, 5)  # no whole week before it
    content += events("DDD", 5, 21) + events("DDD", 8, 5)  # less than twice the usual three
    spark.createDataFrame(content, EVENT).write.parquet(f"{scratch}/event_records.parquet")
    result = event_jobs.attention_surges(spark, scratch).select("actor", "export_day", "events", "baseline")
    assert rows(result) == {("AAA", day(10, 8), 5, 1.0)}


def test_edge_list_jobs(spark, folder):
    """A leading space makes an empty first piece; further pieces are ignored."""
    profile = edge_jobs.graph_profile(spark, folder).first().asDict()
    assert profile == {
        "line_count": 8,
        "malformed_lines": 2,
        "edge_rows": 6,
        "distinct_edges": 5,
        "self_loop_rows": 1,
        "vertices": 8,
        "pure_sources": 3,
        "dead_ends": 3,
    }
    assert rows(edge_jobs.distinct_edges(spark, folder)) == {("1", "2"), ("2", "3"), ("4", "4"), ("", "6"), ("8", "9")}
    lists = {r.src: r.neighbors for r in edge_jobs.adjacency_lists(spark, folder).collect()}
    assert lists == {"1": ["2", "2"], "2": ["3"], "4": ["4"], "": ["6"], "8": ["9"]}
    parts = {("1", "1", 3), ("2", "1", 3), ("3", "1", 3), ("4", "4", 1), ("8", "8", 2), ("9", "8", 2)}
    assert rows(edge_jobs.link_components(spark, folder)) == parts


def test_delivery_checks(spark, folder):
    assert rows(export_jobs.missing_export_days(spark, folder)) == {("c.CSV", day(11, 10), "tab")}
    assert rows(export_jobs.repeated_export_lines(spark, folder)) == {("x\ty", 3, 2)}
    assert rows(export_jobs.export_file_inventory(spark, folder)) == {
        ("a.CSV", 3, 0, 1, True, True),
        ("b.csv", 3, 1, 1, True, True),
        ("c.CSV", 0, 0, 0, True, False),
        ("d.CSV", 1, 0, 0, False, True),
    }


def test_rankings_by_day_and_period_and_with_names(spark, scratch):
    """After one round an actor has 0.15 and 0.85 times what others send it; who receives nothing is not ranked."""
    first, second = day(10, 1), day(10, 2)
    sent = [(first, "AAA", "BBB"), (first, "AAA", "BBB"), (first, "AAA", "CCC"), (first, "BBB", "AAA"), (second, "AAA", "BBB")]
    content = [event(k, exported, exported, src, dst) for k, (exported, src, dst) in enumerate(sent)]
    spark.createDataFrame(content, EVENT).write.parquet(f"{scratch}/event_records.parquet")
    names = spark.createDataFrame([("AAA", "Aland")], "country_code string, country_name string")
    names.write.parquet(f"{scratch}/countries.parquet")

    def rounded(result) -> list[tuple]:
        return [tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in result.collect()]

    daily = rounded(event_jobs.daily_actor_ranking(spark, scratch, iterations=1))
    assert sorted(daily) == [(first, "AAA", 1.0), (first, "BBB", 0.716667), (first, "CCC", 0.433333), (second, "BBB", 1.0)]
    change = rounded(event_jobs.weekly_rank_change(spark, scratch, (first, first), (second, second), iterations=1))
    assert sorted(change) == [("AAA", 1.0, None, None), ("BBB", 0.716667, 1.0, 0.283333), ("CCC", 0.433333, None, None)]
    named = rounded(event_jobs.named_influence_report(spark, scratch, iterations=1))
    assert named == [("BBB", None, 0.7875, 1.0), ("AAA", "Aland", 1.0, 1.0)]
    assert [r.actor for r in event_jobs.top_influential_actors(spark, scratch, k=1).collect()] == ["AAA"]


def test_repeated_lines_of_unnamed_files_and_without_text(spark):
    lines = [
        ("a", "x"), ("b", "x"), (None, "x"), (None, "x"), ("a", "x "), ("a", "\r"), ("a", "\r"), ("b", "once"),
        ("a", None), ("b", None), ("a", ""), ("b", ""), ("a", "Actor1CountryCode"), ("b", "Actor1CountryCode"),
    ]
    table = spark.createDataFrame(lines, "file_name string, line string")
    assert rows(quality.repeated_lines(table)) == {("x", 4, 3), ("\r", 2, 1)}
    assert quality.repeated_lines(table.limit(0)).isEmpty()
