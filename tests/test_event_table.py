"""Loading deliveries into the events table, on lines made up for these tests."""

from __future__ import annotations

import pytest

from eventrank.plans.event_table import load_events, read_events

LINES = "file_name string, line_no long, line string"


def record(event: int, day: str, mentions: str = "1", code: str = "AAA", delimiter: str = "\t") -> str:
    fields = [""] * 58
    fields[0], fields[1], fields[7], fields[17], fields[31], fields[56] = str(event), "20161101", code, "BBB", mentions, day
    return delimiter.join(fields)


FIRST = [
    ("20161102.export.s000.CSV", 1, record(1, "20161102", "5")),
    ("20161102.export.s000.CSV", 2, record(2, "20161102")),
    ("20161102.export.s000.CSV", 3, "cut off"),
    ("20161102.export.s000.CSV", 4, record(1, "20161102", "6") + "\r"),
]
# An earlier delivery of event 2, and one of event 1 from a file that sorts later.
SECOND = [
    ("20161101.export.s000.CSV", 7, record(2, "20161101", "9", "CCC")),
    ("events-20161102-s000.csv", 1, "GLOBALEVENTID,Actor1CountryCode"),
    ("events-20161102-s000.csv", 2, record(1, "20161102", "7", delimiter=",")),
    ("events-20161103-s000.csv", 2, record(3, "20161103", "", "", ",")),
]
LOADED = {
    (1, "2016-11-02", "AAA", 5, "20161102.export.s000.CSV", 1),
    (2, "2016-11-01", "CCC", 9, "20161101.export.s000.CSV", 7),
    (3, "2016-11-03", None, None, "events-20161103-s000.csv", 2),
}


def content(spark, table):
    rows = read_events(spark, table).collect()
    found = {(r.global_event_id, str(r.export_day), r.actor1_country, r.num_mentions, r.file_name, r.line_no) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("deliveries", [[FIRST, SECOND], [SECOND, FIRST], [FIRST + SECOND], [FIRST, FIRST, SECOND, SECOND, FIRST]])
def test_the_order_of_deliveries_does_not_matter(spark, scratch, deliveries):
    for k, delivery in enumerate(deliveries):
        load_events(spark.createDataFrame(delivery, LINES), f"{scratch}/events", f"{scratch}/rejected-{k}")
    assert content(spark, f"{scratch}/events") == LOADED


def test_a_day_that_loses_its_only_event(spark, scratch):
    for day in ("20161105", "20161104"):
        load_events(spark.createDataFrame([(f"{day}.export.s000.CSV", 1, record(8, day))], LINES), f"{scratch}/events")
    assert {r[:2] for r in content(spark, f"{scratch}/events")} == {(8, "2016-11-04")}


def test_rejected_lines_keep_their_reason(spark, scratch):
    load_events(spark.createDataFrame(FIRST, LINES), f"{scratch}/events", f"{scratch}/rejected")
    rejected = spark.read.parquet(f"{scratch}/rejected").collect()
    assert [(r.line_no, r.line, r.reason) for r in rejected] == [(3, "cut off", "field_count")]


def test_lines_without_numbers_and_an_unfinished_load(spark, scratch):
    lines = spark.createDataFrame(FIRST, LINES).selectExpr("file_name", "cast(null as long) line_no", "line")
    load_events(lines, f"{scratch}/events")
    # As a load that stopped half-way leaves it: the event stands under its old and its new day.
    old = read_events(spark, f"{scratch}/events").where("global_event_id = 2")
    later = old.selectExpr("* except (export_day)", "date '2016-11-09' export_day")
    later.write.mode("append").partitionBy("export_day").parquet(f"{scratch}/events")
    load_events(lines, f"{scratch}/events")
    assert {r[:2] for r in content(spark, f"{scratch}/events")} == {(1, "2016-11-02"), (2, "2016-11-02")}


def test_nothing_to_load(spark, scratch):
    load_events(spark.createDataFrame([], LINES), f"{scratch}/events")
    assert content(spark, f"{scratch}/events") == set()
