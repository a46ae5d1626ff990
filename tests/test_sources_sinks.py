"""Readers, quarantine rules, daily exports and sinks on small hand-made inputs.

All export lines here are made up for the tests: every unused field holds its
own non-numeric text, so reading a wrong position shows.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eventrank.operators.stats import pair_summary
from eventrank.plans import export_jobs, sinks
from eventrank.sources import daily, lines

HEADER = ",".join(["GLOBALEVENTID"] + [f"H{i}" for i in range(1, 7)] + ["Actor1CountryCode"]
                  + [f"H{i}" for i in range(8, 58)])

EVENT_LOG = [
    ("USA", "CHN", "10"), ("USA", "CHN", "4"), ("USA", "RUS", "6"), ("USA", "USA", "8"),
    ("USA", "", "2"), ("CHN", "USA", "5"), ("CHN", "JPN", "2"), ("RUS", "USA", "3"),
    ("RUS", "FRA", "9"), ("TWN", "USA", "7"), ("JPN", "JPN", "1"), ("", "USA", "100"), ("", "", ""),
]


def record(a1, a2, mentions, sep, n=58):
    fields = [f"x{i}" for i in range(58)]
    fields[7], fields[17], fields[31] = a1, a2, mentions
    return sep.join(fields[:n])


def line_table(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def event_lines(spark, layout):
    sep, name = ("\t", "20161101.export.s000.CSV") if layout == "tab" else (",", "events-20161101-s000.csv")
    rows = [(name, i + 1, record(a1, a2, m, sep)) for i, (a1, a2, m) in enumerate(EVENT_LOG)]
    if layout == "comma":
        rows = [(name, 0, HEADER)] + rows
    return line_table(spark, rows)


def daily_files(spark):
    rows = []
    for day in range(1, 17):
        name = f"201611{day:02d}.export.s000.CSV"
        rows += [(name, 1, f"day{day} a"), (name, 2, "shared line" if day in (3, 4) else f"day{day} b")]
    rows.append(("events-20161101-s000.csv", 1, "comma file"))
    return line_table(spark, rows)


def test_union_of_daily_exports(spark):
    got = daily.union_daily_exports(daily_files(spark))
    assert got.count() == 30
    assert got.where(F.col("export_date") == dt.date(2016, 11, 10)).count() == 0
    assert got.where(F.col("line") == "shared line").count() == 2
    with pytest.raises(ValueError, match="2016-11-20"):
        daily.union_daily_exports(daily_files(spark), [(dt.date(2016, 11, 19), dt.date(2016, 11, 20))])


def test_consolidation_replaces_rerun_days_and_keeps_others(spark, scratch):
    path = f"{scratch}/dataset"
    old = line_table(spark, [("20161031.export.s000.CSV", 1, "a"), ("20161031.export.s000.CSV", 2, "b")])
    export_jobs.consolidate_exports(old, [(dt.date(2016, 10, 31), dt.date(2016, 10, 31))], path)
    export_jobs.consolidate_exports(daily_files(spark), daily.DEFAULT_EXPORT_RANGES, path)
    assert spark.read.parquet(path).count() == 32
    export_jobs.consolidate_exports(daily_files(spark), daily.DEFAULT_EXPORT_RANGES, path)
    assert spark.read.parquet(path).count() == 32


def usa_report(spark):
    return spark.createDataFrame([("USA", 1.85, 5, 6.0)], "actor string, rank double, event_count long, avg_mentions double")


@pytest.mark.parametrize(
    "layout,metric,line",
    [("tuple", "avg_mentions", "('USA', 1.85, 6.0)"), ("csv", "event_count", "USA,1.85,5"),
     ("tab", None, "USA\t1.85"), ("sentence", None, "USA has rank: 1.85."),
     ("tab", "event_count", "USA\t1.85\t5"), ("semicolon", None, "USA ; 1.85.")],
)
def test_line_layouts(spark, layout, metric, line):
    df = usa_report(spark)
    assert df.select(sinks.render_line(df, layout, "actor", metric).alias("l")).first().l == line


def test_single_text_file_is_ordered_and_refuses_an_existing_path(spark, scratch):
    report = spark.createDataFrame(
        [("B", 2.0, 1.0), ("A", 2.0, None), ("C", 0.5, 3.25)], "actor string, rank double, avg_mentions double"
    )
    path = f"{scratch}/report"
    sinks.sink_single_text(report, path)
    assert len([p for p in __import__("os").listdir(path) if p.startswith("part-")]) == 1
    got = [r.line for r in sinks.read_single_text(spark, path).orderBy("line_no").collect()]
    assert got == ["('C', 0.5, 3.25)", "('A', 2.0, )", "('B', 2.0, 1.0)"]
    with pytest.raises(Exception):
        sinks.sink_single_text(report, path)


def test_append_sinks_add_the_rows_again(spark, scratch):
    folder = f"{scratch}/appended"
    for _ in range(3):
        sinks.sink_append_csv(usa_report(spark), folder)
    assert [tuple(r) for r in sinks.read_line_counts(spark, folder).collect()] == [("USA,1.85,5", 3)]


def test_header_lines_are_dropped_anywhere(spark):
    table = line_table(spark, [("events-20161101-s000.csv", 1, HEADER), ("events-20161101-s000.csv", 2, ""),
                               ("events-20161101-s000.csv", 3, HEADER + "x")])
    kept = lines.drop_header_lines(table).collect()
    assert [r.line_no for r in kept] == [2]
