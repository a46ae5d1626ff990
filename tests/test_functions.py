"""Column expressions: number text, mention parsing, globs and splitting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventrank.functions.columns import (
    glob_to_regex,
    is_present,
    parse_decimal,
    split_whitespace,
    url_host,
    yyyymmdd_to_date,
)
from eventrank.functions.text import double_text


def py2_str(x: float) -> str:
    text = "%.12g" % x
    if not any(c in text for c in ".en"):
        text += ".0"
    return text


VALUES = [1.85, 6.0, 13 / 30, 0.0, -2.5, 1e16, 1.5e-05, 0.0001, 2 / 3, 100.0, 123456.789, 1e-300,
          0.15000000000000002, 12345678901234.0, -0.001, 99999999999.9]


def test_double_text_matches_python_12_digit_rendering(spark):
    df = spark.createDataFrame([(v,) for v in VALUES], "x double")
    got = {r.x: r.t for r in df.select("x", double_text(F.col("x")).alias("t")).collect()}
    for v in VALUES:
        assert got[v] == py2_str(v), v


def test_double_text_special_values(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (None,)], "x double")
    got = [r.t for r in df.select(double_text(F.col("x")).alias("t")).collect()]
    assert got == ["nan", "inf", None]


@pytest.mark.parametrize(
    "text,expected",
    [("3", 3.0), ("2.5", 2.5), ("1e2", 100.0), (" 3", 3.0), ("3 ", 3.0), ("-.5", -0.5),
     ("", None), ("abc", None), ("n/a", None), ("1_0", None), ("1d", None), (None, None)],
)
def test_parse_decimal(spark, text, expected):
    row = spark.createDataFrame([(text,)], "t string").select(parse_decimal("t").alias("v")).first()
    assert row.v == expected


def test_glob_patterns_are_case_sensitive():
    import re

    assert re.match(glob_to_regex("*.csv"), "events-20161101-s000.csv")
    assert not re.match(glob_to_regex("*.csv"), "20161101.export.s000.CSV")
    assert re.match(glob_to_regex("2016110?.export.*.CSV"), "20161101.export.s000.CSV")


@pytest.mark.parametrize(
    "line,pieces",
    [("a b c", ["a", "b", "c"]), (" a b", ["", "a", "b"]), ("a\t\tb", ["a", "b"]),
     ("# note", ["#", "note"]), ("a", ["a"]), ("", [""]), ("a ", ["a", ""])],
)
def test_whitespace_split_does_not_trim(spark, line, pieces):
    row = spark.createDataFrame([(line,)], "l string").select(split_whitespace("l").alias("p")).first()
    assert row.p == pieces


def test_present_means_neither_null_nor_empty(spark):
    df = spark.createDataFrame([("USA",), ("",), (None,), (" ",)], "c string")
    assert [r.c for r in df.where(is_present("c")).collect()] == ["USA", " "]


def test_dates_and_hosts(spark):
    df = spark.createDataFrame(
        [("20161101", "https://News.Example.org/a/b"), ("20161301", "ftp://host"), ("2016110", None)],
        "d string, u string",
    )
    rows = df.select(yyyymmdd_to_date("d").alias("d"), url_host("u").alias("h")).collect()
    assert str(rows[0].d) == "2016-11-01" and rows[0].h == "news.example.org"
    assert rows[1].d is None and rows[1].h == "host"
    assert rows[2].d is None and rows[2].h is None
