"""Row comparison for checking jobs against their reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("countries", "event_records", "export_lines", "export_files", "link_lines", "hub_link_lines")


def duck_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL in DuckDB over the folder's tables as views."""
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def normalize(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def diff(spark_rows, duck) -> str:
    """Empty when both row multisets agree (floats to 9 significant digits)."""
    a, b = normalize(spark_rows), normalize(duck)
    if a == b:
        return ""
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:5]
    only_b = [r for r in b if r not in sa][:5]
    return f"{len(a)} vs {len(b)} rows; only in Spark: {only_a}; only in SQL: {only_b}"
