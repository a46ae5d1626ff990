"""Stream jobs: restarting on the same checkpoint neither loses nor repeats rows."""

from __future__ import annotations

import datetime as dt

from eventrank.sources.schemas import EVENT_RECORDS, EXPORT_LINES
from eventrank.streaming import jobs


def event_rows(actors, day):
    stamp = dt.datetime(2016, 11, day, 12, 0, 0)
    out = []
    for i, (a1, a2, m) in enumerate(actors):
        row = {f.name: None for f in EVENT_RECORDS.fields}
        row.update(global_event_id=day * 1000 + i, event_day=stamp.date(), actor1_country=a1,
                   actor2_country=a2, num_mentions=m, added_at=stamp)
        out.append(tuple(row[f.name] for f in EVENT_RECORDS.fields))
    return out


def land(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def test_running_stats_survive_restarts(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, event_rows([("USA", "CHN", 10), ("USA", "", None), ("", "USA", 100)], 1), EVENT_RECORDS, src)
    jobs.running_actor_stats(spark, src, out, ckpt)
    first = {r.actor: tuple(r)[1:] for r in jobs.read_latest_snapshot(spark, out).collect()}
    assert first == {"USA": (2, 10, 10.0)}
    # A restart with nothing new changes nothing; new files are added once.
    jobs.running_actor_stats(spark, src, out, ckpt)
    land(spark, event_rows([("USA", "RUS", 4), ("CHN", None, None)], 2), EVENT_RECORDS, src)
    jobs.running_actor_stats(spark, src, out, ckpt)
    final = {r.actor: tuple(r)[1:] for r in jobs.read_latest_snapshot(spark, out).collect()}
    assert final == {"USA": (3, 14, 7.0), "CHN": (1, 0, None)}


def test_ingest_writes_each_line_once(spark, scratch):
    src, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, [("20161101.export.s000.CSV", 1, "a\tb"), ("events-20161101-s000.csv", 1, "")],
         EXPORT_LINES, src)
    jobs.ingest_export_lines(spark, src, out, ckpt)
    land(spark, [("20161102.export.s000.CSV", 1, "c")], EXPORT_LINES, src)
    jobs.ingest_export_lines(spark, src, out, ckpt)
    jobs.ingest_export_lines(spark, src, out, ckpt)
    rows = sorted((str(r.export_date), r.file_name, r.line) for r in spark.read.parquet(out).collect())
    assert rows == [
        ("2016-11-01", "20161101.export.s000.CSV", "a\tb"),
        ("2016-11-01", "events-20161101-s000.csv", ""),
        ("2016-11-02", "20161102.export.s000.CSV", "c"),
    ]


def test_daily_counts_send_too_late_rows_aside(spark, scratch):
    src, out, late, ckpt = (f"{scratch}/{n}" for n in ("in", "out", "late", "ckpt"))
    rows = event_rows([("USA", "CHN", 1), ("USA", "CHN", 1)], 20)
    old = list(rows[1])
    old[1] = dt.date(2016, 11, 5)  # fifteen days before its export day
    land(spark, [rows[0], tuple(old)], EVENT_RECORDS, src)
    jobs.running_daily_actor_counts(spark, src, out, late, ckpt)
    counts = [tuple(r) for r in jobs.read_daily_counts(spark, out).collect()]
    assert counts == [("USA", dt.date(2016, 11, 20), 1)]
    assert jobs.read_batches(spark, late).count() == 1


def test_arriving_lines_are_read_once_and_parted(spark, scratch):
    src, bad, good, ckpt = (f"{scratch}/{n}" for n in ("in", "bad", "good", "ckpt"))
    # Made-up records of 58 fields, damaged lines among them.
    fields = ["7", "20161101", *["x"] * 54, "20161101", "http://a.example/1"]
    fields[31] = "5"
    header = "id,Actor1CountryCode"
    tab, comma = "20161101.export.s000.CSV", "events-20161101-s000.csv"
    rows = [
        (tab, 1, "\t".join(fields)), (tab, 2, "\t".join(fields)), (tab, 3, ""), (tab, 4, header), (tab, 5, None),
        (comma, 1, header), (comma, 2, ",".join(fields) + "\r"), (comma, 3, "a,b"), (comma, 4, None),
        ("notes.txt", 1, "a"), (None, 1, "a"),
    ]
    land(spark, rows, EXPORT_LINES, src)
    query = jobs.quarantine_export_lines(spark, src, bad, good, ckpt)
    assert [p["numInputRows"] for p in query.recentProgress if p["numInputRows"]] == [len(rows)]
    jobs.quarantine_export_lines(spark, src, bad, good, ckpt)
    rejected = {(r.file_name, r.line_no, r.line, r.reason) for r in jobs.read_batches(spark, bad).collect()}
    assert rejected == {
        (tab, 3, "", "empty"), (tab, 4, header, "field_count"), (tab, 5, None, "bad_id"), (comma, 3, "a,b", "field_count"),
    }
    valid = sorted((r.file_name, r.line_no, r.global_event_id, r.num_mentions) for r in jobs.read_batches(spark, good).collect())
    assert valid == [(tab, 1, 7, 5), (tab, 2, 7, 5), (comma, 2, 7, 5)]
