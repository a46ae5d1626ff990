"""Shard stability, reports from text files and conflict responses, on rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from eventrank.operators import graph, ranking, stats
from eventrank.plans import export_jobs, link_jobs


def report_line(actor1: str, actor2: str, mentions: str = "1") -> str:
    fields = [""] * 58
    fields[7], fields[17], fields[31] = actor1, actor2, mentions
    return ",".join(fields)


RECORDS = [
    "GLOBALEVENTID,Actor1CountryCode",
    report_line("USA", "GBR", "3"),
    report_line("GBR", "USA", "5"),
    "cut,off",
    report_line("USA", "FRA", "4"),
    report_line("GBR", "FRA"),
    report_line("FRA", "GBR", "abc"),
]


@pytest.mark.parametrize("ends", [["\n"], ["\r"], ["\r\n"], ["\n", "\r\n", "\r"]])
def test_report_from_files_however_records_are_spread(spark, tmp_path, ends):
    cuts = [0, len(ends), len(RECORDS)]
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        text = "".join(r + ends[i % len(ends)] for i, r in enumerate(RECORDS[a:b]))
        (tmp_path / f"shard-{k}.txt").write_bytes(text.encode())
    (tmp_path / "other.log").write_text(report_line("XXX", "YYY"))
    report = export_jobs.influence_report_from_files(spark, f"{tmp_path}/shard-*", 1, f"{tmp_path}/out", quarantine=f"{tmp_path}/bad")
    # USA sends half its rank to each of two, GBR too; FRA only receives.
    assert {tuple(r) for r in report.collect()} == {("USA", 0.575, 3.5), ("GBR", 0.575, 3.0)}
    written = [r.value for r in spark.read.text(f"{tmp_path}/out").collect()]
    assert written == ["('GBR', 0.575, 3.0)", "('USA', 0.575, 3.5)"]
    assert sorted(r.reason for r in spark.read.parquet(f"{tmp_path}/bad").collect()) == ["bad_mentions", "field_count"]
    with pytest.raises(Exception, match="(?i)exists"):
        export_jobs.influence_report_from_files(spark, f"{tmp_path}/shard-*", 1, f"{tmp_path}/out")


def test_published_ranks_stay_in_order_from_file_to_file(spark, tmp_path):
    rng = random.Random(9)
    lines = [f"{rng.randrange(60)} {rng.randrange(60)}" for _ in range(400)] + ["a\tb c", " 7", "lonely"]
    for k in range(2):
        (tmp_path / f"links-{k}").write_text("\n".join(lines[k::2]))
    found = link_jobs.publish_link_ranks(spark, f"{tmp_path}/links-*", 5, f"{tmp_path}/out", files=4).collect()
    parts = sorted({r.part for r in found})
    assert len(parts) > 1 and parts == list(range(1, len(parts) + 1))
    files = sorted(p for p in (tmp_path / "out").iterdir() if p.name.startswith("part-"))
    written = [tuple(line.split("\t")) for p in files for line in p.read_text().splitlines()]
    assert [(float(r), v) for v, r in written] == sorted((r.rank, r.vertex) for r in found)
    edges = spark.createDataFrame([tuple(x.split()[:2]) for x in lines[:-2]] + [("", "7")], "src string, dst string")
    want = ranking.pagerank(graph.edge_weights(edges, distinct=True), 5)
    assert {r.vertex: r.rank for r in found} == pytest.approx({r.vertex: r.rank for r in want.collect()})


def test_responses(spark):
    rng = random.Random(12)
    day = lambda n: dt.date(2016, 10, 1) + dt.timedelta(days=n)
    rows = [(rng.choice(["A", "B", "C", "a", "", None]), rng.choice(["A", "B", "C"]), rng.randrange(1, 5), day(rng.randrange(60))) for _ in range(150)]
    table = spark.createDataFrame(rows, "actor1_country string, actor2_country string, quad_class int, event_day date")
    acts = [(a, b, d) for a, b, q, d in rows if a and b and a != b and q >= 3]
    want: dict[tuple, list] = {}
    for a, b, d in acts:
        answers = [(e - d).days for x, y, e in acts if (x, y) == (b, a) and 0 < (e - d).days <= 14]
        want.setdefault((a, b), []).append(min(answers, default=None))
    found = {(r.actor1, r.actor2): (r.acts, r.answered, r.avg_delay) for r in stats.responses(table).collect()}
    known = {k: [d for d in v if d is not None] for k, v in want.items()}
    assert found == {k: (len(v), len(known[k]), sum(known[k]) / len(known[k]) if known[k] else None) for k, v in want.items()}
