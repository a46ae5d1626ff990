"""Jobs over text lines keep every line they reject, and the written report is complete."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventrank.operators import approx
from eventrank.plans import edge_jobs, event_jobs, export_jobs
from eventrank.sources.tables import read_table

# Each reader with its files and the lines of them that hold data.
READERS = {
    "read_events_tsv": (export_jobs.read_events_tsv, "file_name like '%.CSV'", "line is not null"),
    "read_events_csv": (export_jobs.read_events_csv, "file_name like '%.csv'", "line not like '%Actor1CountryCode%'"),
}


@pytest.mark.parametrize("name", READERS)
def test_readers_keep_every_line(spark, data_dir, scratch, name):
    read, files, data_line = READERS[name]
    folder = f"{data_dir}/sf0.001"
    rows = read(spark, folder, quarantine=f"{scratch}/bad")
    bad = spark.read.parquet(f"{scratch}/bad")
    lines = read_table(spark, folder, "export_lines").where(files)
    assert rows.count() + bad.count() == lines.where(data_line).count()
    assert bad.count() > 0 and bad.where("reason is null or line is null or line_no is null").count() == 0


def test_edge_lists_keep_every_line(spark, scratch):
    lines = [("f", 1, "a b"), ("f", 2, ""), ("f", 3, "alone"), ("f", 4, "b a x")]
    spark.createDataFrame(lines, "file_name string, line_no long, line string").write.parquet(f"{scratch}/link_lines.parquet")
    ranks = edge_jobs.edge_list_ranking(spark, scratch, output=f"{scratch}/out", quarantine=f"{scratch}/bad")
    assert {r.vertex for r in ranks.collect()} == {"a", "b"}
    kept = {(r.line_no, r.line, r.reason) for r in spark.read.parquet(f"{scratch}/bad").collect()}
    assert kept == {(2, "", "too_few_pieces"), (3, "alone", "too_few_pieces")}


def test_influence_table_is_written_in_order(spark, data_dir, scratch):
    report = event_jobs.actor_influence_report_table(spark, f"{data_dir}/sf0.001", output=f"{scratch}/report")
    rows = [(r.rank, r.actor) for r in report.collect()]
    assert rows == sorted(rows) and rows
    assert [(r.rank, r.actor) for r in spark.read.parquet(f"{scratch}/report").coalesce(1).collect()] == rows


def test_heavy_pairs_beyond_the_sketch(spark):
    # 2,000 tracked pairs against 30,000 distinct ones.
    pair = lambda k: F.when(k % 10 == 0, F.lit("hot")).otherwise(k.cast("string"))
    edges = spark.range(33_000).select(pair(F.col("id")).alias("src"), F.lit("x").alias("dst"))
    found = approx.heavy_pairs(edges, phi=0.05, epsilon=0.00175).collect()
    assert [(r.src, r.dst) for r in found] == [("hot", "x")]
    assert 3_300 <= found[0].est_weight <= 3_300 + 0.00175 * 33_000
