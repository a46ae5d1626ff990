"""Jobs over raw daily export lines (the ``export_lines`` and ``export_files`` tables).

Export lines come as ``(file_name, line_no, line)`` rows. Tab files
(``*.CSV``) are headerless; comma shards (``*.csv``) carry header lines that
are dropped wherever they occur. Fields are split without honouring quotes
and without trimming. Malformed lines are written to the ``quarantine`` table
by default; pass ``on_malformed="fail"`` to stop the job at the first one instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.columns import is_present
from eventrank.operators import graph, grouped, quality, ranking, stats
from eventrank.plans import reports, sinks
from eventrank.session import checkpoint, fresh_dir
from eventrank.sources import daily, events, lines
from eventrank.sources.malformed import Parsed
from eventrank.sources.tables import read_table

LINES = "export_lines"
FILES = "export_files"


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, LINES)


def _pairs(rows: DataFrame) -> DataFrame:
    return stats.pair_summary(rows, "actor1", "actor2", "mentions")


# ---------------------------------------------------------------- readers


def read_events_tsv(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Actor pairs with mentions from the tab files, one row per line of 18+ fields."""
    return sinks.accepted_rows(events.read_events_tsv(_lines(spark, folder)), quarantine)


def read_events_csv(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Actor pairs with mentions from the comma shards, headers dropped."""
    return sinks.accepted_rows(events.read_events_csv(_lines(spark, folder)), quarantine)


def drop_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the comma shards without any header line."""
    comma = lines.select_files(_lines(spark, folder), lines.COMMA_FILES)
    return lines.drop_header_lines(comma).select("file_name", "line_no", "line")


def union_daily_exports(spark: SparkSession, folder: str, ranges=daily.DEFAULT_EXPORT_RANGES) -> DataFrame:
    """Dated lines of the tab files of the requested days; a missing day fails."""
    return daily.union_daily_exports(_lines(spark, folder), ranges)


def parse_export_records(
    spark: SparkSession, folder: str, output: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Typed event rows from both layouts, written as a table; bad lines to quarantine."""
    parsed = events.parse_export_records(_lines(spark, folder))
    table = output or fresh_dir(spark, "export-records")
    rejected = quarantine or fresh_dir(spark, "export-quarantine")
    parsed.rows.write.mode("errorifexists").parquet(table)
    parsed.rejected.write.mode("errorifexists").parquet(rejected)
    return spark.read.parquet(table)


def quarantine_malformed_lines(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Rejected export lines with the first rule each breaks; the text goes to a table."""
    path = output or fresh_dir(spark, "export-quarantine")
    events.quarantine_malformed_lines(_lines(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("file_name", "line_no", "reason")


# ---------------------------------------------------------------- reports


def actor_ranking(
    spark: SparkSession,
    folder: str,
    iterations: int = 10,
    output: str | None = None,
    on_malformed: str = "quarantine",
    quarantine: str | None = None,
) -> DataFrame:
    """Rank countries of the tab files and append ``actor<TAB>rank`` lines, ascending."""
    parsed = events.read_events_tsv(_lines(spark, folder), on_malformed=on_malformed)
    rows = sinks.accepted_rows(parsed, quarantine, on_malformed)
    edges = graph.interaction_edges(rows, "actor1", "actor2")
    ranks = ranking.pagerank(graph.edge_weights(edges), iterations)
    report = reports.order_by_rank(ranks.select(F.col("vertex").alias("actor"), "rank"))
    sinks.sink_append_tsv(report, output or fresh_dir(spark, "actor-ranks"))
    return report


def actor_activity_report(
    spark: SparkSession,
    folder: str,
    iterations: int = 10,
    output: str | None = None,
    on_malformed: str = "quarantine",
    quarantine: str | None = None,
) -> DataFrame:
    """Rank and event count per country from the tab files, appended as CSV lines."""
    parsed = events.read_events_tsv(
        _lines(spark, folder), require_mentions=True, on_malformed=on_malformed
    )
    rows = sinks.accepted_rows(parsed, quarantine, on_malformed)
    report = checkpoint(reports.activity_report(_pairs(rows), iterations))
    sinks.sink_append_csv(report, output or fresh_dir(spark, "activity-report"), "event_count")
    return report


def _write_influence_report(
    parsed: Parsed, iterations: int, output: str | None, on_malformed: str, quarantine: str | None
) -> DataFrame:
    rows = sinks.accepted_rows(parsed, quarantine, on_malformed)
    report = checkpoint(reports.influence_report(_pairs(rows), iterations))
    sinks.sink_single_text(report, output or fresh_dir(rows.sparkSession, "influence-report"))
    return report


def actor_influence_report(
    spark: SparkSession,
    folder: str,
    iterations: int = 10,
    output: str | None = None,
    file_pattern: str = lines.COMMA_FILES,
    on_malformed: str = "quarantine",
    quarantine: str | None = None,
) -> DataFrame:
    """Rank and mean mentions per country from the comma shards, as one ordered text file.

    The shards are the comma files whose names match ``file_pattern``. The
    report is written with :func:`eventrank.plans.sinks.sink_single_text`,
    which refuses an existing output path.
    """
    parsed = events.read_events_csv(
        _lines(spark, folder),
        file_pattern=file_pattern,
        require_mentions=True,
        on_malformed=on_malformed,
    )
    return _write_influence_report(parsed, iterations, output, on_malformed, quarantine)


def influence_report_from_files(
    spark: SparkSession,
    path_pattern: str,
    iterations: int = 10,
    output: str | None = None,
    on_malformed: str = "quarantine",
    quarantine: str | None = None,
) -> DataFrame:
    """The report of :func:`actor_influence_report` from all text files that match a path pattern.

    The files hold comma-delimited records, ended by a newline, a carriage return or
    both. How records are spread over files makes no difference.
    """
    records = lines.drop_header_lines(lines.read_line_files(spark, path_pattern))
    parsed = events.read_event_lines(records, events.COMMA, require_mentions=True, on_malformed=on_malformed)
    return _write_influence_report(parsed, iterations, output, on_malformed, quarantine)


def rank_stability_by_shard(
    spark: SparkSession, folder: str, iterations: int = 10, quarantine: str | None = None
) -> DataFrame:
    """How the ranking would change without each comma shard, and what that shard says alone.

    One row per shard and actor ranked in any of three graphs: ``rank_all`` from all
    shards, ``rank_alone`` from this one, ``rank_without`` from the others, and
    ``ratio`` of the last to the first.
    """
    delivered = _lines(spark, folder)
    rows = sinks.accepted_rows(events.read_events_csv(delivered), quarantine)
    edges = graph.interaction_edges(rows, "actor1", "actor2", keep=["file_name"])
    shards = lines.select_files(delivered, lines.COMMA_FILES).select("file_name").distinct()
    return grouped.leave_one_out_ranks(edges, shards, "file_name", iterations).withColumnRenamed("vertex", "actor")


def actor_mention_total(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Sum of truncated mentions per first actor of the tab files."""
    parsed = events.read_events_tsv(_lines(spark, folder), require_mentions=True)
    rows = sinks.accepted_rows(parsed, quarantine).where(is_present("actor1"))
    return rows.groupBy(F.col("actor1").alias("actor")).agg(
        F.sum(F.col("mentions").cast("long")).cast("bigint").alias("total_mentions")
    )


# ---------------------------------------------------------------- deliveries


def consolidate_daily_exports(
    spark: SparkSession,
    folder: str,
    days=daily.DEFAULT_EXPORT_RANGES,
    output: str | None = None,
) -> DataFrame:
    """Merge the requested days' tab files into a dataset partitioned by export date.

    The job runs twice, the second time over an overlapping part of the
    days, to show that reruns replace days instead of duplicating them.
    """
    path = output or fresh_dir(spark, "consolidated-exports")
    export_lines = _lines(spark, folder)
    consolidate_exports(export_lines, days, path)
    consolidate_exports(export_lines, days[-1:], path)
    return spark.read.parquet(path).select("export_date", "file_name", "line_no", "line")


def consolidate_exports(export_lines: DataFrame, ranges, path: str) -> None:
    """Write the tab-file lines of the requested days into ``path`` by export date.

    Every requested day is checked before anything is written; only the
    partitions of the requested days are replaced. Each task writes its own
    file per day it holds, so no single task gathers a whole day.
    """
    selected = daily.union_daily_exports(export_lines, ranges)
    (
        selected.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_date")
        .parquet(path)
    )


def missing_export_days(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest entries whose file delivered no lines."""
    return quality.undelivered_files(read_table(spark, folder, FILES), _lines(spark, folder))


def repeated_export_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines delivered more than once, with occurrences and distinct files."""
    return quality.repeated_lines(_lines(spark, folder))


def export_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered or listed file: line, header and empty-line counts, listed, delivered."""
    return quality.file_inventory(_lines(spark, folder), read_table(spark, folder, FILES))
