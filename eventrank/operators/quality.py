"""Data-quality checks over event records and export deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.functions.columns import is_present
from eventrank.session import checkpoint
from eventrank.sources.lines import HEADER_MARKER


def deduplicate_events(events: DataFrame, key: str = "global_event_id") -> DataFrame:
    """One row per event id; repeated deliveries are exact copies, so any copy is kept.

    One shuffle on the id, which is close to unique, so no task is skewed.
    """
    return events.dropDuplicates([key])


def unknown_codes(
    events: DataFrame,
    countries: DataFrame,
    columns=("actor1_country", "actor2_country", "action_country"),
    code: str = "country_code",
) -> DataFrame:
    """Codes used in events but absent from the country list, with cell counts.

    Codes are compared exactly, so case and trailing spaces make a code
    unknown. The cells are counted per code first, with partial aggregation,
    so the anti join against the country list sees one row per distinct code.
    """
    cells = events.select(
        F.explode(F.array(*[F.col(c) for c in columns])).alias("code")
    ).where(is_present("code"))
    counted = cells.groupBy("code").agg(F.count(F.lit(1)).alias("occurrences"))
    listed = countries.select(F.col(code).alias("code")).distinct()
    return counted.join(listed, "code", "left_anti")


def late_event_share(events: DataFrame, lateness_days: int = 1) -> DataFrame:
    """Per export day: events, events more than ``lateness_days`` late, and their share."""
    day = F.to_date("added_at")
    late = F.datediff(day, F.col("event_day")) > lateness_days
    return (
        events.select(day.alias("export_day"), late.alias("_late"))
        .groupBy("export_day")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count(F.when(F.col("_late"), 1)).alias("late_events"),
        )
        .select(
            "export_day", "events", "late_events", (F.col("late_events") / F.col("events")).alias("late_share")
        )
    )


def repeated_lines(export_lines: DataFrame, marker: str = HEADER_MARKER) -> DataFrame:
    """Data lines delivered more than once: ``(line, occurrences, files)``.

    Data lines are non-empty and free of the header marker; text is compared
    exactly, carriage returns included.

    A line whose hash occurs once is not repeated. The hashes are therefore counted
    first, in a scan of their own, and only lines that share one are grouped by their text.
    """
    data = export_lines.where((F.col("line") != "") & ~F.col("line").contains(marker))
    text_hash = F.xxhash64("line")
    # Kept apart, so that its size is known when it is joined and a very common line can be spread.
    shared = checkpoint(data.groupBy(text_hash.alias("hash")).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash"))
    candidates = data.join(shared, text_hash == F.col("hash"), "left_semi")
    per_file = candidates.groupBy("line", "file_name").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_file.groupBy("line")
        .agg(F.sum("n").alias("occurrences"), F.count(F.lit(1)).alias("files"))
        .where(F.col("occurrences") > 1)
        .select("line", F.col("occurrences").cast("bigint"), F.col("files").cast("bigint"))
    )


def file_inventory(
    export_lines: DataFrame, export_files: DataFrame, marker: str = HEADER_MARKER
) -> DataFrame:
    """Per file seen in the lines or the manifest: line, header and empty-line
    counts, whether the manifest lists it and whether it delivered lines."""
    line = F.col("line")
    delivered = export_lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(line.contains(marker), 1)).alias("header_lines"),
        F.count(F.when((line == "") | (line == "\r"), 1)).alias("empty_lines"),
    )
    listed = export_files.select("file_name", F.lit(True).alias("_listed")).distinct()
    joined = delivered.join(listed, "file_name", "full_outer")
    return joined.select(
        "file_name",
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce("header_lines", F.lit(0)).cast("bigint").alias("header_lines"),
        F.coalesce("empty_lines", F.lit(0)).cast("bigint").alias("empty_lines"),
        F.coalesce("_listed", F.lit(False)).alias("listed"),
        (F.coalesce("lines", F.lit(0)) > 0).alias("delivered"),
    )


def undelivered_files(export_files: DataFrame, export_lines: DataFrame) -> DataFrame:
    """Manifest entries whose file delivered no lines: ``(file_name, export_date, layout)``."""
    seen = export_lines.select("file_name").distinct()
    return export_files.join(seen, "file_name", "left_anti").select(
        "file_name", "export_date", "layout"
    )
