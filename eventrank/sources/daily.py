"""Daily export files addressed by the date in their names."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrank.functions.columns import yyyymmdd_to_date
from eventrank.sources.lines import TAB_FILES, select_files

# The export days merged into one local input: 1-9 and 11-16 November 2016
# (10 November is left out).
DEFAULT_EXPORT_RANGES = (
    (dt.date(2016, 11, 1), dt.date(2016, 11, 9)),
    (dt.date(2016, 11, 11), dt.date(2016, 11, 16)),
)


def requested_days(ranges) -> list[dt.date]:
    """Every day of a list of inclusive ``(first, last)`` date ranges, once."""
    days: set[dt.date] = set()
    for first, last in ranges:
        day = first
        while day <= last:
            days.add(day)
            day += dt.timedelta(days=1)
    return sorted(days)


def export_date_of(file_name) -> Column:
    """The export date written at the start of a tab file's name (yyyyMMdd)."""
    return yyyymmdd_to_date(F.substring(file_name, 1, 8))


def export_date_of_any(file_name) -> Column:
    """Export date of either layout: ``yyyyMMdd...`` or ``events-yyyyMMdd-...``."""
    return yyyymmdd_to_date(F.regexp_extract(file_name, r"^(?:events-)?([0-9]{8})", 1))


def dated_tab_lines(export_lines: DataFrame, file_pattern: str = TAB_FILES) -> DataFrame:
    """Tab-file lines with their file's export date."""
    return select_files(export_lines, file_pattern).select(
        export_date_of(F.col("file_name")).alias("export_date"),
        "file_name",
        "line_no",
        "line",
    )


def named_for(file_name, ranges) -> Column:
    """Whether a tab file's name begins with a day of one of the ranges.

    A plain comparison of the name, which a Parquet scan can use to skip row groups.
    """
    within = [
        (F.col(file_name) >= f"{first:%Y%m%d}") & (F.col(file_name) < f"{last + dt.timedelta(days=1):%Y%m%d}")
        for first, last in ranges
    ]
    return reduce(Column.__or__, within, F.lit(False))


def check_days_present(dated_lines: DataFrame, days: list[dt.date]) -> None:
    """Raise unless every requested day has at least one line.

    The requested days form a short list given by the caller; only the
    distinct dates present among them come back to the driver.
    """
    wanted = F.col("export_date").isin(days)
    present = {
        r.export_date
        for r in dated_lines.where(wanted).select("export_date").distinct().collect()
    }
    missing = [d for d in days if d not in present]
    if missing:
        raise ValueError(
            "no export file for requested day(s): " + ", ".join(d.isoformat() for d in missing)
        )


def union_daily_exports(
    export_lines: DataFrame,
    ranges=DEFAULT_EXPORT_RANGES,
    *,
    file_pattern: str = TAB_FILES,
) -> DataFrame:
    """All lines of the tab export files whose date lies in one of the ranges.

    Lines are unchanged and repeats across files are kept
    (``UNION ALL``). A requested day without a file is an error, raised
    before anything is returned.
    """
    days = requested_days(ranges)
    dated = dated_tab_lines(export_lines.where(named_for("file_name", ranges)), file_pattern)
    check_days_present(dated, days)
    return dated.where(F.col("export_date").isin(days))
