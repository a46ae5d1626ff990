"""How readers treat malformed input lines.

Every reader returns the rows it could parse together with the lines it
rejected, each with the rule it broke. The caller picks a mode:

* ``"quarantine"`` (default): bad lines are kept out of the result and are
  available, with their reason, as ``Parsed.rejected``;
* ``"fail"``: the first bad line met by the job raises an error;
* ``"drop"``: as quarantine, for callers that do not keep the rejects.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("quarantine", "fail", "drop")


class Parsed(NamedTuple):
    """Parsed rows and rejected lines of one read."""

    rows: DataFrame
    rejected: DataFrame
    # Every line with its parsed columns, and with ``line`` and ``reason`` where it is rejected,
    # for jobs that need both results from one pass over the input.
    together: DataFrame


def parsed_lines(checked: DataFrame, columns: list[Column | str], mode: str, what: str) -> Parsed:
    """The result of a read from its lines with their ``reason``, null on a valid line.

    ``columns`` select what a valid line holds, ``file_name`` and ``line_no`` among them.
    """
    reason = F.col("reason")
    bad_line = F.when(reason.isNotNull(), F.col("line")).alias("line")
    return Parsed(
        keep_valid(checked, reason, mode, what).select(*columns),
        checked.where(reason.isNotNull()).select("file_name", "line_no", "line", "reason"),
        checked.select(*columns, bad_line, "reason"),
    )


def check_mode(mode: str) -> str:
    if mode not in MODES:
        raise ValueError(f"on_malformed must be one of {MODES}, got {mode!r}")
    return mode


def keep_valid(df: DataFrame, reason: Column, mode: str, what: str) -> DataFrame:
    """Rows whose ``reason`` is null; in ``fail`` mode a bad row raises.

    The check sits in a filter, which Catalyst never prunes, so the job fails
    even when no later step reads the offending field.
    """
    check_mode(mode)
    if mode == "fail":
        message = F.concat(F.lit(f"malformed {what}: "), reason)
        return df.where(F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
    return df.where(reason.isNull())


def with_computed(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add ``expr`` as column ``name``, computed once per row.

    Filters on columns derived from an alias are normally rewritten to use
    the aliased expression itself, so an expensive value such as a split
    line would be recomputed for every check that reads it. A one-element
    generator keeps the value as a real column that later filters read
    instead of recomputing it.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))
