"""Raw text lines of export and edge-list files.

Lines arrive either as a table of ``(file_name, line_no, line)`` rows, as a
loader that keeps line identity delivers them, or as files in storage read
through :func:`read_line_files`. Every other reader in this package works on
that line table.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventrank.functions.columns import matches_glob

# Header lines of comma-delimited export files carry this column name.
HEADER_MARKER = "Actor1CountryCode"

# File-name patterns of the two export layouts: tab files end in upper-case
# ".CSV" (yyyyMMdd.export....CSV), comma shards in lower-case ".csv".
TAB_FILES = "*.CSV"
COMMA_FILES = "*.csv"


def read_line_files(spark: SparkSession, path_pattern: str | list[str]) -> DataFrame:
    """Read text files matched by a path glob into ``(file_name, line_no, line)``.

    ``file_name`` is the file's base name. Text scans split large files
    between tasks, so no line number exists; ``line_no`` is null.
    """
    paths = [path_pattern] if isinstance(path_pattern, str) else list(path_pattern)
    raw = spark.read.text(paths)
    return raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.lit(None).cast(T.LongType()).alias("line_no"),
        F.col("value").alias("line"),
    )


def select_files(lines: DataFrame, pattern: str, *others: str) -> DataFrame:
    """Keep the lines of files whose name matches a glob such as ``*.csv``, or one of several."""
    return lines.where(reduce(or_, [matches_glob("file_name", p) for p in (pattern, *others)]))


def drop_header_lines(lines: DataFrame, marker: str = HEADER_MARKER, file_pattern: str | None = None) -> DataFrame:
    """Drop every line containing the header marker, wherever it occurs.

    The test is a case-sensitive substring test, so a data line that
    mentions the marker in any field goes too, as do headers repeated in the
    middle of a file. Empty and repeated lines are kept. With ``file_pattern``,
    lines of other files are kept whatever they hold.
    """
    header = F.col("line").contains(marker)
    if file_pattern:
        header = matches_glob("file_name", file_pattern) & header
    return lines.where(~header)


def strip_final_carriage_return(line):
    """Remove one trailing carriage return left by CRLF line endings."""
    return F.regexp_replace(line, r"\r\z", "")
