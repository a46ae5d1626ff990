"""Readers: typed event tables, raw export lines and whitespace edge lists."""

from eventrank.sources.daily import DEFAULT_EXPORT_RANGES, union_daily_exports
from eventrank.sources.edges import read_edge_list
from eventrank.sources.lines import (
    drop_header_lines,
    read_line_files,
    select_files,
)
from eventrank.sources.malformed import Parsed
from eventrank.sources.tables import read_table

__all__ = [
    "DEFAULT_EXPORT_RANGES",
    "Parsed",
    "drop_header_lines",
    "read_edge_list",
    "read_line_files",
    "read_table",
    "select_files",
    "union_daily_exports",
]
