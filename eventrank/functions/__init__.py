"""Column expressions shared by every job."""

from eventrank.functions.columns import (
    DECIMAL_NUMBER_PATTERN,
    field,
    glob_to_regex,
    is_present,
    matches_glob,
    missing_to_null,
    parse_decimal,
    split_fields,
    split_whitespace,
    url_host,
    yyyymmdd_to_date,
)
from eventrank.functions.text import python_number_text

__all__ = [
    "DECIMAL_NUMBER_PATTERN",
    "field",
    "glob_to_regex",
    "is_present",
    "matches_glob",
    "missing_to_null",
    "parse_decimal",
    "python_number_text",
    "split_fields",
    "split_whitespace",
    "url_host",
    "yyyymmdd_to_date",
]
