"""Column expressions for missing values, delimited fields and number parsing.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM. They are written to give the same
answer whatever the session's ANSI setting: out-of-range indexes and
unparsable text become null instead of raising.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number as export files write mentions: optional sign, digits with
# an optional fraction (or a bare fraction) and an optional exponent.
# "3", "2.5", "1e2" and "-.5" match; "", "abc", "n/a", "1_0" and "1d" do not.
DECIMAL_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Digits only, as record ids and whole-number counts are written.
DIGITS_PATTERN = r"^[0-9]+\z"

# A calendar day written as yyyyMMdd.
YYYYMMDD_PATTERN = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_present(c: Column | str) -> Column:
    """True when a key is present: neither null nor the empty string.

    Codes are compared exactly, so ``' '`` and ``'usa'`` are present values.
    """
    c = _col(c)
    return c.isNotNull() & (c != F.lit(""))


def missing_to_null(c: Column | str) -> Column:
    """Map the empty string to null, keeping every other value as is."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def split_fields(line: Column | str, delimiter: str) -> Column:
    """Split a line on a literal delimiter, keeping empty and trailing fields.

    Quotes mean nothing, as in the export format: a quoted comma splits too.
    """
    return F.split(_col(line), re.escape(delimiter), -1)


def split_whitespace(line: Column | str) -> Column:
    """Split a line on runs of whitespace without trimming it first.

    A leading separator therefore yields an empty first piece, and a trailing
    one an empty last piece, exactly as a regex split on ``\\s+`` does.
    """
    return F.split(_col(line), r"\s+", -1)


def field(fields: Column | str, index: int) -> Column:
    """The 0-based ``index``-th element of an array, or null when it is short."""
    return F.get(_col(fields), F.lit(index))


def parse_decimal(text: Column | str) -> Column:
    """Parse mention text: trim spaces, accept a decimal number, else null."""
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(DECIMAL_NUMBER_PATTERN), trimmed.try_cast("double"))


def is_valid_decimal(text: Column | str) -> Column:
    """True when :func:`parse_decimal` accepts the text (null text is invalid)."""
    return F.coalesce(F.trim(_col(text)).rlike(DECIMAL_NUMBER_PATTERN), F.lit(False))


def is_digits(text: Column | str) -> Column:
    """True for a non-empty run of ASCII digits."""
    return F.coalesce(_col(text).rlike(DIGITS_PATTERN), F.lit(False))


def yyyymmdd_to_date(text: Column | str) -> Column:
    """A ``yyyyMMdd`` string as a DATE; null unless it is a real calendar day."""
    text = _col(text)
    return F.when(text.rlike(YYYYMMDD_PATTERN), F.try_to_date(text, "yyyyMMdd"))


def glob_to_regex(pattern: str) -> str:
    """Translate a file-name glob (``*``, ``?``, ``[...]``) to an anchored regex.

    Matching is case-sensitive, so ``*.csv`` and ``*.CSV`` select different
    files, which is how the two export layouts are told apart.
    """
    out = ["^"]
    i = 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[":
            end = pattern.find("]", i + 1)
            if end == -1:
                out.append(re.escape(ch))
            else:
                body = pattern[i + 1 : end]
                if body.startswith("!"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = end
        else:
            out.append(re.escape(ch))
        i += 1
    out.append("$")
    return "".join(out)


def matches_glob(name: Column | str, pattern: str) -> Column:
    """True when a file name matches a glob pattern."""
    return _col(name).rlike(glob_to_regex(pattern))


def url_host(url: Column | str) -> Column:
    """Lower-cased host of a URL: the text between ``://`` and the next ``/``.

    Null when the URL is null or has no ``://``.
    """
    url = _col(url)
    return F.when(url.contains("://"), F.lower(F.regexp_extract(url, r"://([^/]*)", 1)))
