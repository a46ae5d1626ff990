"""Number-to-text rendering for report lines.

Report lines print a double the way Python 2's ``str(float)`` did: twelve
significant digits (``'%.12g'``), trailing zeros dropped, and ``.0`` kept on
whole values, so 1.85 prints as ``1.85``, 6 as ``6.0`` and 13/30 as
``0.433333333333``. Integral columns print as plain integers and null prints
as empty text.

The rendering is composed from built-in expressions: Java's ``%.11e`` yields
the twelve rounded significant digits and the decimal exponent, and string
functions lay them out in fixed or exponential form as ``%g`` would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIGNIFICANT_DIGITS = 12


def _strip_zeros(c: Column) -> Column:
    return F.regexp_replace(c, "0+$", "")


def double_text(x: Column) -> Column:
    """Render a DOUBLE column as Python 2 ``str(float)`` text; null stays null."""
    p = SIGNIFICANT_DIGITS
    sci = F.format_string(f"%.{p - 1}e", x)
    negative = sci.startswith("-")
    body = F.regexp_replace(sci, "^-", "")
    digits = F.regexp_replace(F.substring_index(body, "e", 1), r"\.", "")
    exponent = F.substring_index(body, "e", -1).cast("int")

    int_part = F.substring(digits, F.lit(1), exponent + 1)
    frac_part = _strip_zeros(F.substring(digits, exponent + 2, F.lit(p)))
    fixed_non_negative = F.concat(
        int_part, F.lit("."), F.when(frac_part == "", F.lit("0")).otherwise(frac_part)
    )
    fixed_negative = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), _strip_zeros(digits)
    )
    tail = _strip_zeros(F.substring(digits, F.lit(2), F.lit(p)))
    exponential = F.concat(
        F.substring(digits, 1, 1),
        F.when(tail == "", F.lit("")).otherwise(F.concat(F.lit("."), tail)),
        F.lit("e"),
        F.when(exponent < 0, F.lit("-")).otherwise(F.lit("+")),
        F.when(F.abs(exponent) < 10, F.lit("0")).otherwise(F.lit("")),
        F.abs(exponent).cast("string"),
    )
    magnitude = (
        F.when((exponent >= 0) & (exponent < p), fixed_non_negative)
        .when((exponent < 0) & (exponent >= -4), fixed_negative)
        .otherwise(exponential)
    )
    finite = F.concat(F.when(negative, F.lit("-")).otherwise(F.lit("")), magnitude)
    return (
        F.when(x.isNull(), F.lit(None).cast("string"))
        .when(F.isnan(x), F.lit("nan"))
        .when(x == float("inf"), F.lit("inf"))
        .when(x == float("-inf"), F.lit("-inf"))
        .otherwise(finite)
    )


def python_number_text(x: Column, data_type: T.DataType | None = None) -> Column:
    """Render a number for a report line; null becomes empty text.

    ``data_type`` picks the rule: floating types use :func:`double_text`,
    every other type prints as its plain string form.
    """
    if data_type is None or isinstance(data_type, (T.DoubleType, T.FloatType)):
        text = double_text(x.cast("double"))
    else:
        text = x.cast("string")
    return F.coalesce(text, F.lit(""))
