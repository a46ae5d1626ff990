"""Helpers that add results to rows without touching the columns they came with."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, **columns: Column) -> DataFrame:
    """Keep each whole input row as the struct ``row`` beside newly computed columns.

    Whatever the input's columns are called, they cannot clash with the new ones;
    ``select("row.*")`` restores them.
    """
    return df.select(F.struct("*").alias("row"), *(c.alias(n) for n, c in columns.items()))


def words_count(text: Column) -> Column:
    """Number of words between spaces and control characters tab to carriage return; null has 0."""
    squeezed = F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\x20\x09-\x0D]+", "x")
    return F.length(F.regexp_replace(squeezed, r"[\x20\x09-\x0D]+", "")).cast("long")
