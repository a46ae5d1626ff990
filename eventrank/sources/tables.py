"""Parquet tables addressed by folder and name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``.

    Parquet keeps filters and column pruning in the scan, so a job that needs
    three columns of a wide event table reads only those three.
    """
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
