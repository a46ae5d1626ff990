"""Session settings, checkpoint and work folders.

Iterative jobs cut their lineage with reliable checkpoints, and jobs with file
outputs write into fresh folders. Both live under the shared folder named by
the session's ``spark.checkpoint.dir`` (or ``SparkContext.setCheckpointDir``),
so they survive the loss of an executor and are visible to every node.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings that suit the jobs in this package: adaptive execution re-plans
# joins and coalesces shuffle partitions at run time, and splits skewed join
# partitions when one key holds a large share of the rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    Taken from the SparkContext or ``spark.checkpoint.dir``. When neither is
    set and Spark runs in local mode, a fresh local folder is set so that
    single-machine runs and tests work; on a cluster an unset folder is an
    error, because a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (for example on HDFS or "
                "an object store) before running iterative or file-writing jobs"
            )
        configured = tempfile.mkdtemp(prefix="eventrank-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/eventrank-work/{name}-{uuid.uuid4().hex}"


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set one SQL setting for the duration of a block, then restore it."""
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def checkpoint(df: DataFrame, *, keep_partitioning: bool = False) -> DataFrame:
    """Materialise ``df`` into the reliable checkpoint folder and cut lineage.

    With ``keep_partitioning`` the checkpointed data keeps the hash
    partitioning of the plan that produced it, so later joins and
    aggregations on the same key plan no exchange. Adaptive execution would
    hide that partitioning, so it is switched off for this one job; the
    callers that ask for it fix their partitioning explicitly.
    """
    checkpoint_root(df.sparkSession)
    if not keep_partitioning:
        return df.checkpoint(eager=True)
    with session_conf(df.sparkSession, "spark.sql.adaptive.enabled", "false"):
        return df.checkpoint(eager=True)
