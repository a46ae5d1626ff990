"""A clean table of events, partitioned by export day and loaded delivery by delivery.

Exports repeat events, within a file, across files and on later days. The table
holds each event once, as its earliest line gives it, whatever the order in which
files are loaded: a line that turns out to be earlier than the one already loaded
replaces it, even under another day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventrank.plans import sinks
from eventrank.session import checkpoint, fresh_dir
from eventrank.sources import events
from eventrank.sources.tables import read_table

EVENT = (
    "global_event_id BIGINT, event_day DATE, actor1_country STRING, actor2_country STRING, event_code STRING, "
    "num_mentions BIGINT, export_day DATE, source_url STRING, file_name STRING, line_no BIGINT"
)


def read_events(spark: SparkSession, table: str) -> DataFrame:
    """The events of a loaded table; an empty one where nothing was loaded yet."""
    try:
        # Rows without an id only mark days that were emptied.
        rows = spark.read.schema(EVENT).parquet(table).where("global_event_id is not null")
    except AnalysisException:
        return spark.createDataFrame([], EVENT)
    return rows.select(*(c.split(" ")[0] for c in EVENT.split(", ")))


def load_events(lines: DataFrame, table: str, quarantine: str | None = None) -> None:
    """Merge export lines of both layouts into ``table``; invalid lines go to ``quarantine``.

    Of an event's lines, the one of the earliest export day counts, then the one of
    the smallest file name and line number. Only the days that gain or lose a row
    are written anew, each by several tasks if it is large. Loading lines again
    changes nothing, and repeats what a failed load left undone.
    """
    spark = lines.sparkSession
    valid = sinks.accepted_rows(events.parse_export_records(lines), quarantine)
    earliest = F.struct("export_day", "file_name", "line_no")
    of_each = valid.groupBy("global_event_id").agg(F.min_by(F.struct(*valid.columns), earliest).alias("event"))
    delivered = checkpoint(of_each.select("event.*"))

    present = read_events(spark, table)
    # Only ids and the three columns that decide are read of the rest of the table.
    key = ["global_event_id", "export_day", "file_name", "line_no"]
    met = present.select(*key).join(delivered.select("global_event_id"), "global_event_id", "left_semi")
    lines_of = met.withColumn("loaded", F.lit(True)).unionByName(delivered.select(*key).withColumn("loaded", F.lit(False)))
    decided = lines_of.groupBy("global_event_id").agg(
        F.min(earliest).alias("first"),
        F.min_by("loaded", F.struct(earliest, ~F.col("loaded"))).alias("stays"),
        F.collect_set(F.when(F.col("loaded"), F.struct("export_day", "file_name", "line_no"))).alias("loaded"),
    )
    lost = F.filter("loaded", lambda line: line != F.col("first"))
    decided = checkpoint(decided.select("global_event_id", "first", "stays", lost.alias("lost")).where("not stays or size(lost) > 0"))

    gained = delivered.join(decided.where("not stays").select("global_event_id"), "global_event_id", "left_semi")
    leaving = decided.select("global_event_id", F.explode("lost").alias("line")).select("global_event_id", "line.*")
    days = checkpoint(gained.select("export_day").union(leaving.select("export_day")).distinct())
    if days.isEmpty():
        return
    # There is one row per calendar day here.
    kept = present.join(F.broadcast(days), "export_day", "left_semi").alias("p")
    # Lines read from text files have no number.
    kept = kept.join(leaving.alias("l"), [F.col(f"p.{c}").eqNullSafe(F.col(f"l.{c}")) for c in key], "left_anti")
    marks = days.select(*(F.col(c) if c == "export_day" else F.lit(None).cast(present.schema[c].dataType).alias(c) for c in present.columns))
    # The days to be replaced are read here, so their new content is set aside before it takes their place.
    content = checkpoint(kept.select(*present.columns).unionByName(gained).unionByName(marks))
    # Small days share a task, and large ones are split between several.
    content = content.hint("rebalance", "export_day")
    content.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("export_day").parquet(table)


def load_events_from_exports(
    spark: SparkSession, folder: str, table: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Load all export lines into the events table, each event once, and return the table."""
    path = table or fresh_dir(spark, "events")
    load_events(read_table(spark, folder, "export_lines"), path, quarantine)
    return read_events(spark, path)
