"""Structured Streaming jobs over arriving event and export-line files.

Every job reads a folder of parquet files as a stream, keeps its progress in
a checkpoint folder and writes through an exactly-once sink: either Spark's
file sink (whose metadata log ignores replayed batches) or ``foreachBatch``
writing each batch to a folder named by its batch id with overwrite, so a
batch replayed after a failure replaces its own earlier output. Stopping a
job at any point and starting it again with the same checkpoint therefore
neither loses nor double-counts rows.

Jobs run with ``trigger(availableNow=True)``: they process everything that
has arrived, in bounded batches, and stop; run them again to pick up new
files, or pass ``continuous=True`` to keep them running.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventrank.functions.columns import is_present
from eventrank.operators import stats
from eventrank.plans import reports
from eventrank.session import checkpoint
from eventrank.sources import events as event_lines
from eventrank.sources.daily import export_date_of_any
from eventrank.sources.schemas import EVENT_RECORDS, EXPORT_LINES


def read_stream(spark: SparkSession, source: str, schema, files_per_batch: int | None) -> DataFrame:
    """A parquet folder as a stream with a declared schema; no limit of files per batch unless given."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _run(writer, continuous: bool) -> StreamingQuery:
    if continuous:
        return writer.start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _snapshot_writer(output: str, publish=None):
    """foreachBatch function replacing the whole result table after every batch.

    Each batch writes a new snapshot folder ``<output>/batch=n``; readers take
    the newest complete snapshot (see :func:`read_latest_snapshot`).
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        result = publish(batch) if publish else batch
        result.write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={batch_id}")

    return write


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """Every row written by a batch writer, without the batch column."""
    df = spark.read.parquet(output)
    return df.drop("batch")


def read_latest_snapshot(spark: SparkSession, output: str) -> DataFrame:
    """The newest snapshot written by a snapshot writer."""
    df = spark.read.parquet(output)
    last = df.agg(F.max("batch").alias("b")).first().b
    return df.where(F.col("batch") == last).drop("batch")


# ---------------------------------------------------------------- export lines


def ingest_export_lines(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Land arriving export lines, unchanged, in a dataset partitioned by export date.

    The export date is the ``yyyyMMdd`` at the start of the file name (after
    ``events-`` for comma shards). The file sink's log makes the output
    exactly-once across restarts.
    """
    lines = read_stream(spark, source, EXPORT_LINES, files_per_batch)
    dated = lines.select(
        export_date_of_any(F.col("file_name")).alias("export_date"), "file_name", "line_no", "line"
    )
    writer = (
        dated.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .partitionBy("export_date")
        .outputMode("append")
        .option("path", output)
    )
    return _run(writer, continuous)


def quarantine_export_lines(
    spark: SparkSession,
    source: str,
    rejected_output: str,
    valid_output: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Validate arriving export lines; rejected lines (with reason) and typed
    valid rows go to two outputs, each batch written once.

    Each batch is read and parsed once. Its parsed rows wait on the executors'
    disks until both outputs are written; ``files_per_batch`` limits their number.
    """
    lines = read_stream(spark, source, EXPORT_LINES, files_per_batch)

    def split(batch: DataFrame, batch_id: int) -> None:
        parsed = event_lines.parse_export_records(batch)
        every = parsed.together.persist(StorageLevel.DISK_ONLY)
        rejected = every.where("reason is not null").select(*parsed.rejected.columns)
        valid = every.where("reason is null").select(*parsed.rows.columns)
        try:
            rejected.write.mode("overwrite").parquet(f"{rejected_output}/batch={batch_id}")
            valid.write.mode("overwrite").parquet(f"{valid_output}/batch={batch_id}")
        finally:
            every.unpersist()

    writer = lines.writeStream.foreachBatch(split).option("checkpointLocation", checkpoint_dir)
    return _run(writer, continuous)


# ---------------------------------------------------------------- event records


def running_actor_stats(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Running event count and mention sum and mean per first-actor country.

    The aggregation state holds one row per country; after every batch the
    whole table is published as a new snapshot.
    """
    rows = read_stream(spark, source, EVENT_RECORDS, files_per_batch).where(
        is_present("actor1_country")
    )
    agg = rows.groupBy(F.col("actor1_country").alias("actor")).agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum("num_mentions").alias("_sum"),
        F.count("num_mentions").alias("_n"),
    )

    def publish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "actor",
            "event_count",
            F.coalesce(F.col("_sum"), F.lit(0)).cast("bigint").alias("sum_mentions"),
            F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("avg_mentions"),
        )

    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output, publish))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, continuous)


def running_pair_weights(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint_dir: str,
    *,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Running interaction edge weights ``(src, dst, weight)`` between countries."""
    rows = read_stream(spark, source, EVENT_RECORDS, files_per_batch)
    keep = is_present("actor1_country") & is_present("actor2_country") & (
        F.col("actor1_country") != F.col("actor2_country")
    )
    agg = (
        rows.where(keep)
        .groupBy(F.col("actor1_country").alias("src"), F.col("actor2_country").alias("dst"))
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    writer = (
        agg.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, continuous)


def running_daily_actor_counts(
    spark: SparkSession,
    source: str,
    output: str,
    late_output: str,
    checkpoint_dir: str,
    *,
    max_days_late: int = 7,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Events per country and event day, accepting events up to ``max_days_late`` late.

    A row counts when its event day is at most ``max_days_late`` days before
    the date it was exported; older rows go to ``late_output`` instead. The
    counts are kept in update mode: each batch appends the keys it changed,
    with their new totals, under its batch id, and the latest total of each
    key is the result (see :func:`read_daily_counts`). Lateness depends on a
    row's own dates only, never on the order in which files arrive, so there is
    no watermark; the state is one number per country and day. Returns the
    queries that write late rows and counts.
    """
    rows = read_stream(spark, source, EVENT_RECORDS, files_per_batch).where(
        is_present("actor1_country")
    )
    export_day = F.to_date("added_at")
    on_time = F.datediff(export_day, F.col("event_day")) <= max_days_late
    tagged = rows.select(
        F.col("actor1_country").alias("actor"),
        "event_day",
        on_time.alias("on_time"),
        "global_event_id",
        "added_at",
    )

    def late_rows(batch: DataFrame, batch_id: int) -> None:
        late = batch.where(~F.col("on_time")).drop("on_time")
        late.write.mode("overwrite").parquet(f"{late_output}/batch={batch_id}")

    late_query = (
        tagged.writeStream.foreachBatch(late_rows)
        .option("checkpointLocation", f"{checkpoint_dir}/late")
    )
    counts = (
        tagged.where(F.col("on_time"))
        .groupBy("actor", "event_day")
        .agg(F.count(F.lit(1)).alias("event_count"))
    )

    def changed(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{output}/batch={batch_id}"
        )

    count_query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(changed)
        .option("checkpointLocation", f"{checkpoint_dir}/counts")
    )
    return _run(late_query, continuous), _run(count_query, continuous)


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest count of each (actor, event day) written by the update stream."""
    changes = spark.read.parquet(output)
    return changes.groupBy("actor", "event_day").agg(
        F.max_by("event_count", "batch_id").alias("event_count")
    )


def live_influence_report(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint_dir: str,
    *,
    iterations: int = 10,
    files_per_batch: int | None = None,
    continuous: bool = False,
) -> StreamingQuery:
    """Keep the influence report current as events arrive.

    The stream maintains the pair summary (one row per country pair, so the
    state stays small however many events arrive); after each batch the
    report is recomputed from the whole summary and published as a new
    snapshot. After the last batch it equals the batch report over all rows.
    """
    rows = read_stream(spark, source, EVENT_RECORDS, files_per_batch)
    pairs = stats.pair_summary(rows)

    def publish(batch: DataFrame) -> DataFrame:
        summary = checkpoint(batch)
        return reports.influence_report(summary, iterations, materialize=False)

    writer = (
        pairs.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_writer(output, publish))
        .option("checkpointLocation", checkpoint_dir)
    )
    return _run(writer, continuous)
