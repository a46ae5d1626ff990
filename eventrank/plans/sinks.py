"""Report sinks: text layouts, ordered single files and appending folders.

Lines are rendered by Spark expressions (see
:mod:`eventrank.functions.text`), never by collecting rows to the driver.
Doubles print with twelve significant digits (``1.85``, ``6.0``,
``0.433333333333``), counts as plain integers and null as empty text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.text import python_number_text
from eventrank.session import fresh_dir
from eventrank.sources.malformed import Parsed

LAYOUTS = ("sentence", "tab", "semicolon", "tuple")


def _num(df: DataFrame, name: str) -> Column:
    return python_number_text(F.col(name), df.schema[name].dataType)


def _text(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def render_line(df: DataFrame, layout: str, key: str = "actor", metric: str | None = None) -> Column:
    """The text of one report row in a layout.

    * ``sentence``: ``A has rank: R.``
    * ``tab``: ``A<TAB>R`` followed by ``<TAB>metric`` when a metric is given
    * ``semicolon``: ``A ; R.``
    * ``tuple``: ``('A', R, metric)`` (or ``('A', R)`` without a metric)
    * ``csv``: ``A,R`` followed by ``,metric`` when a metric is given
    """
    a, r = _text(key), _num(df, "rank")
    m = _num(df, metric) if metric else None
    if layout == "sentence":
        return F.concat(a, F.lit(" has rank: "), r, F.lit("."))
    if layout == "semicolon":
        return F.concat(a, F.lit(" ; "), r, F.lit("."))
    if layout in ("tab", "csv"):
        sep = F.lit("\t" if layout == "tab" else ",")
        parts = [a, sep, r] + ([sep, m] if m is not None else [])
        return F.concat(*parts)
    if layout == "tuple":
        parts = [F.lit("('"), a, F.lit("', "), r] + ([F.lit(", "), m] if m is not None else [])
        return F.concat(*parts, F.lit(")"))
    raise ValueError(f"unknown layout {layout!r}")


def render_result_lines(report: DataFrame) -> DataFrame:
    """Every report row in the four layouts: ``(layout, actor, line)``.

    ``report`` needs ``actor, rank, event_count, avg_mentions``. The tab
    layout carries the event count, the tuple layout the mean mentions.
    """
    metrics = {"sentence": None, "tab": "event_count", "semicolon": None, "tuple": "avg_mentions"}
    parts = [
        report.select(
            F.lit(layout).alias("layout"),
            F.col("actor"),
            render_line(report, layout, "actor", metrics[layout]).alias("line"),
        )
        for layout in LAYOUTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_ordered_text(
    df: DataFrame,
    line: Column,
    path: str,
    *,
    order: list[Column],
    mode: str = "errorifexists",
    single_file: bool = True,
) -> None:
    """Write rendered lines in order.

    With ``single_file`` the rows go to one partition that is sorted there,
    which guarantees one ordered part file (sorting first and repartitioning
    afterwards would not). Otherwise a range-partitioned sort writes part
    files whose name order is the row order. ``mode="errorifexists"`` refuses
    an existing path; ``"append"`` adds part files next to earlier ones.
    """
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(*order)
    else:
        ordered = df.orderBy(*order)
    ordered.select(line.alias("value")).write.mode(mode).text(path)


def write_report_lines(
    report: DataFrame,
    path: str,
    layout: str,
    *,
    metric: str | None = None,
    key: str = "actor",
    mode: str = "errorifexists",
    single_file: bool = True,
) -> None:
    """Write a report as text lines of one layout, ordered by rank then key."""
    write_ordered_text(
        report,
        render_line(report, layout, key, metric),
        path,
        order=[F.col("rank").asc(), F.col(key).asc()],
        mode=mode,
        single_file=single_file,
    )


def sink_single_text(report: DataFrame, path: str) -> None:
    """One text file of ``('actor', rank, avg_mentions)`` lines; fails if the path exists."""
    write_report_lines(report, path, "tuple", metric="avg_mentions", mode="errorifexists")


def sink_append_csv(report: DataFrame, folder: str, metric: str = "event_count") -> None:
    """Append headerless ``actor,rank,metric`` lines; every run appends again."""
    write_report_lines(report, folder, "csv", metric=metric, mode="append")


def sink_append_tsv(ranks: DataFrame, folder: str, key: str = "actor") -> None:
    """Append headerless ``actor<TAB>rank`` lines; every run appends again."""
    write_report_lines(ranks, folder, "tab", key=key, mode="append")


def read_single_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back a folder holding one text file as ``(line_no, line)``.

    The file is a report of at most one line per actor, read whole so that
    line numbers follow the file's order.
    """
    whole = spark.read.text(path, wholetext=True)
    body = F.regexp_replace(F.col("value"), "\n$", "")
    return whole.select(F.posexplode(F.split(body, "\n", -1)).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("bigint").alias("line_no"), "line"
    )


def read_line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """``(line, copies)``: each distinct line of a folder of text files and its count."""
    return (
        spark.read.text(folder)
        .groupBy(F.col("value").alias("line"))
        .agg(F.count(F.lit(1)).alias("copies"))
    )


def accepted_rows(parsed: Parsed, quarantine: str | None = None, on_malformed: str = "quarantine") -> DataFrame:
    """The parsed rows of a read, after its rejected lines are written to a table.

    The table keeps each line's file name, number, text and reason. Without a
    path it lies in a fresh ``quarantine-`` folder under the shared checkpoint
    folder. The input is read once: its few parsed columns are written there too,
    apart from the rejected lines, and the result reads them back. The modes
    ``fail`` and ``drop`` write nothing.
    """
    if on_malformed != "quarantine":
        return parsed.rows
    spark = parsed.rows.sparkSession
    folder = fresh_dir(spark, "parsed-lines")
    every = parsed.together.withColumn("accepted", F.col("reason").isNull())
    every.write.partitionBy("accepted").parquet(folder)
    written = spark.read.schema(every.schema).parquet(folder)
    rejected = written.where("not accepted").select("file_name", "line_no", "line", "reason")
    rejected.write.mode("errorifexists").parquet(quarantine or fresh_dir(spark, "quarantine"))
    return written.where("accepted").select(*parsed.rows.columns)
