"""Whitespace-separated edge lists (``source target`` per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventrank.functions.columns import field, split_whitespace
from eventrank.sources.malformed import Parsed, check_mode, parsed_lines, with_computed


def read_edge_list(link_lines: DataFrame, *, on_malformed: str = "quarantine") -> Parsed:
    """Parse edge-list lines into ``(file_name, line_no, src, dst)``.

    A line splits on runs of whitespace; the first piece is the source, the
    second the target, and later pieces are ignored. Nothing is trimmed, so
    a leading separator gives the source ``''``, and ``#`` is ordinary text.
    Lines with fewer than two pieces (empty lines, single tokens) are
    malformed. Repeated edges and self-loops are kept.
    """
    check_mode(on_malformed)
    split = with_computed(
        link_lines.select("file_name", "line_no", "line"), "_pieces", split_whitespace("line")
    )
    with_reason = split.withColumn(
        "reason", F.when(F.size("_pieces") < 2, F.lit("too_few_pieces"))
    )
    columns = ["file_name", "line_no", field("_pieces", 0).alias("src"), field("_pieces", 1).alias("dst")]
    return parsed_lines(with_reason, columns, on_malformed, "edge line")
