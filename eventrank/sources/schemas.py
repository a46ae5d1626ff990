"""Declared schemas of the input tables, for streaming reads and typed output."""

from __future__ import annotations

from pyspark.sql import types as T

EVENT_RECORDS = T.StructType(
    [
        T.StructField("global_event_id", T.LongType()),
        T.StructField("event_day", T.DateType()),
        T.StructField("actor1_code", T.StringType()),
        T.StructField("actor1_name", T.StringType()),
        T.StructField("actor1_country", T.StringType()),
        T.StructField("actor2_code", T.StringType()),
        T.StructField("actor2_name", T.StringType()),
        T.StructField("actor2_country", T.StringType()),
        T.StructField("is_root_event", T.BooleanType()),
        T.StructField("event_code", T.StringType()),
        T.StructField("event_root_code", T.StringType()),
        T.StructField("quad_class", T.IntegerType()),
        T.StructField("goldstein", T.DoubleType()),
        T.StructField("num_mentions", T.IntegerType()),
        T.StructField("num_sources", T.IntegerType()),
        T.StructField("num_articles", T.IntegerType()),
        T.StructField("avg_tone", T.DoubleType()),
        T.StructField("action_country", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
        T.StructField("source_url", T.StringType()),
    ]
)

EXPORT_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)
