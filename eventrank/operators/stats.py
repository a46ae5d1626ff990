"""Per-actor event and mention statistics.

The central table is the pair summary: one row per ordered actor pair with
its event count and mention totals. It is small (at most one row per pair of
codes, whatever the number of events), it is built in one scan with
partial aggregation, and both the interaction graph and the per-actor
statistics roll up from it, so a report reads its input once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventrank.functions.columns import is_present
from eventrank.session import checkpoint

ACTOR1 = "actor1_country"
ACTOR2 = "actor2_country"
MENTIONS = "num_mentions"


def actor_mentions(
    events: DataFrame, actor: str = ACTOR1, mentions: str = MENTIONS
) -> DataFrame:
    """``(actor, mentions)`` for every event with a present first actor."""
    return events.where(is_present(actor)).select(
        F.col(actor).alias("actor"), F.col(mentions).cast("double").alias("mentions")
    )


def _truncated(c: Column) -> Column:
    # Truncate toward zero, as int() does: 2.5 -> 2, -2.5 -> -2.
    return c.cast("double").cast("long")


def pair_summary(
    events: DataFrame,
    actor1: str = ACTOR1,
    actor2: str = ACTOR2,
    mentions: str = MENTIONS,
) -> DataFrame:
    """One row per ordered pair of a present first actor and any second actor.

    Columns: ``actor1, actor2`` (missing second actor as ``''``), ``events``
    (rows, repeats included), ``mention_rows`` (rows with mentions),
    ``sum_mentions`` (DOUBLE sum), ``total_mentions`` (sum of each mention
    truncated to an integer). Self-pairs are kept.
    """
    a2 = F.col(actor2)
    m = F.col(mentions)
    return (
        events.where(is_present(actor1))
        .select(
            F.col(actor1).alias("actor1"),
            F.when(a2.isNull(), F.lit("")).otherwise(a2).alias("actor2"),
            m.cast("double").alias("_m"),
            _truncated(m).alias("_t"),
        )
        .groupBy("actor1", "actor2")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.count("_m").alias("mention_rows"),
            F.sum("_m").alias("sum_mentions"),
            F.sum("_t").alias("total_mentions"),
        )
    )


def weights_from_pairs(pairs: DataFrame) -> DataFrame:
    """Interaction edges ``(src, dst, weight)`` from a pair summary.

    Keeps pairs with a present, different second actor; the weight is the
    number of events, so repeated events weigh in.
    """
    return pairs.where(is_present("actor2") & (F.col("actor1") != F.col("actor2"))).select(
        F.col("actor1").alias("src"),
        F.col("actor2").alias("dst"),
        F.col("events").alias("weight"),
    )


def stats_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per-actor statistics rolled up from a pair summary.

    Columns: ``actor, event_count, mention_rows, sum_mentions`` (0.0 when no
    mentions), ``total_mentions`` (0 when none), ``avg_mentions`` (null when
    no mentions).
    """
    rolled = pairs.groupBy(F.col("actor1").alias("actor")).agg(
        F.sum("events").alias("event_count"),
        F.sum("mention_rows").alias("mention_rows"),
        F.sum("sum_mentions").alias("_sum"),
        F.sum("total_mentions").alias("_total"),
    )
    return rolled.select(
        "actor",
        F.col("event_count").cast("bigint").alias("event_count"),
        F.col("mention_rows").cast("bigint").alias("mention_rows"),
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("sum_mentions"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_mentions"),
        F.when(F.col("mention_rows") > 0, F.col("_sum") / F.col("mention_rows")).alias(
            "avg_mentions"
        ),
    )


def actor_event_stats(
    events: DataFrame, actor: str = ACTOR1, mentions: str = MENTIONS
) -> DataFrame:
    """Event count and mention sum, integer total and mean per first actor, in one pass.

    Columns: ``actor, event_count, sum_mentions, total_mentions, avg_mentions``.
    """
    m = F.col("mentions")
    rows = actor_mentions(events, actor, mentions)
    agg = rows.groupBy("actor").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.sum(m).alias("_sum"),
        F.sum(_truncated(m)).alias("_total"),
        F.avg(m).alias("avg_mentions"),
    )
    return agg.select(
        "actor",
        "event_count",
        F.coalesce(F.col("_sum"), F.lit(0.0)).alias("sum_mentions"),
        F.coalesce(F.col("_total"), F.lit(0)).cast("bigint").alias("total_mentions"),
        "avg_mentions",
    )


def daily_actor_counts(
    events: DataFrame, day: Column | str = "event_day", actor: str = ACTOR1
) -> DataFrame:
    """``(actor, day, event_count, mention_sum)`` per present first actor and day."""
    day_col = F.col(day) if isinstance(day, str) else day
    return (
        events.where(is_present(actor))
        .select(F.col(actor).alias("actor"), day_col.alias("_day"), F.col(MENTIONS).alias("_m"))
        .groupBy("actor", "_day")
        .agg(
            F.count(F.lit(1)).alias("event_count"),
            F.coalesce(F.sum("_m"), F.lit(0)).cast("bigint").alias("mention_sum"),
        )
    )


def export_day(added_at: str = "added_at") -> Column:
    """The export day of a record: the date of its export timestamp."""
    return F.to_date(F.col(added_at))


def exported_from_to(first: dt.date, last: dt.date, added_at: str = "added_at") -> Column:
    """Whether a record was exported from one day to another.

    A plain comparison of the timestamp, which a Parquet scan can use to skip row groups.
    """
    at = lambda day: F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    return (F.col(added_at) >= at(first)) & (F.col(added_at) < at(last + dt.timedelta(days=1)))


def monthly_relations(events: DataFrame) -> DataFrame:
    """Events of each ordered actor pair by the month in which they happened.

    Quad classes 1 and 2 are cooperation, 3 and 4 conflict. Events of an actor
    towards itself are left out.
    """
    between = events.where(is_present(ACTOR1) & is_present(ACTOR2) & (F.col(ACTOR1) != F.col(ACTOR2)))
    month = F.trunc("event_day", "month").alias("month")
    return between.groupBy(F.col(ACTOR1).alias("actor1"), F.col(ACTOR2).alias("actor2"), month).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("quad_class").isin(1, 2), 1)).alias("cooperation_events"),
        F.count(F.when(F.col("quad_class").isin(3, 4), 1)).alias("conflict_events"),
        F.avg("goldstein").alias("avg_goldstein"),
        F.avg("avg_tone").alias("avg_tone"),
    )


def surges(events: DataFrame, factor: float = 2.0, minimum: int = 5, days: int = 7) -> DataFrame:
    """Actors and export days with at least ``minimum`` events and ``factor`` times the baseline.

    The baseline is the mean daily count of the ``days`` days before, days
    without events included. The table's first ``days`` days have none.
    """
    counts = checkpoint(
        events.groupBy(F.col(ACTOR1).alias("actor"), export_day().alias("export_day")).agg(
            F.count(F.lit(1)).alias("events")
        )
    )
    first = counts.agg(F.min("export_day")).first()[0]
    before = Window.partitionBy("actor").orderBy(F.unix_date("export_day")).rangeBetween(-days, -1)
    baseline = F.coalesce(F.sum("events").over(before), F.lit(0)) / F.lit(float(days))
    return (
        counts.where(is_present("actor"))
        .withColumn("baseline", baseline)
        .where((F.col("events") >= minimum) & (F.col("events") >= F.lit(factor) * F.col("baseline")))
        .where(F.datediff("export_day", F.lit(first).cast("date")) >= days)
        .select("actor", "export_day", "events", "baseline")
    )


def responses(events: DataFrame, days: int = 14) -> DataFrame:
    """How often and how soon an actor's hostile acts are answered in kind.

    A hostile act (quad class 3 or 4) of one actor against another is answered if
    the other commits one against the first on a later day, at most ``days`` days
    after. Columns: actor1, actor2, acts, answered, avg_delay (days to the earliest
    answer, null if none). Repeated deliveries of an event must be removed before.

    Acts are counted per day first, so two actors share a window of at most as many
    rows as there are days, however many acts they commit.
    """
    hostile = events.where(F.col("quad_class").isin(3, 4) & is_present(ACTOR1) & is_present(ACTOR2) & (F.col(ACTOR1) != F.col(ACTOR2)))
    daily = hostile.groupBy(F.col(ACTOR1).alias("actor1"), F.col(ACTOR2).alias("actor2"), F.unix_date("event_day").alias("day")).agg(F.count(F.lit(1)).alias("acts"))
    after = Window.partitionBy(F.least("actor1", "actor2"), F.greatest("actor1", "actor2")).orderBy("day").rangeBetween(1, days)
    forward = F.col("actor1") < F.col("actor2")
    first = lambda way: F.min(F.when(way, F.col("day"))).over(after)
    delay = F.when(forward, first(~forward)).otherwise(first(forward)) - F.col("day")
    answered = F.sum(F.when(F.col("delay").isNotNull(), F.col("acts")).otherwise(0))
    return (
        daily.withColumn("delay", delay)
        .groupBy("actor1", "actor2")
        .agg(F.sum("acts").alias("acts"), answered.alias("answered"), F.sum(F.col("delay") * F.col("acts")).alias("waited"))
        .select("actor1", "actor2", "acts", "answered", F.when(F.col("answered") > 0, F.col("waited") / F.col("answered")).alias("avg_delay"))
    )
