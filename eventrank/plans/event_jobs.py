"""Jobs over the typed ``event_records`` table.

Each public function takes a SparkSession and the folder holding the
tables and returns a DataFrame. Missing codes are null or ``''``; codes are
compared exactly. Ranking jobs use the interaction graph of first to second
actor country, with repeated events as edge weight and self-loops dropped,
and run 10 rounds unless told otherwise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.functions.columns import is_present, url_host
from eventrank.operators import approx, graph, grouped, learning, origins, quality, ranking, stats, url_review
from eventrank.plans import reports, sinks
from eventrank.session import checkpoint, fresh_dir
from eventrank.sources.tables import read_table

EVENTS = "event_records"
COUNTRIES = "countries"

# Export days of a report over a date range: 1-9 and 11-16 November 2016.
REPORT_DAYS = [dt.date(2016, 11, d) for d in list(range(1, 10)) + list(range(11, 17))]
# Two export periods compared by the weekly rank change.
PERIOD_A = (dt.date(2016, 11, 1), dt.date(2016, 11, 7))
PERIOD_B = (dt.date(2016, 11, 8), dt.date(2016, 11, 14))


def _events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, EVENTS)


def country_weights(events: DataFrame) -> DataFrame:
    """Weighted interaction graph of an event table: ``(src, dst, weight)``."""
    return graph.edge_weights(graph.interaction_edges(events))


# ---------------------------------------------------------------- reports


def _influence_report(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    return reports.influence_report(stats.pair_summary(_events(spark, folder)), iterations)


def actor_influence_report_table(
    spark: SparkSession, folder: str, iterations: int = 10, output: str | None = None
) -> DataFrame:
    """Rank with mean mentions per country, written as a table ordered by rank, then actor."""
    path = output or fresh_dir(spark, "influence-table")
    _influence_report(spark, folder, iterations).write.mode("errorifexists").parquet(path)
    return reports.order_by_rank(spark.read.parquet(path))


def actor_full_report(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Rank, event count, summed, truncated-total and mean mentions per country."""
    return reports.full_report(stats.pair_summary(_events(spark, folder)), iterations)


def deduplicated_influence_report(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """The influence report after removing repeated deliveries of an event."""
    events = quality.deduplicate_events(_events(spark, folder))
    return reports.influence_report(stats.pair_summary(events), iterations)


def named_influence_report(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """The influence report with each country's name (null when unlisted)."""
    report = _influence_report(spark, folder, iterations)
    names = read_table(spark, folder, COUNTRIES).select(
        F.col("country_code").alias("actor"), "country_name"
    )
    joined = report.join(names, "actor", "left")
    return reports.order_by_rank(joined.select("actor", "country_name", "rank", "avg_mentions"))


def report_for_date_range(
    spark: SparkSession, folder: str, days: list[dt.date] | None = None, iterations: int = 10
) -> DataFrame:
    """The influence report over the events exported on the given days only."""
    wanted = REPORT_DAYS if days is None else days
    events = _events(spark, folder).where(stats.exported_from_to(min(wanted), max(wanted)))
    events = events.where(stats.export_day().isin(wanted))
    return reports.influence_report(stats.pair_summary(events), iterations)


def first_row(spark: SparkSession, folder: str) -> DataFrame:
    """The least influential ranked country of the influence report."""
    return reports.first_row(_influence_report(spark, folder))


def top_influential_actors(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The k most influential countries with positions 1..k."""
    return reports.top_ranked(_influence_report(spark, folder), k)


# ---------------------------------------------------------------- statistics


def actor_pair_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Events and mention totals per ordered country pair."""
    pairs = stats.pair_summary(_events(spark, folder))
    return pairs.select(
        "actor1", "actor2", "events", "mention_rows", F.col("total_mentions").alias("sum_mentions")
    )


def actor_event_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Event count, float sum, integer total and mean of mentions per first actor."""
    return stats.actor_event_stats(_events(spark, folder))


def actor_event_count(spark: SparkSession, folder: str) -> DataFrame:
    """Events per first-actor country."""
    return stats.actor_event_stats(_events(spark, folder)).select("actor", "event_count")


def actor_mention_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Floating-point sum of mentions per first-actor country."""
    return stats.actor_event_stats(_events(spark, folder)).select("actor", "sum_mentions")


def actor_mention_average(spark: SparkSession, folder: str) -> DataFrame:
    """Mean mentions per event for each first-actor country."""
    return stats.actor_event_stats(_events(spark, folder)).select("actor", "avg_mentions")


def daily_actor_event_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Events and mentions per first-actor country and event day."""
    counts = stats.daily_actor_counts(_events(spark, folder), "event_day")
    return counts.select("actor", F.col("_day").alias("event_day"), "event_count", "mention_sum")


def bilateral_relations(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how each country acted towards each other one: cooperation, conflict, score and tone."""
    return stats.monthly_relations(_events(spark, folder))


def attention_surges(
    spark: SparkSession, folder: str, factor: float = 2.0, minimum: int = 5
) -> DataFrame:
    """Export days on which a country has far more events than in the week before."""
    return stats.surges(_events(spark, folder), factor, minimum)


def late_event_share(spark: SparkSession, folder: str, lateness_days: int = 1) -> DataFrame:
    """Per export day, the share of events more than a day older than their export."""
    return quality.late_event_share(_events(spark, folder), lateness_days)


def unknown_country_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes used in events that the country list lacks, with their counts."""
    return quality.unknown_codes(_events(spark, folder), read_table(spark, folder, COUNTRIES))


# ---------------------------------------------------------------- graph


def transition_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each country edge's weight and its share of the source's outgoing weight."""
    return graph.transition_table(country_weights(_events(spark, folder)))


def out_degree(spark: SparkSession, folder: str) -> DataFrame:
    """Outgoing event edges per source country, repeats included."""
    return graph.out_degree(country_weights(_events(spark, folder)))


def dead_end_actors(spark: SparkSession, folder: str) -> DataFrame:
    """Countries that receive edges but send none, with incoming weight and senders."""
    return graph.dead_ends(country_weights(_events(spark, folder)))


# ---------------------------------------------------------------- ranking


def pagerank_simple(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Ranks over the distinct country graph, self-loops kept."""
    edges = graph.interaction_edges(_events(spark, folder), keep_self_loops=True)
    return ranking.pagerank(graph.edge_weights(edges, distinct=True), iterations)


def pagerank_round_trace(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Every round's inflow and rank per ranked country, rounds 0 to n."""
    return ranking.pagerank_trace(country_weights(_events(spark, folder)), iterations)


def pagerank_one_round(
    spark: SparkSession, folder: str, state: DataFrame | None = None, state_round: int = 3
) -> DataFrame:
    """Advance a saved rank state ``(vertex, rank)`` by exactly one round.

    Without a ``state``, the state after round ``state_round`` of the
    weighted country ranking is used.
    """
    rank_graph = ranking.prepare_graph(country_weights(_events(spark, folder)))
    if state is None:
        for _, state in ranking.iterate_ranks(rank_graph, state_round):
            pass
    return ranking.advance(rank_graph, state).select("vertex", "rank")


def pagerank_to_tolerance(
    spark: SparkSession, folder: str, tolerance: float = 1e-9, max_rounds: int = 100
) -> DataFrame:
    """Rank until ranks stop changing (or the round cap) and report the round reached."""
    return ranking.pagerank_to_tolerance(
        country_weights(_events(spark, folder)), tolerance=tolerance, max_rounds=max_rounds
    )


def pagerank_resume(
    spark: SparkSession,
    folder: str,
    iterations: int = 10,
    state_dir: str | None = None,
    interrupt_after: int | None = 4,
) -> DataFrame:
    """Rank with saved rounds; a first run stops early and a second run resumes.

    ``interrupt_after`` ends the first run after that round, as a lost
    driver would; the second run continues from the last saved round.
    """
    weights = checkpoint(country_weights(_events(spark, folder)))
    path = state_dir or fresh_dir(spark, "pagerank-state")
    if interrupt_after is not None:
        ranking.resumable_pagerank(weights, path, iterations, stop_after=interrupt_after)
    return ranking.resumable_pagerank(weights, path, iterations)


def vanished_actors(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Countries ranked at the start but not after the last round, with their last round."""
    trace = ranking.pagerank_trace(country_weights(_events(spark, folder)), iterations)
    return ranking.vanished_vertices(trace, iterations)


def daily_actor_ranking(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """Each export day's countries ranked on that day's events alone."""
    events = _events(spark, folder)
    keep = is_present("actor1_country") & is_present("actor2_country") & (
        F.col("actor1_country") != F.col("actor2_country")
    )
    edges = events.where(keep).select(
        stats.export_day().alias("export_day"),
        F.col("actor1_country").alias("src"),
        F.col("actor2_country").alias("dst"),
    )
    ranked = grouped.grouped_pagerank(edges, "export_day", iterations)
    return ranked.select("export_day", F.col("vertex").alias("actor"), "rank")


def weekly_rank_change(
    spark: SparkSession,
    folder: str,
    period_a: tuple[dt.date, dt.date] = PERIOD_A,
    period_b: tuple[dt.date, dt.date] = PERIOD_B,
    iterations: int = 10,
) -> DataFrame:
    """Ranks of two export periods side by side and their change (b - a)."""
    periods = period_a + period_b
    events = _events(spark, folder).where(stats.exported_from_to(min(periods), max(periods)))
    day = stats.export_day()
    keep = is_present("actor1_country") & is_present("actor2_country") & (
        F.col("actor1_country") != F.col("actor2_country")
    )
    periods = F.filter(
        F.array(
            F.when(day.between(*period_a), F.lit("a")),
            F.when(day.between(*period_b), F.lit("b")),
        ),
        lambda p: p.isNotNull(),
    )
    edges = events.where(keep).select(
        F.explode(periods).alias("period"),
        F.col("actor1_country").alias("src"),
        F.col("actor2_country").alias("dst"),
    )
    ranked = grouped.grouped_pagerank(edges, "period", iterations)
    side_by_side = ranked.groupBy(F.col("vertex").alias("actor")).agg(
        F.max(F.when(F.col("period") == "a", F.col("rank"))).alias("rank_a"),
        F.max(F.when(F.col("period") == "b", F.col("rank"))).alias("rank_b"),
    )
    return side_by_side.select(
        "actor", "rank_a", "rank_b", (F.col("rank_b") - F.col("rank_a")).alias("change")
    )


# ---------------------------------------------------------------- tables and sinks


def event_deduplication(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the event table with one row per event id and return it read back."""
    path = output or fresh_dir(spark, "event-records-clean")
    quality.deduplicate_events(_events(spark, folder)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_daily_actor_stats(events: DataFrame, days: list[dt.date], table: str) -> None:
    """Merge the given export days' per-country statistics into a day-partitioned table.

    Only the partitions of those days are rewritten (dynamic partition
    overwrite), so rerunning a day replaces its rows and other days stay. Each
    day also gets a marker row without an actor, so a day that has become empty
    is replaced too; :func:`read_daily_actor_stats` leaves the markers out.
    """
    day = stats.export_day()
    exported = events.where(stats.exported_from_to(min(days), max(days)) & day.isin(days))
    counts = stats.daily_actor_counts(exported, day)
    out = counts.select(
        F.col("_day").alias("export_day"),
        "actor",
        "event_count",
        F.col("mention_sum").alias("sum_mentions"),
    )
    markers = events.sparkSession.createDataFrame([(d,) for d in days], "export_day date").select(
        "export_day", *(F.lit(None).cast(out.schema[c].dataType).alias(c) for c in out.columns[1:])
    )
    (
        out.union(markers)
        .repartition("export_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_day")
        .parquet(table)
    )


def read_daily_actor_stats(spark: SparkSession, table: str) -> DataFrame:
    """The rows of a merged per-day table."""
    rows = spark.read.parquet(table).where("actor is not null")
    return rows.select("export_day", "actor", "event_count", "sum_mentions")


def upsert_daily_actor_stats(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Build the per-day, per-country table by merging day sets in mixed order.

    The days are merged in three overlapping runs (later days first, then
    all early days, then a few days again), which must leave exactly one
    row per export day and country.
    """
    events = _events(spark, folder)
    path = table or fresh_dir(spark, "daily-actor-stats")
    days = sorted(
        r.d for r in events.select(stats.export_day().alias("d")).distinct().collect()
    )
    half = len(days) // 2
    runs = [days[half:], days[: half + 1], days[half - 2 : half + 3]]
    for run in runs:
        if run:
            merge_daily_actor_stats(events, run, path)
    return read_daily_actor_stats(spark, path)


def sink_single_text(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Write the influence report as one ordered text file; return its lines."""
    path = output or fresh_dir(spark, "influence-report")
    report = checkpoint(_influence_report(spark, folder))
    sinks.sink_single_text(report, path)
    return sinks.read_single_text(spark, path)


def sink_append_csv(spark: SparkSession, folder: str, output: str | None = None, runs: int = 2) -> DataFrame:
    """Append ``actor,rank,event_count`` lines ``runs`` times; return line counts."""
    path = output or fresh_dir(spark, "activity-csv")
    report = checkpoint(actor_full_report(spark, folder))
    for _ in range(runs):
        sinks.sink_append_csv(report, path, "event_count")
    return sinks.read_line_counts(spark, path)


def sink_append_tsv(spark: SparkSession, folder: str, output: str | None = None, runs: int = 2) -> DataFrame:
    """Append ``actor<TAB>rank`` lines ``runs`` times; return line counts."""
    path = output or fresh_dir(spark, "ranks-tsv")
    report = checkpoint(_influence_report(spark, folder))
    for _ in range(runs):
        sinks.sink_append_tsv(report.select("actor", "rank"), path)
    return sinks.read_line_counts(spark, path)


def render_result_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The full report rendered in the sentence, tab, semicolon and tuple layouts."""
    return sinks.render_result_lines(actor_full_report(spark, folder))


def conflict_responses(spark: SparkSession, folder: str, days: int = 14) -> DataFrame:
    """How often and how soon each country answers another country's hostile acts in kind."""
    return stats.responses(quality.deduplicate_events(_events(spark, folder)), days)


def influence_by_origin(spark: SparkSession, folder: str, countries: list[str] | None = None) -> DataFrame:
    """Where the influence of each country, or of the chosen ones, ends up."""
    chosen = None if countries is None else spark.createDataFrame([(c,) for c in countries], "origin string")
    return origins.influence_by_origin(country_weights(_events(spark, folder)), chosen)


# ---------------------------------------------------------------- approximate summaries


def approx_distinct_partners(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct partner countries per first-actor country."""
    return approx.approx_distinct_per_key(
        _events(spark, folder), "actor1_country", "actor2_country", "partners"
    )


def approx_distinct_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct news hosts reporting on each first-actor country."""
    return approx.approx_distinct_per_key(
        _events(spark, folder), "actor1_country", url_host("source_url"), "hosts"
    )


def approx_mention_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact count and sketched median and 90th percentile of mentions per country."""
    return approx.approx_quantiles_per_key(_events(spark, folder), "actor1_country", "num_mentions")


def approx_heavy_pairs(
    spark: SparkSession, folder: str, phi: float = 0.001, epsilon: float = 0.0002
) -> DataFrame:
    """Country pairs holding at least a share ``phi`` of all edges, error below ``epsilon``."""
    edges = graph.interaction_edges(_events(spark, folder))
    return approx.heavy_pairs(edges, phi, epsilon)


# ---------------------------------------------------------------- learned models


def high_attention_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score events exported from 16 November 2016 for drawing ten or more mentions."""
    return learning.high_attention_scores(_events(spark, folder))


def labelled_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Score article URLs reviewed after 15 November 2016 for being unwanted and for leaking a credential."""
    return url_review.score_reviewed_urls(read_table(spark, folder, "labelled_urls"))


def mention_volume_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict ln(1 + mentions) of events exported from 16 November 2016."""
    return learning.mention_volume_predictions(_events(spark, folder))


def actor_role_clusters(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Countries grouped into k clusters of similar interaction profiles."""
    return learning.role_clusters(_events(spark, folder), k)


def daily_event_forecast(spark: SparkSession, folder: str, horizon_days: int = 7) -> DataFrame:
    """Each country's forecast daily event counts for the week after the data ends."""
    return learning.daily_count_forecast(_events(spark, folder), horizon_days)
