"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is dealt out in blocks of equally many words. Sources get blocks by
highest quotients ``target / (2k + 1)``, and each source's blocks go to its
shards in the same way. Within a shard the documents lie in a seeded order,
and the shard's quota takes the first blocks of that order, so a quota cuts at
most one document of a shard and repeated runs select the same words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.llm.rows import words_count
from eventrank.session import checkpoint

BLOCK_WORDS = 64
SHARD_WORDS = 4_000_000
SHARD_DOCS = 100_000


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Add ``target``, the words each source should give, to ``sources`` (source, source_size and any others).

    Sources in code-point order, null last, take the weights in turn. Together
    they get ``share`` times all words, each at most ``most`` times its own;
    what one cannot take goes to the others by weight. So a source gets
    ``weight * level`` or its limit, with one level for all, found by sorting
    the sources by the level at which they reach their limit. There is one row
    per source, so the global windows here are small.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(in_order) - 1) % len(weights) + 1).cast("int"))
    full = F.col("limit") / F.col("weight")
    earlier = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    )
    return (
        sources.withColumn("weight", weight.cast("double"))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", full)
        .withColumn("level", level)
        .withColumn("level", F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything))
        .select(*sources.columns, F.least("limit", F.coalesce(F.col("weight") * F.col("level"), F.col("limit"))).alias("target"))
    )


def apportion(parties: DataFrame, votes: str, seats: Column, within: list[str]) -> DataFrame:
    """Sainte-Laguë: add ``quota``, the seats each party gets by highest quotients.

    A party's exact share can be off its quota by little more than one half and
    ``share * parties / (2 * seats)``; the seats below that range are certain,
    and only those inside it are ranked. That makes a few rows per party however
    many seats there are. Ties go by the party's columns.
    """
    names = parties.columns
    group = Window.partitionBy(*within)
    share = F.when(F.col("_total") > 0, F.col(votes) / F.col("_total") * F.col("_seats")).otherwise(0.0)
    known = (
        parties.withColumn("_seats", seats.cast("long"))
        .withColumn("_total", F.sum(votes).over(group))
        .withColumn("_parties", F.count("*").over(group))
        .withColumn("_share", share)
        .withColumn("_slack", F.ceil(F.col("_share") * F.col("_parties") / (2 * F.greatest("_seats", F.lit(1))) + 1.5))
        .withColumn("_sure", F.greatest(F.floor("_share") - F.col("_slack"), F.lit(0)))
        .withColumn("_open", F.col("_seats") - F.sum("_sure").over(group))
    )
    seat = F.explode(F.sequence(F.col("_sure"), F.ceil("_share") + F.col("_slack"))).alias("_seat")
    best = Window.partitionBy(*within).orderBy((F.col(votes) / (2 * F.col("_seat") + 1)).desc(), *names, "_seat")
    ranked = known.select("*", seat).withColumn("_rank", F.row_number().over(best))
    won = F.sum(F.when((F.col("_rank") <= F.col("_open")) & (F.col(votes) > 0), 1).otherwise(0))
    return ranked.groupBy(*names, "_sure").agg(won.alias("_won")).select(*names, (F.col("_sure") + F.col("_won")).alias("quota"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 7,
) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, taken.

    ``size`` counts the words of the text (null: 0), and ``taken`` how many of
    them the mix has, repeats counted: whole passes over the document and then,
    for at most one document of a shard, its first words. Repeated rows and null
    ids count as documents like any other. An empty table gives an empty result.
    """
    sizes = checkpoint(docs.select("doc_id", F.col("source").cast("string").alias("source"), words_count(F.col("text")).alias("size")))
    shards = F.ceil(F.greatest(F.sum("size") / SHARD_WORDS, F.count("*") / SHARD_DOCS))
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), shards.alias("shards"))
    sources = source_targets(sources, weights, share, most)
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS)
    sources = checkpoint(apportion(sources.withColumn("blocks", blocks), "target", F.col("blocks"), []).drop("blocks"))

    name = sources.withColumnRenamed("source", "name")
    # Adaptive execution broadcasts the sources if they prove small, and splits a source with many documents.
    placed = sizes.join(name, sizes["source"].eqNullSafe(name["name"])).drop("name")
    placed = placed.withColumn("shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("shards")))
    shards = placed.groupBy("source", "shard", "quota").agg(F.sum("size").alias("shard_size")).withColumnRenamed("quota", "blocks")
    quotas = apportion(shards, "shard_size", F.col("blocks"), ["source"]).select(
        F.col("source").alias("name"), F.col("shard").alias("part"), "shard_size", F.col("quota").alias("shard_blocks")
    )
    order = Window.partitionBy("source", "shard").orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size")
    before = F.coalesce(F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    words = F.least(F.col("shard_blocks") * BLOCK_WORDS, F.floor(F.col("shard_size") * most))
    passes = F.when(F.col("shard_size") > 0, F.floor(F.col("words") / F.col("shard_size"))).otherwise(0)
    rest = F.col("words") - F.col("passes") * F.col("shard_size")
    return (
        placed.withColumn("before", before)
        .join(quotas, placed["source"].eqNullSafe(quotas["name"]) & (placed["shard"] == quotas["part"]))
        .withColumn("words", words)
        .withColumn("passes", passes)
        .withColumn("rest", F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("before"))))
        .select("doc_id", "source", "size", "source_size", "target", (F.col("passes") * F.col("size") + F.col("rest")).cast("long").alias("taken"))
    )


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: documents with words in it, their text repeated or cut as the mix takes it.

    ``text`` becomes the taken words; all other columns stay. Whole texts are
    kept as they are and repeats are separated by a line break; a cut text has
    its words joined by single spaces. ``n_chars`` is set to the new length.
    """
    taken = mix_sources(docs, **options).where("taken > 0").groupBy("doc_id", "size").agg(F.max("taken").alias("taken"))
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), words_count(F.col("text")).alias("n_words"))
    joined = whole.join(taken, whole["id"].eqNullSafe(taken["doc_id"]) & (whole["n_words"] == taken["size"]))
    text, passes = F.col("row.text"), F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = (F.col("taken") % F.col("size")).cast("int")
    words = F.split(F.regexp_replace(text, r"^[\x20\x09-\x0D]+", ""), r"[\x20\x09-\x0D]+")
    cut = F.when(rest > 0, F.array_join(F.slice(words, F.lit(1), rest), " "))
    mixed = F.concat_ws("\n", F.array_repeat(text, passes), cut)
    row = F.col("row").withField("text", mixed)
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length(mixed).cast("long"))
    return joined.select(row.alias("row")).select("row.*")


def documents_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the weighted mix takes."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet")).drop("source")
