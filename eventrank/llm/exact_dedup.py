"""Exact duplicates by a minimal perfect hash over known digests.

Digests that occur more than once are the index. They are cut into shards by
their first bytes; each shard holds a minimal perfect hash (a few bits a key)
whose slots keep the full digest and the row that stays. Every document looks
its digest up and compares all 32 bytes, so a foreign digest never matches. A
document that is not in the index has no copy and forms a group of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventrank.llm.words import mix
from eventrank.session import checkpoint

# Digests in one shard of the index, and documents looked up by one task at once.
SHARD_KEYS = 50_000
LOOKUP_ROWS = 50_000

_INDEX = (
    "shard int, n_keys long, level_bits array<long>, bits binary, digests binary, "
    "keep_ids array<long>, keep_rows array<long>, group_sizes array<long>"
)
_FOUND = "row_id long, keep_id long, keep_row long, group_size long"


def text_digest(text: Column) -> Column:
    """SHA-256 (hex) of a text without its spaces and control characters tab to carriage return."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", "").cast("binary"), 256)


def _key_words(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two 64-bit words of each 32-byte digest, beyond the bytes that choose its shard."""
    words = digests.reshape(-1, 32)[:, 8:24].copy().view(np.uint64)
    return words[:, 0], words[:, 1]


def _places(a: np.ndarray, b: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(a + np.uint64(level) * b + np.uint64(level)) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Bits and level sizes of a minimal perfect hash over distinct digests.

    On each level a key that falls alone into a place sets that place's bit;
    the others go on to the next level. A key's slot is the number of set bits
    before its own.
    """
    a, b = _key_words(digests)
    bits, sizes = [], []
    while len(a):
        size = max(8, 2 * len(a))
        at = _places(a, b, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        bits.append(alone)
        sizes.append(size)
        rest = ~alone[at]
        a, b = a[rest], b[rest]
    return (np.concatenate(bits) if bits else np.zeros(0, bool)), sizes


def slots(digests: np.ndarray, bits: np.ndarray, sizes: list[int]) -> np.ndarray:
    """The slot of each digest, or -1 where no level has a bit for it."""
    a, b = _key_words(digests)
    before = np.concatenate([[0], np.cumsum(bits)])
    out = np.full(len(a), -1, dtype=np.int64)
    left, base = np.arange(len(a)), 0
    for level, size in enumerate(sizes):
        at = base + _places(a[left], b[left], level, size)
        hit = bits[at]
        out[left[hit]] = before[at[hit]]
        left, base = left[~hit], base + size
    return out


def _digest_bytes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8)


def _build_shard(key: tuple, table: pa.Table) -> pa.Table:
    digests = _digest_bytes(table["digest"])
    bits, sizes = perfect_hash(digests)
    order = np.argsort(slots(digests, bits, sizes))
    table = table.take(pa.array(order))
    row = {
        "shard": key[0].as_py(),
        "n_keys": len(order),
        "level_bits": sizes,
        "bits": np.packbits(bits).tobytes(),
        "digests": digests.reshape(-1, 32)[order].tobytes(),
        "keep_ids": table["keep_id"].to_pylist(),
        "keep_rows": table["keep_row"].to_pylist(),
        "group_sizes": table["group_size"].to_pylist(),
    }
    types = [pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.binary(), pa.binary()] + [pa.list_(pa.int64())] * 3
    return pa.table({k: pa.array([v], t) for (k, v), t in zip(row.items(), types)})


def _look_up(key: tuple, docs: pa.Table, index: pa.Table) -> pa.Table:
    n = docs.num_rows
    names = ("keep_id", "keep_row", "group_size")
    if not n or not index.num_rows:
        found = {k: pa.nulls(n, pa.int64()) for k in names}
    else:
        shard = index.slice(0, 1)
        sizes = shard["level_bits"][0].as_py()
        bits = np.unpackbits(np.frombuffer(shard["bits"][0].as_py(), np.uint8), count=sum(sizes)).astype(bool)
        digests = _digest_bytes(docs["digest"])
        slot = slots(digests, bits, sizes)
        kept = np.frombuffer(shard["digests"][0].as_py(), np.uint8).reshape(-1, 32)
        same = (kept[np.maximum(slot, 0)] == digests.reshape(-1, 32)).all(axis=1) & (slot >= 0)
        at = pa.array(slot, mask=~same)
        columns = ("keep_ids", "keep_rows", "group_sizes")
        found = {k: shard[c].combine_chunks().flatten().take(at) for k, c in zip(names, columns)}
    return pa.table({"row_id": docs["row_id"].cast(pa.int64()), **found})


def build_index(groups: DataFrame) -> DataFrame:
    """Perfect-hash shards over distinct digests.

    ``groups`` has digest (32 bytes), keep_id, keep_row and group_size.
    """
    n = groups.count()
    shards = max(1, -(-n // SHARD_KEYS))
    keyed = groups.withColumn("shard", _shard_of(shards))
    return keyed.groupBy("shard").applyInArrow(_build_shard, _INDEX).withColumn("shards", F.lit(shards))


def _shard_of(shards: int) -> Column:
    return F.pmod(F.conv(F.hex(F.substring("digest", 1, 7)), 16, 10).cast("long"), F.lit(shards)).cast("int")


def look_up(digests: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Winner and group size of each row's digest; null where the index has no such digest.

    ``digests`` has row_id and digest. A shard that many rows ask for, with or
    without a copy, goes to several tasks that share these rows, so no task
    gets more than a bounded number. An empty index counts as one shard.
    """
    asked = digests.withColumn("shard", _shard_of(shards))
    # One row a shard; joined by broadcast, as a shuffle by shard would bring its rows together again.
    parts = F.broadcast(asked.groupBy("shard").agg(F.ceil(F.count("*") / LOOKUP_ROWS).cast("int").alias("parts")))
    asked = asked.join(parts, "shard").select("row_id", "digest", "shard", F.pmod(F.xxhash64("row_id"), "parts").cast("int").alias("part"))
    copies = index.drop("shards").join(parts, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    return asked.groupBy("shard", "part").cogroup(copies.groupBy("shard", "part")).applyInArrow(_look_up, _FOUND)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after removing spaces and the control
    characters tab to carriage return; null counts as empty. Of equal texts the
    one with the most characters stays, then the smallest id; a null id comes
    last. If a whole row is repeated, exactly one of its copies is kept. Ids must
    be integers.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    read = docs.select(
        F.monotonically_increasing_id().alias("row_id"),
        F.col(id_col).cast("long").alias("doc_id"),
        F.length(text).alias("n_chars"),
        F.unhex(text_digest(text)).alias("digest"),
    )
    read = checkpoint(read)
    # The best row has the most characters, then the smallest id, then the first position.
    best = F.struct(F.col("n_chars"), -F.coalesce("doc_id", F.lit((1 << 63) - 1)), -F.col("row_id"))
    groups = (
        read.groupBy("digest")
        .agg(F.count("*").alias("group_size"), F.max_by(F.struct("doc_id", "row_id"), best).alias("keep"))
        .where("group_size > 1")
        .select("digest", F.col("keep.doc_id").alias("keep_id"), F.col("keep.row_id").alias("keep_row"), "group_size")
    )
    index = checkpoint(build_index(groups))
    shards = index.agg(F.max("shards")).first()[0] or 1
    # Each row comes back once with what the index has for it; rows without a match are their own group.
    found = look_up(read.select("row_id", "digest"), index, shards)
    alone = F.col("group_size").isNull()
    return read.join(found, "row_id").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("keep_row") == F.col("row_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; of a repeated row one copy stays."""
    keep = exact_duplicates(docs).where("kept").select("doc_id", "text_sha256")
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), text_digest(F.col("text")).alias("text_sha256"))
    same = whole["doc_id"].eqNullSafe(keep["doc_id"]) & (whole["text_sha256"] == keep["text_sha256"])
    one_each = Window.partitionBy("doc_id", "text_sha256").orderBy("doc_id")
    return whole.join(keep, same, "left_semi").withColumn("copy", F.row_number().over(one_each)).where("copy = 1").select("row.*")


def documents_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which of the equal texts in ``documents`` stays."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
