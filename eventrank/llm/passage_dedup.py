"""Removal of passages that repeat across or within documents.

A window is 20 consecutive words. Every window has an anchor: the six-word run
in it with the smallest hash. Equal windows have equal anchors, so a window can
only repeat if its anchor does. Anchors are a seventh of all words; windows are
hashed and compared only where an anchor repeats. No document is ever compared
with another one as a whole, so the work grows with the text and not with the
number of pairs. A text names each of its anchors and windows once, however
often it repeats them, so a line that fills a long text is still one row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.words import SPACED, Words, content_hashes, in_slices, sequence_hashes, split_words
from eventrank.session import checkpoint

WINDOW_WORDS = 20
ANCHOR_WORDS = 6


def _anchored_windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of all windows that lie in one text, places of their anchors, and hashes of all anchors' runs."""
    size = ANCHOR_WORDS
    runs = sequence_hashes(words.hashes, size)
    n = len(words.hashes) - WINDOW_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), runs
    best, at = runs[:n].copy(), np.arange(n)
    for k in range(1, WINDOW_WORDS - size + 1):
        lower = runs[k : k + n] < best
        best[lower] = runs[k : k + n][lower]
        at[lower] = np.flatnonzero(lower) + k
    inside = np.flatnonzero(words.rows[:n] == words.rows[WINDOW_WORDS - 1 :])
    return inside, at[inside], runs


def _lists(rows: np.ndarray, n_texts: int, **columns: pa.Array) -> pa.Array:
    """One list of structs for each text, from values in text order."""
    ends = pa.array(np.searchsorted(rows, np.arange(n_texts + 1)), pa.int32())
    return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(list(columns.values()), list(columns)))


@in_slices
def contents(texts: pa.Array) -> pa.Array:
    """Hash of the word sequence and number of words of each text."""
    words = split_words(texts, SPACED)
    return pa.StructArray.from_arrays([pa.array(content_hashes(words)), pa.array(np.diff(words.starts), pa.int32())], ["content", "n_words"])


def _equal_runs(rows: np.ndarray, hashes: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that puts equal hashes of one text side by side, first place first, and where each group begins."""
    order = np.lexsort((at, hashes, rows))
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return order, np.flatnonzero(new)


@in_slices
def anchors(texts: pa.Array) -> pa.Array:
    """The different anchors of each text: hash, first place, and whether the text repeats it."""
    words = split_words(texts, SPACED)
    _, at, runs = _anchored_windows(words)
    at = np.unique(at)
    order, first = _equal_runs(words.rows[at], runs[at], at)
    again = np.diff(first, append=len(order)) > 1
    at = at[order[first]]
    rows = words.rows[at]
    place = pa.array(at - words.starts[rows], pa.int32())
    return _lists(rows, len(texts), key=pa.array(runs[at].view(np.int64)), place=place, again=pa.array(again))


@in_slices
def windows(texts: pa.Array, places: pa.Array) -> pa.Array:
    """The different windows of each text whose anchor equals one at the given places.

    Each has its hash, its first place, and the list of its later places in the
    same text, null if there are none.
    """
    words = split_words(texts, SPACED)
    start, anchor, runs = _anchored_windows(words)
    sizes = np.diff(np.asarray(places.offsets))
    given = np.repeat(words.starts[:-1], sizes) + places.flatten().to_numpy()
    given = given[given < np.repeat(words.starts[1:], sizes)]  # another text of the same doc_id may be longer
    at = np.unique(anchor)
    order, first = _equal_runs(words.rows[at], runs[at], at)
    wanted = np.zeros(len(words.hashes) + 1, bool)
    wanted[given] = True
    wanted[at[order]] = np.repeat(wanted[at[order[first]]], np.diff(first, append=len(order)))
    start = start[wanted[anchor]]

    hashes = sequence_hashes(words.hashes, WINDOW_WORDS)[start]
    order, first = _equal_runs(words.rows[start], hashes, start)
    start, hashes = start[order], hashes[order]
    rows = words.rows[start]
    place = (start - words.starts[rows]).astype(np.int32)
    n_later = np.diff(first, append=len(order)) - 1
    ends = pa.array(np.concatenate([[0], np.cumsum(n_later)]), pa.int32())
    later = pa.ListArray.from_arrays(ends, pa.array(np.delete(place, first)), mask=pa.array(n_later == 0))
    return _lists(rows[first], len(texts), key=pa.array(hashes[first].view(np.int64)), place=pa.array(place[first]), later=later)


@in_slices
def cut(texts: pa.Array, places: pa.Array) -> pa.Array:
    """Each text's words outside the windows at the given places, joined by single spaces, with counts."""
    n_words, n_removed, kept = [], [], []
    for text, starts in zip(texts.to_pylist(), places.to_pylist()):
        words = (text or "").encode().split()
        n_words.append(len(words))
        if starts:
            starts = [k for k in starts if k + WINDOW_WORDS <= len(words)]
            change = np.zeros(len(words) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, np.array(starts) + WINDOW_WORDS, -1)
            words = [words[k] for k in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
        n_removed.append(n_words[-1] - len(words))
        kept.append(b" ".join(words))
    return pa.StructArray.from_arrays(
        [pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array([k.decode() for k in kept], pa.string())],
        ["n_words", "n_removed", "text"],
    )


def _digest(texts: pa.Array, places: pa.Array) -> pa.Array:
    """As ``cut``, with the SHA-256 of the text instead of the text."""
    done = cut(texts, places)
    sums = [hashlib.sha256(t.encode()).hexdigest() for t in done.field("text").to_pylist()]
    return pa.StructArray.from_arrays([done.field("n_words"), done.field("n_removed"), pa.array(sums, pa.string())], ["n_words", "n_removed", "text"])


def repeated_windows(texts: DataFrame) -> DataFrame:
    """doc_id, n_bytes and places: windows that also start earlier, in a smaller doc_id or before in the same text.

    Together the places cover every word of such a window. A text with the same
    words as an earlier one repeats it as a whole, so its windows need no comparison.
    """
    whole = checkpoint(texts.select("doc_id", "n_bytes", F.arrow_udf(contents, "struct<content: long, n_words: int>")("text").alias("c")).select("doc_id", "n_bytes", "c.*"))
    whole = whole.where(F.col("n_words") >= WINDOW_WORDS)
    originals = whole.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = whole.join(originals, "content").where("doc_id > first_id").select("doc_id", "n_bytes", (F.col("n_words") - WINDOW_WORDS).alias("last"))
    every = F.array_union(F.sequence(F.lit(0), F.col("last"), F.lit(WINDOW_WORDS)), F.array("last"))

    anchored = F.arrow_udf(anchors, "array<struct<key: long, place: int, again: boolean>>")
    windowed = F.arrow_udf(windows, "array<struct<key: long, place: int, later: array<int>>>")
    keyed = texts.select("doc_id", "n_bytes", F.inline(anchored("text")))
    several = keyed.groupBy("key").agg(F.count("*").alias("n"), F.max("again").alias("again")).where("n > 1 or again").select("key")
    places = keyed.join(several, "key", "left_semi").groupBy("doc_id", "n_bytes").agg(F.collect_set("place").alias("places"))
    places = checkpoint(places.join(copies, ["doc_id", "n_bytes"], "left_anti"))
    hashed = texts.join(places, ["doc_id", "n_bytes"]).select("doc_id", "n_bytes", F.inline(windowed("text", "places")))
    first = hashed.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    removed = F.when(F.col("doc_id") > F.col("first_id"), F.concat(F.array("place"), F.coalesce("later", F.array().cast("array<int>")))).otherwise(F.col("later"))
    later = hashed.join(first, "key", "left").select("doc_id", "n_bytes", removed.alias("places")).where("places is not null")
    every_place = later.union(copies.select("doc_id", "n_bytes", every))
    return every_place.groupBy("doc_id", "n_bytes").agg(F.flatten(F.collect_list("places")).alias("places"))


def remove_repeats(docs: DataFrame, *, digest: bool = False) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, text.

    Every word inside a repeated window goes; the first occurrence stays. Words
    stand between spaces and the control characters tab to carriage return. Texts of fewer than 20 words
    lose nothing; null has no words. Rows with the same doc_id count as one
    place, so they do not remove each other, and are told apart by their length;
    a null doc_id loses nothing.
    With ``digest``, ``text`` is the SHA-256 of what is kept.
    """
    kind = "struct<n_words: long, n_removed: long, text: string>"
    places = F.coalesce("places", F.array().cast("array<int>"))
    texts = docs.where("doc_id is not null").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"), "text")
    nameless = docs.where("doc_id is null").select("doc_id", "text", F.lit(None).alias("places"))
    joined = texts.join(repeated_windows(texts), ["doc_id", "n_bytes"], "left").drop("n_bytes").union(nameless)
    done = joined.select("doc_id", F.arrow_udf(_digest if digest else cut, kind)("text", places).alias("kept"))
    return done.select("doc_id", "kept.*")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of the rest."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"), digest=True).withColumnRenamed("text", "kept_sha256")
