"""Benchmark decontamination with an FM-index over each shard of training texts.

A few megabytes of documents are one shard. Its words become symbols of the test
phrases' vocabulary; words that no phrase has are borders, and stretches too
short for any phrase are left out, so the index is small. Phrases are found by
backward search through the ranks of a wavelet matrix, and their places by
walking back to the next sampled suffix position. Documents never move.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.rows import packed
from eventrank.llm.words import ALPHANUMERIC, in_slices, split_words

WINDOW_WORDS = 13
SAMPLE_EVERY = 8
# Test items are searched in blocks of at most this many bytes of text.
BLOCK_BYTES = 32 << 20
_FOUND = "struct<n_words: long, spans: array<struct<first: int, last: int>>, items: array<string>>"


@dataclass
class Phrases:
    """Distinct windows of the test items, as symbols 1.. of their vocabulary."""

    vocabulary: np.ndarray  # sorted word hashes; symbol k is entry k - 1
    symbols: np.ndarray  # one row per phrase, right-aligned, 0 before its first word
    lengths: np.ndarray
    items: np.ndarray  # item ids as text, in order
    owners: np.ndarray  # owners[owned[p]:owned[p + 1]]: items that contain phrase p
    owned: np.ndarray


def phrases(ids: list[str], texts: list[str | None], window: int = WINDOW_WORDS) -> Phrases:
    """The windows of ``window`` consecutive words; a shorter item is one window."""
    words = split_words(pa.array(texts, pa.string()), ALPHANUMERIC, lower=True)
    vocabulary, symbol = np.unique(words.hashes, return_inverse=True)
    names, name = np.unique(np.array([str(i) for i in ids], dtype=object), return_inverse=True) if ids else (np.array([], object), [])
    seen: dict[tuple, set[int]] = {}
    for k in range(len(texts)):
        own = symbol[words.starts[k] : words.starts[k + 1]] + 1
        for at in range(max(1, len(own) - window + 1) if len(own) else 0):
            seen.setdefault(tuple(own[at : at + window]), set()).add(int(name[k]))
    rows = np.zeros((len(seen), window), dtype=np.int64)
    for k, phrase in enumerate(seen):
        rows[k, window - len(phrase) :] = phrase
    owners = [sorted(s) for s in seen.values()]
    return Phrases(
        vocabulary,
        rows,
        np.array([len(p) for p in seen], dtype=np.int64),
        names,
        np.array([i for o in owners for i in o], dtype=np.int64),
        np.cumsum([0, *map(len, owners)]),
    )


class FMIndex:
    """Counts and locates phrases in a sequence of symbols in which 0 is a border.

    The sequence must begin with a border. Borders count as different from each
    other, so sorting the suffixes never looks beyond the next one.
    """

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        borders = text == 0
        n_borders = int(borders.sum())
        rank = np.where(borders, np.cumsum(borders) - 1, text + n_borders - 1)
        width = 1
        while True:  # ranks by the first `width` symbols give those by twice as many
            after = np.zeros(self.size, dtype=np.int64)
            after[:-width] = rank[width:] + 1
            order = np.argsort(rank * (self.size + int(text.max()) + 2) + after, kind="stable")
            key = rank[order], after[order]
            new = np.concatenate([[0], np.cumsum((np.diff(key[0]) != 0) | (np.diff(key[1]) != 0))])
            rank = np.empty(self.size, dtype=np.int64)
            rank[order] = new
            width *= 2
            if new[-1] == self.size - 1 or width >= self.size:
                break
        last = text[order - 1]  # the symbol before each sorted suffix
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = max(1, int(text.max()).bit_length())
        self.ones, self.zeros, level = [], [], last
        for shift in reversed(range(self.levels)):
            bit = (level >> shift) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bit)]))
            self.zeros.append(len(bit) - int(bit.sum()))
            level = np.concatenate([level[bit == 0], level[bit == 1]])
        self.last = last
        # A walk back must end before it would cross a border.
        start = np.concatenate([[True], borders[:-1]])
        marked = (np.arange(self.size) % SAMPLE_EVERY == 0) | start | borders
        self.sampled = np.where(marked[order], order, -1)

    def rank(self, symbol: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before a place of the transformed sequence."""
        low, high = np.zeros_like(upto), upto.copy()
        for k, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            bit = ((symbol >> (self.levels - 1 - k)) & 1) == 1
            low = np.where(bit, zeros + ones[low], low - ones[low])
            high = np.where(bit, zeros + ones[high], high - ones[high])
        return high - low

    def search(self, rows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that occur, with their ranges of sorted suffixes."""
        at = np.flatnonzero((rows < len(self.first) - 1).all(axis=1))
        low, high = np.zeros(len(at), np.int64), np.full(len(at), self.size)
        for k in range(1, rows.shape[1] + 1):
            more = lengths[at] >= k
            symbol = rows[at, -k]
            low = np.where(more, self.first[symbol] + self.rank(symbol, low), low)
            high = np.where(more, self.first[symbol] + self.rank(symbol, high), high)
            alive = low < high
            at, low, high = at[alive], low[alive], high[alive]
        return at, low, high

    def locate(self, places: np.ndarray) -> np.ndarray:
        """Text positions of sorted suffixes, by walking back to sampled ones."""
        out, steps = np.empty(len(places), np.int64), 0
        left = np.arange(len(places))
        while len(left):
            known = self.sampled[places]
            hit = known >= 0
            out[left[hit]] = known[hit] + steps
            left, places = left[~hit], places[~hit]
            symbol = self.last[places]
            places = self.first[symbol] + self.rank(symbol, places)
            steps += 1
        return out


def find_phrases(texts: pa.Array, sought: Phrases) -> pa.Array:
    """For each text: its number of words, merged spans of matched words, and the items matched."""
    words = split_words(texts, ALPHANUMERIC, lower=True)
    n_docs, n = len(words.starts) - 1, len(words.hashes)
    starts, ends = np.zeros(0, np.int64), np.zeros(0, np.int64)
    found = np.zeros(0, np.int64)
    if n and len(sought.lengths):
        at = np.minimum(np.searchsorted(sought.vocabulary, words.hashes), len(sought.vocabulary) - 1)
        symbol = np.where(sought.vocabulary[at] == words.hashes, at + 1, 0)
        # Stretches of known words within one text, long enough for the shortest phrase.
        cut = np.flatnonzero((symbol[1:] == 0) | (symbol[:-1] == 0) | (words.rows[1:] != words.rows[:-1])) + 1
        edges = np.concatenate([[0], cut, [n]])
        good = (symbol[edges[:-1]] > 0) & (np.diff(edges) >= sought.lengths.min())
        first, length = edges[:-1][good], np.diff(edges)[good]
        if len(first):
            # Each stretch follows one border; `origin` maps the index's text back to words.
            begin = np.cumsum(length + 1) - length
            origin = np.arange(int(length.sum()) + len(first)) + np.repeat(first - begin, length + 1)
            text = symbol[np.maximum(origin, 0)]
            text[begin - 1] = 0
            index = FMIndex(text)
            hit, low, high = index.search(sought.symbols, sought.lengths)
            count = high - low
            places = np.arange(int(count.sum())) + np.repeat(low - (np.cumsum(count) - count), count)
            found = np.repeat(hit, count)
            starts = origin[index.locate(places)]
            ends = starts + sought.lengths[found]
    cover = np.zeros(n + 1, np.int64)
    np.add.at(cover, starts, 1)
    np.add.at(cover, ends, -1)
    covered = np.cumsum(cover[:-1]) > 0
    # A span ends with its text even if the next text goes on with a match.
    change = np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8))
    new_text = np.zeros(n + 1, bool)
    new_text[words.starts[words.starts < n]] = True
    split = np.flatnonzero(new_text[1:n] & covered[1:] & covered[:-1]) + 1 if n else np.zeros(0, np.int64)
    span_first = np.sort(np.concatenate([np.flatnonzero(change == 1), split]))
    span_last = np.sort(np.concatenate([np.flatnonzero(change == -1), split]))
    span_doc = words.rows[span_first]
    offset = np.searchsorted(span_doc, np.arange(n_docs + 1))
    base = words.starts[span_doc]
    spans = pa.StructArray.from_arrays(
        [pa.array(span_first - base, pa.int32()), pa.array(span_last - base, pa.int32())], ["first", "last"]
    )
    number = np.diff(sought.owned)[found]
    owner = sought.owners[np.arange(int(number.sum())) + np.repeat(sought.owned[:-1][found] - (np.cumsum(number) - number), number)]
    pairs = np.unique(np.repeat(words.rows[starts], number).astype(np.int64) * (len(sought.items) + 1) + owner)
    doc, item = pairs // (len(sought.items) + 1), pairs % (len(sought.items) + 1)
    items = pa.ListArray.from_arrays(
        pa.array(np.searchsorted(doc, np.arange(n_docs + 1)), pa.int32()), pa.array(list(sought.items[item]), pa.string())
    )
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.starts), pa.int64()), pa.ListArray.from_arrays(pa.array(offset, pa.int32()), spans), items],
        ["n_words", "spans", "items"],
    )


def _finder(sought: Phrases):
    @F.arrow_udf(_FOUND)
    def find(texts: pa.Array) -> pa.Array:
        return in_slices(lambda part: find_phrases(part, sought))(texts)

    return find


def _item_blocks(benchmark: DataFrame) -> list[Phrases]:
    """The test items in blocks of bounded size, one search each."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-2 * size // BLOCK_BYTES) or 1 if size > BLOCK_BYTES else 1
    out = []
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == k).collect()
        out.append(phrases([r.item_id for r in rows], [r.text for r in rows]))
    return out


def _hit_words(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, s: total + s["last"] - s["first"])


def _covered(spans: Column) -> Column:
    """Words inside any of several, possibly overlapping spans."""
    zero = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto"))
    step = lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["last"] - F.greatest(s["first"], a["upto"]))).cast("long").alias("n"),
        F.greatest(s["last"], a["upto"]).alias("upto"),
    )
    return F.aggregate(F.array_sort(spans), zero, step, lambda a: a["n"])


def search_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each whole row of ``docs`` as ``row``, with n_words, n_hit, spans and items.

    Spans are ranges of word positions to remove. Items and texts that are null
    or have no words match nothing. A repeated item id counts once.
    """
    blocks = _item_blocks(benchmark)
    found = packed(docs, **{f"f{k}": _finder(b)(F.col("text")) for k, b in enumerate(blocks)})
    if len(blocks) == 1:
        spans, items, n_hit = F.col("f0.spans"), F.col("f0.items"), _hit_words(F.col("f0.spans"))
    else:
        spans = F.flatten(F.array(*(F.col(f"f{k}.spans") for k in range(len(blocks)))))
        items = F.array_sort(F.array_distinct(F.flatten(F.array(*(F.col(f"f{k}.items") for k in range(len(blocks)))))))
        n_hit = _covered(spans)
    return found.select("row", F.col("f0.n_words").alias("n_words"), n_hit.alias("n_hit"), spans.alias("spans"), items.alias("items"))


def _is_contaminated() -> Column:
    """At least one word in twenty belongs to a test phrase."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, unchanged and with all their columns."""
    return search_documents(docs, benchmark).where(~_is_contaminated()).select("row.*")


def documents_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats phrases of the benchmark items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = search_documents(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        F.col("row.doc_id").alias("doc_id"),
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        _is_contaminated().alias("contaminated"),
    )
