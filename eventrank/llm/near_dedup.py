"""Near duplicates by ProbMinHash signatures over weighted word shingles.

Every shingle of a document sends points at exponential intervals, faster the
more often it occurs, and each register of the signature keeps the earliest
shingle that reached it. Two signatures then agree in a register with the
probability Jaccard similarity of the documents. Arrivals later than the last
filled register cannot matter, so each shingle stops early. A text that repeats
shingles also gets a signature that counts each of them once, so that a line
repeated many times does not hide it from texts with the same set of shingles.

Documents that share a band of registers are first compared with the leading
documents of that band, and a link counts only if the shingle sets themselves
are similar enough. That joins nearly all of a class. Where a band still holds
documents of several classes, those outside its largest class are then compared
with all members of other classes, so no link that could join two classes is
lost. Bitmaps of the shingle sets give an upper bound of the similarity and
settle most of these pairs before they become rows. Identical word sequences are
one node from the start, so a text copied a million times costs one comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.words import SPACED, Words, content_hashes, in_slices, mix, sequence_hashes, split_words
from eventrank.operators.components import connected_components
from eventrank.session import checkpoint

SHINGLE_WORDS = 5
THRESHOLD = 0.8
# Two documents at the threshold share no band with probability (1 - 0.8^5)^20 < 0.0004.
BANDS = 20
BAND_ROWS = 5
_REGISTERS = BANDS * BAND_ROWS
# Documents signed together; bounds the register table.
_SIGNED = 2_000
# Bits that tell for each part of the hash range whether it holds an odd number of shingles.
_PARITY_BITS = 1_024
_SIGNATURE = "struct<content: long, n_shingles: int, bands: array<long>, parity: array<long>>"


def shingles(words: Words, length: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles as (text, hash, count), by text and hash.

    A text of fewer words than a shingle is one shingle; one without words has none.
    """
    n_words = np.diff(words.starts)
    runs = sequence_hashes(words.hashes, length)
    inside = words.rows[: len(runs)] == words.rows[length - 1 :] if len(runs) else np.zeros(0, bool)
    rows, hashes = [words.rows[: len(runs)][inside]], [runs[inside]]
    for k in range(1, length):  # the short texts
        short = np.flatnonzero(n_words == k)
        if len(short):
            total = np.full(len(short), k, np.uint64)
            for j in range(k):
                total = mix(total + words.hashes[words.starts[short] + j])
            rows.append(short.astype(np.int32))
            hashes.append(total)
    row, value = np.concatenate(rows), np.concatenate(hashes)
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return row[at], value[at], np.diff(np.concatenate([at, [len(row)]]))


def prob_min_hash(rows: np.ndarray, values: np.ndarray, weights: np.ndarray, n_docs: int) -> np.ndarray:
    """Signatures (n_docs x registers) of weighted elements; 0 where a document has none."""
    times = np.full(n_docs * _REGISTERS, np.inf)
    winner = np.zeros(n_docs * _REGISTERS, np.uint64)
    clock = np.zeros(len(rows))
    state = values.copy()
    rows = rows.astype(np.int64)
    while len(rows):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)
        clock = clock - np.log(uniform) / weights
        register = rows * _REGISTERS + (mix(state) % np.uint64(_REGISTERS)).astype(np.int64)
        np.minimum.at(times, register, clock)
        first = times[register] == clock
        winner[register[first]] = values[first]
        last = times.reshape(n_docs, _REGISTERS).max(axis=1)
        on = clock < last[rows]
        rows, values, weights, clock, state = rows[on], values[on], weights[on], clock[on], state[on]
    return winner.reshape(n_docs, _REGISTERS)


def parities(rows: np.ndarray, values: np.ndarray, n_docs: int) -> np.ndarray:
    """For each text, the parity of its number of distinct shingles in each part of the hash range, as 64-bit words.

    Two texts differ in at least as many shingles as bits.
    """
    part = (values % np.uint64(_PARITY_BITS)).astype(np.int64)
    odd = np.bincount(rows.astype(np.int64) * _PARITY_BITS + part, minlength=n_docs * _PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _bands(registers: np.ndarray) -> np.ndarray:
    """Hashes of the bands (n_docs x bands) of signatures."""
    bands = np.zeros((len(registers), BANDS), np.uint64)
    for k in range(BAND_ROWS):
        bands = mix(bands * np.uint64(31) + registers[:, k::BAND_ROWS][:, :BANDS] + np.uint64(k))
    return bands


@in_slices
def sign(texts: pa.Array) -> pa.Array:
    """Hash of the word sequence, number of distinct shingles, band hashes and parities of each text.

    Texts that repeat shingles have a second round of band hashes, with null where it agrees with the first.
    """
    parts = []
    for begin in range(0, len(texts), _SIGNED):
        words = split_words(texts.slice(begin, _SIGNED), SPACED)
        n = len(words.starts) - 1
        row, value, count = shingles(words)
        size = np.bincount(row, minlength=n)
        # Minima of equal shingles agree only if their counts do, relative to the rest of the text.
        bands = _bands(prob_min_hash(row, value, count.astype(float), n))
        # With every count 1 both signatures are the same, so only other texts need the second.
        repeats = np.bincount(row, count, minlength=n) > size
        inside = repeats[row]
        once = bands.copy()
        once[repeats] = _bands(prob_min_hash((np.cumsum(repeats) - 1)[row[inside]], value[inside], np.ones(inside.sum()), repeats.sum()))
        given = np.repeat(np.stack([size > 0, repeats], axis=1), BANDS, axis=1)
        known = np.concatenate([np.zeros(bands.shape, bool), once == bands], axis=1)
        lists = pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(given.sum(axis=1))]), pa.int32()),
            pa.array(np.concatenate([bands, once], axis=1)[given].view(np.int64), mask=known[given]),
        )
        bits = pa.ListArray.from_arrays(
            pa.array(np.arange(n + 1) * (_PARITY_BITS // 64), pa.int32()), pa.array(parities(row, value, n))
        )
        parts.append(
            pa.StructArray.from_arrays(
                [pa.array(content_hashes(words)), pa.array(size, pa.int32()), lists, bits],
                ["content", "n_shingles", "bands", "parity"],
            )
        )
    longs = pa.list_(pa.int64())
    kind = pa.struct([("content", pa.int64()), ("n_shingles", pa.int32()), ("bands", longs), ("parity", longs)])
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


@in_slices
def shingle_sets(texts: pa.Array) -> pa.Array:
    """The distinct shingle hashes of each text."""
    row, value, _ = shingles(split_words(texts, SPACED))
    ends = np.searchsorted(row, np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(value.view(np.int64)))


def _jaccard(a: Column, b: Column) -> Column:
    common = F.size(F.array_intersect(a, b))
    return common / (F.size(a) + F.size(b) - common)


def _alike(a: Column, b: Column) -> Column:
    """Whether two sets of these sizes can be similar enough."""
    return F.least(a, b) >= THRESHOLD * F.greatest(a, b)


def _shared_bands(nodes: DataFrame) -> DataFrame:
    """(node, n_shingles, band, value, shared) for each band value that several nodes have."""
    banded = nodes.select(F.col("doc_id").alias("node"), "n_shingles", F.posexplode("bands").alias("band", "value"))
    banded = banded.where("value is not null").withColumn("band", F.col("band") % BANDS)
    counts = banded.groupBy("band", "value").agg(F.count("*").alias("shared")).where("shared > 1")
    return checkpoint(banded.join(counts, ["band", "value"]))


def _leaders(shared: DataFrame) -> DataFrame:
    """Pairs (a, b) to compare first: each node with two leaders of each of its bands.

    One leader is the node that shares most bands with others, such as the
    original among edited copies; the other is a different one for each band.
    """
    reach = shared.groupBy("node").agg(F.sum("shared").alias("reach"))
    ranked = shared.join(reach, "node")
    lead = ranked.groupBy("band", "value").agg(
        F.min(F.struct(-F.col("reach"), F.col("node"), F.col("n_shingles"))).alias("most"),
        F.min(F.struct(F.xxhash64("node", "band"), F.col("node"), F.col("n_shingles"))).alias("any"),
    )
    lead = lead.select("band", "value", F.explode(F.array(F.struct("most.node", "most.n_shingles"), F.struct("any.node", "any.n_shingles"))).alias("lead"))
    alike = _alike(F.col("n_shingles"), F.col("lead.n_shingles"))
    return shared.join(lead, ["band", "value"]).where((F.col("node") != F.col("lead.node")) & alike).select(
        F.greatest("node", "lead.node").alias("a"), F.least("node", "lead.node").alias("b")
    ).distinct()


def _undecided(shared: DataFrame, classes: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs (a, b) of different classes that share a band and may still be similar enough.

    ``classes`` gives the (node, component) found so far; others are alone.
    A band's largest class is never compared with itself.
    """
    member = shared.join(classes, "node", "left").select("node", "n_shingles", "band", "value", F.coalesce("component", "node").alias("class"))
    sizes = member.groupBy("band", "value", "class").agg(F.count("*").alias("n"))
    mixed = sizes.groupBy("band", "value").agg(F.max(F.struct("n", "class"))["class"].alias("main"), F.count("*").alias("classes"))
    member = member.join(mixed.where("classes > 1").drop("classes"), ["band", "value"])
    member = checkpoint(member.join(nodes.select(F.col("doc_id").alias("node"), "parity"), "node"))
    a, b = member.where("class != main").alias("a"), member.alias("b")
    bits = F.aggregate(F.zip_with("a.parity", "b.parity", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, k: n + k)
    # Sets that differ in d elements have a similarity of (m - d) / (m + d), where m is the sum of their sizes.
    total = F.col("a.n_shingles") + F.col("b.n_shingles")
    once = (F.col("b.class") == F.col("b.main")) | (F.col("a.node") < F.col("b.node"))
    may = (F.col("a.class") != F.col("b.class")) & once & _alike(F.col("a.n_shingles"), F.col("b.n_shingles")) & (total - bits >= THRESHOLD * (total + bits))
    same = (F.col("a.band") == F.col("b.band")) & (F.col("a.value") == F.col("b.value"))
    return a.join(b, same & may).select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct()


def _links(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs whose shingle sets are similar enough."""
    ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    sets = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(ends, "node", "left_semi")
    sets = checkpoint(sets.select("node", F.arrow_udf(shingle_sets, "array<long>")("text").alias("shingles")))
    left, right = sets.select(F.col("node").alias("a"), F.col("shingles").alias("sa")), sets.select(F.col("node").alias("b"), F.col("shingles").alias("sb"))
    return checkpoint(pairs.join(left, "a").join(right, "b").where(_jaccard(F.col("sa"), F.col("sb")) >= THRESHOLD).select("a", "b").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, class_size.

    Documents belong to one class when a chain of links joins them; a link needs
    a Jaccard similarity of their five-word shingle sets of 0.8 or more.
    ``class_id`` is the smallest doc_id of the class. Documents without words,
    null texts included, are like no other and stay alone. Rows with a null
    doc_id are left out.
    """
    signed = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.arrow_udf(sign, _SIGNATURE)("text").alias("s"))
    signed = checkpoint(signed.select("doc_id", "s.*"))
    worded = signed.where("n_shingles > 0")
    firsts = worded.groupBy("content").agg(F.min("doc_id").alias("first"))
    node_of = checkpoint(worded.select("doc_id", "content").join(firsts, "content").select("doc_id", F.col("first").alias("node")))
    nodes = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    shared = _shared_bands(nodes)
    links = _links(docs, checkpoint(_leaders(shared)))
    classes = checkpoint(connected_components(links, "a", "b").select(F.col("vertex").alias("node"), "component"))
    late = _links(docs, checkpoint(_undecided(shared, classes, nodes)))
    for end in "ab":  # links between classes
        known = classes.select(F.col("node").alias(end), "component")
        late = late.join(known, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    merged = connected_components(late, "a", "b").select(F.col("vertex").alias("class_id"), F.col("component").alias("whole"))
    found = node_of.join(classes, "node", "left").select("doc_id", F.coalesce("component", "node").alias("class_id"))
    found = found.join(merged, "class_id", "left").select("doc_id", F.coalesce("whole", "class_id").alias("class_id"))
    result = checkpoint(found.union(signed.where("n_shingles = 0").select("doc_id", F.col("doc_id").alias("class_id"))))
    sizes = result.groupBy("class_id").agg(F.count("*").alias("class_size"))
    return result.join(sizes, "class_id").select("doc_id", "class_id", "class_size")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """The first document of each class, with all columns; rows with a null doc_id stay."""
    extra = near_duplicates(docs).where("doc_id != class_id").select(F.col("doc_id").alias("extra"))
    whole = docs.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return whole.join(extra, whole["doc_id"] == extra["extra"], "left_anti").select("row.*")


def documents_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
