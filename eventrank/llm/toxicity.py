"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled texts is indexed by term. Similarity is the exact
cosine of TF-IDF vectors over terms (words and word beginnings, so inflected
forms count) that tell the classes apart. Each term's postings lie in blocks
with their largest weight; blocks are read in the order of the similarity they
could reach, until none can still hold a nearer example. The neighbours'
distance-weighted vote is calibrated on the examples themselves, each scored
without itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.rows import packed
from eventrank.llm.words import ALPHANUMERIC, in_slices, split_words
from eventrank.session import checkpoint

# The model is fitted on at most this many examples of each class, none longer than the limit.
EXAMPLES_PER_CLASS = 4_000
EXAMPLE_CHARS = 16_000
NEIGHBOURS = 15
BLOCK_EXAMPLES = 64
STEM_BYTES = 5
REJECT_FROM = 0.7
_SCORED = "struct<score: double, neighbours: array<long>, similarities: array<double>>"


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text and hash of every word, and again of every word's beginning."""
    words = split_words(texts, ALPHANUMERIC, lower=True, prefix=STEM_BYTES)
    return np.concatenate([words.rows, words.rows]).astype(np.int64), np.concatenate([words.hashes, words.prefixes])


@in_slices
def _term_counts(texts: pa.Array) -> pa.Array:
    """The distinct terms of each text with their counts."""
    rows, values = terms(texts)
    order = np.lexsort((values, rows))
    rows, values = rows[order], values[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (values[1:] != values[:-1])
    at = np.flatnonzero(new)
    pairs = pa.StructArray.from_arrays(
        [pa.array(values[at].view(np.int64)), pa.array(np.diff(np.append(at, len(rows))), pa.int32())], ["term", "n"]
    )
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[at], np.arange(len(texts) + 1)), pa.int32()), pairs)


def _telling(present: np.ndarray, size_of_class: int, other: np.ndarray, other_size: int) -> np.ndarray:
    """Terms whose presence differs between the classes, by likelihood ratio (p < 1e-5) and threefold rate."""
    both, size = present + other, size_of_class + other_size

    def part(seen: np.ndarray, expected: np.ndarray) -> np.ndarray:
        return np.where(seen > 0, seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9)), 0.0)

    g = 2 * sum(
        part(seen, both * n / size) + part(n - seen, (size - both) * n / size)
        for seen, n in ((present, size_of_class), (other, other_size))
    )
    rate, against = (present + 0.5) / (size_of_class + 1), (other + 0.5) / (other_size + 1)
    return (g >= 19.5) & (np.maximum(rate / against, against / rate) >= 3)


@dataclass
class Neighbours:
    """Block-max inverted index over labelled examples, with calibrated votes."""

    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    labels: np.ndarray = field(default_factory=lambda: np.zeros(0))
    weights: np.ndarray = field(default_factory=lambda: np.zeros(0))  # documents that each example stands for
    vocabulary: np.ndarray = field(default_factory=lambda: np.zeros(0, np.uint64))
    unlike: float = 0.0  # score of a text that shares no term with any example

    def fit(self, ids: np.ndarray, labels: np.ndarray, weights: np.ndarray, vocabulary: np.ndarray, postings: np.ndarray) -> Neighbours:
        """``postings`` has the columns example, place in the sorted vocabulary, and count."""
        if not len(ids):
            return self
        self.vocabulary = vocabulary
        rows, at, counts = postings.T
        self.idf = np.log(1 + len(ids) / np.maximum(1, np.bincount(at, minlength=len(self.vocabulary))))
        weight = self._normal(rows, at, counts, len(ids))
        # Examples with the same strongest term lie together, which keeps the blocks' bounds tight.
        main = np.full(len(ids), len(self.vocabulary))
        strongest = np.lexsort((weight, rows))
        main[rows[strongest]] = at[strongest]
        order = np.argsort(main, kind="stable")
        new = np.empty(len(ids), np.int64)
        new[order] = np.arange(len(ids))
        self.ids, self.labels, self.weights = ids[order], labels[order].astype(float), weights[order]
        self.blocks = -(-len(ids) // BLOCK_EXAMPLES)
        rows = new[rows]
        key = at * self.blocks + rows // BLOCK_EXAMPLES
        by_block = np.lexsort((rows, key))
        self.posting_rows, self.posting_weights = rows[by_block], weight[by_block]
        self.starts = np.searchsorted(key[by_block], np.arange(len(self.vocabulary) * self.blocks + 1))
        self.most = np.zeros(len(self.vocabulary) * self.blocks)
        np.maximum.at(self.most, key, weight)
        self.most = self.most.reshape(-1, self.blocks)
        self._calibrate(rows, at, weight)
        return self

    def _normal(self, rows: np.ndarray, at: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
        weight = (1 + np.log(counts)) * self.idf[at]
        return weight / np.sqrt(np.bincount(rows, weight**2, minlength=n))[rows]

    def nearest(self, at: np.ndarray, weight: np.ndarray, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """The most similar examples, exactly, ties by place; ``skip`` is left out."""
        bound = weight @ self.most[at]
        order = np.argsort(-bound, kind="stable")
        best, likeness, done, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while done < len(order) and bound[order[done]] > 0:
            if len(best) == NEIGHBOURS and likeness[-1] > bound[order[done]] + 1e-12:
                break
            key = at[:, None] * self.blocks + order[done : done + step]
            first, count = self.starts[key].ravel(), (self.starts[key + 1] - self.starts[key]).ravel()
            places = np.arange(int(count.sum())) + np.repeat(first - (np.cumsum(count) - count), count)
            value = self.posting_weights[places] * np.repeat(np.repeat(weight, key.shape[1]), count)
            total = np.bincount(self.posting_rows[places], value, minlength=len(self.ids))
            if skip >= 0:
                total[skip] = 0
            rows = np.flatnonzero(total)
            best, likeness = np.concatenate([best, rows]), np.concatenate([likeness, total[rows]])
            top = np.lexsort((best, -likeness))[:NEIGHBOURS]
            best, likeness = best[top], likeness[top]
            done, step = done + step, 2 * step
        return best, likeness

    def _vote(self, best: np.ndarray, likeness: np.ndarray) -> float:
        near = self.weights[best] / (1.05 - np.minimum(likeness, 1))
        return float(near @ self.labels[best] / near.sum())

    def _calibrate(self, rows: np.ndarray, at: np.ndarray, weight: np.ndarray) -> None:
        """Turn votes into probabilities: a rising step curve fitted to the examples' own labels."""
        order = np.argsort(rows, kind="stable")
        rows, at, weight = rows[order], at[order], weight[order]
        starts = np.searchsorted(rows, np.arange(len(self.ids) + 1))
        votes = np.full(len(self.ids), -1.0)
        for k in range(len(self.ids)):
            own = slice(starts[k], starts[k + 1])
            if starts[k] < starts[k + 1]:
                best, likeness = self.nearest(at[own], weight[own], skip=k)
                votes[k] = self._vote(best, likeness) if len(best) else -1
        none = votes < 0
        share = float(self.weights @ self.labels / self.weights.sum())
        self.unlike = float((self.weights[none] @ self.labels[none] + share) / (self.weights[none].sum() + 1))
        curve: list[list[float]] = []  # weight, toxic weight, weighted votes
        for k in np.argsort(votes[~none], kind="stable"):
            w, y, v = self.weights[~none][k], self.labels[~none][k], votes[~none][k]
            curve.append([w, w * y, w * v])
            while len(curve) > 1 and curve[-2][1] * curve[-1][0] >= curve[-1][1] * curve[-2][0]:
                last = curve.pop()
                curve[-1] = [a + b for a, b in zip(curve[-1], last)]
        self.votes = np.array([v / w for w, _, v in curve] or [0.0, 1.0])
        self.chances = np.array([(y + share) / (w + 1) for w, y, _ in curve] or [0.0, 1.0])

    def score(self, texts: pa.Array) -> pa.Array:
        """Score of every text, with its three nearest examples and their similarity."""
        n = len(texts)
        scores = np.full(n, self.unlike)
        near: list[list[int]] = [[] for _ in range(n)]
        alike: list[list[float]] = [[] for _ in range(n)]
        if len(self.vocabulary):
            rows, values = terms(texts)
            at = np.minimum(np.searchsorted(self.vocabulary, values), len(self.vocabulary) - 1)
            known = self.vocabulary[at] == values
            pairs, counts = np.unique(rows[known] * len(self.vocabulary) + at[known], return_counts=True)
            rows, at = pairs // len(self.vocabulary), pairs % len(self.vocabulary)
            weight = self._normal(rows, at, counts, n)
            starts = np.searchsorted(rows, np.arange(n + 1))
            for k in np.unique(rows):
                own = slice(starts[k], starts[k + 1])
                best, likeness = self.nearest(at[own], weight[own])
                if len(best):
                    scores[k] = np.interp(self._vote(best, likeness), self.votes, self.chances)
                    near[k], alike[k] = self.ids[best[:3]].tolist(), np.minimum(likeness[:3], 1).tolist()
        return pa.StructArray.from_arrays(
            [pa.array(np.clip(scores, 0, 1)), pa.array(near, pa.list_(pa.int64())), pa.array(alike, pa.list_(pa.float64()))],
            ["score", "neighbours", "similarities"],
        )


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit(docs: DataFrame, labels: DataFrame) -> Neighbours:
    """Index a bounded sample of the labelled documents that are not held out."""
    known = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isin(0, 1)).select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).distinct()
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    if not sizes:
        return Neighbours()
    by_class = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(EXAMPLES_PER_CLASS) for kind in sorted(sizes)]
    some = F.broadcast(by_class[0].union(by_class[-1]) if len(by_class) > 1 else by_class[0])
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.length("text") <= EXAMPLE_CHARS)
    counted = F.arrow_udf(_term_counts, "array<struct<term: long, n: int>>")("text")
    examples = checkpoint(texts.join(some, "doc_id").select("doc_id", "toxic", counted.alias("terms")))
    ids = np.array(sorted({(r.doc_id, r.toxic) for r in examples.select("doc_id", "toxic").collect()}), np.int64).reshape(-1, 2)
    n_toxic = int(ids[:, 1].sum())
    # Only terms that might tell the classes apart leave Spark, and then their postings.
    each = examples.dropDuplicates(["doc_id", "toxic"]).select("doc_id", "toxic", F.inline("terms"))
    seen = each.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other")).where("toxic + other >= 3")
    ratio = (F.col("toxic") + 0.5) / (n_toxic + 1) / ((F.col("other") + 0.5) / (len(ids) - n_toxic + 1))
    counts = np.array(seen.where((ratio >= 3) | (ratio <= 1 / 3)).collect(), np.int64).reshape(-1, 3)
    counts = counts[_telling(counts[:, 1], n_toxic, counts[:, 2], len(ids) - n_toxic)]
    vocabulary = np.sort(counts[:, 0].copy().view(np.uint64))
    kept = docs.sparkSession.createDataFrame([(int(t),) for t in counts[:, 0]], "term long")
    found = np.array(each.join(F.broadcast(kept), "term").select("doc_id", "toxic", "term", "n").collect(), np.int64).reshape(-1, 4)
    place = {tuple(r): k for k, r in enumerate(ids.tolist())}
    rows = np.array([place[d, y] for d, y in found[:, :2].tolist()], np.int64)
    postings = np.stack([rows, np.searchsorted(vocabulary, found[:, 2].copy().view(np.uint64)), found[:, 3]], axis=1)
    weights = np.array([sizes[y] / (n_toxic if y else len(ids) - n_toxic) for y in ids[:, 1].tolist()], float)
    return Neighbours().fit(ids[:, 0], ids[:, 1], weights, vocabulary, postings)


def score_documents(docs: DataFrame, model: Neighbours) -> DataFrame:
    """Each whole row of ``docs`` as ``row``, with ``toxicity``: score, neighbours, similarities.

    The score depends on the whole text alone. Null and empty texts get the
    score of texts that resemble no example.
    """

    @F.arrow_udf(_SCORED)
    def scored(texts: pa.Array) -> pa.Array:
        return in_slices(model.score)(texts)

    return packed(docs, toxicity=scored(F.col("text")))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below the limit, with all their columns."""
    return score_documents(docs, fit(docs, labels)).where(F.col("toxicity.score") < REJECT_FROM).select("row.*")


def documents_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, with the labelled examples it rests on."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    scored = score_documents(docs, fit(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    return scored.select(
        F.col("row.doc_id").alias("doc_id"),
        held_out(F.col("row.doc_id")).alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= REJECT_FROM).cast("int").alias("predicted"),
        F.col("toxicity.neighbours").alias("neighbours"),
        F.col("toxicity.similarities").alias("similarities"),
    )
