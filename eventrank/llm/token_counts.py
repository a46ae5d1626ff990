"""Token counts of whole texts, without ever returning the tokens.

A piece of the vocabulary can hold a space only at its beginning, so no token
reaches over a single space between two other characters. Texts are split at
such places, each distinct part of a batch is encoded once, in calls of equal
size in bytes, and only the numbers of tokens leave the Python workers.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.words import in_slices

CALL_BYTES = 1 << 20
CONTEXT_TOKENS = 4096
_SPACE = "▁"  # how the vocabulary writes a space
_SAFE = re.compile(f"(?<=[^ {_SPACE}]) (?=[^ {_SPACE}])")
# A worker remembers the counts of at most this many parts, and of none that is longer than this.
# Texts without spaces, as in Chinese or in encoded data, are a single part each.
_REMEMBERED = 400_000
_REMEMBERED_CHARS = 64


class Counter:
    """Counts tokens as the whole text's encoding has them."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(k) for k in range(self.model.get_piece_size()))
        # Texts may be split only if spaces begin pieces, and if nothing but a space is put before a text.
        self.splits = not any(_SPACE in p.lstrip(_SPACE) for p in pieces) and all(
            self.model.encode(f"a{x}b", out_type=str) == self.model.encode("a", out_type=str) + self.model.encode(f"{x[1:]}b", out_type=str)
            for x in (" ", " \n", " \t")
        )
        self.known: dict[str, int] = {}

    def _encode(self, parts: list[str]) -> list[int]:
        """Token counts of parts, encoded in calls of about equal size."""
        sizes: list[int] = []
        begin, size = 0, 0
        for end, part in enumerate(parts, 1):
            size += len(part)
            if size >= CALL_BYTES or end == len(parts):
                sizes.extend(map(len, self.model.encode(parts[begin:end], num_threads=1)))
                begin, size = end, 0
        return sizes

    def _sizes(self, parts: pa.Array) -> np.ndarray:
        coded = parts.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        new = [p for p in distinct if p not in self.known]
        found = dict(zip(new, self._encode(new)))
        sizes = np.fromiter((self.known[p] if p in self.known else found[p] for p in distinct), np.int64, len(distinct))
        self.known.update((p, n) for p, n in found.items() if len(p) <= _REMEMBERED_CHARS)
        return sizes[coded.indices.to_numpy()]

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null has none."""
        texts = texts.cast(pa.large_string()).fill_null("")
        if not self.splits:
            return np.array([len(self.model.encode(t)) for t in texts.to_pylist()], np.int64)
        # Most texts have single spaces only; the others are split with more care.
        odd = pc.match_substring_regex(texts, f"^ | $|  |{_SPACE}").to_numpy(zero_copy_only=False)
        out = np.zeros(len(texts), np.int64)
        plain = pc.split_pattern(texts.filter(pa.array(~odd)), " ")
        careful = pa.array([_SAFE.split(t) for t in texts.filter(pa.array(odd)).to_pylist()], pa.large_list(pa.large_string()))
        for where, lists in ((~odd, plain), (odd, careful)):
            if len(lists):
                total = np.concatenate([[0], np.cumsum(self._sizes(lists.flatten()))])
                ends = np.cumsum(pc.list_value_length(lists).to_numpy())
                out[where] = total[ends] - total[np.concatenate([[0], ends[:-1]])]
        return out


def count_tokens(docs: DataFrame, model: bytes, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens, over_limit.

    ``model`` is the content of a SentencePiece model file; it travels with the
    job, so workers need no copy of the file. No begin or end tokens are added,
    nothing is cut, and names of special tokens inside a text are ordinary text.
    Null counts as empty.
    """
    counter: list[Counter] = []

    @F.arrow_udf("long")
    @in_slices
    def n_tokens(texts: pa.Array) -> pa.Array:
        if not counter:
            counter.append(Counter(model))
        return pa.array(counter[0].count(texts))

    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), n_tokens("text").alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def documents_tokens(spark: SparkSession, folder: str, model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """Tokens of each document; the model file lies in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], model_file), "rb") as f:
        return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), f.read())
