"""SentencePiece encoding and decoding of whole texts.

Byte-pair merging has a useful property: the merged form of a text's beginning
ends in exactly one token, whatever follows. So a table with the last token of
each beginning describes the encoding of the whole text. The table is filled
from left to right: an automaton names all pieces that end at a place, and the
right one is the piece that can stand beside the last token of what precedes
it, which is so when merging the two together gives the same two again. Ids are
then read off backwards. Time and memory grow with the text's length alone.

No piece holds a space after another character, nor a comma or the like after a
letter, so texts fall into parts there, mostly single words, and a worker
remembers the ids of short parts it has met.
"""

from __future__ import annotations

import codecs
import os
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventrank.llm.words import in_slices

_SPACE = "▁"  # how the vocabulary writes a space
_LETTERS = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A worker remembers at most this many parts and tested pairs, and no part longer than this.
REMEMBERED = 400_000
REMEMBERED_CHARS = 48


class _Parts(dict):
    """Ids by part of a text; those of long parts are computed anew each time."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, part: str) -> list[int]:
        ids = self.encode(part)
        if len(part) <= REMEMBERED_CHARS:
            if len(self) >= REMEMBERED:
                self.clear()
            self[part] = ids
        return ids


def _one_per_byte(error: UnicodeDecodeError) -> tuple[str, int]:
    return "\ufffd", error.start + 1


codecs.register_error("eventrank-replace-each-byte", _one_per_byte)


class PieceCodec:
    """Encodes and decodes with the vocabulary and merge order of a SentencePiece BPE model.

    The model must keep texts as they are but for a space put before them, write
    characters outside its vocabulary as bytes, and have no piece with a space
    after another character; others are refused with ``ValueError``.
    """

    def __init__(self, model: bytes):
        vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = vocabulary.get_piece_size()
        special = [vocabulary.is_control(k) or vocabulary.is_unknown(k) for k in range(size)]
        byte = [vocabulary.is_byte(k) for k in range(size)]
        pieces = [vocabulary.id_to_piece(k) for k in range(size)]
        self.ids = {p: k for k, p in enumerate(pieces) if not (special[k] or byte[k] or vocabulary.is_unused(k))}
        self.scores = {p: vocabulary.get_score(k) for p, k in self.ids.items()}
        self.bytes = {int(pieces[k], 16) if pieces[k].startswith("0x") else int(pieces[k][3:-1], 16): k for k in range(size) if byte[k]}
        self.end = vocabulary.eos_id()
        singles = {c for p in self.ids for c in p}
        probe = vocabulary.encode(" a  ①\t", out_type=str)
        if len(self.bytes) < 256 or any(_SPACE in p.lstrip(_SPACE) for p in self.ids) or not singles <= self.ids.keys() or "".join(probe[:2]).count(_SPACE) != 2:
            raise ValueError("not a byte-pair model that keeps texts whole")
        self.automaton = ahocorasick.Automaton()
        for piece in self.ids:
            if self.merged(piece) == [piece]:
                self.automaton.add_word(piece, (len(piece), self.ids[piece]))
        self.automaton.make_automaton()
        # No piece leads from these characters to any other, so a text may be parted after each run of them.
        letters, found = set(), set(_LETTERS)
        after: dict[str, set[str]] = {}
        for piece in self.ids:
            for a, b in zip(piece, piece[1:]):
                after.setdefault(a, set()).add(b)
        while found:
            letters |= found
            found = set().union(*(after.get(a, ()) for a in found)) - letters
        word = "".join(map(re.escape, sorted(letters)))
        self.split = re.compile(f"{_SPACE}*[^{_SPACE}{word}]*[{word}]*").findall
        self.pieces = pieces
        self.fits: dict[int, bool] = {}  # by both ids in one number
        self.parts = _Parts(self._encode_part)
        # What each id stands for in a decoded text, as bytes.
        self.content = ["" if vocabulary.is_control(k) else p.replace(_SPACE, " ") for k, p in enumerate(pieces)]
        self.content[vocabulary.unk_id()] = vocabulary.decode([vocabulary.unk_id()])
        self.content = [t.encode() for t in self.content]
        for value, k in self.bytes.items():
            self.content[k] = bytes([value])
        self.spaced = {k for k, p in enumerate(pieces) if p.startswith(_SPACE)}

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are joined, leftmost first, until none fit."""
        pieces = list(text)
        while len(pieces) > 1:
            joined = [self.scores.get(a + b, -np.inf) for a, b in zip(pieces, pieces[1:])]
            best = max(joined)
            if best == -np.inf:
                break
            at = joined.index(best)
            pieces[at : at + 2] = [pieces[at] + pieces[at + 1]]
        return pieces

    def _test(self, pair: int) -> bool:
        """Whether two tokens stay as they are side by side."""
        left, right = (self.pieces[k] for k in divmod(pair, len(self.pieces)))
        if len(self.fits) >= REMEMBERED:
            self.fits.clear()
        fit = self.fits[pair] = self.merged(left + right) == [left, right]
        return fit

    def _encode_part(self, part: str) -> list[int]:
        size, fits = len(self.pieces), self.fits
        last = [-1] * (len(part) + 1)  # the last token of each beginning, by its length; -1 where its last character has no piece
        lengths = [1] * (len(part) + 1)
        for at, (length, piece) in self.automaton.iter(part):
            if last[at + 1] < 0:
                before = last[at + 1 - length]
                # Nothing joins the start or a character without a piece, so any token may follow those.
                if before >= 0:
                    pair = before * size + piece
                    fit = fits.get(pair)
                    if not (self._test(pair) if fit is None else fit):
                        continue
                last[at + 1], lengths[at + 1] = piece, length
        backwards: list[int] = []
        at = len(part)
        while at > 0:
            if last[at] >= 0:
                backwards.append(last[at])
            else:
                backwards.extend(self.bytes[b] for b in reversed(part[at - 1].encode()))
            at -= lengths[at]
        return backwards[::-1]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text, without begin or end ids."""
        if not text:
            return []
        return list(chain.from_iterable(map(self.parts.__getitem__, self.split(_SPACE + text.replace(" ", _SPACE)))))

    def decode(self, ids: list[int]) -> str:
        """The text of a list of ids, without the space put before it.

        Bytes that form no character come back as one replacement character each,
        and control ids as nothing.
        """
        joined = b"".join(map(self.content.__getitem__, ids))
        first = next((k for k in ids if self.content[k]), None)
        if first in self.spaced:
            joined = joined[1:]
        return joined.decode("utf-8", "eventrank-replace-each-byte")


@lru_cache(maxsize=1)
def codec(model: bytes) -> PieceCodec:
    """The codec of a model, built once in each worker."""
    return PieceCodec(model)


def _coded(own: PieceCodec, texts: pa.Array, end: bool) -> pa.Array:
    closing = [own.end] if end else []
    coded = [np.array(own.encode(t.as_py() or "") + closing, np.int32) for t in texts]
    offsets = np.cumsum([0, *map(len, coded)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(coded) if coded else np.zeros(0, np.int32))


def _decoded(own: PieceCodec, ids: pa.Array) -> pa.Array:
    return pa.array((own.decode(row.values.to_numpy().tolist()) for row in ids), pa.string(), size=len(ids))


def encode(docs: DataFrame, model: bytes, *, end: bool = True) -> DataFrame:
    """One row per document: doc_id, ids, the ids of its whole text.

    ``model`` is the content of a SentencePiece model file and travels with the
    job. ``end`` adds the model's end id to each text. Null counts as empty; names
    of special tokens inside a text are ordinary text; repeated rows are repeated.
    """
    ids = F.arrow_udf(in_slices(lambda texts: _coded(codec(model), texts, end)), "array<int>")
    return docs.select("doc_id", ids("text").alias("ids"))


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Add ``text``, the decoded form of ``ids``; begin and end ids stand for nothing."""

    text = F.arrow_udf(lambda ids: _decoded(codec(model), ids), "string")
    return encoded.withColumn("text", text("ids"))


def round_trip(docs: DataFrame, model: bytes) -> DataFrame:
    """``encode`` and ``decode`` in one pass: doc_id, ids, text (the decoded one)."""

    def both(texts: pa.Array) -> pa.Array:
        ids = _coded(codec(model), texts, True)
        return pa.StructArray.from_arrays([ids, _decoded(codec(model), ids)], ["ids", "text"])

    # As the output of a generator, the result is not computed again for each column made from it.
    coded = F.arrow_udf(in_slices(both), "struct<ids:array<int>,text:string>")("text")
    return docs.select("doc_id", F.inline(F.array(coded)))


def documents_round_trip(spark: SparkSession, folder: str, model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """Encode and decode each document: doc_id, n_tokens, ids_sha256, decoded_sha256.

    Comparing digests shows whether another encoder gives the same ids and whether
    a text survives; the model file lies in the folder that TOKENIZER_DIR names.
    """
    with open(os.path.join(os.environ["TOKENIZER_DIR"], model_file), "rb") as f:
        model = f.read()
    coded = round_trip(spark.read.parquet(f"{folder}/documents.parquet"), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
