"""Encoding and decoding against the SentencePiece library, on texts made up for these tests."""

from __future__ import annotations

import os
import random

import pytest
import sentencepiece

from eventrank.llm import piece_codec


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(model):
    return sentencepiece.SentencePieceProcessor(model_proto=model)


@pytest.fixture(scope="module")
def texts(library) -> list[str | None]:
    rng = random.Random(4)
    pieces = [library.id_to_piece(k).replace("▁", " ") for k in range(259, library.get_piece_size())]
    joined = ["".join(rng.choice(pieces[:n]) for _ in range(rng.randrange(1, 12))) for n in (50, 900, len(pieces)) for _ in range(1500)]
    letters = ["".join(rng.choice("aeinrst hlo▁") for _ in range(rng.randrange(1, 60))) for _ in range(1500)]
    odd = [None, "", " ", "a", "a", "▁▁x", "a\0b", "</s> <unk> <0x0A>", "\r\n\t", "日本語のテキスト", "é🙂", "x" * 5000, " " * 70, " ".join(letters[:900])]
    return odd + joined + letters


def test_ids_and_texts_equal_the_library(spark, model, library, texts):
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'x' ids").repartition(4)
    rows = piece_codec.decode(piece_codec.encode(table, model), model).collect()
    assert sorted(rows) == sorted(piece_codec.round_trip(table, model).collect())
    assert len(rows) == len(texts)
    for r in rows:
        ids = library.encode(texts[r.doc_id] or "") + [library.eos_id()]
        assert r.ids == ids and r.text == library.decode(ids), texts[r.doc_id]


def test_decoding_of_any_ids(model, library):
    rng = random.Random(5)
    codec = piece_codec.codec(model)
    for _ in range(3000):
        ids = [rng.choice([0, *range(3, 400)]) for _ in range(6)]
        assert codec.decode(ids) == library.decode(ids), ids
    assert codec.decode([]) == ""


def test_an_empty_table(spark, model):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert piece_codec.decode(piece_codec.encode(none, model, end=False), model).count() == 0
