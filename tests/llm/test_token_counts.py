"""Token counts against the SentencePiece library, on texts made up for these tests."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from eventrank.llm import token_counts


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def test_counts_equal_the_library(spark, model):
    rng = random.Random(7)
    spaceless = "".join(rng.choice("日本語中文字符漢あいうえお") for _ in range(60_000))
    encoded = "".join(rng.choice("ABCDEFabcdef0123456789+/") for _ in range(60_000))
    odd = ["".join(rng.choice("ab \n\t▁.é") for _ in range(rng.randrange(40))) for _ in range(800)]
    texts = [None, "", " ", "one", "one", "</s> <unk>", spaceless, encoded, "word " * 5000, *odd]
    table = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, n_tokens int").repartition(3)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = {r.doc_id: r for r in token_counts.count_tokens(table, model).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        n = len(library.encode(text or ""))
        assert (found[k].n_tokens, found[k].n_bytes, found[k].over_limit) == (n, len((text or "").encode()), n > 4096), text


def test_only_short_parts_are_remembered(model):
    counter = token_counts.Counter(model)
    assert counter.count(pa.array(["short " + "x" * 1000, "y" * 5000])).tolist() == [len(counter.model.encode(t)) for t in ("short " + "x" * 1000, "y" * 5000)]
    assert set(counter.known) == {"short"}


def test_an_empty_table(spark, model):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
