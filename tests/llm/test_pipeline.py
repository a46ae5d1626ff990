"""The whole corpus pipeline on small tables made up for this test."""

from __future__ import annotations

import random

import corpus_pipeline

# "grumble you" stands for an insult here.
INSULT = " grumble you"


def test_each_stage_removes_what_it_is_for(spark, scratch):
    rng = random.Random(13)
    text = lambda n, vocabulary=900: " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
    taught = [(k, text(40) + (INSULT if k % 4 == 0 else ""), int(k % 4 == 0)) for k in range(400)]
    copied, nearly, item = text(60), text(200), text(30)
    planted = {
        1000: copied,
        1001: copied.replace(" ", "\n"),
        1002: nearly,
        1003: nearly + " one more",
        1004: f"{text(20)} {item} {text(20)}",
        1005: text(50) + INSULT,
        1006: None,
        1007: "",
        1008: text(12_000, 10**6),
        1009: text(50),
    }
    rows = [(k, t, "en", None if k % 5 == 0 else f"s{k % 3}", len(t or "")) for k, t in [*((k, t) for k, t, _ in taught), *planted.items()]]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(k, 1, toxic) for k, _, toxic in taught], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")

    kept = {}
    docs = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == documents.columns
        kept[name] = {r.doc_id for r in docs.select("doc_id").collect()}
    clean = {k for k, _, toxic in taught if not toxic}
    after = list(kept.values())
    assert 1005 not in after[0] and not after[0] & {k for k, _, toxic in taught if toxic}
    assert clean | planted.keys() - {1005} == after[0]
    # Of equal texts the longest and then first one stays; null and empty are equal.
    assert after[0] - after[1] == {1001, 1007}
    assert len(after[1] - after[2]) == 1 and after[1] - after[2] < {1002, 1003}
    assert after[2] - after[3] == {1004}

    mixed = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in mixed.select("doc_id").distinct().collect()} <= after[3]
    assert mixed.where("text is not null and text != ''").count() > 0
