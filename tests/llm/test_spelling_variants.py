"""Groups of similar words against a comparison of all pairs, on words made up for these tests."""

from __future__ import annotations

import random

import pytest

from eventrank.llm import spelling_variants as spelling


def distance_is_one(a: str, b: str) -> bool:
    changed = {a[:i] + c + a[i + 1 :] for i in range(len(a)) for c in set(b)} | {a[:i] + a[i + 1 :] for i in range(len(a))}
    return a != b and (b in changed or a in {b[:i] + b[i + 1 :] for i in range(len(b))})


@pytest.fixture(scope="module")
def words() -> dict[str, int]:
    rng = random.Random(8)
    return {"".join(rng.choice("abé") for _ in range(rng.randrange(6, 9))): rng.choice([5, 6, 25, 30, 150, 700]) for _ in range(700)}


@pytest.mark.parametrize("block", [spelling.BLOCK_WORDS, 20])
def test_each_pair_once_whatever_the_blocks(spark, words, block):
    found = spelling.near_words(spark.createDataFrame(list(words.items()), "word string, n long"), block).collect()
    pairs = [frozenset((r.a, r.b)) for r in found]
    assert len(pairs) == len(set(pairs))
    assert set(pairs) == {frozenset((a, b)) for a in words for b in words if distance_is_one(a, b)}
    assert all(r.a_n == words[r.a] and r.b_n == words[r.b] for r in found)


def test_forms_and_roots(spark):
    counts = {"tomorow": 5, "tomorrow": 30, "tomorrows": 200, "tomorrowz": 200, "garden": 9, "gardem": 8, "unlike": 7}
    found = {r.word: r for r in spelling.group_variants(spark.createDataFrame(list(counts.items()), "word string, n int")).collect()}
    assert (found["tomorow"].form, found["tomorow"].root, found["tomorow"].n_near) == ("tomorrow", "tomorrows", 1)
    assert (found["tomorrow"].form, found["tomorrow"].form_n, found["tomorrow"].n_near) == ("tomorrows", 200, 3)
    assert (found["gardem"].form, found["gardem"].root, found["gardem"].n_near) == (None, "gardem", 1)
    assert (found["unlike"].root, found["unlike"].n_near) == ("unlike", 0) and len(found) == len(counts)


def test_counting(spark):
    texts = ["Garden, garden", None, "", "GARDEN GARDEN-garden short", "Über-Garten " * 5, "Éclair éclair " * 3, "x" * 4000]
    docs = spark.createDataFrame([(t, "y") for t in texts], "text string, n string")
    assert {tuple(r) for r in spelling.word_counts(docs).collect()} == {("garden", 5), ("garten", 5)}


def test_an_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert spelling.group_variants(spelling.word_counts(none)).count() == 0
