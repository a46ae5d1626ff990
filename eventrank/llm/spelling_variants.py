"""Groups of words that differ by one letter, each led to its most common spelling.

Words are arranged in a trie by how many letters they have of each of twelve
groups, one group a level. A changed, added or missing letter raises at most one
of these counts by one and lowers at most one by one. So a search for similar
words goes down level by level with a budget of one surplus and one deficit, and
only the words of the leaves it reaches are compared letter by letter.

A first level above these, the letters counted in three groups, deals the words
out to tasks: each word has its home where its own three counts lead, and visits
the homes within the budget. Homes with very many words are split into blocks,
which changes no result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventrank.session import checkpoint

# Runs of Latin letters; the two mathematical signs among them do no harm.
NOT_LETTERS = "[^A-Za-zÀ-ÿ]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_CHARS = 6
UNTOUCHED = LEAST_CHARS // 2
LEAST_COUNT = 5
# A word is a variant of a similar one that occurs at least this many times as often.
FORM_RATIO = 5

GROUPS = 12
HOMES = 3
# Surplus and deficit of the homes that a word visits; the others' words visit its own.
VISITS = [(0, 0, 0), (1, 0, 0), (0, 1, 0), (0, 0, 1), (1, -1, 0), (1, 0, -1), (0, 1, -1)]
BLOCK_WORDS = 50_000


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)``: how often each word occurs in all texts, capital A to Z read as small.

    Only words of at least six letters that occur at least five times. Null has no words.
    """
    words = docs.select(F.explode(F.split(F.coalesce("text", F.lit("")), NOT_LETTERS)).alias("word")).where(F.length("word") >= LEAST_CHARS)
    # Case is folded after the first count, on far fewer rows.
    spelled = words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    folded = spelled.groupBy(F.translate("word", CAPITALS, CAPITALS.lower()).alias("word")).agg(F.sum("n").alias("n"))
    return folded.where(F.col("n") >= LEAST_COUNT)


def _home(word: Column) -> Column:
    letters = F.split(word, "")
    return F.array(*(F.size(F.filter(letters, lambda c: (c != "") & (F.ascii(c) % HOMES == k))) for k in range(HOMES)))


def one_edit_apart(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns one word into the other."""
    if len(a) > len(b):
        a, b = b, a
    same = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(a, b)))
    return a != b and a[same + (len(a) == len(b)) :] == b[same + 1 :]


def build_trie(words: list[tuple]) -> dict:
    """Nested tables by the count of each letter group; a leaf lists the entries, which begin with their word."""
    trie: dict = {}
    for entry in words:
        counts = [0] * GROUPS
        for c in entry[0]:
            counts[ord(c) % GROUPS] += 1
        node = trie
        for n in counts[:-1]:
            node = node.setdefault(n, {})
        node.setdefault(counts[-1], []).append(entry)
    return trie


def _verified(some: list[tuple], others: list[tuple]) -> Iterator[tuple[tuple, tuple]]:
    for x in some:
        # One edit leaves either the beginning or the end of a word as it was.
        head, tail = x[0][:UNTOUCHED], x[0][-UNTOUCHED:]
        for y in others:
            if (y[0].startswith(head) or y[0].endswith(tail)) and one_edit_apart(x[0], y[0]):
                yield x, y


def similar_entries(a: dict, b: dict, surplus: int = 1, deficit: int = 1, level: int = 1) -> Iterator[tuple[tuple, tuple]]:
    """Entries of two tries whose words are one edit apart.

    Both tries are walked together, so what words share is searched once for all of them.
    """
    for n, child in a.items():
        for other, more, less in ((n, surplus, deficit), (n - 1, surplus - 1, deficit), (n + 1, surplus, deficit - 1)):
            if more >= 0 and less >= 0 and other in b:
                if level < GROUPS:
                    yield from similar_entries(child, b[other], more, less, level + 1)
                else:
                    yield from _verified(child, b[other])


def _near_pairs(block: pa.Table) -> pa.Table:
    rows = block.select(["word", "n", "visits", "settled"]).to_pylist()
    settled = build_trie([(r["word"], r["n"]) for r in rows if r["settled"]])
    asking = build_trie([(r["word"], r["n"], r["visits"]) for r in rows if not r["settled"]])
    # Two words of one home find each other twice; visitors are found once.
    found = [(*x[:2], *y) for x, y in similar_entries(asking, settled) if x[2] or x[0] < y[0]]
    columns = zip(*found) if found else ((), (), (), ())
    return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.int64()))], names=["a", "a_n", "b", "b_n"])


def near_words(counts: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Each two words that are one edit apart, once: a, a_n, b, b_n. Words must have six letters or more."""
    homes = counts.select("word", "n", _home(F.col("word")).alias("own"))
    moves = F.array(*(F.array(*(F.lit(d) for d in v)) for v in VISITS))
    asking = homes.select("word", "n", F.posexplode(moves).alias("visit", "move"), "own")
    asking = asking.select("word", "n", (F.col("visit") > 0).alias("visits"), F.zip_with("own", "move", lambda a, b: a + b).alias("home"))
    blocks = lambda c: F.ceil(F.sum(c) / block_words).cast("int")
    sizes = asking.groupBy("home").agg(blocks(F.lit(1)).alias("asking"), blocks(F.when(F.col("visits"), 0).otherwise(1)).alias("settled")).where("settled > 0")
    # A block holds some of a home's words and some of those that ask there; all pairs of blocks are searched.
    own = lambda n: F.pmod(F.xxhash64("word"), F.col(n)).cast("int")
    every = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    block = lambda settled, i, j: F.struct(F.lit(settled).alias("settled"), i.alias("i"), j.alias("j"))
    asks = F.transform(every("settled"), lambda i: block(False, i, own("asking")))
    settles = F.when(F.col("visits"), F.slice(asks, 1, 0)).otherwise(F.transform(every("asking"), lambda j: block(True, own("settled"), j)))
    dealt = asking.join(sizes, "home").select("word", "n", "visits", "home", F.explode(F.concat(asks, settles)).alias("block"))
    dealt = dealt.select("word", "n", "visits", "home", "block.*")
    return dealt.groupBy("home", "i", "j").applyInArrow(_near_pairs, "a string, a_n long, b string, b_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: the last word that forms lead to.

    Each step leads to a word five times as common, so chains are short, and each round halves them.
    """
    links = checkpoint(forms.select("word", F.col("form").alias("root")))
    while True:
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = checkpoint(links.join(further, "root", "left"))
        links = longer.select("word", F.coalesce("next", "root").alias("root"))
        if longer.where("next is not null").isEmpty():
            return links


def group_variants(counts: DataFrame) -> DataFrame:
    """One row per word of ``(word, n)``: word, form, root, n, n_near, form_n.

    ``n_near`` is the number of words one edit apart. ``form`` is the most common
    of them (of equals, the first in code-point order) if it occurs at least five
    times as often as the word itself, else null; ``root`` is where forms lead in
    the end, the word itself if nowhere. Words must be distinct, not null and
    of at least six letters.
    """
    counts = checkpoint(counts.select("word", F.col("n").cast("long").alias("n")))
    pairs = near_words(counts)
    seen_from = lambda a, b: F.struct(F.col(a).alias("word"), F.col(b).alias("near"), (-F.col(f"{b}_n")).alias("rarity"))
    near = pairs.select(F.inline(F.array(seen_from("a", "b"), seen_from("b", "a"))))
    near = near.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct("rarity", "near")).alias("best"))
    known = counts.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.rarity")).alias("form_n"))
    is_form = F.col("form_n") >= FORM_RATIO * F.col("n")
    known = checkpoint(known.withColumns({"form": F.when(is_form, F.col("form")), "form_n": F.when(is_form, F.col("form_n"))}))
    roots = _roots(known.where("form is not null"))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
