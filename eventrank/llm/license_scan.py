"""License notices in documents, found by MinHash bands over overlapping windows.

All of it is built-in expressions. Documents are cut into windows of eight
words that start every four words, so each notice fills a good part of at least
one window. A window's band value is its smallest pair of neighbouring words
under one of several orderings; a template is a candidate where a window has
one of its values. Short templates, which fill too little of a window, are
candidates wherever their last word pair stands. A match needs the template's
own word pairs in the text there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def _named(*names: str) -> tuple[str, ...]:
    """Short notices around a license's name. All of them speak of licensing, as names such as MIT mean other things too."""
    forms = (
        "licensed under {}",
        "licensed under the {}",
        "released under {}",
        "released under the {}",
        "distributed under {}",
        "distributed under the {}",
        "{} License",
        "{} Licence",
        "{} licensed",
        "License {}",
        "SPDX-License-Identifier: {}",
    )
    return tuple(form.format(name) for name in names for form in forms)


def _creative_commons(code: str, *titles: str) -> tuple[str, ...]:
    """Short notices of one of the Creative Commons licenses."""
    forms = ("under {}", "under a {}", "under the {}", "License {}", "SPDX-License-Identifier: {}", "{} License", "{} 4", "{} 3", "{} 2")
    return tuple(form.format(code) for form in forms) + tuple(f"Creative Commons Attribution {t}".strip() for t in titles)


# Notices by license: names as people write them, and the wording that publishers recommend.
TEMPLATES = {
    "AGPL": ("Affero General Public License", *_named("AGPL", "AGPLv3")),
    "Apache-2.0": (
        "Apache License",
        "Apache 2.0",
        *_named("Apache"),
        "MIT OR Apache",
        "you may not use this file except in compliance with the License",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license",
    ),
    "BSD": (
        "BSD 2 Clause",
        "BSD 3 Clause",
        *_named("BSD"),
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer",
    ),
    "CC-BY": _creative_commons("CC BY", ""),
    "CC-BY-NC": _creative_commons("CC BY-NC", "NonCommercial", "Non Commercial"),
    "CC-BY-NC-ND": _creative_commons("CC BY-NC-ND", "NonCommercial NoDerivatives", "NonCommercial NoDerivs", "Non Commercial No Derivatives"),
    "CC-BY-NC-SA": _creative_commons("CC BY-NC-SA", "NonCommercial ShareAlike", "Non Commercial Share Alike"),
    "CC-BY-ND": _creative_commons("CC BY-ND", "NoDerivatives", "NoDerivs", "No Derivatives"),
    "CC-BY-SA": _creative_commons("CC BY-SA", "ShareAlike", "Share Alike"),
    "CC0-1.0": ("CC0 1.0", "Creative Commons Zero", "under CC0", *_named("CC0")),
    "Creative Commons": ("Creative Commons License", "under Creative Commons"),
    "EPL": ("Eclipse Public License", *_named("EPL")),
    "GPL": (
        "GNU General Public License",
        "GNU GPL",
        "GPL v2",
        "GPL v3",
        *_named("GPL", "GPLv2", "GPLv3"),
        "under GPL",
        "under the GPL",
        "under the terms of the GNU General Public License as published by the Free Software Foundation",
        "You should have received a copy of the GNU General Public License along with this program",
    ),
    "ISC": (*_named("ISC"), "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "LGPL": ("Lesser General Public License", "GNU Library General Public License", *_named("LGPL", "LGPLv2", "LGPLv3")),
    "MIT": (
        *_named("MIT"),
        "Apache-2.0 OR MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    ),
    "MPL-2.0": (
        "Mozilla Public License",
        *_named("MPL"),
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "Unlicense": (
        "the Unlicense",
        "SPDX-License-Identifier: Unlicense",
        "This is free and unencumbered software released into the public domain",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
    ),
}
WINDOW_WORDS = 8
STEP_WORDS = 4
# A long notice has all pairs of some window, or nearly all where its wording differs.
BANDS = 24
CONTAINED = 0.85
# Notices with fewer word pairs must match whole. Each window with their last pair is a candidate.
SHORT_PAIRS = 7
# Words that may stand between those of a long notice.
INSERTED_WORDS = 8


def word_hashes(text: Column) -> Column:
    """Hashes of a text's words of ASCII letters and digits, without regard to case."""
    words = F.split(F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), "[^a-z0-9]+", " ")), " ")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _pairs(hashes: Column) -> Column:
    """Hashes of neighbouring words taken together."""
    return F.transform(F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - 1, F.lit(0))), lambda h, i: F.xxhash64(h, F.get(hashes, i + 1)))


def _once(*columns: Column) -> Column:
    """Columns that are computed once, not again in every expression that uses them."""
    return F.inline(F.array(F.struct(*columns)))


# Hashes are random, so each of these constants puts them into another random order.
ORDERS = [((k + 1) * 0x9E3779B97F4A7C15) % (1 << 63) for k in range(BANDS)]


def _windows(docs: DataFrame, step: int, reach: int = 0, sought: list[int] | None = None) -> DataFrame:
    """One row per window: its place, its band values and the words up to ``reach`` around it.

    A text shorter than a window has one. Only these slices leave the text, so
    a row's size does not depend on the text's length. With ``sought``, windows
    without any of these word pairs are left out, as none can be their smallest.
    """
    last = F.greatest(F.size("hashes") - WINDOW_WORDS + step - 1, F.lit(0))
    cut = lambda p: F.slice("hashes", F.greatest(p - reach, F.lit(0)) + 1, F.lit(WINDOW_WORDS + 2 * reach))
    if sought is None:
        places = F.sequence(F.lit(0), last, F.lit(step))
    else:
        hits = F.filter(F.transform(_pairs(F.col("hashes")), lambda h, i: F.when(h.isin(sought), i - i % step)), lambda i: i.isNotNull())
        back = F.sequence(F.lit(0), F.lit(WINDOW_WORDS - 1), F.lit(step))
        places = F.array_distinct(F.flatten(F.transform(F.array_distinct(hits), lambda i: F.transform(back, lambda b: i - b))))
        places = F.filter(places, lambda p: p.between(0, last))
    parts = F.transform(places, lambda p: F.struct(p.alias("place"), cut(p).alias("around")))
    others = [c for c in docs.columns if c != "hashes"]
    each = docs.select(*others, F.explode(parts).alias("part")).select(*others, "part.*")
    start = F.least("place", F.lit(reach))
    word = [F.get("around", start + k) for k in range(WINDOW_WORDS)]
    pairs = (F.when(word[k + 1].isNotNull(), F.xxhash64(word[k], word[k + 1])).alias(f"p{k}") for k in range(WINDOW_WORDS - 1))
    each = each.select("*", _once(*pairs))
    bands = [F.least(*(F.col(f"p{k}").bitwiseXOR(F.lit(c)) for k in range(WINDOW_WORDS - 1))) for c in ORDERS]
    return each.select(*others, "place", "around", _once(*(b.alias(f"b{k}") for k, b in enumerate(bands))))


def _places(around: Column, notice: Column) -> Column:
    """Where a notice starts among the word pairs of a text, with the share of its pairs found there."""
    share = lambda i: F.size(F.array_intersect(F.slice(around, i + 1, notice["span"]), notice["own"])) / F.size(F.array_distinct(notice["own"]))
    starts = F.filter(F.sequence(F.lit(0), F.size(around) - 1), lambda i: F.array_contains(notice["own"], F.get(around, i)))
    found = F.transform(starts, lambda i: F.struct(notice["id"].alias("id"), i.alias("start"), (i + F.size(notice["own"])).alias("end"), (i + notice["span"]).alias("reach"), share(i).alias("share"), notice["license"].alias("license"), notice["longer"].alias("longer")))
    return F.filter(found, lambda m: m["share"] >= CONTAINED)


def scan_licenses(docs: DataFrame, templates: dict[str, tuple[str, ...]] = TEMPLATES) -> DataFrame:
    """One row per document and license with a notice in it: doc_id, license, word, containment.

    ``word`` is the place of the first window with a notice, counted in words,
    and ``containment`` the largest share of a notice's word pairs found there.
    A notice that is part of a longer one of another license does not count at
    that place. Null and empty texts have none; repeated rows give one result.
    All columns but doc_id and text are ignored.
    """
    spark = docs.sparkSession
    rows = [(k, license, notice) for k, (license, notice) in enumerate((a, n) for a, all in templates.items() for n in all)]
    known = spark.createDataFrame(rows, "id int, license string, notice string").withColumn("hashes", word_hashes(F.col("notice")))
    notices = known.select("id", "license", "hashes", _pairs(F.col("hashes")).alias("own")).collect()
    long = known.where(F.size("hashes") > SHORT_PAIRS).select("license", "hashes")
    values = _windows(long, 1).collect()
    last_pairs = sorted({n.own[-1] for n in notices if len(n.own) < SHORT_PAIRS})

    read = docs.select("doc_id", word_hashes(F.col("text")).alias("hashes"))
    sought = sorted({r[f"b{k}"] ^ c for r in values for k, c in enumerate(ORDERS) if r[f"b{k}"] is not None} | set(last_pairs))
    span = {n.id: len(n.own) + (INSERTED_WORDS if len(n.own) >= SHORT_PAIRS else 0) for n in notices}
    reach = max(span.values()) + 1
    windows = _windows(read, STEP_WORDS, reach, sought)
    by_band = [sorted({r[f"b{k}"] for r in values if r[f"b{k}"] is not None}) for k in range(BANDS)]
    first = F.least("place", F.lit(reach))
    windows = windows.select("doc_id", "place", first.alias("first"), _pairs(F.col("around")).alias("around"), *(f"b{k}" for k in range(BANDS)))
    named = F.arrays_overlap(F.slice("around", F.col("first") + 1, F.lit(WINDOW_WORDS - 1)), F.lit(last_pairs))
    near = windows.where(reduce(Column.__or__, (F.col(f"b{k}").isin(v) for k, v in enumerate(by_band)), named))
    # The template list is fixed and short; a candidate is checked against the text around its window.
    longer = {n.id: [o.id for o in notices if o.license != n.license and set(n.own) < set(o.own)] for n in notices}
    listed = [(n.id, n.license, n.own, n.own[-1] if len(n.own) < SHORT_PAIRS else None, span[n.id], longer[n.id]) for n in notices]
    kind = "id int, license string, own array<long>, last long, span int, longer array<int>"
    table = F.broadcast(spark.createDataFrame(listed, kind).agg(F.collect_list(F.struct("*")).alias("notices")))
    there = lambda n: (n["last"].isNull() | F.array_contains("around", n["last"])) & (
        F.size(F.array_intersect("around", n["own"])) >= CONTAINED * F.size(F.array_distinct(n["own"]))
    )
    placed = F.flatten(F.transform(F.filter("notices", there), lambda n: _places(F.col("around"), n)))
    found = near.crossJoin(table).select("doc_id", "place", "first", _once(placed.alias("all")))
    # Longer notices are sought all around, so each place is judged with all that can cover it.
    covered = lambda m: F.exists("all", lambda o: F.array_contains(m["longer"], o["id"]) & (o["start"] <= m["start"]) & (m["end"] <= o["reach"]))
    here = lambda m: (m["start"] < F.col("first") + WINDOW_WORDS - 1) & (m["end"] > F.col("first"))
    matches = found.select("doc_id", "place", F.explode(F.filter("all", lambda m: here(m) & ~covered(m))).alias("m"))
    return matches.groupBy("doc_id", "m.license").agg(F.min("place").alias("word"), F.max("m.share").alias("containment"))


def documents_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License notices in each document."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
