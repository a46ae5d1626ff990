"""License texts with changes, and prose that only uses the same names."""

from __future__ import annotations

from eventrank.llm import license_scan

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation."""


def licenses(spark, texts: list[str]) -> list[set[str]]:
    found = license_scan.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [{r.license for r in found if r.doc_id == k} for k in range(len(texts))]


def test_whole_texts_with_a_few_changed_words(spark):
    words = "some words of the page before it " * 9
    changed = MIT.replace("hereby granted", "herewith given").replace("substantial", "large").replace("Software is", "Program is")
    assert licenses(spark, [words + MIT + words, words + changed, BSD.replace("binary forms", "object forms"), words]) == [{"MIT"}, {"MIT"}, {"BSD"}, set()]


def test_names_in_ordinary_prose(spark):
    prose = [
        "The troops came under the Apache gunfire at dawn.",
        "Clubs playing under the EPL earn more.",
        "The agency is under MIT supervision.",
        "He studied under MIT professors and the BSD team.",
        "Apache helicopters flew over the license office.",
        "The above copyright was not discussed in the notice.",
    ]
    assert licenses(spark, prose) == [set()] * len(prose)


def test_names_where_licensing_is_meant(spark):
    texts = ["This library is licensed under MIT.", "Distributed under the Apache License", "released under the EPL", "License: BSD"]
    assert licenses(spark, texts) == [{"MIT"}, {"Apache-2.0"}, {"EPL"}, {"BSD"}]
