import random
import re

import numpy as np
import pytest

from emojitally.llm.contamination import benchmark_passages
from emojitally.llm.inner_products import _needed_pairs, largest_inner_products, whole_numbers
from emojitally.llm.jobs import url_verdicts
from emojitally.llm.licenses import Template, phrase, scan_licenses
from emojitally.llm.urls import judge_addresses, look_up

SCHEMA = "doc_id long, text string, seed string, score string, n_words string"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "clash", "clash", "clash") for row in rows], SCHEMA)


def test_benchmark_passages_with_replaced_words(spark):
    rng = random.Random(8)

    def word():
        return f"w{rng.randrange(3000)}"

    items = [(i, [word() for _ in range(rng.choice([7, 13, 14, 40]))]) for i in range(40)]
    rows, wanted = [], set()
    for i in range(120):
        text = [word() for _ in range(rng.choice([0, 5, 200]))]
        if i % 2:
            number, item = rng.choice(items)
            item = list(item)
            allowed = 2 if len(item) >= 13 else 0
            for at in rng.sample(range(len(item)), allowed):
                item[at] = "replaced"
            at = rng.randrange(len(text) + 1)
            text[at:at] = item
            wanted.add((i, number, at, at + len(item) - 1))
        rows.append((i, ", ".join(text).title()))
    rows += [(500, None), (501, ""), (502, " ".join(items[0][1][:6])), (503, "x " * 50_000)]
    table = spark.createDataFrame([(i, " ".join(item)) for i, item in items] + [(90, None), (91, ""), (92, "too short")],
                                  "item_id int, text string")
    found = {(r.doc_id, r.item_id): (r.first_word, r.last_word)
             for r in benchmark_passages(documents(spark, rows), table).collect()}
    assert set(found) == {row[:2] for row in wanted}
    for doc_id, item_id, first, last in wanted:
        low, high = found[doc_id, item_id]
        assert low <= first + 2 and high >= last - 2 and low >= first - 2 and high <= last + 2
    assert benchmark_passages(documents(spark, []), table).count() == 0
    assert benchmark_passages(documents(spark, rows), table.limit(0)).count() == 0


def test_short_benchmark_items(spark):
    items = {length: [f"w{length}x{i}" for i in range(length)] for length in (1, 3, 6, 7, 9, 12)}
    table = [(length, " ".join(item)) for length, item in items.items()] + [(50, "水はどこから来ますか。"), (51, "天空为什么是蓝色的？")]
    rows, wanted = [], set()
    for length, item in items.items():
        for at in range(-1, length):  # -1: nothing replaced
            text = [word if i != at else "other" for i, word in enumerate(item)]
            rows.append((len(rows), " ".join(["before", *text, "after"])))
            if at < 0 or length >= 7:
                wanted.add((len(rows) - 1, length, 1 + (at == 0), length - (at == length - 1)))
        if length < 7:  # in the text as before it is none, as a line of its own it is
            wanted.discard((len(rows) - length - 1, length, 1, length))
            rows.append((len(rows), f"before\n{' '.join(item).title()}!\nafter"))
            wanted.add((len(rows) - 1, length, 1, length))
        if length > 1:
            rows += [(len(rows), " ".join(item[1:])), (len(rows) + 1, " ".join(item[:-1]))]
    rows += [(900, "有人问，天空为什么是红色的，没有人回答"), (901, "有人问天空")]
    found = benchmark_passages(documents(spark, rows), spark.createDataFrame(table, "item_id int, text string"))
    assert {tuple(r) for r in found.collect()} == wanted | {(900, 51, 3, 11)}


@pytest.mark.parametrize("block", [16, 8192])
def test_inner_products_match_comparing_all(spark, block):
    rng = np.random.default_rng(block)
    vectors = rng.normal(size=(150, 12)) * rng.choice([0.1, 1, 3], (150, 1))
    vectors[40:50] = vectors[40]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[7].tolist()), (None, vectors[1].tolist())]
    rows += [(200, None), (210, [1.0, None]), (220, [float("nan")] * 12), (230, [float("inf")] * 12), (240, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    frame = frame.select("vec_id", whole_numbers(frame.embedding).alias("vector"), frame.vec_id.alias("length"))
    found = [tuple(r) for r in largest_inner_products(frame, frame.vec_id % 10 == 0, block=block).collect()]
    numbers, wanted = dict(enumerate(np.floor(vectors * 256).astype(int))), []
    numbers[240] = np.zeros(12, int)  # an empty vector
    for i in [*range(0, 150, 10), 240]:
        scores = {j: other @ numbers[i] for j, other in numbers.items() if j != i}
        best = sorted(scores, key=lambda j: (-scores[j], j))[:5]
        wanted += [(i, rank, j, scores[j]) for rank, j in enumerate(best, 1)]
    assert sorted(found) == wanted


def test_short_candidates_meet_no_queries(spark):
    lengths = [1000.0] * 10 + [float(2 ** i) for i in range(9)]
    blocks = spark.createDataFrame([(i, length) for i, length in enumerate(lengths)], "block long, length double")
    queries = spark.createDataFrame([(0, 10.0, 9000.0), (1, 5.0, 320.0), (2, 0.0, 0.0), (3, 1.0, float("-inf"))],
                                    "block long, length double, least double")
    found = {tuple(r) for r in _needed_pairs(queries, blocks).collect()}
    need = {0: 900, 1: 64, 2: 0, 3: 0}
    assert found == {(q, c) for q in need for c, length in enumerate(lengths) if length >= need[q]}


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1]), (1, [2]), (2, [2, 5])], "vec_id long, vector array<long>")
    found = largest_inner_products(frame, frame.vec_id == 0)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 2), (0, 2, 2, 2)]
    empty = frame.limit(0)
    assert largest_inner_products(empty, empty.vec_id == 0).count() == 0


RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
ADDRESSES = {
    "http://A.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://fakeexample.com/de/": ("fakeexample.com", "/de/", None, "allow"),
    "http://www.example.com/de/": ("www.example.com", "/de/", "example.com/de/", "block"),
    "http://spam.org/fr/": ("spam.org", "/fr/", "org/fr/", "allow"),
    "http://www.spam.org/": ("www.spam.org", "/", None, "block"),
    "http://host.net": ("host.net", "", None, "allow"),
    "http://host.net?a=://b/": ("host.net", "", None, "allow"),
    "no address": ("", "", None, "allow"), "": ("", "", None, "allow"), "://": ("", "", None, "allow"),
    "x\ny://É.net/ü": ("É.net", "/ü", "net/", "block"), None: ("", "", None, "allow"),
    "http://long.org/" + "a" * 100_000: ("long.org", "/" + "a" * 100_000, None, "allow"),
}


def test_addresses(spark):
    rows = [(url, "clash", "clash") for url in ADDRESSES] * 2
    frame = spark.createDataFrame(rows, "url string, rule string, host string")
    found = judge_addresses(frame, RULES, ["spam.org/"]).collect()
    assert len(found) == len(rows)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == ADDRESSES
    assert {r.verdict for r in judge_addresses(frame, {}, []).collect()} == {"allow"}
    assert judge_addresses(frame.limit(0), RULES).count() == 0


def test_stored_block_list(spark, scratch):
    pages = {"http://www.unwanted.org/a": "block", "http://half.org/bad/x": "block", "http://half.org/good": "allow",
             "http://spam-farm.example.org/": "allow"}
    spark.createDataFrame([(i, url) for i, url in enumerate(pages)], "page_id long, url string").write.parquet(
        f"{scratch}/pages.parquet")
    lines = ["# hosts", "", " Unwanted.ORG ", "half.org/bad/"]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(f"{scratch}/list")
    found = url_verdicts(spark, scratch, f"{scratch}/list").orderBy("page_id").collect()
    assert [r.verdict for r in found] == list(pages.values())


def test_entries_of_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr("xxhash.xxh64_intdigest", lambda key: len(key))
    entries = np.array([(2, b"aa"), (2, b"ab"), (2, b"ac"), (3, b"abc")], [("digest", "<u8"), ("entry", "S3")])
    assert look_up(entries, [b"ab", b"ac", b"ad", b"abc", b"abd", b"x", b"long"]).tolist() == [1, 2, -1, 3, -1, -1, -1]


def test_licenses(spark):
    phrases = (phrase("mit", "under the mit license"), phrase("cc-by-nc", "cc by nc"))
    notice = Template("own", "all of this may be used under the terms of the frobnicate charter today",
                      "terms of the frobnicate charter")
    edited = notice.words.replace("today", "now").replace("used", "copied")
    texts = [None, "", "Released under the MIT License.", "under the mit", "CC BY-NC 4.0; (cc by-nc), under\nTHE mit-license",
             f"x x {edited}", "terms of the frobnicate charter", edited.replace("terms", "words"),
             "under the under the mit license mit license", "é" * 9 + " cc by nc", "cc by nc " * 20_000]
    rows = [(i, text) for i, text in enumerate(texts)] + [(2, texts[2])]
    found = {r.doc_id: r for r in scan_licenses(documents(spark, rows), phrases, (notice,)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(at, p.label) for p in phrases for at in range(len(words))
                  if words[at:at + len(p.words.split())] == p.words.split()]
        r = found[i]
        assert (r.n_words, r.n_base) == (len(words), len(places))
        assert (r.first_word, r.last_word) == (min(places)[0], max(places)[0]) if places else (None, None)
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert [found[i].labels for i in (5, 6, 7)] == ["own", "", ""]
    assert scan_licenses(documents(spark, []), phrases).count() == 0


def test_headers_of_gpl_files(spark):
    header = """ * This program is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {}General Public License as published by
 * the Free Software Foundation; either version {} of the License, or
 * (at your option) any later version."""
    rows = [(2, header.format("", 2)), (3, header.format("", 3)), (4, header.format("Affero ", 3))]
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, rows), (phrase("mit", "mit license"),)).collect()}
    assert (found[2], found[3]) == ("gpl-2", "gpl-3") and "gpl-3" not in found[4].split(",")


LICENSES = {
    "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
    "Creative Commons Attribution-ShareAlike 4.0 International": "cc-by-sa",
    "Licensed under Creative Commons Attribution-NonCommercial 4.0.": "cc-by-nc",
    "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd",
    "Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "cc-by-nc-sa",
    "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International": "cc-by-nc-nd",
    "The contents of this file are subject to the Mozilla Public License Version 1.1 (the License)": "mpl-1",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2",
    "Licensed under the GNU General Public License, version 2": "gpl-2",
    "under the terms of the GNU Lesser General Public License as published": "lgpl",
    "under the terms of the GNU Affero General Public License as published": "agpl",
    "// SPDX-License-Identifier: MIT": "mit",
    "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3",
    "/* SPDX-License-Identifier: CC-BY-NC-4.0 */": "cc-by-nc",
    "Creative Commons is an organisation; attribution matters. Mozilla Public License 9.9": "",
}


def test_related_licenses_are_told_apart(spark):
    texts = list(LICENSES)
    found = {r.doc_id: r.labels for r in scan_licenses(documents(spark, list(enumerate(texts))), (phrase("x", "y z"),)).collect()}
    assert {texts[i]: labels for i, labels in found.items()} == LICENSES
