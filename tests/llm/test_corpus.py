"""Corpus operators against brute-force versions, other libraries and exact round trips.

The texts are made up for the tests, some of them deliberately broken.
"""

import os
import random
import zlib

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from lodgekit.llm import (
    byte_bpe,
    components,
    decontaminate,
    html_text,
    license_scan,
    line_dedup,
    quality_rules,
    simhash,
    token_store,
    url_filter,
    window_dedup,
)

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = "the river runs slow under old stone bridges while éclairs cool near open windows today".split()
SHARED = "A line that several documents share, word for word, and nobody wrote twice on purpose. " * 2


def made_up_texts() -> list:
    draw = random.Random(4)
    texts = [None, "", "\n\n", " \t ", "É", "é", "x" * 3000, SHARED, SHARED, SHARED.upper()]
    for i in range(40):
        lines = [" ".join(draw.choices(WORDS, k=draw.randrange(1, 40))) for _ in range(draw.randrange(1, 6))]
        if i % 3 == 0:
            lines.insert(draw.randrange(len(lines) + 1), f"  {SHARED}\r")
        texts.append("\n".join(lines))
    return texts + texts[12:16] + [texts[20].replace("river", "brook")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "made up") for i, text in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, pos string").repartition(3).persist()


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


def test_line_dedup_matches_brute_force(docs, texts):
    def key(line):
        return line.strip(" \t\n\x0b\x0c\r").translate(FOLD)

    first = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(key(line), i)
    expected = {}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or first[key(line)] == i]
        expected[i] = (len(lines), len(lines) - len(kept), "\n".join(kept), "made up")
    rows = line_dedup.with_kept_lines(docs).collect()
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.kept_text, r.pos) for r in rows} == expected


def test_line_dedup_of_repeated_rows_and_missing_ids(spark):
    rows = [(None, "a shared line"), (3, "a shared line"), (3, "a shared line"), (4, "a shared line\nown")]
    kept = line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=repr) == [(3, "a shared line"), (3, "a shared line"), (4, "own"), (None, "")]


def test_repeated_windows_match_brute_force(docs, texts):
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(data[at : at + 100])
        expected[i] = bytes(b for b, c in zip(data, covered) if not c)
    rows = window_dedup.with_repeats_removed(docs).collect()
    assert {r.doc_id: bytes(r.kept) for r in rows} == expected
    assert expected[6] == b"x"  # each later window of the run starts earlier too


def test_simhash_groups_match_brute_force(docs, texts):
    rows = simhash.near_duplicate_groups(docs, shingle_words=1, max_bits=2).collect()
    prints = {r.doc_id: r.bits & (1 << 64) - 1 for r in rows}
    assert prints == {i: simhash.fingerprint(t, 1) for i, t in enumerate(texts)}
    root = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 2:
                    root[a] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in rows} == root


def test_one_document_stays_per_group_when_ids_repeat_or_lack(spark):
    draw = random.Random(4)
    a, b, c = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(60)) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (1, b), (None, b), (None, c), (None, c), (None, c.upper())]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text.lower()) for r in kept) == sorted([(1, a), (1, b), (0, c)])


def test_trie_join_finds_all_close_pairs_in_crowded_groups():
    rng = np.random.default_rng(1)
    centre = int(rng.integers(1 << 63))
    crowd = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 64, (300, 2))}
    prints = np.sort(np.array([*crowd, *rng.integers(0, 1 << 63, 200)], np.uint64))
    whole = (0, len(prints))
    found = {p for a, b in simhash.trie_links(prints, whole, whole, 0, 2) for p in zip(a.tolist(), b.tolist())}
    apart = np.bitwise_count(prints[:, None] ^ prints)
    assert found == {(a, b) for a, b in np.argwhere(apart <= 2).tolist() if a < b}


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(40), 40)
    links = spark.createDataFrame(list(zip(order, order[1:])) + [(100, 101)], "a long, b long")
    roots = {r.node: r.root for r in components.connected_components(links).collect()}
    assert roots == {**dict.fromkeys(range(40), 0), 100: 100, 101: 100}


def test_quality_rules():
    prose = "The river runs slow under old stone bridges, and nobody minds. " * 3
    varied = " ".join(f"Word{i} follows another{i} here." for i in range(20))
    assert quality_rules.judge(varied)[6]
    assert quality_rules.judge(None)[:7] == (0, 0, 0, 0, 0, True, False)
    menu = " | ".join(f"Page{i}" for i in range(30))
    assert quality_rules.judge(menu)[5:7] == (False, False)
    assert quality_rules.judge(f"{varied}\n{menu[:60]}")[7] == varied
    words = prose.encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert quality_rules.repeated_window_words(words) == len(inside)


def test_sentence_ends_of_many_scripts():
    for end in ".!?…。！？؟।\u06d4\u0589\u1362\u104b\u17d4\u0f0d":
        assert quality_rules.failed_rule(" ".join(f"w{i}" for i in range(40)) + end) is None
    assert quality_rules.failed_rule(" ".join(f"w{i}," for i in range(40))) == "punctuation"


def test_quality_verdicts_keep_other_columns(docs, texts):
    rows = quality_rules.keep_good_documents(docs).collect()
    kept = {i for i, t in enumerate(texts) if quality_rules.judge(t)[6]}
    assert {r.doc_id for r in rows} == kept and {r.pos for r in rows} == {"made up"}


def test_byte_bpe_equals_tiktoken():
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.RANK_FILE))
    other = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    marks = "ab cde\n\t  　'stll\x1c12!é漢字🙂́  .,-"
    odd = ["".join(draw.choices(marks, k=draw.randrange(60))) for _ in range(2000)]
    odd += ["", "a" * 3000, " " * 500 + "x", "word. word, it's  two\n three"]
    coder = byte_bpe.ByteBpe(ranks)
    ids = list(coder.encode_batch(odd))
    assert ids == [other.encode_ordinary(text) for text in odd]
    assert [coder.decode(i).decode() for i in ids] == odd


def test_encoded_documents_decode_to_themselves(docs, texts):
    assert {r.doc_id: r.text for r in byte_bpe.encoded(docs).collect()} == {i: t or "" for i, t in enumerate(texts)}


def test_edited_benchmark_items_are_found(spark):
    draw = random.Random(6)
    names = [f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe") for b in ("ra", "so", "ti", "vu", "xe", "zo")]
    items = [(i, " ".join(draw.choices(names, k=draw.randrange(15, 60)))) for i in range(60)]
    edited = []
    for i, text in items:
        words = text.split()
        for _ in range(len(words) // 10):
            words[draw.randrange(len(words))] = "changed"
        edited.append((i, " ".join(["before"] * 30 + words + ["after"] * 30), 1))
    clean = [(100 + i, " ".join(draw.choices(names, k=300)), 1) for i in range(20)] + [(None, None, 1), (200, "", 1)]
    found = decontaminate.with_leaks(
        spark.createDataFrame(edited + clean, "doc_id long, text string, edits int"),
        spark.createDataFrame(items + [(None, "x"), (7, None)], "item_id long, text string"),
    ).collect()
    hits = {(r.doc_id, leak.item_id) for r in found for leak in r.leaks}
    assert len(found) == 82 and hits <= {(i, i) for i in range(60)} and len(hits) >= 54


def test_benchmark_items_left_whole_are_all_found():
    items = [(i, " ".join(f"w{(i * 7 + k * k) % 50}" for k in range(5 + i))) for i in range(40)]
    index = decontaminate.ItemIndex(items)
    assert {(t, i) for t, i, *_ in index.find([f"A B {text.upper()} c d" for _, text in items])} >= {(i, i) for i in range(40)}
    assert list(decontaminate.ItemIndex([]).find(["a b c d e f"])) == []


def test_documents_that_are_items_without_some_words_are_found():
    draw = random.Random(12)
    items = [(i, [f"w{draw.randrange(3000)}" for _ in range(draw.randrange(10, 40))]) for i in range(300)]
    index = decontaminate.ItemIndex([(i, " ".join(words)) for i, words in items])
    for left_out in (lambda n: 0, lambda n: n - 1, draw.randrange):
        cut = [left_out(len(words)) for _, words in items]
        found = list(index.find(" ".join(words[:c] + words[c + 1 :]) for c, (_, words) in zip(cut, items)))
        assert all(text == item and start == 0 and edits == 1 for text, item, start, edits in found)
        assert len(found) > 0.9 * len(items)


def test_url_rules_and_model(spark):
    urls = [None, "", "no scheme", "HTTP://Sub.Example.ORG/es/1?q", "http://example.org/en/12#x", "http://a.org", "http://a.org/"]
    got = url_filter.with_rule(spark.createDataFrame([(u,) for u in urls], "url string")).collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [
        ("", "", None, None), ("", "", None, None), ("", "", None, None),
        ("sub.example.org", "/es/1", "example.org/es/", "block"),
        ("example.org", "/en/12", "example.org/en/1", "block"),
        ("a.org", "", None, None), ("a.org", "/", "org/", "allow"),
    ]
    judged = url_filter.judged_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"))
    verdicts = {r.page_id: r.verdict for r in judged.collect()}
    assert len(verdicts) == len(urls) and set(verdicts.values()) == {"allow", "block"}
    assert [verdicts[i] for i in (0, 1, 3, 4, 6)] == ["allow", "allow", "block", "block", "allow"]


def test_url_model_on_held_out_urls(spark):
    draw = random.Random(3)
    good, bad = ("news", "garden", "school", "museum"), ("casino", "pills", "bets", "winner")
    urls = [
        (f"http://{draw.choice(bad if i % 2 else good)}-{draw.choice(bad if i % 2 else good)}.net/{draw.randrange(999)}", i % 2 == 1, 1)
        for i in range(600)
    ]
    examples = spark.createDataFrame(sorted(set(urls)), "url string, rejected boolean, n long")
    held_out = examples.where("pmod(hash(url), 3) = 0")
    scores = url_filter.scored(held_out, url_filter.character_models(examples.where("pmod(hash(url), 3) > 0")))
    threshold, rows = url_filter.best_threshold(scores), scores.collect()
    assert sum((r.score > threshold) == r.rejected for r in rows) >= 0.95 * len(rows) > 100


def test_licences(spark):
    full = "\n\n".join(license_scan.SENTENCES[name][0].capitalize() + "." for name in license_scan.RULES[0][1])
    rows = [(1, full), (2, "No mark before\nReleased under the MIT License."), (3, None), (None, "All rights reserved."), (None, "")]
    found = license_scan.licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {tuple(r) for r in found} == {(1, "MIT", 1), (2, "MIT", 1), (None, "All-Rights-Reserved", 1)}


MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY."""
BSD_TEXT = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
BSD_NAMES = """
3. Neither the name of {} nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""
APACHE_TEXT = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
"""
GPL_TEXT = """This program is free software{} you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation{}

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""
LATER = " either version {} of the License, or\n(at your option) any later version."


def stated_licences(spark, texts: list) -> list:
    """The licences found in each text, with their counts."""
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(r) for r in license_scan.licences(docs).collect()]
    return [{name: n for i, name, n in found if i == at} for at in range(len(texts))]


def test_official_licence_texts(spark):
    expected = [
        (MIT_TEXT, "MIT"),
        (BSD_TEXT, "BSD-2-Clause"),
        (BSD_TEXT + BSD_NAMES.format("the copyright holder"), "BSD-3-Clause"),
        (APACHE_TEXT, "Apache-2.0"),
        (GPL_TEXT.format(":", "," + LATER.format(3)), "GPL-3.0-or-later"),
        (GPL_TEXT.format(";", ";" + LATER.format(3)), "GPL-3.0-or-later"),
        (GPL_TEXT.format(";", ";" + LATER.format(2)), "GPL-2.0-or-later"),
        (GPL_TEXT.format(",", "," + LATER.format(2)), "GPL-2.0-or-later"),
        (GPL_TEXT.format(":", ", version 3."), "GPL-3.0-only"),
        (GPL_TEXT.format(";", "; version 2."), "GPL-2.0-only"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0-only"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0-only"),
        ("Released under the MIT License.", "MIT"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", "CC-BY-SA-4.0"),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", "CC-BY-4.0"),
        ("All rights reserved.", "All-Rights-Reserved"),
    ]
    assert {name for _, name in expected} == {name for name, _ in license_scan.RULES}
    assert stated_licences(spark, [text for text, _ in expected]) == [{name: 1} for _, name in expected]


def test_licence_in_a_block_comment(spark):
    lines = ["Copyright (c) 2020 Jane Doe", "", *MIT_TEXT.split("\n")]  # a made-up holder
    comments = ["\n".join(f"{mark} {line}".rstrip() for line in lines) for mark in (" *", "#", "//")]
    assert stated_licences(spark, comments) == [{"MIT": 1}] * 3


def test_bsd_licence_of_any_holder(spark):
    holders = ["Example Corp", "Example Inc.", "the University of Example, Sampleton,"]  # made up
    texts = [BSD_TEXT + BSD_NAMES.format(holder) for holder in holders]
    assert stated_licences(spark, texts) == [{"BSD-3-Clause": 1}] * 3


def test_main_text(spark):
    page = (
        "<html><head><title>t</title></head><body><nav><ul><li>Menu {0}</ul></nav><div class='side-bar ad'>Buy {0}</div>"
        "<div id=text><h1>Title&nbsp;{0}</h1><p>One &amp; <b>two</b><br>three {0}<p>Four<script>x = '</p>'</script>"
        "<div class=comments>Nice {0}</div></div><footer>{0}</footer>"
    )
    rows = [(i, "http://h.example/", page.format(i)) for i in range(5)]
    rows += [(8, None, None), (9, "http://x", "<div>" * 5000 + "deep"), (None, "http://x", "plain")]
    got = {r.page_id: r.text for r in html_text.with_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {
        **{i: f"Title {i}\n\nOne & two three {i}\n\nFour" for i in range(5)}, 8: "", 9: "deep", None: "plain",
    }


def main_texts(spark, template: str) -> list:
    """Main text of three pages made up from a template."""
    rows = [(i, "http://h.example/", template.format(i)) for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in html_text.with_main_text(pages).orderBy("page_id").collect()]


def test_layout_named_by_side_words_keeps_its_text(spark):
    inside = "<p>Long words of page {0}, and more of them to read.</p><div class=comments>Nice {0}</div>"
    text = "Long words of page {0}, and more of them to read."
    article = (
        "<div class='layout has-sidebar'><article><h2 id=related-work>Related {0}</h2>" + inside + "</article>"
        "<div class=sidebar>Side {0}</div></div><div id=comments><article class=comment>" + "Long reply {0}. " * 30 + "</article></div>"
    )
    assert main_texts(spark, article) == [f"Related {i}\n\n{text.format(i)}" for i in range(3)]
    wrapped = "<h1>Title {0}</h1><div class=widget-wrap>" + inside + "</div><div class=ad>Buy {0}</div>"
    assert main_texts(spark, wrapped) == [f"Title {i}\n\n{text.format(i)}" for i in range(3)]
    code = "<p>Run <code><span class=hljs-comment># it {0}</span></code> now</p>"
    assert main_texts(spark, code) == [f"Run # it {i} now" for i in range(3)]


def test_article_with_a_class_keeps_its_constant_headline(spark):
    page = "<article class=post><h1>Same</h1><div><p>Text {0}</p></div></article>"
    assert main_texts(spark, page) == [f"Same\n\nText {i}" for i in range(3)]


def test_token_store_reads_back_what_the_tokenizer_gives(spark, docs, texts, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE)
    tokenizer, start, expected = Tokenizer.from_file(path), 0, set()
    for i, text in enumerate(texts):
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], "<u4")
        expected.add((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    store = token_store.write_store(docs, str(tmp_path / "store"), path)
    unknown = spark.createDataFrame([(10_000,), (-5,)], "doc_id long")
    assert {tuple(r) for r in token_store.look_up(store, docs.select("doc_id").union(unknown)).collect()} == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, n_chars long")
    items = spark.createDataFrame([], "item_id long, text string")
    for out in (
        line_dedup.drop_repeated_lines(docs), quality_rules.keep_good_documents(docs), simhash.keep_one_per_group(docs),
        decontaminate.drop_leaking_documents(docs, items), byte_bpe.encoded(docs), window_dedup.with_repeats_removed(docs),
        license_scan.licences(docs), url_filter.judged_urls(spark.createDataFrame([], "page_id long, url string")),
        html_text.with_main_text(spark.createDataFrame([], "url string, html string")),
    ):
        assert out.count() == 0


def test_pipeline_stages_keep_the_document_columns(spark):
    from corpus_pipeline import STAGES

    draw = random.Random(8)
    rows = [(i, " ".join(f"w{draw.randrange(10**6)}." for _ in range(60)), "en", 1) for i in range(1, 6)]
    rows += [(9, rows[0][1], "en", 1), (10, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_chars long")
    columns = docs.columns
    for _, stage in STAGES[:3]:
        docs = stage(spark, docs, "")
        assert docs.columns == columns
    # The copy lost its only line to the first document and is left empty.
    assert {r.doc_id: bool(r.text) for r in docs.collect()} == {**dict.fromkeys(range(1, 6), True), 9: False}
