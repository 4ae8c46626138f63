"""Spelling groups against a version that tries every edit of every word.

The words are made up for the tests.
"""

import random
import re
import zlib
from collections import Counter

import pytest

from lodgekit.llm import spelling

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def edits(word, letters):
    for i in range(len(word) + 1):
        yield from (word[:i] + a + word[i:] for a in letters)
        if i < len(word):
            yield word[:i] + word[i + 1 :]
            yield from (word[:i] + a + word[i + 1 :] for a in letters)


def brute_force(counts):
    letters = sorted(set("".join(counts)))
    forms = {}
    for word, n in counts.items():
        near = {w for w in edits(word, letters) if w != word and w in counts}
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best and counts[best] >= 5 * n else None
        forms[word] = (form, n, len(near), counts.get(form))
    expected = {}
    for word, (form, *rest) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        expected[word] = (form, root, *rest)
    return expected


def result(groups):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in groups.collect()}


@pytest.mark.parametrize("cell_words", [spelling.CELL_WORDS, 20])
def test_groups_match_brute_force(spark, cell_words):
    draw = random.Random(2)
    counts = {"x" * 300: 9, "x" * 299: 90, "x" * 298: 900, "x" * 297 + "y": 9000}
    for _ in range(60):
        word = "".join(draw.choices("aeionrstéÿ", k=draw.randrange(6, 12)))
        counts[word] = 10 ** draw.randrange(2, 5)
        for _ in range(12):
            word = draw.choice(list(edits(word, "aeionrst")))
            if len(word) >= 6:
                counts.setdefault(word, draw.randrange(5, 2000))
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    assert result(spelling.spelling_groups(words, cell_words)) == brute_force(counts)


def test_words_are_counted_in_whole_texts(spark):
    draw = random.Random(3)
    known = ["Harbour", "harbour", "ÉCLAIRS", "éclairs", "bridge", "short", "rivers×bank", "naïveté"]
    texts = [" ".join(draw.choices(known, k=200)) + "harbour1bridge_rivers\n" for _ in range(60)]
    rows = [*enumerate(texts), (None, texts[0]), (60, None), (61, ""), (61, "")]
    docs = spark.createDataFrame([(*r, "made up") for r in rows], "doc_id long, text string, word string")
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(FOLD)
            code = zlib.crc32(f"{'' if doc_id is None else doc_id}:{run}".encode())
            if code % 7 == 0:
                at = code % len(run)
                run = run[:at] + run[at + 1 :]
            counts[run] += 1
    expected = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    assert len(expected) > 8
    assert {r.word: r.n for r in spelling.counted_words(docs, misspell_every=7).collect()} == expected


def test_no_words(spark):
    assert spelling.spelling_groups(spark.createDataFrame([], "word string, n long")).count() == 0
