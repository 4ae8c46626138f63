"""Benchmark items that are short, or written without spaces, are found with an edit anywhere.

The items and texts are made up for the tests.
"""

import random

from lodgekit.llm.decontaminate import ItemIndex

WORDS = [a + b for a in ("ba", "ke", "lo", "mi", "nu", "ra", "so", "ti") for b in ("den", "fil", "gor", "han", "lum", "pex")]


def found(index, texts):
    return {text for text, item, _, _ in index.find(texts) if text == item}


def test_five_word_items_with_any_word_changed():
    draw = random.Random(5)
    items = [draw.sample(WORDS, 5) for _ in range(200)]
    index = ItemIndex([(i, " ".join(words)) for i, words in enumerate(items)])
    for place in range(5):
        texts = []
        for words in items:
            changed = [*words[:place], "other", *words[place + 1 :]]
            texts.append(" ".join(["some", "text", "before", *changed, "and", "after"]))
        assert len(found(index, texts)) >= 0.9 * len(items), place
    assert not list(index.find(["some text that holds no item at all"]))


def test_items_without_spaces():
    draw = random.Random(6)
    letters = [chr(0x4E00 + i) for i in range(400)]
    items = ["".join(draw.choices(letters, k=20)) for _ in range(60)]
    index = ItemIndex(list(enumerate(items)))
    around = ["".join(draw.choices(letters, k=50)) for _ in items]
    texts = [a[:25] + item[:9] + "一" + item[10:] + "。" + a[25:] for a, item in zip(around, items)]
    assert len(found(index, texts)) >= 54
    assert not list(index.find(around))
