"""Remembered words against the tokenizers library on whole texts.

The texts are made up for the test, with odd letters, marks and special tokens.
"""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from lodgekit.llm.token_store import TOKENIZER_FILE, WordEncoder

PIECES = [
    *"AKßéÉΣ1.,;'!?",
    "İ",
    "İ",
    "é",
    "Å.",
    "ΑΣ",
    "Word.",
    "WORD,",
    "b,.",
    "don't",
    "'S ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|startoftext|>",
    "<|",
    "中文。",
    "가",
    "😀",
    *" " * 12,
    *"\n\t\x0b\x1c\x85 　",
]


def test_encoder_agrees_with_the_library():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        definition = file.read()
    library, encoder, draw = Tokenizer.from_str(definition), WordEncoder(definition), random.Random(1)
    for _ in range(5000):
        text = "".join(draw.choices(PIECES, k=draw.randrange(12)))
        expected = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), encoder.dtype).tolist() == expected, ascii(text)
