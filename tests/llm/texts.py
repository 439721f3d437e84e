"""Synthetic text data for the tests."""

import random
import re
import string

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id long, text string"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, n_words, vocabulary=2000):
    """Generate ten-word sentences of synthetic words with a heavily skewed frequency distribution."""
    rng = random.Random(seed)
    words = [
        "".join(
            "bakotilume"[int(digit)] for digit in str(int(vocabulary ** rng.random()))
        )
        for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 10 == 9) for i, word in enumerate(words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  two\n",
    "it's we'll 'tis don't 'S ''s !'s \n's 1'd'",
    "s after an apostrophe, before <|endof",
    "text|> a<|endoftext|> <|endoftext|>  <|endoftext|>'s",
    "no break   wide　　space \x1c\x1f \x85   nul\x00 \x00",
    "Ünï ÜNÏ İß 漢字かな。 👩‍👩‍👧 é ٣½² ՘'s \U000e0001",
    "a b c a b c a b\na b c a b c a b\n\n\n#*$%&|<> x\r\n#*$%&|<> x",
    "x" * 5000,
]
VERY_LONG_TEXT = generate_text(0, 330_000)


def documents(spark, texts):
    return create_df(spark, list(enumerate(texts)), DOCUMENT_SCHEMA)
