"""Synthetic texts and documents for testing the corpus operators."""

import random
import re

from tests.support.frames import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n\x0b\x0c",
    "one",
    "Two words",
    "  leading and trailing  ",
    "a a a a a a a a",
    "aaaaaaaaaaaaaaaaaaaaaaaaa ........... !!!!!!!",
    "It's they're I'LL we'd 'tis, isn't.It,so",
    "same line\nsame line\n\nother\nsame line\r\nsame line",
    "no\u00a0break \u00a0 thin\u2009 \u2009\nspace\u3000 wide\x85 next\x1c \x1f",
    "ÉCOLE Straße İstanbul ΟΔΥΣΣΕΥΣ e\u0301 Привет 你好，世界 🙂👍🏽 \u0558's",
    "x  <|endoftext|>y\n\n<|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "12345 3.14 ½ ٣ #tag *a* $5 50% a&b a|b <p> \x00 “quoted” — dash…",
]

_SYLLABLES = "ka lo mi ne ru sa ti vo an el ber dor fin gal".split()


def prose(seed, words=120):
    """Generate sentences of random pseudo-words, a few sentences per line."""
    rng, sentences = random.Random(seed), []
    for _ in range(words // 10):
        tokens = [
            "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(10)
        ]
        sentences.append(
            " ".join(tokens).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
    return "".join(sentences).strip()


LONG_TEXT = prose(0, words=150_000)


def split_words(text):
    """Split ``text`` on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    """Split ``text`` into words, lowercasing ASCII letters only."""
    return split_words((text or "").encode().lower().decode())


def documents(spark, texts):
    """Create a DataFrame of ``texts`` with sequential document IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), DOCUMENTS_SCHEMA)


def collect_sorted(df, column="doc_id"):
    """Collect the rows of ``df``, sorted by ``column``."""
    return sorted(df.collect(), key=lambda row: row[column])
