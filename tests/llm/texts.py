"""Synthetic texts and small DataFrames for the corpus tests."""

import os
import random
from functools import cache
from pathlib import Path

from pyspark.sql.functions import create_map, lit
from tokenizers import Tokenizer

from tests.helpers import make_df

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za é ñö".split()

# Edge cases for splitting text into words, lines and characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    "two words",
    "no\u00a0break and\u2003wide\u3000 spaces\x85 \x1c here",
    "\ufeff𝒜 emoji 🙂🙂 and\x00nul",
    "it's  they'll \n\n 12,345.6 a.b,c <|endoftext|> x<|endoftext|>\n",
    "x" * 30_000,
    "中文没有空格。" * 300,
]


def prose(seed, words=60):
    """Generate sentences of random pseudo-words without repeated phrases."""
    rng = random.Random(seed)
    pseudo_words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(words)
    ]
    return " ".join(
        word + ("." if i % 9 == 8 else "") for i, word in enumerate(pseudo_words)
    )


def make_documents_df(spark, texts):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs, or from texts using their index as the ID."""
    rows = [
        entry if isinstance(entry, tuple) else (i, entry)
        for i, entry in enumerate(texts)
    ]
    return make_df(spark, rows, "doc_id bigint, text string")


def make_pages_df(spark, rows):
    return make_df(spark, rows, "page_id bigint, url string, html string")


def with_conflicting_columns(df):
    """Add columns that collide with the operators' output and intermediate columns, plus an unhashable map column."""
    names = "identity row id node size kept score pool shard slot position hash digest payload host verdict words key_0"
    return df.select(
        "*",
        *(lit(name).alias(name) for name in names.split()),
        create_map(lit(1), lit(2)).alias("a.b"),
    )


@cache
def tokenizer(name="byte_bpe_50k.json"):
    return Tokenizer.from_file(tokenizer_path(name))


def tokenizer_path(name="byte_bpe_50k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def token_ids(text, end_id, name="byte_bpe_50k.json"):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]
