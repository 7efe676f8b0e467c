"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
import re
import string

from pyspark.sql import functions as F

from molkin.frames import create_local_df

LONG_TEXT = " ".join(f"w{i * i % 9_973}" for i in range(400_000))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two words",
    "é ü 中文 字 😀 İ ǅ",
    "a\0b\r\nc\x0bd\x1ce\x85f",
    "x" * 5_000,
]

# Column names that collide with the operators' own columns or require quoting.
CLASHING_NAMES = (
    "row digest more size score kept reason ratio n_words hit_words item_ids contaminated secrets licenses category "
    "predicted label votes circle weight group section offset part content original payload count Rank a.b `c`"
).split()

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(_LOWER_ASCII)


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate synthetic text with a skewed word frequency distribution and occasional punctuation."""
    syllables = "ba de fi go hu ja ke li mo nu pa re si to vu é".split()

    def generate_word():
        word_rng = random.Random(int(rng.paretovariate(0.25)))
        return "".join(
            word_rng.choices(syllables, k=word_rng.randint(1, 4))
        ) + rng.choice([""] * 12 + [",", ".", ".\n"])

    return " ".join(generate_word() for _ in range(n_words))


def with_clashing_columns(df):
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_NAMES))


def make_documents_df(spark, texts, ids=None):
    """Create a multi-partition documents DataFrame with extra columns to test name collisions and quoting."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts))
    return with_clashing_columns(
        create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def collect_by_id(df, *columns):
    return {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:])
        for row in df.select("doc_id", *columns).collect()
    }
