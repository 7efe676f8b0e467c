import re

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from molkin.frames import create_local_df
from molkin.llm.broadcasts import get_most_frequent_keys
from molkin.llm.columns import text_slices
from molkin.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, Shingles, split_words
from tests.llm.corpus import split_on_whitespace, lower_ascii

TEXTS = st.lists(st.none() | st.text("aB é😀\n\t.\0"), max_size=6)


def listed(words):
    flat_words = words.vocabulary.take(words.ids).to_pylist()
    return [flat_words[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXTS)
def test_split_words_matches_regex_reference(texts):
    column = pa.array(["before", *texts, "after"], pa.string())[1:-1]
    assert listed(split_words(column, WHITE_SPACE)) == [
        split_on_whitespace(text) for text in texts
    ]
    expected = [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))
        for text in texts
    ]
    assert listed(split_words(column, NOT_ALPHANUMERIC, lower=True)) == expected


@given(TEXTS)
def test_slices_cover_every_row_once(texts):
    assert [
        text
        for row_slice in text_slices(pa.array(texts, pa.string()), 5)
        for text in texts[row_slice]
    ] == texts


def test_shingle_keys_do_not_collide_when_packed_ids_overflow_64_bits():
    word_ids = list(np.random.default_rng(0).choice([0, 2**31 - 2], (6, 500)))
    keys = Shingles(np.zeros(500, np.int64), np.arange(500), word_ids).keys()
    assert len(set(keys)) == len(set(zip(*word_ids))) == len(set(zip(keys, *word_ids)))


def test_get_most_frequent_keys_respects_limit_with_ties(spark):
    counts_df = create_local_df(
        spark,
        [("a", 50), ("a", 50), ("b", 9), *((key, 2) for key in "cdef")],
        "key string, n bigint",
    )
    assert sorted(get_most_frequent_keys(counts_df, "key", 4).collect()) == [
        ("a", 100),
        ("b", 9),
    ]
    assert get_most_frequent_keys(counts_df, "key", 0).isEmpty()
