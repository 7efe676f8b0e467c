import random
import re

import numpy as np
import pytest

from molkin.frames import create_local_df
from molkin.llm.decontamination import find_contamination
from molkin.llm.wu_manber import WuManber
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    lower_ascii,
    generate_text,
    with_clashing_columns,
)


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        create_local_df(spark, items, "item_id bigint, text string")
    )


def tokenize(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def compute_expected_contamination(text, items):
    ids_by_ngram = {}
    for item_id, item_text in items:
        for start in range(max(len(words := tokenize(item_text)) - 9, bool(words))):
            ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in ids_by_ngram}:
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= ids_by_ngram[words[start : start + length]]
    return (
        len(words),
        sorted(matched_positions),
        sorted(matched_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize("length", [1, 2, 3, 6, 10])
def test_wu_manber_finds_all_occurrences(length):
    rng = np.random.default_rng(length)
    symbols = rng.integers(0, 2 + 20 // length**2, 5_000)
    patterns = np.unique(rng.integers(0, 2, (30, length)), axis=0)
    pattern_ids = {
        tuple(pattern): pattern_id for pattern_id, pattern in enumerate(patterns)
    }
    windows = (tuple(symbols[start : start + length]) for start in range(len(symbols)))
    expected = [
        (start, pattern_ids[window])
        for start, window in enumerate(windows)
        if window in pattern_ids
    ]
    assert expected and sorted(zip(*WuManber(patterns).find(symbols))) == expected


@pytest.mark.parametrize("block_bytes", [1_000_000, 700])
def test_contamination_matches_brute_force(spark, block_bytes):
    rng = random.Random(4)
    passages = [
        generate_text(rng, n_words) for n_words in (3, 9, 10, 11, 30, 30, 60, 60)
    ]
    items = [
        *enumerate(passages),
        (4, passages[4]),
        (20, passages[5]),
        (None, "item without any id"),
        (21, None),
    ]
    items += [
        (22, "?!"),
        (23, "ONE"),
        (23, "other text of one id"),
        (24, LONG_TEXT[-70:]),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "Item, WITHOUT any\nid!",
        "other text of",
        "one id",
        "other text of one id",
    ]
    for _ in range(80):
        excerpts = [
            " ".join(item.split()[rng.randint(0, 3) : rng.randint(3, 40)])
            for item in rng.sample(passages, 2)
        ]
        texts.append(
            " ".join(
                [
                    generate_text(rng, rng.randint(0, 200)),
                    excerpts[0],
                    generate_text(rng, rng.randint(0, 2)),
                    excerpts[1],
                ]
            )
        )

    result_df = find_contamination(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, items),
        block_bytes=block_bytes,
    )
    expected = {
        doc_id: compute_expected_contamination(text, items)
        for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(result_df, "n_words", "hit_words", "item_ids", "contaminated")
        == expected
    )
    assert set(result_df.select("digest", "more").collect()) == {("mine", "mine")}


def test_handles_duplicate_rows_and_empty_inputs(spark):
    documents_df = make_documents_df(spark, ["a b"] * 3, [None, 1, 1])
    benchmark_df = make_benchmark_df(spark, [(5, "b")])
    assert [
        row.hit_words
        for row in find_contamination(documents_df, benchmark_df).collect()
    ] == [[1]] * 3
    assert [
        row.contaminated
        for row in find_contamination(documents_df, benchmark_df.limit(0)).collect()
    ] == [False] * 3
    assert find_contamination(documents_df.limit(0), benchmark_df).collect() == []
