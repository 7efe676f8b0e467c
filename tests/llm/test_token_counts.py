import os
import random
from collections import Counter
from pathlib import Path

import pytest
import sentencepiece
import tokenizers

from molkin.llm.token_counts import TokenizerFile, count_tokens
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)

EDGE_CASE_FRAGMENTS = [
    *"aZé İΣ.,!?'s't0 9 \n\t\r  ́क़▁中😀",
    *("  ", " ", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "</s>", "J̌", "\x1c", "\x85"),
]


def make_reference_counter(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name, n_common",
    [
        ("word_bpe_49k.json", 30),
        ("word_bpe_49k.json", 0),
        ("byte_bpe_50k.json", 10_000),
        ("piece_bpe_32k.model", 30),
    ],
)
def test_counts_match_reference_tokenizer_on_full_texts(spark, name, n_common):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:300_000],
        *(generate_text(rng, 80) for _ in range(20)),
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 25)))
        for _ in range(2_500)
    ]
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (None, "no id"),
        (12, texts[12]),
        (12, "same id, other text"),
    ]
    ids, texts = zip(*rows)

    counts_df = count_tokens(
        make_documents_df(spark, texts, ids), TokenizerFile.load(name), n_common
    )
    reference_counter = make_reference_counter(name)
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_empty_input_returns_no_counts(spark):
    assert (
        count_tokens(
            make_documents_df(spark, []), TokenizerFile.load("word_bpe_49k.json")
        ).collect()
        == []
    )


def test_rejects_tokenizer_with_unknown_pre_token_boundaries():
    with pytest.raises(ValueError, match="pre-tokens"):
        TokenizerFile.load("byte_bpe_50k.tiktoken")


def test_salted_join_counts_long_skewed_pre_token(spark, tight_limits):
    texts = [f"{'=-' * 40} {number}" for number in range(200)]
    name = "word_bpe_49k.json"
    counts_df = count_tokens(make_documents_df(spark, texts), TokenizerFile.load(name))
    assert collect_by_id(counts_df, "n_tokens") == dict(
        enumerate(map(make_reference_counter(name), texts))
    )
