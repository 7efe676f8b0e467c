import base64
import random
from collections import Counter

from molkin.llm.quality import WIDE_BANDS, fit_bands, evaluate_quality
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    collect_by_id,
    make_documents_df,
    generate_text,
)

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def counted_by_hand(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_base_counts_match_reference_implementation(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "a a a a",
        "a b c",
        "a b c",
        "x\n\n \n \nx\nx\r\n",
    ]
    texts += [
        "".join(rng.choices("abAé#<  \n\t", k=rng.randint(1, 300))) for _ in range(300)
    ]
    assert collect_by_id(
        evaluate_quality(make_documents_df(spark, texts)), *COUNT_COLUMNS
    ) == dict(enumerate(map(counted_by_hand, texts)))


def test_each_rule_reports_expected_rejection_reason(spark):
    rng = random.Random(3)

    def generate_noise(n_words):
        return " ".join(
            base64.b85encode(rng.randbytes(12)).decode() for _ in range(n_words)
        )

    def generate_log_lines(n_lines):
        return "\n".join(
            f"connection-established-successfully-with-host number-{n}"
            for n in range(n_lines)
        )

    half_repeated = generate_text(rng, 15).split() * 2 + [
        f"{word}{n}" for n, word in enumerate(generate_text(rng, 30).split())
    ]
    reasons = {
        **{generate_text(rng, n_words): None for n_words in (50, 300, 5_000, 60_000)},
        " ".join(half_repeated): None,
        generate_text(rng, 49): "too short",
        None: "too short",
        "buy it now " * 40: "repeated words",
        generate_log_lines(200): "repetitive",
        generate_noise(400): "incompressible",
        generate_log_lines(120) + generate_noise(400): "odd chunks",
    }
    quality_df = evaluate_quality(make_documents_df(spark, list(reasons)))
    assert collect_by_id(quality_df, "reason", "kept") == {
        n: (reason, not reason) for n, reason in enumerate(reasons.values())
    }


def generate_noisy_text(rng, n_words, n_corrupted=0):
    """Generate text from a fixed synthetic vocabulary, corrupting the first ``n_corrupted`` words."""
    word_rngs = map(random.Random, rng.choices(range(3_000), k=n_words))
    words = (
        "".join(word_rng.choices("etaoinshrdlu", k=word_rng.randint(2, 8)))
        for word_rng in word_rngs
    )
    return " ".join(word + "$$$" * (i < n_corrupted) for i, word in enumerate(words))


def test_fitted_bands_reject_corrupted_texts_that_wide_bands_accept(spark):
    rng = random.Random(4)
    clean = [
        generate_noisy_text(rng, n_words) for n_words in [*range(150, 900, 2), 20_000]
    ]
    corrupted = [
        generate_noisy_text(rng, n_words, min(n_words, 8_000))
        for n_words in (200, 350, 600, 20_000)
    ]
    documents_df = make_documents_df(spark, clean + corrupted)
    assert all(
        collect_by_id(evaluate_quality(documents_df, WIDE_BANDS), "kept").values()
    )
    expected = [None] * len(clean) + ["repetitive"] * 3 + ["odd chunks"]
    assert collect_by_id(evaluate_quality(documents_df), "reason") == dict(
        enumerate(expected)
    )


def test_fit_bands_ignores_duplicates_and_base_rule_failures(spark):
    rng = random.Random(5)
    texts = [generate_noisy_text(rng, 430) for _ in range(60)]
    contaminated = (
        texts
        + texts[:1] * 200
        + [f"buy it now {number} " * 180 for number in range(200)]
    )
    assert fit_bands(make_documents_df(spark, contaminated)) == fit_bands(
        make_documents_df(spark, texts)
    )


def test_preserves_rows_and_extra_columns(spark):
    quality_df = evaluate_quality(make_documents_df(spark, ["a b"] * 3, [None, 1, 1]))
    assert [
        (row["n_words"], row["a.b"], row["kept"]) for row in quality_df.collect()
    ] == [(2, "mine", False)] * 3
    assert evaluate_quality(make_documents_df(spark, [])).collect() == []
