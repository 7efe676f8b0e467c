import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from molkin.frames import create_local_df
from molkin.llm.mixing import cyclic_weights, build_mixed_texts, plan_mix
from molkin.llm.splitting_tree import sample_hypergeometric, permute, split_quotas
from molkin.operators.staging import stage
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    split_on_whitespace,
    generate_text,
    with_clashing_columns,
)


def make_source_documents_df(spark, rows, n_partitions=3):
    documents_df = create_local_df(
        spark, rows, "doc_id bigint, source string, text string"
    )
    return with_clashing_columns(documents_df.repartition(n_partitions))


def build_mix_plan(documents_df):
    return plan_mix(
        documents_df,
        cyclic_weights(documents_df, (5, 2, 1)),
        1.5,
        2,
        block_words=64,
        shard_blocks=20,
    )


def compute_expected_targets(sizes):
    weights = {
        source: (5, 2, 1)[n % 3]
        for n, source in enumerate(sorted(sizes, key=lambda s: (s is None, s)))
    }
    targets, remaining = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        source
        for source in weights
        if remaining * weights[source] / sum(weights.values()) > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source], remaining = (
                2 * sizes[source],
                remaining - 2 * sizes[source],
            )
            del weights[source]
    return targets | {
        source: remaining * weight / sum(weights.values())
        for source, weight in weights.items()
    }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    sources = ["hot"] * 6 + ["a", "B", "", None, "é", "😀", "￮"]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT[:60_000],
        *(generate_text(rng, rng.randint(1, 200)) for _ in range(400)),
    ]
    return [
        (doc_id, rng.choice(sources), text) for doc_id, text in enumerate(texts)
    ] + [(-1, "no words", None)]


def test_samples_are_hypergeometric_with_exact_totals_at_any_scale():
    rng = np.random.default_rng(0)
    counts = np.array([50, 30, 20, 0])
    draws = np.array([sample_hypergeometric(counts, 40, rng) for _ in range(4_000)])
    assert set(draws.sum(axis=1)) == {40}
    assert draws.mean(axis=0) == pytest.approx(0.4 * counts, abs=0.15)
    assert draws.var(axis=0) == pytest.approx(
        40 * counts / 100 * (1 - counts / 100) * 60 / 99, rel=0.1
    )
    assert sample_hypergeometric(counts * 10**11, 10**12 + 1, rng).sum() == 10**12 + 1


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1_000])
def test_permute_returns_key_dependent_permutations(size):
    first, second = (
        permute(np.arange(size), np.full(size, size), np.full(size, key))
        for key in (-5, 2**62)
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 16 or list(first) != list(second)


def test_shards_are_balanced_with_disjoint_draws(spark):
    quotas = {0: 70_001, 1: 30_000, 2: 3, 3: 0}
    ranges = split_quotas(
        create_local_df(
            spark, list(quotas.items()), "source_no bigint, n_draws bigint"
        ),
        100,
        1,
    ).collect()
    draws, sizes = defaultdict(list), Counter()
    for shard, source, start, n_draws in ranges:
        draws[source] += range(start, start + n_draws)
        sizes[shard] += n_draws
    assert all(
        sorted(draws[source]) == list(range(quota)) for source, quota in quotas.items()
    )
    assert sorted(sizes) == list(range(100)) and set(sizes.values()) == {1_000, 1_001}
    assert 8 < np.std([row.n_draws for row in ranges if row.source_no == 1]) < 22


def test_mix_meets_source_targets_and_texts_match_plan(spark, rows):
    documents_df = make_source_documents_df(spark, rows)
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_on_whitespace(text))
    mix = build_mix_plan(documents_df)
    targets = compute_expected_targets(sizes)
    sampled_counts = Counter()
    report = {row.doc_id: row for row in mix.documents.collect()}
    for doc_id, source, text in rows:
        row = report[doc_id]
        assert (row.source, row.size, row.source_size) == (
            source,
            len(split_on_whitespace(text)),
            sizes[source],
        )
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row.size
        )
        sampled_counts[source] += row.taken
    assert all(
        abs(sampled_counts[source] - target) <= 0.5
        for source, target in targets.items()
    )

    words = {doc_id: split_on_whitespace(text) for doc_id, _, text in rows}
    output_counts = Counter()
    chunks = build_mixed_texts(documents_df, mix).collect()
    for chunk in chunks:
        assert (
            split_on_whitespace(chunk.text)
            == words[chunk.doc_id][chunk.first_word : chunk.first_word + chunk.n_words]
        )
        output_counts[chunk.doc_id] += chunk.n_words
    assert output_counts == Counter(
        {doc_id: row.taken for doc_id, row in report.items()}
    )

    reordered_df = make_source_documents_df(spark, rows[::-1], 5)
    assert Counter(
        build_mixed_texts(reordered_df, build_mix_plan(reordered_df)).collect()
    ) == Counter(chunks)


def test_counts_duplicate_rows_and_skips_unweighted_sources(spark, tight_limits):
    documents_df = make_source_documents_df(
        spark,
        [
            (1, "a", " x  y\n"),
            (1, "a", " x  y\n"),
            (None, "a", "z"),
            (2, "b", "u v w x y"),
        ],
    )
    mix = plan_mix(
        documents_df,
        create_local_df(
            spark, [("a", 1.0), ("absent", 1.0)], "source string, weight double"
        ),
    )
    assert Counter((row.doc_id, row.taken) for row in mix.documents.collect()) == {
        (1, 2): 2,
        (None, 1): 1,
        (2, 0): 1,
    }
    assert sorted(
        row.text for row in build_mixed_texts(documents_df, mix).collect()
    ) == [" x  y\n", " x  y\n", "z"]


def test_empty_input_returns_empty_mix(spark):
    mix = build_mix_plan(documents_df := make_source_documents_df(spark, []))
    assert (
        mix.documents.collect() == build_mixed_texts(documents_df, mix).collect() == []
    )


def test_texts_are_shuffled_once_for_chunking_and_once_for_sharding(
    spark, tight_limits
):
    def count_text_exchanges(node):
        children = node.children()
        is_text_exchange = (
            node.nodeName() == "Exchange" and "text" in node.schema().fieldNames()
        )
        return is_text_exchange + sum(
            count_text_exchanges(children.apply(i)) for i in range(children.size())
        )

    documents_df = stage(
        make_source_documents_df(
            spark, [(i, "web", f"some words {i}") for i in range(10)]
        )
    )
    plan = (
        build_mixed_texts(documents_df, build_mix_plan(documents_df))
        ._jdf.queryExecution()
        .executedPlan()
        .initialPlan()
    )
    # The deduplication exchange carries the text in an aggregation buffer under a different column name.
    assert (
        plan.toString().count("partial_first(text"),
        count_text_exchanges(plan),
    ) == (1, 1)
