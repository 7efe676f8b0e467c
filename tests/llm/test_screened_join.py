from collections import Counter

import pytest

from molkin import limits
from molkin.llm.screened_join import split_by_bloom_filter, bloom_filtered_join
from molkin.operators.staging import stage_measured


@pytest.fixture(params=[1, 3, 1_000], ids=["overfull", "screened", "broadcast"])
def key_rows(spark, request):
    spark.conf.set(limits.KEY_ROWS.setting, str(request.param))
    yield
    spark.conf.unset(limits.KEY_ROWS.setting)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_every_join_strategy_matches_standard_join(spark, key_rows, how):
    rows = [
        ("a", doc_id, None, "b") for doc_id in [*range(-50, 1_000), None, None, 3, 3, 4]
    ]
    left_df = spark.createDataFrame(
        rows, "row string, doc_id int, block string, `word_0.x` string"
    )
    notes = {doc_id: -doc_id for doc_id in range(0, 900, 3)}
    staged_lookup = stage_measured(
        spark.createDataFrame(list(notes.items()), "doc_id bigint, note bigint")
    )
    expected = {
        "left": [(*row, notes.get(row[1])) for row in rows],
        "left_semi": [row for row in rows if row[1] in notes],
        "left_anti": [row for row in rows if row[1] not in notes],
    }
    joined_df = bloom_filtered_join(left_df, staged_lookup, "doc_id", how)
    assert joined_df.dtypes[:4] == left_df.dtypes
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected[how])


def test_empty_input_returns_no_rows(spark, key_rows):
    assert (
        bloom_filtered_join(
            spark.range(0), stage_measured(spark.range(300)), "id", "left_anti"
        ).count()
        == 0
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000)
    hits_df, misses_df = split_by_bloom_filter(
        df, df.filter("id % 10 = 0"), "id", n_blocks=10_000 // 32
    )
    assert hits_df.filter("id % 10 = 0").count() == 10_000
    assert 89_800 < misses_df.count() == 100_000 - hits_df.count()
