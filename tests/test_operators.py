"""Test operators on adversarial inputs: heavily skewed groups, high-degree nodes and long chains."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from molkin.frames import create_local_df
from molkin.operators.constraints import (
    ConstraintViolation,
    enforce_constraints,
    find_foreign_key_violations,
    find_key_violations,
)
from molkin.operators.graph import assign_greedy_centres, label_clusters
from molkin.operators.latest import upsert
from molkin.operators.ranking import (
    score_desc_order,
    rank_large_groups,
    with_running_totals,
    top_k,
    with_dense_key,
)
from molkin.operators.scoring import find_nearest_targets
from molkin.operators.skew import is_small, salted_join
from molkin.plans.diversity import pick_max_min, estimate_group_similarity
from molkin.plans.fingerprinting import read_library
from molkin.schemas import TIE_FLAG
from molkin.sources.tables import read_table
from tests import brute_force
from tests.expectations import check_result
from tests.helpers import assert_same_rows


def get_max_partition_size(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


@pytest.mark.parametrize(
    "scores, flags",
    [
        ([0.9, 0.5, 0.5, 0.5, 0.5], [False, True, True]),
        ([0.9, 0.8, 0.5, 0.5], [False, False, True]),
        ([0.9, 0.5, 0.5, 0.4], [False, False, False]),
        ([0.5, 0.5, 0.5], [False, False, False]),
    ],
)
def test_top_k_flags_only_ties_spanning_the_cutoff(spark, scores, flags):
    rows = [("s", f"t{i}", score) for i, score in enumerate(scores)]
    top_k_df = top_k(
        create_local_df(
            spark, rows[::-1], "source_id string, target_id string, score double"
        ),
        k=3,
    )
    assert top_k_df.orderBy("rank").select("target_id", TIE_FLAG).collect() == list(
        zip(["t0", "t1", "t2"], flags)
    )


def test_nearest_targets_include_self_match_unless_excluded(spark):
    library = create_local_df(
        spark,
        [("a", [0b11]), ("b", [0b01]), ("c", [0b100])],
        "id string, words array<bigint>",
    )
    sources = library.filter("id = 'a'").toDF("source_id", "words")
    targets = library.toDF("target_id", "words")
    assert sorted(find_nearest_targets(sources, targets, 1).collect()) == [
        ("a", "a", 1.0, 1, False)
    ]
    assert sorted(
        find_nearest_targets(sources, targets, 1, exclude_self=True).collect()
    ) == [("a", "b", 0.5, 1, False)]


def test_upsert_replaces_entire_rows_and_is_idempotent(spark):
    existing = create_local_df(spark, [("a", 1), ("b", 2)], "id string, value int")
    incoming = create_local_df(
        spark,
        [("b", 9, -2), ("b", None, -1), ("c", 3, 0)],
        "id string, value int, seq int",
    )
    upserted = upsert(existing, incoming, ["id"], "seq")
    assert sorted(upserted.collect()) == [("a", 1), ("b", None), ("c", 3)]
    assert sorted(upsert(upserted, incoming, ["id"], "seq").collect()) == sorted(
        upserted.collect()
    )


def test_is_small_returns_false_for_unknown_size(spark, odd_dir):
    assert is_small(read_table(spark, odd_dir, "probes"))
    assert not is_small(spark.createDataFrame([(1,)], "x int"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, tight_limits, how):
    left = spark.range(300).selectExpr(
        "case id % 3 when 0 then 7 when 1 then id end as key", "id % 2 as x"
    )
    right = spark.range(400).selectExpr("nullif(id % 200, 199) as key", "id as y")
    assert_same_rows(
        salted_join(left, right, "key", how).collect(),
        left.join(right, "key", how).collect(),
    )


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, tight_limits):
    duplicates = spark.range(3200, numPartitions=32).selectExpr("id div 3200 as key")
    assert (
        get_max_partition_size(duplicates.join(spark.range(5).toDF("key"), "key"))
        == 3200
    )
    assert (
        get_max_partition_size(
            salted_join(duplicates, spark.range(5).toDF("key"), "key")
        )
        <= 1600
    )


def test_salted_join_splits_hot_key_from_single_partition(spark, tight_limits):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "id div 20000 as key", "id as target", "map(1, 2) as extra"
    )
    assert (
        get_max_partition_size(salted_join(df, spark.range(5).toDF("key"), "key"))
        < 7_000
    )


def test_large_group_of_ties_is_ranked_across_partitions(spark, tight_limits):
    df = spark.range(4000).selectExpr(
        "'hot' as source_id", "string(9999 - id) as target_id", "0D as score"
    )
    ranked = rank_large_groups(df, ["source_id"], score_desc_order())
    assert ranked.filter("rank = int(target_id) - 5999").count() == 4000
    assert get_max_partition_size(ranked) <= 2000


def test_running_totals_span_partitions_and_handle_null_keys(spark, tight_limits):
    df = spark.range(600).selectExpr(
        "nullif(id % 2, 0) as key", "id as place", "id % 7 as weight"
    )
    totals = (
        with_running_totals(df, ["key"], "place", total="weight")
        .orderBy("key", "place")
        .collect()
    )
    assert [row.total for row in totals] == [
        t for s in (0, 1) for t in accumulate(i % 7 for i in range(s, 600, 2))
    ]


def test_dense_keys_are_contiguous_with_duplicates_and_empty_partitions(spark):
    df = (
        spark.range(1000, numPartitions=20)
        .filter("id < 130 or id > 900")
        .selectExpr("'same' as x")
    )
    assert sorted(
        row.key for row in with_dense_key(df, "key", after=5).collect()
    ) == list(range(6, 235))


def test_enforce_constraints_reports_violations(spark):
    df = create_local_df(spark, [("a",), ("a",), (None,), ("b",)], "id string")
    enforce_constraints(find_foreign_key_violations(df, "t", "id", df, "id"))
    with pytest.raises(
        ConstraintViolation,
        match="t.id breaks unique: 'a' in 2 rows; t.id breaks not_null",
    ):
        enforce_constraints(find_key_violations(df, "t", "id"))


def test_connected_components_of_long_shuffled_chain_and_star_graph(
    spark, tight_limits
):
    edges = [(f"{i:04}", f"{i + 1:04}") for i in range(3000)] + [
        ("hub", f"leaf{i}") for i in range(1500)
    ]
    random.Random(0).shuffle(edges)
    nodes = sorted({node for edge in edges for node in edge} | {"alone"})
    edges_df = create_local_df(spark, edges, "a string, b string")
    clusters = label_clusters(
        create_local_df(spark, list(zip(nodes)), "node string"), edges_df
    )
    assert {
        row[0]: row[1:] for row in clusters.collect()
    } == brute_force.find_connected_components(nodes, edges)


def test_greedy_centres_alternate_along_chain_exceeding_task_limit(spark, tight_limits):
    chain = create_local_df(
        spark,
        [(f"{i:02}", f"{i + 1:02}", 0) for i in range(21)],
        "a string, b string, priority bigint",
    )
    assert sorted(assign_greedy_centres(chain).collect()) == [
        (f"{i + 1:02}", f"{i:02}") for i in range(0, 21, 2)
    ]


@pytest.mark.parametrize("shortlist", [1, 20])
def test_pick_max_min_is_independent_of_shortlist_size(spark, odd_dir, shortlist):
    picks = pick_max_min(read_library(spark, odd_dir), 25, shortlist)
    assert_same_rows(picks.collect(), brute_force.diverse_subset(odd_dir, 25))


def test_pick_max_min_stops_when_library_is_exhausted(spark):
    library = create_local_df(
        spark,
        [("b", [1]), ("a", [1]), ("empty", [0])],
        "molecule_id string, words array<bigint>",
    )
    assert pick_max_min(library, 5).collect() == [(1, "a", None), (2, "b", 1.0)]


def test_group_similarity_estimates_are_accurate_when_groups_span_many_blocks(
    spark, sample_dir
):
    species = read_table(spark, sample_dir, "compound_properties").withColumnRenamed(
        "molecular_species", "group"
    )
    means = estimate_group_similarity(
        read_library(spark, sample_dir).join(species, "molecule_id"), block_size=128
    )
    check_result("approx_library_diversity", means.toArrow(), sample_dir)


def test_group_similarity_supports_hundreds_of_groups(spark):
    molecules = spark.range(1, 258).selectExpr(
        "string(id) as molecule_id", "string(id) as group", "array(id) as words"
    )
    expected = [
        (*sorted([str(a), str(b)]), 1, brute_force.tanimoto(a, b))
        for a in range(258)
        for b in range(1, a)
    ]
    assert_same_rows(estimate_group_similarity(molecules).collect(), expected)
