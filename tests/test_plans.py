"""Test the physical plan properties that determine job performance at scale."""

import re
from collections import Counter
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from molkin import limits
from molkin.files import write_parquet
from molkin.operators.staging import stage_measured
from molkin.plans.extraction import PROPERTIES, parse_raw, select_valid_rows
from molkin.plans.fingerprinting import pack_fingerprints
from molkin.plans.ingest import ingest_molecules
from molkin.plans.input_search import write_top_k_from_score_files
from molkin.plans.mart import view_alogp_deviation
from molkin.plans.probe_search import (
    filtered_top_ten,
    probe_top_ten,
    ranked_probe_scores,
)
from molkin.plans.quality import coverage_gaps
from molkin.plans.score_history import (
    current_scores,
    compute_hit_significance,
    get_latest_top_k,
)
from molkin.plans.score_lists import write_whole_lists
from molkin.sources.tables import read_table
from molkin.streaming.searches import stream_similarity_alerts
from tests.helpers import at, to_bit_string, write_tables


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def written_plans(spark):
    """Capture the plan of every DataFrame staged or written to a table during the test."""
    plans = []

    def capture_and_write(df, *args, **kwargs):
        plans.append(
            spark._jvm.PythonSQLUtils.explainString(
                df._jdf.queryExecution(), "formatted"
            )
        )
        return write_parquet(df, *args, **kwargs)

    with patch("molkin.operators.staging.write_parquet", capture_and_write), patch(
        "molkin.sources.warehouse.write_parquet", capture_and_write
    ):
        yield plans


@pytest.fixture
def small_tasks(spark):
    """Return a new session configured for 100 rows per task."""
    session = spark.newSession()
    session.conf.set(limits.TASK_ROWS.setting, "100")
    return session


def make_scores_df(spark, n_rows, n_sources):
    return spark.range(n_rows).selectExpr(
        f"concat('s', id % {n_sources}) as source_id",
        "string(id) as target_id",
        "id / 1e4 as score",
        "1L as run_id",
    )


def test_probe_search_packs_once_avoids_joins_and_applies_top_k_before_each_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(probe_top_ten(spark, odd_dir))
    assert plan.count("ArrowEvalPython") == plan.count("MapInArrow") == 1
    assert plan.count("Exchange") == plan.count(", Partial") == 2
    assert "Join" not in plan and "Cartesian" not in plan


def test_latest_top_k_uses_one_scan_and_one_shuffle(spark, sample_dir, plan_of):
    with patch(
        "molkin.plans.score_history.stage_measured", wraps=stage_measured
    ) as stage_spy:
        final_plan = plan_of(
            get_latest_top_k(read_table(spark, sample_dir, "score_rows"))
        )
    plan = plan_of(stage_spy.call_args.args[0])
    assert (
        plan.count("FileScan") == plan.count("Exchange") == 1
        and ", 22, Partial" in plan
    )
    assert "Join" not in plan + final_plan and "Exchange" not in final_plan


@pytest.mark.parametrize("n_lines", [600, 1_200])
def test_hit_significance_partition_count_scales_with_row_count(
    small_tasks, plan_of, n_lines
):
    hits = compute_hit_significance(make_scores_df(small_tasks, n_lines, 1))
    _, before_shuffle = re.split(
        rf"Exchange .*, {n_lines // 100}\), REPARTITION_BY_NUM", plan_of(hits)
    )
    assert "Aggregate" not in before_shuffle
    assert hits.select("n_targets", "target_id").collect() == [
        (n_lines, str(n_lines - 1))
    ]


@pytest.mark.parametrize("n_sources", [1, 400], ids=["one_long_list", "short_lists"])
def test_current_scores_are_ranked_in_partitions_of_bounded_size(
    small_tasks, n_sources
):
    small_tasks.conf.set(limits.KEY_ROWS.setting, "300")
    scores = current_scores(make_scores_df(small_tasks, 1_200, n_sources))
    partition_sizes = Counter(
        row.task for row in scores.withColumn("task", F.spark_partition_id()).collect()
    )
    assert partition_sizes.total() == 1_200 and max(partition_sizes.values()) <= 200


def test_coverage_gaps_reconciles_five_tables_in_one_shuffle(spark, odd_dir, plan_of):
    assert plan_of(coverage_gaps(spark, odd_dir)).count("Exchange") == 1


def test_json_is_parsed_once_for_all_properties(spark, odd_dir, plan_of):
    parsed = parse_raw(read_table(spark, odd_dir, "molecule_raw"), [PROPERTIES])
    assert plan_of(select_valid_rows(parsed, PROPERTIES)).count("from_json") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir, plan_of):
    assert "EqualTo(num_ro5_violations,0)" in plan_of(
        filtered_top_ten(spark, odd_dir), "formatted"
    )
    assert "struct<molecule_id:string,alogp:double>" in plan_of(
        view_alogp_deviation(spark, odd_dir), "formatted"
    )


def test_search_reads_packed_table_unless_stale(spark, tmp_path, plan_of):
    data_dir = write_tables(
        tmp_path,
        probes=[(1, "p", to_bit_string([1]))],
        fingerprints=[("a", to_bit_string([2]), 1, at(0))],
    )
    pack_fingerprints(spark, data_dir, data_dir)
    plan = plan_of(hits := probe_top_ten(spark, data_dir))
    assert (
        "ArrowEvalPython" not in plan
        and plan.count("Exchange") == 1
        and hits.count() == 1
    )
    write_tables(tmp_path, fingerprints=[("b", to_bit_string([1]), 2, at(1))])
    assert probe_top_ten(spark, data_dir).count() == 2


def test_ranked_probe_scores_use_one_scoring_step_and_one_range_exchange(
    spark, odd_dir, written_plans, plan_of
):
    plans = plan_of(ranked_probe_scores(spark, odd_dir), "formatted") + "".join(
        written_plans
    )
    assert plans.count("compare_batches") == plans.count("rangepartitioning") == 1


def test_score_file_top_k_and_counts_use_one_scan_and_no_shuffle(
    spark, warehouse, written_plans
):
    targets = spark.range(1, 31).selectExpr(
        "string(id) as target_id", "array(id) as words"
    )
    write_whole_lists(
        targets.filter("target_id = '7'").toDF("source_id", "words"),
        targets,
        30,
        warehouse,
        "csv",
    )
    assert [
        row.n_targets
        for row in write_top_k_from_score_files(warehouse, warehouse).collect()
    ] == [30] * 10
    (plan,) = (plan for plan in written_plans if "Scan csv" in plan)
    assert not re.search("Exchange|Sort|regexp_extract", plan)


def test_ingest_does_not_shuffle_page_payloads(
    spark, odd_dir, tight_limits, written_plans
):
    spark.conf.set(limits.KEY_ROWS.setting, "1000")
    ingest_molecules(spark, odd_dir)
    exchange_inputs = re.findall(r"\) Exchange\nInput (.*)", "".join(written_plans))
    assert exchange_inputs and not re.search(
        "body|elements|record#", "".join(exchange_inputs)
    )


def test_alert_batch_pushes_chunk_range_filter_to_history_scan(
    spark, tmp_path, warehouse, written_plans
):
    write_tables(tmp_path, probes=[(1, "p", to_bit_string([1]))])
    for chunk in (3, 8):
        data_dir = write_tables(
            tmp_path, fingerprints=[("m", to_bit_string([1]), chunk, at(0))]
        )
        stream_similarity_alerts(spark, data_dir, warehouse.root)
    assert (
        "GreaterThanOrEqual(chunk_no,8), LessThanOrEqual(chunk_no,8)"
        in written_plans[-1]
    )


def test_alerts_use_one_python_worker_per_task(spark, tmp_path, written_plans):
    data_dir = write_tables(
        tmp_path,
        probes=[(1, "p", to_bit_string([1]))],
        fingerprints=[("m", to_bit_string([1]), 3, at(0))],
    )
    assert stream_similarity_alerts(spark, data_dir).drop("written_at").collect() == [
        ("p", "m", 3, 1.0)
    ]
    assert (
        max(
            len(re.findall(r"\) (?:ArrowEvalPython|MapInArrow)", plan))
            for plan in written_plans
        )
        == 1
    )
