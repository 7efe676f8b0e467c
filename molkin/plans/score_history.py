"""Consolidate and analyse the score files written by previous runs.

A row is valid if it has a target and a score in [0, 1]. Targets are deduplicated within each file, keeping
the highest score. A source's latest run supersedes its earlier runs, even if it has no valid rows.
"""

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from molkin import limits
from molkin.files import Written
from molkin.operators.latest import latest
from molkin.operators.ranking import (
    TOP_TEN,
    score_desc_order,
    top_n_per_group,
    collect_sorted_targets,
    argmax,
    rank_large_groups,
    rank_small_groups,
    top_k_from_arrays,
)
from molkin.operators.skew import (
    broadcast_or_salted_join,
    assign_slice,
    estimate_task_count,
)
from molkin.operators.staging import stage, stage_measured
from molkin.plans.score_lists import write_top_lists
from molkin.registry import job
from molkin.session import run_concurrently
from molkin.sources.tables import read_table
from molkin.sources.warehouse import Warehouse

# Gives a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
# Gives a rank error of at most 0.05%.
_QUANTILE_ACCURACY = 2_000


def is_valid_score_row() -> Column:
    """Return a validity predicate that is never null. NaN sorts above every number, so it fails the upper bound."""
    return F.expr(
        "target_id is not null and score is not null and score between 0 and 1"
    )


def get_latest_top_lists(scores: DataFrame, k: int) -> DataFrame:
    """Return each source's latest ``run_id`` and that run's top ``k`` ``targets`` as an array.

    Ordering by run first avoids a join to each source's latest run, which a hot source key would skew.
    """
    return _collect_top_lists(_nullify_invalid_rows(scores), ["source_id"], k)


def _collect_top_lists(scores: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Collect the top ``k`` distinct ``targets`` from each group's latest run.

    Each task shuffles at most ``2 * k`` rows per group, which almost always yields enough distinct
    targets. Only sources left with too few after deduplication are re-read and shuffled in full.
    """

    def collect_from_top_rows(df: DataFrame, row_limit: int) -> DataFrame:
        top_rows = top_n_per_group(
            df, keys, [F.desc("run_id"), *score_desc_order()], row_limit
        )
        reached_limit = F.bool_or(
            (F.col("rank") == row_limit) & F.col("score").isNotNull()
        ).alias("ends_at_cut")
        is_incomplete = (F.bool_or("ends_at_cut") & (F.count("score") < k)).alias(
            "is_short"
        )
        grouped = _max_score_per_target(top_rows, reached_limit).groupBy(
            "source_id", "run_id"
        )
        return latest(
            grouped.agg(
                F.slice(collect_sorted_targets(), 1, k).alias("targets"), is_incomplete
            ),
            keys,
            "run_id",
        )

    top_lists = stage_measured(
        collect_from_top_rows(scores, 2 * k), n_short=F.count_if("is_short")
    )
    if not top_lists.measures["n_short"]:
        return top_lists.rows.drop("is_short")
    incomplete_sources = stage_measured(
        top_lists.rows.filter("is_short").select("source_id").distinct()
    )
    recomputed = collect_from_top_rows(
        _max_score_per_target(
            broadcast_or_salted_join(scores, incomplete_sources, "source_id")
        ),
        k,
    )
    return (
        broadcast_or_salted_join(
            top_lists.rows, incomplete_sources, "source_id", "left_anti"
        )
        .unionByName(recomputed)
        .drop("is_short")
    )


def _nullify_invalid_rows(scores: DataFrame) -> DataFrame:
    """Set the target and score of invalid rows to null, keeping the rows so their run can still count as latest."""
    return scores.withColumns(
        {
            name: F.when(is_valid_score_row(), F.col(name))
            for name in ("target_id", "score")
        }
    )


def _max_score_per_target(scores: DataFrame, *aggregates: Column) -> DataFrame:
    return scores.groupBy("source_id", "target_id", "run_id").agg(
        F.max("score").alias("score"), *aggregates
    )


def _repartitioned_max_score_per_target(scores: DataFrame, n_tasks: int) -> DataFrame:
    """Repartition evenly by source-target pair, then aggregate as in `_max_score_per_target`.

    Duplicate targets are rare, so map-side aggregation would save nothing and hold a whole input split in memory.
    """
    partition_id = assign_slice(F.struct("source_id", "target_id"), F.lit(n_tasks))
    repartitioned = scores.withColumn("task", partition_id).repartitionById(
        n_tasks, "task"
    )
    return (
        repartitioned.groupBy("task", "source_id", "target_id", "run_id")
        .agg(F.max("score").alias("score"))
        .drop("task")
    )


def get_latest_top_k(scores: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Return the top ``k`` targets from each source's latest run, with rank and tie flag."""
    return top_k_from_arrays(
        get_latest_top_lists(scores, k + 1).drop("run_id"), "targets", k
    )


def current_scores(scores: DataFrame) -> DataFrame:
    """Rank all targets in each source's latest run and add the fraction of targets scoring at least as high.

    Rows are sorted by descending score within each source. Most sources are ranked with a window function;
    only those too large for one task need a range-partitioned sort. The task count scales with the row count.
    """
    spark = scores.sparkSession
    max_rows_per_key = limits.KEY_ROWS.of(scores.sparkSession)
    is_large = F.col("n_lines") > max_rows_per_key
    run_counts = scores.groupBy("source_id", "run_id").agg(
        F.count("*").alias("n_lines")
    )
    latest_runs = stage_measured(
        run_counts.groupBy("source_id").agg(
            F.max("run_id").alias("newest_run"),
            F.max_by("n_lines", "run_id").alias("n_lines"),
            F.sum("n_lines").alias("n_stored"),
        ),
        n_stored=F.zeroifnull(F.sum("n_stored")),
        n_long=F.zeroifnull(F.sum(F.when(is_large, F.col("n_lines")))),
    )
    n_tasks = estimate_task_count(spark, latest_runs.measures["n_stored"])
    n_large_group_rows = latest_runs.measures["n_long"]
    valid_scores = scores.filter(is_valid_score_row())

    def get_run_scores(runs: Written) -> DataFrame:
        return broadcast_or_salted_join(
            valid_scores, runs, "source_id", n_tasks=n_tasks
        ).filter("run_id = newest_run")

    ranked_small_groups = _rank_by_window(
        get_run_scores(latest_runs._replace(rows=latest_runs.rows.filter(~is_large))),
        n_tasks,
    )
    if not n_large_group_rows:
        return ranked_small_groups
    large_groups = get_run_scores(stage_measured(latest_runs.rows.filter(is_large)))
    return ranked_small_groups.unionByName(
        _rank_by_range_partition(
            large_groups, estimate_task_count(spark, n_large_group_rows)
        )
    )


def _rank_by_window(scores: DataFrame, n_tasks: int) -> DataFrame:
    deduplicated = _max_score_per_target(scores.repartition(n_tasks, "source_id"))
    cume_dist = F.cume_dist().over(
        Window.partitionBy("source_id").orderBy(F.desc("score"))
    )
    ranked = rank_small_groups(
        deduplicated, ["source_id"], score_desc_order()
    ).withColumn("share_at_least", cume_dist)
    return ranked.sortWithinPartitions("source_id", *score_desc_order())


def _rank_by_range_partition(scores: DataFrame, n_tasks: int) -> DataFrame:
    ranked = rank_large_groups(
        _repartitioned_max_score_per_target(scores, n_tasks),
        ["source_id"],
        score_desc_order(),
        n_tasks,
    )
    ranked = ranked.withColumn("tie", F.struct("source_id", "score"))
    tie_groups = stage(
        ranked.groupBy("source_id", "tie").agg(F.max("rank").alias("n_at_least"))
    )
    target_counts = stage_measured(
        tie_groups.groupBy("source_id").agg(F.max("n_at_least").alias("n_targets"))
    )
    cume_dist = broadcast_or_salted_join(
        tie_groups, target_counts, "source_id"
    ).selectExpr("tie", "n_at_least / n_targets as share_at_least")
    with_cume_dist = broadcast_or_salted_join(
        ranked, stage_measured(cume_dist), "tie", n_tasks=n_tasks
    ).drop("tie")
    return with_cume_dist.repartitionByRange(
        n_tasks, "source_id", "rank"
    ).sortWithinPartitions("source_id", "rank")


def compute_hit_significance(scores: DataFrame) -> DataFrame:
    """Return the best target in each source's latest run and its z-score, excluding self-matches."""
    max_score = F.max("score")
    mean_score = F.avg("score")
    source_stats = scores.groupBy("source_id").agg(
        F.max("run_id").alias("newest_run"), F.count("*").alias("n_lines")
    )
    latest_runs = stage_measured(source_stats, n_lines=F.zeroifnull(F.sum("n_lines")))
    n_tasks = estimate_task_count(scores.sparkSession, latest_runs.measures["n_lines"])
    non_self_scores = scores.filter(is_valid_score_row()).filter(
        "target_id != source_id"
    )
    latest_scores = broadcast_or_salted_join(
        non_self_scores, latest_runs, "source_id", n_tasks=n_tasks
    ).filter("run_id = newest_run")
    return (
        _repartitioned_max_score_per_target(latest_scores, n_tasks)
        .groupBy("source_id")
        .agg(
            F.count("score").alias("n_targets"),
            argmax("target_id", "score").alias("target_id"),
            max_score.alias("score"),
            mean_score.alias("mean_score"),
            F.when(
                max_score > F.min("score"),
                F.try_divide(max_score - mean_score, F.stddev("score")),
            ).alias("z_score"),
        )
    )


def compute_list_drift(scores: DataFrame, k: int = TOP_TEN) -> DataFrame:
    """Compare each source's top ``k`` targets in each run with those of its previous run that has valid rows."""
    top_lists = _collect_top_lists(
        scores.filter(is_valid_score_row()), ["source_id", "run_id"], k
    )
    top_lists = top_lists.withColumn("scores", F.map_from_entries("targets"))
    run_window = Window.partitionBy("source_id").orderBy("run_id")
    score_deltas = F.map_zip_with(
        "scores", "previous", lambda _, current, previous: F.abs(current - previous)
    )
    return (
        top_lists.withColumns(
            {
                "previous_run_id": F.lag("run_id").over(run_window),
                "previous": F.lag("scores").over(run_window),
            }
        )
        .filter("previous_run_id is not null")
        .withColumn("changes", F.array_compact(F.map_values(score_deltas)))
        .selectExpr(
            "source_id",
            "run_id",
            "previous_run_id",
            "size(changes) as n_kept",
            "size(scores) - size(changes) as n_entered",
            "size(previous) - size(changes) as n_left",
            "array_max(changes) as max_score_change",
        )
    )


def estimate_run_quantiles(scores: DataFrame) -> DataFrame:
    """Return the count and approximate p50, p90 and p99 of each run's scores in [0, 1]."""
    quantiles = F.percentile_approx("score", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        scores.filter("score between 0 and 1")
        .groupBy("run_id")
        .agg(F.count("*").alias("n_scores"), quantiles.alias("q"))
        .selectExpr("run_id", "n_scores", "q[0] as p50", "q[1] as p90", "q[2] as p99")
    )


def estimate_run_coverage(scores: DataFrame) -> DataFrame:
    """Estimate distinct sources, distinct pairs and cumulative distinct pairs per run with HyperLogLog.

    Only one sketch per run and task is shuffled, and the cumulative union processes one row per run.
    """
    source_sketch = F.hll_sketch_agg(F.xxhash64("source_id"), _HLL_LG_CONFIG_K)
    pair_sketch = F.hll_sketch_agg(
        F.xxhash64("source_id", "target_id"), _HLL_LG_CONFIG_K
    )
    return (
        scores.filter("target_id is not null")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_rows"),
            source_sketch.alias("sources"),
            pair_sketch.alias("pairs"),
        )
        .select(
            "run_id",
            "n_rows",
            F.hll_sketch_estimate("sources").alias("n_sources"),
            F.hll_sketch_estimate("pairs").alias("n_pairs"),
            F.hll_sketch_estimate(
                F.hll_union_agg("pairs").over(Window.orderBy("run_id"))
            ).alias("n_pairs_so_far"),
        )
    )


@job
def top_ten_from_score_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, k: int = TOP_TEN
) -> DataFrame:
    """Build the mart's input table from previously written score files.

    Returns up to ``k`` ranked rows, with the tie flag, from each source's latest run. Invalid rows are
    counted in the report.
    """
    scores = read_table(spark, data_dir, "score_rows")
    warehouse = Warehouse(spark, output_dir)
    observation = Observation()
    scores = scores.observe(
        observation, F.count_if(~is_valid_score_row()).alias("n_invalid_rows")
    )
    top_lists = write_top_lists(get_latest_top_k(scores, k), warehouse)
    warehouse.report("top_ten_from_score_files", **observation.get)
    return top_lists


@job
def consolidate_score_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Consolidate the score files from all runs into one Parquet table of current scores.

    Each row includes its rank and ``share_at_least``, the fraction of its source's targets with an equal
    or higher score.
    """
    scores = read_table(spark, data_dir, "score_rows")
    warehouse = Warehouse(spark, output_dir)
    reason = F.when(F.col("target_id").isNull(), "no_target").otherwise("bad_score")
    written, quarantined = run_concurrently(
        spark,
        lambda: warehouse.table("current_scores").replace(current_scores(scores)),
        lambda: warehouse.quarantine("score_rows").replace(
            scores.filter(~is_valid_score_row()).withColumn("reason", reason)
        ),
    )
    warehouse.report(
        "consolidate_score_files",
        n_scores=written.n_rows,
        n_invalid_rows=quarantined.n_rows,
    )
    return written.rows


@job
def best_hit_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the z-score of each source's best target to distinguish significant hits from noise.

    Self-matches are excluded. ``z_score`` is null if all of a source's scores are equal.
    """
    return compute_hit_significance(read_table(spark, data_dir, "score_rows"))


@job
def top_ten_run_drift(
    spark: SparkSession, data_dir: str, k: int = TOP_TEN
) -> DataFrame:
    """Measure drift in each source's top-k results between consecutive scoring runs.

    Returns the counts of retained, added and removed targets, and the maximum absolute score change
    among the retained targets.
    """
    return compute_list_drift(read_table(spark, data_dir, "score_rows"), k)


@job
def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of each run's scores.

    Each estimate is an actual score from that run, with a rank error of at most 0.05%.
    """
    return estimate_run_quantiles(read_table(spark, data_dir, "score_rows"))


@job
def approx_run_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track scoring progress with approximate distinct counts, which avoid shuffling the pairs.

    Returns each run's exact row count and its estimated distinct sources, distinct pairs and cumulative
    distinct pairs.
    """
    return estimate_run_coverage(read_table(spark, data_dir, "score_rows"))
