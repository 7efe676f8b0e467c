"""Top-k selection, ranking, running totals and dense keys that avoid sending a large group to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molkin.frames import create_local_df
from molkin.operators.skew import broadcast_if_small, is_small
from molkin.operators.staging import stage, stage_measured
from molkin.schemas import TIE_FLAG

TOP_TEN = 10


def score_desc_order() -> list[Column]:
    """Return the standard ranking order: score descending, with ties broken by target id ascending."""
    return [F.desc("score"), F.asc("target_id")]


def argmax(arg_col: str, value_col: str) -> Column:
    """Aggregate to the smallest ``arg_col`` among the rows with the highest ``value_col``, ignoring null values."""
    return F.min(
        F.when(F.col(value_col).isNotNull(), F.struct(-F.col(value_col), arg_col))
    )[arg_col]


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group with their ``rank``. Each task shuffles at most ``n`` per group."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", row_number).filter(F.col("rank") <= n)


def top_k(
    scores: DataFrame, keys: Sequence[str] = ("source_id",), k: int = TOP_TEN
) -> DataFrame:
    """Return each group's top ``k`` targets with their rank, flagging those tied with a target beyond the cutoff.

    Row ``k + 1`` determines the flag, so only one extra row is needed regardless of the number of ties.
    """
    ranked = top_n_per_group(scores, keys, score_desc_order(), k + 1)
    first_excluded_score = F.max(F.when(F.col("rank") > k, F.col("score"))).over(
        Window.partitionBy(*keys)
    )
    return ranked.withColumn(
        TIE_FLAG, F.col("score").eqNullSafe(first_excluded_score)
    ).filter(F.col("rank") <= k)


def collect_sorted_targets() -> Column:
    """Collect a group's targets into an array by descending score. The group must already be limited to a few rows."""
    entry = F.when(
        F.col("score").isNotNull(),
        F.struct((-F.col("score")).alias("order"), "target_id", "score"),
    )
    return F.transform(
        F.sort_array(F.collect_list(entry)),
        lambda sorted_entry: sorted_entry.dropFields("order"),
    )


def top_k_from_arrays(df: DataFrame, array_col: str, k: int = TOP_TEN) -> DataFrame:
    """Explode `collect_sorted_targets` arrays into `top_k` rows. The arrays must extend past ``k`` to detect ties."""
    first_excluded_score = F.get(array_col, k)["score"]
    return (
        df.select("*", F.posexplode(F.slice(array_col, 1, k)).alias("_place", "_entry"))
        .select("*", "_entry.*", (F.col("_place") + 1).alias("rank"))
        .withColumn(TIE_FLAG, F.col("score").eqNullSafe(first_excluded_score))
        .drop(array_col, "_place", "_entry")
    )


def rank_small_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add a 1-based ``rank`` within each group. Every group must fit in a single task."""
    return df.withColumn(
        "rank",
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(*order_by))
        .cast("bigint"),
    )


def rank_large_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    n_tasks: int | None = None,
) -> DataFrame:
    """Add a 1-based ``rank`` within groups of any size. The ``keys`` columns must not contain nulls.

    A single range sort spreads each group over consecutive partitions, which then number their own rows.
    ``n_tasks`` sets the number of partitions; by default the session decides.
    """
    ranges = (
        df.repartitionByRange(n_tasks, *keys, *order_by)
        if n_tasks
        else df.repartitionByRange(*keys, *order_by)
    )
    indexed = _stage_with_row_positions(ranges.sortWithinPartitions(*keys, *order_by))
    running_count = F.sum("_size").over(Window.partitionBy(*keys).orderBy("_partition"))
    offsets = stage_measured(
        _summarise_group_partitions(indexed, *keys).withColumn(
            "_shift", running_count - F.col("_last")
        )
    )
    with_offsets = indexed.join(broadcast_if_small(offsets), [*keys, "_partition"])
    return with_offsets.select(*df.columns, F.expr("_place + _shift as rank"))


def with_dense_key(df: DataFrame, key_col: str, after: int = 0) -> DataFrame:
    """Add a unique, gapless surrogate key starting at ``after + 1``, in no particular order.

    The rows are not sorted or shuffled; only one count per partition is collected and broadcast as an offset.
    """
    indexed = _stage_with_row_positions(df)
    offsets = []
    for partition_id, n_rows, last_position in _summarise_group_partitions(
        indexed
    ).collect():
        after += n_rows
        offsets.append((partition_id, after - last_position))
    offsets_df = create_local_df(
        df.sparkSession, offsets, "_partition int, _shift bigint"
    )
    with_offsets = indexed.join(F.broadcast(offsets_df), "_partition")
    return with_offsets.select(*df.columns, F.expr("_place + _shift").alias(key_col))


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order_col: str, **sum_cols: str
) -> DataFrame:
    """Add an inclusive running total for each ``name=column`` argument. ``order_col`` must be unique within a group."""
    if is_small(df):
        window = Window.partitionBy(*keys).orderBy(order_col)
        return df.withColumns(
            {name: F.sum(column).over(window) for name, column in sum_cols.items()}
        )

    # Use a struct as the join key so that it matches even when its fields are null.
    segment_key = F.struct(
        F.struct(*keys).alias("group"), F.spark_partition_id().alias("partition")
    )
    staged = stage(
        df.repartitionByRange(*keys, order_col).withColumn("_piece", segment_key)
    )
    preceding_window = Window.partitionBy("_piece.group").orderBy("_piece.partition")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    subtotals = staged.groupBy("_piece").agg(
        *(F.sum(column).alias(name) for name, column in sum_cols.items())
    )
    offsets = subtotals.withColumns(
        {name: F.zeroifnull(F.sum(name).over(preceding_window)) for name in sum_cols}
    )
    window = Window.partitionBy("_piece").orderBy(order_col)
    totals = {
        name: F.col(name) + F.sum(column).over(window)
        for name, column in sum_cols.items()
    }
    return staged.join(offsets, "_piece").withColumns(totals).drop("_piece")


def _stage_with_row_positions(df: DataFrame) -> DataFrame:
    """Stage ``df`` with a partition id (``_partition``) and a consecutive position within it (``_place``).

    Staging ensures that counting and numbering see the same partitioning, even if tasks are retried in between.
    """
    return stage(
        df.withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _summarise_group_partitions(indexed: DataFrame, *keys: str) -> DataFrame:
    return indexed.groupBy(*keys, "_partition").agg(
        F.count("*").alias("_size"), F.max("_place").alias("_last")
    )
