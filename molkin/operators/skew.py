"""Joins that handle data skew, where a few hot keys account for much of the data."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin import limits
from molkin.files import Written
from molkin.frames import quoted
from molkin.operators.staging import stage_measured

# Any key beyond this limit has less than 1/100,000 of the rows, too few to cause skew at any scale.
_MAX_HOT_KEYS = 100_000
_MAX_SALTS = 10_000
_SAMPLED_ROWS_PER_SALT = 100


def is_small(df: DataFrame) -> bool:
    """Return whether the input files of ``df`` total less than the small-input limit, or False if the size is unknown."""
    scans = df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(str(scans.apply(i).computeStats().sizeInBytes()))
        for i in range(scans.size())
    )
    return total_bytes < limits.SMALL_INPUT_BYTES.of(df.sparkSession)


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small input across all cores, so that expensive work does not run in only one or two tasks."""
    return (
        df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)
        if is_small(df)
        else df
    )


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Return a task count for ``n_rows`` that keeps memory per task bounded and uses every core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / limits.TASK_ROWS.of(spark)),
    )


def broadcast_if_small(staged: Written) -> DataFrame:
    """Return the staged DataFrame, with a broadcast hint if its row count is within the limit. Assumes narrow rows."""
    return (
        F.broadcast(staged.rows)
        if staged.n_rows <= limits.KEY_ROWS.of(staged.rows.sparkSession)
        else staged.rows
    )


def slice_count(n_rows: Column, rows_per_slice: int) -> Column:
    """Return the number of slices needed for a group of ``n_rows``, or 1 if the size is null."""
    return F.greatest(F.ceil(n_rows / rows_per_slice), F.lit(1)).cast("int")


def assign_slice(column: str | Column, n_slices: Column) -> Column:
    """Assign each row to one slice by hashing ``column``."""
    return F.pmod(F.xxhash64(column), n_slices).cast("int")


def explode_slices(n_slices: Column) -> Column:
    """Replicate a row for every slice of its group."""
    return F.explode(F.sequence(F.lit(0), n_slices - 1))


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    key: str,
    how: str = "inner",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti equi-join, salting any hot keys in ``skewed``, including null.

    A hot key's rows are spread over several tasks, and its few rows in ``other`` are replicated to each.
    Hot keys are detected by sampling, which affects only partitioning, never the join result. If
    ``skewed`` is expensive to compute, pass the table that its keys come from as ``sample_from``.
    """
    return _join_with_hot_keys(
        skewed, other, key, how, _detect_hot_keys(sample_from or skewed, key)
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup: Written,
    key: str,
    how: str = "inner",
    n_tasks: int | None = None,
) -> DataFrame:
    """Join to a narrow staged table, broadcasting it if it is small and otherwise salting as in `salted_join`.

    ``n_tasks`` sets the number of partitions for the shuffle join; by default the session decides.
    """
    if lookup.n_rows <= limits.KEY_ROWS.of(df.sparkSession):
        return df.join(F.broadcast(lookup.rows), key, how)
    return _join_with_hot_keys(
        df, lookup.rows, key, how, _detect_hot_keys(df, key), n_tasks
    )


def join_source_and_target(
    pairs: DataFrame,
    molecules: DataFrame,
    how: str = "inner",
    key: str = "molecule_id",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``molecules`` to both sides of each pair, adding its non-key columns as ``source_*`` and ``target_*``.

    The join keys are ``source_id`` and ``target_id``, or ``source_<key>`` and ``target_<key>`` for a key
    other than the molecule id. Both joins are salted as in `salted_join`.
    """
    rename_maps = [
        {
            name: f"{side}_id" if name == "molecule_id" else f"{side}_{name}"
            for name in molecules.columns
        }
        for side in ("source", "target")
    ]
    joined = pairs
    hot_keys = _detect_hot_keys(
        sample_from or pairs, *(renames[key] for renames in rename_maps)
    )
    for renames in rename_maps:
        joined = _join_with_hot_keys(
            joined, molecules.withColumnsRenamed(renames), renames[key], how, hot_keys
        )
    return joined


def _detect_hot_keys(df: DataFrame, *keys: str) -> DataFrame | None:
    """Return the key values too frequent for one task, each with its salt count, or None if there are none."""
    if is_small(df):
        return None
    max_rows_per_key = limits.KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / max_rows_per_key)
    n_salts = slice_count(F.count("*") / fraction, max_rows_per_key)
    hot_keys = stage_measured(
        df.select(*keys)
        .sample(fraction, seed=0)
        .select(F.explode(F.array(*keys)).alias("_hot_key"))
        .groupBy("_hot_key")
        .agg(F.least(n_salts, F.lit(_MAX_SALTS)).alias("_n_salts"))
        .filter("_n_salts > 1")
        .orderBy(F.desc("_n_salts"))
        .limit(_MAX_HOT_KEYS)
    )
    return hot_keys.rows if hot_keys.n_rows else None


def _join_with_hot_keys(
    skewed: DataFrame,
    other: DataFrame,
    key: str,
    how: str,
    hot_keys: DataFrame | None,
    n_tasks: int | None = None,
) -> DataFrame:
    def join_on_keys(left: DataFrame, right: DataFrame, *keys: str) -> DataFrame:
        if n_tasks:
            left = left.repartition(n_tasks, *keys)
            right = right.repartition(n_tasks, *keys)
        return left.join(right, list(keys), how)

    if hot_keys is None:
        return join_on_keys(skewed, other, key)

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.join(
            F.broadcast(hot_keys), F.col(key).eqNullSafe(F.col("_hot_key")), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hot_key", "_n_salts")

    # Hashing the row values spreads a key confined to one partition, and the partition id spreads duplicate
    # rows. Unlike a random salt, both are deterministic across task retries. Spark cannot hash maps.
    hashable_cols = (
        quoted(name)
        for name, dtype in skewed.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    n_salts = F.coalesce("_n_salts", F.lit(1))
    salted = add_salt(
        skewed, assign_slice(F.struct(*hashable_cols, F.spark_partition_id()), n_salts)
    )
    return join_on_keys(
        salted, add_salt(other, explode_slices(n_salts)), key, "_salt"
    ).drop("_salt")
