"""Deduplicate to the latest record per key, and upsert those records into a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molkin import limits


def latest(
    df: DataFrame, keys: Sequence[str], *sequence_cols: str | Column
) -> DataFrame:
    """Return the latest row for each key, ordered by ``sequence_cols`` descending with nulls last.

    Spark also applies the one-row-per-key limit before the shuffle, so each task shuffles only one
    row even for a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(
        *(F.desc(column) for column in sequence_cols)
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    sequence_col: str,
    n_updates: int | None = None,
) -> DataFrame:
    """Upsert the latest update for each key into ``existing``, overwriting whole rows, including with nulls.

    ``updates`` must have the columns of ``existing`` plus ``sequence_col``. If ``n_updates`` is given
    and small enough, the update keys are broadcast to avoid shuffling the existing table.
    """
    update_keys = updates.select(*keys).distinct()
    if n_updates is not None and n_updates <= limits.KEY_ROWS.of(existing.sparkSession):
        update_keys = F.broadcast(update_keys)
    latest_updates = latest(updates, keys, sequence_col).select(existing.columns)
    return latest_updates.unionByName(
        existing.join(update_keys, list(keys), "left_anti")
    )
