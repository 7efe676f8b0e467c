"""Streaming aggregations over score rows and similarity rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from molkin.frames import create_local_df
from molkin.functions.numbers import finite_or_null, rounded_mean
from molkin.operators.ranking import TOP_TEN, top_k_from_arrays
from molkin.plans.score_history import get_latest_top_lists
from molkin.registry import job
from molkin.schemas import TIE_FLAG
from molkin.sources.tables import stream_table
from molkin.sources.warehouse import Warehouse
from molkin.streaming.runner import (
    get_aggregate_table,
    run_available_now,
    refresh_aggregate,
    foreach_batch,
    with_batch_id,
)

_SCORE_LISTS_TABLE = "live_score_lists"
_SCORE_LIST_SCHEMA = "source_id string, run_id bigint, targets array<struct<target_id string, score double>>"


def build_score_lists_writer(
    score_rows: DataFrame, warehouse: Warehouse, k: int = TOP_TEN
) -> DataStreamWriter:
    """Build a writer that maintains the top ``k`` targets of each source's latest run, plus one to detect ties.

    A target's score can only increase within a run, so this list is the only state needed per source.
    It is merged with the batch's rows, and only sources present in the batch are read and written.
    """

    def merge_batch(
        batch: DataFrame, batch_id: int, batch_warehouse: Warehouse
    ) -> None:
        table = get_aggregate_table(batch_warehouse, _SCORE_LISTS_TABLE, ["source_id"])
        top_lists = get_latest_top_lists(batch, k + 1)
        if table.exists():
            combined = top_lists.unionByName(
                table.read_keys(top_lists).select(top_lists.columns)
            )
            top_lists = get_latest_top_lists(
                combined.select("source_id", "run_id", F.inline_outer("targets")), k + 1
            )
        table.upsert(with_batch_id(top_lists, batch_id))

    return foreach_batch(
        score_rows.select("source_id", "run_id", "target_id", "score"),
        warehouse,
        _SCORE_LISTS_TABLE,
        merge_batch,
    )


def read_score_lists(warehouse: Warehouse, k: int = TOP_TEN) -> DataFrame:
    """Read the top-k lists written by `build_score_lists_writer` as one row per target, with rank and tie flag."""
    top_lists = get_aggregate_table(
        warehouse, _SCORE_LISTS_TABLE, ["source_id"]
    ).read_or(create_local_df(warehouse.spark, [], _SCORE_LIST_SCHEMA))
    return top_k_from_arrays(top_lists, "targets", k).select(
        "source_id", "target_id", "score", "rank", TIE_FLAG, "run_id"
    )


def compute_running_means(similarities: DataFrame) -> DataFrame:
    """Return the count and mean of finite similarities and the latest load time for each source."""
    similarity = F.col("tanimoto_similarity")
    return similarities.groupBy(F.col("source_id").alias("origin_molecule_id")).agg(
        F.count(finite_or_null(similarity)).alias("n_scores"),
        rounded_mean(similarity).alias("mean_similarity"),
        F.max("loaded_at").alias("last_loaded_at"),
    )


@job
def stream_top_ten_from_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge newly written score rows into each source's top-ten list.

    Returns the lists with their run id. A file's rows may span several micro-batches, and runs may
    arrive out of order.
    """
    warehouse = Warehouse(spark, output_dir)
    run_available_now(
        build_score_lists_writer(stream_table(spark, data_dir, "score_rows"), warehouse)
    )
    return read_score_lists(warehouse)


@job
def stream_mean_similarity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the mean-similarity view as an incrementally updated table.

    Returns, per source, the count and mean of its finite scores and its latest load time.
    """
    means = compute_running_means(
        stream_table(spark, data_dir, "molecule_similarities")
    )
    return refresh_aggregate(
        means,
        Warehouse(spark, output_dir),
        "live_mean_similarity",
        ["origin_molecule_id"],
    )
