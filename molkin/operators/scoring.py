"""Score source fingerprints against target fingerprints.

Both sides are DataFrames with a non-null ``words`` column; their other columns pass through and
must not share names. A `Reduction` filters or aggregates the scores within each task, so pairs that
the job does not need are never materialised as rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from molkin import limits
from molkin.frames import create_local_df
from molkin.functions.bits import count_common_bits, tanimoto
from molkin.functions.evaluation import evaluate_once
from molkin.kernels import pairs
from molkin.operators.ranking import TOP_TEN, argmax, top_k
from molkin.operators.skew import explode_slices, assign_slice
from molkin.operators.staging import stage_measured
from molkin.schemas import TIE_FLAG

MAX_TASKS = 200_000

_PAIR_COLUMNS = "n_common int, n_source int, n_target int, score double"
_MIN_SOURCES_PER_TILE = 256


class Reduction(NamedTuple):
    """A scoring kernel, the DDL of the columns it computes, and flags for which sides' columns pass through."""

    kernel: Callable[[pa.Table, pa.Table], Iterator[pa.Table]]
    columns: str = _PAIR_COLUMNS
    of_sources: bool = True
    of_targets: bool = True

    def schema(self, sources: DataFrame, targets: DataFrame) -> StructType:
        input_fields = [
            *(sources.schema if self.of_sources else []),
            *(targets.schema if self.of_targets else []),
        ]
        passthrough = [
            StructField(field.name, field.dataType)
            for field in input_fields
            if field.name != "words"
        ]
        return StructType([*passthrough, *StructType.fromDDL(self.columns)])


class Grid(NamedTuple):
    """The partitioning of a comparison into tiles, as expressions that can be evaluated on both sides.

    Sources are compared only with targets in the same ``cell``. Each side of a cell is split into slices.
    """

    cell: Column
    source_slices: Column
    target_slices: Column
    n_tasks: int


def tanimoto_filter(threshold: float) -> Reduction:
    """Keep pairs with a Tanimoto score of at least ``threshold``. A pair of empty fingerprints has no score."""
    return Reduction(partial(pairs.pairs_scoring, at_least=max(threshold, 0.0)))


def containment_filter(min_fraction: float) -> Reduction:
    """Keep pairs whose target contains at least ``min_fraction`` of the source's set bits."""
    return Reduction(partial(pairs.pairs_containing, at_least=min_fraction))


def partial_top_k(k: int, one_per_group: bool = False) -> Reduction:
    """Keep a superset of each source's top ``k`` pairs, ordered by score and ``target_id``.

    An optional ``floor`` column sets a minimum score for each source. With ``one_per_group``, only the
    best target in each ``target_group`` is considered, and the source's own ``source_group`` is excluded.
    """
    return Reduction(partial(pairs.best_pairs, k=k, one_per_group=one_per_group))


def partial_histograms(n_buckets: int) -> Reduction:
    """Count targets per source and equal-width score bucket. The caller must sum the partial counts."""
    columns = "source_id string, bucket int, n_targets bigint"
    return Reduction(
        partial(pairs.score_histogram, n_buckets=n_buckets),
        columns,
        of_sources=False,
        of_targets=False,
    )


def partial_target_summaries(at_least: float = 0.0) -> Reduction:
    """Compute each target's best score and score sum per block of sources. The caller must merge the results."""
    columns = (
        "best_source_id string, best_score double, score_sum double, n_scores bigint"
    )
    return Reduction(
        partial(pairs.target_summaries, at_least=at_least), columns, of_sources=False
    )


def score_joined_pairs(joined: DataFrame) -> DataFrame:
    """Compute ``n_common`` and ``score`` from both sides' ``words`` and ``n_set``, then drop the words columns."""
    n_common = evaluate_once(
        count_common_bits(F.col("source_words"), F.col("target_words"))
    )
    score = tanimoto(F.col("n_common"), F.col("source_n_set"), F.col("target_n_set"))
    return (
        joined.withColumn("n_common", n_common)
        .withColumn("score", score)
        .drop("source_words", "target_words")
    )


def compute_tile_counts(
    spark: SparkSession, n_sources: int, n_targets: int
) -> tuple[int, int]:
    """Return the source and target slice counts, sized so that a tile fits in one task and all cores are used."""
    tile_size = limits.TILE_FINGERPRINTS.of(spark)
    source_slices, target_slices = (
        max(1, math.ceil(n_rows / tile_size)) for n_rows in (n_sources, n_targets)
    )
    slices_for_parallelism = math.ceil(
        spark.sparkContext.defaultParallelism / target_slices
    )
    return (
        max(
            source_slices,
            min(slices_for_parallelism, n_sources // _MIN_SOURCES_PER_TILE),
        ),
        target_slices,
    )


def compare(sources: DataFrame, targets: DataFrame, reduction: Reduction) -> DataFrame:
    """Score all sources against all targets and apply ``reduction``.

    If the sources fit in one tile, they are broadcast to avoid shuffling the targets. Otherwise,
    both sides are partitioned into tiles.
    """
    spark = sources.sparkSession
    tile_size = limits.TILE_FINGERPRINTS.of(spark)
    source_table = sources.limit(tile_size + 1).toArrow()
    if len(source_table) == 0:
        return create_local_df(spark, [], reduction.schema(sources, targets))
    if len(source_table) > tile_size:
        left = stage_measured(sources)
        right = stage_measured(targets)
        source_slices, target_slices = compute_tile_counts(
            spark, left.n_rows, right.n_rows
        )
        grid = Grid(
            F.lit(0),
            F.lit(source_slices),
            F.lit(target_slices),
            source_slices * target_slices,
        )
        return compare_in_tiles(left.rows, right.rows, reduction, grid)

    broadcast_sources = spark.sparkContext.broadcast(source_table.combine_chunks())
    kernel = reduction.kernel

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            for result in kernel(broadcast_sources.value, pa.table(batch)):
                yield from result.to_batches()

    return targets.mapInArrow(compare_batches, reduction.schema(sources, targets))


def compare_in_tiles(
    sources: DataFrame, targets: DataFrame, reduction: Reduction, grid: Grid
) -> DataFrame:
    """Apply ``reduction`` within each tile of ``grid``. Columns prefixed with ``_`` are used only for tiling."""
    source_cols = [name for name in sources.columns if not name.startswith("_")]
    target_cols = [name for name in targets.columns if not name.startswith("_")]
    n_tasks = min(grid.n_tasks, MAX_TASKS)

    def assign_tiles(
        df: DataFrame, columns: list[str], row: Column, column: Column, is_source: bool
    ) -> DataFrame:
        tile_id = F.col("_row").cast("bigint") * grid.target_slices + F.col("_column")
        # Assign tiles to tasks round-robin; hashing would give some tasks several tiles and others none.
        task_id = F.pmod(F.pmod(grid.cell, n_tasks) + tile_id, n_tasks).cast("int")
        tile_cols = {
            "_task": task_id,
            "_cell": grid.cell,
            "_tile": tile_id,
            "_is_source": F.lit(is_source),
        }
        return (
            df.withColumn("_row", row)
            .withColumn("_column", column)
            .withColumns(tile_cols)
            .select(*columns, *tile_cols)
        )

    source_slice = assign_slice(F.struct(*source_cols), grid.source_slices)
    target_slice = assign_slice(F.struct(*target_cols), grid.target_slices)
    combined = assign_tiles(
        sources, source_cols, source_slice, explode_slices(grid.target_slices), True
    ).unionByName(
        assign_tiles(
            targets,
            target_cols,
            explode_slices(grid.source_slices),
            target_slice,
            False,
        ),
        allowMissingColumns=True,
    )
    schema = reduction.schema(sources.select(source_cols), targets.select(target_cols))
    kernel = reduction.kernel
    arrow_schema = to_arrow_schema(schema)

    def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = pa.Table.from_batches(batches)
        left = tile.select(source_cols).filter(tile["_is_source"]).combine_chunks()
        right = (
            tile.select(target_cols)
            .filter(pc.invert(tile["_is_source"]))
            .combine_chunks()
        )
        if len(left) and len(right):
            for result in kernel(left, right):
                yield from result.cast(arrow_schema).to_batches()

    tiles = combined.repartitionById(n_tasks, "_task").groupBy(
        "_task", "_cell", "_tile"
    )
    return tiles.applyInArrow(compare_tile, schema)


def find_nearest_targets(
    sources: DataFrame, targets: DataFrame, k: int = TOP_TEN, exclude_self: bool = False
) -> DataFrame:
    """Return each source's top ``k`` targets with ``score``, ``rank`` and the tie flag.

    Sources are keyed by all columns except ``words``, and targets by ``target_id``.
    ``exclude_self`` drops the target whose id equals ``source_id``.
    """
    keys = [name for name in sources.columns if name != "words"]
    # Fetch one extra pair for the tie flag, and another if a self-match may be dropped.
    scores = compare(sources, targets, partial_top_k(k + 2 if exclude_self else k + 1))
    if exclude_self:
        scores = scores.where("source_id != target_id")
    return top_k(scores, keys, k).select(*keys, "target_id", "score", "rank", TIE_FLAG)


def summarise_targets(
    sources: DataFrame, targets: DataFrame, at_least: float = 0.0
) -> DataFrame:
    """Aggregate scores >= ``at_least`` by ``target_id`` into ``best_source_id, best_score, mean_score, n_scores``.

    An optional ``weight`` column sets how many times each source is counted.
    """
    return (
        compare(sources, targets, partial_target_summaries(at_least))
        .groupBy("target_id")
        .agg(
            argmax("best_source_id", "best_score").alias("best_source_id"),
            F.max("best_score").alias("best_score"),
            (F.sum("score_sum") / F.sum("n_scores")).alias("mean_score"),
            F.sum("n_scores").alias("n_scores"),
        )
    )
