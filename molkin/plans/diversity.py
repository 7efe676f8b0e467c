"""Library diversity estimation and diverse subset selection."""

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin import limits
from molkin.files import Written
from molkin.frames import create_local_df
from molkin.functions.bits import count_bits
from molkin.kernels.bits import to_word_matrix
from molkin.kernels.pairs import max_score_per_target, score_against_source
from molkin.operators.ranking import with_dense_key
from molkin.operators.scoring import Grid, compare_in_tiles, partial_target_summaries
from molkin.operators.skew import broadcast_or_salted_join, assign_slice
from molkin.operators.staging import stage, stage_measured
from molkin.plans.fingerprinting import read_library
from molkin.registry import job
from molkin.sources.tables import read_table

_TILES_PER_TASK = 256


class _Pick(NamedTuple):
    molecule_id: str
    nearest_score: float
    words: np.ndarray


def pick_max_min(
    library: DataFrame, n_picks: int, shortlist_size: int = 2_048
) -> DataFrame:
    """Run exact MaxMin picking: start with the smallest id, then repeatedly pick the molecule farthest from all picks.

    Each pass over the library collects a bounded shortlist of the best candidates, which can yield
    several picks and always yields at least one.
    """
    candidates = stage_measured(library.filter(_has_bits()))
    # Every task sends its own shortlist to be merged, so reduce its size as the task count grows.
    rows_per_task = limits.KEY_ROWS.of(library.sparkSession)
    shortlist_size = max(
        1,
        min(shortlist_size, rows_per_task // (1 + candidates.n_rows // rows_per_task)),
    )

    picks: list[_Pick] = []
    while len(picks) < min(n_picks, candidates.n_rows):
        max_score = (
            _max_similarity_to_picks(np.stack([pick.words for pick in picks]))
            if picks
            else F.lit(0.0)
        )
        unpicked = candidates.rows.filter(
            ~F.col("molecule_id").isin([pick.molecule_id for pick in picks])
        )
        shortlist = (
            unpicked.withColumn("nearest", max_score)
            .orderBy("nearest", "molecule_id")
            .limit(shortlist_size)
            .toArrow()
        )
        picks += islice(
            _iter_guaranteed_picks(
                shortlist, has_rivals=len(shortlist) == shortlist_size
            ),
            n_picks - len(picks),
        )

    rows = [
        (index + 1, pick.molecule_id, pick.nearest_score if index else None)
        for index, pick in enumerate(picks)
    ]
    return create_local_df(
        library.sparkSession,
        rows,
        "pick_no int, molecule_id string, nearest_score double",
    )


def _iter_guaranteed_picks(shortlist: pa.Table, has_rivals: bool) -> Iterator[_Pick]:
    """Yield picks while they are guaranteed to outrank every candidate outside the sorted shortlist.

    Maximum similarity to the picks never decreases, so the shortlist's last (score, id) is a lower bound
    for those candidates.
    """
    cutoff = (shortlist["nearest"][-1].as_py(), shortlist["molecule_id"][-1].as_py())
    by_id = shortlist.sort_by("molecule_id")
    ids = by_id["molecule_id"].to_pylist()
    words = to_word_matrix(by_id["words"])
    scores = by_id["nearest"].to_numpy()
    for _ in ids:
        best_index = scores.argmin()
        if has_rivals and (scores[best_index], ids[best_index]) > cutoff:
            return
        yield _Pick(ids[best_index], float(scores[best_index]), words[best_index])
        scores = np.maximum(scores, score_against_source(words[best_index], words))
        scores[best_index] = np.inf


def estimate_group_similarity(
    molecules: DataFrame, block_size: int = 1_024
) -> DataFrame:
    """Estimate the mean similarity for each pair of groups, given rows of ``molecule_id, group, words``.

    Each group is randomly split into a power-of-two number of blocks. Every block of the larger group is
    compared with one block of the smaller, whose blocks are used equally often, so all molecules have equal
    weight and the cost stays linear. The result is exact when both groups have a single block.
    """
    spark = molecules.sparkSession
    molecules = stage(molecules.filter(_has_bits() & F.col("group").isNotNull()))
    n_blocks = F.expr(f"shiftleft(1, int(ceil(log2(ceil(count / {block_size})))))")
    group_sizes = with_dense_key(
        molecules.groupBy("group").count().withColumn("n_blocks", n_blocks), "number"
    )
    groups = stage_measured(group_sizes, n_blocks=F.zeroifnull(F.sum("n_blocks")))
    group_pairs = stage_measured(_build_group_pairs(groups))

    def assign_blocks(side: str) -> DataFrame:
        paired = broadcast_or_salted_join(
            molecules.withColumnRenamed("group", side), group_pairs, side
        )
        return paired.withColumn(
            "_block", assign_slice("molecule_id", F.col("_n_smaller_blocks"))
        )

    tile_columns = ["_first_tile", "_block", "_repeats"]
    n_tiles = groups.measures["n_blocks"] * groups.n_rows
    n_tasks = max(spark.sparkContext.defaultParallelism, n_tiles // _TILES_PER_TASK)
    summaries = compare_in_tiles(
        assign_blocks("smaller").selectExpr(
            "molecule_id as source_id", "words", *tile_columns
        ),
        assign_blocks("larger").selectExpr(
            "molecule_id as target_id",
            "group_a",
            "group_b",
            "n_pairs",
            "words",
            *tile_columns,
        ),
        partial_target_summaries(),
        Grid(
            F.expr("_first_tile + _block * _repeats"),
            F.lit(1),
            F.col("_repeats"),
            n_tasks,
        ),
    )
    # Within a group, every molecule is also compared with itself, so subtract that score of 1.
    self_match = F.expr("int(group_a = group_b)")
    mean = F.try_divide(
        F.sum(F.col("score_sum") - self_match), F.sum(F.col("n_scores") - self_match)
    )
    return summaries.groupBy("group_a", "group_b", "n_pairs").agg(
        mean.alias("mean_similarity")
    )


def _build_group_pairs(groups: Written) -> DataFrame:
    """Return one row per pair of groups that has at least one molecule pair, with its tile layout."""
    numbered = groups.rows.selectExpr(
        "number", "struct(n_blocks, group, count) as entry"
    )
    exploded = numbered.selectExpr(
        "entry as own", "number as own_number", "explode(sequence(1, number)) as number"
    )
    pairs = exploded.join(numbered, "number").selectExpr(
        "least(own, entry) as small",
        "greatest(own, entry) as large",
        f"own_number * {groups.n_rows} + number as pair",
    )
    return pairs.selectExpr(
        "least(small.group, large.group) as group_a",
        "greatest(small.group, large.group) as group_b",
        "if(small = large, small.count * (small.count - 1) div 2, small.count * large.count) as n_pairs",
        "small.group as smaller",
        "large.group as larger",
        "small.n_blocks as _n_smaller_blocks",
        "int(large.n_blocks div small.n_blocks) as _repeats",
        f"pair * {groups.measures['n_blocks'] | 1} as _first_tile",
    ).filter("n_pairs > 0")


def _has_bits() -> Column:
    return count_bits(F.col("words")) > 0


def _max_similarity_to_picks(picked_words: np.ndarray) -> Column:
    @F.arrow_udf("double")
    def max_similarity_udf(words: pa.Array) -> pa.Array:
        return pa.array(max_score_per_target(picked_words, to_word_matrix(words)))

    return max_similarity_udf("words")


@job
def diverse_subset(spark: SparkSession, data_dir: str, n_picks: int = 50) -> DataFrame:
    """Select a small, diverse subset of the library by MaxMin picking.

    Returns the picks in order. ``nearest_score`` is a pick's maximum similarity to the earlier ones, so
    it shows when further picks stop adding diversity.
    """
    return pick_max_min(read_library(spark, data_dir), n_picks)


@job
def approx_library_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean similarity within each species and between each pair of species.

    ``n_pairs`` is exact. ``mean_similarity`` is estimated from blocks that cover every molecule, and is
    accurate to about 0.005 or better.
    """
    species = read_table(spark, data_dir, "compound_properties").selectExpr(
        "molecule_id", "molecular_species as group"
    )
    means = estimate_group_similarity(
        read_library(spark, data_dir).join(species, "molecule_id")
    )
    return means.withColumnsRenamed({"group_a": "species_a", "group_b": "species_b"})
