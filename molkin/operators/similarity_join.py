"""Find pairs of patterns that meet a similarity threshold, without an all-pairs comparison.

An equi-join on narrow rows generates candidate pairs that share a signature. The join condition
prunes nearly all candidates using a 256-bit digest, and the rest are scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin.functions.bits import N_BITS
from molkin.operators.patterns import Patterns
from molkin.operators.ranking import argmax
from molkin.operators.scoring import (
    compare,
    score_joined_pairs,
    tanimoto_filter,
    summarise_targets,
)
from molkin.operators.signatures import Banding, Signatures, fill_buckets
from molkin.operators.skew import (
    explode_slices,
    join_source_and_target,
    assign_slice,
    repartition_if_small,
)
from molkin.operators.staging import stage

_DIGEST_WORDS = 4
_DENSE_FRACTION = 1 / 8


class SimilarityJoin:
    """A similarity join between two sets of patterns, or a self-join if ``targets`` is None.

    A large series of near-duplicates shares nearly all its signatures, so each pair would be generated dozens
    of times. When this cancels the benefit of bucketing, an exact join sets ``is_dense`` and finds the same pairs
    by tiled comparison. A MinHash banding join never falls back: it only splits oversized buckets into tiles.
    """

    def __init__(
        self,
        sources: Patterns,
        targets: Patterns | None,
        threshold: float,
        signatures: Signatures,
    ):
        self._sources = sources.rows
        self._targets = (targets or sources).rows
        self._threshold = threshold
        self._is_self_join = targets is None
        self._patterns = sources.rows
        n_patterns = sources.n_patterns
        if targets:
            # Make the source pattern ids negative so that they cannot collide with the target ids.
            self._sources = sources.rows.withColumn("pattern", -1 - F.col("pattern"))
            self._patterns = self._sources.unionByName(targets.rows)
            n_patterns = n_patterns + targets.n_patterns
        self._entries, n_hot_bucket_pairs = fill_buckets(
            self._patterns.withColumns(_xor_digest_columns()), signatures
        )
        self.is_dense = (
            not isinstance(signatures, Banding)
            and n_hot_bucket_pairs > _DENSE_FRACTION * n_patterns**2
        )

    def pairs(self) -> DataFrame:
        """Return each matching pair once, with its ``source_*`` and ``target_*`` columns, ``n_common`` and ``score``."""
        if self.is_dense:
            sources = _prefix_columns(self._sources, "source")
            targets = _prefix_columns(
                repartition_if_small(self._targets, "pattern"), "target"
            )
            return compare(sources, targets, tanimoto_filter(self._threshold)).filter(
                "source_pattern < target_pattern"
            )
        sides = (
            _build_self_join_tiles(self._entries)
            if self._is_self_join
            else _build_cross_join_tiles(self._entries)
        )
        candidates = join_source_and_target(
            stage(_find_candidate_pairs(*sides, self._threshold)),
            self._patterns,
            key="pattern",
        )
        return score_joined_pairs(candidates).filter(F.col("score") >= self._threshold)

    def analogues(self) -> DataFrame:
        """Return ``first_id``, ``n_analogues`` (including duplicates), ``nearest_id`` and ``score`` per matched target.

        Requires two sets of patterns. A dense join counts pairs within each task without materialising them.
        """
        if self.is_dense:
            return count_analogues_in_tiles(
                self._sources, self._targets, self._threshold
            )
        return (
            self.pairs()
            .groupBy(F.col("target_first_id").alias("first_id"))
            .agg(
                F.sum("source_n_copies").alias("n_analogues"),
                argmax("source_first_id", "score").alias("nearest_id"),
                F.max("score").alias("score"),
            )
        )


def count_analogues_in_tiles(
    sources: DataFrame, targets: DataFrame, threshold: float
) -> DataFrame:
    """Compute the same result as `SimilarityJoin.analogues` without materialising individual pairs."""
    summaries = summarise_targets(
        sources.selectExpr("first_id as source_id", "n_copies as weight", "words"),
        repartition_if_small(targets, "pattern").selectExpr(
            "first_id as target_id", "words"
        ),
        at_least=threshold,
    )
    return summaries.selectExpr(
        "target_id as first_id",
        "n_scores as n_analogues",
        "best_source_id as nearest_id",
        "best_score as score",
    )


def _prefix_columns(patterns: DataFrame, prefix: str) -> DataFrame:
    return patterns.withColumnsRenamed(
        {name: f"{prefix}_{name}" for name in patterns.columns if name != "words"}
    )


def _xor_digest_columns() -> dict[str, Column]:
    """XOR-fold ``words`` into digest columns, whose Hamming distance is a lower bound on that of the full patterns."""
    return {
        f"d{part}": F.expr(
            " ^ ".join(
                f"words[{word}]" for word in range(part, N_BITS // 64, _DIGEST_WORDS)
            )
        )
        for part in range(_DIGEST_WORDS)
    }


def _build_self_join_tiles(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a self-join that matches each pair of a bucket's slices once, with ``_row <= _column``."""
    slice_id = assign_slice("pattern", F.col("_n_slices"))
    return (
        entries.withColumn("_row", slice_id).withColumn(
            "_column", F.expr("explode(sequence(_row, _n_slices - 1))")
        ),
        entries.withColumn("_column", slice_id).withColumn(
            "_row", F.expr("explode(sequence(0, _column))")
        ),
    )


def _build_cross_join_tiles(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Build both sides of a join that matches every source slice with every target slice in the same bucket."""
    slice_id = assign_slice("pattern", F.col("_n_slices"))
    all_slice_ids = explode_slices(F.col("_n_slices"))
    return (
        entries.filter("pattern < 0")
        .withColumn("_row", slice_id)
        .withColumn("_column", all_slice_ids),
        entries.filter("pattern >= 0")
        .withColumn("_column", slice_id)
        .withColumn("_row", all_slice_ids),
    )


def _find_candidate_pairs(
    left: DataFrame, right: DataFrame, threshold: float
) -> DataFrame:
    # Spark sorts one hashed join key much faster than three columns. Hash collisions only add extra candidates.
    a, b = (
        side.withColumn("tile", F.xxhash64("_bucket", "_row", "_column"))
        for side in (left, right)
    )
    digest_distance = F.expr(
        " + ".join(f"bit_count(a.d{part} ^ b.d{part})" for part in range(_DIGEST_WORDS))
    )
    max_distance = (
        F.expr("a.n_set + b.n_set") * ((1 - threshold) / (1 + threshold)) + 1e-9
    )
    return (
        a.alias("a")
        .join(b.alias("b").hint("merge"), "tile")
        .filter(
            (digest_distance <= max_distance)
            & F.expr("a.pattern < b.pattern or a._row < a._column")
        )
        .select(F.least("a.pattern", "b.pattern"), F.greatest("a.pattern", "b.pattern"))
        .toDF("source_pattern", "target_pattern")
        .filter("source_pattern != target_pattern")
        .distinct()
    )
