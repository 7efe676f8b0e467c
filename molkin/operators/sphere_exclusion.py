"""Butina (sphere exclusion) clustering.

In descending order of neighbour count, each unassigned molecule forms a cluster with its unassigned neighbours.
Duplicates have the same neighbours and always share a cluster, so clustering runs on distinct patterns, each
identified by its smallest molecule id. Empty fingerprints have no neighbours, not even each other.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from molkin import limits
from molkin.kernels.pairs import select_diverse_subset
from molkin.operators.graph import assign_greedy_centres
from molkin.operators.patterns import Patterns, distinct_patterns, per_molecule
from molkin.operators.ranking import argmax
from molkin.operators.scoring import compare, tanimoto_filter
from molkin.operators.signatures import Signatures, exact_signatures
from molkin.operators.similarity_join import SimilarityJoin, count_analogues_in_tiles
from molkin.operators.skew import join_source_and_target, salted_join
from molkin.operators.staging import stage, stage_measured


def sphere_exclusion(library: DataFrame, threshold: float) -> DataFrame:
    """Return ``molecule_id, n_neighbours, centre_id, cluster_size``, exactly matching sequential Butina clustering."""
    library = stage(library)
    patterns = distinct_patterns(library)
    signatures = exact_signatures(patterns.rows, patterns.n_patterns, threshold)
    join = SimilarityJoin(patterns, None, threshold, signatures)
    if join.is_dense:
        nodes, centres = _cluster_dense(patterns, threshold, signatures)
    else:
        nodes, centres = _cluster_sparse(patterns, join)

    assigned = stage(
        nodes.join(centres, "first_id", "left").withColumn(
            "centre_id", F.coalesce("centre", "first_id")
        )
    )
    cluster_sizes = assigned.groupBy("centre_id").agg(
        F.sum("n_copies").alias("cluster_size")
    )
    return per_molecule(
        salted_join(assigned, cluster_sizes, "centre_id"), "first_id", library, patterns
    ).select(
        "molecule_id",
        F.zeroifnull("n_neighbours").alias("n_neighbours"),
        F.coalesce("centre_id", "molecule_id").alias("centre_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _cluster_sparse(
    patterns: Patterns, join: SimilarityJoin
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes (``first_id, n_neighbours, n_copies``) and the ``centre`` of each assigned node."""
    edges = _stage_edges(join)
    nodes = stage(
        patterns.rows.filter("n_set > 0")
        .selectExpr("first_id", "n_copies - 1 as n_neighbours", "n_copies")
        .union(edges.selectExpr("source_first_id", "target_n_copies", "0L"))
        .union(edges.selectExpr("target_first_id", "source_n_copies", "0L"))
        .groupBy("first_id")
        .agg(
            F.sum("n_neighbours").alias("n_neighbours"),
            F.sum("n_copies").alias("n_copies"),
        )
    )
    return nodes, _assign_centres(edges, nodes)


def _cluster_dense(
    patterns: Patterns, threshold: float, signatures: Signatures
) -> tuple[DataFrame, DataFrame]:
    """Cluster like `_cluster_sparse`, without materialising the pairs within a large series of near-duplicates.

    Neighbours are only counted. High-degree patterns come first in the clustering order, so they are processed
    in bounded batches, and the neighbours of each batch's centres are removed from the unassigned set.
    """
    spark = patterns.rows.sparkSession
    batch_size = limits.BUCKET_ROWS.of(spark)
    analogue_counts = count_analogues_in_tiles(patterns.rows, patterns.rows, threshold)
    neighbour_counts = analogue_counts.selectExpr(
        "first_id", "n_analogues - 1 as n_neighbours"
    )
    unassigned = stage_measured(patterns.rows.join(neighbour_counts, "first_id"))
    nodes = unassigned.rows.select("first_id", "n_neighbours", "n_copies")
    assignments = []
    while True:
        high_degree = unassigned.rows.filter(
            F.col("n_neighbours") > batch_size / 4
        ).select("first_id", "n_neighbours", "words")
        batch = (
            high_degree.orderBy(F.desc("n_neighbours"), "first_id")
            .limit(batch_size)
            .toArrow()
        )
        if not len(batch):
            break
        centres = spark.createDataFrame(select_diverse_subset(batch, threshold)).toDF(
            "centre", "priority", "words"
        )
        matches = compare(
            centres,
            unassigned.rows.select("first_id", "words"),
            tanimoto_filter(threshold),
        )
        assignments.append(
            stage(
                matches.groupBy("first_id").agg(
                    argmax("centre", "priority").alias("centre")
                )
            )
        )
        unassigned = stage_measured(
            unassigned.rows.join(assignments[-1], "first_id", "left_anti")
        )

    remainder_join = SimilarityJoin(
        Patterns(unassigned.rows, unassigned.n_rows, patterns.most_copies),
        None,
        threshold,
        signatures,
    )
    return nodes, reduce(
        DataFrame.union,
        assignments,
        _assign_centres(_stage_edges(remainder_join), nodes),
    )


def _stage_edges(join: SimilarityJoin) -> DataFrame:
    return stage(
        join.pairs().select(
            "source_first_id", "source_n_copies", "target_first_id", "target_n_copies"
        )
    )


def _assign_centres(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    sort_keys = [
        F.expr(f"struct(-{side}_n_neighbours as place, {side}_first_id as id)")
        for side in ("source", "target")
    ]
    src = F.least(*sort_keys)
    dst = F.greatest(*sort_keys)
    with_degrees = join_source_and_target(
        edges, nodes.select("first_id", "n_neighbours"), key="first_id"
    )
    directed_edges = with_degrees.select(
        src["id"].alias("a"), dst["id"].alias("b"), (-src["place"]).alias("priority")
    )
    return assign_greedy_centres(directed_edges).toDF("first_id", "centre")
