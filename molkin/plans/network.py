"""Clustering, shortest paths and centrality on the molecule similarity graph."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from molkin.functions.bits import CLOSE_ANALOGUE_THRESHOLD
from molkin.operators.graph import label_clusters, page_rank, shortest_hops
from molkin.operators.skew import join_source_and_target, salted_join
from molkin.operators.sphere_exclusion import sphere_exclusion
from molkin.operators.staging import stage
from molkin.plans.analytics import build_weighted_edges
from molkin.plans.fingerprinting import read_library
from molkin.plans.mart import get_referenced_ids
from molkin.registry import job
from molkin.sources.tables import read_table, read_tables


def assign_chemical_series(similarities: DataFrame, threshold: float) -> DataFrame:
    """Assign each molecule a series: its connected component over edges with similarity from ``threshold`` to 1."""
    edges = _filter_by_similarity(similarities, threshold).selectExpr(
        "source_id as a", "target_id as b"
    )
    series = label_clusters(get_referenced_ids(similarities).toDF("node"), edges)
    return series.selectExpr(
        "node as molecule_id", "cluster_id as series_id", "cluster_size as series_size"
    )


def find_shared_neighbour_edges(
    similarities: DataFrame, least_shared: int
) -> DataFrame:
    """Return the mutual neighbours ``a, b`` that have at least ``least_shared`` neighbours in common.

    Each pair's shorter neighbour list is looked up in the longer, to avoid replicating a hub's list for every edge.
    """
    edges = stage(
        similarities.filter("source_id != target_id")
        .select("source_id", "target_id")
        .distinct()
    )
    out_degrees = edges.groupBy(F.col("source_id").alias("molecule_id")).agg(
        F.count("*").alias("length")
    )
    mutual_edges = edges.join(
        edges.toDF("target_id", "source_id"), ["source_id", "target_id"], "left_semi"
    )
    pairs = (
        join_source_and_target(mutual_edges, out_degrees, sample_from=edges)
        .filter(
            "struct(source_length n, source_id id) < struct(target_length n, target_id id)"
        )
        .selectExpr("source_id as a", "target_id as b")
    )
    return (
        salted_join(edges.toDF("a", "listed"), pairs, "a")
        .join(edges.toDF("b", "listed"), ["b", "listed"], "left_semi")
        .groupBy("a", "b")
        .count()
        .filter(F.col("count") >= least_shared)
        .select("a", "b")
    )


def jarvis_patrick(similarities: DataFrame, least_shared: int) -> DataFrame:
    """Return each source's degree and connected component in the graph from `find_shared_neighbour_edges`."""
    edges = stage(find_shared_neighbour_edges(similarities, least_shared))
    sources = similarities.filter("source_id is not null").selectExpr(
        "source_id as node", "0L as n_links"
    )
    endpoints = edges.selectExpr("explode(array(a, b))", "1L")
    nodes = (
        sources.union(endpoints).groupBy("node").agg(F.sum("n_links").alias("n_links"))
    )
    return label_clusters(nodes, edges).selectExpr(
        "node as molecule_id", "n_links", "cluster_id", "cluster_size"
    )


def _filter_by_similarity(similarities: DataFrame, threshold: float) -> DataFrame:
    return similarities.filter("source_id != target_id").filter(
        F.col("tanimoto_similarity").between(threshold, 1)
    )


@job
def similarity_components(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_ANALOGUE_THRESHOLD
) -> DataFrame:
    """Group the molecules in the similarity table into series, the connected components of the close-pair graph.

    Returns each molecule with its series' minimum id and size. A molecule without a close pair forms a
    singleton series.
    """
    return assign_chemical_series(
        read_table(spark, data_dir, "molecule_similarities"), threshold
    )


@job
def butina_clusters(
    spark: SparkSession, data_dir: str, threshold: float = CLOSE_ANALOGUE_THRESHOLD
) -> DataFrame:
    """Partition the library into clusters in which every member is a close analogue of the centre.

    Returns each molecule with its neighbour count, cluster centre and cluster size. No two
    centres are neighbours.
    """
    return sphere_exclusion(read_library(spark, data_dir), threshold)


@job
def shared_neighbour_clusters(
    spark: SparkSession, data_dir: str, least_shared: int = 4
) -> DataFrame:
    """Run Jarvis-Patrick clustering on the stored neighbour lists. Fingerprints are not required.

    Returns each source with its degree and its cluster's minimum id and size.
    """
    return jarvis_patrick(
        read_table(spark, data_dir, "molecule_similarities"), least_shared
    )


@job
def neighbourhood_hops(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Traverse the similarity graph from the probes to find both direct and indirect neighbours.

    Follows edges from source to target with scores of at least ``threshold``. Returns each reachable
    molecule's minimum hop count and nearest probe, breaking ties by the smallest probe id.
    """
    probes, similarities = read_tables(
        spark, data_dir, "probes", "molecule_similarities"
    )
    start_nodes = probes.filter("source_id is not null").selectExpr("source_id as node")
    edges = _filter_by_similarity(similarities, threshold).selectExpr(
        "source_id as node", "target_id as target"
    )
    return shortest_hops(start_nodes, edges).withColumnRenamed("node", "molecule_id")


@job
def similarity_centrality(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute weighted PageRank on the similarity graph to identify the most central molecules.

    The scores sum to 1.
    """
    edges = build_weighted_edges(read_table(spark, data_dir, "molecule_similarities"))
    return page_rank(edges, iterations).toDF("molecule_id", "centrality")
