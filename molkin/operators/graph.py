"""Iterative graph algorithms over edge tables with string ids.

Each algorithm runs to completion and stages its intermediate state to truncate lineage and
tolerate executor loss.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin import limits
from molkin.files import Written
from molkin.frames import create_local_df
from molkin.kernels.graph import covered_in_order, merge_edges
from molkin.operators.ranking import argmax
from molkin.operators.skew import (
    explode_slices,
    broadcast_or_salted_join,
    join_source_and_target,
    assign_slice,
    salted_join,
    slice_count,
)
from molkin.operators.staging import stage, stage_measured

_STEPS_PER_STAGE = 5
_PRUNE_ROUNDS_PER_SPLIT = 3
_POOL = -1


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node in the undirected edges ``a, b``.

    The component id is an arbitrary member of the component. Each task finds the components of its own
    edges. Nodes seen by multiple tasks link their local roots, and those links form the smaller graph for
    the next iteration. A high-degree node contributes at most one row per task to that graph.
    """
    levels = []
    while True:
        forest = stage_measured(
            edges.select("a", "b").mapInArrow(merge_edges, "node string, root string")
        )
        if levels and not forest.n_rows:
            break
        min_hash_root = F.min(F.struct(F.xxhash64("root"), "root"))["root"]
        levels.append(forest.rows.groupBy("node").agg(min_hash_root.alias("component")))
        root_links = forest.rows.join(levels[-1], "node").filter("root != component")
        edges = root_links.selectExpr("root as a", "component as b").hint(
            "rebalance", "b"
        )

    components = levels.pop()
    for level in reversed(levels):
        component_mapping = components.selectExpr(
            "node as component", "component as merged"
        )
        joined_df = salted_join(level, component_mapping, "component", "left")
        components = stage(
            joined_df.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        )
    return components


def label_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``cluster_id`` (the smallest node id in the connected component) and ``cluster_size`` to each ``node``."""
    joined_df = nodes.join(connected_components(edges), "node", "left")
    labeled_nodes = stage(
        joined_df.withColumn("component", F.coalesce("component", "node"))
    )
    clusters = labeled_nodes.groupBy("component").agg(
        F.min("node").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return salted_join(labeled_nodes, clusters, "component").drop("component")


def assign_greedy_centres(edges: DataFrame) -> DataFrame:
    """Cluster nodes greedily and return ``node, centre`` for every node that is not itself a centre.

    Nodes are visited by descending priority, then by id. Each unassigned node becomes the centre for its
    unassigned neighbours. Edges run from the earlier node ``a`` to the later node ``b`` and carry the
    ``priority`` of ``a``.
    """
    staged_edges = stage_measured(edges.select("a", "b", "priority"))
    centre_edges = salted_join(
        staged_edges.rows, _find_covered_nodes(staged_edges).toDF("a"), "a", "left_anti"
    )
    return centre_edges.groupBy(F.col("b").alias("node")).agg(
        argmax("a", "priority").alias("centre")
    )


def _find_covered_nodes(remaining_edges: Written) -> DataFrame:
    """Return the nodes that are not cluster centres.

    Components that fit in one task are solved locally. Larger components are pruned by removing nodes
    that precede all their neighbours, along with those neighbours, until they split into smaller ones.
    """
    spark = remaining_edges.rows.sparkSession
    max_task_edges = limits.KEY_ROWS.of(spark)
    covered_dfs = [remaining_edges.rows.selectExpr("b as node").limit(0)]
    while remaining_edges.n_rows:
        components = connected_components(remaining_edges.rows).withColumnRenamed(
            "node", "a"
        )
        labeled_edges = stage(salted_join(remaining_edges.rows, components, "a"))
        large_components = stage_measured(
            labeled_edges.groupBy("component")
            .count()
            .filter(F.col("count") > max_task_edges)
        )
        small_component_edges = broadcast_or_salted_join(
            labeled_edges, large_components, "component", "left_anti"
        )
        n_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(remaining_edges.n_rows / max_task_edges),
        )
        buckets = small_component_edges.withColumn(
            "_pool", assign_slice("component", F.lit(n_buckets))
        ).groupBy("_pool")
        covered_dfs.append(stage(buckets.applyInArrow(covered_in_order, "node string")))
        if not large_components.n_rows:
            break
        remaining_edges = stage_measured(
            broadcast_or_salted_join(
                labeled_edges, large_components, "component", "left_semi"
            ).drop("component")
        )
        for _ in range(_PRUNE_ROUNDS_PER_SPLIT):
            if remaining_edges.n_rows:
                covered_nodes, remaining_edges = _prune_local_minima(
                    remaining_edges.rows
                )
                covered_dfs.append(covered_nodes)
    return reduce(DataFrame.union, covered_dfs)


def _prune_local_minima(edges: DataFrame) -> tuple[DataFrame, Written]:
    """Return the neighbours of nodes with no incoming edge, and the edges not incident to those neighbours."""
    centre_edges = salted_join(
        edges, edges.selectExpr("b as a").distinct(), "a", "left_anti"
    )
    covered_nodes = stage(centre_edges.selectExpr("b as node").distinct())
    uncovered_source_edges = salted_join(
        edges, covered_nodes.toDF("a"), "a", "left_anti"
    )
    return covered_nodes, stage_measured(
        salted_join(uncovered_source_edges, covered_nodes.toDF("b"), "b", "left_anti")
    )


@contextmanager
def _edge_joiner(edges: DataFrame) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Yield a function that joins nodes to their outgoing ``node, target`` edges, optimized for repeated calls.

    Edges of high-degree nodes (hubs) are salted. The edges are cached partitioned and sorted by join key,
    so each call shuffles only the nodes. Lost cache partitions are recomputed from the staged files.
    """
    staged_edges = stage_measured(edges)
    # At most 100,000 nodes can each have more than 1/100,000 of the edges, so the hub table is safe to broadcast.
    edges_per_slice = max(
        limits.KEY_ROWS.of(edges.sparkSession), staged_edges.n_rows // 100_000
    )
    if staged_edges.n_rows <= edges_per_slice:
        yield lambda nodes, how: nodes.join(staged_edges.rows, "node", how)
        return

    slice_counts = staged_edges.rows.groupBy("node").agg(
        slice_count(F.count("*"), edges_per_slice).alias("_n_slices")
    )
    hubs = stage_measured(slice_counts.filter("_n_slices > 1"))
    n_slices = F.coalesce("_n_slices", F.lit(1))
    join_keys = ["node", "_slice"] if hubs.n_rows else ["node"]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        if not hubs.n_rows:
            return df
        return (
            df.join(F.broadcast(hubs.rows), "node", "left")
            .withColumn("_slice", salt)
            .drop("_n_slices")
        )

    cached_edges = (
        add_salt(staged_edges.rows, assign_slice("target", n_slices))
        .repartition(*join_keys)
        .sortWithinPartitions(*join_keys)
        .persist()
    )
    try:
        yield lambda nodes, how: add_salt(nodes, explode_slices(n_slices)).join(
            cached_edges.hint("merge"), join_keys, how
        )
    finally:
        cached_edges.unpersist()


def shortest_hops(start_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return ``node, hops, start_id`` for every node reachable from ``start_nodes`` along ``node, target`` edges.

    ``start_id`` is the nearest start node, with ties broken by smallest id. The breadth-first search
    expands its frontier several hops at a time before filtering out visited nodes.
    """
    frontier = stage(
        start_nodes.select("node")
        .distinct()
        .selectExpr("node", "0 as hops", "node as start_id")
    )
    visited, depth = frontier, 0
    with _edge_joiner(edges.select("node", "target").distinct()) as join_edges:
        while True:
            for _ in range(_STEPS_PER_STAGE):
                frontier, depth = (
                    _expand_frontier(join_edges(frontier, "left"), depth),
                    depth + 1,
                )
            new_nodes = stage_measured(
                frontier.join(visited, "node", "left_anti"), farthest=F.max("hops")
            )
            visited = visited.union(new_nodes.rows)
            if new_nodes.measures["farthest"] != depth:
                return visited
            frontier = new_nodes.rows.filter(F.col("hops") == depth)
            if depth % _STEPS_PER_STAGE**2 == 0:
                visited = stage(visited)


def _expand_frontier(nodes_with_edges: DataFrame, depth: int) -> DataFrame:
    """Return the input nodes plus the targets of those at ``depth``, keeping the minimum ``(hops, start_id)`` per node."""
    current_node = F.struct("node", "hops", "start_id")
    next_node = F.struct(
        F.col("target").alias("node"), (F.col("hops") + 1).alias("hops"), "start_id"
    )
    return (
        nodes_with_edges.select(
            F.inline(F.array(current_node, F.when(F.col("hops") == depth, next_node)))
        )
        .filter("node is not null")
        .groupBy("node")
        .agg(F.min(F.struct("hops", "start_id")).alias("best"))
        .select("node", "best.*")
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank as ``molecule_id, value`` over distinct ``source_id, target_id, weight`` edges.

    Runs a fixed number of ``iterations``. The rank of dangling nodes (those with no outgoing edges) is
    redistributed uniformly through a virtual node, ``_POOL``. It has an edge to every node, and every edge
    into a dangling node also leads to it. Each iteration therefore needs only one join and one sum, with
    no global aggregation in between.
    """
    edges = stage(edges)
    endpoints = edges.selectExpr(
        "stack(2, source_id, weight, target_id, null) as (molecule_id, weight)"
    )
    out_weights = endpoints.groupBy("molecule_id").agg(
        F.sum("weight").alias("out_weight")
    )
    nodes = stage_measured(
        out_weights.withColumn("node", F.monotonically_increasing_id()),
        n_dead_ends=F.expr("count_if(out_weight is null)"),
    )
    initial_rank = 1 / max(nodes.n_rows, 1)

    virtual_node_rows = [(_POOL, nodes.measures["n_dead_ends"] * initial_rank)]
    ranks = nodes.rows.select("node", F.lit(initial_rank).alias("value"))
    ranks = ranks.union(
        create_local_df(
            edges.sparkSession, virtual_node_rows, "node bigint, value double"
        )
    )
    with _edge_joiner(
        _build_transition_edges(
            join_source_and_target(edges, nodes.rows), ranks, damping
        )
    ) as join_edges:
        for iterations_left in reversed(range(iterations)):
            contributions = join_edges(ranks, "inner").selectExpr(
                "target as node", "base + factor * value as value"
            )
            ranks = contributions.groupBy("node").agg(F.sum("value").alias("value"))
            if iterations_left % _STEPS_PER_STAGE == 0:
                ranks = stage(ranks)
    return nodes.rows.join(ranks, "node").select("molecule_id", "value")


def _build_transition_edges(
    edges: DataFrame, initial_ranks: DataFrame, damping: float
) -> DataFrame:
    """Build the transition edges. In each iteration, ``node`` contributes ``base + factor * rank`` to ``target``."""
    targets = F.array_compact(
        F.array("target_node", F.when(F.col("target_out_weight").isNull(), _POOL))
    )
    edge_transitions = edges.select(
        "source_node",
        F.explode(targets),
        F.expr("weight / source_out_weight") * damping,
        F.lit(0.0),
    )
    virtual_node_transitions = initial_ranks.select(
        F.lit(_POOL), "node", F.col("value") * damping, F.col("value") * (1 - damping)
    )
    return edge_transitions.union(virtual_node_transitions).toDF(
        "node", "target", "factor", "base"
    )
