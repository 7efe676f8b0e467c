"""Verify each candidate group (``circle``) with exact Jaccard similarity, in tiles of bounded size.

A tile compares the actual shingles of its documents and returns only a spanning forest of their links. A
small group fits in one tile. A large group is first compared with a few representative members, its *anchors*.
This usually connects most of it into a *core*, whose internal pairs cannot change any component. Every other
pair that includes a probe document is then compared, so no connection is missed, and a group of
near-duplicates takes linear work regardless of its size.

Counting links cannot skip core pairs: every pair that includes a probe document is compared, and each tile
sums its links per text. A pair that is a candidate in several groups counts only in the one with the lowest id.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molkin.llm.jaccard_candidates import text_digest
from molkin.llm.screened_join import bloom_filtered_join
from molkin.llm.words import WHITE_SPACE, split_words, build_shingles
from molkin.operators.graph import connected_components
from molkin.operators.ranking import top_n_per_group
from molkin.operators.skew import (
    explode_slices,
    broadcast_or_salted_join,
    assign_slice,
    slice_count,
)
from molkin.operators.staging import stage, stage_measured

_DOCUMENTS_PER_CHUNK = 512
_ANCHORS = 8
_SHINGLES_PER_PRODUCT = 2_048
_SEEKING, _CORE, _OFFERING = range(3)


def find_spanning_links(
    members: DataFrame, texts: DataFrame, width: int, percent: int, chunk_shingles: int
) -> DataFrame:
    """Return verified links ``a, b`` that form the same components as all links within the candidate groups.

    ``members`` has ``circle, doc_id, seeks, n_lists, n_shingles``. A tile holds up to two chunks, each of
    about ``chunk_shingles`` shingles or 512 documents.
    """
    members, texts, n_large_groups = _prepare_candidate_groups(
        members, texts, chunk_shingles
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _build_spanning_forest(tile, width, percent)

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        grouped = tiles.join(texts, "doc_id").groupBy("circle", "low", "high")
        return grouped.applyInArrow(verify_tile, "a bigint, b bigint")

    if not n_large_groups:
        return verify_tiles(_tiles(members, F.lit(0), F.lit(0)))
    anchor_links = stage(
        verify_tiles(_build_anchor_tiles(members.where("n_chunks > 1")))
    )
    return anchor_links.union(
        verify_tiles(
            _build_remaining_tiles(
                members, find_link_components(anchor_links), chunk_shingles
            )
        )
    )


def find_and_count_links(
    members: DataFrame,
    texts: DataFrame,
    canonical_docs: DataFrame,
    width: int,
    percent: int,
    chunk_shingles: int,
) -> tuple[DataFrame, DataFrame]:
    """Return links as in `find_spanning_links`, and partial counts ``digest, n_links`` of links to other texts.

    ``canonical_docs`` has ``doc_id, digest, n``: the representative document and row count of each distinct text.
    """
    members, texts, _ = _prepare_candidate_groups(members, texts, chunk_shingles)
    tiles = _build_candidate_tiles(
        members.withColumn("kind", _non_core_kind()), chunk_shingles
    )
    memberships = members.groupBy("doc_id").agg(
        F.collect_list(F.struct("circle", "seeks")).alias("memberships")
    )
    texts = (
        texts.join(canonical_docs, "doc_id")
        .where(F.col("digest") == text_digest())
        .join(memberships, "doc_id")
    )

    def count_tile(tile: pa.Table) -> pa.Table:
        return _count_tile_links(tile, width, percent)

    grouped = tiles.join(texts, "doc_id").groupBy("circle", "low", "high")
    tile_results = stage(
        grouped.applyInArrow(
            count_tile, "a bigint, b bigint, digest binary, n_links bigint"
        )
    )
    return tile_results.where("a != b").select("a", "b").distinct(), tile_results.where(
        "n_links > 0"
    ).select("digest", "n_links")


def find_link_components(links: DataFrame) -> DataFrame:
    """Return ``doc_id, component`` for the documents in links ``a, b``. Each label is an arbitrary member's id."""
    components = connected_components(
        links.selectExpr("string(a) as a", "string(b) as b")
    )
    return components.selectExpr(
        "bigint(node) as doc_id", "bigint(component) as component"
    )


def _prepare_candidate_groups(
    members: DataFrame, texts: DataFrame, chunk_shingles: int
) -> tuple[DataFrame, DataFrame, int]:
    """Return the merged groups' members with ``weight`` and ``n_chunks``, their texts, and the large-group count."""
    weight = F.greatest("n_shingles", F.lit(chunk_shingles // _DOCUMENTS_PER_CHUNK))
    members = stage(
        _merge_candidate_groups(stage(members)).withColumn(
            "weight", F.least(weight, F.lit(chunk_shingles))
        )
    )
    groups = members.groupBy("circle").agg(
        slice_count(F.sum("weight"), chunk_shingles).alias("n_chunks")
    )
    groups = stage_measured(groups, n_large=F.count_if(F.col("n_chunks") > 1))
    texts = stage(
        bloom_filtered_join(
            texts,
            stage_measured(members.select("doc_id").distinct()),
            "doc_id",
            "left_semi",
        )
    )
    return (
        broadcast_or_salted_join(members, groups, "circle"),
        texts,
        groups.measures["n_large"],
    )


def _merge_candidate_groups(members: DataFrame) -> DataFrame:
    """Drop singleton groups, and merge each group into the larger one in which most of its members are probes.

    A large cluster of similar documents produces dozens of nearly identical groups. Merging them
    shuffles its texts once instead of once per group.
    """
    group_sizes = stage_measured(
        members.groupBy("circle").agg(F.count("*").alias("size")).where("size > 1")
    )
    largest_probed_group = F.max(
        F.when(F.col("seeks"), F.struct("size", "circle"))
    ).over(Window.partitionBy("doc_id"))
    members = stage(
        broadcast_or_salted_join(members, group_sizes, "circle").withColumn(
            "host", largest_probed_group["circle"]
        )
    )
    merge_targets = (
        members.groupBy("circle", "size", "host")
        .count()
        .where("2 * count > size and host != circle")
    )
    joined = broadcast_or_salted_join(
        members.drop("host"),
        stage_measured(merge_targets.select("circle", "host")),
        "circle",
        "left",
    )
    return joined.groupBy(
        F.coalesce("host", "circle").alias("circle"), "doc_id", "n_shingles"
    ).agg(F.max("seeks").alias("seeks"), F.sum("n_lists").alias("n_lists"))


def _tiles(members: DataFrame, own: Column, other: Column) -> DataFrame:
    assignments = members.select(
        "circle", "doc_id", own.alias("own"), other.alias("other")
    )
    return assignments.selectExpr(
        "circle",
        "least(own, other) as low",
        "greatest(own, other) as high",
        "own",
        "doc_id",
    )


def _build_anchor_tiles(members: DataFrame) -> DataFrame:
    """Assign each document to its group with the highest ``n_lists``, and replicate anchors to all group chunks."""
    primary_memberships = top_n_per_group(
        members, ["doc_id"], [F.desc("n_lists"), F.asc("circle")], 1
    )
    anchors = top_n_per_group(
        members, ["circle"], [F.desc("n_lists"), F.asc("doc_id")], _ANCHORS
    )
    own_chunk = assign_slice("doc_id", F.col("n_chunks"))
    all_chunks = explode_slices(F.col("n_chunks"))
    return _tiles(primary_memberships, own_chunk, F.lit(0)).union(
        _tiles(anchors, all_chunks, F.lit(0))
    )


def _build_remaining_tiles(
    members: DataFrame, components: DataFrame, chunk_shingles: int
) -> DataFrame:
    """Build tiles for groups that are not yet connected. A group's core is its highest-weight component so far."""
    members = stage(members.join(components, "doc_id", "left"))
    weights = (
        members.where("component is not null")
        .groupBy("circle", "component")
        .agg(F.sum("weight").alias("sum"))
    )
    cores = stage_measured(
        weights.groupBy("circle").agg(F.max_by("component", "sum").alias("core"))
    )
    kind = F.when(F.col("component") == F.col("core"), _CORE).otherwise(
        _non_core_kind()
    )
    return _build_candidate_tiles(
        broadcast_or_salted_join(members, cores, "circle", "left").withColumn(
            "kind", kind
        ),
        chunk_shingles,
    )


def _non_core_kind() -> Column:
    return F.when(F.col("seeks"), _SEEKING).otherwise(_OFFERING)


def _build_candidate_tiles(members: DataFrame, chunk_shingles: int) -> DataFrame:
    """Build tiles covering all pairs in each group, except where ``kind`` marks both as core or both as index-only."""
    kind_weights = (
        F.sum(F.when(F.col("kind") == kind, F.col("weight")).otherwise(0))
        for kind in (_SEEKING, _CORE, _OFFERING)
    )
    chunk_counts = F.array(
        *(F.ceil(total / chunk_shingles).cast("int") for total in kind_weights)
    ).alias("sizes")
    pending_groups = (
        members.groupBy("circle")
        .agg(chunk_counts)
        .where(F.col("sizes")[_SEEKING] + F.col("sizes")[_OFFERING] > 0)
    )
    members = broadcast_or_salted_join(
        members, stage_measured(pending_groups), "circle"
    )
    return _tiles(members.where("n_chunks = 1"), F.lit(0), F.lit(0)).union(
        _build_chunk_pairs(members.where("n_chunks > 1"))
    )


def _build_chunk_pairs(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of chunks in a group, except where both are core or both are index-only.

    ``sizes`` holds the number of chunks of each kind, and chunks are numbered consecutively across kinds.
    """
    members = members.selectExpr(
        "circle",
        "doc_id",
        "sizes[kind] as n_own",
        "array(0, sizes[0], sizes[0] + sizes[1])[kind] as first_own",
        f"if(kind = {_SEEKING}, 0, sizes[kind]) as n_skipped",
        "sizes[0] + sizes[1] + sizes[2] - n_skipped as n_partners",
    )
    paired = members.where("n_partners > 0").withColumn(
        "partner", explode_slices(F.col("n_partners"))
    )
    own_chunk = F.col("first_own") + assign_slice("doc_id", F.col("n_own"))
    return _tiles(
        paired, own_chunk, F.expr("partner + if(partner < first_own, 0, n_skipped)")
    )


def _build_spanning_forest(tile: pa.Table, width: int, percent: int) -> pa.Table:
    doc_ids = tile["doc_id"].to_numpy()
    roots = _find_component_roots(_build_adjacency_matrix(tile, width, percent))
    return pa.table({"a": doc_ids, "b": doc_ids[roots]}).filter(
        doc_ids != doc_ids[roots]
    )


def _count_tile_links(tile: pa.Table, width: int, percent: int) -> pa.Table:
    """Return each linked text's spanning forest edge and its partial link count for this tile."""
    tile = tile.filter(~pd.Index(tile["digest"].to_numpy()).duplicated())
    adjacency = _build_adjacency_matrix(tile, width, percent)
    np.fill_diagonal(adjacency, False)
    doc_ids = tile["doc_id"].to_numpy()
    n_links = (adjacency & _owned_pairs_mask(tile)) @ tile["n"].to_numpy()
    partial_counts = pa.table(
        {
            "a": doc_ids,
            "b": doc_ids[_find_component_roots(adjacency)],
            "digest": tile["digest"],
            "n_links": n_links,
        }
    )
    return partial_counts.filter(adjacency.any(axis=1))


def _owned_pairs_mask(tile: pa.Table) -> np.ndarray:
    """Return a mask of this tile's pairs, excluding those that share a lower-id group in which either is a probe."""
    memberships = tile["memberships"].combine_chunks()
    row_idx = np.array(memberships.value_parent_indices())
    group_ids, is_probe = map(np.array, memberships.flatten().flatten())
    current_group, low, high = (
        tile[name][0].as_py() for name in ("circle", "low", "high")
    )

    def count_shared_groups(mask: np.ndarray) -> np.ndarray:
        return _count_shared_keys(group_ids[mask], row_idx[mask], len(tile))

    is_current_probe = is_probe[group_ids == current_group]
    chunk_ids = tile["own"].to_numpy()
    in_earlier_group = count_shared_groups(
        group_ids < current_group
    ) > count_shared_groups((group_ids < current_group) & ~is_probe)
    return (
        (is_current_probe[:, None] | is_current_probe)
        & ((chunk_ids[:, None] != chunk_ids) | (low == high))
        & ~in_earlier_group
    )


def _build_adjacency_matrix(tile: pa.Table, width: int, percent: int) -> np.ndarray:
    overlap = _intersection_sizes(tile["text"].combine_chunks(), width)
    sizes = overlap.diagonal()
    return (overlap > 0) & (
        (100 + percent) * overlap >= percent * (sizes[:, None] + sizes)
    )


def _find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    roots = np.full(len(adjacency), -1)
    for start in range(len(adjacency)):
        frontier = [start] if roots[start] < 0 else []
        while len(frontier):
            roots[frontier] = start
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (roots < 0))
    return roots


def _intersection_sizes(texts: pa.Array, width: int) -> np.ndarray:
    """Count the shingles shared by each pair of texts. Shingles are compared by their words, not by hashes."""
    shingles = build_shingles(
        split_words(texts, WHITE_SPACE, lower=True), width, pad_short=True
    )
    return _count_shared_keys(shingles.keys(), shingles.owner, len(texts))


def _count_shared_keys(
    keys: np.ndarray, row_idx: np.ndarray, n_texts: int
) -> np.ndarray:
    """Count the distinct keys shared by each pair of texts."""
    key_idx, text_idx = np.divmod(
        np.sort(pd.unique(pd.factorize(keys)[0] * n_texts + row_idx)), n_texts
    )
    sizes = np.bincount(text_idx, minlength=n_texts)

    is_shared = np.bincount(key_idx) > 1
    column_idx = (np.cumsum(is_shared) - 1)[key_idx[is_shared[key_idx]]]
    text_idx = text_idx[is_shared[key_idx]]
    overlap = np.zeros((n_texts, n_texts), np.int64)
    n_columns = is_shared.sum()
    for offset in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        block = slice(
            *np.searchsorted(column_idx, [offset, offset + _SHINGLES_PER_PRODUCT])
        )
        incidence = np.zeros(
            (n_texts, min(_SHINGLES_PER_PRODUCT, n_columns - offset)), np.float32
        )
        incidence[text_idx[block], column_idx[block] - offset] = 1
        overlap += (incidence @ incidence.T).astype(np.int32)
    np.fill_diagonal(overlap, sizes)
    return overlap
