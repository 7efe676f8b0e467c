"""Generate similarity candidates from an inverted index of document signatures, without enumerating pairs.

Documents that match in a signature's posting list join a candidate group (the ``circle`` column) keyed by their
minimum id. Similar documents share many posting lists but few groups, and every potentially similar pair
shares at least one group.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin.llm.broadcasts import broadcast_object, get_most_frequent_keys
from molkin.llm.columns import text_slices
from molkin.llm.hashing import mix64
from molkin.llm.partition_signatures import (
    MATCHING_ROLES,
    PROBE_ROLES,
    FrequentSignatures,
    build_index_entries,
    compute_index_signatures,
    build_shingle_sets,
)
from molkin.llm.words import group_into_lists
from molkin.operators.staging import stage

_SHINGLES_PER_SHARD = 1_000_000
_ENTRIES_PER_PACKET = 500_000

# Marks entries of long posting lists. These are sharded by document so that no task receives an entire list.
_LONG_LIST_FLAG = 16

_SYMMETRIC_ROLE_PAIRS = [*MATCHING_ROLES, *(pair[::-1] for pair in MATCHING_ROLES)]


def text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def profile_shingle_sets(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Compute ``doc_id, digest, n_shingles`` per row and ``signature, n`` for repeated index signatures in one pass.

    Repeats are counted per batch, so only posting lists that are short relative to the corpus can be missed.
    """

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, signatures = [], []
            for row_slice in text_slices(batch["text"]):
                shingle_sets = build_shingle_sets(batch["text"][row_slice], width)
                sizes.append(shingle_sets.sizes)
                signatures.append(compute_index_signatures(shingle_sets, percent))
            signatures = np.sort(np.concatenate(signatures))
            repeated, n_duplicates = np.unique(
                signatures[1:][signatures[1:] == signatures[:-1]], return_counts=True
            )
            doc_stats = pa.table(batch.drop_columns("text")).append_column(
                "n_shingles", [np.concatenate(sizes)]
            )
            signature_counts = pa.table({"signature": repeated, "n": n_duplicates + 1})
            yield from pa.concat_tables(
                [doc_stats, signature_counts], promote_options="default"
            ).to_batches()

    hashed_texts = texts.select("doc_id", text_digest().alias("digest"), "text")
    return hashed_texts.mapInArrow(
        profile_batches,
        "doc_id bigint, digest binary, n_shingles bigint, signature bigint, n bigint",
    )


def find_candidate_groups(
    texts: DataFrame,
    signature_counts: DataFrame,
    n_shingles: int,
    width: int,
    percent: int,
    max_long_lists: int,
) -> DataFrame:
    """Return candidate group memberships as ``circle, doc_id, seeks, n_lists``.

    ``seeks`` is true if the document is a probe in that group; ``n_lists`` counts the posting lists that put it there.
    """
    spark = texts.sparkSession
    top_signatures = (
        get_most_frequent_keys(signature_counts, "signature", max_long_lists)
        .toArrow()
        .sort_by("signature")
    )
    long_lists = broadcast_object(
        spark,
        FrequentSignatures(
            top_signatures["signature"].to_numpy(), top_signatures["n"].to_numpy()
        ),
    )

    n_shards = max(
        4 * spark.sparkContext.defaultParallelism, n_shingles // _SHINGLES_PER_SHARD
    )
    packets = texts.mapInArrow(
        partial(
            _pack_index_entries,
            width=width,
            percent=percent,
            long_lists=long_lists,
            n_shards=n_shards,
        ),
        "shard bigint, signature array<bigint>, doc_id array<bigint>, roles array<tinyint>",
    )
    schema_ddl = "circle bigint, doc_id bigint, seeks boolean, n_lists bigint, signature bigint, roles tinyint"
    shard_results = stage(
        packets.groupBy("shard").applyInArrow(_match_short_lists, schema_ddl)
    )
    short_list_members = shard_results.filter("circle is not null").drop(
        "signature", "roles"
    )
    long_list_members = _match_long_lists(
        shard_results.filter("circle is null").select("signature", "doc_id", "roles")
    )
    members = short_list_members.unionByName(long_list_members).groupBy(
        "circle", "doc_id"
    )
    return members.agg(F.max("seeks").alias("seeks"), F.sum("n_lists").alias("n_lists"))


def _pack_index_entries(
    batches: Iterator[pa.RecordBatch],
    width: int,
    percent: int,
    long_lists: Broadcast,
    n_shards: int,
) -> Iterator[pa.RecordBatch]:
    """Pack index entries into per-shard arrays, which are much cheaper to shuffle than one row per entry."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        for row_slice in text_slices(batch["text"]):
            row_idx, signature, roles, is_long = build_index_entries(
                build_shingle_sets(batch["text"][row_slice], width),
                percent,
                long_lists.value,
            )
            doc_id = batch["doc_id"][row_slice].to_numpy()[row_idx]
            shard = (mix64(np.where(is_long, doc_id, signature)) % n_shards).astype(
                np.min_scalar_type(n_shards)
            )
            roles[is_long] |= _LONG_LIST_FLAG
            pending.append(
                pa.record_batch(
                    {
                        "shard": shard,
                        "signature": signature,
                        "doc_id": doc_id,
                        "roles": roles,
                    }
                )
            )
            if sum(map(len, pending)) >= _ENTRIES_PER_PACKET:
                yield _group_by_shard(pa.concat_batches(pending))
                pending = []
    if pending:
        yield _group_by_shard(pa.concat_batches(pending))


def _group_by_shard(entries: pa.RecordBatch) -> pa.RecordBatch:
    entries = entries.take(np.argsort(entries["shard"].to_numpy(), kind="stable"))
    shards, sizes = np.unique(entries["shard"].to_numpy(), return_counts=True)
    shard_idx = np.repeat(np.arange(len(shards)), sizes)
    list_cols = {
        name: group_into_lists(shard_idx, entries[name], len(shards))
        for name in entries.column_names[1:]
    }
    return pa.record_batch({"shard": shards.astype(np.int64), **list_cols})


def _match_short_lists(packets: pa.Table) -> pa.Table:
    """Return group memberships from a shard's short posting lists, followed by its long-list entries unchanged."""
    entries = pa.table(
        {
            name: packets[name].combine_chunks().flatten()
            for name in ("signature", "doc_id", "roles")
        }
    )
    is_long = entries["roles"].to_numpy() >= _LONG_LIST_FLAG
    signature, doc_id, roles = (
        column.to_numpy() for column in entries.filter(~is_long).columns
    )
    list_keys, list_idx = np.unique(signature, return_inverse=True)

    matched_roles = np.zeros_like(roles)
    for role, other_role in _SYMMETRIC_ROLE_PAIRS:
        has_other_role = roles & other_role > 0
        matched_roles |= (roles & role) * (
            np.bincount(list_idx[has_other_role], minlength=len(list_keys))[list_idx]
            > has_other_role
        )
    list_idx = list_idx[matched_roles > 0]
    doc_id = doc_id[matched_roles > 0]
    matched_roles = matched_roles[matched_roles > 0]

    min_doc_ids = np.full(len(list_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, list_idx, doc_id)
    matches = pa.table(
        {
            "circle": min_doc_ids[list_idx],
            "doc_id": doc_id,
            "seeks": matched_roles & PROBE_ROLES > 0,
        }
    )
    grouped = matches.group_by(["circle", "doc_id"], use_threads=False)
    members = grouped.aggregate([("seeks", "any"), ([], "count_all")])
    members = members.rename_columns({"seeks_any": "seeks", "count_all": "n_lists"})
    return pa.concat_tables(
        [members, entries.filter(is_long)], promote_options="default"
    )


def _match_long_lists(entries: DataFrame) -> DataFrame:
    """Return group memberships from long posting lists.

    Each list is aggregated to one row. There are few long lists, so those rows are broadcast.
    """

    def has_role(name: str, role: int) -> Column:
        return F.col(name).bitwiseAND(role) > 0

    def matches_any(role_pairs: list[tuple[int, int]]) -> Column:
        return F.greatest(
            *(
                has_role("roles", role) & has_role("all_roles", other_role)
                for role, other_role in role_pairs
            )
        )

    list_stats = entries.groupBy("signature").agg(
        F.bit_or("roles").alias("all_roles"), F.min("doc_id").alias("circle")
    )
    matches = entries.join(
        F.broadcast(list_stats.filter(has_role("all_roles", PROBE_ROLES))), "signature"
    ).filter(matches_any(_SYMMETRIC_ROLE_PAIRS))
    return matches.select(
        "circle",
        "doc_id",
        matches_any(MATCHING_ROLES).alias("seeks"),
        F.lit(1).alias("n_lists"),
    )
