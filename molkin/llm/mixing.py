"""Sample sources by target weight, with exact word counts, into evenly mixed shards.

Each source's documents are concatenated in a seeded order into a word stream, which is split into blocks.
The mix takes full passes over that stream, then a random sample of one more. `splitting_tree` assigns
blocks to shards using counts alone; only `build_mixed_texts` shuffles any text.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from molkin.llm.columns import text_or_empty, text_slices
from molkin.llm.splitting_tree import permuted_index, split_quotas
from molkin.llm.words import WHITE_SPACE, split_words, to_utf8_buffer
from molkin.operators.ranking import rank_large_groups
from molkin.operators.skew import broadcast_or_salted_join
from molkin.operators.staging import stage, stage_measured

# Number of hash buckets (sections) per source, so that no single task sums over an entire source.
_SECTIONS = 4_096


class MixPlan(NamedTuple):
    """The sampling plan for a mix.

    ``documents`` has ``doc_id, source, size, source_size, target, taken`` for every input row, with counts in words.
    ``pieces`` has one row per contiguous span of a document's words within one block of one shard.
    """

    documents: DataFrame
    pieces: DataFrame


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning weights round-robin to the sources in code point order, nulls last."""
    numbered = _with_source_number(
        documents.select("source").distinct(), F.asc_nulls_last("source")
    )
    return numbered.select(
        "source", F.lit(list(cycle))[F.col("source_no") % len(cycle)].alias("weight")
    )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_passes: int = 1,
    block_words: int = 2_048,
    shard_blocks: int = 512,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the corpus word count, allocated to sources by ``source, weight``.

    Each target is capped at ``max_passes`` times the source size. Any excess is redistributed to the other
    sources by weight, and is dropped only if all are capped. Each source contributes its target, rounded to
    whole words, and no document is sampled more than ``max_passes`` times. The plan is deterministic for
    the same rows and ``seed``, regardless of row order or partitioning.

    Words are split on ASCII whitespace; null text has no words and is never sampled. A null source is treated
    like any other. Sources without a positive weight contribute nothing, and multiple weights for a source are
    summed. Duplicate rows and rows without an ID count as separate documents. Empty input gives an empty mix.
    """
    size = (
        F.regexp_count(text_or_empty(), F.lit(r"[^\x20\x09-\x0D]+"))
        .cast("bigint")
        .alias("size")
    )
    doc_sizes = documents.select(
        _document_key().alias("document"), F.struct("source").alias("group"), size
    )
    doc_sizes = stage(
        doc_sizes.withColumn(
            "section", F.pmod(F.xxhash64("document", F.lit(seed)), _SECTIONS)
        )
    )
    sections = stage(
        doc_sizes.groupBy("group", "section").agg(F.sum("size").alias("size"))
    )

    sources = _with_targets(_join_source_weights(sections, weights), share, max_passes)
    sources = sources.withColumn("n_draws", _block_quota(block_words))
    sources = stage_measured(sources, n_draws=F.zeroifnull(F.sum("n_draws")))
    n_shards = max(1, -(-sources.measures["n_draws"] // shard_blocks))
    blocks = _sample_blocks(sources.rows, n_shards, block_words, seed)

    doc_offsets = stage(
        broadcast_or_salted_join(
            _with_offsets(doc_sizes, sections, seed), sources, "group"
        )
    )
    pieces = _compute_block_overlaps(doc_offsets, blocks, block_words)
    sampled_counts = pieces.groupBy("source_no", "offset", "size").agg(
        F.sum("n_words").alias("taken")
    )
    report = doc_offsets.filter("size > 0").join(
        sampled_counts, ["source_no", "offset", "size"], "left"
    )
    report = report.unionByName(
        doc_offsets.filter("size = 0"), allowMissingColumns=True
    ).fillna({"taken": 0})
    return MixPlan(
        report.select(
            "document.doc_id", "group.source", "size", "source_size", "target", "taken"
        ),
        pieces,
    )


def build_mixed_texts(documents: DataFrame, plan: MixPlan) -> DataFrame:
    """Build the mixed dataset: ``shard, position, block_offset, doc_id, source, first_word, n_words, text``.

    Each shard is contained in one partition, sorted by block ``position`` and then by offset within the block.
    Pieces keep their trailing whitespace, so concatenating a document's pieces reconstructs its text.
    """
    piece = F.struct(
        "shard",
        "position",
        "block_offset",
        "document.doc_id",
        "group.source",
        "first_word",
        "n_words",
    )
    doc_pieces = plan.pieces.groupBy("document", "source_no", "offset").agg(
        F.collect_list(piece).alias("pieces")
    )
    # Use a string join key: a struct key would be cast for the join, shuffling the texts again after deduplication.
    texts = documents.select(
        _document_key().cast("string").alias("key"), text_or_empty().alias("text")
    )
    doc_pieces = doc_pieces.select(
        F.col("document").cast("string").alias("key"), "pieces"
    )
    joined = doc_pieces.join(texts.dropDuplicates(["key"]), "key").select(
        "pieces", "text"
    )
    piece_texts = joined.mapInArrow(
        _extract_piece_texts, joined.select(F.inline("pieces"), "text").schema
    )
    return piece_texts.repartition("shard").sortWithinPartitions(
        "shard", "position", "block_offset"
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64(text_or_empty()).alias("text_hash"))


def _with_source_number(sources: DataFrame, order: Column) -> DataFrame:
    ranked = rank_large_groups(sources.withColumn("all", F.lit(0)), ["all"], [order])
    return ranked.select(*sources.columns, F.expr("rank - 1 as source_no"))


def _join_source_weights(sections: DataFrame, weights: DataFrame) -> DataFrame:
    sizes = sections.groupBy("group").agg(F.sum("size").alias("source_size"))
    weights = weights.filter("weight > 0").groupBy(F.struct("source").alias("group"))
    sources = sizes.join(
        weights.agg(F.sum("weight").cast("double").alias("weight")), "group", "left"
    )
    return _with_source_number(sources.fillna({"weight": 0.0}), F.asc("group"))


def _with_targets(sources: DataFrame, share: float, max_passes: int) -> DataFrame:
    """Add ``target`` and its rounded value ``n_taken``, redistributing excess until no more sources hit their cap."""
    capacity = max_passes * F.col("source_size")
    fair_share, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = capacity < fair_share
        sums = (
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        total, capped_words, uncapped_weight, n_capped = sources.agg(
            *map(F.zeroifnull, sums), F.count_if(is_capped)
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = F.least(capacity.cast("double"), fair_share)
            return sources.withColumns(
                {"target": target, "n_taken": F.round(target).cast("bigint")}
            )
        fair_share = (share * total - capped_words) * F.col("weight") / uncapped_weight
        prev_n_capped = n_capped


def _block_quota(block_words: int) -> Column:
    """Return a source's block quota: all its blocks for each full pass, plus enough to cover the remaining words."""
    n_passes = F.expr("n_taken div source_size")
    remainder = F.col("n_taken") % F.col("source_size")
    n_draws = n_passes * F.ceil(F.col("source_size") / block_words) + F.ceil(
        remainder / block_words
    )
    return F.when(F.col("source_size") > 0, n_draws).otherwise(0)


def _with_offsets(doc_sizes: DataFrame, sections: DataFrame, seed: int) -> DataFrame:
    """Add the ``offset`` of each document's first word in its source's stream."""

    def exclusive_prefix_sum(window: Window) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - F.col("size")

    section_offset = exclusive_prefix_sum(
        Window.partitionBy("group").orderBy("section")
    )
    starts = sections.select("group", "section", section_offset.alias("offset"))
    section_window = Window.partitionBy("group", "section").orderBy(
        F.xxhash64("document", F.lit(seed)), "document"
    )
    return doc_sizes.join(starts, ["group", "section"]).withColumn(
        "offset", F.col("offset") + exclusive_prefix_sum(section_window)
    )


def _sample_blocks(
    sources: DataFrame, n_shards: int, block_words: int, seed: int
) -> DataFrame:
    """Sample blocks as ``shard, position, source_no, block, length``. A partial final block comes last in each pass."""
    streams = stage_measured(sources.select("source_no", "source_size", "n_taken"))
    ranges = split_quotas(sources, n_shards, seed)
    draws = broadcast_or_salted_join(ranges, streams, "source_no").repartition("shard")
    draws = draws.withColumn(
        "draw", F.expr("explode(sequence(first_draw, first_draw + n_draws - 1))")
    ).selectExpr(
        "*",
        f"ceil(source_size / {block_words}) as n_blocks",
        "draw div n_blocks as pass",
        "draw % n_blocks as step",
        f"least({block_words}, n_taken - pass * source_size - step * {block_words}) as length",
    )
    n_full_blocks = F.expr(f"source_size div {block_words}")
    block = permuted_index(
        F.col("step"), n_full_blocks, F.xxhash64("source_no", "pass", F.lit(seed))
    ).alias("block")
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("source_no", "draw", F.lit(seed)), "source_no", "draw"
    )
    return draws.select(
        "shard",
        (F.row_number().over(shard_window) - 1).alias("position"),
        "source_no",
        block,
        "length",
    )


def _compute_block_overlaps(
    doc_offsets: DataFrame, blocks: DataFrame, block_words: int
) -> DataFrame:
    block_id = F.expr(
        f"explode(sequence(offset div {block_words}, (offset + size - 1) div {block_words}))"
    )
    spans = doc_offsets.filter("size > 0").select(
        "document", "group", "source_no", "offset", "size", block_id.alias("block")
    )
    overlaps = spans.join(blocks, ["source_no", "block"]).selectExpr(
        "*",
        f"greatest(offset - block * {block_words}, 0) as block_offset",
        f"greatest(block * {block_words} - offset, 0) as first_word",
        "least(size - first_word, length - block_offset) as n_words",
    )
    return overlaps.filter("n_words > 0")


def _extract_piece_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            texts = batch["text"][rows]
            piece_lists = batch["pieces"][rows]
            (data, offsets), words = to_utf8_buffer(texts), split_words(
                texts, WHITE_SPACE
            )
            pieces = pa.RecordBatch.from_struct_array(piece_lists.flatten())
            text_idx = np.repeat(
                np.arange(len(piece_lists)), piece_lists.value_lengths()
            )
            start_word = words.bounds[text_idx] + pieces["first_word"].to_numpy()
            end_word = start_word + pieces["n_words"].to_numpy()
            starts = np.where(
                start_word == words.bounds[text_idx],
                offsets[text_idx],
                words.starts[start_word],
            )
            ends = np.minimum(
                np.append(words.starts, len(data))[end_word], offsets[text_idx + 1]
            )
            yield pieces.append_column(
                "text", pa.array([data[a:b] for a, b in zip(starts, ends)], texts.type)
            )
