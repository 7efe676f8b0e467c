"""Detect benchmark passages in documents to keep evaluation data out of the training set."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin.llm.broadcasts import broadcast_object
from molkin.llm.columns import (
    Fields,
    apply_text_kernel,
    text_or_empty,
    unique_column_name,
    with_struct_fields,
)
from molkin.llm.words import (
    NOT_ALPHANUMERIC,
    TokenizedTexts,
    sizes_to_offsets,
    expand_ranges,
    group_into_lists,
    split_words,
    build_shingles,
)
from molkin.llm.wu_manber import WuManber
from molkin.operators.skew import assign_slice, salted_join
from molkin.operators.staging import stage

WINDOW_WORDS = 10
BLOCK_BYTES = 4 * 1024 * 1024


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    width: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``n_words``, ``hit_words``, ``item_ids`` and ``contaminated``, given benchmark rows ``item_id, text``.

    Words are split on non-alphanumeric ASCII characters, and only ASCII letters are lowercased.
    An item's windows are its n-grams of ``width`` words; a shorter, non-empty item is a single window.
    ``hit_words`` holds the zero-based positions of the words covered by any matching window, and
    ``item_ids`` the distinct items that those windows come from, both in ascending order.

    Null and empty texts have no words in either table. An item with a null id contributes to ``hit_words`` but
    not ``item_ids``, duplicate items count once, and an empty benchmark matches nothing. Each document row is
    searched independently and in full, including duplicates. Existing columns with the output names are replaced.

    The search itself does not shuffle documents. The benchmark is broadcast in blocks of at most
    ``block_bytes`` plus one item; each block after the first costs another pass over the documents.
    """
    spark = documents.sparkSession
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    first_block, *other_blocks = _split_benchmark(benchmark, block_bytes)
    join_key = unique_column_name(documents, "digest")
    digest = F.sha2(text_or_empty(), 256)

    other_hits = None
    for block in other_blocks:
        index = broadcast_object(spark, _BenchmarkIndex(block.toArrow(), width))
        hits = documents.select(
            digest.alias(join_key), F.inline(F.array(_search_index(index, id_type)))
        )
        hits = hits.filter("size(hit_words) > 0").drop("n_words")
        hits = hits if other_hits is None else hits.union(other_hits)
        other_hits = stage(
            hits.groupBy(join_key).agg(
                _union_lists("hit_words"), _union_lists("item_ids")
            )
        )
        index.destroy()

    index = broadcast_object(spark, _BenchmarkIndex(first_block.toArrow(), width))
    annotated = with_struct_fields(documents, _search_index(index, id_type))
    if other_hits is not None:
        annotated = _merge_hits(
            annotated.withColumn(join_key, digest),
            other_hits,
            join_key,
            documents.select(digest.alias(join_key)),
        )
    return annotated.withColumns(
        {"item_ids": F.sort_array("item_ids"), "contaminated": F.size("hit_words") > 0}
    )


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    items = benchmark.select("item_id", text_or_empty().alias("text")).distinct()
    n_blocks = 1
    while True:
        block_col = assign_slice(F.struct("item_id", "text"), F.lit(n_blocks))
        bytes_excluding_longest = F.expr(
            "sum(octet_length(text) + 1) - max(octet_length(text) + 1)"
        )
        block_sizes = dict(
            items.groupBy(block_col).agg(bytes_excluding_longest).collect()
        ) or {0: 0}
        if (max_size := max(block_sizes.values())) <= block_bytes:
            return [items.filter(block_col == block_id) for block_id in block_sizes]
        n_blocks = n_blocks * max_size // block_bytes + 1


def _search_index(index: Broadcast, id_type: str) -> Column:
    schema_ddl = f"n_words bigint, hit_words array<int>, item_ids array<{id_type}>"
    return apply_text_kernel(lambda texts: index.value.search(texts), schema_ddl)


def _union_lists(name: str) -> Column:
    """Aggregate an array column into its set union. Each text has at most two distinct arrays."""
    return F.array_distinct(F.flatten(F.collect_set(name))).alias(name)


def _merge_hits(
    annotated: DataFrame, hits: DataFrame, join_key: str, document_keys: DataFrame
) -> DataFrame:
    other_hits_col = unique_column_name(annotated, "more")
    hit_cols = ("hit_words", "item_ids")
    joined = salted_join(
        annotated,
        hits.select(join_key, F.struct(*hit_cols).alias(other_hits_col)),
        join_key,
        "left",
        sample_from=document_keys,
    )
    merged = {
        name: F.coalesce(
            F.sort_array(F.array_union(name, F.col(other_hits_col)[name])), name
        )
        for name in hit_cols
    }
    return joined.withColumns(merged).drop(join_key, other_hits_col)


class _WindowSet:
    """An index from the distinct windows of one length to the benchmark items that contain them."""

    def __init__(self, windows: np.ndarray, items: np.ndarray):
        distinct_windows, window_idx = np.unique(windows, axis=0, return_inverse=True)
        window_idx, self.items = _distinct_pairs(window_idx.ravel(), items)
        self.n_items = np.bincount(window_idx)
        self.first_item = sizes_to_offsets(self.n_items)
        self.matcher = WuManber(distinct_windows)

    def hits(
        self, token_ids: np.ndarray, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the matched word positions, and parallel arrays of the matching text and item indices."""
        starts, window_idx = self.matcher.find(token_ids)
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        within_text = starts + self.matcher.length <= words.bounds[text_idx + 1]
        text_idx, window_idx = _distinct_pairs(
            text_idx[within_text], window_idx[within_text]
        )
        pair_idx, item_offsets = expand_ranges(
            self.first_item[window_idx], self.n_items[window_idx]
        )
        return (
            (starts[within_text, None] + np.arange(self.matcher.length)).ravel(),
            text_idx[pair_idx],
            self.items[item_offsets],
        )


class _BenchmarkIndex:
    """A search index over one block of benchmark items.

    Each window length has its own shift table, so short items do not slow down the search for longer ones.
    """

    def __init__(self, items: pa.Table, width: int):
        words = split_words(
            items["text"].combine_chunks(), NOT_ALPHANUMERIC, lower=True
        )
        self.item_ids = items["item_id"].combine_chunks().dictionary_encode()
        self.vocabulary = words.vocabulary
        self.window_sets = list(self._window_sets(words, width))

    @staticmethod
    def _window_sets(words: TokenizedTexts, width: int) -> Iterator[_WindowSet]:
        windows = build_shingles(words, width, pad_short=True)
        lengths = np.minimum(words.counts, width)[windows.owner]
        for length in np.unique(lengths):
            mask = lengths == length
            yield _WindowSet(
                np.stack([ids[mask] for ids in windows.places[:length]], 1),
                windows.owner[mask],
            )

    def search(self, texts: pa.Array) -> Fields:
        words = split_words(texts, NOT_ALPHANUMERIC, lower=True)
        token_ids = (
            pc.index_in(words.vocabulary, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()[words.ids]
        )
        hits = [
            np.empty((3, 0), np.int64),
            *(window_set.hits(token_ids, words) for window_set in self.window_sets),
        ]
        hit_positions, text_idx, item_idx = map(np.concatenate, zip(*hits))

        hit_positions = np.unique(hit_positions)
        hit_text_idx = np.searchsorted(words.bounds, hit_positions, "right") - 1
        item_codes = self.item_ids.indices.take(item_idx).fill_null(-1).to_numpy()
        text_idx, item_codes = _distinct_pairs(
            text_idx[item_codes >= 0], item_codes[item_codes >= 0]
        )
        return {
            "n_words": words.counts,
            "hit_words": group_into_lists(
                hit_text_idx, hit_positions - words.bounds[hit_text_idx], len(texts)
            ),
            "item_ids": group_into_lists(
                text_idx, self.item_ids.dictionary.take(item_codes), len(texts)
            ),
        }


def _distinct_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    base = int(second.max(initial=0)) + 1
    return np.divmod(np.unique(first * base + second), base)
