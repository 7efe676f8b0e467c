"""Reject documents that are too short, are repetitive, or have a compression ratio atypical of prose.

The Zstandard compression ratio of prose depends mostly on its length. Repetitive text compresses much
better, and encoded or random data much worse. Fixed-size chunks are measured as well as the whole text,
because the two kinds of junk can average out to a normal ratio. Noise between words lowers the ratio by
only a tenth, so the bands of normal ratios are fitted to the corpus itself.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin.llm.columns import Fields, apply_text_kernel, with_struct_fields
from molkin.llm.partition_signatures import build_shingle_sets
from molkin.llm.words import (
    WHITE_SPACE,
    TokenizedTexts,
    byte_mask,
    expand_ranges,
    group_into_lists,
    split_words,
    to_utf8_buffer,
    build_shingles,
)


class CompressionBand(NamedTuple):
    """The normal range of compression ratios (compressed size / original size) for a text of ``n_bytes``."""

    n_bytes: int
    lowest: float
    highest: float


class CompressionBands(NamedTuple):
    """Bands for whole texts, interpolated by length on a log scale, and a single band for chunks."""

    whole: Sequence[CompressionBand]
    chunk: CompressionBand


# Wide fallback bands around the ratios of prose at level 3, for lengths where the corpus has too few texts to fit.
WIDE_BANDS = (
    CompressionBand(16, 0.50, 2.00),
    CompressionBand(64, 0.45, 1.25),
    CompressionBand(256, 0.36, 0.92),
    CompressionBand(1_024, 0.28, 0.70),
    CompressionBand(4_096, 0.22, 0.59),
    CompressionBand(16_384, 0.18, 0.56),
    CompressionBand(65_536, 0.15, 0.55),
)

_COMPRESSION_LEVEL = 3
_SYMBOLS = b"#*$%&|<>"
_REPEAT_WIDTH = 3
_FAMILY_WIDTH = 5

_CLASSES_PER_DOUBLING = 3
_MIN_CLASS_TEXTS = 30

# Band bounds, in standard deviations from the median. Names, numbers and quotations give prose a long upper tail.
_REACH_BELOW, _REACH_ABOVE = 3, 8
_IQR_PER_STDDEV = 1.349
# As a fraction of the median. Prevents a band from collapsing when most texts of a length share one template.
_MIN_STDDEV = 0.015

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    ratio double, lowest_ratio double, highest_ratio double,
    n_chunks bigint, n_repetitive_chunks bigint, n_incompressible_chunks bigint
"""


def fit_bands(
    documents: DataFrame,
    chunk_bytes: int = 2_048,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> CompressionBands:
    """Fit bands to the exact compression ratio quartiles of all texts that pass the base rules, and of their chunks.

    Assumes most such texts of each length are prose. Duplicates and most near-duplicates share their minimum
    shingle hash and are counted once, and each text's chunks have a combined weight of one. Length buckets
    with fewer than 30 texts, as with empty input, fall back to `WIDE_BANDS`. Collects one row per bucket.
    """
    schema = "n_words bigint, n_repeat_words bigint, family bigint, n_bytes bigint, ratio double, chunks array<double>"
    profiles = with_struct_fields(
        documents.select("text"),
        apply_text_kernel(partial(_profile_texts, size=chunk_bytes), schema),
    )
    too_short, too_repetitive = _base_rules(min_words, max_repeat_percent)
    length_bucket = (
        F.round(F.log2("n_bytes") * _CLASSES_PER_DOUBLING)
        .cast("int")
        .alias("length_class")
    )
    duplicate_groups = profiles.where(
        ~too_short & ~too_repetitive & (F.col("n_bytes") > 0)
    ).groupBy(length_bucket, "family")
    deduplicated = duplicate_groups.agg(
        F.min(F.struct(F.xxhash64("text"), "ratio", "chunks")).alias("one")
    )

    # Position 0 is the whole text. The remaining positions are its chunks, which go in the null bucket.
    ratios = deduplicated.selectExpr(
        "length_class",
        "size(one.chunks) as n_chunks",
        "posexplode(array_prepend(one.chunks, one.ratio)) as (at, ratio)",
    ).selectExpr(
        "if(at = 0, length_class, null) as length_class",
        "if(at = 0, 1, 1 + 1000000 div n_chunks) as weight",
        "at <= 1 as is_first",
        "round(ratio, 4) as ratio",
    )
    bucket_stats = ratios.groupBy("length_class").agg(
        F.percentile("ratio", [0.25, 0.5, 0.75], F.col("weight")),
        F.count_if("is_first"),
    )
    quartiles = {
        bucket: values
        for bucket, values, n_texts in bucket_stats.collect()
        if n_texts >= _MIN_CLASS_TEXTS
    }
    lengths = {
        bucket: round(2 ** (bucket / _CLASSES_PER_DOUBLING))
        for bucket in range(32 * _CLASSES_PER_DOUBLING)
    }
    text_bands = [
        _band_from_quartiles(n_bytes, quartiles.get(bucket))
        for bucket, n_bytes in lengths.items()
    ]
    return CompressionBands(
        text_bands, _band_from_quartiles(chunk_bytes, quartiles.get(None))
    )


def evaluate_quality(
    documents: DataFrame,
    bands: CompressionBands | Sequence[CompressionBand] | None = None,
    chunk_bytes: int = 2_048,
    max_odd_chunk_percent: int = 30,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add each text's quality metrics, ``base_failed``, the first rejection ``reason``, and ``kept``.

    Words are split on ASCII whitespace. ``n_repeat_words`` counts words in any trigram that occurs more
    than once, and ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. A text fails the
    base rules if it has too few words or too many repeated words. It fails the compression rules if its
    ``ratio`` is outside the band for its length, or too many chunks are outside the chunk band. The last
    chunk overlaps the previous one, so that all chunks are the same size and every byte is covered.

    If ``bands`` is omitted, `fit_bands` fits them in an initial pass over ``documents``. `CompressionBands`
    specifies its own chunk size, and a plain sequence of bands applies to both whole texts and chunks.

    Values exactly at a threshold pass. Null or empty text has zero counts and ratio 1, and is rejected as
    too short. All rows use the same bands, so duplicate rows get the same result. Empty input gives empty
    output. Existing columns with the added names are overwritten.
    """
    if bands is None:
        bands = fit_bands(documents, chunk_bytes, min_words, max_repeat_percent)
    elif not isinstance(bands, CompressionBands):
        bands = CompressionBands(
            bands,
            CompressionBand(
                chunk_bytes, *_interpolate_ratio_bounds(chunk_bytes, bands)
            ),
        )
    metrics = with_struct_fields(
        documents,
        apply_text_kernel(partial(_compute_metrics, bands=bands), _METRICS_SCHEMA),
    )
    too_short, too_repetitive = _base_rules(min_words, max_repeat_percent)
    n_outlier_chunks = F.col("n_repetitive_chunks") + F.col("n_incompressible_chunks")
    reason = (
        F.when(too_short, "too short")
        .when(too_repetitive, "repeated words")
        .when(F.col("ratio") < F.col("lowest_ratio"), "repetitive")
        .when(F.col("ratio") > F.col("highest_ratio"), "incompressible")
        .when(
            100 * n_outlier_chunks > max_odd_chunk_percent * F.col("n_chunks"),
            "odd chunks",
        )
    )
    return metrics.withColumns(
        {
            "base_failed": too_short | too_repetitive,
            "reason": reason,
            "kept": reason.isNull(),
        }
    )


def _base_rules(min_words: int, max_repeat_percent: int) -> tuple[Column, Column]:
    """Return predicates for whether a text is too short and whether it has too many repeated words."""
    return F.col("n_words") < min_words, 100 * F.col(
        "n_repeat_words"
    ) > max_repeat_percent * F.col("n_words")


def _band_from_quartiles(
    n_bytes: int, quartiles: Sequence[float] | None
) -> CompressionBand:
    if quartiles is None:
        return CompressionBand(
            n_bytes, *map(float, _interpolate_ratio_bounds(n_bytes, WIDE_BANDS))
        )
    q1, median, q3 = quartiles
    stddev = max((q3 - q1) / _IQR_PER_STDDEV, _MIN_STDDEV * median)
    return CompressionBand(
        n_bytes, median - _REACH_BELOW * stddev, median + _REACH_ABOVE * stddev
    )


def _profile_texts(texts: pa.Array, size: int) -> Fields:
    data, offsets = to_utf8_buffer(texts)
    words = split_words(texts, WHITE_SPACE)
    n_shingles, hashes = build_shingle_sets(texts, _FAMILY_WIDTH)
    min_hash = np.full(len(texts), np.iinfo(np.int64).max)
    np.minimum.at(
        min_hash, np.repeat(np.arange(len(texts)), n_shingles), hashes.view(np.int64)
    )
    ratio, text_idx, chunk_ratios = _compute_compression_ratios(data, offsets, size)
    return {
        "n_words": words.counts,
        "n_repeat_words": _count_repeated_words(words),
        "family": min_hash,
        "n_bytes": np.diff(offsets),
        "ratio": ratio,
        "chunks": group_into_lists(text_idx, chunk_ratios, len(texts)),
    }


def _compute_metrics(texts: pa.Array, bands: CompressionBands) -> Fields:
    data, offsets = to_utf8_buffer(texts)
    words = split_words(texts, WHITE_SPACE)
    word_chars = np.bincount(
        words.owners, pc.utf8_length(words.vocabulary).to_numpy()[words.ids], len(texts)
    )
    return {
        "n_words": words.counts,
        "word_chars": word_chars.astype(np.int64),
        "n_symbols": np.diff(
            np.searchsorted(np.flatnonzero(byte_mask(data, _SYMBOLS)), offsets)
        ),
        "n_dup_lines": [
            _count_duplicate_lines(data[start:end])
            for start, end in zip(offsets, offsets[1:])
        ],
        "n_repeat_words": _count_repeated_words(words),
        **_compute_compression_metrics(data, offsets, bands),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    shingles = build_shingles(words, _REPEAT_WIDTH)
    repeat_starts = shingles.first_word[
        pd.Index(shingles.keys(per_text=True)).duplicated(keep=False)
    ]
    is_repeated = np.zeros(len(words.ids), bool)
    is_repeated[repeat_starts[:, None] + np.arange(_REPEAT_WIDTH)] = True
    return np.diff(np.searchsorted(np.flatnonzero(is_repeated), words.bounds))


def _compute_compression_ratios(
    data: bytes, offsets: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the compression ratio of each text, and the text index and compression ratio of each chunk."""
    compress = zstandard.ZstdCompressor(
        _COMPRESSION_LEVEL, write_content_size=False
    ).compress

    def compute_ratios(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return np.array(
            [
                len(compress(data[a:b])) / (b - a) if b > a else 1.0
                for a, b in zip(starts, ends)
            ]
        )

    n_bytes = np.diff(offsets)
    n_chunks = np.where(n_bytes > size, -(-n_bytes // size), 0)
    text_idx, chunk_no = expand_ranges(np.zeros_like(n_chunks), n_chunks)
    chunk_ends = np.minimum(
        offsets[text_idx] + (chunk_no + 1) * size, offsets[text_idx + 1]
    )
    return (
        compute_ratios(offsets[:-1], offsets[1:]),
        text_idx,
        compute_ratios(chunk_ends - size, chunk_ends),
    )


def _compute_compression_metrics(
    data: bytes, offsets: np.ndarray, bands: CompressionBands
) -> Fields:
    size, min_chunk_ratio, max_chunk_ratio = bands.chunk
    n_bytes = np.diff(offsets)
    ratio, text_idx, chunk_ratios = _compute_compression_ratios(data, offsets, size)
    min_ratios, max_ratios = _interpolate_ratio_bounds(n_bytes, bands.whole)
    return {
        "ratio": ratio,
        "lowest_ratio": min_ratios,
        "highest_ratio": max_ratios,
        "n_chunks": np.bincount(text_idx, minlength=len(n_bytes)),
        "n_repetitive_chunks": np.bincount(
            text_idx[chunk_ratios < min_chunk_ratio], minlength=len(n_bytes)
        ),
        "n_incompressible_chunks": np.bincount(
            text_idx[chunk_ratios > max_chunk_ratio], minlength=len(n_bytes)
        ),
    }


def _interpolate_ratio_bounds(
    n_bytes: np.ndarray | int, bands: Sequence[CompressionBand]
) -> list[np.ndarray]:
    lengths, min_ratios, max_ratios = zip(*sorted(bands))
    return [
        np.interp(np.log(np.maximum(n_bytes, 1)), np.log(lengths), bounds)
        for bounds in (min_ratios, max_ratios)
    ]
