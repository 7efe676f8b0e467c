"""Count tokens per document without tokenizing whole documents.

A tokenizer first splits text into pre-tokens and never merges across their boundaries. Subword counts are therefore
computed once per distinct pre-token, joined to each document's pre-token frequencies, and summed.
"""

import json
import os
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin.llm.broadcasts import broadcast_object, get_most_frequent_keys
from molkin.llm.columns import text_or_empty
from molkin.llm.words import group_into_lists
from molkin.operators.skew import salted_join
from molkin.operators.staging import stage

COMMON_PRE_TOKENS = 1_000_000

_MAX_COMMON_PRE_TOKEN_BYTES = 48
_DOCUMENTS_PER_SLICE = 2_000

# Boundaries at which each tokenizer family always splits, regardless of Unicode version. Finer splits
# are left to the tokenizer itself, so these patterns never conflict with it.
_BEFORE_PUNCTUATION = r"(?=[.,;:!?])(?<=[A-Za-z0-9À-ÖØ-öø-ÿ])"
_SPLIT_WITHOUT_SPACES = rf"\s+|{_BEFORE_PUNCTUATION}"
_SPLIT_WITH_LEADING_SPACES = rf"(?U)(?= )(?<=\S)|{_BEFORE_PUNCTUATION}"
_SPLIT_WITH_IMPLIED_SPACES = r"(?<=[^ ▁]) (?=[^ ▁])"

# The split pattern in a tokenizer file that indicates it drops whitespace and isolates punctuation.
_WORD_SPLIT = {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}


class TokenizerFile(NamedTuple):
    """A tokenizer file to broadcast to the executors, and the regex that safely splits text into pre-tokens for it."""

    suffix: str
    content: bytes
    cuts: str

    @classmethod
    def load(cls, name: str, directory: str | None = None) -> "TokenizerFile":
        """Read a ``.json`` or SentencePiece ``.model`` file from ``directory``, which defaults to $TOKENIZER_DIR."""
        path = Path(directory or os.environ["TOKENIZER_DIR"], name)
        infer_pattern = {
            ".json": _split_pattern_from_json,
            ".model": _split_pattern_from_sentencepiece,
        }.get(path.suffix)
        if not infer_pattern or not (split_pattern := infer_pattern(path.read_bytes())):
            raise ValueError(
                f"It is not known where the tokenizer {name} cuts texts into pre-tokens."
            )
        return cls(path.suffix, path.read_bytes(), split_pattern)

    def piece_counter(self) -> Callable[[str], int]:
        if self.suffix == ".model":
            processor = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda pre_token: len(processor.encode(pre_token))
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return lambda pre_token: len(
            tokenizer.encode(pre_token, add_special_tokens=False)
        )


def _split_pattern_from_json(content: bytes) -> str | None:
    config = json.loads(content)
    if any(
        delimiter in token["content"]
        for token in config["added_tokens"]
        for delimiter in " \t\n.,;:!?"
    ):
        return None
    first_step = config["pre_tokenizer"] or {}
    first_step = first_step.get("pretokenizers", [first_step])[0]
    if first_step.get("pattern") == _WORD_SPLIT and first_step["behavior"] == "Removed":
        return _SPLIT_WITHOUT_SPACES
    if (
        first_step.get("use_regex")
        and not first_step["add_prefix_space"]
        and not config["normalizer"]
    ):
        strips_whitespace = any(
            token["lstrip"] or token["rstrip"] for token in config["added_tokens"]
        )
        return None if strips_whitespace else _SPLIT_WITH_LEADING_SPACES
    return None


def _split_pattern_from_sentencepiece(content: bytes) -> str | None:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    spans_words = any(
        "▁" in processor.id_to_piece(piece_id).lstrip("▁")
        for piece_id in range(len(processor))
    )
    return (
        _SPLIT_WITH_IMPLIED_SPACES
        if processor.normalize("a") == "▁a" and not spans_words
        else None
    )


def count_tokens(
    documents: DataFrame, tokenizer: TokenizerFile, n_common: int = COMMON_PRE_TOKENS
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens`` for every row, matching the tokenizer's count without BOS and EOS tokens.

    Null or empty text has zero bytes and zero tokens. Duplicate rows and rows with a null id are counted
    independently, other columns are ignored, and an empty input returns no rows.

    The ``n_common`` most frequent short pre-tokens, which would be the join's hot keys, are broadcast
    and joined map-side. The rest go through a shuffle join, with salting for those that are
    frequent but long. The counts are exact for any ``n_common``.
    """
    spark = documents.sparkSession
    n_pieces = _count_subword_tokens(broadcast_object(spark, tokenizer)).alias(
        "n_pieces"
    )
    pre_tokens = F.split(text_or_empty(), tokenizer.cuts)
    batch_counts = documents.select(pre_tokens.alias("pre_tokens")).mapInArrow(
        _repeats, "pre_token string, n bigint"
    )
    common_lookup = stage(
        get_most_frequent_keys(batch_counts, "pre_token", n_common).select(
            "pre_token", n_pieces
        )
    )

    joined = _join_common_pre_tokens(
        pre_tokens, broadcast_object(spark, common_lookup.toArrow().combine_chunks())
    )
    n_bytes = F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes")
    row_id = F.monotonically_increasing_id().alias("row")
    partial_counts = stage(
        documents.select(row_id, "doc_id", n_bytes, F.inline(F.array(joined)))
    )

    rare = partial_counts.select("row", F.inline("rare"))
    rare_lookup = rare.select("pre_token").distinct().select("pre_token", n_pieces)
    rare_by_row = salted_join(rare, rare_lookup, "pre_token").groupBy("row")
    rare_counts = rare_by_row.agg(F.expr("sum(frequency * n_pieces) as n_rare"))
    n_tokens = (F.col("n_common") + F.zeroifnull("n_rare")).alias("n_tokens")
    return partial_counts.join(rare_counts, "row", "left").select(
        "doc_id", "n_bytes", n_tokens
    )


def _count_subword_tokens(tokenizer: Broadcast) -> Column:
    @F.arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = tokenizer.value.piece_counter()
        for pre_tokens in batches:
            yield pa.array(
                [count(pre_token or "") for pre_token in pre_tokens.to_pylist()],
                pa.int32(),
            )

    return count_pieces("pre_token")


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield counts of the short pre-tokens that occur more than once in a batch. Only these are hot key candidates."""
    for batch in batches:
        counts = pa.record_batch(
            pc.value_counts(batch[0].flatten()).flatten(), names=["pre_token", "n"]
        )
        is_short = pc.less_equal(
            pc.binary_length(counts["pre_token"]), _MAX_COMMON_PRE_TOKEN_BYTES
        )
        yield counts.filter(pc.and_(pc.greater(counts["n"], 1), is_short))


def _join_common_pre_tokens(pre_tokens: Column, common_lookup: Broadcast) -> Column:
    """Return each document's token count from common pre-tokens, and the frequencies of its remaining pre-tokens."""

    @F.arrow_udf(
        "n_common bigint, rare array<struct<pre_token string, frequency bigint>>"
    )
    def join_common(batch: pa.Array) -> pa.Array:
        chunks = (
            batch.slice(start, _DOCUMENTS_PER_SLICE)
            for start in range(0, len(batch), _DOCUMENTS_PER_SLICE)
        )
        return pa.concat_arrays(
            [_join_slice(chunk, common_lookup.value) for chunk in chunks]
        )

    return join_common(pre_tokens)


def _join_slice(pre_tokens: pa.ListArray, common_lookup: pa.Table) -> pa.StructArray:
    encoded = pre_tokens.flatten().dictionary_encode()
    n_distinct = max(len(encoded.dictionary), 1)
    parent_indices = np.repeat(
        np.arange(len(pre_tokens)), pre_tokens.value_lengths().to_numpy()
    )
    pair_keys, frequency = np.unique(
        parent_indices * n_distinct + encoded.indices.to_numpy(), return_counts=True
    )
    row_ids, pre_token_ids = np.divmod(pair_keys, n_distinct)

    common_piece_counts = common_lookup["n_pieces"].take(
        pc.index_in(encoded.dictionary, common_lookup["pre_token"])
    )
    n_pieces = common_piece_counts.fill_null(-1).to_numpy()[pre_token_ids]
    n_common = np.bincount(
        row_ids, frequency * n_pieces.clip(0), len(pre_tokens)
    ).astype(np.int64)
    is_rare = n_pieces < 0
    rare = [encoded.dictionary.take(pre_token_ids[is_rare]), frequency[is_rare]]
    rare = group_into_lists(
        row_ids[is_rare],
        pa.StructArray.from_arrays(rare, ["pre_token", "frequency"]),
        len(pre_tokens),
    )
    return pa.StructArray.from_arrays([n_common, rare], ["n_common", "rare"])
