"""Join wide rows to a lookup table without shuffling the many unmatched rows.

If the lookup table is too large to broadcast, its keys go into a size-bounded split-block Bloom filter
(Putze et al., 2007). Rows rejected by the filter stay in their input partitions, and only the rest are shuffled.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin import limits
from molkin.files import Written
from molkin.frames import quoted
from molkin.operators.skew import broadcast_or_salted_join, assign_slice
from molkin.operators.staging import stage

# Each key sets one bit per word of its block. False positive rate: under 0.1% at 32 keys per block, a third at 128.
_FILTER_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_KEYS_PER_BLOCK, _MOST_KEYS_PER_BLOCK = 32, 128


def bloom_filtered_join(
    df: DataFrame, lookup: Written, key: str, how: str
) -> DataFrame:
    """Perform an exact "left", "left_semi" or "left_anti" join against a narrow, staged lookup table.

    The columns of ``df`` keep their order regardless of their names, and a left join appends the columns of
    ``lookup``. Null keys never match. The Bloom filter's block count is capped at the broadcast row limit. If the
    keys would saturate the filter, this falls back to a plain salted join with the same result.
    """
    join_key = F.col(key).cast(lookup.rows.schema[key].dataType).alias(key)
    wrapped = df.select(
        join_key, F.struct([quoted(name) for name in df.columns]).alias("row")
    )
    lookup_columns = [
        name for name in lookup.rows.columns if name != key and how == "left"
    ]
    max_blocks = limits.KEY_ROWS.of(df.sparkSession)
    if not max_blocks < lookup.n_rows <= max_blocks * _MOST_KEYS_PER_BLOCK:
        return broadcast_or_salted_join(wrapped, lookup, key, how).select(
            "row.*", *lookup_columns
        )

    candidates, unmatched = split_by_bloom_filter(
        wrapped,
        lookup.rows,
        key,
        min(max_blocks, math.ceil(lookup.n_rows / _KEYS_PER_BLOCK)),
    )
    joined = broadcast_or_salted_join(candidates, lookup, key, how)
    if how != "left_semi":
        joined = joined.unionByName(unmatched, allowMissingColumns=True)
    return joined.select("row.*", *lookup_columns)


def split_by_bloom_filter(
    df: DataFrame, keys: DataFrame, key: str, n_blocks: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches in ``keys`` and definite non-matches. The ``key`` column types must match."""

    def bit_mask(word: str) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(key, F.lit(word)), 64)
        )

    block = assign_slice(key, F.lit(n_blocks))
    blocks = stage(
        keys.groupBy(block.alias("block")).agg(
            *(F.bit_or(bit_mask(word)).alias(word) for word in _FILTER_WORD_COLUMNS)
        )
    )
    probed = df.join(F.broadcast(blocks), block == F.col("block"), "left")
    may_match = F.least(
        *(
            F.zeroifnull(word).bitwiseAND(bit_mask(word)) != 0
            for word in _FILTER_WORD_COLUMNS
        )
    )
    return probed.filter(may_match).drop(*blocks.columns), probed.filter(
        ~may_match
    ).drop(*blocks.columns)
