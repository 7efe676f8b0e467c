"""Assign exact quotas of blocks to shards as a global shuffle would, without performing the shuffle.

When half of the shards sample their share of all blocks without replacement, the per-source counts follow a
multivariate hypergeometric distribution. Splitting this way recursively gives each shard a range of draw indices per
source. A keyed permutation maps draw indices to blocks, so shards get disjoint blocks without exchanging data.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from molkin.llm.hashing import mix64

# Each task expands this many tree levels. Each group of sources (an "urn") forms its own tree over the same shards.
_LEVELS_PER_STEP = 5
_SOURCES_PER_URN = 16_384
_FEISTEL_ROUNDS = 4

_NODE_COLUMNS = ("urn", "shard", "n_shards", "source_no", "first_draw", "n_draws")


def split_quotas(quotas: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split ``source_no, n_draws`` quotas into evenly sized shards, as ``shard, source_no, first_draw, n_draws``."""

    def split_node(node: pa.Table) -> pa.Table:
        return _expand_node(node, seed)

    source_group = F.floor(F.col("source_no") / _SOURCES_PER_URN)
    root = (
        source_group,
        F.lit(0),
        F.lit(n_shards),
        F.col("source_no"),
        F.lit(0),
        F.col("n_draws"),
    )
    nodes = (
        quotas.filter("n_draws > 0")
        .select([column.cast("bigint") for column in root])
        .toDF(*_NODE_COLUMNS)
    )
    schema = ", ".join(f"{name} bigint" for name in _NODE_COLUMNS)
    for _ in range(0, (n_shards - 1).bit_length(), _LEVELS_PER_STEP):
        nodes = nodes.groupBy("urn", "shard").applyInArrow(split_node, schema)
    return nodes.drop("urn", "n_shards")


def _expand_node(node: pa.Table, seed: int) -> pa.Table:
    groups, shards, widths, sources, offsets, counts = (
        column.to_numpy() for column in node.sort_by("source_no").columns
    )

    def descend(
        shard: int, n_shards: int, offset: np.ndarray, quota: np.ndarray, levels: int
    ) -> Iterator[np.ndarray]:
        if n_shards == 1 or not levels:
            yield np.stack(
                np.broadcast_arrays(groups, shard, n_shards, sources, offset, quota)
            )[:, quota > 0]
            return
        n_left = n_shards // 2
        rng = np.random.default_rng([seed, groups[0], shard, n_shards])
        left_quota = sample_hypergeometric(
            quota, int(quota.sum()) * n_left // n_shards, rng
        )
        yield from descend(shard, n_left, offset, left_quota, levels - 1)
        yield from descend(
            shard + n_left,
            n_shards - n_left,
            offset + left_quota,
            quota - left_quota,
            levels - 1,
        )

    children = np.hstack(
        list(descend(int(shards[0]), int(widths[0]), offsets, counts, _LEVELS_PER_STEP))
    )
    return pa.table(list(children), names=list(_NODE_COLUMNS))


def sample_hypergeometric(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample, supporting populations above NumPy's limit of one billion.

    Items are independently added to or removed from the sample until it reaches ``sample_size``. Every step
    treats items uniformly, so all subsets of that size are equally likely.
    """
    sample = np.zeros_like(counts)
    while deficit := sample_size - int(sample.sum()):
        pool = counts - sample if deficit > 0 else sample
        sample += np.sign(deficit) * rng.binomial(pool, abs(deficit) / pool.sum())
    return sample


def permuted_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the permutation of 0 to ``size - 1`` defined by ``key``. Larger indices are unchanged."""

    @F.arrow_udf("bigint")
    def permute_blocks(indexes: pa.Array, sizes: pa.Array, keys: pa.Array) -> pa.Array:
        return pa.array(permute(indexes.to_numpy(), sizes.to_numpy(), keys.to_numpy()))

    return permute_blocks(index, size, key)


def permute(index: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Apply a Feistel network over the next even bit width, cycle-walking until the value is below ``size``."""
    result = index.copy()
    pending = np.flatnonzero(index < size)
    while len(pending):
        half_bits = (np.frexp(size[pending])[1].astype(np.int64) + 1) // 2
        mask = (1 << half_bits) - 1
        left = result[pending] >> half_bits
        right = result[pending] & mask
        for round_no in range(_FEISTEL_ROUNDS):
            left, right = (
                right,
                left
                ^ mix64(key[pending] + right * _FEISTEL_ROUNDS + round_no).view(
                    np.int64
                )
                & mask,
            )
        result[pending] = left << half_bits | right
        pending = pending[result[pending] >= size[pending]]
    return result
