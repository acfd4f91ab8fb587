"""A Spark SQL Bloom filter that avoids shuffling rows that cannot match a join."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from wattlake.operators.skew import fits_broadcast

# The filter is broadcast, so its size is capped at this many 64-bit blocks.
MAX_BLOCKS = 1 << 22
# Below this many bits per key, the false positive rate is too high for the filter to be useful.
USEFUL_BITS_PER_KEY = 3
# Up to this many keys, setting the bits costs less than launching a task per shuffle partition.
FEW_KEYS = 50_000


def _block_mask(key_hash: Column) -> Column:
    """Return the mask of the three bits that a hash sets in its block."""
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 48, 56)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


class BloomFilter:
    """A blocked Bloom filter over the 64-bit hashes of ``count`` rows; may give false positives."""

    def __init__(
        self, table: DataFrame, key_hash: Column, count: int, bits_per_key: int = 16
    ):
        self._size = min(count * bits_per_key // 64 + 1, MAX_BLOCKS)
        block_masks = table.select(
            pmod(key_hash, lit(self._size)), _block_mask(key_hash)
        ).toDF("block", "bits")
        by_block = (
            block_masks.repartition(1) if count <= FEW_KEYS else block_masks
        ).groupBy("block")
        self._blocks = broadcast(by_block.agg(bit_or("bits").alias("bits")))

    def where(
        self, rows: DataFrame, key_hash: Column, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Filter rows by applying ``predicate`` to the result of the membership test."""
        probed_rows, might_contain = self._ask(rows, key_hash)
        return probed_rows.where(predicate(might_contain)).drop(
            self._blocks["block"], self._blocks["bits"]
        )

    def flag(self, rows: DataFrame, key_hash: Column, column_name: str) -> DataFrame:
        """Add a boolean column indicating whether the filter might contain each row's hash."""
        probed_rows, might_contain = self._ask(rows, key_hash)
        return probed_rows.withColumn(column_name, might_contain).drop(
            self._blocks["block"], self._blocks["bits"]
        )

    def _ask(self, rows: DataFrame, key_hash: Column) -> tuple[DataFrame, Column]:
        join_condition = pmod(key_hash, lit(self._size)) == self._blocks["block"]
        missing_bits = bitwise_not(self._blocks["bits"]).bitwiseAND(
            _block_mask(key_hash)
        )
        return rows.join(self._blocks, join_condition, "left"), missing_bits.eqNullSafe(
            0
        )


class SparseJoinResult(NamedTuple):
    """The ``joined`` candidate rows, and the non-matching rows that bypass the join (``spared``)."""

    joined: DataFrame
    spared: DataFrame


def join_sparse(
    rows: DataFrame, key: Column, table: DataFrame, how: str
) -> SparseJoinResult:
    """Join wide rows on ``key`` to the first column of a materialized table that few rows match.

    The join is null-safe. If the table is too large to broadcast, a sort-merge join is used and
    rows are pre-filtered with a Bloom filter to reduce the shuffle, unless there are too many keys.
    """
    join_condition = key.eqNullSafe(table[0])
    empty_df = rows.limit(0)
    if fits_broadcast(table):
        return SparseJoinResult(
            rows.join(broadcast(table), join_condition, how), empty_df
        )
    if (count := table.count()) * USEFUL_BITS_PER_KEY > 64 * MAX_BLOCKS:
        return SparseJoinResult(
            rows.join(table.hint("merge"), join_condition, how), empty_df
        )
    bloom_filter = BloomFilter(table, xxhash64(table[0]), count)
    key_hash = xxhash64(key)
    joined = bloom_filter.where(
        rows, key_hash, lambda might_contain: might_contain
    ).join(table.hint("merge"), join_condition, how)
    return SparseJoinResult(
        joined, bloom_filter.where(rows, key_hash, lambda might_contain: ~might_contain)
    )
