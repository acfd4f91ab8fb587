"""Deterministically shuffle rows into shards using a Feistel permutation of global row numbers.

For a given shard count, a row's shard and slot depend only on its row number, the row count and the
seed. A data loader can therefore compute which row is at any position without reading the shards.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, call_function, lit

from wattlake.errors import ArgumentError
from wattlake.llm.arrays import GOLDEN_GAMMA, mix64
from wattlake.operators.ordering import with_global_row_number
from wattlake.session import create_no_overwrite_writer, ship_library


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded permutation of ``range(size)`` that needs no lookup table.

    The network permutes integers of an even bit width, a domain smaller than ``4 * size``.
    Out-of-range results are permuted again until they fall in range (cycle walking).
    """

    size: int
    seed: int = 0
    layers: int = 8

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed_hash = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed_hash + GOLDEN_GAMMA * np.arange(1, self.layers + 1, dtype=np.uint64)
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        half_bits = np.uint64(((self.size - 1).bit_length() + 1) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        left, right = values >> half_bits, values & mask
        for key in round_keys:
            left, right = right, left ^ (mix64(right + key) & mask)
        return (right << half_bits) | left

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ArgumentError(
                f"only numbers from 0 to {self.size - 1} can be permuted"
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = self._network(values[pending], round_keys)
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = 0, order: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``, replacing existing columns with those names.

    Shard sizes differ by at most one row, and slots are contiguous from 0. Rows are numbered by
    ``order``, nulls first, so the result is independent of input partitioning. Tied rows, including
    duplicates, each get a distinct position among those allotted to their sort key. All other
    columns pass through unchanged, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ArgumentError("there must be at least one shard")
    numbered = with_global_row_number(df.drop("shard", "slot"), order, "row_number")
    permutation = FeistelPermutation(numbered.count(), seed)

    @arrow_udf("bigint")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    ship_library(df.sparkSession)
    position = permute("row_number")
    return numbered.withColumns(
        {
            "shard": (position % n_shards).cast("int"),
            "slot": call_function("div", position, lit(n_shards)),
        }
    )


def row_number_at(
    shard: int, slot: int, n_shards: int, n_rows: int, seed: int = 0
) -> int:
    """Return the row number that ``assign_shards`` maps to the given ``shard`` and ``slot``."""
    return int(FeistelPermutation(n_rows, seed).backward([slot * n_shards + shard])[0])


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory per shard. Reading files in name order preserves slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    create_no_overwrite_writer(ordered).partitionBy("shard").parquet(output_dir)
