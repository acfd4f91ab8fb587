"""Packing tokenised pieces into as few training sequences as possible, without splitting them.

Spark computes a histogram of piece lengths, whose size is bounded by the capacity, and the packing
plan is solved from that alone. Each piece's position is then computed from its global rank, so no
step holds more than the plan in memory, regardless of the number of pieces or skew in their
lengths.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from wattlake.errors import ArgumentError
from wattlake.llm.arrays import sizes_to_offsets
from wattlake.llm.configurations import Plan, plan_sequences
from wattlake.llm.tasks import small_batches
from wattlake.operators.ordering import with_global_row_number
from wattlake.session import ensure_checkpointed, ship_library


class _Runs(NamedTuple):
    """A run-length encoded plan, with one run per piece length and configuration."""

    first_rank: np.ndarray
    length: np.ndarray
    first_sequence: np.ndarray
    first_offset: np.ndarray
    per_sequence: np.ndarray

    @classmethod
    def of(cls, plan: Plan) -> "_Runs":
        runs, sequence_id = [], 0
        for configuration, count in plan.items():
            offset = 0
            for length, repeats in configuration:
                runs.append((length, sequence_id, offset, repeats, count * repeats))
                offset += length * repeats
            sequence_id += count
        *columns, sizes = np.array(sorted(runs), np.int64).reshape(-1, 5).T
        return cls(sizes_to_offsets(sizes)[:-1], *columns)

    def place(self, ranks: np.ndarray) -> list[np.ndarray]:
        """Return the sequence ids and offsets for pieces ranked by length."""
        run = np.searchsorted(self.first_rank, ranks, "right") - 1
        sequence_idx, piece_idx = np.divmod(
            ranks - self.first_rank[run], self.per_sequence[run]
        )
        offset = self.first_offset[run] + piece_idx * self.length[run]
        return [self.first_sequence[run] + sequence_idx, offset]


def pack_pieces(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Add a zero-based ``sequence_id`` and a contiguous ``offset`` based on each row's ``length``.

    Existing columns with those names are replaced. Pieces of equal length are ordered by a hash of
    all their columns, so input order does not carry over into training and the result does not
    depend on partitioning. Duplicate rows are packed separately, and empty input produces no
    sequences. Raises ``ArgumentError`` if a length is null or outside 1 to ``capacity``.
    """
    with small_batches(pieces.sparkSession):
        df = ensure_checkpointed(
            pieces.drop("sequence_id", "offset").selectExpr("struct(*) AS piece")
        )
    length = col("piece.length")
    histogram = dict(
        df.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in histogram:
        raise ArgumentError(f"every piece must have a length from 1 to {capacity}")
    runs = _Runs.of(plan_sequences(histogram, capacity, seed))

    @arrow_udf("sequence_id bigint, offset bigint")
    def assign_positions(ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            runs.place(ranks.to_numpy()), ["sequence_id", "offset"]
        )

    ship_library(pieces.sparkSession)
    ranked = with_global_row_number(df, [length, xxhash64("piece", lit(seed))], "rank")
    return ranked.select("piece", assign_positions("rank").alias("place")).select(
        "piece.*", "place.*"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate ``ids`` per ``sequence_id``, listing the pieces' ``doc_ids`` and ``offsets``."""
    members = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "members"
    )
    token_ids = aggregate("members.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    return (
        packed.groupBy("sequence_id")
        .agg(members)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("members.doc_id").alias("doc_ids"),
            col("members.offset").alias("offsets"),
        )
    )
