"""Split each zone's history into consecutive time blocks small enough to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, lit, pmod, unix_micros

from wattlake.functions.times import phase
from wattlake.operators.skew import join_lookup
from wattlake.session import (
    get_size_limit,
    checkpoint_with_sums,
    get_max_unbuffered_partitions,
)

BLOCK_HOURS = 2_400
# Oversized blocks are over-split by this factor, since their rows may be unevenly distributed.
HEADROOM_FACTOR = 4


def assign_blocks(
    df: DataFrame, keys: Sequence[str] = ("zone",)
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with a ``block`` id that increases with time, and each block's ``count``.

    A block spans 100 days unless it has more than ``blockRows`` rows, in which case it is split
    into shorter time ranges, repeatedly if necessary. Hourly series never need splitting.
    """
    max_rows = get_size_limit(df.sparkSession, "blockRows")
    start_micros = unix_micros("time_start")
    blocks = df.withColumn("block", start_micros - phase("time_start", BLOCK_HOURS))
    block_aggs = [
        count("*").alias("count"),
        F.min(start_micros).alias("_from"),
        F.max(start_micros).alias("_to"),
    ]
    num_splits = HEADROOM_FACTOR * col("count") / max_rows
    split_width = ceil((col("_to") - col("_from")) / num_splits).alias("_width")
    split_start = start_micros - (start_micros - col("_from")) % col("_width")
    is_oversized = (col("count") > max_rows) & (col("_from") < col("_to"))
    while True:
        block_stats, oversized_count = checkpoint_with_sums(
            blocks.groupBy(*keys, "block").agg(*block_aggs), is_oversized
        )
        if not oversized_count:
            return blocks, block_stats.drop("_from", "_to")
        blocks_to_split = block_stats.where(is_oversized).select(
            *keys, "block", "_from", split_width
        )
        blocks = (
            join_lookup(blocks, blocks_to_split, [*keys, "block"], "time_start", "left")
            .withColumn("block", coalesce(split_start, "block"))
            .select(*df.columns, "block")
        )


def repartition_by_block(
    blocks: DataFrame, num_partitions: int, keys: Sequence[str] = ("zone",)
) -> DataFrame:
    """Repartition into ``num_partitions``, keeping each block within a single partition.

    When shuffling to very many partitions, a map task buffers all its rows in memory, and a highly
    compressed file split can have tens of millions. An input of a few large splits is therefore
    first shuffled into as many intermediate partitions as can be written without buffering. Each
    of those then writes to only a few of the final partitions.
    """
    num_intermediate = get_max_unbuffered_partitions(blocks.sparkSession)
    if (
        num_partitions > num_intermediate
        and blocks.rdd.getNumPartitions() < num_intermediate
    ):
        routed = blocks.withColumn(
            "_relay",
            pmod(F.hash(*keys, "block"), lit(num_partitions)) % num_intermediate,
        )
        blocks = routed.repartitionById(num_intermediate, "_relay").drop("_relay")
    return blocks.repartition(num_partitions, *keys, "block")
