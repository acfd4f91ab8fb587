"""Rolling statistics over a trailing window of rows per zone, computed block by block.

The window is row-based rather than time-based, so after a gap it can extend arbitrarily far back.
Each block of a zone is therefore padded with copies of exactly the preceding rows that its first
windows need, and can then be processed independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sqrt,
    struct,
    try_divide,
    var_pop,
    when,
)

from wattlake.errors import ArgumentError
from wattlake.functions.numbers import nan_to_null
from wattlake.functions.times import int_divide
from wattlake.operators.blocks import repartition_by_block, assign_blocks
from wattlake.session import estimate_sort_partitions

# Seven days of hourly rows, of which at least one day's worth must have prices.
WINDOW_ROWS = 168
MIN_VALUES = 24
# Number of sorts needed to compute the moments, all of which run in the same task.
NUM_SORTS = 4


def compute_block_overlaps(
    block_sizes: DataFrame,
    window_rows: int = WINDOW_ROWS,
    keys: Sequence[str] = ("zone",),
) -> DataFrame:
    """Find the later blocks whose windows overlap each block, and the size of each overlap.

    Takes the row ``count`` per zone and ``block``, and returns one row per block and ``borrower``,
    a later block that needs up to ``lent_rows`` of that block's trailing rows.
    """
    key_window = Window.partitionBy(*keys).orderBy("block")
    block_ends = block_sizes.withColumns(
        {
            "end": F.sum("count").over(key_window),
            "next_block": lead("block").over(key_window),
        }
    )
    overlap_window = (
        Window.partitionBy(*keys).orderBy("end").rangeBetween(0, window_rows - 2)
    )
    return (
        block_ends.withColumn(
            "seams", collect_list(struct("end", "next_block")).over(overlap_window)
        )
        .withColumn("seam", explode("seams"))
        .where(col("seam.next_block").isNotNull())
        .select(
            *keys,
            "block",
            col("seam.next_block").alias("borrower"),
            (window_rows - 1 - (col("seam.end") - col("end"))).alias("lent_rows"),
        )
    )


def _with_overlap_rows(
    df: DataFrame, value: Column, keys: Sequence[str], window_rows: int
) -> DataFrame:
    """Pad each block with copies of the preceding rows, flagging its original rows as ``_own``.

    Blocks are repartitioned based on row counts, including for the sort that finds their trailing
    rows, which would otherwise run on whole file splits. Spark sizes its tasks by compressed bytes,
    which greatly underestimates the memory the sorts need.

    Original and overlap rows reuse one shuffle only if both read the same rows and columns from it.
    ``_value`` is therefore added after the shuffle, and an outer join prevents filter pushdown.
    """
    blocks, block_sizes = assign_blocks(df, keys)
    max_rows = block_sizes.agg(F.sum(col("count") + (window_rows - 1))).first()[0] or 0
    num_partitions = estimate_sort_partitions(df.sparkSession, NUM_SORTS * max_rows)
    original_rows = repartition_by_block(blocks, num_partitions, keys).withColumn(
        "_value", value
    )
    newest_first = Window.partitionBy(*keys, "block").orderBy(desc("time_start"))
    overlap_rows = (
        original_rows.select(*keys, "block", "time_start", "_value")
        .withColumn("age", row_number().over(newest_first))
        .where(col("age") < window_rows)
        .join(
            compute_block_overlaps(block_sizes, window_rows, keys),
            [*keys, "block"],
            "left",
        )
        .where(col("age") <= coalesce("lent_rows", lit(0)))
        .select(*keys, col("borrower").alias("block"), "time_start", "_value")
        .repartition(num_partitions, *keys, "block")
    )
    # A union retains its left side's latest aliases, which would prevent reuse if below the shuffle.
    flagged_rows = original_rows.toDF(*original_rows.columns).withColumn(
        "_own", lit(True)
    )
    padded_rows = flagged_rows.unionByName(overlap_rows, allowMissingColumns=True)
    # Spark skips this shuffle when it detects that both sides are co-partitioned.
    return padded_rows.repartition(num_partitions, *keys, "block")


def _running_moments(window_spec: WindowSpec, prefix: str) -> dict[str, Column]:
    """Return the running count, mean and sum of squared deviations, exact for constant values."""
    running_window = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    count = F.count("_value").over(running_window)
    variance = var_pop("_value").over(running_window)
    exact_mean = when(variance == 0, F.max("_value").over(running_window))
    return {
        f"{prefix}_count": count,
        f"{prefix}_mean": coalesce(
            exact_mean, avg("_value").over(running_window), lit(0.0)
        ),
        f"{prefix}_squares": coalesce(variance * count, lit(0.0)),
    }


def with_rolling_stats(
    prices: DataFrame,
    price_column: str = "nok_per_kwh",
    window_rows: int = WINDOW_ROWS,
    min_values: int = MIN_VALUES,
) -> DataFrame:
    """Add ``value_count``, ``rolling_mean`` and ``rolling_std`` over a trailing window per zone.

    The mean and sample standard deviation are null with fewer than ``min_values`` prices.
    ``previous_start`` is the start time of the zone's previous row, and ``block`` is the row's
    block. Input without a zone column is treated as a single series.

    A sliding frame would re-aggregate the whole window for every row, and differences of running
    sums lose precision after a spike. Instead, rows are split into segments of the window length.
    Any window is then the tail of one segment plus the head of the next, whose moments are running
    aggregates that merge without catastrophic cancellation (Chan, Golub and LeVeque, 1979).
    """
    if not 2 <= min_values <= window_rows:
        raise ArgumentError("min_values must be at least 2 and at most window_rows")
    keys = ["zone"] if "zone" in map(str.lower, prices.columns) else []
    value = nan_to_null(col(price_column).cast("double"))
    padded_rows = _with_overlap_rows(prices, value, keys, window_rows)

    block_window = Window.partitionBy(*keys, "block")
    oldest_first = block_window.orderBy("time_start")
    head_window = Window.partitionBy(*keys, "block", "_segment").orderBy("_place")
    tail_window = Window.partitionBy(*keys, "block", "_countdown").orderBy(
        desc("_place")
    )
    head_moments = _running_moments(head_window, "_head")
    tail_moments = _running_moments(tail_window, "_tail")

    def get_at_window_start(name: str) -> Column:
        newest_first = block_window.orderBy("_countdown", desc("_place"))
        is_whole_segment = col("_place") % window_rows == window_rows - 1
        start_value = lead(name, window_rows - 1, 0).over(newest_first)
        return when(is_whole_segment, 0).otherwise(start_value)

    segment = int_divide(col("_place"), window_rows)
    with_moments = (
        padded_rows.withColumns(
            {
                "_place": row_number().over(oldest_first) - 1,
                "previous_start": lag("time_start").over(oldest_first),
            }
        )
        .withColumn("_segment", segment)
        .withColumns(head_moments)
        .withColumn("_countdown", -segment)
        .withColumns(tail_moments)
        .withColumns({name: get_at_window_start(name) for name in tail_moments})
        .where("_own")
    )

    tail_count, tail_mean, tail_m2 = map(col, tail_moments)
    head_count, head_mean, head_m2 = map(col, head_moments)
    count = tail_count + head_count
    delta = head_mean - tail_mean
    head_weight = try_divide(head_count, count)
    m2 = tail_m2 + head_m2 + delta * delta * tail_count * head_weight
    has_min_values = count >= min_values
    return with_moments.withColumns(
        {
            "value_count": count,
            "rolling_mean": when(has_min_values, tail_mean + delta * head_weight),
            "rolling_std": when(has_min_values, sqrt(try_divide(m2, count - 1))),
        }
    ).drop(
        "_value",
        "_own",
        "_place",
        "_segment",
        "_countdown",
        *tail_moments,
        *head_moments,
    )
