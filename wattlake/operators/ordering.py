"""Order-dependent calculations over groups that may be too large for one task."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    count,
    from_json,
    lag,
    lead,
    lit,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from wattlake.session import ensure_checkpointed, get_size_limit


def keep_top_per_key(
    df: DataFrame, keys: Sequence[str], ranking: Sequence[Column]
) -> DataFrame:
    """Return the highest-ranked row for each key. Nulls rank lowest.

    This is an aggregation, so the rows of a hot key are combined map-side before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    top_row = max_by(struct(*value_cols), struct(*ranking)).alias("winner")
    return df.groupBy(*keys).agg(top_row).select(*keys, "winner.*")


def with_global_row_number(
    df: DataFrame, order: Sequence[Column | str], col_name: str
) -> DataFrame:
    """Sort globally and add a zero-based row number. The result preserves the sort order.

    Each range partition numbers its own rows and adds the sizes of the preceding partitions.
    Range boundaries are sampled, so a checkpoint fixes them before the rows are counted.
    """
    sorted_df = ensure_checkpointed(
        df.orderBy(*order).withColumns(
            {
                "_slice": spark_partition_id(),
                "_slice_row": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = (
        sorted_df.groupBy("_slice").agg(count("*"), F.min("_slice_row")).collect()
    )
    offsets, row_count = [], 0
    for partition_id, size, first_id in sorted(partition_stats):
        offsets += [0] * (partition_id - len(offsets)) + [row_count - first_id]
        row_count += size
    # Encoding the offsets as JSON adds a single literal to the plan for any number of partitions.
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_slice")]
    return sorted_df.withColumn(col_name, col("_slice_row") + offset).drop(
        "_slice", "_slice_row"
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], weight: Column
) -> DataFrame:
    """Add sums of ``weight`` over each key's preceding rows (``before``) and all rows (``total``).

    Rows are evenly range-partitioned, so a hot key spans many partitions. Only its subtotals, one
    per partition, are shuffled to a single task. ``order`` must have no ties within a key.
    """
    partitioned = df.withColumn("_weight", weight).repartitionByRange(*keys, *order)
    checkpointed = ensure_checkpointed(
        partitioned.withColumn("_slice", spark_partition_id())
    )
    key_window = Window.partitionBy(*keys)
    subtotals = checkpointed.groupBy(*keys, "_slice").agg(
        F.sum("_weight").alias("_subtotal")
    )
    offsets = subtotals.select(
        *keys,
        "_slice",
        (
            F.sum("_subtotal").over(key_window.orderBy("_slice")) - col("_subtotal")
        ).alias("before"),
        F.sum("_subtotal").over(key_window).alias("total"),
    )
    partition_window = Window.partitionBy(*keys, "_slice").orderBy(*order)
    running_sum = F.sum("_weight").over(
        partition_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        checkpointed.join(offsets, [*keys, "_slice"])
        .withColumn("before", col("before") + running_sum - col("_weight"))
        .drop("_slice", "_weight")
    )


def with_preceding_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    weight: Column,
    counts: DataFrame,
) -> DataFrame:
    """Add ``before`` as in ``with_running_total``, given each key's row ``count``.

    If ``counts`` shows that every key fits in one task, a plain window avoids the range shuffle.
    """
    if not counts.where(
        col("count") > get_size_limit(df.sparkSession, "hotKeyRows")
    ).isEmpty():
        return with_running_total(df, keys, order, weight).drop("total")
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn("before", F.sum(weight).over(running_window) - weight)


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Replace each named column with its sum, minimum or maximum over the key's preceding rows.

    ``block`` splits the ordered rows into contiguous blocks that are processed independently. Each
    starts with an extra row holding the aggregates of all preceding blocks.
    """

    def build_preceding_aggs(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: aggregate(name).over(preceding)
            for name, aggregate in aggregates.items()
        }

    blocks = df.withColumn("_block", block)
    prefix_aggs = (
        blocks.groupBy(*keys, "_block")
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .withColumns(build_preceding_aggs(Window.partitionBy(*keys).orderBy("_block")))
    )
    block_window = Window.partitionBy(*keys, "_block").orderBy(asc_nulls_first(order))
    return (
        blocks.unionByName(prefix_aggs, allowMissingColumns=True)
        .withColumns(build_preceding_aggs(block_window))
        .where(col(order).isNotNull())
        .drop("_block")
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    value: Column | str,
) -> DataFrame:
    """Add ``previous``, the preceding row's value, equivalent to ``lag`` over each key.

    ``block`` splits the ordered rows into contiguous blocks that are processed independently. Only
    each block's first and last rows are then colocated by key to lag across block boundaries.
    """
    block_window = Window.partitionBy(*keys, "_block").orderBy(*order)
    flagged = df.withColumn("_block", block).withColumns(
        {
            "previous": lag(value).over(block_window),
            "_opens": lag(lit(False), 1, True).over(block_window),
            "_closes": lead(lit(False), 1, True).over(block_window),
        }
    )
    is_boundary = col("_opens") | col("_closes")
    boundary_window = Window.partitionBy(
        *keys, is_boundary, when(~is_boundary, col("_block"))
    ).orderBy(*order)
    previous = when(col("_opens"), lag(value).over(boundary_window)).otherwise(
        col("previous")
    )
    return flagged.withColumn("previous", previous).drop("_block", "_opens", "_closes")
