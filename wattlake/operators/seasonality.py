"""Autocorrelation of each zone's prices by lag."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    explode,
    floor,
    posexplode,
    sequence,
    struct,
    try_divide,
    var_pop,
    when,
)

from wattlake.functions.numbers import snap_to_zero, has_variation
from wattlake.functions.times import WEEK_HOURS, epoch_hour, phase
from wattlake.operators.grid import priced_hours
from wattlake.operators.skew import join_lookup
from wattlake.session import ensure_checkpointed

# Block length as a multiple of the maximum lag, so adjacent blocks overlap by one eighth.
LAGS_PER_BLOCK = 8


def _compute_lagged_sums(deviations: DataFrame, max_lag: int) -> DataFrame:
    """Compute the pair count and the sum of lagged products per zone and lag.

    Each series is split into blocks that also include the next ``max_lag`` hours. One sliding dot
    product then covers all lags of a block, which avoids generating a row for every pair.
    """
    block_size = LAGS_PER_BLOCK * max_lag
    hour = epoch_hour("time_start")

    @arrow_udf("pairs array<double>, products array<double>")
    def correlate(blocks: pa.Array) -> pa.Array:
        sums = []
        for block in blocks:
            positions, values = (field.to_numpy() for field in block.values.flatten())
            dense = np.zeros((2, block_size + max_lag))
            dense[0, positions], dense[1, positions] = 1, values
            sums.append(
                [np.correlate(series[1:], series[:block_size]) for series in dense]
            )
        return pa.StructArray.from_arrays(
            list(map(pa.array, zip(*sums))), ["pairs", "products"]
        )

    block_ids = sequence(floor((hour - max_lag) / block_size), floor(hour / block_size))
    entry = struct((hour - col("block") * block_size).alias("place"), "deviation")
    blocks = (
        deviations.withColumn("block", explode(block_ids))
        .groupBy("zone", phase("time_start", 1), "block")
        .agg(collect_list(entry).alias("members"))
        .select("zone", correlate("members").alias("sums"))
    )
    lags = posexplode(arrays_zip("sums.pairs", "sums.products")).alias("place", "sums")
    return (
        blocks.select("zone", lags)
        .where("sums.pairs > 0")
        .groupBy("zone", (col("place") + 1).alias("lag_hours"))
        .agg(
            F.sum("sums.pairs").cast("bigint").alias("pair_count"),
            F.sum("sums.products").alias("products"),
        )
    )


def autocorrelation(prices: DataFrame, max_lag: int = 2 * WEEK_HOURS) -> DataFrame:
    """Compute the pair count and autocorrelation per zone and lag in hours.

    Lags with no price pairs are omitted. Missing hours are not imputed and still count towards the
    lag. The autocorrelation is null for a zone with constant prices.
    """
    series = priced_hours(prices)
    sum_of_squares = when(has_variation("y"), var_pop("y") * count("y")).alias(
        "squares"
    )
    zone_stats = ensure_checkpointed(
        series.groupBy("zone").agg(avg("y").alias("mean"), sum_of_squares)
    )
    with_mean = join_lookup(series, zone_stats.drop("squares"), ["zone"], "time_start")
    sums = _compute_lagged_sums(
        with_mean.withColumn("deviation", col("y") - col("mean")), max_lag
    )
    correlation = snap_to_zero(try_divide("products", "squares")).alias(
        "autocorrelation"
    )
    return sums.join(zone_stats, "zone").select(
        "zone", "lag_hours", "pair_count", correlation
    )
