"""Partition prices across the tasks that write many overlapping downloads.

Each price appears in many downloads. Downloads with the same zones and nearby dates are assigned to
the same task, so a price is shuffled once per task that needs it and replicated only in that task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, collect_list, desc, struct

from wattlake.functions.times import int_divide, utc_date
from wattlake.operators.date_ranges import (
    clamp_date_ranges,
    join_by_zone_and_date_range,
    explode_zones,
)
from wattlake.operators.ordering import with_running_total
from wattlake.operators.requests import compute_daily_counts
from wattlake.operators.skew import join_materialized_lookup
from wattlake.session import estimate_sort_partitions, stored, checkpoint_with_sums

# Size of a row serialized as text with its folder name, relative to a stored row.
ROW_WEIGHT = 2

_ZONE_DAY_KEY = ["zone", "price_date"]


def dealt_prices(
    downloads: DataFrame, prices: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the prices with their target ``folders`` per partition, and each distinct ``folder``.

    ``downloads`` are selections with a ``folder`` each; those without prices are omitted. Output is
    balanced across partitions. A large download spans consecutive partitions, latest dates first.
    """
    counts = stored(compute_daily_counts(prices))
    locality_key = struct(array_min("zones"), "start_date").alias("likeness")
    selections = downloads.select(
        "request_id", "folder", "zones", "start_date", "end_date", locality_key
    )
    download_days, row_count = checkpoint_with_sums(
        join_by_zone_and_date_range(
            clamp_date_ranges(explode_zones(selections), counts), counts
        )
        .groupBy("likeness", "folder", "price_date")
        .agg(collect_list("zone").alias("zones"), F.sum("count").alias("count")),
        col("count"),
    )
    num_partitions = estimate_sort_partitions(
        prices.sparkSession, ROW_WEIGHT * row_count
    )
    order = ["likeness", "folder", desc("price_date")]
    assignments = stored(
        explode_zones(with_running_total(download_days, [], order, col("count")))
        .groupBy(
            *_ZONE_DAY_KEY,
            int_divide(col("before"), row_count // num_partitions + 1)
            .cast("int")
            .alias("task")
        )
        .agg(collect_list("folder").alias("folders"))
    )
    prices_with_date = prices.withColumn("price_date", utc_date("time_start"))
    assigned_prices = join_materialized_lookup(
        prices_with_date, assignments, _ZONE_DAY_KEY, "time_start", counts=counts
    )
    return (
        assigned_prices.repartitionById(num_partitions, "task"),
        download_days.select("folder").distinct(),
    )
