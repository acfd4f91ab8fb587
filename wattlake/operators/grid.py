"""Regular hourly grids and lagged prices for each zone.

A zone's grid steps by one hour from its first row up to its last. Work is partitioned by *lane*,
a seasonal subseries: the rows of one zone that are whole periods apart, such as all its Mondays
at 08:00. A weekly lane holds at most one row per week however dense the zone is, and a seasonal
forecast only reads its own lane. One shuffle therefore serves both grid and forecast, and no task
has to process a whole zone.
"""

from collections.abc import Mapping
from math import gcd

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    least,
    lit,
    nth_value,
    sequence,
    unix_micros,
    when,
)

from wattlake.functions.times import (
    DAY_HOURS,
    HOUR_MICROS,
    WEEK_HOURS,
    hours_between,
    phase,
    add_hours,
    utc_date,
    utc_hour,
)
from wattlake.session import estimate_sort_partitions, checkpoint_with_sums


def with_lane_columns(prices: DataFrame, period: int) -> DataFrame:
    """Add the partition and sort columns used by ``lane_window``."""
    return prices.withColumns(
        {"lane": phase("time_start", period), "tick": unix_micros("time_start")}
    )


def lane_window() -> WindowSpec:
    """Return a window partitioned by zone and lane and ordered by time."""
    return Window.partitionBy("zone", "lane").orderBy("tick")


def earlier(col_name: str, lag_hours: int, period: int) -> Column:
    """Return the column's value exactly ``lag_hours`` earlier, or null if there is no such row.

    The lane ``period`` must divide ``lag_hours``.
    """
    window = lane_window()
    lag_micros = lag_hours * HOUR_MICROS
    if lag_hours == period:
        is_adjacent = lag("tick").over(window) == col("tick") - lag_micros
        return when(is_adjacent, lag(col_name).over(window))
    return F.first(col_name).over(window.rangeBetween(-lag_micros, -lag_micros))


def priced_hours(prices: DataFrame) -> DataFrame:
    """Select ``zone``, ``time_start`` and the NOK price as ``y``, dropping null prices."""
    series = prices.select("zone", "time_start", col("nok_per_kwh").alias("y"))
    return series.where(col("y").isNotNull())


def build_day_vectors(prices: DataFrame) -> DataFrame:
    """Build an array of 24 ``prices`` per zone, UTC date and sub-hour ``offset``; gaps are null."""
    hourly_prices = [
        F.max(when(col("hour") == hour, col("y"))) for hour in range(DAY_HOURS)
    ]
    day_keys = [
        utc_date("time_start").alias("price_date"),
        phase("time_start", 1).alias("offset"),
    ]
    return (
        priced_hours(prices)
        .select("zone", *day_keys, utc_hour("time_start").alias("hour"), "y")
        .groupBy("zone", "price_date", "offset")
        .agg(array(*hourly_prices).alias("prices"))
    )


def with_earlier_prices(prices: DataFrame, lags: Mapping[str, int]) -> DataFrame:
    """Return each price as ``y`` with its zone's lagged prices; ``lags`` maps names to hours.

    Rows need not be on the grid: any two rows exactly one lag apart are matched.
    """
    period = gcd(*lags.values())
    lag_cols = [earlier("y", hours, period).alias(name) for name, hours in lags.items()]
    return with_lane_columns(priced_hours(prices), period).select(
        "zone", "time_start", "y", *lag_cols
    )


def compute_grid_bounds(prices: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each zone's ``first_start``, grid length ``grid_hours`` and any ``extra_aggs``."""
    first = F.min("time_start")
    last = F.max("time_start")
    return prices.groupBy("zone").agg(
        first.alias("first_start"),
        (hours_between(first, last) + 1).alias("grid_hours"),
        *extra_aggs,
    )


def compute_grids_and_task_count(
    prices: DataFrame, period: int
) -> tuple[DataFrame, int]:
    """Eagerly compute grid bounds and the task count needed to sort lanes in bounded memory."""
    rows_per_zone = col("count") + least("grid_hours", lit(period))
    grids, row_count = checkpoint_with_sums(
        compute_grid_bounds(prices, count("*").alias("count")), rows_per_zone
    )
    return grids.drop("count"), estimate_sort_partitions(prices.sparkSession, row_count)


def build_grid_lanes(
    prices: DataFrame,
    period: int,
    grids: DataFrame | None = None,
    num_partitions: int | None = None,
    **window_exprs: Column,
) -> DataFrame:
    """Return the rows aligned to their zone's grid, with its bounds and a zero-based ``hour_no``.

    Each lane of a grid starts with a header row one period before its first hour, with a negative
    ``hour_no`` and null values. Headers are shuffled with the prices and propagate the bounds
    through their lane, which avoids a join on zone. Off-grid lanes get no header.
    ``window_exprs`` names expressions over ``lane_window`` to compute in the same pass. ``grids``
    overrides ``compute_grid_bounds(prices)``; the prices must then lie within those bounds.
    ``num_partitions`` sets the number of partitions used to sort the lanes.
    """
    slots = sequence(lit(0), least(col("grid_hours"), lit(period)) - 1)
    headers = (
        (compute_grid_bounds(prices) if grids is None else grids)
        .withColumn("slot", explode(slots))
        .withColumn("time_start", add_hours("first_start", col("slot") - period))
        .drop("slot")
    )
    running_window = lane_window().rowsBetween(Window.unboundedPreceding, 0)
    bounds = {
        name: nth_value(name, 1).over(running_window)
        for name in ("first_start", "grid_hours")
    }
    lanes = with_lane_columns(
        prices.unionByName(headers, allowMissingColumns=True), period
    )
    return (
        (
            lanes
            if num_partitions is None
            else lanes.repartition(num_partitions, "zone", "lane")
        )
        .withColumns(bounds | window_exprs)
        .where(col("first_start").isNotNull())
        .withColumn("hour_no", hours_between("first_start", "time_start"))
    )


def build_dense_lanes(
    prices: DataFrame, period: int = WEEK_HOURS, grids: DataFrame | None = None
) -> DataFrame:
    """Return a row for every grid hour, including missing hours, still partitioned by lane.

    Each row is exploded to cover the missing hours up to the next row in its lane.
    """
    series = prices.select("zone", "time_start", "nok_per_kwh")
    lanes = build_grid_lanes(
        series, period, grids, next_start=lead("time_start").over(lane_window())
    )
    end_hour = coalesce(hours_between("first_start", "next_start"), "grid_hours") - 1
    is_stored = col("hour") == col("hour_no")
    time_start = add_hours("first_start", col("hour"))
    return (
        lanes.withColumn("hour", explode(sequence("hour_no", end_hour, lit(period))))
        .where(col("hour") >= 0)
        .select(
            "zone",
            "lane",
            "grid_hours",
            unix_micros(time_start).alias("tick"),
            time_start.alias("time_start"),
            col("hour").alias("hour_no"),
            is_stored.alias("is_stored"),
            when(is_stored, col("nok_per_kwh")).alias("nok_per_kwh"),
        )
    )


def hourly_grid(prices: DataFrame) -> DataFrame:
    """Return one row per zone and grid hour. Missing prices are left null, not imputed."""
    return build_dense_lanes(prices).select(
        "zone", "time_start", "hour_no", "is_stored", "nok_per_kwh"
    )


def fill_missing_hours(prices: DataFrame) -> DataFrame:
    """Return grid hours without a price, forward-filled from the same hour of earlier weeks."""
    running_window = lane_window().rowsBetween(Window.unboundedPreceding, 0)
    priced_at = when(col("nok_per_kwh").isNotNull(), col("time_start"))
    return (
        build_dense_lanes(prices)
        .withColumns(
            {
                "filled_nok": F.last("nok_per_kwh", ignorenulls=True).over(
                    running_window
                ),
                "filled_from": F.max(priced_at).over(running_window),
            }
        )
        .where(col("nok_per_kwh").isNull())
        .select("zone", "time_start", "filled_nok", "filled_from")
    )
