"""Average prices by day, hour of the day, weekday and month, all in UTC.

Prices are aggregated before zone labels are joined, so those joins never process raw price rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, count_if, lag, when

from wattlake.functions.times import (
    DAY_HOURS,
    day_name,
    utc_date,
    utc_hour,
    utc_month,
    utc_weekday,
)
from wattlake.operators.skew import join_lookup, join_on_demand
from wattlake.selection import DEFAULT_ZONES
from wattlake.session import ensure_checkpointed


def _price_date() -> Column:
    return utc_date("time_start").alias("price_date")


def _hour_utc() -> Column:
    return utc_hour("time_start").alias("hour_utc")


def _mean() -> Column:
    return avg("nok_per_kwh").alias("avg_nok_per_kwh")


def calendar_labels(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each price with its date, hour, weekday and zone label (null for unknown zones)."""
    labels = zones.select("zone", "zone_label")
    weekday = day_name(utc_weekday("time_start")).alias("day_of_week")
    return join_lookup(prices, labels, ["zone"], "time_start", "left").select(
        "zone",
        "time_start",
        _price_date(),
        _hour_utc(),
        weekday,
        "zone_label",
        "nok_per_kwh",
    )


def daily_means(prices: DataFrame) -> DataFrame:
    """Compute the row count and mean NOK price per zone and date."""
    return prices.groupBy("zone", _price_date()).agg(
        count("*").alias("row_count"), _mean()
    )


def daily_average(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the daily mean price of each known zone and add its label."""
    means = join_lookup(daily_means(prices), zones, ["zone"], "price_date")
    return means.select("zone", "price_date", "zone_label", "avg_nok_per_kwh")


def pivot_daily_means_by_zone(
    prices: DataFrame, zones: Sequence[str] = DEFAULT_ZONES
) -> DataFrame:
    """Pivot daily mean prices to one row per date and one column per given zone."""
    zone_columns = [
        avg(when(col("zone") == zone, col("nok_per_kwh"))).alias(zone.lower())
        for zone in dict.fromkeys(zones)
    ]
    return (
        prices.where(col("zone").isin(*zones)).groupBy(_price_date()).agg(*zone_columns)
    )


def hour_profile(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean price per known zone and hour of the day."""
    means = prices.groupBy("zone", _hour_utc()).agg(_mean()).join(zones, "zone")
    return means.select("zone", "hour_utc", "zone_label", "avg_nok_per_kwh")


def weekday_hour_average(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the mean price per known zone, weekday and hour (the heatmap in long format)."""
    means = prices.groupBy(
        "zone", utc_weekday("time_start").alias("day_no"), _hour_utc()
    ).agg(_mean())
    return means.join(zones, "zone").select(
        "zone",
        "day_no",
        day_name("day_no").alias("day_of_week"),
        "hour_utc",
        "avg_nok_per_kwh",
    )


def weekly_heatmap(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute mean prices per known zone and weekday, pivoted by hour into columns h00 to h23."""
    hour_filters = {
        f"h{hour:02d}": col("hour_utc") == hour for hour in range(DAY_HOURS)
    }
    means = [
        avg(when(cond, col("nok_per_kwh"))).alias(name)
        for name, cond in hour_filters.items()
    ]
    return (
        prices.select(
            "zone",
            utc_weekday("time_start").alias("day_no"),
            _hour_utc(),
            "nok_per_kwh",
        )
        .groupBy("zone", "day_no")
        .agg(*means)
        .join(zones, "zone")
        .select(
            "zone", "day_no", day_name("day_no").alias("day_of_week"), *hour_filters
        )
    )


def build_monthly_report(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute monthly statistics per known zone, with the previous month's and the area's mean."""
    price = col("nok_per_kwh")
    # The window runs after aggregation, so it processes at most twelve rows per zone and year.
    zone_window = Window.partitionBy("zone").orderBy("month_start")
    is_consecutive = lag("month_start").over(zone_window) == add_months(
        "month_start", -1
    )
    monthly_stats = (
        prices.where(price.isNotNull())
        .groupBy("zone", utc_month("time_start").alias("month_start"))
        .agg(
            count("*").alias("price_count"),
            avg(price).alias("avg_nok"),
            F.min(price).alias("min_nok"),
            F.max(price).alias("max_nok"),
            count_if(price < 0).alias("negative_count"),
        )
        .withColumn(
            "previous_avg", when(is_consecutive, lag("avg_nok").over(zone_window))
        )
    )
    zone_stats = ensure_checkpointed(
        monthly_stats.join(zones.select("zone", "area"), "zone")
    )
    area_means = zone_stats.groupBy("area", "month_start").agg(
        avg("avg_nok").alias("area_avg")
    )
    with_area_avg = join_on_demand(
        zone_stats, area_means, ["area", "month_start"], "zone", "left"
    )
    return with_area_avg.select(*monthly_stats.columns, "area_avg")
