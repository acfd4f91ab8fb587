"""Summary metrics for stored prices, and price listings formatted for display."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_sub,
    desc,
    format_string,
    greatest,
    max_by,
    when,
)

from wattlake.functions.times import format_utc_minute, utc_date
from wattlake.operators.ordering import with_global_row_number
from wattlake.operators.skew import join_lookup
from wattlake.schemas import NUMBER_COLUMNS, PRICE_KEY
from wattlake.selection import DEFAULT_ZONES

DISPLAY_DECIMALS = 4
WINDOW_DAYS = 90
# Largest limit that uses a top-k query, whose final step runs in a single task.
TOP_K_ROWS = 10_000

# Maps each column of the raw-data download to its header.
DOWNLOAD_HEADINGS = {
    "zone": "Zone",
    "time_utc": "Time (UTC)",
    "nok_per_kwh": "NOK/kWh",
    "eur_per_kwh": "EUR/kWh",
    "exr": "EXR",
    "source": "Source",
}


def round_for_display(df: DataFrame, decimals: int = DISPLAY_DECIMALS) -> DataFrame:
    """Round all double columns, with ties rounded away from zero."""
    double_columns = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns({name: F.round(name, decimals) for name in double_columns})


def summarize_zones(prices: DataFrame) -> DataFrame:
    """Compute the row count, first and last UTC date, and mean prices per zone."""
    return prices.groupBy("zone").agg(
        count("*").alias("row_count"),
        utc_date(F.min("time_start")).alias("first_obs"),
        utc_date(F.max("time_start")).alias("last_obs"),
        avg("nok_per_kwh").alias("avg_nok_per_kwh"),
        avg("eur_per_kwh").alias("avg_eur_per_kwh"),
    )


def headline_figures(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each given zone with its ``row_count``, latest timestamp and price, and mean price."""
    metrics = prices.groupBy("zone").agg(
        count("*").alias("row_count"),
        F.max("time_start").alias("latest_time"),
        max_by("nok_per_kwh", "time_start").alias("latest_nok"),
        avg("nok_per_kwh").alias("avg_nok"),
    )
    return zones.join(metrics, "zone", "left").fillna(0, ["row_count"])


def compute_zone_kpis(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the latest price, mean price and a ``has_data`` flag for every known zone."""
    has_data = (col("row_count") > 0).alias("has_data")
    metrics = headline_figures(prices, zones)
    return metrics.select(
        "zone", "zone_label", has_data, "latest_time", "latest_nok", "avg_nok"
    )


def _default_window_bounds(
    shared_end: Column, data_from: Column, data_to: Column
) -> list[Column]:
    """Return the 90-day window ending on the zones' last shared date, clamped to the data range."""
    end = coalesce(shared_end, data_to)
    start = greatest(data_from, date_sub(end, WINDOW_DAYS))
    return [start.alias("window_start"), end.alias("window_end")]


def default_window(
    prices: DataFrame, zones: Sequence[str] = DEFAULT_ZONES
) -> DataFrame:
    """Return one row with the stored date range and the default window for the selected zones."""
    data_from = F.min("first_obs")
    data_to = F.max("last_obs")
    shared_end = F.min(when(col("zone").isin(*zones), col("last_obs")))
    return summarize_zones(prices).agg(
        data_from.alias("data_from"),
        data_to.alias("data_to"),
        *_default_window_bounds(shared_end, data_from, data_to),
    )


def compute_area_windows(summary: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each zone in an area with that area's default window, from ``summarize_zones``."""
    area_zones = zones.where(col("area").isNotNull())
    data_from = summary.agg(F.min("first_obs")).scalar()
    data_to = summary.agg(F.max("last_obs")).scalar()
    windows = (
        area_zones.join(summary, "zone", "left")
        .groupBy("area")
        .agg(F.min("last_obs").alias("shared_end"))
        .select("area", *_default_window_bounds(col("shared_end"), data_from, data_to))
    )
    return join_lookup(area_zones, windows, ["area"], "zone")


def list_prices(prices: DataFrame, limit: int = 0) -> DataFrame:
    """Return the first ``limit`` prices (all if 0) by zone and time, formatted, numbered from 1."""
    rows = prices.select(*PRICE_KEY, "nok_per_kwh", "eur_per_kwh")
    if 0 < limit <= TOP_K_ROWS:
        rows = rows.orderBy(*PRICE_KEY).limit(limit)
    numbered = with_global_row_number(rows, PRICE_KEY, "place")
    if limit > 0:
        numbered = numbered.where(col("place") < limit)

    def format_price(name: str) -> Column:
        return when(
            col(name).isNotNull(), format_string(f"%.{DISPLAY_DECIMALS}f", name)
        )

    return numbered.select(
        (col("place") + 1).alias("row_no"),
        "zone",
        format_utc_minute("time_start").alias("time_text"),
        "nok_per_kwh",
        "eur_per_kwh",
        format_price("nok_per_kwh").alias("nok_text"),
        format_price("eur_per_kwh").alias("eur_text"),
    )


def select_raw_view(prices: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns of the raw-data view, followed by any ``extra_columns``."""
    time_utc = col("time_start").alias("time_utc")
    return prices.select("zone", time_utc, *NUMBER_COLUMNS, "source", *extra_columns)


def list_prices_newest_first(prices: DataFrame) -> DataFrame:
    """Return the raw-data view of all prices, numbered from 0 in descending time order."""
    numbered = with_global_row_number(
        select_raw_view(prices), [desc("time_utc"), "zone"], "row_no"
    )
    return numbered.select("zone", "time_utc", "row_no", *NUMBER_COLUMNS, "source")
