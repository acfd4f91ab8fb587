"""Live dashboard tables whose state is small enough for Spark's built-in streaming aggregation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wattlake.functions.times import utc_date
from wattlake.operators.cleaning import recency_ranking, valid_records
from wattlake.operators.ordering import keep_top_per_key
from wattlake.operators.runs import fetch_health
from wattlake.sources.lake import Lake
from wattlake.sources.tables import KeyedTable
from wattlake.streaming.runner import start_stream

LATEST_PRICES_SCHEMA = (
    "zone string, time_start timestamp, nok_per_kwh double, eur_per_kwh double, "
    "received_at timestamp"
)
FETCH_HEALTH_SCHEMA = (
    "window_start timestamp, fetches bigint, http_errors bigint, no_answer bigint, "
    "error_share double"
)


def get_latest_prices_table(lake: Lake) -> KeyedTable:
    """Return the table holding the latest price for each zone."""
    return KeyedTable(
        lake.spark, f"{lake.gold_dir}/latest_prices", LATEST_PRICES_SCHEMA, ["zone"]
    )


def track_latest_prices(
    raw_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain the current record for each zone's latest start time. State is one row per zone."""
    ranking = [col("time_start"), *recency_ranking(raw_df.columns)]
    latest_df = keep_top_per_key(valid_records(raw_df), ["zone"], ranking)
    stream_dir = lake.stream_dir("latest_prices")
    return start_stream(
        latest_df, stream_dir, get_latest_prices_table(lake).merge, trigger_interval
    )


def get_fetch_health_table(lake: Lake) -> KeyedTable:
    """Return the table of hourly request and failure counts for the price service."""
    path = f"{lake.gold_dir}/fetch_health"
    year = F.year(utc_date("window_start"))
    return KeyedTable(lake.spark, path, FETCH_HEALTH_SCHEMA, ["window_start"], year)


def track_fetch_health(
    fetches: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Aggregate the fetch log stream by hour. State is one row per hour of history."""
    stream_dir = lake.stream_dir("fetch_health")
    return start_stream(
        fetch_health(fetches),
        stream_dir,
        get_fetch_health_table(lake).merge,
        trigger_interval,
    )
