"""Plans that run each streaming job until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattlake.plans.loading import create_seeded_lake
from wattlake.schemas import BATCH_COLUMNS
from wattlake.sources.inputs import stream_table
from wattlake.sources.lake import Lake
from wattlake.streaming import boards, ingest, monitors


def stream_ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze files into a seeded price table and return the resulting prices."""
    lake = create_seeded_lake(spark, data_dir, "stream-files")
    ingest.ingest_files(
        stream_table(spark, data_dir, "bronze_files"), lake
    ).awaitTermination()
    return lake.store.prices()


def stream_load_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream bronze files into a new table and return the rejected files and records."""
    lake = Lake.scratch(spark, "stream-problems")
    ingest.ingest_files(
        stream_table(spark, data_dir, "bronze_files"), lake
    ).awaitTermination()
    return lake.store.problems.read().select(
        col("input").alias("file_name"), "seq", "reason"
    )


def stream_clean_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and upsert the raw feed, returning each hour's latest price and source payload ID."""
    lake = Lake.scratch(spark, "stream-records")
    ingest.ingest_records(
        stream_table(spark, data_dir, "raw_prices"), lake
    ).awaitTermination()
    return lake.store.read().select(*BATCH_COLUMNS, "payload_id", "received_at")


def stream_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means from the latest version of each price in the raw feed."""
    lake = Lake.scratch(spark, "stream-daily-means")
    raw_prices = stream_table(spark, data_dir, "raw_prices")
    ingest.maintain_daily_means(raw_prices, lake).awaitTermination()
    price_count = col("row_count").alias("price_count")
    return lake.daily_means.read().select(
        "zone", "price_date", price_count, "avg_nok_per_kwh"
    )


def stream_latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed and return the latest price for each zone."""
    lake = Lake.scratch(spark, "stream-board")
    boards.track_latest_prices(
        stream_table(spark, data_dir, "raw_prices"), lake
    ).awaitTermination()
    return boards.get_latest_prices_table(lake).read()


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly request and failure counts for the price API."""
    lake = Lake.scratch(spark, "stream-health")
    fetches = stream_table(spark, data_dir, "price_fetches")
    boards.track_fetch_health(fetches, lake).awaitTermination()
    return boards.get_fetch_health_table(lake).read()


def stream_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored prices and return the anomaly alerts that remain active."""
    lake = Lake.scratch(spark, "stream-alerts")
    monitors.raise_alerts(
        stream_table(spark, data_dir, "spot_prices"), lake
    ).awaitTermination()
    return monitors.get_alerts_table(lake).read()


def stream_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all stored prices and return baseline error metrics per zone and day."""
    lake = Lake.scratch(spark, "stream-errors")
    monitors.score_forecasts(
        stream_table(spark, data_dir, "spot_prices"), lake
    ).awaitTermination()
    return monitors.get_forecast_errors_table(lake).read()
