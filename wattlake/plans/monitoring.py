"""Data-quality monitoring of the stored prices and of the raw feed."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.operators import (
    anomalies,
    cleaning,
    feed,
    grid,
    payloads,
    quality,
    resampling,
    rolling,
)
from wattlake.schemas import PRICE_KEY
from wattlake.sources.inputs import read_table, read_tables


def rolling_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day mean and standard deviation of each zone's price."""
    stats_df = rolling.with_rolling_stats(read_table(spark, data_dir, "spot_prices"))
    return stats_df.select(*PRICE_KEY, "value_count", "rolling_mean", "rolling_std")


def flag_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all prices, flagging those over three standard deviations from the rolling mean."""
    flagged_df = anomalies.flag_anomalies(read_table(spark, data_dir, "spot_prices"))
    return flagged_df.select(*PRICE_KEY, "nok_per_kwh", "is_anomaly")


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive anomalous prices into episodes."""
    return anomalies.anomaly_episodes(read_table(spark, data_dir, "spot_prices"))


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spike and dip counts and the latest anomaly timestamp for each zone."""
    return anomalies.anomaly_summary(read_table(spark, data_dir, "spot_prices"))


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's prices on a regular hourly grid, with nulls for missing hours."""
    return grid.hourly_grid(read_table(spark, data_dir, "spot_prices"))


def fill_missing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each missing price from the same hour of the latest earlier week with a price."""
    return grid.fill_missing_hours(read_table(spark, data_dir, "spot_prices"))


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive missing hours in the stored series."""
    return quality.coverage_gaps(read_table(spark, data_dir, "spot_prices"))


def delivery_day_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each zone's delivery days have the expected 23, 24 or 25 hours."""
    return quality.check_delivery_day_completeness(
        read_table(spark, data_dir, "spot_prices")
    )


def store_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored rows per zone that would distort statistics or be excluded from a backtest."""
    return quality.compute_quality_metrics(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def exchange_rate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored prices whose NOK value is inconsistent with the EUR value and exchange rate."""
    return quality.find_exchange_rate_mismatches(
        read_table(spark, data_dir, "spot_prices")
    )


def reconcile_bronze_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the latest bronze prices that are missing or different in the stored table."""
    files_df, prices_df = read_tables(spark, data_dir, "bronze_files", "spot_prices")
    bronze_df = cleaning.get_latest_prices(
        payloads.extract_accepted_records(payloads.validate_files(files_df))
    )
    return quality.find_unreconciled_prices(bronze_df, prices_df)


def feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, invalid, superseded and current raw records per zone."""
    return feed.feed_quality(read_table(spark, data_dir, "raw_prices"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct zones and hours that the raw feed delivered each day."""
    return feed.estimate_coverage(read_table(spark, data_dir, "raw_prices"))


def price_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each hourly price with its validity period (SCD Type 2)."""
    return feed.build_revision_history(read_table(spark, data_dir, "raw_prices"))


def resample_to_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample quarter-hour, offset and overlapping intervals to time-weighted hourly prices."""
    return resampling.hourly_prices(read_table(spark, data_dir, "spot_prices"))
