"""Plans for loading prices: ingestion, bronze landing, replay, cleaning and upserts."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wattlake.functions.json_arrays import json_array_size
from wattlake.jobs import gold, ingest
from wattlake.operators import batches, cleaning, payloads, summaries
from wattlake.schemas import BATCH_COLUMNS, NUMBER_COLUMNS, PRICE_KEY
from wattlake.sources.inputs import read_table, read_tables
from wattlake.sources.lake import Lake

FIRST_RUN_CUTOFF = datetime(2025, 4, 14, tzinfo=UTC)


def create_seeded_lake(spark: SparkSession, data_dir: str, purpose: str) -> Lake:
    """Create a scratch lake with its price table seeded from the spot prices in `data_dir`."""
    lake = Lake.scratch(spark, purpose)
    lake.store.load(read_table(spark, data_dir, "spot_prices"))
    return lake


def ingest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land, clean and upsert all API responses, then return the stored prices."""
    lake = create_seeded_lake(spark, data_dir, "ingest")
    ingest.ingest(lake, read_table(spark, data_dir, "price_fetches"))
    return lake.store.prices()


def ingest_restart(
    spark: SparkSession, data_dir: str, stop_at: datetime = FIRST_RUN_CUTOFF
) -> DataFrame:
    """Ingest into a new table until `stop_at`, resume in a second run and return the prices."""
    fetches = read_table(spark, data_dir, "price_fetches")
    lake = Lake.scratch(spark, "restart")
    ingest.resume_ingest(
        lake, fetches.where(col("fetched_at") < stop_at), save_bronze=False
    )
    reopened_lake = Lake(spark, lake.root)
    ingest.resume_ingest(reopened_lake, fetches, save_bronze=False)
    return reopened_lake.store.prices()


def quick_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize an empty lake, ingest all fetches and summarize each zone."""
    lake = Lake.scratch(spark, "quick-start")
    lake.initialise()
    ingest.ingest(lake, read_table(spark, data_dir, "price_fetches"))
    return summaries.summarize_zones(lake.store.prices())


def land_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write raw responses to the bronze layer, then read back each file's JSON array length."""
    lake = Lake.scratch(spark, "landing")
    ingest.land_bronze(
        lake, *read_tables(spark, data_dir, "price_fetches", "ingest_runs")
    )
    element_count = json_array_size("content").alias("elements")
    return lake.bronze.files().select("file_name", "fetch_id", element_count)


def replay_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the price table using only the bronze files."""
    store = Lake.scratch(spark, "replay").store
    ingest.replay(store, read_table(spark, data_dir, "bronze_files"))
    return store.prices()


def read_bronze_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw bronze records with the zone and delivery date parsed from the file name."""
    return payloads.extract_raw_file_records(
        read_table(spark, data_dir, "bronze_files")
    )


def check_bronze_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each bronze file's name, structure, keys and timestamps for replay."""
    return payloads.summarize_file_validation(
        payloads.validate_files(read_table(spark, data_dir, "bronze_files"))
    )


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid raw records in UTC, deduplicated by payload, zone and start time."""
    cleaned = cleaning.clean_prices(read_table(spark, data_dir, "raw_prices"))
    return cleaned.select("payload_id", *PRICE_KEY, "time_end", "seq", *NUMBER_COLUMNS)


def first_published_prices(
    spark: SparkSession,
    data_dir: str,
    order_by: Sequence[str] = ("received_at", "payload_id", "seq"),
) -> DataFrame:
    """Return each hour's first published price from the raw feed, ignoring later revisions."""
    first_prices = cleaning.first_prices(
        read_table(spark, data_dir, "raw_prices"), order_by
    )
    return first_prices.select(*BATCH_COLUMNS, "received_at")


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw records dropped by cleaning and return them with rejection reasons."""
    lake = Lake.scratch(spark, "quarantine")
    rejected = ingest.quarantine_rejects(
        lake, read_table(spark, data_dir, "raw_prices")
    )
    start_text = col("time_start").alias("start_text")
    return rejected.select("payload_id", "seq", "zone", start_text, "reason")


def upsert_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all batches of new and corrected prices, then return the stored prices."""
    store = create_seeded_lake(spark, data_dir, "upsert").store
    ingest.upsert_batches(store, read_table(spark, data_dir, "price_batches"))
    return store.prices()


def upsert_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert and report inserted, changed and unchanged row counts per batch."""
    return batches.build_change_report(
        *read_tables(spark, data_dir, "spot_prices", "price_batches")
    )


def refresh_daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gold daily means table, then incrementally refresh it for the upserted batches."""
    lake = create_seeded_lake(spark, data_dir, "daily-means")
    gold.build_daily_means(lake)
    gold.upsert_and_refresh(lake, read_table(spark, data_dir, "price_batches"))
    return lake.daily_means.read()
