"""Plans that query the logs of ingest runs, fetches and read requests."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.jobs import export, ingest
from wattlake.operators import requests, runs, selections
from wattlake.sources.inputs import read_table, read_tables
from wattlake.sources.lake import Lake


def _load_validated_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.validate_runs(
        *read_tables(spark, data_dir, "ingest_runs", "bidding_zones")
    )


def ingest_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests and URLs for each valid ingest run, one per day and zone."""
    return ingest.plan(
        *read_tables(spark, data_dir, "ingest_runs", "bidding_zones")
    ).requests


def ingest_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each ingest run was rejected, stopped early or completed."""
    fetches = read_table(spark, data_dir, "price_fetches")
    return runs.compute_run_status(_load_validated_runs(spark, data_dir), fetches)


def ingest_retry_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the planned (day, zone) pairs that have not yet been fetched successfully."""
    fetches = read_table(spark, data_dir, "price_fetches")
    return runs.build_retry_plan(_load_validated_runs(spark, data_dir), fetches)


def ingest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetches, failures and rows written for each ingest run."""
    return runs.build_run_report(
        *read_tables(spark, data_dir, "ingest_runs", "price_fetches")
    )


def fetch_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each failed fetch with its error message and whether a later attempt succeeded."""
    return runs.list_fetch_errors(read_table(spark, data_dir, "price_fetches"))


def check_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized arguments and validation status of each logged request."""
    return requests.validate_requests(read_table(spark, data_dir, "price_requests"))


def answer_query_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of all logged price queries."""
    return requests.answer_queries(
        *read_tables(spark, data_dir, "price_requests", "spot_prices")
    )


def answer_backtest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged backtest request for its zone and date range."""
    return requests.answer_backtests(
        *read_tables(spark, data_dir, "price_requests", "spot_prices")
    )


def answer_dashboard_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs for each logged dashboard selection."""
    tables = read_tables(
        spark, data_dir, "price_requests", "spot_prices", "bidding_zones"
    )
    return requests.answer_dashboards(*tables)


def answer_export_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all logged exports, and list their names and sizes."""
    request_log, prices = read_tables(spark, data_dir, "price_requests", "spot_prices")
    return export.export_requests(
        request_log, prices, Lake.scratch(spark, "exports").gold_dir
    )


def dashboard_selection_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard panel metrics for each logged selection of zones and dates."""
    tables = read_tables(
        spark, data_dir, "price_requests", "spot_prices", "bidding_zones"
    )
    return selections.compute_panel_metrics(*tables)


def selection_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV download for each logged selection, then read it back and summarize it."""
    tables = read_tables(
        spark, data_dir, "price_requests", "spot_prices", "bidding_zones"
    )
    return export.download_requests(*tables, Lake.scratch(spark, "downloads").gold_dir)
