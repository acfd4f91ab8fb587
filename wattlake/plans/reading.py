"""Plans that read from the price store: queries, summaries, exports and downloads."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.jobs import export, reports
from wattlake.selection import DEFAULT_QUERY_LIMIT, DEFAULT_ZONE, DateArg, ZonesArg
from wattlake.sources.inputs import read_table, read_tables
from wattlake.sources.lake import Lake


def query_prices(
    spark: SparkSession,
    data_dir: str,
    zones: ZonesArg = DEFAULT_ZONE,
    start: DateArg = "2025-03-29",
    end: DateArg = "2025-04-05",
    limit: int = DEFAULT_QUERY_LIMIT,
) -> DataFrame:
    """Return the first ``limit`` prices for the zones and date range, formatted for display."""
    return reports.query(
        read_table(spark, data_dir, "spot_prices"), zones, start, end, limit
    ).rows


def filter_prices(
    spark: SparkSession,
    data_dir: str,
    zones: ZonesArg = " no1, NO3,,No5,NO1,XX9",
    start: DateArg = "2025-01-01",
    end: DateArg = "2025-04-07",
) -> DataFrame:
    """Filter stored prices by zone and inclusive date range, normalising the zone list first."""
    return reports.filter_prices(
        read_table(spark, data_dir, "spot_prices"), zones, start, end
    )


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, date range and mean prices for each stored zone."""
    return reports.summary(read_table(spark, data_dir, "spot_prices")).rows


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole table as CSV, and read it back."""
    gold_dir = Lake.scratch(spark, "export").gold_dir
    return export.export(read_table(spark, data_dir, "spot_prices"), gold_dir).rows


def export_parquet(
    spark: SparkSession,
    data_dir: str,
    start: DateArg = "2025-01-01",
    end: DateArg = "2025-04-10",
) -> DataFrame:
    """Export a date range for all zones as Parquet, and read it back."""
    prices_df = read_table(spark, data_dir, "spot_prices")
    gold_dir = Lake.scratch(spark, "export").gold_dir
    return export.export(
        prices_df, gold_dir, start=start, end=end, file_format="Parquet"
    ).rows


def raw_data_download(
    spark: SparkSession,
    data_dir: str,
    start: DateArg = "2025-01-13",
    end: DateArg = "2025-04-13",
) -> DataFrame:
    """Write prices for known zones as a CSV download and return the rows, numbered newest first."""
    prices_df, zones_df = read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    return export.download(
        prices_df, zones_df, Lake.scratch(spark, "download").gold_dir, start, end
    ).rows
