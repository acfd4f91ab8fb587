"""Build the gold table of daily means and refresh it incrementally when prices change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, trunc

from wattlake.functions.times import utc_date
from wattlake.jobs.ingest import LoadReport, upsert_batches
from wattlake.operators.batches import filter_applied_rows
from wattlake.operators.profiles import daily_means
from wattlake.session import cached
from wattlake.sources.lake import Lake
from wattlake.sources.tables import KeyedTable


def distinct_zone_days(prices: DataFrame) -> DataFrame:
    """Return the distinct pairs of zone and UTC start date."""
    return prices.select("zone", utc_date("time_start").alias("price_date")).distinct()


def read_prices_for_days(table: KeyedTable, zone_days: DataFrame) -> DataFrame:
    """Read the given zones and dates from a month-partitioned table, scanning only their files."""
    prices = table.read_around(
        zone_days.select("zone", trunc("price_date", "month").alias("part"))
    )
    dated_prices = prices.withColumn("price_date", utc_date("time_start"))
    return dated_prices.join(zone_days, ["zone", "price_date"], "left_semi")


def build_daily_means(lake: Lake) -> None:
    """Build the full daily means table from the stored prices."""
    lake.daily_means.load(
        daily_means(lake.store.read()).withColumn("refreshed", lit(False))
    )


def refresh_daily_means(lake: Lake, changed_prices: DataFrame) -> None:
    """Recompute the daily means affected by upserted prices and mark them as refreshed.

    The refresh is idempotent because means are recomputed from the store rather than adjusted.
    """
    with cached(distinct_zone_days(changed_prices)) as zone_days:
        means = daily_means(read_prices_for_days(lake.store, zone_days))
        lake.daily_means.merge(means.withColumn("refreshed", lit(True)))


def upsert_and_refresh(lake: Lake, batches: DataFrame) -> LoadReport:
    """Upsert batches into the store and refresh the affected daily means."""
    report = upsert_batches(lake.store, batches)
    refresh_daily_means(lake, filter_applied_rows(batches, report.outcomes))
    return report
