"""Build dashboard panel tables for a single selection or for every market area."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from wattlake.errors import ArgumentError
from wattlake.functions.times import utc_date
from wattlake.jobs.reports import Report, summary
from wattlake.operators import backtest, distribution, profiles, spreads, summaries
from wattlake.operators.skew import join_lookup
from wattlake.selection import DEFAULT_ZONES, DateArg, Selection, ZonesArg
from wattlake.session import cached, ensure_checkpointed, run_concurrently
from wattlake.sources.formats import write_files
from wattlake.sources.store import Prices, select_prices
from wattlake.sources.versions import VersionedFolder

DASHBOARD = "dashboard"
STORE_SUMMARY = "store_summary"

# Panels in the default view. Each is computed from the selected prices and zones.
PANELS = {
    "daily_means": profiles.daily_average,
    "daily_spread": spreads.area_spread,
    "hour_profile": profiles.hour_profile,
    "weekday_hour_means": profiles.weekday_hour_average,
    "box_statistics": distribution.box_summary,
    "descriptive_statistics": lambda prices, _: distribution.describe(prices),
    "backtest_errors": lambda prices, _: backtest.build_report(prices),
    "headline_figures": summaries.headline_figures,
}
# Panels computed on demand, when a user opens them.
DETAIL_PANELS = {
    "hourly_prices": profiles.calendar_labels,
    "weekly_heatmap": profiles.weekly_heatmap,
    "box_outliers": distribution.box_outliers,
    "latest_forecasts": lambda prices, _: backtest.predict_latest_folds(prices),
    "residual_histogram": lambda prices, _: backtest.residual_histogram(prices),
    "raw_data": lambda prices, _: summaries.list_prices_newest_first(prices),
}


@dataclass(frozen=True)
class DashboardView:
    """The prices and zones for one selection, with the unfiltered prices in ``stored``."""

    prices: DataFrame
    zones: DataFrame
    stored: Prices

    @property
    def has_data(self) -> bool:
        """Whether the selection contains any prices."""
        return not self.prices.isEmpty()

    def panel(self, name: str) -> DataFrame:
        """Compute the table for ``STORE_SUMMARY`` or a panel in ``PANELS`` or ``DETAIL_PANELS``."""
        if name == STORE_SUMMARY:
            return summary(self.stored).rows
        return (PANELS | DETAIL_PANELS)[name](self.prices, self.zones)


def view(
    prices: Prices,
    known_zones: DataFrame,
    zones: ZonesArg = DEFAULT_ZONES,
    start: DateArg = None,
    end: DateArg = None,
) -> DashboardView:
    """Build a view that compares the requested zones as one area, ignoring unknown zones.

    Missing dates fall back to those zones' default window. A reversed date range or an empty zone
    list is rejected.
    """
    selection = Selection.parse(zones, start, end)
    if not selection.zones:
        raise ArgumentError("a dashboard view needs at least one zone")
    valid_zone_codes = selection.known_among(known_zones)
    if not (selection.start and selection.end):
        window = summaries.default_window(
            select_prices(prices, Selection()), valid_zone_codes
        ).first()
        start = selection.start or window.window_start
        end = selection.end or window.window_end
    is_selected = col("zone").isin(list(valid_zone_codes))
    selected_zones = known_zones.where(is_selected).withColumn(
        "area", lit(",".join(valid_zone_codes))
    )
    selected_prices = select_prices(
        prices, Selection.parse(selection.zones, start, end)
    ).where(is_selected)
    return DashboardView(selected_prices, selected_zones, prices)


def refresh_dashboard(prices: Prices, known_zones: DataFrame, gold_dir: str) -> Report:
    """Publish the default view for every market area and return the headline figures.

    Prices are filtered to each area's default window once and cached. All panels are computed
    concurrently, and readers switch to the new version of every panel at the same time.
    """
    all_prices = select_prices(prices, Selection())
    spark = all_prices.sparkSession
    zone_ranges = ensure_checkpointed(
        summaries.summarize_zones(all_prices).select("zone", "first_obs", "last_obs")
    )
    windows = ensure_checkpointed(
        summaries.compute_area_windows(zone_ranges, known_zones)
    )
    selected_prices = (
        join_lookup(
            all_prices, windows.drop("zone_label", "area"), ["zone"], "time_start"
        )
        .where(utc_date("time_start").between(col("window_start"), col("window_end")))
        .select("zone", "time_start", "nok_per_kwh")
    )

    def write_panel(folder: str, name: str) -> None:
        write_files(
            PANELS[name](selected_prices, windows), f"{folder}/{name}", "parquet"
        )

    with cached(selected_prices), VersionedFolder(
        spark, f"{gold_dir}/{DASHBOARD}"
    ).replacing() as folder:
        run_concurrently(spark, [partial(write_panel, folder, name) for name in PANELS])
    headlines = read_panel(spark, gold_dir, "headline_figures").select(
        "zone",
        "area",
        "window_start",
        "window_end",
        "row_count",
        "latest_nok",
        "avg_nok",
    )
    return Report(headlines, not zone_ranges.isEmpty())


def read_panel(spark: SparkSession, gold_dir: str, name: str) -> DataFrame:
    """Read the latest published version of a panel."""
    panels_dir = VersionedFolder(spark, f"{gold_dir}/{DASHBOARD}").contents()
    return spark.read.parquet(f"{panels_dir}/{name}")
