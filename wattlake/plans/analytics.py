"""Dashboard analytics queries: means, spreads and distributions."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.jobs import dashboard
from wattlake.operators import distribution, learning, profiles, spreads, summaries
from wattlake.sources.inputs import read_table, read_tables
from wattlake.sources.lake import Lake


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each market area's default view, and return its windows and KPIs."""
    prices, zones = read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    return dashboard.refresh_dashboard(
        prices, zones, Lake.scratch(spark, "dashboard").gold_dir
    ).rows


def calendar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored price with its UTC date, hour, weekday and zone label."""
    return profiles.calendar_labels(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def zone_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latest and mean price for every known zone."""
    return summaries.compute_zone_kpis(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def default_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored date range and the analysis window shared by the default zones."""
    return summaries.default_window(read_table(spark, data_dir, "spot_prices"))


def daily_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per known zone and day."""
    return profiles.daily_average(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def daily_zone_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot daily mean prices into one column per default zone."""
    return profiles.pivot_daily_means_by_zone(
        read_table(spark, data_dir, "spot_prices")
    )


def hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per known zone and hour of day."""
    return profiles.hour_profile(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def weekly_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a weekday-by-hour matrix of mean prices for each known zone."""
    return profiles.weekly_heatmap(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def weekday_hour_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean price per zone, weekday and hour, in long format for charting tools."""
    prices, zones = read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    return profiles.weekday_hour_average(prices, zones)


def monthly_price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each known zone's monthly statistics with the previous month and its market area."""
    return profiles.build_monthly_report(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def zone_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spread between the highest- and lowest-priced known zones."""
    return spreads.daily_spread(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def area_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily spread within each market area that has multiple zones."""
    return spreads.area_spread(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def zone_pair_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly spread and correlation for each zone pair within a market area."""
    return spreads.compute_pair_spreads(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def zone_area_spreads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the deviation of each zone's hourly prices from its market area's mean."""
    return spreads.compute_area_deviations(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def coupled_zone_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of price-coupled zones for each month."""
    return spreads.find_coupled_groups(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def describe_prices(
    spark: SparkSession, data_dir: str, rounded: bool = False
) -> DataFrame:
    """Compute descriptive price statistics per zone, optionally rounded to four decimals."""
    statistics = distribution.describe(read_table(spark, data_dir, "spot_prices"))
    return summaries.round_for_display(statistics) if rounded else statistics


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly price quantiles for the whole market."""
    return distribution.compute_monthly_quantiles(
        read_table(spark, data_dir, "spot_prices")
    )


def box_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier count for each known zone."""
    return distribution.box_summary(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def box_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual prices outside their zone's box-plot fences."""
    return distribution.box_outliers(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def sigma_clip_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's baseline price by three-sigma clipping until convergence."""
    return distribution.sigma_clip(read_table(spark, data_dir, "spot_prices"))


def cluster_day_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the days of all zones into four typical hourly price profiles."""
    return learning.cluster_day_shapes(read_table(spark, data_dir, "spot_prices"))
