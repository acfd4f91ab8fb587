"""Plans for backtesting the weekly seasonal naive baseline and alternative forecast models."""

from pyspark.sql import DataFrame, SparkSession

from wattlake.jobs import ingest, reports
from wattlake.operators import backtest, feed, forecasts, learning, seasonality
from wattlake.sources.inputs import read_table, read_tables
from wattlake.sources.lake import Lake


def backtest_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return walk-forward error metrics per zone for the weekly seasonal naive baseline."""
    return reports.backtest(read_table(spark, data_dir, "spot_prices")).rows


def backtest_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which known or stored zones have the eight days of history a backtest requires."""
    return backtest.check_readiness(
        *read_tables(spark, data_dir, "spot_prices", "bidding_zones")
    )


def raw_to_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and load raw records into a new price table, then backtest every zone on it."""
    store = Lake.scratch(spark, "raw-to-backtest").store
    ingest.load_raw_records(store, read_table(spark, data_dir, "raw_prices"))
    return reports.backtest(store).rows.select("zone", "hours_evaluated", "mae", "rmse")


def backtest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the actual price, forecast and residual for each evaluated hour."""
    return backtest.compute_predictions(read_table(spark, data_dir, "spot_prices"))


def backtest_fold_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for each walk-forward fold."""
    return backtest.compute_fold_errors(read_table(spark, data_dir, "spot_prices"))


def backtest_last_two_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast prices for each zone's last 14 evaluated days."""
    return backtest.predict_latest_folds(read_table(spark, data_dir, "spot_prices"))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 60-bin histogram of forecast residuals per zone."""
    return backtest.residual_histogram(read_table(spark, data_dir, "spot_prices"))


def backtest_lag_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per zone for seasonal lags of two days, one week and two weeks."""
    return backtest.sweep_season_lags(read_table(spark, data_dir, "spot_prices"))


def backtest_error_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forecast errors across all zones by weekday and hour."""
    return backtest.compute_error_profile(read_table(spark, data_dir, "spot_prices"))


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of absolute error by hour of day."""
    return backtest.compute_error_quantiles(read_table(spark, data_dir, "spot_prices"))


def backtest_without_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's MAE with and without anomalous prices."""
    return backtest.compare_errors_without_anomalies(
        read_table(spark, data_dir, "spot_prices")
    )


def backtest_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a point-in-time backtest of the baseline using only prices received by forecast time."""
    return feed.backtest_as_known(read_table(spark, data_dir, "raw_prices"))


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the baseline forecast for the 24 hours after each zone's last observation."""
    return forecasts.next_day(read_table(spark, data_dir, "spot_prices"))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 80% prediction intervals for each zone's last week of baseline forecasts."""
    return forecasts.compute_prediction_intervals(
        read_table(spark, data_dir, "spot_prices")
    )


def smoothed_seasonal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest exponential smoothing per hour of the week against the baseline."""
    return forecasts.backtest_exponential_smoothing(
        read_table(spark, data_dir, "spot_prices")
    )


def fit_lag_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each zone's price on its one-day and one-week lags."""
    return forecasts.lag_regression(read_table(spark, data_dir, "spot_prices"))


def walk_forward_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return error metrics for a model refitted before each fold and for the baseline."""
    return forecasts.walk_forward_refit(read_table(spark, data_dir, "spot_prices"))


def learned_day_ahead_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last week with both the baseline and a global model trained on all zones."""
    return learning.day_ahead_forecast(read_table(spark, data_dir, "spot_prices"))


def learned_spike_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a price spike per zone and day for the last four weeks."""
    return learning.spike_risk(read_table(spark, data_dir, "spot_prices"))


def price_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's price autocorrelation at every hourly lag up to two weeks."""
    return seasonality.autocorrelation(read_table(spark, data_dir, "spot_prices"))
