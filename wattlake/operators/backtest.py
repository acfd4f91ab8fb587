"""Walk-forward backtest of the seasonal naive baseline, for all zones at once.

The baseline forecasts each hour using the price one season earlier. After a zone's first season,
its grid is evaluated in complete 24-hour folds. The season is longer than a fold, so a fold cannot
leak into its own forecasts, and the backtest reduces to one lag and arithmetic on grid positions.
"""

from collections.abc import Sequence
from functools import reduce
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    inline,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from wattlake.errors import ArgumentError
from wattlake.functions.numbers import (
    EPSILON,
    mean_absolute_error,
    root_mean_square_error,
)
from wattlake.functions.times import (
    DAY_HOURS,
    WEEK_HOURS,
    add_hours,
    int_divide,
    utc_date,
    utc_hour,
    utc_weekday,
)
from wattlake.operators.anomalies import flag_anomalies
from wattlake.operators.grid import (
    compute_grids_and_task_count,
    build_dense_lanes,
    earlier,
    compute_grid_bounds,
    build_grid_lanes,
    lane_window,
)
from wattlake.operators.quantiles import compute_approx_quantiles
from wattlake.operators.skew import join_lookup
from wattlake.session import ensure_checkpointed, staged

FOLD_HOURS = 24
HISTOGRAM_BINS = 60
CHART_FOLDS = 14

_SERIES_COLUMNS = ["zone", "time_start", "nok_per_kwh"]


def _validate_season_lag(season_lag: int) -> None:
    if season_lag <= FOLD_HOURS:
        raise ArgumentError(
            f"a season lag must exceed {FOLD_HOURS} hours, got {season_lag}"
        )


def fold_count(grid_hours: Column, season_lag: Column | int = WEEK_HOURS) -> Column:
    """Return the number of complete folds in a grid after its first season."""
    return int_divide(greatest(grid_hours - season_lag, lit(0)), FOLD_HOURS)


def _with_folds(forecasts: DataFrame, season_lag: Column | int) -> DataFrame:
    """Drop zones without a fold. Add ``folds``, and ``fold`` and ``residual`` for evaluated hours."""
    position = col("hour_no") - season_lag
    is_evaluated = (position >= 0) & (position < col("folds") * FOLD_HOURS)
    return (
        forecasts.withColumn("folds", fold_count(col("grid_hours"), season_lag))
        .where(col("folds") > 0)
        .withColumn("fold", when(is_evaluated, int_divide(position, FOLD_HOURS)))
        .withColumnRenamed("nok_per_kwh", "y")
        .withColumn("residual", when(is_evaluated, col("y") - col("yhat")))
    )


def _forecast_stored_hours(prices: DataFrame, season_lag: int) -> DataFrame:
    """Forecast stored rows only, which is sufficient for error metrics.

    Lane header rows are retained, so a zone whose folds have no residuals still has rows.
    """
    _validate_season_lag(season_lag)
    forecast = earlier("nok_per_kwh", season_lag, season_lag)
    return _with_folds(
        build_grid_lanes(prices.select(_SERIES_COLUMNS), season_lag, yhat=forecast),
        season_lag,
    )


def _forecast_evaluated_hours(
    prices: DataFrame, season_lag: int, grids: DataFrame | None = None
) -> DataFrame:
    """Forecast every evaluated hour, including gaps."""
    _validate_season_lag(season_lag)
    forecast = F.lag("nok_per_kwh").over(lane_window())
    forecasts = build_dense_lanes(prices, season_lag, grids).withColumn(
        "yhat", forecast
    )
    return _with_folds(forecasts, season_lag).where(col("fold").isNotNull())


def _error_metrics() -> list[Column]:
    residual = col("residual")
    return [
        mean_absolute_error(residual).alias("mae"),
        root_mean_square_error(residual).alias("rmse"),
    ]


def compute_predictions(prices: DataFrame, season_lag: int = WEEK_HOURS) -> DataFrame:
    """Return actual ``y``, forecast ``yhat`` and residual per evaluated hour, including gaps."""
    forecasts = _forecast_evaluated_hours(prices, season_lag)
    return forecasts.select("zone", "time_start", "fold", "y", "yhat", "residual")


def compute_scored_predictions(
    prices: DataFrame, season_lag: int = WEEK_HOURS
) -> DataFrame:
    """Return the predictions that have both an actual and a forecast."""
    forecasts = _forecast_stored_hours(prices, season_lag).where(
        col("residual").isNotNull()
    )
    return forecasts.select("zone", "time_start", "fold", "y", "yhat", "residual")


def forecast_errors(forecasts: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``scored``, ``mae`` and ``rmse`` per key from ``y`` and ``yhat``, ignoring nulls."""
    residuals = forecasts.withColumn("residual", col("y") - col("yhat"))
    return residuals.groupBy(*keys).agg(
        count("residual").alias("scored"), *_error_metrics()
    )


def build_report(prices: DataFrame, season_lag: int = WEEK_HOURS) -> DataFrame:
    """Report days and hours evaluated, error metrics and date range for each zone with a fold."""
    hours_evaluated = col("folds") * FOLD_HOURS
    return (
        _forecast_stored_hours(prices, season_lag)
        .groupBy("zone", "first_start", "folds")
        .agg(*_error_metrics())
        .select(
            "zone",
            col("folds").alias("forecast_days"),
            hours_evaluated.alias("hours_evaluated"),
            "mae",
            "rmse",
            utc_date(add_hours("first_start", season_lag)).alias("first_date"),
            utc_date(
                add_hours("first_start", hours_evaluated + (season_lag - 1))
            ).alias("last_date"),
        )
    )


def check_readiness(
    prices: DataFrame, requested_zones: DataFrame, season_lag: int = WEEK_HOURS
) -> DataFrame:
    """Report whether each requested or stored zone can be backtested, and its shortfall in hours."""
    grid_hours = coalesce("grid_hours", lit(0))
    shortfall = greatest(season_lag + FOLD_HOURS - grid_hours, lit(0))
    status = (
        when(grid_hours == 0, "no_data")
        .when(shortfall > 0, "too_short")
        .otherwise("ok")
    )
    zones = compute_grid_bounds(prices).join(
        requested_zones.select("zone").distinct(), "zone", "full"
    )
    return zones.select(
        "zone",
        status.alias("status"),
        grid_hours.alias("grid_hours"),
        shortfall.alias("hours_lacking"),
    )


def compute_fold_errors(prices: DataFrame, season_lag: int = WEEK_HOURS) -> DataFrame:
    """Compute error metrics per fold. Folds without residuals are retained with null metrics."""
    return (
        compute_predictions(prices, season_lag)
        .groupBy("zone", "fold")
        .agg(
            F.min("time_start").alias("fold_start"),
            count("residual").alias("scored"),
            *_error_metrics(),
        )
    )


def predict_latest_folds(
    prices: DataFrame, num_folds: int = CHART_FOLDS, season_lag: int = WEEK_HOURS
) -> DataFrame:
    """Return hourly actuals and forecasts for each zone's latest folds.

    Each grid is first trimmed to those folds and the preceding season, so earlier history is
    neither shuffled nor gap-filled.
    """
    available_folds = fold_count(col("grid_hours"), season_lag)
    selected_folds = least(available_folds, lit(num_folds))
    grids = compute_grid_bounds(prices).where(selected_folds > 0)
    trimmed_grids = grids.select(
        "zone",
        add_hours("first_start", (available_folds - selected_folds) * FOLD_HOURS).alias(
            "first_start"
        ),
        (season_lag + selected_folds * FOLD_HOURS).alias("grid_hours"),
    )
    trimmed_grids = ensure_checkpointed(trimmed_grids)
    start = col("time_start")
    recent_prices = join_lookup(
        prices.select(_SERIES_COLUMNS), trimmed_grids, ["zone"], "time_start"
    ).where(
        (start >= col("first_start"))
        & (start < add_hours("first_start", col("grid_hours")))
    )
    return _forecast_evaluated_hours(recent_prices, season_lag, trimmed_grids).select(
        "zone", "time_start", col("y").alias("actual"), col("yhat").alias("forecast")
    )


def residual_histogram(
    prices: DataFrame, num_bins: int = HISTOGRAM_BINS, season_lag: int = WEEK_HOURS
) -> DataFrame:
    """Count each zone's residuals in equal-width bins from its minimum ``lo`` to maximum ``hi``."""
    residuals = staged(
        compute_scored_predictions(prices, season_lag).drop("fold", "y", "yhat")
    )
    bounds = residuals.groupBy("zone").agg(
        F.min("residual").alias("lo"), F.max("residual").alias("hi")
    )
    position = try_divide(
        num_bins * (col("residual") - col("lo")), col("hi") - col("lo")
    )
    bin_no = least(floor(coalesce(position, lit(0.0)) + EPSILON), lit(num_bins - 1))
    return (
        join_lookup(residuals, bounds, ["zone"], "time_start")
        .groupBy("zone", bin_no.cast("int").alias("bin_no"), "lo", "hi")
        .agg(count("*").alias("hour_count"))
        .select("zone", "bin_no", "hour_count", "lo", "hi")
    )


def compute_error_profile(prices: DataFrame, season_lag: int = WEEK_HOURS) -> DataFrame:
    """Compute bias and error metrics by UTC weekday and hour, across all zones."""
    return (
        compute_scored_predictions(prices, season_lag)
        .groupBy(
            utc_weekday("time_start").alias("day_no"),
            utc_hour("time_start").alias("hour_utc"),
        )
        .agg(
            count("*").alias("scored"), avg("residual").alias("bias"), *_error_metrics()
        )
    )


def compute_error_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate quantiles of the absolute error by UTC hour, across all zones."""
    errors = compute_scored_predictions(prices).select(
        utc_hour("time_start").alias("hour_utc"), F.abs("residual").alias("error")
    )
    return compute_approx_quantiles(
        errors, ["hour_utc"], "error", percentiles, "scored"
    )


def _sweep_lags_single_shuffle(
    prices: DataFrame, season_lags: Sequence[int]
) -> DataFrame:
    period = gcd(*season_lags)
    forecasts = [
        struct(
            lit(lag).alias("season_lag"),
            earlier("nok_per_kwh", lag, period).alias("yhat"),
        )
        for lag in season_lags
    ]
    lanes = build_grid_lanes(
        prices.select(_SERIES_COLUMNS), period, forecasts=array(*forecasts)
    )
    exploded = lanes.select(
        "zone", "grid_hours", "hour_no", "nok_per_kwh", inline("forecasts")
    )
    return (
        _with_folds(exploded, col("season_lag"))
        .groupBy(
            "zone", "season_lag", (col("folds") * FOLD_HOURS).alias("hours_evaluated")
        )
        .agg(count("residual").alias("scored"), *_error_metrics())
    )


def sweep_season_lags(
    prices: DataFrame, season_lags: Sequence[int] = (48, 168, 336)
) -> DataFrame:
    """Compute error metrics per zone and season lag. Whole-day lags share one shuffle."""
    if not season_lags:
        raise ArgumentError("give at least one season lag")
    lags = sorted(set(season_lags))
    _validate_season_lag(lags[0])
    lag_groups = [[lag for lag in lags if lag % DAY_HOURS == 0]]
    lag_groups += [[lag] for lag in lags if lag % DAY_HOURS]
    sweeps = [
        _sweep_lags_single_shuffle(prices, group) for group in lag_groups if group
    ]
    return reduce(lambda left, right: left.unionByName(right), sweeps)


def compare_errors_without_anomalies(
    prices: DataFrame, season_lag: int = WEEK_HOURS
) -> DataFrame:
    """Compute each zone's MAE overall and for hours where neither actual nor forecast is anomalous.

    Flagging preserves every row, so the grids are computed from the input to avoid its shuffle.
    """
    _validate_season_lag(season_lag)
    grids, num_partitions = compute_grids_and_task_count(prices, season_lag)
    forecasts = build_grid_lanes(
        flag_anomalies(prices.select(_SERIES_COLUMNS)),
        season_lag,
        grids,
        num_partitions,
        yhat=earlier("nok_per_kwh", season_lag, season_lag),
        calm=~col("is_anomaly") & ~earlier("is_anomaly", season_lag, season_lag),
    )
    non_anomalous_residual = when(col("calm"), col("residual"))
    return (
        _with_folds(forecasts, season_lag)
        .groupBy("zone")
        .agg(
            mean_absolute_error(col("residual")).alias("mae"),
            count(non_anomalous_residual).alias("calm_hours"),
            mean_absolute_error(non_anomalous_residual).alias("calm_mae"),
        )
    )
