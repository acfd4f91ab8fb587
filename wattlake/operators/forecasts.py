"""Per-zone forecasts: the baseline, its prediction intervals and challenger models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    floor,
    inline,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
)

from wattlake.functions.numbers import (
    snap_to_zero,
    mean_absolute_error,
    root_mean_square_error,
    has_variation,
)
from wattlake.functions.times import DAY_HOURS, WEEK_HOURS, phase, add_hours
from wattlake.operators.backtest import compute_scored_predictions
from wattlake.operators.grid import (
    compute_grid_bounds,
    priced_hours,
    with_earlier_prices,
)
from wattlake.operators.ordering import aggregate_preceding_rows
from wattlake.operators.quantiles import compute_exact_quantiles
from wattlake.operators.skew import join_lookup
from wattlake.session import ensure_checkpointed, staged

# A zone's model or prediction interval requires at least two days of hourly samples.
MIN_SAMPLES = 48
# The weight of the latest week in the smoothed level.
SMOOTHING_FACTOR = 0.3
# Above this squared correlation, the two lag features are treated as collinear.
MAX_COLLINEARITY = 0.9999
# Below this fraction of unexplained variance, RMSE computed from moments loses too much precision.
NEAR_PERFECT_FIT_THRESHOLD = 1e-4
FOLDS_PER_TASK = 128


def next_day(prices: DataFrame, season_lag: int = WEEK_HOURS) -> DataFrame:
    """Return the baseline forecast for the 24 hours after each zone's grid.

    Zones whose grid is shorter than one season are skipped. Each source hour is the last in its
    lane (seasonal subseries), so only the latest row of a lane is shuffled.
    """
    lane_forecasts = prices.groupBy("zone", phase("time_start", season_lag)).agg(
        add_hours(F.max("time_start"), season_lag).alias("time_start"),
        max_by("nok_per_kwh", "time_start").alias("yhat"),
    )
    forecast_time = add_hours("first_start", col("grid_hours") - 1 + col("step_no"))
    return (
        compute_grid_bounds(prices)
        .where(col("grid_hours") >= season_lag)
        .withColumn("step_no", explode(sequence(lit(1), lit(DAY_HOURS))))
        .withColumn("time_start", forecast_time)
        .join(lane_forecasts, ["zone", "time_start"], "left")
        .select("zone", "time_start", "step_no", "yhat")
    )


def compute_prediction_intervals(
    prices: DataFrame, low: float = 0.1, high: float = 0.9
) -> DataFrame:
    """Return each zone's last week of baseline forecasts with prediction intervals.

    The bounds come from the ``low`` and ``high`` quantiles of the zone's earlier errors.
    """
    cutoffs = prices.groupBy("zone").agg(
        add_hours(F.max("time_start"), -WEEK_HOURS).alias("cut")
    )
    forecasts = staged(with_earlier_prices(prices, {"yhat": WEEK_HOURS}).dropna())
    samples = join_lookup(forecasts, cutoffs, ["zone"], "time_start")
    is_holdout = col("time_start") > col("cut")
    errors = samples.where(~is_holdout).withColumn("error", col("y") - col("yhat"))
    quantiles = compute_exact_quantiles(
        errors, ["zone"], "error", {"low": low, "high": high}
    )
    reliable_quantiles = quantiles.where(col("value_count") >= MIN_SAMPLES)
    return join_lookup(
        samples.where(is_holdout), reliable_quantiles, ["zone"], "time_start"
    ).select(
        "zone",
        "time_start",
        "y",
        "yhat",
        (col("yhat") + col("low")).alias("band_low"),
        (col("yhat") + col("high")).alias("band_high"),
    )


def backtest_exponential_smoothing(
    prices: DataFrame, smoothing: float = SMOOTHING_FACTOR
) -> DataFrame:
    """Compute per-zone errors for exponential smoothing by hour of week and for the baseline.

    The recurrence runs over one weekly lane at a time, which holds one price per week of history.
    """

    def build_state(level: Column, previous: Column, *sums: Column) -> Column:
        names = ("level", "previous", "absolute", "squared", "baseline")
        return struct(
            *(c.alias(n) for c, n in zip((level, previous, *sums), names, strict=True))
        )

    def update_state(acc: Column, y: Column) -> Column:
        error = y - acc["level"]
        return build_state(
            acc["level"] + smoothing * error,
            y,
            acc["absolute"] + F.abs(error),
            acc["squared"] + error * error,
            acc["baseline"] + F.abs(y - acc["previous"]),
        )

    first_y, zero = col("weeks")[0], lit(0.0)
    totals = aggregate(
        "weeks", build_state(first_y, first_y, zero, zero, zero), update_state
    )
    scored_count = F.sum("scored")
    return (
        priced_hours(prices)
        .withColumn("lane", phase("time_start", WEEK_HOURS))
        .repartition("zone", "lane")
        .groupBy("zone", "lane")
        .agg(sort_array(collect_list(struct("time_start", "y")))["y"].alias("weeks"))
        .select("zone", (size("weeks") - 1).alias("scored"), inline(array(totals)))
        .groupBy("zone")
        .agg(
            scored_count.alias("scored"),
            snap_to_zero(try_divide(F.sum("absolute"), scored_count)).alias("mae"),
            snap_to_zero(sqrt(try_divide(F.sum("squared"), scored_count))).alias(
                "rmse"
            ),
            snap_to_zero(try_divide(F.sum("baseline"), scored_count)).alias(
                "baseline_mae"
            ),
        )
        .where(col("scored") > 0)
    )


def _build_lag_features(prices: DataFrame) -> DataFrame:
    return with_earlier_prices(prices, {"d": DAY_HOURS, "w": WEEK_HOURS}).dropna()


def _solve_lag_regression(samples: DataFrame) -> DataFrame:
    """Compute each zone's least-squares coefficients from its sample means and covariances."""
    means = [avg(name).alias(f"mean_{name}") for name in "ydw"]
    covariance_names = ("yy", "dd", "ww", "dw", "yd", "yw")
    covariances = [covar_pop(*name).alias(name) for name in covariance_names]
    yy, dd, ww, dw, yd, yw = map(col, covariance_names)
    day_weight = try_divide(yd * ww - yw * dw, dd * ww - dw * dw)
    week_weight = try_divide(yw * dd - yd * dw, dd * ww - dw * dw)
    intercept = col("mean_y") - day_weight * col("mean_d") - week_weight * col("mean_w")
    residual_variance = yy - day_weight * yd - week_weight * yw
    is_reliable = col("y_varies") & (
        residual_variance > NEAR_PERFECT_FIT_THRESHOLD * yy
    )
    return (
        samples.groupBy("zone")
        .agg(
            count("*").alias("samples"),
            (has_variation("d") & has_variation("w")).alias("lags_vary"),
            has_variation("y").alias("y_varies"),
            *means,
            *covariances,
        )
        .where(col("lags_vary") & (col("samples") >= MIN_SAMPLES))
        .where(dw * dw <= MAX_COLLINEARITY * dd * ww)
        .select(
            "zone",
            "samples",
            intercept.alias("intercept"),
            day_weight.alias("day_weight"),
            week_weight.alias("week_weight"),
            when(is_reliable, sqrt(residual_variance)).alias("rmse"),
        )
    )


def lag_regression(prices: DataFrame) -> DataFrame:
    """Fit a least-squares regression of price on its one-day and one-week lags for each zone.

    One pass computes the coefficients and RMSE. Only zones with a near-perfect fit, where rounding
    error would dominate the RMSE, are scanned again to compute it from their residuals.
    """
    fits = ensure_checkpointed(_solve_lag_regression(_build_lag_features(prices)))
    near_perfect = fits.where(col("rmse").isNull()).drop("rmse")
    if not near_perfect.isEmpty():
        prices_to_rescore = join_lookup(
            prices, near_perfect, ["zone"], "time_start", "left_semi"
        )
        day_term = col("day_weight") * col("d")
        week_term = col("week_weight") * col("w")
        residual = col("y") - (col("intercept") + day_term + week_term)
        rescored_fits = (
            join_lookup(
                _build_lag_features(prices_to_rescore),
                near_perfect,
                ["zone"],
                "time_start",
            )
            .groupBy(near_perfect.columns)
            .agg(root_mean_square_error(residual).alias("rmse"))
        )
        fits = fits.where(col("rmse").isNotNull()).unionByName(rescored_fits)
    result_cols = ("intercept", "day_weight", "week_weight", "rmse")
    return fits.withColumns({name: snap_to_zero(col(name)) for name in result_cols})


def _fit_expanding_window(samples: DataFrame) -> DataFrame:
    """Fit a linear regression per zone and fold on all earlier folds; null if no fit exists."""
    x, y = col("x"), col("y")
    terms = {"n": lit(1), "sx": x, "sy": y, "sxx": x * x, "sxy": x * y}
    sums = [F.sum(term).alias(name) for name, term in terms.items()]
    fold_stats = samples.groupBy("zone", "fold").agg(
        *sums, F.min(x).alias("low"), F.max(x).alias("high")
    )
    training_stats = aggregate_preceding_rows(
        ensure_checkpointed(fold_stats),
        ["zone"],
        "fold",
        block=floor(col("fold") / FOLDS_PER_TASK),
        aggregates=dict.fromkeys(terms, F.sum) | {"low": F.min, "high": F.max},
    )
    n, sx, sy, sxx, sxy = map(col, terms)
    can_fit = (n >= MIN_SAMPLES) & (col("low") < col("high"))
    slope = when(can_fit, try_divide(sxy - sx * sy / n, sxx - sx * sx / n))
    intercept = (sy - slope * sx) / n
    return training_stats.select(
        "zone", "fold", slope.alias("slope"), intercept.alias("intercept")
    )


def walk_forward_refit(prices: DataFrame) -> DataFrame:
    """Compute per-zone errors of a regression on last week's price, refitted before every fold."""
    predictions = staged(compute_scored_predictions(prices).drop("residual"))
    # Subtracting the zone's first forecast leaves errors unchanged and keeps the sums precise.
    origins = predictions.groupBy("zone").agg(
        min_by("yhat", "time_start").alias("origin")
    )
    samples = join_lookup(predictions, origins, ["zone"], "fold").withColumns(
        {"x": col("yhat") - col("origin"), "y": col("y") - col("origin")}
    )
    fitted = col("intercept") + col("slope") * col("x")
    error = col("y") - coalesce(fitted, "x")
    return (
        samples.join(_fit_expanding_window(samples), ["zone", "fold"])
        .groupBy("zone")
        .agg(
            count("*").alias("scored"),
            mean_absolute_error(error).alias("mae"),
            root_mean_square_error(error).alias("rmse"),
            mean_absolute_error(col("y") - col("x")).alias("baseline_mae"),
        )
    )
