"""Models trained across all zones: day-ahead prices, spike risk and day-shape clusters."""

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    theta_sketch_agg,
    theta_sketch_estimate,
    timestamp_micros,
    transform,
    try_divide,
    unix_date,
    unix_micros,
    weekday,
    when,
    xxhash64,
    zip_with,
)

from wattlake.functions.times import (
    DAY_HOURS,
    HOUR_MICROS,
    WEEK_HOURS,
    add_hours,
    utc_date,
    utc_weekday,
)
from wattlake.operators.grid import (
    build_day_vectors,
    earlier,
    with_lane_columns,
    lane_window,
    priced_hours,
)
from wattlake.operators.stages import evaluated_once
from wattlake.session import ensure_checkpointed

# A small L2 penalty keeps the logistic coefficients finite under perfect separation.
RIDGE = 1e-4
# Lower bound on a training row's error, in NOK per kWh, which caps its sample weight.
ERROR_FLOOR = 0.02
# Monday, Saturday and Sunday, when the previous day's price is a poor predictor.
TURNING_WEEKDAYS = (1, 6, 7)

# A day needs this many prices, and is a spike if its peak exceeds this multiple of its mean
# absolute price.
MIN_DAY_PRICES = 20
SPIKE_RATIO = 2.0
TEST_DAYS = 28
LOOKBACK_DAYS = (1, 7, 56)
PERIOD_DAYS = 512

SHAPE_CLUSTERS = 4


def _weighted_sum(weights: Sequence[float], features: Sequence[Column]) -> Column:
    """Build a linear model as a column expression, so scoring stays in whole-stage codegen."""
    terms = (
        float(weight) * feature
        for weight, feature in zip(weights, features, strict=True)
    )
    return sum(terms, lit(0.0))


def _is_finite(value: Column) -> Column:
    return F.abs(value) < float("inf")


def _fit_least_squares(
    rows: DataFrame, features: Sequence[Column], target: Column, sample_weight: Column
) -> np.ndarray:
    """Fit weighted least squares in one pass.

    Coefficients are 0 for empty input and for uninformative features.
    """
    values = [*features, target]
    names = [f"x{i}" for i in range(len(values))]
    products = [
        f"coalesce(sum(weight * {a} * {b}), 0)" for a in names[:-1] for b in names
    ]
    sums = (
        rows.select(*values, sample_weight)
        .toDF(*names, "weight")
        .selectExpr(*products)
        .first()
    )
    normal_equations = np.reshape(sums, (len(features), len(values)))
    return np.linalg.lstsq(
        normal_equations[:, :-1], normal_equations[:, -1], rcond=1e-10
    )[0]


def _build_day_ahead_features(prices: DataFrame) -> DataFrame:
    """Add same-hour features known a day ahead, dropping rows where any is missing."""
    past_week = lane_window().rangeBetween(
        -WEEK_HOURS * HOUR_MICROS, -DAY_HOURS * HOUR_MICROS
    )
    features = {
        "yesterday": earlier("y", DAY_HOURS, DAY_HOURS),
        "baseline": earlier("y", WEEK_HOURS, DAY_HOURS),
        "week_mean": avg("y").over(past_week),
    }
    return (
        with_lane_columns(priced_hours(prices), DAY_HOURS)
        .withColumns(features)
        .dropna()
    )


def day_ahead_forecast(prices: DataFrame, test_hours: int = WEEK_HOURS) -> DataFrame:
    """Forecast the last ``test_hours`` with one linear model trained on all zones' earlier data.

    The model corrects the baseline using the same hour's previous-day price and seven-day mean,
    with interaction terms around weekends. Training rows are weighted by the inverse error of a
    simple blend, which approximates least absolute deviations and makes the fit robust to spikes.
    """
    max_time_micros = prices.agg(F.max(unix_micros("time_start"))).first()[0] or 0
    cutoff = timestamp_micros(lit(max_time_micros - test_hours * HOUR_MICROS))
    start, y, yesterday, baseline = map(
        col, ("time_start", "y", "yesterday", "baseline")
    )
    features = [yesterday, baseline, col("week_mean")] + [
        when(utc_weekday(start) == day, yesterday).otherwise(0.0)
        for day in TURNING_WEEKDAYS
    ]

    training = _build_day_ahead_features(
        prices.where((start <= cutoff) & _is_finite(col("nok_per_kwh")))
    )
    blend_error = greatest(F.abs(y - (yesterday + baseline) / 2), lit(ERROR_FLOOR))
    coefficients = _fit_least_squares(training, features, y - baseline, 1 / blend_error)

    forecast = baseline + _weighted_sum(coefficients, features)
    yhat = when(_is_finite(forecast), forecast).otherwise(baseline).alias("yhat")
    recent = _build_day_ahead_features(
        prices.where(start > add_hours(cutoff, -WEEK_HOURS))
    )
    return recent.where(start > cutoff).select(
        "zone", "time_start", "y", "baseline", yhat
    )


def _build_spike_features(prices: DataFrame) -> DataFrame:
    """Build the ``is_spike`` label and feature ``values`` per zone and day with enough prices.

    Price features use earlier days only.
    """
    peak = F.max("nok_per_kwh")
    mean_abs = avg(F.abs("nok_per_kwh"))
    peak_ratio = least(
        greatest(try_divide(peak, mean_abs), lit(0.0)), lit(2 * SPIKE_RATIO)
    )
    daily_stats = (
        prices.groupBy("zone", utc_date("time_start").alias("price_date"))
        .agg(
            count("nok_per_kwh").alias("prices"),
            (peak > SPIKE_RATIO * mean_abs).alias("is_spike"),
            peak_ratio.alias("peakiness"),
        )
        .where(col("prices") >= MIN_DAY_PRICES)
    )
    features = [(weekday("price_date") >= 5).cast("double")]
    period_window = Window.partitionBy("zone", "period").orderBy("day_no")
    for lookback in LOOKBACK_DAYS:
        window = period_window.rangeBetween(-lookback, -1)
        features.append(
            count_if("is_spike").over(window) / (count("*").over(window) + 1)
        )
        features.append(coalesce(avg("peakiness").over(window), lit(1.0)))
    # Each zone is partitioned into periods. Days near the end of one are replicated into the next
    # so that its lookback windows are complete.
    current_period, last_period = (
        floor((col("day_no") + n) / PERIOD_DAYS) for n in (0, max(LOOKBACK_DAYS))
    )
    return (
        daily_stats.withColumn("day_no", unix_date("price_date"))
        .withColumn("period", explode(sequence(current_period, last_period)))
        .withColumn("values", array(*features))
        .where(col("period") == current_period)
        .select("zone", "price_date", "is_spike", "values")
    )


def spike_risk(prices: DataFrame, test_days: int = TEST_DAYS) -> DataFrame:
    """Return the spike probability and actual label per zone and day in the last ``test_days``.

    A logistic regression is trained on the earlier days, using the zone's spike rate and
    peak-to-mean ratio over the previous day, week and eight weeks.
    """
    last_date = prices.agg(utc_date(F.max("time_start"))).first()[0]
    is_test = datediff(lit(last_date), "price_date") < test_days
    samples = ensure_checkpointed(_build_spike_features(prices))
    training = samples.where(~is_test).select(
        array_to_vector("values").alias("features"),
        col("is_spike").cast("double").alias("label"),
    )
    row_count, spike_count = training.agg(
        count("*"), count_if(col("label") > 0)
    ).first()
    # With fewer than two classes no classifier can be fitted, so use the smoothed base rate.
    risk = lit((spike_count + 1) / (row_count + 2))
    if 0 < spike_count < row_count:
        model = LogisticRegression(regParam=RIDGE, maxIter=30, tol=1e-4).fit(training)
        features = [col("values")[i] for i in range(model.numFeatures)]
        risk = 1 / (
            1 + exp(-model.intercept - _weighted_sum(model.coefficients, features))
        )
    return samples.where(is_test).select(
        "zone", "price_date", "is_spike", risk.alias("risk")
    )


def _array_sum(values: Column | str, term: Callable[[Column], Column]) -> Column:
    return aggregate(values, lit(0.0), lambda acc, value: acc + term(value))


def compute_day_shapes(prices: DataFrame) -> DataFrame:
    """Standardise prices for each zone and UTC date with 24 on-the-hour prices, not all equal."""
    varies = array_min("prices") < array_max("prices")
    variance = _array_sum("prices", lambda y: (y - col("mean")) ** 2) / DAY_HOURS
    shape = transform("prices", lambda y: (y - col("mean")) / col("std"))
    return (
        build_day_vectors(prices)
        .where((col("offset") == 0) & varies)
        .transform(evaluated_once, mean=_array_sum("prices", lambda y: y) / DAY_HOURS)
        .transform(evaluated_once, std=sqrt(variance))
        # A missing hour makes the standard deviation null, so incomplete days are dropped too.
        .where((col("std") > 0) & _is_finite(col("std")))
        .select("zone", "price_date", shape.alias("shape"))
    )


def cluster_day_shapes(
    prices: DataFrame, num_clusters: int = SHAPE_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Return each day's k-means cluster and its squared distance to the cluster centroid."""
    shapes = ensure_checkpointed(compute_day_shapes(prices)).withColumn(
        "features", array_to_vector("shape")
    )
    # K-means fails when k exceeds the number of distinct points. Casting to single precision
    # deduplicates shapes that differ only by rounding error.
    sketch = theta_sketch_agg(xxhash64(col("shape").cast("array<float>")))
    k = min(num_clusters, shapes.agg(theta_sketch_estimate(sketch)).first()[0])
    assignments = shapes.withColumn("cluster_id", lit(0))
    if k > 1:
        estimator = KMeans(k=k, initSteps=k - 1, maxIter=40, tol=0.02, seed=seed)
        assignments = (
            estimator.setPredictionCol("cluster_id").fit(shapes).transform(shapes)
        )

    # K-means stops just short of convergence, so recompute centroids from the final assignments.
    hours = range(DAY_HOURS)
    centroids = assignments.groupBy("cluster_id").agg(
        array(*(avg(col("shape")[hour]) for hour in hours)).alias("centre")
    )
    distance = _array_sum(
        zip_with("shape", "centre", lambda a, b: a - b), lambda diff: diff * diff
    )
    # There is one centroid per cluster, so the broadcast does not grow with the data.
    return assignments.join(broadcast(centroids), "cluster_id").select(
        "zone", "price_date", "cluster_id", distance.alias("distance")
    )
