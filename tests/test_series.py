"""Tests for rolling statistics and backtests, checked against row-by-row calculations."""

import random
import statistics
from datetime import datetime

import pytest

from tests.building import HOUR, NEW_YEAR, at, make_prices_df, series
from tests.comparing import assert_same_rows, collect_rows
from wattlake.errors import ArgumentError
from wattlake.jobs import reports
from wattlake.operators import anomalies, backtest, profiles
from wattlake.operators.blocks import BLOCK_HOURS
from wattlake.operators.rolling import with_rolling_stats

# The first hour of the year that falls on a block boundary.
BLOCK_BOUNDARY_HOUR = -((NEW_YEAR - datetime(1970, 1, 1)) // HOUR) % BLOCK_HOURS


@pytest.mark.parametrize(("window_rows", "min_values"), [(168, 24), (7, 3), (2, 2)])
def test_rolling_windows_span_sparse_and_missing_blocks(spark, window_rows, min_values):
    rng = random.Random(1)
    hours = [
        *range(BLOCK_BOUNDARY_HOUR - 300, BLOCK_BOUNDARY_HOUR + 400),
        3_000,
        6_000,
        6_001,
        *range(13_000, 13_400),
    ]
    values = [rng.choice([None, *[rng.gauss(1, 0.3)] * 9]) for _ in hours]
    # A huge spike followed by a constant run with one tiny deviation.
    values[100:500] = [1e9] + [0.7] * 350 + [0.70001] + [0.7] * 48
    prices_df = make_prices_df(
        spark, series("NO1", dict(zip(hours, values, strict=True)))
    )

    expected = []
    for index, hour in enumerate(hours):
        window = [v for v in values[: index + 1][-window_rows:] if v is not None]
        has_min_values = len(window) >= min_values
        mean_and_std = (
            (statistics.mean(window), statistics.stdev(window))
            if has_min_values
            else (None, None)
        )
        expected.append((at(hour), len(window), *mean_and_std))
    stats_df = with_rolling_stats(
        prices_df, window_rows=window_rows, min_values=min_values
    )
    actual_df = stats_df.select(
        "time_start", "value_count", "rolling_mean", "rolling_std"
    )
    assert_same_rows(actual_df, expected, tolerance=0)


def test_flags_spike_only_when_its_zone_has_enough_values(spark):
    zone_series = [
        series("A", [1.0] * 23 + [9.0]),
        series("B", [1.0] * 22 + [None, 9.0]),
    ]
    prices_df = make_prices_df(spark, *zone_series, series("FLAT", [0.1] * 200))
    flagged_df = anomalies.flag_anomalies(prices_df)
    assert flagged_df.columns == [*prices_df.columns, "is_anomaly"]
    anomalies_df = flagged_df.where("is_anomaly IS NOT FALSE")
    assert collect_rows(anomalies_df, "zone", "time_start") == [("A", at(23))]


def test_flag_anomalies_accepts_custom_column_and_missing_zone(spark):
    prices_df = make_prices_df(
        spark, series("A", [1.0] * 30 + [9.0, float("nan")])
    ).drop("zone")
    for column, expected_count in [("EUR_per_kWh", 1), ("exr", 0), ("absent", 0)]:
        assert (
            anomalies.flag_anomalies(prices_df, column).where("is_anomaly").count()
            == expected_count
        )


def test_flag_anomalies_preserves_columns_with_conflicting_or_dotted_names(spark):
    prices_df = make_prices_df(spark, series("A", [1.0, 2.0]))
    renamed_df = prices_df.withColumnsRenamed(
        {"source": "block", "exr": "z_score", "time_end": "a.b"}
    )
    assert_same_rows(
        anomalies.flag_anomalies(renamed_df).drop("is_anomaly"), renamed_df
    )


def test_anomaly_episode_spans_blocks_and_ends_at_gap(spark):
    baseline = dict.fromkeys(
        range(BLOCK_BOUNDARY_HOUR - 200, BLOCK_BOUNDARY_HOUR - 1), 1.0
    )
    spikes = {
        BLOCK_BOUNDARY_HOUR - 1: 8.0,
        BLOCK_BOUNDARY_HOUR: 9.0,
        BLOCK_BOUNDARY_HOUR + 2: 9.5,
    }
    assert_same_rows(
        anomalies.anomaly_episodes(
            make_prices_df(spark, series("A", baseline | spikes))
        ),
        [
            ("A", at(BLOCK_BOUNDARY_HOUR - 1), at(BLOCK_BOUNDARY_HOUR), 2, 8.0, 9.0),
            (
                "A",
                at(BLOCK_BOUNDARY_HOUR + 2),
                at(BLOCK_BOUNDARY_HOUR + 2),
                1,
                9.5,
                9.5,
            ),
        ],
    )


def test_backtest_evaluates_only_complete_folds_after_first_week(spark):
    prices_df = make_prices_df(
        spark, *(series(str(n), [2.5] * n) for n in (1, 191, 192, 215, 216))
    )
    assert_same_rows(
        backtest.build_report(prices_df).select(
            "zone", "hours_evaluated", "mae", "rmse"
        ),
        [("192", 24, 0.0, 0.0), ("215", 24, 0.0, 0.0), ("216", 48, 0.0, 0.0)],
    )


def test_predictions_and_lag_sweep_match_reference_calculation(spark):
    rng = random.Random(2)
    price_by_hour = {
        hour: rng.random() for hour in [0, 30.5, *rng.sample(range(400), 330), 410.25]
    }
    prices_df = make_prices_df(spark, series("A", price_by_hour))
    expected_metrics = []
    for lag in (25, 48, 72):
        hours = range(lag, 411 - (411 - lag) % 24)
        expected = [
            (at(h), (h - lag) // 24, price_by_hour.get(h), price_by_hour.get(h - lag))
            for h in hours
        ]
        assert_same_rows(
            backtest.compute_predictions(prices_df, lag).drop("zone", "residual"),
            expected,
        )
        abs_errors = [
            abs(y - yhat) for _, _, y, yhat in expected if None not in (y, yhat)
        ]
        expected_metrics.append(
            ("A", lag, len(hours), len(abs_errors), statistics.mean(abs_errors))
        )
    assert_same_rows(
        backtest.sweep_season_lags(prices_df, [72, 25, 48, 48]).drop("rmse"),
        expected_metrics,
    )


def test_rejects_lag_that_would_leak_test_fold_data(spark):
    with pytest.raises(ArgumentError):
        backtest.compute_predictions(make_prices_df(spark), 24)
    with pytest.raises(ArgumentError):
        backtest.sweep_season_lags(make_prices_df(spark), [168, 24])


def test_forecast_errors_skip_hours_missing_actual_or_forecast(spark):
    rows = [(4.0, 3.0), (0.0, 7.0), (None, 1.0)]
    forecasts_df = spark.createDataFrame(rows, "y double, yhat double")
    assert collect_rows(backtest.forecast_errors(forecasts_df)) == [(2, 4.0, 5.0)]


def test_backtest_command_reports_skipped_zones(spark):
    prices_df = make_prices_df(
        spark, series("NO1", [1.0] * 240), series("NO2", [1.0] * 190)
    )
    assert collect_rows(reports.backtest(prices_df).skipped) == [
        ("NO2", "too_short", 190, 2)
    ]
    empty_report = reports.backtest(prices_df, "no5")
    assert not empty_report.has_data and collect_rows(empty_report.skipped) == [
        ("NO5", "no_data", 0, 192)
    ]
    assert collect_rows(
        reports.backtest(prices_df, "no1", "2025-01-02").rows, "forecast_days"
    ) == [(2,)]


def test_pivot_has_column_for_every_selected_zone(spark):
    prices_df = make_prices_df(spark, series("SE1", [1.0, 2.0]))
    pivoted_df = profiles.pivot_daily_means_by_zone(prices_df, ["SE1", "FI"])
    assert collect_rows(pivoted_df, "se1", "fi") == [(1.5, None)]


def test_rmse_is_never_below_mae_for_constant_error(spark):
    zone_series = (
        series(f"Z{n}", [0.0] * 168 + [n * 0.017] * 96) for n in range(1, 41)
    )
    metrics = collect_rows(
        backtest.build_report(make_prices_df(spark, *zone_series)), "mae", "rmse"
    )
    assert len(metrics) == 40 and all(mae <= rmse for mae, rmse in metrics)
