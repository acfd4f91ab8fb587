"""Tests for computation shared across overlapping dashboard selections."""

import math

import pytest
from pyspark.sql.functions import array, count, spark_partition_id

from tests.building import at, frame, price_row, make_prices_df, series, write_tables
from tests.comparing import PLANS, assert_plan_matches_sql, collect_rows
from tests.sessions import (
    LARGE_SCALE_CONF,
    MANY_TASKS_CONF,
    configured,
    finished_stages,
)
from wattlake.operators import requests, selections
from wattlake.sources.inputs import create_default_zones


def test_overlapping_selections_forecast_each_hour_once(spark, tmp_path, monkeypatch):
    prices = series("NO1", {hour: hour % 11 / 4 for hour in range(480) if hour % 50})
    request_rows = [
        (n, at(0), "dashboard", "NO1", f"2025-01-0{n}", "2025-01-19")
        for n in range(1, 9)
    ]
    zones = [("NO1", "Oslo", "NO")]
    write_tables(
        tmp_path, spot_prices=prices, price_requests=request_rows, bidding_zones=zones
    )
    lag_input_counts = []
    original_with_earlier_prices = requests.with_earlier_prices

    def capture_row_count(rows, lags):
        lag_input_counts.append(rows.count())
        return original_with_earlier_prices(rows, lags)

    monkeypatch.setattr(requests, "with_earlier_prices", capture_row_count)
    assert assert_plan_matches_sql(spark, tmp_path, "dashboard_selection_panels")
    assert lag_input_counts == [len(prices)]


def test_panels_share_price_scans(spark, tmp_path):
    prices = series("NO1", [hour % 11 / 4 for hour in range(90 * 24)])
    request_rows = [
        (n, at(0), "dashboard", "NO1", f"2024-12-0{n}", "2025-12-31")
        for n in range(1, 4)
    ]
    zones = [("NO1", "Oslo", "NO")]
    write_tables(
        tmp_path, spot_prices=prices, price_requests=request_rows, bidding_zones=zones
    )
    with finished_stages(spark) as stages:
        collect_rows(PLANS["dashboard_selection_panels"](spark, str(tmp_path)))
    input_counts = [stage.inputRecords() for stage in stages]
    assert 0 < input_counts.count(len(prices)) <= 3
    assert 0 < input_counts.count(len(prices) * len(request_rows)) <= 3


def test_metrics_map_to_requests_without_being_materialized(spark):
    # The duplicate, null-price and null-key rows and the edge-case requests are synthetic.
    edge_case_rows = [
        price_row("NO1", at(0), 1.0),
        price_row(None, at(0), 9.0),
        ("NO1", None, None, 9.0),
    ]
    prices = make_prices_df(
        spark,
        series("NO1", [1.0, 4.0]),
        series("NO2", {0: 7.0, 24: None}),
        edge_case_rows,
    )
    request_params = [
        (1, "NO1,NO2"),
        (1, "NO1,NO2"),
        (2, "NO1"),
        (3, "NO2,NO3"),
        (4, ""),
        (5, None),
    ]
    request_rows = [
        (n, at(0), "dashboard", zones, "2025-01-01", "2025-01-02")
        for n, zones in request_params
    ]
    tables = (
        frame(spark, "price_requests", request_rows),
        prices,
        create_default_zones(spark),
    )
    with finished_stages(spark) as stages:
        metrics = collect_rows(
            selections.compute_panel_metrics(*tables), "panel", "request_id", "figure"
        )
    spreads = [(n, value) for panel, n, value in metrics if panel == "spread"]
    daily_means = [(n, value) for panel, n, value in metrics if panel == "daily"]
    assert sorted(spreads) == [(1, 5.0), (3, 0.0), (5, 5.0)]
    assert sorted(daily_means) == [
        (1, 2.0),
        (1, 7.0),
        (2, 2.0),
        (3, 7.0),
        (5, 2.0),
        (5, 7.0),
    ]
    selected_price_count = 4
    assert sum(stage.outputRecords() for stage in stages) == selected_price_count


@pytest.mark.parametrize(
    "name", ["dashboard_selection_panels", "answer_backtest_requests"]
)
def test_backtest_folds_can_start_at_any_time_of_day(spark, tmp_path, name):
    start_hours = {"NO1": 0, "NO2": 0.5, "NO3": 1, "NO4": 23}
    prices = [
        price_row(zone, at(start_hour + n / 2), n * n % 13 / 4)
        for zone, start_hour in start_hours.items()
        for n in range(600)
    ]
    date_ranges = [
        (f"2025-01-0{start}", f"2025-01-{end:02}")
        for start in (1, 2)
        for end in (8, 9, 11)
    ]
    request_params = [
        (k, zone, *d)
        for k in ("dashboard", "backtest")
        for zone in start_hours
        for d in date_ranges
    ]
    request_rows = [(n, at(0), *params) for n, params in enumerate(request_params)]
    zones = [(zone, zone, "NO") for zone in start_hours]
    write_tables(
        tmp_path, spot_prices=prices, price_requests=request_rows, bidding_zones=zones
    )
    assert assert_plan_matches_sql(spark, tmp_path, name)


def test_means_skip_nulls_count_duplicates_and_propagate_nan_only_within_group(spark):
    # The duplicate, null-price and null-key rows are synthetic.
    edge_case_rows = [
        price_row("NO1", at(0), 1.0),
        price_row(None, at(0), 9.0),
        ("NO1", None, None, 9.0),
    ]
    prices = make_prices_df(
        spark, series("NO1", {0: 1.0, 1: 4.0, 24: None, 49: math.nan}), edge_case_rows
    )
    request_row = (1, at(0), "dashboard", "NO1", "2025-01-01", "2025-01-03")
    request_log = frame(spark, "price_requests", [request_row, request_row])
    metrics = selections.compute_panel_metrics(
        request_log, prices, create_default_zones(spark)
    )
    means = metrics.where("panel IN ('daily', 'hour', 'heatmap')")
    assert sorted(
        collect_rows(means.selectExpr("panel", "item", "string(figure)"))
    ) == [
        ("daily", "2025-01-01", "2.0"),
        ("daily", "2025-01-03", "NaN"),
        ("heatmap", "Friday 01", "NaN"),
        ("heatmap", "Wednesday 00", "1.0"),
        ("heatmap", "Wednesday 01", "4.0"),
        ("hour", "00", "1.0"),
        ("hour", "01", "NaN"),
    ]


def test_month_shared_by_all_selections_does_not_skew_partitions(spark):
    prices = make_prices_df(spark, series("NO1", [1.0] * 720))
    date_exprs = "DATE '2025-01-01' AS start_date", "DATE '2025-01-30' AS end_date"
    views = spark.range(40).selectExpr("id AS request_id", "'NO1' AS zone", *date_exprs)
    with configured(spark, LARGE_SCALE_CONF | MANY_TASKS_CONF):
        daily_counts = requests.join_selected_days(views, prices, count=count("*"))
        joined = selections.join_selected_prices(
            views.withColumn("zones", array("zone")), prices, daily_counts
        )
        partition_sizes = [
            n
            for (n,) in collect_rows(
                joined.groupBy(spark_partition_id()).count(), "count"
            )
        ]
    assert (
        sum(partition_sizes) == 40 * 720
        and max(partition_sizes) < sum(partition_sizes) / 8
    )
