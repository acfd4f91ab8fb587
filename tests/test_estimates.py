"""Tests that compare sketches with exact results and evaluate ML models on held-out data."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.awkward import build_edge_case_tables
from tests.building import at, make_prices_df, series, write_tables
from tests.comparing import assert_same_rows, collect_rows, run_sql, to_pandas
from wattlake.operators import feed, learning
from wattlake.plans import analytics, forecasting, monitoring
from wattlake.plans.shared_sql import (
    PREDICTIONS_CTE,
    PRICES_CTE,
    WEEKLY_PAIRS_CTE,
    build_query,
    to_utc_sql,
)

PLANS_WITHOUT_SQL = [
    analytics.approx_price_quantiles,
    analytics.cluster_day_shapes,
    forecasting.approx_error_quantiles,
    forecasting.learned_day_ahead_forecast,
    forecasting.learned_spike_risk,
    monitoring.approx_feed_coverage,
]


@pytest.fixture(scope="module", params=["sample", "awkward"])
def tables(request, data_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    return str(
        write_tables(tmp_path_factory.mktemp("awkward"), **build_edge_case_tables())
    )


@pytest.mark.parametrize("plan", PLANS_WITHOUT_SQL)
def test_empty_tables_return_no_rows(spark, tmp_path, plan):
    assert collect_rows(plan(spark, str(write_tables(tmp_path)))) == []


@pytest.mark.parametrize(
    ("plan", "percents", "values_sql"),
    [
        (
            analytics.approx_price_quantiles,
            [1, 25, 50, 75, 99],
            "SELECT date_trunc('month', time_start)::DATE AS pool, nok_per_kwh AS v FROM prices",
        ),
        (
            forecasting.approx_error_quantiles,
            [50, 90, 99],
            "SELECT hour(time_start) AS pool, abs(y - yhat) AS v FROM predictions",
        ),
    ],
    ids=["prices", "errors"],
)
def test_approximate_quantiles_are_within_rank_error(
    spark, tables, plan, percents, values_sql
):
    values = (
        run_sql(tables, build_query(values_sql, PRICES_CTE, PREDICTIONS_CTE))
        .to_pandas()
        .dropna()
    )
    values_by_group = {
        group_key: sorted(group.v) for group_key, group in values.groupby("pool")
    }
    rows = sorted(collect_rows(plan(spark, tables)))
    assert [row[:2] for row in rows] == [
        (group_key, pct) for group_key in values_by_group for pct in percents
    ]
    for group_key, pct, count, estimate in rows:
        min_rank = max(math.floor((pct / 100 - 0.002) * count), 1)
        max_rank = min(math.ceil((pct / 100 + 0.002) * count) + 1, count)
        assert count == len(values_by_group[group_key])
        assert (
            values_by_group[group_key][min_rank - 1]
            <= estimate
            <= values_by_group[group_key][max_rank - 1]
        )


def test_feed_coverage_is_exact_below_sketch_capacity(spark, tables):
    exact_sql = f"""
        SELECT {to_utc_sql("received_at")}::DATE, count(*), count(DISTINCT zone),
               count(DISTINCT (zone, time_start)) FILTER (time_start IS NOT NULL)
        FROM raw_prices GROUP BY 1"""
    expected = run_sql(tables, exact_sql)
    assert_same_rows(monitoring.approx_feed_coverage(spark, tables), expected)


def test_high_cardinality_feed_coverage_is_within_tolerance_and_ignores_duplicates(
    spark,
):
    raw = spark.range(300_000).selectExpr(
        "string(id % 50000) AS zone",
        "string(id) AS time_start",
        "timestamp(0) AS received_at",
    )
    original, duplicated = (
        feed.estimate_coverage(df).first() for df in (raw, raw.union(raw).coalesce(3))
    )
    assert original[2:] == duplicated[2:] == pytest.approx((50_000, 300_000), rel=0.05)


def test_learned_forecast_covers_last_week_and_beats_baseline(spark, tables, data_dir):
    forecast = forecasting.learned_day_ahead_forecast(spark, tables)
    last_week_sql = """
        SELECT * FROM pairs a
        WHERE time_start > (SELECT max(time_start) - INTERVAL 168 HOUR FROM prices)
          AND EXISTS (FROM prices p WHERE p.zone = a.zone AND p.nok_per_kwh IS NOT NULL
                                      AND p.time_start = a.time_start - INTERVAL 24 HOUR)"""
    expected = run_sql(tables, build_query(last_week_sql, PRICES_CTE, WEEKLY_PAIRS_CTE))
    assert_same_rows(forecast.drop("yhat"), expected)
    pdf = to_pandas(forecast)
    assert len(pdf) and np.isfinite(pdf.yhat).all()
    if tables == data_dir:
        assert (pdf.y - pdf.yhat).abs().mean() <= 0.9 * (
            pdf.y - pdf.baseline
        ).abs().mean()


def generate_spiky_prices(num_days: int) -> list[float]:
    rng = np.random.default_rng(5)
    prices = rng.normal(1, 0.1, (num_days, 24))
    prices[:, 18] += 3 * (rng.random(num_days) < 0.3)
    return prices.ravel().tolist()


def test_models_have_no_data_leakage_from_predicted_day(spark):
    history = generate_spiky_prices(70)
    modified_history = [*history[:-24], *[0.1] * 23, 50.0]
    before, after = (
        make_prices_df(spark, series("A", prices))
        for prices in (history, modified_history)
    )
    for model, columns in [
        (learning.day_ahead_forecast, ["time_start", "yhat"]),
        (learning.spike_risk, ["price_date", "risk"]),
    ]:
        assert_same_rows(
            model(before).select(columns), model(after).select(columns), 1e-6
        )


def test_spike_risk_is_independent_of_time_partitioning(spark, monkeypatch):
    prices = make_prices_df(spark, series("A", generate_spiky_prices(100)))
    expected = collect_rows(learning.spike_risk(prices))
    monkeypatch.setattr(learning, "PERIOD_DAYS", 20)
    assert_same_rows(learning.spike_risk(prices), expected, 1e-6)


def test_models_fall_back_without_training_data(spark):
    prices = make_prices_df(spark, series("A", generate_spiky_prices(10)))
    forecasts = collect_rows(learning.day_ahead_forecast(prices), "baseline", "yhat")
    assert len(forecasts) == 72 and all(
        baseline == yhat for baseline, yhat in forecasts
    )
    assert collect_rows(learning.spike_risk(prices), "risk") == [(0.5,)] * 10


def test_spike_risk_covers_last_four_weeks(spark, tables):
    risks = forecasting.learned_spike_risk(spark, tables)
    spike_labels_sql = """
        SELECT zone, price_date, max(nok_per_kwh) > 2 * avg(abs(nok_per_kwh)) FROM prices
        WHERE price_date > (SELECT max(price_date) - 28 FROM prices)
        GROUP BY ALL HAVING count(nok_per_kwh) >= 20"""
    expected = run_sql(tables, build_query(spike_labels_sql, PRICES_CTE))
    assert_same_rows(risks.drop("risk"), expected)
    assert to_pandas(risks).risk.between(0, 1).all()


def test_spike_risk_meets_minimum_roc_auc(spark, data_root):
    pdf = to_pandas(forecasting.learned_spike_risk(spark, str(data_root / "sf0.1")))
    margins = np.subtract.outer(
        pdf.risk[pdf.is_spike].values, pdf.risk[~pdf.is_spike].values
    )
    assert (np.sign(margins).mean() + 1) / 2 >= 0.6


def test_daily_profiles_are_assigned_to_nearest_centroid(spark, tables, data_dir):
    complete_days_sql = """
        SELECT zone, price_date, list(nok_per_kwh ORDER BY time_start) AS hours FROM prices
        WHERE time_start = date_trunc('hour', time_start) GROUP BY ALL
        HAVING count(nok_per_kwh) = 24 AND min(nok_per_kwh) < max(nok_per_kwh)"""
    days = pd.merge(
        run_sql(tables, build_query(complete_days_sql, PRICES_CTE)).to_pandas(),
        to_pandas(analytics.cluster_day_shapes(spark, tables)),
        how="outer",
    )
    assert days.notna().all(axis=None) and set(days.cluster_id) == {0, 1, 2, 3}
    profiles = np.stack(
        [(prices - prices.mean()) / prices.std() for prices in days.hours]
    )
    centroids = np.stack(
        [profiles[days.cluster_id == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert days.distance.values == pytest.approx(distances[days.index, days.cluster_id])
    assert (distances.argmin(axis=1) == days.cluster_id).mean() >= 0.95
    if tables == data_dir:
        assert (
            days.distance.sum()
            <= 0.75 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
        )


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    rising_prices = [float(hour) for hour in range(24)]
    days = learning.cluster_day_shapes(
        make_prices_df(spark, series("A", rising_prices * 3 + rising_prices[::-1]))
    )
    clusters = days.groupBy("cluster_id").agg(
        F.min("price_date"), F.count("*"), F.max("distance")
    )
    assert_same_rows(
        clusters.drop("cluster_id"), [(at(0).date(), 3, 0.0), (at(72).date(), 1, 0.0)]
    )
