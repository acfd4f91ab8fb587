"""End-to-end tests of plans on small boundary cases with hand-calculated results."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.building import (
    at,
    fetch,
    payload,
    price_row,
    raw_record,
    record,
    series,
    write_tables,
)
from tests.comparing import PLANS, assert_same_rows, collect_rows

NAN = float("nan")
ZONES = [("A", "a", "north"), ("B", "b", "north"), ("C", "c", None)]
NORWAY_ZONES = [("NO1", "East", "NO"), ("NO2", "South", "NO")]


def day(month: int, day_of_month: int = 1) -> date:
    return date(2025, month, day_of_month)


def request_row(request_id: int, kind: str, zones, start=None, end=None) -> tuple:
    return request_id, at(0), kind, zones, start, end


def interval(start_hour: float, end_hour: float, nok_per_kwh, zone: str = "A") -> tuple:
    return zone, at(start_hour), at(end_hour), nok_per_kwh, 0.1


def autoregressive_prices(num_hours: int) -> list[float]:
    """Return an irregular seed week followed by p[t] = 1 + p[t-24] / 2 + p[t-168] / 4."""
    prices = [float(hour * hour % 17) for hour in range(168)]
    for _ in range(num_hours):
        prices.append(1 + prices[-24] / 2 + prices[-168] / 4)
    return prices


def prices_at_sigma_limit(seed: int) -> list[float]:
    """Return 17 equal prices plus two at exactly +/- 3 standard deviations from the mean."""
    mean, offset = seed * 1.37, (seed % 7 + 1) / 1_000
    return [mean] * 17 + [mean + offset, mean - offset]


# Maps each plan name to its input tables and expected rows.
EXAMPLES = {
    "sigma_clip_baseline": (
        {
            "spot_prices": [
                row
                for n in range(60)
                for row in series(f"Z{n}", prices_at_sigma_limit(n))
            ]
            + series("A", [0.0] * 20 + [1.0, 100.0])
            + series("B", [7.0, None])
        },
        [(f"Z{n}", 19, 19, 0, n * 1.37, (n % 7 + 1) / 3_000) for n in range(60)]
        + [("A", 22, 20, 2, 0.0, 0.0), ("B", 1, 1, 0, 7.0, None)],
    ),
    "box_summary": (
        {
            "spot_prices": series("A", [1.0, 2.0, 3.0, 4.0, 7.0])
            + series("B", [1.0, 2.0, 3.0, 4.0, 7.1])
            + series("C", [5.0, 5.0]),
            "bidding_zones": ZONES,
        },
        [
            ("A", "a", 2.0, 3.0, 4.0, 1.0, 7.0, 0),
            ("B", "b", 2.0, 3.0, 4.0, 1.0, 4.0, 1),
            ("C", "c", 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ],
    ),
    "coverage_gaps": (
        {"spot_prices": series("A", {0: 1.0, 1: None, 2.5: 1.0, 4: 1.0, 6: 1.0})},
        [("A", at(2), at(4), 2), ("A", at(5), at(6), 1)],
    ),
    "fill_missing_hours": (
        {
            "spot_prices": series(
                "A",
                {h: float(h) for h in range(338) if h != 168} | {1: None, 336: None},
            )
        },
        [
            ("A", at(1), None, None),
            ("A", at(168), 0.0, at(0)),
            ("A", at(336), 0.0, at(0)),
        ],
    ),
    "feed_quality": (
        {
            "raw_prices": [raw_record(1, 0, 5, 1.0, received=5)] * 2
            + [
                raw_record(2, 0, 5, 2.0, 6),
                raw_record(2, 1, 4, 2.0, 6),
                raw_record(2, 2, 3, None, 6),
            ]
        },
        [("NO1", 5, 1, 1, 1, 2, 1)],
    ),
    "backtest_as_known": (
        {
            "raw_prices": [
                raw_record(1, 0, 0, 1.0, received=144),
                raw_record(2, 0, 0, 5.0, received=145),
            ]
            + [
                raw_record(3, 0, 1, 1.0, received=146),
                raw_record(4, 0, 168, 4.0, 150),
                raw_record(4, 1, 169, 2.0, 150),
            ]
        },
        [("NO1", 1, 3.0, 3.0, 1)],
    ),
    "fit_lag_regression": (
        {
            "spot_prices": series("A", autoregressive_prices(48))
            + series("B", autoregressive_prices(47))
        },
        [("A", 48, 1.0, 0.5, 0.25, 0.0)],
    ),
    # Two folds fall back to the baseline, with errors of 1 and 2. The third is fitted exactly.
    "walk_forward_refit": (
        {"spot_prices": series("A", [0.0, 1.0] * 84 + [1.0, 3.0] * 36)},
        [("A", 72, 1.0, (120 / 72) ** 0.5, 1.5)],
    ),
    "forecast_intervals": (
        {
            "spot_prices": [
                row
                for zone, first_hour in (("A", 0), ("B", 1))
                for hour in range(first_hour, 48)
                for row in series(zone, {hour: 0.0, 168 + hour: float(hour)})
            ]
            + [price_row(zone, at(383), 50.0) for zone in "AB"]
        },
        [("A", at(383), 50.0, 47.0, 51.7, 89.3)],
    ),
    "forecast_next_day": (
        {
            "spot_prices": series("A", {0: 3.0, 2: 5.0, 167: 1.0})
            + series("B", {0: 1.0, 166: 1.0})
        },
        [
            ("A", at(167 + step), step, {1: 3.0, 3: 5.0}.get(step))
            for step in range(1, 25)
        ],
    ),
    "smoothed_seasonal_backtest": (
        {"spot_prices": series("A", {0: 10.0, 168: 20.0, 504: 10.0, 505: 99.0})},
        [("A", 2, 6.5, 54.5**0.5, 10.0)],
    ),
    "backtest_last_two_weeks": (
        {
            "spot_prices": series(
                "A", {hour: float(hour) for hour in range(560) if hour != 48}
            )
        },
        [
            ("A", at(h), float(h), None if h == 216 else h - 168.0)
            for h in range(216, 552)
        ],
    ),
    "store_quality_report": (
        {
            "spot_prices": series("A", {0: 1.0, 0.5: None})
            + [interval(2, 2.25, 1.0), price_row("a", at(0), 1.0)],
            "bidding_zones": ZONES,
        },
        [("A", True, 3, 1, 1, 1, 1, 1), ("a", False, 1, 0, 0, 0, 0, 0)],
    ),
    "upsert_change_report": (
        {
            "spot_prices": series("A", [1.0, None]),
            "price_batches": [(1, *row) for row in series("A", [2.0, NAN, 3.0])]
            + [(2, *price_row("A", at(0), 9.0))] * 2
            + [(3, *price_row("A", at(0), 2.0)), (4, *price_row(None, at(0), 2.0))],
        },
        [
            (1, "applied", 3, 1, 1, 1),
            (2, "duplicate_key", 2, 0, 0, 0),
            (3, "applied", 1, 0, 0, 1),
            (4, "null_key", 1, 0, 0, 0),
        ],
    ),
    "monthly_price_report": (
        {
            "spot_prices": series("A", {0: -1.0, 743: 3.0, 744: 4.0, 2_160: 6.0})
            + series("B", [5.0])
            + series("C", [0.0]),
            "bidding_zones": ZONES,
        },
        [
            ("A", day(1), 2, 1.0, -1.0, 3.0, 1, None, 3.0),
            ("A", day(2), 1, 4.0, 4.0, 4.0, 0, 1.0, 4.0),
            ("A", day(4), 1, 6.0, 6.0, 6.0, 0, None, 6.0),
            ("B", day(1), 1, 5.0, 5.0, 5.0, 0, None, 3.0),
            ("C", day(1), 1, 0.0, 0.0, 0.0, 0, None, None),
        ],
    ),
    "ingest_retry_plan": (
        {
            "ingest_runs": [
                (1, at(0), "2025-01-01", "2025-01-03", "no1,NO1"),
                (2, at(0), "2025-01-02", "2025-01-02", "NO1"),
                (3, at(0), "2025-01-09", "2025-01-09", "NO1,XX"),
            ],
            "price_fetches": [
                fetch(1, "[1]"),
                fetch(2, "[1]", fetched=2, status=503, day=1),
                fetch(3, "[]", fetched=1, day=1),
            ],
            "bidding_zones": NORWAY_ZONES,
        },
        [("NO1", day(1, 2), 2, 2, 503), ("NO1", day(1, 3), 1, 0, None)],
    ),
    "answer_backtest_requests": (
        {
            "spot_prices": series("NO1", [1.0] * 168 + [3.0] * 24),
            "price_requests": [
                request_row(1, "backtest", None),
                request_row(2, "backtest", "no1", "", "2025-01-07"),
                request_row(3, "backtest", " NO1"),
                request_row(4, "backtest", "NO1", "2025-01-02", "2025-01-01"),
            ],
        },
        [
            (1, "ok", 24, 2.0, 2.0),
            (2, "too_short", None, None, None),
            (3, "no_data", None, None, None),
            (4, "refused", None, None, None),
        ],
    ),
    "answer_dashboard_requests": (
        {
            "spot_prices": series("NO1", {0: 1.0, 22: 3.0, 23: None, 24: 9.0}),
            "price_requests": [
                request_row(
                    1, "dashboard", "no1,NO2,NO1,XX", "2025-01-01", "2025-01-01"
                )
            ],
            "bidding_zones": NORWAY_ZONES,
        },
        [(1, "NO1", 3, None, 2.0), (1, "NO2", 0, None, None)],
    ),
    # The last row, with a null price, completes the fold. NO2 has no rows but enables the spread panel.
    "dashboard_selection_panels": (
        {
            "spot_prices": series("NO1", {0: 1.0, 168: 3.0, 191: None, 192: 50.0}),
            "price_requests": [
                request_row(1, "dashboard", "no1,NO2", "2025-01-01", "2025-01-08")
            ],
            "bidding_zones": NORWAY_ZONES,
        },
        [(1, "daily", "NO1", "2025-01-01", 1.0), (1, "daily", "NO1", "2025-01-08", 3.0)]
        + [(1, "spread", "", "2025-01-01", 0.0), (1, "spread", "", "2025-01-08", 0.0)]
        + [(1, "hour", "NO1", "00", 2.0), (1, "heatmap", "NO1", "Wednesday 00", 2.0)]
        + [(1, "backtest", "NO1", metric, 2.0) for metric in ("mae", "rmse")]
        + [(1, "stats", "NO1", metric, 2.0) for metric in ("count", "mean", "median")]
        + [
            (1, "stats", "NO1", *pair)
            for pair in [("std", 2**0.5), ("min", 1.0), ("max", 3.0)]
        ]
        + [(1, "stats", "NO1", "p25", 1.5), (1, "stats", "NO1", "p75", 2.5)],
    ),
    "selection_downloads": (
        {
            "spot_prices": series("NO1", {0: 1.0, 5: 2.0, 23: None, 24: 9.0}),
            "price_requests": [
                request_row(
                    1, "dashboard", "no2,XX, no1,NO2", "2025-01-01", "2025-01-01"
                ),
                request_row(2, "dashboard", "NO2", "2025-01-01", "2025-01-01"),
            ],
            "bidding_zones": NORWAY_ZONES,
        },
        [(1, "prices_NO2_NO1_2025-01-01_2025-01-01.csv", 3, at(0), at(23), 1.5)],
    ),
    # The malformed files and records are synthetic test data.
    "stream_load_problems": (
        {
            "bronze_files": [
                ("notes.txt", at(0), "[]"),
                ("hks_2025_01-01_A.json", at(0), "[]"),
                ("hks_2025_01-01_B.json", at(0), "[{}]"),
                (
                    "hks_2025_01-01_C.json",
                    at(0),
                    payload(
                        record(0, None), record(0), record(1, time_end=None), record(0)
                    ),
                ),
            ]
        },
        [("notes.txt", -1, "bad_name"), ("hks_2025_01-01_B.json", -1, "missing_keys")]
        + [
            ("hks_2025_01-01_C.json", *problem)
            for problem in [(0, "no_price"), (2, "bad_interval"), (3, "duplicate")]
        ],
    ),
    "first_published_prices": (
        {
            "raw_prices": [
                raw_record(1, 0, 0, 9.0, received=2),
                raw_record(2, 0, 0, None),
                raw_record(5, 0, 0, 0.5, 1),
            ]
            + [
                raw_record(3, 1, 0, 2.0, received=1),
                raw_record(3, 2, 0, 1.0, received=1),
            ]
        },
        [("NO1", at(0), at(1), 2.0, 0.1, 10.0, at(1))],
    ),
    "resample_to_hours": (
        {
            "spot_prices": [
                interval(0, 9, 4.0),
                interval(0.25, 0.5, 8.0),
                interval(0.1, 0.1, 99.0),
            ]
            + [
                interval(23.5, 30, 1.0),
                interval(24.75, 25, 5.0),
                interval(24.1, 25, None),
            ]
        },
        [
            ("A", at(0), 2, 0.5, 6.0),
            ("A", at(23), 1, 0.5, 1.0),
            ("A", at(24), 2, 1.0, 2.0),
        ],
    ),
    "price_autocorrelation": (
        {
            "spot_prices": series("A", {0: 1.0, 1: 2.0, 337: 6.0})
            + series("B", {0: 3.0, 5: 3.0})
        },
        [("A", 1, 1, 2 / 14), ("A", 336, 1, -3 / 14), ("B", 5, 1, None)],
    ),
    "zone_area_spreads": (
        {
            "spot_prices": series("A", [1.0, 5.0]) + series("B", [3.0]),
            "bidding_zones": ZONES,
        },
        [("A", "north", 2, 1, -0.5, 0.5, 1.0), ("B", "north", 1, 0, 1.0, 1.0, 1.0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since a single example leaves most cores idle."""
    tests = [test for test in request.session.items if test.module is request.module]
    folders = {
        t.callspec.params["name"]: tmp_path_factory.mktemp("example") for t in tests
    }

    def run_example(name: str) -> list[tuple]:
        return collect_rows(
            PLANS[name](spark, str(write_tables(folders[name], **EXAMPLES[name][0])))
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_example, name) for name in folders}


@pytest.mark.parametrize("name", EXAMPLES)
def test_plan_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][1])
