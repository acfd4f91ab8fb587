"""Tests for writing many overlapping downloads."""

import csv
from pathlib import Path

from tests.building import at, frame, price_row, make_prices_df, series
from tests.comparing import assert_same_rows, physical_plan
from tests.sessions import configured, finished_stages
from wattlake.jobs import export
from wattlake.sources.inputs import create_default_zones


def test_prices_fan_out_to_downloads_only_after_shuffle(spark, tmp_path):
    # The first download is large enough to span several tasks; the others contain one dense day.
    hours = [*range(-24 * 300, 0), *(n / 16 for n in range(24 * 16))]
    prices = make_prices_df(spark, series("NO1", dict.fromkeys(hours, 1e-5)))
    request_rows = [(0, at(0), "dashboard", "NO1", "2024-01-01", "2025-01-01")]
    request_rows += [
        (n, at(0), "dashboard", "NO1", "2025-01-01", f"{2025 + n}-01-01")
        for n in range(1, 61)
    ]
    tables = (
        frame(spark, "price_requests", request_rows),
        prices,
        create_default_zones(spark),
    )
    with finished_stages(spark) as stages:
        results = export.download_requests(*tables, tmp_path)
    expected = [(0, len(hours), at(hours[0]), at(hours[-1]), 1e-5)]
    expected += [(n, 24 * 16, at(0), at(hours[-1]), 1e-5) for n in range(1, 61)]
    assert_same_rows(results.drop("download_name"), expected)
    assert (
        0
        < sum(s.shuffleWriteRecords() for s in stages)
        < sum(row[1] for row in expected)
    )

    name = "prices_NO1_2024-01-01_2025-01-01.csv"
    files = sorted(
        Path(export.requested_download_folder(spark, tmp_path, name)).glob("*.csv")
    )
    lines = [
        line for path in files for line in csv.reader(path.read_text().splitlines()[1:])
    ]
    timestamps = [f"{at(hour):%Y-%m-%dT%H:%M:%S.%f}+00:00" for hour in reversed(hours)]
    assert [line[:3] for line in lines] == [
        ["NO1", timestamp, "1.0E-5"] for timestamp in timestamps
    ]


def test_downloads_are_resolved_once_and_batched_into_few_read_tasks(
    spark, tmp_path, monkeypatch
):
    request_count = 12 * max(spark.sparkContext.defaultParallelism, 8)
    request_rows = [
        (n, at(0), "dashboard", "NO1", "2025-01-01", f"{2025 + n}-01-01")
        for n in range(request_count)
    ]
    prices = make_prices_df(spark, series("NO1", [1.0, 3.0]))
    tables = (
        frame(spark, "price_requests", request_rows),
        prices,
        create_default_zones(spark),
    )
    plans = []
    original_dealt_prices = export.dealt_prices

    def capture_plan(downloads, rows):
        plans.append(physical_plan(downloads))
        return original_dealt_prices(downloads, rows)

    monkeypatch.setattr(export, "dealt_prices", capture_plan)
    with finished_stages(spark) as stages:
        results = export.download_requests(*tables, tmp_path).drop("download_name")
    assert_same_rows(results, [(n, 2, at(0), at(1), 2.0) for n in range(request_count)])
    assert max(stage.numTasks() for stage in stages) < request_count / 4
    assert plans and not any("Exchange" in plan for plan in plans)


def test_downloads_preserve_edge_case_rows_and_spark_conf(spark, tmp_path):
    # The duplicate, null-price and null-key rows and the invalid requests are synthetic.
    edge_case_rows = [
        price_row("NO1", at(0), 1.0),
        price_row(None, at(0), 9.0),
        ("NO1", None, None, 9.0),
    ]
    prices = make_prices_df(
        spark, series("NO1", [1.0, 4.0, None]), series("NO2", [None]), edge_case_rows
    )
    day = "2025-01-01"
    request_params = [
        (1, "NO1", day),
        (1, "NO1", day),
        (2, "no1,", day),
        (3, "NO2", day),
    ]
    request_params += [(4, "NO3", day), (5, "", day), (6, "NO1", None)]
    request_rows = [
        (n, at(n), "dashboard", zones, start, day) for n, zones, start in request_params
    ]
    tables = (
        frame(spark, "price_requests", request_rows),
        prices,
        create_default_zones(spark),
    )
    with configured(spark, {"spark.sql.files.openCostInBytes": "1234567"}):
        original_conf = spark.conf.getAll
        results = export.download_requests(*tables, tmp_path).drop("download_name")
        assert spark.conf.getAll == original_conf
    expected = [
        (1, 4, at(0), at(2), 2.0),
        (2, 4, at(0), at(2), 2.0),
        (3, 1, at(0), at(0), None),
    ]
    assert_same_rows(results, expected)
