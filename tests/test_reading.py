"""Tests for queries, exports, the dashboard and the CLI."""

import csv
from pathlib import Path

import pandas as pd
import pytest

from tests.building import (
    at,
    fetch,
    frame,
    payload,
    price_row,
    make_prices_df,
    record,
    series,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.sessions import configured
from wattlake import cli
from wattlake.errors import ArgumentError
from wattlake.jobs import dashboard, export, reports
from wattlake.operators import distribution, requests, summaries
from wattlake.sources.published import NamedExportStore


@pytest.fixture(scope="module")
def prices(spark):
    return make_prices_df(
        spark, series("NO2", [2.0] * 48), series("NO1", [1 / 3] * 240)
    )


@pytest.fixture(scope="module")
def zones(spark):
    return frame(
        spark, "bidding_zones", [(z, z.lower(), "NO") for z in ("NO1", "NO2", "NO3")]
    )


def read_csv_lines(folder):
    """Return the distinct headers and the data rows of all CSV files, read in file name order."""
    headers, lines = set(), []
    for path in sorted(Path(folder).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            header, *data_rows = csv.reader(file)
        headers.add(",".join(header))
        lines += data_rows
    return headers, lines


def test_filters_are_optional_inclusive_and_ordered(prices):
    one_day = reports.filter_prices(prices, "", "2025-01-02", "2025-01-02")
    expected = [(zone, at(hour)) for zone in ("NO1", "NO2") for hour in range(24, 48)]
    assert collect_rows(one_day, "zone", "time_start") == expected
    assert reports.filter_prices(prices).count() == 288
    assert (
        reports.filter_prices(prices, "no2", "0001-01-01", "9999-12-31").count() == 48
    )
    assert reports.filter_prices(prices, "NO5").isEmpty()


@pytest.mark.parametrize(("limit", "shown"), [(3, 3), (0, 96), (1_000_000, 96)])
def test_query_applies_limit_and_reports_total_rows(prices, limit, shown):
    report = reports.query(prices, "no2,no1", "2025-01-01", "2025-01-02", limit)
    rows = collect_rows(
        report.rows, "row_no", "zone", "time_text", "nok_text", "total_rows"
    )
    assert rows[1] == (2, "NO1", "2025-01-01 01:00", "0.3333", 96)
    assert [row[0] for row in rows] == list(range(1, shown + 1))


def test_query_requires_dates_and_reports_empty_results(prices):
    assert not reports.query(prices, "NO5", "2025-01-01", "2025-01-02").has_data
    with pytest.raises(ArgumentError):
        reports.query(prices, "NO1", "2025-01-01", None)


def test_all_zone_query_requests_count_rows_beyond_limit(spark):
    zone_names = [f"Z{number:03d}" for number in range(3 * requests.SHORT_LIMIT)]
    prices = make_prices_df(
        spark, *(series(z, {24 * (n % 2): 1.0}) for n, z in enumerate(zone_names))
    )
    limits = [requests.SHORT_LIMIT, len(zone_names) - 1]
    request_rows = [
        (limit, at(0), "query", "", "2025-01-01", "2025-01-02", limit)
        for limit in limits
    ]
    results = requests.answer_queries(
        frame(spark, "price_requests", request_rows), prices
    )
    assert_same_rows(
        results.select("request_id", "row_no", "zone", "total_rows"),
        [
            (limit, n + 1, zone_names[n], len(zone_names))
            for limit in limits
            for n in range(limit)
        ],
    )


def test_statistics_can_be_rounded_for_display(prices):
    rounded = summaries.round_for_display(distribution.describe(prices)).where(
        "zone = 'NO1'"
    )
    assert collect_rows(rounded, "mean_nok", "std_nok", "p25") == [
        (0.3333, 0.0, 0.3333)
    ]


@pytest.mark.parametrize("file_format", ["csv", "PARQUET"])
def test_export_round_trips_all_values(spark, tmp_path, file_format):
    texts = [
        'a,"b"',
        " padded ",
        "two\nlines",
        "cr\rand\r\nlf",
        "cr\r",
        "blåbær\\",
        '""',
        None,
    ]
    numbers = [0.1 + 0.2, 1e-320, -1e300, float("inf"), float("-inf"), None, 0.0, 1e-7]
    values = enumerate(zip(numbers, texts, strict=True))
    rows = [
        price_row("#1", at(hour * 1.0000001), nok, text) for hour, (nok, text) in values
    ]
    result = export.export(
        make_prices_df(spark, rows), tmp_path, file_format=file_format
    )
    assert result.row_count == len(rows)
    assert collect_rows(result.rows.orderBy("time_start")) == rows


def test_export_uses_default_name_sorts_rows_and_overwrites_previous_export(
    spark, prices, tmp_path
):
    first_export = export.export(prices, tmp_path, "no2,no1", end="2025-01-01")
    path = tmp_path / "spot_prices_NO2-NO1_all_2025-01-01.csv"
    headers, lines = read_csv_lines(first_export.folder)
    assert headers == {"zone,time_start,time_end,nok_per_kwh,eur_per_kwh,exr,source"}
    assert lines == sorted(lines) and lines[0][1] == "2025-01-01T00:00:00.000000+00:00"
    assert export.read_export(spark, path, "csv").count() == 48
    export.export(prices, tmp_path, "NO2", end="2025-01-01", path=path)
    assert export.read_export(spark, path, "csv").count() == 24


@pytest.mark.parametrize("file_format", ["csv", "parquet"])
def test_external_readers_see_only_latest_export(spark, prices, tmp_path, file_format):
    path = tmp_path / "out"
    for zone in ("NO1", "NO2"):
        export.export(prices, tmp_path, zone, file_format=file_format, path=path)
    exported = spark.read.load(
        str(path), file_format, header=True, recursiveFileLookup=True
    )
    assert collect_rows(exported.groupBy("zone").count()) == [("NO2", 48)]
    assert file_format == "csv" or len(pd.read_parquet(path)) == 48
    assert len(list(tmp_path.glob("_history/*/replaced"))) == 1


@pytest.mark.parametrize("path", ["", "notes.txt"])
def test_export_rejects_path_with_unrelated_content(prices, tmp_path, path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(ArgumentError, match="earlier export"):
        export.export(prices, tmp_path, path=tmp_path / path)
    assert [entry.name for entry in tmp_path.iterdir()] == ["notes.txt"]


def test_only_invalid_folder_names_are_sanitized_and_indexed(spark, prices, tmp_path):
    store = NamedExportStore(spark, tmp_path)
    valid_name, *invalid_names = "n" * 240 + ".csv", "n" * 300 + ".csv", "../up.csv"
    assert store.publish(prices, valid_name, "csv") == str(tmp_path / valid_name)
    for name in invalid_names:
        folder = store.publish(prices, name, "csv")
        assert Path(folder).parent == tmp_path and store.folder_of(name) == folder
    assert {name for name, _ in collect_rows(store.index.read())} == set(invalid_names)


def test_empty_or_rejected_export_writes_nothing(prices, tmp_path):
    assert export.export(prices, tmp_path, "NO5").folder is None
    with pytest.raises(ArgumentError):
        export.export(prices, tmp_path, file_format="xlsx")
    assert not list(tmp_path.iterdir())


def test_download_uses_display_headers_and_sorts_newest_first(prices, zones, tmp_path):
    result = export.download(prices, zones, tmp_path, start="2025-01-02")
    headers, lines = read_csv_lines(result.folder)
    assert headers == {"Zone,Time (UTC),NOK/kWh,EUR/kWh,EXR,Source"}
    timestamps = [line[1] for line in lines]
    assert (
        timestamps == sorted(timestamps, reverse=True)
        and len(timestamps) == result.row_count == 240
    )


def test_downloads_of_different_zones_get_different_names(prices, zones, tmp_path):
    dates = "2025-01-01", "2025-01-02"
    results = [
        export.download(prices, zones, tmp_path, *dates, z)
        for z in ("no2,XX,no1", "NO2")
    ]
    assert [
        (Path(result.folder).name, len(read_csv_lines(result.folder)[1]))
        for result in results
    ] == [
        ("prices_NO2_NO1_2025-01-01_2025-01-02.csv", 96),
        ("prices_NO2_2025-01-01_2025-01-02.csv", 48),
    ]


def test_download_request_overwrites_only_download_with_same_name(
    spark, prices, zones, tmp_path
):
    def write_downloads(df, *zone_filters):
        request_rows = [
            (n, at(0), "dashboard", z, "2025-01-01", "2025-01-01")
            for n, z in enumerate(zone_filters)
        ]
        export.download_requests(
            frame(spark, "price_requests", request_rows), df, zones, tmp_path
        )

    write_downloads(prices, "NO1", "NO2")
    write_downloads(make_prices_df(spark, series("NO1", [7.0, 8.0])), "NO1")
    names = [f"prices_{zone}_2025-01-01_2025-01-01.csv" for zone in ("NO1", "NO2")]
    overwritten, unchanged = (
        read_csv_lines(export.requested_download_folder(spark, tmp_path, n))
        for n in names
    )
    assert overwritten[0] == {"Zone,Time (UTC),NOK/kWh,EUR/kWh,EXR,Source"}
    assert [line[2] for line in overwritten[1]] == ["8.0", "7.0"] and len(
        unchanged[1]
    ) == 24


def test_requested_exports_can_be_read_by_name(spark, prices, tmp_path):
    request_params = [
        ("NO2", "csv"),
        ("NO2", None),
        ("", "Parquet"),
        (",".join(["NO2", "../Ø"] * 60), None),
    ]
    request_params += [("NO5", None), ("NO1", "xlsx")]
    request_rows = [
        (n, at(0), "export", z, None, None, None, fmt)
        for n, (z, fmt) in enumerate(request_params)
    ]
    results = export.export_requests(
        frame(spark, "price_requests", request_rows), prices, tmp_path
    )
    assert_same_rows(results.drop("export_name"), [(0, 48), (1, 48), (2, 288), (3, 48)])
    later_requests = frame(spark, "price_requests", [(9, at(1), "export", "NO1")])
    export.export_requests(later_requests, prices, tmp_path)
    for request_id, name, _ in collect_rows(results):
        expected = reports.filter_prices(prices, request_params[request_id][0])
        assert_same_rows(export.read_requested_export(spark, tmp_path, name), expected)
    assert len(list(tmp_path.rglob("folder=*"))) == 4


def test_refresh_publishes_all_panels_for_common_date_range(spark, zones, tmp_path):
    # Both zones cover the first eight days. NO1's ninth day is outside their common date range.
    no1_rows = series("NO1", [1.0] * 168 + [3.0] * 24 + [99.0] * 24)
    prices = make_prices_df(spark, no1_rows, series("NO2", [5.0] * 192))
    report = dashboard.refresh_dashboard(prices, zones, tmp_path)
    assert report.has_data
    headline_metrics = [
        ("NO1", 192, 3.0, 1.25),
        ("NO2", 192, 5.0, 5.0),
        ("NO3", 0, None, None),
    ]
    assert_same_rows(
        report.rows.select("zone", "row_count", "latest_nok", "avg_nok"),
        headline_metrics,
    )
    expected = {
        ("daily_means", "avg_nok_per_kwh"): [1.0] * 7 + [3.0] + [5.0] * 8,
        ("daily_spread", "spread"): [2.0] + [4.0] * 7,
        ("hour_profile", "avg_nok_per_kwh"): [1.25] * 24 + [5.0] * 24,
        ("weekday_hour_means", "avg_nok_per_kwh"): [1.0] * 144
        + [2.0] * 24
        + [5.0] * 168,
        ("box_statistics", "outliers"): [0, 24],
        ("descriptive_statistics", "max_nok"): [3.0, 5.0],
        ("backtest_errors", "mae"): [0.0, 2.0],
    }
    for (name, column), values in expected.items():
        published = dashboard.read_panel(spark, tmp_path, name)
        assert_same_rows(published.select(column), [(value,) for value in values])
    assert not dashboard.refresh_dashboard(prices.limit(0), zones, tmp_path).has_data


def test_view_compares_selected_zones(prices, zones):
    view = dashboard.view(prices, zones, "no1,no2", start="2025-01-02")
    assert_same_rows(
        view.panel("daily_spread").select("zone_count", "spread"), [(2, 2 - 1 / 3)]
    )
    single_zone_view = dashboard.view(prices, zones, "NO1")
    assert [single_zone_view.panel(n).count() for n in dashboard.DETAIL_PANELS] == [
        240,
        7,
        0,
        72,
        1,
        240,
    ]
    assert view.has_data and not dashboard.view(prices, zones, "NO3,XX").has_data
    for invalid_args in ([""], ["NO1", "2025-01-02", "2025-01-01"]):
        with pytest.raises(ArgumentError):
            dashboard.view(prices, zones, *invalid_args)


def test_detail_panels_show_only_selected_zone_and_dates(spark, zones):
    no1_rows = series("NO1", [50.0] * 24 + [1.0] * 191 + [4.0])
    prices = make_prices_df(spark, no1_rows, series("NO2", [9.0]))
    get_panel = dashboard.view(prices, zones, "NO1", start="2025-01-02").panel
    assert collect_rows(get_panel("headline_figures"), "row_count", "latest_nok") == [
        (192, 4.0)
    ]
    assert collect_rows(get_panel("box_outliers")) == [("NO1", at(215), 4.0, "high")]
    assert collect_rows(get_panel("backtest_errors"), "forecast_days", "mae") == [
        (1, 3 / 24)
    ]
    assert max(collect_rows(get_panel("latest_forecasts"))) == (
        "NO1",
        at(215),
        4.0,
        1.0,
    )
    assert dict(
        collect_rows(get_panel("residual_histogram"), "bin_no", "hour_count")
    ) == {0: 23, 59: 1}
    assert (
        dict(collect_rows(get_panel("weekly_heatmap"), "day_of_week", "h23"))[
            "Thursday"
        ]
        == 2.5
    )
    assert min(
        collect_rows(get_panel("hourly_prices"), "time_start", "zone_label")
    ) == (at(24), "no1")
    assert collect_rows(get_panel("raw_data"), "row_no", "nok_per_kwh")[0] == (0, 4.0)
    assert collect_rows(get_panel("store_summary"), "zone", "row_count") == [
        ("NO1", 216),
        ("NO2", 1),
    ]


def test_cli_end_to_end_from_init_to_export(lake, tmp_path, capsys):
    fetches = [
        fetch(d, payload(*map(record, range(24 * d, 24 * d + 24))), day=d)
        for d in range(9)
    ]
    inputs = write_tables(
        tmp_path, price_fetches=fetches, bidding_zones=[("NO1", "East", "NO")]
    )

    def run_cli(command, exit_code=0):
        assert cli.main(["--lake", lake.root, *command.split()]) == exit_code
        return "".join(capsys.readouterr())

    assert "silver" in run_cli("init")
    assert "no data" in run_cli("summary", 1)
    date_args = "--start 2025-01-01 --end 2025-01-08"
    assert "192 rows written" in run_cli(
        f"ingest --inputs {inputs} --zones no1 {date_args}"
    )
    assert "192 rows written" in run_cli("replay")
    assert "NO1\t192\t2025-01-01\t2025-01-08\t1.0\t0.1" in run_cli("summary")
    assert "2\tNO1\t2025-01-01 01:00\t1.0000\t0.1000\t192" in run_cli(
        f"query {date_args} --limit 2"
    )
    assert "NO1\t1\t24\t0.0\t0.0" in run_cli("backtest --zone no1")
    assert "too_short" in run_cli("backtest --end 2025-01-07", 1)
    assert "192 rows exported" in run_cli("export --fmt parquet")
    assert "0 rows written" in run_cli(f"upsert --inputs {inputs}")
    assert "panels published" in run_cli(f"dashboard --inputs {inputs}")
    assert "NO1\tEast" in run_cli(f"view --inputs {inputs}")
    assert "prices_NO1_all_all.csv" in run_cli(f"download --inputs {inputs}")
    assert "0 problems" in run_cli("problems")
    assert "xlsx" in run_cli("export --fmt xlsx", 2)


def test_large_csv_export_is_split_across_files_in_order(spark, prices, tmp_path):
    with configured(spark, {"spark.wattlake.csvFileRows": "25"}):
        result = export.export(prices, tmp_path)
    files = [
        path.read_text().splitlines()
        for path in sorted(Path(result.folder).glob("*.csv"))
    ]
    assert all(lines[0].startswith("zone,") and len(lines) <= 26 for lines in files)
    data_lines = [line for lines in files for line in lines[1:]]
    assert len(data_lines) == 288 and data_lines == sorted(data_lines)
    assert_same_rows(result.rows, reports.filter_prices(prices))
