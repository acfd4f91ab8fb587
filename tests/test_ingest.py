"""Tests for the ingestion jobs: arguments, side effects, reports and restarts."""

import os
from datetime import date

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
)
from tests.comparing import assert_same_rows, collect_rows
from wattlake import Lake, Selection
from wattlake.errors import ArgumentError
from wattlake.jobs import gold, ingest
from wattlake.sources.landing import read_json_folder
from wattlake.sources.versions import VersionedFolder

# The failed fetches and the truncated response body are synthetic.
FETCHES = [
    fetch(1, payload(record(0, 1.0), record(1, 1.0)), fetched=1),
    fetch(2, payload(record(1, 2.0), record(1, 9.0)), fetched=2),
    fetch(3, payload(record(24, 3.0)), zone="NO2", day=1),
    fetch(4, "gone", status=404),
    fetch(5, None, status=None, error="timed out"),
    fetch(6, '[{"EXR"', fetched=3),
    fetch(7, "[]", zone="NO3"),
]
EXPECTED_PRICES = [("NO1", at(0), 1.0), ("NO1", at(1), 2.0), ("NO2", at(24), 3.0)]


@pytest.fixture
def fetches(spark):
    return frame(spark, "price_fetches", FETCHES)


def stored(lake):
    return sorted(
        collect_rows(lake.store.prices(), "zone", "time_start", "nok_per_kwh")
    )


def test_ingest_writes_bronze_and_prices_and_reports_skipped_input(lake, fetches):
    for _ in range(2):
        report = ingest.ingest(lake, fetches)
        assert stored(lake) == EXPECTED_PRICES
        assert (report.rows_written, report.problem_count) == (4, 3)
    assert sorted(collect_rows(report.problems, "message")) == [
        ("2025-01-01 NO1: HTTP 404",),
        ("2025-01-01 NO1: bad_shape",),
        ("2025-01-01 NO1: timed out",),
    ]
    assert sorted(
        collect_rows(lake.store.problems.read(), "input", "seq", "reason")
    ) == [
        ("fetch 2", 1, "duplicate"),
        ("fetch 4", -1, "failed"),
        ("fetch 5", -1, "failed"),
        ("fetch 6", -1, "bad_shape"),
    ]
    assert sorted(collect_rows(lake.bronze.files(), "fetch_id")) == [(2,), (3,), (7,)]
    selected_files = lake.bronze.files(
        Selection.parse("no2", "2025-01-02", "2025-01-02")
    )
    assert collect_rows(selected_files, "file_name", "content") == [
        ("hks_2025_01-02_NO2.json", FETCHES[2][-1])
    ]


def test_ingest_respects_date_range_zones_and_save_bronze_flag(lake, fetches):
    assert ingest.ingest(lake, fetches, zones=" , ").rows_written == 0
    ingest.ingest(
        lake, fetches, "2025-01-02", "2025-01-02", " no1,no2", save_bronze=False
    )
    assert stored(lake) == EXPECTED_PRICES[2:]
    assert lake.bronze.files().isEmpty()


def test_invalid_arguments_are_rejected_before_any_write(spark, lake, fetches):
    known_zones = frame(spark, "bidding_zones", [("SE1", "North")])
    for kwargs in (
        {"start": "2025-01-02", "end": "2025-01-01"},
        {"start": "today"},
        {"zones": "NO1,SE1"},
        {"zones": "NO1,SE1", "known_zones": known_zones},
    ):
        with pytest.raises(ArgumentError):
            ingest.ingest(lake, fetches, **kwargs)
    assert not lake.store.exists()


def test_resume_ingest_processes_only_pending_fetches(spark, lake, fetches):
    ingest.resume_ingest(lake, fetches.where("fetch_id IN (2, 4)"))
    resumed_report = ingest.resume_ingest(Lake(spark, lake.root), fetches)
    assert sorted(collect_rows(resumed_report.outcomes, "fetch_id")) == [
        (1,),
        (3,),
        (5,),
        (6,),
        (7,),
    ]
    assert stored(lake) == EXPECTED_PRICES
    assert sorted(collect_rows(lake.bronze.files(), "fetch_id")) == [(2,), (3,), (7,)]
    assert ingest.resume_ingest(lake, fetches).outcomes.isEmpty()


@pytest.mark.parametrize("table", ["spot_prices", "fetch_ledger"])
def test_interrupted_commit_causes_no_data_loss_or_duplicates(
    lake, fetches, monkeypatch, table
):
    lake.initialise()
    original_commit = VersionedFolder.commit

    def commit_or_interrupt(folder, *args):
        if folder.path.endswith(table):
            raise InterruptedError
        original_commit(folder, *args)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(VersionedFolder, "commit", commit_or_interrupt)
        ingest.resume_ingest(lake, fetches, save_bronze=False)
    ingest.resume_ingest(lake, fetches, save_bronze=False)
    assert stored(lake) == EXPECTED_PRICES


def test_replay_loads_folder_and_reports_invalid_files(spark, lake, tmp_path):
    # The misnamed, truncated and empty files are synthetic.
    files = {
        "hks_2025_01-02_NO1.json": payload(record(0, 1.0), record(1, 1.0)),
        "hks_2025_01-01_NO1.json": payload(record(1, 2.0)),
        "hks_2025_01-01_NO1 (køpi+5%).json": payload(record(1, 9.0)),
        "hks_2025_01-03_NO1.json": "[{",
        "hks_2025_01-04_NO1.json": "",
        ".hks_2025_01-01_NO1.json.tmp": payload(record(1, 9.0)),
        "_notes": "",
    }
    folder = tmp_path / "landing"
    folder.mkdir()
    for mtime_offset, (name, content) in enumerate(files.items()):
        (folder / name).write_text(content)
        os.utime(folder / name, (1_000 + mtime_offset, 1_000 + mtime_offset))
    report = ingest.replay(lake.store, read_json_folder(spark, folder))
    assert stored(lake) == EXPECTED_PRICES[:2]
    assert sorted(collect_rows(report.problems, "file_name", "verdict")) == [
        (".hks_2025_01-01_NO1.json.tmp", "bad_name"),
        ("_notes", "bad_name"),
        ("hks_2025_01-01_NO1 (køpi+5%).json", "bad_name"),
        ("hks_2025_01-03_NO1.json", "bad_shape"),
        ("hks_2025_01-04_NO1.json", "bad_shape"),
    ]


def test_plan_reports_reason_for_each_rejected_run(spark):
    run_params = [
        ("2025-01-01", "2025-01-02", "no1, NO1"),
        ("2025-01-02", "2025-01-01", "NO1"),
    ]
    run_params += [("2025-01-01", None, "NO1"), ("2025-01-01", "2025-01-01", "NO1,SE1")]
    runs = frame(
        spark,
        "ingest_runs",
        [(n, at(0), *params) for n, params in enumerate(run_params)],
    )
    plan = ingest.plan(runs, frame(spark, "bidding_zones", [("NO1", "East")]))
    planned_requests = sorted(
        collect_rows(plan.requests, "request_no", "delivery_date")
    )
    assert [(request_no, day.day) for request_no, day in planned_requests] == [
        (1, 1),
        (2, 1),
        (3, 2),
        (4, 2),
    ]
    assert_same_rows(
        plan.refused, [(1, "reversed"), (2, "bad_date"), (3, "unknown_zone")]
    )


def test_upsert_refreshes_only_affected_days_and_reports_rejected_batches(spark, lake):
    lake.store.load(make_prices_df(spark, series("NO1", {0: 1.0, 24: 2.0, 25: 4.0})))
    gold.build_daily_means(lake)
    rows = [(2, *price_row("NO1", at(25), 6.0)), (1, *price_row("NO1", at(25), 9.0))]
    batches = frame(
        spark, "price_batches", rows + [(3, *price_row("NO1", at(0), 9.0))] * 2
    )
    for _ in range(2):
        report = gold.upsert_and_refresh(lake, batches)
        assert_same_rows(
            lake.daily_means.read(),
            [
                ("NO1", date(2025, 1, 1), 1, 1.0, False),
                ("NO1", date(2025, 1, 2), 2, 4.0, True),
            ],
        )
    assert report.rows_written == 2
    assert collect_rows(report.problems, "message") == [("batch 3: duplicate_key",)]
    assert collect_rows(lake.store.problems.read(), "input", "reason") == [
        ("batch 3", "duplicate_key")
    ]
