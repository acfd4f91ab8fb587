"""Tests that streaming results do not depend on input order, batching or restarts."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import build_edge_case_tables
from tests.building import (
    arrow_table,
    at,
    payload,
    raw_record,
    record,
    series,
    write_tables,
)
from tests.comparing import assert_same_rows, collect_rows, run_sql
from tests.sessions import MANY_FULL_FILES_CONF, configured, unreadable_but_for
from wattlake import Lake
from wattlake.plans import live_sql
from wattlake.schemas import BATCH_COLUMNS
from wattlake.sources.inputs import read_table, stream_table
from wattlake.sources.landing import stream_json_folder
from wattlake.sources.versions import VersionedFolder
from wattlake.streaming import boards, ingest, monitors

# Maps each stream to its input table, its result reader and the SQL for its expected result.
STREAMS = {
    ingest.ingest_files: (
        "bronze_files",
        lambda lake: lake.store.prices(),
        live_sql.STREAM_INGEST_BRONZE,
    ),
    ingest.ingest_records: (
        "raw_prices",
        lambda lake: lake.store.read().select(
            *BATCH_COLUMNS, "payload_id", "received_at"
        ),
        live_sql.STREAM_CLEAN_UPSERT,
    ),
    ingest.maintain_daily_means: (
        "raw_prices",
        lambda lake: lake.daily_means.read().drop("refreshed"),
        live_sql.STREAM_DAILY_AVERAGE,
    ),
    boards.track_latest_prices: (
        "raw_prices",
        lambda lake: boards.get_latest_prices_table(lake).read(),
        live_sql.STREAM_LATEST_PRICE,
    ),
    boards.track_fetch_health: (
        "price_fetches",
        lambda lake: boards.get_fetch_health_table(lake).read(),
        live_sql.STREAM_FETCH_HEALTH,
    ),
    monitors.raise_alerts: (
        "spot_prices",
        lambda lake: monitors.get_alerts_table(lake).read(),
        live_sql.STREAM_ANOMALY_ALERTS,
    ),
    monitors.score_forecasts: (
        "spot_prices",
        lambda lake: monitors.get_forecast_errors_table(lake).read(),
        live_sql.STREAM_FORECAST_ERRORS,
    ),
}


def append_feed_file(feed_dir, table_name: str, rows: list[tuple]) -> None:
    folder = feed_dir / f"{table_name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(table_name, rows), folder / f"{len(list(folder.iterdir()))}.parquet"
    )


def run_in_pieces(spark, folder, start, roots_to_crash: set[str]) -> None:
    """Stream shuffled rows in three batches, crashing right after a commit in the second."""
    table_name, read_result, expected_sql = STREAMS[start]
    tables = build_edge_case_tables()
    lake = Lake(spark, folder / "lake")
    write_tables(folder, **tables)
    if table_name == "bronze_files":
        lake.store.load(read_table(spark, folder, "spot_prices"))
    for batch_index in range(3):
        append_feed_file(
            folder / "feed", table_name, tables[table_name][batch_index::3]
        )
        if batch_index == 1:
            roots_to_crash.add(lake.root)
            with pytest.raises(StreamingQueryException, match="power cut"):
                start(
                    stream_table(spark, folder / "feed", table_name), lake
                ).awaitTermination()
        start(stream_table(spark, folder / "feed", table_name), lake).awaitTermination()
    assert_same_rows(read_result(lake), run_sql(folder, expected_sql))


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    roots_to_crash = set()
    original_commit = VersionedFolder.commit

    def commit_then_crash(folder, *args):
        original_commit(folder, *args)
        for root in roots_to_crash.copy():
            if folder.path.startswith(root):
                roots_to_crash.remove(root)
                raise InterruptedError("power cut")

    folders = {start: tmp_path_factory.mktemp(start.__name__) for start in STREAMS}
    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        len(STREAMS)
    ) as pool:
        patch.setattr(VersionedFolder, "commit", commit_then_crash)
        return {
            s: pool.submit(run_in_pieces, spark, folders[s], s, roots_to_crash)
            for s in STREAMS
        }


def test_ingests_new_files_from_landing_folder(spark, lake, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The truncated file is synthetic test data.
    for day, content in enumerate(["[{", payload(record(0, 2.0))], start=1):
        (landing_dir / f"hks_2025_01-0{day}_NO1.json").write_text(content)
        query = ingest.ingest_files(stream_json_folder(spark, landing_dir), lake)
        query.awaitTermination()
        assert query.lastProgress["batchId"] == day - 1
    assert collect_rows(lake.store.prices(), "time_start", "nok_per_kwh") == [
        (at(0), 2.0)
    ]


def test_stream_reports_all_invalid_files_and_reingests_overwritten_files(
    spark, lake, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    file_names = [f"hks_2025_01-{day:02d}_NO1.json" for day in range(1, 27)]

    def write_and_ingest(files: dict[str, str]):
        for name, content in files.items():
            (landing_dir / name).write_text(content)
        ingest.ingest_files(
            stream_json_folder(spark, landing_dir), lake
        ).awaitTermination()
        rejected_files = sorted(
            name for (name,) in collect_rows(lake.store.problems.read(), "input")
        )
        return rejected_files, sorted(collect_rows(lake.store.prices(), "nok_per_kwh"))

    # The truncated files are synthetic test data.
    initial_files = dict.fromkeys(file_names, "[{") | {
        file_names[0]: payload(record(0, 1.0))
    }
    assert write_and_ingest(initial_files) == (file_names[1:], [(1.0,)])
    refetched_files = {
        file_names[0]: payload(record(0, 2.0)),
        file_names[1]: payload(record(24, 3.0)),
    }
    assert write_and_ingest(refetched_files) == (file_names[2:], [(2.0,), (3.0,)])


def test_streamed_correction_reads_only_files_for_its_zone(spark, lake, tmp_path):
    def ingest_rows(rows):
        append_feed_file(tmp_path, "raw_prices", rows)
        stream_df = stream_table(spark, tmp_path, "raw_prices")
        ingest.maintain_daily_means(stream_df, lake).awaitTermination()

    with configured(spark, MANY_FULL_FILES_CONF):
        ingest_rows(
            [
                raw_record(n, hour, hour, 1.0, zone=f"Z{n}")
                for n in range(8)
                for hour in range(24)
            ]
        )
        with unreadable_but_for(lake.store, "Z3") as other_files:
            with unreadable_but_for(lake.daily_means, "Z3"):
                ingest_rows([raw_record(9, 0, 7, 25.0, received=1, zone="Z3")])
    assert len(other_files) >= 6 and other_files < set(lake.store.read().inputFiles())
    means = dict(collect_rows(lake.daily_means.read(), "zone", "avg_nok_per_kwh"))
    assert means == {f"Z{n}": 2.0 if n == 3 else 1.0 for n in range(8)}


@pytest.mark.parametrize("start", STREAMS)
def test_result_is_independent_of_order_batching_and_crashes(interrupted_runs, start):
    interrupted_runs[start].result()


def test_late_rows_from_earlier_months_raise_update_and_retract_alert(
    spark, lake, tmp_path
):
    def stream_and_get_z_scores(price_by_hour):
        append_feed_file(tmp_path, "spot_prices", series("A", price_by_hour))
        monitors.raise_alerts(
            stream_table(spark, tmp_path, "spot_prices"), lake
        ).awaitTermination()
        return [
            z
            for (z,) in collect_rows(monitors.get_alerts_table(lake).read(), "z_score")
        ]

    assert (
        stream_and_get_z_scores(dict.fromkeys(range(4_000, 4_020), 1.0) | {4_020: 9.0})
        == []
    )
    assert stream_and_get_z_scores(dict.fromkeys(range(4), 1.0)) == [
        pytest.approx(24 / 25**0.5)
    ]
    assert stream_and_get_z_scores(dict.fromkeys(range(2_000, 2_011), 1.0)) == [
        pytest.approx(35 / 36**0.5)
    ]
    assert stream_and_get_z_scores({-1_000: 500.0}) == []
