"""Tests for the price table: creation, upserts, reads and atomicity of failed writes."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name, year

from tests.building import (
    at,
    fetch,
    frame,
    payload,
    make_prices_df,
    raw_record,
    record,
    series,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.sessions import MANY_FULL_FILES_CONF, configured, unreadable_but_for
from wattlake import PriceStore, Selection
from wattlake.errors import (
    ConcurrentWriteError,
    MissingColumnsError,
    RejectedBatchError,
)
from wattlake.jobs import ingest, reports
from wattlake.sources.tables import KeyedTable
from wattlake.sources.versions import VersionedFolder

FEBRUARY_START_HOUR = 31 * 24


def stored(store):
    return sorted(collect_rows(store.prices(), "zone", "time_start", "nok_per_kwh"))


def test_missing_or_new_table_returns_no_rows(lake):
    for _ in range(3):
        assert stored(lake.store) == []
        summary = reports.summary(lake.store)
        assert not summary.has_data and summary.rows.isEmpty()
        lake.initialise()
    assert lake.store.exists()
    assert sorted(path.name for path in Path(lake.root).iterdir()) == [
        "bronze",
        "gold",
        "silver",
    ]


def test_upsert_replaces_whole_rows_and_is_idempotent(spark, lake):
    assert lake.store.upsert(make_prices_df(spark, series("NO1", [1.0, 2.0, 3.0]))) == 3
    correction_df = make_prices_df(
        spark, series("NO1", {1: float("nan"), 3: 4.0}), series("no1", [9.0])
    )
    for _ in range(2):
        assert lake.store.upsert(correction_df) == 3
        lake.initialise()
        assert [row[2] for row in stored(lake.store)] == [1.0, None, 3.0, 4.0, 9.0]


def test_upsert_sets_audit_columns_and_rewrites_partitions_only_for_written_rows(
    spark, tmp_path
):
    store = PriceStore(spark, tmp_path / "a table", source="desk")
    store.load(
        make_prices_df(
            spark,
            series(
                "NO1", {0: 1.0, FEBRUARY_START_HOUR: 2.0, FEBRUARY_START_HOUR + 1: 3.0}
            ),
        )
    )
    january = Selection.parse(end="2025-01-31")
    files_before = store.prices(january).inputFiles()
    snapshot_df = store.prices()
    batch_df = make_prices_df(spark, series("NO1", {FEBRUARY_START_HOUR: 5.0}))
    store.upsert(
        batch_df.withColumnsRenamed({"nok_per_kwh": "NOK_per_kWh", "exr": "EXR"})
    )

    audit_df = store.read().select(
        "nok_per_kwh", "source", col("ingested_at").isNotNull()
    )
    expected = [
        (1.0, "price_api", False),
        (5.0, "desk", True),
        (3.0, "price_api", False),
    ]
    assert_same_rows(audit_df, expected)
    assert store.prices(january).inputFiles() == files_before and len(files_before) == 1
    assert sorted(collect_rows(snapshot_df, "nok_per_kwh")) == [(1.0,), (2.0,), (3.0,)]
    obsolete_files = collect_rows(store.obsolete_files())
    assert [Path(file).parent.name for (file,) in obsolete_files] == ["part=2025-02-01"]


def test_full_size_file_is_rewritten_only_if_it_contains_changed_key(spark, lake):
    def upsert_and_count_retained_files(rows):
        files_before = set(lake.store.read().inputFiles())
        lake.store.upsert(make_prices_df(spark, rows))
        return len(files_before & set(lake.store.read().inputFiles()))

    with configured(spark, {"spark.wattlake.smallFileBytes": "0"}):
        assert upsert_and_count_retained_files(series("NO1", [1.0, 2.0])) == 0
        assert upsert_and_count_retained_files(series("NO2", [3.0])) == 1
        assert upsert_and_count_retained_files(series("NO3", [4.0])) == 2
        assert upsert_and_count_retained_files(series("NO1", [5.0])) == 2
    assert lake.store.obsolete_files().count() == 1
    # These files are below the default small-file threshold, so the next upsert compacts them.
    assert upsert_and_count_retained_files(series("NO4", [6.0])) == 0
    assert [row[2] for row in stored(lake.store)] == [5.0, 2.0, 3.0, 4.0, 6.0]


def test_correction_reads_and_rewrites_only_files_for_its_zone(spark, lake):
    zones = [f"Z{n}" for n in range(8)]
    with configured(spark, MANY_FULL_FILES_CONF):
        lake.store.load(
            make_prices_df(spark, *(series(zone, [1.0] * 48) for zone in zones))
        )
        with unreadable_but_for(lake.store, "Z3") as other_files:
            lake.store.upsert(make_prices_df(spark, series("Z3", {7: 5.0})))
            corrected_df = lake.store.prices(Selection.parse("Z3"))
            assert corrected_df.agg(F.sum("nok_per_kwh")).first()[0] == 52.0
    assert len(other_files) >= 6 and other_files < set(lake.store.read().inputFiles())
    assert lake.store.read().count() == 8 * 48


def test_timestamps_in_years_0_and_10000_are_stored_without_breaking_reads(spark, lake):
    earliest_record = record(0, time_start="0001-01-01T00:00:00+01:00")
    latest_record = record(
        0, time_start="9999-12-31T23:00:00-02:00", time_end="9999-12-31T23:30:00-02:00"
    )
    fetches_df = frame(
        spark,
        "price_fetches",
        [fetch(1, payload(earliest_record, record(0), latest_record))],
    )
    for _ in range(2):
        assert ingest.ingest(lake, fetches_df).rows_written == 3
        years_df = lake.store.prices().select(year("time_start"))
        assert sorted(collect_rows(years_df)) == [(0,), (2025,), (10_000,)]
    assert lake.store.prices(Selection.parse(end="2025-01-01")).count() == 2
    assert lake.store.prices(Selection.parse(start="2025-01-02")).count() == 1
    assert reports.summary(lake.store).rows.count() == 1
    assert reports.backtest(lake.store).rows.count() == 1


def test_current_returns_latest_version(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    for version in range(1, 20):
        folder.commit(folder.current(), f"state-{version}")
        assert folder.current().number == version


@pytest.mark.parametrize(
    ("extra_row", "reason"),
    [(series("NO1", [7.0])[0], "duplicate_key"), (("NO1", at(5), None), "null_key")],
)
def test_rejected_batch_leaves_table_unchanged(spark, lake, extra_row, reason):
    lake.store.upsert(make_prices_df(spark, series("NO1", [1.0])))
    with pytest.raises(RejectedBatchError, match=reason):
        lake.store.upsert(make_prices_df(spark, series("NO1", [7.0]), [extra_row]))
    assert stored(lake.store) == [("NO1", at(0), 1.0)]


def test_upsert_error_lists_missing_required_columns(spark, lake):
    with pytest.raises(MissingColumnsError, match="exr, zone"):
        lake.store.upsert(make_prices_df(spark).drop("zone", "exr"))
    with pytest.raises(MissingColumnsError, match="time_end"):
        ingest.upsert_batches(
            lake.store, frame(spark, "price_batches", []).drop("time_end")
        )


def test_failure_before_commit_leaves_table_unchanged(spark, lake, monkeypatch):
    lake.store.upsert(make_prices_df(spark, series("NO1", [1.0])))
    correction_df = make_prices_df(spark, series("NO1", [2.0, 3.0]))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(VersionedFolder, "commit", lambda *_: 1 / 0)
        lake.store.upsert(correction_df)
    assert stored(lake.store) == [("NO1", at(0), 1.0)]
    lake.store.upsert(correction_df)
    assert stored(lake.store) == [("NO1", at(0), 2.0), ("NO1", at(1), 3.0)]


def test_commit_from_stale_version_raises_concurrent_write_error(spark, tmp_path):
    folder = VersionedFolder(spark, tmp_path)
    base_version = folder.current()
    folder.commit(base_version, "first")
    with pytest.raises(ConcurrentWriteError):
        folder.commit(base_version, "second")
    assert folder.contents().endswith("/first")


def test_older_payload_does_not_overwrite_newer_payload(spark, lake):
    ingest.load_raw_records(
        lake.store, frame(spark, "raw_prices", [raw_record(1, 0, 0, 2.0, received=5)])
    )
    older_records = [
        raw_record(2, 0, 0, 1.0, received=4),
        raw_record(2, 1, 1, 1.0, received=4),
    ]
    ingest.load_raw_records(lake.store, frame(spark, "raw_prices", older_records))
    assert stored(lake.store) == [("NO1", at(0), 2.0), ("NO1", at(1), 1.0)]


def test_table_can_be_queried_through_sql_view(spark, lake):
    lake.store.upsert(make_prices_df(spark, series("NO1", [1.0, 3.0])))
    lake.store.create_view("stored_prices")
    assert spark.sql("SELECT avg(nok_per_kwh) FROM stored_prices").first()[0] == 2.0
    assert spark.catalog.dropTempView("stored_prices")


def test_write_task_count_scales_with_row_count(spark, lake):
    conf = {"spark.wattlake.taskRows": "20", "spark.wattlake.smallFileBytes": "0"}
    num_hours = 40 * spark.sparkContext.defaultParallelism
    with configured(spark, conf):
        lake.store.load(make_prices_df(spark, series("NO1", [1.0] * num_hours)))
        updates = dict.fromkeys(range(0, num_hours, 2), 2.0)
        lake.store.upsert(make_prices_df(spark, series("NO1", updates)))
    assert stored(lake.store) == [
        ("NO1", at(n), updates.get(n, 1.0)) for n in range(num_hours)
    ]
    rows_per_file_df = lake.store.read().groupBy(input_file_name()).count()
    assert max(collect_rows(rows_per_file_df, "count")) <= (30,)


def test_manifest_records_min_and_max_key_per_file(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "table"), "a string, b int", ["a", "b"])
    rows = [("x", 5), ("x", None), ("y", 1), ("y", 2), ("y", None)]
    table.load(spark.createDataFrame(rows, table.schema))
    key_range_filter = expr(
        "low.a = 'x' AND low.b IS NULL AND high.a = 'y' AND high.b = 2"
    )
    assert_same_rows(table.read(key_range_filter), rows)
