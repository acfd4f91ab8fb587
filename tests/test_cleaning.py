"""Tests for silver-layer cleaning and payload validation."""

import pytest
from pyspark.sql.functions import col

from tests.building import at, frame, payload, raw_record, record
from tests.comparing import assert_same_rows, collect_rows
from wattlake.errors import MissingColumnsError
from wattlake.jobs.ingest import quarantine_rejects
from wattlake.operators import payloads
from wattlake.operators.cleaning import (
    clean_prices,
    get_latest_prices,
    first_prices,
    valid_records,
)


def test_keeps_first_valid_record_per_hour_and_sorts_each_payload_by_time(spark):
    rows = [
        raw_record(2, 0, 0, 5.0),
        raw_record(1, 3, 1, 3.0),
        raw_record(1, 0, 1, None),
        raw_record(1, 1, 1, float("nan")),
    ]
    rows += [
        raw_record(1, 2, 1, -2.0),
        raw_record(1, 4, 0, 0.0),
        raw_record(1, 4, 0, 0.0),
    ]
    cleaned_df = clean_prices(frame(spark, "raw_prices", rows))
    assert collect_rows(cleaned_df, "payload_id", "time_start", "nok_per_kwh") == [
        (1, at(0), 0.0),
        (1, at(1), -2.0),
        (2, at(0), 5.0),
    ]


def test_api_records_are_treated_as_single_zone_and_payload(spark):
    api_records = [
        record(1),
        record(0),
        record(0),
        record(2, time_end=record(2)["time_start"]),
    ]
    cleaned_df = clean_prices(spark.createDataFrame(api_records))
    assert set(cleaned_df.columns) == {
        "eur_per_kwh",
        "exr",
        "nok_per_kwh",
        "time_end",
        "time_start",
    }
    assert collect_rows(cleaned_df, "time_start") == [(at(0),), (at(1),)]
    assert_same_rows(clean_prices(cleaned_df).select(cleaned_df.columns), cleaned_df)


@pytest.mark.parametrize("clean", [clean_prices, first_prices])
def test_deduplication_keeps_first_by_order_columns_regardless_of_price(spark, clean):
    api_records = [
        record(0, 9.0, line=3),
        record(0, 5.0, line=1),
        record(0, 1.0, line=2),
    ]
    cleaned_df = clean(
        spark.createDataFrame([record(1, 7.0, line=0), *api_records]), ["line"]
    )
    assert collect_rows(cleaned_df, "time_start", "nok_per_kwh") == [
        (at(0), 5.0),
        (at(1), 7.0),
    ]
    with pytest.raises(MissingColumnsError, match="page"):
        clean(spark.createDataFrame(api_records), ["page"])


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="exr, time_end"):
        clean_prices(frame(spark, "raw_prices", []).drop("time_end", "exr"))


def test_latest_price_is_first_record_of_latest_payload(spark):
    rows = [raw_record(9, 0, 0, 1.0, received=1), raw_record(2, 0, 0, 2.0, received=2)]
    rows += [
        raw_record(3, 1, 0, 3.0, received=2),
        raw_record(3, 2, 0, 4.0, received=2),
        raw_record(4, 0, 0, None, 3),
    ]
    latest_df = get_latest_prices(valid_records(frame(spark, "raw_prices", rows)))
    assert collect_rows(latest_df, "nok_per_kwh") == [(3.0,)]


def test_quarantine_stores_rejected_records_unchanged(spark, lake):
    # The unparseable timestamp and the reversed interval are synthetic test data.
    bad_time = (1, 3, "NO1", at(0), "noon", None, None, 0.1, 10.0)
    bad_interval = (
        1,
        4,
        "NO1",
        at(0),
        "2025-01-02T00:00:00",
        "2025-01-01T00:00:00",
        1.0,
        1.0,
        1.0,
    )
    duplicate = raw_record(1, 1, 0, 2.0)
    no_price = raw_record(1, 2, 0, None)
    rows = [
        raw_record(1, 0, 0, 1.0),
        duplicate,
        duplicate,
        no_price,
        bad_time,
        bad_interval,
    ]
    quarantine_rejects(
        lake, frame(spark, "raw_prices", [*rows, raw_record(2, 0, 0, 1.0)])
    )
    assert_same_rows(
        quarantine_rejects(
            lake, frame(spark, "raw_prices", [raw_record(3, 0, 0, None), no_price])
        ),
        [
            (*duplicate, "duplicate"),
            (*no_price, "no_price"),
            (*bad_time, "bad_time"),
            (*bad_interval, "bad_interval"),
            (*raw_record(3, 0, 0, None), "no_price"),
        ],
    )


def test_validation_classifies_each_type_of_malformed_file(spark):
    # These malformed payloads are synthetic test data.
    expected = {
        payload(record(0, EXR=None), record(1, "dear")): ("ok", None, 2),
        "[]": ("empty", None, 0),
        payload(record(0))[:-1]: ("bad_shape", None, None),
        payload(record(0))[1:-1]: ("bad_shape", None, None),
        payload(record(0))[:-1] + ",]": ("bad_shape", None, None),
        payload(record(0, float("nan"))): ("bad_shape", None, None),
        payload({"exr": 1, "time_end": None, "NOK_per_kWh": 1}): (
            "missing_keys",
            "EUR_per_kWh,EXR,time_start",
            1,
        ),
        payload(record(0), record(1, None, time_end="later")): ("bad_time", None, 2),
    }
    files = [
        (f"hks_2025_01-01_Z{n}.json", at(0), text) for n, text in enumerate(expected)
    ]
    verdicts_df = payloads.summarize_file_validation(
        payloads.validate_files(frame(spark, "bronze_files", files))
    )
    assert collect_rows(verdicts_df.orderBy(col("file_name")).drop("file_name")) == [
        *expected.values()
    ]


def test_rejects_payloads_with_trailing_content(spark):
    # These suffixes are synthetic test data.
    valid = payload(record(0))
    suffixes = [
        '],"next":[',
        '],"closed":true} junk',
        "]",
        "] junk",
        ",0]",
        f",{valid}",
        ",",
        " x",
    ]
    texts = [valid + suffix for suffix in suffixes] + [
        valid[:-1] + tail for tail in (",1]", ',"a"]')
    ]
    files = [(f"hks_2025_01-01_Z{n}.json", at(0), text) for n, text in enumerate(texts)]
    validated_df = payloads.validate_files(frame(spark, "bronze_files", files))
    assert collect_rows(validated_df, "verdict") == [("bad_shape",)] * len(texts)
