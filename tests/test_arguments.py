"""Tests for parsing user-supplied dates, timestamps and zone lists, and for URL and file naming."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, lower

from tests.comparing import collect_rows
from tests.sessions import configured
from wattlake.errors import ArgumentError
from wattlake.functions import names, times
from wattlake.selection import Selection, parse_date, parse_format, parse_zones

BAD_DATES = [
    "2025-02-30",
    "2025-1-01",
    "20250101",
    "2025-01-01\n",
    "0000-01-01",
    "２０２５-01-01",
]


def evaluate(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return [row[0] for row in collect_rows(df.select(column_fn(col("value"))))]


@pytest.mark.parametrize("time_zone", ["UTC", "Europe/Oslo"])
def test_equivalent_timestamps_parse_to_same_instant_in_any_session_time_zone(
    spark, time_zone
):
    # This wall-clock time falls in Oslo's DST gap.
    texts = ["2025-03-30T02:30:00", "2025-03-30T02:30:00Z", "2025-03-30T04:30:00+02:00"]
    texts += ["2025-03-30T02:00:00-00:30", "2025-03-31T02:29:00+23:59"]
    with configured(spark, {"spark.sql.session.timeZone": time_zone}):
        assert set(evaluate(spark, times.parse_instant, texts)) == {
            datetime(2025, 3, 30, 2, 30)
        }


def test_parse_instant_matches_strptime_on_mutated_timestamps(spark):
    valid = "2024-02-29T13:45:59+05:30"
    edits = ["", *"0369 +-:.TZé\n"]
    texts = [
        valid[:i] + edit + valid[i + 1 :]
        for i in range(len(valid) + 1)
        for edit in edits
    ]
    texts += [valid[:length] for length in range(len(valid))]

    def parse_strict(text):
        with_offset = text + "+00:00" if len(text) == 19 else text
        try:
            parsed = datetime.strptime(with_offset, "%Y-%m-%dT%H:%M:%S%z")
        except ValueError:
            return None
        as_utc = (parsed - parsed.utcoffset()).replace(tzinfo=None)
        return as_utc if parsed.isoformat() == with_offset else None

    assert evaluate(spark, times.parse_instant, texts) == [
        parse_strict(text) for text in texts
    ]


def test_date_parsing_requires_valid_yyyy_mm_dd(spark):
    assert parse_date("2024-02-29") == date(2024, 2, 29)
    assert parse_date("") is None
    for text in BAD_DATES:
        with pytest.raises(ArgumentError):
            parse_date(text)
    assert set(evaluate(spark, times.parse_day, BAD_DATES)) == {None}


def test_rejects_reversed_date_range_and_unknown_format():
    assert parse_format("Parquet") == "parquet"
    with pytest.raises(ArgumentError, match="xlsx"):
        parse_format("xlsx")
    with pytest.raises(ArgumentError, match="before"):
        Selection.parse("NO1", "2025-01-02", "2025-01-01")


def test_zone_lists_parse_identically_in_python_and_spark(spark):
    inputs = [" no1, NO3,,No5,NO1", "", " ,\t", " nø1 ,\x1fa b\r\n"]
    assert parse_zones(inputs[0]) == ("NO1", "NO3", "NO5", "NO1")
    assert evaluate(spark, names.zone_items, inputs) == [
        list(parse_zones(text)) for text in inputs
    ]


def test_request_url_and_bronze_file_name_encode_day_and_zone(spark):
    day, zone = lit(date(2026, 2, 4)), lit("NO5")
    file_name = names.bronze_name(day, lower(zone))
    columns = [names.request_url(day, zone), file_name]
    columns += [names.bronze_day(file_name), names.bronze_zone(file_name)]
    assert tuple(spark.range(1).select(*columns).first()) == (
        "https://prices.example/api/v1/prices/2026/02-04_NO5.json",
        "hks_2026_02-04_NO5.json",
        date(2026, 2, 4),
        "NO5",
    )


def test_delivery_day_hours_account_for_dst_transitions(spark):
    days = [date(2025, 3, 29), date(2025, 3, 30), date(2024, 10, 27)]
    assert evaluate(spark, times.delivery_day_hours, days, "date") == [24, 23, 25]
