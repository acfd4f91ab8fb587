"""Tests for the payload data retained after validation."""

import pyarrow as pa

from tests.building import at, payload, record
from tests.comparing import collect_rows
from wattlake.operators import payloads


def test_validated_records_retain_parsed_timestamps_without_raw_strings(spark):
    files = {
        "file_name": ["hks_2025_01-01_NO1.json", "hks_2025_01-01_NO2.json"],
        "modified_at": pa.array([at(0)] * 2, pa.timestamp("us", tz="UTC")),
        "content": [payload(record(3)), payload(record(3, time_end="soon"))],
    }
    validated = payloads.validate_files(spark.createDataFrame(pa.table(files)))
    assert "string" not in dict(validated.dtypes)["records"]
    assert dict(collect_rows(validated, "zone", "verdict")) == {
        "NO1": "ok",
        "NO2": "bad_time",
    }
    assert collect_rows(
        payloads.extract_accepted_records(validated), "time_start", "time_end"
    ) == [(at(3), at(4))]
