"""Builders for small test inputs. All prices, payloads and log entries are synthetic."""

import json
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wattlake.schemas import TABLE_SCHEMAS

HOUR = timedelta(hours=1)
NEW_YEAR = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "date": pa.date32(),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
}


def at(hours: float, origin: datetime = NEW_YEAR) -> datetime:
    """Return the UTC timestamp ``hours`` after ``origin``."""
    return origin + hours * HOUR


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an input table in Arrow, with UTC timestamps and short rows padded with nulls."""
    fields = [field.split() for field in TABLE_SCHEMAS[table_name].split(",")]
    schema = pa.schema(
        (column, _ARROW_TYPES[data_type]) for column, data_type in fields
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, r, strict=False)) for r in rows], schema
    )


def frame(spark, table_name: str, rows: list[tuple]):
    return spark.createDataFrame(arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[tuple]) -> Path:
    """Write all input tables to ``folder`` as Parquet. Unspecified tables are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return folder


def price_row(
    zone: str, start: datetime, nok: float | None, source: str = "price_api"
) -> tuple:
    """Build a ``spot_prices`` row for a one-hour interval."""
    return (
        zone,
        start,
        start + HOUR,
        nok,
        None if nok is None else nok / 10,
        10.0,
        source,
    )


def series(zone: str, prices, origin: datetime = NEW_YEAR) -> list[tuple]:
    """Build price rows from hourly prices, or a dict keyed by hour offset from ``origin``."""
    hourly_prices = prices.items() if isinstance(prices, dict) else enumerate(prices)
    return [price_row(zone, at(hour, origin), nok) for hour, nok in hourly_prices]


def make_prices_df(spark, *all_series: list[tuple]):
    return frame(spark, "spot_prices", [row for rows in all_series for row in rows])


def time_text(hours: float, origin: datetime = NEW_YEAR) -> str:
    return at(hours, origin).replace(tzinfo=UTC).isoformat()


def record(hour: float, nok=1.0, origin: datetime = NEW_YEAR, **overrides) -> dict:
    """Build a single price record for a JSON payload."""
    interval = {
        "time_start": time_text(hour, origin),
        "time_end": time_text(hour + 1, origin),
    }
    return {"NOK_per_kWh": nok, "EUR_per_kWh": 0.1, "EXR": 10, **interval, **overrides}


def payload(*records) -> str:
    return json.dumps(records)


def raw_record(
    payload_id: int, seq: int, hour: float, nok, received: float = 0, zone: str = "NO1"
):
    """Build a raw price row. ``hour`` and ``received`` are hour offsets from ``NEW_YEAR``."""
    return (
        payload_id,
        seq,
        zone,
        at(received),
        time_text(hour),
        time_text(hour + 1),
        nok,
        0.1,
        10.0,
    )


def fetch(
    fetch_id: int, body, fetched: float = 0, status=200, zone="NO1", day=0, error=None
):
    """Build a fetch log row for run 1. ``day`` is a day offset from ``NEW_YEAR``."""
    return fetch_id, 1, zone, at(24 * day).date(), at(fetched), status, error, body
