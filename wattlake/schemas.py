"""Explicit schemas for the input tables. Readers never use schema inference."""

PRICE_KEY = ["zone", "time_start"]
NUMBER_COLUMNS = ["nok_per_kwh", "eur_per_kwh", "exr"]
BATCH_COLUMNS = [*PRICE_KEY, "time_end", *NUMBER_COLUMNS]

# Price columns included in query results and exports.
PRICE_COLUMNS = [*BATCH_COLUMNS, "source"]
PRICE_SCHEMA = (
    "zone string, time_start timestamp, time_end timestamp, "
    "nok_per_kwh double, eur_per_kwh double, exr double, source string"
)

TABLE_SCHEMAS = {
    "bidding_zones": "zone string, zone_label string, area string",
    "spot_prices": f"{PRICE_SCHEMA}, ingested_at timestamp",
    "raw_prices": (
        "payload_id bigint, seq int, zone string, received_at timestamp, time_start string, "
        "time_end string, nok_per_kwh double, eur_per_kwh double, exr double"
    ),
    "price_batches": (
        "batch_id bigint, zone string, time_start timestamp, time_end timestamp, "
        "nok_per_kwh double, eur_per_kwh double, exr double"
    ),
    "bronze_files": "file_name string, modified_at timestamp, content string",
    "ingest_runs": (
        "run_id bigint, started_at timestamp, start_arg string, end_arg string, "
        "zones_arg string, save_bronze boolean"
    ),
    "price_fetches": (
        "fetch_id bigint, run_id bigint, zone string, delivery_date date, fetched_at timestamp, "
        "http_status int, error_text string, body string"
    ),
    "price_requests": (
        "request_id bigint, requested_at timestamp, kind string, zones_arg string, "
        "start_arg string, end_arg string, limit_arg int, fmt_arg string"
    ),
}
