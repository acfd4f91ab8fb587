"""DuckDB reference queries for the streaming plans' output after all input is processed."""

from wattlake.plans.shared_sql import (
    ERROR_METRICS,
    ANOMALY_FLAGS_CTE,
    LANDED_PAYLOADS_CTE,
    MERGED_PRICES_CTE,
    PAYLOAD_RECORDS_CTE,
    PRICE_COLUMNS,
    PRICES_CTE,
    RAW_RECORDS_CTE,
    WEEKLY_PAIRS_CTE,
    build_query,
    to_utc_sql,
)

STREAM_INGEST_BRONZE = build_query(
    f"SELECT {PRICE_COLUMNS} FROM merged",
    PRICES_CTE,
    LANDED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
    MERGED_PRICES_CTE,
)

STREAM_LOAD_PROBLEMS = build_query(
    """
    SELECT file_name, -1 AS seq,
           CASE WHEN payloads.id IS NULL THEN 'bad_name' ELSE coalesce(verdict, 'bad_shape') END
               AS reason
    FROM bronze_files
    LEFT JOIN payloads ON payloads.id = file_name LEFT JOIN judged ON judged.id = file_name
    WHERE reason NOT IN ('ok', 'empty')
    UNION ALL
    SELECT id, seq,
           CASE WHEN nok_per_kwh IS NULL OR eur_per_kwh IS NULL THEN 'no_price'
                WHEN time_start < time_end THEN 'duplicate' ELSE 'bad_interval' END
    FROM records JOIN judged USING (id) ANTI JOIN kept USING (id, seq) WHERE verdict = 'ok'""",
    LANDED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
)

STREAM_CLEAN_UPSERT = build_query(
    """
    SELECT zone, time_start, time_end, nok_per_kwh, eur_per_kwh, exr, payload_id, received_at
    FROM latest""",
    RAW_RECORDS_CTE,
)

STREAM_DAILY_AVERAGE = build_query(
    """
    SELECT zone, time_start::DATE AS price_date, count(*) AS price_count,
           avg(nok_per_kwh) AS avg_nok_per_kwh
    FROM latest GROUP BY ALL""",
    RAW_RECORDS_CTE,
)

STREAM_LATEST_PRICE = build_query(
    """
    SELECT zone, time_start, nok_per_kwh, eur_per_kwh, received_at FROM latest
    QUALIFY row_number() OVER (PARTITION BY zone ORDER BY time_start DESC) = 1""",
    RAW_RECORDS_CTE,
)

STREAM_FETCH_HEALTH = f"""
    SELECT date_trunc('hour', {to_utc_sql("fetched_at")}) AS window_start, count(*) AS fetches,
           count(*) FILTER (http_status <> 200) AS http_errors,
           count(*) FILTER (http_status IS NULL) AS no_answer,
           (http_errors + no_answer) / fetches AS error_share
    FROM price_fetches GROUP BY window_start"""

STREAM_ANOMALY_ALERTS = build_query(
    "SELECT zone, time_start, nok_per_kwh, z_score FROM flagged WHERE is_anomaly",
    PRICES_CTE,
    ANOMALY_FLAGS_CTE,
)

STREAM_FORECAST_ERRORS = build_query(
    f"""
    SELECT zone, time_start::DATE AS price_date, count(*) AS scored, {ERROR_METRICS}
    FROM pairs GROUP BY ALL""",
    PRICES_CTE,
    WEEKLY_PAIRS_CTE,
)
