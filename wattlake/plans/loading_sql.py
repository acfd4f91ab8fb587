"""DuckDB reference queries for the loading plans."""

from wattlake.plans.shared_sql import (
    FETCHED_PAYLOADS_CTE,
    LANDED_PAYLOADS_CTE,
    MERGED_PRICES_CTE,
    PAYLOAD_RECORDS_CTE,
    PRICE_COLUMNS,
    PRICES_CTE,
    RAW_RECORDS_CTE,
    parse_json_array_sql,
    number,
    build_query,
    to_utc_sql,
)

_BATCHES_CTES = f"""
verdicts AS (
    SELECT batch_id, count(*) AS row_count,
           CASE WHEN bool_or(zone IS NULL OR time_start IS NULL OR time_end IS NULL) THEN 'null_key'
                WHEN count(DISTINCT (zone, time_start)) < count(*) THEN 'duplicate_key'
                ELSE 'applied' END AS verdict
    FROM price_batches GROUP BY batch_id),
applied AS (
    SELECT batch_id, zone, {to_utc_sql("time_start")} AS time_start, {to_utc_sql("time_end")} AS time_end,
           {number("nok_per_kwh")} AS nok_per_kwh, {number("eur_per_kwh")} AS eur_per_kwh,
           {number("exr")} AS exr, 'price_api' AS source
    FROM price_batches JOIN verdicts USING (batch_id) WHERE verdict = 'applied'),
incoming AS (
    SELECT * FROM applied
    QUALIFY row_number() OVER (PARTITION BY zone, time_start ORDER BY batch_id DESC) = 1)"""

INGEST_PRICES = build_query(
    f"SELECT {PRICE_COLUMNS} FROM merged",
    PRICES_CTE,
    FETCHED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
    MERGED_PRICES_CTE,
)

INGEST_RESTART = build_query(
    f"SELECT {PRICE_COLUMNS} FROM incoming", FETCHED_PAYLOADS_CTE, PAYLOAD_RECORDS_CTE
)

QUICK_START = build_query(
    """
    SELECT zone, count(*) AS row_count, min(time_start)::DATE AS first_obs,
           max(time_start)::DATE AS last_obs, avg(nok_per_kwh) AS avg_nok_per_kwh,
           avg(eur_per_kwh) AS avg_eur_per_kwh
    FROM incoming GROUP BY zone""",
    FETCHED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
)

LAND_BRONZE = f"""
    SELECT strftime(delivery_date, 'hks_%Y_%m-%d_') || upper(zone) || '.json' AS file_name,
           fetch_id, len({parse_json_array_sql("body")}) AS elements
    FROM price_fetches LEFT JOIN ingest_runs USING (run_id)
    WHERE http_status = 200 AND elements IS NOT NULL AND coalesce(save_bronze, true)
    QUALIFY row_number() OVER (
        PARTITION BY file_name ORDER BY fetched_at DESC, fetch_id DESC) = 1"""

REPLAY_BRONZE = build_query(
    f"SELECT {PRICE_COLUMNS} FROM incoming", LANDED_PAYLOADS_CTE, PAYLOAD_RECORDS_CTE
)

READ_BRONZE_RECORDS = build_query(
    """
    SELECT id AS file_name, seq, zone, delivery_date, nok_per_kwh, eur_per_kwh, exr,
           start_text, end_text
    FROM records JOIN payloads USING (id)""",
    LANDED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
)

CHECK_BRONZE_FILES = build_query(
    """
    SELECT file_name,
           CASE WHEN file_name NOT IN (SELECT id FROM payloads) THEN 'bad_name'
                ELSE coalesce(j.verdict, 'bad_shape') END AS verdict,
           CASE WHEN j.verdict = 'missing_keys' THEN array_to_string(absent, ',') END
               AS missing_keys,
           len(elements) AS records
    FROM bronze_files LEFT JOIN judged j ON id = file_name""",
    LANDED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
)

CLEAN_PRICES = build_query(
    """
    SELECT payload_id, zone, time_start, time_end, seq, nok_per_kwh, eur_per_kwh, exr
    FROM cleaned""",
    RAW_RECORDS_CTE,
)

FIRST_PUBLISHED_PRICES = build_query(
    """
    SELECT zone, time_start, time_end, nok_per_kwh, eur_per_kwh, exr, received_at FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY zone, time_start ORDER BY received_at, payload_id, seq) = 1""",
    RAW_RECORDS_CTE,
)

REJECTED_RECORDS = build_query(
    """
    SELECT payload_id, seq, zone, start_text,
           CASE WHEN (start_text IS NOT NULL AND time_start IS NULL)
                  OR (end_text IS NOT NULL AND time_end IS NULL) THEN 'bad_time'
                WHEN nok_per_kwh IS NULL OR eur_per_kwh IS NULL THEN 'no_price'
                WHEN time_start < time_end THEN 'duplicate'
                ELSE 'bad_interval' END AS reason
    FROM typed ANTI JOIN cleaned USING (payload_id, seq)""",
    RAW_RECORDS_CTE,
)

UPSERT_PRICES = build_query(
    f"SELECT {PRICE_COLUMNS} FROM merged", PRICES_CTE, _BATCHES_CTES, MERGED_PRICES_CTE
)

UPSERT_CHANGE_REPORT = build_query(
    """
    SELECT batch_id, verdict, row_count,
           count(state) FILTER (previous IS NULL) AS inserted,
           count(previous) FILTER (previous IS DISTINCT FROM state) AS changed,
           count(previous) FILTER (previous IS NOT DISTINCT FROM state) AS unchanged
    FROM verdicts LEFT JOIN writes USING (batch_id) GROUP BY ALL""",
    PRICES_CTE,
    _BATCHES_CTES,
    """
    writes AS (
        SELECT batch_id, (time_end, nok_per_kwh, eur_per_kwh, exr) AS state,
               lag(state) OVER (PARTITION BY zone, time_start ORDER BY batch_id NULLS FIRST)
                   AS previous
        FROM (SELECT * FROM applied UNION ALL BY NAME SELECT * FROM prices))""",
)

REFRESH_DAILY_AVERAGE = build_query(
    """
    SELECT zone, time_start::DATE AS price_date, count(*) AS row_count,
           avg(nok_per_kwh) AS avg_nok_per_kwh, bool_or(is_new) AS refreshed
    FROM merged GROUP BY ALL""",
    PRICES_CTE,
    _BATCHES_CTES,
    MERGED_PRICES_CTE,
)
