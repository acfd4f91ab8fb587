"""Shared SQL fragments for the DuckDB reference queries that the plans are tested against.

The queries favour clarity over performance: unlike the Spark code, they use whole-zone windows
and plain range joins. Timestamps are timezone-naive and in UTC.
"""


def build_query(select_sql: str, *ctes: str) -> str:
    """Build a query from a SELECT statement and its common table expressions."""
    return f"WITH RECURSIVE {', '.join(ctes)} {select_sql}"


def to_utc_sql(column: str) -> str:
    """Return SQL that converts a timestamp to UTC, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({column}))"


def number(column: str) -> str:
    """Return SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses an ISO 8601 string to a UTC timestamp, or null if invalid."""
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?"
    return f"""
        CASE WHEN regexp_full_match({expr}, '{pattern}') AND {expr} NOT LIKE '0000%' THEN
            TRY_CAST(left({expr}, 19) AS TIMESTAMP) - to_minutes(
                CASE substr({expr}, 20, 1) WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
                * coalesce(TRY_CAST(substr({expr}, 21, 2) AS INT) * 60
                           + TRY_CAST(substr({expr}, 24, 2) AS INT), 0))
        END"""


def day(expr: str) -> str:
    """Return SQL that parses a YYYY-MM-DD string to a date, or null if invalid."""
    return rf"""
        CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') AND {expr} NOT LIKE '0000%'
             THEN TRY_CAST({expr} AS DATE) END"""


def items(expr: str) -> str:
    """Return SQL that splits a zone list on commas into trimmed, upper-case, non-empty codes."""
    return rf"""
        list_filter(
            list_transform(string_split(upper({expr}), ','),
                           lambda z: regexp_replace(z, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')),
            lambda z: z <> '')"""


DEFAULT_ZONE_ITEMS = items("coalesce(zones_arg, 'NO1,NO2,NO3,NO4,NO5')")
PRICE_COLUMNS = "zone, time_start, time_end, nok_per_kwh, eur_per_kwh, exr, source"
ERROR_METRICS = "avg(abs(y - yhat)) AS mae, sqrt(avg((y - yhat) * (y - yhat))) AS rmse"

PRICES_CTE = f"""
prices AS (
    SELECT zone, {to_utc_sql("time_start")} AS time_start, {to_utc_sql("time_end")} AS time_end,
           nok_per_kwh, eur_per_kwh, exr, source, {to_utc_sql("time_start")}::DATE AS price_date
    FROM spot_prices)"""

KNOWN_ZONE_PRICES_CTE = (
    "known AS (SELECT * FROM prices JOIN bidding_zones USING (zone))"
)

HOURLY_GRID_CTE = """
grid_hours AS (
    SELECT zone, unnest(generate_series(min(time_start), max(time_start), INTERVAL 1 HOUR))
                 AS time_start
    FROM prices GROUP BY zone),
grid AS (
    SELECT g.zone, g.time_start, p.nok_per_kwh, p.zone IS NOT NULL AS is_stored,
           row_number() OVER (PARTITION BY g.zone ORDER BY g.time_start) - 1 AS hour_no,
           count(*) OVER (PARTITION BY g.zone) AS hours
    FROM grid_hours g LEFT JOIN prices p ON p.zone = g.zone AND p.time_start = g.time_start)"""


def build_backtest_sql(lag: int) -> str:
    """Return SQL that pairs each grid hour in a complete fold with the price ``lag`` rows back."""
    return f"""
        SELECT zone, time_start, (hour_no - {lag}) // 24 AS fold, nok_per_kwh AS y,
               lag(nok_per_kwh, {lag}) OVER (PARTITION BY zone ORDER BY time_start) AS yhat
        FROM grid QUALIFY hour_no >= {lag} AND fold < (hours - {lag}) // 24"""


PREDICTIONS_CTE = f"{HOURLY_GRID_CTE}, predictions AS ({build_backtest_sql(168)})"

WEEKLY_PAIRS_CTE = """
pairs AS (
    SELECT a.zone, a.time_start, a.nok_per_kwh AS y, b.nok_per_kwh AS yhat
    FROM prices a JOIN prices b
      ON a.zone = b.zone AND a.time_start = b.time_start + INTERVAL 168 HOUR
    WHERE a.nok_per_kwh IS NOT NULL AND b.nok_per_kwh IS NOT NULL)"""

ANOMALY_FLAGS_CTE = """
rolling AS (
    SELECT zone, time_start, nok_per_kwh, count(nok_per_kwh) OVER w AS value_count,
           CASE WHEN count(nok_per_kwh) OVER w >= 24 THEN avg(nok_per_kwh) OVER w END
               AS rolling_mean,
           CASE WHEN count(nok_per_kwh) OVER w < 24 THEN NULL
                WHEN min(nok_per_kwh) OVER w = max(nok_per_kwh) OVER w THEN 0
                ELSE stddev_samp(nok_per_kwh) OVER w END AS rolling_std
    FROM prices
    WINDOW w AS (PARTITION BY zone ORDER BY time_start ROWS BETWEEN 167 PRECEDING AND CURRENT ROW)),
flagged AS (
    SELECT *, (nok_per_kwh - rolling_mean) / nullif(rolling_std, 0) AS z_score,
           coalesce(abs(z_score) > 3, false) AS is_anomaly
    FROM rolling)"""

RAW_RECORDS_CTE = f"""
typed AS (
    SELECT payload_id, seq, zone, {to_utc_sql("r.received_at")} AS received_at,
           r.time_start AS start_text, r.time_end AS end_text,
           {parse_timestamp_sql("r.time_start")} AS time_start, {parse_timestamp_sql("r.time_end")} AS time_end,
           {number("r.nok_per_kwh")} AS nok_per_kwh, {number("r.eur_per_kwh")} AS eur_per_kwh,
           {number("r.exr")} AS exr
    FROM (SELECT DISTINCT * FROM raw_prices) r),
valid AS (
    SELECT * FROM typed
    WHERE nok_per_kwh IS NOT NULL AND eur_per_kwh IS NOT NULL AND time_start < time_end),
cleaned AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (PARTITION BY payload_id, zone, time_start ORDER BY seq) = 1),
latest AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY zone, time_start ORDER BY received_at DESC, payload_id DESC, seq) = 1)"""


def parse_json_array_sql(expr: str) -> str:
    """Return SQL that extracts the elements of a JSON array, or null for any other input."""
    valid_json = f"CASE WHEN json_valid({expr}) THEN {expr} END"
    return f"CASE WHEN json_type({valid_json}) = 'ARRAY' THEN json_extract({valid_json}, '$[*]') END"


def _extract_json_number_sql(key: str) -> str:
    return f"""CASE WHEN json_type(element, '$.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    THEN (element ->> '$.{key}')::DOUBLE END"""


FETCHED_PAYLOADS_CTE = f"""
payloads AS (
    SELECT fetch_id AS id, fetched_at AS arrived, zone, {parse_json_array_sql("body")} AS elements
    FROM price_fetches WHERE http_status = 200)"""

LANDED_PAYLOADS_CTE = rf"""
payloads AS (
    SELECT file_name AS id, modified_at AS arrived, file_name[16:-6] AS zone,
           {day("replace(file_name[5:14], '_', '-')")} AS delivery_date,
           {parse_json_array_sql("content")} AS elements
    FROM bronze_files
    WHERE regexp_full_match(file_name, 'hks_\d{{4}}_\d\d-\d\d_[A-Z0-9]+\.json')
      AND delivery_date IS NOT NULL)"""

PAYLOAD_RECORDS_CTE = f"""
shaped AS (
    SELECT * FROM payloads
    WHERE len(list_filter(elements, lambda e: json_type(e) IS DISTINCT FROM 'OBJECT')) = 0),
records AS (
    SELECT id, seq::INT AS seq, {_extract_json_number_sql("NOK_per_kWh")} AS nok_per_kwh,
           {_extract_json_number_sql("EUR_per_kWh")} AS eur_per_kwh, {_extract_json_number_sql("EXR")} AS exr,
           element ->> '$.time_start' AS start_text, element ->> '$.time_end' AS end_text,
           {parse_timestamp_sql("start_text")} AS time_start, {parse_timestamp_sql("end_text")} AS time_end
    FROM (SELECT id, unnest(elements) AS element, unnest(range(len(elements))) AS seq FROM shaped)),
judged AS (
    SELECT *,
           CASE WHEN len(elements) = 0 THEN 'empty'
                WHEN len(absent) > 0 THEN 'missing_keys'
                WHEN id IN (SELECT id FROM records
                            WHERE (start_text IS NOT NULL AND time_start IS NULL)
                               OR (end_text IS NOT NULL AND time_end IS NULL)) THEN 'bad_time'
                ELSE 'ok' END AS verdict
    FROM (SELECT *, list_filter(['EUR_per_kWh', 'EXR', 'NOK_per_kWh', 'time_end', 'time_start'],
                                lambda k: NOT list_contains(present, k)) AS absent
          FROM (SELECT *, flatten(list_transform(elements, lambda e: json_keys(e))) AS present
                FROM shaped))),
kept AS (
    SELECT zone, arrived, records.*, 'price_api' AS source
    FROM records JOIN judged USING (id)
    WHERE verdict = 'ok' AND nok_per_kwh IS NOT NULL AND eur_per_kwh IS NOT NULL
      AND time_start < time_end
    QUALIFY row_number() OVER (PARTITION BY id, time_start ORDER BY seq) = 1),
incoming AS (
    SELECT * FROM kept
    QUALIFY row_number() OVER (PARTITION BY zone, time_start ORDER BY arrived DESC, id DESC) = 1)"""

MERGED_PRICES_CTE = f"""
merged AS (
    SELECT {PRICE_COLUMNS}, false AS is_new FROM prices ANTI JOIN incoming USING (zone, time_start)
    UNION ALL
    SELECT {PRICE_COLUMNS}, true FROM incoming)"""
