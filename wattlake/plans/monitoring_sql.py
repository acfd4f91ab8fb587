"""DuckDB reference queries for the monitoring plans."""

from wattlake.plans.shared_sql import (
    ANOMALY_FLAGS_CTE,
    HOURLY_GRID_CTE,
    LANDED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
    PRICES_CTE,
    RAW_RECORDS_CTE,
    build_query,
)

ROLLING_STATS = build_query(
    "SELECT zone, time_start, value_count, rolling_mean, rolling_std FROM flagged",
    PRICES_CTE,
    ANOMALY_FLAGS_CTE,
)

FLAG_ANOMALIES = build_query(
    "SELECT zone, time_start, nok_per_kwh, is_anomaly FROM flagged",
    PRICES_CTE,
    ANOMALY_FLAGS_CTE,
)

ANOMALY_EPISODES = build_query(
    """
    SELECT zone, min(time_start) AS first_start, max(time_start) AS last_start,
           count(*) AS row_count, min(nok_per_kwh) AS min_nok, max(nok_per_kwh) AS max_nok
    FROM numbered WHERE is_anomaly GROUP BY zone, episode""",
    PRICES_CTE,
    ANOMALY_FLAGS_CTE,
    """
    linked AS (
        SELECT *, lag(is_anomaly) OVER w
                  AND time_start <= lag(time_start) OVER w + INTERVAL 1 HOUR AS continues
        FROM flagged WINDOW w AS (PARTITION BY zone ORDER BY time_start)),
    numbered AS (
        SELECT *, sum((continues IS NOT TRUE)::INT) OVER (PARTITION BY zone ORDER BY time_start)
                      AS episode
        FROM linked)""",
)

ANOMALY_SUMMARY = build_query(
    """
    SELECT zone, count(*) AS row_count, count(*) FILTER (z_score > 3) AS spikes,
           count(*) FILTER (z_score < -3) AS dips,
           max(time_start) FILTER (is_anomaly) AS last_anomaly
    FROM flagged GROUP BY zone""",
    PRICES_CTE,
    ANOMALY_FLAGS_CTE,
)

HOURLY_GRID = build_query(
    "SELECT zone, time_start, hour_no, is_stored, nok_per_kwh FROM grid",
    PRICES_CTE,
    HOURLY_GRID_CTE,
)

FILL_MISSING_HOURS = build_query(
    """
    SELECT h.zone, h.time_start, arg_max(p.nok_per_kwh, p.time_start) AS filled_nok,
           max(p.time_start) AS filled_from
    FROM grid h LEFT JOIN grid p
      ON p.zone = h.zone AND p.hour_no % 168 = h.hour_no % 168 AND p.hour_no < h.hour_no
     AND p.nok_per_kwh IS NOT NULL
    WHERE h.nok_per_kwh IS NULL GROUP BY ALL""",
    PRICES_CTE,
    HOURLY_GRID_CTE,
)

COVERAGE_GAPS = build_query(
    """
    SELECT zone, min(time_start) AS gap_start, max(time_start) + INTERVAL 1 HOUR AS gap_end,
           count(*) AS hour_count
    FROM (SELECT *, hour_no - row_number() OVER (PARTITION BY zone ORDER BY hour_no) AS run
          FROM grid WHERE NOT is_stored)
    GROUP BY zone, run""",
    PRICES_CTE,
    HOURLY_GRID_CTE,
)

DELIVERY_DAY_COMPLETENESS = build_query(
    """
    SELECT zone, delivery_date, expected_hours, priced_hours,
           CASE priced_hours WHEN expected_hours THEN 'complete' WHEN 0 THEN 'missing'
                ELSE 'partial' END AS status
    FROM counted""",
    """
    dated AS (
        SELECT zone, timezone('Europe/Oslo', time_start)::DATE AS delivery_date,
               CASE WHEN nok_per_kwh IS NOT NULL THEN floor(epoch(time_start) / 3600) END AS priced
        FROM spot_prices),
    days AS (
        SELECT zone,
               unnest(generate_series(min(delivery_date), max(delivery_date), INTERVAL 1 DAY))::DATE
                   AS delivery_date
        FROM dated GROUP BY zone),
    counted AS (
        SELECT zone, delivery_date, count(DISTINCT priced)::INT AS priced_hours,
               ((epoch(timezone('Europe/Oslo', (delivery_date + 1)::TIMESTAMP))
                 - epoch(timezone('Europe/Oslo', delivery_date::TIMESTAMP))) / 3600)::INT
                   AS expected_hours
        FROM days LEFT JOIN dated USING (zone, delivery_date) GROUP BY zone, delivery_date)""",
)

STORE_QUALITY_REPORT = build_query(
    """
    SELECT zone, zone IN (SELECT zone FROM bidding_zones) AS is_known, count(*) AS row_count,
           count(*) FILTER (nok_per_kwh IS NULL OR eur_per_kwh IS NULL) AS no_price,
           count(*) FILTER (exr IS NULL) AS no_rate,
           count(*) FILTER ((epoch_us(time_start) - epoch_us(first_start)) % 3600000000 <> 0)
               AS off_grid,
           count(*) FILTER (time_end <> time_start + INTERVAL 1 HOUR) AS not_hourly,
           count(*) FILTER (time_end > next_start) AS overlapping
    FROM (SELECT *, first(time_start) OVER w AS first_start, lead(time_start) OVER w AS next_start
          FROM prices WINDOW w AS (PARTITION BY zone ORDER BY time_start))
    GROUP BY zone""",
    PRICES_CTE,
)

EXCHANGE_RATE_CHECK = build_query(
    """
    SELECT zone, time_start, nok_per_kwh, eur_per_kwh * exr AS expected_nok
    FROM prices WHERE abs(nok_per_kwh - expected_nok) > 0.001""",
    PRICES_CTE,
)

BRONZE_STORE_RECONCILIATION = build_query(
    """
    SELECT zone, time_start,
           CASE WHEN p.time_end IS NULL THEN 'missing' ELSE 'differs' END AS status,
           id AS file_name, i.nok_per_kwh AS bronze_nok, p.nok_per_kwh AS stored_nok
    FROM incoming i LEFT JOIN prices p USING (zone, time_start)
    WHERE i.nok_per_kwh IS DISTINCT FROM p.nok_per_kwh""",
    PRICES_CTE,
    LANDED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
)

FEED_QUALITY = build_query(
    """
    SELECT zone, delivered, delivered - records AS repeats,
           records - coalesce(valid_records, 0) AS invalid,
           coalesce(valid_records - hours, 0) AS superseded, coalesce(hours, 0) AS current_hours,
           coalesce(late, 0) AS late_hours
    FROM (SELECT zone, count(*) AS delivered FROM raw_prices GROUP BY zone)
    JOIN (SELECT zone, count(*) AS records FROM typed GROUP BY zone) USING (zone)
    LEFT JOIN (
        SELECT zone, sum(n)::BIGINT AS valid_records, count(*) AS hours,
               count(*) FILTER (earliest > time_start) AS late
        FROM (SELECT zone, time_start, count(*) AS n, min(received_at) AS earliest
              FROM valid GROUP BY ALL)
        GROUP BY zone) USING (zone)""",
    RAW_RECORDS_CTE,
)

PRICE_REVISION_HISTORY = build_query(
    """
    SELECT zone, time_start, (row_number() OVER w)::INT AS version_no, nok_per_kwh, payload_id,
           received_at AS known_from, lead(received_at) OVER w AS known_to
    FROM changes WINDOW w AS (PARTITION BY zone, time_start ORDER BY received_at, payload_id)""",
    RAW_RECORDS_CTE,
    """
    changes AS (
        SELECT * FROM cleaned
        QUALIFY nok_per_kwh IS DISTINCT FROM lag(nok_per_kwh) OVER (
            PARTITION BY zone, time_start ORDER BY received_at, payload_id))""",
)

RESAMPLE_TO_HOURS = build_query(
    """
    SELECT zone, hour_start, count(*) AS row_count, sum(held) / 3600 AS covered_share,
           sum(price * held) / sum(held) AS nok_per_kwh
    FROM (SELECT *, epoch(least(ends, hour_start + INTERVAL 1 HOUR) - greatest(begins, hour_start))
                    AS held FROM touched)
    GROUP BY zone, hour_start""",
    PRICES_CTE,
    """
    holding AS (
        SELECT zone, nok_per_kwh AS price, time_start AS begins,
               least(time_end, lead(time_start) OVER w) AS ends
        FROM prices WHERE nok_per_kwh IS NOT NULL AND time_start < time_end
        WINDOW w AS (PARTITION BY zone ORDER BY time_start)),
    touched AS (
        SELECT *, unnest(range(date_trunc('hour', begins), ends, INTERVAL 1 HOUR)) AS hour_start
        FROM holding)""",
)
