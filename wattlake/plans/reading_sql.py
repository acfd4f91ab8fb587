"""DuckDB reference queries for the reading plans with their default arguments."""

from wattlake.plans.shared_sql import (
    KNOWN_ZONE_PRICES_CTE,
    PRICE_COLUMNS,
    PRICES_CTE,
    build_query,
)

QUERY_PRICES = build_query(
    """
    SELECT row_number() OVER (ORDER BY time_start) AS row_no, zone,
           strftime(time_start, '%Y-%m-%d %H:%M') AS time_text, nok_per_kwh, eur_per_kwh,
           nok_per_kwh::TEXT::DECIMAL(38, 4)::TEXT AS nok_text,
           eur_per_kwh::TEXT::DECIMAL(38, 4)::TEXT AS eur_text, count(*) OVER () AS total_rows
    FROM prices WHERE zone = 'NO1' AND price_date BETWEEN '2025-03-29' AND '2025-04-05'
    QUALIFY row_no <= 48""",
    PRICES_CTE,
)

FILTER_PRICES = build_query(
    f"""
    SELECT {PRICE_COLUMNS} FROM prices
    WHERE zone IN ('NO1', 'NO3', 'NO5', 'XX9')
      AND price_date BETWEEN '2025-01-01' AND '2025-04-07'""",
    PRICES_CTE,
)

STORE_SUMMARY = build_query(
    """
    SELECT zone, count(*) AS row_count, min(price_date) AS first_obs, max(price_date) AS last_obs,
           round(avg(nok_per_kwh), 4) AS avg_nok_per_kwh,
           round(avg(eur_per_kwh), 4) AS avg_eur_per_kwh
    FROM prices GROUP BY zone""",
    PRICES_CTE,
)

EXPORT_CSV = build_query(
    f"SELECT * REPLACE (nullif(source, '') AS source) FROM (SELECT {PRICE_COLUMNS} FROM prices)",
    PRICES_CTE,
)

EXPORT_PARQUET = build_query(
    f"SELECT {PRICE_COLUMNS} FROM prices WHERE price_date BETWEEN '2025-01-01' AND '2025-04-10'",
    PRICES_CTE,
)

RAW_DATA_DOWNLOAD = build_query(
    """
    SELECT zone, time_start AS time_utc,
           row_number() OVER (ORDER BY time_start DESC, zone) - 1 AS row_no,
           nok_per_kwh, eur_per_kwh, exr, source
    FROM known WHERE price_date BETWEEN '2025-01-13' AND '2025-04-13'""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
)
