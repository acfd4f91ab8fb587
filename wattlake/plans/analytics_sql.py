"""DuckDB reference queries for the analytics plans."""

from wattlake.plans.shared_sql import KNOWN_ZONE_PRICES_CTE, PRICES_CTE, build_query

_SAMPLE_STD_EXPR = """
    CASE WHEN count(nok_per_kwh) > 1 AND min(nok_per_kwh) = max(nok_per_kwh) THEN 0
         ELSE stddev_samp(nok_per_kwh) END"""

_DAILY_CTE = """
daily AS (
    SELECT zone, price_date, zone_label, area, avg(nok_per_kwh) AS avg_nok_per_kwh
    FROM known GROUP BY ALL)"""

_SPREAD_AGGREGATES = """
    count(avg_nok_per_kwh) AS zone_count, min(avg_nok_per_kwh) AS low_avg,
    max(avg_nok_per_kwh) AS high_avg, max(avg_nok_per_kwh) - min(avg_nok_per_kwh) AS spread"""

_SPANS_CTE = """
spans AS (
    SELECT zone, min(price_date) AS first_date, max(price_date) AS last_date
    FROM prices GROUP BY zone)"""

_BOX_PLOT_CTES = """
boxes AS (
    SELECT zone, quantile_cont(nok_per_kwh, 0.25) AS q1,
           quantile_cont(nok_per_kwh, 0.5) AS median_nok, quantile_cont(nok_per_kwh, 0.75) AS q3
    FROM known GROUP BY zone),
boxed AS (
    SELECT *, CASE WHEN q1 - 1.5 * (q3 - q1) - nok_per_kwh > 1e-9 THEN 'low'
                   WHEN nok_per_kwh - (q3 + 1.5 * (q3 - q1)) > 1e-9 THEN 'high' END AS side
    FROM known JOIN boxes USING (zone) WHERE nok_per_kwh IS NOT NULL)"""

DASHBOARD_REFRESH = build_query(
    """
    SELECT z.zone, area, window_start, window_end, count(time_start) AS row_count,
           arg_max_null(nok_per_kwh, time_start) AS latest_nok, avg(nok_per_kwh) AS avg_nok
    FROM bidding_zones z JOIN windows USING (area)
    LEFT JOIN prices p ON p.zone = z.zone AND price_date BETWEEN window_start AND window_end
    GROUP BY ALL""",
    PRICES_CTE,
    _SPANS_CTE,
    """
    ends AS (
        SELECT area, coalesce(min(last_date), (SELECT max(last_date) FROM spans)) AS window_end
        FROM bidding_zones LEFT JOIN spans USING (zone) GROUP BY area),
    windows AS (
        SELECT *, greatest(window_end - 90, (SELECT min(first_date) FROM spans)) AS window_start
        FROM ends)""",
)

CALENDAR_LABELS = build_query(
    """
    SELECT zone, time_start, price_date, hour(time_start)::INT AS hour_utc,
           dayname(time_start) AS day_of_week, zone_label, nok_per_kwh
    FROM prices LEFT JOIN bidding_zones USING (zone)""",
    PRICES_CTE,
)

ZONE_KPIS = build_query(
    """
    SELECT zone, zone_label, count(time_start) > 0 AS has_data, max(time_start) AS latest_time,
           arg_max_null(nok_per_kwh, time_start) AS latest_nok, avg(nok_per_kwh) AS avg_nok
    FROM bidding_zones LEFT JOIN prices USING (zone) GROUP BY ALL""",
    PRICES_CTE,
)

DEFAULT_WINDOW = build_query(
    """
    SELECT data_from, data_to, greatest(data_from, window_end - 90) AS window_start, window_end
    FROM (SELECT min(first_date) AS data_from, max(last_date) AS data_to,
                 coalesce(min(last_date) FILTER (zone IN ('NO1', 'NO2', 'NO3', 'NO4', 'NO5')),
                          max(last_date)) AS window_end
          FROM spans)""",
    PRICES_CTE,
    _SPANS_CTE,
)

DAILY_AVERAGE = build_query(
    "SELECT * EXCLUDE (area) FROM daily", PRICES_CTE, KNOWN_ZONE_PRICES_CTE, _DAILY_CTE
)

DAILY_ZONE_MATRIX = build_query(
    f"""
    SELECT price_date,
           {", ".join(f"avg(nok_per_kwh) FILTER (zone = 'NO{n}') AS no{n}" for n in range(1, 6))}
    FROM prices WHERE zone IN ('NO1', 'NO2', 'NO3', 'NO4', 'NO5') GROUP BY price_date""",
    PRICES_CTE,
)

HOUR_PROFILE = build_query(
    """
    SELECT zone, hour(time_start)::INT AS hour_utc, zone_label, avg(nok_per_kwh) AS avg_nok_per_kwh
    FROM known GROUP BY ALL""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
)

_HOUR_MEANS = ", ".join(
    f"avg(nok_per_kwh) FILTER (hour(time_start) = {hour}) AS h{hour:02d}"
    for hour in range(24)
)

WEEKLY_HEATMAP = build_query(
    f"""
    SELECT zone, isodow(time_start)::INT AS day_no, dayname(time_start) AS day_of_week,
           {_HOUR_MEANS}
    FROM known GROUP BY ALL""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
)

WEEKDAY_HOUR_AVERAGE = build_query(
    """
    SELECT zone, isodow(time_start)::INT AS day_no, dayname(time_start) AS day_of_week,
           hour(time_start)::INT AS hour_utc, avg(nok_per_kwh) AS avg_nok_per_kwh
    FROM known GROUP BY ALL""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
)

MONTHLY_PRICE_REPORT = build_query(
    """
    SELECT * EXCLUDE (area),
           (SELECT avg_nok FROM months b
            WHERE b.zone = m.zone AND b.month_start + INTERVAL 1 MONTH = m.month_start)
               AS previous_avg,
           (SELECT avg(avg_nok) FROM months b
            WHERE b.area = m.area AND b.month_start = m.month_start) AS area_avg
    FROM months m""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
    """
    months AS (
        SELECT zone, area, date_trunc('month', time_start)::DATE AS month_start,
               count(*) AS price_count, avg(nok_per_kwh) AS avg_nok, min(nok_per_kwh) AS min_nok,
               max(nok_per_kwh) AS max_nok, count(*) FILTER (nok_per_kwh < 0) AS negative_count
        FROM known WHERE nok_per_kwh IS NOT NULL GROUP BY ALL)""",
)

ZONE_SPREAD = build_query(
    f"SELECT price_date, {_SPREAD_AGGREGATES} FROM daily GROUP BY price_date",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
    _DAILY_CTE,
)

AREA_SPREAD = build_query(
    f"""
    SELECT area, price_date, {_SPREAD_AGGREGATES} FROM daily
    WHERE area IN (SELECT area FROM bidding_zones GROUP BY area HAVING count(*) > 1)
    GROUP BY area, price_date""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
    _DAILY_CTE,
)

ZONE_PAIR_SPREADS = build_query(
    """
    SELECT zone_a, zone_b, area, count(*) AS shared_hours, count(*) FILTER (x = y) AS equal_hours,
           avg(abs(x - y)) AS mean_spread, max(abs(x - y)) AS max_spread,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
    FROM (SELECT a.zone AS zone_a, b.zone AS zone_b, area, a.nok_per_kwh AS x, b.nok_per_kwh AS y
          FROM known a JOIN known b USING (area, time_start))
    WHERE zone_a < zone_b AND x IS NOT NULL AND y IS NOT NULL GROUP BY zone_a, zone_b, area""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
)

ZONE_AREA_SPREADS = build_query(
    """
    SELECT zone, area, count(*) AS priced_hours, count(*) FILTER (abs(gap) < 1e-9) AS level_hours,
           avg(gap) AS mean_premium, avg(abs(gap)) AS mean_spread, max(abs(gap)) AS max_spread
    FROM (SELECT *, nok_per_kwh - avg(nok_per_kwh) OVER (PARTITION BY area, time_start) AS gap
          FROM known WHERE area IS NOT NULL AND nok_per_kwh IS NOT NULL)
    GROUP BY zone, area""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
)

COUPLED_ZONE_GROUPS = build_query(
    """
    SELECT month_start, zone, min(other) AS group_zone, count(*) AS group_size
    FROM reachable GROUP BY ALL""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
    """
    priced AS (
        SELECT *, date_trunc('month', time_start)::DATE AS month_start
        FROM known WHERE eur_per_kwh IS NOT NULL),
    links AS (
        SELECT a.month_start, a.zone AS other, b.zone AS neighbour
        FROM priced a JOIN priced b USING (area, time_start) GROUP BY ALL
        HAVING count(*) >= 24
           AND 3 * count(*) FILTER (a.eur_per_kwh = b.eur_per_kwh) >= 2 * count(*)),
    reachable AS (
        SELECT DISTINCT month_start, zone, zone AS other FROM priced
        UNION
        SELECT month_start, zone, neighbour
        FROM reachable JOIN links USING (month_start, other))""",
)

DESCRIBE_PRICES = build_query(
    f"""
    SELECT zone, count(nok_per_kwh) AS price_count, avg(nok_per_kwh) AS mean_nok,
           {_SAMPLE_STD_EXPR} AS std_nok, min(nok_per_kwh) AS min_nok,
           quantile_cont(nok_per_kwh, 0.25) AS p25, quantile_cont(nok_per_kwh, 0.5) AS median_nok,
           quantile_cont(nok_per_kwh, 0.75) AS p75, max(nok_per_kwh) AS max_nok
    FROM prices GROUP BY zone""",
    PRICES_CTE,
)

BOX_SUMMARY = build_query(
    """
    SELECT zone, zone_label, q1, median_nok, q3,
           min(nok_per_kwh) FILTER (side IS NULL) AS whisker_low,
           max(nok_per_kwh) FILTER (side IS NULL) AS whisker_high, count(side) AS outliers
    FROM boxed GROUP BY ALL""",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
    _BOX_PLOT_CTES,
)

BOX_OUTLIERS = build_query(
    "SELECT zone, time_start, nok_per_kwh, side FROM boxed WHERE side IS NOT NULL",
    PRICES_CTE,
    KNOWN_ZONE_PRICES_CTE,
    _BOX_PLOT_CTES,
)


def _build_clip_cte(number: int) -> str:
    return f"""
        kept_{number} AS (
            SELECT zone, nok_per_kwh, price_count, rounds + bool_or(far) OVER w::INT AS rounds
            FROM (SELECT *, min(nok_per_kwh) OVER w < max(nok_per_kwh) OVER w
                            AND abs(nok_per_kwh - avg(nok_per_kwh) OVER w)
                                > 3 * stddev_samp(nok_per_kwh) OVER w AS far
                  FROM kept_{number - 1} WINDOW w AS (PARTITION BY zone))
            WINDOW w AS (PARTITION BY zone) QUALIFY NOT far)"""


SIGMA_CLIP_BASELINE = build_query(
    f"""
    SELECT zone, price_count, count(*) AS kept, rounds, avg(nok_per_kwh) AS mean_nok,
           {_SAMPLE_STD_EXPR} AS std_nok
    FROM kept_10 GROUP BY zone, price_count, rounds""",
    """
    kept_0 AS (
        SELECT zone, nok_per_kwh, count(*) OVER (PARTITION BY zone) AS price_count, 0 AS rounds
        FROM spot_prices WHERE nok_per_kwh IS NOT NULL)""",
    *map(_build_clip_cte, range(1, 11)),
)
