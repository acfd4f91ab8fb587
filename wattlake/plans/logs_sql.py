"""DuckDB reference queries for the ingest, fetch and request log plans."""

from wattlake.plans.shared_sql import (
    DEFAULT_ZONE_ITEMS,
    ERROR_METRICS,
    FETCHED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
    PRICES_CTE,
    day,
    items,
    parse_json_array_sql,
    build_query,
)

_RUNS_CTE = f"""
runs AS (
    SELECT run_id, {DEFAULT_ZONE_ITEMS} AS zones, {day("start_arg")} AS first_day,
           {day("end_arg")} AS last_day
    FROM ingest_runs),
listed AS (SELECT run_id, unnest(zones) AS zone, unnest(range(len(zones))) AS place FROM runs),
checked AS (
    SELECT *, CASE WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
                   WHEN last_day < first_day THEN 'reversed'
                   WHEN run_id IN (SELECT run_id FROM listed ANTI JOIN bidding_zones USING (zone))
                   THEN 'unknown_zone' END AS refusal
    FROM runs),
planned AS (
    SELECT run_id, zone, place,
           unnest(generate_series(first_day, last_day, INTERVAL 1 DAY))::DATE AS delivery_date
    FROM checked JOIN listed USING (run_id) WHERE refusal IS NULL)"""

_REQUESTS_CTE = f"""
requests AS (
    SELECT *, {day("start_arg")} AS start_date, {day("end_arg")} AS end_date,
           CASE WHEN kind NOT IN ('query', 'backtest', 'export', 'dashboard') THEN 'bad_kind'
                WHEN (start_arg <> '' AND start_date IS NULL)
                  OR (end_arg <> '' AND end_date IS NULL)
                  OR (kind IN ('query', 'dashboard') AND (start_date IS NULL OR end_date IS NULL))
                THEN 'bad_date'
                WHEN end_date < start_date THEN 'reversed'
                WHEN kind = 'export' AND lower(fmt_arg) NOT IN ('csv', 'parquet') THEN 'bad_format'
                ELSE 'ok' END AS verdict
    FROM price_requests)"""

_MATCHES_CTES = """
asked AS (
    SELECT DISTINCT request_id, start_date, end_date,
           unnest(CASE WHEN len(zones) > 0 THEN zones
                       ELSE (SELECT list(DISTINCT zone) FROM prices) END) AS zone
    FROM accepted),
matches AS (
    SELECT * FROM asked JOIN prices USING (zone)
    WHERE price_date BETWEEN coalesce(start_date, price_date) AND coalesce(end_date, price_date))"""


def _build_accepted_ctes(kind: str, zones_expr: str) -> str:
    return f"""{PRICES_CTE}, {_REQUESTS_CTE},
        accepted AS (
            SELECT *, {zones_expr} AS zones FROM requests WHERE kind = '{kind}' AND verdict = 'ok'),
        {_MATCHES_CTES}"""


INGEST_PLAN = build_query(
    """
    SELECT run_id,
           row_number() OVER (PARTITION BY run_id ORDER BY delivery_date, place) AS request_no,
           delivery_date, zone,
           'https://prices.example/api/v1/prices/' || strftime(delivery_date, '%Y/%m-%d_')
               || zone || '.json' AS url
    FROM planned""",
    _RUNS_CTE,
)

INGEST_RUN_STATUS = build_query(
    """
    SELECT run_id, zone_list,
           coalesce(refusal, CASE WHEN logged < planned THEN 'stopped' ELSE 'finished' END)
               AS status,
           planned, logged
    FROM (SELECT run_id, refusal, coalesce(array_to_string(zones, ','), '') AS zone_list,
                 CASE WHEN refusal IS NULL THEN (last_day - first_day + 1) * len(zones) END
                     AS planned,
                 (SELECT count(*) FROM price_fetches f WHERE f.run_id = checked.run_id) AS logged
          FROM checked)""",
    _RUNS_CTE,
)

INGEST_RETRY_PLAN = build_query(
    f"""
    SELECT zone, delivery_date, runs, count(fetch_id) AS attempts,
           first(http_status ORDER BY fetched_at DESC, fetch_id DESC) AS last_status
    FROM (SELECT zone, delivery_date, count(DISTINCT run_id) AS runs FROM planned GROUP BY ALL)
    LEFT JOIN price_fetches USING (zone, delivery_date)
    GROUP BY ALL
    HAVING count(*) FILTER (http_status = 200 AND len({parse_json_array_sql("body")}) > 0) = 0""",
    _RUNS_CTE,
)

INGEST_REPORT = build_query(
    """
    SELECT run_id, count(fetch_id) AS fetches,
           count(fetch_id) FILTER (http_status IS DISTINCT FROM 200) AS failed,
           count(*) FILTER (verdict = 'empty') AS empty_bodies,
           count(*) FILTER (http_status = 200 AND coalesce(verdict, '') NOT IN ('ok', 'empty'))
               AS rejected,
           coalesce(sum(written), 0)::BIGINT AS rows_written
    FROM ingest_runs LEFT JOIN price_fetches USING (run_id)
    LEFT JOIN judged ON judged.id = fetch_id
    LEFT JOIN (SELECT id, count(*) AS written FROM kept GROUP BY id) k ON k.id = fetch_id
    GROUP BY run_id""",
    FETCHED_PAYLOADS_CTE,
    PAYLOAD_RECORDS_CTE,
)

FETCH_ERRORS = """
    SELECT fetch_id, run_id,
           delivery_date || ' ' || zone || ': ' || coalesce('HTTP ' || http_status, error_text, '')
               AS message,
           EXISTS (SELECT 1 FROM price_fetches s
                   WHERE s.zone = f.zone AND s.delivery_date = f.delivery_date
                     AND s.http_status = 200
                     AND (s.fetched_at, s.fetch_id) > (f.fetched_at, f.fetch_id)) AS recovered
    FROM price_fetches f WHERE http_status IS DISTINCT FROM 200"""

CHECK_REQUESTS = build_query(
    f"""
    SELECT request_id,
           CASE WHEN kind = 'backtest' OR zones_arg IS NULL THEN upper(zones_arg)
                ELSE coalesce(array_to_string({items("zones_arg")}, ','), '') END AS zone_list,
           start_date, end_date, verdict
    FROM requests""",
    _REQUESTS_CTE,
)

ANSWER_QUERY_REQUESTS = build_query(
    """
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY zone, time_start) AS row_no,
           zone, time_start, nok_per_kwh, eur_per_kwh,
           count(*) OVER (PARTITION BY request_id) AS total_rows
    FROM matches JOIN accepted USING (request_id)
    QUALIFY limit_arg <= 0 OR row_no <= coalesce(limit_arg, 48)""",
    _build_accepted_ctes("query", items("coalesce(zones_arg, 'NO1')")),
)

ANSWER_BACKTEST_REQUESTS = build_query(
    """
    SELECT request_id,
           CASE WHEN verdict <> 'ok' THEN 'refused'
                WHEN request_id NOT IN (SELECT request_id FROM matches) THEN 'no_data'
                WHEN hours_evaluated IS NULL THEN 'too_short' ELSE 'ok' END AS status,
           hours_evaluated, mae, rmse
    FROM requests LEFT JOIN errors USING (request_id) WHERE kind = 'backtest'""",
    _build_accepted_ctes("backtest", "[upper(coalesce(zones_arg, 'NO1'))]"),
    f"""
    grid AS (
        SELECT request_id,
               unnest(generate_series(min(time_start), max(time_start), INTERVAL 1 HOUR))
                   AS time_start
        FROM matches GROUP BY request_id),
    forecasts AS (
        SELECT request_id, nok_per_kwh AS y, lag(nok_per_kwh, 168) OVER w AS yhat,
               row_number() OVER w - 169 AS place, count(*) OVER (PARTITION BY request_id) AS hours
        FROM grid LEFT JOIN matches USING (request_id, time_start)
        WINDOW w AS (PARTITION BY request_id ORDER BY time_start)),
    errors AS (
        SELECT request_id, count(*) AS hours_evaluated, {ERROR_METRICS} FROM forecasts
        WHERE place >= 0 AND place // 24 < (hours - 168) // 24 GROUP BY request_id)""",
)

ANSWER_DASHBOARD_REQUESTS = build_query(
    """
    SELECT request_id, zone, count(time_start) AS row_count,
           arg_max_null(nok_per_kwh, time_start) AS latest_nok, avg(nok_per_kwh) AS avg_nok
    FROM (SELECT DISTINCT request_id, unnest(zones) AS zone FROM accepted)
    JOIN bidding_zones USING (zone) LEFT JOIN matches USING (request_id, zone) GROUP BY ALL""",
    _build_accepted_ctes("dashboard", DEFAULT_ZONE_ITEMS),
)

ANSWER_EXPORT_REQUESTS = build_query(
    """
    SELECT request_id,
           concat('spot_prices_', array_to_string(zones, '-'),
                  '_', coalesce(a.start_date::TEXT, 'all'), '_', coalesce(a.end_date::TEXT, 'all'),
                  '.', coalesce(lower(fmt_arg), 'csv')) AS export_name,
           row_count
    FROM accepted a
    JOIN (SELECT request_id, count(*) AS row_count FROM matches GROUP BY ALL) USING (request_id)""",
    _build_accepted_ctes("export", DEFAULT_ZONE_ITEMS),
)

_DASHBOARD_SELECTION_CTES = """
chosen AS (
    SELECT request_id, list(zone ORDER BY list_position(zones, zone)) AS known
    FROM accepted JOIN bidding_zones ON list_contains(zones, zone) GROUP BY request_id),
shown AS (
    SELECT request_id, zone, time_start, nok_per_kwh AS y
    FROM matches SEMI JOIN bidding_zones USING (zone) SEMI JOIN chosen USING (request_id))"""

DASHBOARD_SELECTION_PANELS = build_query(
    """
    SELECT request_id, panel, zone, item, if(abs(value) < 1e-9, 0, value) AS figure
    FROM figures WHERE value IS NOT NULL""",
    _build_accepted_ctes("dashboard", DEFAULT_ZONE_ITEMS),
    _DASHBOARD_SELECTION_CTES,
    f"""
    means AS (
        SELECT request_id, panel, zone, item, avg(y) AS value
        FROM (SELECT *, unnest(['daily', 'hour', 'heatmap']) AS panel,
                     unnest([time_start::DATE::TEXT, strftime(time_start, '%H'),
                             strftime(time_start, '%A %H')]) AS item FROM shown)
        GROUP BY ALL),
    described AS (
        SELECT request_id, zone, count(y)::DOUBLE AS count, avg(y) AS mean, stddev_samp(y) AS std,
               min(y) AS min, quantile_cont(y, 0.25) AS p25, quantile_cont(y, 0.5) AS median,
               quantile_cont(y, 0.75) AS p75, max(y) AS max
        FROM shown WHERE y IS NOT NULL GROUP BY ALL),
    placed AS (
        SELECT *, epoch(time_start - min(time_start) OVER w) / 3600 AS hour_no,
               floor(epoch(max(time_start) OVER w - min(time_start) OVER w) / 3600) + 1 AS hours
        FROM shown WINDOW w AS (PARTITION BY request_id, zone) QUALIFY hour_no = floor(hour_no)),
    errors AS (
        SELECT request_id, zone, {ERROR_METRICS}
        FROM placed JOIN (SELECT request_id, zone, hour_no + 168 AS hour_no, y AS yhat FROM placed)
            USING (request_id, zone, hour_no)
        WHERE floor((hour_no - 168) / 24) < floor((hours - 168) / 24) GROUP BY ALL),
    figures AS (
        FROM means
        UNION ALL SELECT request_id, 'spread', '', item, max(value) - min(value)
        FROM means JOIN chosen USING (request_id)
        WHERE panel = 'daily' AND len(known) > 1 GROUP BY request_id, item
        UNION ALL SELECT request_id, 'stats', zone, name, value
        FROM (UNPIVOT described ON COLUMNS(* EXCLUDE (request_id, zone)))
        UNION ALL SELECT request_id, 'backtest', zone, name, value
        FROM (UNPIVOT errors ON mae, rmse))""",
)

SELECTION_DOWNLOADS = build_query(
    """
    SELECT request_id,
           concat('prices_', array_to_string(known, '_'), '_', start_date, '_', end_date, '.csv')
               AS download_name,
           count(*) AS row_count, min(time_start) AS oldest_time, max(time_start) AS newest_time,
           avg(y) AS avg_nok
    FROM shown JOIN chosen USING (request_id) JOIN accepted USING (request_id) GROUP BY ALL""",
    _build_accepted_ctes("dashboard", DEFAULT_ZONE_ITEMS),
    _DASHBOARD_SELECTION_CTES,
)
