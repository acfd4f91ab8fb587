"""DuckDB reference queries for the forecasting plans."""

from wattlake.plans.shared_sql import (
    ERROR_METRICS,
    ANOMALY_FLAGS_CTE,
    HOURLY_GRID_CTE,
    PREDICTIONS_CTE,
    PRICES_CTE,
    RAW_RECORDS_CTE,
    WEEKLY_PAIRS_CTE,
    build_backtest_sql,
    build_query,
)

BACKTEST_REPORT = build_query(
    f"""
    SELECT zone, count(DISTINCT fold) AS forecast_days, count(*) AS hours_evaluated, {ERROR_METRICS},
           min(time_start)::DATE AS first_date, max(time_start)::DATE AS last_date
    FROM predictions GROUP BY zone""",
    PRICES_CTE,
    PREDICTIONS_CTE,
)

BACKTEST_READINESS = build_query(
    """
    SELECT zone,
           CASE WHEN count(hour_no) = 0 THEN 'no_data' WHEN count(hour_no) < 192 THEN 'too_short'
                ELSE 'ok' END AS status,
           count(hour_no) AS grid_hours, greatest(192 - count(hour_no), 0) AS hours_lacking
    FROM grid FULL JOIN bidding_zones USING (zone) GROUP BY zone""",
    PRICES_CTE,
    HOURLY_GRID_CTE,
)

RAW_TO_BACKTEST = build_query(
    f"SELECT zone, count(*) AS hours_evaluated, {ERROR_METRICS} FROM predictions GROUP BY zone",
    RAW_RECORDS_CTE,
    "prices AS (SELECT * FROM latest)",
    PREDICTIONS_CTE,
)

BACKTEST_PREDICTIONS = build_query(
    "SELECT *, y - yhat AS residual FROM predictions", PRICES_CTE, PREDICTIONS_CTE
)

BACKTEST_FOLD_ERRORS = build_query(
    f"""
    SELECT zone, fold, min(time_start) AS fold_start, count(y - yhat) AS scored, {ERROR_METRICS}
    FROM predictions GROUP BY zone, fold""",
    PRICES_CTE,
    PREDICTIONS_CTE,
)

BACKTEST_LAST_TWO_WEEKS = build_query(
    """
    SELECT zone, time_start, y AS actual, yhat AS forecast FROM predictions
    QUALIFY row_number() OVER (PARTITION BY zone ORDER BY time_start DESC) <= 336""",
    PRICES_CTE,
    PREDICTIONS_CTE,
)

RESIDUAL_HISTOGRAM = build_query(
    """
    SELECT zone,
           CASE WHEN lo = hi THEN 0
                ELSE least(floor(60 * (e - lo) / (hi - lo) + 1e-9), 59) END::INT AS bin_no,
           count(*) AS hour_count, lo, hi
    FROM (SELECT zone, y - yhat AS e, min(y - yhat) OVER w AS lo, max(y - yhat) OVER w AS hi
          FROM predictions WHERE y - yhat IS NOT NULL WINDOW w AS (PARTITION BY zone))
    GROUP BY ALL""",
    PRICES_CTE,
    PREDICTIONS_CTE,
)

BACKTEST_LAG_SWEEP = build_query(
    " UNION ALL ".join(f"""
        SELECT zone, {lag} AS season_lag, count(*) AS hours_evaluated, count(y - yhat) AS scored,
               {ERROR_METRICS}
        FROM ({build_backtest_sql(lag)}) GROUP BY zone""" for lag in (48, 168, 336)),
    PRICES_CTE,
    HOURLY_GRID_CTE,
)

BACKTEST_ERROR_PROFILE = build_query(
    f"""
    SELECT isodow(time_start)::INT AS day_no, hour(time_start)::INT AS hour_utc,
           count(*) AS scored, avg(y - yhat) AS bias, {ERROR_METRICS}
    FROM predictions WHERE y - yhat IS NOT NULL GROUP BY ALL""",
    PRICES_CTE,
    PREDICTIONS_CTE,
)

BACKTEST_WITHOUT_ANOMALIES = build_query(
    """
    SELECT p.zone, avg(abs(y - yhat)) AS mae,
           count(y - yhat) FILTER (NOT a.is_anomaly AND NOT b.is_anomaly) AS calm_hours,
           avg(abs(y - yhat)) FILTER (NOT a.is_anomaly AND NOT b.is_anomaly) AS calm_mae
    FROM predictions p
    LEFT JOIN flagged a ON a.zone = p.zone AND a.time_start = p.time_start
    LEFT JOIN flagged b ON b.zone = p.zone AND b.time_start = p.time_start - INTERVAL 168 HOUR
    GROUP BY p.zone""",
    PRICES_CTE,
    PREDICTIONS_CTE,
    ANOMALY_FLAGS_CTE,
)

BACKTEST_AS_KNOWN = build_query(
    f"""
    SELECT zone, count(*) AS scored, {ERROR_METRICS}, count(*) FILTER (yhat <> nok_per_kwh) AS revised
    FROM forecasts JOIN latest USING (zone, time_start) GROUP BY zone""",
    RAW_RECORDS_CTE,
    """
    forecasts AS (
        SELECT v.zone, v.time_start, l.nok_per_kwh AS y, v.nok_per_kwh AS yhat
        FROM latest l JOIN valid v
          ON v.zone = l.zone AND v.time_start = l.time_start - INTERVAL 168 HOUR
         AND v.received_at <= l.time_start - INTERVAL 24 HOUR
        QUALIFY row_number() OVER (PARTITION BY l.zone, l.time_start
                                   ORDER BY v.received_at DESC, v.payload_id DESC, v.seq) = 1)""",
)

FORECAST_NEXT_DAY = build_query(
    """
    SELECT zone, time_start + INTERVAL 168 HOUR AS time_start,
           (hour_no + 169 - hours)::INT AS step_no, nok_per_kwh AS yhat
    FROM grid WHERE hours >= 168 AND step_no BETWEEN 1 AND 24""",
    PRICES_CTE,
    HOURLY_GRID_CTE,
)

FORECAST_INTERVALS = build_query(
    """
    SELECT zone, time_start, y, yhat, yhat + low AS band_low, yhat + high AS band_high
    FROM pairs JOIN bands USING (zone) WHERE time_start > cut""",
    PRICES_CTE,
    WEEKLY_PAIRS_CTE,
    """
    cuts AS (SELECT zone, max(time_start) - INTERVAL 168 HOUR AS cut FROM prices GROUP BY zone),
    bands AS (
        SELECT zone, cut, quantile_cont(y - yhat, 0.1) AS low, quantile_cont(y - yhat, 0.9) AS high
        FROM pairs JOIN cuts USING (zone) WHERE time_start <= cut
        GROUP BY ALL HAVING count(*) >= 48)""",
)

SMOOTHED_SEASONAL_BACKTEST = build_query(
    f"""
    SELECT zone, count(*) AS scored, {ERROR_METRICS}, avg(abs(y - baseline)) AS baseline_mae
    FROM levels WHERE place > 1 GROUP BY zone""",
    """
    series AS (
        SELECT zone, (epoch_us(time_start) % 604800000000 + 604800000000) % 604800000000 AS lane,
               nok_per_kwh AS y,
               row_number() OVER (PARTITION BY zone, lane ORDER BY time_start) AS place
        FROM spot_prices WHERE nok_per_kwh IS NOT NULL),
    levels AS (
        SELECT *, y AS level, y AS yhat, y AS baseline FROM series WHERE place = 1
        UNION ALL
        SELECT s.*, 0.3 * s.y + 0.7 * l.level, l.level, l.y
        FROM levels l JOIN series s
          ON s.zone = l.zone AND s.lane = l.lane AND s.place = l.place + 1)""",
)

FIT_LAG_REGRESSION = build_query(
    """
    SELECT zone, samples, intercept, day_weight, week_weight,
           sqrt(avg(pow(y - intercept - day_weight * d - week_weight * w, 2))) AS rmse
    FROM weights JOIN observed USING (zone) GROUP BY ALL""",
    PRICES_CTE,
    WEEKLY_PAIRS_CTE,
    """
    observed AS (
        SELECT a.zone, y, p.nok_per_kwh AS d, yhat AS w
        FROM pairs a JOIN prices p
          ON p.zone = a.zone AND p.time_start = a.time_start - INTERVAL 24 HOUR
        WHERE p.nok_per_kwh IS NOT NULL),
    moments AS (
        SELECT zone, count(*) AS samples, avg(y) AS my, avg(d) AS md, avg(w) AS mw,
               var_pop(d) AS dd, var_pop(w) AS ww, covar_pop(d, w) AS dw,
               covar_pop(y, d) AS yd, covar_pop(y, w) AS yw
        FROM observed GROUP BY zone
        HAVING count(*) >= 48 AND min(d) < max(d) AND min(w) < max(w)
           AND pow(corr(d, w), 2) <= 0.9999),
    weights AS (
        SELECT zone, samples, (yd * ww - yw * dw) / (dd * ww - dw * dw) AS day_weight,
               (yw * dd - yd * dw) / (dd * ww - dw * dw) AS week_weight,
               my - day_weight * md - week_weight * mw AS intercept
        FROM moments)""",
)

WALK_FORWARD_REFIT = build_query(
    f"""
    SELECT zone, count(*) AS scored, {ERROR_METRICS}, avg(abs(y - x)) AS baseline_mae
    FROM refitted GROUP BY zone""",
    PRICES_CTE,
    PREDICTIONS_CTE,
    """
    refitted AS (
        SELECT zone, y, x,
               CASE WHEN count(*) OVER w >= 48 AND min(x) OVER w < max(x) OVER w
                    THEN regr_intercept(y, x) OVER w + regr_slope(y, x) OVER w * x
                    ELSE x END AS yhat
        FROM (SELECT zone, fold, y, yhat AS x FROM predictions WHERE y - yhat IS NOT NULL)
        WINDOW w AS (PARTITION BY zone ORDER BY fold
                     RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))""",
)

PRICE_AUTOCORRELATION = build_query(
    """
    SELECT zone, lag_hours::INT AS lag_hours, count(*) AS pair_count,
           sum(earlier * deviation) / any_value(squares) AS autocorrelation
    FROM (SELECT zone, time_start + to_hours(lag_hours) AS time_start, lag_hours, earlier
          FROM (SELECT *, deviation AS earlier, unnest(range(1, 337)) AS lag_hours FROM centred))
    JOIN centred USING (zone, time_start) JOIN spreads USING (zone) GROUP BY zone, lag_hours""",
    PRICES_CTE,
    """
    centred AS (
        SELECT zone, time_start, nok_per_kwh - avg(nok_per_kwh) OVER w AS deviation
        FROM prices WHERE nok_per_kwh IS NOT NULL WINDOW w AS (PARTITION BY zone)),
    spreads AS (
        SELECT zone, if(min(deviation) < max(deviation), sum(deviation ** 2), NULL) AS squares
        FROM centred GROUP BY zone)""",
)
