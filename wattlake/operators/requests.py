"""Batch validation and processing of logged query, backtest, export and dashboard requests.

Requests are skewed towards a few zones and overlap heavily. Prices are therefore pre-aggregated by
day and matched to requests with salted equi-joins. Raw price rows are fetched only for output.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    lower,
    max_by,
    nullif,
    row_number,
    sequence,
    sqrt,
    try_divide,
    when,
)

from wattlake.functions.names import export_name, upper_case, zone_items
from wattlake.functions.times import (
    WEEK_HOURS,
    hours_between,
    parse_day,
    phase,
    add_hours,
    int_divide,
    utc_date,
    utc_hour,
)
from wattlake.operators.backtest import FOLD_HOURS, fold_count
from wattlake.operators.date_ranges import (
    clamp_date_ranges,
    join_by_date_range,
    join_by_zone_and_date_range,
    filter_all_zone_selections,
    explode_zones,
)
from wattlake.operators.grid import with_earlier_prices
from wattlake.operators.ordering import (
    keep_top_per_key,
    with_running_total,
    with_preceding_total,
)
from wattlake.operators.skew import (
    join_lookup,
    join_on_demand,
    join_materialized_lookup,
)
from wattlake.schemas import PRICE_COLUMNS
from wattlake.selection import (
    DEFAULT_QUERY_LIMIT,
    DEFAULT_ZONE,
    DEFAULT_ZONES,
    EXPORT_FORMATS,
)
from wattlake.session import ensure_checkpointed, staged

KINDS = ("query", "backtest", "export", "dashboard")
KINDS_NEEDING_DATES = ("query", "dashboard")
# All-zone queries with a limit up to this value only need the first zones of each date.
SHORT_LIMIT = 128
# Page size, in rows, for joining a day's prices to queries.
PAGE_ROWS = 32

_DATES = ["start_date", "end_date"]
_DAY = ["zone", "price_date"]


def _parse_requests(requests: DataFrame) -> DataFrame:
    """Add the parsed dates, the export ``format`` and the ``verdict`` to each request."""
    kind = col("kind")

    def is_invalid_date(raw_column: str, parsed_column: str) -> Column:
        must_parse = kind.isin(*KINDS_NEEDING_DATES) | (
            coalesce(raw_column, lit("")) != ""
        )
        return must_parse & col(parsed_column).isNull()

    verdict = (
        when(~kind.isin(*KINDS), "bad_kind")
        .when(
            is_invalid_date("start_arg", "start_date")
            | is_invalid_date("end_arg", "end_date"),
            "bad_date",
        )
        .when(col("end_date") < col("start_date"), "reversed")
        .when((kind == "export") & ~col("format").isin(*EXPORT_FORMATS), "bad_format")
        .otherwise("ok")
    )
    return requests.withColumns(
        {
            "start_date": parse_day(col("start_arg")),
            "end_date": parse_day(col("end_arg")),
            "format": coalesce(lower("fmt_arg"), lit("csv")),
        }
    ).withColumn("verdict", verdict)


def filter_valid_requests(
    requests: DataFrame, kind: str, default_zones: tuple[str, ...]
) -> DataFrame:
    """Return the valid requests of the given kind, with their parsed dates and ``zones``."""
    valid = _parse_requests(requests).where(
        (col("kind") == kind) & (col("verdict") == "ok")
    )
    return valid.withColumn("zones", zone_items(col("zones_arg"), default_zones))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Return each request's normalised zones and dates, and its first validation error or ``ok``."""
    raw_zones = col("zones_arg")
    zone_list = when(col("kind") == "backtest", upper_case(raw_zones)).otherwise(
        array_join(zone_items(raw_zones), ",")
    )
    return _parse_requests(requests).select(
        "request_id", zone_list.alias("zone_list"), *_DATES, "verdict"
    )


def _with_price_date(prices: DataFrame) -> DataFrame:
    return prices.withColumn("price_date", utc_date("time_start"))


def _aggregate_daily(prices: DataFrame, **aggregates: Column) -> DataFrame:
    """Compute and checkpoint the given aggregates per zone and date."""
    agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
    return ensure_checkpointed(_with_price_date(prices).groupBy(*_DAY).agg(*agg_exprs))


def compute_daily_counts(prices: DataFrame) -> DataFrame:
    """Compute and checkpoint the row ``count`` per zone and date."""
    return _aggregate_daily(prices, count=F.count("*"))


def _select_leading_zones(daily_counts: DataFrame, count: int) -> DataFrame:
    """Keep each date's first ``count`` zones and roll up the rest into one row with a null zone.

    The first n prices of any date range fall within the first n zones of its dates.
    """
    zone_rank = row_number().over(Window.partitionBy("price_date").orderBy("zone"))
    leading_zones = (
        daily_counts.withColumn("place", zone_rank)
        .where(col("place") <= count)
        .drop("place")
    )
    remaining_counts = (
        daily_counts.unionByName(leading_zones.withColumn("count", -col("count")))
        .groupBy("price_date")
        .agg(F.sum("count").alias("count"))
    )
    return leading_zones.unionByName(remaining_counts, allowMissingColumns=True)


def _match_query_days(queries: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Join each query to the row ``count`` of its zones and dates, and add a running total."""
    queries = clamp_date_ranges(queries, daily_counts)
    all_zone_queries = filter_all_zone_selections(queries)
    has_short_limit = coalesce(col("limit") <= SHORT_LIMIT, lit(False))
    short_matches = join_by_date_range(
        all_zone_queries.where(has_short_limit),
        _select_leading_zones(daily_counts, SHORT_LIMIT),
    )
    long_matches = join_by_date_range(
        all_zone_queries.where(~has_short_limit), daily_counts
    )
    matches = (
        join_by_zone_and_date_range(explode_zones(queries), daily_counts)
        .unionByName(short_matches)
        .unionByName(long_matches)
    )
    sort_keys = [asc_nulls_last("zone"), "price_date"]
    return with_running_total(matches, ["request_id"], sort_keys, col("count"))


def answer_queries(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each valid query's numbered rows, up to its limit, with its total match count.

    Daily row counts give each day's offset in the query result, so only the pages that start
    within the limit are joined to prices.
    """
    limit = coalesce("limit_arg", lit(DEFAULT_QUERY_LIMIT))
    queries = filter_valid_requests(requests, "query", (DEFAULT_ZONE,)).select(
        "request_id", "zones", *_DATES, when(limit > 0, limit).alias("limit")
    )
    rows_to_return = least("count", col("limit") - col("before"))
    daily_counts = compute_daily_counts(prices)
    query_days = ensure_checkpointed(
        _match_query_days(queries, daily_counts).where(rows_to_return > 0)
    ).dropna(subset="zone")
    pages = query_days.withColumn(
        "page", explode(sequence(lit(0), int_divide(rows_to_return - 1, PAGE_ROWS)))
    )
    requested_days = ensure_checkpointed(query_days.select(*_DAY).distinct())
    requested_prices = join_materialized_lookup(
        _with_price_date(prices),
        requested_days,
        _DAY,
        "time_start",
        "semi",
        daily_counts,
    )
    paged_prices = (
        with_preceding_total(
            requested_prices, _DAY, ["time_start"], lit(1), daily_counts
        )
        .withColumns(
            {"place": col("before") + 1, "page": int_divide(col("before"), PAGE_ROWS)}
        )
        .drop("before")
    )
    return (
        join_on_demand(pages, paged_prices, [*_DAY, "page"], "request_id")
        .where(col("place") <= rows_to_return)
        .withColumns(
            {"row_no": col("before") + col("place"), "total_rows": col("total")}
        )
        .select(
            "request_id",
            "row_no",
            "zone",
            "time_start",
            "nok_per_kwh",
            "eur_per_kwh",
            "total_rows",
        )
    )


def answer_dashboards(
    requests: DataFrame, prices: DataFrame, zones: DataFrame
) -> DataFrame:
    """Compute the row count, latest price and mean per valid dashboard request and known zone."""
    dashboards = filter_valid_requests(requests, "dashboard", DEFAULT_ZONES)
    requested_zones = explode_zones(dashboards.select("request_id", "zones", *_DATES))
    selections = join_lookup(
        requested_zones, zones.select("zone"), ["zone"], "request_id", "semi"
    )
    daily_stats = _aggregate_daily(
        prices,
        rows=F.count("*"),
        priced=F.count("nok_per_kwh"),
        total=F.sum("nok_per_kwh"),
        closing=max_by("nok_per_kwh", "time_start"),
    )
    metrics = (
        join_by_zone_and_date_range(
            clamp_date_ranges(selections, daily_stats), daily_stats
        )
        .groupBy("request_id", "zone")
        .agg(
            F.sum("rows").alias("row_count"),
            max_by("closing", "price_date").alias("latest_nok"),
            try_divide(F.sum("total"), F.sum("priced")).alias("avg_nok"),
        )
    )
    results = selections.drop(*_DATES).join(metrics, ["request_id", "zone"], "left")
    return results.fillna(0, ["row_count"])


def join_selected_days(
    selections: DataFrame, prices: DataFrame, **aggregates: Column
) -> DataFrame:
    """Join single-zone selections to daily ``first`` and ``last`` start times and any aggregates."""
    daily_stats = _aggregate_daily(
        prices, first=F.min("time_start"), last=F.max("time_start"), **aggregates
    )
    return join_by_zone_and_date_range(
        clamp_date_ranges(selections, daily_stats), daily_stats
    )


def compute_backtest_grids(
    selections: DataFrame, prices: DataFrame, selected_days: DataFrame | None = None
) -> DataFrame:
    """Compute ``first_start`` and the evaluated ``hours`` for each non-empty single-zone selection.

    Pass ``selected_days`` to reuse a materialized result of ``join_selected_days``.
    """
    if selected_days is None:
        selected_days = join_selected_days(selections, prices)
    hours = fold_count(hours_between(F.min("first"), F.max("last")) + 1) * FOLD_HOURS
    agg_exprs = F.min("first").alias("first_start"), hours.alias("hours")
    return ensure_checkpointed(
        selected_days.groupBy("request_id", "zone").agg(*agg_exprs)
    )


def backtest_errors(
    grids: DataFrame, prices: DataFrame, skip_nan: bool = True
) -> DataFrame:
    """Compute ``mae`` and ``rmse`` over each request's ``hours``, from a week after ``first_start``.

    An hour's error is the same for every request, so errors are pre-aggregated by day and offset
    within the hour. Row-level errors are only needed for days that a request partially covers.
    """
    eval_start = add_hours("first_start", WEEK_HOURS)
    eval_end = add_hours(eval_start, col("hours") - 1)
    eval_grids = grids.where(col("hours") > 0).withColumn(
        "offset", phase("first_start", 1)
    )
    requested_prices = join_lookup(
        prices, eval_grids.select("zone").distinct(), ["zone"], "time_start", "semi"
    )

    error = col("error")
    terms = {"scored": lit(1), "absolute": F.abs(error), "squared": error * error}
    forecasts = with_earlier_prices(requested_prices, {"yhat": WEEK_HOURS}).where(
        "yhat IS NOT NULL"
    )
    eval_forecasts = forecasts.dropna() if skip_nan else forecasts
    errors = staged(
        eval_forecasts.selectExpr("zone", "time_start", "y - yhat AS error")
    )
    hourly_errors = _with_price_date(errors).withColumn(
        "offset", phase("time_start", 1)
    )
    daily_errors = hourly_errors.groupBy(*_DAY, "offset").agg(
        *(F.sum(terms[name]).alias(name) for name in terms)
    )

    # A fold is one day long, so folds that start in a day's first hour cover only full days.
    has_partial_days = utc_hour(eval_start) > 0
    trim_days = has_partial_days.cast("int")
    full_day_range = {
        "start_date": utc_date(eval_start) + trim_days,
        "end_date": utc_date(eval_end) - trim_days,
    }
    full_day_errors = join_by_zone_and_date_range(
        eval_grids.withColumns(full_day_range), daily_errors, "offset"
    )
    boundary_dates = array(utc_date(eval_start), utc_date(eval_end))
    partial_days = eval_grids.where(has_partial_days).withColumn(
        "price_date", explode(boundary_dates)
    )
    partial_day_errors = join_on_demand(
        partial_days, hourly_errors, [*_DAY, "offset"], "request_id"
    ).withColumns(terms)
    mae = F.sum("absolute") / F.sum("scored")
    rmse = sqrt(F.sum("squared") / F.sum("scored"))
    return (
        partial_day_errors.where(col("time_start").between(eval_start, eval_end))
        .unionByName(full_day_errors, allowMissingColumns=True)
        .groupBy("request_id")
        .agg(mae.alias("mae"), greatest(rmse, mae).alias("rmse"))
    )


def answer_backtests(requests: DataFrame, prices: DataFrame) -> DataFrame:
    """Return each backtest request's status and, if it can run, its hours and error metrics."""
    zone = coalesce(upper_case("zones_arg"), lit(DEFAULT_ZONE)).alias("zone")
    backtests = _parse_requests(requests).where(col("kind") == "backtest")
    valid_backtests = backtests.where(col("verdict") == "ok").select(
        "request_id", zone, *_DATES
    )
    grids = compute_backtest_grids(valid_backtests, prices)
    status = (
        when(col("verdict") != "ok", "refused")
        .when(col("hours").isNull(), "no_data")
        .when(col("hours") == 0, "too_short")
        .otherwise("ok")
    )
    hours_evaluated = nullif("hours", lit(0)).alias("hours_evaluated")
    return (
        backtests.join(grids, "request_id", "left")
        .join(backtest_errors(grids, prices), "request_id", "left")
        .select("request_id", status.alias("status"), hours_evaluated, "mae", "rmse")
    )


def answer_exports(requests: DataFrame, daily_counts: DataFrame) -> DataFrame:
    """Return the name, format, row count and actual date range of each valid, non-empty export.

    ``daily_counts`` comes from ``compute_daily_counts``. All-zone requests are joined to a single
    total per date.
    """
    exports = filter_valid_requests(requests, "export", DEFAULT_ZONES)
    clamped = clamp_date_ranges(
        exports.select("request_id", "zones", *_DATES), daily_counts
    )
    daily_totals = daily_counts.groupBy("price_date").agg(F.sum("count").alias("count"))
    export_stats = (
        join_by_zone_and_date_range(explode_zones(clamped), daily_counts)
        .drop("zone")
        .unionByName(
            join_by_date_range(filter_all_zone_selections(clamped), daily_totals)
        )
        .groupBy("request_id")
        .agg(
            F.sum("count").alias("row_count"),
            F.min("price_date").alias("start_date"),
            F.max("price_date").alias("end_date"),
        )
    )
    name = export_name(*map(col, ["zones", *_DATES, "format"])).alias("name")
    named_exports = exports.select(
        "request_id", "requested_at", name, "format", "zones"
    )
    return named_exports.join(export_stats, "request_id")


def keep_latest_per_name(requests: DataFrame) -> DataFrame:
    """Deduplicate requests by ``name``, keeping the latest."""
    return keep_top_per_key(
        requests, ["name"], [col("requested_at"), col("request_id")]
    )


def join_export_prices(
    exports: DataFrame, prices: DataFrame, daily_counts: DataFrame
) -> DataFrame:
    """Join each export from ``answer_exports`` to its price rows, scanning the prices once.

    All-zone exports are first expanded to the zones that have rows in their date range.
    """
    all_zone_exports = filter_all_zone_selections(exports)
    zones = join_by_date_range(
        all_zone_exports.select("request_id", *_DATES), daily_counts
    ).select("request_id", "zone")
    expanded = join_lookup(zones.distinct(), all_zone_exports, ["request_id"], "zone")
    return join_by_zone_and_date_range(
        explode_zones(exports).unionByName(expanded),
        _with_price_date(prices.select(PRICE_COLUMNS)),
    )
