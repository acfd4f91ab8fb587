"""Batch computation of dashboard panels and downloads for a log of selections.

Many requests share the same zone and date range. Each distinct combination, called a *view*, is
computed once by passing its ID as the zone to the regular dashboard operators. Daily summaries and
forecast errors do not depend on the view, so they are computed once per zone.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from wattlake.functions.names import download_name
from wattlake.functions.numbers import snap_to_zero
from wattlake.functions.times import day_name, utc_date, utc_hour, utc_weekday
from wattlake.operators import distribution
from wattlake.operators.date_ranges import (
    clamp_date_ranges,
    join_by_zone_and_date_range,
    explode_zones,
)
from wattlake.operators.requests import (
    filter_valid_requests,
    backtest_errors,
    compute_backtest_grids,
    join_selected_days,
)
from wattlake.operators.skew import join_lookup, join_salted, join_materialized_lookup
from wattlake.selection import DEFAULT_ZONES
from wattlake.session import ensure_checkpointed, staged

# Maps each descriptive statistics column to its panel item name.
STATISTICS = {
    "price_count": "count",
    "mean_nok": "mean",
    "std_nok": "std",
    "min_nok": "min",
    "p25": "p25",
    "median_nok": "median",
    "p75": "p75",
    "max_nok": "max",
}

_REQUEST_COLUMNS = ["request_id", "requested_at", "start_date", "end_date"]


def resolve_selections(requests: DataFrame, known_zones: DataFrame) -> DataFrame:
    """Return valid dashboard requests with their known ``zones``, deduplicated in input order."""
    exploded_zones = posexplode(array_distinct("zones")).alias("place", "zone")
    request_zones = filter_valid_requests(requests, "dashboard", DEFAULT_ZONES).select(
        *_REQUEST_COLUMNS, exploded_zones
    )
    matched = join_lookup(
        request_zones, known_zones.select("zone"), ["zone"], "request_id", "left_semi"
    )
    ordered_zones = sort_array(collect_list(struct("place", "zone")))["zone"]
    return matched.groupBy(*_REQUEST_COLUMNS).agg(ordered_zones.alias("zones"))


def build_download_names(requests: DataFrame, known_zones: DataFrame) -> DataFrame:
    """Return the output of ``resolve_selections`` with a download ``name`` column."""
    name = download_name(*map(col, ["zones", "start_date", "end_date"]))
    return resolve_selections(requests, known_zones).withColumn("name", name)


def join_selected_prices(
    selections: DataFrame, prices: DataFrame, days: DataFrame | None = None
) -> DataFrame:
    """Join each selection to the prices for its ``zones`` and date range.

    Pass the materialized output of ``join_selected_days``, with a row ``count``, as ``days`` to
    avoid a scan and a shuffle of the prices.
    """
    dated_prices = prices.withColumn("price_date", utc_date("time_start"))
    clamped_ranges = clamp_date_ranges(
        explode_zones(selections), dated_prices if days is None else days
    )
    return join_by_zone_and_date_range(clamped_ranges, dated_prices, counts=days)


def _compute_mean_panels(view_prices: DataFrame) -> DataFrame:
    """Compute the ``hour`` and ``heatmap`` panels in one pass, using weekday 0 for all days."""
    price = col("nok_per_kwh")
    weekday = col("weekday")
    weekday_means = [avg(when(weekday == day, price)) for day in range(1, 8)]
    means = (
        view_prices.withColumns(
            {"hour": utc_hour("time_start"), "weekday": utc_weekday("time_start")}
        )
        .groupBy("zone", "hour")
        .agg(array(avg(price), *weekday_means).alias("means"))
        .withColumn("hour", format_string("%02d", "hour"))
        .select("zone", "hour", posexplode("means").alias("weekday", "figure"))
    )
    panel = when(weekday > 0, "heatmap").otherwise("hour")
    item = concat_ws(" ", when(weekday > 0, day_name(weekday)), "hour")
    return means.select("zone", panel.alias("panel"), item.alias("item"), "figure")


def _unpivot_panel(df: DataFrame, panel: str, item_names: dict[str, str]) -> DataFrame:
    value_columns = [
        col(column).cast("double").alias(item) for column, item in item_names.items()
    ]
    return df.unpivot("zone", value_columns, "item", "figure").withColumn(
        "panel", lit(panel)
    )


def _compute_view_metrics(
    view_prices: DataFrame, days: DataFrame, errors: DataFrame
) -> DataFrame:
    daily = days.selectExpr(
        "request_id AS zone", "string(price_date) AS item", "mean AS figure"
    )
    panels = [
        daily.withColumn("panel", lit("daily")),
        _compute_mean_panels(view_prices),
        _unpivot_panel(
            distribution.describe(view_prices).where("price_count > 0"),
            "stats",
            STATISTICS,
        ),
        _unpivot_panel(errors, "backtest", {"mae": "mae", "rmse": "rmse"}),
    ]
    metrics = reduce(lambda acc, df: acc.unionByName(df), panels)
    return metrics.where(col("figure").isNotNull()).withColumnRenamed("zone", "view")


def compute_panel_metrics(
    requests: DataFrame, prices: DataFrame, known_zones: DataFrame
) -> DataFrame:
    """Return each non-null ``figure`` by valid dashboard request, ``panel``, zone and ``item``.

    The panels cover mean prices by day, hour and weekday hour, descriptive statistics and backtest
    errors. Multi-zone requests also get a daily spread panel, with an empty string as its zone.
    """
    selections = resolve_selections(requests, known_zones).withColumn(
        "compares", size("zones") > 1
    )
    request_zones = ensure_checkpointed(explode_zones(selections))
    view_key = ["zone", "start_date", "end_date"]
    view_id = monotonically_increasing_id()
    views = ensure_checkpointed(
        request_zones.select(view_key).distinct().withColumn("request_id", view_id)
    )
    days = ensure_checkpointed(
        join_selected_days(views, prices, count=count("*"), mean=avg("nok_per_kwh"))
    )
    non_null_prices = prices.where(col("nok_per_kwh").isNotNull())
    selected_prices = join_selected_prices(
        views.withColumn("zones", array("zone")), non_null_prices, days
    )
    view_prices = staged(
        selected_prices.selectExpr("request_id AS zone", "time_start", "nok_per_kwh")
    )
    errors = backtest_errors(
        compute_backtest_grids(views, prices, days), prices, skip_nan=False
    )
    view_metrics = _compute_view_metrics(
        view_prices, days, errors.withColumnRenamed("request_id", "zone")
    )
    request_views = join_materialized_lookup(
        request_zones,
        views.withColumnRenamed("request_id", "view"),
        view_key,
        "request_id",
    )
    request_metrics = join_salted(
        ensure_checkpointed(request_views), view_metrics, ["view"], "request_id"
    )
    # The daily panel depends only on the checkpointed days, so no other panel is recomputed.
    spreads = (
        request_metrics.where("compares AND panel = 'daily'")
        .groupBy("request_id", "item")
        .agg((F.max("figure") - F.min("figure")).alias("figure"))
        .withColumns({"panel": lit("spread"), "zone": lit("")})
    )
    all_metrics = request_metrics.select(
        "request_id", "panel", "zone", "item", "figure"
    ).unionByName(spreads)
    return all_metrics.withColumn("figure", snap_to_zero(col("figure")))
