"""Ingest run tracking: request planning, fetch outcomes and pending retries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_if,
    datediff,
    explode,
    format_string,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
)

from wattlake.functions.names import SERVICE_URL, request_url, zone_items
from wattlake.functions.times import hour_start, parse_day
from wattlake.operators.date_ranges import explode_date_ranges
from wattlake.operators.payloads import (
    has_failed,
    validate_fetches,
    output_record_count,
    with_array_size,
)
from wattlake.operators.skew import join_lookup, join_on_demand
from wattlake.selection import DEFAULT_ZONES

_DELIVERY_KEY = ["zone", "delivery_date"]


def _fetch_order() -> Column:
    return struct("fetched_at", "fetch_id")


def validate_runs(runs: DataFrame, zones: DataFrame) -> DataFrame:
    """Return each run's parsed ``zones``, dates, number of ``days`` and any rejection reason."""
    parsed_runs = runs.select(
        "run_id",
        zone_items(col("zones_arg"), DEFAULT_ZONES).alias("zones"),
        parse_day(col("start_arg")).alias("first_day"),
        parse_day(col("end_arg")).alias("last_day"),
    )
    requested_zones = parsed_runs.select("run_id", explode("zones").alias("zone"))
    unknown_zone_counts = (
        join_lookup(
            requested_zones, zones.select("zone"), ["zone"], "run_id", "left_anti"
        )
        .groupBy("run_id")
        .agg(count("*").alias("unknown_zones"))
    )
    num_days = datediff("last_day", "first_day").cast("long") + 1
    rejection_reason = (
        when(num_days.isNull(), "bad_date")
        .when(num_days < 1, "reversed")
        .when(col("unknown_zones") > 0, "unknown_zone")
    )
    return parsed_runs.join(unknown_zone_counts, "run_id", "left").select(
        "run_id",
        "zones",
        "first_day",
        "last_day",
        num_days.alias("days"),
        rejection_reason.alias("refusal"),
    )


def plan_requests(
    validated_runs: DataFrame, service_url: str = SERVICE_URL
) -> DataFrame:
    """Generate one numbered request, with its URL, per accepted run, day and listed zone."""
    day_index = datediff("delivery_date", "first_day").cast("long")
    return (
        explode_date_ranges(
            validated_runs.where(col("refusal").isNull()), "run_id", "delivery_date"
        )
        .select("*", posexplode("zones").alias("place", "zone"))
        .select(
            "run_id",
            (day_index * size("zones") + col("place") + 1).alias("request_no"),
            "delivery_date",
            "zone",
            request_url(col("delivery_date"), col("zone"), service_url).alias("url"),
        )
    )


def compute_run_status(validated_runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return each run's status: its rejection reason, ``stopped`` if incomplete, or ``finished``."""
    fetch_counts = fetches.groupBy("run_id").agg(count("*").alias("logged"))
    planned_count = when(col("refusal").isNull(), col("days") * size("zones"))
    completion_status = when(col("logged") < planned_count, "stopped").otherwise(
        "finished"
    )
    return (
        validated_runs.join(fetch_counts, "run_id", "left")
        .fillna(0, ["logged"])
        .select(
            "run_id",
            array_join("zones", ",").alias("zone_list"),
            coalesce("refusal", completion_status).alias("status"),
            planned_count.alias("planned"),
            "logged",
        )
    )


def build_retry_plan(validated_runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the requested zones and days for which no fetch returned a non-empty array."""
    with_distinct_zones = validated_runs.withColumn("zones", array_distinct("zones"))
    requested_days = (
        plan_requests(with_distinct_zones)
        .groupBy(*_DELIVERY_KEY)
        .agg(count("*").alias("runs"))
    )
    attempt_stats = (
        with_array_size(fetches)
        .groupBy(*_DELIVERY_KEY)
        .agg(
            count("*").alias("attempts"),
            max_by("http_status", _fetch_order()).alias("last_status"),
            bool_or(col("elements") > 0).alias("delivered"),
        )
    )
    return (
        requested_days.join(attempt_stats, _DELIVERY_KEY, "left")
        .fillna({"attempts": 0, "delivered": False})
        .where(~col("delivered"))
        .drop("delivered")
    )


def build_run_report(runs: DataFrame, fetches: DataFrame) -> DataFrame:
    """Report fetch counts by outcome and the number of rows written for each run."""
    verdict = col("verdict")
    fetch_stats = (
        validate_fetches(fetches)
        .groupBy("run_id")
        .agg(
            count("*").alias("fetches"),
            count_if(verdict == "failed").alias("failed"),
            count_if(verdict == "empty").alias("empty_bodies"),
            count_if(~verdict.isin("failed", "empty", "ok")).alias("rejected"),
            F.sum(output_record_count()).alias("rows_written"),
        )
    )
    return runs.select("run_id").join(fetch_stats, "run_id", "left").fillna(0)


def format_error_message(reason: Column) -> Column:
    """Format an ingest error as ``<delivery_date> <zone>: <reason>``."""
    return format_string(
        "%s %s: %s", col("delivery_date").cast("string"), "zone", reason
    )


def failure_reason() -> Column:
    """Return a failed fetch's HTTP status, or its error text if there was no response."""
    status = concat(lit("HTTP "), col("http_status").cast("string"))
    return coalesce(status, "error_text", lit(""))


def list_fetch_errors(fetches: DataFrame) -> DataFrame:
    """Return each failed fetch's message and whether a later fetch of its zone and day succeeded."""
    failures = fetches.where(has_failed()).drop("body")
    successes = (
        fetches.where(~has_failed())
        .groupBy(*_DELIVERY_KEY)
        .agg(F.max(_fetch_order()).alias("last_success"))
    )
    return join_on_demand(
        failures, successes, _DELIVERY_KEY, "fetch_id", "left"
    ).select(
        "fetch_id",
        "run_id",
        format_error_message(failure_reason()).alias("message"),
        coalesce(col("last_success") > _fetch_order(), lit(False)).alias("recovered"),
    )


def fetch_health(fetches: DataFrame) -> DataFrame:
    """Count requests and failures per UTC hour. Supports batch and streaming DataFrames."""
    return fetches.groupBy(hour_start("fetched_at").alias("window_start")).agg(
        count("*").alias("fetches"),
        count_if(has_failed() & col("http_status").isNotNull()).alias("http_errors"),
        count_if(col("http_status").isNull()).alias("no_answer"),
        (count_if(has_failed()) / count("*")).alias("error_share"),
    )
