"""Zone list parsing and naming conventions for request URLs, bronze files and exports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    split,
    substring,
    transform,
    translate,
    upper,
)

from wattlake.functions.times import parse_day

# Base URL of the price service, and formats for request URLs, bronze file names and export names.
SERVICE_URL = "https://prices.example/api/v1/prices"
REQUEST_URL_FORMAT = "%s/%s/%s_%s.json"
BRONZE_NAME_FORMAT = "hks_%s_%s_%s.json"
BRONZE_NAME_PATTERN = r"^hks_([0-9]{4}_[0-9]{2}-[0-9]{2})_([A-Z0-9]+)\.json\z"
EXPORT_NAME_FORMAT = "spot_prices_%s_%s_%s.%s"
DOWNLOAD_NAME_FORMAT = "prices_%s_%s_%s.csv"
OPEN_BOUND = "all"

# Matches the same characters as ``str.strip``, so logged and user-supplied lists parse identically.
_TRIM_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def upper_case(text: Column | str) -> Column:
    """Uppercase text regardless of locale; on a Turkish JVM, ``upper`` can produce a dotted I."""
    return upper(translate(text, "i", "I"))


def zone_items(zone_list: Column, default: Sequence[str] | None = None) -> Column:
    """Split comma-separated zones into trimmed, uppercase codes, keeping order and duplicates."""
    text = coalesce(zone_list, lit(",".join(default))) if default else zone_list
    items = split(upper_case(text), ",")
    return array_remove(
        transform(items, lambda item: regexp_replace(item, _TRIM_PATTERN, "")), ""
    )


def _year_and_day(day: Column) -> tuple[Column, Column]:
    date_str = day.cast("string")
    return substring(date_str, 1, 4), substring(date_str, 6, 5)


def request_url(day: Column, zone: Column, service_url: str = SERVICE_URL) -> Column:
    """Build the price request URL for a delivery day and zone."""
    return format_string(
        REQUEST_URL_FORMAT, lit(service_url), *_year_and_day(day), zone
    )


def bronze_name(day: Column, zone: Column) -> Column:
    """Build the bronze file name for a delivery day and zone."""
    return format_string(BRONZE_NAME_FORMAT, *_year_and_day(day), upper_case(zone))


def bronze_day(file_name: Column | str) -> Column:
    """Extract the delivery day from a bronze file name, or return null if the name is invalid."""
    return parse_day(
        translate(regexp_extract(file_name, BRONZE_NAME_PATTERN, 1), "_", "-")
    )


def bronze_zone(file_name: Column | str) -> Column:
    """Extract the zone from a bronze file name, or return an empty string if it does not match."""
    return regexp_extract(file_name, BRONZE_NAME_PATTERN, 2)


def export_name(
    zones: Column, start: Column, end: Column, file_format: Column
) -> Column:
    """Build an export name from an array of zones and optional start and end dates."""
    bounds = [coalesce(day.cast("string"), lit(OPEN_BOUND)) for day in (start, end)]
    return format_string(
        EXPORT_NAME_FORMAT, array_join(zones, "-"), *bounds, file_format
    )


def download_name(zones: Column, start: Column, end: Column) -> Column:
    """Build a dashboard download name from an array of zones and a date range."""
    bounds = [day.cast("string") for day in (start, end)]
    return format_string(DOWNLOAD_NAME_FORMAT, array_join(zones, "_"), *bounds)
