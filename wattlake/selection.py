"""Zone and date filters parsed from command arguments."""

import re
from collections.abc import Iterable
from contextlib import suppress
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exists, lit

from wattlake.errors import ArgumentError
from wattlake.functions.times import DATE_PATTERN, date_literal, day_start, add_hours

# The five Norwegian bidding zones and their display labels.
DEFAULT_ZONE_LABELS = {
    "NO1": "NO1 · Oslo",
    "NO2": "NO2 · Kristiansand",
    "NO3": "NO3 · Molde",
    "NO4": "NO4 · Tromsø",
    "NO5": "NO5 · Bergen",
}
# Default zones for ingestion, exports and the dashboard.
DEFAULT_ZONES = tuple(DEFAULT_ZONE_LABELS)
# Default zone for queries and backtests.
DEFAULT_ZONE = "NO1"
DEFAULT_QUERY_LIMIT = 48
EXPORT_FORMATS = ("csv", "parquet")

ZonesArg = str | Iterable[str] | None
DateArg = str | date | None


def parse_zones(zones: ZonesArg) -> tuple[str, ...]:
    """Parse comma-separated zones into trimmed, upper-case codes, keeping order and duplicates."""
    codes = zones.split(",") if isinstance(zones, str) else zones or ()
    return tuple(filter(None, (code.strip().upper() for code in codes)))


def parse_date(value: DateArg) -> date | None:
    """Parse a date in strict YYYY-MM-DD format. Return None for None or an empty string."""
    if not value or isinstance(value, date):
        return value or None
    if re.fullmatch(DATE_PATTERN, value):
        with suppress(ValueError):
            return date.fromisoformat(value)
    raise ArgumentError(f"{value!r} is not a real date written YYYY-MM-DD")


def parse_format(name: str) -> str:
    """Validate a case-insensitive export format name and return it in lower case."""
    if name.lower() not in EXPORT_FORMATS:
        raise ArgumentError(
            f"cannot export as {name!r}: use {' or '.join(EXPORT_FORMATS)}"
        )
    return name.lower()


@dataclass(frozen=True)
class Selection:
    """A filter on zones (empty means all) and an inclusive date range with optional bounds."""

    zones: tuple[str, ...] = ()
    start: date | None = None
    end: date | None = None

    def __post_init__(self):
        if self.start and self.end and self.end < self.start:
            raise ArgumentError(
                f"the last day, {self.end}, is before the first, {self.start}"
            )

    @classmethod
    def parse(
        cls, zones: ZonesArg = None, start: DateArg = None, end: DateArg = None
    ) -> "Selection":
        """Validate and normalise user-supplied arguments."""
        return cls(parse_zones(zones), parse_date(start), parse_date(end))

    def matches_price(self) -> Column:
        """Return a predicate matching prices that start on a selected UTC date in a selected zone.

        ``time_start`` is compared with literals so predicate pushdown can skip Parquet row groups.
        """
        condition = self._matches_zone()
        if self.start:
            condition &= col("time_start") >= day_start(date_literal(self.start))
        if self.end:
            condition &= col("time_start") < add_hours(
                day_start(date_literal(self.end)), 24
            )
        return condition

    def matches_delivery(self) -> Column:
        """Return a predicate that filters fetches or bronze payloads by zone and delivery date."""
        condition = self._matches_zone()
        if self.start:
            condition &= col("delivery_date") >= date_literal(self.start)
        if self.end:
            condition &= col("delivery_date") <= date_literal(self.end)
        return condition

    def matches_month(self, month_start_col: str) -> Column:
        """Return a predicate matching months, given by first day, that overlap the date range."""
        month = col(month_start_col).cast("date")
        condition = lit(True)
        if self.start:
            condition &= month >= date_literal(self.start.replace(day=1))
        if self.end:
            condition &= month <= date_literal(self.end)
        return condition

    def matches_zone_range(self, min_col: str, max_col: str) -> Column:
        """Return a predicate matching inclusive min/max ranges that contain any selected zone."""
        if not self.zones:
            return lit(True)
        return exists(
            lit(list(self.zones)), lambda zone: zone.between(col(min_col), col(max_col))
        )

    def known_among(self, zones_df: DataFrame) -> tuple[str, ...]:
        """Return the requested zones found in ``zones_df``, deduplicated and in request order."""
        matched_df = (
            zones_df.where(col("zone").isin(list(self.zones))).select("zone").distinct()
        )
        known_zones = {row.zone for row in matched_df.collect()}
        return tuple(zone for zone in dict.fromkeys(self.zones) if zone in known_zones)

    def _matches_zone(self) -> Column:
        return col("zone").isin(*self.zones) if self.zones else lit(True)
