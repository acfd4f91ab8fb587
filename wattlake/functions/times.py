"""UTC calendar arithmetic and strict parsing of dates and timestamps.

Spark's calendar functions depend on the session time zone. These helpers use epoch offsets
instead, so results are the same in every session and an hour is always 3,600 seconds.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    create_map,
    date_add,
    date_from_unix_date,
    elt,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    pmod,
    substring,
    timestamp_micros,
    timestamp_seconds,
    to_unix_timestamp,
    to_utc_timestamp,
    trunc,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

DAY_HOURS = 24
WEEK_HOURS = 168
HOUR_SECONDS = 3_600
DAY_SECONDS = 86_400
HOUR_MICROS = 3_600_000_000

# Power is traded by calendar day in this time zone.
MARKET_TIME_ZONE = "Europe/Oslo"
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
OFFSET_PATTERN = "[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
# UTC offsets in seconds for the most common suffixes: market standard time, summer time and UTC.
COMMON_OFFSET_SECONDS = {"+01:00": 3_600, "+02:00": 7_200, "Z": 0, "": 0}


def int_divide(dividend: Column, divisor: int) -> Column:
    """Divide a non-negative number using exact integer division."""
    return call_function("div", dividend, lit(divisor))


def epoch_hour(timestamp: Column | str) -> Column:
    """Return the number of hours since the Unix epoch, rounded down."""
    return floor(unix_seconds(timestamp) / HOUR_SECONDS)


def hour_start(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(epoch_hour(timestamp) * HOUR_SECONDS)


def utc_hour(timestamp: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return pmod(epoch_hour(timestamp), lit(DAY_HOURS)).cast("int")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY_SECONDS).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return trunc(utc_date(timestamp), "month")


def utc_weekday(timestamp: Column | str) -> Column:
    """Return the UTC day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_date(timestamp)) + 1


def day_name(weekday: Column | str) -> Column:
    """Return the full English name for a weekday number."""
    return elt(weekday, *map(lit, DAY_NAMES))


def format_utc_minute(timestamp: Column | str) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM`` in UTC."""
    minute = int_divide(pmod(unix_seconds(timestamp), lit(HOUR_SECONDS)), 60)
    day = utc_date(timestamp).cast("string")
    return format_string("%s %02d:%02d", day, utc_hour(timestamp), minute)


def date_literal(day: date) -> Column:
    """Create a date literal for any year; ``lit`` fails on dates before the year 1000."""
    return lit(day.isoformat()).cast("date")


def day_start(day: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY_SECONDS)


def delivery_date(timestamp: Column | str) -> Column:
    """Return the date of a timestamp in the market time zone."""
    return utc_date(from_utc_timestamp(timestamp, MARKET_TIME_ZONE))


def delivery_day_hours(day: Column | str) -> Column:
    """Return the number of hours in a delivery day: 24, or 23 or 25 on DST transitions."""
    start = to_utc_timestamp(day_start(day), MARKET_TIME_ZONE)
    end = to_utc_timestamp(day_start(date_add(day, 1)), MARKET_TIME_ZONE)
    return hours_between(start, end).cast("int")


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add elapsed hours to a timestamp, regardless of DST transitions."""
    return timestamp_micros(unix_micros(timestamp) + hours * HOUR_MICROS)


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole hours from ``start`` to ``end``, truncated towards zero."""
    return int_divide(unix_micros(end) - unix_micros(start), HOUR_MICROS)


def phase(timestamp: Column | str, period_hours: int) -> Column:
    """Return a timestamp's offset within a repeating period, in microseconds."""
    return pmod(unix_micros(timestamp), lit(period_hours * HOUR_MICROS))


def parse_day(text: Column) -> Column:
    """Parse a date in strict YYYY-MM-DD format, or return null if it is invalid."""
    return when(text.rlike(rf"^{DATE_PATTERN}\z"), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse YYYY-MM-DDTHH:MM:SS followed by Z, +HH:MM, -HH:MM or no suffix (UTC); null if invalid.

    Spark's cast validates digits and calendar values but accepts short fields, so separator
    positions are checked too. Casting only the local time and subtracting the offset is several
    times faster than a regex match and a time zone lookup for every row.
    """
    encoded = text.cast("binary")

    def substr(position: int, length: int = 1) -> Column:
        return substring(encoded, position, length).cast("string")

    has_valid_format = (
        (substr(1, 4) >= "0001")
        & (substr(5) == "-")
        & (substr(11) == "T")
        & (substr(14) == ":")
        & (substr(17) == ":")
        & substr(19).between("0", "9")
    )
    local_seconds = to_unix_timestamp(substr(1, 19).try_cast("timestamp_ntz"))
    # Read one character past the longest offset so that trailing text is rejected.
    suffix = substr(20, 7)
    common_offsets = create_map(
        *(lit(item) for entry in COMMON_OFFSET_SECONDS.items() for item in entry)
    )
    offset_minutes = substr(21, 2).try_cast("int") * 60 + substr(24, 2).try_cast("int")
    sign = when(substr(20) == "-", -1).otherwise(1)
    parsed_offset = when(
        suffix.rlike(rf"^{OFFSET_PATTERN}\z"), sign * offset_minutes * 60
    )
    return when(
        has_valid_format,
        timestamp_seconds(
            local_seconds - coalesce(common_offsets[suffix], parsed_offset)
        ),
    )
