"""Explode date ranges and join selections to the rows they cover.

A selection has a ``request_id``, a ``start_date`` and an ``end_date``; a row has a ``zone`` and a
``price_date``. Selections are exploded by month, which turns the range join into an
equi-join with a filter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    date_add,
    datediff,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    size,
    struct,
    trunc,
    when,
)

from wattlake.operators.skew import (
    join_on_demand_with_counts,
    join_lookup,
    join_on_demand,
)

DAYS_PER_TASK = 64


def explode_date_ranges(ranges: DataFrame, key: str, output_column: str) -> DataFrame:
    """Explode each range into one row per date from ``first_day`` to ``last_day``, inclusive.

    Ranges are first split into short chunks, so a long range is exploded across many tasks.
    """
    chunk_offsets = sequence(
        lit(0), datediff("last_day", "first_day"), lit(DAYS_PER_TASK)
    )
    chunk_start = date_add("first_day", "_stretch")
    dates = sequence(
        chunk_start, least(date_add(chunk_start, DAYS_PER_TASK - 1), "last_day")
    )
    return (
        ranges.withColumn("_stretch", explode(chunk_offsets))
        .repartition(key, "_stretch")
        .withColumn(output_column, explode(dates))
        .drop("_stretch")
    )


def clamp_date_ranges(selections: DataFrame, df: DataFrame) -> DataFrame:
    """Clamp open-ended or overly wide selections to the date range of ``df``."""
    date_range = df.agg(
        F.min("price_date").cast("string"), F.max("price_date").cast("string")
    ).first()
    min_date, max_date = (lit(day).cast("date") for day in date_range)
    bounds = {
        "start_date": greatest("start_date", min_date),
        "end_date": least("end_date", max_date),
    }
    return selections.withColumns(bounds).where(min_date.isNotNull())


def explode_zones(selections: DataFrame) -> DataFrame:
    """Explode each selection into one row per distinct ``zone`` in its ``zones``."""
    return selections.withColumn("zone", explode(array_distinct("zones"))).drop("zones")


def filter_all_zone_selections(selections: DataFrame) -> DataFrame:
    """Return the selections with an empty ``zones`` array, which means all zones."""
    return selections.where(size("zones") == 0).drop("zones")


def _explode_months(selections: DataFrame) -> DataFrame:
    start = col("start_date")
    end = col("end_date")
    months = sequence(trunc(start, "month"), end, expr("interval 1 month"))
    return selections.withColumn("month", explode(when(start <= end, months)))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", trunc("price_date", "month"))


def _filter_to_date_range(joined: DataFrame) -> DataFrame:
    is_in_range = col("price_date").between(col("start_date"), col("end_date"))
    return joined.where(is_in_range).drop("month", "start_date", "end_date")


def join_by_zone_and_date_range(
    selections: DataFrame,
    df: DataFrame,
    *extra_keys: str,
    counts: DataFrame | None = None
) -> DataFrame:
    """Join each selection to the rows matching its ``zone`` and date range.

    If ``df`` has a ``time_start``, passing precomputed ``counts`` saves a shuffle. It holds each
    selection's row ``count`` by key and date.
    """
    join_keys = ["zone", "month", *extra_keys]
    selection_months = _explode_months(selections)
    df = _with_month(df)
    if counts is None:
        return _filter_to_date_range(
            join_on_demand(selection_months, df, join_keys, "request_id")
        )
    return _filter_to_date_range(
        join_on_demand_with_counts(
            selection_months, df, join_keys, "time_start", _with_month(counts)
        )
    )


def join_by_date_range(selections: DataFrame, df: DataFrame) -> DataFrame:
    """Join each selection to the rows in its date range, across all zones."""
    salt = struct(*df.columns)
    return _filter_to_date_range(
        join_lookup(_with_month(df), _explode_months(selections), ["month"], salt)
    )
