"""Resampling of price intervals of any length and alignment to one price per clock hour."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
)

from wattlake.functions.numbers import snap_to_zero
from wattlake.functions.times import HOUR_MICROS, WEEK_HOURS, epoch_hour
from wattlake.operators.ordering import with_previous_value

# Long intervals are exploded in chunks of this many hours to limit array size.
CHUNK_HOURS = 4_096


def hourly_prices(prices: DataFrame) -> DataFrame:
    """Compute the time-weighted mean price per zone and UTC clock hour.

    A price applies until its interval ends or the zone's next price starts. Rows without a price or
    a positive duration are ignored, and gaps are not filled: ``covered_share`` is the fraction of
    the hour that had a price. The next-price lookup is partitioned by week, so no task sorts an
    entire zone.
    """
    valid_prices = prices.where("nok_per_kwh IS NOT NULL AND time_start < time_end")
    week = floor(epoch_hour("time_start") / WEEK_HOURS)
    series = valid_prices.select("zone", "time_start", "time_end", "nok_per_kwh")
    with_next_start = with_previous_value(
        series, ["zone"], [desc("time_start")], week, "time_start"
    )

    start_us = unix_micros("time_start")
    end_us = unix_micros(least("time_end", "previous"))
    first_hour = start_us - pmod(start_us, lit(HOUR_MICROS))
    stride = CHUNK_HOURS * HOUR_MICROS
    chunk_start = col("stretch")
    hour = col("hour")
    hours = sequence(
        chunk_start, least(chunk_start + stride, end_us) - 1, lit(HOUR_MICROS)
    )
    overlap_us = least(end_us, hour + HOUR_MICROS) - greatest(start_us, hour)
    return (
        with_next_start.withColumn(
            "stretch", explode(sequence(first_hour, end_us - 1, lit(stride)))
        )
        .withColumn("hour", explode(hours))
        .groupBy("zone", timestamp_micros(hour).alias("hour_start"))
        .agg(
            count("*").alias("row_count"),
            (F.sum(overlap_us) / HOUR_MICROS).alias("covered_share"),
            F.sum(col("nok_per_kwh") * (overlap_us / HOUR_MICROS)).alias("nok_per_kwh"),
        )
        .withColumn(
            "nok_per_kwh", snap_to_zero(col("nok_per_kwh") / col("covered_share"))
        )
    )
