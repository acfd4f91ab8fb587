"""Raw feed metrics over time: duplicates, late arrivals and revisions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    substring,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
)

from wattlake.functions.numbers import (
    bitmap_bit_mask,
    mean_absolute_error,
    root_mean_square_error,
    bitmap_word_index,
)
from wattlake.functions.times import (
    DAY_HOURS,
    WEEK_HOURS,
    epoch_hour,
    phase,
    add_hours,
    utc_date,
)
from wattlake.operators.cleaning import (
    deduplicate_within_payload,
    is_valid,
    recency_ranking,
    cast_raw_records,
    valid_records,
)
from wattlake.operators.grid import earlier, with_lane_columns
from wattlake.operators.ordering import with_previous_value, with_running_total
from wattlake.operators.skew import split_hot_keys
from wattlake.schemas import PRICE_KEY

# Sketches keep the 2^14 smallest hashes: exact up to that cardinality, then about 0.8% error.
SKETCH_BITS = 14

_ARRIVAL_ORDER = ["received_at", "payload_id"]


def feed_quality(raw: DataFrame) -> DataFrame:
    """Count duplicate, invalid, superseded and current rows, and late hours, for each zone.

    Distinct records and hours are counted with bitmaps, 64 positions or hours per word. This
    reduces a payload to a row or two before the shuffle, whereas plain deduplication would
    shuffle every record.
    """
    hour = when(is_valid(), epoch_hour("time_start"))
    is_on_time = col("received_at") <= col("time_start")
    bucket_keys = ["zone", "offset", "hour_word"]
    per_payload = (
        cast_raw_records(raw)
        .withColumns(
            {"offset": phase("time_start", 1), "hour_word": bitmap_word_index(hour)}
        )
        .groupBy(*bucket_keys, "payload_id", bitmap_word_index("seq"))
        .agg(
            count("*").alias("rows"),
            bit_count(bit_or(bitmap_bit_mask(col("seq")))).alias("records"),
            bit_or(bitmap_bit_mask(hour)).alias("hours"),
            bit_or(when(is_on_time, bitmap_bit_mask(hour))).alias("hours_on_time"),
        )
    )
    per_bucket = per_payload.groupBy(*bucket_keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("records").alias("records"),
        bit_count(bit_or("hours")).alias("hours"),
        bit_count(bit_or("hours_on_time")).alias("hours_on_time"),
    )
    valid_count = F.sum(when(col("hour_word").isNotNull(), col("records")).otherwise(0))
    return (
        per_bucket.fillna(0, ["hours", "hours_on_time"])
        .groupBy("zone")
        .agg(
            F.sum("rows").alias("delivered"),
            (F.sum("rows") - F.sum("records")).alias("repeats"),
            (F.sum("records") - valid_count).alias("invalid"),
            (valid_count - F.sum("hours")).alias("superseded"),
            F.sum("hours").alias("current_hours"),
            (F.sum("hours") - F.sum("hours_on_time")).alias("late_hours"),
        )
    )


def estimate_coverage(raw: DataFrame) -> DataFrame:
    """Count rows and estimate distinct zones and zone-hours for each UTC date of receipt.

    A theta sketch depends only on the set of values, so duplicates and row order have no effect.
    """

    def estimate_distinct(value: Column) -> Column:
        return theta_sketch_estimate(theta_sketch_agg(value, SKETCH_BITS))

    zone_hour_hash = when(col("time_start").isNotNull(), xxhash64("zone", "time_start"))
    return raw.groupBy(utc_date("received_at").alias("received_date")).agg(
        count("*").alias("delivered"),
        estimate_distinct(xxhash64("zone")).alias("zones_estimate"),
        estimate_distinct(zone_hour_hash).alias("hours_estimate"),
    )


def _select_valid_quotes(raw: DataFrame) -> DataFrame:
    return valid_records(raw).select(*PRICE_KEY, *_ARRIVAL_ORDER, "seq", "nok_per_kwh")


def _is_new_version() -> Column:
    return ~col("nok_per_kwh").eqNullSafe(col("previous"))


def _build_versions_by_hour(raw: DataFrame) -> DataFrame:
    """Build price versions in a single shuffle, processing each hour's records in one task."""
    arrival_window = Window.partitionBy(*PRICE_KEY).orderBy(*_ARRIVAL_ORDER)
    return (
        deduplicate_within_payload(_select_valid_quotes(raw).repartition(*PRICE_KEY))
        .withColumn("previous", lag("nok_per_kwh").over(arrival_window))
        .where(_is_new_version())
        .withColumns(
            {
                "version_no": row_number().over(arrival_window),
                "known_to": lead("received_at").over(arrival_window),
            }
        )
    )


def _build_versions_by_range(raw: DataFrame) -> DataFrame:
    """Build the same versions for hot keys, where one hour's records may not fit in one task."""
    quotes = deduplicate_within_payload(_select_valid_quotes(raw))
    lagged = with_previous_value(
        quotes, PRICE_KEY, _ARRIVAL_ORDER, epoch_hour("received_at"), "nok_per_kwh"
    )
    versions = with_running_total(
        lagged.where(_is_new_version()), PRICE_KEY, _ARRIVAL_ORDER, lit(1)
    )
    next_versions = versions.select(
        *PRICE_KEY,
        (col("before") - 1).alias("before"),
        col("received_at").alias("known_to")
    )
    numbered = versions.withColumn("version_no", (col("before") + 1).cast("int"))
    return numbered.join(next_versions, [*PRICE_KEY, "before"], "left")


def build_revision_history(raw: DataFrame) -> DataFrame:
    """Return one row per version of each hour's NOK price with its validity period (SCD Type 2)."""
    # An hour's timestamp text has at most three different dates, so row counts per date bound
    # the row count per hour.
    non_hot_rows, hot_rows = split_hot_keys(raw, "zone", substring("time_start", 1, 10))
    versions = _build_versions_by_hour(non_hot_rows)
    if hot_rows is not None:
        versions = versions.unionByName(
            _build_versions_by_range(hot_rows), allowMissingColumns=True
        )
    known_from = col("received_at").alias("known_from")
    return versions.select(
        *PRICE_KEY, "version_no", "nok_per_kwh", "payload_id", known_from, "known_to"
    )


def backtest_as_known(
    raw: DataFrame, season_lag: int = WEEK_HOURS, lead_hours: int = DAY_HOURS
) -> DataFrame:
    """Compute baseline errors per zone using prices known ``lead_hours`` before each hour.

    Each hour is the forecast for exactly one later hour, so its cutoff is known in advance. One
    aggregation therefore finds both its current and its point-in-time price, with no as-of join.
    """
    recency = struct(*recency_ranking(raw.columns))
    is_known_by_cutoff = col("received_at") <= add_hours(
        "time_start", season_lag - lead_hours
    )
    hourly_prices = (
        valid_records(raw)
        .groupBy(*PRICE_KEY)
        .agg(
            max_by("nok_per_kwh", recency).alias("y"),
            max_by("nok_per_kwh", when(is_known_by_cutoff, recency)).alias("as_known"),
        )
    )
    predictions = with_lane_columns(hourly_prices, season_lag).withColumns(
        {
            "yhat": earlier("as_known", season_lag, season_lag),
            "in_hindsight": earlier("y", season_lag, season_lag),
        }
    )
    error = col("y") - col("yhat")
    return (
        predictions.where(col("yhat").isNotNull())
        .groupBy("zone")
        .agg(
            count("*").alias("scored"),
            mean_absolute_error(error).alias("mae"),
            root_mean_square_error(error).alias("rmse"),
            count_if(col("yhat") != col("in_hindsight")).alias("revised"),
        )
    )
