"""Data quality checks on the stored table: gaps, completeness, anomalies and reconciliation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    transform,
    when,
)

from wattlake.functions.numbers import bitmap_bit_mask, bitmap_word_index
from wattlake.functions.times import (
    delivery_date,
    delivery_day_hours,
    epoch_hour,
    hours_between,
    phase,
    add_hours,
)
from wattlake.operators.blocks import assign_blocks
from wattlake.operators.date_ranges import explode_date_ranges
from wattlake.operators.ordering import with_previous_value
from wattlake.operators.skew import join_lookup
from wattlake.schemas import PRICE_KEY
from wattlake.session import ensure_checkpointed

# Maximum allowed difference, in NOK per kWh, between the NOK price and EUR price * exchange rate.
RATE_TOLERANCE = 0.001


def coverage_gaps(prices: DataFrame) -> DataFrame:
    """Return one row per range of consecutive hours missing from a zone's hourly grid.

    Stored hours are first aggregated into 64-bit bitmaps, so raw price rows are never shuffled.
    """
    hour_index = epoch_hour("time_start")
    bitmap_keys = [
        phase("time_start", 1).alias("offset"),
        bitmap_word_index(hour_index).alias("word"),
    ]
    bitmaps = ensure_checkpointed(
        prices.groupBy("zone", *bitmap_keys).agg(
            bit_or(bitmap_bit_mask(hour_index)).alias("stored"),
            F.min("time_start").alias("first"),
            F.max("time_start").alias("last"),
        )
    )
    first_start = F.min("first")
    last_start = F.max("last")
    grids = bitmaps.groupBy("zone").agg(
        phase(first_start, 1).alias("offset"),
        add_hours(first_start, hours_between(first_start, last_start) + 1).alias(
            "grid_end"
        ),
    )
    on_grid = join_lookup(bitmaps, grids, ["zone", "offset"], "word")
    # In descending order, "previous" is the first stored hour of the next bitmap in time.
    with_gaps = (
        with_previous_value(
            on_grid, ["zone"], [desc("word")], bitmap_word_index("word"), "first"
        )
        .withColumn("resumes", coalesce("previous", "grid_end"))
        .where(bit_count("stored") < hours_between("first", "resumes"))
    )

    def is_stored(hour: Column) -> Column:
        return col("stored").bitwiseAND(bitmap_bit_mask(epoch_hour(hour))) != 0

    def build_gap_after(hour: Column, index: Column) -> Column:
        next_hour = coalesce(get("hours", index + 1), "resumes")
        return struct(add_hours(hour, 1).alias("gap_start"), next_hour.alias("gap_end"))

    hour_offsets = sequence(lit(0), hours_between("first", "last"))
    stored_hours = F.filter(
        transform(hour_offsets, lambda n: add_hours("first", n)), is_stored
    )
    return (
        with_gaps.withColumn("hours", stored_hours)
        .select("zone", inline(transform("hours", build_gap_after)))
        .withColumn("hour_count", hours_between("gap_start", "gap_end"))
        .where(col("hour_count") > 0)
    )


def check_delivery_day_completeness(prices: DataFrame) -> DataFrame:
    """Compare expected and priced hours for every delivery day in each zone's date range."""
    priced_hour_mask = when(
        col("nok_per_kwh").isNotNull(), bitmap_bit_mask(epoch_hour("time_start"))
    )
    daily_coverage = ensure_checkpointed(
        prices.groupBy("zone", delivery_date("time_start").alias("delivery_date")).agg(
            bit_count(bit_or(priced_hour_mask)).alias("priced_hours")
        )
    )
    date_ranges = daily_coverage.groupBy("zone").agg(
        F.min("delivery_date").alias("first_day"),
        F.max("delivery_date").alias("last_day"),
    )
    status = (
        when(col("priced_hours") == col("expected_hours"), "complete")
        .when(col("priced_hours") == 0, "missing")
        .otherwise("partial")
    )
    return (
        explode_date_ranges(date_ranges, "zone", "delivery_date")
        .join(daily_coverage, ["zone", "delivery_date"], "left")
        .select(
            "zone",
            "delivery_date",
            delivery_day_hours("delivery_date").alias("expected_hours"),
            coalesce("priced_hours", lit(0)).alias("priced_hours"),
        )
        .withColumn("status", status)
    )


def _count_overlaps(prices: DataFrame) -> DataFrame:
    """Count the rows per zone that end after the next row starts, within and across blocks."""
    blocks, _ = assign_blocks(prices.select(*PRICE_KEY, "time_end"))
    block_window = Window.partitionBy("zone", "block").orderBy("time_start")
    next_block_start = lead("first_start").over(
        Window.partitionBy("zone").orderBy("block")
    )
    return (
        blocks.withColumn("next_start", lead("time_start").over(block_window))
        .groupBy("zone", "block")
        .agg(
            count_if(col("time_end") > col("next_start")).alias("within"),
            F.min("time_start").alias("first_start"),
            max_by("time_end", "time_start").alias("last_end"),
        )
        .withColumn("across", col("last_end") > next_block_start)
        .groupBy("zone")
        .agg((F.sum("within") + count_if("across")).alias("overlapping"))
    )


def compute_quality_metrics(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Count the rows per stored zone that distort statistics or are excluded from backtests."""
    failure_conditions = {
        "no_price": col("nok_per_kwh").isNull() | col("eur_per_kwh").isNull(),
        "no_rate": col("exr").isNull(),
        "not_hourly": col("time_end") != add_hours("time_start", 1),
    }
    offset_counts = prices.groupBy("zone", phase("time_start", 1)).agg(
        count("*").alias("rows"),
        F.min("time_start").alias("first_start"),
        *(count_if(cond).alias(name) for name, cond in failure_conditions.items()),
    )
    zone_counts = offset_counts.groupBy("zone").agg(
        F.sum("rows").alias("row_count"),
        (F.sum("rows") - min_by("rows", "first_start")).alias("off_grid"),
        *(F.sum(name).alias(name) for name in failure_conditions),
    )
    metric_columns = [
        "row_count",
        "no_price",
        "no_rate",
        "off_grid",
        "not_hourly",
        "overlapping",
    ]
    return (
        zone_counts.join(_count_overlaps(prices), "zone")
        .join(zones.select("zone", lit(True).alias("is_known")), "zone", "left")
        .fillna(False, ["is_known"])
        .select("zone", "is_known", *metric_columns)
    )


def find_exchange_rate_mismatches(
    prices: DataFrame, tolerance: float = RATE_TOLERANCE
) -> DataFrame:
    """Return rows whose NOK price and converted EUR price differ by more than ``tolerance``."""
    expected_nok = (col("eur_per_kwh") * col("exr")).alias("expected_nok")
    with_expected = prices.select(*PRICE_KEY, "nok_per_kwh", expected_nok)
    return with_expected.where(
        F.abs(col("nok_per_kwh") - col("expected_nok")) > tolerance
    )


def find_unreconciled_prices(bronze_prices: DataFrame, prices: DataFrame) -> DataFrame:
    """Return current bronze prices that are missing from the stored table or differ in NOK."""
    stored_prices = prices.select(
        *PRICE_KEY,
        lit("differs").alias("status"),
        col("nok_per_kwh").alias("stored_nok"),
    )
    return (
        bronze_prices.select(
            *PRICE_KEY, "file_name", col("nok_per_kwh").alias("bronze_nok")
        )
        .join(stored_prices, PRICE_KEY, "left")
        .where(~col("bronze_nok").eqNullSafe(col("stored_nok")))
        .fillna("missing", ["status"])
        .select(*PRICE_KEY, "status", "file_name", "bronze_nok", "stored_nok")
    )
