"""Validate typed batches of new and corrected prices, and compute the changes they would apply."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    count,
    count_if,
    floor,
    struct,
    when,
)

from wattlake.errors import require_columns
from wattlake.operators.cleaning import cast_raw_records
from wattlake.operators.ordering import keep_top_per_key, with_previous_value
from wattlake.operators.skew import join_lookup
from wattlake.schemas import BATCH_COLUMNS, NUMBER_COLUMNS, PRICE_KEY

APPLIED = "applied"
# Writes to the same key are compared in blocks of this many batch ids.
BATCHES_PER_TASK = 4_096


def normalize_batches(batches: DataFrame) -> DataFrame:
    """Select and cast the upsert columns, replacing NaN with null. Raise if a column is missing."""
    columns = ["batch_id", *BATCH_COLUMNS]
    require_columns(batches, columns)
    return cast_raw_records(batches.select(columns))


def validate_batches(batches: DataFrame) -> DataFrame:
    """Return each batch's ``row_count`` and ``verdict``: applied, null_key or duplicate_key."""
    has_null = (
        col("zone").isNull() | col("time_start").isNull() | col("time_end").isNull()
    )
    verdict = (
        when(bool_or("has_null"), "null_key")
        .when(F.max("copies") > 1, "duplicate_key")
        .otherwise(APPLIED)
    )
    return (
        batches.groupBy("batch_id", *PRICE_KEY)
        .agg(count("*").alias("copies"), bool_or(has_null).alias("has_null"))
        .groupBy("batch_id")
        .agg(verdict.alias("verdict"), F.sum("copies").alias("row_count"))
    )


def filter_applied_rows(batches: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the rows of the batches that were not rejected."""
    rejected_ids = validation_results.where(col("verdict") != APPLIED).select(
        "batch_id"
    )
    return join_lookup(
        batches, rejected_ids, ["batch_id"], struct(*PRICE_KEY), "left_anti"
    )


def compute_net_changes(batches: DataFrame, validation_results: DataFrame) -> DataFrame:
    """Return the row from the latest applied batch for each key, as if applied in order."""
    applied = filter_applied_rows(batches, validation_results)
    return keep_top_per_key(applied, PRICE_KEY, [col("batch_id")]).drop("batch_id")


def build_change_report(prices: DataFrame, batches: DataFrame) -> DataFrame:
    """Count the rows each batch would insert, update or rewrite unchanged when applied in order.

    Instead of applying the batches sequentially, each row is compared with the previous write to
    its key. The stored row counts as the first write.
    """
    batches = normalize_batches(batches)
    validation_results = validate_batches(batches)
    matched_prices = prices.join(
        batches.select(PRICE_KEY).distinct(), PRICE_KEY, "left_semi"
    )
    writes = filter_applied_rows(batches, validation_results).unionByName(
        matched_prices, allowMissingColumns=True
    )
    state = struct("time_end", *NUMBER_COLUMNS).alias("state")
    writes_with_previous = with_previous_value(
        writes.select("batch_id", *PRICE_KEY, state),
        PRICE_KEY,
        order=[asc_nulls_first("batch_id")],
        block=floor(col("batch_id") / BATCHES_PER_TASK),
        value="state",
    )
    change_counts = writes_with_previous.groupBy("batch_id").agg(
        count_if(col("previous").isNull()).alias("inserted"),
        count_if(col("previous") != col("state")).alias("changed"),
        count_if(col("previous") == col("state")).alias("unchanged"),
    )
    return validation_results.join(change_counts, "batch_id", "left").fillna(0)
