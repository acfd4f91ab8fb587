"""Silver layer: validate and deduplicate raw records, and report why records are rejected."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    concat,
    count,
    lit,
    min_by,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import TimestampNTZType, TimestampType

from wattlake.errors import require_columns
from wattlake.functions.numbers import bitmap_bit_mask, nan_to_null, bitmap_word_index
from wattlake.functions.times import epoch_hour, parse_instant, phase
from wattlake.operators.ordering import keep_top_per_key
from wattlake.operators.skew import join_lookup, with_group_totals
from wattlake.operators.stages import evaluated_once
from wattlake.schemas import NUMBER_COLUMNS, PRICE_KEY
from wattlake.session import stored

TIME_COLUMNS = ["time_start", "time_end"]


def _to_timestamp(raw: DataFrame, name: str) -> Column:
    """Convert a column to a timestamp. Strings are parsed; values without a time zone are UTC."""
    data_type = raw.select(name).schema[0].dataType
    if isinstance(data_type, TimestampType):
        return col(name)
    if isinstance(data_type, TimestampNTZType):
        return concat(col(name).cast("string"), lit("Z")).cast("timestamp")
    return parse_instant(col(name).cast("string"))


def cast_raw_records(raw: DataFrame) -> DataFrame:
    """Cast the time and numeric columns, replacing unparseable values and NaN with null.

    Numeric column names may use the price service's casing; they are returned in lowercase.
    """
    require_columns(raw, [*NUMBER_COLUMNS, *TIME_COLUMNS])
    numeric_columns = {
        name: nan_to_null(col(name).try_cast("double")) for name in NUMBER_COLUMNS
    }
    timestamp_columns = {name: _to_timestamp(raw, name) for name in TIME_COLUMNS}
    return evaluated_once(raw, **timestamp_columns).withColumns(numeric_columns)


def has_prices(get_field: Callable[[str], Column] = col) -> Column:
    """Return whether a typed record has both NOK and EUR prices."""
    return get_field("nok_per_kwh").isNotNull() & get_field("eur_per_kwh").isNotNull()


def is_valid(get_field: Callable[[str], Column] = col) -> Column:
    """Return whether a typed record has both prices and starts before it ends. Rate is optional."""
    return has_prices(get_field) & coalesce(
        get_field("time_start") < get_field("time_end"), lit(False)
    )


def valid_records(raw: DataFrame) -> DataFrame:
    """Cast raw records and return the valid ones, including duplicates."""
    return cast_raw_records(raw).where(is_valid())


def deduplicate_within_payload(records: DataFrame) -> DataFrame:
    """Keep the record with the lowest ``seq`` per payload, zone and start. Output is unsorted."""
    return keep_top_per_key(records, ["payload_id", *PRICE_KEY], [bitwise_not("seq")])


def _tiebreak_columns(raw: DataFrame, order: Sequence[str] | None) -> list[str]:
    """Return ``order`` (default ``seq``), then the value columns to break ties deterministically."""
    if order is None:
        order = ["seq"] if "seq" in raw.columns else []
    require_columns(raw, order)
    return [*order, *NUMBER_COLUMNS, "time_end"]


def clean_prices(raw: DataFrame, order: Sequence[str] | None = None) -> DataFrame:
    """Return valid records in UTC, deduplicated and sorted by payload, start time and zone.

    Among duplicates, the first in ``order`` is kept. Rows have no inherent order, so pass ``order``
    if there is no ``seq`` column. Invalid records are dropped first, so they never displace a valid
    record for the same hour. Input without ``payload_id`` is treated as one payload, and without
    ``zone`` as one zone. A single range shuffle both co-locates duplicates and sorts the result.
    """
    keys = [
        name for name in ("payload_id", "time_start", "zone") if name in raw.columns
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*_tiebreak_columns(raw, order))
    )
    ranked = (
        valid_records(raw).repartitionByRange(*keys).withColumn("_place", row_number)
    )
    return ranked.where("_place = 1").drop("_place").orderBy(*keys)


def first_prices(raw: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return the first valid record in ``order`` per zone and start across payloads, sorted by time.

    An hour may have any number of duplicates, so they are partially aggregated before the shuffle.
    """
    keys = [name for name in ("time_start", "zone") if name in raw.columns]
    records = valid_records(raw)
    sort_key = struct(*_tiebreak_columns(raw, order))
    first_record = min_by(struct(*records.drop(*keys).columns), sort_key).alias("first")
    return (
        records.groupBy(*keys).agg(first_record).select(*keys, "first.*").orderBy(*keys)
    )


def recency_ranking(columns: Collection[str]) -> list[Column]:
    """Return ranking expressions that prefer the latest payload, then its first record."""
    ranking = {
        "received_at": col("received_at"),
        "payload_id": col("payload_id"),
        "file_name": col("file_name"),
        "seq": bitwise_not("seq"),
    }
    return [expr for name, expr in ranking.items() if name in columns]


def get_latest_prices(records: DataFrame) -> DataFrame:
    """Return the latest of the given valid records for each zone and start time."""
    return keep_top_per_key(records, PRICE_KEY, recency_ranking(records.columns))


def _find_payloads_with_duplicates(raw: DataFrame) -> DataFrame:
    """Find payloads whose valid rows have duplicate keys, without shuffling individual records."""
    hour = epoch_hour("time_start")
    return (
        valid_records(raw)
        .groupBy("payload_id", "zone", phase("time_start", 1), bitmap_word_index(hour))
        .agg(
            (count("*") > bit_count(bit_or(bitmap_bit_mask(hour)))).alias("has_repeats")
        )
        .where("has_repeats")
        .select("payload_id", "has_repeats")
        .distinct()
    )


def find_rejected_records(raw: DataFrame) -> DataFrame:
    """Return the distinct raw records that cleaning drops, unchanged, each with its ``reason``.

    Only invalid records and payloads with duplicates are shuffled. An hour's first record is found
    by aggregation, so a payload may contain any number of duplicates.
    """
    records = cast_raw_records(raw.withColumn("sent", struct(*raw.columns)))
    unparseable_start, unparseable_end = (
        col("sent")[name].isNotNull() & col(name).isNull() for name in TIME_COLUMNS
    )
    rejection_reason = (
        when(unparseable_start | unparseable_end, "bad_time")
        .when(~has_prices(), "no_price")
        .when(~is_valid(), "bad_interval")
    )
    # Identical rows differ only by input partition, so include the partition id in the salt.
    salt = struct("seq", spark_partition_id())
    candidates = stored(
        join_lookup(
            records, _find_payloads_with_duplicates(raw), ["payload_id"], salt, "left"
        )
        .where(col("has_repeats") | ~is_valid())
        .select(
            "sent", "payload_id", *PRICE_KEY, "seq", rejection_reason.alias("fault")
        )
        .distinct()
    )
    valid = candidates.where("fault IS NULL")
    dedup_keys = ["payload_id", *PRICE_KEY]
    first_seq = F.min("seq").alias("first_seq")
    duplicates = with_group_totals(
        valid, dedup_keys, "seq", first_seq, having=col("count") > 1
    )
    invalid = candidates.where("fault IS NOT NULL").select(
        "sent.*", col("fault").alias("reason")
    )
    return invalid.union(
        duplicates.where("seq > first_seq").select("sent.*", lit("duplicate"))
    )
