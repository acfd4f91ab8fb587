"""Exact (rank-based) and approximate (sketch-based) quantiles for groups of any size."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    count,
    floor,
    inline,
    least,
    lit,
    log1p,
    percentile_approx,
    signum,
    when,
)

from wattlake.operators.ordering import with_preceding_total
from wattlake.operators.skew import join_materialized_lookup
from wattlake.session import ensure_checkpointed

# Buckets are logarithmic (about 3 percent wide), and linear for magnitudes below BUCKET_SCALE.
BUCKETS_PER_LOG_UNIT = 32
BUCKET_SCALE = 1e-3
# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_500


def bucketize(value: Column) -> Column:
    """Return an order-preserving bucket index. All doubles map to fewer than 50,000 buckets."""
    limit = lit(1e300)
    magnitude = log1p(least(F.abs(value), limit) / BUCKET_SCALE)
    return floor(signum(value) * magnitude * BUCKETS_PER_LOG_UNIT)


def build_ranked_buckets(
    df: DataFrame, keys: Sequence[str], value_column: str, *aggregates: Column
) -> DataFrame:
    """Compute ``count``, ``low``, ``high`` and any extra aggregates per key and bucket (``band``).

    ``before`` is the number of values in the key's lower buckets, and ``value_count`` is the key's
    total. A key's nulls form a separate bucket with a count of 0.
    """
    stats = (
        count(value_column).alias("count"),
        F.min(value_column).alias("low"),
        F.max(value_column).alias("high"),
    )
    running_window = Window.partitionBy(*keys).orderBy("band")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    buckets = df.groupBy(*keys, bucketize(col(value_column)).alias("band")).agg(
        *stats, *aggregates
    )
    return buckets.withColumns(
        {
            "before": F.sum("count").over(running_window) - col("count"),
            "value_count": F.sum("count").over(full_window),
        }
    )


def _quantile_position(probability: float) -> Column:
    return (col("value_count") - 1) * probability


def _contains_rank(rank: Column) -> Column:
    return (col("before") <= rank) & (rank < col("before") + col("count"))


def contains_quantile(probabilities: Iterable[float]) -> Column:
    """Check whether a ranked bucket contains a value needed to interpolate any given quantile."""
    positions = map(_quantile_position, probabilities)
    return reduce(
        or_,
        (_contains_rank(floor(pos)) | _contains_rank(ceil(pos)) for pos in positions),
    )


def rank_bucket_values(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    bands: DataFrame,
    bucket_filter: Column,
    salt_column: str = "time_start",
) -> DataFrame:
    """Rank each distinct value in the materialized buckets that match ``bucket_filter``.

    Ranks use the same columns as ``build_ranked_buckets``. Skewed buckets are split across tasks
    for both the join and the sort.
    """
    bucket_keys = [*keys, "band"]
    selected_buckets = bands.where(bucket_filter)
    values = df.where(col(value_column).isNotNull()).select(
        *keys,
        salt_column,
        col(value_column).alias("value"),
        bucketize(col(value_column)).alias("band"),
    )
    offsets = selected_buckets.select(
        *bucket_keys, "value_count", col("before").alias("band_start")
    )
    value_counts = (
        join_materialized_lookup(
            values, offsets, bucket_keys, salt_column, counts=bands
        )
        .groupBy(*offsets.columns, "value")
        .count()
    )
    ranked = with_preceding_total(
        value_counts, bucket_keys, ["value"], col("count"), selected_buckets
    )
    return ranked.withColumn("before", col("band_start") + col("before")).drop(
        "band_start"
    )


def interpolate_quantiles(
    ranked_values: DataFrame, keys: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``value_count`` and the named quantiles per key, interpolated from ranked values."""

    def interpolate(position: Column) -> Column:
        lower = F.max(when(_contains_rank(floor(position)), col("value")))
        upper = F.max(when(_contains_rank(ceil(position)), col("value")))
        interpolated = lower + (upper - lower) * (position - floor(position))
        return when(lower == upper, lower).otherwise(interpolated)

    quantiles = [
        interpolate(_quantile_position(p)).alias(name)
        for name, p in probabilities.items()
    ]
    return ranked_values.groupBy(*keys, "value_count").agg(*quantiles)


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    probabilities: Mapping[str, float],
    salt_column: str = "time_start",
    bands: DataFrame | None = None,
) -> DataFrame:
    """Compute ``value_count`` and the named, linearly interpolated quantiles per key.

    Keys with only null values are omitted.

    Spark's ``percentile`` collects all values of a key in one task's memory. To avoid that, a first
    pass counts values per bucket to find the few buckets that contain the target ranks. A second
    pass sorts only the distinct values in those buckets. Pass ``bands`` to reuse a materialized
    result of ``build_ranked_buckets``.
    """
    if bands is None:
        bands = ensure_checkpointed(build_ranked_buckets(df, keys, value_column))
    bucket_filter = contains_quantile(probabilities.values())
    ranked_values = rank_bucket_values(
        df, keys, value_column, bands, bucket_filter, salt_column
    )
    return interpolate_quantiles(ranked_values, keys, probabilities)


def compute_approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Sequence[int],
    count_column: str,
) -> DataFrame:
    """Return the exact value count and estimated quantile per key and ``pct``, excluding nulls.

    Each task summarises its rows in a mergeable sketch, so only sketches are shuffled.
    """
    estimates = percentile_approx(
        value_column, [pct / 100 for pct in percentiles], SKETCH_ACCURACY
    )
    return (
        df.where(col(value_column).isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias(count_column), estimates.alias("estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select(*keys, count_column, inline(arrays_zip("pct", "estimate")))
        .select(*keys, "pct", count_column, "estimate")
    )
