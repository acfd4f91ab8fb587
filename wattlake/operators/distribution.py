"""Price distribution statistics per zone: quartiles, box plots and sigma-clipped means."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    avg,
    col,
    lit,
    size,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from wattlake.functions.numbers import EPSILON, sample_std
from wattlake.functions.times import utc_month
from wattlake.operators.anomalies import Z_SCORE_THRESHOLD
from wattlake.operators.grid import priced_hours
from wattlake.operators.quantiles import (
    compute_approx_quantiles,
    compute_exact_quantiles,
    contains_quantile,
    interpolate_quantiles,
    build_ranked_buckets,
    rank_bucket_values,
)
from wattlake.operators.skew import join_lookup, join_materialized_lookup
from wattlake.session import ensure_checkpointed, checkpoint_with_sums

QUARTILES = {"q1": 0.25, "median_nok": 0.5, "q3": 0.75}
# Tukey's fences lie this many interquartile ranges outside the box.
IQR_MULTIPLIER = 1.5
MAX_CLIP_ITERATIONS = 10
# Relative tolerance on the clipping threshold, so rounding error never causes a price to be clipped.
CLIP_MARGIN = 1e-12


def describe(prices: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of NOK prices per zone.

    The moments are merged from those of the buckets used to locate the quartiles, saving a scan.
    """
    price = col("nok_per_kwh")
    count = col("count")
    bucket_aggs = F.sum(price).alias("total"), var_pop(price).alias("variance")
    ranked = build_ranked_buckets(prices, ["zone"], "nok_per_kwh", *bucket_aggs)
    zone_window = Window.partitionBy("zone")
    zone_mean = try_divide(
        F.sum("total").over(zone_window), F.sum(count).over(zone_window)
    )
    sum_of_squares = count * (
        col("variance") + (try_divide("total", count) - zone_mean) ** 2
    )
    # Checkpointing loses the partitioning by zone, so apply the window first.
    buckets = ensure_checkpointed(
        ranked.withColumn("squares", sum_of_squares).drop("variance")
    )
    raw_std = sqrt(try_divide(F.sum("squares"), F.sum(count) - 1))
    std = when(F.min("low") < F.max("high"), raw_std).when(F.sum(count) > 1, 0.0)
    moments = buckets.groupBy("zone").agg(
        F.sum(count).alias("price_count"),
        try_divide(F.sum("total"), F.sum(count)).alias("mean_nok"),
        std.alias("std_nok"),
        F.min("low").alias("min_nok"),
        F.max("high").alias("max_nok"),
    )
    probabilities = {"p25": 0.25, "median_nok": 0.5, "p75": 0.75}
    quartiles = compute_exact_quantiles(
        prices, ["zone"], "nok_per_kwh", probabilities, bands=buckets
    )
    return moments.join(quartiles, "zone", "left").select(
        "zone",
        "price_count",
        "mean_nok",
        "std_nok",
        "min_nok",
        *probabilities,
        "max_nok",
    )


def compute_monthly_quantiles(
    prices: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Compute approximate quantiles of NOK prices by UTC month, across all zones."""
    prices_with_month = prices.withColumn("month_start", utc_month("time_start"))
    return compute_approx_quantiles(
        prices_with_month, ["month_start"], "nok_per_kwh", percentiles, "price_count"
    )


def _outlier_side(price_column: str, q1: str = "q1", q3: str = "q3") -> Column:
    """Return ``low`` or ``high`` for a price outside Tukey's fences, otherwise null."""
    fence_offset = IQR_MULTIPLIER * (col(q3) - col(q1))
    below = col(q1) - fence_offset - col(price_column)
    above = col(price_column) - (col(q3) + fence_offset)
    return when(below > EPSILON, "low").when(above > EPSILON, "high")


def _flag_buckets_needing_detail(buckets: DataFrame) -> DataFrame:
    """Add ``needs_detail``: whether a bucket contains a quartile or may straddle a fence.

    The bounds of the quartile buckets give the widest and narrowest possible interquartile range.
    """
    zone_window = Window.partitionBy("zone")
    bounds = {
        f"{name}_{end}": agg_func(
            when(contains_quantile([QUARTILES[name]]), col(end))
        ).over(zone_window)
        for name in ("q1", "q3")
        for end, agg_func in (("low", F.min), ("high", F.max))
    }
    quartile_pairs = ("q1_low", "q3_high"), ("q1_high", "q3_low")
    sides = array_distinct(
        array(
            [
                _outlier_side(end, *pair)
                for end in ("low", "high")
                for pair in quartile_pairs
            ]
        )
    )
    needs_detail = contains_quantile(QUARTILES.values()) | (size(sides) > 1)
    return (
        buckets.withColumns(bounds)
        .withColumn("needs_detail", needs_detail)
        .drop(*bounds)
    )


def box_summary(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count for each known zone with prices.

    Prices are scanned twice: to count them per bucket, and to resolve the buckets at the quartiles
    and fences into individual values. Every other bucket lies entirely on one side of a fence.
    """
    buckets = ensure_checkpointed(
        _flag_buckets_needing_detail(
            build_ranked_buckets(prices, ["zone"], "nok_per_kwh")
        )
    )
    needs_detail = col("needs_detail")
    values = ensure_checkpointed(
        rank_bucket_values(prices, ["zone"], "nok_per_kwh", buckets, needs_detail)
    )
    coarse_buckets = buckets.where(~needs_detail).select("zone", "low", "high", "count")
    ranges = coarse_buckets.union(values.select("zone", "value", "value", "count"))
    quartiles = interpolate_quantiles(values, ["zone"], QUARTILES).drop("value_count")
    is_inlier = _outlier_side("low").isNull()
    summaries = (
        join_lookup(ranges, quartiles, ["zone"], "low")
        .groupBy(*quartiles.columns)
        .agg(
            F.min(when(is_inlier, col("low"))).alias("whisker_low"),
            F.max(when(is_inlier, col("high"))).alias("whisker_high"),
            F.sum(when(is_inlier, 0).otherwise(col("count"))).alias("outliers"),
        )
    )
    return zones.select("zone", "zone_label").join(summaries, "zone")


def box_outliers(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Return the prices outside Tukey's fences in each known zone, labelled low or high."""
    quartiles = ensure_checkpointed(
        compute_exact_quantiles(prices, ["zone"], "nok_per_kwh", QUARTILES)
    )
    known_zone_quartiles = ensure_checkpointed(
        quartiles.join(zones, "zone", "left_semi")
    )
    counts = quartiles.withColumnRenamed("value_count", "count")
    non_null_prices = prices.where(col("nok_per_kwh").isNotNull())
    return (
        join_materialized_lookup(
            non_null_prices, known_zone_quartiles, ["zone"], "time_start", counts=counts
        )
        .select(
            "zone",
            "time_start",
            "nok_per_kwh",
            _outlier_side("nok_per_kwh").alias("side"),
        )
        .where(col("side").isNotNull())
    )


def sigma_clip(
    prices: DataFrame, max_iterations: int = MAX_CLIP_ITERATIONS
) -> DataFrame:
    """Compute each zone's mean and stddev after iteratively removing three-sigma outliers.

    ``rounds`` counts the iterations that removed prices, up to ``max_iterations``. A zone's
    remaining prices always form a contiguous value range, so each iteration is one aggregation
    over the zones whose minimum or maximum is still an outlier.
    """

    def build_aggs(iteration: int) -> list[Column]:
        return [
            F.count("*").alias("kept"),
            lit(iteration).alias("rounds"),
            avg("y").alias("mean_nok"),
            sample_std("y").alias("std_nok"),
            F.min("y").alias("low"),
            F.max("y").alias("high"),
        ]

    def is_outlier(price_column: str) -> Column:
        margin = CLIP_MARGIN * (F.abs(price_column) + F.abs("mean_nok"))
        exceeds_threshold = (
            F.abs(col(price_column) - col("mean_nok"))
            > Z_SCORE_THRESHOLD * col("std_nok") + margin
        )
        return (col("low") < col("high")) & exceeds_threshold

    prices = priced_hours(prices)
    has_outliers = is_outlier("low") | is_outlier("high")
    unclipped = prices.groupBy("zone").agg(
        F.count("*").alias("price_count"), *build_aggs(0)
    )
    zone_stats, unconverged_count = checkpoint_with_sums(unclipped, has_outliers)
    for iteration in range(1, max_iterations + 1):
        if not unconverged_count:
            break
        clipped = (
            join_lookup(prices, zone_stats.where(has_outliers), ["zone"], "time_start")
            .where(col("y").between(col("low"), col("high")) & ~is_outlier("y"))
            .groupBy("zone", "price_count")
            .agg(*build_aggs(iteration))
        )
        updated = (
            zone_stats.where(~has_outliers).unionByName(clipped).repartition("zone")
        )
        zone_stats, unconverged_count = checkpoint_with_sums(updated, has_outliers)
    return zone_stats.drop("low", "high")
