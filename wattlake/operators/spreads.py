"""Price spreads between zones and detection of price-coupled zone groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bit_count,
    bit_or,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    desc,
    inline,
    lit,
    stddev_pop,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wattlake.functions.numbers import (
    bitmap_bit_mask,
    snap_to_zero,
    has_variation,
    bitmap_word_index,
)
from wattlake.functions.times import epoch_hour, phase, utc_month
from wattlake.operators.components import find_component_roots
from wattlake.operators.grid import build_day_vectors, priced_hours
from wattlake.operators.profiles import daily_means
from wattlake.operators.skew import join_lookup, join_on_demand, join_salted
from wattlake.session import ensure_checkpointed

# Zones are coupled in a month if they share at least this many hours and 2/3 have equal prices.
MIN_SHARED_HOURS = 24
# Two nearly complete zones share at least 2 * NEARLY_COMPLETE_HOURS - MONTH_HOURS clock hours.
MONTH_HOURS, NEARLY_COMPLETE_HOURS = 744, 560

_ZONE_MONTH = ["month_start", "zone"]
_PAIR = ["month_start", "a", "b"]
_COMPANY = ["month_start", "leader", "signature"]


def daily_spread(
    prices: DataFrame, zones: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the spread between the highest and lowest daily mean of the given zones, per date.

    ``group_by`` names columns of ``zones``, such as the area, to compute a spread for each group.
    """
    low = F.min("avg_nok_per_kwh")
    high = F.max("avg_nok_per_kwh")
    return (
        join_lookup(
            daily_means(prices), zones.select("zone", *group_by), ["zone"], "price_date"
        )
        .groupBy(*group_by, "price_date")
        .agg(
            count("avg_nok_per_kwh").alias("zone_count"),
            low.alias("low_avg"),
            high.alias("high_avg"),
            snap_to_zero(high - low).alias("spread"),
        )
    )


def area_spread(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the daily spread within each market area that has multiple zones."""
    multi_zone_areas = (
        zones.groupBy("area").count().where(col("count") > 1).select("area")
    )
    return daily_spread(prices, zones, ["area"]).join(multi_zone_areas, "area")


def compute_pair_spreads(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute spread and correlation per zone pair in an area, over hours where both have a price.

    The self-join is by day rather than by hour, which also distributes a large area across tasks.
    The exploded hours are partially aggregated in the same stage and are never shuffled.
    """
    areas = zones.where(col("area").isNotNull()).select("zone", "area")
    day_vectors = join_lookup(
        build_day_vectors(prices), areas, ["zone"], "price_date"
    ).hint("merge")
    left, right = (
        day_vectors.withColumnsRenamed({"zone": f"zone_{side}", "prices": side})
        for side in "ab"
    )
    a, b = col("a"), col("b")
    correlation = try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))
    return (
        left.join(right, ["area", "price_date", "offset"])
        .where(col("zone_a") < col("zone_b"))
        .select("zone_a", "zone_b", "area", inline(arrays_zip("a", "b")))
        .where(a.isNotNull() & b.isNotNull())
        .groupBy("zone_a", "zone_b", "area")
        .agg(
            count("*").alias("shared_hours"),
            count_if(a == b).alias("equal_hours"),
            avg(F.abs(a - b)).alias("mean_spread"),
            F.max(F.abs(a - b)).alias("max_spread"),
            when(has_variation(a) & has_variation(b), correlation).alias("correlation"),
        )
    )


def compute_area_deviations(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute each zone's deviation from its area's mean price at the same timestamps.

    Unlike ``compute_pair_spreads``, this scales linearly with the number of zones.
    ``mean_premium`` is signed; the spreads are absolute. The mean includes the zone itself.
    """
    areas = zones.where(col("area").isNotNull()).select("zone", "area")
    hours = join_lookup(priced_hours(prices), areas, ["zone"], "time_start")
    join_keys = ["area", "time_start"]
    area_means = hours.groupBy(*join_keys).agg(avg("y").alias("mean"))
    premium = snap_to_zero(col("y") - col("mean"))
    return (
        hours.join(area_means.hint("merge"), join_keys)
        .groupBy("zone", "area")
        .agg(
            count("*").alias("priced_hours"),
            count_if(premium == 0).alias("level_hours"),
            avg(premium).alias("mean_premium"),
            avg(F.abs(premium)).alias("mean_spread"),
            F.max(F.abs(premium)).alias("max_spread"),
        )
    )


def _filter_coupled_pairs(pair_counts: DataFrame, hour_bitmaps: DataFrame) -> DataFrame:
    """Keep pairs whose shared hours and equal-price ``count`` meet the coupling thresholds."""
    candidates = pair_counts.where(3 * col("count") >= 2 * MIN_SHARED_HOURS)
    bitmaps_a, bitmaps_b = (
        hour_bitmaps.withColumnsRenamed({"zone": side, "hours": f"hours_{side}"})
        for side in "ab"
    )
    shared_hours = F.sum(bit_count(col("hours_a").bitwiseAND(col("hours_b"))))
    with_bitmaps_b = ensure_checkpointed(
        candidates.join(bitmaps_b, ["month_start", "b"])
    )
    return (
        join_salted(
            with_bitmaps_b, bitmaps_a, ["month_start", "a", "offset", "word"], "b"
        )
        .groupBy(*_PAIR, "count")
        .agg(shared_hours.alias("shared"))
        .where(
            (col("shared") >= MIN_SHARED_HOURS)
            & (3 * col("count") >= 2 * col("shared"))
        )
        .select(*_PAIR)
    )


def _build_equal_price_groups(hours: DataFrame) -> DataFrame:
    """Group an area's zones by equal price at the same timestamp, returning one row per member.

    The same groups recur across hours, so they are deduplicated per month with a ``count``. A group
    is keyed by its minimum zone (``leader``) and a 128-bit hash of its members (``signature``).
    """
    price_window = Window.partitionBy("time_start", "area", "eur_per_kwh")
    hashes = [
        bit_xor(xxhash64(lit(seed), "zone")).over(price_window) for seed in (0, 1)
    ]
    group_columns = {
        "leader": F.min("zone").over(price_window),
        "signature": struct(*hashes),
        "size": count("*").over(price_window),
    }
    return (
        hours.withColumns(group_columns)
        .where("size > 1")
        .groupBy(*_COMPANY, "size", "zone")
        .count()
    )


def _count_equal_price_hours(shared_groups: DataFrame, a: str, b: str) -> DataFrame:
    pair_key = ["month_start", col(a).alias("a"), col(b).alias("b")]
    return (
        shared_groups.where(col(a) != col(b))
        .groupBy(*pair_key)
        .agg(F.sum("count").alias("count"))
    )


def possible_links(
    price_groups: DataFrame, leader_edges: DataFrame, hour_bitmaps: DataFrame
) -> DataFrame:
    """Find zone pairs that have different leaders in ``leader_edges`` but could still be coupled.

    A pair's equal-price hours are bounded by ``reach``: the cumulative hours of the smallest
    equal-price group they share and of their larger groups. A price common to all zones for a few
    hours, or for a few days of a nearly complete month, therefore generates no candidate pairs.
    """
    zone_leaders = leader_edges.groupBy("month_start", col("b").alias("zone")).agg(
        F.min("a").alias("team")
    )
    clock_hours = F.sum(when(col("offset") == 0, bit_count("hours")).otherwise(0))
    coverage = hour_bitmaps.groupBy(*_ZONE_MONTH).agg(clock_hours.alias("filled"))
    size_desc_window = Window.partitionBy(*_ZONE_MONTH).orderBy(
        desc("size"), "leader", "signature"
    )
    members = ensure_checkpointed(
        price_groups.withColumn("reach", F.sum("count").over(size_desc_window))
        .where(3 * col("reach") >= 2 * MIN_SHARED_HOURS)
        .join(coverage, _ZONE_MONTH)
        .join(zone_leaders, _ZONE_MONTH, "left")
        .withColumn("team", coalesce("team", "zone"))
    )
    meets_overlap_bound = 3 * col("reach") >= 2 * (
        2 * NEARLY_COMPLETE_HOURS - MONTH_HOURS
    )
    candidates = members.where(
        meets_overlap_bound | (col("filled") < NEARLY_COMPLETE_HOURS)
    )
    other_members = members.select(
        *_COMPANY, col("team").alias("rival"), col("zone").alias("other")
    )
    return (
        candidates.join(other_members.drop("other").distinct(), _COMPANY)
        .where(col("team") != col("rival"))
        .join(other_members, [*_COMPANY, "rival"])
        .selectExpr(
            "month_start", "least(zone, other) AS a", "greatest(zone, other) AS b"
        )
        .distinct()
    )


def _join_shared_groups(pairs: DataFrame, price_groups: DataFrame) -> DataFrame:
    """Join each pair to every equal-price group that contains both of its zones."""
    with_groups_b = pairs.join(
        price_groups.withColumnRenamed("zone", "b"), ["month_start", "b"]
    )
    return with_groups_b.join(
        price_groups.withColumnRenamed("zone", "a"), [*_COMPANY, "a"], "left_semi"
    )


def find_coupled_groups(prices: DataFrame, zones: DataFrame) -> DataFrame:
    """Find the connected components of price-coupled zones per area and month.

    To avoid an all-pairs comparison, each zone is first compared only with the leader (minimum
    zone) at its price, which connects most of a component with one edge per zone. The remaining
    candidate pairs, whose zones have different leaders, are then checked exactly.
    """
    non_null_prices = prices.where(col("eur_per_kwh").isNotNull())
    hours = join_lookup(
        non_null_prices, zones.select("zone", "area"), ["zone"], "time_start"
    ).select(
        utc_month("time_start").alias("month_start"),
        "zone",
        "area",
        "time_start",
        "eur_per_kwh",
    )
    hour = epoch_hour("time_start")
    word_key = [
        phase("time_start", 1).alias("offset"),
        bitmap_word_index(hour).alias("word"),
    ]
    bitmap = bit_or(bitmap_bit_mask(hour)).alias("hours")
    hour_bitmaps = ensure_checkpointed(
        hours.groupBy(*_ZONE_MONTH, *word_key).agg(bitmap)
    )
    price_groups = ensure_checkpointed(
        _build_equal_price_groups(hours.where(col("area").isNotNull()))
    )
    leader_edges = ensure_checkpointed(
        _filter_coupled_pairs(
            _count_equal_price_hours(price_groups, "leader", "zone"), hour_bitmaps
        )
    )
    shared_groups = _join_shared_groups(
        possible_links(price_groups, leader_edges, hour_bitmaps), price_groups
    )
    cross_edges = _filter_coupled_pairs(
        _count_equal_price_hours(shared_groups, "a", "b"), hour_bitmaps
    )
    roots = find_component_roots(leader_edges.unionByName(cross_edges), ["month_start"])

    members = ensure_checkpointed(
        hour_bitmaps.select(*_ZONE_MONTH)
        .distinct()
        .join(roots.withColumnRenamed("node", "zone"), _ZONE_MONTH, "left")
        .select(*_ZONE_MONTH, coalesce("root", "zone").alias("group_zone"))
    )
    group_key = ["month_start", "group_zone"]
    group_sizes = members.groupBy(*group_key).agg(count("*").alias("group_size"))
    members_with_size = join_on_demand(members, group_sizes, group_key, "zone")
    return members_with_size.select(*_ZONE_MONTH, "group_zone", "group_size")
