"""Exact Jaccard similarity join, limited to the edges needed to find connected components.

Sets are materialized DataFrames of ``doc_id``, ``variant`` and sorted ``shingles``; ``variant``
distinguishes different texts with the same ID. Similarity thresholds are integer percentages, so
floating-point rounding cannot affect which pairs match.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    row_number,
    size,
    struct,
    xxhash64,
)

from wattlake.llm.bloom import BloomFilter
from wattlake.llm.union_find import find_roots
from wattlake.operators.skew import (
    broadcast_if_small,
    join_salted,
    join_materialized_lookup,
    with_group_totals,
)
from wattlake.session import stored

# Up to this many candidates per posting, verifying them all is cheaper than another pivot round.
FEW_PARTNERS = 8


def confirmed(pairs: DataFrame, sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return the distinct ID pairs (``a``, ``b``) whose full sets meet the Jaccard threshold."""
    joined = stored(pairs.toDF("a", "b").distinct())
    id_counts = stored(
        joined.unpivot([], ["a", "b"], "side", "id").groupBy("side", "id").count()
    )
    bloom_capacity = id_counts.count()
    for side, other_side in ("ab", "ba"):
        counts = id_counts.where(col("side") == side).selectExpr(
            f"id AS {side}", "count"
        )
        bloom_filter = BloomFilter(counts, xxhash64(side), bloom_capacity)
        candidate_sets = bloom_filter.where(
            sets, xxhash64("doc_id"), lambda might_contain: might_contain
        )
        lookup = candidate_sets.selectExpr(
            f"doc_id AS {side}", f"shingles AS set_{side}"
        )
        joined = join_salted(joined, lookup, [side], other_side, counts=counts)
    intersection_size = size(array_intersect("set_a", "set_b")).cast("bigint")
    total_size = size("set_a").cast("bigint") + size("set_b")
    return stored(
        joined.where(
            (100 + threshold_pct) * intersection_size >= threshold_pct * total_size
        ).select("a", "b")
    )


def with_component(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``component_id`` of each row's ``doc_id``."""
    lookup = broadcast_if_small(roots.toDF("doc_id", "component_id"))
    joined = rows.join(lookup, "doc_id", "left")
    return joined.withColumn("component_id", coalesce("component_id", "doc_id"))


def filter_multi_component_groups(
    rows: DataFrame, key: str, *aggregates: Column
) -> DataFrame:
    """Keep rows whose ``key`` group spans multiple components, and add the group aggregates."""
    is_mixed = (F.min("component_id") != F.max("component_id")).alias("is_mixed")
    return with_group_totals(
        rows, [key], "doc_id", is_mixed, *aggregates, having=col("is_mixed")
    ).drop("is_mixed")


def _prefix_postings(
    sets: DataFrame, roots: DataFrame, threshold_pct: int
) -> DataFrame:
    """Apply prefix filtering: keep shingles that could be the rarest one shared with a match.

    Given the rarest shared shingle, the overlap is at most the number of shingles that are at least
    as frequent. This gives ``room``, an upper bound on the size of a matching set. Shingles found
    in only one component rank as the rarest, since no set in another component contains them.
    """
    tokens = with_component(sets, roots).selectExpr(
        "doc_id",
        "variant",
        "component_id",
        "size(shingles) AS size",
        "explode(shingles) AS token",
    )
    frequency_window = Window.partitionBy("doc_id", "variant").orderBy(
        desc("count"), "token"
    )
    return (
        filter_multi_component_groups(tokens, "token")
        .withColumn("overlap", row_number().over(frequency_window).cast("bigint"))
        .where(f"100 * overlap >= {threshold_pct} * bigint(size)")
        .withColumn(
            "room", expr(f"overlap * {100 + threshold_pct} div {threshold_pct} - size")
        )
        .select("token", "doc_id", "size", "room", "component_id")
    )


def _unresolved_postings(postings: DataFrame) -> DataFrame:
    """Keep postings that could still match a posting of the same token in another component."""
    bounds = F.min("size").alias("least_size"), F.max("room").alias("most_room")
    multi_component = filter_multi_component_groups(stored(postings), "token", *bounds)
    candidates = multi_component.where("least_size <= room AND size <= most_room")
    return stored(candidates.select(*postings.columns))


def _posting_struct() -> Column:
    """Pack a posting into a struct, ordered so a token's maximum has the most potential overlap."""
    slack = (col("room") - col("size")).alias("slack")
    return struct(slack, "doc_id", "component_id", "size", "room")


def _token_summaries(postings: DataFrame) -> DataFrame:
    """Return each token's largest component, pivot and bound on unresolved pairs (``count``)."""
    component_stats = postings.groupBy("token", "component_id").agg(
        count("*").alias("members"), F.max(_posting_struct()).alias("partner")
    )
    summaries = component_stats.groupBy("token").agg(
        F.max(struct("members", "component_id"))["component_id"].alias("largest"),
        F.max("partner").alias("partner"),
        F.sum("members").alias("members"),
        (F.sum("members").cast("double") * (F.sum("members") - F.max("members"))).alias(
            "count"
        ),
    )
    return stored(summaries.where("count > 0"))


def merge_components(
    sets: DataFrame,
    roots: DataFrame,
    threshold_pct: int,
    candidate_cutoff: int = FEW_PARTNERS,
) -> DataFrame:
    """Merge components in ``roots`` that contain similar sets, using prefix and positional filters.

    While there are more than ``candidate_cutoff`` candidates per posting, sets are compared with
    one pivot per token, as long as each round halves the unresolved pairs. The final round compares
    sets outside a token's largest component with that token's other sets. Already connected sets
    are never paired, and no edge that affects connectivity is missed.
    """
    postings = _prefix_postings(sets, roots, threshold_pct)
    previous_n_pairs = math.inf
    while True:
        postings = _unresolved_postings(postings)
        token_stats = _token_summaries(postings)
        n_pairs, n_postings = token_stats.agg(F.sum("count"), F.sum("members")).first()
        if not n_pairs:
            return roots
        paired = join_materialized_lookup(
            postings, token_stats, ["token"], "doc_id", counts=token_stats
        )
        if (
            is_final_round := not candidate_cutoff * n_postings
            < n_pairs
            <= previous_n_pairs / 2
        ):
            outside_largest = paired.where("component_id != largest")
            partners = stored(
                outside_largest.select("token", _posting_struct().alias("partner"))
            )
            paired = join_salted(
                postings, partners, ["token"], "doc_id", counts=token_stats
            )
        candidates = paired.where(
            "component_id != partner.component_id AND size <= partner.room AND partner.size <= room"
        )
        endpoints = greatest("doc_id", "partner.doc_id"), least(
            "doc_id", "partner.doc_id"
        )
        roots = find_roots(
            confirmed(candidates.select(*endpoints), sets, threshold_pct).union(roots)
        )
        if is_final_round:
            return roots
        postings = with_component(postings.drop("component_id"), roots)
        previous_n_pairs = n_pairs
