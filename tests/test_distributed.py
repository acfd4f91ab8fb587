"""Tests for the distributed operators that split large groups, against single-node equivalents."""

import random
from itertools import accumulate, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    floor,
    lit,
    spark_partition_id,
    timestamp_micros,
    when,
)

from tests.building import at, frame, make_prices_df, raw_record, series
from tests.comparing import assert_same_rows, physical_plan, collect_rows
from tests.sessions import LARGE_SCALE_CONF, configured
from wattlake.operators import ordering, skew
from wattlake.operators.blocks import assign_blocks
from wattlake.operators.cleaning import find_rejected_records
from wattlake.operators.components import find_component_roots
from wattlake.operators.distribution import box_summary
from wattlake.operators.feed import build_revision_history
from wattlake.operators.quantiles import compute_exact_quantiles
from wattlake.operators.requests import answer_queries


@pytest.fixture(autouse=True)
def many_small_partitions(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with configured(spark, LARGE_SCALE_CONF | no_coalesce_conf):
        yield


@pytest.fixture
def skewed(spark):
    """Return 1,000 rows, the first 600 of which share the hot key 0."""
    key = when(col("id") < 600, 0).otherwise(col("id") % 50 + 1)
    return spark.range(1_000).withColumn("key", key)


@pytest.mark.parametrize("join", [skew.join_lookup, skew.join_on_demand])
@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_joins_match_unsalted_joins(spark, skewed, join, how):
    lookup_df = spark.createDataFrame(
        [(0, "z"), (1, "a"), (1, "b"), (99, "c")], "key long, v string"
    )
    assert_same_rows(
        join(skewed, lookup_df, ["key"], "id", how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("join", [skew.join_lookup, skew.join_on_demand])
def test_salted_joins_spread_hot_key_across_partitions(skewed, join):
    joined_df = join(skewed, skewed.groupBy("key").count(), ["key"], "id")
    partition_sizes = collect_rows(
        joined_df.groupBy(spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes)[0] < 300


@pytest.mark.parametrize(("limit", "is_broadcast"), [("100", False), ("5000", True)])
def test_lookup_is_broadcast_only_when_size_is_below_threshold(
    spark, skewed, limit, is_broadcast
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = skew.join_lookup(
            skewed, skewed.groupBy("key").count(), ["key"], "id"
        )
        assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast
        assert joined_df.count() == 1_000


def test_lookup_is_not_replicated_without_skew(spark):
    uniform_df = spark.range(1_000).withColumn("key", col("id") % 100)
    plan = physical_plan(
        skew.join_lookup(uniform_df, uniform_df.groupBy("key").count(), ["key"], "id")
    )
    assert "Generate" not in plan and "salt" not in plan


def test_group_totals_are_joined_to_rows_of_groups_matching_having(skewed):
    min_id = F.min("id").alias("least")
    result_df = skew.with_group_totals(
        skewed, ["key"], "id", min_id, having=col("least") <= 600
    )
    totals_df = result_df.groupBy("key", "count", "least").agg(count("*"))
    assert_same_rows(totals_df, [(0, 600, 0, 600), (1, 8, 600, 8)])


def test_splits_hot_keys_without_losing_rows(skewed, monkeypatch):
    assert [df.count() for df in skew.split_hot_keys(skewed, "key")] == [400, 600]
    assert skew.split_hot_keys(skewed, "id")[1] is None
    assert skew.split_hot_keys(skewed, "key", col("id") % 10)[1] is None
    monkeypatch.setattr(skew, "LISTED_HOT_KEYS", 0)
    assert [df.count() for df in skew.split_hot_keys(skewed, "key")] == [0, 1_000]


def test_revisions_of_frequently_refetched_hour_are_numbered_across_tasks(spark):
    rows = [
        raw_record(n, 0, 0, float(n // 3 % 2), received=n // 10) for n in range(300)
    ]
    history_df = build_revision_history(frame(spark, "raw_prices", rows))
    start_times = [at(n // 10) for n in range(0, 300, 3)]
    assert_same_rows(
        history_df.select("version_no", "payload_id", "known_from", "known_to"),
        [
            (n + 1, 3 * n, *period)
            for n, period in enumerate(pairwise([*start_times, None]))
        ],
    )


def test_burst_of_rows_is_split_into_bounded_consecutive_blocks(skewed):
    # Most rows for key 0 fall within a single second; the rest are one hour apart.
    micros = when(col("id") < 550, col("id")).otherwise(col("id") * 3_600_000_000)
    blocks_df, sizes_df = assign_blocks(
        skewed.withColumn("time_start", timestamp_micros(micros)), ["key"]
    )
    assert_same_rows(blocks_df.groupBy("key", "block").count(), sizes_df)
    assert max(collect_rows(sizes_df, "count"))[0] <= 500
    block_ids = collect_rows(blocks_df.where("key = 0").orderBy("time_start"), "block")
    assert block_ids == sorted(block_ids) and len(block_ids) == 600


def test_rows_are_numbered_in_order_across_partitions(skewed):
    numbered_df = ordering.with_global_row_number(skewed, [desc("id")], "place")
    assert collect_rows(numbered_df, "place", "id") == [
        (n, 999 - n) for n in range(1_000)
    ]


def test_running_totals_and_lag_values_carry_across_partitions(skewed):
    ids_by_key = {}
    for row_id, key in collect_rows(skewed):
        ids_by_key.setdefault(key, []).append(row_id)
    expected_totals, expected_lags = [], []
    for ids in ids_by_key.values():
        running_totals = zip(ids, accumulate(ids), strict=True)
        expected_totals += [
            (row_id, cumsum - row_id, sum(ids)) for row_id, cumsum in running_totals
        ]
        expected_lags += pairwise([None, *ids])

    totals_df = ordering.with_running_total(skewed, ["key"], ["id"], col("id"))
    assert_same_rows(totals_df.select("id", "before", "total"), expected_totals)
    block = floor(col("id") / 70)
    values_df = skewed.withColumn("sum", col("id"))
    running_totals = ordering.aggregate_preceding_rows(
        values_df, ["key"], "id", block, {"sum": F.sum}
    ).fillna(0)
    assert_same_rows(
        running_totals.select("id", "sum"), [row[:2] for row in expected_totals]
    )
    lagged_df = ordering.with_previous_value(skewed, ["key"], ["id"], block, "id")
    assert sorted(collect_rows(lagged_df, "previous", "id"), key=str) == sorted(
        expected_lags, key=str
    )


def test_exact_quantiles_match_numpy_on_edge_case_distributions(spark):
    rng = np.random.default_rng(3)
    groups = {
        "one": [4.0],
        "two": [-1.0, 1e12],
        "equal": [0.1] * 50,
        "zeros": [0.0, -0.0, 1e-300, -1e-300, 0.0],
        "narrow": 1 + rng.random(500) * 1e-9,
        "ties": rng.integers(-3, 4, 501) / 10,
        "wide": rng.standard_cauchy(2_000),
    }
    rows = [
        (key, n, float(v))
        for key, values in groups.items()
        for n, v in enumerate(values)
    ]
    values_df = spark.createDataFrame(
        [*rows, ("none", 0, None)], "key string, n int, v double"
    )
    quantiles = {
        "least": 0.0,
        "tenth": 0.1,
        "median": 0.5,
        "upper": 0.75,
        "greatest": 1.0,
    }
    expected = [
        (k, len(v), *np.quantile(v, list(quantiles.values())))
        for k, v in groups.items()
    ]
    assert_same_rows(
        compute_exact_quantiles(values_df, ["key"], "v", quantiles, "n"),
        expected,
        tolerance=1e-15,
    )


def test_hot_key_is_sorted_across_multiple_tasks(skewed):
    counts_df = skewed.groupBy("key").count()
    ranked_df = ordering.with_preceding_total(
        skewed, ["key"], ["id"], lit(1), counts_df
    )
    ranked_rows = collect_rows(
        ranked_df.withColumn("task", spark_partition_id()), "id", "before", "task"
    )
    hot_key_rows = [row for row in ranked_rows if row[0] < 600]
    assert sorted(row[:2] for row in hot_key_rows) == [(n, n) for n in range(600)]
    assert len({task for _, _, task in hot_key_rows}) > 1


def test_box_summary_matches_numpy_when_iqr_fences_fall_inside_buckets(spark):
    rng = np.random.default_rng(5)
    groups = {
        "one": [4.0],
        "flat": [0.5] * 20 + [0.5 + 1e-10, 0.501, 0.499],
        "on the fences": [-2.001, -2, 1, 1, 2, 3, 3, 6, 6.001],
        "one band": 1 + rng.standard_t(3, 500) * 1e-5,
        "few bands": 100 + rng.standard_t(3, 500) * 2,
        "ties": np.round(rng.standard_t(2, 501), 1),
        "wide": rng.standard_cauchy(2_000) - 3,
    }
    expected = []
    for zone, values in groups.items():
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        margin = 1.5 * (q3 - q1) + 1e-9
        inliers = [
            float(value) for value in values if q1 - margin <= value <= q3 + margin
        ]
        expected.append(
            (
                zone,
                q1,
                median,
                q3,
                min(inliers),
                max(inliers),
                len(values) - len(inliers),
            )
        )
    zone_series = [
        series(zone, [*map(float, values), None]) for zone, values in groups.items()
    ]
    prices_df = make_prices_df(
        spark, *zone_series, series("unknown", [1.0]), series("unpriced", [None])
    )
    zones_df = frame(
        spark, "bidding_zones", [(zone, "label") for zone in [*groups, "unpriced"]]
    )
    assert_same_rows(box_summary(prices_df, zones_df).drop("zone_label"), expected)


def test_rejects_many_duplicates_of_one_hour_without_window_function(spark):
    rows = [
        raw_record(1, 0, 0, None),
        *(raw_record(1, seq, 0, 1.0) for seq in range(1, 300)),
        raw_record(2, 7, 0, 1.0),
    ]
    rejected_df = find_rejected_records(frame(spark, "raw_prices", rows * 2))
    assert "Window" not in physical_plan(rejected_df)
    expected = [(1, 0, "no_price"), *((1, seq, "duplicate") for seq in range(2, 300))]
    assert_same_rows(rejected_df.select("payload_id", "seq", "reason"), expected)


def test_query_paginates_day_with_many_rows(spark):
    prices_df = make_prices_df(
        spark, series("NO1", {n / 16: float(n) for n in range(500)})
    )
    requests = [
        (limit, at(0), "query", "NO1", "2025-01-01", "2025-01-02", limit)
        for limit in (70, 450)
    ]
    results_df = answer_queries(frame(spark, "price_requests", requests), prices_df)
    assert_same_rows(
        results_df.select("request_id", "row_no", "nok_per_kwh", "total_rows"),
        [(limit, n + 1, float(n), 500) for limit in (70, 450) for n in range(limit)],
    )


def test_finds_connected_components_of_long_shuffled_chains(spark):
    nodes = random.Random(4).sample(range(120), 120)
    chains = [(0, nodes[:90]), (0, nodes[90:]), (1, nodes[85:95])]
    edges = [
        (graph, a, b)
        for graph, chain in chains
        for a, b in pairwise([chain[0], *chain])
    ]
    roots_df = find_component_roots(
        spark.createDataFrame(edges, "graph int, a int, b int"), ["graph"]
    )
    expected = [
        (g, node, min(chain)) for g, chain in chains for node in sorted(chain)[1:]
    ]
    assert_same_rows(roots_df.select("graph", "node", "root"), expected)
