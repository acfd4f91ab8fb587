"""Tests for the physical plan properties that determine whether a job scales."""

import re

import pytest

from tests.comparing import PLANS, physical_plan
from tests.sessions import LARGE_SCALE_CONF, configured
from wattlake import Selection
from wattlake.sources.inputs import read_table


def window_partitions(plan: str) -> set[tuple[str, ...]]:
    """Return each window's partition columns, which are listed before its first sort order."""
    window_specs = re.findall(r"windowspecdefinition\(((?:\w+#\d+L?, )*)", plan)
    return {tuple(re.findall(r"(\w+)#", columns)) for columns in window_specs}


@pytest.mark.parametrize(
    "name",
    ["backtest_report", "backtest_predictions", "hourly_grid", "fill_missing_hours"],
)
def test_grid_jobs_shuffle_prices_once_by_lane_without_joins(spark, data_dir, name):
    plan = physical_plan(PLANS[name](spark, data_dir))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*lane", plan)) == 1
    assert window_partitions(plan) == {("zone", "lane")}
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "flag_anomalies",
        "describe_prices",
        "coverage_gaps",
        "feed_quality",
        "check_bronze_files",
        "zone_pair_spreads",
        "answer_query_requests",
        "upsert_change_report",
    ],
)
def test_large_inputs_avoid_broadcasts_single_partitions_and_python_udfs(
    spark, data_dir, name
):
    with configured(spark, LARGE_SCALE_CONF):
        plan = physical_plan(PLANS[name](spark, data_dir))
    assert not re.search(
        r"Broadcast|Cartesian|SinglePartition|Python|percentile\(", plan
    )


def test_store_read_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, data_dir, lake
):
    lake.store.load(read_table(spark, data_dir, "spot_prices"))
    selected = lake.store.prices(Selection.parse("NO1", "2025-02-27", "2025-03-02"))
    months = {re.search("part=([0-9-]+)", path)[1] for path in selected.inputFiles()}
    assert months == {"2025-02-01", "2025-03-01"}
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = physical_plan(selected.select("nok_per_kwh"))
    assert "EqualTo(zone,NO1)" in plan and "GreaterThanOrEqual(time_start" in plan
    assert (
        "ReadSchema: struct<zone:string,time_start:timestamp,nok_per_kwh:double>"
        in plan
    )


def test_cleaning_shuffles_and_sorts_records_once(spark, data_dir):
    plan = physical_plan(PLANS["clean_prices"](spark, data_dir))
    assert plan.count("Exchange") == plan.count("Sort ") == 1


def test_last_two_weeks_filter_is_applied_before_lane_shuffle(spark, data_dir):
    plan = physical_plan(PLANS["backtest_last_two_weeks"](spark, data_dir))
    shuffle = re.search(r"Exchange hashpartitioning\([^)]*lane", plan)
    assert re.search(r"time_start#\d+ >= first_start", plan[shuffle.end() :])
