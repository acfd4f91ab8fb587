"""Tests that rolling-window task counts scale with input size, keeping per-task sorts bounded."""

import re

import pytest

from tests.building import at, series, write_tables
from tests.comparing import PLANS, physical_plan, collect_rows
from tests.sessions import configured, finished_stages

ROLLING_PLANS = [
    "anomaly_summary",
    "rolling_stats",
    "backtest_without_anomalies",
    "flag_anomalies",
    "anomaly_episodes",
]


@pytest.mark.parametrize("name", ROLLING_PLANS)
def test_block_partition_count_scales_with_row_count(spark, tmp_path, name):
    rows = [row for zone in range(100) for row in series(f"Z{zone}", [1.0] * 100)]
    write_tables(tmp_path, spot_prices=rows)
    with configured(spark, {"spark.wattlake.taskRows": "100"}):
        plan = physical_plan(PLANS[name](spark, str(tmp_path)))
    partition_counts = re.findall(
        r"hashpartitioning\(zone#\d+, block#\d+L, (\d+)\), REPARTITION_BY_NUM", plan
    )
    assert partition_counts and all(
        100 * int(count) >= 4 * len(rows) for count in partition_counts
    )


def sort_stage_task_counts(plan: str, column: str) -> list[int]:
    """Return the task count of each stage that sorts by the column (0 if sized by bytes)."""
    sort_inputs = re.findall(
        rf"Sort \[[^\]]*\b{column}#.*?(?:Exchange|Scan) ([^\n]*)", plan, re.DOTALL
    )
    matches = [
        re.search(r"(\d+)\), REPARTITION_BY_NUM", sort_input)
        for sort_input in sort_inputs
    ]
    return [int(match[1]) if match else 0 for match in matches]


@pytest.mark.parametrize("name", ROLLING_PLANS)
def test_time_sort_task_counts_scale_with_row_count(spark, tmp_path, name):
    rows = [row for zone in range(4) for row in series(f"Z{zone}", [1.0] * 2_500)]
    write_tables(tmp_path, spot_prices=rows)
    with configured(spark, {"spark.wattlake.taskRows": "100"}):
        plan = physical_plan(PLANS[name](spark, str(tmp_path)))
    assert 100 * min(sort_stage_task_counts(plan, "time_start")) >= len(rows)


def test_lane_task_count_accounts_for_flagged_prices_and_header_rows(spark, tmp_path):
    # Each zone has two price rows, plus a header row for each of its 168 lanes.
    rows = [row for zone in range(50) for row in series(f"Z{zone}", {0: 1.0, 200: 2.0})]
    write_tables(tmp_path, spot_prices=rows)
    with configured(spark, {"spark.wattlake.taskRows": "100"}):
        plan = physical_plan(PLANS["backtest_without_anomalies"](spark, str(tmp_path)))
    assert 100 * min(sort_stage_task_counts(plan, "tick")) >= len(rows) + 50 * 168


def test_flagging_does_not_buffer_rows_in_scan_stage(spark, tmp_path):
    rows = series("A", [1.0] * 50_000 + [9.0])
    flagged = PLANS["flag_anomalies"](
        spark, str(write_tables(tmp_path, spot_prices=rows))
    )
    with finished_stages(spark) as stages:
        assert collect_rows(flagged.where("is_anomaly"), "time_start") == [
            (at(50_000),)
        ]
    scans = [
        s
        for s in stages
        if s.inputRecords() == len(rows) and not s.shuffleReadRecords()
    ]
    assert {scan.peakExecutionMemory() for scan in scans} == {0}


def test_scan_stage_does_not_buffer_rows_with_hundreds_of_downstream_tasks(
    spark, tmp_path
):
    rows = series("A", ([1.0] * 199 + [9.0]) * 250)
    write_tables(tmp_path, spot_prices=rows)
    with configured(spark, {"spark.wattlake.taskRows": "1000"}):
        flagged = PLANS["flag_anomalies"](spark, str(tmp_path))
    with finished_stages(spark) as stages:
        flags = sorted(collect_rows(flagged, "time_start", "is_anomaly"))
    assert flags == [(at(hour), hour % 200 == 199) for hour in range(len(rows))]
    assert max(stage.numTasks() for stage in stages) > 200
    scans = [stage for stage in stages if stage.inputRecords() >= len(rows)]
    assert {scan.peakExecutionMemory() for scan in scans} == {0}


def test_flagging_shuffles_only_block_overlap_rows_twice(spark, tmp_path):
    rows = series("A", [1.0] * 10_000 + [9.0])
    flagged = PLANS["flag_anomalies"](
        spark, str(write_tables(tmp_path, spot_prices=rows))
    )
    with finished_stages(spark) as stages:
        assert collect_rows(flagged.where("is_anomaly"), "time_start") == [
            (at(10_000),)
        ]
    assert (
        len(rows)
        < sum(stage.shuffleWriteRecords() for stage in stages)
        < 1.1 * len(rows)
    )


def test_episodes_are_sorted_once_within_blocks_and_once_across_blocks(spark, tmp_path):
    write_tables(tmp_path, spot_prices=series("A", ([1.0] * 200 + [9.0, 9.0]) * 30))
    episodes = PLANS["anomaly_episodes"](spark, str(tmp_path))
    assert len(re.findall(r"Sort \[[^\]]*\bpart#", physical_plan(episodes))) == 2
    actual = sorted(collect_rows(episodes, "first_start", "row_count"))
    assert actual == [(at(200 + 202 * n), 2) for n in range(30)]
