"""Tests for zone price spreads and coupled zone groups, using hand-calculated cases."""

import pytest

from tests.building import frame, make_prices_df, series
from tests.comparing import assert_same_rows
from wattlake.operators import spreads


def make_zones_df(spark, **zones_by_area):
    rows = [
        (zone, zone, area) for area, zones in zones_by_area.items() for zone in zones
    ]
    return frame(spark, "bidding_zones", rows)


def test_coupling_requires_equal_prices_in_two_thirds_of_at_least_24_shared_hours(
    spark,
):
    prices_by_zone = {
        "A": [1.0] * 24,
        "B": [1.0] * 16 + [2.0] * 8,
        "C": [1.0] * 15 + [3.0] * 9,
        "D": [1.0] * 23,
        # G and H always match, but the lowest zone code at their price (E or F) is coupled to neither.
        "E": [4.0] * 12 + [5.0] * 12,
        "F": [6.0] * 12 + [4.0] * 12,
        "G": [4.0] * 24,
        "H": [4.0] * 24,
        "I": [0.0] * 24,
        "J": [-0.0] * 24,
        "K": [1.0] * 24,
    }
    groups_df = spreads.find_coupled_groups(
        make_prices_df(
            spark, *(series(zone, prices) for zone, prices in prices_by_zone.items())
        ),
        make_zones_df(spark, north="ABCDEFGHIJ", south="K"),
    )
    expected_groups = ["AB", "C", "D", "E", "F", "GH", "IJ", "K"]
    assert_same_rows(
        groups_df.drop("month_start"),
        [(zone, group[0], len(group)) for group in expected_groups for zone in group],
    )


@pytest.mark.parametrize(("zones", "hours", "shared"), [(800, 24, 1), (60, 744, 100)])
def test_price_briefly_shared_by_all_zones_yields_no_candidate_pairs(
    spark, monkeypatch, zones, hours, shared
):
    captured_dfs = []
    original_possible_links = spreads.possible_links

    def spy_possible_links(*args):
        captured_dfs.append(original_possible_links(*args))
        return captured_dfs[0]

    monkeypatch.setattr(spreads, "possible_links", spy_possible_links)
    prices_by_zone = {
        f"Z{n}": [0.0] * shared + [n + 1.0] * (hours - shared) for n in range(zones)
    }
    groups_df = spreads.find_coupled_groups(
        make_prices_df(spark, *map(series, prices_by_zone, prices_by_zone.values())),
        make_zones_df(spark, north=prices_by_zone),
    )
    assert (
        groups_df.where("group_size = 1").count() == zones and captured_dfs[0].isEmpty()
    )


def test_pair_spreads_use_only_timestamps_priced_in_both_zones(spark):
    prices_df = make_prices_df(
        spark,
        series("A", {0: 1.0, 0.5: 2.0, 30: 3.0, 31: 9.0}),
        series("B", {0: 3.0, 0.5: 2.0, 30: 1.0, 31: None}),
        series("C", {31: 5.0, 0.25: 1.0}),
    )
    assert_same_rows(
        spreads.compute_pair_spreads(prices_df, make_zones_df(spark, north="ABC")).drop(
            "area"
        ),
        [("A", "B", 3, 1, 4 / 3, 2.0, -1.0), ("A", "C", 1, 0, 4.0, 4.0, None)],
    )
