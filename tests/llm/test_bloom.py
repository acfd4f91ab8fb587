"""Test that Bloom filter joins never lose rows, even when the filter is saturated."""

import pytest
from pyspark.sql.functions import lit, nullif, xxhash64

from tests.comparing import assert_same_rows
from tests.llm.corpus import without_broadcasts
from wattlake.llm import bloom


@pytest.mark.parametrize(
    ("max_blocks", "spared"), [(1 << 22, 8_700), (60, 6_000), (1, 0)]
)
def test_join_finds_all_matches_and_prefilters_most_unmatched_rows(
    spark, monkeypatch, max_blocks, spared
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", max_blocks)
    left_df, right_df = (
        spark.range(0, 10_000, step).select(nullif("id", lit(0))) for step in (1, 10)
    )
    with without_broadcasts(spark):
        matched_df = bloom.join_sparse(
            left_df, left_df[0], right_df, "left_semi"
        ).joined
        anti_join = bloom.join_sparse(left_df, left_df[0], right_df, "left_anti")
    assert_same_rows(matched_df, right_df)
    assert_same_rows(
        anti_join.joined.union(anti_join.spared), left_df.exceptAll(right_df)
    )
    assert anti_join.spared.count() >= spared


def test_flag_has_no_false_negatives_and_preserves_input_columns(spark):
    df = spark.range(10_000).withColumn("bits", lit("mine"))
    hash_col = xxhash64("id")
    flagged_df = bloom.BloomFilter(spark.range(100), hash_col, 100).flag(
        df, hash_col, "maybe"
    )
    assert (
        flagged_df.columns == ["id", "bits", "maybe"] and flagged_df.count() == 10_000
    )
    assert flagged_df.where("maybe AND id < 100").count() == 100
    assert flagged_df.where("maybe").count() < 300
