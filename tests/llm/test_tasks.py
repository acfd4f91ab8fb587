"""Tests that `small_batches` limits Python batch sizes and preserves the caller's session config."""

import pytest

from tests.comparing import collect_rows
from tests.sessions import configured
from wattlake.llm.tasks import BATCH_BYTES, BATCH_SETTING, map_partitions, small_batches


def test_long_texts_are_processed_in_small_batches(spark):
    def count_batch_rows(batches):
        yield {"rows": [len(batch) for batch in batches]}

    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('x', 100000) AS text"
    )
    with small_batches(spark):
        sizes = [
            size
            for (size,) in collect_rows(
                map_partitions(texts_df, count_batch_rows, "rows bigint")
            )
        ]
    assert sum(sizes) == 100 and max(sizes) <= BATCH_BYTES // 100_000 + 1


def test_batch_setting_is_unset_after_exception(spark):
    with pytest.raises(KeyError), small_batches(spark):
        raise KeyError
    assert spark.conf.get(BATCH_SETTING, None) is None


def test_existing_batch_setting_is_not_overridden(spark):
    with configured(spark, {BATCH_SETTING: "12345"}):
        with small_batches(spark):
            assert spark.conf.get(BATCH_SETTING) == "12345"
        assert spark.conf.get(BATCH_SETTING) == "12345"
