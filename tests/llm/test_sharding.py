"""Tests for the Feistel shuffle: bijectivity, balanced shards and deterministic assignment."""

import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.sessions import configured
from wattlake.errors import ArgumentError
from wattlake.llm import queries, sharding
from wattlake.llm.sharding import FeistelPermutation


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1_000, 4_097])
def test_feistel_network_is_invertible_permutation_for_any_size(size):
    permutation = FeistelPermutation(size, seed=size)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)
    with pytest.raises(ArgumentError):
        permutation.forward([size])


def test_large_permutations_are_well_mixed_and_differ_by_seed():
    indices = np.arange(10_000)
    first, second = (
        FeistelPermutation(10**15, seed).forward(indices) for seed in (0, -1)
    )
    assert first.max() < 10**15 and first.mean() == pytest.approx(5e14, rel=0.03)
    for left, right in [(indices, first), (first[1:], first[:-1]), (first, second)]:
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.04


def test_shard_assignment_follows_row_number_regardless_of_partitioning(
    spark, tmp_path
):
    ids = [n * n - 500 for n in range(103)]
    docs_df = documents(spark, [(n, "text") for n in ids])
    shard_slots = [divmod(position, 4)[::-1] for position in range(103)]
    expected = [
        (ids[sharding.row_number_at(*shard_slot, 4, 103, seed=7)], *shard_slot)
        for shard_slot in shard_slots
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        for partitioned_df in (docs_df.coalesce(1), docs_df.repartition(5)):
            sharded_df = sharding.assign_shards(partitioned_df, 4, seed=7)
            assert_same_rows(sharded_df.select("doc_id", "shard", "slot"), expected)
        sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [slot for f in files for slot in pq.read_table(f)["slot"].to_pylist()] == [
        *range(26)
    ]


@pytest.mark.parametrize("copies", [0, 1, 3])
def test_null_and_duplicate_rows_get_distinct_shard_slots(spark, copies):
    rows = [
        (doc_id, text)
        for doc_id in (None, 1)
        for text in [*EDGE_CASE_TEXTS, "x" * 10**6]
    ] * copies
    sharded_df = sharding.assign_shards(documents(spark, rows), 16)
    assert Counter(collect_rows(sharded_df, "doc_id", "text")) == Counter(rows)
    assert set(collect_rows(sharded_df, "slot", "shard")) == {
        divmod(n, 16) for n in range(len(rows))
    }
    assert set(collect_rows(sharded_df, "start", "shift", "count")) <= {("mine",) * 3}


def test_document_shards_returns_metadata_for_every_document(spark, data_dir):
    texts = collect_rows(
        queries.read_text_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert_same_rows(
        queries.document_shards(spark, data_dir).drop("shard", "slot"),
        [
            (n, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows", None)
            for n, t in texts
        ],
    )
