"""Tests that intermediate results are written only to the cluster's shared folder."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, desc, lit, when

from wattlake.session import (
    ensure_checkpointed,
    get_shared_folder,
    staged,
    checkpoint_with_sums,
)


def test_intermediate_results_are_written_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in staged(spark.range(3)).inputFiles())
    rdd = ensure_checkpointed(spark.range(3))._jdf.queryExecution().logical().rdd()
    assert folder in rdd.getCheckpointFile().get()


def test_checkpoint_is_reused_only_for_already_checkpointed_dataframe(spark):
    checkpointed_df = ensure_checkpointed(spark.range(3))
    assert ensure_checkpointed(checkpointed_df) is checkpointed_df
    for other_df in (
        checkpointed_df.where("id > 0"),
        spark.createDataFrame([(1,), (2,)], "id long"),
    ):
        assert (
            ensure_checkpointed(other_df) is not other_df
            and ensure_checkpointed(other_df).count() == 2
        )


def test_checkpoint_with_sums_runs_single_job(spark):
    sc, id_col = spark.sparkContext, col("id")
    sc.setLocalProperty("spark.jobGroup.id", "tally")
    try:
        df, *sums = checkpoint_with_sums(
            spark.range(100), id_col, id_col < 7, when(id_col < 0, 1)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert sums == [4_950, 7, 0] and df.count() == 100
    assert len(sc.statusTracker().getJobIdsForGroup("tally")) == 1


def test_checkpoint_with_sums_handles_sorted_checkpointed_and_empty_inputs(spark):
    df = spark.range(100)
    assert checkpoint_with_sums(df.orderBy(desc("id")), lit(1))[1] == 100
    assert checkpoint_with_sums(ensure_checkpointed(df), lit(1))[1] == 100
    for empty_df in (df.limit(0), df.where("id < 0").distinct().join(df, "id")):
        assert checkpoint_with_sums(empty_df, lit(1))[1] == 0


def test_cluster_without_shared_folder_raises():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))


def test_local_session_without_shared_folder_falls_back_to_local_dir(spark):
    checkpoint_dirs = []
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    folder = get_shared_folder(SimpleNamespace(sparkContext=sc, conf={}))
    spark.range(3).write.parquet(f"{folder}/trial")
    assert (
        checkpoint_dirs == [folder]
        and spark.read.parquet(f"{folder}/trial").count() == 3
    )
