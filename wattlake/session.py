"""Spark session configuration, shared scratch space, checkpointing and caching."""

import math
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from threading import Lock

from pyspark import SparkFiles, inheritable_thread_target
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wattlake.sources.paths import resolve_hadoop_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# These only affect performance and cleanup. Results are the same in any session.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Spark's default, INT96, has no statistics, so time filters could not skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Thresholds that select between equivalent strategies. Override with ``spark.wattlake.<name>``.
SIZE_LIMITS = {
    # Number of salt buckets used to spread the requests for one key across tasks.
    "salts": 32,
    # Groups above this row count are hot keys and are never processed by a single task.
    "hotKeyRows": 250_000,
    # Blocks of a zone's history above this row count are split before sorting.
    "blockRows": 20_000,
    # Target number of rows sorted per task; larger inputs get more tasks.
    "taskRows": 2_000_000,
    # Table files below this size are compacted whenever their partition is written.
    "smallFileBytes": 8 << 20,
    # Maximum number of rows per file in a CSV export.
    "csvFileRows": 500_000,
}

_SHIP_LIBRARY_LOCK = Lock()


def session_builder(app_name: str = "wattlake") -> SparkSession.Builder:
    """Return a builder with the recommended settings; the deployment sets master and resources."""
    return SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)


def get_size_limit(spark: SparkSession, name: str) -> int:
    """Return a size limit from the session config, falling back to ``SIZE_LIMITS``."""
    return int(spark.conf.get(f"spark.wattlake.{name}", str(SIZE_LIMITS[name])))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasts are off."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_unbuffered_partitions(spark: SparkSession) -> int:
    """Return the maximum partition count at which a shuffle bypasses the in-memory sort buffer."""
    return int(
        spark.sparkContext.getConf().get(
            "spark.shuffle.sort.bypassMergeThreshold", "200"
        )
    )


def estimate_sort_partitions(spark: SparkSession, row_count: int) -> int:
    """Estimate the partitions needed to sort the rows in bounded memory, at least one per core."""
    required_partitions = math.ceil(row_count / get_size_limit(spark, "taskRows"))
    return max(required_partitions, spark.sparkContext.defaultParallelism)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session, whose one executor is the calling process, may do without the setting.
    It uses the session's own file area, which Spark clears when the session stops.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = f"file:{SparkFiles.getRootDirectory()}/checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/wattlake/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once per application, like ``--py-files``."""
    package_dir = Path(__file__).resolve().parent
    archive_path = Path(
        SparkFiles.getRootDirectory(), "outgoing", f"{package_dir.name}-library.zip"
    )
    with _SHIP_LIBRARY_LOCK:
        if package_dir.is_dir() and not archive_path.exists():
            archive_path.parent.mkdir(exist_ok=True)
            with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
                for module_path in package_dir.rglob("*.py"):
                    archive.write(
                        module_path, module_path.relative_to(package_dir.parent)
                    )
            spark.sparkContext.addPyFile(archive_path.as_uri())


def _is_checkpoint(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().logical()
    return (
        plan.nodeName() == "LogicalRDD" and plan.rdd().getCheckpointFile().isDefined()
    )


def ensure_checkpointed(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage and survive executor loss.

    An already checkpointed DataFrame is returned unchanged.
    """
    get_shared_folder(df.sparkSession)
    return df if _is_checkpoint(df) else df.checkpoint()


def checkpoint_with_sums(
    df: DataFrame, *exprs: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Return the checkpointed DataFrame followed by the sum of each integer or Boolean expression.

    The sums are collected as observed metrics during the checkpoint write to avoid an extra scan.
    """
    observation_name = uuid.uuid4().hex
    sum_exprs = [F.sum(expr.cast("bigint")) for expr in exprs]
    observed_df = df if _is_checkpoint(df) else df.observe(observation_name, *sum_exprs)
    checkpointed_df = ensure_checkpointed(observed_df)
    metrics = observed_df._jdf.queryExecution().observedMetrics().get(observation_name)
    totals = (
        map(metrics.get().get, range(len(sum_exprs)))
        if metrics.isDefined()
        else checkpointed_df.agg(*sum_exprs).first()
    )
    return checkpointed_df, *(total or 0 for total in totals)


def stored(df: DataFrame) -> DataFrame:
    """Checkpoint and coalesce an unordered result that may be much smaller than its input.

    A checkpoint keeps one partition per upstream task. Coalescing by size, as a file scan does for
    small files, avoids launching many near-empty tasks each time the result is reused.
    """
    spark = df.sparkSession
    checkpointed_df = ensure_checkpointed(df)
    rdd = checkpointed_df._jdf.queryExecution().logical().rdd()
    parallelism = spark.sparkContext.defaultParallelism
    if rdd.getNumPartitions() <= parallelism:
        return checkpointed_df
    fs, checkpoint_path = resolve_hadoop_path(spark, rdd.getCheckpointFile().get())
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return checkpointed_df.coalesce(
        max(
            parallelism,
            fs.getContentSummary(checkpoint_path).getLength() // max_partition_bytes,
        )
    )


def create_no_overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that fails if the output path already exists."""
    return df.write.mode("errorifexists")


def staged(df: DataFrame) -> DataFrame:
    """Stage a DataFrame as Parquet; for large data, this is faster to re-read than a checkpoint."""
    staging_path = new_scratch_path(df.sparkSession, "staged")
    create_no_overwrite_writer(df).parquet(staging_path)
    return df.sparkSession.read.schema(df.schema).parquet(staging_path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for multiple actions. Lineage is kept, so lost blocks are recomputed."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], object]]
) -> None:
    """Run independent actions concurrently so that small stages do not leave cores idle."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
