"""Test helpers for overriding session config, collecting stage metrics and checking file pruning."""

import uuid
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq

# Lower the size thresholds so that tiny tables exercise the large-table code paths.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.wattlake.hotKeyRows": "100",
    "spark.wattlake.blockRows": "500",
    "spark.wattlake.smallFileBytes": "0",
}
# Write one file per shuffle partition and treat every file as full-sized.
MANY_FULL_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.wattlake.smallFileBytes": "0",
}
# Run many tasks per shuffle, regardless of row count.
MANY_TASKS_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "50",
}


@contextmanager
def finished_stages(spark):
    """Yield a list that is populated on exit with metrics for the stages run in the block."""
    sc = spark.sparkContext
    tag = uuid.uuid4().hex
    stages = []
    sc.addJobTag(tag)
    try:
        yield stages
    finally:
        sc.removeJobTag(tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    # In a long-running session, Spark quickly evicts skipped stages from the status store.
    retained_ids = filter(tracker.getStageInfo, stage_ids)
    stages.extend(map(jvm_sc.statusStore().lastStageAttempt, retained_ids))


@contextmanager
def configured(spark, settings: dict[str, str]):
    original = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def unreadable_but_for(table, zone: str):
    """Temporarily zero out the table's files that have no rows for `zone`, and yield their URIs."""
    files = {
        uri: Path(uri.removeprefix("file://")) for uri in table.read().inputFiles()
    }
    zones = {
        uri: pq.ParquetFile(path).read()["zone"].to_pylist()
        for uri, path in files.items()
    }
    backups = {
        uri: path.read_bytes() for uri, path in files.items() if zone not in zones[uri]
    }
    for uri, content in backups.items():
        files[uri].write_bytes(bytes(len(content)))
    try:
        yield set(backups)
    finally:
        for uri, content in backups.items():
            files[uri].write_bytes(content)
