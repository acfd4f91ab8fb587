"""Helpers to parallelize expensive per-row parsing and avoid re-evaluating it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20


def evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace columns so that later filters reuse their values.

    Catalyst pushes a filter below a projection by inlining the projected expressions, which would
    repeat a parse for every predicate on its result. A generator that yields exactly one row
    blocks this predicate pushdown.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [name for name in rows.columns if name not in columns]
    return rows.select(*passthrough_columns, inline(array(values)))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's file-based size estimate for a DataFrame without running a job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(rows: DataFrame, unique_key: str) -> DataFrame:
    """Repartition an input that is too small on disk to give even half the cores a split.

    Payloads compress so well that one split can take seconds to parse. Larger inputs and streaming
    DataFrames are returned unchanged.
    """
    if rows.isStreaming:
        return rows
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(rows) < num_cores * MIN_SPLIT_BYTES // 2
    return rows.repartition(num_cores, unique_key) if is_small else rows
