"""Helpers for running NumPy and Arrow code inside Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wattlake.session import ship_library

# Vectorised code uses tens of bytes per byte of text, and is fastest when that fits in CPU cache.
SLICE_BYTES = 1 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under a power of two, since Arrow's buffers grow by doubling.
BATCH_BYTES = 2_000_000

Batches = Iterator[pa.RecordBatch]
Columns = dict[str, pa.Array | np.ndarray | list]


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to ``BATCH_BYTES``, unless the session already sets a limit.

    A task holds several copies of its batch outside the JVM heap, where Spark cannot spill them.
    For text data, the default batch size adds up to hundreds of megabytes per core.
    """
    if spark.conf.get(BATCH_SETTING, None) is not None:
        yield
        return
    spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def map_partitions(
    df: DataFrame,
    func: Callable[[Batches], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields dicts of column name to values."""
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        # Workers are reused, and Arrow would otherwise retain freed memory while they are idle.
        pa.default_memory_pool().release_unused()

    ship_library(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def slice_batch(
    batch: pa.RecordBatch, column: str, slice_bytes: int = SLICE_BYTES
) -> Batches:
    """Split a batch on row boundaries into slices with about ``slice_bytes`` in ``column``."""
    ends = np.cumsum(pc.binary_length(batch[column]).to_numpy() + 1)
    starts = np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1))
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Replace the ``text`` column, which must be non-null, with the columns ``func`` returns."""
    passthrough_fields = [field for field in df.schema if field.name != "text"]
    names = [field.name for field in passthrough_fields]

    def transform(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for chunk in slice_batch(batch, "text", slice_bytes):
                yield {name: chunk[name] for name in names} | func(
                    chunk["text"].cast(pa.string())
                )

    return map_partitions(
        df, transform, StructType([*passthrough_fields, *StructType.fromDDL(schema)])
    )


def sum_arrays(
    df: DataFrame, func: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``func`` element-wise over all batches, first per partition and then in Spark."""

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = sum(map(func, batches), np.zeros(shape)).ravel()
        nonzero_indices = np.flatnonzero(total)
        yield {"cell": nonzero_indices, "value": total[nonzero_indices]}

    partial_sums = map_partitions(df, sum_partition, "cell bigint, value double")
    cell_sums = (
        partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    total = np.zeros(shape)
    total.flat[cell_sums["cell"].to_numpy()] = cell_sums["value"].to_numpy()
    return total
