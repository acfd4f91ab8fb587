"""CSV and Parquet I/O for exports. Both formats round-trip values exactly."""

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    substring_index,
    timestamp_diff,
    timestamp_micros,
    to_csv,
)

from wattlake.session import create_no_overwrite_writer, get_size_limit

# RFC 4180 quoting, whitespace preserved, nulls as empty fields, and microsecond UTC timestamps.
CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx",
}
# Allow multiline quoted fields and match the writer's representation of infinity.
CSV_READ_OPTIONS = {
    "multiLine": "true",
    "positiveInf": "Infinity",
    "negativeInf": "-Infinity",
}
# Spark lists up to this many folders sequentially before switching to one task per folder.
FOLDERS_PER_TASK = 32
# Opening a file takes about as long as parsing this much CSV; Spark's default is 4 MiB.
CSV_OPEN_COST_BYTES = 256 << 10


def format_csv_fields(df: DataFrame) -> DataFrame:
    """Format timestamp and double columns as strings that match the CSV writer's output."""
    timestamp_cols = [name for name, data_type in df.dtypes if data_type == "timestamp"]
    double_cols = [name for name, data_type in df.dtypes if data_type == "double"]
    return df.withColumns(
        {name: to_csv(struct(name), CSV_OPTIONS) for name in timestamp_cols}
        | {name: col(name).cast("string") for name in double_cols}
    )


def parse_csv_timestamp(col_name: str) -> Column:
    """Parse a CSV timestamp written by this module, avoiding the cost of pattern-based parsing."""
    timestamp_ntz = substring_index(col_name, "+00:00", 1).cast("timestamp_ntz")
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_micros(timestamp_diff("MICROSECOND", epoch, timestamp_ntz))


def write_files(
    df: DataFrame, folder: str, file_format: str, *partition_by: str
) -> None:
    """Write CSV or Parquet files to a new folder, preserving sort order across file names.

    CSV files have a row limit because multiline CSV cannot be split across read tasks.
    """
    row_limit_options = {
        "maxRecordsPerFile": get_size_limit(df.sparkSession, "csvFileRows")
    }
    options = CSV_OPTIONS | row_limit_options if file_format == "csv" else {}
    create_no_overwrite_writer(df).options(**options).save(
        folder, file_format, partitionBy=list(partition_by)
    )


def read_files(
    spark: SparkSession, folder: str, file_format: str, schema: str
) -> DataFrame:
    """Read a folder written by ``write_files`` with an explicit schema."""
    options = CSV_OPTIONS | CSV_READ_OPTIONS if file_format == "csv" else {}
    return spark.read.options(**options).load(folder, file_format, schema)


@contextmanager
def packed_csv_reads(spark: SparkSession, folder_count: int) -> Iterator[None]:
    """Temporarily configure Spark to list and read many small CSV files per task.

    By default, Spark starts one listing task per folder and one read task per few files.
    Settings already configured on the session are not overridden.
    """
    num_tasks = max(
        math.ceil(folder_count / FOLDERS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": num_tasks,
        "spark.sql.files.openCostInBytes": CSV_OPEN_COST_BYTES,
    }
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
