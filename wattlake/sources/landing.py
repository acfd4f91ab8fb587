"""Batch and streaming readers for a landing folder of payload files.

Spark's file sources skip hidden and empty files and read each path only once, so they would miss
unexpected files and re-fetched days. Instead, one task lists the folder and the file names are
distributed across read tasks.
"""

import time
from collections.abc import Iterator
from contextlib import suppress
from itertools import batched

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from wattlake.session import ship_library, get_shuffle_partitions
from wattlake.sources.paths import resolve_arrow_uri

_LISTING_SCHEMA = "file_name string, micros bigint, size bigint"
_NAMES_PER_BATCH = 10_000
_FILES_PER_BATCH = 100


def _list_folder(uri: str) -> Iterator[pa.RecordBatch]:
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    entries = (
        {
            "file_name": entry.base_name,
            "micros": entry.mtime_ns // 1_000,
            "size": entry.size,
        }
        for entry in fs.get_file_info(pyarrow.fs.FileSelector(path))
        if entry.is_file
    )
    for chunk in batched(entries, _NAMES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(chunk))


def _read_files(uri: str, listing: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Read the listed files, skipping any removed since listing, such as temporary files."""
    fs, path = pyarrow.fs.FileSystem.from_uri(uri)
    for entry in (entry for batch in listing for entry in batch.to_pylist()):
        file_path = f"{path}/{entry['file_name']}"
        with suppress(FileNotFoundError), fs.open_input_file(file_path) as file:
            yield entry | {"content": file.read()}


def _with_file_contents(listing_df: DataFrame, uri: str) -> DataFrame:
    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(_read_files(uri, batches), _FILES_PER_BATCH):
            yield pa.RecordBatch.from_pylist(list(chunk))

    return listing_df.mapInArrow(
        read_contents, f"{_LISTING_SCHEMA}, content binary"
    ).select(
        "file_name",
        timestamp_micros("micros").alias("modified_at"),
        col("content").cast("string"),
    )


def read_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder as one row per file, including hidden and empty files."""
    ship_library(spark)
    uri = resolve_arrow_uri(spark, folder)
    listing_df = spark.range(0, 1, 1, 1).mapInArrow(
        lambda _: _list_folder(uri), _LISTING_SCHEMA
    )
    return _with_file_contents(
        listing_df.repartition(get_shuffle_partitions(spark), "file_name"), uri
    )


class _FolderListingStreamReader(DataSourceStreamReader):
    """Stream reader that lists the entire folder on every micro-batch."""

    def __init__(self, uri: str):
        self._uri = uri

    def initialOffset(self) -> dict:
        return {"polled_at": 0}

    def latestOffset(self) -> dict:
        return {"polled_at": time.time_ns()}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [InputPartition(self._uri)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        return _list_folder(partition.value)


class FolderListingDataSource(DataSource):
    """Streaming data source for folder listings."""

    def schema(self) -> str:
        return _LISTING_SCHEMA

    def streamReader(self, schema) -> _FolderListingStreamReader:
        return _FolderListingStreamReader(self.options["uri"])


def stream_json_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Stream files as they arrive, and again whenever their modification time or size changes.

    Stateful deduplication ensures that each version of a file is read only once.
    """
    ship_library(spark)
    spark.dataSource.register(FolderListingDataSource)
    uri = resolve_arrow_uri(spark, folder)
    listing_df = (
        spark.readStream.format(FolderListingDataSource.name())
        .option("uri", uri)
        .load()
    )
    return _with_file_contents(listing_df.dropDuplicates(), uri)
