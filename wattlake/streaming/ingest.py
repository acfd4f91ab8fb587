"""Streaming ingestion into the price table and its derived daily means."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wattlake.jobs.gold import refresh_daily_means
from wattlake.jobs.ingest import load_raw_records, replay
from wattlake.operators.cleaning import valid_records
from wattlake.sources.lake import Lake
from wattlake.streaming.runner import start_stream


def ingest_files(
    files_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Clean and upsert bronze files as they arrive, recording rejections in ``store.problems``."""
    stream_dir = lake.stream_dir("ingest_files")
    return start_stream(
        files_df,
        stream_dir,
        lambda batch_df: replay(lake.store, batch_df),
        trigger_interval,
    )


def ingest_records(
    raw_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest hourly prices from a stream with duplicate, revised and late records."""
    stream_dir = lake.stream_dir("ingest_records")
    return start_stream(
        raw_df,
        stream_dir,
        lambda batch_df: load_raw_records(lake.store, batch_df),
        trigger_interval,
    )


def maintain_daily_means(
    raw_df: DataFrame, lake: Lake, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert prices as in ``ingest_records`` and refresh the mean for each affected day."""

    def process_batch(batch_df: DataFrame) -> None:
        load_raw_records(lake.store, batch_df)
        refresh_daily_means(lake, valid_records(batch_df))

    return start_stream(
        raw_df, lake.stream_dir("daily_means"), process_batch, trigger_interval
    )
