"""Start a streaming query whose micro-batches update tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start_stream(
    stream_df: DataFrame,
    stream_dir: str,
    process_batch: Callable[[DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch of new and updated rows to ``process_batch``.

    The query resumes from its checkpoint under ``stream_dir``. With a ``trigger_interval`` such
    as ``"1 minute"``, it runs indefinitely; otherwise it processes all available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(lambda batch_df, _: process_batch(batch_df))
        .outputMode("update")
        .option("checkpointLocation", f"{stream_dir}/progress")
        .trigger(**trigger)
        .start()
    )
