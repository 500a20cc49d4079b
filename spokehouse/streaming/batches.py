"""Helpers for reading the raw tables as a single stream and processing its micro-batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from spokehouse.feeds import Feed
from spokehouse.merging.arrivals import (
    FeedBatch,
    load_feed_batches,
    select_batch_metadata,
)
from spokehouse.operators.joins import union_all
from spokehouse.sources.scratch import scratch_scope
from spokehouse.warehouse import Warehouse

REFRESH_INTERVAL = "5 minutes"


def start(
    writer: DataStreamWriter, checkpoint_path: str, interval: str | None
) -> StreamingQuery:
    """Start a query that triggers every ``interval`` or, if it is None, processes the available data and stops."""
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


def start_foreach_batch(
    stream_df: DataFrame,
    checkpoint_path: str,
    handler: Callable[[DataFrame, str], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with each micro-batch and a label that stays the same if the batch is retried."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark):
            handler(batch_df, f"{query_id}-{batch_id}")

    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint_path, interval
    )


def start_raw_stream(
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    checkpoint_name: str,
    handler: Callable[[dict[Feed, FeedBatch]], None],
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler`` with the new rows of the raw tables, grouped by feed. Empty micro-batches are skipped."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        if feed_batches := load_feed_batches(batch_df, warehouse.spark, label):
            handler(feed_batches)

    metadata_df = union_all(
        select_batch_metadata(warehouse.raw(feed).stream(), feed) for feed in feeds
    )
    return start_foreach_batch(
        metadata_df, warehouse.checkpoint(checkpoint_name), process_batch, interval
    )
