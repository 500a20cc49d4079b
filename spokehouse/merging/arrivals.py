"""Batches of incoming raw rows to merge in a single refresh."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import FEEDS, Feed
from spokehouse.functions.text import blank_to_null
from spokehouse.functions.times import timestamp_literal
from spokehouse.layers.validation import (
    cast_and_validate,
    drop_blank_keys,
    validate,
    validate_each_load,
)
from spokehouse.operators.sifting import split_by_bloom_filter
from spokehouse.sources.folders import source_file_uri
from spokehouse.sources.tables import read_parquet


@dataclass(frozen=True)
class FeedBatch:
    """New rows from one feed. ``label`` identifies the refresh and is stable across retries.

    If ``run_time`` is set, all rows take effect at that time. Otherwise each load takes effect at its own load time.
    """

    feed: Feed
    raw: DataFrame
    label: str
    run_time: datetime | None
    first_load: datetime
    latest_load: datetime
    least_key: str | None
    greatest_key: str | None

    def records(self) -> DataFrame:
        if self.run_time:
            return validate(self.raw, self.feed, timestamp_literal(self.run_time))
        return validate_each_load(self.raw, self.feed)

    def typed(self) -> DataFrame:
        """Like :meth:`records`, but skips deduplication and its shuffle. The keys must already be unique."""
        validated_at = (
            timestamp_literal(self.run_time) if self.run_time else F.col("_loaded_at")
        )
        return cast_and_validate(
            drop_blank_keys(self.raw, self.feed), self.feed, validated_at
        )

    def ids(self, column: str) -> DataFrame:
        return self.raw.select(F.trim(column).alias(column))

    def resent(self, stored_df: DataFrame) -> DataFrame:
        """Return the rows of one of the feed's tables whose keys also appear in this batch.

        Stored files are sorted by key, so with sequential IDs the range filter lets the scan skip most files.
        """
        key = self.feed.key
        in_range_df = stored_df.filter(
            F.col(key).between(F.lit(self.least_key), F.lit(self.greatest_key))
        )
        return split_by_bloom_filter(in_range_df, self.ids(key)).candidates.join(
            self.ids(key), key, "left_semi"
        )


def select_batch_metadata(raw_df: DataFrame, feed: Feed) -> DataFrame:
    """Select the columns that :func:`load_feed_batches` needs from a batch or streaming read of raw rows."""
    key = blank_to_null(feed.key).alias("key")
    file_uri = source_file_uri().alias("file")
    return raw_df.select(F.lit(feed.name).alias("feed"), file_uri, "_loaded_at", key)


def load_feed_batches(
    metadata_df: DataFrame,
    spark: SparkSession,
    label: str,
    run_time: datetime | None = None,
) -> dict[Feed, FeedBatch]:
    """Read each feed's source files. Unlike a micro-batch, a file scan has a known size and supports pruning."""
    feed_stats = metadata_df.groupBy("feed").agg(
        F.collect_set("file"),
        F.min("_loaded_at"),
        F.max("_loaded_at"),
        F.min("key"),
        F.max("key"),
    )
    feeds_by_name = {feed.name: feed for feed in FEEDS}
    feed_batches = {}
    for name, files, *bounds in feed_stats.collect():
        feed = feeds_by_name[name]
        feed_batches[feed] = FeedBatch(
            feed, read_parquet(spark, feed.raw_schema, *files), label, run_time, *bounds
        )
    return feed_batches
