"""Streaming ingestion into the raw tables, and replication from them to consumers."""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.feeds import FEEDS, Feed
from spokehouse.functions.times import utc_now
from spokehouse.jobs.raw_layer import (
    log_load,
    exclude_loaded_files,
    report_hidden_files,
    count_rows_per_file,
    store_delivery,
)
from spokehouse.layers.audit import SESSION_CALLER, Caller
from spokehouse.session import run_concurrently
from spokehouse.sources.landing import Landing
from spokehouse.sources.records import ParsedLines, parse_lines
from spokehouse.sources.scratch import materialize
from spokehouse.streaming.batches import REFRESH_INTERVAL, start_foreach_batch, start
from spokehouse.warehouse import Warehouse


def _exclude_loaded_files(parsed: ParsedLines, warehouse: Warehouse) -> ParsedLines:
    """Filter out files that are already in the raw tables. There are none unless a batch is reprocessed."""
    path_ranges = (
        parsed.lines.groupBy("feed")
        .agg(F.min("file_path"), F.max("file_path"))
        .collect()
    )
    # When file names contain dates, filtering on their range lets the scan skip all older loads.
    range_filters = {
        name: F.col("_source_file").between(min_path, max_path)
        for name, min_path, max_path in path_ranges
    }
    raw_tables = warehouse.raw_tables()
    loaded_df = count_rows_per_file(
        {
            feed: df.filter(range_filters.get(feed.name, F.lit(False)))
            for feed, df in raw_tables.items()
        }
    )
    if loaded_df.join(
        parsed.lines.select("file_path").distinct(), "file_path"
    ).isEmpty():
        return parsed
    return ParsedLines(exclude_loaded_files(parsed.lines, materialize(loaded_df)))


def load_files_as_they_land(
    landing: Landing,
    warehouse: Warehouse,
    every: str | None = REFRESH_INTERVAL,
    caller: Caller = SESSION_CALLER,
    clock: Callable[[], datetime] = utc_now,
) -> StreamingQuery:
    """Append each new file to its raw table exactly once, leaving the source file in place.

    Files already in the raw tables are skipped, so the load is idempotent if a micro-batch is retried or the
    batch loader has already ingested them. Corrections must therefore use a new file name. Files that Spark cannot
    list are reported at startup and on each load.
    """

    def load_batch(lines_df: DataFrame, _label: str) -> None:
        loaded_at = clock()
        store_delivery(
            _exclude_loaded_files(parse_lines(lines_df), warehouse),
            warehouse,
            loaded_at,
        )
        write_audit_log = partial(log_load, warehouse, loaded_at, caller)
        run_concurrently(
            warehouse.spark, [write_audit_log, partial(report_hidden_files, landing)]
        )

    report_hidden_files(landing)
    return start_foreach_batch(
        landing.stream_lines(), warehouse.checkpoint("landing"), load_batch, every
    )


def replicate_raw_tables(
    warehouse: Warehouse, target_path: str, every: str | None = REFRESH_INTERVAL
) -> list[StreamingQuery]:
    """Copy the existing and future rows of each raw table exactly once to ``<target_path>/<table name>``."""

    def start_replication(feed: Feed) -> StreamingQuery:
        writer = (
            warehouse.raw(feed)
            .stream()
            .writeStream.option("path", f"{target_path}/{feed.raw_table}")
        )
        return start(
            writer.format("parquet"), f"{target_path}/checkpoints/{feed.name}", every
        )

    return [start_replication(feed) for feed in FEEDS]
