"""Ingestion of landing files into the raw tables."""

import logging
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.feeds import ENTITY_FEEDS, FEEDS, NDJSON, RENTALS, Feed
from spokehouse.functions.times import timestamp_literal
from spokehouse.layers import quality
from spokehouse.layers.audit import (
    SESSION_CALLER,
    Caller,
    build_audit_entries,
    cumulative_row_counts,
)
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.session import run_concurrently
from spokehouse.sources.landing import Landing, feed_from_path, is_readable
from spokehouse.sources.records import ParsedLines, parse_lines, extract_json_payloads
from spokehouse.sources.scratch import materialize, new_scratch_path, scratch_scope
from spokehouse.sources.tables import AppendTable
from spokehouse.warehouse import Warehouse

logger = logging.getLogger(__name__)

FILES_PER_BATCH = 10_000

_FILE_KEY_COLUMNS = ["table_name", "file_path"]


def count_rows_per_file(raw: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count raw rows per source file, returning ``table_name``, ``file_path`` and ``count``."""
    files = quality.union_feed_reports(
        raw, lambda rows, _: rows.selectExpr("_source_file AS file_path")
    )
    return files.groupBy(*_FILE_KEY_COLUMNS).count()


def _with_table_name(files: DataFrame) -> DataFrame:
    return files.withColumn(
        "table_name", F.concat(F.lit("raw_"), feed_from_path(F.col("file_path")))
    )


def exclude_loaded_files(files: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Filter out files, or their lines, that are in ``loaded_files``, the output of :func:`count_rows_per_file`."""
    return lookup_join(
        _with_table_name(files), loaded_files, _FILE_KEY_COLUMNS, "left_anti"
    ).drop("table_name")


def _append_new_files(table: AppendTable, rows: DataFrame) -> None:
    """Append only the rows whose source file is not yet in the table."""
    loaded_files = table.read().select("_source_file").distinct()
    table.append(lookup_join(rows, loaded_files, ["_source_file"], "left_anti"))


def append_raw_rows(
    raw: Mapping[Feed, DataFrame], warehouse: Warehouse, label: str | None = None
) -> None:
    """Append rows that already have lineage columns to the raw tables. Idempotent per ``label``, if one is given."""
    run_concurrently(
        warehouse.spark,
        [
            partial(warehouse.raw(feed).append, rows, label)
            for feed, rows in raw.items()
        ],
    )


def store_delivery(
    delivery: ParsedLines, warehouse: Warehouse, loaded_at: datetime
) -> None:
    """Append a batch of parsed files to the quarantine and raw tables.

    A file counts as loaded once its rows are in its raw table, so the quarantine is written first. Rentals are
    written last, so that readers never see them without the bikes and stations from the same batch.
    """
    quarantine_task = partial(
        _append_new_files, warehouse.rejects(), delivery.rejects()
    )
    feeds, _ = run_concurrently(warehouse.spark, [delivery.feeds, quarantine_task])
    for feed_group in (ENTITY_FEEDS, [RENTALS]):
        rows_by_feed = {
            feed: delivery.rows(feed).withColumn(
                "_loaded_at", timestamp_literal(loaded_at)
            )
            for feed in feed_group
            if feed in feeds
        }
        append_raw_rows(rows_by_feed, warehouse)


def store_raw_json(landing: Landing, warehouse: Warehouse, loaded_at: datetime) -> None:
    """Store the unflattened rental JSON payloads, skipping files that are already stored."""
    payloads = extract_json_payloads(landing.readable_lines([RENTALS], [NDJSON]))
    _append_new_files(
        warehouse.payloads(),
        payloads.withColumn("_loaded_at", timestamp_literal(loaded_at)),
    )


def log_load(
    warehouse: Warehouse,
    loaded_at: datetime,
    caller: Caller,
    sizes: DataFrame | None = None,
) -> None:
    """Write each raw table's ``row_count`` to the audit log. Rows are counted unless ``sizes`` is provided."""
    sizes = sizes or quality.union_feed_reports(
        warehouse.raw_tables(), quality.row_count
    )
    log = warehouse.audit_log()
    log.append(
        build_audit_entries(
            log.read(),
            sizes.withColumn("_loaded_at", timestamp_literal(loaded_at)),
            caller,
        )
    )


def log_past_loads(
    raw: Mapping[Feed, DataFrame], log: AppendTable, caller: Caller = SESSION_CALLER
) -> None:
    """Backfill the audit log with any missing loads found in the raw tables' lineage columns."""
    loads = quality.union_feed_reports(
        raw, lambda rows, _: rows.select("_loaded_at")
    ).groupBy("table_name", "_loaded_at")
    log.append(
        build_audit_entries(log.read(), cumulative_row_counts(loads.count()), caller)
    )


def report_hidden_files(landing: Landing) -> None:
    """Warn about landing files that Spark cannot list. They are not loaded until their names are escaped."""
    if (hidden_bytes := landing.hidden_bytes()) > 0:
        logger.warning(
            "%d bytes in %s are hidden by a leading _ or . and wait",
            hidden_bytes,
            landing.folder.uri,
        )


def _iter_file_batches(files: DataFrame, batch_size: int) -> Iterator[list[str]]:
    """Yield the URIs of up to ``batch_size`` files at a time, keeping all parts of a file in the same batch."""
    parts = files.select("file_path", "uri").orderBy("file_path").toLocalIterator()
    parts_by_file = groupby(parts, lambda part: part.file_path)
    while uris := [
        part.uri
        for _, file_parts in islice(parts_by_file, batch_size)
        for part in file_parts
    ]:
        yield uris


def load_raw_layer(
    landing: Landing,
    warehouse: Warehouse,
    run_time: datetime,
    caller: Caller = SESSION_CALLER,
    files_per_delivery: int = FILES_PER_BATCH,
) -> DataFrame:
    """Load all new, readable files into the raw tables, update the audit log, and return a per-table load report.

    The raw tables are scanned once, to count rows per file. The report and audit log add this run's rows to those counts.
    """
    spark = warehouse.spark
    files = landing.files().filter(is_readable(F.col("file_path")))
    count_existing_task = partial(
        materialize, count_rows_per_file(warehouse.raw_tables())
    )
    existing_counts, _ = run_concurrently(
        spark, [count_existing_task, partial(report_hidden_files, landing)]
    )

    line_counts = AppendTable(
        spark,
        new_scratch_path(spark),
        {"table_name": "string", "loaded": "bigint", "rejected": "bigint"},
    )
    for uris in _iter_file_batches(
        exclude_loaded_files(files, existing_counts), files_per_delivery
    ):
        with scratch_scope(spark):
            batch = parse_lines(landing.lines(uris))
            count_exprs = F.count_if(F.isnull("fault")).alias("loaded"), F.count(
                "fault"
            ).alias("rejected")
            count_lines_task = partial(
                line_counts.append,
                _with_table_name(batch.lines).groupBy("table_name").agg(*count_exprs),
            )
            run_concurrently(
                spark,
                [partial(store_delivery, batch, warehouse, run_time), count_lines_task],
            )

    report = materialize(_build_load_report(files, existing_counts, line_counts.read()))
    log_load(
        warehouse,
        run_time,
        caller,
        report.selectExpr("table_name", "rows_after AS row_count"),
    )
    return report


def _build_load_report(
    files: DataFrame, existing_counts: DataFrame, line_counts: DataFrame
) -> DataFrame:
    table_names = F.explode(F.lit([feed.raw_table for feed in FEEDS])).alias(
        "table_name"
    )
    file_stats = (
        union_all(
            [
                existing_counts,
                _with_table_name(files.selectExpr("file_path", "1 AS landed")),
            ]
        )
        .groupBy(*_FILE_KEY_COLUMNS)
        .agg(F.sum("count").alias("before"), F.sum("landed").alias("landed"))
    )
    in_landing = F.isnotnull("landed")
    already_loaded = F.isnotnull("before")

    def sum_or_zero(rows: str) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0))

    by_table = union_all(
        [files.sparkSession.range(1).select(table_names), file_stats, line_counts]
    ).groupBy("table_name")
    return by_table.agg(
        F.count_if(in_landing & ~already_loaded).alias("files_loaded"),
        F.count_if(in_landing & already_loaded).alias("files_skipped"),
        sum_or_zero("before").alias("rows_before"),
        sum_or_zero("loaded").alias("rows_loaded"),
        sum_or_zero("rejected").alias("rows_rejected"),
        (sum_or_zero("before") + sum_or_zero("loaded")).alias("rows_after"),
    )
