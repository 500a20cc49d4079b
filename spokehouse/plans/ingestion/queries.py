"""Ingestion queries. Source files are first restored to a landing folder from the line archive."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import CSV, FEEDS, NDJSON, RENTALS, USERS, Feed
from spokehouse.functions.line_formats import json_kind, extract_json_string
from spokehouse.functions.times import timestamp_literal
from spokehouse.jobs import batch, raw_layer
from spokehouse.layers.audit import LOADER_CALLER, Caller
from spokehouse.operators.joins import union_all
from spokehouse.plans.context import AS_OF, create_scratch_warehouse
from spokehouse.session import run_concurrently
from spokehouse.sources import archive, records
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.landing import FORMATS, Landing, is_readable
from spokehouse.sources.scratch import new_scratch_path


def _restore_landing(
    spark: SparkSession,
    folder: str,
    feeds: Sequence[Feed] = FEEDS,
    formats: Sequence[str] = FORMATS,
) -> Landing:
    """Restore the archived files for the given feeds and formats to a new landing folder."""
    lines_df = (
        Inputs(spark, folder)
        .landed_lines()
        .filter(is_readable(F.col("file_path"), feeds, formats))
    )
    return archive.restore_archive(lines_df, Landing(spark, new_scratch_path(spark)))


def ingest_csv(spark: SparkSession, folder: str, feed: Feed = USERS) -> DataFrame:
    """Parse a feed's CSV files and return the loadable rows with all fields as strings."""
    return records.parse_lines(
        _restore_landing(spark, folder, [feed], [CSV]).readable_lines()
    ).rows(feed)


def ingest_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the rental NDJSON files and return the loadable rows, flattened, with all fields as strings."""
    return records.parse_lines(
        _restore_landing(spark, folder, [RENTALS], [NDJSON]).readable_lines()
    ).rows(RENTALS)


def ingest_feed(
    spark: SparkSession, folder: str, feed: Feed = RENTALS, run_time: datetime = AS_OF
) -> DataFrame:
    """Load all of a feed's files into one raw table, regardless of folder, format or compression."""
    parsed_lines = records.parse_lines(
        _restore_landing(spark, folder, [feed]).readable_lines()
    )
    table = create_scratch_warehouse(spark).raw(feed)
    table.append(
        parsed_lines.rows(feed).withColumn("_loaded_at", timestamp_literal(run_time))
    )
    return table.read()


def ingest_rejects(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Load every readable file and return the quarantined lines."""
    warehouse = create_scratch_warehouse(spark)
    parsed_lines = records.parse_lines(_restore_landing(spark, folder).readable_lines())
    raw_layer.store_delivery(parsed_lines, warehouse, run_time)
    return warehouse.rejects().read()


def ingest_variant(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Store the raw rental JSON payloads and extract the fields that the fixed schema does not cover."""
    warehouse = create_scratch_warehouse(spark)
    payload = F.col("payload")
    raw_layer.store_raw_json(
        _restore_landing(spark, folder, [RENTALS], [NDJSON]), warehouse, run_time
    )
    payloads_df = warehouse.payloads().read()
    return payloads_df.select(
        *records.POSITION_SCHEMA,
        "payload",
        json_kind(payload).alias("json_kind"),
        F.array_join(records.extra_members(payload, RENTALS), ",").alias(
            "extra_members"
        ),
        extract_json_string(payload, "app", "version").alias("app_version"),
    )


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """List the landed files with their size, upload time and load status."""
    inputs = Inputs(spark, folder)
    loaded_paths_df = union_all(
        raw_df.select("_source_file") for raw_df in inputs.raw_tables().values()
    )
    return archive.build_inventory(inputs.landed_lines(), loaded_paths_df)


def load_raw_layer(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Append the landed files to a copy of the raw tables, each only once, and return the load report."""
    warehouse = create_scratch_warehouse(spark)
    copy_raw_tables = partial(
        raw_layer.append_raw_rows, Inputs(spark, folder).raw_tables(), warehouse
    )
    landing, _ = run_concurrently(
        spark, [partial(_restore_landing, spark, folder), copy_raw_tables]
    )
    return raw_layer.load_raw_layer(landing, warehouse, run_time)


def audit_log(
    spark: SparkSession, folder: str, caller: Caller = LOADER_CALLER
) -> DataFrame:
    """Backfill and return the audit log of past loads, including the table size after each load."""
    log = create_scratch_warehouse(spark).audit_log()
    raw_layer.log_past_loads(Inputs(spark, folder).raw_tables(), log, caller)
    return log.read()


def files_to_kpis(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Run the end-to-end pipeline on the landed files and return the headline metrics of the five KPIs."""
    return batch.run_pipeline(
        spark,
        _restore_landing(spark, folder).folder.uri,
        new_scratch_path(spark),
        run_time,
    )
