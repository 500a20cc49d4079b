"""Batch pipelines that span multiple layers."""

import logging
from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.feeds import BIKES, FEEDS, RENTALS, STATIONS, Feed
from spokehouse.functions.times import timestamp_literal, utc_now
from spokehouse.jobs.curated_layer import update_dimension, update_facts
from spokehouse.jobs.progress import get_next_run_label, get_pending_files
from spokehouse.jobs.raw_layer import load_raw_layer, log_past_loads
from spokehouse.jobs.validated_layer import validate_feed
from spokehouse.layers.anomalies import (
    DEFAULT_POLICY,
    ReferenceData,
    ScoringPolicy,
    build_scoring_assembly,
    station_sites,
)
from spokehouse.layers.audit import SESSION_CALLER, Caller
from spokehouse.layers.dimensions import DIMENSIONS, Dimension
from spokehouse.layers.facts import build_fact_assembly
from spokehouse.layers.star import headline_metrics, publish
from spokehouse.layers.validation import filter_valid_records, validate, with_admission
from spokehouse.layers.verification import (
    curated_row_counts,
    find_fact_discrepancies,
    orphan_counts,
)
from spokehouse.merging.arrivals import load_feed_batches, select_batch_metadata
from spokehouse.merging.star_schema import merge_feed_batches
from spokehouse.operators.joins import union_all
from spokehouse.session import run_concurrently
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.landing import Landing
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.tables import read_parquet
from spokehouse.warehouse import Warehouse

logger = logging.getLogger(__name__)


def refresh_dimension(
    raw: Mapping[Feed, DataFrame],
    dimension: Dimension,
    warehouse: Warehouse,
    run_time: datetime,
) -> None:
    """Validate a dimension's feed and merge the result into the dimension table."""
    validate_feed(raw, dimension.feed, warehouse, run_time)
    update_dimension(warehouse, dimension)


def refresh_tables(
    raw: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    run_time: datetime,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> None:
    """Update the validated and curated tables. Dimension builds run concurrently with rental scoring."""
    rentals_task = partial(validate_feed, raw, RENTALS, warehouse, run_time, policy)
    dimension_tasks = [
        partial(refresh_dimension, raw, dimension, warehouse, run_time)
        for dimension in DIMENSIONS
    ]
    run_concurrently(warehouse.spark, [rentals_task, *dimension_tasks])
    update_facts(warehouse, run_time)


def run_full_refresh(
    inputs: Inputs,
    warehouse: Warehouse,
    run_time: datetime,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> None:
    """Update the tables from all raw rows and mark their files as processed, so incremental refreshes skip them."""
    # List files first, so that one arriving mid-run is merged again later (which is harmless) instead of being missed.
    pending_files = get_pending_files(inputs, warehouse).withColumn(
        "run_time", timestamp_literal(run_time)
    )
    refresh_tables(inputs.raw_tables(), warehouse, run_time, policy)
    warehouse.taken_files().append(pending_files, get_next_run_label(warehouse))


def _merge_files(
    files: DataFrame,
    inputs: Inputs,
    warehouse: Warehouse,
    label: str,
    policy: ScoringPolicy,
) -> None:
    spark = warehouse.spark
    file_rows = files.collect()
    metadata_dfs = (
        select_batch_metadata(read_parquet(spark, feed.raw_schema, *uris), feed)
        for feed in FEEDS
        if (uris := [file.uri for file in file_rows if file.feed == feed.name])
    )
    reference_data = ReferenceData(
        inputs.raw(BIKES), station_sites(inputs.raw(STATIONS))
    )
    with scratch_scope(spark):
        merge_feed_batches(
            warehouse,
            load_feed_batches(
                union_all(metadata_dfs), spark, label, file_rows[0].run_time
            ),
            reference_data,
            policy,
        )


def refresh_star_schema(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    run_time: datetime,
    caller: Caller = SESSION_CALLER,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Incrementally merge unprocessed raw rows, log their loads, and return the curated tables' row counts.

    An interrupted run is resumed first, using the files it claimed and its original run time.
    """
    inputs = Inputs(spark, raw_folder)
    warehouse = Warehouse(spark, output_folder)
    while not (pending_files := get_pending_files(inputs, warehouse)).isEmpty():
        label = get_next_run_label(warehouse)
        is_resumed_run = warehouse.claimed_files().has(label)
        files = warehouse.claimed_files().append(
            pending_files.withColumn("run_time", timestamp_literal(run_time)), label
        )
        audit_task = partial(
            log_past_loads, inputs.raw_tables(), warehouse.audit_log(), caller
        )
        run_concurrently(
            spark,
            [
                partial(_merge_files, files, inputs, warehouse, label, policy),
                audit_task,
            ],
        )
        warehouse.taken_files().append(files, label)
        if not is_resumed_run:
            break
    return curated_row_counts(warehouse.star())


def reconcile_facts(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Return the rentals whose stored fact differs from what a full refresh would write. No table is modified."""
    raw = Inputs(spark, raw_folder).raw_tables()
    warehouse = Warehouse(spark, output_folder)
    validated_df = validate(raw[RENTALS], RENTALS, timestamp_literal(utc_now()))
    scored = build_scoring_assembly(
        validated_df, [RENTALS.key], raw[BIKES], raw[STATIONS], policy.limits
    )
    expected_df = filter_valid_records(
        with_admission(
            build_fact_assembly(scored, warehouse.current_versions()).joined(),
            policy.strict,
        )
    )
    return find_fact_discrepancies(warehouse.facts().read(), expected_df)


def check_orphans(warehouse: Warehouse) -> dict[str, int]:
    """Run the three orphan checks and log the violation counts. Orphans are expected and do not fail the job."""
    violation_counts = dict(orphan_counts(warehouse.star()).collect())
    for check, violations in violation_counts.items():
        logger.info("%s: %d", check, violations)
    return violation_counts


def build_star_schema(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    run_time: datetime,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build, check and publish the curated tables and views from the raw tables. Return the tables' row counts."""
    warehouse = Warehouse(spark, output_folder)
    run_full_refresh(Inputs(spark, input_folder), warehouse, run_time, policy)
    star = warehouse.star()
    run_concurrently(
        spark, [partial(check_orphans, warehouse), partial(publish, star, run_time)]
    )
    return curated_row_counts(star)


def run_pipeline(
    spark: SparkSession,
    landing_folder: str,
    output_folder: str,
    run_time: datetime,
    caller: Caller = SESSION_CALLER,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Run the pipeline end to end, from landing files to published views, and return the headline KPI metrics."""
    warehouse = Warehouse(spark, output_folder)
    load_raw_layer(Landing(spark, landing_folder), warehouse, run_time, caller)
    run_full_refresh(Inputs(spark, warehouse.raw_folder()), warehouse, run_time, policy)
    return headline_metrics(publish(warehouse.star(), run_time))
