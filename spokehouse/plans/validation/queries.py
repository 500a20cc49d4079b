"""Queries that build, merge and compare validated tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.feeds import BIKES, RENTALS, STATIONS, USERS, Feed
from spokehouse.jobs import validated_layer
from spokehouse.layers import quality
from spokehouse.layers.snapshot import Snapshot
from spokehouse.layers.validation import (
    ADMISSION_SCHEMA,
    RECENCY_SCHEMA,
    record_schema,
    rules_of,
    compare_admission_rules,
)
from spokehouse.operators import upsert
from spokehouse.plans.context import (
    AS_OF,
    MID_MONTH,
    create_scratch_warehouse,
    load_snapshot,
)
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.sources.tables import PartitionedTable
from spokehouse.warehouse import BY_START_DATE


def _build_validated_records(
    spark: SparkSession, folder: str, feed: Feed, run_time: datetime
) -> DataFrame:
    table = validated_layer.validate_feed(
        Inputs(spark, folder).raw_tables(),
        feed,
        create_scratch_warehouse(spark),
        run_time,
    )
    return table.read().drop("_validated_at", *RECENCY_SCHEMA, *ADMISSION_SCHEMA)


def validate_stations(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the latest typed record per station, marked invalid if its coordinates are out of range."""
    return _build_validated_records(spark, folder, STATIONS, run_time)


def validate_bikes(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the latest typed record per bike, with the odometer sign corrected.

    A record is marked invalid if its battery level is not a valid percentage.
    """
    return _build_validated_records(spark, folder, BIKES, run_time)


def validate_users(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the latest standardized record per rider, marked invalid if its email address is malformed."""
    return _build_validated_records(spark, folder, USERS, run_time)


def validate_rentals(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Return the latest typed and scored record per rental, marked invalid if it ends before it starts."""
    return _build_validated_records(spark, folder, RENTALS, run_time)


def validate_rentals_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each rental passes the default and the strict admission rules."""
    checked_df = compare_admission_rules(load_snapshot(spark, folder).records(RENTALS))
    result_cols = ("is_valid_record", "admitted_strict", "admitted_default")
    return checked_df.select("rental_id", *rules_of(RENTALS).checks, *result_cols)


def build_validated_layer(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Write all four validated tables and return the raw row counts by outcome."""
    return validated_layer.build_validated_layer(
        spark, folder, new_scratch_path(spark), run_time
    )


def merge_validated_rentals(
    spark: SparkSession,
    folder: str,
    first_run: datetime = MID_MONTH,
    second_run: datetime = AS_OF,
) -> DataFrame:
    """Return the validated rentals after an initial run and an incremental upsert of the rows loaded since."""
    table = PartitionedTable(
        spark,
        new_scratch_path(spark),
        record_schema(RENTALS),
        [RENTALS.key],
        BY_START_DATE,
    )
    initial_inputs = Inputs(spark, folder, loaded_before=first_run)
    incremental_inputs = Inputs(spark, folder, loaded_from=first_run)
    validated_layer.merge_new_rows(
        initial_inputs.raw(RENTALS), RENTALS, table, first_run
    )
    validated_layer.merge_new_rows(
        incremental_inputs.raw(RENTALS), RENTALS, table, second_run
    )
    return table.read().drop(*rules_of(RENTALS).checks, *RECENCY_SCHEMA)


def latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the raw row that deduplication keeps for each key in all four feeds."""
    return quality.union_feed_reports(
        Inputs(spark, folder).raw_tables(), quality.key_lineage
    )


def table_changes(
    spark: SparkSession, folder: str, since: datetime = MID_MONTH
) -> DataFrame:
    """Return the valid rentals inserted, updated or deleted by loads at or after ``since``."""
    before = Snapshot(Inputs(spark, folder, loaded_before=since), since)
    after = load_snapshot(spark, folder)
    return upsert.table_changes(
        *(snapshot.rentals.select(*RENTALS.columns) for snapshot in (before, after)),
        [RENTALS.key]
    )
