"""Queries that build and verify the star schema and expose its denormalized views."""

from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import FEEDS, RENTALS
from spokehouse.functions.times import timestamp_literal
from spokehouse.jobs import batch, curated_layer
from spokehouse.layers import dimensions, verification, views
from spokehouse.layers.anomalies import DEFAULT_POLICY, ScoringPolicy
from spokehouse.layers.dimensions import (
    DIM_BIKES,
    DIM_STATIONS,
    DIM_USERS,
    AUDIT_TIMESTAMP_SCHEMA,
    Dimension,
)
from spokehouse.layers.facts import CALENDAR_SCHEMA, FOREIGN_KEYS
from spokehouse.layers.star import register_view
from spokehouse.layers.validation import RECENCY_SCHEMA
from spokehouse.operators.assembly import Assembly
from spokehouse.operators.sequences import max_row_number
from spokehouse.plans.context import (
    AS_OF,
    MID_MONTH,
    create_scratch_warehouse,
    load_snapshot,
)
from spokehouse.session import run_concurrently
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.scratch import materialize
from spokehouse.streaming.replay import iter_load_actions
from spokehouse.warehouse import Warehouse


def _build_dimension_history(
    spark: SparkSession, folder: str, dimension: Dimension
) -> DataFrame:
    table = create_scratch_warehouse(spark).dimension(dimension)
    curated_layer.apply_loads(
        table, dimension, Inputs(spark, folder).raw(dimension.feed)
    )
    return table.read().drop(*AUDIT_TIMESTAMP_SCHEMA, *RECENCY_SCHEMA)


def dim_stations(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 station dimension, tracking name, capacity, status, zone and position across loads."""
    return _build_dimension_history(spark, folder, DIM_STATIONS)


def dim_bikes(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 bike dimension, tracking battery, odometer, service date, firmware and status across loads."""
    return _build_dimension_history(spark, folder, DIM_BIKES)


def dim_users(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 user dimension, tracking contact details, KYC status and region across loads."""
    return _build_dimension_history(spark, folder, DIM_USERS)


def dim_users_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    """Build the user dimension with null-safe change detection, so a change to or from null also creates a version."""
    return _build_dimension_history(
        spark, folder, replace(DIM_USERS, null_safe=True)
    ).drop(DIM_USERS.surrogate_key)


def assign_surrogate_keys(
    spark: SparkSession, folder: str, first_run: datetime = MID_MONTH
) -> DataFrame:
    """Assign surrogate keys to bike versions in two runs, with the second continuing the sequence without gaps."""
    run_no = (
        F.when(F.col("valid_from") < timestamp_literal(first_run), 1)
        .otherwise(2)
        .alias("run_no")
    )
    history = load_snapshot(spark, folder).history(DIM_BIKES)
    versions_df = materialize(
        history.versions.select("bike_id", "valid_from", run_no, "sk_bike")
    )
    first_run_df = dimensions.assign_surrogate_keys(
        versions_df.filter("run_no = 1"), DIM_BIKES
    )
    max_key = max_row_number(first_run_df, "sk_bike")
    return first_run_df.unionByName(
        dimensions.assign_surrogate_keys(
            versions_df.filter("run_no = 2"), DIM_BIKES, after=max_key
        )
    )


def fact_rentals(
    spark: SparkSession, folder: str, run_time: datetime = AS_OF
) -> DataFrame:
    """Build and return the fact table in a single run over all raw rows."""
    warehouse = create_scratch_warehouse(spark)
    batch.refresh_tables(Inputs(spark, folder).raw_tables(), warehouse, run_time)
    return warehouse.facts().read().drop(*AUDIT_TIMESTAMP_SCHEMA)


def _build_initial_warehouse(
    spark: SparkSession,
    folder: str,
    run_time: datetime,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> Warehouse:
    warehouse = create_scratch_warehouse(spark)
    batch.refresh_tables(
        Inputs(spark, folder, loaded_before=run_time).raw_tables(),
        warehouse,
        run_time,
        policy,
    )
    return warehouse


def merge_fact_rentals(
    spark: SparkSession,
    folder: str,
    first_run: datetime = MID_MONTH,
    second_run: datetime = AS_OF,
) -> DataFrame:
    """Return the fact table after a second run merges late-arriving rentals, corrections and updated scores."""
    warehouse = _build_initial_warehouse(spark, folder, first_run)
    batch.refresh_tables(Inputs(spark, folder).raw_tables(), warehouse, second_run)
    return warehouse.facts().read().drop(*FOREIGN_KEYS, *CALENDAR_SCHEMA)


def build_star_schema(
    spark: SparkSession,
    folder: str,
    first_run: datetime = MID_MONTH,
    second_run: datetime = AS_OF,
) -> DataFrame:
    """Return curated table row counts after two runs. The second also verifies the tables and publishes the views."""
    return batch.build_star_schema(
        spark,
        folder,
        _build_initial_warehouse(spark, folder, first_run).root,
        second_run,
    )


def admit_sound_rentals(
    spark: SparkSession,
    folder: str,
    first_run: datetime = MID_MONTH,
    second_run: datetime = AS_OF,
) -> DataFrame:
    """Left join validated rentals to their facts after two strict runs, which admit only rentals known to be valid."""
    strict_policy = ScoringPolicy(strict=True)
    warehouse = _build_initial_warehouse(spark, folder, first_run, strict_policy)
    batch.refresh_tables(
        Inputs(spark, folder).raw_tables(), warehouse, second_run, strict_policy
    )
    facts_df = (
        warehouse.facts()
        .read()
        .drop(
            *FOREIGN_KEYS,
            *CALENDAR_SCHEMA,
            "device_info",
            "start_gps",
            "end_gps",
            "is_flagged",
        )
    )
    validated_df = (
        warehouse.validated(RENTALS).read().select("rental_id", "is_valid_record")
    )
    return validated_df.join(
        facts_df.selectExpr("true AS in_facts", "*"), "rental_id", "left"
    ).fillna({"in_facts": False})


def _build_refreshed_warehouse(
    spark: SparkSession,
    folder: str,
    full_run_time: datetime,
    incremental_run_time: datetime,
) -> Warehouse:
    """Run a full refresh that misses the last day's loads, then incrementally merge those and all later loads."""
    warehouse = create_scratch_warehouse(spark)
    load_initial, load_remaining = iter_load_actions(
        Inputs(spark, folder), warehouse, FEEDS, [full_run_time - timedelta(days=1)]
    )
    load_initial()
    batch.run_full_refresh(
        Inputs(spark, warehouse.raw_folder()), warehouse, full_run_time
    )
    load_remaining()
    batch.refresh_star_schema(
        spark, warehouse.raw_folder(), warehouse.root, incremental_run_time
    )
    return warehouse


def refresh_star_schema(
    spark: SparkSession,
    folder: str,
    full_run_time: datetime = MID_MONTH,
    incremental_run_time: datetime = AS_OF,
) -> DataFrame:
    """Return the facts after a full and an incremental refresh, with ``valid_from`` of the referenced dimension versions."""
    warehouse = _build_refreshed_warehouse(
        spark, folder, full_run_time, incremental_run_time
    )
    assembly = Assembly(warehouse.facts().read(), [RENTALS.key])
    for foreign_key, prefix in {
        "sk_user": "user",
        "sk_bike_start": "bike",
        "sk_start_station": "station",
    }.items():
        _, dimension = FOREIGN_KEYS[foreign_key]
        versions_df = (
            warehouse.dimension(dimension)
            .read()
            .select(dimension.surrogate_key, "valid_from")
        )
        assembly = assembly.looking_up(
            versions_df.toDF(foreign_key, f"{prefix}_valid_from"), foreign_key
        )
    facts_df = assembly.joined()
    lineage_cols = ["_source_file", *AUDIT_TIMESTAMP_SCHEMA]
    return facts_df.select(
        *facts_df.drop(*FOREIGN_KEYS, *CALENDAR_SCHEMA, *lineage_cols).columns,
        *lineage_cols,
    )


def reconcile_facts(
    spark: SparkSession,
    folder: str,
    full_run_time: datetime = MID_MONTH,
    incremental_run_time: datetime = AS_OF,
) -> DataFrame:
    """Report where the facts from :func:`refresh_star_schema` have drifted from the raw data and need a full refresh."""
    warehouse = _build_refreshed_warehouse(
        spark, folder, full_run_time, incremental_run_time
    )
    return batch.reconcile_facts(spark, warehouse.raw_folder(), warehouse.root)


def rentals_full(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the view of each rental joined to its current rider, bike and stations."""
    return register_view("rentals_full", load_snapshot(spark, folder).star.rentals_full)


def anomaly_rentals(spark: SparkSession, folder: str) -> DataFrame:
    """Register and return the detailed view of high-risk rentals, highest risk first."""
    return register_view(
        "anomaly_rentals", load_snapshot(spark, folder).star.anomaly_rentals
    )


def rentals_as_of_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Join each rental to its rider, bike and start station versions as of the rental's start time."""
    snapshot = load_snapshot(spark, folder)
    history_loaders = [
        partial(snapshot.history, dimension)
        for dimension in (DIM_USERS, DIM_BIKES, DIM_STATIONS)
    ]
    return views.join_dimensions_as_of_start(
        snapshot.rentals, *run_concurrently(spark, history_loaders)
    )


def orphan_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Count the facts that reference a rider, bike or start station with no current dimension version."""
    return verification.orphan_counts(load_snapshot(spark, folder).unscored_star)


def preview_curated(spark: SparkSession, folder: str) -> DataFrame:
    """Return a deterministic three-row sample of each curated table."""
    return verification.preview_tables(load_snapshot(spark, folder).unscored_star)
