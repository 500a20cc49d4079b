"""Validate, score and upsert incoming rentals."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.feeds import BIKES, RENTALS
from spokehouse.layers.anomalies import (
    ReferenceData,
    ScoringPolicy,
    AnomalyThresholds,
    geofence,
    filter_nearby_sites,
    with_independent_flags,
    with_anomaly_score,
)
from spokehouse.layers.validation import FIRST_LOAD_COLUMNS, trim_key, with_admission
from spokehouse.merging.arrivals import FeedBatch
from spokehouse.merging.rescoring import (
    get_affected_days,
    compute_device_flags,
    rescore_history,
)
from spokehouse.operators.assembly import Assembly
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.operators.latest import find_duplicate_keys
from spokehouse.operators.sifting import split_by_bloom_filter
from spokehouse.operators.upsert import preserve_stored_values, with_stored_row
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import PartitionedTable
from spokehouse.warehouse import Warehouse

_KEY = RENTALS.key


@dataclass(frozen=True)
class RentalChanges:
    """One refresh's rows in :meth:`Warehouse.rental_changes`, and the old and new start-day partitions they affect."""

    rows: DataFrame
    days: set[str]


def _admitted_at() -> Column:
    return F.when(F.col("is_valid_record"), F.col("_validated_at"))


def _get_incoming_records(
    arrival: FeedBatch, table: PartitionedTable, strict: bool
) -> DataFrame:
    """Return each new or updated rental's latest record (``is_record``), plus its last valid record if different.

    The ``_stored`` struct holds values from the currently stored record. New rentals that appear only once need no
    comparison, so they bypass the shuffle.
    """
    raw_df = trim_key(arrival.raw, RENTALS)
    stored_df = arrival.resent(table.read())
    possible_duplicates_df, unique_df = split_by_bloom_filter(
        raw_df, find_duplicate_keys(raw_df, [_KEY]).union(stored_df.select(_KEY))
    )
    new_df = with_admission(replace(arrival, raw=unique_df).typed(), strict)
    compared_df = _compare_with_stored(
        replace(arrival, raw=possible_duplicates_df), stored_df, strict
    )
    return union_all(
        [
            compared_df,
            new_df.withColumns(
                {"is_record": F.lit(True), "_created_at": _admitted_at()}
            ),
        ]
    )


def _compare_with_stored(
    arrival: FeedBatch, stored_df: DataFrame, strict: bool
) -> DataFrame:
    """Implement :func:`_get_incoming_records` for rentals that may be duplicated or already exist in ``stored_df``."""
    rental_window = Window.partitionBy(_KEY)
    # Repartition once so per-load deduplication, cross-load comparison and the stored-record join share a shuffle.
    repartitioned_batch = replace(arrival, raw=arrival.raw.repartition(F.trim(_KEY)))
    records = with_admission(repartitioned_batch.records(), strict).withColumns(
        {
            "newest": F.max("_recency").over(rental_window),
            "last_admitted": F.max("_admitted").over(rental_window),
            "_created_at": F.min(_admitted_at()).over(rental_window),
            **{
                name: F.first(name).over(rental_window.orderBy("_recency"))
                for name in FIRST_LOAD_COLUMNS
            },
        }
    )
    stored_columns = [
        *FIRST_LOAD_COLUMNS,
        "_recency",
        "_admitted",
        "device_info",
        "start_time",
    ]
    joined_df = preserve_stored_values(
        with_stored_row(records, stored_df, [_KEY], stored_columns), FIRST_LOAD_COLUMNS
    )
    updates_df = joined_df.filter(
        "_stored IS NULL OR newest > _stored._recency"
    ).withColumns(
        {
            "is_record": F.expr("_recency = newest"),
            "_admitted": F.expr("greatest(last_admitted, _stored._admitted)"),
        }
    )
    result_df = updates_df.filter(
        "is_record OR (_recency = _admitted.recency AND NOT (_admitted <=> _stored._admitted))"
    )
    return result_df.drop("newest", "last_admitted")


def _apply_row_level_rules(
    assembly: Assembly,
    arrival: FeedBatch,
    evidence: ReferenceData,
    limits: AnomalyThresholds,
    as_loaded: bool,
) -> Assembly:
    """Apply the anomaly rules that evaluate each rental independently, using only referenced bikes and nearby sites."""
    since = arrival.first_load if as_loaded else None
    bikes = lookup_join(
        trim_key(evidence.bikes, BIKES),
        arrival.ids("bike_id").distinct(),
        ["bike_id"],
        "left_semi",
    )
    site_geofence = geofence(
        filter_nearby_sites(arrival.raw, evidence.sites, limits), limits, since
    )
    return with_independent_flags(
        assembly, ReferenceData(bikes, evidence.sites), site_geofence, limits, since
    )


def upsert_rentals(
    warehouse: Warehouse,
    arrival: FeedBatch,
    evidence: ReferenceData,
    policy: ScoringPolicy,
    as_loaded: bool,
) -> RentalChanges:
    """Validate, score and upsert the incoming rentals, and rescore the stored rentals they affect.

    With ``as_loaded``, each rental is checked against the bike and station rows as of its own load time, so its
    flags do not depend on how loads are batched. Otherwise all reference data in ``evidence`` is used.
    Changes are written to the change log first, because they cannot be recomputed once they have been applied.
    """
    table = warehouse.validated(RENTALS).resume()
    limits = policy.limits
    records = table.placed(
        materialize(_get_incoming_records(arrival, table, policy.strict), bulky=True)
    )
    updates_df = records.filter("is_record")
    affected_days = get_affected_days(updates_df, table, limits)
    device_flags_df = compute_device_flags(updates_df, table, affected_days, limits)
    shared_device_df = device_flags_df.filter("is_news").selectExpr(
        *table.layout, "true AS is_record", "true AS shares_device"
    )
    flagged_assembly = _apply_row_level_rules(
        Assembly(records, [*table.layout, "is_record"]),
        arrival,
        evidence,
        limits,
        as_loaded,
    )

    former_starts_expr = """
        CASE WHEN _stored._admitted IS NOT NULL THEN array(_stored.start_time, _stored._admitted.start_time)
             WHEN _stored IS NOT NULL THEN array(_stored.start_time) END"""
    derived_columns = {
        "former_starts": F.expr(former_starts_expr),
        "flag_device_reuse": F.isnotnull("shares_device"),
    }
    latest_only_columns = {
        name: F.when(F.col("is_record"), value)
        for name, value in derived_columns.items()
    }
    scored_df = with_anomaly_score(
        flagged_assembly.adding(shared_device_df)
        .in_order()
        .withColumns(latest_only_columns),
        limits,
    )
    rescored_df = rescore_history(
        device_flags_df, table, affected_days, limits
    ).withColumn("is_record", F.lit(True))
    changes_df = warehouse.rental_changes().append(
        union_all([scored_df, rescored_df]), arrival.label
    )

    start_times_df = changes_df.selectExpr(
        "explode(array_append(coalesce(former_starts, array()), start_time)) AS start_time"
    )
    changed_days = table.partitions_of(start_times_df)
    table.put(changes_df.filter("is_record"), changed_days, gathered=True)
    return RentalChanges(changes_df, changed_days)
