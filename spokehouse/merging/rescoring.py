"""Maintain device-reuse flags incrementally, since an incoming rental can set or clear a stored rental's flag.

``updates_df`` holds the incoming records to upsert, each with the values of the record it replaces in ``_stored``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import integer_divide
from spokehouse.functions.times import to_hour_index
from spokehouse.layers.anomalies import (
    AnomalyThresholds,
    flag_device_reuse,
    with_anomaly_score,
)
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize
from spokehouse.sources.tables import PartitionedTable


def _span(limits: AnomalyThresholds) -> Column:
    """Bucket ``start_time`` into spans such that rentals within the reuse window fall in the same or adjacent spans."""
    return integer_divide(
        to_hour_index(F.col("start_time")), max(limits.reuse_hours, 1)
    )


def _get_device_uses(updates_df: DataFrame) -> DataFrame:
    """Return the device and start time of each incoming record and of the stored record it replaces."""
    uses_df = updates_df.selectExpr(
        "stack(2, device_info, start_time, _stored.device_info, _stored.start_time)"
    )
    return uses_df.toDF("device_info", "start_time").filter(
        "device_info != '' AND start_time IS NOT NULL"
    )


def _get_affected_spans(uses_df: DataFrame, limits: AnomalyThresholds) -> DataFrame:
    """Return, per device, the five spans centred on each use, with their ``_distance`` from the nearest use."""
    exploded_df = uses_df.withColumn("step", F.explode(F.sequence(F.lit(-2), F.lit(2))))
    grouped_spans = exploded_df.groupBy(
        "device_info", (_span(limits) + F.col("step")).alias("_span")
    )
    return grouped_spans.agg(F.min(F.abs("step")).alias("_distance"))


def get_affected_days(
    updates_df: DataFrame, table: PartitionedTable, limits: AnomalyThresholds
) -> set[str]:
    """Return the day partitions that may hold rentals within two spans of a device use in ``updates_df``."""
    if not table.exists():
        return set()
    uses_df = _get_device_uses(updates_df)
    margin_days = 3 * max(limits.reuse_hours, 1) // 24 + 1
    days_df = uses_df.selectExpr(
        f"explode(sequence(date(start_time) - {margin_days}, date(start_time) + {margin_days})) AS start_time"
    )
    return table.partitions_of(days_df)


def read_nearby_history(
    updates_df: DataFrame,
    table: PartitionedTable,
    days: set[str],
    limits: AnomalyThresholds,
) -> DataFrame:
    """Read the stored rentals within two spans of a device use in ``updates_df``, excluding those being replaced.

    Only the ``days`` partitions, from :func:`get_affected_days`, are scanned.
    """
    stored_df = table.read(days).withColumn("_span", _span(limits))
    history_df = lookup_join(
        stored_df,
        _get_affected_spans(_get_device_uses(updates_df), limits),
        ["device_info", "_span"],
        "inner",
    )
    return history_df.join(updates_df, table.keys, "left_anti")


def compute_device_flags(
    updates_df: DataFrame,
    table: PartitionedTable,
    days: set[str],
    limits: AnomalyThresholds,
) -> DataFrame:
    """Return the incoming rentals that share a device (``is_news``) and the stored rentals whose device flag changes.

    Only rentals within one span of an update can change, and their flags depend only on rentals within two spans of
    that update. The result is materialized and contains only the table's ``layout`` columns and ``is_news``.
    """
    use_columns = [*table.keys, "user_id", "device_info", "start_time"]
    combined_df = updates_df.selectExpr(
        *use_columns, "true AS is_news", "false AS was_flagged", "0 AS _distance"
    )
    if days:
        history_df = read_nearby_history(updates_df, table, days, limits)
        nearby_df = history_df.selectExpr(
            *use_columns,
            "false AS is_news",
            "flag_device_reuse AS was_flagged",
            "_distance",
        )
        combined_df = combined_df.union(materialize(nearby_df))
    changed_df = flag_device_reuse(combined_df, limits).filter(
        "_distance <= 1 AND flag_device_reuse != was_flagged"
    )
    return materialize(table.placed(changed_df).select(*table.layout, "is_news"))


def rescore_history(
    device_flags_df: DataFrame,
    table: PartitionedTable,
    days: set[str],
    limits: AnomalyThresholds,
) -> DataFrame:
    """Return the full stored rentals identified by :func:`compute_device_flags`, with updated flags and scores."""
    stored_df = table.marked(device_flags_df.filter("NOT is_news"), days).filter(
        "_is_chosen"
    )
    return with_anomaly_score(
        stored_df.withColumn("flag_device_reuse", ~F.col("flag_device_reuse")), limits
    )
