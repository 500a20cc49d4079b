"""KPI queries: views registered under their query names, and the underlying metrics at each grain."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.layers import kpis
from spokehouse.layers.star import register_view
from spokehouse.plans.context import AS_OF, load_snapshot


def kpi1_anomaly_score(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of high-risk rentals, overall and by start zone."""
    snapshot = load_snapshot(spark, folder)
    return register_view(
        "kpi1_anomaly_score", kpis.anomaly_score(snapshot.facts, snapshot.stations)
    )


def kpi2_station_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's estimated utilization and whether it needs rebalancing."""
    snapshot = load_snapshot(spark, folder)
    return register_view(
        "kpi2_station_availability",
        kpis.station_availability(snapshot.trips, snapshot.stations),
    )


def kpi3_rider_engagement(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the share of riders active in the last 30 days, overall and by region, with activity by plan."""
    snapshot = load_snapshot(spark, folder, as_of)
    return register_view(
        "kpi3_rider_engagement",
        kpis.rider_engagement(snapshot.rentals, snapshot.users, as_of),
    )


def kpi4_fleet_health(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Check each bike against the maintenance thresholds and compute the fleet health index."""
    return register_view(
        "kpi4_fleet_health",
        kpis.fleet_health(load_snapshot(spark, folder, as_of).bikes, as_of),
    )


def kpi5_arr_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return average rental revenue by channel, broken down by plan."""
    return register_view(
        "kpi5_arr_by_channel", kpis.average_revenue(load_snapshot(spark, folder).facts)
    )


def anomaly_rule_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """List the six anomaly rules with their descriptions and hit rates."""
    return register_view(
        "anomaly_rule_catalog",
        kpis.anomaly_rule_catalog(load_snapshot(spark, folder).facts),
    )


def revenue_share_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the actual share of revenue for each channel and plan."""
    return kpis.revenue_shares(load_snapshot(spark, folder).rentals)


def anomaly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the overall risk metrics as a single row."""
    return kpis.anomaly_summary(load_snapshot(spark, folder).facts)


def anomaly_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the share of high-risk rentals, one row per start zone."""
    snapshot = load_snapshot(spark, folder)
    return kpis.anomaly_by_zone(snapshot.facts, snapshot.stations)


def engagement_summary(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the overall engagement metrics as a single row, even when there are no recent rentals."""
    snapshot = load_snapshot(spark, folder, as_of)
    return kpis.engagement_summary(snapshot.rentals, snapshot.users, as_of)


def engagement_by_region(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return registered and active rider counts, one row per region."""
    snapshot = load_snapshot(spark, folder, as_of)
    return kpis.engagement_by_region(snapshot.rentals, snapshot.users, as_of)


def engagement_by_plan(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return recent rider and rental counts and average price, one row per plan."""
    return kpis.engagement_by_plan(load_snapshot(spark, folder, as_of).rentals, as_of)


def fleet_summary(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the fleet health metrics as a single row."""
    return kpis.fleet_summary(load_snapshot(spark, folder, as_of).bikes, as_of)


def revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, trip statistics and actual revenue share, one row per channel."""
    return kpis.revenue_by_channel(load_snapshot(spark, folder).facts)


def revenue_by_channel_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return rental count, revenue and average price, one row per channel and plan."""
    return kpis.revenue_by_channel_plan(load_snapshot(spark, folder).rentals)
