"""Operational queries for rebalancing, maintenance planning, engagement and revenue."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import bikes, riders, stations, traffic
from spokehouse.plans.context import AS_OF, load_snapshot


def station_time_availability(
    spark: SparkSession,
    folder: str,
    start: datetime = datetime(2025, 2, 1),
    end: datetime = AS_OF,
) -> DataFrame:
    """Return the share of the period during which each station had at least one bike and one free dock."""
    snapshot = load_snapshot(spark, folder)
    return stations.time_weighted_availability(
        snapshot.rentals, snapshot.stations, snapshot.inputs.station_stock(), start, end
    )


def station_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Return each station's daily departures, arrivals and cumulative net flow of bikes."""
    snapshot = load_snapshot(spark, folder)
    return stations.daily_net_flow(snapshot.rentals, snapshot.stations)


def station_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return the long-run (stationary) distribution of the fleet across stations."""
    snapshot = load_snapshot(spark, folder)
    return stations.fleet_stationary_distribution(snapshot.rentals, snapshot.stations)


def bike_usage_since_service(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return each bike's maintenance label and its usage since the last service, in rentals, kilometres and seconds."""
    snapshot = load_snapshot(spark, folder, as_of)
    return bikes.usage_since_service(snapshot.rentals, snapshot.bikes, as_of)


def zone_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate traffic, revenue and median trip duration between zones by weekday and hour."""
    snapshot = load_snapshot(spark, folder)
    return traffic.zone_flows(snapshot.trips, snapshot.stations)


def revenue_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up total and high-risk revenue by zone, channel and revenue bucket, with subtotals."""
    snapshot = load_snapshot(spark, folder)
    return traffic.revenue_rollup(snapshot.facts, snapshot.stations)


def engagement_trend(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2024, 12, 31),
    end_date: date = AS_OF.date(),
) -> DataFrame:
    """Return the rolling 30-day engagement ratio and dormant rider count per region and day."""
    snapshot = load_snapshot(spark, folder)
    return riders.engagement_trend(
        snapshot.rentals, snapshot.users, start_date, end_date
    )
