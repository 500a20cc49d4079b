"""Queries that support abuse and theft investigations."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import bikes, fraud, pickups
from spokehouse.feeds import RENTALS
from spokehouse.layers.anomalies import flag_outside_geofence
from spokehouse.plans.context import load_snapshot


def riskiest_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 riders in each region by number of high-risk rentals."""
    snapshot = load_snapshot(spark, folder)
    return fraud.riskiest_riders(snapshot.facts, snapshot.users)


def device_sharing_rings(spark: SparkSession, folder: str) -> DataFrame:
    """Find accounts transitively linked by shared personal devices. Invalid rentals also count as evidence."""
    return fraud.device_sharing_rings(load_snapshot(spark, folder).records(RENTALS))


def bike_trip_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find rentals whose bike was still rented out or had moved since its previous rental."""
    return bikes.find_trip_discontinuities(load_snapshot(spark, folder).rentals)


def nearest_station(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the nearest station within 500 metres of each pickup with the reported station."""
    snapshot = load_snapshot(spark, folder)
    return pickups.nearest_stations(snapshot.rentals, snapshot.stations)


def pickup_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find contiguous clusters of pickups outside the station geofence."""
    snapshot = load_snapshot(spark, folder)
    return pickups.find_pickup_hotspots(
        flag_outside_geofence(snapshot.rentals, snapshot.geofence)
    )
