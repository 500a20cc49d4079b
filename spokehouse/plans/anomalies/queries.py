"""Queries that run each anomaly rule in isolation on all rentals, valid or not, and return the values it checked."""

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import fraud
from spokehouse.feeds import BIKES, RENTALS
from spokehouse.layers import anomalies
from spokehouse.plans.context import load_snapshot
from spokehouse.sources.inputs import Inputs


def _load_rentals(spark: SparkSession, folder: str) -> DataFrame:
    return (
        load_snapshot(spark, folder)
        .records(RENTALS)
        .withColumn("reported_km", anomalies.reported_km())
    )


def flag_ultra_short_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rentals with a reported duration of under one minute."""
    flagged = anomalies.flag_ultra_short_trip(_load_rentals(spark, folder))
    return flagged.select("rental_id", "duration_sec", "flag_ultra_short_trip")


def trip_gps_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the great-circle distance between each rental's start and end positions."""
    return anomalies.with_gps_distance(_load_rentals(spark, folder)).select(
        "rental_id", "start_gps", "end_gps", "gps_km"
    )


def flag_gps_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rentals whose reported distance differs from the GPS distance by more than 20%."""
    flagged = anomalies.flag_gps_mismatch(_load_rentals(spark, folder))
    return flagged.select("rental_id", "reported_km", "gps_km", "flag_gps_mismatch")


def flag_zero_battery_ebike(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rentals of e-bikes whose last reported battery level is zero."""
    flagged = anomalies.flag_zero_battery_ebike(
        _load_rentals(spark, folder), Inputs(spark, folder).raw(BIKES)
    )
    return flagged.select(
        "rental_id", "bike_id", "bike_type", "battery_level", "flag_zero_battery_ebike"
    )


def flag_unrealistic_speed(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rentals whose reported distance and duration imply a speed above 50 km/h."""
    flagged = anomalies.flag_unrealistic_speed(_load_rentals(spark, folder))
    return flagged.select(
        "rental_id", "duration_sec", "reported_km", "flag_unrealistic_speed"
    )


def flag_device_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rentals whose device was used by another account within 24 hours."""
    flagged = anomalies.flag_device_reuse(_load_rentals(spark, folder))
    return flagged.select(
        "rental_id", "user_id", "device_info", "start_time", "flag_device_reuse"
    )


def flag_outside_geofence(spark: SparkSession, folder: str) -> DataFrame:
    """Flag rentals that start outside the geofence of every known station."""
    flagged = anomalies.flag_outside_geofence(
        _load_rentals(spark, folder), load_snapshot(spark, folder).geofence
    )
    return flagged.select("rental_id", "start_gps", "flag_outside_geofence")


def rule_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Report which rules fire together on valid rentals, and how often the source system's flag agrees."""
    return fraud.flag_combination_agreement(load_snapshot(spark, folder).facts)
