"""Approximate and model-based queries, which are validated against bounds rather than a reference SQL definition."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics import riders, traffic
from spokehouse.learning import demand, outliers, risk, segments
from spokehouse.plans.context import AS_OF, MID_MONTH, SEASON_START, load_snapshot


def approx_active_riders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct active riders by zone and week, by zone, by week and overall, to within 5%."""
    snapshot = load_snapshot(spark, folder)
    return riders.active_rider_estimates(snapshot.rentals, snapshot.stations)


def approx_trip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate low, middle and high quantiles of duration, distance, speed and price per channel."""
    return traffic.trip_quantiles(load_snapshot(spark, folder).trips)


def learned_rental_risk(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2025, 2, 1)
) -> DataFrame:
    """Predict the probability that each rental from ``cutoff`` onward is suspicious, training on earlier rentals."""
    return risk.predict_rental_risk(load_snapshot(spark, folder).facts, cutoff)


def learned_zone_demand(
    spark: SparkSession,
    folder: str,
    start: datetime = SEASON_START,
    cutoff: datetime = MID_MONTH,
) -> DataFrame:
    """Return forecast and actual hourly departures per zone for the two weeks starting at ``cutoff``."""
    snapshot = load_snapshot(spark, folder)
    return demand.forecast_zone_demand(
        snapshot.rentals, snapshot.stations, start, cutoff
    )


def learned_rider_segments(
    spark: SparkSession,
    folder: str,
    start: datetime = SEASON_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Cluster the riders active in a period into five behavioural segments."""
    snapshot = load_snapshot(spark, folder)
    return segments.cluster_riders(
        segments.build_rider_features(snapshot.rentals, snapshot.users, start, end)
    )


def learned_trip_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Rank rentals that no rule flagged by their deviation from the baseline for their route, rider and hour."""
    return outliers.rank_trip_outliers(load_snapshot(spark, folder).facts)
