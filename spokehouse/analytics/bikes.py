"""Per-bike usage analytics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.functions.logic import is_true
from spokehouse.functions.text import blank_to_null
from spokehouse.functions.times import timestamp_literal, to_second_index
from spokehouse.layers.kpis import with_bike_health
from spokehouse.operators.sequences import with_lag


def find_trip_discontinuities(rentals: DataFrame) -> DataFrame:
    """Return rentals that overlap the bike's previous rental or start at a different station than it ended at.

    Both indicate unreported use.
    """
    trips = rentals.filter("bike_id != '' AND start_time IS NOT NULL").select(
        "rental_id",
        "bike_id",
        "start_time",
        "end_time",
        "start_station_id",
        "end_station_id",
    )
    lag_columns = {
        f"previous_{name}": name for name in ("rental_id", "end_time", "end_station_id")
    }
    start_time = F.col("start_time")
    previous_end_time = F.col("previous_end_time")
    flagged = with_lag(
        trips, "bike_id", ["start_time", "rental_id"], lag_columns
    ).select(
        "rental_id",
        "bike_id",
        "previous_rental_id",
        "start_time",
        "start_station_id",
        "previous_end_station_id",
        (to_second_index(start_time) - to_second_index(previous_end_time)).alias(
            "gap_sec"
        ),
        is_true(start_time < previous_end_time).alias("is_overlap"),
        is_true(
            blank_to_null("start_station_id")
            != blank_to_null("previous_end_station_id")
        ).alias("is_moved"),
    )
    return flagged.filter("is_overlap OR is_moved")


def usage_since_service(
    rentals: DataFrame, bikes: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each bike's maintenance flag and its usage from the day after its last service until ``as_of``."""
    duration = F.col("duration_sec")
    daily_usage = (
        rentals.filter(F.col("start_time") < timestamp_literal(as_of))
        .groupBy("bike_id", F.col("start_time").cast("date").alias("day"))
        .agg(
            F.max("start_time").alias("last_start"),
            F.count("*").alias("rentals"),
            F.sum("distance_km").alias("km"),
            F.sum(F.when(duration > 0, duration)).alias("seconds"),
        )
    )
    bike_health = with_bike_health(bikes, as_of).select(
        "bike_id", "last_service_date", "maintenance_flag"
    )
    since_service = F.expr("last_service_date IS NULL OR day > last_service_date")
    totals = [
        F.coalesce(F.sum(F.when(since_service, F.col(name))), F.lit(0))
        .cast(sql_type)
        .alias(f"{name}_since_service")
        for name, sql_type in {
            "rentals": "bigint",
            "km": "decimal(20,3)",
            "seconds": "bigint",
        }.items()
    ]
    per_bike = bike_health.join(daily_usage, "bike_id", "left").groupBy(
        *bike_health.columns
    )
    return per_bike.agg(F.max("last_start").alias("last_rental_at"), *totals)
