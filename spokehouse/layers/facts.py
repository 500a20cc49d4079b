"""The rental fact table: valid rentals with their measures, risk flags and dimension keys."""

from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.feeds import RENTALS, Schema
from spokehouse.functions.arithmetic import safe_divide
from spokehouse.functions.logic import first_matching_label
from spokehouse.layers.anomalies import RISK_SCHEMA
from spokehouse.layers.dimensions import (
    DIM_BIKES,
    DIM_STATIONS,
    DIM_USERS,
    AUDIT_TIMESTAMP_SCHEMA,
    Dimension,
)
from spokehouse.operators.assembly import Assembly
from spokehouse.operators.joins import lookup_join

# Maps each foreign key column of the fact table to its natural key column and the dimension it references.
FOREIGN_KEYS = {
    "sk_user": ("user_id", DIM_USERS),
    "sk_bike_start": ("bike_id", DIM_BIKES),
    "sk_start_station": ("start_station_id", DIM_STATIONS),
    "sk_end_station": ("end_station_id", DIM_STATIONS),
}

# Exclusive upper price bound of each revenue bucket. Any other price, including null, falls in the top bucket.
REVENUE_BUCKETS = {"LOW": 50, "MEDIUM": 150, "HIGH": 500}
TOP_REVENUE_BUCKET = "PREMIUM"

MEASURE_SCHEMA: Schema = {"duration_min": "decimal(10,2)", "speed_kmh": "decimal(10,2)"}
CALENDAR_SCHEMA: Schema = {
    "day_of_week": "string",
    "hour_of_day": "int",
    "week_of_year": "int",
}
FACT_SCHEMA: Schema = {
    **RENTALS.typed_schema,
    **dict.fromkeys(FOREIGN_KEYS, "bigint"),
    **MEASURE_SCHEMA,
    **CALENDAR_SCHEMA,
    "revenue_bucket": "string",
    **RISK_SCHEMA,
    "_source_file": "string",
    **AUDIT_TIMESTAMP_SCHEMA,
}


@cache
def trip_measures() -> dict[str, Column]:
    """Return duration and speed expressions. Speed requires a positive duration, and overflow yields null."""
    seconds = F.col("duration_sec")
    metres = (F.col("distance_km") * 1000).cast("long")
    return {
        "duration_min": safe_divide(seconds, F.lit(60)),
        "speed_kmh": F.when(seconds > 0, safe_divide(metres * 3600, seconds * 1000)),
    }


def calendar_attributes() -> dict[str, Column]:
    """Return expressions for the weekday (``Mon`` to ``Sun``), hour and ISO week of ``start_time``."""
    return {
        "day_of_week": F.dayname("start_time"),
        "hour_of_day": F.hour("start_time"),
        "week_of_year": F.weekofyear("start_time"),
    }


@cache
def revenue_bucket() -> Column:
    price = F.col("price")
    return first_matching_label(
        {name: price < limit for name, limit in REVENUE_BUCKETS.items()},
        TOP_REVENUE_BUCKET,
    )


def with_trip_attributes(rentals: DataFrame) -> DataFrame:
    """Add the derived fact columns that depend only on the rental row."""
    return rentals.withColumns(
        {**trip_measures(), **calendar_attributes(), "revenue_bucket": revenue_bucket()}
    )


def with_zone(
    rentals: DataFrame,
    stations: DataFrame,
    join_key: str = "start_station_id",
    name: str = "city_zone",
) -> DataFrame:
    """Add the zone of the station in ``join_key`` as column ``name``, or null if the station is unknown."""
    return lookup_join(
        rentals,
        stations.select("station_id", "city_zone").toDF(join_key, name),
        [join_key],
    )


def build_fact_assembly(
    rentals: Assembly, current_dimensions: Mapping[Dimension, DataFrame]
) -> Assembly:
    """Add trip attributes and the surrogate keys of the current rider, bike and station versions, if any match."""
    for foreign_key, (id_column, dimension) in FOREIGN_KEYS.items():
        key_lookup = (
            current_dimensions[dimension]
            .select(dimension.feed.key, dimension.surrogate_key)
            .toDF(id_column, foreign_key)
        )
        rentals = rentals.looking_up(key_lookup, id_column)
    return rentals.then(with_trip_attributes)
