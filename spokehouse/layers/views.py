"""Denormalized views that join each rental to its rider, bike and station dimensions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.layers.anomalies import RISK_SCHEMA
from spokehouse.layers.facts import CALENDAR_SCHEMA
from spokehouse.operators.assembly import Assembly
from spokehouse.operators.history import VersionHistory, join_version_as_of
from spokehouse.operators.joins import lookup_join

# Each mapping is from view column name to source column name in the dimension.
RIDER_COLUMNS = {
    "customer_name": "customer_name",
    "email": "email",
    "phone": "phone",
    "region": "region",
    "user_city": "city",
    "kyc_status": "kyc_status",
    "is_student": "is_student",
    "corporate_id": "corporate_id",
}
BIKE_COLUMNS = {
    name: name
    for name in (
        "bike_type",
        "battery_level",
        "is_ebike",
        "odometer_km",
        "firmware_version",
    )
}
START_COLUMNS = {
    "start_station_name": "station_name",
    "start_city_zone": "city_zone",
    "start_neighborhood": "neighborhood",
    "start_lat": "latitude",
    "start_lon": "longitude",
}
END_COLUMNS = {"end_station_name": "station_name", "end_city_zone": "city_zone"}

_ID_COLUMNS = ("rental_id", "user_id", "bike_id", "start_station_id", "end_station_id")
_MEASURE_COLUMNS = (
    "start_time",
    "end_time",
    "duration_sec",
    "duration_min",
    "distance_km",
    "speed_kmh",
)
_SALE_COLUMNS = (
    "price",
    "revenue_bucket",
    "plan_type",
    "channel",
    "device_info",
    "start_gps",
    "end_gps",
)


def _select_dimension_attributes(
    dim_df: DataFrame, key: str, id_column: str, columns: Mapping[str, str]
) -> DataFrame:
    return dim_df.selectExpr(
        f"{key} AS {id_column}",
        *(f"{source} AS {alias}" for alias, source in columns.items()),
    )


def rentals_full(
    facts: DataFrame,
    users: DataFrame,
    bikes: DataFrame,
    stations: DataFrame,
    few: bool = False,
) -> DataFrame:
    """Left join each rental to its current rider, bike and stations. Unmatched attributes are null.

    Only ids are shuffled to join a large dimension, at the cost of rescanning the facts. Set ``few`` when an
    expensive filter has left only a few facts, to join the full rows instead.
    """
    dimensions = [
        _select_dimension_attributes(bikes, "bike_id", "bike_id", BIKE_COLUMNS),
        _select_dimension_attributes(
            stations, "station_id", "end_station_id", END_COLUMNS
        ),
        _select_dimension_attributes(
            stations, "station_id", "start_station_id", START_COLUMNS
        ),
        _select_dimension_attributes(users, "user_id", "user_id", RIDER_COLUMNS),
    ]
    if few:
        wide_df = reduce(
            lambda acc, dim_df: lookup_join(acc, dim_df, dim_df.columns[:1]),
            dimensions,
            facts,
        )
    else:
        assembly = Assembly(facts, ["rental_id"])
        wide_df = reduce(
            lambda acc, dim_df: acc.looking_up(dim_df, dim_df.columns[0]),
            dimensions,
            assembly,
        ).joined()
    dim_cols = (*RIDER_COLUMNS, *BIKE_COLUMNS, *START_COLUMNS, *END_COLUMNS)
    return wide_df.selectExpr(
        *_ID_COLUMNS,
        *dim_cols,
        *_MEASURE_COLUMNS,
        *_SALE_COLUMNS,
        *CALENDAR_SCHEMA,
        *RISK_SCHEMA,
        "is_flagged",
    )


def anomaly_rentals(full_df: DataFrame) -> DataFrame:
    """Return the high-risk rows of :func:`rentals_full`, sorted by descending anomaly score."""
    # The score has low cardinality; also sorting by id spreads each score across partitions to avoid skew.
    return full_df.filter("is_high_risk").orderBy(F.desc("anomaly_score"), "rental_id")


def join_dimensions_as_of_start(
    rentals: DataFrame,
    users: VersionHistory,
    bikes: VersionHistory,
    stations: VersionHistory,
) -> DataFrame:
    """Point-in-time join each rental to the rider, bike and start station versions valid at its start time.

    History begins with the first load, so earlier rentals fall back to the first version.
    """
    columns_by_join_key = {
        "user_id": {
            "user_valid_from": "valid_from",
            "region": "region",
            "kyc_status": "kyc_status",
        },
        "bike_id": {
            "bike_valid_from": "valid_from",
            "bike_status": "status",
            "battery_level": "battery_level",
        },
        "start_station_id": {
            "station_valid_from": "valid_from",
            "start_city_zone": "city_zone",
            "capacity": "capacity",
        },
    }
    joined_df = rentals.select("rental_id", "start_time", *columns_by_join_key)
    for history, (join_key, columns) in zip(
        (users, bikes, stations), columns_by_join_key.items()
    ):
        joined_df = join_version_as_of(
            joined_df, history, join_key, "start_time", columns, backdate=True
        ).drop(join_key)
    return joined_df
