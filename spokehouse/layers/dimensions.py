"""SCD Type 2 dimensions for stations, bikes and riders."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.feeds import BIKES, STATIONS, USERS, Feed, Schema
from spokehouse.layers.validation import RECENCY_SCHEMA, filter_valid_records
from spokehouse.operators.history import compute_version_changes
from spokehouse.operators.sequences import number_rows

VALIDITY_PERIOD_SCHEMA: Schema = {
    "valid_from": "timestamp_ntz",
    "valid_to": "timestamp_ntz",
    "is_current": "boolean",
}
AUDIT_TIMESTAMP_SCHEMA: Schema = {
    "_created_at": "timestamp_ntz",
    "_updated_at": "timestamp_ntz",
}


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension built from a feed. Only changes to ``tracked`` columns create a new version.
    Changes to or from null are ignored unless ``null_safe`` is set."""

    feed: Feed
    surrogate_key: str
    tracked: tuple[str, ...]
    flags: tuple[str, ...] = ()
    null_safe: bool = False

    @property
    def name(self) -> str:
        return f"dim_{self.feed.name}"

    @property
    def attributes(self) -> Schema:
        return self.feed.typed_schema | dict.fromkeys(self.flags, "boolean")

    @property
    def schema(self) -> Schema:
        return (
            {self.surrogate_key: "bigint"}
            | self.attributes
            | VALIDITY_PERIOD_SCHEMA
            | {"_source_file": "string"}
            | AUDIT_TIMESTAMP_SCHEMA
            | RECENCY_SCHEMA
        )


# Dimension definitions and their tracked columns.
DIM_STATIONS = Dimension(
    STATIONS,
    "sk_station",
    ("station_name", "capacity", "status", "city_zone", "latitude", "longitude"),
)
DIM_BIKES = Dimension(
    BIKES,
    "sk_bike",
    ("battery_level", "odometer_km", "last_service_date", "firmware_version", "status"),
    flags=("is_ebike",),
)
DIM_USERS = Dimension(
    USERS, "sk_user", ("email", "phone", "kyc_status", "region", "address")
)

DIMENSIONS = (DIM_STATIONS, DIM_BIKES, DIM_USERS)


def current_versions(versions: DataFrame) -> DataFrame:
    return versions.filter("is_current")


def build_candidate_versions(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Convert valid records to candidate versions, effective from their validation time."""
    metadata_columns = ["_validated_at AS valid_from", "_source_file", *RECENCY_SCHEMA]
    return filter_valid_records(records).selectExpr(
        *dimension.attributes, *metadata_columns
    )


def compute_scd2_changes(
    current: DataFrame, records: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the versions to insert or expire, with audit timestamps. New versions have no surrogate key yet."""
    updates = build_candidate_versions(records, dimension)
    changes = compute_version_changes(
        current,
        updates,
        dimension.feed.key,
        dimension.tracked,
        "_recency",
        dimension.null_safe,
    )
    return changes.withColumns(
        {
            "_created_at": F.col("valid_from"),
            "_updated_at": F.coalesce("valid_to", "valid_from"),
        }
    )


def assign_surrogate_keys(
    versions: DataFrame, dimension: Dimension, after: Column | int = 0
) -> DataFrame:
    """Fill in missing surrogate keys sequentially from ``after + 1``, ordered by natural key and ``valid_from``."""
    key_column = dimension.surrogate_key
    missing_keys_first = [F.isnotnull(key_column), dimension.feed.key, "valid_from"]
    numbered = number_rows(versions, missing_keys_first, "_number", after)
    return numbered.withColumn(key_column, F.coalesce(key_column, "_number")).drop(
        "_number"
    )
