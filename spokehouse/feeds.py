"""Schemas of the four source feeds: field order, maximum lengths and types."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions import casts, text

# Maps column names to SQL types, in table order.
Schema = dict[str, str]

LINEAGE_SCHEMA: Schema = {
    "_loaded_at": "timestamp_ntz",
    "_source_file": "string",
    "_row_number": "bigint",
}

CSV, NDJSON = "csv", "ndjson"

# Files under this folder contain corrections to the master files in the same load.
INCREMENTAL_FOLDER = "incremental/"


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"{name} {sql_type}" for name, sql_type in schema.items())


@dataclass(frozen=True)
class FieldType:
    """A target SQL type and the function that converts raw strings to it."""

    sql_type: str
    convert: Callable[[Column], Column]
    can_fail: bool = False


def numeric_type(precision: int, scale: int, sql_type: str | None = None) -> FieldType:
    target_type = sql_type or f"decimal({precision},{scale})"
    return FieldType(
        target_type,
        lambda value: casts.to_number(value, precision, scale).cast(target_type),
        can_fail=True,
    )


TEXT = FieldType("string", F.trim)
OPTIONAL_TEXT = FieldType("string", text.blank_to_null)
UPPER = FieldType("string", text.upper_case)
LOWER = FieldType("string", text.lower_case)
TITLE = FieldType("string", text.title_case)
YES_NO = FieldType("boolean", text.yes_or_no)
DATE = FieldType("date", casts.to_date, can_fail=True)
TIME = FieldType("timestamp_ntz", casts.to_time, can_fail=True)


@dataclass(frozen=True)
class Field:
    name: str
    width: int
    kind: FieldType = TEXT

    @cached_property
    def typed(self) -> Column:
        """The raw column of the same name, converted to this field's type."""
        return self.kind.convert(F.col(self.name))


@dataclass(frozen=True)
class Feed:
    """A source feed definition. The first field is the business key."""

    name: str
    fields: tuple[Field, ...]
    formats: tuple[str, ...] = (CSV,)

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def text_schema(self) -> Schema:
        return dict.fromkeys(self.columns, "string")

    @property
    def raw_schema(self) -> Schema:
        return self.text_schema | LINEAGE_SCHEMA

    @property
    def typed_schema(self) -> Schema:
        return {field.name: field.kind.sql_type for field in self.fields}

    def typed(self, name: str) -> Column:
        return self.fields[self.columns.index(name)].typed


# Source file layouts: field name, maximum length in characters, and type.
STATIONS = Feed(
    "stations",
    (
        Field("station_id", 50),
        Field("station_name", 200),
        Field("latitude", 30, numeric_type(10, 6)),
        Field("longitude", 30, numeric_type(10, 6)),
        Field("capacity", 20, numeric_type(5, 0, "int")),
        Field("neighborhood", 200),
        Field("city_zone", 100),
        Field("install_date", 30, DATE),
        Field("status", 30, UPPER),
    ),
)
BIKES = Feed(
    "bikes",
    (
        Field("bike_id", 50),
        Field("bike_type", 30, UPPER),
        Field("status", 30, UPPER),
        Field("purchase_date", 30, DATE),
        Field("last_service_date", 30, DATE),
        Field("odometer_km", 30, numeric_type(10, 2)),
        Field("battery_level", 20, numeric_type(5, 2)),
        Field("firmware_version", 50),
    ),
)
USERS = Feed(
    "users",
    (
        Field("user_id", 50),
        Field("customer_name", 200, TITLE),
        Field("dob", 30, DATE),
        Field("gender", 20, TITLE),
        Field("email", 255, LOWER),
        Field("phone", 30),
        Field("address", 500),
        Field("city", 100, TITLE),
        Field("state", 100, TITLE),
        Field("region", 100),
        Field("kyc_status", 30, UPPER),
        Field("registration_date", 30, DATE),
        Field("is_student", 10, YES_NO),
        Field("corporate_id", 50, OPTIONAL_TEXT),
    ),
)
RENTALS = Feed(
    "rentals",
    (
        Field("rental_id", 50),
        Field("user_id", 50),
        Field("bike_id", 50),
        Field("start_station_id", 50),
        Field("end_station_id", 50),
        Field("start_time", 50, TIME),
        Field("end_time", 50, TIME),
        Field("duration_sec", 20, numeric_type(10, 0, "bigint")),
        Field("distance_km", 20, numeric_type(10, 3)),
        Field("price", 20, numeric_type(10, 2)),
        Field("plan_type", 50, LOWER),
        Field("channel", 30, LOWER),
        Field("device_info", 200),
        Field("start_gps", 100),
        Field("end_gps", 100),
        Field("is_flagged", 10, YES_NO),
    ),
    formats=(CSV, NDJSON),
)

ENTITY_FEEDS = (STATIONS, BIKES, USERS)
FEEDS = (*ENTITY_FEEDS, RENTALS)
