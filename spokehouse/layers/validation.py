"""Deduplicate, cast and validate raw rows. Invalid records are flagged rather than dropped."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.feeds import (
    BIKES,
    INCREMENTAL_FOLDER,
    LINEAGE_SCHEMA,
    RENTALS,
    STATIONS,
    USERS,
    Feed,
    Schema,
)
from spokehouse.functions.geo import is_valid_latitude, is_valid_longitude
from spokehouse.functions.logic import (
    all_matching_labels,
    first_matching_label,
    is_true,
)
from spokehouse.functions.text import is_not_blank, matches
from spokehouse.operators.latest import latest_per_key, find_duplicate_keys
from spokehouse.operators.sifting import split_by_bloom_filter, should_use_bloom_filter
from spokehouse.sources.scratch import materialize

VALIDITY_SCHEMA: Schema = {"is_valid_record": "boolean", "validation_errors": "string"}

# These columns keep their values from a record's first load, even if the record is resent later.
FIRST_LOAD_COLUMNS = ("_loaded_at", "_row_number")

# Each record stores the `recency` sort key of its raw row, used to decide whether an incoming row supersedes it.
_RECENCY_TYPE = "struct<loaded_at: timestamp_ntz, is_incremental: boolean, source_file: string, row_number: bigint>"
RECENCY_SCHEMA: Schema = {"_recency": _RECENCY_TYPE}

# Rental records also track their last admitted row, which identifies the day they are stored under in the fact table.
ADMISSION_SCHEMA: Schema = {
    "_admitted": f"struct<recency: {_RECENCY_TYPE}, start_time: timestamp_ntz>"
}

# Deliberately permissive email check: an @ followed by a dot somewhere after it, on a single line.
_LOOSE_EMAIL_PATTERN = r"[^@\n]*@[^.\n]*\.[^\n]*"


@dataclass(frozen=True)
class ValidationRules:
    """Validation rules for a feed's typed columns.

    ``checks`` become boolean columns. ``errors`` maps error codes, most severe first, to the condition that makes
    a record invalid; a null condition passes. ``unsigned`` fields are set to their absolute value after validation.
    """

    checks: Mapping[str, Column]
    errors: Mapping[str, Column]
    unsigned: tuple[str, ...] = ()


def _station_rules() -> ValidationRules:
    latitude_ok = is_valid_latitude(F.col("latitude"))
    longitude_ok = is_valid_longitude(F.col("longitude"))
    return ValidationRules(
        checks={
            "is_valid_gps": latitude_ok & longitude_ok,
            "is_valid_capacity": F.col("capacity") > 0,
        },
        errors={"INVALID_LATITUDE": ~latitude_ok, "INVALID_LONGITUDE": ~longitude_ok},
    )


def _bike_rules() -> ValidationRules:
    battery_ok = F.col("battery_level").between(0, 100)
    return ValidationRules(
        checks={
            "is_valid_battery": battery_ok,
            "is_valid_odometer": F.col("odometer_km") >= 0,
            "is_ebike": F.col("bike_type") == "EBIKE",
        },
        errors={"INVALID_BATTERY": ~battery_ok},
        unsigned=("odometer_km",),
    )


def _user_rules() -> ValidationRules:
    email_ok = matches(F.col("email"), _LOOSE_EMAIL_PATTERN)
    return ValidationRules(
        checks={
            "is_valid_email": is_true(email_ok),
            "is_valid_phone": is_not_blank("phone"),
            "is_valid_dob": is_true(
                F.col("dob") <= F.col("_validated_at").cast("date")
            ),
        },
        errors={"INVALID_EMAIL": ~email_ok},
    )


def _rental_rules() -> ValidationRules:
    times_ok = F.col("end_time") >= F.col("start_time")
    return ValidationRules(
        checks={
            "is_valid_times": times_ok,
            "is_valid_distance": F.col("distance_km") >= 0,
            "is_valid_price": F.col("price") >= 0,
        },
        errors={"END_BEFORE_START": ~times_ok},
        unsigned=("distance_km", "price"),
    )


@cache
def rules_of(feed: Feed) -> ValidationRules:
    return {
        STATIONS: _station_rules,
        BIKES: _bike_rules,
        USERS: _user_rules,
        RENTALS: _rental_rules,
    }[feed]()


def _field_casts(feed: Feed) -> dict[str, Column]:
    return {field.name: field.typed for field in feed.fields[1:]}


def record_schema(feed: Feed) -> Schema:
    """Return the output schema of :func:`cast_and_validate` for a feed."""
    check_schema = dict.fromkeys(rules_of(feed).checks, "boolean")
    return (
        feed.typed_schema
        | check_schema
        | VALIDITY_SCHEMA
        | LINEAGE_SCHEMA
        | {"_validated_at": "timestamp_ntz"}
        | RECENCY_SCHEMA
    )


@cache
def recency() -> tuple[Column, ...]:
    """Return the columns that order a key's raw rows by recency. Rows that tie on all of them are duplicates."""
    source_file = F.col("_source_file")
    return (
        F.col("_loaded_at"),
        source_file.contains(INCREMENTAL_FOLDER),
        source_file,
        F.col("_row_number"),
    )


def trim_key(raw: DataFrame, feed: Feed) -> DataFrame:
    return raw.withColumn(feed.key, F.trim(feed.key))


def drop_blank_keys(raw: DataFrame, feed: Feed) -> DataFrame:
    """Trim the key and drop rows where it is null or empty, since they cannot be matched to a record."""
    return trim_key(raw, feed).filter(F.col(feed.key) != "")


def get_latest_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest raw row for each key, regardless of validity."""
    return latest_per_key(drop_blank_keys(raw, feed), [feed.key], recency())


def get_latest_rows_per_load(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest raw row for each key within each load."""
    return latest_per_key(
        drop_blank_keys(raw, feed), [feed.key, "_loaded_at"], recency()[1:]
    )


def convert(df: DataFrame, feed: Feed) -> DataFrame:
    """Cast and standardize every non-key field. Negative values are preserved."""
    return df.withColumns(_field_casts(feed))


def first_error_code(feed: Feed) -> Column:
    """Return the error code of the first rule a typed row violates, or null if there is none."""
    return first_matching_label(rules_of(feed).errors)


def all_error_codes(feed: Feed) -> Column:
    """Return an array of error codes for all rules a typed row violates, including a missing key."""
    return all_matching_labels(
        {f"NULL_{feed.key.upper()}": ~is_not_blank(feed.key), **rules_of(feed).errors}
    )


def cast_and_validate(df: DataFrame, feed: Feed, validated_at: Column) -> DataFrame:
    """Cast and validate deduplicated raw rows. The output matches :func:`record_schema`."""
    rules = rules_of(feed)
    error_code = first_error_code(feed)
    validity_cols = {
        "is_valid_record": F.isnull(error_code),
        "validation_errors": error_code,
    }
    abs_cols = {name: F.abs(name) for name in rules.unsigned}
    audit_cols = {
        "_validated_at": validated_at,
        "_recency": F.struct(*recency()).cast(_RECENCY_TYPE),
    }
    typed_df = df.withColumns({**_field_casts(feed), **audit_cols})
    return typed_df.withColumns(
        {**rules.checks, **validity_cols, **abs_cols}
    ).selectExpr(*record_schema(feed))


def validate(raw: DataFrame, feed: Feed, validated_at: Column) -> DataFrame:
    """Return one validated record per key. Rows are deduplicated first, so superseded ones are never parsed."""
    return cast_and_validate(get_latest_rows(raw, feed), feed, validated_at)


def store_records(raw: DataFrame, feed: Feed, validated_at: Column) -> DataFrame:
    """Materialize the result of :func:`validate`. For large tables, only possible duplicates are shuffled."""
    if not should_use_bloom_filter(raw):
        return materialize(validate(raw, feed, validated_at), bulky=True)
    typed_df = materialize(
        cast_and_validate(drop_blank_keys(raw, feed), feed, validated_at), bulky=True
    )
    maybe_duplicate_df, unique_df = split_by_bloom_filter(
        typed_df, find_duplicate_keys(typed_df, [feed.key])
    )
    return unique_df.unionByName(
        materialize(
            latest_per_key(maybe_duplicate_df, [feed.key], list(RECENCY_SCHEMA)),
            bulky=True,
        )
    )


def validate_each_load(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return one record per key and load, validated as of the load timestamp."""
    return cast_and_validate(
        get_latest_rows_per_load(raw, feed), feed, F.col("_loaded_at")
    )


def filter_valid_records(df: DataFrame) -> DataFrame:
    """Return the records that are eligible for the curated layer."""
    return df.filter("is_valid_record")


def _passes_strict_checks() -> Column:
    """Return the strict rule, which requires a rental's times, distance and price to be non-null and valid."""
    return (
        F.col("is_valid_times") & F.col("is_valid_distance") & F.col("is_valid_price")
    )


def is_admitted(strict: bool = False) -> Column:
    """Return whether :func:`with_admission` will admit a validated rental. Null is treated as rejected."""
    return _passes_strict_checks() if strict else F.col("is_valid_record")


def with_admission(rentals: DataFrame, strict: bool = False) -> DataFrame:
    """Add the ``ADMISSION_SCHEMA`` column. If ``strict``, validity follows the strict rule and may be null."""
    if strict:
        error_code = F.coalesce(
            "validation_errors",
            F.when(~is_true(_passes_strict_checks()), "NOT_KNOWN_AS_SOUND"),
        )
        rentals = rentals.withColumns(
            {
                "is_valid_record": _passes_strict_checks(),
                "validation_errors": error_code,
            }
        )
    return rentals.withColumn(
        "_admitted",
        F.expr("IF(is_valid_record, struct(_recency AS recency, start_time), NULL)"),
    )


def compare_admission_rules(rentals: DataFrame) -> DataFrame:
    """Validate rentals with the strict rule, and flag whether the strict and default rules would admit each one."""
    passes_strict = _passes_strict_checks()
    return rentals.withColumns(
        {
            "is_valid_record": passes_strict,
            "admitted_strict": is_true(passes_strict),
            "admitted_default": F.col("is_valid_record"),
        }
    )
