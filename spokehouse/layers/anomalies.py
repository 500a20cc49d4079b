"""The six anomaly detection rules and the risk score.

Each rule adds columns to cleaned rentals. Flags are never null. Bike and station lookups use all raw rows,
including invalid records. If ``as_loaded_from`` (the earliest load time of the rentals) is given, the lookups
are point-in-time and see only the rows loaded by each rental's ``_validated_at``.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from functools import cache, partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.feeds import BIKES, RENTALS, STATIONS, Schema
from spokehouse.functions.arithmetic import from_unscaled
from spokehouse.functions.geo import (
    Point,
    exact_point,
    measured_point,
    haversine_metres,
)
from spokehouse.functions.logic import is_true
from spokehouse.functions.text import is_not_blank
from spokehouse.functions.times import to_hour_index, timestamp_literal
from spokehouse.layers.validation import (
    ADMISSION_SCHEMA,
    recency,
    record_schema,
    rules_of,
    trim_key,
)
from spokehouse.operators.assembly import Assembly
from spokehouse.operators.columns import with_pushdown_barrier
from spokehouse.operators.geofence import build_cell_coverage, with_geofence_flag
from spokehouse.operators.history import VersionHistory, join_version_as_of
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.operators.latest import latest_per_key
from spokehouse.session import run_concurrently
from spokehouse.sources.scratch import materialize

FLAG_COLUMNS = (
    "flag_ultra_short_trip",
    "flag_gps_mismatch",
    "flag_zero_battery_ebike",
    "flag_unrealistic_speed",
    "flag_device_reuse",
    "flag_outside_geofence",
)
RISK_SCHEMA: Schema = dict.fromkeys(FLAG_COLUMNS, "boolean") | {
    "anomaly_score": "int",
    "is_high_risk": "boolean",
}
MATCH_SCHEMA: Schema = {
    "has_matching_bike": "boolean",
    "has_matching_station": "boolean",
}
SITE_SCHEMA: Schema = {
    "station_id": "string",
    "y": "bigint",
    "x": "bigint",
    "_loaded_at": "timestamp_ntz",
}

# Cleaned rentals, or a callable that materializes them and returns the result.
RentalSource = DataFrame | Callable[[], DataFrame]

MICRODEGREES_PER_DEGREE = 1_000_000
_COORDINATE_COLUMNS = ("_start_lat", "_start_lon", "_end_lat", "_end_lon")


@dataclass(frozen=True)
class AnomalyThresholds:
    """Thresholds for flagging a rental as anomalous."""

    min_seconds: int = 60
    distance_tolerance: Decimal = Decimal("0.20")
    max_kmh: int = 50
    reuse_hours: int = 24
    geofence_degrees: Decimal = Decimal("0.005")
    high_risk_score: int = 2


DEFAULT_THRESHOLDS = AnomalyThresholds()


@dataclass(frozen=True)
class ScoringPolicy:
    """Rental scoring configuration. If ``strict``, only rentals confirmed as valid are admitted to the fact table."""

    limits: AnomalyThresholds = DEFAULT_THRESHOLDS
    strict: bool = False


DEFAULT_POLICY = ScoringPolicy()


@dataclass(frozen=True)
class ReferenceData:
    """Lookup data for the rules: raw bike rows and the output of :func:`station_sites`."""

    bikes: DataFrame
    sites: DataFrame


def scored_schema() -> Schema:
    """Return the schema of the validated rentals table."""
    check_schema = dict.fromkeys(rules_of(RENTALS).checks, "boolean")
    return (
        RENTALS.typed_schema
        | RISK_SCHEMA
        | check_schema
        | MATCH_SCHEMA
        | record_schema(RENTALS)
        | ADMISSION_SCHEMA
    )


def reported_km() -> Column:
    """Return the reported distance with its original sign restored."""
    distance = F.col("distance_km")
    return F.when(F.col("is_valid_distance"), distance).otherwise(-distance)


def microdegrees(degrees: Column) -> Column:
    return (degrees * MICRODEGREES_PER_DEGREE).cast("long")


@cache
def _gps_km() -> Column:
    metres = haversine_metres(
        Point.of(*_COORDINATE_COLUMNS[:2]), Point.of(*_COORDINATE_COLUMNS[2:])
    )
    return from_unscaled(metres, 3).cast("decimal(10,3)")


def with_gps_distance(rentals: DataFrame) -> DataFrame:
    """Add ``gps_km``, the great-circle distance from start to end, or null if either point cannot be parsed."""
    coordinates_df = rentals.withColumns(
        dict(
            zip(
                _COORDINATE_COLUMNS,
                (*measured_point("start_gps"), *measured_point("end_gps")),
            )
        )
    )
    return with_pushdown_barrier(
        coordinates_df.withColumn("gps_km", _gps_km()).drop(*_COORDINATE_COLUMNS),
        "gps_km",
    )


def flag_ultra_short_trip(
    rentals: DataFrame, limits: AnomalyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag reported durations below the minimum, including zero and negative values."""
    return rentals.withColumn(
        "flag_ultra_short_trip", is_true(F.col("duration_sec") < limits.min_seconds)
    )


def flag_gps_mismatch(
    rentals: DataFrame, limits: AnomalyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``gps_km`` and flag non-zero reported distances that deviate from it by more than the tolerance."""
    reported_distance = reported_km()
    exceeds_tolerance = F.abs(
        F.col("gps_km") - reported_distance
    ) > reported_distance * F.lit(limits.distance_tolerance)
    return with_gps_distance(rentals).withColumn(
        "flag_gps_mismatch", is_true((reported_distance != 0) & exceeds_tolerance)
    )


def flag_unrealistic_speed(
    rentals: DataFrame, limits: AnomalyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag rentals whose implied speed exceeds the maximum. Cross-multiplies to avoid division and rounding."""
    seconds = F.col("duration_sec")
    exceeds_max_speed = (seconds > 0) & (
        reported_km() * 3600 > seconds * limits.max_kmh
    )
    return rentals.withColumn("flag_unrealistic_speed", is_true(exceeds_max_speed))


def _build_bike_report_history(
    bikes: DataFrame, attributes: dict[str, Column], as_loaded_from: datetime
) -> VersionHistory:
    """Build validity intervals for each bike's reports, keeping only the latest of those loaded by ``as_loaded_from``."""
    effective_dated_df = bikes.withColumn(
        "valid_from", F.greatest("_loaded_at", timestamp_literal(as_loaded_from))
    )
    reports = latest_per_key(effective_dated_df, ["bike_id", "valid_from"], recency())
    valid_to = F.lead("valid_from").over(
        Window.partitionBy("bike_id").orderBy("valid_from")
    )
    versions = reports.withColumns({**attributes, "valid_to": valid_to})
    return VersionHistory(versions, "bike_id")


def flag_zero_battery_ebike(
    rentals: DataFrame, raw_bikes: DataFrame, as_loaded_from: datetime | None = None
) -> DataFrame:
    """Flag rentals of e-bikes whose latest report shows an empty battery.

    The same join adds that report's ``bike_type`` and ``battery_level``, plus ``has_matching_bike``. An empty
    id matches a row with an empty id, but does not identify a bike, so its type and battery level are null.
    """
    has_bike_id = F.col("bike_id") != ""
    attributes = {
        name: F.when(has_bike_id, BIKES.typed(name))
        for name in ("bike_type", "battery_level")
    }
    attributes["has_matching_bike"] = F.lit(True)
    if as_loaded_from:
        history = _build_bike_report_history(
            trim_key(raw_bikes, BIKES), attributes, as_loaded_from
        )
        joined_df = join_version_as_of(
            rentals,
            history,
            "bike_id",
            "_validated_at",
            {name: name for name in attributes},
        )
    else:
        latest_reports = latest_per_key(
            trim_key(raw_bikes, BIKES), ["bike_id"], recency()
        )
        joined_df = lookup_join(
            rentals,
            latest_reports.withColumns(attributes).select("bike_id", *attributes),
            ["bike_id"],
        )
    has_zero_battery = (F.col("bike_type") == "EBIKE") & (F.col("battery_level") == 0)
    return joined_df.withColumns(
        {
            "flag_zero_battery_ebike": is_true(has_zero_battery),
            "has_matching_bike": F.isnotnull("has_matching_bike"),
        }
    )


def station_sites(raw_stations: DataFrame) -> DataFrame:
    """Return each distinct station id and position (in microdegrees) with its earliest load time."""
    y, x = (microdegrees(STATIONS.typed(name)) for name in ("latitude", "longitude"))
    by_site = raw_stations.groupBy(
        F.trim("station_id").alias("station_id"), y.alias("y"), x.alias("x")
    )
    return by_site.agg(F.min("_loaded_at").alias("_loaded_at"))


def _as_of_join_times(as_loaded_from: datetime | None) -> tuple[Column, Column]:
    """Return a raw row's valid-from time and a rental's lookup time. Both are 0 without ``as_loaded_from``."""
    if as_loaded_from is None:
        return F.lit(0), F.lit(0)
    return F.greatest("_loaded_at", timestamp_literal(as_loaded_from)), F.col(
        "_validated_at"
    )


def with_station_match(
    rentals: DataFrame, sites: DataFrame, as_loaded_from: datetime | None = None
) -> DataFrame:
    """Add ``has_matching_station``: whether the start station id exists in ``sites``, which may be raw station rows."""
    valid_from, lookup_time = _as_of_join_times(as_loaded_from)
    known_stations = sites.groupBy(F.trim("station_id").alias("start_station_id")).agg(
        F.min(valid_from).alias("_since")
    )
    joined_df = lookup_join(rentals, known_stations, ["start_station_id"])
    return joined_df.withColumn(
        "has_matching_station", is_true(F.col("_since") <= lookup_time)
    ).drop("_since")


def _geofence_microdegrees(limits: AnomalyThresholds) -> int:
    return int(limits.geofence_degrees * MICRODEGREES_PER_DEGREE)


def geofence(
    sites: DataFrame,
    limits: AnomalyThresholds = DEFAULT_THRESHOLDS,
    as_loaded_from: datetime | None = None,
) -> DataFrame:
    """Build a materialized table of grid cells covering the bounding boxes around ``sites``."""
    valid_from, _ = _as_of_join_times(as_loaded_from)
    positions = sites.select("y", "x", valid_from.alias("since"))
    if as_loaded_from:
        positions = positions.groupBy("y", "x").agg(F.min("since").alias("since"))
    return build_cell_coverage(positions, _geofence_microdegrees(limits))


def flag_outside_geofence(
    rentals: DataFrame,
    geofence_df: DataFrame,
    limits: AnomalyThresholds = DEFAULT_THRESHOLDS,
    as_loaded_from: datetime | None = None,
) -> DataFrame:
    """Flag start positions that are malformed or outside the :func:`geofence`, which must use the same arguments."""
    (y, x), (_, lookup_time) = map(
        microdegrees, exact_point("start_gps")
    ), _as_of_join_times(as_loaded_from)
    # Compute this before the join so that the GPS string does not need to be shuffled.
    probe_df = rentals.withColumn("_has_position", is_not_blank("start_gps"))
    joined_df = with_geofence_flag(
        probe_df,
        y,
        x,
        lookup_time,
        geofence_df,
        _geofence_microdegrees(limits),
        "_inside",
    )
    flagged_df = joined_df.withColumn(
        "flag_outside_geofence", F.col("_has_position") & ~F.col("_inside")
    )
    return flagged_df.drop("_has_position", "_inside")


def filter_nearby_sites(
    raw_rentals: DataFrame,
    sites: DataFrame,
    limits: AnomalyThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Keep only the sites in grid tiles that overlap the geofence box around any rental's start position."""
    half_width = _geofence_microdegrees(limits)
    tiles = raw_rentals.select(*map(microdegrees, exact_point("start_gps"))).toDF(
        "tile_y", "tile_x"
    )
    for axis in tiles.columns:
        min_tile, max_tile = (
            F.floor((F.col(axis) + offset) / (4 * half_width))
            for offset in (-half_width, half_width)
        )
        tiles = tiles.withColumn(axis, F.explode(F.sequence(min_tile, max_tile)))
    tiled_sites = sites.withColumns(
        {f"tile_{axis}": F.floor(F.col(axis) / (4 * half_width)) for axis in "yx"}
    )
    return lookup_join(tiled_sites, tiles.distinct(), tiles.columns, "left_semi").drop(
        *tiles.columns
    )


def flag_device_reuse(
    rentals: DataFrame, limits: AnomalyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Flag rentals whose device was used by another account within ``reuse_hours`` clock hours before or after.

    Avoids a pairwise self-join: a window contains multiple accounts exactly when its minimum and maximum
    ``user_id`` differ, so even a high-volume device such as a kiosk aggregates to one row per hour.
    """
    join_keys = ["device_info", "_hour"]
    bucketed_df = rentals.withColumns(
        {
            "_hour": to_hour_index(F.col("start_time")),
            "_has_rider": F.isnotnull("user_id"),
        }
    )
    hourly_df = (
        bucketed_df.filter("device_info != '' AND user_id IS NOT NULL")
        .groupBy(*join_keys)
        .agg(F.min("user_id").alias("least"), F.max("user_id").alias("greatest"))
    )
    window = (
        Window.partitionBy("device_info")
        .orderBy("_hour")
        .rangeBetween(-limits.reuse_hours, limits.reuse_hours)
    )
    reuse_df = hourly_df.select(
        *join_keys,
        (F.min("least").over(window) != F.max("greatest").over(window)).alias(
            "_shared"
        ),
    )
    joined_df = lookup_join(bucketed_df, reuse_df.filter("_shared"), join_keys)
    flagged_df = joined_df.withColumn(
        "flag_device_reuse", F.isnotnull("_shared") & F.col("_has_rider")
    )
    return flagged_df.drop("_hour", "_has_rider", "_shared")


def with_anomaly_score(
    rentals: DataFrame, limits: AnomalyThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Add ``anomaly_score``, the number of flags set, and ``is_high_risk``."""
    score = reduce(add, (F.col(flag).cast("int") for flag in FLAG_COLUMNS))
    return rentals.withColumns(
        {"anomaly_score": score, "is_high_risk": score >= limits.high_risk_score}
    )


def _with_trip_flags(rentals: DataFrame, limits: AnomalyThresholds) -> DataFrame:
    for rule in (flag_ultra_short_trip, flag_unrealistic_speed, flag_gps_mismatch):
        rentals = rule(rentals, limits)
    return rentals.drop("gps_km")


def _with_lookup_results(rentals: Assembly, lookups: Sequence[DataFrame]) -> Assembly:
    """Add the flag and match columns from ``lookups``. Only rentals that fail a check are shuffled back."""
    lookup_columns = {name for lookup_df in lookups for name in lookup_df.columns}
    defaults = {
        name: name in MATCH_SCHEMA
        for name in (*FLAG_COLUMNS, *MATCH_SCHEMA)
        if name in lookup_columns
    }

    def select_violations(lookup_df: DataFrame) -> DataFrame:
        violation_exprs = [
            f"IF({name} = {defaults[name]}, NULL, '{name}')"
            for name in lookup_df.columns
            if name in defaults
        ]
        exploded_df = lookup_df.selectExpr(
            *rentals.keys, f"explode(array({', '.join(violation_exprs)})) AS finding"
        )
        return exploded_df.filter("finding IS NOT NULL")

    violation_aggs = [
        F.bool_or(F.col("finding") == name).alias(name) for name in defaults
    ]
    with_violations = rentals.adding(
        union_all(map(select_violations, lookups))
        .groupBy(*rentals.keys)
        .agg(*violation_aggs)
    )
    result_columns = {
        name: is_true(F.col(name)) != default for name, default in defaults.items()
    }
    return with_violations.then(lambda df: df.withColumns(result_columns))


def with_independent_flags(
    rentals: Assembly,
    reference_data: ReferenceData,
    geofence_df: DataFrame,
    limits: AnomalyThresholds,
    as_loaded_from: datetime | None,
) -> Assembly:
    """Add the columns that do not depend on other rentals: both match columns and every flag except device reuse."""
    lookups = [
        flag_outside_geofence(rentals.rows, geofence_df, limits, as_loaded_from),
        flag_zero_battery_ebike(rentals.rows, reference_data.bikes, as_loaded_from),
        with_station_match(rentals.rows, reference_data.sites, as_loaded_from),
    ]
    return _with_lookup_results(rentals, lookups).then(
        partial(_with_trip_flags, limits=limits)
    )


def build_scoring_assembly(
    rentals: RentalSource,
    keys: Sequence[str],
    raw_bikes: DataFrame,
    raw_stations: DataFrame,
    limits: AnomalyThresholds,
) -> Assembly:
    """Score rentals like :func:`score_rentals`, but defer the final join on ``keys``.

    The rentals are materialized once, so each of the four lookups shuffles only the columns it needs.
    """
    materialize_rentals = (
        rentals if callable(rentals) else partial(materialize, rentals, bulky=True)
    )
    tasks = [
        materialize_rentals,
        partial(geofence, station_sites(raw_stations), limits),
    ]
    rentals_df, geofence_df = run_concurrently(raw_stations.sparkSession, tasks)
    lookups = [
        flag_device_reuse(rentals_df, limits),
        flag_outside_geofence(rentals_df, geofence_df, limits),
        flag_zero_battery_ebike(rentals_df, raw_bikes),
        with_station_match(rentals_df, raw_stations),
    ]
    flagged = _with_lookup_results(Assembly(rentals_df, keys), lookups)
    return flagged.then(
        lambda df: with_anomaly_score(_with_trip_flags(df, limits), limits)
    )


def score_rentals(
    rentals: RentalSource,
    raw_bikes: DataFrame,
    raw_stations: DataFrame,
    limits: AnomalyThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Apply all six rules to the full, deduplicated rentals. Include invalid ones, as they count towards device reuse."""
    return build_scoring_assembly(
        rentals, [RENTALS.key], raw_bikes, raw_stations, limits
    ).joined()
