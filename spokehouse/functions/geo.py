"""Parsing, validation and distance calculations for ``latitude,longitude`` strings."""

from functools import cache
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokehouse.functions.casts import parse_leading_number, to_number

EARTH_RADIUS_KM = 6371


class Point(NamedTuple):
    """A latitude/longitude pair in degrees."""

    lat: Column
    lon: Column

    @classmethod
    def of(cls, lat: str, lon: str) -> "Point":
        return cls(F.col(lat), F.col(lon))


@cache
def measured_point(column: str) -> Point:
    """Parse exactly two comma-separated parts as doubles, ignoring suffixes such as a degree sign."""
    first = F.substring_index(column, ",", 1)
    last = F.substring_index(column, ",", -1)
    is_pair = F.octet_length(first) + F.octet_length(last) + 1 == F.octet_length(column)
    return Point(
        *(F.when(is_pair, parse_leading_number(part)) for part in (first, last))
    )


@cache
def exact_point(column: str, precision: int = 10, scale: int = 6) -> Point:
    """Parse the first two comma-separated parts as decimals. Both must be plain numbers; extra parts are ignored."""
    first = F.substring_index(column, ",", 1)
    second = F.substr(F.substring_index(column, ",", 2), F.length(first) + 2)
    return Point(
        to_number(first, precision, scale), to_number(second, precision, scale)
    )


def is_valid_latitude(degrees: Column) -> Column:
    return F.abs(degrees) <= 90


def is_valid_longitude(degrees: Column) -> Column:
    return F.abs(degrees) <= 180


def is_valid_point(point: Point) -> Column:
    return is_valid_latitude(point.lat) & is_valid_longitude(point.lon)


def haversine_metres(point1: Point, point2: Point) -> Column:
    """Return the haversine distance in whole metres, rounded half up, or null unless all coordinates are finite."""
    lat1, lon1, lat2, lon2 = (F.radians(degrees) for degrees in (*point1, *point2))
    sin_half_dlat = F.sin((lat2 - lat1) / 2)
    sin_half_dlon = F.sin((lon2 - lon1) / 2)
    haversine = sin_half_dlat * sin_half_dlat + F.cos(lat1) * F.cos(lat2) * (
        sin_half_dlon * sin_half_dlon
    )
    central_angle = 2 * F.asin(
        F.sqrt(F.least(F.greatest(haversine, F.lit(0.0)), F.lit(1.0)))
    )
    is_finite = F.abs(lat1 + lon1 + lat2 + lon2) < float("inf")
    return F.when(is_finite, F.floor(central_angle * EARTH_RADIUS_KM * 1000 + 0.5))


def to_cartesian_metres(point: Point) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred 3D coordinates, which need no special handling at the poles or the antimeridian."""
    lat = F.radians(point.lat)
    lon = F.radians(point.lon)
    radius = EARTH_RADIUS_KM * 1000
    return (
        F.cos(lat) * F.cos(lon) * radius,
        F.cos(lat) * F.sin(lon) * radius,
        F.sin(lat) * radius,
    )
