"""Geospatial analysis of GPS pickup locations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.analytics.traffic import distinct_rider_count
from spokehouse.functions.arithmetic import safe_divide
from spokehouse.functions.geo import Point, exact_point, measured_point, is_valid_point
from spokehouse.functions.logic import is_true
from spokehouse.operators.columns import with_pushdown_barrier, alias_columns
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.nearest import find_nearest_site
from spokehouse.sources.scratch import materialize

# (lat, lon) offsets to four of a cell's eight neighbours. Adjacency is symmetric, so the other four are redundant.
_NEIGHBOUR_OFFSETS = ((0, 1), (1, -1), (1, 0), (1, 1))


def _valid_pickups(rentals: DataFrame, start_point: Point, *columns: str) -> DataFrame:
    pickups = with_pushdown_barrier(
        rentals.select(*columns, *alias_columns(start_point._asdict())), "lat", "lon"
    )
    return pickups.filter(is_valid_point(Point.of("lat", "lon")))


def nearest_stations(
    rentals: DataFrame, stations: DataFrame, radius_m: int = 500
) -> DataFrame:
    """Find the nearest station within ``radius_m`` of each valid pickup and compare it with the reported station."""
    pickups = _valid_pickups(
        rentals, measured_point("start_gps"), "rental_id", "start_station_id"
    )
    sites = stations.selectExpr(
        "station_id AS site", "double(latitude) AS lat", "double(longitude) AS lon"
    ).dropna()
    return find_nearest_site(pickups, sites, radius_m).select(
        "rental_id",
        "start_station_id",
        F.col("site").alias("nearest_station_id"),
        F.col("metres").alias("distance_m"),
        F.col("sites_in_reach").alias("stations_in_reach"),
        is_true(F.col("site") == F.col("start_station_id")).alias("matches_reported"),
    )


def _cell(lat_index: Column, lon_index: Column) -> Column:
    return F.struct(lat_index.alias("cell_lat"), lon_index.alias("cell_lon"))


def find_pickup_hotspots(
    rentals: DataFrame, cells_per_degree: int = 1000, min_rentals: int = 2
) -> DataFrame:
    """Cluster pickups outside the geofence by merging adjacent grid cells with at least ``min_rentals`` each."""
    outside_geofence = _valid_pickups(
        rentals.filter("flag_outside_geofence"), exact_point("start_gps"), "user_id"
    )
    cell = _cell(
        *(
            F.floor(degrees * cells_per_degree).cast("int")
            for degrees in Point.of("lat", "lon")
        )
    )
    pickups = materialize(outside_geofence.withColumn("node", cell))

    dense = (
        pickups.groupBy("node")
        .count()
        .filter(F.col("count") >= min_rentals)
        .select("node")
    )
    neighbours = [
        _cell(F.col("node.cell_lat") + dlat, F.col("node.cell_lon") + dlon)
        for dlat, dlon in _NEIGHBOUR_OFFSETS
    ]
    edges = dense.withColumn("neighbour", F.explode(F.array(*neighbours))).join(
        dense.toDF("neighbour"), "neighbour"
    )
    clusters = dense.join(connected_components(edges), "node", "left")

    rental_count = F.count("*")
    report = (
        lookup_join(pickups, clusters, ["node"], "inner")
        .groupBy(F.coalesce("component", "node").alias("area"))
        .agg(
            F.count_distinct("node").alias("cells"),
            rental_count.alias("rentals"),
            distinct_rider_count(),
            *(
                safe_divide(F.sum(axis), rental_count, scale=6).alias(f"centre_{axis}")
                for axis in Point._fields
            ),
        )
    )
    return report.select("area.*", *report.columns[1:])
