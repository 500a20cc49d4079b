"""Geospatial nearest-neighbour search: find the nearest site within a distance and count the sites in range.

Points are joined to sites through a 3D grid of cubes. Densely packed sites are represented by one cluster, which
is expanded only if it straddles the search boundary or might contain the point's nearest site. The result is
exact, but avoids a many-to-many join between points and sites in dense areas.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.geo import Point, to_cartesian_metres, haversine_metres
from spokehouse.functions.logic import is_true
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.sources.scratch import materialize

_CUBE_COLUMNS = ["_cube_x", "_cube_y", "_cube_z"]
_SITE_COLUMNS = ("site", "site_lat", "site_lon")
_CARRIED_COLUMNS = ("site", "sites", "radius", "cluster")


def _cube_coordinates(position: tuple[Column, ...], cube_size: float) -> list[Column]:
    return [
        F.floor(axis / cube_size).alias(name)
        for name, axis in zip(_CUBE_COLUMNS, position)
    ]


def _merge_colocated_sites(sites: DataFrame) -> DataFrame:
    """Deduplicate sites by position, keeping the smallest ID and a count. Longitude is normalized to 0 at the poles."""
    by_position = sites.groupBy(
        F.expr("lat AS site_lat"), F.expr("IF(abs(lat) = 90, 0, lon) AS site_lon")
    )
    return by_position.agg(F.min("site").alias("site"), F.count("*").alias("sites"))


def _build_index_levels(
    sites: DataFrame,
    position: tuple[Column, ...],
    cube_size: float,
    cluster_threshold: int,
) -> Iterator[DataFrame]:
    """Yield spatial index levels from coarse to fine, each subdividing the clusters of the previous level.

    A cube with more than ``cluster_threshold`` positions becomes one cluster row: its smallest site and a bounding
    ``radius`` around it that contains all its ``sites``. Other positions are individual rows with radius 0.
    ``parent`` identifies the enclosing ``cluster``.
    """
    members = materialize(_merge_colocated_sites(sites)).withColumn(
        "parent", F.lit(None).cast("array<bigint>")
    )
    while True:
        members = members.withColumn(
            "cluster", F.array(*_cube_coordinates(position, cube_size))
        )
        if (
            members.groupBy("cluster")
            .count()
            .filter(F.col("count") > cluster_threshold)
            .isEmpty()
        ):
            yield members.withColumn("radius", F.lit(0))
            return
        diagonal = F.sqrt(sum((F.max(axis) - F.min(axis)) ** 2 for axis in position))
        cubes = members.groupBy("parent", "cluster").agg(
            F.min(F.struct(*_SITE_COLUMNS)).alias("smallest"),
            F.sum("sites").alias("sites"),
            (F.floor(diagonal * 1.001) + 1).alias("radius"),
            F.count("*").alias("positions"),
        )
        clusters = materialize(cubes.filter(F.col("positions") > cluster_threshold))
        unclustered = lookup_join(
            members, clusters.select("cluster"), ["cluster"], "left_anti"
        ).withColumn("radius", F.lit(0))
        yield unclustered.unionByName(
            clusters.select("smallest.*", "sites", "radius", "parent", "cluster")
        )
        clustered = lookup_join(
            members, clusters.select("cluster"), ["cluster"], "left_semi"
        )
        members = materialize(clustered.withColumn("parent", F.col("cluster")))
        cube_size = cube_size / 4


def _probe_level(
    query_points: DataFrame, level: DataFrame, keys: list[str], max_metres: int
) -> DataFrame:
    """For each query point, return one row per cluster in range and one summarizing the unclustered sites in range.

    Each point is joined to a single array of the index entries that share its ``keys``. Clustering keeps it short.
    """
    entry = F.struct(
        *_SITE_COLUMNS,
        "sites",
        "radius",
        F.when(F.col("radius") > 0, F.col("cluster")).alias("cluster"),
    )
    # Materialize so that Spark knows the actual size of the arrays before deciding whether to broadcast.
    entries_by_key = materialize(
        level.groupBy(*keys).agg(F.collect_list(entry).alias("_met"))
    )

    def with_distance(candidate: Column) -> Column:
        distance = haversine_metres(
            Point.of("lat", "lon"), Point(candidate["site_lat"], candidate["site_lon"])
        ).cast("int")
        return F.struct(
            distance.alias("metres"),
            *(candidate[name].alias(name) for name in _CARRIED_COLUMNS),
        )

    in_range = F.filter(
        F.transform("_met", with_distance),
        lambda candidate: candidate["metres"] - candidate["radius"] <= max_metres,
    )
    joined = lookup_join(query_points, entries_by_key, keys).withColumn(
        "_met", F.coalesce(in_range, F.array())
    )
    summary_sql = """named_struct(
        'metres', _nearest.metres, 'site', _nearest.site,
        'sites', aggregate(_met, 0L, (total, met) -> total + IF(met.radius = 0, met.sites, 0)),
        'radius', _nearest.radius, 'cluster', _nearest.cluster)"""
    return joined.withColumn(
        "_nearest", F.expr("array_min(filter(_met, met -> met.radius = 0))")
    ).select(
        *query_points.drop(*keys).columns,
        F.expr(
            f"inline(concat(array({summary_sql}), filter(_met, met -> met.radius > 0)))"
        ),
    )


def find_nearest_site(
    points: DataFrame, sites: DataFrame, max_metres: int, cluster_threshold: int = 32
) -> DataFrame:
    """For each point, find the nearest site within ``max_metres`` and count the sites in that range.

    ``points`` has ``lat``, ``lon`` and its ID columns; ``sites`` has ``site``, ``lat`` and ``lon``.
    The result has the ID columns, ``site`` (ties are broken by the smallest value), ``metres`` and
    ``sites_in_reach``.
    """
    id_cols = [name for name in points.columns if name not in Point._fields]
    position = to_cartesian_metres(Point.of("lat", "lon"))
    site_position = to_cartesian_metres(Point.of(*_SITE_COLUMNS[1:]))
    distance = F.col("metres")
    radius = F.col("radius")

    # Chord length never exceeds great-circle distance, and the extra metre allows for distance rounding.
    cube_size = 2 * (max_metres + 1)
    top_level, *finer_levels = _build_index_levels(
        sites, site_position, cube_size, cluster_threshold
    )
    for name, axis in zip(_CUBE_COLUMNS, site_position):
        min_cube, max_cube = (
            F.floor((axis + sign * (radius + max_metres + 1)) / cube_size)
            for sign in (-1, 1)
        )
        top_level = top_level.withColumn(
            name, F.explode(F.sequence(min_cube, max_cube))
        )
    candidates = _probe_level(
        points.select("*", *_cube_coordinates(position, cube_size)),
        top_level,
        _CUBE_COLUMNS,
        max_metres,
    )
    if not finer_levels:
        return candidates.select(
            *id_cols, "site", "metres", F.col("sites").alias("sites_in_reach")
        )

    resolved_dfs = []
    for level in finer_levels:
        may_be_nearest = distance - radius <= F.min(distance).over(
            Window.partitionBy(*id_cols)
        )
        needs_expansion = is_true(
            (radius > 0) & ((distance + radius > max_metres) | may_be_nearest)
        )
        flagged = materialize(candidates.withColumn("is_open", needs_expansion))
        resolved_dfs.append(flagged.filter("NOT is_open"))
        query_points = flagged.filter("is_open").selectExpr(
            *points.columns, "cluster AS parent"
        )
        candidates = _probe_level(query_points, level, ["parent"], max_metres)

    nearest = F.min(F.when(distance.isNotNull(), F.struct("metres", "site"))).alias(
        "nearest"
    )
    site_count = F.coalesce(F.sum("sites"), F.lit(0)).alias("sites_in_reach")
    aggregated = (
        union_all([*resolved_dfs, candidates])
        .groupBy(*id_cols)
        .agg(nearest, site_count)
    )
    return aggregated.select(
        *id_cols, "nearest.site", "nearest.metres", "sites_in_reach"
    )
