"""Test whether points fall within the bounding box of any site, using an equi-join on grid cells."""

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.logic import is_true
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

_CELL = ["_cell_y", "_cell_x"]


def build_cell_coverage(sites: DataFrame, reach: int) -> DataFrame:
    """Return one row per square grid cell of side ``reach``, describing the area within ``reach`` of a site.

    A site covers its own cell entirely. In each of the eight adjacent cells it covers a rectangle anchored at the
    shared side or corner. Rectangles contained in another are pruned, leaving one per side and at most ``reach``
    per corner for each ``since``. The list size is therefore bounded regardless of the number of sites.

    ``sites`` has ``since`` and the integer coordinates ``y`` and ``x``. The result is materialized because Spark
    would otherwise estimate it as no larger than ``sites`` and might broadcast it based on that estimate.
    """
    x_ranges = (
        sites.groupBy("y", F.floor(F.col("x") / reach).alias("column"), "since")
        .agg(F.min("x").alias("west"), F.max("x").alias("east"))
        .dropna()
    )
    offsets_sql = ", ".join(
        f"named_struct('dy', {dy}, 'dx', {dx})"
        for dy, dx in product((-1, 0, 1), repeat=2)
    )
    rectangles = x_ranges.selectExpr("*", f"inline(array({offsets_sql}))").selectExpr(
        f"floor(y / {reach}) + dy AS _cell_y",
        "column + dx AS _cell_x",
        "dy",
        "dx",
        "since",
        f"dy * pmod(y, {reach}) AS depth_y",
        f"dx * pmod(IF(dx > 0, east, west), {reach}) AS depth_x",
    )
    preceding_window = (
        Window.partitionBy(*_CELL, "dy", "dx", "since")
        .orderBy(F.desc("depth_y"), F.desc("depth_x"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_rectangles = (
        rectangles.repartition(*_CELL)
        .withColumn("widest", F.max("depth_x").over(preceding_window))
        .filter("widest IS NULL OR depth_x > widest")
    )
    is_own_cell = F.expr("dy = 0 AND dx = 0")
    cells = maximal_rectangles.groupBy(*_CELL).agg(
        F.min(F.when(is_own_cell, F.col("since"))).alias("_covered_since"),
        F.collect_list(
            F.when(~is_own_cell, F.struct("dy", "dx", "depth_y", "depth_x", "since"))
        ).alias("_parts"),
    )
    return materialize(cells)


def with_geofence_flag(
    df: DataFrame,
    y: Column,
    x: Column,
    event_time: Column,
    coverage: DataFrame,
    reach: int,
    output_col: str,
) -> DataFrame:
    """Flag rows where a site is less than ``reach`` from (``y``, ``x``) along both axes.

    ``coverage`` comes from :func:`build_cell_coverage`. A site applies to rows whose ``event_time`` is at or after
    its ``since``. Each row is joined to a single summary of its cell rather than to individual sites.
    """
    points = df.withColumns({"_y": y, "_x": x, "_at": event_time})
    cell_cols = {
        f"_cell{axis}": F.expr(f"floor({axis} / {reach})") for axis in ("_y", "_x")
    }
    gridded = points.withColumns(
        cell_cols | {axis: F.expr(f"pmod({axis}, {reach})") for axis in ("_y", "_x")}
    )
    is_covered_sql = """
        _covered_since <= _at OR exists(_parts, part ->
            part.since <= _at
            AND (part.dy = 0 OR part.dy * _y < part.depth_y)
            AND (part.dx = 0 OR part.dx * _x < part.depth_x))"""
    flagged = lookup_join(gridded, coverage, _CELL).withColumn(
        output_col, is_true(F.expr(is_covered_sql))
    )
    return flagged.drop("_y", "_x", "_at", *_CELL, "_covered_since", "_parts")
