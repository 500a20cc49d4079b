"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

The iteration count is logarithmic in path length and the edge count never grows. A node's neighbours are
only ever aggregated to their minimum, so high-degree nodes do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize


def _with_min_neighbour(edges: DataFrame, endpoint_col: str) -> DataFrame:
    """Add ``least``: the minimum smaller neighbour of the node in ``endpoint_col``, or null if it has none."""
    min_neighbours = edges.groupBy(F.col("upper").alias("node")).agg(
        F.min("lower").alias("least")
    )
    return lookup_join(
        edges, min_neighbours.withColumnRenamed("node", endpoint_col), [endpoint_col]
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of its neighbourhood."""
    return _with_min_neighbour(edges, "lower").selectExpr(
        "upper", "coalesce(least, lower) AS lower"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    return _with_min_neighbour(edges, "upper").selectExpr(
        "IF(lower = least, upper, lower) AS upper", "least AS lower"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, upper, true, lower, false) AS (node, is_upper)"
    )
    nodes = endpoints.groupBy("node").agg(
        F.bool_or("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return nodes.filter("is_upper AND degree > 1").isEmpty()


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in an edge list to its ``component``, identified by the component's smallest node.

    Nodes may be of any orderable type. The smallest node of each component is omitted from the result.
    """
    oriented_edges = node_pairs.select(
        F.greatest(*node_pairs.columns).alias("upper"),
        F.least(*node_pairs.columns).alias("lower"),
    )
    edges = materialize(oriented_edges.filter("upper != lower").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)).distinct())
    return edges.toDF("node", "component")
