"""Connectivity within groups, computed without materializing all pairs or loading a whole group into one task.

Large groups are hash-partitioned into blocks. Each task compares one tile: a block against itself or one other block.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.tasks import map_groups
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

# Match predicate: given a member index and an array of later indices, returns a mask of those it matches.
Test = Callable[[int, np.ndarray], np.ndarray]

# Average number of members of a large group that are replicated to all of its blocks as pivots.
_NUM_PIVOTS = 8


def union_find(size: int, is_match: Test) -> np.ndarray:
    """Return the smallest index in each member's connected component. Already connected pairs are not compared."""
    roots = np.arange(size)
    for member in range(size - 1):
        candidates = member + 1 + np.flatnonzero(roots[member + 1 :] != roots[member])
        if not len(candidates):
            break
        roots_to_merge = np.append(
            roots[candidates[is_match(member, candidates)]], roots[member]
        )
        if len(roots_to_merge) > 1:
            parents = np.arange(size)
            parents[roots_to_merge] = roots_to_merge.min()
            roots = parents[roots]
    return roots


def _block_id(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_blocks)


def assign_comparison_tiles(members: DataFrame, group_cols: list[str]) -> DataFrame:
    """Replicate each ``node`` to its (``low``, ``high``) tiles, covering all pairs except those of two settled nodes.

    Members are partitioned into separate blocks depending on ``settled``. ``load`` is the fraction of one ``block``
    that a member occupies.
    """
    is_settled = F.col("settled")
    n_unsettled = F.col("stray_blocks")
    n_settled = F.col("settled_blocks")
    block_counts = members.groupBy(*group_cols).agg(
        F.ceil(F.sum(F.when(~is_settled, F.col("load")))).alias("stray_blocks"),
        F.ceil(F.sum(F.when(is_settled, F.col("load")).otherwise(0.0))).alias(
            "settled_blocks"
        ),
    )
    block = F.when(is_settled, n_unsettled + _block_id(n_settled)).otherwise(
        _block_id(n_unsettled)
    )
    partner_blocks = F.sequence(
        F.lit(0), F.when(is_settled, n_unsettled).otherwise(n_unsettled + n_settled) - 1
    )
    blocked = lookup_join(
        members, block_counts.filter(n_unsettled > 0), group_cols, "inner"
    ).withColumn("block", block)
    replicated = blocked.withColumn("partner", F.explode(partner_blocks))
    return replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )


def _build_spanning_forest(
    tiled: DataFrame, make_matcher: Callable[[list[bytes]], Test]
) -> DataFrame:
    """Link each member of a ``tile`` to the ``root`` of its component, preferring a pivot (``scout``) as the root."""

    def find_edges(batch: pa.RecordBatch, bounds: np.ndarray) -> pa.RecordBatch:
        batch = batch.sort_by(
            [("tile", "ascending"), ("scout", "descending"), ("node", "ascending")]
        )
        payloads = batch["payload"].to_pylist()
        tiles = zip(bounds, bounds[1:])
        roots = np.concatenate(
            [
                lo + union_find(hi - lo, make_matcher(payloads[lo:hi]))
                for lo, hi in tiles
            ]
        )
        edges = batch.select(["group", "node"]).append_column(
            "root", batch["node"].take(roots)
        )
        return edges.filter(roots != np.arange(len(roots)))

    projected = tiled.select("tile", "scout", "group", "node", "payload")
    return materialize(
        map_groups(
            projected, "tile", find_edges, "group bigint, node bigint, root bigint"
        )
    )


def find_spanning_edges(
    members: DataFrame, make_matcher: Callable[[list[bytes]], Test]
) -> DataFrame:
    """Return (``node``, ``root``) edges with the same connectivity as an all-pairs comparison within each ``group``.

    ``members`` is a materialized table of ``group``, ``node``, ``payload`` and ``load``, the fraction of a block
    that the member occupies. ``make_matcher`` builds the match predicate for one tile's payloads.

    A large group is usually a single cluster of near-duplicates. The first pass therefore replicates a few pivots
    to all of its blocks and, in linear time, marks every member connected to the best-connected pivot as settled.
    The second pass compares only the unsettled members against the whole group.
    """
    sizes = members.groupBy("group").agg(
        F.ceil(F.sum("load")).alias("blocks"), F.count("*").alias("size")
    )
    large_groups = materialize(sizes.filter("blocks > 1"))
    is_pivot = F.col("size").isNotNull() & (
        F.pmod(F.xxhash64("group", "node"), F.col("size")) < _NUM_PIVOTS
    )
    pivot_blocks = F.when(F.col("scout"), F.sequence(F.lit(0), F.col("blocks") - 1))
    blocked = lookup_join(members, large_groups, ["group"]).withColumn(
        "scout", is_pivot
    )
    blocked = blocked.withColumn(
        "block", F.explode(pivot_blocks.otherwise(F.array(_block_id(F.col("blocks")))))
    )
    initial_edges = _build_spanning_forest(
        blocked.withColumn("tile", F.xxhash64("group", "block")), make_matcher
    )
    if large_groups.isEmpty():
        return initial_edges.select("node", "root")

    root_degrees = (
        lookup_join(initial_edges, large_groups, ["group"], "left_semi")
        .groupBy("group", "root")
        .count()
    )
    top_roots = root_degrees.groupBy("group").agg(
        F.max(F.struct("count", "root"))["root"].alias("root")
    )
    connected = lookup_join(
        initial_edges, top_roots, ["group", "root"], "left_semi"
    ).select("group", "node")
    settled = connected.union(top_roots).distinct().withColumn("settled", F.lit(True))
    large_members = lookup_join(members, large_groups, ["group"], "left_semi")
    large_members = materialize(
        lookup_join(large_members, settled, ["group", "node"]).fillna(
            {"settled": False}
        )
    )
    tile_cols = {"tile": F.xxhash64("group", "low", "high"), "scout": F.col("settled")}
    tiled = assign_comparison_tiles(large_members, ["group"]).withColumns(tile_cols)
    return initial_edges.union(_build_spanning_forest(tiled, make_matcher)).select(
        "node", "root"
    )
