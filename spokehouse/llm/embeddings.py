"""Near-duplicate detection for embeddings, using multi-index Hamming tables over learned binary codes.

Identical vectors are collapsed into one node, and only its code is indexed. Two nodes are a candidate pair if they
share a key in any table and their full codes are close in Hamming distance. Only candidates are joined back to their
original vectors and compared by cosine similarity. Each task returns one row per node rather than one per pair.

Oversized buckets are split into tiles. They usually consist of many near-duplicates, and all vectors within half the
threshold angle of their centroid are linked to each other. The links in such a clique are counted without pairwise
comparison, so its cost is linear in its size rather than quadratic.
"""

from math import sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.linking import assign_comparison_tiles, union_find
from spokehouse.llm.quantisation import Quantiser, to_unit_vectors, rescale_rows
from spokehouse.llm.tasks import apply_batch_udf, map_batches, workspace
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.sources.scratch import materialize

# Vectors of different lengths never share a bucket.
_BUCKET_COLUMNS = ["length", "table", "key"]
_TILE_COLUMNS = [*_BUCKET_COLUMNS, "low", "high"]


def _nullify_invalid_embeddings(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, replacing any embedding that is not a finite, non-zero vector with null."""
    is_valid = "forall(embedding, x -> abs(double(x)) < double('inf')) AND exists(embedding, x -> x != 0)"
    return vectors.selectExpr(
        "bigint(vec_id) AS vec_id", f"IF({is_valid}, embedding, NULL) AS embedding"
    )


def _to_matrix(list_column: pa.ChunkedArray) -> np.ndarray:
    return (
        list_column.combine_chunks().flatten().to_numpy().reshape(len(list_column), -1)
    )


def _with_hash_codes(nodes: DataFrame, quantiser: Quantiser) -> DataFrame:
    def compute_keys(vectors: pa.Array) -> pa.Array:
        return pa.array(
            list(quantiser.keys(list(vectors.to_numpy(zero_copy_only=False)))),
            pa.list_(pa.int32()),
        )

    code = apply_batch_udf(
        nodes.sparkSession, F.col("embedding"), lambda: compute_keys, "array<int>"
    )
    return nodes.drop("least_id").withColumns(
        {"length": F.size("embedding"), "code": code}
    )


def _explode_hash_codes(coded: DataFrame) -> DataFrame:
    return coded.selectExpr("*", "posexplode(code) AS (table, key)")


def _dot_product_sql(left: str, right: str) -> str:
    return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0D, (total, x) -> total + x)"


def _find_cliques(coded: DataFrame, crowds: DataFrame, threshold: float) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for vectors near the centroid of an oversized bucket in ``crowds``."""
    assignments = (
        lookup_join(_explode_hash_codes(coded), crowds, _BUCKET_COLUMNS, "inner")
        .groupBy("node")
        .agg(F.min("pivot").alias("clique"))
    )
    members = materialize(
        coded.join(assignments, "node")
        .withColumn(
            "largest", F.expr("greatest(array_max(embedding), -array_min(embedding))")
        )
        .withColumn("scaled", F.expr("transform(embedding, x -> double(x) / largest)"))
        .selectExpr(
            "node",
            "copies",
            "clique",
            "scaled",
            f"sqrt({_dot_product_sql('scaled', 'scaled')}) AS norm",
        )
    )
    coordinates = members.selectExpr(
        "clique", "norm", "posexplode(scaled) AS (axis, x)"
    )
    axis_sums = coordinates.groupBy("clique", "axis").agg(F.expr("sum(x / norm) AS x"))
    centroids = axis_sums.groupBy("clique").agg(
        F.expr("sort_array(collect_list(struct(axis, x))).x AS centre"),
        F.expr("sqrt(sum(x * x)) AS centre_norm"),
    )
    half_angle_cosine = sqrt((1 + threshold) / 2) + 1e-9
    is_close = (
        F.expr(_dot_product_sql("scaled", "centre"))
        > F.col("norm") * F.col("centre_norm") * half_angle_cosine
    )
    return lookup_join(members, centroids, ["clique"], "left_semi", is_close).select(
        "node", "copies", "clique"
    )


def _tiles(
    coded: DataFrame, crowds: DataFrame, cliques: DataFrame, block_rows: int
) -> DataFrame:
    """Return one row per node and tile. An oversized bucket's largest clique is not compared with itself."""
    entries = _explode_hash_codes(coded.join(cliques.drop("copies"), "node", "left"))
    single_block_columns = dict.fromkeys(["block", "low", "high"], F.lit(0))
    regular_entries = lookup_join(
        entries, crowds, _BUCKET_COLUMNS, "left_anti"
    ).withColumns(single_block_columns)
    oversized_entries = materialize(
        lookup_join(entries, crowds, _BUCKET_COLUMNS, "left_semi")
    )
    clique_sizes = (
        oversized_entries.filter("clique IS NOT NULL")
        .groupBy(*_BUCKET_COLUMNS, "clique")
        .count()
    )
    largest_cliques = clique_sizes.groupBy(*_BUCKET_COLUMNS).agg(
        F.max(F.struct("count", "clique"))["clique"].alias("largest")
    )
    tiling_columns = {
        "settled": F.expr("(clique = largest) IS TRUE"),
        "load": F.lit(1 / block_rows),
    }
    tiled_entries = assign_comparison_tiles(
        lookup_join(oversized_entries, largest_cliques, _BUCKET_COLUMNS).withColumns(
            tiling_columns
        ),
        _BUCKET_COLUMNS,
    )
    return regular_entries.unionByName(tiled_entries.select(*regular_entries.columns))


def _find_candidate_pairs(tile: pa.Table, radius: int) -> np.ndarray:
    """Return a mask of the tile's row pairs within Hamming distance ``radius``, excluding pairs counted elsewhere."""
    table, low, high = (tile[name][0].as_py() for name in ["table", "low", "high"])
    block = tile["block"].to_numpy()
    nodes = tile["node"].to_numpy()
    candidates = nodes[:, None] < nodes if low == high else block[:, None] < block
    cliques = tile["clique"].fill_null(-1).to_numpy()
    candidates &= (cliques[:, None] != cliques) | (cliques < 0)
    distances = np.zeros(candidates.shape, np.uint16)
    for table_index, keys in enumerate(_to_matrix(tile["code"]).T):
        differing_bits = np.bitwise_count(keys[:, None] ^ keys)
        distances += differing_bits
        if table_index < table:
            # Assign each pair to the first table in which it collides, so it is counted only once.
            candidates &= differing_bits > 0
    return candidates & (distances <= radius)


def _retrieve_candidates(tiles: DataFrame, radius: int) -> DataFrame:
    """Filter ``tiles`` to rows that have a candidate in the same tile, using only the binary codes."""

    def retrieve(tile: pa.Table) -> pa.Table:
        candidates = _find_candidate_pairs(tile, radius)
        return tile.filter(candidates.any(axis=0) | candidates.any(axis=1))

    return tiles.groupBy(*_TILE_COLUMNS).applyInArrow(retrieve, tiles.schema)


def _rerank_candidates(
    candidates: DataFrame, coded: DataFrame, radius: int, threshold: float
) -> DataFrame:
    """Join candidates to their original vectors and link pairs with cosine similarity of at least ``threshold``."""

    def rerank(tile: pa.Table) -> pa.Table:
        vectors = rescale_rows(_to_matrix(tile["embedding"]))
        nodes = tile["node"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        adjacency = _find_candidate_pairs(tile, radius) & (
            vectors @ vectors.T / np.outer(norms, norms) >= threshold
        )
        adjacency = adjacency | adjacency.T
        roots = union_find(len(nodes), lambda member, others: adjacency[member, others])
        link_counts = adjacency @ tile["copies"].to_numpy()
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)

    tiles = lookup_join(
        candidates, coded.select("node", "embedding", "copies"), ["node"]
    ).groupBy(*_TILE_COLUMNS)
    return tiles.applyInArrow(rerank, "node bigint, root bigint, links bigint")


def _build_edges(
    coded: DataFrame, radius: int, threshold: float, block_rows: int
) -> DataFrame:
    """Return edges from each ``node`` to a connected ``root``, with a partial count of the node's ``links``."""
    buckets = (
        _explode_hash_codes(coded)
        .groupBy(*_BUCKET_COLUMNS)
        .agg(F.count("*").alias("size"), F.min("node").alias("pivot"))
    )
    oversized_buckets = materialize(buckets.filter(F.col("size") > block_rows))
    cliques = materialize(_find_cliques(coded, oversized_buckets, threshold))
    clique_stats = cliques.groupBy("clique").agg(
        F.min("node").alias("root"), F.sum("copies").alias("size")
    )
    clique_edges = lookup_join(cliques, clique_stats, ["clique"]).selectExpr(
        "node", "root", "size - copies AS links"
    )
    tiles = _tiles(
        coded.select("node", "length", "code"), oversized_buckets, cliques, block_rows
    )
    return union_all(
        [
            clique_edges,
            _rerank_candidates(
                _retrieve_candidates(tiles, radius), coded, radius, threshold
            ),
        ]
    )


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.999,
    sample_rows: int = 5_000,
    block_rows: int = 512,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row of ``vec_id`` and ``embedding``.

    Rows are linked if their double-precision cosine similarity is at least ``threshold``. There are no false
    positives, and the number of tables is chosen to find about ``recall`` of the pairs exactly at the threshold. The
    codes are fitted on at most ``sample_rows`` distinct vectors, sampled by hash; all rows are indexed.

    ``component_id`` is the minimum id in the connected component, and rows with that id are marked ``kept``. A null id
    is used only if the component has no other. Vectors that are null, empty or zero, or that contain a null or
    non-finite element, are never linked, nor are vectors of different lengths. Duplicate rows are linked to each other.
    """
    rows = _nullify_invalid_embeddings(vectors)
    with workspace(vectors.sparkSession) as persist_result:
        by_embedding = rows.filter("embedding IS NOT NULL").groupBy("embedding")
        distinct_vectors = by_embedding.agg(
            F.count("*").alias("copies"), F.min("vec_id").alias("least_id")
        )
        nodes = materialize(
            distinct_vectors.withColumn("node", F.monotonically_increasing_id())
        )
        sample = (
            nodes.select("embedding")
            .orderBy(F.xxhash64("embedding"))
            .limit(sample_rows)
            .toArrow()
        )
        quantiser = Quantiser.fit(
            list(sample[0].to_numpy()) or [np.ones(1)], nodes.count(), threshold, recall
        )

        edges = materialize(
            _build_edges(
                materialize(_with_hash_codes(nodes, quantiser)),
                quantiser.radius,
                threshold,
                block_rows,
            )
        )
        degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
        node_components = nodes.join(
            connected_components(edges.select("node", "root")), "node", "left"
        )
        node_components = node_components.withColumn(
            "component", F.coalesce("component", "node")
        )
        component_ids = node_components.groupBy("component").agg(
            F.min("least_id").alias("component_id")
        )
        node_results = lookup_join(
            node_components.join(degrees, "node", "left"), component_ids, ["component"]
        )
        result = lookup_join(rows, node_results, ["embedding"]).selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        return persist_result(
            result.withColumn("kept", F.expr("vec_id <=> component_id"))
        )


def estimate_recall(
    vectors: DataFrame,
    result: DataFrame,
    threshold: float = 0.95,
    probe_rows: int = 1_000,
) -> float:
    """Estimate the recall of :func:`find_near_duplicate_vectors` on a sample of probe rows.

    At most ``probe_rows`` rows, sampled by id hash, are compared against all rows. Ids must be unique. Returns 1 if
    the probes have no true links.
    """
    rows = _nullify_invalid_embeddings(vectors).filter("embedding IS NOT NULL")
    sample = (
        rows.orderBy(F.xxhash64("vec_id"))
        .limit(probe_rows)
        .join(result.select("vec_id", "n_links"), "vec_id")
    )
    probe_table = sample.toArrow()
    probes = list(probe_table["embedding"].to_numpy())

    def count_links(batch: pa.RecordBatch) -> pa.RecordBatch:
        embeddings = batch["embedding"].to_numpy(zero_copy_only=False)
        link_count = 0
        for length in set(map(len, probes)) & set(map(len, embeddings)):
            probe_matrix, batch_matrix = (
                to_unit_vectors([v for v in side if len(v) == length], length)
                for side in (probes, embeddings)
            )
            link_count += int((probe_matrix @ batch_matrix.T >= threshold).sum())
        return pa.record_batch({"links": [link_count]})

    [links_including_self] = (
        map_batches(rows, count_links, "links bigint").agg(F.sum("links")).first()
    )
    true_links = (links_including_self or 0) - len(probes)
    return sum(probe_table["n_links"].to_pylist()) / true_links if true_links else 1.0
