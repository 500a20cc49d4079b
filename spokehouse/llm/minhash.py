"""Near-duplicate detection with SuperMinHash signatures, LSH banding, exact verification and union-find.

1. Compute a signature for every text, and collapse texts with identical shingle sets into one node.
2. Merge nodes into candidate groups if they share a signature band and agree in enough of the other slots.
3. Fetch texts for the candidates only, and verify matches within each group on the full shingle sets.

No step materializes all pairs: tasks compare bounded tiles and return one edge per node.
"""

from dataclasses import dataclass
from fractions import Fraction
from hashlib import sha256
from math import floor, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.documents import (
    KEY_TYPE,
    fetch,
    select_keyed_texts,
    retain_by_keys,
    sanitized_text,
)
from spokehouse.llm.linking import Test, find_spanning_edges
from spokehouse.llm.superminhash import hash_shingles, compute_signatures
from spokehouse.llm.tasks import map_batches, workspace
from spokehouse.operators.components import connected_components
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize


@dataclass(frozen=True)
class MinHashConfig:
    """Texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    The default banding misses about two in a million pairs that lie exactly at the default threshold. A block holds
    about ``block_rows`` texts or ``block_shingles`` shingles, whichever limit is reached first, and a task processes
    two blocks at a time.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_slots: int = 5
    block_rows: int = 512
    block_shingles: int = 500_000

    @property
    def slots(self) -> int:
        return self.bands * self.band_slots

    @property
    def least_agreement(self) -> int:
        """Minimum number of matching slots: five standard deviations below the mean for a pair at the threshold."""
        return floor(
            self.slots * self.threshold
            - 5 * sqrt(self.slots * self.threshold * (1 - self.threshold))
        )

    def sketches_agree(self, sketches: list[bytes]) -> Test:
        """Build an approximate match predicate on sketches (one byte per slot). Collisions only add candidates."""
        matrix = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(sketches), -1)
        cutoff = self.least_agreement
        return (
            lambda member, candidates: (matrix[candidates] == matrix[member]).sum(
                axis=1
            )
            >= cutoff
        )

    def sets_overlap(self, texts: list[bytes]) -> Test:
        """Build the exact Jaccard similarity predicate, using integer arithmetic."""
        numerator, denominator = (
            Fraction(str(self.threshold)).limit_denominator().as_integer_ratio()
        )
        shingle_sets = hash_shingles(texts, self.shingle_words)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        starts = np.cumsum(sizes) - sizes
        unique_shingles, shingle_ids = np.unique(
            np.concatenate(shingle_sets), return_inverse=True
        )
        present = np.zeros(len(unique_shingles), bool)

        def is_match(member: int, candidates: np.ndarray) -> np.ndarray:
            member_shingles = shingle_ids[starts[member] : starts[member + 1]]
            first = candidates[0]
            present[member_shingles] = True
            hits = present[shingle_ids[starts[first] :]]
            present[member_shingles] = False
            intersection = np.add.reduceat(
                hits, starts[first:] - starts[first], dtype=np.int64
            )[candidates - first]
            return denominator * intersection >= numerator * (
                sizes[member] + sizes[candidates] - intersection
            )

        return is_match


def _compute_signatures(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        shingle_sets = hash_shingles(
            batch["text"].cast(pa.binary()).to_pylist(), config.shingle_words
        )
        signatures = compute_signatures(shingle_sets, config.slots).astype(np.int32)
        return pa.record_batch(
            {
                "key": batch["key"],
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "set_digest": pa.array(
                    [
                        sha256(row).digest() if len(row) else None
                        for row in shingle_sets
                    ],
                    pa.binary(),
                ),
                "signature": pa.array(
                    [row.tobytes() for row in signatures], pa.binary()
                ),
                "sketch": pa.array(
                    [row.tobytes() for row in signatures.astype(np.uint8)], pa.binary()
                ),
            }
        )

    schema = f"key {KEY_TYPE}, n_shingles bigint, set_digest binary, signature binary, sketch binary"
    return map_batches(select_keyed_texts(docs), hash_batch, schema)


def _parts(
    nodes: DataFrame, num_bands: int, band_slots: int, output_col: str
) -> DataFrame:
    """Split each node's signature into ``num_bands`` bands of ``band_slots`` slots and emit one row per band hash."""
    band_hash = f"xxhash64(part, substring(signature, part * {4 * band_slots} + 1, {4 * band_slots}))"
    return nodes.selectExpr(
        "node",
        f"explode(transform(sequence(0, {num_bands - 1}), part -> {band_hash})) AS `{output_col}`",
    )


def _find_isolated_nodes(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return the nodes that have too many unique slot values to match any other node in ``nodes``."""
    slot_values = _parts(nodes, config.slots, 1, "value")
    value_counts = slot_values.groupBy("value").agg(
        F.min("node").alias("node"), F.count("*").alias("holders")
    )
    unique_counts = value_counts.filter("holders = 1").groupBy("node").count()
    return unique_counts.filter(
        F.col("count") > config.slots - config.least_agreement
    ).select("node")


def _assign_candidate_groups(nodes: DataFrame, config: MinHashConfig) -> DataFrame:
    """Assign each node with a likely near-duplicate to a ``group``: its connected component of candidate matches."""
    banded = _parts(nodes, config.bands, config.band_slots, "group")
    buckets = materialize(banded.groupBy("group").count().filter("count > 1"))
    is_hot = (F.col("count") > config.block_rows).alias("crowded")
    bucketed = materialize(
        lookup_join(banded, buckets, ["group"], "inner").select("group", "node", is_hot)
    )

    # A passage quoted by many unrelated texts creates a hot bucket. Prune those texts without comparing them.
    hot_nodes = nodes.join(bucketed.filter("crowded").select("node").distinct(), "node")
    isolated = _find_isolated_nodes(hot_nodes, config).withColumn(
        "crowded", F.lit(True)
    )
    sketches = nodes.select(
        "node",
        F.col("sketch").alias("payload"),
        F.lit(1 / config.block_rows).alias("load"),
    )
    members = materialize(
        bucketed.join(isolated, ["node", "crowded"], "left_anti").join(sketches, "node")
    )

    components = connected_components(
        find_spanning_edges(members, config.sketches_agree)
    )
    return components.union(
        components.select("component", "component").distinct()
    ).toDF("node", "group")


def _group_near_duplicates(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's ``key``, ``n_shingles`` and ``first``, the key of its component's canonical document."""
    with workspace(docs.sparkSession) as persist_result:
        signatures = materialize(_compute_signatures(docs, config))
        sort_key = F.struct(F.col("key.doc_id").isNull().alias("anonymous"), "key")
        aggs = [
            F.first(name).alias(name) for name in ["n_shingles", "signature", "sketch"]
        ]
        deduped = (
            signatures.filter("n_shingles > 0")
            .groupBy("set_digest")
            .agg(F.min(sort_key).alias("first"), *aggs)
        )
        nodes = materialize(deduped.withColumn("node", F.monotonically_increasing_id()))

        load = F.greatest(
            F.lit(1 / config.block_rows), F.col("n_shingles") / config.block_shingles
        )
        candidates = nodes.join(_assign_candidate_groups(nodes, config), "node")
        candidate_keys = candidates.select(
            "first.key", "group", "node", F.least(load, F.lit(1.0)).alias("load")
        )
        texts = fetch(
            docs.select("doc_id", sanitized_text().alias("text")), candidate_keys
        )
        members = materialize(
            texts.selectExpr(
                "`group`", "node", "load", "binary(document.text) AS payload"
            )
        )
        components = connected_components(
            find_spanning_edges(members, config.sets_overlap)
        )

        labelled = nodes.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
        canonical_keys = labelled.groupBy("component").agg(
            F.min("first")["key"].alias("first")
        )
        canonical_by_digest = lookup_join(
            labelled.select("set_digest", "component"), canonical_keys, ["component"]
        )
        result = lookup_join(
            signatures.select("key", "n_shingles", "set_digest"),
            canonical_by_digest,
            ["set_digest"],
        )
        return persist_result(
            result.select(
                "key", "n_shingles", F.coalesce("first", "key").alias("first")
            )
        )


def find_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and the document with that id is ``kept``. Texts
    without words match nothing. A null id is chosen only if the component has no other id, and rows that tie on the
    id all get the same result. Shingles are compared by their 64-bit hashes.
    """
    return _group_near_duplicates(docs, config).selectExpr(
        "key.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "key.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep exactly one row per component, with all its columns, even if several rows tie on the id."""
    grouped = _group_near_duplicates(docs, config)
    return retain_by_keys(
        docs, grouped, grouped.filter("key = first").select("key").distinct()
    )
