"""Tests for near-duplicate vector detection, checked against brute-force pairwise cosine similarity."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm import embeddings
from spokehouse.llm.embeddings import estimate_recall, find_near_duplicate_vectors
from spokehouse.llm.quantisation import Quantiser, learn_rotation
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, reference_components, least_id
from tests.support import assert_same_rows, make_df


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    return cosine * vectors + np.sqrt(1 - cosine**2) * normalize_rows(
        noise - vectors * (noise * vectors).sum(1, keepdims=True)
    )


def table(spark, rows, element_type: str = "double"):
    df = make_df(
        spark, f"vec_id bigint, embedding array<{element_type}>", rows
    ).repartition(3)
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash")))


def test_clusters_duplicates_and_chains_match_brute_force(spark):
    rng = np.random.default_rng(0)
    dissimilar = normalize_rows(rng.normal(size=(150, 64)))
    cluster = np.vstack(
        [
            make_vectors_at_cosine(np.tile(dissimilar[0], (60, 1)), cosine, rng)
            for cosine in (0.997, 0.984)
        ]
    )
    angles = np.arange(8)[:, None] * 0.2
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    vectors = np.vstack(
        [
            dissimilar,
            cluster,
            chain,
            [cluster[0]] * 30,
            7 * dissimilar[1:5],
            make_vectors_at_cosine(dissimilar[5:50], 0.949, rng),
        ]
    )
    ids = [*range(len(vectors) - 3), None, 3, 3]
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    component_ids = [
        least_id(ids[i] for i in component)
        for component in reference_components(len(vectors), zip(*np.nonzero(adjacency)))
    ]

    result_df = find_near_duplicate_vectors(
        table(spark, zip(ids, vectors.tolist()), "float"),
        sample_rows=200,
        block_rows=40,
    )
    assert_same_rows(
        result_df,
        [
            (vec_id, degree, min_id, vec_id == min_id)
            for vec_id, degree, min_id in zip(ids, adjacency.sum(1), component_ids)
        ],
    )


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = np.random.default_rng(4)
    original_tiles = embeddings._tiles
    rows_per_entry = []

    def spy_tiles(codes_df, *args):
        tiles_df = original_tiles(codes_df, *args)
        rows_per_entry.append(
            tiles_df.count() / embeddings._explode_hash_codes(codes_df).count()
        )
        return tiles_df

    monkeypatch.setattr(embeddings, "_tiles", spy_tiles)
    dissimilar = normalize_rows(rng.normal(size=(300, 64)))
    vectors = np.vstack(
        [
            make_vectors_at_cosine(np.tile(dissimilar[0], (3000, 1)), 0.995, rng),
            dissimilar[1:],
        ]
    )
    result_df = find_near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), sample_rows=300, block_rows=100
    )

    assert_same_rows(
        result_df.groupBy("n_links").agg(F.count_distinct("component_id")),
        [(2999, 1), (0, 299)],
    )
    assert rows_per_entry[0] < 2


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
        [np.inf, 0.0],
    ]
    pair_at_threshold = [[1.0, 0, 0, 0, 0], [19.0, 6, 1, 1, 1]]
    rows = [
        *enumerate(
            [*invalid_vectors, [1e300, 0.0], [1e-300, -0.0], [1.0], *pair_at_threshold]
        ),
        (None, [2.0, 0.0]),
    ]
    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(9), 11]]
    expected += [
        (9, 2, 9, True),
        (10, 2, 9, False),
        (None, 2, 9, False),
        (12, 1, 12, True),
        (13, 1, 12, False),
    ]
    assert_same_rows(find_near_duplicate_vectors(table(spark, rows)), expected)


def test_recall_just_above_threshold(spark):
    rng = np.random.default_rng(1)
    vectors = normalize_rows(rng.normal(size=(2000, 64)))
    vectors_df = table(
        spark,
        enumerate(
            np.vstack([vectors, make_vectors_at_cosine(vectors, 0.9501, rng)]).tolist()
        ),
    )
    result_df = find_near_duplicate_vectors(vectors_df, sample_rows=500)
    link_counts = [row.n_links for row in result_df.collect()]

    assert max(link_counts) == 1 and np.mean(link_counts) > 0.99
    assert estimate_recall(vectors_df, result_df, probe_rows=4000) == pytest.approx(
        np.mean(link_counts)
    )
    assert estimate_recall(vectors_df, result_df.withColumn("n_links", F.lit(0))) == 0


@pytest.mark.parametrize(
    ("dimension", "offset"), [(2, 0), (8, 0), (64, 1.5), (300, 0.3)]
)
def test_hash_tables_sized_for_large_inputs_preserve_recall(dimension, offset):
    rng = np.random.default_rng(2)
    vectors = normalize_rows(
        rng.normal(size=(1500, dimension)) * np.linspace(0.3, 2, dimension) + offset
    )
    quantiser = Quantiser.fit(
        list(vectors[:500]), rows=10**6, threshold=0.95, recall=0.999
    )
    differing_bits = quantiser.keys(list(vectors)) ^ quantiser.keys(
        list(make_vectors_at_cosine(vectors, 0.95, rng))
    )
    is_candidate = (differing_bits == 0).any(axis=1) & (
        np.bitwise_count(differing_bits).sum(axis=1) <= quantiser.radius
    )
    assert is_candidate.mean() > 0.97


def test_learned_rotation_reduces_quantisation_error_and_keeps_bits_balanced():
    rng = np.random.default_rng(3)
    true_rotation, initial_rotation = (
        np.linalg.qr(rng.normal(size=(8, 8)))[0] for _ in range(2)
    )
    vectors = (
        rng.choice([-1, 1], size=(2000, 8)) + 0.2 * rng.normal(size=(2000, 8))
    ) @ true_rotation
    learned_rotation = learn_rotation(vectors, initial_rotation)
    error_before, error_after = (
        ((np.abs(vectors @ rotation) - 1) ** 2).mean()
        for rotation in (initial_rotation, learned_rotation)
    )

    assert error_after < 0.8 * error_before
    assert np.allclose(learned_rotation.T @ learned_rotation, np.eye(8))
    assert np.allclose((vectors @ learned_rotation > 0).mean(axis=0), 0.5, atol=0.05)
