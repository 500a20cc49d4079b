"""Tests for SuperMinHash and near-duplicate clustering, checked against brute-force reference implementations."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.llm.linking import find_spanning_edges
from spokehouse.llm.minhash import (
    MinHashConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from spokehouse.llm.superminhash import draw_values_and_swaps, compute_signatures
from tests.llm.corpus import (
    reference_components,
    documents,
    least_id,
    with_edge_case_rows,
    words,
)
from tests.support import assert_same_rows


def shingles(text: str | None) -> set:
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_clusters(rows) -> tuple[list[set], list[set[int]]]:
    shingle_sets = [shingles(text) for _, text in rows]
    pairs = combinations(enumerate(shingle_sets), 2)
    return shingle_sets, reference_components(
        len(rows),
        ((i, j) for (i, a), (j, b) in pairs if a and 4 * len(a & b) >= 3 * len(a | b)),
    )


def mutate_text(base_words: list[str], num_edits: int, seed: object) -> str:
    rng = random.Random(str(seed))
    mutated = list(base_words)
    for _ in range(num_edits):
        mutated[rng.randrange(len(base_words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(mutated)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    unique_words = [f"w{n}" for n in range(104)]
    chain_words = words(400, "chain")
    long_doc_words = words(8000, "long")
    at_and_below_threshold = [unique_words, unique_words[:79], unique_words[26:]]
    return with_edge_case_rows(
        [
            *(mutate_text(words(120, "crowd"), n % 7, n) for n in range(120)),
            *(" ".join(words(60, "quoted") + words(20 + 3 * n, n)) for n in range(40)),
            *(" ".join(chain_words[i : i + 100]) for i in range(0, 300, 10)),
            *map(" ".join, at_and_below_threshold),
            *["The same few words, again and again and again"] * 70,
            *(mutate_text(long_doc_words, 20, n) for n in range(2)),
        ]
    )


@pytest.mark.parametrize(
    "similarity", [MinHashConfig(), MinHashConfig(block_rows=12, block_shingles=5000)]
)
def test_clusters_match_brute_force(spark, rows, similarity, small_batches):
    shingle_sets, components = brute_force_clusters(rows)
    component_ids = [
        least_id(rows[i][0] for i in component) for component in components
    ]
    expected = [
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, component_ids)
    ]

    assert component_ids[190:193] == [190, 190, 192]
    assert_same_rows(find_near_duplicates(documents(spark, rows), similarity), expected)


def test_keeps_one_full_row_per_cluster(spark, rows):
    docs_df = documents(spark, rows)
    deduped_df = drop_near_duplicates(docs_df)
    clusters = {frozenset(component) for component in brute_force_clusters(rows)[1]}

    assert deduped_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduped_df.select("doc_id"),
        [(least_id(rows[i][0] for i in cluster),) for cluster in clusters],
    )


def test_early_termination_does_not_change_signatures():
    def reference_signature(elements, num_slots):
        signature = [2**64 - 1] * num_slots
        for element in elements:
            permutation = list(range(num_slots))
            for rank in range(num_slots):
                [value], [swap_index] = draw_values_and_swaps(
                    np.array([element]), rank, num_slots
                )
                permutation[rank], permutation[swap_index] = (
                    permutation[swap_index],
                    permutation[rank],
                )
                signature[permutation[rank]] = min(
                    signature[permutation[rank]], int(value)
                )
        return signature

    rng = np.random.default_rng(0)
    element_sets = [
        rng.integers(2**64, size=size, dtype=np.uint64)
        for size in (0, 1, 2, 7, 40, 0, 300)
    ]
    assert compute_signatures(element_sets, 24).tolist() == [
        reference_signature(elements, 24) for elements in element_sets
    ]


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = np.random.default_rng(0).integers(2**64, size=(1500, 60), dtype=np.uint64)
    estimates = (
        compute_signatures(list(unions[:, :50]), 240)
        == compute_signatures(list(unions[:, 5:]), 240)
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.003)
    assert estimates.var() < 0.6 * 0.75 * 0.25 / 240


def test_large_near_duplicate_cluster_scales_linearly_with_bounded_tiles(spark):
    rows_processed = spark.sparkContext.accumulator(0)

    def make_equality_matcher(payloads):
        assert len(payloads) < 200
        rows_processed.add(len(payloads))
        return lambda i, candidates: np.array(
            [payloads[j] == payloads[i] for j in candidates]
        )

    payload = F.expr("binary(IF(id % 1000 = 0, 'stray', 'crowd')) AS payload")
    members_df = spark.range(5000).select(
        F.expr("0L AS group"), F.expr("id AS node"), payload, F.lit(0.02).alias("load")
    )
    components = reference_components(
        5000, find_spanning_edges(members_df, make_equality_matcher).collect()
    )

    assert (len(components[0]), len(components[1])) == (5, 4995)
    assert rows_processed.value < 3 * 5000
