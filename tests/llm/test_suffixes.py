"""Tests for repeated substring removal, checked against a brute-force count of every byte window."""

import random
from collections import Counter
from hashlib import sha256
from itertools import compress

import numpy as np
import pytest

from spokehouse.llm import queries
from spokehouse.llm.radix import find_tied_suffixes
from spokehouse.llm.suffixes import remove_repeated_substrings
from tests.llm.corpus import documents, make_prose, with_edge_case_rows
from tests.support import assert_same_rows, connect_duckdb


def reference_remove_substrings(rows, window: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = np.ones(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                keep_mask[i : i + window] = False
        spans = (
            np.flatnonzero(np.diff(keep_mask, prepend=True, append=True))
            .reshape(-1, 2)
            .tolist()
        )
        results.append(
            (
                doc_id,
                len(text),
                tuple(map(tuple, spans)),
                bytes(compress(text, keep_mask)),
            )
        )
    return results


def assert_matches_reference(spark, rows, window: int, **options) -> None:
    result_rows = remove_repeated_substrings(
        documents(spark, rows), window, **options
    ).collect()
    actual = [
        (doc_id, size, tuple(map(tuple, spans)), bytes(deduped))
        for doc_id, size, spans, deduped in result_rows
    ]
    assert_same_rows(actual, reference_remove_substrings(rows, window))


@pytest.mark.parametrize("group_bytes", [2 << 20, 1500])
def test_injected_repeats_are_removed_at_exact_byte_offsets(
    spark, small_batches, group_bytes
):
    passage, at_threshold, below_threshold, split_passage = (
        make_prose(12, seed) for seed in ["passage", "exact", "short", "halved"]
    )
    texts = [
        *(
            f"{make_prose(5, n)}{passage[n % 9 : 330 - n]}{make_prose(4, -n)}"
            for n in range(1, 40)
        ),
        *(
            f"{make_prose(6, (n, 1))}{passage[400:530]}{make_prose(6, (n, 2))}"
            for n in range(40)
        ),
        *(
            f"{make_prose(3, marker)}{marker}{at_threshold[:200]}{marker} {marker}{below_threshold[:199]}{marker}"
            for marker in "#@"
        ),
        *[split_passage[:150], split_passage[150:300], split_passage[:300]],
        f"{make_prose(5, 'twice')}|{make_prose(3000, 'long')}|{make_prose(5, 'twice')}",
        *(
            f"{prefix}{'語' * 30}{make_prose(3, 'cut')}{suffix}"
            for prefix, suffix in ["éé", "©è"]
        ),
        *["z" * 200, "y" * 201],
    ]
    assert_matches_reference(
        spark, with_edge_case_rows(texts), 200, group_bytes=group_bytes
    )


@pytest.mark.parametrize("window", [5, 13])
def test_dense_random_repeats_match_reference(spark, window):
    rng = random.Random(window)
    alphabet = "ab\0" if window > 8 else "abcdefg\0"
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(400))) for _ in range(60)]
    assert_matches_reference(spark, with_edge_case_rows(texts), window, group_bytes=300)


def test_radix_sort_returns_tied_suffixes_in_order():
    data = "".join(random.Random(0).choices("ab", k=3000)).encode()
    suffixes = np.arange(len(data) - 18)
    windows = [data[offset : offset + 19] for offset in suffixes]
    tied_suffixes = find_tied_suffixes(data, suffixes, suffixes == 0, 19)
    assert [windows[offset] for offset in tied_suffixes] == sorted(
        window for window in windows if windows.count(window) > 1
    )


def test_query_matches_brute_force_window_count(spark, data):
    rows = (
        connect_duckdb(data / "sf0.001")
        .sql("SELECT doc_id, text FROM documents")
        .fetchall()
    )
    expected = [
        (doc_id, size, size - len(deduped), len(spans), sha256(deduped).hexdigest())
        for doc_id, size, spans, deduped in reference_remove_substrings(rows, 200)
    ]
    assert_same_rows(queries.suffix_array_dedup(spark, str(data / "sf0.001")), expected)
