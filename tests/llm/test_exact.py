"""Tests for exact deduplication and its underlying hash index."""

from collections import defaultdict
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from spokehouse.llm.exact import drop_exact_duplicates, find_exact_duplicates
from spokehouse.llm.hash_index import Directory, HashIndex
from tests.llm.corpus import documents, make_prose, with_edge_case_rows
from tests.support import assert_same_rows, get_physical_plan, make_df

TEXTS = [
    *(make_prose(3, n % 40) for n in range(100)),
    *["Same TEXT", "same text"] * 30,
    "É",
    "é",
    make_prose(20_000, "long"),
]


def group_duplicates(rows) -> dict[bytes, list]:
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[(text or "").encode().lower()].append(doc_id)
    return groups


def greatest(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


def test_duplicates_are_grouped_under_max_id(spark, tmp_path, small_batches):
    rows = with_edge_case_rows(TEXTS)
    index_path = str(tmp_path / "index")
    expected = [
        (
            doc_id,
            greatest(ids),
            len(ids),
            doc_id == greatest(ids),
            sha256(content).hexdigest(),
        )
        for content, ids in group_duplicates(rows).items()
        for doc_id in ids
    ]
    assert_same_rows(
        find_exact_duplicates(documents(spark, rows), index_path, bucket_bytes=100_000),
        expected,
    )

    index = HashIndex(spark, index_path)
    assert_same_rows(
        index.find(b"same text").select("keep_id", "group_size"), [(159, 60)]
    )
    assert index.find(b"same  text").isEmpty()
    assert "PartitionFilters: [isnotnull(bucket" in get_physical_plan(index.find(b""))
    assert all(
        len(list(bucket_dir.glob("*.parquet"))) == 1
        for bucket_dir in tmp_path.glob("index/buckets/bucket=*")
    )


def test_keeps_one_full_row_per_distinct_text(spark):
    rows = [*with_edge_case_rows(TEXTS), (500, "Tied"), (500, "tied"), (500, "tied")]
    docs_df = documents(spark, rows)
    deduped_df = drop_exact_duplicates(docs_df)

    assert deduped_df.dtypes == docs_df.dtypes
    assert group_duplicates(deduped_df.select("doc_id", "text").collect()) == {
        content: [greatest(ids)] for content, ids in group_duplicates(rows).items()
    }


def test_hash_collisions_are_resolved_by_comparing_bytes(
    spark, tmp_path, small_batches
):
    content = (
        F.concat(F.expr("string(id % 500)"), F.lit("x" * 20_000))
        .cast("binary")
        .alias("content")
    )
    hashed_df = spark.range(1500, numPartitions=2).select(
        F.expr("shiftleft(id % 4, 61) AS hash"), content, "id"
    )
    directory = Directory(np.array([2, 3], np.int32))
    entries_df = HashIndex.build(
        hashed_df.withColumnRenamed("id", "doc_id"), directory, str(tmp_path / "index")
    ).entries()
    expected = [(doc_id, 3, 2 + doc_id % 4 // 2) for doc_id in range(1000, 1500)]
    assert_same_rows(entries_df.select("keep_id", "group_size", "bucket"), expected)


def test_only_oversized_buckets_are_split(spark):
    duplicate_rows = [(0b000 << 60, 1000)] * 50
    distinct_rows = [(0b110 << 60, 1000), (0b111 << 60, 1000)]
    sizes_df = make_df(
        spark, "hash bigint, n_bytes bigint", [*duplicate_rows, *distinct_rows]
    )

    assert Directory.fit(sizes_df, bucket_bytes=2000).slots.tolist() == [
        *[0b10] * 4,
        0b110,
        0b110,
        0b1110,
        0b1111,
    ]
    assert Directory.fit(sizes_df, bucket_bytes=2000, max_depth=2).slots.tolist() == [
        0b10,
        0b10,
        0b110,
        0b111,
    ]


def test_dropping_few_duplicates_does_not_sort_or_shuffle_documents(
    spark, written_plans
):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(1, "Café"), (2, "café"), (3, "CAFÉ")])
    )

    assert sorted(row.doc_id for row in deduped_df.collect()) == [2, 3]
    assert "Sort" not in get_physical_plan(
        deduped_df
    ) and "Exchange hashpartitioning" not in get_physical_plan(deduped_df)
    assert not any("translate(" in plan for plan in written_plans)
