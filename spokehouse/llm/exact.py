"""Exact deduplication using an extendible hash index. Texts are duplicates if identical after lowercasing A-Z."""

from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.llm.documents import KEY_TYPE, select_keyed_texts, retain_by_keys
from spokehouse.llm.hash_index import Directory, HashIndex, content_hashes
from spokehouse.llm.tasks import map_batches, workspace
from spokehouse.operators.columns import with_pushdown_barrier
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize, new_scratch_path

BUCKET_BYTES = 16 << 20


def _with_normalized_content(texts: pa.RecordBatch) -> pa.RecordBatch:
    """Append the lowercased text as ``content``, along with its ``hash``.

    Uses Arrow because it lowercases A-Z bytewise, whereas Spark's ``translate`` allocates a string per character.
    """
    contents = pc.ascii_lower(texts["text"]).cast(pa.binary())
    return texts.append_column("content", contents).append_column(
        "hash", content_hashes(contents)
    )


def _compute_fingerprints(texts: pa.RecordBatch) -> pa.RecordBatch:
    batch = _with_normalized_content(texts)
    return pa.record_batch(
        {
            "key": batch["key"],
            "hash": batch["hash"],
            "n_bytes": pc.binary_length(batch["content"]),
            "text_sha256": pa.array(
                [
                    sha256(content).hexdigest()
                    for content in batch["content"].to_pylist()
                ]
            ),
        }
    )


def _group_exact_duplicates(
    docs: DataFrame, index_path: str | None, bucket_bytes: int
) -> DataFrame:
    spark = docs.sparkSession
    texts = select_keyed_texts(docs)
    with workspace(spark) as persist_result:
        schema = f"key {KEY_TYPE}, hash bigint, n_bytes int, text_sha256 string"
        fingerprints = materialize(map_batches(texts, _compute_fingerprints, schema))
        directory = Directory.fit(fingerprints, bucket_bytes)
        path = index_path or new_scratch_path(spark)
        index = HashIndex.build(
            texts.select("key.doc_id", "text"),
            directory,
            path,
            _with_normalized_content,
        )
        # Look up index entries by digest, so the duplicates of a text never have to be shuffled to a single task.
        groups = index.entries().select(
            F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"
        )
        is_kept = F.col("key.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
        assignments = lookup_join(
            fingerprints, with_pushdown_barrier(groups, "text_sha256"), ["text_sha256"]
        )
        return persist_result(
            assignments.select("key", "keep_id", "group_size", is_kept, "text_sha256")
        )


def find_exact_duplicates(
    docs: DataFrame, index_path: str | None = None, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the lowercased text's ``text_sha256`` for each row.

    The maximum id in each duplicate group is kept; a null id is kept only if the group has no other. Null and empty
    texts form one group. Rows that tie on ``keep_id`` are all marked ``kept``, and each counts towards ``group_size``.
    Pass a new folder as ``index_path`` to persist the index.
    """
    grouped = _group_exact_duplicates(docs, index_path, bucket_bytes)
    return grouped.select("key.doc_id", *grouped.columns[1:])


def drop_exact_duplicates(
    docs: DataFrame, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Deduplicate by text, preserving all columns. Exactly one row per group is kept, even if rows tie on id."""
    grouped = _group_exact_duplicates(docs, None, bucket_bytes)
    return retain_by_keys(
        docs,
        grouped,
        grouped.filter("kept").groupBy("text_sha256").agg(F.max("key").alias("key")),
    )
