"""Shared helpers for the text operators: text normalization and document keys."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokehouse.sources.scratch import materialize


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. Pure ASCII text uses ``lower``, which gives the same result much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_count(text: Column) -> Column:
    """Count words delimited by ASCII whitespace, the only whitespace that JVM regexes recognize by default."""
    return F.regexp_count(text, F.lit(r"\S+")).cast("long")


KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"


def document_key() -> Column:
    """Return a non-null ``key`` column that sorts by id and is equal only for rows with the same id and text."""
    # Match the exact type of stored keys, so joins need no cast and can reuse an existing shuffle by key.
    return F.struct("doc_id", F.xxhash64(sanitized_text())).cast(KEY_TYPE).alias("key")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), sanitized_text().alias("text"))


def fetch(docs: DataFrame, requested_keys: DataFrame) -> DataFrame:
    """Join each row of ``requested_keys`` to its full document on ``key``, adding a ``document`` struct column.

    The documents are shuffled only once, and duplicate rows are dropped before that shuffle.
    """
    return (
        docs.select(document_key(), F.struct("*").alias("document"))
        .dropDuplicates(["key"])
        .join(requested_keys, "key")
    )


def retain_by_keys(
    docs: DataFrame, all_keys: DataFrame, retained_keys: DataFrame
) -> DataFrame:
    """Return one full document per distinct ``key`` in ``retained_keys``.

    ``all_keys`` must contain the ``key`` of every row of ``docs``. Use this instead of :func:`fetch` when most
    documents are retained. The documents are joined only against the dropped or duplicated keys, and are not shuffled
    at all if those keys are few enough to broadcast.
    """
    key_counts = (
        all_keys.groupBy("key")
        .count()
        .join(retained_keys.selectExpr("key", "true AS stays"), "key", "left")
    )
    dropped_or_duplicate_keys = materialize(
        key_counts.filter("stays IS NULL OR count > 1").select("key", "stays")
    )
    keyed_docs = docs.select(document_key(), F.struct("*").alias("document"))
    retained_docs = keyed_docs.join(dropped_or_duplicate_keys, "key", "left_anti")
    duplicate_keys = dropped_or_duplicate_keys.filter("stays")
    if not duplicate_keys.isEmpty():
        retained_docs = retained_docs.union(
            keyed_docs.join(duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return retained_docs.select("document.*")
