"""Bloom filter pre-filtering, so that a join or deduplication shuffles only the rows that might match."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.operators.joins import get_broadcast_threshold, fits_broadcast
from spokehouse.sources.scratch import materialize

# The filter consists of 64-bit words. At four keys per word, the false positive rate is below 1%.
_KEYS_PER_WORD = 4
MAX_BLOOM_WORDS = 2**20


class BloomSplit(NamedTuple):
    """A disjoint split of the input. ``candidates`` holds every row with a matching key, plus false positives."""

    candidates: DataFrame
    others: DataFrame


def should_use_bloom_filter(df: DataFrame) -> bool:
    """Return whether auto-broadcast is enabled and ``df`` exceeds its threshold. Small tables are cheaper to shuffle."""
    return get_broadcast_threshold(df.sparkSession) >= 0 and not fits_broadcast(df)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, max_words: int = MAX_BLOOM_WORDS
) -> BloomSplit:
    """Split a materialized ``df``, without shuffling it, using a Bloom filter built from ``keys_df``.

    ``df`` must contain the columns of ``keys_df`` with the same types. Only the filter is broadcast, and its size is
    capped at ``max_words``. Exceeding its capacity raises the false positive rate but never causes false negatives.
    """
    if not should_use_bloom_filter(df):
        return BloomSplit(df, df.filter("false"))
    key_hash_sql = f"xxhash64({', '.join(keys_df.columns)})"
    hashes = materialize(keys_df.selectExpr(f"{key_hash_sql} AS _hash"))
    num_words = min(hashes.count() // _KEYS_PER_WORD + 1, max_words)

    def word_index_sql(hash_sql: str) -> str:
        return f"shiftrightunsigned({hash_sql}, 24) % {num_words}"

    def bitmask_sql(hash_sql: str) -> str:
        return " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in range(0, 24, 6)
        )

    words = hashes.groupBy(F.expr(word_index_sql("_hash")).alias("_word")).agg(
        F.expr(f"bit_or({bitmask_sql('_hash')}) AS _bits")
    )
    bloom_filter = F.broadcast(materialize(words))
    might_contain = F.expr(
        f"_word = {word_index_sql(key_hash_sql)} AND (~_bits & ({bitmask_sql(key_hash_sql)})) = 0"
    )
    return BloomSplit(
        df.join(bloom_filter, might_contain, "left_semi"),
        df.join(bloom_filter, might_contain, "left_anti"),
    )
