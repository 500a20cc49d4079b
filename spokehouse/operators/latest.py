"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the latest row for each key, ranked by the ``order_by`` columns in descending order.

    Spark also applies the window limit before the shuffle, so each task emits one row per key regardless of
    duplicates. Hashing the keys lets both sorts compare a number instead of IDs that share a common prefix.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(
        *map(F.desc, order_by)
    )
    return (
        df.withColumn("_age", F.row_number().over(window))
        .filter("_age = 1")
        .drop("_age")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur in more than one row."""
    return df.groupBy(*keys).count().filter("count > 1").select(*keys)
