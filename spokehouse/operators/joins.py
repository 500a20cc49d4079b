"""Join and union helpers shared by the jobs."""

from collections.abc import Iterable, Sequence
from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    nulls_match: bool = False,
) -> DataFrame:
    """Join the non-key columns of ``lookup_df`` to ``df``, tolerating skewed join keys.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits skewed
    partitions, but only when both sides come directly from a shuffle, which is not the case for a side just
    grouped or joined on the same keys. The join condition therefore includes a hash of the keys, seeded
    differently from the previous join. This forces a new shuffle on both sides and lets the sort-merge join
    sort on a number instead of IDs that share a common prefix.
    """
    right_keys = {key: f"_their_{key}" for key in keys}
    equality_op = "<=>" if nulls_match else "="
    seed = crc32(",".join(df.columns).encode())
    hash_match_sql = f"xxhash64({seed}, {', '.join(right_keys)}) = xxhash64({seed}, {', '.join(right_keys.values())})"
    keys_match = F.expr(
        " AND ".join(
            [
                hash_match_sql,
                *(
                    f"{key} {equality_op} {right_key}"
                    for key, right_key in right_keys.items()
                ),
            ]
        )
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(right_keys),
        keys_match if condition is None else keys_match & condition,
        how,
    )
    return joined.drop(*right_keys.values())


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast threshold in bytes; negative if auto-broadcast is disabled."""
    return spark._jconf.autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. No data is read."""
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_in_bytes)) <= get_broadcast_threshold(df.sparkSession)
