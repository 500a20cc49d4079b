"""Row numbers, lags and running totals over ordered rows, without shuffling a whole group into one partition."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.functions.arithmetic import integer_divide
from spokehouse.operators.joins import lookup_join
from spokehouse.sources.scratch import materialize

TASK_ROW_ID = "_ticket"


def with_task_row_id(df: DataFrame) -> DataFrame:
    """Add a row ID that is consecutive within each task. It is nondeterministic, so materialize it before use."""
    return df.withColumn(TASK_ROW_ID, F.monotonically_increasing_id())


def compute_slice_offsets(
    df: DataFrame, slice_cols: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Compute the ``_offset`` per slice that converts task row IDs to 1-based positions in each ``within`` group.

    A slice is a contiguous range of rows whose IDs were assigned in one task; ``slice_cols`` define the slice order.
    """
    slice_stats = df.groupBy(*within, *slice_cols).agg(
        F.count("*").alias("rows"), F.max(TASK_ROW_ID).alias("last")
    )
    cumulative_count = F.sum("rows").over(
        Window.partitionBy(*within).orderBy(*slice_cols)
    )
    return slice_stats.select(
        *within, *slice_cols, (cumulative_count - F.col("last")).alias("_offset")
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    after: Column | int = 0,
) -> DataFrame:
    """Assign consecutive row numbers starting at ``after`` + 1. ``order_by`` must have no ties.

    Each range partition is numbered independently. Only per-partition statistics are collected to the driver.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize(
        with_task_row_id(sorted_df).withColumn("_slice", F.spark_partition_id())
    )
    partition_stats = sorted(
        materialized.groupBy("_slice").agg(F.count("*"), F.max(TASK_ROW_ID)).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    cumulative_count = 0
    for partition_id, row_count, max_row_id in partition_stats:
        cumulative_count += row_count
        offsets[partition_id] = cumulative_count - max_row_id
    offset = F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]")
    return materialized.withColumn(
        output_col, F.col(TASK_ROW_ID) + offset + after
    ).drop("_slice", TASK_ROW_ID)


def max_row_number(df: DataFrame, number_col: str) -> Column:
    """Return the maximum of ``number_col``, or 0 if there are no rows, for use as ``after`` in :func:`number_rows`."""
    return df.agg(F.coalesce(F.max(number_col), F.lit(0))).scalar()


def with_lag(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    columns: Mapping[str, str],
    block_size: int = 10_000,
) -> DataFrame:
    """Add values from the previous row with the same key; ``columns`` maps output names to source columns.

    This is a skew-tolerant ``lag``. The sorted rows are split into fixed-size blocks regardless of key, and
    the last row of each block is replicated into the next.
    """
    position = F.col("_position")
    current_block = integer_divide(position - 1, block_size)
    next_block = integer_divide(position, block_size)
    exploded = number_rows(df, [key, *order_by], "_position").withColumn(
        "_block", F.explode(F.sequence(current_block, next_block))
    )
    block_window = Window.partitionBy("_block", key).orderBy(position)
    lagged = exploded.withColumns(
        {name: F.lag(source).over(block_window) for name, source in columns.items()}
    )
    return lagged.filter(F.col("_block") == current_block).drop("_block", "_position")


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    output_col: str,
    bucket_size: int = 100_000,
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col``. Rows must be unique on ``keys`` and the integer ``order_col``.

    No window holds more than ``bucket_size`` rows: each bucket of that many ``order_col`` values is summed
    independently and then offset by the total of the preceding buckets.
    """
    bucket_keys = [*keys, "_stretch"]
    bucketed = materialize(df).withColumn(
        "_stretch", integer_divide(order_col, bucket_size)
    )
    bucket_totals = bucketed.groupBy(*bucket_keys).agg(F.sum(value_col).alias("_total"))
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(*keys).orderBy("_stretch")
    )
    bucket_offsets = bucket_totals.select(
        *bucket_keys, (cumulative_total - F.col("_total")).alias("_carried")
    )
    partial_sums = bucketed.withColumn(
        output_col,
        F.sum(value_col).over(Window.partitionBy(*bucket_keys).orderBy(order_col)),
    )
    joined = lookup_join(partial_sums, bucket_offsets, bucket_keys, nulls_match=True)
    return joined.withColumn(output_col, F.col(output_col) + F.col("_carried")).drop(
        "_stretch", "_carried"
    )
