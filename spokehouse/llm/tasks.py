"""Helpers for running Python in Spark tasks with bounded memory and cleaning up intermediate data."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.sources.folders import literal_path
from spokehouse.sources.scratch import new_scratch_path, scratch_scope

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterable[pa.RecordBatch]


def _limit_batch_size(spark: SparkSession) -> None:
    """Use small Arrow batches unless configured otherwise, as processing one takes several times its size in memory."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def apply_batch_udf(
    spark: SparkSession,
    column: Column,
    func_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    result_type: str,
) -> Column:
    """Apply a function to ``column`` batch by batch. Each task calls ``func_factory`` once to create the function."""
    _limit_batch_size(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func_factory(), batches)

    # Mark the UDF nondeterministic so the optimiser does not re-evaluate it for each reference to its result.
    return F.arrow_udf(apply, result_type).asNondeterministic()(column)


def map_partitions(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(
        lambda batches: func(batch for batch in batches if batch.num_rows), schema
    )


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return map_partitions(df, lambda batches: map(func, batches), schema)


def map_groups(
    df: DataFrame,
    group_column: str,
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``func`` on batches of complete groups, passing the row indices of the group boundaries.

    Unlike ``applyInArrow``, this scales to millions of tiny groups. The caller must bound the size of each group.
    """

    def process_slices(slices: list[pa.RecordBatch]) -> pa.RecordBatch:
        batch = pa.concat_batches(slices)
        return func(batch, find_run_boundaries(batch[group_column].to_numpy()))

    def process_partition(batches: Batches) -> Batches:
        buffered: list[pa.RecordBatch] = []
        for batch in batches:
            last_group_start = find_run_boundaries(batch[group_column].to_numpy())[-2]
            if last_group_start:
                yield process_slices([*buffered, batch.slice(0, last_group_start)])
                buffered = []
            buffered.append(batch.slice(last_group_start))
        if buffered:
            yield process_slices(buffered)

    return map_partitions(
        df.repartition(group_column).sortWithinPartitions(group_column),
        process_partition,
        schema,
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a non-empty array, followed by the array's length."""
    return np.concatenate(
        ([0], np.flatnonzero(values[1:] != values[:-1]) + 1, [len(values)])
    )


class BoundedCache(dict):
    """Memoizes a function for keys of up to ``longest`` characters, evicting all entries when ``capacity`` is reached."""

    def __init__(self, function: Callable, capacity: int = 600_000, longest: int = 64):
        self.function = function
        self.capacity = capacity
        self.longest = longest

    def __missing__(self, key: str):
        value = self.function(key)
        if len(key) <= self.longest:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Clean up a multi-pass job's shuffle files after each pass, and its scratch tables on exit.

    Yields a function that persists a single result so that it remains readable after the block exits.
    """
    path = new_scratch_path(spark)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)

    def persist_result(df: DataFrame) -> DataFrame:
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(literal_path(path))

    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with scratch_scope(spark):
            yield persist_result
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
