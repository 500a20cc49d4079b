"""Intermediate tables, stored in the cluster's shared checkpoint folder so that they survive executor loss."""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from spokehouse.sources.folders import Location, literal_path

_PREFIX = "spokehouse"

# Dictionary encoding and statistics take a third of the write time, which is not worth it for short-lived tables.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}

COMPACT_WRITE_OPTIONS = {"compression": "zstd"}

_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> Location:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix=f"{_PREFIX}-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Location(spark, checkpoint_dir)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Clean up scratch data written inside the block on exit, rather than when the application ends."""
    with get_scratch_root(spark).work_folder(_PREFIX) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared scratch folder."""
    parent = _scope.get() or get_scratch_root(spark).application_folder(_PREFIX)
    return f"{parent.uri}/{uuid4().hex}"


def materialize(
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    spark: SparkSession | None = None,
    bulky: bool = False,
) -> DataFrame:
    """Write ``rows`` to scratch Parquet files and read them back with ``spark`` (by default, their own session).

    Besides truncating the lineage, this enables column pruning downstream and gives the planner accurate
    size statistics for its broadcast decisions. Set ``bulky`` to use stronger compression.
    """
    spark = spark or rows.sparkSession
    path = new_scratch_path(spark)
    options = _WRITE_OPTIONS | (COMPACT_WRITE_OPTIONS if bulky else {})
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))
