"""Table storage. Each table is a folder of plain Parquet files and supports one writer at a time.

New files are written to a hidden staging folder and then renamed into place, so that a job can read the table it is
updating and can be restarted after a failure.
"""

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import Schema, to_ddl
from spokehouse.functions.logic import is_true
from spokehouse.functions.times import utc_now
from spokehouse.operators.assembly import Assembly
from spokehouse.operators.joins import fits_broadcast, union_all
from spokehouse.operators.sifting import split_by_bloom_filter
from spokehouse.operators.upsert import preserve_stored_values, upsert, with_stored_row
from spokehouse.sources.folders import Location, literal_path
from spokehouse.sources.scratch import COMPACT_WRITE_OPTIONS, materialize, scratch_scope

logger = logging.getLogger(__name__)

# By default, file streams skip files more than a week older than the newest one, so raise maxFileAge.
STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_parquet(spark: SparkSession, schema: Schema, *paths: str) -> DataFrame:
    """Read Parquet files or folders recursively with an explicit schema. The result is empty if no paths are given."""
    if not paths:
        return (
            spark.range(0)
            .selectExpr(*(f"CAST(NULL AS {t}) AS {c}" for c, t in schema.items()))
            .limit(0)
        )
    reader = spark.read.schema(to_ddl(schema)).option("recursiveFileLookup", "true")
    return reader.parquet(*map(literal_path, paths))


def _partition_name(value: Column) -> Column:
    return F.coalesce(value.cast("string"), F.lit(NULL_PARTITION))


class _Table:
    def __init__(self, spark: SparkSession, path: str, schema: Schema):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = schema

    def exists(self) -> bool:
        return self.folder.has_entries()


class AppendTable(_Table):
    """An append-only table with one folder per append. Each append becomes visible to readers atomically."""

    def read(self) -> DataFrame:
        return read_parquet(self.spark, self.schema, *[self.folder.uri] * self.exists())

    def stream(self) -> DataFrame:
        """Stream the existing rows and all later appends, emitting each row once."""
        reader = self.spark.readStream.schema(to_ddl(self.schema)).options(
            **STREAM_OPTIONS
        )
        return reader.parquet(literal_path(self.folder.create().uri))

    def has(self, label: str) -> bool:
        return (self.folder / f"rows-{label}").exists()

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows and return them as read back from storage.

        ``label`` is an idempotency key: if an append with the same label has already succeeded, nothing is written
        and the rows of that append are returned, so a restarted job continues from its earlier results.
        """
        label = label or uuid4().hex
        target = self.folder / f"rows-{label}"
        if not self.has(label):
            with self.folder.work_folder("_staging") as staging:
                df.selectExpr(*self.schema).write.options(
                    **COMPACT_WRITE_OPTIONS
                ).parquet((staging / "rows").uri)
                (staging / "rows").move_to(target)
            logger.info("Appended %s", target.uri)
        return read_parquet(self.spark, self.schema, target.uri)


class Partitioning(NamedTuple):
    """A table's partition column, with its type and the SQL expression that derives it."""

    column: str
    sql_type: str
    expression: str


def partition_by_day(partition_col: str, timestamp_col: str) -> Partitioning:
    return Partitioning(partition_col, "date", f"date({timestamp_col})")


class PartitionedTable(_Table):
    """A table with one row per key, updated by overwriting whole partitions.

    Overwritten partition folders are moved under ``_replaced``, where a retention policy can expire them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        partitioning: Partitioning,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self.by = partitioning
        self.layout = [partitioning.column, *keys]

    def _stored_paths(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return [self.folder.uri] if self.exists() else []
        folders = (
            self.folder / f"{self.by.column}={name}" for name in sorted(set(partitions))
        )
        return [folder.uri for folder in folders if folder.exists()]

    def scan(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the partition column. No other folders are listed."""
        schema = self.schema | {self.by.column: self.by.sql_type}
        paths = self._stored_paths(partitions)
        if not paths:
            return read_parquet(self.spark, schema)
        df = (
            self.spark.read.schema(to_ddl(schema))
            .options(basePath=self.folder.uri)
            .parquet(*map(literal_path, paths))
        )
        # Query plans truncate the path list, so the filter is needed to show which partitions are read.
        return (
            df
            if partitions is None
            else df.filter(_partition_name(F.col(self.by.column)).isin(*partitions))
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.scan(partitions).drop(self.by.column)

    def placed(self, df: DataFrame) -> DataFrame:
        """Add the partition column if it is missing."""
        return (
            df
            if self.by.column in df.columns
            else df.withColumn(self.by.column, F.expr(self.by.expression))
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Add the partition column and, if it is a date, rebalance on it to avoid a small file per task per day."""
        return (
            self.placed(df).hint("rebalance", self.by.column)
            if self.by.sql_type == "date"
            else self.placed(df)
        )

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of ``df``."""
        partitions_df = self.placed(df).select(_partition_name(F.col(self.by.column)))
        return {name for (name,) in partitions_df.distinct().collect()}

    def marked(
        self, selected_df: DataFrame, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read the given partitions, with ``_is_chosen`` flagging the rows whose key is in ``selected_df``.

        ``selected_df`` must have the ``layout`` columns. The result stays clustered by partition. Stored rows are not
        shuffled if the selected keys are small enough to broadcast; otherwise only Bloom filter candidates are.
        """
        stored_df = self.scan(partitions)
        flags_df = materialize(selected_df.select(*self.layout)).withColumn(
            "_is_chosen", F.lit(True)
        )
        if fits_broadcast(flags_df):
            joined_df = stored_df.join(
                F.broadcast(flags_df.drop(self.by.column)), self.keys, "left"
            )
        else:
            candidates_df, unmatched_df = split_by_bloom_filter(
                stored_df, flags_df.select(*self.keys)
            )
            joined_df = union_all(
                [
                    Assembly(candidates_df, self.layout).adding(flags_df).in_order(),
                    unmatched_df,
                ]
            )
        return joined_df.withColumn("_is_chosen", F.isnotnull("_is_chosen"))

    def upsert(
        self, df: DataFrame, keep: Sequence[str] = (), fill: Sequence[str] = ()
    ) -> None:
        """Upsert rows that cover most of the table, using :func:`spokehouse.operators.upsert.upsert`."""
        df = df.selectExpr(*self.schema)
        self.overwrite(
            upsert(self.read(), df, self.keys, keep, fill)
            if self.resume().exists()
            else df
        )

    def upsert_assembled(
        self,
        source: Assembly,
        keep: Sequence[str],
        fill: Sequence[str] = (),
        complete: Column | None = None,
    ) -> None:
        """Upsert wide rows keyed by ``layout``, shuffling only the ``keep`` and ``fill`` values of the stored rows.

        ``complete`` optionally identifies source rows whose ``keep`` columns are final and whose ``fill`` columns will
        not be null. Stored values are joined to those rows only if the ``keep`` values differ.
        """
        if not self.resume().exists():
            self.overwrite(source.in_order(), gathered=True)
            return
        source_keys_df = source.rows.select(*self.layout)
        source_df = source.rows.withColumn(
            "_is_complete", F.lit(False) if complete is None else is_true(complete)
        )
        matched_df = with_stored_row(
            source_df, self.read(), self.keys, [*keep, *fill]
        ).filter("_stored IS NOT NULL")
        if complete is not None:
            skip_condition = " AND ".join(
                ["_is_complete", *(f"{name} <=> _stored.{name}" for name in keep)]
            )
            matched_df = matched_df.filter(f"NOT ({skip_condition})")
        merged_df = preserve_stored_values(
            source.adding(matched_df.select(*self.layout, "_stored")).in_order(), keep
        )
        filled_df = merged_df.withColumns(
            {name: F.coalesce(name, f"_stored.{name}") for name in fill}
        )
        with scratch_scope(self.spark):
            unchanged_df = self.marked(
                self.scan().join(source_keys_df, self.keys, "left_anti")
            ).filter("_is_chosen")
            self.overwrite(
                filled_df.selectExpr(*self.schema).union(
                    unchanged_df.selectExpr(*self.schema)
                ),
                gathered=True,
            )

    def put(
        self,
        df: DataFrame,
        partitions: Collection[str],
        keys: DataFrame | None = None,
        gathered: bool = False,
    ) -> None:
        """Insert or replace rows by key. Only ``partitions`` are read and written, so they must cover old and new rows.

        If ``df`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``keys``. Set ``gathered`` to
        skip the shuffle when ``df`` is already clustered by partition.
        """
        if not partitions:
            return
        output_df = (
            df if gathered else self.gathered(df.selectExpr(*self.schema))
        ).selectExpr(*self.schema)
        with scratch_scope(self.spark):
            if self.resume()._stored_paths(partitions):
                replaced_df = self.scan(partitions).join(
                    (keys or df).select(*self.keys), self.keys, "left_semi"
                )
                unchanged_df = self.marked(replaced_df, partitions).filter(
                    "NOT _is_chosen"
                )
                output_df = unchanged_df.selectExpr(*self.schema).union(output_df)
            self.overwrite(output_df, partitions, gathered=True)

    def overwrite(
        self,
        df: DataFrame,
        partitions: Collection[str] | None = None,
        gathered: bool = False,
    ) -> None:
        """Overwrite the given partitions (all by default). Set ``gathered`` if ``df`` is already clustered by partition."""
        partition_col = self.by.column
        output_df = df.selectExpr(*self.schema)
        partitioned_df = (
            self.placed(output_df) if gathered else self.gathered(output_df)
        )
        self.resume()
        target_names = (
            self.folder.names()
            if partitions is None
            else [f"{partition_col}={name}" for name in partitions]
        )
        with self.folder.work_folder("_staging") as staging:
            new_folder = staging / "swap/new"
            partitioned_df.sortWithinPartitions(*self.layout).write.options(
                **COMPACT_WRITE_OPTIONS
            ).partitionBy(partition_col).parquet(new_folder.uri)
            for name in (
                set(target_names)
                .intersection(self.folder.names())
                .difference(new_folder.names())
            ):
                (new_folder / name).create()
            (staging / "swap").move_to(self.folder / "_swap")
        self.resume()
        logger.info("Wrote %s", self.folder.uri)

    def resume(self) -> "PartitionedTable":
        """Commit any fully staged partitions. Writers call this first to recover from an interrupted commit."""
        swap_folder = self.folder / "_swap"
        if swap_folder.exists():
            existing_names = set(self.folder.names())
            for name in (swap_folder / "new").names():
                if name in existing_names:
                    (self.folder / name).move_to(swap_folder / name)
                (swap_folder / f"new/{name}").move_to(self.folder / name)
            swap_folder.move_to(
                self.folder / f"_replaced/{utc_now():%Y%m%dT%H%M%S}-{uuid4().hex}"
            )
        return self
