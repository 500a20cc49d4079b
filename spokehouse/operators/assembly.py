"""Enrich wide rows with columns from multiple sources, shuffling the wide rows at most once."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.operators.joins import fits_broadcast, lookup_join, union_all


@dataclass(frozen=True)
class Assembly:
    """A deferred join of wide ``rows`` with narrow ``details`` tables, followed by transformation ``steps``.

    ``rows`` must be unique on ``keys``, and re-reading a few of its columns must be cheap. Each detail table must
    contain the ``keys`` and have at most one row per key. Steps must not shuffle.
    """

    rows: DataFrame
    keys: Sequence[str]
    details: tuple[DataFrame, ...] = ()
    steps: tuple[Callable[[DataFrame], DataFrame], ...] = ()

    def adding(self, detail_df: DataFrame) -> "Assembly":
        return replace(self, details=(*self.details, detail_df))

    def then(self, step: Callable[[DataFrame], DataFrame]) -> "Assembly":
        return replace(self, steps=(*self.steps, step))

    def looking_up(self, lookup_df: DataFrame, join_key: str) -> "Assembly":
        """Add the non-key columns of ``lookup_df``, which must be unique on ``join_key``.

        A small lookup table is broadcast. A large one is joined to just the key columns to avoid shuffling wide rows.
        """
        if fits_broadcast(lookup_df):
            return self.then(
                lambda df: lookup_join(df, F.broadcast(lookup_df), [join_key])
            )
        return self.adding(
            lookup_join(
                self.rows.select(*self.keys, join_key), lookup_df, [join_key], "inner"
            ).drop(join_key)
        )

    def joined(self) -> DataFrame:
        """Left-join the details and apply the steps. Keys must be non-null; a later join on them needs no new shuffle."""
        df = self.rows
        for detail_df in self.details:
            df = df.join(detail_df, list(self.keys), "left")
        return self._finished(df)

    def in_order(self) -> DataFrame:
        """Return the enriched rows, range-partitioned by key. With no details, the existing partitioning is kept.

        If the first key is a table's partition column, the same shuffle also clusters the rows for writing its files.
        """
        if not self.details:
            return self._finished(self.rows)
        detail_structs = {
            f"_details_{index}": detail_df.select(
                *self.keys, F.struct(*detail_df.drop(*self.keys).columns)
            )
            for index, detail_df in enumerate(self.details)
        }
        detail_dfs = (
            detail_df.toDF(*self.keys, name)
            for name, detail_df in detail_structs.items()
        )
        combined_df = union_all(
            [self.rows.withColumn("_is_row", F.lit(True)), *detail_dfs]
        ).repartitionByRange(*self.keys)
        key_window = Window.partitionBy(*self.keys)
        enriched_df = combined_df.withColumns(
            {
                name: F.first(name, ignorenulls=True).over(key_window)
                for name in detail_structs
            }
        )
        return self._finished(
            enriched_df.filter("_is_row").selectExpr(
                *self.rows.columns, *(f"{name}.*" for name in detail_structs)
            )
        )

    def _finished(self, df: DataFrame) -> DataFrame:
        for step in self.steps:
            df = step(df)
        return df
