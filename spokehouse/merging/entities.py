"""Merge incoming station, bike and rider rows into the validated tables and dimensions."""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.layers.dimensions import (
    DIMENSIONS,
    Dimension,
    assign_surrogate_keys,
    compute_scd2_changes,
)
from spokehouse.layers.validation import FIRST_LOAD_COLUMNS
from spokehouse.merging.arrivals import FeedBatch
from spokehouse.operators.joins import union_all
from spokehouse.sources.scratch import scratch_scope
from spokehouse.sources.tables import NULL_PARTITION, PartitionedTable
from spokehouse.warehouse import Warehouse


def upsert_entities(warehouse: Warehouse, arrival: FeedBatch) -> None:
    """Upsert the latest row for each key into the validated table. Redelivered rows have no effect.

    Only keys in the incoming batch are ranked. All other records are copied unchanged.
    """
    table = warehouse.validated(arrival.feed).resume()
    key = arrival.feed.key
    stored_df = table.read()
    combined_df = union_all(
        [
            arrival.resent(stored_df).withColumn("is_stored", F.lit(True)),
            arrival.records(),
        ]
    )
    key_window = Window.partitionBy(key)
    load_order_window = key_window.orderBy(F.desc("is_stored"), "_recency")
    recency_rank = F.row_number().over(
        key_window.orderBy(F.desc("_recency"), F.desc("is_stored"))
    )
    ranked_df = combined_df.withColumns(
        {"age": recency_rank}
        | {name: F.first(name).over(load_order_window) for name in FIRST_LOAD_COLUMNS}
    )
    table.overwrite(
        union_all(
            [
                stored_df.join(arrival.ids(key), key, "left_anti"),
                ranked_df.filter("age = 1"),
            ]
        )
    )


def merge_dimension_records(
    table: PartitionedTable,
    dimension: Dimension,
    records: DataFrame,
    filter_versions: Callable[[DataFrame], DataFrame] = lambda versions: versions,
) -> None:
    """Merge validated records into an SCD Type 2 dimension. Previously applied records have no effect.

    Only open versions are read, and a day partition of closed versions is written only if it gains rows. When the
    records cover few keys, ``filter_versions`` can restrict the open versions to those keys before the comparison.
    """
    current_versions = table.resume().read([NULL_PARTITION])
    # Surrogate keys are assigned chronologically per ID, so the maximum always belongs to an open version.
    surrogate_keys = current_versions.select(dimension.surrogate_key)
    [max_key] = surrogate_keys.orderBy(F.desc(dimension.surrogate_key)).first() or [0]
    with scratch_scope(table.spark):
        versions = compute_scd2_changes(
            filter_versions(current_versions), records, dimension
        )
        changes = assign_surrogate_keys(versions, dimension, after=max_key)
        if table.exists():
            table.put(changes, table.partitions_of(changes))
        else:
            table.overwrite(changes)


def version_entities(warehouse: Warehouse, arrival: FeedBatch) -> None:
    dimension = next(
        dimension for dimension in DIMENSIONS if dimension.feed is arrival.feed
    )
    merge_dimension_records(
        warehouse.dimension(dimension), dimension, arrival.records(), arrival.resent
    )
