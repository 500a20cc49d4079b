"""Jobs that maintain the dimension and fact tables."""

from datetime import datetime

from pyspark.sql import DataFrame

from spokehouse.feeds import RENTALS
from spokehouse.functions.times import timestamp_literal
from spokehouse.layers.dimensions import AUDIT_TIMESTAMP_SCHEMA, Dimension
from spokehouse.layers.facts import build_fact_assembly
from spokehouse.layers.validation import filter_valid_records, validate_each_load
from spokehouse.merging.entities import merge_dimension_records
from spokehouse.operators.assembly import Assembly
from spokehouse.sources.tables import PartitionedTable
from spokehouse.warehouse import Warehouse


def apply_loads(table: PartitionedTable, dimension: Dimension, raw: DataFrame) -> None:
    """Merge raw loads into a dimension, with the same result as applying them one at a time, oldest first."""
    merge_dimension_records(table, dimension, validate_each_load(raw, dimension.feed))


def update_dimension(warehouse: Warehouse, dimension: Dimension) -> None:
    """Merge the validated table into its dimension. New versions take effect at the validation time."""
    merge_dimension_records(
        warehouse.dimension(dimension),
        dimension,
        warehouse.validated(dimension.feed).read(),
    )


def update_facts(warehouse: Warehouse, run_time: datetime) -> None:
    """Upsert valid rentals against the current dimension versions. A rental that becomes invalid keeps its fact row."""
    table = warehouse.facts()
    rentals = filter_valid_records(warehouse.validated(RENTALS).scan())
    timestamped_df = rentals.withColumns(
        dict.fromkeys(AUDIT_TIMESTAMP_SCHEMA, timestamp_literal(run_time))
    )
    facts = build_fact_assembly(
        Assembly(timestamped_df, table.layout), warehouse.current_versions()
    )
    table.upsert_assembled(facts, keep=["_created_at"])
