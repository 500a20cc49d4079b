"""Upsert new, corrected and rescored rentals into the fact table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.feeds import RENTALS
from spokehouse.functions.times import timestamp_literal
from spokehouse.layers.anomalies import AnomalyThresholds, with_anomaly_score
from spokehouse.layers.dimensions import Dimension
from spokehouse.layers.facts import FOREIGN_KEYS, build_fact_assembly
from spokehouse.layers.validation import filter_valid_records
from spokehouse.merging.rentals import RentalChanges
from spokehouse.operators.assembly import Assembly
from spokehouse.operators.joins import fits_broadcast
from spokehouse.operators.upsert import preserve_stored_values, with_stored_row
from spokehouse.sources.scratch import materialize
from spokehouse.warehouse import Warehouse

_KEY = RENTALS.key


def _get_version_keys(
    rentals: DataFrame, dimension: Dimension, versions: DataFrame
) -> DataFrame:
    """Return the natural-to-surrogate key lookup, filtered to the IDs in ``rentals`` if too large to broadcast."""
    key = dimension.feed.key
    id_columns = [
        id_column for id_column, target in FOREIGN_KEYS.values() if target is dimension
    ]
    key_lookup = versions.select(key, dimension.surrogate_key)
    if fits_broadcast(key_lookup):
        return key_lookup
    referenced_ids = rentals.select(
        F.explode(F.array(*id_columns)).alias(key)
    ).distinct()
    return materialize(key_lookup.join(referenced_ids, key, "left_semi"))


def upsert_facts(
    warehouse: Warehouse,
    changes: RentalChanges,
    updated_at: datetime,
    limits: AnomalyThresholds,
) -> None:
    """Upsert facts for the changed rentals, referencing the current dimension versions.

    Only the affected day partitions are read. If a rental's latest record is invalid, its fact reflects the last
    valid record, even when both arrived in this refresh.
    """
    latest_df = changes.rows.filter("is_record")
    superseded_df = changes.rows.filter("NOT is_record")
    flagged_df = superseded_df.drop("flag_device_reuse").join(
        latest_df.select(_KEY, "flag_device_reuse"), _KEY
    )
    table = warehouse.facts().resume()
    current_versions = warehouse.current_versions()
    last_valid_df = materialize(table.gathered(with_anomaly_score(flagged_df, limits)))
    valid_df = table.placed(filter_valid_records(latest_df)).unionByName(last_valid_df)
    key_lookups = {
        dimension: _get_version_keys(changes.rows, dimension, versions)
        for dimension, versions in current_versions.items()
    }
    facts = build_fact_assembly(Assembly(valid_df, table.layout), key_lookups)
    if table.exists():
        created_at_df = with_stored_row(
            valid_df.select(*table.layout),
            table.read(changes.days),
            [_KEY],
            ["_created_at"],
        )
        facts = facts.adding(created_at_df.filter("_stored IS NOT NULL")).then(
            lambda df: preserve_stored_values(df, ["_created_at"])
        )
    facts_df = facts.in_order().withColumn(
        "_updated_at", F.greatest("_created_at", timestamp_literal(updated_at))
    )
    table.put(
        facts_df, changes.days, keys=filter_valid_records(changes.rows), gathered=True
    )
