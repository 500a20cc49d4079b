"""Jobs that upsert the validated tables from the raw tables."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spokehouse.feeds import BIKES, FEEDS, RENTALS, STATIONS, Feed
from spokehouse.functions.times import timestamp_literal
from spokehouse.layers import quality
from spokehouse.layers.anomalies import (
    DEFAULT_POLICY,
    ScoringPolicy,
    build_scoring_assembly,
)
from spokehouse.layers.validation import (
    FIRST_LOAD_COLUMNS,
    is_admitted,
    store_records,
    trim_key,
    validate,
    with_admission,
)
from spokehouse.operators.joins import union_all
from spokehouse.operators.upsert import preserve_stored_values, with_stored_row
from spokehouse.session import run_concurrently
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.scratch import materialize, scratch_scope
from spokehouse.sources.tables import PartitionedTable
from spokehouse.warehouse import Warehouse


def validate_feed(
    raw: Mapping[Feed, DataFrame],
    feed: Feed,
    warehouse: Warehouse,
    run_time: datetime,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> PartitionedTable:
    """Validate a feed's entire raw table, then upsert and return its validated table. Rentals are also scored."""
    table = warehouse.validated(feed)

    def materialize_rentals() -> DataFrame:
        return table.placed(
            store_records(raw[RENTALS], RENTALS, timestamp_literal(run_time))
        )

    with scratch_scope(warehouse.spark):
        if feed is RENTALS:
            scored = build_scoring_assembly(
                materialize_rentals,
                table.layout,
                raw[BIKES],
                raw[STATIONS],
                policy.limits,
            )
            admitted = scored.then(partial(with_admission, strict=policy.strict))
            table.upsert_assembled(
                admitted,
                FIRST_LOAD_COLUMNS,
                fill=["_admitted"],
                complete=is_admitted(policy.strict),
            )
        else:
            table.upsert(
                validate(raw[feed], feed, timestamp_literal(run_time)),
                keep=FIRST_LOAD_COLUMNS,
            )
    return table


def merge_new_rows(
    new_rows: DataFrame, feed: Feed, table: PartitionedTable, run_time: datetime
) -> None:
    """Validate new raw rows and upsert them into a table of unscored records, rewriting only the affected partitions."""
    validated_df = validate(new_rows, feed, timestamp_literal(run_time))
    with scratch_scope(table.spark):
        existing_df = (
            table.resume()
            .scan()
            .join(trim_key(new_rows, feed), table.keys, "left_semi")
        )
        replaced_df = materialize(
            existing_df.select(*table.layout, *FIRST_LOAD_COLUMNS)
        )
        joined_df = with_stored_row(
            validated_df, replaced_df, table.keys, FIRST_LOAD_COLUMNS
        )
        merged_df = materialize(
            preserve_stored_values(joined_df, FIRST_LOAD_COLUMNS), bulky=True
        )
        table.put(
            merged_df,
            table.partitions_of(union_all([table.placed(merged_df), replaced_df])),
        )


def build_validated_layer(
    spark: SparkSession,
    raw_folder: str,
    output_folder: str,
    run_time: datetime,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Upsert all four validated tables. Return raw row counts by outcome, computed from the stored tables."""
    raw = Inputs(spark, raw_folder).raw_tables()
    warehouse = Warehouse(spark, output_folder)
    tables = run_concurrently(
        spark,
        [
            partial(validate_feed, raw, feed, warehouse, run_time, policy)
            for feed in FEEDS
        ],
    )
    validated_by_feed = {feed: table.read() for feed, table in zip(FEEDS, tables)}
    return quality.union_feed_reports(
        raw,
        lambda raw_df, feed: quality.count_row_outcomes(
            raw_df, validated_by_feed[feed], feed
        ),
    )
