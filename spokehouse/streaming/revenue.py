"""Daily revenue per channel, updated incrementally to reflect late-arriving and corrected rentals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.feeds import RENTALS, Feed, Schema
from spokehouse.functions.arithmetic import safe_divide
from spokehouse.layers.validation import RECENCY_SCHEMA, validate
from spokehouse.merging.arrivals import FeedBatch
from spokehouse.operators.upsert import with_stored_row
from spokehouse.sources.tables import (
    AppendTable,
    PartitionedTable,
    Partitioning,
    partition_by_day,
)
from spokehouse.streaming.batches import REFRESH_INTERVAL, start_raw_stream
from spokehouse.warehouse import Warehouse

_KEY = RENTALS.key
_GROUP_COLUMNS = ["start_date", "channel"]
_SALE_TYPE = "struct<start_date: date, channel: string, price: decimal(10,2)>"
_LEDGER_SCHEMA: Schema = {_KEY: "string", **RECENCY_SCHEMA, "sale": _SALE_TYPE}
_TOTALS_SCHEMA: Schema = {
    "start_date": "date",
    "channel": "string",
    "rentals": "bigint",
    "revenue": "decimal(20,2)",
    "avg_revenue": "decimal(10,2)",
}


def channel_revenue(warehouse: Warehouse) -> PartitionedTable:
    by_year = Partitioning("start_year", "int", "year(start_date)")
    return PartitionedTable(
        warehouse.spark,
        f"{warehouse.root}/analytics/channel_revenue",
        _TOTALS_SCHEMA,
        _GROUP_COLUMNS,
        by_year,
    )


def _get_ledger_table(warehouse: Warehouse) -> PartitionedTable:
    """Return the ledger table, which stores the ``sale`` that each rental currently contributes, if any."""
    path = f"{warehouse.root}/analytics/revenue_ledger"
    return PartitionedTable(
        warehouse.spark,
        path,
        _LEDGER_SCHEMA,
        [_KEY],
        partition_by_day("sale_date", "sale.start_date"),
    )


def _compute_ledger_changes(batch: FeedBatch, ledger: PartitionedTable) -> DataFrame:
    is_sale = F.expr("is_valid_record AND start_time IS NOT NULL AND price IS NOT NULL")
    sale = F.struct(
        F.col("start_time").cast("date").alias("start_date"),
        F.upper("channel").alias("channel"),
        "price",
    )
    records_df = validate(batch.raw, RENTALS, F.col("_loaded_at")).withColumn(
        "sale", F.when(is_sale, sale)
    )
    joined_df = with_stored_row(
        records_df, batch.resent(ledger.read()), [_KEY], ["_recency", "sale"]
    )
    changes_df = joined_df.filter("_stored IS NULL OR _recency > _stored._recency")
    return changes_df.withColumn("withdrawn", F.col("_stored.sale"))


def _apply_changes_to_totals(totals_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    signed_df = changes_df.selectExpr(
        "stack(2, sale, 1, withdrawn, -1) AS (entry, sign)"
    ).filter("entry IS NOT NULL")
    deltas_df = signed_df.select("entry.*", "sign").selectExpr(
        *_GROUP_COLUMNS, "sign AS rentals", "sign * price AS revenue"
    )
    aggregated_df = (
        totals_df.drop("avg_revenue")
        .unionByName(deltas_df)
        .groupBy(*_GROUP_COLUMNS)
        .agg(
            F.sum("rentals").alias("rentals"),
            F.sum("revenue").cast(_TOTALS_SCHEMA["revenue"]).alias("revenue"),
        )
    )
    return aggregated_df.filter("rentals > 0").withColumn(
        "avg_revenue", safe_divide("revenue", "rentals")
    )


def adjust_channel_revenue(warehouse: Warehouse, batch: FeedBatch) -> None:
    """Add the batch's sales to the totals and retract the sales they replace, without re-aggregating history.

    To avoid double counting on a retry, the results are logged under the batch's label before either table is updated.
    """

    def write_change_log(name: str, df: DataFrame, schema: Schema) -> DataFrame:
        return AppendTable(
            warehouse.spark, f"{warehouse.root}/changes/{name}", schema
        ).append(df, batch.label)

    ledger = _get_ledger_table(warehouse).resume()
    totals = channel_revenue(warehouse).resume()
    changes_df = write_change_log(
        "sales",
        _compute_ledger_changes(batch, ledger),
        _LEDGER_SCHEMA | {"withdrawn": _SALE_TYPE},
    )
    new_totals_df = write_change_log(
        "revenue_totals",
        _apply_changes_to_totals(totals.read(), changes_df),
        _TOTALS_SCHEMA,
    )
    ledger.upsert(
        changes_df,
        ledger.partitions_of(
            changes_df.selectExpr("explode(array(sale, withdrawn)) AS sale")
        ),
    )
    totals.overwrite(new_totals_df)


def maintain_channel_revenue(
    warehouse: Warehouse, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    def refresh(feed_batches: dict[Feed, FeedBatch]) -> None:
        adjust_channel_revenue(warehouse, feed_batches[RENTALS])

    return start_raw_stream(warehouse, [RENTALS], "channel_revenue", refresh, every)
