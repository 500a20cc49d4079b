"""Queries that run the streaming jobs as a backfill over the input tables.

Loads are appended to a new warehouse in periods split at the ``cuts`` timestamps. The job stops after each
period and resumes from its checkpoint. The result does not depend on the choice of cutoffs.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import (
    BIKES,
    ENTITY_FEEDS,
    FEEDS,
    LINEAGE_SCHEMA,
    RENTALS,
    STATIONS,
    USERS,
    Feed,
    to_ddl,
)
from spokehouse.jobs.curated_layer import apply_loads
from spokehouse.jobs.raw_layer import append_raw_rows
from spokehouse.layers.anomalies import MATCH_SCHEMA, RISK_SCHEMA
from spokehouse.layers.dimensions import DIMENSIONS, VALIDITY_PERIOD_SCHEMA
from spokehouse.layers.facts import MEASURE_SCHEMA
from spokehouse.layers.quality import union_feed_reports
from spokehouse.layers.validation import VALIDITY_SCHEMA
from spokehouse.operators.joins import lookup_join, union_all
from spokehouse.plans.context import MID_MONTH, create_scratch_warehouse
from spokehouse.session import run_concurrently
from spokehouse.sources.archive import staged_uploads
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.landing import Landing
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.streaming import ingestion, maintenance, revenue
from spokehouse.streaming.replay import iter_load_actions, replay
from spokehouse.warehouse import Warehouse

REPLAY_CUTOFFS = (MID_MONTH,)


def _key_and_status(feed: Feed) -> list[str]:
    return [
        f"{feed.key} AS natural_key",
        "kyc_status AS status" if feed is USERS else "status",
    ]


def stream_new_files(
    spark: SparkSession, folder: str, num_batches: int = 3
) -> DataFrame:
    """Land and ingest the archived files in ``num_batches`` batches, then summarize the raw tables per source file."""
    warehouse = create_scratch_warehouse(spark)
    landing = Landing(spark, new_scratch_path(spark))
    with staged_uploads(Inputs(spark, folder).landed_lines(), landing) as uploads:
        for start, end in pairwise(
            len(uploads) * i // num_batches for i in range(num_batches + 1)
        ):
            run_concurrently(spark, [upload.land for upload in uploads[start:end]])
            ingestion.load_files_as_they_land(
                landing, warehouse, every=None
            ).awaitTermination()

    def summarize_by_file(raw_df: DataFrame, feed: Feed) -> DataFrame:
        return raw_df.groupBy("_source_file").agg(
            F.count("*").alias("rows_loaded"),
            F.count_if(F.isnull(feed.key)).alias("null_keys"),
            F.max("_row_number").alias("last_row_number"),
        )

    return union_feed_reports(warehouse.raw_tables(), summarize_by_file)


def stream_raw(
    spark: SparkSession,
    folder: str,
    started_at: datetime = MID_MONTH,
    stopped_at: datetime = datetime(2025, 2, 22),
) -> DataFrame:
    """Stream the raw tables to a consumer and summarize the received rows per load and source file.

    Loads before ``started_at`` are appended before the streams start, those up to ``stopped_at`` while the
    streams are running, and the rest while they are stopped.
    """
    warehouse = create_scratch_warehouse(spark)
    sink_path = new_scratch_path(spark)
    load_initial, load_while_running, load_while_stopped = iter_load_actions(
        Inputs(spark, folder), warehouse, FEEDS, [started_at, stopped_at]
    )

    load_initial()
    active_streams = ingestion.replicate_raw_tables(
        warehouse, sink_path, every="100 milliseconds"
    )
    try:
        load_while_running()
        run_concurrently(
            spark, [stream.processAllAvailable for stream in active_streams]
        )
    finally:
        run_concurrently(spark, [stream.stop for stream in active_streams])
    load_while_stopped()
    for stream in ingestion.replicate_raw_tables(warehouse, sink_path, every=None):
        stream.awaitTermination()

    received_dfs = {
        feed: spark.read.schema(to_ddl(LINEAGE_SCHEMA)).parquet(
            f"{sink_path}/{feed.raw_table}"
        )
        for feed in FEEDS
    }
    grouped_by_file = union_feed_reports(received_dfs, lambda df, _: df).groupBy(
        "table_name", "_loaded_at", "_source_file"
    )
    return grouped_by_file.agg(
        F.count("*").alias("rows_delivered"),
        F.count_distinct("_row_number").alias("distinct_row_numbers"),
        F.max("_row_number").alias("last_row_number"),
    )


def stream_validate_entities(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return the status, validation result and lineage of every stored station, bike and rider record."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        Inputs(spark, folder),
        warehouse,
        ENTITY_FEEDS,
        maintenance.maintain_validated_entities,
        cuts,
    )
    validated_dfs = {feed: warehouse.validated(feed).read() for feed in ENTITY_FEEDS}
    output_cols = (*VALIDITY_SCHEMA, *LINEAGE_SCHEMA, "_validated_at")
    return union_feed_reports(
        validated_dfs,
        lambda df, feed: df.selectExpr(*_key_and_status(feed), *output_cols),
    )


def stream_dimensions(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return the keys, status and validity period of every stored version in the three dimensions."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        Inputs(spark, folder),
        warehouse,
        ENTITY_FEEDS,
        maintenance.maintain_dimensions,
        cuts,
    )
    return union_all(
        warehouse.dimension(dimension)
        .read()
        .selectExpr(
            f"'{dimension.name}' AS table_name",
            f"{dimension.surrogate_key} AS surrogate_key",
            *_key_and_status(dimension.feed),
            *VALIDITY_PERIOD_SCHEMA,
            "_source_file",
        )
        for dimension in DIMENSIONS
    )


def _load_bikes_and_stations(inputs: Inputs, warehouse: Warehouse) -> None:
    append_raw_rows({feed: inputs.raw(feed) for feed in (BIKES, STATIONS)}, warehouse)


def _stream_rentals(
    spark: SparkSession, folder: str, cuts: Sequence[datetime], as_loaded: bool
) -> DataFrame:
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    _load_bikes_and_stations(inputs, warehouse)
    replay(
        inputs,
        warehouse,
        [RENTALS],
        partial(maintenance.maintain_rentals, as_loaded=as_loaded),
        cuts,
    )
    return warehouse.validated(RENTALS).read()


def stream_validate_rentals(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return the validated rentals, each scored against the bikes and stations known at its load time."""
    rentals_df = _stream_rentals(spark, folder, cuts, as_loaded=True)
    return rentals_df.selectExpr(
        *RENTALS.columns,
        *RISK_SCHEMA,
        *MATCH_SCHEMA,
        *VALIDITY_SCHEMA,
        "_source_file",
        "_validated_at",
    )


def stream_device_reuse(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return each rental's device reuse flag and anomaly score after applying late arrivals and corrections."""
    rentals_df = _stream_rentals(spark, folder, cuts, as_loaded=False)
    return rentals_df.select(
        "rental_id",
        "user_id",
        "device_info",
        "start_time",
        "flag_device_reuse",
        "anomaly_score",
        "is_high_risk",
    )


def stream_facts(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return the stored facts. Those whose rental later became invalid are marked stale and have null scores."""
    inputs = Inputs(spark, folder)
    warehouse = create_scratch_warehouse(spark)
    dimension_loaders = [
        partial(apply_loads, warehouse.dimension(dim), dim, inputs.raw(dim.feed))
        for dim in DIMENSIONS
    ]
    run_concurrently(
        spark,
        [partial(_load_bikes_and_stations, inputs, warehouse), *dimension_loaders],
    )
    replay(
        inputs,
        warehouse,
        [RENTALS],
        partial(maintenance.maintain_rentals, as_loaded=False, with_facts=True),
        cuts,
    )
    invalid_df = warehouse.validated(RENTALS).read().filter("NOT is_valid_record")
    facts_df = (
        warehouse.facts()
        .read()
        .join(
            invalid_df.selectExpr("rental_id", "true AS is_stale"), "rental_id", "left"
        )
    )
    score_exprs = (
        f"IF(is_stale, NULL, {name}) AS {name}"
        for name in ("anomaly_score", "is_high_risk")
    )
    return facts_df.fillna({"is_stale": False}).selectExpr(
        *RENTALS.columns,
        *MEASURE_SCHEMA,
        "revenue_bucket",
        *score_exprs,
        "is_stale",
        "_source_file",
        "_created_at",
    )


def stream_star_schema(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Build the star schema with the streaming job and join each fact to its current rider, bike and start station."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        Inputs(spark, folder), warehouse, FEEDS, maintenance.maintain_star_schema, cuts
    )
    star = warehouse.star()
    result_df = star.fact_rentals.select(
        "rental_id",
        "user_id",
        "bike_id",
        "start_station_id",
        "start_time",
        "price",
        "revenue_bucket",
    )
    for dimension_df in (
        star.users.selectExpr("user_id", "region", "valid_from AS user_valid_from"),
        star.bikes.selectExpr(
            "bike_id", "status AS bike_status", "valid_from AS bike_valid_from"
        ),
        star.stations.selectExpr(
            "station_id AS start_station_id",
            "city_zone AS start_city_zone",
            "valid_from AS station_valid_from",
        ),
    ):
        result_df = lookup_join(result_df, dimension_df, dimension_df.columns[:1])
    return result_df


def stream_channel_revenue(
    spark: SparkSession, folder: str, cuts: Sequence[datetime] = REPLAY_CUTOFFS
) -> DataFrame:
    """Return the stored daily rental count and revenue per channel."""
    warehouse = create_scratch_warehouse(spark)
    replay(
        Inputs(spark, folder),
        warehouse,
        [RENTALS],
        revenue.maintain_channel_revenue,
        cuts,
    )
    return revenue.channel_revenue(warehouse).read()
