"""Streaming jobs that incrementally update the validated tables, dimensions and facts from the raw tables.

``every`` is the trigger interval, and a job only refreshes when there are new raw rows. If ``every`` is None, the job
processes the available data and stops.
"""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from spokehouse.feeds import BIKES, ENTITY_FEEDS, FEEDS, RENTALS, STATIONS, Feed
from spokehouse.layers.anomalies import (
    DEFAULT_POLICY,
    ReferenceData,
    ScoringPolicy,
    station_sites,
)
from spokehouse.merging.arrivals import FeedBatch
from spokehouse.merging.entities import upsert_entities, version_entities
from spokehouse.merging.facts import upsert_facts
from spokehouse.merging.rentals import upsert_rentals
from spokehouse.merging.star_schema import merge_feed_batches
from spokehouse.operators.joins import lookup_join
from spokehouse.session import run_concurrently
from spokehouse.streaming.batches import REFRESH_INTERVAL, start_raw_stream
from spokehouse.warehouse import Warehouse


def _update_evidence(
    warehouse: Warehouse, feed_batches: Mapping[Feed, FeedBatch]
) -> ReferenceData:
    """Append new station locations and return the reference data. Storing them avoids reparsing station rows."""
    sites_table = warehouse.station_sites()
    if batch := feed_batches.get(STATIONS):
        known_df = sites_table.read().withColumnRenamed("_loaded_at", "known_since")
        join_keys = ["station_id", "y", "x"]
        is_known = F.expr("known_since <= _loaded_at")
        sites_table.append(
            lookup_join(
                station_sites(batch.raw),
                known_df,
                join_keys,
                "left_anti",
                is_known,
                True,
            ),
            batch.label,
        )
    return ReferenceData(warehouse.raw(BIKES).read(), sites_table.read())


def _start_entity_stream(
    warehouse: Warehouse,
    checkpoint_name: str,
    merge_fn: Callable[[Warehouse, FeedBatch], None],
    every: str | None,
) -> StreamingQuery:
    def refresh(feed_batches: dict[Feed, FeedBatch]) -> None:
        run_concurrently(
            warehouse.spark,
            [partial(merge_fn, warehouse, batch) for batch in feed_batches.values()],
        )

    return start_raw_stream(warehouse, ENTITY_FEEDS, checkpoint_name, refresh, every)


def maintain_validated_entities(
    warehouse: Warehouse, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Keep the validated station, bike and rider tables up to date."""
    return _start_entity_stream(warehouse, "validated_entities", upsert_entities, every)


def maintain_dimensions(
    warehouse: Warehouse, every: str | None = REFRESH_INTERVAL
) -> StreamingQuery:
    """Keep the three dimensions up to date."""
    return _start_entity_stream(warehouse, "dimensions", version_entities, every)


def maintain_rentals(
    warehouse: Warehouse,
    every: str | None = REFRESH_INTERVAL,
    policy: ScoringPolicy = DEFAULT_POLICY,
    as_loaded: bool = True,
    with_facts: bool = False,
) -> StreamingQuery:
    """Keep the validated rentals, and optionally the facts, up to date. A separate job must maintain the dimensions."""

    def refresh(feed_batches: dict[Feed, FeedBatch]) -> None:
        reference_data = _update_evidence(warehouse, feed_batches)
        if batch := feed_batches.get(RENTALS):
            changes = upsert_rentals(
                warehouse, batch, reference_data, policy, as_loaded
            )
            if with_facts:
                upsert_facts(warehouse, changes, batch.latest_load, policy.limits)

    return start_raw_stream(
        warehouse,
        [STATIONS, RENTALS],
        "facts" if with_facts else "validated_rentals",
        refresh,
        every,
    )


def maintain_star_schema(
    warehouse: Warehouse,
    every: str | None = REFRESH_INTERVAL,
    policy: ScoringPolicy = DEFAULT_POLICY,
) -> StreamingQuery:
    """Keep all validated and curated tables up to date."""

    def refresh(feed_batches: dict[Feed, FeedBatch]) -> None:
        merge_feed_batches(
            warehouse, feed_batches, _update_evidence(warehouse, feed_batches), policy
        )

    return start_raw_stream(warehouse, FEEDS, "star_schema", refresh, every)
