"""Orchestrate one incremental refresh of all stored tables."""

from collections.abc import Mapping
from functools import partial

from spokehouse.feeds import RENTALS, Feed
from spokehouse.layers.anomalies import ReferenceData, ScoringPolicy
from spokehouse.merging.arrivals import FeedBatch
from spokehouse.merging.entities import upsert_entities, version_entities
from spokehouse.merging.facts import upsert_facts
from spokehouse.merging.rentals import upsert_rentals
from spokehouse.session import run_concurrently
from spokehouse.warehouse import Warehouse


def merge_feed_batches(
    warehouse: Warehouse,
    feed_batches: Mapping[Feed, FeedBatch],
    reference_data: ReferenceData,
    policy: ScoringPolicy,
) -> None:
    """Update each feed's validated table and then its dimension. Update the fact table once all feeds are merged."""

    def merge_entity(batch: FeedBatch) -> None:
        upsert_entities(warehouse, batch)
        version_entities(warehouse, batch)

    entity_steps = [
        partial(merge_entity, batch)
        for feed, batch in feed_batches.items()
        if feed is not RENTALS
    ]
    if RENTALS not in feed_batches:
        run_concurrently(warehouse.spark, entity_steps)
        return
    rental_batch = feed_batches[RENTALS]
    rental_step = partial(
        upsert_rentals,
        warehouse,
        rental_batch,
        reference_data,
        policy,
        as_loaded=rental_batch.run_time is None,
    )
    changes, *_ = run_concurrently(warehouse.spark, [rental_step, *entity_steps])
    upsert_facts(
        warehouse,
        changes,
        rental_batch.run_time or rental_batch.latest_load,
        policy.limits,
    )
