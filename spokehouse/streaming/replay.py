"""Replay existing raw tables through a streaming job to backfill a new warehouse one period at a time."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import pairwise

from pyspark.sql.streaming import StreamingQuery

from spokehouse.feeds import Feed
from spokehouse.jobs.raw_layer import append_raw_rows
from spokehouse.sources.inputs import Inputs
from spokehouse.warehouse import Warehouse


def iter_load_actions(
    inputs: Inputs,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    cuts: Sequence[datetime],
) -> Iterator[Callable[[], None]]:
    """Split the load history at ``cuts`` and yield a callable that appends each period's raw rows, oldest first."""
    for index, (start, end) in enumerate(pairwise([None, *sorted(cuts), None])):
        period_inputs = replace(inputs, loaded_from=start, loaded_before=end)
        yield partial(
            append_raw_rows,
            {feed: period_inputs.raw(feed) for feed in feeds},
            warehouse,
            f"period{index}",
        )


def replay(
    inputs: Inputs,
    warehouse: Warehouse,
    feeds: Sequence[Feed],
    job: Callable[..., StreamingQuery],
    cuts: Sequence[datetime],
) -> None:
    """Append one period at a time. After each, ``job`` resumes from its checkpoint, processes the new rows and stops."""
    for load_period in iter_load_actions(inputs, warehouse, feeds, cuts):
        load_period()
        job(warehouse, every=None).awaitTermination()
