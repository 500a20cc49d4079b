"""Derive warehouse tables directly from the raw tables, for queries that need no persisted state."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.feeds import BIKES, RENTALS, STATIONS, Feed
from spokehouse.functions.times import timestamp_literal
from spokehouse.layers.anomalies import geofence, score_rentals, station_sites
from spokehouse.layers.dimensions import (
    DIM_BIKES,
    DIM_STATIONS,
    DIM_USERS,
    AUDIT_TIMESTAMP_SCHEMA,
    Dimension,
    compute_scd2_changes,
    build_candidate_versions,
)
from spokehouse.layers.facts import FACT_SCHEMA, FOREIGN_KEYS, with_trip_attributes
from spokehouse.layers.star import StarSchema
from spokehouse.layers.validation import (
    RECENCY_SCHEMA,
    store_records,
    filter_valid_records,
    validate,
    validate_each_load,
)
from spokehouse.operators.columns import with_pushdown_barrier
from spokehouse.operators.history import VersionHistory
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.tables import read_parquet


@dataclass(frozen=True)
class Snapshot:
    """The result of an initial load into empty tables at ``as_of``, without surrogate keys.

    Only anomaly scoring materializes data. Otherwise Spark reads and parses just the columns a query uses.
    """

    inputs: Inputs
    as_of: datetime

    def records(self, feed: Feed) -> DataFrame:
        """Return one unscored record per key, including invalid records."""
        return validate(self.inputs.raw(feed), feed, timestamp_literal(self.as_of))

    def history(self, dimension: Dimension) -> VersionHistory:
        """Return the SCD Type 2 history produced by applying the loads in order. Surrogate keys are null."""
        feed = dimension.feed
        empty_df = read_parquet(self.inputs.spark, dimension.schema)
        return VersionHistory(
            compute_scd2_changes(
                empty_df, validate_each_load(self.inputs.raw(feed), feed), dimension
            ),
            feed.key,
        )

    def _current(self, dimension: Dimension) -> DataFrame:
        validity_columns = {
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "is_current": F.lit(True),
        }
        return (
            build_candidate_versions(self.records(dimension.feed), dimension)
            .drop(*RECENCY_SCHEMA)
            .withColumns(validity_columns)
        )

    @cached_property
    def stations(self) -> DataFrame:
        return self._current(DIM_STATIONS)

    @cached_property
    def bikes(self) -> DataFrame:
        return self._current(DIM_BIKES)

    @cached_property
    def users(self) -> DataFrame:
        return self._current(DIM_USERS)

    @cached_property
    def rentals(self) -> DataFrame:
        """Valid rentals, without anomaly scoring."""
        return filter_valid_records(
            with_pushdown_barrier(
                self.records(RENTALS), "start_time", "end_time", "is_valid_record"
            )
        )

    @cached_property
    def trips(self) -> DataFrame:
        """Fact rows without risk flags, which avoids the joins required by the anomaly rules."""
        return with_trip_attributes(self.rentals)

    @cached_property
    def geofence(self) -> DataFrame:
        return geofence(station_sites(self.inputs.raw(STATIONS)))

    @cached_property
    def facts(self) -> DataFrame:
        records_fn = partial(
            store_records,
            self.inputs.raw(RENTALS),
            RENTALS,
            timestamp_literal(self.as_of),
        )
        scored = score_rentals(
            records_fn, self.inputs.raw(BIKES), self.inputs.raw(STATIONS)
        )
        columns = [
            name
            for name in FACT_SCHEMA
            if name not in (*FOREIGN_KEYS, *AUDIT_TIMESTAMP_SCHEMA)
        ]
        return with_trip_attributes(filter_valid_records(scored)).selectExpr(*columns)

    @cached_property
    def star(self) -> StarSchema:
        return StarSchema(self.stations, self.bikes, self.users, self.facts)

    @cached_property
    def unscored_star(self) -> StarSchema:
        return StarSchema(self.stations, self.bikes, self.users, self.rentals)
