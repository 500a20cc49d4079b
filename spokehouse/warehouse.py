"""Warehouse storage layout: one folder per layer, with one subfolder per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spokehouse.feeds import FEEDS, RENTALS, Feed, Schema
from spokehouse.layers.anomalies import SITE_SCHEMA, scored_schema
from spokehouse.layers.audit import AUDIT_SCHEMA
from spokehouse.layers.dimensions import DIMENSIONS, Dimension
from spokehouse.layers.facts import FACT_SCHEMA
from spokehouse.layers.star import StarSchema
from spokehouse.layers.validation import record_schema
from spokehouse.sources.records import PAYLOAD_SCHEMA, REJECT_SCHEMA
from spokehouse.sources.tables import (
    NULL_PARTITION,
    AppendTable,
    PartitionedTable,
    Partitioning,
    partition_by_day,
)

BY_START_DATE = partition_by_day("start_date", "start_time")

_RAW_FILE_SCHEMA: Schema = {
    "feed": "string",
    "uri": "string",
    "stored_bytes": "bigint",
    "modified_at": "timestamp",
    "run_time": "timestamp_ntz",
}


@dataclass(frozen=True)
class Warehouse:
    """Catalog of the tables under ``root``. A table that has never been written reads as empty."""

    spark: SparkSession
    root: str

    def raw(self, feed: Feed) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/raw/{feed.raw_table}.parquet", feed.raw_schema
        )

    def raw_folder(self) -> str:
        """Create any of the four raw table folders that are missing and return the raw layer path, for use as input."""
        for feed in FEEDS:
            self.raw(feed).folder.create()
        return f"{self.root}/raw"

    def rejects(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/raw/rejected_lines.parquet", REJECT_SCHEMA
        )

    def payloads(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/raw/rental_payloads.parquet", PAYLOAD_SCHEMA
        )

    def audit_log(self) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.root}/audit/audit_log.parquet", AUDIT_SCHEMA
        )

    def validated(self, feed: Feed) -> PartitionedTable:
        by_validity = Partitioning("is_valid", "boolean", "is_valid_record")
        schema, partitioning = (
            (scored_schema(), BY_START_DATE)
            if feed is RENTALS
            else (record_schema(feed), by_validity)
        )
        return PartitionedTable(
            self.spark,
            f"{self.root}/validated/val_{feed.name}",
            schema,
            [feed.key],
            partitioning,
        )

    def station_sites(self) -> AppendTable:
        """Return the table of parsed locations from all station rows that a stream has processed."""
        return AppendTable(
            self.spark, f"{self.root}/validated/station_sites", SITE_SCHEMA
        )

    def dimension(self, dimension: Dimension) -> PartitionedTable:
        """Return a dimension's SCD Type 2 table. Current versions are in the null ``closed_on`` partition."""
        keys = [dimension.feed.key, "valid_from"]
        partitioning = partition_by_day("closed_on", "valid_to")
        return PartitionedTable(
            self.spark,
            f"{self.root}/curated/{dimension.name}",
            dimension.schema,
            keys,
            partitioning,
        )

    def facts(self) -> PartitionedTable:
        path = f"{self.root}/curated/fact_rentals"
        return PartitionedTable(
            self.spark, path, FACT_SCHEMA, [RENTALS.key], BY_START_DATE
        )

    def keyed_tables(self) -> list[PartitionedTable]:
        return [
            *map(self.validated, FEEDS),
            *map(self.dimension, DIMENSIONS),
            self.facts(),
        ]

    def rental_changes(self) -> AppendTable:
        """Return the change log of new, corrected and rescored rentals per refresh, with their previous start times.

        ``is_record`` is false for a row that was accepted but superseded in the same refresh by one that was not.
        """
        change_fields = {
            "is_record": "boolean",
            "_created_at": "timestamp_ntz",
            "former_starts": "array<timestamp_ntz>",
        }
        return AppendTable(
            self.spark, f"{self.root}/changes/rentals", scored_schema() | change_fields
        )

    def claimed_files(self) -> AppendTable:
        """Return the table of raw files that each incremental batch run claimed for merging."""
        return AppendTable(
            self.spark, f"{self.root}/changes/claimed_files", _RAW_FILE_SCHEMA
        )

    def taken_files(self) -> AppendTable:
        """Return the table of raw files merged by completed batch runs."""
        return AppendTable(
            self.spark, f"{self.root}/audit/taken_files.parquet", _RAW_FILE_SCHEMA
        )

    def checkpoint(self, stream_name: str) -> str:
        return f"{self.root}/checkpoints/{stream_name}"

    def raw_tables(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed).read() for feed in FEEDS}

    def lower_layers(self) -> dict[str, DataFrame]:
        """Return the raw, validated and audit tables by name. These tables are never masked."""
        tables = {feed.raw_table: self.raw(feed) for feed in FEEDS}
        tables |= {f"val_{feed.name}": self.validated(feed) for feed in FEEDS}
        tables |= {
            "rejected_lines": self.rejects(),
            "rental_payloads": self.payloads(),
            "audit_log": self.audit_log(),
        }
        return {name: table.read() for name, table in tables.items()}

    def current_versions(self) -> dict[Dimension, DataFrame]:
        return {
            dimension: self.dimension(dimension).read([NULL_PARTITION])
            for dimension in DIMENSIONS
        }

    def star(self) -> StarSchema:
        """Read the star schema. The facts include ``start_date``, so filtering on it enables partition pruning."""
        dimensions = {
            dimension.name: self.dimension(dimension).read() for dimension in DIMENSIONS
        }
        return StarSchema(**dimensions, fact_rentals=self.facts().scan())
