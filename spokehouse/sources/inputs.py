"""Reader for the input folder: the four raw tables and the smaller auxiliary tables stored with them."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.feeds import FEEDS, Feed, Schema
from spokehouse.functions.times import timestamp_literal
from spokehouse.sources.tables import read_parquet

LANDED_LINES_SCHEMA: Schema = {
    "file_path": "string",
    "line_number": "bigint",
    "line_text": "string",
    "landed_at": "timestamp_ntz",
}
STATION_STOCK_SCHEMA: Schema = {
    "station_id": "string",
    "counted_at": "timestamp_ntz",
    "bikes_docked": "int",
}
ROLE_MAPPING_SCHEMA: Schema = {
    "login": "string",
    "role_type": "string",
    "mapped_region": "string",
    "mapped_zone": "string",
}


@dataclass(frozen=True)
class Inputs:
    """Input tables stored as ``<folder>/<name>.parquet``, each a file or a folder.

    The raw tables can be filtered by load time, from ``loaded_from`` (inclusive) to ``loaded_before`` (exclusive).
    """

    spark: SparkSession
    folder: str
    loaded_from: datetime | None = None
    loaded_before: datetime | None = None

    def raw(self, feed: Feed) -> DataFrame:
        df = self._read(feed.raw_table, feed.raw_schema)
        if self.loaded_from:
            df = df.filter(F.col("_loaded_at") >= timestamp_literal(self.loaded_from))
        if self.loaded_before:
            df = df.filter(F.col("_loaded_at") < timestamp_literal(self.loaded_before))
        return df

    def raw_tables(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in FEEDS}

    def landed_lines(self) -> DataFrame:
        """Read the landing folder archive, which has one row per line of each file."""
        return self._read("landed_lines", LANDED_LINES_SCHEMA)

    def station_stock(self) -> DataFrame:
        """Read the docked bike counts recorded by field staff."""
        return self._read("station_stock", STATION_STOCK_SCHEMA)

    def role_mapping(self) -> DataFrame:
        """Read the role mapping: one row per staff login, with its role and assigned region and zone."""
        return self._read("user_role_mapping", ROLE_MAPPING_SCHEMA)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _read(self, name: str, schema: Schema) -> DataFrame:
        return read_parquet(self.spark, schema, self.path(name))
