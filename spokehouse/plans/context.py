"""Default dates and I/O helpers shared by the named queries."""

from datetime import datetime

from pyspark.sql import SparkSession

from spokehouse.layers.snapshot import Snapshot
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.scratch import new_scratch_path
from spokehouse.warehouse import Warehouse

# Start of the reporting season, time of the mid-month run, and default as-of time for reports.
SEASON_START = datetime(2024, 12, 1)
MID_MONTH = datetime(2025, 2, 15)
AS_OF = datetime(2025, 3, 1)


def load_snapshot(
    spark: SparkSession, folder: str, as_of: datetime = AS_OF
) -> Snapshot:
    return Snapshot(Inputs(spark, folder), as_of)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, new_scratch_path(spark))
