"""Tracking of processed raw files. Load timestamps cannot serve as a watermark, as a load may become visible late."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokehouse.feeds import FEEDS
from spokehouse.operators.joins import union_all
from spokehouse.sources.folders import list_files
from spokehouse.sources.inputs import Inputs
from spokehouse.warehouse import Warehouse


def get_pending_files(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """List raw files that no completed run has processed, using metadata only. Rewritten files become pending again."""
    listings = (
        list_files(inputs.spark, inputs.path(f.raw_table)).withColumn(
            "feed", F.lit(f.name)
        )
        for f in FEEDS
    )
    return union_all(listings).join(
        warehouse.taken_files().read(),
        ["uri", "stored_bytes", "modified_at"],
        "left_anti",
    )


def get_next_run_label(warehouse: Warehouse) -> str:
    """Return the next run's label, which stays the same until that run completes."""
    return f"run-{len(warehouse.taken_files().folder.names()) + 1:08d}"
