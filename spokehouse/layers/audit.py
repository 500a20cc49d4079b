"""Build entries for the append-only audit log."""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokehouse.feeds import Schema
from spokehouse.functions.masks import MANAGER
from spokehouse.operators.sequences import max_row_number

AUDIT_SCHEMA: Schema = {
    "log_id": "bigint",
    "operation": "string",
    "target_table": "string",
    "rows_affected": "bigint",
    "status": "string",
    "error_message": "string",
    "executed_by": "string",
    "executed_role": "string",
    "executed_at": "timestamp_ntz",
}


class Caller(NamedTuple):
    """The identity a job runs as. If ``login`` is not set, the Spark session user is used."""

    login: str | None = None
    role: str | None = None


SESSION_CALLER = Caller()
LOADER_CALLER = Caller("loader", MANAGER)


def cumulative_row_counts(loads: DataFrame) -> DataFrame:
    """Return each table's row count after each load, given ``table_name``, ``_loaded_at`` and ``count`` columns."""
    cumulative_window = Window.partitionBy("table_name").orderBy("_loaded_at")
    return loads.select(
        "table_name",
        "_loaded_at",
        F.sum("count").over(cumulative_window).alias("row_count"),
    )


def build_audit_entries(
    audit_log: DataFrame, row_counts: DataFrame, caller: Caller
) -> DataFrame:
    """Build the entries to append for loads given as ``table_name``, ``_loaded_at`` and the resulting ``row_count``.

    Loads already in ``audit_log`` are skipped, which makes logging idempotent. There is one entry per
    load and table, regardless of how many rows were loaded.
    """
    join_keys = ["executed_at", "target_table", "rows_affected"]
    loads = row_counts.select("_loaded_at", "table_name", "row_count").toDF(*join_keys)
    new_loads = loads.join(
        audit_log.filter("operation = 'LOAD'"), join_keys, "left_anti"
    )
    return new_loads.withColumns(
        {
            "log_id": max_row_number(audit_log, "log_id")
            + F.row_number().over(Window.orderBy(*join_keys)),
            "operation": F.lit("LOAD"),
            "status": F.lit("SUCCESS"),
            "error_message": F.lit(None).cast("string"),
            "executed_by": F.lit(caller.login) if caller.login else F.current_user(),
            "executed_role": F.lit(caller.role).cast("string"),
        }
    )
