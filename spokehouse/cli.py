"""Command-line interface: ``python -m spokehouse <command>``."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.functions.times import utc_now
from spokehouse.jobs import batch, raw_layer, validated_layer
from spokehouse.layers.anomalies import ScoringPolicy
from spokehouse.layers.audit import SESSION_CALLER, Caller
from spokehouse.layers.governance import apply_access_policies, get_grant
from spokehouse.layers.star import publish, register_view
from spokehouse.layers.verification import count_integrity_violations, orphan_counts
from spokehouse.plans.catalog import discover_queries
from spokehouse.session import build_session
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.landing import Landing, with_file_metadata
from spokehouse.streaming.batches import REFRESH_INTERVAL
from spokehouse.streaming.ingestion import load_files_as_they_land
from spokehouse.streaming.maintenance import maintain_star_schema
from spokehouse.warehouse import Warehouse


def _policy_from_args(args: Namespace) -> ScoringPolicy:
    return ScoringPolicy(strict=args.strict)


def _cmd_run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take landed files through every layer to the KPIs."""
    return batch.run_pipeline(
        spark,
        args.landing,
        args.warehouse,
        args.at,
        Caller(*args.caller),
        _policy_from_args(args),
    )


def _cmd_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files in a landing folder."""
    return (
        with_file_metadata(Landing(spark, args.landing).files())
        .drop("uri")
        .orderBy("file_path")
    )


def _cmd_load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append new landed files to the raw tables."""
    landing = Landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    return raw_layer.load_raw_layer(landing, warehouse, args.at, Caller(*args.caller))


def _cmd_keep_json(spark: SparkSession, args: Namespace) -> None:
    """Store the whole records of new rental JSON files, for members outside the fixed schema."""
    raw_layer.store_raw_json(
        Landing(spark, args.landing), Warehouse(spark, args.warehouse), args.at
    )


def _cmd_validate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert the validated tables from raw tables."""
    return validated_layer.build_validated_layer(
        spark, args.inputs, args.warehouse, args.at, _policy_from_args(args)
    )


def _cmd_curate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the validated tables, the dimensions and the facts from raw tables."""
    return batch.build_star_schema(
        spark, args.inputs, args.warehouse, args.at, _policy_from_args(args)
    )


def _cmd_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge only the raw rows that no earlier batch run has taken."""
    return batch.refresh_star_schema(
        spark,
        args.inputs,
        args.warehouse,
        args.at,
        Caller(*args.caller),
        _policy_from_args(args),
    )


def _cmd_reconcile(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the stored facts that a full run would change, add or no longer expect."""
    return batch.reconcile_facts(
        spark, args.inputs, args.warehouse, _policy_from_args(args)
    )


def _cmd_watch(spark: SparkSession, args: Namespace) -> None:
    """Keep loading files into the raw tables as they land."""
    landing = Landing(spark, args.landing)
    warehouse = Warehouse(spark, args.warehouse)
    trigger_interval = None if args.drain else args.every
    load_files_as_they_land(
        landing, warehouse, trigger_interval, Caller(*args.caller)
    ).awaitTermination()


def _cmd_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep the validated and curated tables up to date as raw rows arrive."""
    trigger_interval = None if args.drain else args.every
    maintain_star_schema(
        Warehouse(spark, args.warehouse), trigger_interval, _policy_from_args(args)
    ).awaitTermination()


def _cmd_sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL over all tables and views, or over the curated ones as one login sees them."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.view_as:
        login, input_dir = args.view_as
        publish(
            apply_access_policies(
                warehouse.star(),
                get_grant(Inputs(spark, input_dir).role_mapping(), login),
            ),
            args.at,
        )
    else:
        publish(warehouse.star(), args.at)
        for name, table in warehouse.lower_layers().items():
            register_view(name, table)
    return spark.sql(args.statement)


def _cmd_check(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count orphaned facts and breaches of the curated tables' integrity."""
    star = Warehouse(spark, args.warehouse).star()
    return orphan_counts(star).unionByName(count_integrity_violations(star))


def _cmd_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query over a folder of input tables."""
    return discover_queries()[args.name](spark, args.inputs)


def _build_parser() -> ArgumentParser:
    argument_specs = {
        "landing": {"help": "folder of landed files"},
        "inputs": {"help": "folder of input tables, such as <warehouse>/raw"},
        "warehouse": {"help": "folder of the stored tables"},
        "statement": {"help": "SQL text"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--at": {
            "type": datetime.fromisoformat,
            "default": utc_now(),
            "help": "run time (default: now, in UTC)",
        },
        "--caller": {
            "nargs": 2,
            "metavar": ("LOGIN", "ROLE"),
            "default": SESSION_CALLER,
            "help": "for the audit log",
        },
        "--strict": {
            "action": "store_true",
            "help": "admit only rentals with sound times, distance and price",
        },
        "--view-as": {
            "nargs": 2,
            "metavar": ("LOGIN", "INPUTS"),
            "help": "apply a login's masks and row filters",
        },
        "--every": {
            "default": REFRESH_INTERVAL,
            "help": "refresh interval (default: %(default)s)",
        },
        "--drain": {
            "action": "store_true",
            "help": "process what has arrived, then stop",
        },
        "--output": {
            "help": "write the whole result to this new Parquet folder instead of showing its start"
        },
    }
    commands = {
        "run": (
            _cmd_run,
            "landing",
            "warehouse",
            "--at",
            "--caller",
            "--strict",
            "--output",
        ),
        "files": (_cmd_files, "landing", "--output"),
        "load": (_cmd_load, "landing", "warehouse", "--at", "--caller", "--output"),
        "keep-json": (_cmd_keep_json, "landing", "warehouse", "--at"),
        "validate": (
            _cmd_validate,
            "inputs",
            "warehouse",
            "--at",
            "--strict",
            "--output",
        ),
        "curate": (_cmd_curate, "inputs", "warehouse", "--at", "--strict", "--output"),
        "refresh": (
            _cmd_refresh,
            "inputs",
            "warehouse",
            "--at",
            "--caller",
            "--strict",
            "--output",
        ),
        "watch": (_cmd_watch, "landing", "warehouse", "--caller", "--every", "--drain"),
        "stream": (_cmd_stream, "warehouse", "--every", "--drain", "--strict"),
        "sql": (_cmd_sql, "warehouse", "statement", "--at", "--view-as", "--output"),
        "check": (_cmd_check, "warehouse", "--output"),
        "reconcile": (_cmd_reconcile, "inputs", "warehouse", "--strict", "--output"),
        "query": (_cmd_query, "name", "inputs", "--output"),
    }
    parser = ArgumentParser(
        prog="spokehouse", description="A bike-share data warehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *argument_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(handler), description=inspect.getdoc(handler)
        )
        subparser.set_defaults(action=handler)
        for argument in argument_names:
            subparser.add_argument(argument, **argument_specs[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    result = args.action(build_session(), args)
    if result is None:
        return
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(50, truncate=False)
