"""Helpers for building small test inputs and comparing results."""

import gzip
import re
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spokehouse.feeds import FEEDS, Feed, to_ddl
from spokehouse.plans.definitions import build_sql_definition

NOW = datetime(2025, 3, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(day_of_month: int) -> datetime:
    """Return the load timestamp for the given day of February 2025."""
    return datetime(2025, 2, day_of_month, 23, 30)


def make_df(spark: SparkSession, ddl: str, rows: Iterable[Sequence]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def evaluate_expression(
    spark: SparkSession, expression: Column, texts: Iterable[str | None]
) -> dict:
    """Evaluate an expression over a ``text`` column and map each input to its result."""
    return dict(
        make_df(spark, "text string", zip(texts)).select("text", expression).collect()
    )


def raw_table(feed: Feed, rows: Iterable[Mapping]) -> pa.Table:
    """Build a raw Arrow table from partial rows. A row's ``load`` key sets its load day (default 1)."""
    rows_with_metadata = [
        {
            "_loaded_at": day(row.get("load", 1)),
            "_source_file": f"{feed.name}/master/a.csv",
            "_row_number": n,
            **row,
        }
        for n, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(
        rows_with_metadata,
        pa.schema({c: _ARROW_TYPES[t] for c, t in feed.raw_schema.items()}),
    )


def make_raw_df(spark: SparkSession, feed: Feed, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(raw_table(feed, rows), to_ddl(feed.raw_schema))


def write_inputs(input_dir: Path, **rows_by_feed: Iterable[Mapping]) -> str:
    """Write the four raw tables as Parquet from rows keyed by feed name."""
    input_dir.mkdir(exist_ok=True)
    for feed in FEEDS:
        pq.write_table(
            raw_table(feed, rows_by_feed.get(feed.name, ())),
            input_dir / f"{feed.raw_table}.parquet",
        )
    return str(input_dir)


def land(landing_dir: Path, files: Mapping[str, str | bytes]) -> str:
    for name, content in files.items():
        data = content.encode() if isinstance(content, str) else content
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            gzip.compress(data) if name.endswith(".gz") else data
        )
    return str(landing_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, with floats rounded to ten significant digits."""
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(float(f"{v:.10g}") if isinstance(v, float) else v for v in row)
        for row in collected
    )


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: DataFrame | Iterable[Sequence]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    extra, missing = (
        sorted(rows, key=str)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:2]}\n{len(missing)} missing: {missing[:2]}"


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(input_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection


def run_sql_definition(input_dir: str, name: str) -> duckdb.DuckDBPyRelation:
    """Run the named SQL definition in DuckDB against the tables in ``input_dir``."""
    return connect_duckdb(input_dir).sql(build_sql_definition(name))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After ``collect``, this is the final adaptive (AQE) plan."""
    return re.split(
        r"\n\+- == Initial Plan ==", df._jdf.queryExecution().executedPlan().toString()
    )[0]
