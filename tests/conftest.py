import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from spokehouse.session import build_session
from spokehouse.sources.folders import Location
from spokehouse.warehouse import Warehouse
from tests.awkward import write_edge_case_inputs
from tests.support import get_physical_plan


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving time exposes any conversion of timezone-naive timestamps.
        "spark.sql.session.timeZone": "America/Santiago",
        # Likewise, expose any reliance on the JVM's default encoding, which is ASCII on many clusters.
        "spark.driver.extraJavaOptions": "-Dfile.encoding=US-ASCII",
        "spark.driver.memory": "6g",
        # The tests write thousands of tiny tables, and listing tiny directories is faster on the driver than in a job.
        "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def set_conf(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    set_conf(dict(original_settings))


@pytest.fixture
def many_tasks(configure):
    """Disable AQE partition coalescing so that even tiny shuffles run as multiple tasks."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def mixed_inputs(data, tmp_path_factory) -> str:
    """Realistic input tables with edge-case rows appended."""
    return write_edge_case_inputs(data / "sf0.01", tmp_path_factory.mktemp("mixed"))


@pytest.fixture(scope="session")
def awkward_inputs(data, tmp_path_factory) -> str:
    """Inputs whose raw tables contain only edge-case rows, generated with a different seed than ``mixed_inputs``."""
    return write_edge_case_inputs(
        data / "sf0.001",
        tmp_path_factory.mktemp("awkward"),
        seed=1,
        keep_source_rows=False,
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that makes the next write to each given table fail just before it commits."""
    tables_to_fail = set()
    original_move_to = Location.move_to

    def move_or_fail(source: Location, target: Location) -> None:
        table = target.uri.split("/")[-2]
        if table in tables_to_fail:
            tables_to_fail.remove(table)
            raise OSError(f"stopped before {table}")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    return lambda *tables: tables_to_fail.update(tables)


@pytest.fixture
def written_plans(monkeypatch, configure) -> list[str]:
    """Capture the physical plan of every DataFrame written as Parquet."""
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
