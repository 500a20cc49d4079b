"""Tests for table storage and scratch space."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from spokehouse.sources.folders import Location
from spokehouse.sources.scratch import materialize, scratch_scope, get_scratch_root
from spokehouse.sources.tables import (
    NULL_PARTITION,
    AppendTable,
    PartitionedTable,
    partition_by_day,
)
from tests.support import assert_same_rows, make_df

SCHEMA = {"k": "bigint", "v": "string"}


def rows(spark, *pairs):
    return make_df(spark, "k bigint, v string", pairs).coalesce(1)


def make_date_partitioned_table(spark, table_dir, *pairs) -> PartitionedTable:
    table = PartitionedTable(
        spark, str(table_dir), SCHEMA, ["k"], partition_by_day("day", "v")
    )
    table.upsert(rows(spark, *pairs))
    return table


def test_labelled_append_is_idempotent_and_returns_original_rows(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "odd [name]*"), SCHEMA)
    assert table.read().collect() == []
    table.append(rows(spark, (1, "a")), "first")
    table.append(rows(spark, (1, "a")))
    assert_same_rows(table.append(rows(spark, (2, "b")), "first"), [(1, "a")])
    assert_same_rows(table.read(), [(1, "a"), (1, "a")])


def test_failed_write_leaves_no_partial_output(spark, tmp_path):
    table = PartitionedTable(
        spark, str(tmp_path), SCHEMA, ["k"], partition_by_day("day", "v")
    )
    failing_df = spark.range(8, numPartitions=8).selectExpr(
        "id AS k", "IF(id = 7, raise_error('lost'), '2025') AS v"
    )
    with pytest.raises(Exception, match="lost"):
        table.overwrite(failing_df)
    assert list(tmp_path.iterdir()) == []


def test_put_rewrites_only_affected_partitions_as_plain_parquet(spark, tmp_path):
    table = make_date_partitioned_table(
        spark,
        tmp_path,
        (1, "2025-01-01"),
        (2, "2025-01-02"),
        (3, "0001-01-01"),
        (4, None),
    )
    untouched_files = list(tmp_path.glob("day=2025-01-02/*"))
    changes_df = rows(spark, (1, "2025-01-01 10:00"), (3, None), (5, "9999-12-31"))
    table.put(changes_df, table.partitions_of(changes_df) | {"0001-01-01"})

    expected = [
        (1, date(2025, 1, 1)),
        (2, date(2025, 1, 2)),
        (3, None),
        (4, None),
        (5, date.max),
    ]
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("k", "day"), expected)
    assert_same_rows(table.read(["2025-01-01"]), [(1, "2025-01-01 10:00")])
    assert list(tmp_path.glob("day=2025-01-02/*")) == untouched_files
    assert list(tmp_path.glob("_replaced/*/day=0001-01-01/*.parquet"))


def test_read_lists_only_requested_partitions(spark, tmp_path):
    table_dir = tmp_path / "odd [name]*"
    table = make_date_partitioned_table(
        spark, table_dir, (1, "2025-01-01"), (2, "2025-01-02"), (3, None)
    )
    # Add a conflicting partition directory so that any listing of the whole table fails.
    rows(spark, (4, "stray")).write.parquet(str(table_dir / "other=1"))

    result_df = table.scan(["2025-01-01", "2030-01-01", NULL_PARTITION])
    assert_same_rows(result_df.select("k", "day"), [(1, date(2025, 1, 1)), (3, None)])
    assert table.read(["2030-01-01"]).isEmpty() and table.read([]).isEmpty()


@pytest.mark.parametrize("renames", range(1, 7))
def test_next_writer_completes_partition_swap_interrupted_at_any_rename(
    spark, tmp_path, monkeypatch, renames
):
    table = make_date_partitioned_table(
        spark, tmp_path, (1, "2025-01-01"), (2, "2025-01-02")
    )
    original_move_to = Location.move_to
    remaining_renames = iter(range(renames))

    def move_or_fail(source, target):
        if next(remaining_renames, None) is None:
            raise OSError("stopped")
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)
    with pytest.raises(OSError, match="stopped"):
        table.upsert(rows(spark, (1, "2025-01-03")))
    monkeypatch.undo()
    assert_same_rows(table.resume().read(), [(1, "2025-01-03"), (2, "2025-01-02")])


def test_scratch_tables_use_shared_directory_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        scratch_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scratch_file.exists()
    assert not scratch_file.exists()
    scratch_root = Path(urlparse(get_scratch_root(spark).uri).path)
    assert scratch_root.exists() and scratch_root in scratch_file.parents


def test_scratch_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
