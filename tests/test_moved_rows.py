"""Tests for shuffle row counts when tables are too large to broadcast. All test data is synthetic."""

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from spokehouse.feeds import RENTALS
from spokehouse.jobs.validated_layer import validate_feed
from spokehouse.layers.anomalies import (
    ScoringPolicy,
    flag_device_reuse,
    flag_outside_geofence,
    geofence,
)
from spokehouse.merging.arrivals import load_feed_batches, select_batch_metadata
from spokehouse.merging.rentals import _get_incoming_records
from spokehouse.operators.assembly import Assembly
from spokehouse.operators.joins import union_all
from spokehouse.operators.sifting import MAX_BLOOM_WORDS, split_by_bloom_filter
from spokehouse.plans.context import load_snapshot
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.tables import PartitionedTable, partition_by_day
from tests.support import NOW, assert_same_rows, day, make_df, make_raw_df, write_inputs


@pytest.fixture(autouse=True)
def every_table_is_large(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})


def count_shuffled_rows(df: DataFrame, column: str) -> int:
    """Execute ``df`` and count the records written by shuffles whose schema includes ``column``."""

    def count_in_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return count_in_subtree(node.executedPlan())
        if name.endswith("QueryStage"):
            return count_in_subtree(node.plan())
        shuffles_column = name == "Exchange" and column in list(
            node.schema().fieldNames()
        )
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_column
            else 0
        )
        return records_written + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@pytest.fixture
def watch(monkeypatch):
    """Return a function that starts recording :func:`count_shuffled_rows` for Parquet writes with a price column."""

    def start_recording(column: str) -> list[int]:
        shuffle_counts = []
        original_write = DataFrameWriter.parquet

        def count_and_write(writer: DataFrameWriter, path: str) -> None:
            if "price" in writer._df.columns:
                shuffle_counts.append(count_shuffled_rows(writer._df, column))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
        return shuffle_counts

    return start_recording


@pytest.fixture
def sales(spark, tmp_path) -> PartitionedTable:
    """Create a day-partitioned table of 400 rows priced at 10, half of them with a null sale date."""
    schema = {"id": "bigint", "sold": "string", "price": "int", "origin": "string"}
    table = PartitionedTable(
        spark, str(tmp_path), schema, ["id"], partition_by_day("day", "sold")
    )
    column_exprs = [
        "IF(id % 2 = 0, '2025-01-01', NULL) AS sold",
        "10 AS price",
        "'old' AS origin",
    ]
    table.upsert(spark.range(400).selectExpr("id", *column_exprs))
    return table


@pytest.mark.parametrize(
    ("most_words", "most_candidates"), [(MAX_BLOOM_WORDS, 600), (1, 5000)]
)
def test_bloom_filter_split_preserves_all_rows_even_when_saturated(
    spark, most_words, most_candidates
):
    df = spark.range(5000).selectExpr("nullif(id, 0) AS k", "id")
    splits = split_by_bloom_filter(df, df.filter("id % 10 = 0").select("k"), most_words)
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()] for split_df in splits
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(5000))
    assert (
        set(range(0, 5000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_candidates
    )


def test_partition_rewrite_avoids_shuffling_unchanged_rows(spark, sales, watch):
    changes_df = make_df(
        spark,
        "id bigint, sold string, price int, origin string",
        [(n, None, 20, "") for n in (0, 1, 400)],
    )
    shuffle_counts = watch("price")
    sales.put(changes_df, sales.partitions_of(sales.read()))
    assert_same_rows(
        sales.read().select("id", "price"),
        [(n, 20 if n in (0, 1, 400) else 10) for n in range(401)],
    )
    assert 0 < sum(shuffle_counts) < 20


def make_rental(rental_id: str | None, price: int = 10, load: int = 1) -> dict:
    times = {"start_time": "2025-01-09 12:00", "end_time": "2025-01-09 13:00"}
    return {
        "rental_id": rental_id,
        "price": str(price),
        "distance_km": "1",
        "load": load,
        **times,
    }


def test_incremental_load_avoids_shuffling_new_unique_rentals(spark, warehouse):
    table = warehouse.validated(RENTALS)

    def ingest_batch(*rentals):
        raw_df = warehouse.raw(RENTALS).append(make_raw_df(spark, RENTALS, rentals))
        return _get_incoming_records(
            load_feed_batches(select_batch_metadata(raw_df, RENTALS), spark, "batch")[
                RENTALS
            ],
            table,
            strict=False,
        )

    table.overwrite(
        union_all(
            [
                table.read(),
                ingest_batch(
                    make_rental("corrected", load=2), make_rental("outdated", load=2)
                ),
            ]
        )
    )
    resent_rentals = [
        make_rental(" corrected", 20, 3),
        make_rental("outdated", 5, 1),
        make_rental("twice", 30, 3),
        make_rental("twice ", 40, 4),
    ]
    incoming_df = ingest_batch(
        *resent_rentals,
        make_rental(" "),
        make_rental(None),
        *(make_rental(f"R{n}", load=3) for n in range(200)),
    )

    expected = [
        ("corrected", 20, True, day(3), day(2), day(3)),
        ("twice", 40, True, day(3), day(3), day(4)),
    ]
    expected += [(f"R{n}", 10, True, day(3), day(3), day(3)) for n in range(200)]
    timestamp_columns = ["_created_at", "_loaded_at", "_admitted.recency.loaded_at"]
    assert_same_rows(
        incoming_df.select("rental_id", "price", "is_record", *timestamp_columns),
        expected,
    )
    assert 0 < count_shuffled_rows(incoming_df, "price") < 20


@pytest.fixture
def few_resent(tmp_path) -> str:
    """Write 200 rentals whose latest records are priced at 10, including one correction and one exact duplicate."""
    duplicate = make_rental("R1", load=2) | {"_row_number": 1}
    rentals = [
        *(make_rental(f"R{n}", load=2) for n in range(200)),
        make_rental(" R0 ", 99),
        duplicate,
        duplicate,
        make_rental(""),
        make_rental(None),
    ]
    return write_inputs(tmp_path / "inputs", rentals=rentals)


def test_full_run_deduplication_shuffles_only_resent_rentals(
    spark, few_resent, warehouse, watch
):
    shuffle_counts = watch("price")
    table = validate_feed(
        Inputs(spark, few_resent).raw_tables(),
        RENTALS,
        warehouse,
        NOW,
        ScoringPolicy(strict=True),
    )
    assert_same_rows(
        table.read().select("rental_id", "price"), [(f"R{n}", 10) for n in range(200)]
    )
    # Partitioning by day shuffles two rows per rental: the record and its unknown bike and station lookup result.
    assert 0 < sum(shuffle_counts) - 2 * 200 < 20


def test_upsert_shuffles_stored_values_only_for_rows_that_need_them(sales, watch):
    changes = {
        "origin": F.expr("IF(id = 1, 'new', origin)"),
        "price": F.expr("IF(id = 2, NULL, 20)"),
    }
    source = Assembly(sales.scan().withColumns(changes), sales.layout)
    shuffle_counts = watch("price")
    sales.upsert_assembled(
        source, keep=["origin"], fill=["price"], complete=F.col("price") > 0
    )
    expected = [(n, 10 if n == 2 else 20, "old") for n in range(400)]
    assert_same_rows(sales.read().select("id", "price", "origin"), expected)
    assert sum(shuffle_counts) == 400 + 2


def test_geofence_join_does_not_shuffle_raw_gps_strings(spark):
    fence = geofence(make_df(spark, "y bigint, x bigint", [(0, 0)]))
    expected_by_gps = {
        "-0.004999,0.004999": False,
        "-0.005,0": True,
        "junk": True,
        " ": False,
        None: False,
    }
    rentals_df = make_df(spark, "id int, start_gps string", enumerate(expected_by_gps))
    flags_df = flag_outside_geofence(rentals_df, fence).select(
        "id", "flag_outside_geofence"
    )
    assert_same_rows(flags_df, enumerate(expected_by_gps.values()))
    assert (
        count_shuffled_rows(flags_df, "id"),
        count_shuffled_rows(flags_df, "start_gps"),
    ) == (len(expected_by_gps), 0)


def test_view_deduplication_shuffles_only_resent_rentals(spark, few_resent, watch):
    shuffle_counts = watch("price")
    facts_df = load_snapshot(spark, few_resent).facts
    assert_same_rows(
        facts_df.select("rental_id", "price"), [(f"R{n}", 10) for n in range(200)]
    )
    assert 0 < sum(shuffle_counts) < 20


def test_device_reuse_join_does_not_shuffle_user_ids(spark):
    rows = [(n, user_id, "phone", NOW) for n, user_id in enumerate(["A", "B", None])]
    rentals_df = make_df(
        spark,
        "id int, user_id string, device_info string, start_time timestamp_ntz",
        rows,
    )
    flags_df = flag_device_reuse(rentals_df).select("id", "flag_device_reuse")
    assert_same_rows(flags_df, [(0, True), (1, True), (2, False)])
    assert (
        count_shuffled_rows(flags_df, "id"),
        count_shuffled_rows(flags_df, "user_id"),
    ) == (len(rows), 0)
