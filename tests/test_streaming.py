"""Streaming job tests for micro-batch boundaries, failure recovery and duplicate delivery, using synthetic data."""

import re
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from spokehouse.feeds import BIKES, FEEDS, RENTALS
from spokehouse.jobs import batch
from spokehouse.jobs.raw_layer import append_raw_rows
from spokehouse.layers.dimensions import DIMENSIONS, AUDIT_TIMESTAMP_SCHEMA
from spokehouse.layers.validation import RECENCY_SCHEMA
from spokehouse.layers.verification import count_integrity_violations
from spokehouse.plans.streams import queries
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.landing import Landing
from spokehouse.streaming.ingestion import load_files_as_they_land
from spokehouse.streaming.maintenance import maintain_star_schema
from spokehouse.streaming.replay import iter_load_actions
from spokehouse.streaming.revenue import channel_revenue, maintain_channel_revenue
from tests.support import (
    assert_same_rows,
    to_multiset,
    day,
    run_sql_definition,
    land,
    make_raw_df,
)


def drain(job, *args):
    job(*args, every=None).awaitTermination()


def drain_after_interruption(job, *args):
    with pytest.raises(StreamingQueryException, match="stopped before"):
        drain(job, *args)
    drain(job, *args)


def test_facts_are_independent_of_micro_batch_boundaries(spark, awkward_inputs):
    cutoffs = [datetime(2025, 2, 3), datetime(2025, 2, 16), datetime(2025, 2, 20)]
    expected = run_sql_definition(awkward_inputs, "stream_facts").fetchall()
    assert_same_rows(queries.stream_facts(spark, awkward_inputs, cutoffs), expected)


def test_star_schema_recovers_from_mid_batch_failure_and_ignores_redelivery(
    spark, awkward_inputs, warehouse, fail_once
):
    inputs = Inputs(spark, awkward_inputs)
    load_first_batch, load_second_batch = iter_load_actions(
        inputs, warehouse, FEEDS, [datetime(2025, 2, 20)]
    )
    load_first_batch()
    drain(maintain_star_schema, warehouse)
    load_second_batch()
    fail_once("fact_rentals")
    drain_after_interruption(maintain_star_schema, warehouse)

    expected_rentals = run_sql_definition(awkward_inputs, "stream_validate_rentals")
    assert_same_rows(
        warehouse.validated(RENTALS).read().select(expected_rentals.columns),
        expected_rentals.fetchall(),
    )
    for dimension in DIMENSIONS:
        expected_versions = (
            run_sql_definition(awkward_inputs, dimension.name)
            .select(f"* EXCLUDE ({dimension.surrogate_key})")
            .fetchall()
        )
        dimension_df = warehouse.dimension(dimension).read()
        assert_same_rows(
            dimension_df.drop(
                dimension.surrogate_key, *AUDIT_TIMESTAMP_SCHEMA, *RECENCY_SCHEMA
            ),
            expected_versions,
        )
    expected_scores = expected_rentals.filter("is_valid_record").select(
        "rental_id, flag_device_reuse, anomaly_score"
    )
    assert to_multiset(expected_scores.fetchall()) <= to_multiset(
        warehouse.facts().read().select(expected_scores.columns)
    )
    assert (
        count_integrity_violations(warehouse.star()).filter("violations > 0").collect()
        == []
    )

    snapshots = [to_multiset(table.read()) for table in warehouse.keyed_tables()]
    append_raw_rows(inputs.raw_tables(), warehouse)
    drain(maintain_star_schema, warehouse)
    assert [
        to_multiset(table.read()) for table in warehouse.keyed_tables()
    ] == snapshots


def test_stream_continues_from_batch_run_and_updates_only_affected_rows(
    spark, warehouse, written_plans
):
    def append_rentals(load_day, *rentals):
        fields = ("rental_id", "user_id", "device_info", "start_time")
        rows = [
            {"load": load_day, "bike_id": "B", **dict(zip(fields, rental))}
            for rental in rentals
        ]
        warehouse.raw(RENTALS).append(make_raw_df(spark, RENTALS, rows))

    def get_facts_updated_on(load_day):
        updated_facts = [
            fact
            for fact in warehouse.facts().read().collect()
            if fact._updated_at == day(load_day)
        ]
        return {
            fact.rental_id: (fact.anomaly_score, fact.sk_bike_start)
            for fact in updated_facts
        }

    warehouse.raw(BIKES).append(
        make_raw_df(spark, BIKES, [{"bike_id": "B", "status": "active"}])
    )
    # These two rentals straddle the boundary of the history window that is re-read for incoming rows.
    boundary_rentals = [
        ("edge", "C", "phone", "2025-01-12 20:00"),
        ("beyond", "D", "phone", "2025-01-13 10:00"),
    ]
    append_rentals(
        1,
        ("old", "A", "phone", "2025-01-09 12:00"),
        ("elsewhere", "A", "tablet", "2025-01-10 10:00"),
        *boundary_rentals,
    )
    batch.refresh_tables(warehouse.raw_tables(), warehouse, day(2))

    warehouse.raw(BIKES).append(
        make_raw_df(spark, BIKES, [{"bike_id": "B", "status": "repair", "load": 3}])
    )
    append_rentals(3, ("late", "B", "phone", "2025-01-10 10:00"))
    drain(maintain_star_schema, warehouse)
    assert get_facts_updated_on(3) == {"late": (1, 2), "old": (1, 2)}

    append_rentals(4, ("late", "B", "another phone", "2025-01-10 10:00"))
    written_plans.clear()
    drain(maintain_star_schema, warehouse)
    assert get_facts_updated_on(4) == {"late": (0, 2), "old": (0, 2)}

    def find_scans(table_name):
        return re.findall(rf"FileScan.*/{table_name}.*", "\n".join(written_plans))

    partition_filter = r"PartitionFilters: \[[^]]*2025-01-10"
    id_filter = r"GreaterThanOrEqual\(rental_id,late\)"
    assert find_scans("fact_rentals") and all(
        re.search(partition_filter, scan) for scan in find_scans("fact_rentals")
    )
    assert all(
        re.search(f"{partition_filter}|{id_filter}", scan)
        for scan in find_scans("val_rentals")
    )
    assert not find_scans("raw_stations")


def test_corrections_apply_when_timestamped_before_batch_run_or_split_across_appends(
    spark, warehouse
):
    def append_bike_and_rental(load_day, source_file, status, start_time, price):
        lineage = {"load": load_day, "_source_file": source_file, "bike_id": "B"}
        warehouse.raw(BIKES).append(
            make_raw_df(spark, BIKES, [{**lineage, "status": status}])
        )
        rental = {**lineage, "rental_id": "R", "start_time": start_time, "price": price}
        warehouse.raw(RENTALS).append(make_raw_df(spark, RENTALS, [rental]))

    run_time = day(2) + timedelta(minutes=1)
    microsecond = timedelta(microseconds=1)
    append_bike_and_rental(1, "a.csv", "active", "2025-01-10", "10")
    batch.refresh_tables(warehouse.raw_tables(), warehouse, run_time)
    for version, correction in [
        (2, ("a.csv", "repair", "2025-01-20", "99")),
        (3, ("b.csv", "lost", None, "77")),
    ]:
        append_bike_and_rental(2, *correction)
        drain(maintain_star_schema, warehouse)
        assert_same_rows(
            warehouse.validated(RENTALS).read().select("price"),
            [(int(correction[-1]),)],
        )
        assert_same_rows(
            warehouse.facts().read().select("price", "sk_bike_start"),
            [(int(correction[-1]), version)],
        )

    assert_same_rows(
        warehouse.validated(BIKES).read().select("status", "_loaded_at"),
        [("LOST", day(1))],
    )
    expected_history = [
        ("ACTIVE", run_time),
        ("REPAIR", run_time + microsecond),
        ("LOST", run_time + 2 * microsecond),
    ]
    assert_same_rows(
        warehouse.star().dim_bikes.select("status", "valid_from"), expected_history
    )


def test_idle_stream_writes_nothing(warehouse):
    query = maintain_star_schema(warehouse, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert not any(table.exists() for table in warehouse.keyed_tables())


def test_revenue_counts_each_rental_once_despite_failures_and_redelivery(
    spark, awkward_inputs, warehouse, fail_once
):
    inputs = Inputs(spark, awkward_inputs)
    for load_batch in iter_load_actions(
        inputs, warehouse, [RENTALS], [datetime(2025, 2, 6), datetime(2025, 2, 25)]
    ):
        load_batch()
        fail_once("channel_revenue")
        drain_after_interruption(maintain_channel_revenue, warehouse)
    warehouse.raw(RENTALS).append(inputs.raw(RENTALS))
    drain(maintain_channel_revenue, warehouse)
    assert_same_rows(
        channel_revenue(warehouse).read(),
        run_sql_definition(awkward_inputs, "stream_channel_revenue").fetchall(),
    )


def test_landing_files_are_ingested_exactly_once_after_restart(
    spark, tmp_path, warehouse, fail_once
):
    files = {
        "bikes/master/10:00.csv": "header\nB1",
        "rentals/master/a.json.gz": '{cut\n{"rental_id": "R1"}',
    }
    landing = Landing(spark, land(tmp_path / "landing", files))
    fail_once("raw_rentals.parquet")
    drain_after_interruption(load_files_as_they_land, landing, warehouse)
    drain(load_files_as_they_land, landing, warehouse)

    assert_same_rows(
        warehouse.raw(BIKES).read().select("bike_id", "_row_number"), [("B1", 1)]
    )
    assert_same_rows(
        warehouse.raw(RENTALS).read().select("rental_id", "_row_number"), [("R1", 2)]
    )
    assert warehouse.rejects().read().count() == 1
    assert_same_rows(landing.files().select("file_path"), zip(files))


def test_landing_stream_logs_files_spark_cannot_list(
    spark, tmp_path, warehouse, caplog
):
    landing = Landing(
        spark, land(tmp_path / "landing", {"bikes/master/_late.csv": "bike_id\nB1\n"})
    )
    load_files_as_they_land(landing, warehouse, every=None).awaitTermination()
    assert "11 bytes" in caplog.text
