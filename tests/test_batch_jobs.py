"""Test incremental runs, idempotency and failure recovery of the batch jobs. All test data is synthetic."""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from spokehouse.feeds import BIKES, FEEDS, RENTALS
from spokehouse.jobs import batch, raw_layer
from spokehouse.jobs.curated_layer import apply_loads
from spokehouse.jobs.validated_layer import merge_new_rows
from spokehouse.layers.anomalies import ScoringPolicy
from spokehouse.layers.audit import Caller
from spokehouse.layers.dimensions import DIM_BIKES, AUDIT_TIMESTAMP_SCHEMA
from spokehouse.layers.star import VIEWS
from spokehouse.layers.validation import RECENCY_SCHEMA, record_schema
from spokehouse.layers.verification import count_integrity_violations
from spokehouse.sources.archive import restore_archive
from spokehouse.sources.inputs import Inputs
from spokehouse.sources.landing import Landing
from spokehouse.sources.tables import PartitionedTable, partition_by_day
from tests.support import (
    NOW,
    assert_same_rows,
    to_multiset,
    day,
    run_sql_definition,
    land,
    make_raw_df,
    write_inputs,
)


def test_files_are_loaded_exactly_once_after_failure(
    spark, tmp_path, warehouse, fail_once
):
    files = {
        "bikes/master/a.csv": "header\nB1\nB1",
        "bikes/master/header_only.csv": "header",
        "rentals/master/a.json": '{"rental_id": "R1"}\n{cut',
        "rentals/master/all_bad.json": "{cut",
    }
    landing = Landing(spark, land(tmp_path / "landing", files))
    fail_once("raw_rentals.parquet")
    with pytest.raises(OSError, match="stopped"):
        raw_layer.load_raw_layer(landing, warehouse, day(1))
    raw_layer.load_raw_layer(landing, warehouse, day(1))
    land(
        tmp_path / "landing",
        {
            "bikes/master/a.csv": "header\nCHANGED",
            "bikes/incremental/1:00.csv.gz": "header\nB2",
        },
    )
    report = raw_layer.load_raw_layer(
        landing, warehouse, day(2), Caller("night_shift", "OPS"), files_per_delivery=1
    )

    assert ("raw_bikes", 2, 1, 2, 1, 0, 3) in to_multiset(report)
    bikes_df = warehouse.raw(BIKES).read().select("bike_id", "_loaded_at")
    assert_same_rows(bikes_df, [("B1", day(1)), ("B1", day(1)), ("B2", day(2))])
    assert (
        warehouse.raw(RENTALS).read().count(),
        warehouse.rejects().read().count(),
    ) == (1, 2)
    audit_log = sorted(warehouse.audit_log().read().collect())
    assert [entry.log_id for entry in audit_log] == list(range(1, 9))
    assert [entry.executed_by for entry in audit_log] == [
        spark.sparkContext.sparkUser()
    ] * 4 + ["night_shift"] * 4
    assert [
        entry.rows_affected for entry in audit_log if entry.target_table == "raw_bikes"
    ] == [2, 3]


def test_hidden_files_skipped_by_spark_are_logged(spark, tmp_path, warehouse, caplog):
    files = dict.fromkeys(
        ["bikes/a.csv", "bikes/_b.csv", "bikes/.c.csv", "bikes/_late/d.csv"],
        "header\nB1\n",
    )
    raw_layer.load_raw_layer(
        Landing(spark, land(tmp_path / "landing", files)), warehouse, day(1)
    )
    assert "30 bytes" in caplog.text


def test_end_to_end_pipeline_recovers_from_failures_and_is_idempotent(
    spark, data, tmp_path, warehouse, fail_once
):
    input_dir = str(data / "sf0.01")
    for feed in FEEDS:
        run_sql_definition(input_dir, f"landed_{feed.name}").write_parquet(
            str(tmp_path / f"{feed.raw_table}.parquet")
        )
    kpis_by_view = {
        "kpi1_anomaly_score": ("anomalous_rental_probability_score", "'ALL'"),
        "kpi2_station_availability": ("station_availability_score", "station_id"),
        "kpi3_rider_engagement": ("active_rider_engagement_ratio", "'ALL'"),
        "kpi4_fleet_health": ("fleet_maintenance_health_index", "'ALL'"),
        "kpi5_arr_by_channel": ("arr_by_channel", "channel"),
    }
    expected = {
        (kpi, *row)
        for view, (kpi, segment) in kpis_by_view.items()
        for row in run_sql_definition(str(tmp_path), view)
        .select(f"{segment}, {kpi}")
        .fetchall()
    }

    landing_uri = restore_archive(
        Inputs(spark, input_dir).landed_lines(),
        Landing(spark, str(tmp_path / "landing")),
    ).folder.uri
    fail_once("val_users", "dim_bikes")
    with pytest.raises(OSError, match="stopped"):
        batch.run_pipeline(spark, landing_uri, warehouse.root, NOW)
    assert_same_rows(
        batch.run_pipeline(spark, landing_uri, warehouse.root, NOW), expected
    )

    tables = [
        *warehouse.keyed_tables(),
        warehouse.audit_log(),
        warehouse.rejects(),
        *map(warehouse.raw, FEEDS),
    ]
    rows_before_rerun = [to_multiset(table.read()) for table in tables]
    batch.run_pipeline(spark, landing_uri, warehouse.root, NOW)
    assert [to_multiset(table.read()) for table in tables] == rows_before_rerun


def test_later_run_updates_fact_foreign_keys_and_publishes_views(
    spark, tmp_path, warehouse
):
    trip = {"bike_id": "B", "start_time": "2025-02-01 10:00", "price": "10"}
    input_dir = write_inputs(
        tmp_path / "inputs",
        bikes=[
            {"bike_id": "B", "status": "active"},
            {"bike_id": "B", "status": "repair", "load": 3},
        ],
        rentals=[
            {"rental_id": "kept", **trip},
            {"rental_id": "spoiled", **trip},
            {
                "rental_id": "spoiled",
                **trip,
                "end_time": "2025-01-01",
                "price": "99",
                "load": 3,
            },
            {"rental_id": "orphan", **trip, "bike_id": "unknown", "load": 3},
        ],
    )
    batch.refresh_tables(
        Inputs(spark, input_dir, loaded_before=day(2)).raw_tables(), warehouse, day(2)
    )
    batch.build_star_schema(spark, input_dir, warehouse.root, day(4))

    versions_df = spark.sql(
        "SELECT sk_bike, status, valid_from, valid_to, _created_at, _updated_at FROM dim_bikes"
    )
    expired = (1, "ACTIVE", day(2), day(4), day(2), day(4))
    current = (2, "REPAIR", day(4), None, day(4), day(4))
    assert_same_rows(versions_df, [expired, current])
    assert_same_rows(
        spark.sql(
            "SELECT rental_id, sk_bike_start, price, _created_at, _updated_at FROM fact_rentals"
        ),
        [
            ("kept", 2, 10, day(2), day(4)),
            ("spoiled", 1, 10, day(2), day(2)),
            ("orphan", None, 10, day(4), day(4)),
        ],
    )
    assert all(spark.catalog.tableExists(view) for view in VIEWS)
    assert batch.check_orphans(warehouse)["orphan_rentals_no_bike"] == 1

    star = warehouse.star()
    assert count_integrity_violations(star).filter("violations > 0").collect() == []
    corrupted_star = replace(
        star,
        dim_bikes=star.dim_bikes.withColumns(
            {"is_current": F.lit(True), "sk_bike": F.lit(1)}
        ),
        fact_rentals=star.fact_rentals.union(
            star.fact_rentals.withColumn("anomaly_score", F.lit(6))
        ),
    )
    assert dict(
        count_integrity_violations(corrupted_star).filter("violations > 0").collect()
    ) == {
        "dim_bikes_broken_periods": 1,
        "dim_bikes_shared_surrogate_keys": 1,
        "fact_rentals_repeated_rentals": 3,
        "fact_rentals_wrong_scores": 3,
        "fact_rentals_unresolved_sk_bike_start": 1,
    }


def test_strict_refresh_merges_only_new_rows_and_recovers_from_failure(
    spark, warehouse, fail_once
):
    def append_rentals(load_day, **rentals):
        fields = ("start_time", "end_time", "price")
        rows = [
            {"load": load_day, "rental_id": key, **dict(zip(fields, values))}
            for key, values in rentals.items()
        ]
        warehouse.raw(RENTALS).append(
            make_raw_df(spark, RENTALS, [{**row, "distance_km": "1"} for row in rows])
        )

    def refresh(run_day):
        batch.refresh_star_schema(
            spark,
            warehouse.raw_folder(),
            warehouse.root,
            day(run_day),
            policy=strict_policy,
        )

    strict_policy = ScoringPolicy(strict=True)
    valid_trip = ("2025-01-05", "2025-01-06", "10")
    append_rentals(
        1,
        kept=valid_trip,
        spoiled=valid_trip,
        mended=valid_trip,
        unfinished=("2025-01-05", None, "10"),
    )
    batch.run_full_refresh(
        Inputs(spark, warehouse.raw_folder()), warehouse, day(3), strict_policy
    )
    append_rentals(
        2,
        unfinished=valid_trip,
        spoiled=("2025-01-05", "2025-01-06", "-1"),
        mended=("2025-01-20", None, "20"),
    )
    fail_once("fact_rentals")
    with pytest.raises(OSError, match="stopped"):
        refresh(run_day=4)
    append_rentals(5, mended=("2025-01-28", "2025-01-29", "30"))
    refresh(run_day=6)
    refresh(run_day=7)

    assert_same_rows(
        warehouse.facts()
        .read()
        .select("rental_id", "price", "_created_at", "_updated_at"),
        [
            ("kept", 10, day(3), day(3)),
            ("spoiled", 10, day(3), day(3)),
            ("unfinished", 10, day(4), day(4)),
            ("mended", 30, day(3), day(6)),
        ],
    )
    audit_df = (
        warehouse.audit_log()
        .read()
        .select("executed_at", "rows_affected", "executed_by")
    )
    assert_same_rows(
        audit_df,
        [
            (day(n), count, spark.sparkContext.sparkUser())
            for n, count in [(1, 4), (2, 7), (5, 8)]
        ],
    )

    append_rentals(8, kept=("2025-01-05", "2025-01-06", "60"), unseen=valid_trip)
    assert_same_rows(
        batch.reconcile_facts(
            spark, warehouse.raw_folder(), warehouse.root, strict_policy
        ),
        [
            ("spoiled", "STALE", None, 10, None, 0, None),
            ("unseen", "MISSING", None, None, 10, None, 0),
            ("kept", "DIFFERENT", "price,revenue_bucket", 10, 60, 0, 0),
        ],
    )


def test_merge_new_rows_is_idempotent(spark, tmp_path):
    table = PartitionedTable(
        spark,
        str(tmp_path),
        record_schema(BIKES),
        ["bike_id"],
        partition_by_day("day", "_validated_at"),
    )
    merge_new_rows(
        make_raw_df(spark, BIKES, [{"bike_id": "B", "status": "active"}]),
        BIKES,
        table,
        day(1),
    )
    updates_df = make_raw_df(
        spark,
        BIKES,
        [{"bike_id": "B", "load": 2, "_source_file": "later.csv", "_row_number": 9}],
    )
    for _ in range(2):
        merge_new_rows(updates_df, BIKES, table, day(3))
        stored_df = table.read().select(
            "status", "_loaded_at", "_source_file", "_row_number", "_validated_at"
        )
        assert_same_rows(stored_df, [(None, day(1), "later.csv", 1, day(3))])


def test_incremental_scd2_matches_full_build_and_preserves_surrogate_keys(
    spark, awkward_inputs, warehouse
):
    table = warehouse.dimension(DIM_BIKES)
    raw_df = Inputs(spark, awkward_inputs).raw(BIKES)
    apply_loads(
        table,
        DIM_BIKES,
        Inputs(spark, awkward_inputs, loaded_before=datetime(2025, 2, 8)).raw(BIKES),
    )
    initial_keys = to_multiset(table.read().select("sk_bike", *table.keys))
    apply_loads(table, DIM_BIKES, raw_df)
    full_history = table.read().collect()

    expected = (
        run_sql_definition(awkward_inputs, "dim_bikes")
        .select("* EXCLUDE (sk_bike)")
        .fetchall()
    )
    assert_same_rows(
        table.read().drop("sk_bike", *AUDIT_TIMESTAMP_SCHEMA, *RECENCY_SCHEMA), expected
    )
    assert initial_keys <= to_multiset(table.read().select("sk_bike", *table.keys))
    assert sorted(version.sk_bike for version in full_history) == list(
        range(1, len(full_history) + 1)
    )
    apply_loads(table, DIM_BIKES, raw_df)
    assert_same_rows(table.read(), full_history)
