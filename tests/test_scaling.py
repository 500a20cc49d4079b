"""Tests for query plan properties that only matter on large or skewed data."""

import re

import pytest
from pyspark.sql import functions as F

from spokehouse.feeds import BIKES
from spokehouse.layers.dimensions import DIM_BIKES
from spokehouse.merging.arrivals import load_feed_batches, select_batch_metadata
from spokehouse.merging.entities import upsert_entities, version_entities
from spokehouse.operators.geofence import build_cell_coverage, with_geofence_flag
from spokehouse.operators.joins import lookup_join
from spokehouse.operators.latest import latest_per_key
from spokehouse.plans.anomalies.queries import flag_ultra_short_trip
from spokehouse.plans.context import load_snapshot
from spokehouse.plans.kpis.queries import kpi1_anomaly_score, kpi3_rider_engagement
from spokehouse.plans.validation.queries import table_changes, validate_rentals
from tests.support import assert_same_rows, get_physical_plan, make_raw_df


@pytest.fixture
def nothing_is_small(configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})


def test_lookup_join_splits_skewed_partitions_after_grouping_or_joining_on_same_key(
    spark, configure, nothing_is_small
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS k", "sha1(string(id)) AS v"
    )
    with_counts_df = lookup_join(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    joined_df = lookup_join(
        with_counts_df, skewed_df.groupBy("k").agg(F.min("v").alias("least")), ["k"]
    )
    assert len(joined_df.collect()) == 60_000
    assert get_physical_plan(joined_df).count("skew=true") == 2


def test_latest_per_key_partially_deduplicates_before_shuffle(spark):
    plan = get_physical_plan(
        latest_per_key(spark.range(9).selectExpr("id % 2 AS k", "id"), ["k"], ["id"])
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "query", [validate_rentals, kpi1_anomaly_score, kpi3_rider_engagement]
)
def test_raw_rentals_are_scanned_once(spark, data, written_plans, query):
    result_df = query(spark, str(data / "sf0.001"))
    assert (
        len(
            re.findall(
                r"FileScan.*raw_rentals",
                "\n".join([*written_plans, get_physical_plan(result_df)]),
            )
        )
        == 1
    )


@pytest.mark.parametrize(("site_count", "is_broadcast"), [(10, True), (5_000, False)])
def test_geofence_is_broadcast_only_when_cell_count_is_small(
    spark, configure, site_count, is_broadcast
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    sites_df = spark.range(site_count).selectExpr(
        "bigint(hash(id)) AS y", "bigint(hash(-id)) AS x", "0 AS since"
    )
    points_df = spark.range(10**9)
    coordinate = F.col("id")
    flagged_df = with_geofence_flag(
        points_df,
        coordinate,
        coordinate,
        F.lit(0),
        build_cell_coverage(sites_df, 5000),
        5000,
        "near",
    )
    assert ("Broadcast" in get_physical_plan(flagged_df)) == is_broadcast


def test_wide_view_does_not_force_broadcast_or_single_partition(
    spark, data, nothing_is_small
):
    plan = get_physical_plan(
        load_snapshot(spark, str(data / "sf0.001")).star.rentals_full
    )
    assert not re.search("Broadcast|SinglePartition|Cartesian", plan)


def test_coverage_arrays_stay_small_for_dense_sites(spark):
    dense_sites_df = spark.range(50_000).selectExpr(
        "pmod(hash(id), 5000) AS y", "pmod(xxhash64(id), 5000) AS x", "0 AS since"
    )
    assert (
        build_cell_coverage(dense_sites_df, reach=5000)
        .agg(F.max(F.size("_parts")))
        .first()[0]
        < 50
    )


def test_anomaly_rule_scan_prunes_unused_columns(spark, data, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(flag_ultra_short_trip(spark, str(data / "sf0.001"))),
    )
    assert re.findall(r"\b([a-z]\w*):", read_schema) == ["rental_id", "duration_sec"]


def test_load_time_filter_is_pushed_down_to_scan(spark, data):
    plan = get_physical_plan(table_changes(spark, str(data / "sf0.001")))
    assert re.search(r"PushedFilters: \[.*LessThan\(_loaded_at", plan)


def test_incremental_refresh_compares_only_incoming_keys_and_preserves_other_rows(
    spark, warehouse, written_plans
):
    for load_number, keys in enumerate(
        [["B1", "B2", "B3"], [" B2 ", "B4", "", None]], start=1
    ):
        rows = [
            {"bike_id": key, "firmware_version": str(load_number), "load": load_number}
            for key in keys
        ]
        raw_df = warehouse.raw(BIKES).append(make_raw_df(spark, BIKES, rows))
        batch = load_feed_batches(
            select_batch_metadata(raw_df, BIKES), spark, str(load_number)
        )[BIKES]
        upsert_entities(warehouse, batch)
        version_entities(warehouse, batch)

    tables = {
        "val_bikes": warehouse.validated(BIKES).read(),
        "dim_bikes": warehouse.current_versions()[DIM_BIKES],
    }
    expected = [("B1", "1"), ("B2", "2"), ("B3", "1"), ("B4", "2")]
    for name, df in tables.items():
        assert re.search(
            rf"FileScan.*{name}.*GreaterThanOrEqual\(bike_id,B2\)",
            "\n".join(written_plans),
        )
        assert_same_rows(df.select("bike_id", "firmware_version"), expected)
