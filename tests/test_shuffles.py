"""Shuffle counts for full rental rows when no table is small enough to broadcast."""

import re
from functools import partial

import pytest

from spokehouse.jobs import batch
from spokehouse.layers.dimensions import DIMENSIONS
from spokehouse.operators.assembly import Assembly
from spokehouse.operators.nearest import find_nearest_site
from spokehouse.plans.estimates.queries import learned_trip_outliers
from spokehouse.plans.star import queries as star
from spokehouse.plans.streams import queries as streams
from spokehouse.plans.validation import queries as validation
from spokehouse.sources.inputs import Inputs
from tests.support import (
    NOW,
    assert_same_rows,
    get_physical_plan,
    make_df,
    write_inputs,
)

PRICES = [("kept", 10), ("moved", 25), ("late", 30)]


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )


@pytest.fixture
def folder(tmp_path) -> str:
    """Write two synthetic loads. The second moves a rental to another day and adds one that reuses a device."""
    fields = ("load", "rental_id", "user_id", "device_info", "start_time", "price")
    trips = [
        (1, "kept", "A", "phone", "2025-01-09 12:00", "10"),
        (1, "moved", "A", "tablet", "2025-01-09 13:00", "20"),
        (20, "moved", "A", "tablet", "2025-01-11 13:00", "25"),
        (20, "late", "B", "phone", "2025-01-10 10:00", "30"),
    ]
    defaults = {
        "bike_id": "K",
        "start_station_id": "S",
        "end_station_id": "S",
        "channel": "app",
    }
    rentals = [defaults | dict(zip(fields, trip)) for trip in trips]
    stations = [{"station_id": "S"}]
    bikes = [{"bike_id": "K"}]
    users = [{"user_id": "A", "region": "N"}]
    return write_inputs(
        tmp_path / "inputs",
        rentals=rentals,
        stations=stations,
        bikes=bikes,
        users=users,
    )


@pytest.fixture
def shuffles(spark, folder, monkeypatch):
    """Provide a runner that returns a query's result and the number of planned shuffles that include a column."""
    written_dfs = []
    writer_cls = type(spark.range(0).write)
    write_parquet = writer_cls.parquet
    monkeypatch.setattr(
        writer_cls,
        "parquet",
        lambda self, path: written_dfs.append(self._df) or write_parquet(self, path),
    )

    def run_query(query, column="channel"):
        result_df = query(spark, folder)
        explain = spark._jvm.PythonSQLUtils.explainString
        plans = "".join(
            explain(df._jdf.queryExecution(), "formatted")
            for df in [*written_dfs, result_df]
        )
        return result_df, len(re.findall(rf"\) Exchange\nInput.*\b{column}#", plans))

    return run_query


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_assembly_matches_join_results_with_null_keys(
    spark, configure, many_tasks, threshold
):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    base_df = make_df(
        spark,
        "day int, id int, owner string",
        [(None, 1, "a"), (1, 2, "a"), (1, 3, None), (2, 4, "b")],
    )
    owners_df = make_df(spark, "owner string, age int", [("a", 30), (None, 40)])
    notes_df = make_df(
        spark,
        "day int, id int, note string",
        [(None, 1, "x"), (2, 4, "y"), (2, 5, "stray")],
    )
    assembled_df = (
        Assembly(base_df, ["day", "id"])
        .looking_up(owners_df, "owner")
        .adding(notes_df)
        .in_order()
    )

    expected = [(1, 30, "x"), (2, 30, None), (3, None, None), (4, None, "y")]
    assert_same_rows(assembled_df.select("id", "age", "note"), expected)
    assert ("Broadcast" in get_physical_plan(assembled_df)) == (threshold != "-1")


def test_merge_shuffles_existing_rentals_once(shuffles):
    rentals_df, shuffle_count = shuffles(validation.merge_validated_rentals)
    assert_same_rows(rentals_df.select("rental_id", "price"), PRICES)
    assert (
        shuffle_count
        == 2 * len(["deduplicate", "meet the stored record", "lay out"]) + 1
    )


def test_score_join_reuses_date_partitioning_shuffle(shuffles):
    rentals_df, shuffle_count = shuffles(validation.validate_rentals)
    assert_same_rows(
        rentals_df.select("rental_id", "anomaly_score"),
        [("kept", 1), ("moved", 0), ("late", 1)],
    )
    assert shuffle_count == len(["deduplicate", "lay out"])


def test_incoming_rentals_are_shuffled_twice_for_all_six_rules(shuffles):
    rentals_df, shuffle_count = shuffles(streams.stream_validate_rentals)
    assert_same_rows(
        rentals_df.select("rental_id", "anomaly_score"),
        [("kept", 1), ("moved", 0), ("late", 1)],
    )
    assert shuffle_count <= 2 * len(
        ["deduplicate", "lay out", "fetch the rescored"]
    ) + len(["drop the replaced"])


def test_surrogate_key_lookups_shuffle_only_ids(shuffles):
    facts_df, shuffle_count = shuffles(star.fact_rentals)
    expected = [("kept", 1, 1), ("moved", 1, 1), ("late", None, 1)]
    assert_same_rows(
        facts_df.select("rental_id", "sk_user", "sk_end_station"), expected
    )
    assert shuffle_count == len(["deduplicate", "lay out", "add the keys"])


def test_streaming_facts_need_one_more_shuffle_than_rentals(shuffles):
    facts_df, shuffle_count = shuffles(partial(streams.stream_facts, cuts=()))
    assert_same_rows(facts_df.select("rental_id", "price"), PRICES)
    full_shuffles = ["deduplicate", "lay out", "add the keys", "mark the stale facts"]
    assert shuffle_count == len(
        [
            *full_shuffles,
            "fetch the rescored",
            "flag the superseded",
            "lay out the superseded",
        ]
    )


def test_reconciliation_joins_scores_and_surrogate_keys_in_one_shuffle(
    spark, shuffles, folder, warehouse
):
    for dimension in DIMENSIONS:
        batch.refresh_dimension(
            Inputs(spark, folder).raw_tables(), dimension, warehouse, NOW
        )
    result_df, shuffle_count = shuffles(
        partial(batch.reconcile_facts, output_folder=warehouse.root), "price"
    )
    assert_same_rows(result_df.select("rental_id", "expected_price"), PRICES)
    assert shuffle_count == len(["deduplicate", "add the scores and keys"])


def test_second_run_joins_only_preserved_columns_of_existing_rows(shuffles):
    facts_df, shuffle_count = shuffles(star.merge_fact_rentals)
    expected = [("kept", 10, False), ("moved", 25, False), ("late", 30, True)]
    assert_same_rows(
        facts_df.selectExpr("rental_id", "price", "_created_at = _updated_at"), expected
    )
    assert shuffle_count == 2 * len(["deduplicate", "lay out", "add the keys"]) + len(
        ["leftover records", "leftover facts"]
    )


def test_nearest_site_avoids_aggregating_pairs_for_sparse_sites(spark):
    points_df = make_df(
        spark, "id int, lat double, lon double", [(1, 0.0, 0.0), (2, 9.0, 9.0)]
    )
    sites_df = make_df(
        spark,
        "site string, lat double, lon double",
        [("a", 0.0, 0.002), ("b", 0.0, 0.001)],
    )
    nearest_df = find_nearest_site(points_df, sites_df, 500)
    assert_same_rows(nearest_df, [(1, "b", 111, 2), (2, None, None, 0)])
    assert "Aggregate" not in get_physical_plan(nearest_df)


def test_trips_join_materialized_effects_of_known_size(spark, folder, written_plans):
    assert_same_rows(
        learned_trip_outliers(spark, folder).select("rental_id", "outlier_rank"),
        [("moved", 1)],
    )
    trip_plans = [
        plan for plan in written_plans if "_residual" in plan and "rental_id" in plan
    ]
    assert trip_plans and not any(
        re.search(r"Aggregate\(keys=\[\w", plan) for plan in trip_plans
    )


def test_wide_view_joins_scores_and_dimensions_in_one_shuffle(shuffles):
    view_df, shuffle_count = shuffles(star.rentals_full)
    assert_same_rows(
        view_df.select("rental_id", "region"),
        [("kept", "N"), ("moved", "N"), ("late", None)],
    )
    assert shuffle_count == len(["deduplicate", "add the scores and dimensions"])


def test_refreshed_facts_join_three_dimension_versions_in_one_shuffle(spark, folder):
    facts_df = star.refresh_star_schema(spark, folder)
    has_version_df = facts_df.selectExpr(
        "rental_id",
        *(f"isnotnull({name}_valid_from)" for name in ("user", "bike", "station")),
    )
    assert_same_rows(
        has_version_df,
        [
            ("kept", True, True, True),
            ("moved", True, True, True),
            ("late", False, True, True),
        ],
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        facts_df._jdf.queryExecution(), "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput.*\bchannel#", plan)) == 1
