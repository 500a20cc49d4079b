"""Tests comparing the generic operators with brute-force results, using random rows spread across several tasks."""

from datetime import datetime, timedelta
from itertools import accumulate, pairwise
from math import asin, cos, floor, radians, sin, sqrt
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from spokehouse.operators.components import connected_components
from spokehouse.operators.geofence import build_cell_coverage, with_geofence_flag
from spokehouse.operators.history import (
    VersionHistory,
    compute_version_changes,
    join_version_as_of,
)
from spokehouse.operators.nearest import find_nearest_site
from spokehouse.operators.random_walk import compute_stationary_distribution
from spokehouse.operators.sequences import number_rows, with_running_total, with_lag
from spokehouse.operators.upsert import table_changes, upsert
from tests.support import assert_same_rows, make_df

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_upsert_overwrites_with_nulls_and_preserves_keep_columns(spark):
    schema = "k int, value string, first_seen int"
    target_df = make_df(spark, schema, [(1, "a", 1), (2, "b", None), (3, "c", 1)])
    source_df = make_df(spark, schema, [(1, None, 2), (2, "x", 2), (4, None, 2)])
    merged_df = upsert(target_df, source_df, ["k"], keep=["first_seen"])
    assert_same_rows(
        merged_df, [(1, None, 1), (2, "x", None), (3, "c", 1), (4, None, 2)]
    )


def test_table_changes_distinguishes_all_null_rows_from_missing_rows(spark):
    schema = "k int, a string, b int"
    before_df = make_df(
        spark, schema, [(1, None, None), (2, "x", 1), (3, None, None), (4, "x", 1)]
    )
    after_df = make_df(
        spark, schema, [(1, None, None), (2, None, 2), (4, "x", 2), (5, None, None)]
    )
    expected = [
        ("UPDATE", 2, None, 2, "a,b"),
        ("DELETE", 3, None, None, None),
        ("UPDATE", 4, "x", 2, "b"),
        ("INSERT", 5, None, None, None),
    ]
    assert_same_rows(table_changes(before_df, after_df, ["k"]), expected)


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_are_consecutive_regardless_of_partitioning(spark, partitions):
    keys = [f"k{number}" for number in Random(2).sample(range(10_000), 500)]
    numbered_df = number_rows(
        make_df(spark, "k string", zip(keys)).repartition(partitions),
        ["k"],
        "n",
        after=10,
    )
    assert_same_rows(numbered_df, zip(sorted(keys), range(11, 511)))


@pytest.mark.parametrize("block_rows", [1, 7])
def test_lag_crosses_block_boundaries(spark, block_rows):
    rng = Random(3)
    rows = sorted(
        (rng.choice(["hot", "hot", f"k{n % 40}"]), n, rng.choice([n, None]))
        for n in range(200)
    )
    expected = [
        (*row, prev_row[2] if prev_row[0] == row[0] else None)
        for prev_row, row in pairwise([(None,), *rows])
    ]
    lagged_df = with_lag(
        make_df(spark, "k string, t int, v int", rows),
        "k",
        ["t"],
        {"last": "v"},
        block_rows,
    )
    assert_same_rows(lagged_df, expected)


def test_running_totals_carry_across_time_buckets(spark):
    rng, rows, expected = Random(4), [], []
    for key in ("a", None):
        key_rows = [
            (key, time, rng.randint(-3, 3))
            for time in sorted(rng.sample(range(-50, 200), 60))
        ]
        rows += key_rows
        expected += [
            (*row, total)
            for row, total in zip(key_rows, accumulate(value for *_, value in key_rows))
        ]
    assert_same_rows(
        with_running_total(
            make_df(spark, "k string, t long, v long", rows), ["k"], "t", "v", "s", 9
        ),
        expected,
    )


def timestamp_at_minute(minute):
    return None if minute is None else datetime(2025, 1, 1) + timedelta(minutes=minute)


@pytest.mark.parametrize("null_safe", [False, True])
def test_scd2_versions_match_sequential_updates_even_with_a_hot_key(spark, null_safe):
    rng = Random(5)
    key_times = [
        (key, time) for key in range(40) for time in range(10) if rng.random() < 0.8
    ]
    updates = [
        (*key_time, *rng.choices([1, 1, 2, None], k=2)) for key_time in key_times
    ]
    updates += [
        (40, time, rng.randrange(5), rng.choice([1, 2, None])) for time in range(20_000)
    ]
    versions_by_key = {}
    for key, time, *values in updates:
        versions = versions_by_key.setdefault(key, [])
        pairs = zip(values, versions[-1][1:]) if versions else ()
        if not versions or any(
            new != old and (null_safe or None not in (new, old)) for new, old in pairs
        ):
            versions.append((time, *values))
    expected = [
        (
            key,
            *version,
            timestamp_at_minute(version[0]),
            timestamp_at_minute(next_version[0]),
            next_version[0] is None,
        )
        for key, versions in versions_by_key.items()
        for version, next_version in pairwise([*versions, (None,)])
    ]
    schema = "k int, turn int, a int, b int, valid_from timestamp_ntz"
    empty_df = make_df(
        spark, f"{schema}, valid_to timestamp_ntz, is_current boolean", []
    )
    updates_df = make_df(
        spark, schema, [(*update, timestamp_at_minute(update[1])) for update in updates]
    )
    assert_same_rows(
        compute_version_changes(
            empty_df, updates_df, "k", ["a", "b"], "turn", null_safe
        ),
        expected,
    )


def test_stale_updates_are_ignored_and_late_updates_start_after_current_version(spark):
    schema = "k int, turn int, v string, valid_from timestamp_ntz"
    microsecond = timedelta(microseconds=1)
    current_rows = [
        (10 * key, key, 5, "a", timestamp_at_minute(5), None, True)
        for key in (1, 2, 3, 4)
    ]
    current_df = make_df(
        spark,
        f"sk int, {schema}, valid_to timestamp_ntz, is_current boolean",
        current_rows,
    )
    updates = [
        (1, 6, "b", 6),
        (2, 4, "b", 9),
        (2, 5, "b", 9),
        (2, 6, "a", 9),
        (3, 6, "b", 1),
        (3, 7, "c", 2),
    ]
    updates_df = make_df(
        spark,
        schema,
        [(*update, timestamp_at_minute(time)) for *update, time in updates],
    )
    expected = [
        (10, 1, 5, "a", timestamp_at_minute(5), timestamp_at_minute(6), False),
        (None, 1, 6, "b", timestamp_at_minute(6), None, True),
        (
            30,
            3,
            5,
            "a",
            timestamp_at_minute(5),
            timestamp_at_minute(5) + microsecond,
            False,
        ),
        (
            None,
            3,
            6,
            "b",
            timestamp_at_minute(5) + microsecond,
            timestamp_at_minute(5) + 2 * microsecond,
            False,
        ),
        (None, 3, 7, "c", timestamp_at_minute(5) + 2 * microsecond, None, True),
    ]
    assert_same_rows(
        compute_version_changes(current_df, updates_df, "k", ["v"], "turn"), expected
    )


@pytest.mark.parametrize("backdate", [False, True])
def test_as_of_join_includes_valid_from_and_excludes_valid_to(spark, backdate):
    starts = [5, 8, 9, 12, 15, 16, 19]
    versions_df = make_df(
        spark,
        "id int, valid_from int, valid_to int",
        [(1, *interval) for interval in pairwise([*starts, None])],
    )
    fallback_start = starts[0] if backdate else None
    expected = [
        (1, time, max((s for s in starts if s <= time), default=fallback_start))
        for time in range(22)
    ]
    expected += [(1, None, None), (2, 6, None)]
    events_df = make_df(spark, "k int, t int", [row[:2] for row in expected])
    history = VersionHistory(versions_df, "id")
    assert_same_rows(
        join_version_as_of(
            events_df, history, "k", "t", {"since": "valid_from"}, backdate
        ),
        expected,
    )


def test_geofence_flag_matches_brute_force(spark):
    rng, half_width = Random(6), 10
    sparse_sites = [
        (rng.randint(-60, 60), rng.randint(-60, 60), rng.randint(0, 2))
        for _ in range(25)
    ]
    dense_sites = [
        (rng.randint(80, 89), rng.randint(80, 89), rng.randint(0, 2)) for _ in range(30)
    ]
    sites = sparse_sites + dense_sites
    points = [
        (rng.randint(-75, 105), rng.randint(-75, 105), rng.randint(0, 2))
        for _ in range(6000)
    ]

    def is_near(y, x, time):
        return any(
            abs(y - site_y) < half_width
            and abs(x - site_x) < half_width
            and since <= time
            for site_y, site_x, since in sites
        )

    sites_df = make_df(
        spark, "y long, x long, since int", [*sites, (None, 0, 0), (0, None, 0)]
    )
    points_df = make_df(spark, "a long, b long, t int", [*points, (None, 0, 2)])
    flagged_df = with_geofence_flag(
        points_df,
        F.col("a"),
        F.col("b"),
        F.col("t"),
        build_cell_coverage(sites_df, half_width),
        half_width,
        "near",
    )
    assert_same_rows(
        flagged_df,
        [*((*point, is_near(*point)) for point in points), (None, 0, 2, False)],
    )


@pytest.mark.parametrize(("place_count", "crowd"), [(40, 32), (1500, 3)])
def test_nearest_site_matches_brute_force_including_poles_and_antimeridian(
    spark, place_count, crowd
):
    rng = Random(7)

    def sample_location():
        lat, lon, spread = rng.choice(
            [(0, 180, 0.01), (89.99, 0, 180), (-89.99, 0, 180), (60, 0, 0.02)]
        )
        return (
            lat + rng.uniform(-0.01, 0.01),
            (lon + rng.uniform(-spread, spread) + 180) % 360 - 180,
        )

    def haversine_metres(origin, destination):
        lat1, lon1, lat2, lon2 = map(radians, (*origin, *destination))
        haversine = (
            sin((lat2 - lat1) / 2) ** 2
            + cos(lat1) * cos(lat2) * sin((lon2 - lon1) / 2) ** 2
        )
        return floor(2 * 6_371_000 * asin(sqrt(haversine)) + 0.5)

    locations = [sample_location() for _ in range(place_count)] + [
        (90.0, float(lon)) for lon in range(5)
    ]
    sites = [
        (f"s{index}", *location)
        for index, location in enumerate(locations + locations[:10])
    ]
    points = [(point_id, *sample_location()) for point_id in range(800)]
    expected = []
    for point_id, *point in points:
        nearby_sites = sorted(
            (distance, name)
            for name, *site in sites
            if (distance := haversine_metres(point, site)) <= 500
        )
        expected.append(
            (
                point_id,
                *(nearby_sites[0][::-1] if nearby_sites else (None, None)),
                len(nearby_sites),
            )
        )

    points_df = make_df(spark, "id int, lat double, lon double", points)
    sites_df = make_df(spark, "site string, lat double, lon double", sites)
    assert_same_rows(find_nearest_site(points_df, sites_df, 500, crowd), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = Random(8)
    chain_edges = list(pairwise(rng.sample(range(300), 300)))
    star_edges = [(500, leaf) for leaf in range(400, 600)]
    edges = (
        chain_edges
        + star_edges
        + [(rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(200)]
    )
    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components |= dict.fromkeys(merged, merged)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert_same_rows(
        connected_components(make_df(spark, "a int, b int", edges)), expected
    )


def test_stationary_distribution_satisfies_balance_equations(spark):
    rng, node_count = Random(9), 30
    weights = np.zeros((node_count, node_count))
    for _ in range(80):
        weights[rng.randrange(20), rng.choice([0, rng.randrange(24)])] += 1
    # Add a node whose only outgoing edge is a self-loop, and a cycle, alongside the dangling and isolated nodes.
    weights[20, 20] = weights[21, 22] = weights[22, 21] = 1
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0,
        0.85 * weights / np.maximum(out_weights, 1) + 0.15 / node_count,
        1 / node_count,
    )
    expected = np.linalg.matrix_power(transition_matrix, 500)[0]

    edges_df = make_df(
        spark,
        "source int, target int, weight double",
        zip(*weights.nonzero(), weights[weights > 0]),
    )
    probabilities = dict(
        compute_stationary_distribution(
            make_df(spark, "node int", zip(range(node_count))), edges_df
        ).collect()
    )
    assert [probabilities[node] for node in range(node_count)] == pytest.approx(
        expected, rel=1e-8
    )
