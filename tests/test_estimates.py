"""Test approximate queries against exact results, and models against held-out rentals."""

from datetime import datetime, timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from spokehouse.feeds import FEEDS
from spokehouse.learning import outliers, risk, segments
from spokehouse.learning.demand import forecast_zone_demand
from spokehouse.plans.context import MID_MONTH, SEASON_START, load_snapshot
from spokehouse.plans.estimates import queries
from spokehouse.plans.operations.queries import station_drift
from spokehouse.plans.quality.queries import approx_raw_profile
from spokehouse.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    run_sql_definition,
    make_df,
    write_inputs,
)


@pytest.fixture(scope="module")
def trips(mixed_inputs):
    return run_sql_definition(mixed_inputs, "zoned_trips").df()


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_raw_profile(spark, mixed_inputs):
    profile = approx_raw_profile(spark, mixed_inputs).collect()
    connection = connect_duckdb(mixed_inputs)
    assert sorted(row[:2] for row in profile) == sorted(
        (f.raw_table, name) for f in FEEDS for name in f.columns
    )
    for table, column, *stats, approx_distinct in profile:
        values = [
            value for (value,) in connection.table(table).select(column).fetchall()
        ]
        non_null = [value for value in values if value is not None]
        non_blank = [value for value in non_null if value.strip(" ")]
        padded_count = sum(value != value.strip(" ") for value in non_blank)
        null_count = len(values) - len(non_null)
        blank_count = len(non_null) - len(non_blank)
        assert stats == [
            len(values),
            null_count,
            blank_count,
            padded_count,
            max(map(len, non_null)),
        ]
        assert is_close(approx_distinct, len({value.strip(" ") for value in non_blank}))


def test_active_riders(spark, mixed_inputs, trips):
    riders_by_group = {}
    for trip in (
        trips.dropna(subset=["start_time", "user_id"])
        .query("user_id != ''")
        .itertuples()
    ):
        zone = trip.start_city_zone
        week = trip.start_time.date() - timedelta(days=trip.start_time.weekday())
        for group in [
            ("ZONE_WEEK", zone, week),
            ("ZONE", zone, None),
            ("WEEK", None, week),
            ("TOTAL", None, None),
        ]:
            riders_by_group.setdefault(group, []).append(trip.user_id)
    report = queries.approx_active_riders(spark, mixed_inputs).collect()
    assert_same_rows(
        [row[:4] for row in report],
        [(*group, len(ids)) for group, ids in riders_by_group.items()],
    )
    assert all(
        is_close(row.approx_riders, len(set(riders_by_group[row[:3]])))
        for row in report
    )


def test_trip_quantiles(spark, mixed_inputs, trips):
    report = queries.approx_trip_quantiles(spark, mixed_inputs).collect()
    measures = ["duration_sec", "distance_km", "speed_kmh", "price"]
    assert sum(row.value_count for row in report) == trips[measures].count().sum()
    for channel, measure, count, *stats in report:
        in_channel = (
            trips.channel.isna()
            if channel is None
            else trips.channel.str.upper() == channel
        )
        values = trips[measure][in_channel].dropna().astype(float).round(3)
        min_value, *estimates, max_value = map(float, stats)
        assert (count, min_value, max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in zip((0.01, 0.5, 0.95, 0.99), estimates):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.002) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * count - 1


def test_fleet_shares_match_stationary_distribution(spark, mixed_inputs, trips):
    drift = station_drift(spark, mixed_inputs).toPandas().set_index("station_id")
    assert_same_rows(
        zip(drift.index),
        run_sql_definition(mixed_inputs, "current_stations")
        .select("station_id")
        .fetchall(),
    )
    counts = pd.crosstab(trips.start_station_id, trips.end_station_id)
    route_counts = counts.reindex(
        index=drift.index, columns=drift.index, fill_value=0
    ).to_numpy()
    assert (drift.departures == route_counts.sum(axis=1)).all() and (
        drift.arrivals == route_counts.sum(axis=0)
    ).all()
    departures = route_counts.sum(axis=1, keepdims=True)
    n_stations = len(drift)
    transition_matrix = np.where(
        departures > 0,
        0.85 * route_counts / np.maximum(departures, 1) + 0.15 / n_stations,
        1 / n_stations,
    )
    assert drift.fleet_share.to_numpy() == pytest.approx(
        np.linalg.matrix_power(transition_matrix, 512)[0], rel=1e-8
    )


def test_risk_model_outperforms_rules_without_label_leakage(spark, data):
    cutoff = datetime(2025, 2, 1)
    facts_df = materialize(load_snapshot(spark, str(data / "sf0.01")).facts)
    is_held_out = F.col("start_time") >= F.lit(cutoff.isoformat()).cast("timestamp_ntz")
    predictions = risk.predict_rental_risk(facts_df, cutoff).toPandas()
    assert (
        len(predictions) == facts_df.where(is_held_out).count()
        and predictions.risk_probability.between(0, 1).all()
    )

    held_out = predictions.dropna(subset="is_flagged")
    labels = held_out.is_flagged.astype(bool)
    base_rate = (
        facts_df.where(~is_held_out)
        .agg(F.avg(F.col("is_flagged").cast("int")))
        .first()[0]
    )
    assert area_under_roc(held_out.risk_probability, labels) > area_under_roc(
        held_out.anomaly_score, labels
    )
    assert ((held_out.risk_probability - labels) ** 2).mean() <= 0.8 * (
        (base_rate - labels) ** 2
    ).mean()

    flipped_df = facts_df.withColumn(
        "is_flagged", F.col("is_flagged") != is_held_out
    ).repartition(3)
    rerun_predictions = (
        risk.predict_rental_risk(flipped_df, cutoff)
        .select("rental_id", "risk_probability")
        .collect()
    )
    assert dict(rerun_predictions) == dict(
        zip(predictions.rental_id, predictions.risk_probability)
    )


def test_demand_forecast_outperforms_mean_baseline_without_data_leakage(spark, data):
    input_dir = str(data / "sf0.01")
    forecast = queries.learned_zone_demand(spark, input_dir).toPandas()
    zoned_trips = run_sql_definition(input_dir, "zoned_trips").df()
    train_counts = (
        zoned_trips[
            (zoned_trips.start_time >= SEASON_START)
            & (zoned_trips.start_time < MID_MONTH)
        ]
        .groupby("start_city_zone")
        .size()
    )
    hourly_counts = zoned_trips.groupby(
        ["start_city_zone", zoned_trips.start_time.dt.floor("h")]
    ).size()
    hours = pd.date_range(MID_MONTH, periods=336, freq="h")
    assert_same_rows(
        forecast.drop(columns="predicted_rentals").itertuples(index=False),
        [
            (zone, hour, hourly_counts.get((zone, hour), 0), count / 1824)
            for zone, count in train_counts.items()
            for hour in hours
        ],
    )
    errors = (
        forecast[["predicted_rentals", "baseline_rentals"]]
        .sub(forecast.actual_rentals, axis=0)
        .pow(2)
        .sum()
    )
    assert (
        forecast.predicted_rentals >= 0
    ).all() and errors.predicted_rentals <= 0.8 * errors.baseline_rentals

    snapshot = load_snapshot(spark, input_dir)
    train_only_forecast_df = forecast_zone_demand(
        snapshot.rentals.where(f"start_time < '{MID_MONTH}'"),
        snapshot.stations,
        SEASON_START,
        MID_MONTH,
    )
    assert sorted(train_only_forecast_df.toPandas().predicted_rentals) == pytest.approx(
        sorted(forecast.predicted_rentals)
    )


def test_rider_segments_are_compact_and_ordered_by_size(spark, mixed_inputs, trips):
    riders = (
        queries.learned_rider_segments(spark, mixed_inputs)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    registered_trips = trips[
        trips.user_id.isin(
            run_sql_definition(mixed_inputs, "current_users").df().user_id
        )
    ]
    start_times = (
        registered_trips.query("'2024-12-01' <= start_time < '2025-03-01'")
        .groupby("user_id")
        .start_time
    )
    assert riders.rentals.equals(start_times.size())
    assert (
        riders.days_since_last
        == (pd.Timestamp("2025-03-01") - start_times.max().dt.normalize()).dt.days
    ).all()
    assert np.allclose(
        riders.weekend_share,
        start_times.apply(lambda times: (times.dt.weekday >= 5).mean()),
    )

    features = riders[["days_since_last", "weekend_share"]].assign(
        frequency=np.log(riders.rentals)
    )
    features = (features - features.mean()) / features.std(ddof=0)
    sq_distances = (
        (
            features.to_numpy()[:, None]
            - features.groupby(riders.segment).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(riders)), riders.segment - 1]
    sizes = riders.groupby("segment").size()
    assert list(sizes.index) == [1, 2, 3, 4, 5] and sizes.is_monotonic_decreasing
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.97
    assert assigned_sq_distances.sum() <= 0.45 * (features**2).to_numpy().sum()


def test_riders_with_identical_features_form_one_segment(spark):
    schema = "user_id string, rentals long, days_since_last int, weekend_share double"
    riders_df = make_df(
        spark, schema, [("a", 3, 1, 0.1), ("b", 3, 1, 0.1), ("c", 3, 1, 0.1)]
    )
    assert {
        rider.segment for rider in segments.cluster_riders(riders_df).collect()
    } == {1}


def test_outliers_are_scored_relative_to_their_route(spark):
    rng = Random(12)

    def make_trip(rental_id, route, slowdown=1.0):
        km = 0.5 * 1.4**route
        seconds = int(240 * km * slowdown * rng.lognormvariate(0, 0.1))
        user_id = f"U{rng.randrange(30)}"
        return (
            rental_id,
            user_id,
            "S",
            f"S{route}",
            datetime(2025, 2, 1, 8),
            "casual",
            seconds,
            km,
            5.0,
            0,
        )

    inliers = [make_trip(f"ordinary {number}", number % 10) for number in range(600)]
    duration_outliers = [
        make_trip("planted slow", 0, slowdown=4),
        make_trip("planted fast", 9, slowdown=0.25),
    ]
    zero_distance_trip = (*make_trip("planted zero", 3)[:7], 0.0, 5.0, 0)
    free_trips = [
        (*row[:5], "annual", *row[6:8], 0.0, 0)
        for row in (make_trip(f"free {n}", n % 10) for n in range(40))
    ]
    sparse_trips = [
        ("bare", *[None] * 5, 600, None, 0.0, 0),
        ("unmeasured", *[None] * 8, 0),
    ]
    flagged_trip = (*make_trip("flagged", 0, slowdown=50)[:-1], 1)
    schema = """rental_id string, user_id string, start_station_id string, end_station_id string,
        start_time timestamp_ntz, plan_type string, duration_sec long, distance_km double, price double,
        anomaly_score int"""
    trips = [
        *inliers,
        *duration_outliers,
        zero_distance_trip,
        *free_trips,
        *sparse_trips,
        flagged_trip,
    ]
    ranked = sorted(
        outliers.rank_trip_outliers(make_df(spark, schema, trips)).collect()
    )

    assert [row.outlier_rank for row in ranked] == list(range(1, len(trips)))
    assert (ranked[0].rental_id, ranked[0].oddest_measure) == (
        "planted zero",
        "distance_km",
    )
    assert {(row.rental_id[:7], row.oddest_measure) for row in ranked[1:3]} == {
        ("planted", "duration_sec")
    }
    assert all(row.outlier_score >= 0 for row in ranked)


def test_top_outliers_have_higher_source_flag_rate(spark, data):
    input_dir = str(data / "sf0.01")
    ranked = queries.learned_trip_outliers(spark, input_dir).toPandas()
    labels = (
        run_sql_definition(input_dir, "trips")
        .select("rental_id, is_flagged")
        .df()
        .dropna()
    )
    is_flagged = (
        ranked.merge(labels).sort_values("outlier_rank").is_flagged.astype(bool)
    )
    assert is_flagged.head(len(is_flagged) // 50).mean() > 3 * is_flagged.mean()


@pytest.mark.parametrize(
    "query",
    [
        queries.learned_rental_risk,
        queries.learned_zone_demand,
        queries.learned_rider_segments,
        station_drift,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_inputs(tmp_path)).collect() == []
