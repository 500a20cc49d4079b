"""Boundary tests for the validation and anomaly rules, using synthetic data."""

from decimal import Decimal

import pytest

from spokehouse.feeds import BIKES, RENTALS, STATIONS, USERS
from spokehouse.functions.times import timestamp_literal
from spokehouse.layers import kpis
from spokehouse.layers.anomalies import (
    FLAG_COLUMNS,
    DEFAULT_THRESHOLDS,
    AnomalyThresholds,
    score_rentals,
)
from spokehouse.layers.facts import with_trip_attributes
from spokehouse.layers.validation import get_latest_rows, validate
from tests.support import NOW, assert_same_rows, make_df, make_raw_df


def records(spark, feed, rows):
    keyed_rows = [{feed.key: f"K{index:02d}", **row} for index, row in enumerate(rows)]
    return validate(make_raw_df(spark, feed, keyed_rows), feed, timestamp_literal(NOW))


def in_order(df, *columns):
    return [tuple(row[name] for name in columns) for row in sorted(df.collect())]


def test_latest_row_is_selected_by_load_then_folder_then_file_then_row_number(spark):
    rows = [
        {"bike_id": "load", "status": "wins", "load": 2},
        {"bike_id": " load ", "_source_file": "bikes/incremental/z.csv"},
        {
            "bike_id": "folder",
            "status": "wins",
            "_source_file": "bikes/incremental/a.csv",
        },
        {"bike_id": "folder", "_source_file": "bikes/master/z.csv"},
        {"bike_id": "file", "status": "wins", "_source_file": "bikes/master/b.csv"},
        {"bike_id": "file"},
        {"bike_id": "position"},
        {"bike_id": "position", "status": "wins"},
        {"bike_id": "  "},
        {"bike_id": None},
    ]
    latest_df = get_latest_rows(make_raw_df(spark, BIKES, rows), BIKES).select(
        "bike_id", "status"
    )
    assert_same_rows(
        latest_df, [(key, "wins") for key in ("load", "folder", "file", "position")]
    )


def test_unparseable_station_coordinates_pass_validation(spark):
    coordinates = [("90", "-180"), ("91", "181"), ("0", "181"), ("abc", "0")]
    stations_df = records(
        spark,
        STATIONS,
        [{"latitude": lat, "longitude": lon} for lat, lon in coordinates],
    )
    assert in_order(
        stations_df, "is_valid_gps", "is_valid_record", "validation_errors"
    ) == [
        (True, True, None),
        (False, False, "INVALID_LATITUDE"),
        (False, False, "INVALID_LONGITUDE"),
        (None, True, None),
    ]


def test_bike_battery_and_odometer_validation(spark):
    bikes_df = records(
        spark,
        BIKES,
        [
            {"battery_level": level, "odometer_km": "-5"}
            for level in ("100", "101", "1000")
        ],
    )
    assert in_order(
        bikes_df,
        "is_valid_battery",
        "is_valid_record",
        "odometer_km",
        "is_valid_odometer",
    ) == [
        (True, True, 5, False),
        (False, False, 5, False),
        (None, True, 5, False),
    ]


def test_empty_email_invalidates_record_but_null_email_does_not(spark):
    users_df = records(
        spark,
        USERS,
        [{"email": email} for email in ("@.", "a.b@c", None, "", "a@b.c\n")],
    )
    expected = [
        (True, True),
        (False, False),
        (False, True),
        (False, False),
        (False, False),
    ]
    assert in_order(users_df, "is_valid_email", "is_valid_record") == expected


ONE_KM_TRIP = {"start_gps": "10,20", "end_gps": "10.00899,20"}
RULE_CASES = [
    ({}, ""),
    ({"duration_sec": "59.4"}, "ultra_short_trip"),
    ({"duration_sec": "59.5"}, ""),
    ({"duration_sec": "-1", "distance_km": "5"}, "ultra_short_trip"),
    ({**ONE_KM_TRIP, "distance_km": "1.25"}, ""),
    ({**ONE_KM_TRIP, "distance_km": "1.251"}, "gps_mismatch"),
    ({**ONE_KM_TRIP, "distance_km": "0"}, ""),
    ({**ONE_KM_TRIP, "distance_km": "-1", "duration_sec": "61"}, "gps_mismatch"),
    ({"bike_id": "flat"}, "zero_battery_ebike"),
    ({"bike_id": "recharged"}, ""),
    ({"bike_id": "hyphen"}, ""),
    ({"bike_id": ""}, ""),
    ({"duration_sec": "72", "distance_km": "1"}, ""),
    ({"duration_sec": "71", "distance_km": "1"}, "unrealistic_speed"),
    (
        {"device_info": "near", "user_id": "A", "start_time": "2025-02-01 10:00"},
        "device_reuse",
    ),
    (
        {"device_info": "near", "user_id": "", "start_time": "2025-02-02 10:59"},
        "device_reuse",
    ),
    ({"device_info": "near", "start_time": "2025-02-01 10:00"}, ""),
    ({"device_info": "far", "user_id": "A", "start_time": "2025-02-01 10:59"}, ""),
    ({"device_info": "far", "user_id": "B", "start_time": "2025-02-02 11:00"}, ""),
    ({"start_gps": "10.004999,19.995001"}, ""),
    ({"start_gps": "50,60"}, ""),
    ({"start_gps": " "}, ""),
    ({"start_gps": "10.005,20"}, "outside_geofence"),
    ({"start_gps": "no fix", "duration_sec": "5"}, "ultra_short_trip outside_geofence"),
]
LENIENT_THRESHOLDS = AnomalyThresholds(
    -1, Decimal("0.5"), 51, reuse_hours=23, geofence_degrees=Decimal("0.01")
)


def score_rule_cases(spark, limits):
    bikes = [
        {"bike_id": bike_id, "bike_type": bike_type, "battery_level": "0.004"}
        for bike_id, bike_type in {
            "flat": "eBike",
            "recharged": "ebike",
            "hyphen": "e-bike",
            "": "ebike",
        }.items()
    ]
    bikes.append({"bike_id": "recharged", "bike_type": "ebike", "battery_level": "101"})
    station_versions = [
        {"station_id": "S", "latitude": lat, "longitude": lon}
        for lat, lon in (("50", "60"), ("10", "20"))
    ]
    rentals_df = records(spark, RENTALS, [row for row, _ in RULE_CASES])
    scored_df = score_rentals(
        rentals_df,
        make_raw_df(spark, BIKES, bikes),
        make_raw_df(spark, STATIONS, station_versions),
        limits,
    )
    return sorted(scored_df.collect())


def test_anomaly_rule_boundaries(spark):
    for rental, (case, expected_flags) in zip(
        score_rule_cases(spark, DEFAULT_THRESHOLDS), RULE_CASES, strict=True
    ):
        assert [
            flag.removeprefix("flag_")
            for flag in FLAG_COLUMNS
            if rental[flag] is not False
        ] == expected_flags.split(), case
        assert (rental.anomaly_score, rental.is_high_risk) == (
            len(expected_flags.split()),
            " " in expected_flags,
        ), case


def test_anomaly_thresholds_are_configurable(spark):
    """Lenient thresholds flag only the negative distance, the empty battery and the unparseable GPS position."""
    flagged_rentals = [
        rental
        for rental in score_rule_cases(spark, LENIENT_THRESHOLDS)
        if rental.anomaly_score
    ]
    actual = [
        (rental.is_valid_distance, rental.bike_id, rental.start_gps)
        for rental in flagged_rentals
    ]
    assert actual == [
        (False, None, "10,20"),
        (None, "flat", None),
        (None, None, "no fix"),
    ]


def test_trip_attributes(spark):
    trips = [
        {
            "duration_sec": "1",
            "distance_km": "5",
            "price": "49.99",
            "start_time": "2024-12-30 23:59",
        },
        {"duration_sec": "0", "distance_km": "5", "price": "-50"},
        {"duration_sec": "9999999999", "price": "150"},
        {"duration_sec": "1", "distance_km": "9999999"},
    ]
    facts_df = with_trip_attributes(records(spark, RENTALS, trips))
    assert in_order(
        facts_df,
        "duration_min",
        "speed_kmh",
        "revenue_bucket",
        "day_of_week",
        "week_of_year",
    ) == [
        (Decimal("0.02"), 18_000, "LOW", "Mon", 1),
        (0, None, "MEDIUM", None, None),
        (None, None, "HIGH", None, None),
        (Decimal("0.02"), None, "PREMIUM", None, None),
    ]


def test_station_utilization_imputes_null_durations_with_the_mean(spark):
    stations_df = records(
        spark, STATIONS, [{"capacity": capacity} for capacity in ("1", "1", "0", "1")]
    )
    rentals = [("K00", 1152), ("K01", 721), ("K01", None), ("K02", 10)]
    facts_df = make_df(
        spark, "start_station_id string, duration_min decimal(10,2)", rentals
    )
    metric_columns = (
        "estimated_utilization_pct",
        "station_availability_score",
        "availability_status",
    )
    assert in_order(
        kpis.station_availability(facts_df, stations_df), *metric_columns
    ) == [
        (80, 20, "MONITOR"),
        (Decimal("100.14"), 0, "REBALANCE_NEEDED"),
        (None, None, "HEALTHY"),
        (None, None, "HEALTHY"),
    ]


@pytest.mark.parametrize(
    ("report", "column", "share"),
    [
        (kpis.average_revenue, "revenue_share_pct", "33.33"),
        (kpis.revenue_shares, "channel_share_pct", "50.00"),
    ],
)
def test_only_average_revenue_kpi_counts_channel_once_per_plan(
    spark, report, column, share
):
    sales = [("app", "a", "50"), ("app", "b", "50"), ("kiosk", "a", "100")]
    rentals_df = records(
        spark,
        RENTALS,
        [dict(zip(("channel", "plan_type", "price"), sale)) for sale in sales],
    )
    facts_df = with_trip_attributes(rentals_df).selectExpr("*", "false AS is_high_risk")
    assert_same_rows(report(facts_df).select(column), [(Decimal(share),)] * 3)
