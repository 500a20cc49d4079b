"""Report tests that compare results on a small synthetic dataset with hand-calculated values."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from spokehouse.plans.catalog import discover_queries
from tests.support import assert_same_rows, day, write_inputs


def rows_to_dicts(fields: str, *rows) -> list[dict]:
    return [dict(zip(fields.split(), row)) for row in rows]


STATIONS = rows_to_dicts(
    "station_id city_zone latitude longitude capacity",
    ("N", "North", "10", "20", "2"),
    ("S", "South", "11", "20", "5"),
    ("X", "North", "91", "181", "5"),
)
BIKES = rows_to_dicts(
    "load bike_id bike_type status last_service_date odometer_km battery_level",
    (1, "flat", "ebike", "active", "2025-02-01", "100", "0"),
    (1, "good", "classic", "active", "2024-12-01", "9999"),
    (1, "worn", "classic", "repair", "2024-11-30", "10000"),
    (2, "good", "classic", "active", "2024-12-01", "9999"),
    (2, "worn", "classic", "active", "2024-11-30", "10000"),
    (2, "worn", "classic", "lost", "2024-11-30", "10000"),
    (2, " ", "ebike", "active", "2025-02-01", "1", "101"),
    (2, "overfull", "ebike", "active", "2025-02-01", "1", "120"),
)
USERS = rows_to_dicts(
    "user_id region registration_date email phone",
    ("ana", "Hill", None, "ana@example.org", "555-010-0001"),
    ("ben", "Hill", "2025-02-10"),
    ("dee", "Vale"),
)
TRIPS = rows_to_dicts(
    "rental_id user_id bike_id start_station_id end_station_id start_time end_time duration_sec",
    ("short", "ana", "flat", "N", "S", "2025-02-03 10:00", "2025-02-03 10:00:30", "30"),
    ("shared", "dee", "good", "N", "S", "2025-02-03 10:30", "2025-02-03 11:00", "1800"),
    ("wild", "ana", "good", "S", "N", "2025-02-04 09:00", "2025-02-04 09:10", "600"),
    ("old", "ben", "good", "X", None, "2024-12-15 08:00"),
    ("backwards", "ben", "good", "N", "S", "2025-02-20 10:00", "2025-02-20 09:00"),
)
TRIP_DETAILS = rows_to_dicts(
    "price plan_type channel device_info start_gps end_gps distance_km",
    ("10", "Casual", "App"),
    ("60", "Casual", "App", "phone", "10,20"),
    ("200", "Annual", "Kiosk", "phone", "50,50", "50,50", "10"),
    ("5", "Casual", "App"),
    ("999", "Casual", "App"),
)
LOGINS = rows_to_dicts(
    "login role_type mapped_region mapped_zone",
    ("boss", "MANAGER", None, None),
    ("analyst", "ANALYST", None, None),
    ("field", "OPS", "Hill", "North"),
    ("visitor", "ops", "Hill", "North"),
)
STOCK = rows_to_dicts(
    "station_id counted_at bikes_docked", ("N", datetime(2025, 1, 31), 2)
)

A_THIRD = Decimal("33.33")
TWO_THIRDS = Decimal("66.67")

# "short" is too short and has an empty battery, "shared" and "wild" share a device, and "wild" breaks three more rules.
EXPECTED_ANOMALIES = (4, 2, 50, 1, 1, 1, 1, 2, 1)
EXPECTED_FLEET = (3, 1, A_THIRD, 1, 1, 1, 1, 1)
EXPECTED_OVERALL = (2, 4, 2, 50, 275, 3, 2, TWO_THIRDS, A_THIRD)

# Maps each report name to the SQL that selects the part under test and its expected rows.
EXPECTED_RESULTS = {
    "kpi1_anomaly_score": (
        "SELECT * FROM {report}",
        [
            (*EXPECTED_ANOMALIES, "South", 1, 1, 100),
            (*EXPECTED_ANOMALIES, "North", 2, 1, 50),
            (*EXPECTED_ANOMALIES, None, 1, 0, 0),
        ],
    ),
    "kpi3_rider_engagement": (
        "SELECT * FROM {report}",
        [
            (3, 2, TWO_THIRDS, *region, *plan)
            for region in [("Hill", 2, 1, 50), ("Vale", 1, 1, 100)]
            for plan in [("casual", 2, 35, 2), ("annual", 1, 200, 1)]
        ],
    ),
    "kpi4_fleet_health": (
        "SELECT * EXCEPT (bike_type, status, battery_level, odometer_km, last_service_date) FROM {report}",
        [
            (*EXPECTED_FLEET, "flat", False, False, True, True, "LOW_BATTERY"),
            (*EXPECTED_FLEET, "good", True, True, True, True, "HEALTHY"),
            (*EXPECTED_FLEET, "worn", False, True, False, False, "SERVICE_OVERDUE"),
        ],
    ),
    "anomaly_rule_catalog": (
        "SELECT rule_id, hit_count, total_rentals, hit_rate_pct FROM {report}",
        [
            *((f"RULE_0{rule_number}", 1, 4, 25) for rule_number in (1, 2, 3, 4, 6)),
            ("RULE_05", 2, 4, 50),
        ],
    ),
    # Station N is full for the first 58 hours, and empty from Monday 10:30 to Tuesday 09:10.
    "station_time_availability": (
        "SELECT * FROM {report}",
        [
            ("N", 2, 2, 81_600, 208_800, 2_128_800, 88),
            ("S", 5, None, None, None, None, None),
        ],
    ),
    "station_net_flow": (
        "SELECT * FROM {report}",
        [
            ("N", date(2025, 2, 3), "North", 2, 0, -2, -2),
            ("N", date(2025, 2, 4), "North", 0, 1, 1, -1),
            ("S", date(2025, 2, 3), "South", 0, 2, 2, 2),
            ("S", date(2025, 2, 4), "South", 1, 0, -1, 1),
        ],
    ),
    "engagement_trend": (
        "SELECT * FROM {report} WHERE region = 'Hill' AND month(report_date) = 2 AND day(report_date) IN (3, 10, 11)",
        [
            (date(2025, 2, 3), "Hill", 1, 0, 0, 1, 0),
            (date(2025, 2, 10), "Hill", 1, 1, 0, 0, 100),
            (date(2025, 2, 11), "Hill", 2, 1, 1, 0, 50),
        ],
    ),
    "zone_flows": (
        "SELECT * FROM {report}",
        [
            ("North", "South", "Mon", 10, 2, 2, 70, 30),
            ("South", "North", "Tue", 9, 1, 1, 200, 600),
            (None, None, "Sun", 8, 1, 1, 5, None),
        ],
    ),
    "revenue_rollup": (
        "SELECT * FROM {report} WHERE grain IN ('TOTAL', 'ZONE') OR city_zone = 'North'",
        [
            ("TOTAL", None, None, None, 4, 3, 275, 210),
            ("ZONE", None, None, None, 1, 1, 5, 0),
            ("ZONE", "South", None, None, 1, 1, 200, 200),
            ("ZONE", "North", None, None, 2, 2, 70, 10),
            ("CHANNEL", "North", "APP", None, 2, 2, 70, 10),
            ("BUCKET", "North", "APP", "LOW", 1, 1, 10, 10),
            ("BUCKET", "North", "APP", "MEDIUM", 1, 1, 60, 0),
        ],
    ),
    "riskiest_riders": (
        "SELECT * FROM {report}",
        [("ana", "Hill", 1, 2, 2, 6, datetime(2025, 2, 4, 9))],
    ),
    "load_quality": (
        "SELECT * EXCEPT (table_name) FROM {report} WHERE table_name = 'raw_bikes'",
        [(day(1), 3, 0, 0, 3, 0, 0, 0), (day(2), 5, 1, 1, 1, 1, 1, 1)],
    ),
    "all_errors": (
        "SELECT natural_key, validation_errors, error_count FROM {report} WHERE validation_errors != ''",
        [
            ("X", "INVALID_LATITUDE|INVALID_LONGITUDE", 2),
            ("", "NULL_BIKE_ID|INVALID_BATTERY", 2),
            ("overfull", "INVALID_BATTERY", 1),
            ("backwards", "END_BEFORE_START", 1),
        ],
    ),
    "governed_kpis": (
        "SELECT * FROM {report}",
        [
            ("boss", "MANAGER", *EXPECTED_OVERALL),
            ("analyst", "ANALYST", *EXPECTED_OVERALL),
            ("field", "OPS", 1, 2, 1, 50, 70, 2, 1, 50, A_THIRD),
            ("visitor", "ops", 0, 0, 0, None, 0, 0, 0, None, A_THIRD),
        ],
    ),
    "rentals_for_zone": (
        "SELECT login, rental_id FROM {report}",
        [
            *(
                (login, rental_id)
                for login in ("boss", "analyst")
                for rental_id in ("short", "shared", "wild", "old")
            ),
            ("field", "short"),
            ("field", "shared"),
        ],
    ),
    "stations_for_zone": (
        "SELECT login, station_id, latitude, longitude FROM {report}",
        [
            *(
                (login, *station)
                for login in ("boss", "analyst")
                for station in [("N", 10, 20), ("S", 11, 20)]
            ),
            ("field", "N", 0, 0),
        ],
    ),
    "users_for_region": (
        "SELECT login, user_id, email, phone FROM {report}",
        [
            ("boss", "ana", "ana@example.org", "555-010-0001"),
            ("analyst", "ana", "a****@example.org", "****0001"),
            *(
                (login, user_id, None, None)
                for login in ("boss", "analyst")
                for user_id in ("ben", "dee")
            ),
            ("field", "ana", "****", "****"),
            ("field", "ben", "****", "****"),
        ],
    ),
}


@pytest.fixture(scope="module")
def town(tmp_path_factory) -> str:
    input_dir = tmp_path_factory.mktemp("town")
    stock_schema = pa.schema(
        {
            "station_id": pa.string(),
            "counted_at": pa.timestamp("us"),
            "bikes_docked": pa.int32(),
        }
    )
    pq.write_table(
        pa.Table.from_pylist(STOCK, stock_schema), input_dir / "station_stock.parquet"
    )
    pq.write_table(
        pa.Table.from_pylist(LOGINS), input_dir / "user_role_mapping.parquet"
    )
    rentals = [trip | details for trip, details in zip(TRIPS, TRIP_DETAILS)]
    return write_inputs(
        input_dir, stations=STATIONS, bikes=BIKES, users=USERS, rentals=rentals
    )


@pytest.fixture(scope="module")
def answers(spark, town):
    def run_report(name):
        return spark.sql(
            EXPECTED_RESULTS[name][0], report=discover_queries()[name](spark, town)
        ).collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED_RESULTS}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_hand_calculated_results(answers, name):
    assert_same_rows(answers[name].result(), EXPECTED_RESULTS[name][1])
