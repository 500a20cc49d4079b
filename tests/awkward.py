"""Synthetic edge-case rows for every rule: few distinct keys, many duplicates, and values on or near each boundary.

All names, addresses and numbers here are fictitious, and much of the text is intentionally malformed.
"""

from collections.abc import Iterator
from datetime import datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from spokehouse.feeds import BIKES, FEEDS, RENTALS, STATIONS, USERS, Feed
from tests.support import day, raw_table


def _make_ids(prefix: str, count: int) -> list[str]:
    clean_ids = [f"{prefix}{i}" for i in range(count)]
    return [
        *clean_ids,
        *clean_ids,
        f" {prefix}1 ",
        f"{prefix.lower()}1",
        f"{prefix}1\t",
        f"{prefix}\U0001f6b2",
        f"{prefix}ﬁ",
    ]


_DATES = [
    *(
        "2024-12-01",
        "2024-11-30",
        "02/14/2025",
        "05-jan-2025",
        "2025-03-01",
        "2025-03-02",
    ),
    *("0001-01-01", "10/10/1582", "31-Dec-9999", "2025-02-30", "2024"),
]
_ZONES = ["Ambermoor Zone", " Dunwharf Zone", "ambermoor zone", "Gullstrand Zone", "*"]
_TIMES = [
    *(
        "2025-02-01 10:00:00",
        "2025-02-01T10:59",
        "2025-02-02 10:59:59.9999999",
        "2025-02-02T11:00:00Z",
    ),
    *(
        "2025-01-30",
        "2025-01-29 23:59:59.5",
        "2025-02-01 00:00-03:30",
        "2025-02-28 23:59:59.25",
        "2025-03-01",
    ),
    *(
        "2025-02-04 09:00",
        "2025-02-05 09:30",
        "2025-02-06 10:00",
        "2025-02-07 11:00",
        "2025-02-10 08:00",
    ),
    *(
        "2024-12-01 00:00",
        "1969-12-31 23:59:59.5",
        "2031-01-01 05:00",
        "2025-02-30 10:00",
        "2025-02-01 24:00",
        "soon",
    ),
    *("0001-01-01 00:00", "1582-10-10 12:00", "9999-12-31 23:59:59.999999"),
]
_POSITIONS = [
    *(
        "10,20",
        "10.004999,20",
        "10.005,20",
        "9.995001,19.995001",
        "10.009,20",
        "10.0091,20.0011",
        "10.0104,20.002",
    ),
    *(
        "-0.0004,-0.0004",
        "-0.0011,0.0003",
        "0,179.999",
        "0,-179.999",
        "89.9999,50",
        "47.315, -0.004",
        "1e1,2e1",
    ),
    *("10°,20°", "10,20,5", "91,0", "NaN,NaN", "10", ",", "\t10,20"),
]
_FIELD_VALUES = {
    STATIONS: {
        "station_id": _make_ids("S", 14),
        "station_name": ["Quay", " Quay ", "Quay", "Gate"],
        "latitude": ["10", "10.0000004", "10", "0", "90", "90.000001", "-91", "north"],
        "longitude": ["20", "20", "20.001", "180", "-180.000001", "12,5"],
        "capacity": ["1", "2", "2.4", "0", "-3", "99999.5", "1e1"],
        "neighborhood": ["Old Town", "Harbour"],
        "city_zone": _ZONES,
        "install_date": _DATES,
        "status": ["active", "ACTIVE", "active", "closed"],
    },
    BIKES: {
        "bike_id": _make_ids("B", 14),
        "bike_type": ["ebike", " EBike", "ebike", "e-bike", "classic"],
        "status": ["active", "in_service", "in service", "Available"],
        "purchase_date": _DATES,
        "last_service_date": _DATES,
        "odometer_km": ["9999.994", "9999.995", "-5", "-0.001", "NaN"],
        "battery_level": [
            "0",
            "0.004",
            "0.005",
            "24.99",
            "25",
            "100.004",
            "100.005",
            "1000",
            "-1",
            "85%",
        ],
        "firmware_version": ["v1", "v1", "v2"],
    },
    USERS: {
        "user_id": _make_ids("U", 14),
        "customer_name": [
            "ana  maria",
            "JEAN-LUC o'neil",
            "éloïse\xa0ávila",
            "олег\tп",
            "ǆon ნინო",
        ],
        "dob": _DATES,
        "gender": ["NOT STATED", "female"],
        "email": [
            "A@Example.org",
            "a@example.org ",
            "@.",
            "a@b",
            "a@b@c.example",
            "\U0001f6b2@x.example",
            "a@b.c\nd",
        ],
        "phone": ["555-010-0001", "1 555 010 0001", "12", "５５５", "none"],
        "address": ["1 Example Way", "1 Example Way", "2 Example Way"],
        "city": ["north TOWN"],
        "state": ["upper vale"],
        "region": ["Ambermoor", "Elmreach", "ambermoor", "Gullstrand"],
        "kyc_status": ["verified", "VERIFIED", "pending"],
        "registration_date": _DATES,
        "is_student": ["y", " TRUE", "no", "?"],
        "corporate_id": ["C1"],
    },
    RENTALS: {
        "rental_id": _make_ids("R", 400),
        "user_id": _make_ids("U", 16),
        "bike_id": _make_ids("B", 16),
        "start_station_id": _make_ids("S", 16),
        "end_station_id": _make_ids("S", 16),
        "start_time": _TIMES,
        "end_time": _TIMES,
        "duration_sec": [
            "59",
            "59.4",
            "59.5",
            "60",
            "71",
            "72",
            "0",
            "-1",
            "1",
            "69120",
            "9999999999",
            "1e10",
        ],
        "distance_km": [
            "1",
            "1.25",
            "0.834",
            "0",
            "-1",
            "0.0004",
            "9999999.999",
            "2 km",
        ],
        "price": ["49.99", "49.995", "150", "500", "-20", "0", "0.01", "free"],
        "plan_type": ["Casual", "ANNUAL", "annual "],
        "channel": ["App", "corporate", "Kiosk", "App\t", "straße"],
        "device_info": _make_ids("D", 60),
        "start_gps": _POSITIONS,
        "end_gps": _POSITIONS,
        "is_flagged": ["Y", "n", "1"],
    },
}
_ROW_COUNTS = {STATIONS: 70, BIKES: 90, USERS: 90, RENTALS: 1200}
_LOAD_TIMES = [
    day(2),
    day(5),
    day(9),
    datetime(2025, 2, 15),
    day(17),
    day(24),
    datetime(2025, 3, 2),
]


def generate_edge_case_rows(feed: Feed, seed: int = 0) -> Iterator[dict]:
    rng = Random(f"{feed.name}{seed}")
    for row_number in range(_ROW_COUNTS[feed]):
        row = {
            name: rng.choice([None, None, "", "  "] if rng.random() < 0.15 else values)
            for name, values in _FIELD_VALUES[feed].items()
        }
        source_file = (
            f"{feed.name}/{rng.choice(['master/z', 'master/é', 'incremental/a'])}.csv"
        )
        row |= {
            "_loaded_at": rng.choice(_LOAD_TIMES),
            "_source_file": source_file,
            "_row_number": row_number,
        }
        yield from [row] * rng.choice([1, 1, 1, 2])


def write_edge_case_inputs(
    source_dir: Path, output_dir: Path, seed: int = 0, keep_source_rows: bool = True
) -> str:
    """Copy a directory of input tables, appending edge-case rows to the raw tables or replacing their rows."""
    for feed in FEEDS:
        file_name = f"{feed.raw_table}.parquet"
        edge_cases = raw_table(feed, generate_edge_case_rows(feed, seed))
        source_tables = (
            [pq.read_table(source_dir / file_name).cast(edge_cases.schema)]
            if keep_source_rows
            else []
        )
        pq.write_table(
            pa.concat_tables([*source_tables, edge_cases]), output_dir / file_name
        )
    for file_name in ("landed_lines.parquet", "user_role_mapping.parquet"):
        pq.write_table(pq.read_table(source_dir / file_name), output_dir / file_name)

    rng = Random(seed)
    stock = pq.read_table(source_dir / "station_stock.parquet")
    timestamps = [
        datetime(2025, 1, 31),
        datetime(2025, 2, 1),
        datetime(2025, 2, 1, 0, 0, 1),
        None,
    ]
    column_values = (_make_ids("S", 12), timestamps, [-1, 0, 1, 2, 5, None])
    stock_rows = [
        dict(zip(stock.column_names, map(rng.choice, column_values))) for _ in range(60)
    ]
    edge_cases = pa.Table.from_pylist(stock_rows, stock.schema)
    pq.write_table(
        pa.concat_tables([stock, edge_cases]), output_dir / "station_stock.parquet"
    )
    return str(output_dir)
