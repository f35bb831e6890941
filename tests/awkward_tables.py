"""Edge-case input tables. All added rows are synthetic, and many are deliberately malformed.

Values are sampled from small pools, so ties, exact boundary values and nulls often occur together.
"""

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ridemill.functions.months import monthly_file_name
from ridemill.schema import FLAGS
from tests.builders import make_trip
from tests.comparison import TABLES

MICROSECOND = 1e-6

_SOURCE_FILES = [
    *(monthly_file_name(2022, month) for month in (1, 2, 3, 3, 6, 11, 12, 12, 13)),
    "",
    "ü/..=%*",
]
_BASE_TIMESTAMPS = [
    datetime(2022, 3, 13, 2, 15),  # Nonexistent in New York (DST gap)
    datetime(2022, 3, 20, 2, 15),
    datetime(2022, 11, 6, 1, 30),  # Ambiguous in New York (DST overlap)
    datetime(2022, 2, 28),
    datetime(2022, 12, 31, 23, 45),
    datetime(2022, 1, 1),
    datetime(1969, 12, 31, 23, 59),
    datetime(1582, 10, 10, 23, 50),  # Skipped by the Gregorian calendar cutover
    datetime(9998, 12, 31, 23, 50),
]
_TIME_OFFSETS = [
    0,
    0,
    -MICROSECOND,
    30,
    60,
    60 + MICROSECOND,
    120,
    180,
    600,
    600 + MICROSECOND,
    900,
    900 + MICROSECOND,
    1500,
    2700,
    3600,
    86400,
]
_DURATIONS = [
    0,
    -60,
    MICROSECOND,
    60,
    120 + MICROSECOND,
    540,
    600,
    600,
    660,
    900,
    900,
    3600,
    86400,
    86400 + MICROSECOND,
]
_AMOUNTS = [
    None,
    math.nan,
    0.0,
    -0.0,
    -7.5,
    1.0,
    2.5,
    2.5,
    10.0,
    10.0,
    10.0,
    20.0,
    40.0,
    40.25,
    100.0,
    1e6,
]

_CSV_FILES = {
    "quoting.csv": [
        'remark,"trip_time",tips,tips,other',
        '"a ""b"", c",1,2.5,x,',
        'back\\slash,"-7","",,"q"',
        '"' + 'long "",' * 5000 + '",2,,,',
        '"open,1,2,3,4',
        'in"side,1,2,3,4',
        '"after"wards,1,2,3,4',
        " padded ,1,,,",
        '"""",,,,',
        ",,,,",
        ",,,,,",
        "",
        'remark,"trip_time",tips,tips,other',
    ],
    "numbers ü.csv": [
        "trip_time,tolls",
        *(
            f"{text},"
            for text in (
                "007",
                "-0",
                "9" * 18,
                "9" * 19,
                "1.0",
                "+1",
                " 1",
                "１",
                "1e3",
            )
        ),
        *(
            f",{text}"
            for text in (
                "1",
                "-1.50",
                "9" * 25,
                ".5",
                "5.",
                "NaN",
                "1e3",
                "1d",
                "1 ",
                "1\r",
            )
        ),
    ],
    "times.csv": [
        "pickup_datetime",
        "2022-03-13 02:30:00",
        "2020-02-29 23:59:59",
        "2021-02-29 00:00:00",
        "2021-12-01 24:00:00",
        "2021-12-01 23:59:60",
        "2021-12-01T10:00:00",
        "2021-12-01 10:00:00.5",
        "2021-12-1 10:00:00",
        "2021-12-01",
        "",
    ],
    "kinds.csv": [
        "a,b,c,d,,a",
        "1,1,2021-12-01 10:00:00,1,,",
        f"2.5,{'9' * 19},1,2,,x",
    ],
    "broken_header.csv": ['"tips,tolls', "1,2"],
    "tips.csv.csv": ["tips", "1", "1"],
}


def write_edge_case_tables(source: str, target: Path) -> None:
    rng = random.Random(7)
    tables = {name: pq.read_table(f"{source}/{name}.parquet") for name in TABLES}
    airport_id = next(
        zone["locationid"]
        for zone in tables["zones"].to_pylist()
        if zone["service_zone"] == "Airports"
    )
    trips = [
        _make_edge_case_trip(
            rng, [None, 1, 1, 2, 2, airport_id, airport_id, -5, 2**63 - 1]
        )
        for _ in range(1800)
    ]
    trips += trips[:40] * 2 + [{"source_file": monthly_file_name(2022, 4)}] * 3
    trips += [
        make_trip(4, **{name: math.inf})
        for name in ("trip_miles", "base_passenger_fare", "driver_pay", "tips")
    ]

    timestamps = [
        datetime(2023, 3, 12, 2, 30),
        datetime(2023, 3, 12, 2, 30, 0, 1),
        datetime(2024, 1, 1),
    ]
    resent_trips = [
        {
            **row,
            "published_at": rng.choice(timestamps),
            **rng.choice([{}, {}, {"tolls": 3.0}, {"source_file": "new"}]),
        }
        for row in rng.choices(trips[:300], k=400)
    ]
    later_trips = [
        {
            **row,
            "source_file": rng.choice([monthly_file_name(2023, 3), *_SOURCE_FILES]),
            "airport_fee": None,
            "trip_time": 60,
        }
        | {
            "tips": rng.choice(["1", "-2.25", "1e3", " 1", "1\n", ".5", "Infinity"]),
            "zone_surcharge": row["tolls"],
        }
        for row in trips[:80]
    ]
    csv_lines = [
        {"source_file": name, "line_no": line_no, "line_text": text}
        for name, lines in _CSV_FILES.items()
        for line_no, text in enumerate(lines, 1)
    ]
    extra_rows = {
        "trips": trips,
        "resent_trips": resent_trips,
        "later_trips": later_trips,
        "trip_csv_lines": [
            *csv_lines,
            {"source_file": "no_header.csv", "line_no": 2, "line_text": "1"},
        ],
        "zones": [
            {"locationid": -5},
            {"locationid": 8000, "borough": "Nowhere", "service_zone": "Airports"},
        ],
        "bases": [
            {
                "base_num": "B1",
                "hvfhs_license_num": "HV0005",
                "valid_to": date(2022, 12, 31),
            },
            {
                "base_num": "B1",
                "valid_from": date(2022, 3, 13),
                "valid_to": date(2022, 11, 7),
            },
            {
                "base_num": "B1",
                "hvfhs_license_num": "HV0003",
                "valid_from": date(2022, 3, 13),
                "valid_to": date(2022, 3, 20),
            },
            {"base_num": ""},
        ],
        "downloads": [
            {
                "attempt_id": 1,
                "source_file": "tripdata_2022-03.PARQUET",
                "attempted_at": timestamps[0],
                "http_status": 200,
            }
        ],
    }
    for name, table in tables.items():
        combined = pa.concat_tables(
            [table, pa.Table.from_pylist(extra_rows[name], table.schema)]
        )
        pq.write_table(combined, target / f"{name}.parquet")


def write_empty_tables(source: str, target: Path) -> None:
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{source}/{name}.parquet").empty_table(),
            target / f"{name}.parquet",
        )


def write_split_tables(source: str, target: Path, files: int = 12) -> None:
    """Write each table as a directory of part files, distributing its rows round-robin."""
    for name in TABLES:
        table = pq.read_table(f"{source}/{name}.parquet")
        table_dir = target / f"{name}.parquet"
        table_dir.mkdir()
        for part_index in range(files):
            pq.write_table(
                table[part_index::files], table_dir / f"part-{part_index:05}.parquet"
            )


def _make_edge_case_trip(rng: random.Random, zone_ids: list) -> dict:
    pickup = rng.choice(_BASE_TIMESTAMPS) + timedelta(seconds=rng.choice(_TIME_OFFSETS))
    timestamps = {
        "request_datetime": pickup - timedelta(seconds=rng.choice(_TIME_OFFSETS)),
        "pickup_datetime": pickup,
        "dropoff_datetime": pickup + timedelta(seconds=rng.choice(_DURATIONS)),
    }
    amount_cols = (
        "trip_miles",
        "base_passenger_fare",
        "tolls",
        "sales_tax",
        "airport_fee",
        "tips",
        "driver_pay",
    )
    return make_trip(
        source_file=rng.choice(_SOURCE_FILES),
        hvfhs_license_num=rng.choice(
            ["HV0003"] * 4 + ["HV0005"] * 4 + [None, " hv0003 ", "\tHV0005", "ßı😀"]
        ),
        dispatching_base_num=rng.choice(["B1"] * 6 + ["b1", "", None]),
        pulocationid=rng.choice(zone_ids),
        dolocationid=rng.choice(zone_ids),
        trip_time=rng.choice([None, 0, -5, 1, 300, 600, 900, 14400, 14401, 10**12]),
        **{
            name: None if rng.random() < 0.04 else timestamp
            for name, timestamp in timestamps.items()
        },
        **{name: rng.choice(_AMOUNTS) for name in amount_cols},
        **{
            name: rng.choice(["Y", "Y", "N", "y", "Y ", " ", "", None])
            for name in FLAGS
        },
    )
