"""Small input tables of edge-case rows. All data, including the malformed lines, is synthetic."""

from __future__ import annotations

import itertools
import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, make_trip_line
from tilewright.sources.tables import SCHEMAS, table_path

BIG_ID = 2**62
HOT_POSITION = (34.0, -112.0)
INVALID_POSITIONS = [
    (None, -112.0),
    (34.0, None),
    (nan, -112.0),
    (34.0, nan),
    (inf, -112.0),
    (34.0, -inf),
    (None, None),
]
INVALID_NUMBER_STRINGS = [
    "",
    " ",
    "NaN",
    "Infinity",
    "-Infinity",
    "1e999",
    "34f",
    "34d",
    "0x22",
    '"34"',
    "3 4",
    "1_0",
    ".",
    "e5",
]


def write(output_dir: Path, tables: Mapping[str, Sequence]) -> str:
    """Write every input table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def generate_edge_case_rows(seed: int = 0) -> dict[str, list]:
    rng = random.Random(seed)
    landmarks = _generate_landmarks(rng)
    areas = _generate_corners(rng, 40)
    trips = _generate_trips(rng)
    query_positions = (
        [_random_position(rng) for _ in range(30)]
        + INVALID_POSITIONS
        + [(-80.0, 179.9), (90.0, 0.0), (1e6, -1e6), (0.0, -0.0)]
    )
    zones = [
        (40.5, -74.25, 40.9, -73.7),
        (40.76, -73.98, 40.74, -74.0),
        (40.74, -74.0, 40.76, -73.98),
    ]
    zones += [
        (40.76, -73.98, 40.8, -73.9),
        (40.75, -73.99, 40.75, -73.99),
        (0, 0, 1, 1),
        (nan, 0, 50, -80),
    ]
    stands = [
        (40.75, -73.99),
        (40.75, -73.99),
        (40.5, -74),
        (40.625, -74),
        (40.875, -74),
        (0, 0),
        (nan, -74),
    ]
    return {
        "landmarks": landmarks,
        "landmark_changes": _generate_changes(rng, [row[0] for row in landmarks]),
        "postal_areas": [
            (BIG_ID - i, *corners, rng.choice(["10001", "", None]))
            for i, corners in enumerate(areas)
        ],
        "query_windows": [
            (i, x1, x2, y1, y2)
            for i, (x1, y1, x2, y2) in enumerate(
                [*_generate_corners(rng, 20), _WORLD_BOUNDS]
            )
        ],
        "query_points": [
            (
                i,
                x,
                y,
                rng.choice([None, -1, 0, 1, 3, 150, 2**31 - 1]),
                rng.choice([None, nan, inf, -1, 0, 0.125, 500]),
            )
            for i, (x, y) in enumerate(query_positions)
        ],
        "city_zones": [(10 - i, "zone", *corners) for i, corners in enumerate(zones)],
        "taxi_stands": [
            (10 - i, "stand", *position) for i, position in enumerate(stands)
        ],
        "taxi_trips": trips,
        "trip_lines": _assign_lines_to_files(_generate_trip_lines(trips)),
        "point_lines": _assign_lines_to_files(
            [f"{x},{y}" for _, x, y, *_ in landmarks]
            + [f"{text},-112" for text in INVALID_NUMBER_STRINGS]
            + [
                "x,y",
                "",
                "   ",
                "34",
                "34;-112",
                " 3.4E+1 , -112. ,a,b",
                '+34,-.112e3,"a',
                "#1,2",
            ]
            + ["34,-112" + "," * 30000]
        ),
        "rect_lines": _assign_lines_to_files(
            [",".join(map(str, corners)) for corners in areas]
            + [f"33,-113,35,{text}" for text in INVALID_NUMBER_STRINGS]
            + ["", "1,2,3", "35,-111,33,-113,name", "33,-111,35,-113"]
        ),
    }


_WORLD_BOUNDS = (-1e300, -1e300, 1e300, 1e300)


def _random_position(rng: random.Random) -> tuple[float, float]:
    """Return ``HOT_POSITION`` a third of the time, otherwise a grid point, to produce distance ties and boundary cases."""
    if rng.random() < 1 / 3:
        return HOT_POSITION
    step = rng.choice([1 / 8, 1 / 512])
    return 34.0 + rng.randint(-8, 8) * step, -112.0 + rng.randint(-8, 8) * step


def _generate_landmarks(rng: random.Random) -> list[tuple]:
    positions = [_random_position(rng) for _ in range(400)] + INVALID_POSITIONS
    positions += [
        (32.99, -113.79),
        (35.08, -109.73),
        (35.08, -113.79),
        (35.08, -113.79),
        (35.080001, -113.79),
    ]
    positions += [
        (0.0, 0.0),
        (-0.0, -0.0),
        (-112.0, 34.0),
        (-80.0, -179.9),
        (-0.5, -0.5),
        (4000.0, -4000.0),
    ]
    categories = [None, "", " ", "park", " Park ", "PARK", "lake", "école", "Zoo"]
    ids = rng.sample(range(-50, 1000), len(positions))
    return [
        (i, x, y, rng.choice(categories), rng.choice([None, "a", "森" * 50]))
        for i, (x, y) in zip(ids, positions)
    ]


def _generate_corners(rng: random.Random, count: int) -> list[tuple]:
    corners = [(*_random_position(rng), *_random_position(rng)) for _ in range(count)]
    corners += [corners[0]] * (count // 2) + [
        (33.0, -113.0, *invalid_position) for invalid_position in INVALID_POSITIONS
    ]
    return corners + [
        (34.5, -179.6, 34.625, 179.6),
        (0, 0, 0, 0),
        (-1, -1, -0.0, -0.0),
        (9e3, 9e3, 9e4, 9e4),
    ]


def _generate_changes(rng: random.Random, existing_ids: Sequence[int]) -> list[tuple]:
    changes = []
    for change_id in rng.sample(range(1000), 240):
        point_id = (
            existing_ids[0]
            if rng.random() < 1 / 3
            else rng.choice([*existing_ids[-30:], BIG_ID, BIG_ID + 1])
        )
        changed_ts = datetime(2015, rng.randint(1, 3), 8, 2, rng.choice([0, 30]))
        position = (
            rng.choice(INVALID_POSITIONS)
            if rng.random() < 0.1
            else _random_position(rng)
        )
        is_delete = rng.random() < 0.2
        category = rng.choice([None, "new"])
        changes.append(
            (change_id, point_id, changed_ts, is_delete, *position, category, None)
        )
    return changes + rng.sample(changes, 40)


def _generate_trips(rng: random.Random) -> list[dict]:
    edge_case_locations = [
        (40.5, -74.25),
        (40.9, -73.7),
        (40.76, -73.98),
        (40.75, -74.0),
        (40.900001, -74.0),
        (0.0, 0.0),
    ]
    edge_case_locations += [(-74.0, 40.7), (None, -74.0), (nan, -74.0), (40.7, inf)]
    edge_case_times = [
        None,
        datetime(2010, 1, 1),
        datetime(2016, 2, 29, 12),
        datetime(1969, 12, 31, 23, 59, 59, 500000),
    ]
    edge_case_times += [datetime(2015, 3, 31, 23, 59, 59), datetime(2015, 4, 1)]
    # DST transitions in New York: the first local time does not exist and the second is ambiguous.
    edge_case_times += [datetime(2015, 3, 8, 2, 30), datetime(2015, 11, 1, 1, 30)]
    durations = [
        timedelta(seconds=seconds) for seconds in (-5, 59.9, 60, 900, 10800.5, 86000)
    ]

    def random_location() -> tuple:
        typical_location = (rng.gauss(40.75, 0.02), rng.gauss(-73.98, 0.02))
        return rng.choices(
            [(40.75, -73.99), rng.choice(edge_case_locations), typical_location],
            [2, 1, 3],
        )[0]

    trips = []
    for trip_id, revision in rng.sample(
        list(itertools.product(range(400), (1, 2, 3))), 600
    ):
        typical_ts = datetime(2015, 1, 1) + timedelta(seconds=rng.randrange(90 * 86400))
        pickup_ts = rng.choices(
            [datetime(2015, 3, 7, 12), rng.choice(edge_case_times), typical_ts],
            [1, 1, 6],
        )[0]
        start_ts = pickup_ts or typical_ts
        trips.append(
            {
                "trip_id": BIG_ID + trip_id % 3 * 2**20 + trip_id,
                "revision": revision,
                "cab_id": rng.choice([None, 0, 0, rng.randrange(50)]),
                "pickup_ts": pickup_ts,
                "dropoff_ts": rng.choice(
                    [None, *(start_ts + duration for duration in durations)]
                ),
                "received_ts": start_ts
                + timedelta(hours=rng.choice([-1, 1, 24, 24.001, 240])),
                "passengers": rng.choice([None, -1, 0, 1, 2, 6, 2**31 - 1]),
                "fare": rng.choice([None, nan, inf, -3.0, 99999.5, rng.uniform(3, 60)]),
                **dict(
                    zip(
                        ("pickup_lat", "pickup_lon", "dropoff_lat", "dropoff_lon"),
                        random_location() + random_location(),
                    )
                ),
            }
        )
    return trips + rng.sample(trips, 50)


def _generate_trip_lines(trips: Sequence[dict]) -> list[str]:
    timestamps = [
        "2015/01/02 03:04:05",
        "2015-01/02 03:04:05",
        "2015-02-30 00:00:00",
        "2015-01-02T03:04:05",
    ]
    timestamps += ["1/15/2015 10:00"]
    timestamps += [
        "",
        "2015-01-32 00:00:00",
        "0000-00-00 00:00:00",
        "2015-1-2 3:04:05",
        "2015-01-02 24:00:00",
        "2015-01-02",
    ]
    timestamps += [
        "2015-01-02 03:04:60",
        " 2015-01-02 03:04:05",
        "a  b\t7",
        "2015-01-99999999999 00:00:00",
        "2015-01-2.0 0",
    ]
    return (
        [
            make_trip_line(
                str(trip["pickup_ts"]), trip["pickup_lon"], trip["pickup_lat"]
            )
            for trip in trips
        ]
        + [make_trip_line(timestamp) for timestamp in timestamps]
        + [make_trip_line(lat=text) for text in [*INVALID_NUMBER_STRINGS, " 4.07E1 "]]
        + [
            make_trip_line(vendor=vendor)
            for vendor in [
                "VendorID",
                "vendorid",
                " VendorID",
                "",
                " ",
                '"a',
                "#",
                "\\",
            ]
        ]
        + [
            "",
            " \t ",
            "VendorID",
            ",,,,,,",
            ",,,,,",
            "1,2015-01-02 03:04:05,,,,-74,40.7",
        ]
    )


def _assign_lines_to_files(lines: Sequence[str]) -> list[tuple]:
    file_names = ["a.csv", "b c+d%20.csv", "_2015/e=[1]*.csv", "a.csv"]
    return [
        (i, file_names[i % len(file_names)], i + 1, line)
        for i, line in enumerate(lines)
    ]
