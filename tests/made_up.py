"""Small synthetic tables for the tests. Malformed lines are intentional."""

from __future__ import annotations

import random
from collections.abc import Mapping, Sequence
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_FLOAT = pa.float32()
_DOUBLE = pa.float64()
_INT = pa.int32()
_LONG = pa.int64()
_TRIP_FIELDS = {
    "distance": _FLOAT,
    "cab_type": _TEXT,
    "time_stamp": _LONG,
    "destination": _TEXT,
    "source": _TEXT,
}
_RIDE_FIELDS = _TRIP_FIELDS | {
    "price": _DOUBLE,
    "surge_multiplier": _DOUBLE,
    "id": _TEXT,
    "product_id": _TEXT,
    "name": _TEXT,
}
_MEASURE_FIELDS = dict.fromkeys(
    ["temp", "clouds", "pressure", "rain", "humidity", "wind"], _FLOAT
)
_READING_FIELDS = {
    "temp": _FLOAT,
    "location": _TEXT,
    "clouds": _FLOAT,
    "pressure": _FLOAT,
    "rain": _FLOAT,
}
_READING_FIELDS |= {"time_stamp": _LONG, "humidity": _FLOAT, "wind": _FLOAT}
_PROBE_FIELDS = {
    "probe_id": _LONG,
    "distance": _FLOAT,
    "cab_type": _TEXT,
    "day": _TEXT,
    "hour": _INT,
    "destination": _TEXT,
}
_PROBE_FIELDS |= {
    "source": _TEXT,
    "surge_multiplier": _DOUBLE,
    "name": _TEXT,
    **_MEASURE_FIELDS,
}
_LINE_FIELDS = {"file_name": _TEXT, "line_no": _LONG, "raw_line": _TEXT}

SCHEMAS = {
    "cab_rides": _RIDE_FIELDS,
    "withdrawn_rides": _RIDE_FIELDS,
    "weather_readings": _READING_FIELDS,
    "ride_lines": _LINE_FIELDS,
    "weather_lines": _LINE_FIELDS,
    "fare_requests": {
        "request_id": _LONG,
        **_TRIP_FIELDS,
        "surge_multiplier": _DOUBLE,
        "product_id": _TEXT,
        "name": _TEXT,
    },
    "probe_trips": _PROBE_FIELDS,
    "part": {
        "p_partkey": _LONG,
        **dict.fromkeys(["p_name", "p_brand", "p_type"], _TEXT),
        "p_size": _INT,
        "p_retailprice": _DOUBLE,
    },
    "embeddings": {"vec_id": _LONG, "embedding": pa.list_(_FLOAT), "label": _INT},
}

# Monday 2023-10-23, midnight at UTC-5.
MONDAY = 1_698_037_200
SECONDS_PER_WEEK = 604_800

SAMPLE_RIDE = dict(
    zip(
        _RIDE_FIELDS,
        (2.5, "Kite", MONDAY * 1000, "Mill", "Quay", 12.5, 1.0, "a-1", "p1", "Basic"),
    )
)
SAMPLE_READING = dict(
    zip(_READING_FIELDS, (48.5, "Quay", 0.75, 1011.5, None, MONDAY + 900, 0.5, 7.25))
)

_LOCATIONS = ["Quay"] * 6 + [
    "Mill",
    "Mill",
    "Café",
    "Café",
    "quay",
    " Quay",
    'O\'Hara "Yard"',
    "",
    None,
]
_ID_PREFIXES = ["a", "B", "ride-2023-000000", "～", "\U0001f695", ""]

_MALFORMED_RIDE_LINES = [
    ",".join(_RIDE_FIELDS),
    "",
    "   ",
    "\t",
    "1;Kite;5;Mill;Quay;7;1;x;p;Basic",
    '1,Kite,5,"Mill, side door",Quay,7,1,x,p,Basic',
    "1,Kite,5,Mill",
    ",,,,,,,,,",
    *(
        f"1,Kite,{time},Mill,Quay,7,1,t{time},p,"
        for time in ("1.7E12", "+5", "-5", " 5", "9223372036854775808", "٥")
    ),
    *(
        f"{x},Kite,5,Mill,Quay,{x},1,n{x},p,Go"
        for x in ("NaN", "1e39", "1e999", "1e-60", ".5", "5.", ".", "1f", "5 ")
    ),
]
_MALFORMED_READING_LINES = [
    ",".join(_READING_FIELDS),
    " ",
    "40,Quay,1,1000,,5,0.5,",
    "x,Quay,1,1000,,y,0.5,1",
    "Infinity,Quay,1,1,1,1,1,1",
]


def write_tables(output_dir: Path, rows_by_table: Mapping[str, Sequence[dict]]) -> str:
    """Write every table as Parquet and return the output directory. Tables without given rows are written empty."""
    for name, columns in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), pa.schema(columns)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def csv_line(row: Mapping[str, object]) -> str:
    """Format a ride or weather reading as a raw CSV line."""
    return ",".join("" if value is None else str(value) for value in row.values())


def _make_archive_rows(lines: Sequence[str], file_names: Sequence[str]) -> list[dict]:
    return [
        {
            "file_name": file_names[i % len(file_names)],
            "line_no": 1 + i // len(file_names),
            "raw_line": line,
        }
        for i, line in enumerate(lines)
    ]


def make_single_row_tables() -> dict[str, list[dict]]:
    """Return one row for each table except ``withdrawn_rides``."""
    return {
        "cab_rides": [SAMPLE_RIDE],
        "weather_readings": [SAMPLE_READING],
        "ride_lines": _make_archive_rows([csv_line(SAMPLE_RIDE)], ["rides.csv"]),
        "weather_lines": _make_archive_rows(
            [csv_line(SAMPLE_READING)], ["weather.csv"]
        ),
        "fare_requests": [SAMPLE_RIDE | {"request_id": 1}],
        "probe_trips": [{"probe_id": 1}],
        "part": [{"p_partkey": 1, "p_retailprice": 5.0}],
        "embeddings": [{"vec_id": 1, "embedding": [1.0, 2.0], "label": 1}],
    }


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate up to a few hundred rows per table, with low-cardinality values to force ties and identical features in a third of the rides."""
    rng = random.Random(seed)

    def sample_value(common_values: Sequence, *edge_cases: object) -> object:
        return rng.choice(edge_cases if rng.random() < 0.08 else common_values)

    def sample_epoch_seconds() -> int:
        day_start = (
            MONDAY + SECONDS_PER_WEEK * rng.randrange(6) + 86_400 * rng.choice([0, 6])
        )
        return day_start + rng.choice([0, 1799, 1800, 45_000, 86_399])

    def make_ride(i: int) -> dict:
        base_ride = SAMPLE_RIDE | {
            "id": sample_value(
                [f"{rng.choice(_ID_PREFIXES)}{i}-x"],
                None,
                "",
                "twice",
                "TWICE",
                "again",
            ),
            "price": sample_value(
                [half_units / 2 for half_units in range(10, 80)],
                None,
                nan,
                inf,
                0.0,
                -0.5,
                -1.0,
                -7.5,
                400.0,
            ),
        }
        if i % 3 == 0:
            return base_ride
        return base_ride | {
            "distance": sample_value(
                [0.44, 1.5, 2.5, 3.5, 42.42], None, nan, -inf, 0.0, -1.0
            ),
            "cab_type": sample_value(["Kite", "Lark"], None, "kite"),
            "time_stamp": sample_value(
                [sample_epoch_seconds() * 1000 + 999],
                None,
                0,
                -1,
                sample_epoch_seconds(),
                2**62,
            ),
            "destination": rng.choice(_LOCATIONS),
            "source": rng.choice(_LOCATIONS),
            "surge_multiplier": sample_value([1.0, 1.0, 1.25], None, nan, 3.0),
            "name": sample_value(["Basic", "Plush", "Van"], None, "", f"Rare {i}"),
        }

    def make_reading() -> dict:
        return SAMPLE_READING | {
            "temp": sample_value([39.99, 40.0, 48.5, 55.0], None, nan, -99.0),
            "location": rng.choice(_LOCATIONS),
            "pressure": sample_value([1011.5, 1012.14], None),
            "rain": sample_value([None, None, 0.01, 0.1, 0.009], -0.5, inf),
            "time_stamp": sample_value(
                [sample_epoch_seconds()], None, 0, -1, 2**62, -(2**62)
            ),
            "wind": sample_value([0.0, 7.25, 11.3], None, nan),
        }

    def make_embedding() -> list | None:
        vector = [
            rng.randint(-3, 3) + rng.randint(0, 99) / 128
            for _ in range(rng.choice([4, 4, 4, 20]))
        ]
        return sample_value(
            [vector, vector, [1.0, 2.0, 0.0, 2.0]],
            None,
            [],
            [0.0] * 4,
            [1.0, None, 1.0, 1.0],
            [nan] * 4,
        )

    def add_duplicates(rows: list[dict]) -> list[dict]:
        return rows + rng.sample(rows, len(rows) // 10)

    rides = add_duplicates([make_ride(i) for i in range(450)])
    readings = add_duplicates([make_reading() for _ in range(200)])
    ride_lines = [
        csv_line(row) for row in rides[:60] + [make_ride(i) for i in range(400, 800)]
    ]
    weather_lines = [
        csv_line(row) for row in readings[:20] + [make_reading() for _ in range(150)]
    ]
    return {
        "cab_rides": rides,
        "weather_readings": readings,
        "withdrawn_rides": add_duplicates(
            [
                row | {"distance": -0.0} if row["distance"] == 0 else row
                for row in rides[::2]
            ]
            + [row | {"destination": ""} for row in rides[1::8]]
        ),
        "ride_lines": _make_archive_rows(
            ride_lines[:100], ["rides-1.csv", "_r=2 %41+é/*.csv"]
        )
        + _make_archive_rows(
            ride_lines[100:] + _MALFORMED_RIDE_LINES, ["rides-3.csv", "007"]
        ),
        "weather_lines": _make_archive_rows(weather_lines[:50], ["weather-1.csv"])
        + _make_archive_rows(
            _MALFORMED_READING_LINES + weather_lines[50:], ["weather-2.csv", ""]
        )
        + _make_archive_rows(["", " "], ["blank.csv"]),
        "fare_requests": add_duplicates(
            [make_ride(i) | {"request_id": i} for i in range(90)]
        ),
        "probe_trips": [
            {"probe_id": 0, "surge_multiplier": 0.0},
            *(
                make_ride(i)
                | make_reading()
                | {"probe_id": i, "day": "MONDAY", "hour": i}
                for i in range(1, 6)
            ),
        ],
        "part": [
            {
                "p_partkey": i,
                "p_name": sample_value(["bolt", "ring"], None, "", "Bolt"),
                "p_brand": rng.choice("AB"),
                "p_type": sample_value(["small", "large"], None),
                "p_size": sample_value(range(1, 20), None, 2**31 - 1, -(2**31)),
                "p_retailprice": sample_value(
                    [900.1, 950.25, 1000.0], None, nan, inf, 0.0, 1e18
                ),
            }
            for i in range(250)
        ],
        "embeddings": [
            {"vec_id": -1, "embedding": [1.0], "label": 0},
            *(
                {
                    "vec_id": i,
                    "embedding": make_embedding(),
                    "label": sample_value([0, 1, 2], None),
                }
                for i in range(250)
            ),
        ],
    }
