"""Check reports on ten synthetic rides against hand-calculated results.

The rides differ only in distance, fare and week, except that "b" is a different product. The train/test split orders
them alphabetically, so "a" and "b" are the test records. Their five nearest training records are "c" to "g" (mean fare
14) and "f" to "j" (mean fare 33.20), respectively.
"""

import hashlib
import math
from itertools import count

import pytest

from tabknn.plans import features, monitoring, predictions, previews, resemblance
from tabknn.streaming import ingest
from tests.made_up import (
    MONDAY,
    SAMPLE_READING,
    SAMPLE_RIDE,
    SECONDS_PER_WEEK,
    csv_line,
    write_tables,
)

# (distance in miles, fare, week offset)
TRIPS = {
    "a": (0, 10, 1),
    "b": (100, 50, 1),
    "c": (1, 8, 0),
    "d": (3, 12, 0),
    "e": (7, 14, 0),
    "f": (15, 16, 0),
    "g": (31, 20, 0),
    "h": (63, 30, 0),
    "i": (90, 40, 1),
    "j": (96, 60, 1),
}


def ride(position, letter):
    candidate_ids = (f"{letter}-{n}" for n in count())
    ride_id = next(
        i
        for i in candidate_ids
        if hashlib.md5(f"42:{i}".encode()).hexdigest()[0] == str(position)
    )
    miles, fare, week = TRIPS[letter]
    overrides = {
        "id": ride_id,
        "distance": miles,
        "price": fare,
        "time_stamp": (MONDAY + week * SECONDS_PER_WEEK) * 1000,
    }
    return SAMPLE_RIDE | overrides | {"name": "Van" if letter == "b" else "Basic"}


RIDES = {letter: ride(position, letter) for position, letter in enumerate(TRIPS)}
UPDATED_RIDE = RIDES["c"] | {
    "distance": 2,
    "price": 9,
    "time_stamp": (MONDAY + 2 * SECONDS_PER_WEEK) * 1000,
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    def to_raw_lines(*rows):
        return [
            {"file_name": "day.csv", "line_no": n, "raw_line": csv_line(row)}
            for n, row in enumerate(rows, 1)
        ]

    quay_readings = [
        SAMPLE_READING | {"time_stamp": MONDAY + seconds}
        for seconds in (0, 30, SECONDS_PER_WEEK + 900)
    ]
    tables = {
        "cab_rides": [*RIDES.values(), UPDATED_RIDE],
        "weather_readings": [
            *quay_readings,
            SAMPLE_READING | {"location": "Mill", "temp": 40.5},
            SAMPLE_READING | {"location": "Pier", "temp": None},
        ],
        "withdrawn_rides": [
            RIDES["c"],
            RIDES["d"],
            RIDES["e"] | {"destination": "Mil"},
            UPDATED_RIDE | {"name": "basic"},
        ],
        "ride_lines": to_raw_lines(
            RIDES["a"] | {"price": 11}, SAMPLE_RIDE | {"id": "z"}
        ),
        "weather_lines": to_raw_lines(
            SAMPLE_READING | {"time_stamp": MONDAY - SECONDS_PER_WEEK},
            SAMPLE_READING | {"location": "Yard"},
        ),
        "fare_requests": [
            SAMPLE_RIDE | {"request_id": 1, "distance": 95},
            SAMPLE_RIDE | {"request_id": 2, "distance": 200, "name": "New"},
        ],
    }
    data_dir = write_tables(tmp_path_factory.mktemp("worked"), tables)

    def collect_rounded_rows(report, *columns):
        rows = report(spark, data_dir).selectExpr(*columns or "*").collect()
        return {
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        }

    return collect_rounded_rows


def test_absolute_error_per_record(result):
    training_rows = {(letter, None, None) for letter in "cdefghij"}
    actual = result(predictions.abs_error, "left(id, 1)", "prediction", "abs_error")
    assert actual == {("a", 14, 4), ("b", 33.2, 16.8), *training_rows}


def test_only_distance_and_product_features_contribute(result):
    # Over the training rides, the squared distances sum to 22,530 and the squared differences from 100 miles to 41,330.
    actual = result(
        features.distance_contributions, "feature", "mean_term", "term_share"
    )
    assert {row for row in actual if row[1]} == {
        ("distance", (22_530 + 41_330) / 16, 1),
        ("name", 0.5, 1),
    }


def test_preview_returns_first_rows_of_each_stage(result):
    assert result(previews.stage_preview) == {
        ("distances", 1, "a", 10, 8, 0.6429),
        ("distances", 2, "a", 10, 12, 1.9286),
        ("distances", 3, "a", 10, 14, 4.5),
        ("distances", 4, "a", 10, 16, 9.6429),
        ("radii", 1, "a", None, None, 19.9286),
        ("radii", 2, "b", None, None, 54.7143),
        *(
            ("neighbors", n, "a", 10, fare, None)
            for n, fare in enumerate([8, 12, 14, 16], 1)
        ),
        ("predictions", 1, "a", 10, 14, None),
        ("predictions", 2, "b", 50, 33.2, None),
    }


def test_upserts_report_outcome_per_row(result):
    unchanged_rides = {(letter, "kept") for letter in "bcdefghij"}
    expected_rides = {("a", "replaced"), ("z", "inserted"), *unchanged_rides}
    assert result(ingest.ride_table_upsert, "left(id, 1)", "outcome") == expected_rides
    expected_locations = {
        ("Quay", "replaced"),
        ("Mill", "kept"),
        ("Pier", "kept"),
        ("Yard", "inserted"),
    }
    assert (
        result(ingest.weather_lookup_upsert, "location", "outcome")
        == expected_locations
    )


def test_withdrawal_is_compared_with_most_similar_ride_with_same_id(result):
    single_mismatch_ratio = round(1 / 9, 6)
    actual = result(resemblance.mismatch_ratio, "left(id, 1)", "mismatch_ratio")
    assert actual == {
        ("c", 0),
        ("c", single_mismatch_ratio),
        ("d", 0),
        ("e", single_mismatch_ratio),
    }


def test_missing_temperature_is_imputed_with_neighbor_mean(result):
    actual = result(
        monitoring.impute_weather_job,
        "location",
        "temp",
        "rain",
        "n_missing",
        "n_neighbors",
    )
    assert actual == {
        ("Quay", 48.5, 0, 0, 0),
        ("Mill", 40.5, 0, 0, 0),
        ("Pier", 46.5, 0, 1, 4),
    }


def test_detects_drift_from_long_trips_and_unseen_product(result):
    actual = result(monitoring.request_drift_report, "feature", "drift", "n_outside")
    assert len(actual) == 14 and {row for row in actual if row[1]} == {
        ("distance", 0.8, 1),
        ("name", 0.5, 1),
    }
