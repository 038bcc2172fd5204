"""Test scalar SQL expressions against hand-computed values."""

from datetime import datetime, timedelta, timezone

import pytest

from tabknn.functions import distance
from tabknn.functions.clock import WEEKDAYS, EpochTimeConfig
from tabknn.functions.sqltext import literal, quote
from tabknn.functions.values import (
    bucketize,
    floor_div,
    is_finite,
    round_half_even,
    rounded_mean,
    short_id,
)


@pytest.fixture
def evaluate(spark):
    return lambda *expressions: tuple(spark.range(1).selectExpr(*expressions).first())


@pytest.mark.parametrize(
    ("clock", "time", "bucket"),
    [
        (EpochTimeConfig("s"), "1545003901", ("SUNDAY", 18, 2)),
        (EpochTimeConfig("s", slot_minutes=60), "1545003901", ("SUNDAY", 18, 1)),
        (EpochTimeConfig("ms"), "1544952607890", ("SUNDAY", 4, 2)),
        (EpochTimeConfig("s", slot_minutes=60), "1544952607890", ("THURSDAY", 17, 1)),
        (EpochTimeConfig("s"), "0", ("WEDNESDAY", 19, 1)),
        (EpochTimeConfig("ms"), "-1", ("WEDNESDAY", 18, 2)),
        (
            EpochTimeConfig("s", utc_offset_hours=9, slot_minutes=15),
            "2700",
            ("THURSDAY", 9, 4),
        ),
        (EpochTimeConfig("ms"), "nullif(id, 0)", (None, None, None)),
    ],
)
def test_weekly_bucket(evaluate, clock, time, bucket):
    assert evaluate(*clock.weekly_bucket(time)) == bucket


def test_time_expressions_match_python_datetime(spark):
    config = EpochTimeConfig("ms")
    tz = timezone(timedelta(hours=-5))
    timestamps_df = spark.range(-3 * 10**12, 3 * 10**12, 19_999_999_937)
    result = timestamps_df.selectExpr(
        "id",
        *config.weekly_bucket("id"),
        config.day_start("id"),
        config.week_start("id"),
    )
    for epoch_ms, *values in result.collect():
        local_time = datetime.fromtimestamp(epoch_ms // 1000, tz)
        midnight = local_time.replace(hour=0, minute=0, second=0)
        period_starts = [
            midnight.timestamp(),
            (midnight - timedelta(local_time.weekday())).timestamp(),
        ]
        assert values == [
            WEEKDAYS[local_time.weekday()],
            local_time.hour,
            local_time.minute // 30 + 1,
            *period_starts,
        ]


@pytest.mark.parametrize("time", [2**63 - 1, -(2**63)])
def test_extreme_timestamps_do_not_overflow(evaluate, time):
    actual = evaluate(
        floor_div(f"{time}L", 1000),
        EpochTimeConfig().date_no(f"{time}L"),
        EpochTimeConfig().weekly_bucket(f"{time}L")[1],
    )
    assert actual == (
        time // 1000,
        (time - 18_000) // 86_400,
        (time - 18_000) % 86_400 // 3600,
    )


@pytest.mark.parametrize(
    "settings", [{"unit": "us"}, {"slot_minutes": 0}, {"slot_minutes": 25}]
)
def test_epoch_time_config_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        EpochTimeConfig(**settings)


def test_rounding_is_half_to_even_on_the_binary_value(evaluate):
    expressions = (
        round_half_even(literal(value), 2) for value in (1.015, 0.545, 10.125, 10.375)
    )
    assert evaluate(*expressions) == (1.01, 0.55, 10.12, 10.38)
    assert evaluate(rounded_mean("81D", "8"), rounded_mean("0D", "0")) == (10.12, None)


def test_bucketize_lower_bounds_are_inclusive(evaluate):
    bounds = {"x": 0, "y": 18, "z": 25}
    values = ("-1", "0", "18", "99", "double('nan')", "double(NULL)")
    assert evaluate(*(bucketize(value, bounds) for value in values)) == (
        None,
        "x",
        "y",
        "z",
        None,
        None,
    )
    assert evaluate(bucketize("float(0.01)", {"dry": 0, "light": 0.01}, "float")) == (
        "light",
    )


def test_is_finite_is_false_for_nan_infinity_and_null(evaluate):
    values = ("0", "-2147483648", "double('nan')", "float('-inf')", "NULL")
    assert evaluate(*map(is_finite, values)) == (True, True, False, False, False)


def test_short_id(evaluate):
    assert evaluate(
        *(short_id(literal(text)) for text in ("ab-cd-ef", "abcd", "-x"))
    ) == ("ab", "abcd", "")


def test_quoted_identifiers_and_literals_round_trip(spark):
    values = ('O\'Hara \\ "x" é', 0.1 + 0.2, -1e-300, float("inf"), 7)
    row = (
        spark.range(1)
        .selectExpr(
            *(f"{literal(v)} AS {quote(f'a.`{i}`')}" for i, v in enumerate(values))
        )
        .first()
    )
    assert row.asDict() == {f"a.`{i}`": value for i, value in enumerate(values)}


def test_distances(evaluate):
    numeric = (["1D", "2D"], ["4D", "6D"])
    categorical = (["'a'", "'b'", "NULL", "NULL"], ["'a'", "'B'", "NULL", "''"])
    assert evaluate(distance.euclidean(*numeric), distance.manhattan(*numeric)) == (
        5,
        7,
    )
    assert evaluate(
        distance.mismatch_ratio(*categorical),
        distance.hamming_distance(*categorical, [1, 2, 4, 8]),
    ) == (0.5, 10)
    assert evaluate(distance.cosine(["3", "4"], ["4", "3"])) == (
        pytest.approx(0.04, abs=1e-12),
    )
    assert evaluate(distance.cosine(["3", "4"], ["0", "0"])) == (None,)


def test_float_subtraction_uses_single_precision(evaluate):
    assert evaluate(distance.manhattan(["float(42.42)"], ["float(0.44)"])) == (
        41.97999954223633,
    )
