"""Test column expressions against Python's arithmetic and formatting."""

from __future__ import annotations

import math
import sys
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Context, Decimal
from random import Random

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import TimestampNTZType

from tests.support import INF, NAN, at, make_dataframe, collect_records
from trackwatch import BoundingBox, Settings
from trackwatch.functions import geo, numbers, text, times
from trackwatch.schemas import DOUBLE, STRING, TIMESTAMP, record

_random = Random(1)
ROUNDING_TIES = [
    2.675,
    2.665,
    2.125,
    2.25,
    2.15,
    10.5,
    11.5,
    0.05,
    0.005,
    -2.25,
    -0.04,
    0.0,
    1234567.25,
]
LARGE_VALUES = [
    2.0**52 - 0.5,
    2.0**52,
    2.0**62,
    1e19,
    -1e23,
    1e150,
    1e300,
    sys.float_info.max,
]
NUMERIC_CASES = (
    ROUNDING_TIES
    + LARGE_VALUES
    + [
        _random.randrange(30_000) / 100 / _random.choice((1, 4, 8, 10, 20))
        for _ in range(5000)
    ]
)


def evaluate(spark, expression, inputs, data_type=DOUBLE):
    df = make_dataframe(spark, ({"x": value} for value in inputs), record(x=data_type))
    return [
        row["result"] for row in collect_records(df.select(expression.alias("result")))
    ]


def test_round_even_uses_exact_binary_value(spark):
    assert evaluate(spark, numbers.round_even(col("x"), 2), NUMERIC_CASES) == [
        round(value, 2) for value in NUMERIC_CASES
    ]


@pytest.mark.parametrize("places", [0, 1])
def test_format_decimal_rounds_ties_to_even(spark, places):
    inputs = [*NUMERIC_CASES, NAN, INF, -INF]
    assert evaluate(spark, numbers.format_decimal("x", places), inputs) == [
        f"{value:.{places}f}" for value in inputs
    ]


@pytest.mark.parametrize("places", [0, 1])
def test_format_decimal_can_round_ties_away_from_zero(spark, places):
    step = Decimal(10) ** -places
    context = Context(prec=400, rounding=ROUND_HALF_UP)
    expected = [str(context.quantize(Decimal(value), step)) for value in NUMERIC_CASES]
    assert (
        evaluate(
            spark, numbers.format_decimal("x", places, ties_away=True), NUMERIC_CASES
        )
        == expected
    )


def test_is_finite_rejects_null_nan_and_infinity(spark):
    inputs = [0.0, -sys.float_info.max, None, NAN, INF, -INF]
    assert evaluate(spark, numbers.is_finite("x"), inputs) == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]


def test_clean_callsign_strips_only_surrounding_whitespace(spark):
    inputs = [f"{chr(code)}A {chr(code)}B{chr(code)}" for code in range(1, 0x3001)] + [
        "",
        " " * 8,
        "\n",
    ]
    assert evaluate(spark, text.clean_callsign("x"), inputs, STRING) == [
        value.strip() or None for value in inputs
    ]


def test_time_functions_ignore_session_timezone(strained):
    timestamps = [
        at(0),
        at(0.000001),
        at(-0.5),
        at(-44_400),
        at(-44_400.000001),
        times.from_micros(-1),
        times.EPOCH,
    ]
    hours = [ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps]
    assert evaluate(strained, times.iso_time("x"), timestamps, TIMESTAMP) == [
        ts.isoformat() for ts in timestamps
    ]
    assert evaluate(strained, times.utc_day("x"), timestamps, TIMESTAMP) == [
        ts.date() for ts in timestamps
    ]
    assert (
        evaluate(strained, times.floor_time("x", times.HOUR), timestamps, TIMESTAMP)
        == hours
    )


def test_ntz_to_utc_handles_dst_gap_in_session_timezone(strained):
    naive_ts = datetime(2026, 3, 8, 2, 30, 0, 123456)
    converted = evaluate(
        strained, times.ntz_to_utc(col("x")), [naive_ts], TimestampNTZType()
    )
    assert converted == [naive_ts.replace(tzinfo=timezone.utc)]


def test_ceil_time_rounds_up_unless_on_boundary(spark):
    timestamps = [at(0), at(0.000001), at(-9.999999)]
    assert evaluate(spark, times.ceil_time("x", 10), timestamps, TIMESTAMP) == [
        at(0),
        at(10),
        at(0),
    ]


def test_great_circle_distance_handles_antimeridian_and_antipodes(spark):
    columns = ["prev_longitude", "prev_latitude", "longitude", "latitude"]
    segments = [
        dict(zip(columns, coords))
        for coords in [(179.5, 0, -179.5, 0), (10, 20, -170, -20), (5, 5, 5, 5)]
    ]
    df = make_dataframe(
        spark, segments, record(**dict.fromkeys(columns, DOUBLE))
    ).select(geo.great_circle_metres_from("prev_").alias("metres"))
    expected = [geo.METRES_PER_DEGREE, math.pi * geo.EARTH_RADIUS_M, 0]
    assert [row["metres"] for row in collect_records(df)] == pytest.approx(expected)


def test_windows_derive_from_poll_interval_unless_overridden():
    derived = Settings(poll_interval=20)
    overridden = Settings(poll_interval=20, max_gap=15)
    assert (derived.max_gap, derived.lookback, derived.active_window) == (50, 110, 60)
    assert (overridden.max_gap, overridden.lookback, overridden.active_window) == (
        15,
        75,
        60,
    )


@pytest.mark.parametrize(
    "options", [{"threshold": -1}, {"lookback": NAN}, {"cycle_interval": 0}]
)
def test_invalid_settings_are_rejected(options):
    with pytest.raises(ValueError):
        Settings(**options)


def test_empty_bounding_box_is_rejected():
    with pytest.raises(ValueError):
        BoundingBox(west=1, east=0)
