"""Test decimal and time expressions against Python's exact arithmetic."""

from __future__ import annotations

import math
from datetime import UTC, datetime, timedelta, timezone
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.builders import (
    LARGEST_PRICE,
    START,
    amount,
    at,
    to_epoch_millis,
    create_dataframe,
    tick,
)
from tickwright.functions import decimals, times
from tickwright.schemas import TICKS

_AMOUNTS = st.decimals(-LARGEST_PRICE, LARGEST_PRICE, places=8)
_few_examples = settings(max_examples=5, deadline=None, database=None, derandomize=True)


def _round_half_up(value: Fraction, places: int) -> Fraction:
    magnitude = Fraction(
        math.floor(abs(value) * 10**places + Fraction(1, 2)), 10**places
    )
    return magnitude if value >= 0 else -magnitude


@_few_examples
@given(st.lists(st.tuples(_AMOUNTS, st.integers(1, 10**13)), min_size=50, max_size=100))
@example(
    [
        (amount("0.00000001"), 2),
        (amount("-0.00000003"), 2),
        (amount("4999.99999999"), 10**12),
    ]
)
@example([(amount("0.49999999"), 10**8 - 1), (amount("0.5"), 10**8 + 1)])
def test_mean_avoids_double_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "total decimal(30,8), size long")
    for total, count, mean in df.select(
        "*", decimals.mean_amount(df[0], df[1])
    ).collect():
        assert mean == _round_half_up(Fraction(total) / count, 8)


@_few_examples
@given(st.lists(st.tuples(_AMOUNTS, _AMOUNTS), min_size=50, max_size=100))
@example([(amount("100.005"), amount(100)), (amount("99.995"), amount(100))])
@example(
    [(amount("100004999999.99999999"), amount(10**11)), (LARGEST_PRICE, amount("1e-8"))]
)
def test_percent_change_avoids_double_rounding(spark, pairs):
    df = spark.createDataFrame(pairs, "current decimal(20,8), past decimal(20,8)")
    changes = df.select("*", decimals.percent_change(df[0], df[1])).collect()
    for current, past, change in changes:
        if past:
            assert change == float(
                _round_half_up(100 * Fraction(current - past) / Fraction(past), 2)
            )
        else:
            assert change is None


def test_format_dollars(spark):
    expected = {
        "1234.5": "$1,234.50",
        "0.125": "$0.13",
        "-0.004": "$0.00",
        "-1000.005": "-$1,000.01",
    }
    ticks = create_dataframe(
        spark, TICKS, [tick(0, START, price) for price in expected]
    )
    formatted = ticks.select(decimals.format_dollars(F.col("price"))).collect()
    assert [text for (text,) in formatted] == list(expected.values())


def test_time_expressions_ignore_session_timezone(spark):
    timestamps = [
        at(minutes=30),
        at(milliseconds=120),
        datetime(1969, 12, 31, 23, 58, 0, 1),
    ]
    timestamps += [datetime(2025, 11, 2, 1, 30), datetime(9999, 12, 31, 23, 50)]
    ticks = create_dataframe(spark, TICKS, [tick(0, ts, 1) for ts in timestamps])
    event_time = F.col("event_time")
    converted = ticks.select(
        times.epoch_millis(event_time),
        times.from_instant(times.to_instant(event_time)),
        times.floor_time(event_time, 5 * times.MINUTE),
        times.format_iso(event_time),
        times.parse_iso(times.format_iso(event_time)),
    )
    for ts, row in zip(timestamps, converted.collect(), strict=True):
        floored = ts.replace(minute=ts.minute // 5 * 5, second=0, microsecond=0)
        assert tuple(row) == (to_epoch_millis(ts), ts, floored, ts.isoformat(), ts)


def test_timezone_aware_datetimes_are_converted_to_utc():
    tokyo_time = START.replace(tzinfo=UTC).astimezone(timezone(timedelta(hours=9)))
    assert times.floor_datetime(tokyo_time + times.MINUTE, times.HOUR) == START


def test_add_clamped_stays_within_datetime_bounds():
    assert times.add_clamped(datetime.max - times.SECOND, times.HOUR) == datetime.max
    assert times.add_clamped(datetime.min, -times.HOUR) == datetime.min
