"""Test candle aggregation against hand-computed values and invariants."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.builders import LARGEST_PRICE, START, amount, at, create_dataframe, tick
from tests.comparison import assert_same_rows
from tickwright.operators.candles import (
    build_candles,
    candles_at_intervals,
    coarsest_source,
)
from tickwright.schemas import TICKS


def test_candles_match_hand_computed_values(spark):
    ticks = [
        tick(9, START, 4, volume=None),
        tick(2, START, 3, volume=LARGEST_PRICE),
        tick(1, at(seconds=59.999999), 0, volume=LARGEST_PRICE),
        tick(3, at(minutes=1), 8, volume=None),
    ]
    assert_same_rows(
        build_candles(create_dataframe(spark, TICKS, ticks), 1),
        [
            (
                "AAA",
                START,
                at(minutes=1),
                3,
                0,
                4,
                0,
                amount("2.33333333"),
                2 * LARGEST_PRICE,
                3,
            ),
            ("AAA", at(minutes=1), at(minutes=2), 8, 8, 8, 8, 8, None, 1),
        ],
    )


def test_pre_epoch_windows_round_down(spark):
    ticks_df = create_dataframe(
        spark, TICKS, [tick(1, datetime(1969, 12, 31, 23, 58), 1)]
    )
    assert build_candles(ticks_df, 5).first().window_start == datetime(
        1969, 12, 31, 23, 55
    )


def test_candles_are_independent_of_input_order(spark, market):
    ticks_df = create_dataframe(spark, TICKS, market[TICKS])
    reordered_df = create_dataframe(spark, TICKS, market[TICKS][::-1]).repartition(7)
    assert_same_rows(build_candles(reordered_df, 1), build_candles(ticks_df, 1))


@pytest.mark.parametrize("minutes", [7, 10, 1440])
def test_interval_rollups_match_direct_aggregation(spark, market, minutes):
    ticks_df = create_dataframe(spark, TICKS, market[TICKS])
    rollup_df = candles_at_intervals(ticks_df, [7, 10, 1440]).filter(
        F.col("interval_minutes") == minutes
    )
    assert_same_rows(
        rollup_df.drop("interval_minutes"), build_candles(ticks_df, minutes)
    )


@pytest.mark.parametrize("intervals", [[], [0, 5]])
def test_intervals_must_be_positive(spark, intervals):
    with pytest.raises(ValueError, match="positive"):
        candles_at_intervals(create_dataframe(spark, TICKS, []), intervals)


def test_selects_coarsest_source_that_divides_target_interval():
    assert coarsest_source([1, 5, 60], 15) == 5
    with pytest.raises(ValueError, match="divides"):
        coarsest_source([5], 7)
