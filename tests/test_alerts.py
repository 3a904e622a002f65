"""Test self-resetting alerts and outlier clipping against pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict
from fractions import Fraction
from itertools import count

import pytest

from tests.builders import START, at, read_rows, create_dataframe, tick
from tests.comparison import assert_same_rows
from tickwright.operators.clipping import find_price_outliers
from tickwright.operators.move_alerts import detect_move_alerts
from tickwright.queries.alerts import bad_price_clipping, price_move_alerts
from tickwright.schemas import TICKS
from tickwright.session import session_settings


def _tick_to_tuple(row: dict) -> tuple:
    return row["id"], row["symbol"], row["event_time"], row["price"]


def _reference_price_moves(ticks: list[dict], basis_points: int = 100) -> list[tuple]:
    anchors = {}
    alert_counters = defaultdict(lambda: count(1))
    alerts = []
    for row in sorted(ticks, key=lambda row: (row["event_time"], row["id"])):
        if row["price"] <= 0:
            continue
        anchor_price = anchors.setdefault(row["symbol"], row["price"])
        if abs(row["price"] - anchor_price) * 10_000 >= anchor_price * basis_points:
            alerts.append(
                (
                    *_tick_to_tuple(row),
                    anchor_price,
                    next(alert_counters[row["symbol"]]),
                )
            )
            anchors[row["symbol"]] = row["price"]
    return alerts


def _reference_outliers(ticks: list[dict]) -> list[tuple]:
    groups, outliers = defaultdict(dict), []
    for row in ticks:
        groups[row["symbol"], row["event_time"].date()][_tick_to_tuple(row)] = Fraction(
            row["price"]
        )
    for prices in groups.values():
        for iteration in count(1):
            mean = sum(prices.values()) / len(prices)
            squared_diffs = {row: (price - mean) ** 2 for row, price in prices.items()}
            threshold = 16 * sum(squared_diffs.values()) / max(len(prices) - 1, 1)
            new_outliers = [
                row
                for row, squared_diff in squared_diffs.items()
                if squared_diff > threshold
            ]
            if not new_outliers:
                break
            for row in new_outliers:
                outliers.append((*row, iteration))
                del prices[row]
    return outliers


@pytest.mark.parametrize("data", ["recorded_data", "awkward_data"])
def test_move_alerts_match_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_same_rows(
        price_move_alerts(spark, data_dir),
        _reference_price_moves(read_rows(data_dir, TICKS)),
    )


def test_move_alerts_preserve_anchor_price_across_arrow_batches(spark):
    rng, price, ticks = random.Random(3), 100.0, []
    for tick_id in range(3000):
        price *= 1 + rng.gauss(0, 0.002 if tick_id % 1000 < 500 else 0.0001)
        ticks.append(tick(tick_id, at(minutes=tick_id // 2), price))
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "13"}
    ):
        assert_same_rows(
            detect_move_alerts(create_dataframe(spark, TICKS, ticks)),
            _reference_price_moves(ticks),
        )


@pytest.mark.parametrize("basis_points", [30, 2500])
def test_move_alerts_with_custom_thresholds_near_price_precision_limit(
    spark, basis_points
):
    rng, ticks = random.Random(basis_points), []
    for symbol, units in {"TINY": 8, "SMALL": 700, "RISING": 300}.items():
        for _ in range(1500):
            units = max(
                1, units + rng.choice([1] if symbol == "RISING" else [-2, -1, 0, 1, 2])
            )
            ticks.append(tick(len(ticks), START, f"{units}e-8", symbol))
    alerts_df = detect_move_alerts(create_dataframe(spark, TICKS, ticks), basis_points)
    assert_same_rows(alerts_df, _reference_price_moves(ticks, basis_points))


def test_slow_drift_matches_reference_using_only_block_extremes(spark):
    ticks = [tick(tick_id, START, 100 + tick_id / 1500) for tick_id in range(4000)]
    alerts_df = detect_move_alerts(
        create_dataframe(spark, TICKS, ticks), max_openings=8
    )
    assert_same_rows(alerts_df, _reference_price_moves(ticks))


def test_move_of_exactly_one_percent_triggers_alert(spark):
    prices = [100, "100.99999999", 101, "99.99000001", "99.99"]
    ticks = [tick(tick_id, START, price) for tick_id, price in enumerate(prices)]
    assert_same_rows(
        detect_move_alerts(create_dataframe(spark, TICKS, ticks)).select("id"),
        [(2,), (4,)],
    )


@pytest.mark.parametrize("data", ["recorded_data", "awkward_data"])
def test_clipping_matches_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = _reference_outliers(read_rows(data_dir, TICKS))
    assert_same_rows(bad_price_clipping(spark, data_dir), expected)


def test_clipping_continues_when_outliers_exceed_tail_length(spark):
    prices = [10, 11] * 40 + [10**power for power in range(2, 9)] + [-(10**6)]
    ticks = [tick(tick_id, START, price) for tick_id, price in enumerate(prices)]
    expected = _reference_outliers(ticks)
    assert len(expected) == 8
    assert_same_rows(
        find_price_outliers(create_dataframe(spark, TICKS, ticks), tail_length=3),
        expected,
    )
