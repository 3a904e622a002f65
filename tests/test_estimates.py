"""Test that approximate aggregates stay within their error bounds of the exact values."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict

import pytest

from tests.builders import read_rows
from tickwright.functions.times import DAY, HOUR, MICROSECOND, floor_datetime
from tickwright.queries.operations import (
    activity_counts_approx,
    latency_percentiles_approx,
)
from tickwright.queries.prices import price_quantiles_approx
from tickwright.schemas import TICKS


@pytest.fixture(params=["recorded_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _assert_within_rank_error(
    values: list, estimates: list, quantiles: list[float], relative_error: float
):
    values, tolerance = sorted(values), relative_error * len(values) + 1
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        assert min_rank <= max_rank, f"{estimate} is not one of the values"
        assert min_rank - tolerance <= quantile * len(values) <= max_rank + tolerance


def test_latency_percentiles(spark, data_dir):
    latencies = defaultdict(list)
    for row in read_rows(data_dir, TICKS):
        if row["created_at"]:
            latencies[row["symbol"]].append(
                (row["created_at"] - row["event_time"]) // MICROSECOND
            )
    for symbol, count, *estimates in latency_percentiles_approx(
        spark, data_dir
    ).collect():
        assert count == len(latencies[symbol])
        _assert_within_rank_error(
            latencies.pop(symbol), estimates, [0.5, 0.95, 0.99], 0.002
        )
    assert not latencies


def test_price_quantiles(spark, data_dir):
    prices = defaultdict(list)
    quantiles = [0.05, 0.25, 0.5, 0.75, 0.95]
    for row in read_rows(data_dir, TICKS):
        prices[row["symbol"], row["event_time"].date()].append(row["price"])
    for symbol, day, count, *estimates in price_quantiles_approx(
        spark, data_dir
    ).collect():
        assert count == len(prices[symbol, day])
        _assert_within_rank_error(prices.pop((symbol, day)), estimates, quantiles, 0.01)
    assert not prices


def test_activity_counts(spark, data_dir):
    ticks_by_period = defaultdict(list)
    for row in read_rows(data_dir, TICKS):
        for grain, duration in {"hour": HOUR, "day": DAY}.items():
            start = floor_datetime(row["event_time"], duration)
            ticks_by_period[grain, start].append((row["symbol"], row["price"]))
    for grain, start, count, symbol_count, level_count in activity_counts_approx(
        spark, data_dir
    ).collect():
        ticks = ticks_by_period.pop((grain, start))
        assert count == len(ticks)
        assert symbol_count == pytest.approx(len(dict(ticks)), rel=0.05, abs=2)
        assert level_count == pytest.approx(len(set(ticks)), rel=0.05, abs=2)
    assert not ticks_by_period
