"""Test moving averages, correlations and connected components against pure Python references."""

from __future__ import annotations

import random
import statistics
from itertools import combinations, pairwise

import pytest

from tests.builders import at, candle, read_rows, create_dataframe
from tests.comparison import assert_same_rows
from tickwright.operators.correlation import (
    compute_correlations,
    group_connected_symbols,
)
from tickwright.operators.series import compute_exponential_averages
from tickwright.queries.series import smoothed_price_trend
from tickwright.schemas import STORED_CANDLES


def _reference_moving_averages(candles: list[dict]) -> list[tuple]:
    emas_by_symbol, rows = {}, []
    for row in sorted(candles, key=lambda row: row["window_start"]):
        if (close := float(row["close_price"])) > 0:
            fast, slow = emas_by_symbol.get(row["symbol"], (close, close))
            averages = fast + 2 / 13 * (close - fast), slow + 2 / 27 * (close - slow)
            emas_by_symbol[row["symbol"]] = averages
            rows.append(
                (row["symbol"], row["window_start"], row["close_price"], *averages)
            )
    return rows


@pytest.mark.parametrize("data", ["recorded_data", "awkward_data"])
def test_ema_matches_reference_implementation(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = _reference_moving_averages(read_rows(data_dir, STORED_CANDLES[1]))
    assert_same_rows(smoothed_price_trend(spark, data_dir), expected)


def test_ema_handles_long_series_with_extreme_prices(spark):
    rng = random.Random(5)
    prices = [
        10**11 if step % 2700 == 0 else rng.uniform(1e-6, 2e-6) for step in range(9000)
    ]
    candles = [
        candle(step, at(minutes=step), price) for step, price in enumerate(prices)
    ]
    candles_df = create_dataframe(spark, STORED_CANDLES[1], candles)
    averages = compute_exponential_averages(candles_df, {"fast": 12, "slow": 26})
    assert_same_rows(averages, _reference_moving_averages(candles))


def test_correlations_across_tiles_and_weeks(spark):
    rng = random.Random(11)
    times = [at(days=day) for day in range(30)]
    series = {
        f"S{i}": {time: rng.gauss(0, 0.01) for time in times if rng.random() < 0.65}
        for i in range(9)
    }
    series["constant"] = dict.fromkeys(times, 0.1)
    series["steady"] = {time: 5 + rng.gauss(0, 1e-4) for time in times}
    expected = []
    for pair in combinations(sorted(series), 2):
        common_times = series[pair[0]].keys() & series[pair[1]].keys()
        aligned_series = [
            [series[symbol][time] for time in common_times] for symbol in pair
        ]
        if len(common_times) >= 10 and "constant" not in pair:
            expected.append(
                (*pair, len(common_times), statistics.correlation(*aligned_series))
            )

    rows = [
        (symbol, *point)
        for symbol, points in series.items()
        for point in points.items()
    ]
    schema = "symbol string, window_start timestamp_ntz, change double"
    assert_same_rows(
        compute_correlations(spark.createDataFrame(rows, schema), tile_symbols=3),
        expected,
    )


def test_connected_components_span_long_chains(spark):
    chain = [f"C{i:02d}" for i in range(60)]
    random.Random(2).shuffle(chain)
    edges = [*pairwise(chain), ("X", "Z"), ("Y", "Z")]
    symbols = [(symbol,) for symbol in [*chain, "X", "Y", "Z", "alone"]]
    components = group_connected_symbols(
        spark.createDataFrame(symbols, "symbol string"),
        spark.createDataFrame(edges, "symbol_a string, symbol_b string"),
    )
    expected = [(symbol, "C00", 60) for symbol in chain] + [
        (symbol, "X", 3) for symbol in "XYZ"
    ]
    assert_same_rows(components, [*expected, ("alone", "alone", 1)])
