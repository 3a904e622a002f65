"""Test ML model accuracy and behaviour on synthetic cases with known results."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from tests.builders import amount, at, candle, read_rows, create_dataframe, tick
from tests.comparison import assert_same_rows
from tickwright.operators.models import (
    score_anomalies,
    forecast_ranges,
    cluster_hourly_regimes,
)
from tickwright.queries.alerts import tick_anomaly_scores
from tickwright.queries.series import market_regime_clusters, volatility_forecast
from tickwright.schemas import STORED_CANDLES, TICKS


def _reference_holdout_rows(candles: list[dict]) -> list[tuple]:
    candles = [row for row in candles if 0 < row["low_price"] <= row["high_price"]]
    window_starts = sorted({row["window_start"] for row in candles})
    holdout_start = window_starts[-math.ceil(len(window_starts) / 5)]
    prev_ranges = {}
    rows = []
    for row in sorted(candles, key=lambda row: row["window_start"]):
        price_range = float(row["high_price"] / row["low_price"] - 1)
        if row["window_start"] >= holdout_start and row["symbol"] in prev_ranges:
            rows.append(
                (
                    row["symbol"],
                    row["window_start"],
                    price_range,
                    prev_ranges[row["symbol"]],
                )
            )
        prev_ranges[row["symbol"]] = price_range
    return rows


@pytest.mark.parametrize("data", ["recorded_data", "awkward_data"])
def test_forecast_outperforms_naive_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    forecast = volatility_forecast(spark, data_dir).collect()
    expected = _reference_holdout_rows(read_rows(data_dir, STORED_CANDLES[1]))
    assert_same_rows([row[:4] for row in forecast], expected)

    actual, baseline, predicted = np.array([row[2:] for row in forecast]).T
    assert np.isfinite(predicted).all() and (predicted >= 0).all()
    assert np.mean((predicted - actual) ** 2) <= 0.8 * np.mean((baseline - actual) ** 2)


def test_forecast_has_no_lookahead_bias(spark):
    rng = random.Random(4)
    highs = [100 + rng.random() for _ in range(100)]

    def predict_ranges(highs: list[float]):
        candles = [
            candle(step, at(minutes=step), 100, high_price=amount(high))
            for step, high in enumerate(highs)
        ]
        rows = forecast_ranges(
            create_dataframe(spark, STORED_CANDLES[1], candles)
        ).collect()
        return [
            row.predicted_range
            for row in sorted(rows)
            if row.window_start <= at(minutes=90)
        ]

    assert predict_ranges(highs[:90] + [500] * 10) == pytest.approx(
        predict_ranges(highs)
    )


def test_regime_inertia_does_not_exceed_quartile_baseline(spark, recorded_data):
    hourly_rows = sorted(
        market_regime_clusters(spark, recorded_data).collect(),
        key=lambda row: (row.price_range, row.symbol, row.hour_start),
    )
    features = np.array([(row.price_range, row.price_change) for row in hourly_rows])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    regimes = np.array([row.regime for row in hourly_rows])

    def squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(4)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    idx = np.arange(len(hourly_rows))
    quartiles = idx * 4 // len(hourly_rows)
    assert set(regimes) == {0, 1, 2, 3}
    assert np.mean(squared_distances(regimes).argmin(axis=1) == regimes) >= 0.95
    assert (
        squared_distances(regimes)[idx, regimes].sum()
        <= squared_distances(quartiles)[idx, quartiles].sum()
    )


def test_identical_hours_share_one_regime(spark):
    prices = {
        "high_price": amount(110),
        "low_price": amount(90),
        "close_price": amount(95),
    }
    candles = [candle(hour, at(hours=hour), 100, **prices) for hour in range(3)]
    assert_same_rows(
        cluster_hourly_regimes(create_dataframe(spark, STORED_CANDLES[5], candles)),
        [("AAA", at(hours=hour), 0.2, -0.05, 0) for hour in range(3)],
    )


def test_anomaly_scores_use_per_symbol_baseline(spark):
    rng, ticks = random.Random(6), []
    for symbol, noise in {"CALM": 0.0005, "WILD": 0.03}.items():
        for step in range(500):
            price = 100 * (1 + rng.gauss(0, noise)) * (1.03 if step == 100 else 1)
            volume = 1000 + step + (900 if step == 200 else 0)
            event_time = at(seconds=step + rng.random(), hours=step >= 300)
            ticks.append(tick(len(ticks), event_time, price, symbol, volume=volume))
    anomalies = (
        score_anomalies(create_dataframe(spark, TICKS, ticks))
        .filter("is_anomaly")
        .collect()
    )
    assert sorted(row.id for row in anomalies) == [100, 200, 300, 700, 800]


def test_all_edge_case_ticks_have_finite_scores(spark, awkward_data, market):
    scores = dict(
        tick_anomaly_scores(spark, awkward_data).select("id", "score").collect()
    )
    assert scores.keys() == {row["id"] for row in market[TICKS]}
    assert all(0 <= score < math.inf for score in scores.values())
