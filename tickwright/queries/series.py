"""Reports on price series: indicators, correlations and ML models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import models, series
from tickwright.operators.correlation import (
    compute_candle_returns,
    compute_correlations,
    group_connected_symbols,
)
from tickwright.operators.ticks import get_max_timestamp
from tickwright.schemas import STORED_CANDLES, TICKS
from tickwright.sources.inputs import read_input


def candles_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a 1-minute series, forward-filling the close price for up to an hour without ticks."""
    ticks = read_input(spark, data_dir, TICKS)
    return series.forward_fill_minutes(ticks, get_max_timestamp(ticks))


def candle_volume_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rolling 24-hour volume and its change at each 5-minute close."""
    return series.compute_volume_changes(read_input(spark, data_dir, TICKS))


def time_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly time-weighted average price (TWAP), which tick bursts do not skew."""
    return series.compute_time_weighted_prices(read_input(spark, data_dir, TICKS))


def hourly_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol and hour."""
    return series.compute_hourly_volatility(read_input(spark, data_dir, TICKS))


def moving_average_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-candle moving average with Bollinger Bands at two standard deviations."""
    return series.compute_moving_average_bands(
        read_input(spark, data_dir, STORED_CANDLES[1])
    )


def smoothed_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 12- and 26-candle exponential moving averages of the close price."""
    candles = read_input(spark, data_dir, STORED_CANDLES[1])
    return series.compute_exponential_averages(
        candles, {"fast_average": 12, "slow_average": 26}
    )


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of 5-minute returns for each pair of symbols."""
    return compute_correlations(
        compute_candle_returns(read_input(spark, data_dir, STORED_CANDLES[5]), 5)
    )


def comoving_symbol_groups(
    spark: SparkSession, data_dir: str, min_correlation: float = 0.6
) -> DataFrame:
    """Group symbols into the connected components of their return correlation graph."""
    candles = read_input(spark, data_dir, STORED_CANDLES[5])
    edges = compute_correlations(
        compute_candle_returns(candles, 5), at_least=min_correlation
    )
    return group_connected_symbols(candles.select("symbol").distinct(), edges)


def volatility_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of a symbol's next 1-minute candle range and forecast the latest 20%."""
    return models.forecast_ranges(read_input(spark, data_dir, STORED_CANDLES[1]))


def market_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster trading hours into four market regimes and label each symbol's hours."""
    return models.cluster_hourly_regimes(read_input(spark, data_dir, STORED_CANDLES[5]))
