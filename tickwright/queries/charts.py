"""Reports that provide data for the dashboard charts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import charts
from tickwright.operators.prices import filter_trailing_window
from tickwright.operators.ticks import get_max_timestamp
from tickwright.plans.dashboard import refresh_dashboard
from tickwright.queries import FEATURED_SYMBOL, SECOND_SYMBOL
from tickwright.schemas import DASHBOARD_FILTERS, STORED_CANDLES, TICKS, TableSpec
from tickwright.sources.inputs import read_input
from tickwright.sources.store import PriceStore


def _read_with_max_timestamp(
    spark: SparkSession, data_dir: str, layout: TableSpec
) -> tuple[DataFrame, datetime]:
    df = read_input(spark, data_dir, layout)
    return df, get_max_timestamp(df, layout.time_column)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, symbol: str = FEATURED_SYMBOL
) -> DataFrame:
    """Refresh all dashboard panels as of the latest tick and return their rows."""
    ticks, as_of = _read_with_max_timestamp(spark, data_dir, TICKS)
    return refresh_dashboard(ticks, PriceStore.scratch(spark), as_of, symbol).read()


def dashboard_filter_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price statistics per saved filter and symbol."""
    filters = read_input(spark, data_dir, DASHBOARD_FILTERS)
    return charts.filter_slices(read_input(spark, data_dir, TICKS), filters)


def dashboard_filtered_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all dashboard panels for each saved filter."""
    filters = read_input(spark, data_dir, DASHBOARD_FILTERS)
    return charts.filtered_panels(read_input(spark, data_dir, TICKS), filters)


def chart_current_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return KPI tiles with each symbol's dollar-formatted price and trend over the last hour."""
    return charts.current_price_tiles(*_read_with_max_timestamp(spark, data_dir, TICKS))


def chart_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line chart data: mean price per symbol and minute over the last hour of candles."""
    return charts.price_series(
        *_read_with_max_timestamp(spark, data_dir, STORED_CANDLES[1])
    )


def chart_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bar chart data: total volume per symbol and minute over the last hour of candles."""
    return charts.volume_series(
        *_read_with_max_timestamp(spark, data_dir, STORED_CANDLES[1])
    )


def chart_candlestick(
    spark: SparkSession, data_dir: str, symbol: str = FEATURED_SYMBOL
) -> DataFrame:
    """Return one symbol's 5-minute OHLC prices over the last six hours of candles."""
    candles, as_of = _read_with_max_timestamp(spark, data_dir, STORED_CANDLES[5])
    return charts.candlesticks(candles, symbol, as_of)


def recent_symbol_candles(
    spark: SparkSession, data_dir: str, symbol: str = SECOND_SYMBOL
) -> DataFrame:
    """Return one symbol's stored 1-minute candles from the last hour, ranked newest first."""
    candles, as_of = _read_with_max_timestamp(spark, data_dir, STORED_CANDLES[1])
    return charts.recent_candles(candles, symbol, as_of)


def chart_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a summary table of all symbols ranked by current price descending, ten per page."""
    return charts.price_summary(read_input(spark, data_dir, TICKS))


def chart_price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a 20-bin histogram of each symbol's prices over the last hour."""
    ticks, as_of = _read_with_max_timestamp(spark, data_dir, TICKS)
    return charts.price_histogram(
        filter_trailing_window(ticks, as_of, charts.SERIES_SPAN)
    )


def chart_activity_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heatmap data: tick counts per symbol and hour over the last 24 hours of candles."""
    return charts.activity_heatmap(
        *_read_with_max_timestamp(spark, data_dir, STORED_CANDLES[1])
    )


def chart_activity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tick counts per symbol over the full history, pivoted by hour of day."""
    return charts.activity_by_hour_of_day(
        read_input(spark, data_dir, STORED_CANDLES[1])
    )
