"""Reports on latest prices and price changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.functions.times import HOUR
from tickwright.operators import estimates, prices
from tickwright.operators.ticks import get_max_timestamp
from tickwright.plans.candles import refresh_latest
from tickwright.schemas import LIVE_PRICES, TICK_VALUES, TICKS, TRAILING_STATISTICS
from tickwright.sources.inputs import read_input, stream_input
from tickwright.sources.store import PriceStore
from tickwright.streaming.prices import start_live_prices, start_trailing_statistics
from tickwright.streaming.runtime import run_jobs


def refresh_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and return the table of each symbol's latest price."""
    store = PriceStore.scratch(spark)
    refresh_latest(read_input(spark, data_dir, TICKS), store)
    return store.latest_prices.read().select(*TICK_VALUES)


def stream_latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks and return the latest tick and tick count for each symbol."""
    store = PriceStore.scratch(spark)
    run_jobs([start_live_prices(stream_input(spark, data_dir, TICKS), store)])
    return store.table(LIVE_PRICES).read().select(*TICK_VALUES, "tick_count")


def price_stats_last_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's tick count and min, max and mean price over the last hour."""
    ticks = read_input(spark, data_dir, TICKS)
    return prices.compute_price_stats(
        prices.filter_trailing_window(ticks, get_max_timestamp(ticks), HOUR)
    )


def stream_trailing_hour_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks and return price statistics over 1-hour windows sliding every 5 minutes."""
    store = PriceStore.scratch(spark)
    run_jobs([start_trailing_statistics(stream_input(spark, data_dir, TICKS), store)])
    return store.table(TRAILING_STATISTICS).read()


def price_change_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank symbols by 1-hour percent price change in descending order."""
    ticks = read_input(spark, data_dir, TICKS)
    return prices.rank_movers(ticks, get_max_timestamp(ticks))


def price_change_lookbacks(
    spark: SparkSession, data_dir: str, hours: tuple[int, ...] = (1, 6, 24)
) -> DataFrame:
    """Return each symbol's as-of price and percent change for lookbacks of 1, 6 and 24 hours."""
    ticks = read_input(spark, data_dir, TICKS)
    return prices.compute_lookback_changes(ticks, get_max_timestamp(ticks), hours)


def price_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 1-hour percent price change at every tick."""
    history = prices.compute_change_history(read_input(spark, data_dir, TICKS), HOUR)
    return history.withColumnRenamed("past_price", "hour_ago_price")


def hourly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each hour."""
    return prices.get_hourly_top_movers(read_input(spark, data_dir, TICKS))


def price_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's approximate daily price median, quartiles and 5th/95th percentiles."""
    return estimates.estimate_daily_price_quantiles(read_input(spark, data_dir, TICKS))
