"""Build open-high-low-close (OHLC) candles at any interval.

A candle aggregates one symbol's ticks over an epoch-aligned window. Its open and close come from
the first and last tick by ``(event_time, id)``, so the result is independent of input row order.

Ticks are first reduced to *summaries*: partial aggregates that hold the exact price sum and the
sort keys of the first and last tick. Summaries merge losslessly, into longer intervals or with
summaries of later ticks, so any number of intervals needs only one pass over the ticks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tickwright.functions.decimals import AMOUNT_SUM, mean_amount
from tickwright.functions.times import (
    EPOCH,
    MINUTE,
    SECOND,
    add_minutes,
    interval_literal,
    floor_datetime,
    floor_time,
    timestamp_literal,
    interval_to_seconds,
)
from tickwright.operators.joins import lookup_join
from tickwright.operators.ticks import LOOKBACK, is_late
from tickwright.schemas import CANDLE_KEY, CANDLE_ORDER, TICK_ORDER


def common_interval(intervals: Sequence[int]) -> int:
    """Return the longest interval, in minutes, that evenly divides all of ``intervals``."""
    if not intervals or min(intervals) < 1:
        raise ValueError(
            f"intervals must be positive numbers of minutes, got {list(intervals)}"
        )
    return math.gcd(*intervals)


def group_by_window(
    df: DataFrame, minutes: int, time_column: str = "event_time"
) -> GroupedData:
    """Group rows by ``window_start`` and ``symbol``.

    Struct aggregates sort their input, so the timestamp goes first: it sorts faster than a string.
    """
    return df.groupBy(
        floor_time(time_column, minutes * MINUTE).alias("window_start"), "symbol"
    )


def summary_aggregates(
    order: Sequence[str] = TICK_ORDER, of_last: Sequence[str] = ()
) -> list[Column]:
    """Return the aggregate expressions that reduce a window's ticks to a summary.

    Price breaks ties in ``order``. ``of_last`` lists extra columns to keep from the last tick.
    """
    return [
        F.min(F.struct(*order, "price")).alias("first"),
        F.max(F.struct(*order, "price", *of_last)).alias("last"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        F.sum("price").alias("price_sum"),
        F.sum("volume").alias("total_volume"),
        F.count("*").alias("trade_count"),
    ]


def merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several summaries into one."""
    return [
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        F.sum("price_sum").cast(AMOUNT_SUM).alias("price_sum"),
        F.sum("total_volume").cast(AMOUNT_SUM).alias("total_volume"),
        F.sum("trade_count").alias("trade_count"),
    ]


def summarise(ticks: DataFrame, minutes: int) -> DataFrame:
    """Aggregate ticks into one summary per symbol and window."""
    return group_by_window(ticks, minutes).agg(*summary_aggregates())


def merge_summaries(
    summaries: DataFrame, minutes: int, *extra_aggregates: Column
) -> DataFrame:
    """Merge summaries into windows of the same interval or a multiple of it."""
    return group_by_window(summaries, minutes, "window_start").agg(
        *merge_aggregates(), *extra_aggregates
    )


def candle_columns(minutes: Column | int) -> list[Column]:
    """Return the column expressions that convert a summary to a candle."""
    return [
        F.col("symbol"),
        F.col("window_start"),
        add_minutes("window_start", minutes).alias("window_end"),
        F.col("first.price").alias("open_price"),
        F.col("last.price").alias("close_price"),
        F.col("high_price"),
        F.col("low_price"),
        mean_amount(F.col("price_sum"), F.col("trade_count")).alias("avg_price"),
        F.col("total_volume"),
        F.col("trade_count"),
    ]


def candles_from_summaries(
    summaries: DataFrame, summary_minutes: int, minutes: int
) -> DataFrame:
    """Build candles from summaries. ``minutes`` must be a multiple of ``summary_minutes``."""
    merged = (
        summaries if minutes == summary_minutes else merge_summaries(summaries, minutes)
    )
    return merged.select(candle_columns(minutes))


def build_candles(ticks: DataFrame, minutes: int) -> DataFrame:
    """Build candles for one interval. Windows without ticks produce no row.

    ``total_volume`` is the sum of the raw tick volumes, and ``trade_count`` is the number of ticks.
    """
    return summarise(ticks, minutes).select(candle_columns(minutes))


def candles_at_intervals(ticks: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Build candles for several intervals in one DataFrame, with an ``interval_minutes`` column."""
    minutes = F.col("interval_minutes")
    window_start = F.col("window_start")
    offset_seconds = F.pmod(
        interval_to_seconds(window_start - timestamp_literal(EPOCH)), minutes * 60
    )
    return (
        summarise(ticks, common_interval(intervals))
        .withColumn("interval_minutes", F.explode(F.lit(sorted(set(intervals)))))
        .withColumn(
            "window_start", window_start - interval_literal(SECOND) * offset_seconds
        )
        .groupBy("window_start", "interval_minutes", "symbol")
        .agg(*merge_aggregates())
        .select(minutes, *candle_columns(minutes))
    )


def roll_up(candles: DataFrame, minutes: int) -> DataFrame:
    """Roll up stored candles to a longer interval, for ranges whose ticks are no longer retained.

    The mean price is weighted by trade count and ignores candles without a positive count.
    """
    order = F.struct(*CANDLE_ORDER)
    weight = F.when(F.col("trade_count") > 0, F.col("trade_count")).cast(
        "decimal(17,0)"
    )
    aggregates = {
        "open_price": F.min_by("open_price", order),
        "close_price": F.max_by("close_price", order),
        "high_price": F.max("high_price"),
        "low_price": F.min("low_price"),
        "avg_price": mean_amount(
            F.sum(F.col("avg_price") * weight), F.sum(weight).cast("long")
        ),
        "total_volume": F.sum("total_volume").cast(AMOUNT_SUM),
        "trade_count": F.sum("trade_count"),
        "candle_count": F.count("*"),
    }
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        group_by_window(candles, minutes, "window_start")
        .agg(*agg_exprs)
        .select(*CANDLE_KEY, *aggregates)
    )


def coarsest_source(stored_intervals: Iterable[int], minutes: int) -> int:
    """Return the longest stored interval that divides ``minutes``, to read the fewest rows."""
    divisors = [interval for interval in stored_intervals if minutes % interval == 0]
    if not divisors:
        raise ValueError(f"no stored interval divides {minutes} minutes")
    return max(divisors)


def candles_with_late_ticks(
    ticks: DataFrame, minutes: int = 1, allowed_lateness: timedelta = LOOKBACK
) -> DataFrame:
    """Recompute the candles that contain a late-arriving tick, using all of their ticks.

    ``late_count`` is the number of late ticks, and ``previous_close`` is the close excluding them.
    """
    is_late_tick = is_late(allowed_lateness)
    windowed_ticks = ticks.withColumn(
        "window_start", floor_time("event_time", minutes * MINUTE)
    )
    affected_keys = windowed_ticks.filter(is_late_tick).select(*CANDLE_KEY).distinct()
    return (
        lookup_join(windowed_ticks, affected_keys, CANDLE_KEY)
        .groupBy("window_start", "symbol")
        .agg(
            *summary_aggregates(),
            F.count_if(is_late_tick).alias("late_count"),
            F.max_by("price", F.when(~is_late_tick, F.struct(*TICK_ORDER))).alias(
                "previous_close"
            ),
        )
        .select(*candle_columns(minutes), "late_count", "previous_close")
    )


def candles_since_stored(
    ticks: DataFrame, stored_candles: DataFrame, now: datetime, minutes: int = 1
) -> DataFrame:
    """Incrementally build closed candles, starting at each symbol's latest stored candle.

    That candle is recomputed because it may have been partial. Symbols with no stored candles are
    fully backfilled.
    """
    interval = minutes * MINUTE
    high_watermarks = (
        stored_candles.groupBy("symbol")
        .agg(F.max("window_start").alias("newest"))
        .select("symbol", floor_time("newest", interval).alias("resume_at"))
    )
    closed_window_ticks = ticks.filter(
        F.col("event_time") < timestamp_literal(floor_datetime(now, interval))
    )
    pending_ticks = lookup_join(
        closed_window_ticks, high_watermarks, ["symbol"], "left"
    ).filter(F.col("resume_at").isNull() | (F.col("event_time") >= F.col("resume_at")))
    return build_candles(pending_ticks, minutes)
