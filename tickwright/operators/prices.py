"""Latest prices and price changes."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.decimals import exact_mean, percent_change
from tickwright.functions.times import HOUR, interval_literal, timestamp_literal
from tickwright.operators.candles import summarise
from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import as_of_join, previous_value, with_global_rank
from tickwright.schemas import TICK_ORDER, TICK_VALUES


def latest_tick() -> Column:
    """Aggregate a group to its latest tick by ``(event_time, id)``, as a struct."""
    return F.max(F.struct(*TICK_ORDER, "price", "timestamp_ms", "volume"))


def _get_ticks_at_latest_time(
    ticks: DataFrame, conditions: Iterable[Column], symbols: DataFrame | None = None
) -> DataFrame:
    """For each symbol and condition, return the ticks at the latest matching ``event_time``.

    Taking the maximum of a struct would sort all ticks. Taking the maximum timestamp avoids the
    sort and leaves only ties to resolve.
    """
    max_time_exprs = [
        F.max(F.when(condition, F.col("event_time"))) for condition in conditions
    ]
    latest_times = ticks.groupBy("symbol").agg(
        F.array_distinct(F.array(*max_time_exprs)).alias("times")
    )
    if symbols is not None:
        latest_times = latest_times.join(
            symbols.select("symbol").distinct(), "symbol", "left_semi"
        )
    latest_times = latest_times.select("symbol", F.explode("times").alias("event_time"))
    return lookup_join(ticks, latest_times, ["symbol", "event_time"], "left_semi")


def get_latest_ticks_by_sort(ticks: DataFrame) -> DataFrame:
    """Return each symbol's latest tick by ``(event_time, id)``, for inputs small enough to sort."""
    other_cols = [name for name in ticks.columns if name not in ("symbol", *TICK_ORDER)]
    latest = ticks.groupBy("symbol").agg(
        F.max(F.struct(*TICK_ORDER, *other_cols)).alias("tick")
    )
    return latest.select("symbol", "tick.*").select(ticks.columns)


def latest_prices(ticks: DataFrame, symbols: DataFrame | None = None) -> DataFrame:
    """Return each symbol's latest tick by ``(event_time, id)``, limited to ``symbols`` if given."""
    return get_latest_ticks_by_sort(
        _get_ticks_at_latest_time(ticks, [F.lit(True)], symbols)
    ).select(ticks.columns)


def diff_latest_prices(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the latest prices after a merge, each with its ``previous_price`` and ``outcome``."""
    previous = before.select("symbol", "id", "price").toDF(
        "symbol", "old_id", "previous_price"
    )
    outcome = (
        F.when(F.col("old_id").isNull(), "inserted")
        .when(F.col("old_id") == F.col("id"), "unchanged")
        .otherwise("updated")
    )
    return after.join(previous, "symbol", "left").select(
        *TICK_VALUES, "previous_price", outcome.alias("outcome")
    )


def filter_trailing_window(
    df: DataFrame, now: datetime, lookback: timedelta, time_col: str = "event_time"
) -> DataFrame:
    """Return rows with ``time_col`` between ``now - lookback`` and ``now``, inclusive."""
    return df.filter(
        F.col(time_col).between(
            timestamp_literal(now) - interval_literal(lookback), timestamp_literal(now)
        )
    )


def compute_price_stats(ticks: DataFrame) -> DataFrame:
    """Compute each symbol's tick count and minimum, maximum and mean price."""
    return ticks.groupBy("symbol").agg(
        F.count("*").alias("trade_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        exact_mean("price").alias("avg_price"),
    )


def compute_lookback_changes(
    ticks: DataFrame, now: datetime, lookback_hours: Sequence[int]
) -> DataFrame:
    """Compare each symbol's current price with its last known price as of each lookback."""
    as_of_filters = {
        hours: F.col("event_time")
        <= timestamp_literal(now) - interval_literal(hours * HOUR)
        for hours in (0, *lookback_hours)
    }
    latest_as_of = {
        hours: F.max(F.when(condition, F.struct(*TICK_ORDER, "price")))
        for hours, condition in as_of_filters.items()
    }
    lookback_structs = [
        F.struct(
            F.lit(hours).alias("lookback_hours"), latest_as_of[hours].alias("past")
        )
        for hours in sorted(set(lookback_hours))
    ]
    return (
        _get_ticks_at_latest_time(
            ticks.filter(as_of_filters[0]), as_of_filters.values()
        )
        .groupBy("symbol")
        .agg(
            latest_as_of[0]["price"].alias("current_price"),
            F.array(*lookback_structs).alias("pasts"),
        )
        .select("symbol", "current_price", F.inline("pasts"))
        .select(
            "symbol",
            "lookback_hours",
            "current_price",
            F.col("past.price").alias("past_price"),
            F.col("past.event_time").alias("past_event_time"),
            percent_change(F.col("current_price"), F.col("past.price")).alias(
                "change_percent"
            ),
        )
    )


def rank_movers(ticks: DataFrame, now: datetime) -> DataFrame:
    """Rank symbols by one-hour percent change, excluding those with no price an hour ago."""
    changes = (
        compute_lookback_changes(ticks, now, [1])
        .filter(F.col("past_price").isNotNull())
        .withColumnRenamed("past_price", "hour_ago_price")
        .select("symbol", "current_price", "hour_ago_price", "change_percent")
    )
    return with_global_rank(changes, "change_percent", tie_break="symbol")


def compute_change_history(ticks: DataFrame, lookback: timedelta = HOUR) -> DataFrame:
    """Compare each tick with ``past_price``, its symbol's price as of ``event_time - lookback``."""
    columns = ["id", "symbol", "event_time", "price"]
    ticks = ticks.select(*columns, F.col("id").alias("sequence"))
    joined = as_of_join(
        ticks.withColumn("at", F.col("event_time") - interval_literal(lookback)),
        ticks.withColumn("at", F.col("event_time")),
        ["symbol"],
        past_price=previous_value(F.col("price")),
    )
    change = percent_change(F.col("price"), F.col("past_price"))
    return joined.select(*columns, "past_price", change.alias("change_percent"))


def get_hourly_top_movers(ticks: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` gainers and losers for each hour, ignoring non-positive prices."""
    change = F.col("change_percent")
    rank_window = Window.partitionBy("hour_start", "direction").orderBy(
        F.abs(change).desc(), "symbol"
    )
    return (
        summarise(ticks.filter(F.col("price") > 0), 60)
        .withColumn(
            "change_percent", percent_change(F.col("last.price"), F.col("first.price"))
        )
        .filter(change != 0)
        .withColumnRenamed("window_start", "hour_start")
        .withColumn("direction", F.when(change > 0, "up").otherwise("down"))
        .select(
            "hour_start",
            "direction",
            F.row_number().over(rank_window).alias("place"),
            "symbol",
            F.col("first.price").alias("open_price"),
            F.col("last.price").alias("close_price"),
            change,
        )
        .filter(F.col("place") <= top_n)
    )
