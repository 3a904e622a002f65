"""Tick deduplication and filtering by arrival time, subscription and recency."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.times import (
    EPOCH,
    HOUR,
    MINUTE,
    interval_literal,
    floor_time,
    in_range,
    interval_to_seconds,
)
from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import preceding_rows_frame
from tickwright.schemas import TICK_ORDER, TICK_VALUES

LOOKBACK = timedelta(minutes=10)


def get_max_timestamp(df: DataFrame, time_col: Column | str = "event_time") -> datetime:
    """Return the maximum timestamp, used as "now" in reports on recorded data.

    Returns the Unix epoch if the DataFrame is empty.
    """
    return df.agg(F.max(time_col)).first()[0] or EPOCH


def arrival_time() -> Column:
    """Return a tick's ingestion time, falling back to its event time."""
    return F.coalesce("created_at", "event_time")


def is_late(
    allowed_lateness: timedelta = LOOKBACK, arrival: Column | None = None
) -> Column:
    """Return whether a tick arrived more than ``allowed_lateness`` after its event time."""
    arrival = arrival_time() if arrival is None else arrival
    return arrival > F.col("event_time") + interval_literal(allowed_lateness)


def late_ticks(ticks: DataFrame, allowed_lateness: timedelta = LOOKBACK) -> DataFrame:
    """Return late ticks with their delay and the start of the 1-minute candle they belong to."""
    return ticks.filter(is_late(allowed_lateness)).withColumns(
        {
            "delay_seconds": interval_to_seconds(
                F.col("created_at") - F.col("event_time")
            ),
            "window_start": floor_time("event_time", MINUTE),
        }
    )


def filter_by_symbol_and_time(
    df: DataFrame,
    symbols: Sequence[str] | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    time_col: str = "event_time",
) -> DataFrame:
    """Filter dashboard ticks or candles by time range and by ``symbols``, if any are given."""
    df = df.filter(in_range(time_col, start, end))
    return df.filter(F.col("symbol").isin(list(symbols))) if symbols else df


def deduplicate(ticks: DataFrame) -> DataFrame:
    """Keep the first stored tick per symbol and timestamp, with the row count in ``copies``.

    ``conflicting`` is true when the duplicates have different prices.
    """
    return (
        ticks.groupBy("timestamp_ms", "symbol")
        .agg(
            F.min("id").alias("id"),
            *[
                F.min_by(name, "id").alias(name)
                for name in ("price", "event_time", "volume")
            ],
            F.count("*").alias("copies"),
            (F.min("price") != F.max("price")).alias("conflicting"),
        )
        .select("id", *TICK_VALUES, "copies", "conflicting")
    )


def explode_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Explode each subscription's comma-separated symbol list into one row per distinct symbol."""
    entries = F.transform(
        F.split("symbol_list", ","), lambda entry: F.upper(F.trim(entry))
    )
    symbols = F.array_distinct(F.array_remove(entries, ""))
    return subscriptions.select("subscription_id", F.explode(symbols).alias("symbol"))


def filter_subscribed_ticks(ticks: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Return the ticks whose symbol appears in any subscription."""
    symbols = explode_subscriptions(subscriptions).select("symbol").distinct()
    return lookup_join(ticks, symbols, ["symbol"], "left_semi").select(*ticks.columns)


def compute_subscription_coverage(
    subscriptions: DataFrame, ticks: DataFrame
) -> DataFrame:
    """Return the tick count and latest event time for each subscribed feed stream."""
    symbol_stats = ticks.groupBy("symbol").agg(
        F.count("*").alias("tick_count"), F.max("event_time").alias("last_event_time")
    )
    return (
        explode_subscriptions(subscriptions)
        .join(symbol_stats, "symbol", "left")
        .select(
            "subscription_id",
            "symbol",
            F.concat(F.lower("symbol"), F.lit("@ticker")).alias("stream_name"),
            F.coalesce("tick_count", F.lit(0)).alias("tick_count"),
            "last_event_time",
        )
    )


def get_latest_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by`` descending, with a 1-based ``recency`` rank."""
    top_rows = df.orderBy(*[F.desc(name) for name in order_by]).limit(limit)
    sortable_row = F.struct(F.struct(*order_by), F.struct(*df.columns).alias("row"))
    return (
        top_rows.agg(F.sort_array(F.collect_list(sortable_row), asc=False).alias("top"))
        .select(F.posexplode("top"))
        .select((F.col("pos") + 1).alias("recency"), "col.row.*")
    )


def get_latest_ticks_per_symbol(ticks: DataFrame, limit: int) -> DataFrame:
    """Return the latest ``limit`` ticks per symbol, with a 1-based ``recency`` rank.

    Hourly counts determine a cutoff time for each symbol, so older ticks are never sorted.
    """
    later_hours = preceding_rows_frame(
        Window.partitionBy("symbol").orderBy(F.desc("hour_start"))
    )
    cutoffs = (
        ticks.groupBy("symbol", floor_time("event_time", HOUR).alias("hour_start"))
        .count()
        .withColumn("newer", F.coalesce(F.sum("count").over(later_hours), F.lit(0)))
        .filter(F.col("newer") < limit)
        .groupBy("symbol")
        .agg(F.min("hour_start").alias("_since"))
    )
    recency_window = Window.partitionBy("symbol").orderBy(
        *[F.desc(name) for name in TICK_ORDER]
    )
    return (
        lookup_join(ticks, cutoffs, ["symbol"])
        .filter(F.col("event_time") >= F.col("_since"))
        .withColumn("recency", F.row_number().over(recency_window))
        .filter(F.col("recency") <= limit)
        .select("symbol", "recency", *ticks.drop("symbol").columns)
    )
