"""Mergeable views of a live feed: sessions, sliding window statistics and delivery statuses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.decimals import mean_amount
from tickwright.functions.times import (
    MICROSECOND,
    interval_literal,
    epoch_micros,
    floor_time,
    seconds,
)
from tickwright.operators.joins import lookup_join, salted_join
from tickwright.operators.ordered import as_of_join, previous_value, running_total
from tickwright.schemas import DELIVERY_STATUSES
from tickwright.session import checkpoint_df, checkpoint_with_aggregates

_TICK_MATCH_KEY = ["timestamp_ms", "symbol"]


def build_partial_sessions(ticks: DataFrame, max_gap: timedelta) -> DataFrame:
    """Aggregate ticks into partial sessions, one per symbol and ``max_gap`` tumbling window."""
    return (
        ticks.groupBy("symbol", floor_time("event_time", max_gap).alias("piece"))
        .agg(
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
            F.count("*").alias("tick_count"),
        )
        .drop("piece")
    )


def merge_sessions(sessions: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge each symbol's partial or existing sessions that are at most ``max_gap`` apart."""
    gap_duration = (
        F.col("last_event_time") - F.col("first_event_time") + interval_literal(max_gap)
    )
    session_window = F.session_window(
        "first_event_time", F.make_interval(secs=seconds(gap_duration))
    )
    return (
        sessions.groupBy("symbol", session_window)
        .agg(
            F.min("first_event_time").alias("first_event_time"),
            F.max("last_event_time").alias("last_event_time"),
            F.sum("tick_count").alias("tick_count"),
        )
        .select(sessions.columns)
    )


def pane_aggregates() -> list[Column]:
    """Return the per-pane partial aggregates that are combined into sliding windows."""
    return [
        F.count("*").alias("trade_count"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.sum("price").alias("price_sum"),
    ]


def compute_sliding_window_stats(
    panes: DataFrame, length: timedelta, slide: timedelta, *extra_aggregates: Column
) -> DataFrame:
    """Compute the trade count and the min, max and mean price per symbol and sliding window."""
    window_starts = [
        F.col("pane_start") - interval_literal(step * slide)
        for step in range(length // slide)
    ]
    return (
        panes.withColumn("window_start", F.explode(F.array(*window_starts)))
        .groupBy("symbol", "window_start")
        .agg(
            (F.col("window_start") + interval_literal(length)).alias("window_end"),
            F.sum("trade_count").alias("trade_count"),
            F.min("min_price").alias("min_price"),
            F.max("max_price").alias("max_price"),
            mean_amount(F.sum("price_sum"), F.sum("trade_count")).alias("avg_price"),
            *extra_aggregates,
        )
    )


def delivery_verdicts(
    messages: DataFrame, ticks: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Count each message's matching ticks stored within ``tolerance`` of its send time.

    Ticks match on symbol and timestamp. Duplicates would make a direct join many-to-many, so ticks
    are first aggregated to one row per join key. That resolves every message whose matching ticks
    are all in range.
    """
    stored_at = F.col("created_at")
    sent_at = F.col("sent_at")
    tolerance_interval = interval_literal(tolerance)
    key_stats = checkpoint_df(
        ticks.select(*_TICK_MATCH_KEY, stored_at)
        .unionByName(
            messages.select(*_TICK_MATCH_KEY, sent_at), allowMissingColumns=True
        )
        .groupBy(_TICK_MATCH_KEY)
        .agg(
            F.count(sent_at).alias("sent_count"),
            F.count(stored_at).alias("stored_count"),
            F.min(stored_at).alias("first_stored_at"),
            F.max(stored_at).alias("last_stored_at"),
        )
        .filter((F.col("sent_count") > 0) & (F.col("stored_count") > 0))
    )
    is_resolved = F.col("first_stored_at").isNull() | (
        (F.col("first_stored_at") >= sent_at - tolerance_interval)
        & (F.col("last_stored_at") <= sent_at + tolerance_interval)
    )
    joined, metrics = checkpoint_with_aggregates(
        salted_join(messages, key_stats, _TICK_MATCH_KEY, "log_offset", "left"),
        unsettled=F.count_if(~is_resolved),
    )
    statuses = (
        joined.filter(is_resolved)
        .fillna(0, "stored_count")
        .select(DELIVERY_STATUSES.columns)
    )
    if not metrics["unsettled"]:
        return statuses
    unresolved = joined.filter(~is_resolved).select(messages.columns)
    return statuses.union(_count_ticks_in_range(unresolved, ticks, tolerance))


def _count_ticks_in_range(
    messages: DataFrame, ticks: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Count ticks in each message's range by differencing a reverse running count at its bounds."""
    bound_offset = F.col("edge")
    tolerance_micros = tolerance // MICROSECOND
    is_earliest_bound = bound_offset == tolerance_micros
    range_bounds = messages.withColumn(
        "edge", F.explode(F.lit([-tolerance_micros - 1, tolerance_micros]))
    ).withColumns(
        {
            "at": bound_offset - epoch_micros(F.col("sent_at")),
            "sequence": F.col("log_offset"),
        }
    )
    message_keys = messages.select(_TICK_MATCH_KEY).distinct()
    candidates = lookup_join(
        ticks, message_keys, _TICK_MATCH_KEY, "left_semi"
    ).withColumns({"at": -epoch_micros(F.col("created_at")), "sequence": F.col("id")})
    running_counts = as_of_join(
        range_bounds,
        checkpoint_df(candidates),
        _TICK_MATCH_KEY,
        passed=running_total(F.lit(1).cast("long")),
        nearest=previous_value(F.col("created_at")),
    )
    stored_count = F.coalesce(
        F.sum(F.when(is_earliest_bound, 1).otherwise(-1) * F.col("passed")), F.lit(0)
    )
    return (
        running_counts.groupBy(*messages.columns)
        .agg(
            stored_count.alias("stored_count"),
            F.when(stored_count > 0, F.max_by("nearest", bound_offset)).alias(
                "first_stored_at"
            ),
        )
        .select(DELIVERY_STATUSES.columns)
    )
