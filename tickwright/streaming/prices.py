"""Live price tables for dashboards: the latest prices and trailing statistics."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.times import HOUR, MINUTE, floor_time, time_ranges
from tickwright.operators.feeds import pane_aggregates, compute_sliding_window_stats
from tickwright.operators.prices import latest_tick
from tickwright.operators.ticks import LOOKBACK
from tickwright.schemas import LIVE_PRICES, PRICE_PANES, TRAILING_STATISTICS
from tickwright.session import cached
from tickwright.sources.store import PriceStore
from tickwright.sources.tables import BatchKey
from tickwright.streaming.ingest import timely
from tickwright.streaming.runtime import StreamJob, start_foreach_batch


def start_live_prices(
    ticks: DataFrame, store: PriceStore, every: timedelta | None = None
) -> StreamJob:
    """Upsert each symbol's latest tick and tick count into ``live_prices``, including late data."""
    latest_prices = (
        ticks.groupBy("symbol")
        .agg(latest_tick().alias("tick"), F.count("*").alias("tick_count"))
        .select("symbol", "tick.*", "tick_count")
    )
    table = store.table(LIVE_PRICES)
    return start_foreach_batch(
        table.name,
        latest_prices,
        lambda batch_df, _: {table.name: table.upsert(batch_df)},
        store,
        every,
    )


def start_trailing_statistics(
    ticks: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    allowance: timedelta = LOOKBACK,
    length: timedelta = HOUR,
    slide: timedelta = 5 * MINUTE,
) -> StreamJob:
    """Maintain price statistics per symbol and sliding window in ``trailing_statistics``.

    A sliding aggregation would copy every tick into each of its windows. Instead, ticks are
    pre-aggregated into panes of length ``slide``, and affected windows are recomputed from those.
    Each batch appends its panes to an internal job table, so ticks can arrive out of order and are
    dropped only if their delay exceeds ``allowance``.
    """
    if length % slide:
        raise ValueError("length must be a multiple of slide")
    table = store.table(TRAILING_STATISTICS)
    panes_table = store.job_table(table.name, PRICE_PANES)

    def update_statistics(new_ticks: DataFrame, batch_key: BatchKey) -> dict[str, int]:
        if panes_table.has_applied(batch_key):
            return {}
        by_pane = new_ticks.groupBy(
            "symbol", floor_time("event_time", slide).alias("pane_start")
        )
        with cached(by_pane.agg(*pane_aggregates())) as new_panes:
            existing_panes = panes_table.read_ranges(
                time_ranges(new_panes, "pane_start", length - slide)
            )
            panes = new_panes.withColumn("changed", F.lit(True)).unionByName(
                existing_panes, True
            )
            windows = compute_sliding_window_stats(
                panes, length, slide, F.bool_or("changed").alias("changed")
            )
            rows_written = table.upsert(windows.filter("changed"))
            panes_table.append(new_panes, batch_key)
        return {table.name: rows_written}

    return start_foreach_batch(
        table.name, timely(ticks, allowance), update_statistics, store, every
    )
