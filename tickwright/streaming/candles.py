"""Incremental candle aggregation over streams of ticks or messages."""

from __future__ import annotations

import threading
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.times import MINUTE, floor_time, time_ranges
from tickwright.operators.candles import (
    group_by_window,
    candle_columns,
    merge_summaries,
    summary_aggregates,
)
from tickwright.operators.messages import accepted, decode_messages
from tickwright.operators.ticks import LOOKBACK, is_late
from tickwright.plans.candles import merge_latest
from tickwright.schemas import (
    CANDLE_KEY,
    CANDLE_SUMMARIES,
    DELIVERED_TICKS,
    DISTINCT_TICKS,
    TICK_VALUES,
)
from tickwright.session import cached, run_concurrently
from tickwright.sources.store import CANDLE_INTERVALS, PriceStore
from tickwright.sources.tables import BatchKey, Table
from tickwright.streaming.ingest import start_consumer, start_publisher, timely
from tickwright.streaming.runtime import (
    BatchReport,
    StreamJob,
    run_jobs,
    start_foreach_batch,
    observe_row_counts,
)

_LATEST_PRICE_COLUMNS = ("timestamp_ms", "volume")


def start_candle_service(
    ticks: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    allowance: timedelta | None = LOOKBACK,
    intervals: Sequence[int] = CANDLE_INTERVALS,
) -> StreamJob:
    """Start a job that upserts candles, including open windows, and the latest prices.

    Each batch is aggregated into one-minute summaries, which are merged with the stored summaries
    for the same windows. Each tick is therefore read only once and may arrive out of order. Ticks
    delayed by more than ``allowance`` are dropped; pass ``None`` to include all ticks.
    """
    job_name = "candle_service"
    summary_table = store.job_table(job_name, CANDLE_SUMMARIES)
    any_changed = F.bool_or("changed").alias("changed")

    def upsert_candles(summaries_df: DataFrame, minutes: int) -> int:
        merged_df = (
            summaries_df
            if minutes == 1
            else merge_summaries(summaries_df, minutes, any_changed)
        )
        changed_df = merged_df.filter("changed").select(candle_columns(minutes))
        return store.candles(minutes).upsert(changed_df)

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> dict[str, int]:
        if summary_table.has_applied(batch_key):
            return {}
        aggregated_df = group_by_window(batch_df, 1).agg(
            *summary_aggregates(of_last=_LATEST_PRICE_COLUMNS)
        )
        with ExitStack() as cache_stack:
            cache_stack.enter_context(cached(aggregated_df))
            affected_ranges = time_ranges(
                aggregated_df, "window_start", (max(intervals) - 1) * MINUTE
            )
            summaries_df = new_summaries_df = aggregated_df.withColumns(
                {
                    "last": F.col("last").dropFields(*_LATEST_PRICE_COLUMNS),
                    "changed": F.lit(True),
                }
            )
            if summary_table.periods_in(affected_ranges):
                existing_df = summary_table.read_ranges(affected_ranges).withColumn(
                    "changed", F.lit(False)
                )
                merged_df = merge_summaries(
                    new_summaries_df.unionByName(existing_df), 1, any_changed
                )
                summaries_df = cache_stack.enter_context(cached(merged_df))

            writes = {
                store.candles(minutes).name: partial(
                    upsert_candles, summaries_df, minutes
                )
                for minutes in intervals
            }
            closing_ticks_df = aggregated_df.select("symbol", "last.*")
            writes[store.latest_prices.name] = partial(
                merge_latest, closing_ticks_df, store, few=True
            )
            row_counts = run_concurrently(store.spark, writes)
            # Commit the summaries last, so a partially failed batch is retried from the same state.
            summary_table.append(new_summaries_df, batch_key)
        return row_counts

    observed_df = (
        observe_row_counts(ticks) if allowance is None else timely(ticks, allowance)
    )
    return start_foreach_batch(job_name, observed_df, process_batch, store, every)


def start_topic_candles(
    records: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    allowance: timedelta = LOOKBACK,
    minutes: int = 5,
) -> StreamJob:
    """Start a job that builds candles directly from the topic, bypassing the tick table.

    Messages are deduplicated by value. Ticks have no ID here, so price breaks timestamp ties. The
    distinct ticks are stored in a state table, from which every window affected by a batch is
    recomputed. Records may therefore arrive out of order; only ``allowance`` limits their lateness.
    """
    job_name = "topic_candles"
    candle_table = store.candles(minutes)
    state_table = store.job_table(job_name, DISTINCT_TICKS)
    window_duration = minutes * MINUTE

    def recompute_affected_windows(batch_df: DataFrame, _: BatchKey) -> dict[str, int]:
        with cached(batch_df):
            affected_ranges = time_ranges(batch_df, "event_time", window_duration)
            state_table.insert_missing(batch_df.distinct())
            affected_keys_df = batch_df.select(
                "symbol", floor_time("event_time", window_duration)
            ).toDF(*CANDLE_KEY)
            candles_df = (
                group_by_window(state_table.read_ranges(affected_ranges), minutes)
                .agg(*summary_aggregates(order=["event_time"]))
                .join(affected_keys_df.distinct(), [*CANDLE_KEY], "left_semi")
            )
            return {
                candle_table.name: candle_table.upsert(
                    candles_df.select(candle_columns(minutes))
                )
            }

    valid = F.col("reason").isNull()
    late = is_late(allowance, F.col("sent_at"))
    decoded_df = observe_row_counts(
        decode_messages(records), rejected=~valid, late=valid & late
    )
    ticks = accepted(decoded_df).filter(~late).select(*TICK_VALUES)
    return start_foreach_batch(
        job_name, ticks, recompute_affected_windows, store, every
    )


def run_flow(
    frames: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    metrics: Table | None = None,
    stop: threading.Event | None = None,
) -> list[BatchReport]:
    """Run the full pipeline from frames to messages, stored ticks, candles and latest prices.

    With a trigger interval (``every``), the stages run concurrently until ``stop`` is set or one
    fails. Otherwise they run sequentially, each processing all available input. Late frames are
    included, and frame order breaks timestamp ties.
    """

    def start_candles() -> StreamJob:
        ticks = store.table(DELIVERED_TICKS).stream()
        with_frame_ids_df = ticks.withColumn("id", F.coalesce("frame_id", "id"))
        return start_candle_service(with_frame_ids_df, store, every, allowance=None)

    stages: list[Callable[[], StreamJob]] = [
        lambda: start_publisher(frames, store, every),
        lambda: start_consumer(store.topic.stream(), store, every),
        start_candles,
    ]
    if every is None:
        return [
            report
            for start_stage in stages
            for report in run_jobs([start_stage()], metrics, stop)
        ]
    with ExitStack() as cleanup_stack:
        jobs = []
        for start_stage in stages:
            jobs.append(start_stage())
            cleanup_stack.callback(jobs[-1].stop)
        return run_jobs(jobs, metrics, stop)
