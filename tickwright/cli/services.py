"""Streaming commands that run until SIGINT/SIGTERM or, with ``--once``, until they catch up.

Each resumes from its checkpoint in the store and writes batch metrics to ``job_metrics_<command>``.
"""

from __future__ import annotations

import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.times import MINUTE, SECOND
from tickwright.operators.ticks import LOOKBACK, explode_subscriptions
from tickwright.schemas import (
    ALERT_RULES,
    JOB_METRICS,
    OFFSET_COMMITS,
    PUBLISHED_RECORDS,
    SUBSCRIPTIONS,
    TICKER_FRAMES,
    TICKS,
    TOPIC_RECORDS,
)
from tickwright.sources.database import Database
from tickwright.sources.inputs import read_location, stream_lines, stream_location
from tickwright.sources.kafka import KafkaTopic, is_kafka
from tickwright.sources.store import CANDLE_INTERVALS, PriceStore
from tickwright.sources.tables import Table
from tickwright.streaming import alerts, candles, health, ingest, prices
from tickwright.streaming.runtime import StreamJob, run_jobs
from tickwright.streaming.takeover import start_consumer_group_takeover

SourceOptions = Sequence[tuple[str, str]]


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    old_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        yield stop_event
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)


def _get_metrics_table(store: PriceStore, command: str) -> Table:
    """Return a per-command metrics table; commands run concurrently and tables allow one writer."""
    return store.table(JOB_METRICS.named(f"{JOB_METRICS.name}_{command}"))


def _run_until_stopped(command: str, store: PriceStore, *jobs: StreamJob) -> None:
    with _stop_on_signal() as stop_event:
        run_jobs(jobs, _get_metrics_table(store, command), stop_event)


def _read_frame_stream(
    store: PriceStore, path: str, source: SourceOptions
) -> DataFrame:
    return stream_location(store.spark, path, TICKER_FRAMES, **dict(source))


def _read_record_stream(
    store: PriceStore, topic: str | None, source: SourceOptions
) -> DataFrame:
    if topic is None:
        return store.topic.stream(**dict(source))
    return stream_location(store.spark, topic, TOPIC_RECORDS, **dict(source))


def _read_tick_stream(
    store: PriceStore, path: str | None, source: SourceOptions
) -> DataFrame:
    if path is None:
        return store.ticks.stream(**dict(source))
    return stream_location(store.spark, path, TICKS, **dict(source))


def publish(
    store: PriceStore,
    frames: str,
    topic: str | None = None,
    partitions: int = 3,
    symbol_list: str | None = None,
    every: timedelta | None = 10 * SECOND,
    source: SourceOptions = (),
) -> None:
    """Convert raw ticker frames to tick messages and publish them to the topic."""
    if topic and is_kafka(topic):
        sink = KafkaTopic.from_address(store.spark, topic)
    else:
        sink = Table(store.spark, topic or store.topic.path, PUBLISHED_RECORDS)
    frames_df = _read_frame_stream(store, frames, source)
    subscription_df = store.spark.createDataFrame(
        [(0, symbol_list)], SUBSCRIPTIONS.schema
    )
    symbols_df = None if symbol_list is None else explode_subscriptions(subscription_df)
    job = ingest.start_publisher(frames_df, store, every, sink, partitions, symbols_df)
    _run_until_stopped("publish", store, job)


def consume(
    store: PriceStore,
    topic: str | None = None,
    to_database: bool = False,
    every: timedelta | None = 10 * SECOND,
    source: SourceOptions = (),
) -> dict[str, int] | None:
    """Ingest valid topic messages as ticks, writing each record exactly once."""
    database = Database.from_settings(store.spark) if to_database else None
    records_df = _read_record_stream(store, topic, source)
    _run_until_stopped(
        "consume", store, ingest.start_consumer(records_df, store, every, database)
    )
    return database and {"ticks_in_database": database.count(TICKS)}


def restore(
    store: PriceStore,
    lines: str,
    every: timedelta | None = MINUTE,
    source: SourceOptions = (),
) -> None:
    """Restore ticks from the valid messages in text files, such as the output of encode."""
    lines_df = stream_lines(store.spark, lines, **dict(source))
    _run_until_stopped("restore", store, ingest.start_restore(lines_df, store, every))


def take_over(
    store: PriceStore,
    commits: str,
    group: str | None = None,
    topic: str | None = None,
    every: timedelta | None = 10 * SECOND,
    source: SourceOptions = (),
) -> None:
    """Resume ingestion from consumer groups' last committed offsets and commit on their behalf."""
    commits_df = read_location(store.spark, commits, OFFSET_COMMITS)
    job_name = "takeover"
    if group is not None:
        commits_df = commits_df.filter(F.col("group_name") == group)
        job_name = f"takeover_{group.encode().hex()}"
    retained_df = read_location(store.spark, topic or store.topic.path, TOPIC_RECORDS)
    records_df = _read_record_stream(
        store, topic, [("startingOffsets", "earliest"), *source]
    )
    _run_until_stopped(
        "take_over",
        store,
        start_consumer_group_takeover(
            records_df, retained_df, commits_df, store, every, job_name
        ),
    )


def live_candles(
    store: PriceStore,
    ticks: str | None = None,
    intervals: Sequence[int] = CANDLE_INTERVALS,
    allowance: timedelta = LOOKBACK,
    every: timedelta | None = MINUTE,
    source: SourceOptions = (),
) -> None:
    """Update the candle tables and latest prices as ticks arrive."""
    ticks_df = _read_tick_stream(store, ticks, source)
    job = candles.start_candle_service(ticks_df, store, every, allowance, intervals)
    _run_until_stopped("live_candles", store, job)


def flow(
    store: PriceStore,
    frames: str,
    every: timedelta | None = MINUTE,
    source: SourceOptions = (),
) -> None:
    """Run publish, consume and live-candles together in one application."""
    with _stop_on_signal() as stop_event:
        frames_df = _read_frame_stream(store, frames, source)
        candles.run_flow(
            frames_df, store, every, _get_metrics_table(store, "flow"), stop_event
        )


def topic_candles(
    store: PriceStore,
    topic: str | None = None,
    interval: int = 5,
    allowance: timedelta = LOOKBACK,
    every: timedelta | None = 10 * SECOND,
    source: SourceOptions = (),
) -> None:
    """Build candles directly from the topic, as an alternative to consume and live-candles."""
    records_df = _read_record_stream(store, topic, source)
    job = candles.start_topic_candles(records_df, store, every, allowance, interval)
    _run_until_stopped("topic_candles", store, job)


def live_prices(
    store: PriceStore,
    ticks: str | None = None,
    every: timedelta | None = 10 * SECOND,
    source: SourceOptions = (),
) -> None:
    """Maintain the latest price and tick count for each symbol."""
    ticks_df = _read_tick_stream(store, ticks, source)
    _run_until_stopped(
        "live_prices", store, prices.start_live_prices(ticks_df, store, every)
    )


def live_statistics(
    store: PriceStore,
    ticks: str | None = None,
    allowance: timedelta = LOOKBACK,
    every: timedelta | None = 5 * MINUTE,
    source: SourceOptions = (),
) -> None:
    """Maintain per-symbol price statistics over a trailing one-hour window."""
    job = prices.start_trailing_statistics(
        _read_tick_stream(store, ticks, source), store, every, allowance
    )
    _run_until_stopped("live_statistics", store, job)


def live_alerts(
    store: PriceStore,
    rules: str,
    ticks: str | None = None,
    allowance: timedelta = LOOKBACK,
    feed_ended: bool = False,
    every: timedelta | None = MINUTE,
    source: SourceOptions = (),
) -> None:
    """Emit one alert each time a price crosses a rule's threshold."""
    ticks_df = _read_tick_stream(store, ticks, source)
    rules_df = read_location(store.spark, rules, ALERT_RULES)
    job = alerts.start_crossing_alerts(ticks_df, rules_df, store, every, allowance)
    _run_until_stopped("live_alerts", store, job)
    if feed_ended:
        alerts.finish_crossing_alerts(rules_df, store)


def live_deduplicate(
    store: PriceStore,
    ticks: str | None = None,
    allowance: timedelta = LOOKBACK,
    every: timedelta | None = MINUTE,
    source: SourceOptions = (),
) -> None:
    """Deduplicate the tick stream."""
    job = ingest.start_deduplication(
        _read_tick_stream(store, ticks, source), store, every, allowance
    )
    _run_until_stopped("live_deduplicate", store, job)


def split_late(
    store: PriceStore,
    ticks: str | None = None,
    allowance: timedelta = LOOKBACK,
    every: timedelta | None = MINUTE,
    source: SourceOptions = (),
) -> None:
    """Write on-time ticks to the main table and late-arriving ticks to a separate table."""
    jobs = ingest.start_late_split(
        _read_tick_stream(store, ticks, source), store, every, allowance
    )
    _run_until_stopped("split_late", store, *jobs)


def feed_sessions(
    store: PriceStore,
    ticks: str | None = None,
    allowance: timedelta = LOOKBACK,
    every: timedelta | None = MINUTE,
    source: SourceOptions = (),
) -> None:
    """Track sessions of continuous feed activity for each symbol."""
    job = health.start_feed_sessions(
        _read_tick_stream(store, ticks, source), store, every, allowance
    )
    _run_until_stopped("feed_sessions", store, job)


def delivery_check(
    store: PriceStore,
    topic: str | None = None,
    ticks: str | None = None,
    every: timedelta | None = MINUTE,
    source: SourceOptions = (),
) -> None:
    """Report whether each message was stored, lost or duplicated."""
    streams = _read_record_stream(store, topic, source), _read_tick_stream(
        store, ticks, source
    )
    _run_until_stopped(
        "delivery_check", store, health.start_delivery_check(*streams, store, every)
    )


COMMANDS = (
    publish,
    consume,
    restore,
    take_over,
    live_candles,
    flow,
    topic_candles,
    live_prices,
    live_statistics,
    live_alerts,
    live_deduplicate,
    split_late,
    feed_sessions,
    delivery_check,
)
