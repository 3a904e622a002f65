"""Batch commands that run once and exit, intended to be called by a scheduler."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tickwright.cli.options import resolve_now
from tickwright.functions.times import DAY, MINUTE, floor_datetime
from tickwright.operators.charts import ACTIVITY_SPAN
from tickwright.operators.ticks import LOOKBACK
from tickwright.plans import candles as candle_jobs
from tickwright.plans import ticks as tick_jobs
from tickwright.plans.dashboard import check_alerts, refresh_dashboard
from tickwright.plans.database import run_database_cycle
from tickwright.plans.store import create_store
from tickwright.schemas import (
    ALERT_RULES,
    TICKER_FRAMES,
    TICKS,
    TOPIC_RECORDS,
    build_candle_layout,
)
from tickwright.sources.database import Database
from tickwright.sources.inputs import read_location, read_with_inferred_schema
from tickwright.sources.store import CANDLE_INTERVALS, PriceStore


def _read_ticks(
    store: PriceStore,
    path: str | None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    return read_location(store.spark, path or store.ticks.path, TICKS, start, end)


def _require_aligned(step: timedelta, *bounds: datetime | None) -> None:
    """Require bounds aligned to ``step``, so no day or candle is overwritten with partial data."""
    if any(bound != floor_datetime(bound, step) for bound in bounds if bound):
        raise ValueError(f"the range must start and end on a multiple of {step}")


def init(
    store: PriceStore,
    ticks: str | None = None,
    candles: Sequence[tuple[str, str]] = (),
    database: str = "default",
) -> dict[str, int]:
    """Create the store's tables and run a one-time load of existing ticks and candles."""
    spark = store.spark
    candles_by_interval = {
        int(minutes): read_with_inferred_schema(
            spark, path, build_candle_layout(int(minutes))
        )
        for minutes, path in candles
    }
    ticks_df = read_location(spark, ticks, TICKS) if ticks else None
    return create_store(store, ticks_df, candles_by_interval, database)


def cycle(
    store: PriceStore,
    ticks: str | None = None,
    now: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    intervals: Sequence[int] = CANDLE_INTERVALS,
    include_open: bool = False,
    recent_only: bool = False,
) -> dict[str, int]:
    """Build candles for the lookback window and refresh the latest prices."""
    tick_source = _read_ticks(store, ticks) if ticks else store.ticks
    return candle_jobs.run_cycle(
        tick_source,
        store,
        resolve_now(now),
        lookback,
        intervals,
        include_open,
        recent_only,
    )


def database_cycle(
    spark: SparkSession,
    now: datetime | None = None,
    lookback: timedelta = LOOKBACK,
    intervals: Sequence[int] = CANDLE_INTERVALS,
    then: Sequence[str] = (),
) -> dict[str, int]:
    """Build candles for the lookback window in the database set by spark.tickwright.jdbc.*."""
    database = Database.from_settings(spark)
    row_counts = run_database_cycle(database, resolve_now(now), lookback, intervals)
    database.execute(*then)
    return row_counts


def rebuild(
    store: PriceStore,
    ticks: str | None = None,
    intervals: Sequence[int] = CANDLE_INTERVALS,
) -> dict[str, int]:
    """Rebuild the candle tables from the full tick history, overwriting their contents."""
    return candle_jobs.rebuild_history(_read_ticks(store, ticks), store, intervals)


def backfill(
    store: PriceStore,
    start: datetime,
    end: datetime,
    interval: int,
    ticks: str | None = None,
) -> dict[str, int]:
    """Rebuild the candles in a time range, leaving all others unchanged."""
    ticks_df = _read_ticks(store, ticks, start, end + interval * MINUTE)
    return candle_jobs.backfill(ticks_df, store, start, end, interval)


def merge_candles(
    store: PriceStore,
    interval: int,
    ticks: str | None = None,
    keep_stored: bool = False,
) -> dict[str, int]:
    """Build candles from ticks and merge them into a candle table on symbol and window start."""
    ticks_df = _read_ticks(store, ticks)
    if not keep_stored:
        return candle_jobs.upsert_candles(ticks_df, store, interval)
    write_result, conflict_count = candle_jobs.append_new_candles(
        ticks_df, store, interval
    )
    return {write_result.table.name: write_result.count, "conflicts": conflict_count}


def catch_up(
    store: PriceStore,
    ticks: str | None = None,
    now: datetime | None = None,
    interval: int = 1,
) -> dict[str, int]:
    """Resume from each symbol's latest stored candle after downtime."""
    return candle_jobs.catch_up(
        _read_ticks(store, ticks), store, resolve_now(now), interval
    )


def repair(
    store: PriceStore,
    ticks: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    interval: int = 1,
    lookback: timedelta = LOOKBACK,
) -> dict[str, int]:
    """Correct candles that missed late ticks stored after the lookback window had passed."""
    _require_aligned(interval * MINUTE, start, end)
    ticks_df = _read_ticks(store, ticks, start, end)
    corrections_df = candle_jobs.repair_late_candles(
        ticks_df, store, interval, lookback
    )
    return {store.candles(interval).name: corrections_df.count()}


def latest(
    store: PriceStore, ticks: str | None = None, merge: bool = False
) -> dict[str, int]:
    """Update the table holding each symbol's latest price."""
    update = candle_jobs.merge_latest if merge else candle_jobs.refresh_latest
    return {store.latest_prices.name: update(_read_ticks(store, ticks), store)}


def dashboard(
    store: PriceStore,
    symbol: str,
    ticks: str | None = None,
    now: datetime | None = None,
    recent_only: bool = False,
) -> dict[str, int]:
    """Refresh all dashboard panels as of a single point in time."""
    now = resolve_now(now)
    read_ticks = partial(_read_ticks, store, ticks)
    if recent_only:
        ticks_df = candle_jobs.recent_or_latest(
            read_ticks, store, now - ACTIVITY_SPAN, as_of=now
        )
    else:
        ticks_df = read_ticks()
    write_result = refresh_dashboard(ticks_df, store, now, symbol)
    return {write_result.table.name: write_result.count}


def alerts(store: PriceStore, rules: str, ticks: str | None = None) -> dict[str, int]:
    """Check the alert rules against the latest prices, and queue notifications."""
    prices_df = _read_ticks(store, ticks) if ticks else store.latest_ticks.read()
    statuses_df = check_alerts(
        read_location(store.spark, rules, ALERT_RULES), prices_df, store
    )
    return dict(statuses_df.groupBy("status").count().collect())


def validate(store: PriceStore, ticks: str | None = None) -> dict[str, int]:
    """Split ticks into clean and quarantine tables, and count the violations of each rule."""
    ticks_df = read_with_inferred_schema(store.spark, ticks or store.ticks.path, TICKS)
    return tick_jobs.validate_ticks(ticks_df, store)


def deduplicate(store: PriceStore, ticks: str | None = None) -> dict[str, int]:
    """Write a table of deduplicated ticks."""
    write_result = tick_jobs.write_deduplicated(_read_ticks(store, ticks), store)
    return {write_result.table.name: write_result.count}


def replay(store: PriceStore, topic: str | None = None) -> dict[str, int]:
    """Replay the topic and insert any ticks missing from the tick table."""
    records_df = read_location(store.spark, topic or store.topic.path, TOPIC_RECORDS)
    return {store.ticks.name: tick_jobs.replay_topic(records_df, store).count}


def archive(
    store: PriceStore,
    ticks: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
) -> dict[str, int]:
    """Archive whole days of ticks, and report the tick count for each archived day."""
    _require_aligned(DAY, start, end)
    daily_counts_df = tick_jobs.archive_days(
        _read_ticks(store, ticks, start, end), store
    )
    return {
        str(row.event_date): row.tick_count for row in sorted(daily_counts_df.collect())
    }


def expire(
    store: PriceStore, before: datetime, intervals: Sequence[int] = CANDLE_INTERVALS
) -> dict[str, int]:
    """Backfill missing candles for expired ticks, then remove those ticks from the tick table."""
    write_results = candle_jobs.expire_ticks(store, before, intervals).values()
    return {result.table.name: result.count for result in write_results}


def export(
    spark: SparkSession, ticks: str, start: datetime, end: datetime, output: str
) -> dict[str, int]:
    """Export the ticks in a time range to a Parquet directory."""
    ticks_df = read_location(spark, ticks, TICKS, start, end)
    return {"exported": tick_jobs.export_range(ticks_df, start, end, output).count()}


def encode(
    spark: SparkSession,
    ticks: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> dict[str, int]:
    """Export ticks as newline-delimited JSON messages for another consumer to replay."""
    ticks_df = read_location(spark, ticks, TICKS, start, end)
    return {"encoded": tick_jobs.export_messages(ticks_df, output).count()}


def quarantine(spark: SparkSession, frames: str, output: str) -> dict[str, int]:
    """Write frames that cannot be published to a directory, and count them by rejection reason."""
    rejected_df = tick_jobs.quarantine_frames(
        read_location(spark, frames, TICKER_FRAMES), output
    )
    return dict(rejected_df.groupBy("reason").count().collect())


COMMANDS = (
    init,
    cycle,
    database_cycle,
    rebuild,
    backfill,
    merge_candles,
    catch_up,
    repair,
    latest,
    dashboard,
    alerts,
    validate,
    deduplicate,
    replay,
    archive,
    expire,
    export,
    encode,
    quarantine,
)
