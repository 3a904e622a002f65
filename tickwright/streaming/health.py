"""Streaming feed health checks: activity sessions and message delivery reconciliation."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.times import MINUTE, in_range, time_ranges
from tickwright.operators.feeds import (
    build_partial_sessions,
    delivery_verdicts,
    merge_sessions,
)
from tickwright.operators.messages import accepted, decode_messages
from tickwright.operators.ticks import LOOKBACK
from tickwright.schemas import (
    DELIVERY_STATUSES,
    FEED_SESSIONS,
    RECORD_KEY,
    STORAGE_EVENTS,
)
from tickwright.session import cached
from tickwright.sources.store import PriceStore
from tickwright.sources.tables import BatchKey, Table
from tickwright.streaming.ingest import timely
from tickwright.streaming.runtime import (
    StreamJob,
    start_foreach_batch,
    observe_row_counts,
)


def start_feed_sessions(
    ticks: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    allowance: timedelta = LOOKBACK,
    max_gap: timedelta = 5 * MINUTE,
) -> StreamJob:
    """Sessionize ticks by symbol into ``feed_sessions``, splitting on gaps over ``max_gap``.

    The table includes open sessions, which a streaming session window would not emit. It is
    partitioned by session end time, so a batch rewrites only the sessions it could extend.
    """
    table = store.table(FEED_SESSIONS)

    def update_sessions(new_ticks: DataFrame, batch_key: BatchKey) -> dict[str, int]:
        if table.has_applied(batch_key):
            return {}
        with cached(build_partial_sessions(new_ticks, max_gap)) as partial_sessions:
            periods = _get_periods_to_merge(
                table, time_ranges(partial_sessions, "first_event_time", 2 * max_gap)
            )
            sessions = merge_sessions(
                partial_sessions.unionByName(table.read_periods(periods)), max_gap
            )
            return {
                table.name: table.replace_periods(sessions, periods, batch_key).count
            }

    return start_foreach_batch(
        table.name, timely(ticks, allowance), update_sessions, store, every
    )


def _get_periods_to_merge(
    sessions: Table, ranges: list[tuple[datetime, datetime]]
) -> list[int]:
    """Return the periods covering ``ranges`` and any overlapping sessions that end later."""
    if not ranges or not sessions.periods(start=ranges[0][0]):
        return []
    overlap_conditions = (
        in_range("last_event_time", start, None)
        & in_range("first_event_time", None, end)
        for start, end in ranges
    )
    # Parquet statistics let this filter skip files outside the time ranges.
    overlapping = sessions.read(start=ranges[0][0]).filter(
        reduce(or_, overlap_conditions)
    )
    return sessions.periods_in([*ranges, *time_ranges(overlapping, "last_event_time")])


def start_delivery_check(
    records: DataFrame,
    ticks: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    tolerance: timedelta = LOOKBACK,
) -> StreamJob:
    """Track how many times each valid message was stored, in the ``delivery_verdicts`` table.

    A count of 0 means the message is still missing. Its status is written on arrival and updated
    when matching ticks follow, so the two streams can run at any rate and in any order.
    """
    name = "delivery_check"
    status_table = store.table(DELIVERY_STATUSES)
    seen_ticks = store.job_table(name, STORAGE_EVENTS)
    message_columns = [*RECORD_KEY, "sent_at", "symbol", "timestamp_ms"]

    def read_within_tolerance(
        table: Table, df: DataFrame, time_column: str
    ) -> DataFrame:
        return table.settled().read_ranges(time_ranges(df, time_column, tolerance))

    def reconcile_batch(batch_df: DataFrame, batch_key: BatchKey) -> dict[str, int]:
        with cached(batch_df):
            new_ticks = batch_df.filter(F.col("created_at").isNotNull())
            seen_ticks.append(new_ticks, batch_key, regroup=False)
            new_messages = batch_df.filter(F.col("sent_at").isNotNull()).select(
                message_columns
            )
            messages_to_recheck = read_within_tolerance(
                status_table, new_ticks, "created_at"
            ).select(message_columns)
            with cached(new_messages.union(messages_to_recheck).distinct()) as messages:
                stored_ticks = read_within_tolerance(seen_ticks, messages, "sent_at")
                statuses = delivery_verdicts(messages, stored_ticks, tolerance)
                return {status_table.name: status_table.upsert(statuses)}

    decoded = observe_row_counts(
        decode_messages(records), rejected=F.col("reason").isNotNull()
    )
    events = accepted(decoded).select(message_columns)
    events = events.unionByName(
        ticks.select(STORAGE_EVENTS.columns), allowMissingColumns=True
    )
    return start_foreach_batch(name, events, reconcile_batch, store, every)
