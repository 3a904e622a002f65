"""Test boundary conditions for sessionization and message delivery status."""

from __future__ import annotations

from tests.builders import START, at, to_epoch_millis, create_dataframe, tick
from tests.comparison import assert_same_rows
from tickwright.functions.times import MINUTE
from tickwright.operators.feeds import (
    build_partial_sessions,
    delivery_verdicts,
    merge_sessions,
)
from tickwright.schemas import DELIVERY_STATUSES, STORAGE_EVENTS, TICKS


def test_session_ends_only_when_gap_exceeds_limit(spark):
    times = [at(minutes=1), at(minutes=6), at(minutes=11, microseconds=1)]
    ticks = create_dataframe(
        spark, TICKS, [tick(tick_id, time, 1) for tick_id, time in enumerate(times)]
    )
    sessions = merge_sessions(build_partial_sessions(ticks, 5 * MINUTE), 5 * MINUTE)
    assert_same_rows(
        sessions, [("AAA", times[0], times[1], 2), ("AAA", times[2], times[2], 1)]
    )


def test_message_matches_only_ticks_stored_within_tolerance_of_send_time(spark):
    stored_at = [at(minutes=minute) for minute in (0, 0, 8, 15)]
    stored_ticks = [
        tick(tick_id, START, 1, created_at=time)
        for tick_id, time in enumerate(stored_at)
    ]
    expected = [
        (at(minutes=-10, microseconds=-1), 0, None),
        (at(minutes=-10), 2, START),
        (at(minutes=5), 4, START),
        (at(minutes=10), 4, START),
        (at(minutes=10, microseconds=1), 2, at(minutes=8)),
        (at(minutes=26), 0, None),
    ]
    base_message = {
        "partition_id": 0,
        "symbol": "AAA",
        "timestamp_ms": to_epoch_millis(START),
    }
    message_rows = [
        base_message | {"log_offset": offset, "sent_at": sent_at}
        for offset, (sent_at, *_) in enumerate(expected)
    ]
    messages = create_dataframe(spark, DELIVERY_STATUSES, message_rows).drop(
        "stored_count", "first_stored_at"
    )
    statuses = delivery_verdicts(
        messages, create_dataframe(spark, STORAGE_EVENTS, stored_ticks), 10 * MINUTE
    )
    assert_same_rows(
        statuses.select("sent_at", "stored_count", "first_stored_at"), expected
    )
