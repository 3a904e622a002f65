"""Generate a small synthetic market dataset that covers as many edge cases as possible.

The data is skewed: a third of the ticks share one symbol and timestamp. It includes ties,
duplicates, late and early rows, pre-epoch and window-boundary timestamps, symbols that differ only
in case or whitespace, the largest and smallest prices, and deliberately malformed messages.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

from tests.builders import (
    LARGEST_PRICE,
    START,
    amount,
    at,
    candle,
    make_ticker_frame,
    message,
    make_topic_record,
    tick,
)
from tickwright.functions.times import EPOCH, HOUR, MICROSECOND, MINUTE, SECOND
from tickwright.queries import FEATURED_SYMBOL, SECOND_SYMBOL
from tickwright.schemas import (
    ALERT_RULES,
    DASHBOARD_FILTERS,
    MESSAGE_TRACES,
    OFFSET_COMMITS,
    STORED_CANDLES,
    SUBSCRIPTIONS,
    TICKER_FRAMES,
    TICKS,
    TOPIC_RECORDS,
    TableSpec,
)

SYMBOLS = [
    FEATURED_SYMBOL,
    SECOND_SYMBOL,
    "AB",
    "ab",
    "AB ",
    "",
    "ＡＢ",
    "😀",
    'Q"\\',
    "L" * 21,
]

_DELAYS = [SECOND / 5] * 12 + [
    SECOND,
    4 * MINUTE,
    10 * MINUTE,
    10 * MINUTE + MICROSECOND,
]
_DELAYS += [3 * HOUR, -5 * HOUR, None]
_MALFORMED_PAYLOADS = [
    "",
    "ping",
    "[1, 2]",
    "null",
    "{}",
    '{"symbol": "AB", "pri',
    '{"price": NaN}',
]


def arrival(row: dict) -> datetime:
    return row["created_at"] or row["event_time"]


def _generate_ticks(rng: random.Random) -> list[dict]:
    burst_starts = [
        at(hours=-27),
        at(hours=-2, minutes=-10),
        at(minutes=-12),
        at(minutes=55),
    ]
    events = [
        (
            rng.choice(SYMBOLS),
            rng.choice(burst_starts) + rng.randrange(100) * 15 * SECOND,
        )
        for _ in range(500)
    ]
    events += [
        (symbol, event_time - MICROSECOND) for symbol, event_time in events[:100]
    ]
    events += [(FEATURED_SYMBOL, at(minutes=70))] * 330
    rows = []
    for symbol, event_time in events:
        typical_price = 100 + rng.randrange(-150, 150) / 100
        price = rng.choice(
            [typical_price] * 60 + [0, -3, "0.00000001", 5000, LARGEST_PRICE]
        )
        volume = rng.choice([7, 8.5, 0, -1, None, LARGEST_PRICE])
        delay = rng.choice(_DELAYS)
        rows.append(
            tick(
                0,
                event_time,
                price,
                symbol,
                volume=volume,
                created_at=delay and event_time + delay,
            )
        )
    rows += [row | {"created_at": arrival(row) + 3 * MINUTE} for row in rows[::15]]
    for event_time in (EPOCH, EPOCH, EPOCH - 90 * SECOND, EPOCH - MICROSECOND):
        rows.append(tick(0, event_time, 101, "AB", created_at=None))
    ids = rng.sample(range(-(2**40), 2**40), len(rows))
    return [row | {"id": tick_id} for row, tick_id in zip(rows, ids)]


def _generate_frames(ticks: list[dict]) -> list[dict]:
    messages = []
    for index, row in enumerate(ticks[::3]):
        ticker = {
            "e": "ticker",
            "s": row["symbol"],
            "c": f"{row['price']:f}",
            "C": 1,
            "v": 2.5,
        }
        ticker["E"] = row["timestamp_ms"]
        messages.append(
            (json.dumps({"data": ticker} if index % 2 else ticker), arrival(row))
        )
    messages += [
        (payload, START)
        for payload in [*_MALFORMED_PAYLOADS, '{"data": null, "s": "AB"}']
    ]
    return [
        make_ticker_frame(frame_id, *values) for frame_id, values in enumerate(messages)
    ]


def _generate_records(rng: random.Random, ticks: list[dict]) -> list[dict]:
    latencies = [
        timedelta(0),
        SECOND,
        10 * MINUTE,
        -10 * MINUTE,
        10 * MINUTE + MICROSECOND,
    ]
    sampled_ticks = ticks[::3] + ticks[:60] + ticks[-4:]
    messages = [
        (message(row), arrival(row) - rng.choice(latencies)) for row in sampled_ticks
    ]
    messages += [
        (message(tick(0, at(minutes=minute), 9, "LOST")), START)
        for minute in (-1, -1, -30)
    ]
    messages += [(payload, START) for payload in [*_MALFORMED_PAYLOADS, None, None]]
    rows = [
        make_topic_record(2 * index + 5, *values, partition=rng.randrange(3))
        for index, values in enumerate(messages)
    ]
    return rows + rows[::9] + rows[:1] * 150


def _generate_candles(rng: random.Random, interval_minutes: int) -> list[dict]:
    rows = []
    for step in range(-45, 45):
        window_start = at(hours=-2, minutes=step * interval_minutes)
        market_move = rng.uniform(-1, 1)
        for index, symbol in enumerate(SYMBOLS):
            if rng.random() < 0.1:
                continue
            price = 100 + market_move * (index % 3 - 1) + rng.uniform(-0.3, 0.3)
            price = 100 if symbol == "ab" else price
            default_overrides = {"high_price": amount(price + rng.random())}
            anomalies = [
                {"close_price": amount(0)},
                {"low_price": amount(200)},
                {"trade_count": 0},
                {"trade_count": None, "total_volume": None, "created_at": None},
                {"trade_count": 2**31 - 1, "total_volume": LARGEST_PRICE},
                {"window_start": window_start + 7 * SECOND},
                {"created_at": window_start},
            ]
            overrides = rng.choice([default_overrides] * 50 + anomalies)
            rows.append(
                candle(len(rows), window_start, price, symbol, interval_minutes)
                | overrides
            )
    return rows


def _assign_row_ids(table_spec: TableSpec, *rows: tuple) -> list[dict]:
    return [
        dict(zip(table_spec.columns, (row_id, *row)))
        for row_id, row in enumerate(rows, 1)
    ]


def _generate_traces(records: list[dict]) -> list[dict]:
    """Generate traces with null timestamps, clock skew, duplicates and offsets not in the topic."""
    rng, traces = random.Random(8), []
    for row in rng.choices(records, k=300):
        delays = [
            timedelta(milliseconds=rng.choice([-10, 0, 10, 50, 70])) for _ in range(3)
        ]
        timestamps = [
            row["sent_at"] + delay if rng.random() < 0.9 else None for delay in delays
        ]
        offset = row["log_offset"] if rng.random() < 0.9 else -1
        traces.append(
            (row["partition_id"], offset, row["sent_at"] - SECOND / 10, *timestamps)
        )
    return _assign_row_ids(MESSAGE_TRACES, *traces)


def generate_edge_case_market() -> dict[TableSpec, list[dict]]:
    """Return deterministic rows for every input table."""
    rng = random.Random(7)
    ticks = _generate_ticks(rng)
    commits = [
        (group, rng.randrange(4), rng.randrange(900), rng.choice(ticks)["event_time"])
        for group in ["store"] * 60 + ["Store"] * 20
    ]
    records = _generate_records(rng, ticks)
    return {
        TICKS: ticks,
        TICKER_FRAMES: _generate_frames(ticks),
        TOPIC_RECORDS: records,
        MESSAGE_TRACES: _generate_traces(records),
        STORED_CANDLES[1]: _generate_candles(rng, 1),
        STORED_CANDLES[5]: _generate_candles(rng, 5),
        OFFSET_COMMITS: _assign_row_ids(OFFSET_COMMITS, *commits),
        SUBSCRIPTIONS: _assign_row_ids(
            SUBSCRIPTIONS,
            (" ab ,AB,,none",),
            (None,),
            ("",),
            (f"{FEATURED_SYMBOL},ａｂ",),
        ),
        ALERT_RULES: _assign_row_ids(
            ALERT_RULES,
            (FEATURED_SYMBOL, ">", amount(100)),
            (FEATURED_SYMBOL, ">", amount(100)),
            (FEATURED_SYMBOL, "<", amount(1000)),
            (FEATURED_SYMBOL, ">", amount(-10)),
            ("AB", ">", amount(100.5)),
            ("AB ", "<", amount(99.5)),
            ("", ">", LARGEST_PRICE),
            ("NONE", ">", amount(1)),
            ("AB", ">=", amount(1)),
            ("AB", None, amount(1)),
            ("AB", "<", None),
            (None, "<", amount(1)),
        ),
        DASHBOARD_FILTERS: _assign_row_ids(
            DASHBOARD_FILTERS,
            (None, None, None),
            ([], at(hours=-2), START),
            (["AB", "AB", None, "NONE"], None, at(minutes=5)),
            ([None], None, None),
            ([FEATURED_SYMBOL], at(minutes=70), None),
            (None, at(minutes=60), at(minutes=70)),
            (None, at(minutes=70), START),
        ),
    }
