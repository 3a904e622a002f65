"""Test ticker frame and tick message parsing. All payloads are synthetic, and most are invalid."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.builders import (
    LARGEST_PRICE,
    START,
    amount,
    make_ticker_frame,
    to_epoch_millis,
    make_topic_record,
    create_dataframe,
)
from tests.comparison import assert_same_rows
from tickwright.operators.messages import accepted, decode_messages, normalise_frames
from tickwright.plans.ticks import export_messages
from tickwright.schemas import (
    MAX_SYMBOL_LENGTH,
    TICK_VALUES,
    TICKER_FRAMES,
    TICKS,
    TOPIC_RECORDS,
)

REJECTED_FRAMES = {
    "": "bad_json",
    "null": "bad_json",
    '[{"s": "A"}]': "bad_json",
    '{"s": "A"': "bad_json",
    "{'s': 'A'}": "bad_json",
    '{"s": "A",}': "bad_json",
    '{"s": "A"} trailing': "bad_json",
    '{"s": "A"}, {"s": "B"}': "bad_json",
    '{"s": "A"}]}': "bad_json",
    '{"s": "A", "x": NaN}': "bad_json",
    '{"s": "A", "c": 01}': "bad_json",
    '{"s": "A\n"}': "bad_json",
    '{"s": "A", "data": null}': "bad_json",
    '{"s": "A", "d\\u0061ta": null}': "bad_json",
    '{"s": "A", "data": 5}': "bad_json",
    '{"s": "A", "data": ""}': "bad_json",
    '{"data": [{"s": "A"}]}': "bad_json",
    '{"data": "{\\"s\\": \\"A\\"}"}': "bad_json",
    '{"data": {"s": "A"}, "data": 5}': "bad_json",
    '],"items":[{"s":"B","c":2}': "bad_json",
    '{"s": "A", 1e5: 2}': "bad_json",
    '{"s": "A", "c": 01e5}': "bad_json",
    '{"s": "A", "data": 1e5}': "bad_json",
    "{}": "missing_symbol",
    '{"s": 1e999, "c": 1}': "missing_symbol",
    '{"S": "A"}': "missing_symbol",
    '{"s": ""}': "missing_symbol",
    '{"s": 5, "c": null}': "missing_symbol",
    '{"s": "A", "data": {}}': "missing_symbol",
    '{"s": "A", "c": null, "E": "soon"}': "bad_price",
    '{"s": "A", "c": "NaN"}': "bad_price",
    '{"s": "A", "c": " 1"}': "bad_price",
    '{"s": "A", "c": "1,000"}': "bad_price",
    '{"s": "A", "c": "\\"1\\""}': "bad_price",
    '{"s": "A", "c": true}': "bad_price",
    '{"s": "A", "c": 1e999}': "bad_price",
    '{"s": "A", "c": "1e999"}': "bad_price",
    '{"s": "A", "E": -1}': "bad_time",
    '{"s": "A", "E": 1.5}': "bad_time",
    '{"s": "A", "E": "null"}': "bad_time",
    '{"s": "A", "E": 253402300800000, "v": null}': "bad_time",
    '{"s": "A", "v": null}': "bad_number",
    '{"s": "A", "o": [1]}': "bad_number",
}

PUBLISHED_FRAMES = {
    '{"s": "A"}': {
        "price": 0,
        "volume": 0,
        "high": 0,
        "trades": 0,
        "timestamp": to_epoch_millis(START),
    },
    '{"s": "A", "E": 0}': {"event_time": "2025-03-09T02:00:00"},
    '{"s": "A", "E": null}': {"timestamp": to_epoch_millis(START)},
    '{"s": "A", "E": "1500"}': {
        "timestamp": 1500,
        "event_time": "1970-01-01T00:00:01.500000",
    },
    '{"s": "A", "E": 253402300799999}': {"event_time": "9999-12-31T23:59:59.999000"},
    '{"s": "X", "data": {"s": "A", "e": "x", "C": 9, "c": "2"}}': {
        "symbol": "A",
        "price": 2,
    },
    '{"data": 5, "data": {"s": "A"}}': {"symbol": "A"},
    '\n {"s": "A", "c": "x", "c": 2.5e-8}\n': {"price": Decimal("2.5e-8")},
    '{"s": "A", "c": 999999999999.99999999}': {"price": LARGEST_PRICE},
    '{"s": "data \\u00e4\\"}", "n": "7"}': {"symbol": 'data ä"}', "trades": 7},
    '{"s": "A", "n": 9223372036854775808}': {"trades": 0},
    '{"s": "A", "c": 1, "n": {"a": 1, "a": 2}}': {"trades": 0},
    '{"s": "1e5\\"", "v": 2, "c": 1.2345678901212345678e11}': {
        "symbol": '1e5"',
        "price": Decimal("123456789012.12345678"),
    },
    '{"s": "A", "items": 1, "unreadable": "x", "end": []}': {"symbol": "A"},
}

_VALID_MEMBERS = {
    "symbol": '"A"',
    "price": "1",
    "timestamp": "5",
    "event_time": '"2025-03-09T02:00:00"',
    "volume": "1",
}

# Each case is (field name, raw JSON or None to omit the field, expected value or rejection reason).
MESSAGE_MEMBERS = [
    ("symbol", '""', ""),
    ("symbol", '"' + "😀" * 20 + '"', "😀" * 20),
    ("symbol", '"' + "L" * 21 + '"', "bad_symbol"),
    ("symbol", "5", "bad_symbol"),
    ("symbol", "1e999", "bad_symbol"),
    ("symbol", '{"a": 1, "a": 2}', "bad_symbol"),
    ("symbol", '"A"}],"items":[{"symbol":"B"', "bad_json"),
    ("price", "1.2345678901212345678e11", Decimal("123456789012.12345678")),
    ("price", "123456789012.123456784" + "9" * 30, Decimal("123456789012.12345678")),
    ("price", "NaN", "bad_json"),
    ("price", None, "bad_price"),
    ("price", "0.000000005", amount("1e-8")),
    ("price", '"-1.5E-8"', amount("-2e-8")),
    ("price", '"1e-99999999"', 0),
    ("price", "999999999999.999999994", LARGEST_PRICE),
    ("price", "999999999999.999999995", "bad_price"),
    ("price", '"1e99999999"', "bad_price"),
    ("timestamp", '"-9223372036854775808"', -(2**63)),
    ("timestamp", "9223372036854775808", "bad_timestamp"),
    ("timestamp", "9.223372036854775807e18", 2**63 - 1),
    ("timestamp", "1.5", "bad_timestamp"),
    ("event_time", '"2025-03-09T02:00:00.5Z"', START.replace(microsecond=500_000)),
    ("event_time", '"2025-02-29T02:00:00"', "bad_event_time"),
    ("event_time", '"2025-03-09T24:00:00"', "bad_event_time"),
    ("event_time", '"2025-03-09 02:00:00"', "bad_event_time"),
    ("event_time", '"2025-03-09T02:00:00+01:00"', "bad_event_time"),
    ("volume", "null", None),
    ("volume", None, "bad_volume"),
    ("volume", '"null"', "bad_volume"),
]


@pytest.fixture(scope="module")
def normalised(spark):
    frames = [
        make_ticker_frame(0, payload)
        for payload in [*REJECTED_FRAMES, *PUBLISHED_FRAMES]
    ]
    rows = normalise_frames(create_dataframe(spark, TICKER_FRAMES, frames)).collect()
    return {row.payload: row for row in rows}


def _build_payload(key: str, text: str | None) -> str:
    fields = (_VALID_MEMBERS | {key: text}).items()
    return (
        "{" + ", ".join(f'"{name}": {value}' for name, value in fields if value) + "}"
    )


@pytest.fixture(scope="module")
def decoded(spark):
    records = [
        make_topic_record(0, _build_payload(key, text))
        for key, text, _ in MESSAGE_MEMBERS
    ]
    rows = decode_messages(create_dataframe(spark, TOPIC_RECORDS, records))
    rows = rows.withColumnRenamed("timestamp_ms", "timestamp").collect()
    return {row.payload: row for row in rows}


@pytest.mark.parametrize(("payload", "reason"), REJECTED_FRAMES.items())
def test_frame_is_rejected(normalised, payload, reason):
    assert (normalised[payload].reason, normalised[payload].message) == (reason, None)


@pytest.mark.parametrize(("payload", "expected"), PUBLISHED_FRAMES.items())
def test_frame_is_published(normalised, payload, expected):
    assert normalised[payload].reason is None
    message = json.loads(normalised[payload].message, parse_float=Decimal)
    assert message.keys() == {*_VALID_MEMBERS, "high", "low", "open", "trades"}
    assert {key: message[key] for key in expected} == expected


@pytest.mark.parametrize(("key", "text", "expected"), MESSAGE_MEMBERS)
def test_message_field_is_decoded_or_rejected(decoded, key, text, expected):
    row = decoded[_build_payload(key, text)]
    assert (row.reason or row[key]) == expected


def _is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def test_flat_message_decoding_matches_variant_decoding(spark, monkeypatch):
    values = [
        *_VALID_MEMBERS.values(),
        *(text for _, text, _ in MESSAGE_MEMBERS if text),
    ]
    values += ["-0", "-0.0", "5.0", '"5.00"', "true", '"\\u0041"', '" 1"', "[]"]
    values += ["9" * 18, "9" * 19]
    keys = [*_VALID_MEMBERS, "high", "trades", "Price", "pric\\u0065", "unreadable", ""]
    rng, payloads = random.Random(2), [None, "", "{}"]
    for _ in range(4000):
        fields = rng.sample(list(_VALID_MEMBERS.items()), rng.choice([4, 5, 5, 5]))
        for _ in range(rng.randrange(3)):
            fields.append((rng.choice(keys), rng.choice(values)))
        text = "{" + ", ".join(f'"{key}": {value}' for key, value in fields) + "}"
        position = rng.randrange(len(text) + 1)
        char = rng.choice('{}[],:"\\ 0.e-\t\n\f')
        payloads += [text, text[:position] + char + text[position + rng.randrange(2) :]]
    records = create_dataframe(
        spark, TOPIC_RECORDS, [make_topic_record(*args) for args in enumerate(payloads)]
    )

    def decode() -> list:
        return [
            sorted(decode_messages(records, with_stats).collect())
            for with_stats in (False, True)
        ]

    actual = decode()
    monkeypatch.setattr("tickwright.operators.messages.is_flat", lambda _: F.lit(False))
    assert actual == decode()


def test_exported_messages_round_trip(spark, market, tmp_path):
    ticks = create_dataframe(spark, TICKS, market[TICKS]).filter(
        F.length("symbol") <= MAX_SYMBOL_LENGTH
    )
    messages = export_messages(ticks, str(tmp_path / "topic"))

    lines = spark.read.text(str(tmp_path / "topic")).toDF("payload")
    decoded_ticks = accepted(decode_messages(lines))
    assert_same_rows(decoded_ticks.select(*TICK_VALUES), ticks.select(*TICK_VALUES))
    for row in messages.join(ticks, "id").collect():
        assert row.event_time_text == row.event_time.isoformat()
        assert json.loads(row.message, parse_float=Decimal) == {
            "symbol": row.symbol,
            "price": row.price,
            "timestamp": row.timestamp_ms,
            "event_time": row.event_time_text,
            "volume": row.volume,
        }
