"""Parse raw ticker frames into tick messages, and tick messages into ticks.

The parsers keep every input row and add a rejection ``reason`` that is null for valid rows, so a
malformed message never fails a job. They support both streaming and batch DataFrames. Each
conversion gets its own column, because Spark would otherwise re-evaluate it in every branch that
references it.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.strict_json import (
    SIMPLE_NUMBER,
    SIMPLE_STRING,
    allow_repeated_keys,
    flat_members,
    if_finite,
    is_absent,
    is_flat,
    is_null,
    number_text,
    strict_object,
    string_value,
    to_amount,
    to_integer,
    unquoted,
    variant_members,
)
from tickwright.functions.times import (
    epoch_millis,
    from_epoch_millis,
    format_iso,
    parse_iso,
)
from tickwright.schemas import MAX_SYMBOL_LENGTH

# Feed keys for symbol, event time and trade count, then the amount keys mapped by message key.
_SYMBOL, _TIME, _TRADES = "s", "E", "n"
_FEED_AMOUNT_KEYS = {"price": "c", "volume": "v", "high": "h", "low": "l", "open": "o"}
_FEED_KEYS = (_SYMBOL, _TIME, _TRADES, *_FEED_AMOUNT_KEYS.values())

# Message keys: the fields stored in the tick table, and the trailing 24-hour statistics.
_TICK_KEYS = ("symbol", "price", "timestamp", "event_time", "volume")
_DAY_STATS_KEYS = ("high", "low", "open", "trades")

# The fast path expects a bare or quoted number, except for the listed string keys.
_FAST_PATH_NUMBER_PATTERN = f'{SIMPLE_NUMBER}|"{SIMPLE_NUMBER}"|null'
_FAST_PATH_STRING_PATTERNS = dict.fromkeys(("symbol", "event_time"), SIMPLE_STRING)

_MAX_TIMESTAMP_MS = 253_402_300_799_999


def accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return parsed.filter(F.col("reason").isNull())


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the rows that have a rejection reason."""
    return parsed.filter(F.col("reason").isNotNull())


def drop_accepted_payloads(parsed: DataFrame) -> DataFrame:
    """Null out the raw payload of accepted rows to make them cheaper to cache or shuffle."""
    return parsed.withColumn(
        "payload", F.when(F.col("reason").isNotNull(), F.col("payload"))
    )


def _evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns through a generator so that predicate pushdown cannot repeat their parsing."""
    values = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(values)))


def _with_json_fields(
    rows: DataFrame, parsed: Column, keys: Iterable[str]
) -> DataFrame:
    """Add the ``parsed`` object and the per-key columns read by :func:`_text` and :func:`_number`."""
    allow_repeated_keys(rows.sparkSession)
    return (
        rows.withColumn("_object", parsed)
        .withColumns({f"_{key}_text": unquoted(_json_field(key)) for key in keys})
        .withColumns({f"_{key}_number": number_text(_text(key)) for key in keys})
    )


def _json_field(key: str) -> Column:
    return F.col(f"_object.{key}")


def _text(key: str) -> Column:
    return F.col(f"_{key}_text")


def _number(key: str) -> Column:
    return F.col(f"_{key}_number")


def _with_ticker_fields(frames: DataFrame) -> DataFrame:
    """Add the ticker fields from each frame's ``data`` field if present, else from the top level."""
    fields_schema = variant_members(_FEED_KEYS)
    payload = F.col("payload")
    frame = F.col("_frame")
    data = F.col("_data")
    # A struct cannot distinguish a missing ``data`` field from a null one; reparse only those rows.
    needs_reparse = frame["data"].isNull() & payload.rlike(r"data|\\")
    parsed = frames.withColumn(
        "_frame",
        strict_object(payload, f"{fields_schema}, data struct<{fields_schema}>"),
    ).withColumn(
        "_data", F.when(needs_reparse, strict_object(payload, "data variant")["data"])
    )
    top_level_fields = F.struct(*[frame[key].alias(key) for key in _FEED_KEYS])
    ticker = F.coalesce(
        frame["data"],
        F.when(frame.isNotNull() & is_absent(data), top_level_fields),
        F.try_variant_get(data, "$", f"struct<{fields_schema}>"),
    )
    return _with_json_fields(parsed, ticker, _FEED_KEYS)


def normalise_frames(frames: DataFrame) -> DataFrame:
    """Add each frame's ``symbol``, ``event_time`` and ``message``, or a rejection ``reason``.

    Missing amounts default to 0 and a missing event time defaults to ``received_at``. Numbers are
    copied into the message without losing precision.
    """
    is_time_missing = is_absent(_json_field(_TIME)) | is_null(_json_field(_TIME))
    parsed = _evaluate_once(
        _with_ticker_fields(frames),
        readable=F.col("_object").isNotNull(),
        symbol=string_value(_json_field(_SYMBOL)),
        sent_millis=F.when(is_time_missing, 0).otherwise(to_integer(_number(_TIME))),
        trades=F.coalesce(to_integer(_number(_TRADES)), F.lit(0)),
        **{
            name: F.when(is_absent(_json_field(key)), "0").otherwise(
                if_finite(_number(key))
            )
            for name, key in _FEED_AMOUNT_KEYS.items()
        },
    )

    sent_millis = F.col("sent_millis")
    is_accepted = F.col("reason").isNull()
    event_millis = F.when(
        sent_millis == 0, epoch_millis(F.col("received_at"))
    ).otherwise(sent_millis)
    reason = (
        F.when(~F.col("readable"), "bad_json")
        .when(F.coalesce("symbol", F.lit("")) == "", "missing_symbol")
        .when(F.col("price").isNull(), "bad_price")
        .when(
            sent_millis.isNull() | ~sent_millis.between(0, _MAX_TIMESTAMP_MS),
            "bad_time",
        )
        .when(reduce(or_, map(F.isnull, _FEED_AMOUNT_KEYS)), "bad_number")
    )
    return (
        parsed.withColumn("reason", reason)
        .withColumn("timestamp", F.when(is_accepted, event_millis))
        .withColumn("event_time", from_epoch_millis(F.col("timestamp")))
        .withColumn("message", F.when(is_accepted, _build_message_json()))
        .select(*frames.columns, "reason", "symbol", "event_time", "message")
    )


def _build_message_json() -> Column:
    """Build the JSON message. Amounts are concatenated as text, as no numeric type fits them all."""
    event_time = format_iso(F.col("event_time")).alias("event_time")
    base_json = F.to_json(F.struct("symbol", "timestamp", event_time, "trades"))
    amount_fields = [F.concat(F.lit(f',"{name}":'), name) for name in _FEED_AMOUNT_KEYS]
    return F.concat(F.btrim(base_json, F.lit("}")), *amount_fields, F.lit("}"))


def parse_published_messages(
    records: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse all nine fields of each published message, passing ``extra_columns`` through."""
    schema = (
        "symbol string, price double, timestamp long, event_time string, volume double, "
        "high double, low double, open double, trades long"
    )
    return records.withColumn("message", F.from_json("payload", schema)).select(
        "frame_id",
        *extra_columns,
        "message.symbol",
        "message.price",
        F.col("message.timestamp").alias("timestamp_ms"),
        F.col("message.event_time").cast("timestamp_ntz").alias("event_time"),
        "message.volume",
        *[
            F.col(f"message.{key}").alias(f"{key}_price")
            for key in ("high", "low", "open")
        ],
        "message.trades",
    )


def _with_message_fields(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the payload fields that :func:`decode_messages` needs.

    Only payloads that miss the regex fast path are parsed as variants.
    """
    patterns = {
        key: _FAST_PATH_STRING_PATTERNS.get(key, _FAST_PATH_NUMBER_PATTERN)
        for key in keys
    }
    payload = F.col("payload")
    is_fast_path = F.col("_is_flat")
    matched = records.withColumn("_flat", flat_members(payload, patterns))
    matched = matched.withColumn("_is_flat", is_flat(F.col("_flat")))
    fallback_object = F.when(
        ~is_fast_path, strict_object(payload, variant_members(keys))
    )
    raw_values = {key: F.col("_flat")[index] for index, key in enumerate(keys)}

    def resolve_field(key: str, fallback: Column) -> Column:
        fast_path_value = F.when(
            ~raw_values[key].isin("", "null"), F.replace(raw_values[key], F.lit('"'))
        )
        return F.when(is_fast_path, fast_path_value).otherwise(fallback)

    is_null_volume = F.when(is_fast_path, raw_values["volume"] == "null").otherwise(
        is_null(_json_field("volume"))
    )
    numeric_keys = [key for key in keys if key not in _FAST_PATH_STRING_PATTERNS]
    return _with_json_fields(matched, fallback_object, keys).withColumns(
        {
            "_readable": is_fast_path | F.col("_object").isNotNull(),
            "_null_volume": is_null_volume,
            "_symbol_text": resolve_field(
                "symbol", string_value(_json_field("symbol"))
            ),
            "_event_time_text": resolve_field("event_time", _text("event_time")),
            **{
                f"_{key}_number": resolve_field(key, _number(key))
                for key in numeric_keys
            },
        }
    )


def decode_messages(records: DataFrame, day_figures: bool = False) -> DataFrame:
    """Decode each ``payload`` into tick columns, with a rejection ``reason`` if it cannot be stored.

    With ``day_figures``, also add the 24-hour ``open_price``, ``high_price``, ``low_price`` and
    ``trades``; these are null when unparseable and never cause a message to be rejected.
    """
    fields = {
        "symbol": _text("symbol"),
        "price": to_amount(_number("price")),
        "timestamp_ms": to_integer(_number("timestamp")),
        "event_time": parse_iso(_text("event_time")),
        "volume": to_amount(_number("volume")),
    }
    if day_figures:
        fields |= {
            f"{key}_price": to_amount(_number(key)) for key in ("open", "high", "low")
        }
        fields["trades"] = to_integer(_number("trades"))
    reason = (
        F.when(~F.col("_readable"), "bad_json")
        .when(
            F.col("symbol").isNull() | (F.length("symbol") > MAX_SYMBOL_LENGTH),
            "bad_symbol",
        )
        .when(F.col("price").isNull(), "bad_price")
        .when(F.col("timestamp_ms").isNull(), "bad_timestamp")
        .when(F.col("event_time").isNull(), "bad_event_time")
        .when(F.col("volume").isNull() & ~F.col("_null_volume"), "bad_volume")
    )
    keys = _TICK_KEYS + _DAY_STATS_KEYS if day_figures else _TICK_KEYS
    decoded = _evaluate_once(_with_message_fields(records, keys), **fields)
    return decoded.select(*records.columns, *fields, reason.alias("reason"))


def encode_ticks(ticks: DataFrame) -> DataFrame:
    """Encode each tick as a one-line JSON ``message`` that round-trips via :func:`decode_messages`."""
    fields = F.struct(
        "symbol",
        "price",
        F.col("timestamp_ms").alias("timestamp"),
        F.col("event_time_text").alias("event_time"),
        "volume",
    )
    return ticks.withColumn("event_time_text", format_iso(F.col("event_time"))).select(
        "id",
        "event_time_text",
        F.to_json(fields, {"ignoreNullFields": "false"}).alias("message"),
    )
