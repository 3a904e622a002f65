"""DuckDB SQL fragments shared by several report queries.

The queries read each input table through a view of the same name. They favour being easy to
verify over performance.
"""

from __future__ import annotations

NOW = "(SELECT max(event_time) FROM ticks)"
ON_TIME_TICKS = """(
    SELECT * FROM ticks
    WHERE created_at IS NULL OR created_at <= event_time + INTERVAL 10 MINUTE)"""
TICK_VALUE_COLUMNS = "symbol, price, timestamp_ms, event_time, volume"


def to_unscaled(amount: str) -> str:
    """Build SQL that converts a decimal amount to its unscaled integer value."""
    return f"(({amount}) * 100000000)::HUGEINT"


def rounded_quotient(dividend: str, divisor: str) -> str:
    """Build SQL that divides two integers, rounding half away from zero."""
    return (
        f"(sign({dividend}) * sign({divisor}) * "
        f"((2 * abs({dividend}) + abs({divisor})) // nullif(2 * abs({divisor}), 0)))"
    )


def mean(amount: str, weight: str = "1") -> str:
    """Build a SQL aggregate for the exact weighted mean, rounded to eight decimal places."""
    quotient = rounded_quotient(
        f"sum({to_unscaled(amount)} * {weight})", f"sum({weight})"
    )
    return f"({quotient}::DECIMAL(20, 0) * 0.00000001)::DECIMAL(20, 8)"


def percent_change(current: str, previous: str) -> str:
    """Build SQL for the exact percent change, rounded to two decimal places."""
    basis_points = rounded_quotient(
        f"({to_unscaled(current)} - {to_unscaled(previous)}) * 10000",
        to_unscaled(previous),
    )
    return f"{basis_points}::DOUBLE / 100"


def latest(ticks: str = "ticks") -> str:
    """Build a subquery that selects the latest tick for each symbol."""
    return f"""(SELECT * FROM {ticks}
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, id DESC) = 1)"""


def candles(ticks: str, minutes: int, order: str = "event_time, id") -> str:
    """Build a subquery that aggregates ticks into candles of the given interval."""
    return f"""(
        SELECT symbol, window_start, window_start + INTERVAL {minutes} MINUTE AS window_end,
               first(price ORDER BY {order}) AS open_price,
               last(price ORDER BY {order}) AS close_price,
               max(price) AS high_price, min(price) AS low_price, {mean("price")} AS avg_price,
               sum(volume)::DECIMAL(30, 8) AS total_volume, count(*) AS trade_count
        FROM (SELECT *, time_bucket(INTERVAL {minutes} MINUTE, event_time) AS window_start
              FROM {ticks})
        GROUP BY symbol, window_start)"""


def candles_at_intervals(ticks: str, *intervals: int) -> str:
    """Build a query that unions the candles of several intervals."""
    return " UNION ALL ".join(
        f"SELECT {minutes} AS interval_minutes, * FROM {candles(ticks, minutes)}"
        for minutes in intervals
    )


def _number(key: str, sql_type: str) -> str:
    text = f"(body ->> '{key}')"
    pattern = r"-?(0|[1-9]\d*)" + (
        "" if sql_type == "BIGINT" else r"(\.\d+)?([eE][+-]?\d+)?"
    )
    is_finite = f"regexp_full_match({text}, '{pattern}') AND isfinite(TRY_CAST({text} AS DOUBLE))"
    return f"CASE WHEN {is_finite} THEN TRY_CAST({text} AS {sql_type}) END"


def _number_or_zero(key: str, sql_type: str = "DOUBLE") -> str:
    return (
        f"CASE WHEN json_exists(body, '{key}') THEN {_number(key, sql_type)} ELSE 0 END"
    )


def _json_string(key: str) -> str:
    return f"CASE WHEN json_type(body, '{key}') = 'VARCHAR' THEN body ->> '{key}' END"


_AMOUNT_TYPE = "DECIMAL(20, 8)"
_STRICT_JSON_OBJECT = r"""CASE
    WHEN NOT json_valid(payload) OR regexp_matches(payload, ':\s*-?(NaN|Inf)|,\s*}') THEN NULL
    WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END"""

PARSED_FRAMES = f"""(
    WITH objects AS (SELECT *, {_STRICT_JSON_OBJECT} AS whole FROM ticker_frames),
    tickers AS (
        SELECT *, CASE WHEN NOT json_exists(whole, 'data') THEN whole
                       WHEN json_type(whole, 'data') = 'OBJECT' THEN whole -> 'data' END AS body
        FROM objects),
    members AS (
        SELECT *, {_json_string("s")} AS symbol,
               {_number_or_zero("c")} AS price, {_number_or_zero("v")} AS volume,
               {_number_or_zero("c", _AMOUNT_TYPE)} AS exact_price,
               {_number_or_zero("v", _AMOUNT_TYPE)} AS exact_volume,
               {_number_or_zero("h")} AS high_price, {_number_or_zero("l")} AS low_price,
               {_number_or_zero("o")} AS open_price,
               coalesce({_number("n", "BIGINT")}, 0) AS trades,
               CASE WHEN (body ->> 'E') IS NULL THEN 0 ELSE {_number("E", "BIGINT")} END AS sent_ms,
               coalesce(nullif(sent_ms, 0), epoch_us(received_at) // 1000) AS timestamp_ms
        FROM tickers)
    SELECT *, TRY(epoch_ms(timestamp_ms)) AS event_time,
           CASE WHEN body IS NULL THEN 'bad_json'
                WHEN coalesce(symbol, '') = '' THEN 'missing_symbol'
                WHEN price IS NULL THEN 'bad_price'
                WHEN sent_ms IS NULL OR sent_ms NOT BETWEEN 0 AND 253402300799999 THEN 'bad_time'
                WHEN volume + high_price + low_price + open_price IS NULL THEN 'bad_number'
           END AS reason
    FROM members)"""

DECODED_RECORDS = rf"""(
    WITH objects AS (SELECT *, {_STRICT_JSON_OBJECT} AS body FROM topic_records),
    members AS (
        SELECT *, {_json_string("symbol")} AS symbol, {_number("price", _AMOUNT_TYPE)} AS price,
               {_number("timestamp", "BIGINT")} AS timestamp_ms,
               CASE WHEN regexp_full_match(body ->> 'event_time',
                             '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?Z?')
                    THEN TRY_CAST(body ->> 'event_time' AS TIMESTAMP) END AS event_time,
               {_number("volume", _AMOUNT_TYPE)} AS volume, {_number("open", _AMOUNT_TYPE)} AS open_price,
               {_number("high", _AMOUNT_TYPE)} AS high_price, {_number("low", _AMOUNT_TYPE)} AS low_price,
               {_number("trades", "BIGINT")} AS trades
        FROM objects)
    SELECT *, CASE WHEN body IS NULL THEN 'bad_json'
                   WHEN symbol IS NULL OR length(symbol) > 20 THEN 'bad_symbol'
                   WHEN price IS NULL THEN 'bad_price'
                   WHEN timestamp_ms IS NULL THEN 'bad_timestamp'
                   WHEN event_time IS NULL THEN 'bad_event_time'
                   WHEN volume IS NULL AND json_type(body, 'volume') IS DISTINCT FROM 'NULL'
                   THEN 'bad_volume' ELSE 'accepted' END AS outcome
    FROM members)"""

VALID_RECORDS = f"(SELECT DISTINCT * FROM {DECODED_RECORDS} WHERE outcome = 'accepted')"
