"""DuckDB SQL equivalents of the candle reports."""

from tickwright.queries.shared_sql import (
    NOW,
    PARSED_FRAMES,
    TICK_VALUE_COLUMNS,
    ON_TIME_TICKS,
    VALID_RECORDS,
    candles,
    candles_at_intervals,
    mean,
)

_WIDENED_COLUMNS = """symbol, window_start, window_end, open_price, close_price, high_price, low_price,
    avg_price, total_volume::DECIMAL(30, 8), trade_count::BIGINT"""

MINUTE_CANDLES = candles_at_intervals("ticks", 1, 5)

REBUILD_CANDLE_HISTORY = MINUTE_CANDLES

CANDLES_LONG_INTERVALS = candles_at_intervals("ticks", 15, 60, 1440)

CANDLE_SERVICE_STREAM = candles_at_intervals(ON_TIME_TICKS, 1, 5)

CANDLE_BATCH_CYCLE = f"""
WITH recent AS (
    SELECT *, time_bucket(INTERVAL 5 MINUTE, {NOW}) AS cycle_time FROM ticks
    WHERE event_time >= time_bucket(INTERVAL 5 MINUTE, {NOW}) - INTERVAL 10 MINUTE),
closed AS (SELECT * FROM recent WHERE event_time < cycle_time)
{candles_at_intervals("closed", 1, 5)}"""

_ROLLUP_AGGREGATES = f"""
    first(open_price ORDER BY c.window_start) AS open_price,
    last(close_price ORDER BY c.window_start) AS close_price,
    max(high_price) AS high_price, min(low_price) AS low_price,
    {mean("avg_price", weight="greatest(trade_count, 0)")} AS avg_price,
    sum(total_volume)::DECIMAL(30, 8) AS total_volume, sum(trade_count)::BIGINT AS trade_count,
    count(*) AS candle_count"""

CANDLES_HOURLY_ROLLUP = f"""
SELECT symbol, date_trunc('hour', window_start) AS hour_start, {_ROLLUP_AGGREGATES}
FROM stored_candles_1min c GROUP BY 1, 2"""

LONG_RANGE_CANDLES = f"""
SELECT symbol, time_bucket(INTERVAL 4 HOUR, c.window_start) AS window_start, {_ROLLUP_AGGREGATES}
FROM stored_candles_5min c GROUP BY 1, 2"""

CANDLES_UPSERT = f"""
WITH fresh AS {candles("ticks", 1)}
SELECT *, 'inserted' AS outcome
FROM fresh ANTI JOIN stored_candles_1min USING (symbol, window_start)
UNION ALL
SELECT *, 'replaced' FROM fresh SEMI JOIN stored_candles_1min USING (symbol, window_start)
UNION ALL
SELECT {_WIDENED_COLUMNS}, 'kept' FROM stored_candles_1min ANTI JOIN fresh USING (symbol, window_start)"""

CANDLES_APPEND_NEW = f"""
SELECT * FROM {candles("ticks", 5)} ANTI JOIN stored_candles_5min USING (symbol, window_start)"""

CANDLES_BACKFILL_DAY = f"""
WITH newest AS (SELECT max(window_start)::DATE FROM stored_candles_5min),
of_day AS (SELECT * FROM ticks WHERE event_time::DATE = (FROM newest))
SELECT *, true AS rebuilt FROM {candles("of_day", 5)}
UNION ALL
SELECT {_WIDENED_COLUMNS}, false FROM stored_candles_5min WHERE window_start::DATE <> (FROM newest)"""

CANDLES_CATCH_UP = f"""
SELECT * FROM {candles("ticks", 1)} fresh
WHERE window_end <= {NOW} AND NOT EXISTS (
    SELECT 1 FROM stored_candles_1min old
    WHERE old.symbol = fresh.symbol AND old.window_start >= fresh.window_end)"""

LATE_TICK_REPAIR = f"""
SELECT whole.*, whole.trade_count - coalesce(timely.trade_count, 0) AS late_count,
       timely.close_price AS previous_close
FROM {candles("ticks", 1)} whole
LEFT JOIN {candles(ON_TIME_TICKS, 1)} timely USING (symbol, window_start)
WHERE late_count > 0"""

STREAM_TOPIC_CANDLES = f"""
WITH sent AS (
    SELECT DISTINCT {TICK_VALUE_COLUMNS} FROM {VALID_RECORDS}
    WHERE sent_at <= event_time + INTERVAL 10 MINUTE)
SELECT * FROM {candles("sent", 5, order="event_time, price")}"""

FRAMES_TO_CANDLES = f"""
WITH storable AS (
    SELECT frame_id AS id, symbol, event_time, exact_price AS price, exact_volume AS volume
    FROM {PARSED_FRAMES}
    WHERE reason IS NULL AND length(symbol) <= 20
      AND exact_price IS NOT NULL AND exact_volume IS NOT NULL)
SELECT * FROM {candles("storable", 1)}"""

CANDLE_VALIDATION = " UNION ALL ".join(
    f"""SELECT {minutes} AS interval_minutes, id, '{rule}' AS rule_name, symbol, window_start
        FROM stored_candles_{minutes}min WHERE {violation_predicate}"""
    for minutes in (1, 5)
    for rule, violation_predicate in {
        "unaligned": f"epoch_us(window_start) % ({minutes} * 60000000) <> 0",
        "wrong_end": f"window_end <> window_start + INTERVAL {minutes} MINUTE",
        "price_order": """open_price NOT BETWEEN low_price AND high_price
            OR close_price NOT BETWEEN low_price AND high_price
            OR avg_price NOT BETWEEN low_price AND high_price""",
        "bad_price": "least(open_price, close_price, high_price, low_price, avg_price) <= 0",
        "bad_count": "trade_count <= 0",
        "written_early": f"created_at < window_start + INTERVAL {minutes} MINUTE",
    }.items()
)

CANDLE_TICK_RECONCILIATION = """
WITH counted AS (
    SELECT symbol, date_trunc('minute', event_time) AS minute_start, count(*) AS seen
    FROM ticks GROUP BY 1, 2),
written AS (
    SELECT symbol, date_trunc('minute', window_start) AS minute_start,
           sum(coalesce(trade_count, 0)) AS kept
    FROM stored_candles_1min GROUP BY 1, 2)
SELECT symbol, minute_start::DATE AS event_date,
       coalesce(sum(seen), 0)::BIGINT AS tick_count, coalesce(sum(kept), 0)::BIGINT AS stored_count,
       count(*) FILTER (seen = kept) AS equal_minutes,
       count(*) FILTER (seen <> kept) AS different_minutes,
       count(*) FILTER (kept IS NULL) AS missing_minutes,
       count(*) FILTER (seen IS NULL) AS orphan_minutes
FROM counted FULL JOIN written USING (symbol, minute_start) GROUP BY 1, 2"""

CANDLE_INTERVAL_CONSISTENCY = """
SELECT c.symbol, c.window_start, count(m.id) AS member_count,
       coalesce(sum(m.trade_count), 0)::BIGINT AS member_trades,
       CASE WHEN member_count < 5 THEN 'incomplete'
            WHEN c.open_price = first(m.open_price ORDER BY m.window_start)
             AND c.close_price = last(m.close_price ORDER BY m.window_start)
             AND c.high_price = max(m.high_price) AND c.low_price = min(m.low_price)
             AND coalesce(c.trade_count, 0) = member_trades THEN 'consistent'
            ELSE 'inconsistent' END AS status
FROM stored_candles_5min c LEFT JOIN stored_candles_1min m
  ON m.symbol = c.symbol AND m.window_start >= c.window_start
 AND m.window_start < c.window_start + INTERVAL 5 MINUTE
GROUP BY c.id, c.symbol, c.window_start, c.open_price, c.close_price, c.high_price, c.low_price,
         c.trade_count"""
