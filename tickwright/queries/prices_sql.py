"""DuckDB SQL equivalents of the price reports."""

from tickwright.queries.shared_sql import (
    NOW,
    TICK_VALUE_COLUMNS,
    ON_TIME_TICKS,
    candles,
    latest,
    mean,
    percent_change,
)

_PRICE_AGGREGATES = f"""count(*) AS trade_count, min(price) AS min_price, max(price) AS max_price,
    {mean("price")} AS avg_price"""

REFRESH_LATEST_PRICES = f"SELECT {TICK_VALUE_COLUMNS} FROM {latest()}"

STREAM_LATEST_PRICES = f"""
SELECT {TICK_VALUE_COLUMNS}, tick_count
FROM {latest()} JOIN (SELECT symbol, count(*) AS tick_count FROM ticks GROUP BY 1) USING (symbol)"""

PRICE_STATS_LAST_HOUR = f"""
SELECT symbol, {_PRICE_AGGREGATES} FROM ticks WHERE event_time >= {NOW} - INTERVAL 1 HOUR GROUP BY 1"""

STREAM_TRAILING_HOUR_STATS = f"""
SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, {_PRICE_AGGREGATES}
FROM (SELECT *, unnest(range(0, 60, 5)) AS back FROM {ON_TIME_TICKS}) GROUP BY 1, 2"""

PRICE_CHANGE_LOOKBACKS = " UNION ALL ".join(
    f"""SELECT symbol, {hours} AS lookback_hours, present.price AS current_price,
               past.price AS past_price, past.event_time AS past_event_time,
               {percent_change("present.price", "past.price")} AS change_percent
        FROM {latest()} present
        LEFT JOIN {latest(f"ticks WHERE event_time <= {NOW} - INTERVAL {hours} HOUR")} past
        USING (symbol)""" for hours in (1, 6, 24)
)

PRICE_CHANGE_PERCENT = f"""
SELECT symbol, current_price, past_price AS hour_ago_price, change_percent,
       (row_number() OVER (ORDER BY change_percent DESC NULLS LAST, symbol))::INT AS place
FROM ({PRICE_CHANGE_LOOKBACKS}) WHERE lookback_hours = 1 AND past_price IS NOT NULL"""

PRICE_CHANGE_HISTORY = f"""
WITH past AS (SELECT symbol, event_time, arg_max(price, id) AS price FROM ticks GROUP BY 1, 2)
SELECT t.id, t.symbol, t.event_time, t.price, past.price AS hour_ago_price,
       {percent_change("t.price", "past.price")} AS change_percent
FROM ticks t ASOF LEFT JOIN past
  ON past.symbol = t.symbol AND past.event_time <= t.event_time - INTERVAL 1 HOUR"""

HOURLY_TOP_MOVERS = f"""
WITH hours AS (
    SELECT *, {percent_change("close_price", "open_price")} AS change_percent
    FROM {candles("ticks WHERE price > 0", 60)})
SELECT window_start AS hour_start, if(change_percent > 0, 'up', 'down') AS direction,
       (row_number() OVER (PARTITION BY window_start, change_percent > 0
                           ORDER BY abs(change_percent) DESC, symbol))::INT AS place,
       symbol, open_price, close_price, change_percent
FROM hours WHERE change_percent <> 0 QUALIFY place <= 10"""
