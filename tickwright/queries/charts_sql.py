"""DuckDB SQL equivalents of the chart reports."""

from tickwright.queries import FEATURED_SYMBOL, SECOND_SYMBOL
from tickwright.queries.shared_sql import NOW, candles, latest, mean, to_unscaled


def _recent_candles(minutes: int, hours: int) -> str:
    return f"""(SELECT * FROM stored_candles_{minutes}min
        QUALIFY window_start >= max(window_start) OVER () - INTERVAL {hours} HOUR)"""


_PANELS = " UNION ALL ".join(
    f"SELECT '{panel}' AS panel, symbol, bucket, {column}::DECIMAL(30, 8) AS amount FROM {source}"
    for panel, column, source in [
        ("current_price", "price", "tiles"),
        ("current_volume", "volume", "tiles"),
        ("price_series", "avg_price", "series"),
        ("volume_series", "total_volume", "series"),
        ("candle_open", "open_price", "sticks"),
        ("candle_close", "close_price", "sticks"),
        ("candle_high", "high_price", "sticks"),
        ("candle_low", "low_price", "sticks"),
        ("activity", "tick_count", "activity"),
    ]
)

DASHBOARD_REFRESH = f"""
WITH tiles AS (SELECT *, event_time AS bucket FROM {latest()}),
series AS (
    SELECT *, window_start AS bucket FROM {candles("ticks", 1)}
    WHERE window_start >= {NOW} - INTERVAL 1 HOUR),
sticks AS (
    SELECT *, window_start AS bucket FROM {candles("ticks", 5)}
    WHERE symbol = '{FEATURED_SYMBOL}' AND window_start >= {NOW} - INTERVAL 6 HOUR),
activity AS (
    SELECT symbol, date_trunc('hour', event_time) AS bucket, count(*) AS tick_count FROM ticks
    WHERE time_bucket(INTERVAL 1 MINUTE, event_time) >= {NOW} - INTERVAL 24 HOUR GROUP BY 1, 2)
{_PANELS}"""

DASHBOARD_FILTER_SLICES = """
SELECT filter_id, symbol, count(*) AS tick_count, min(price) AS min_price, max(price) AS max_price,
       last(price ORDER BY event_time, id) AS last_price
FROM dashboard_filters JOIN ticks
  ON coalesce(event_time >= range_start, true) AND coalesce(event_time < range_end, true)
 AND (coalesce(len(symbols), 0) = 0 OR list_contains(symbols, symbol))
GROUP BY 1, 2"""

CHART_CURRENT_PRICE = f"""
WITH trends AS (
    SELECT symbol, list(close_price ORDER BY window_start) AS trend FROM {candles("ticks", 1)}
    WHERE window_start >= {NOW} - INTERVAL 1 HOUR GROUP BY 1),
tiles AS (SELECT symbol, price, round(price * 100)::BIGINT AS cents FROM {latest()})
SELECT symbol, price,
       printf('%s$%,d.%02d', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100)
           AS price_text,
       coalesce(trend, []) AS trend
FROM tiles LEFT JOIN trends USING (symbol)"""

CHART_PRICE_SERIES = f"""
SELECT symbol, date_trunc('minute', window_start) AS minute_start, {mean("avg_price")} AS avg_price
FROM {_recent_candles(1, hours=1)} GROUP BY 1, 2"""

CHART_VOLUME = f"""
SELECT symbol, date_trunc('minute', window_start) AS minute_start,
       sum(total_volume)::DECIMAL(30, 8) AS total_volume
FROM {_recent_candles(1, hours=1)} GROUP BY 1, 2"""

CHART_CANDLESTICK = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, window_start) AS bucket_start,
       max(high_price) AS high_price, min(low_price) AS low_price,
       {mean("open_price")} AS open_price, {mean("close_price")} AS close_price
FROM {_recent_candles(5, hours=6)} WHERE symbol = '{FEATURED_SYMBOL}' GROUP BY 1"""

RECENT_SYMBOL_CANDLES = f"""
SELECT (row_number() OVER (ORDER BY window_start DESC))::INT AS recency, *
FROM {_recent_candles(1, hours=1)} WHERE symbol = '{SECOND_SYMBOL}'"""

CHART_PRICE_SUMMARY = f"""
SELECT symbol, price, volume, event_time,
       (row_number() OVER (ORDER BY price DESC, symbol))::INT AS place,
       (place + 9) // 10 AS page_number
FROM {latest()}"""

CHART_PRICE_HISTOGRAM = f"""
WITH recent AS (
    SELECT symbol, {to_unscaled("price")} AS price FROM ticks
    WHERE event_time >= {NOW} - INTERVAL 1 HOUR),
ranges AS (SELECT symbol, min(price) AS lo, max(price) AS hi FROM recent GROUP BY 1),
bins AS (SELECT *, unnest(generate_series(1, if(lo = hi, 1, 20)))::INT AS bin_number FROM ranges)
SELECT symbol, bin_number,
       (20 * lo + (bin_number - 1) * (hi - lo)) / 2e9 AS bin_low,
       (20 * lo + bin_number * (hi - lo)) / 2e9 AS bin_high,
       count(*) FILTER (bin_number = least(20, 1 + 20 * (price - lo) // greatest(hi - lo, 1)))
           AS tick_count
FROM bins JOIN recent USING (symbol) GROUP BY symbol, bin_number, lo, hi"""

CHART_ACTIVITY_HEATMAP = f"""
SELECT symbol, date_trunc('hour', window_start) AS hour_start,
       sum(trade_count)::BIGINT AS trade_count
FROM {_recent_candles(1, hours=24)} GROUP BY 1, 2"""

_HOUR_COLUMNS = ", ".join(
    f"coalesce(sum(trade_count) FILTER (hour(window_start) = {hour}), 0)::BIGINT AS h{hour:02d}"
    for hour in range(24)
)

CHART_ACTIVITY_MATRIX = (
    f"SELECT symbol, {_HOUR_COLUMNS} FROM stored_candles_1min GROUP BY 1"
)

DASHBOARD_FILTERED_PANELS = f"""
WITH chosen AS (
    SELECT filter_id, ticks.*, min(price) OVER own AS low, max(price) OVER own AS high,
           max(event_time) OVER own AS newest
    FROM dashboard_filters, ticks
    WHERE coalesce(event_time >= range_start, true) AND coalesce(event_time < range_end, true)
      AND (coalesce(len(symbols), 0) = 0 OR list_contains(symbols, symbol))
    WINDOW own AS (PARTITION BY filter_id, symbol)),
placed AS (
    SELECT *, unnest(['current_price', 'current_volume']) AS panel, newest AS bucket FROM chosen
    UNION ALL
    SELECT *, 'bin_' || coalesce(1 + {to_unscaled("price - low")} * 20 // nullif({to_unscaled("high - low")}, 0)
                                   - (price = high)::INT, 1), newest FROM chosen
    UNION ALL
    SELECT *, unnest(['price_series', 'volume_series']),
           date_trunc('minute', event_time) FROM chosen
    UNION ALL
    SELECT *, unnest(['candle_open', 'candle_close', 'candle_high', 'candle_low']),
           time_bucket(INTERVAL 5 MINUTE, event_time) FROM chosen
    UNION ALL
    SELECT *, 'activity', date_trunc('hour', event_time) FROM chosen)
SELECT filter_id, panel, symbol, bucket,
       (CASE WHEN panel IN ('current_price', 'candle_close')
             THEN last(price ORDER BY event_time, id)
             WHEN panel = 'current_volume' THEN last(volume ORDER BY event_time, id)
             WHEN panel = 'candle_open' THEN first(price ORDER BY event_time, id)
             WHEN panel = 'candle_high' THEN max(price) WHEN panel = 'candle_low' THEN min(price)
             WHEN panel = 'price_series' THEN {mean("price")}
             WHEN panel = 'volume_series' THEN sum(volume)
             ELSE count(*) END)::DECIMAL(30, 8) AS amount
FROM placed GROUP BY filter_id, panel, symbol, bucket"""
