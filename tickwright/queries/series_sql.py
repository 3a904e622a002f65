"""DuckDB SQL equivalents of the price series reports."""

from tickwright.queries.shared_sql import NOW, candles

CANDLES_GAP_FILL = f"""
WITH carried AS (
    SELECT *, unnest(generate_series(0, 60))::INT AS idle_minutes FROM {candles("ticks", 1)}),
filled AS (
    SELECT symbol, window_start + to_minutes(idle_minutes) AS window_start, close_price,
           if(idle_minutes = 0, trade_count, 0) AS trade_count, idle_minutes
    FROM carried)
SELECT * FROM filled WHERE window_start <= {NOW}
QUALIFY idle_minutes = min(idle_minutes) OVER (PARTITION BY symbol, window_start)"""

CANDLE_VOLUME_CHANGE = """
SELECT *, closing_volume - lag(closing_volume) OVER (PARTITION BY symbol ORDER BY window_start)
              AS volume_change
FROM (SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
             last(volume ORDER BY event_time, id) AS closing_volume
      FROM ticks WHERE volume IS NOT NULL GROUP BY 1, 2)"""

_HOURLY_WINDOW_SPEC = (
    "PARTITION BY symbol, date_trunc('hour', event_time) ORDER BY event_time, id"
)

TIME_WEIGHTED_PRICE = f"""
WITH standing AS (
    SELECT *, date_trunc('hour', event_time) AS hour_start,
           epoch_us(coalesce(lead(event_time) OVER ({_HOURLY_WINDOW_SPEC}), hour_start + INTERVAL 1 HOUR))
               - epoch_us(event_time) AS stood
    FROM ticks)
SELECT symbol, hour_start, sum(stood)::BIGINT AS covered_micros,
       sum(price::DOUBLE * stood) / sum(stood) AS weighted_price
FROM standing GROUP BY 1, 2"""

HOURLY_VOLATILITY = f"""
WITH steps AS (
    SELECT *, lag(price) OVER ({_HOURLY_WINDOW_SPEC}) AS earlier, max(price) OVER ({_HOURLY_WINDOW_SPEC}) AS peak
    FROM ticks WHERE price > 0)
SELECT symbol, date_trunc('hour', event_time) AS hour_start, count(*) AS tick_count,
       sqrt(coalesce(sum(ln(price::DOUBLE / earlier::DOUBLE) ** 2), 0)) AS volatility,
       max((peak - price)::DOUBLE / peak::DOUBLE) AS max_drawdown
FROM steps GROUP BY 1, 2"""

MOVING_AVERAGE_BANDS = """
SELECT symbol, window_start, close_price, avg(close_price::DOUBLE) OVER recent AS moving_average,
       moving_average - 2 * stddev_pop(close_price) OVER recent AS lower_band,
       moving_average + 2 * stddev_pop(close_price) OVER recent AS upper_band
FROM stored_candles_1min WHERE close_price > 0
WINDOW recent AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
QUALIFY count(*) OVER recent = 20"""

RETURN_CORRELATION = """
WITH changes AS (
    SELECT c.symbol, c.window_start,
           (c.close_price * 100000000)::DOUBLE / (p.close_price * 100000000)::DOUBLE - 1 AS change
    FROM stored_candles_5min c JOIN stored_candles_5min p
      ON p.symbol = c.symbol AND p.window_start = c.window_start - INTERVAL 5 MINUTE
    WHERE c.close_price > 0 AND p.close_price > 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_count,
       corr(a.change, b.change) AS correlation
FROM changes a JOIN changes b ON a.window_start = b.window_start AND a.symbol < b.symbol
GROUP BY 1, 2
HAVING count(*) >= 10 AND min(a.change) < max(a.change) AND min(b.change) < max(b.change)"""

COMOVING_SYMBOL_GROUPS = f"""
WITH RECURSIVE pairs AS (SELECT * FROM ({RETURN_CORRELATION}) WHERE correlation >= 0.6),
links AS (SELECT symbol_a, symbol_b FROM pairs UNION ALL SELECT symbol_b, symbol_a FROM pairs),
reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM stored_candles_5min
    UNION
    SELECT symbol, symbol_b FROM reach JOIN links ON symbol_a = member)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size FROM reach GROUP BY 1"""
