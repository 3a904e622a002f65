"""DuckDB SQL equivalents of the tick reports."""

from tickwright.queries import FEATURED_SYMBOL
from tickwright.queries.shared_sql import NOW, TICK_VALUE_COLUMNS, ON_TIME_TICKS

_SUBSCRIBED_SYMBOLS = """(
    SELECT DISTINCT subscription_id, upper(trim(entry, ' ')) AS symbol
    FROM (SELECT subscription_id, unnest(string_split(symbol_list, ',')) AS entry
          FROM subscriptions)
    WHERE symbol <> '')"""

SUBSCRIBED_TICKS = f"SELECT id, {TICK_VALUE_COLUMNS} FROM ticks SEMI JOIN {_SUBSCRIBED_SYMBOLS} USING (symbol)"

SUBSCRIPTION_COVERAGE = f"""
SELECT subscription_id, symbol, lower(symbol) || '@ticker' AS stream_name,
       count(id) AS tick_count, max(event_time) AS last_event_time
FROM {_SUBSCRIBED_SYMBOLS} LEFT JOIN ticks USING (symbol) GROUP BY 1, 2"""

LAST_TICKS_PER_SYMBOL = """
SELECT symbol,
       (row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, id DESC))::INT AS recency,
       * EXCLUDE (symbol)
FROM ticks QUALIFY recency <= 100"""

RECENT_SYMBOL_TICKS = f"""
SELECT (row_number() OVER (ORDER BY event_time DESC, id DESC))::INT AS recency, *
FROM ticks WHERE symbol = '{FEATURED_SYMBOL}' QUALIFY recency <= 100"""

TICKS_RANGE_EXPORT = (
    f"SELECT {TICK_VALUE_COLUMNS} FROM ticks WHERE event_time::DATE = {NOW}::DATE - 1"
)

TICK_DEDUP = f"""
SELECT id, {TICK_VALUE_COLUMNS}, count(*) OVER twins AS copies,
       count(DISTINCT price) OVER twins > 1 AS conflicting
FROM ticks WINDOW twins AS (PARTITION BY symbol, timestamp_ms) QUALIFY id = min(id) OVER twins"""

TICK_VALIDATION = " UNION ALL ".join(
    f"SELECT id, '{rule}' AS rule_name, symbol FROM ticks WHERE {failure_condition}"
    for rule, failure_condition in {
        "bad_symbol": "NOT regexp_full_match(symbol, '[^ a-z]{1,20}')",
        "bad_price": "price <= 0",
        "bad_volume": "volume < 0",
        "bad_epoch": "timestamp_ms < 1000000000000",
        "time_mismatch": """epoch_us(event_time) - timestamp_ms::HUGEINT * 1000
            NOT BETWEEN 0 AND 999""",
    }.items()
)

TICK_ARCHIVE_BY_DAY = """
SELECT event_time::DATE AS event_date, count(*) AS tick_count,
       count(DISTINCT symbol) AS symbol_count,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM ticks GROUP BY 1"""

STREAM_TICK_DEDUP = f"SELECT DISTINCT {TICK_VALUE_COLUMNS} FROM {ON_TIME_TICKS}"

STREAM_LATE_TICKS = """
SELECT id, symbol, event_time, created_at,
       (epoch_us(created_at) - epoch_us(event_time)) // 1000000 AS delay_seconds,
       date_trunc('minute', event_time) AS window_start
FROM ticks WHERE created_at > event_time + INTERVAL 10 MINUTE"""

TICK_RETENTION = f"""
WITH marked AS (
    SELECT symbol, event_time::DATE AS event_date,
           event_time < date_trunc('day', {NOW}) - INTERVAL 1 DAY AS is_old,
           row_number() OVER (PARTITION BY symbol ORDER BY event_time DESC, id DESC) = 1
               AS is_latest,
           time_bucket(INTERVAL 1 MINUTE, event_time) AS start_1,
           time_bucket(INTERVAL 5 MINUTE, event_time) AS start_5
    FROM ticks),
lacking AS (
    SELECT *, is_old AND NOT EXISTS (FROM stored_candles_1min c
                  WHERE c.symbol = m.symbol AND c.window_start = start_1) AS lacks_1,
              is_old AND NOT EXISTS (FROM stored_candles_5min c
                  WHERE c.symbol = m.symbol AND c.window_start = start_5) AS lacks_5
    FROM marked m)
SELECT symbol, event_date, count(*) FILTER (is_latest OR NOT is_old) AS kept_count,
       count(*) FILTER (is_old AND NOT is_latest) AS deleted_count,
       count(DISTINCT start_1) FILTER (lacks_1) AS added_1min,
       count(DISTINCT start_5) FILTER (lacks_5) AS added_5min,
       count(*) FILTER (lacks_1) AS covered_1min, count(*) FILTER (lacks_5) AS covered_5min
FROM lacking GROUP BY ALL"""
