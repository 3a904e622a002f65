"""DuckDB SQL equivalents of the operational reports."""

from tickwright.queries.shared_sql import (
    DECODED_RECORDS,
    NOW,
    PARSED_FRAMES,
    TICK_VALUE_COLUMNS,
    ON_TIME_TICKS,
    latest,
)

CREATE_PRICE_STORE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, column_name,
               column_name NOT IN ('volume', 'total_volume', 'trade_count', 'created_at')
                   AS is_required,
               row_count, filled_count
        FROM (UNPIVOT (SELECT count(*) AS row_count, count(COLUMNS(*))
                       FROM {source} WHERE length(symbol) <= 20)
              ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled_count)"""
    for table, source in {
        "ticks": "ticks",
        "stored_candles_1min": "stored_candles_1min",
        "stored_candles_5min": "stored_candles_5min",
        "latest_prices": f"(SELECT {TICK_VALUE_COLUMNS} FROM {latest()})",
    }.items()
)

DATA_FLOW_MONITOR = """
SELECT 'ticker_frames' AS item, count(*) AS total, max(received_at) AS newest_at FROM ticker_frames
UNION ALL SELECT 'topic_records', count(*), max(sent_at) FROM topic_records
UNION ALL SELECT 'ticks', count(*), max(event_time) FROM ticks
UNION ALL SELECT 'stored_candles_1min', count(*), max(window_start) FROM stored_candles_1min
UNION ALL SELECT 'stored_candles_5min', count(*), max(window_start) FROM stored_candles_5min
UNION ALL SELECT 'topic_end_offsets', coalesce(sum(end_offset), 0)::BIGINT, NULL
          FROM (SELECT max(log_offset) + 1 AS end_offset
                FROM topic_records GROUP BY partition_id)"""

NEWEST_ROWS_CHECK = """
SELECT 'tick' AS stage, (row_number() OVER (ORDER BY event_time DESC, id DESC))::INT AS recency,
       symbol, event_time AS row_time, NULL AS open_price, price AS close_price
FROM ticks QUALIFY recency <= 5
UNION ALL
SELECT 'candle', (row_number() OVER (ORDER BY window_start DESC, id DESC))::INT AS recency,
       symbol, window_start, open_price, close_price
FROM stored_candles_1min QUALIFY recency <= 5"""

STREAM_FEED_SESSIONS = f"""
WITH marked AS (
    SELECT *, event_time - INTERVAL 5 MINUTE
                  > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) AS resumes
    FROM {ON_TIME_TICKS}),
numbered AS (
    SELECT *, count(*) FILTER (resumes) OVER (PARTITION BY symbol ORDER BY event_time) AS stretch
    FROM marked)
SELECT symbol, min(event_time) AS first_event_time, max(event_time) AS last_event_time,
       count(*) AS tick_count
FROM numbered GROUP BY symbol, stretch"""

SYMBOL_FRESHNESS = f"""
WITH gaps AS (
    SELECT *, epoch_us(event_time)
                  - lag(epoch_us(event_time)) OVER (PARTITION BY symbol ORDER BY event_time) AS gap
    FROM (SELECT DISTINCT symbol, event_time FROM ticks))
SELECT symbol, max(event_time) AS last_event_time,
       (epoch_us({NOW}) - epoch_us(max(event_time))) // 1000000 AS age_seconds,
       max(event_time) < {NOW} - INTERVAL 10 MINUTE AS is_stale,
       max(gap) // 1000000 AS longest_gap_seconds
FROM gaps GROUP BY 1"""

_PERCENTILES = """
    latencies[ceil(50 * n / 100)::BIGINT] AS p50_micros,
    latencies[ceil(95 * n / 100)::BIGINT] AS p95_micros,
    latencies[ceil(99 * n / 100)::BIGINT] AS p99_micros, latencies[n] AS max_micros"""

STORAGE_LATENCY = f"""
WITH hours AS (
    SELECT date_trunc('hour', created_at) AS hour_start, count(*) AS n,
           list_sort(list(epoch_us(created_at) - epoch_us(event_time))) AS latencies,
           count(*) FILTER (created_at >= event_time + INTERVAL 1 SECOND) AS slow_count
    FROM ticks WHERE created_at IS NOT NULL GROUP BY 1)
SELECT hour_start, n AS tick_count, {_PERCENTILES}, slow_count FROM hours"""

LATENCY_BREAKDOWN = f"""
WITH arrivals(stage, happened, arrived, goal) AS (
    SELECT 'feed', event_time, received_at, 100000 FROM {PARSED_FRAMES} WHERE reason IS NULL
    UNION ALL
    SELECT 'topic', event_time, sent_at, 200000 FROM {DECODED_RECORDS} WHERE outcome = 'accepted'
    UNION ALL SELECT 'storage', event_time, created_at, 1000000 FROM ticks
    UNION ALL SELECT 'candle', window_end, created_at, 70000000 FROM stored_candles_1min),
days AS (
    SELECT stage, arrived::DATE AS arrival_date, count(*) AS n,
           list_sort(list(latency)) AS latencies, count(*) FILTER (latency >= goal) AS slow_count
    FROM (SELECT *, epoch_us(arrived) - epoch_us(happened) AS latency FROM arrivals)
    WHERE arrived IS NOT NULL GROUP BY 1, 2)
SELECT stage, arrival_date, n AS row_count, {_PERCENTILES}, slow_count FROM days"""

HOP_LATENCY = f"""
WITH hops AS (
    SELECT partition_id, unnest(['feed', 'publish', 'fetch', 'insert']) AS hop,
           unnest([100000, 10000, 50000, 20000]) AS goal,
           epoch_us(unnest([received_at, sent_at, fetched_at, finished_at]))
               - epoch_us(unnest([event_time, received_at, sent_at, fetched_at])) AS latency
    FROM message_traces
    LEFT JOIN (SELECT DISTINCT partition_id, log_offset, sent_at FROM topic_records)
        USING (partition_id, log_offset)),
groups AS (
    SELECT hop, partition_id, count(*) AS n, list_sort(list(latency)) AS latencies,
           count(*) FILTER (latency >= goal) AS slow_count
    FROM hops WHERE latency IS NOT NULL GROUP BY 1, 2)
SELECT hop, partition_id, n AS row_count, {_PERCENTILES}, slow_count FROM groups"""

AGGREGATION_LATENCY = " UNION ALL ".join(
    f"""SELECT {minutes} AS interval_minutes, date_trunc('hour', window_start) AS hour_start,
               count(*) AS candle_count, count(*) - count(delay) AS unknown_count,
               count(*) FILTER (delay < 0) AS early_count,
               count(*) FILTER (delay > 70) AS slow_count,
               avg(delay) AS mean_delay_seconds, max(delay) AS max_delay_seconds
        FROM (SELECT *, (epoch_us(created_at) - epoch_us(window_end)) / 1e6 AS delay
              FROM stored_candles_{minutes}min)
        GROUP BY 2"""
    for minutes in (1, 5)
)

CYCLE_WORKLOAD = """
WITH cycles AS (
    SELECT *, date_trunc('minute', event_time) + to_minutes(unnest(range(12))) AS cycle_time
    FROM ticks)
SELECT cycle_time, count(*) AS tick_count,
       count(DISTINCT (symbol, time_bucket(INTERVAL 1 MINUTE, event_time))) AS candles_1min,
       count(DISTINCT (symbol, time_bucket(INTERVAL 5 MINUTE, event_time))) AS candles_5min
FROM cycles
WHERE event_time >= cycle_time - INTERVAL 10 MINUTE AND event_time < cycle_time
  AND coalesce(created_at <= cycle_time, true)
GROUP BY 1"""

OUT_OF_ORDER_TICKS = """
WITH setbacks AS (
    SELECT symbol, max(epoch_us(event_time)) OVER (PARTITION BY symbol ORDER BY created_at, id)
                       - epoch_us(event_time) AS setback
    FROM ticks WHERE created_at IS NOT NULL)
SELECT symbol, count(*) AS tick_count, count(*) FILTER (setback > 0) AS behind_count,
       count(*) FILTER (setback > 600000000) AS beyond_lookback_count,
       max(setback) AS max_setback_micros
FROM setbacks GROUP BY 1"""
