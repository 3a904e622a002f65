"""DuckDB SQL equivalents of the frame and message reports."""

from tickwright.queries.shared_sql import (
    DECODED_RECORDS,
    PARSED_FRAMES,
    TICK_VALUE_COLUMNS,
    VALID_RECORDS,
)

PUBLISH_TICKER_STREAM = f"""
SELECT frame_id, {TICK_VALUE_COLUMNS}, high_price, low_price, open_price, trades
FROM {PARSED_FRAMES} WHERE reason IS NULL"""

FRAME_REJECTS = (
    f"SELECT frame_id, reason, payload FROM {PARSED_FRAMES} WHERE reason IS NOT NULL"
)

INGEST_RATE = """
SELECT date_trunc('minute', received_at) AS minute_start, count(*) AS frame_count,
       count(*) / 60 AS mean_per_second, max(in_second) AS peak_per_second,
       sum(strlen(payload))::BIGINT AS payload_bytes
FROM (SELECT *, count(*) OVER (PARTITION BY date_trunc('second', received_at)) AS in_second
      FROM ticker_frames)
GROUP BY 1"""

STORE_TICK_STREAM = (
    f"SELECT partition_id, log_offset, {TICK_VALUE_COLUMNS} FROM {VALID_RECORDS}"
)

DATABASE_TICK_INSERT = f"SELECT {TICK_VALUE_COLUMNS} FROM {VALID_RECORDS}"

CONSUMER_GROUP_TAKEOVER = f"""
SELECT group_name, partition_id, log_offset, {TICK_VALUE_COLUMNS}
FROM (SELECT group_name, max(committed_at) AS stopped_at FROM offset_commits GROUP BY 1) g,
     {VALID_RECORDS} r
WHERE log_offset >= coalesce(
    (SELECT last(committed_offset ORDER BY committed_at, commit_id) FROM offset_commits c
     WHERE c.group_name = g.group_name AND c.partition_id = r.partition_id),
    (SELECT max(t.log_offset) + 1 FROM topic_records t
     WHERE t.partition_id = r.partition_id AND t.sent_at <= g.stopped_at),
    log_offset)"""

REPLAY_TOPIC_INTO_TICKS = f"""
SELECT {TICK_VALUE_COLUMNS} FROM {VALID_RECORDS} ANTI JOIN ticks USING (symbol, timestamp_ms)
QUALIFY row_number() OVER (
    PARTITION BY symbol, timestamp_ms ORDER BY sent_at, partition_id, log_offset) = 1"""

STREAM_DELIVERY_CHECK = f"""
SELECT r.partition_id, r.log_offset, r.symbol, count(t.id) AS stored_count,
       min(t.created_at) AS first_stored_at
FROM {VALID_RECORDS} r LEFT JOIN ticks t
  ON t.symbol = r.symbol AND t.timestamp_ms = r.timestamp_ms
 AND t.created_at BETWEEN r.sent_at - INTERVAL 10 MINUTE AND r.sent_at + INTERVAL 10 MINUTE
GROUP BY 1, 2, 3"""

TOPIC_MESSAGE_COUNTS = f"""
SELECT partition_id, outcome, count(DISTINCT log_offset) AS record_count, count(*) AS delivery_count
FROM {DECODED_RECORDS} GROUP BY 1, 2"""

TOPIC_PEEK = """
SELECT * FROM (SELECT DISTINCT * FROM topic_records)
QUALIFY row_number() OVER (PARTITION BY partition_id ORDER BY log_offset) <= 5"""

TICKER_DAY_SNAPSHOT = f"""
SELECT symbol, event_time, price, open_price, high_price, low_price, trades FROM {VALID_RECORDS}
QUALIFY row_number() OVER (
    PARTITION BY symbol ORDER BY event_time DESC, partition_id DESC, log_offset DESC) = 1"""

TOPIC_PARTITION_HEALTH = """
WITH records AS (SELECT *, count(*) AS deliveries FROM topic_records GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
                  PARTITION BY payload ORDER BY sent_at, partition_id, log_offset) AS sending
    FROM records)
SELECT partition_id, count(*) AS record_count, sum(deliveries - 1)::BIGINT AS redelivery_count,
       min(log_offset) AS first_offset, max(log_offset) + 1 AS end_offset,
       end_offset - first_offset - record_count AS missing_offsets,
       count(payload) FILTER (sending > 1) AS resent_count,
       count(*) / (SELECT count(*) FROM records) AS load_share
FROM ranked GROUP BY 1"""

CONSUMER_LAG = """
SELECT commit_id, group_name, partition_id, committed_at, end_offset,
       end_offset - committed_offset AS offset_lag,
       coalesce(committed_offset < lag(committed_offset) OVER reader, false) AS rewound,
       lead(commit_id) OVER reader IS NULL AS is_current
FROM (SELECT *, (SELECT max(log_offset) + 1 FROM topic_records r
                 WHERE r.partition_id = c.partition_id AND sent_at <= committed_at) AS end_offset
      FROM offset_commits c)
WINDOW reader AS (PARTITION BY group_name, partition_id ORDER BY committed_at, commit_id)"""
