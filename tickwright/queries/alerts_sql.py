"""DuckDB reference queries for the alert reports."""

from tickwright.queries.shared_sql import ON_TIME_TICKS, latest

_VALID_RULES = """(
    SELECT * FROM alert_rules
    WHERE symbol IS NOT NULL AND threshold IS NOT NULL AND comparator IN ('>', '<'))"""
_BREACH_CONDITION = "if(comparator = '>', price > threshold, price < threshold)"
_EXTREME_PRICE = (
    "if(comparator = '>', max(price) FILTER (hit), min(price) FILTER (hit))"
)
_RULE_WINDOW_SPEC = "PARTITION BY rule_id ORDER BY event_time, id"

PRICE_ALERT_CHECK = f"""
SELECT rule_id, symbol,
       CASE WHEN id IS NULL THEN 'no_data' WHEN {_BREACH_CONDITION} THEN 'firing' ELSE 'quiet' END AS status,
       price, event_time
FROM {_VALID_RULES} LEFT JOIN {latest()} USING (symbol)
UNION ALL
SELECT rule_id, symbol, 'invalid', NULL, NULL
FROM alert_rules ANTI JOIN {_VALID_RULES} USING (rule_id)"""

ALERT_THRESHOLD_HITS = f"""
SELECT rule_id, symbol, count(*) FILTER (hit) AS hit_count,
       min(event_time) FILTER (hit) AS first_hit_at, max(event_time) FILTER (hit) AS last_hit_at,
       {_EXTREME_PRICE} AS extreme_price
FROM (SELECT *, {_BREACH_CONDITION} AS hit FROM {_VALID_RULES} LEFT JOIN ticks USING (symbol))
GROUP BY rule_id, symbol, comparator"""

ALERT_EPISODES = f"""
WITH judged AS (SELECT *, {_BREACH_CONDITION} AS hit FROM {_VALID_RULES} JOIN ticks USING (symbol)),
runs AS (
    SELECT *, lead(event_time) OVER ({_RULE_WINDOW_SPEC}) AS next_time,
           row_number() OVER ({_RULE_WINDOW_SPEC})
               - row_number() OVER (PARTITION BY rule_id, hit ORDER BY event_time, id) AS run
    FROM judged)
SELECT rule_id, first(id ORDER BY event_time, id) AS first_tick_id, min(event_time) AS started_at,
       last(next_time ORDER BY event_time, id) AS cleared_at, count(*) AS tick_count,
       {_EXTREME_PRICE} AS extreme_price
FROM runs WHERE hit GROUP BY rule_id, comparator, run"""


def _crossings(ticks: str) -> str:
    return f"""
        SELECT rule_id, id AS tick_id, symbol, event_time, price,
               lag(price) OVER ({_RULE_WINDOW_SPEC}) AS previous_price
        FROM {_VALID_RULES} JOIN {ticks} USING (symbol)
        QUALIFY {_BREACH_CONDITION} AND NOT lag({_BREACH_CONDITION}, 1, false) OVER ({_RULE_WINDOW_SPEC})"""


ALERT_CROSSING_HISTORY = _crossings("ticks")

STREAM_ALERT_CROSSINGS = _crossings(ON_TIME_TICKS)
