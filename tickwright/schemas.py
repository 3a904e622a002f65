"""Schema definitions for every table that the library reads or writes.

All timestamps are ``timestamp_ntz`` in UTC. Symbol comparisons are case- and whitespace-sensitive.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tickwright.functions.decimals import AMOUNT, AMOUNT_SUM

MAX_SYMBOL_LENGTH = 20
TICK_VALUES = ("symbol", "price", "timestamp_ms", "event_time", "volume")
TICK_ORDER = ("event_time", "id")
TICK_SERIES_ORDER = ("symbol", *TICK_ORDER)
CANDLE_KEY = ("symbol", "window_start")
CANDLE_ORDER = ("window_start", "id")
CANDLE_SERIES_ORDER = ("symbol", *CANDLE_ORDER)
CANDLE_PRICE_COLUMNS = (
    "open_price",
    "close_price",
    "high_price",
    "low_price",
    "avg_price",
)
CANDLE_VALUE_COLUMNS = (
    *CANDLE_KEY,
    "window_end",
    *CANDLE_PRICE_COLUMNS,
    "total_volume",
    "trade_count",
)
RECORD_KEY = ("partition_id", "log_offset")

_LONG = LongType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, merge key and time partitioning column.

    In a ``serial`` table, rows written without an ``id`` are assigned an unused one.
    ``period_hours`` sets the partition interval, overriding the session setting. Within a
    partition, rows are clustered by the ``clustered_by`` columns to enable data skipping when
    filtering on them.
    """

    name: str
    fields: tuple[StructField, ...]
    key: tuple[str, ...] = ()
    time_column: str | None = None
    serial: bool = False
    period_hours: int | None = None
    clustered_by: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType(list(self.fields))

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.nullable]

    def lacks_value(self) -> Column:
        """Return a predicate that is true when any required column is null."""
        return reduce(or_, map(F.isnull, self.required_columns))

    def named(self, name: str, *extra_fields: StructField) -> TableSpec:
        """Copy this spec with the given table name and optional extra columns."""
        return replace(self, name=name, fields=(*self.fields, *extra_fields))


def _required_fields(**columns: DataType) -> tuple[StructField, ...]:
    return tuple(
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    )


def _nullable_fields(**columns: DataType) -> tuple[StructField, ...]:
    return tuple(
        StructField(name, data_type, nullable=True)
        for name, data_type in columns.items()
    )


_TICK_FIELDS = (
    *_required_fields(
        symbol=_STRING, price=AMOUNT, timestamp_ms=_LONG, event_time=_TIMESTAMP
    ),
    *_nullable_fields(volume=AMOUNT),
)
_CANDLE_FIELDS = (
    *_required_fields(
        id=_LONG, symbol=_STRING, window_start=_TIMESTAMP, window_end=_TIMESTAMP
    ),
    *_required_fields(**dict.fromkeys(CANDLE_PRICE_COLUMNS, AMOUNT)),
)
_ORDERED_PRICE_TYPE = StructType(
    list(_nullable_fields(event_time=_TIMESTAMP, id=_LONG, price=AMOUNT))
)

# Inputs

TICKER_FRAMES = TableSpec(
    "ticker_frames",
    _required_fields(frame_id=_LONG, received_at=_TIMESTAMP, payload=_STRING),
    key=("frame_id",),
    time_column="received_at",
)
TOPIC_RECORDS = TableSpec(
    "topic_records",
    _required_fields(partition_id=_LONG, log_offset=_LONG, sent_at=_TIMESTAMP)
    + _nullable_fields(payload=_STRING),
    key=RECORD_KEY,
    time_column="sent_at",
)
OFFSET_COMMITS = TableSpec(
    "offset_commits",
    _required_fields(commit_id=_LONG, group_name=_STRING, partition_id=_LONG)
    + _required_fields(committed_offset=_LONG, committed_at=_TIMESTAMP),
)
MESSAGE_TRACES = TableSpec(
    "message_traces",
    _required_fields(
        trace_id=_LONG, partition_id=_LONG, log_offset=_LONG, event_time=_TIMESTAMP
    )
    + _nullable_fields(
        received_at=_TIMESTAMP, fetched_at=_TIMESTAMP, finished_at=_TIMESTAMP
    ),
)
TICKS = TableSpec(
    "ticks",
    _required_fields(id=_LONG) + _TICK_FIELDS + _nullable_fields(created_at=_TIMESTAMP),
    key=("id",),
    time_column="event_time",
    serial=True,
)
STORED_CANDLES = {
    minutes: TableSpec(
        f"stored_candles_{minutes}min",
        _CANDLE_FIELDS
        + _nullable_fields(
            total_volume=AMOUNT, trade_count=IntegerType(), created_at=_TIMESTAMP
        ),
        key=CANDLE_KEY,
        time_column="window_start",
    )
    for minutes in (1, 5)
}
SUBSCRIPTIONS = TableSpec(
    "subscriptions",
    _required_fields(subscription_id=_LONG) + _nullable_fields(symbol_list=_STRING),
)
ALERT_RULES = TableSpec(
    "alert_rules",
    _required_fields(rule_id=_LONG)
    + _nullable_fields(symbol=_STRING, comparator=_STRING, threshold=AMOUNT),
)
DASHBOARD_FILTERS = TableSpec(
    "dashboard_filters",
    _required_fields(filter_id=_LONG)
    + _nullable_fields(
        symbols=ArrayType(_STRING), range_start=_TIMESTAMP, range_end=_TIMESTAMP
    ),
)

# Ticks and records rejected during ingestion

# Publisher output: each topic record with the ID of its source frame.
PUBLISHED_RECORDS = TOPIC_RECORDS.named(
    "topic_records", *_nullable_fields(frame_id=_LONG)
)
# The consumer's view of the tick table: each tick with the metadata of its source record.
_DELIVERY_FIELDS = _nullable_fields(
    partition_id=_LONG, log_offset=_LONG, sent_at=_TIMESTAMP
)
DELIVERED_TICKS = replace(
    TICKS.named("ticks", *_DELIVERY_FIELDS, *_nullable_fields(frame_id=_LONG)),
    key=RECORD_KEY,
)
# The database tick table has no columns for record metadata, so ticks are staged here first.
TICK_INBOX = TableSpec(
    "tick_inbox",
    _required_fields(partition_id=_LONG, log_offset=_LONG, sent_at=_TIMESTAMP)
    + _TICK_FIELDS
    + _required_fields(pending=IntegerType()),
    key=RECORD_KEY,
    time_column="sent_at",
)
GROUP_TICKS = replace(
    TICKS.named(
        "group_ticks", *_required_fields(group_name=_STRING), *_DELIVERY_FIELDS
    ),
    key=("group_name", *RECORD_KEY),
    clustered_by=("group_name",),
)
GROUP_REJECTS = replace(
    TOPIC_RECORDS.named(
        "group_rejects", *_required_fields(group_name=_STRING, reason=_STRING)
    ),
    key=GROUP_TICKS.key,
)
GROUP_COMMITS = replace(
    OFFSET_COMMITS, name="group_commits", key=("group_name", "partition_id")
)
REJECTED_LINES = TableSpec(
    "rejected_lines", _required_fields(file=_STRING, payload=_STRING, reason=_STRING)
)
REJECTED_FRAMES = TICKER_FRAMES.named(
    "rejected_frames", *_required_fields(reason=_STRING)
)
REJECTED_MESSAGES = TOPIC_RECORDS.named(
    "rejected_messages", *_required_fields(reason=_STRING)
)
REJECTED_ROWS = TableSpec(
    "refused_rows", _required_fields(reason=_STRING, row_json=_STRING)
)
CLEAN_TICKS = TableSpec("clean_ticks", TICKS.fields)
TICK_ARCHIVE = replace(TICKS, name="tick_archive", period_hours=24)
TIMELY_TICKS = TICKS.named("timely_ticks")
LATE_TICKS = TICKS.named(
    "late_ticks", *_required_fields(delay_seconds=_LONG, window_start=_TIMESTAMP)
)
DISTINCT_TICKS = TableSpec(
    "distinct_ticks", _TICK_FIELDS, key=TICK_VALUES, time_column="event_time"
)
QUARANTINED_TICKS = TableSpec(
    "quarantined_ticks",
    (*TICKS.schema.toNullable(), *_required_fields(broken_rules=ArrayType(_STRING))),
)
DEDUPLICATED_TICKS = TableSpec(
    "deduplicated_ticks",
    _required_fields(id=_LONG)
    + _TICK_FIELDS
    + _required_fields(copies=_LONG, conflicting=BooleanType()),
    time_column="event_time",
)

# Candles and latest prices


def build_candle_layout(minutes: int) -> TableSpec:
    """Build a candle table spec with wider volume and count types to avoid overflow."""
    return TableSpec(
        f"stored_candles_{minutes}min",
        _CANDLE_FIELDS
        + _nullable_fields(
            total_volume=AMOUNT_SUM, trade_count=_LONG, created_at=_TIMESTAMP
        ),
        key=CANDLE_KEY,
        time_column="window_start",
        serial=True,
    )


CANDLE_SUMMARIES = TableSpec(
    "candle_summaries",
    _required_fields(
        symbol=_STRING,
        window_start=_TIMESTAMP,
        first=_ORDERED_PRICE_TYPE,
        last=_ORDERED_PRICE_TYPE,
    )
    + _required_fields(high_price=AMOUNT, low_price=AMOUNT, price_sum=AMOUNT_SUM)
    + _nullable_fields(total_volume=AMOUNT_SUM)
    + _required_fields(trade_count=_LONG),
    key=CANDLE_KEY,
    time_column="window_start",
)
LATEST_PRICES = TableSpec("latest_prices", _TICK_FIELDS, key=("symbol",))
# Jobs track each latest tick's id internally so that merges can break ties on event time.
LATEST_TICKS = LATEST_PRICES.named("latest_ticks", *_required_fields(id=_LONG))
LIVE_PRICES = LATEST_TICKS.named("live_prices", *_required_fields(tick_count=_LONG))

# Dashboards, alerts and monitoring

DASHBOARD_PANELS = TableSpec(
    "dashboard_panels",
    _required_fields(panel=_STRING, symbol=_STRING, bucket=_TIMESTAMP)
    + _nullable_fields(amount=AMOUNT_SUM),
)
PRICE_PANES = TableSpec(
    "price_panes",
    _required_fields(symbol=_STRING, pane_start=_TIMESTAMP, trade_count=_LONG)
    + _required_fields(min_price=AMOUNT, max_price=AMOUNT, price_sum=AMOUNT_SUM),
    key=("symbol", "pane_start"),
    time_column="pane_start",
)
TRAILING_STATISTICS = TableSpec(
    "trailing_statistics",
    _required_fields(
        symbol=_STRING,
        window_start=_TIMESTAMP,
        window_end=_TIMESTAMP,
        trade_count=_LONG,
    )
    + _required_fields(min_price=AMOUNT, max_price=AMOUNT, avg_price=AMOUNT),
    key=CANDLE_KEY,
    time_column="window_start",
)
NOTIFICATIONS = TableSpec(
    "notifications",
    _required_fields(
        rule_id=_LONG,
        tick_id=_LONG,
        symbol=_STRING,
        event_time=_TIMESTAMP,
        price=AMOUNT,
    )
    + _nullable_fields(created_at=_TIMESTAMP),
    key=("rule_id", "tick_id"),
    time_column="event_time",
)
CROSSINGS = NOTIFICATIONS.named("crossings", *_nullable_fields(previous_price=AMOUNT))
MONITORED_TICKS = TableSpec(
    "watched_ticks",
    _required_fields(id=_LONG, symbol=_STRING, event_time=_TIMESTAMP, price=AMOUNT),
    time_column="event_time",
)
EVALUATED_TICKS = TableSpec(
    "judged_ticks", MONITORED_TICKS.fields + _required_fields(judged_until=_TIMESTAMP)
)
FEED_SESSIONS = TableSpec(
    "feed_sessions",
    _required_fields(
        symbol=_STRING,
        first_event_time=_TIMESTAMP,
        last_event_time=_TIMESTAMP,
        tick_count=_LONG,
    ),
    time_column="last_event_time",
)
STORAGE_EVENTS = TableSpec(
    "storage_events",
    _required_fields(
        id=_LONG, symbol=_STRING, timestamp_ms=_LONG, created_at=_TIMESTAMP
    ),
    time_column="created_at",
)
DELIVERY_STATUSES = TableSpec(
    "delivery_verdicts",
    _required_fields(
        partition_id=_LONG, log_offset=_LONG, sent_at=_TIMESTAMP, symbol=_STRING
    )
    + _required_fields(timestamp_ms=_LONG, stored_count=_LONG)
    + _nullable_fields(first_stored_at=_TIMESTAMP),
    key=RECORD_KEY,
    time_column="sent_at",
)
JOB_METRICS = TableSpec(
    "job_metrics",
    _required_fields(job=_STRING, run_id=_STRING, batch_id=_LONG, started_at=_TIMESTAMP)
    + _required_fields(rows_processed=_LONG, rows_dropped=_LONG, duration_ms=_LONG)
    + _required_fields(rows_per_second=DoubleType())
    + _required_fields(
        dropped=MapType(_STRING, _LONG), written=MapType(_STRING, _LONG)
    ),
    time_column="started_at",
)
