"""Time arithmetic on ``timestamp_ntz`` columns interpreted as UTC.

Spark's ``date_trunc``, ``date_format``, ``timestampdiff`` and ``unix_*`` functions convert these
values using the session time zone, which shifts timestamps that fall in a daylight-saving gap.
The expressions in this module are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.decimals import integer_divide

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
MICROS_PER_SECOND = 1_000_000

_MAX_RANGES = 16
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d{1,6})?Z?\z"


def to_naive_utc(value: datetime) -> datetime:
    """Convert to a naive UTC datetime. Naive inputs are assumed to be UTC already."""
    return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value


def floor_datetime(value: datetime, step: timedelta) -> datetime:
    """Floor ``value`` to the start of its epoch-aligned interval of length ``step``."""
    return EPOCH + (to_naive_utc(value) - EPOCH) // step * step


def add_clamped(value: datetime, delta: timedelta) -> datetime:
    """Return ``value + delta``, clamped to the ``datetime`` range so outliers cannot overflow."""
    return value + max(datetime.min - value, min(delta, datetime.max - value))


def timestamp_literal(value: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal that allows predicate pushdown to Parquet and JDBC."""
    return F.lit(to_naive_utc(value).isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return ``duration`` as an interval literal."""
    return F.expr(f"INTERVAL {duration // MICROSECOND} MICROSECONDS")


def in_range(time_col: str, start: datetime | None, end: datetime | None) -> Column:
    """Build the predicate ``start <= time_col < end``. ``None`` leaves that side unbounded."""
    condition = F.lit(True)
    if start is not None:
        condition &= F.col(time_col) >= timestamp_literal(start)
    if end is not None:
        condition &= F.col(time_col) < timestamp_literal(end)
    return condition


def time_range(df: DataFrame, time_col: str) -> tuple[datetime, datetime]:
    """Return the smallest half-open range covering ``time_col``; empty if there are no values."""
    min_time, max_time = df.agg(F.min(time_col), F.max(time_col)).first()
    return (
        (EPOCH, EPOCH)
        if min_time is None
        else (min_time, add_clamped(max_time, MICROSECOND))
    )


def covering_ranges(df: DataFrame, column: str, day_expr: Column) -> list[tuple]:
    """Return up to ``_MAX_RANGES`` closed ranges covering ``column``, split at its largest gaps.

    Unlike a single min/max range, these do not expand to the full history because of one outlier.
    """
    daily_bounds = (
        df.filter(F.isnotnull(column))
        .groupBy(day_expr)
        .agg(F.min(column), F.max(column))
        .collect()
    )
    ranges = sorted(row[1:] for row in daily_bounds)
    gap_indices = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = (
        [0, *sorted(gap_indices[: _MAX_RANGES - 1]), len(ranges)] if ranges else []
    )
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]


def time_ranges(
    df: DataFrame, time_col: str, margin: timedelta = timedelta(0)
) -> list[tuple[datetime, datetime]]:
    """Return half-open :func:`covering_ranges` of ``time_col``, with ``margin`` on both sides."""
    closed_ranges = covering_ranges(df, time_col, F.col(time_col).cast("date"))
    return [
        (add_clamped(low, -margin), add_clamped(high, margin + MICROSECOND))
        for low, high in closed_ranges
    ]


def in_any_range(time_col: str, ranges: Iterable[tuple[datetime, datetime]]) -> Column:
    """Build a predicate that checks whether ``time_col`` is in any of the half-open ``ranges``."""
    return reduce(or_, (in_range(time_col, *bounds) for bounds in ranges), F.lit(False))


def floor_time(timestamp: Column | str, step: timedelta) -> Column:
    """Floor ``timestamp`` to the start of its epoch-aligned interval of length ``step``.

    Uses a tumbling window, so it can appear only once per ``select`` or ``groupBy``, and rows with
    a null timestamp are dropped.
    """
    return F.window(timestamp, f"{step // SECOND} seconds").start


def add_minutes(timestamp: Column | str, minutes: Column | int) -> Column:
    """Add a whole number of minutes to ``timestamp``."""
    return F.timestamp_add("MINUTE", F.lit(minutes), timestamp)


def interval_to_seconds(interval: Column) -> Column:
    """Convert an interval to whole seconds, truncating towards zero."""
    return interval.cast("long")


def seconds(interval: Column) -> Column:
    """Convert an interval to seconds as an exact decimal."""
    return interval.cast("decimal(18,6)")


def interval_to_micros(interval: Column) -> Column:
    """Convert an interval to microseconds without loss of precision."""
    return integer_divide(interval, interval_literal(MICROSECOND))


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return interval_to_micros(timestamp - timestamp_literal(EPOCH))


def epoch_millis(timestamp: Column) -> Column:
    """Return milliseconds since the Unix epoch, rounded down."""
    micros = epoch_micros(timestamp)
    return integer_divide(micros - F.pmod(micros, 1000), 1000)


def from_epoch_millis(millis: Column) -> Column:
    """Convert milliseconds since the Unix epoch to a UTC ``timestamp_ntz``."""
    return F.timestamp_add("MILLISECOND", millis, timestamp_literal(EPOCH))


def to_instant(timestamp: Column) -> Column:
    """Convert a UTC ``timestamp_ntz`` to the zone-aware ``timestamp`` that watermarks require."""
    return F.timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a zone-aware ``timestamp`` to a UTC ``timestamp_ntz``."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(instant), timestamp_literal(EPOCH)
    )


def utc_now() -> Column:
    """Return the query start time in UTC."""
    return from_instant(F.current_timestamp())


def format_iso(timestamp: Column) -> Column:
    """Format as ``YYYY-MM-DDTHH:MM:SS``, appending six-digit microseconds if they are nonzero."""
    text = F.replace(timestamp.cast("string"), F.lit(" "), F.lit("T"))
    return F.when(text.contains("."), F.rpad(text, 26, "0")).otherwise(text)


def parse_iso(text: Column) -> Column:
    """Parse an ISO timestamp with optional fractional seconds and ``Z`` suffix; null if invalid."""
    return F.when(
        text.rlike(_ISO_TIME_PATTERN),
        F.btrim(text, F.lit("Z")).try_cast("timestamp_ntz"),
    )
