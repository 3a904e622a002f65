"""CLI option definitions and type converters for command parameters."""

from __future__ import annotations

import argparse
from datetime import UTC, datetime, timedelta

from tickwright.functions.times import to_naive_utc
from tickwright.queries.catalog import REPORTS


def utc_time(text: str) -> datetime:
    """Parse an ISO date or timestamp, assuming UTC if it has no time zone."""
    return to_naive_utc(datetime.fromisoformat(text))


def resolve_now(now: datetime | None) -> datetime:
    """Return ``now``, defaulting to the current UTC time."""
    return now or to_naive_utc(datetime.now(UTC))


def seconds(text: str) -> timedelta:
    """Parse a non-negative duration in seconds."""
    if float(text) < 0:
        raise argparse.ArgumentTypeError(f"{text} is negative")
    return timedelta(seconds=float(text))


def minutes(text: str) -> timedelta:
    """Parse a non-negative duration in minutes."""
    return 60 * seconds(text)


def positive(text: str) -> int:
    """Parse a positive integer."""
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not positive")
    return int(text)


def pair(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a ``(key, value)`` tuple."""
    key, separator, value = text.partition("=")
    if not (key and separator):
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _option(metavar: str, description: str, **kwargs: object) -> dict[str, object]:
    return {"metavar": metavar, "help": description, **kwargs}


def _flag(description: str) -> dict[str, object]:
    return {"action": "store_true", "help": description}


OPTIONS = {
    "allowance": _option(
        "MINUTES", "leave out ticks that arrive later than this", type=minutes
    ),
    "before": _option(
        "TIME", "expire the ticks before this time, such as a date", type=utc_time
    ),
    "candles": _option(
        "MINUTES=PATH", "existing candles to load", type=pair, nargs="+"
    ),
    "commits": _option("PATH", "Parquet files of the reader groups' offset commits"),
    "data": _option(
        "FOLDER", "a folder of input tables, a store, or jdbc: for the database"
    ),
    "database": _option(
        "NAME", "the database of Spark's catalog in which to name the tables"
    ),
    "end": _option("TIME", "end of the range, exclusive", type=utc_time),
    "every": _option("SECONDS", "time between batches", type=seconds),
    "feed_ended": _flag("no more ticks will come, so judge the held ones too"),
    "filter_id": _option("ID", "apply only this one of the saved filters", type=int),
    "filters": _option("PATH", "Parquet files of saved dashboard filters"),
    "frames": _option("PATH", "Parquet files of raw ticker frames"),
    "group": _option("NAME", "the reader group to take over, if not all"),
    "include_open": _flag("also write the candles whose window has not ended"),
    "interval": _option("MINUTES", "length of a candle", type=positive),
    "intervals": _option("MINUTES", "lengths of the candles", type=positive, nargs="+"),
    "keep_stored": _flag("only add missing candles instead of replacing stored ones"),
    "lines": _option("FOLDER", "text files with one JSON tick message on each line"),
    "lookback": _option("MINUTES", "how far back to read ticks", type=minutes),
    "merge": _flag("merge the ticks into the table instead of rebuilding it from them"),
    "name": _option("NAME", "one of the reports listed below", choices=sorted(REPORTS)),
    "now": _option("TIME", "the moment to run for, if not the present", type=utc_time),
    "output": _option("FOLDER", "a folder to write to, which must not exist yet"),
    "panel": _option(
        "NAME", "only the panels whose names begin so, such as candle or bin"
    ),
    "partitions": _option("COUNT", "partitions of a topic folder", type=positive),
    "recent_only": _flag(
        "take older prices from the latest-price table instead of all ticks"
    ),
    "rows": _option("COUNT", "how many rows to print", type=positive),
    "rules": _option("PATH", "Parquet files of alert rules"),
    "source": _option(
        "KEY=VALUE",
        "options of the source, such as maxFilesPerTrigger=100",
        type=pair,
        nargs="+",
    ),
    "start": _option("TIME", "start of the range, inclusive", type=utc_time),
    "statement": _option(
        "SQL", "Spark SQL over ticks, stored_candles_<N>min and latest_prices"
    ),
    "store": _option("FOLDER", "the folder that holds the store's tables"),
    "symbol": _option("SYMBOL", "the symbol for reports and panels that show just one"),
    "symbol_list": _option("A,B", "publish only these symbols, in any case"),
    "symbols": _option("SYMBOL", "only these symbols, spelled exactly", nargs="+"),
    "then": _option("SQL", "statements for the database to run afterwards", nargs="+"),
    "ticks": _option("PATH", "Parquet files of ticks, if not the store's own"),
    "to_database": _flag(
        "store the ticks in the database named by spark.tickwright.jdbc.*"
    ),
    "topic": _option(
        "ADDRESS", "kafka://host:port/topic or a folder, if not the store's own"
    ),
}
