"""Helpers for building test rows and converting them to DataFrames and Parquet files."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tickwright.functions.times import EPOCH
from tickwright.schemas import CANDLE_PRICE_COLUMNS, TableSpec

# This hour does not exist in America/New_York because of the spring DST transition.
START = datetime(2025, 3, 9, 2)
LARGEST_PRICE = Decimal("999999999999.99999999")


def at(**offset: float) -> datetime:
    """Return the timestamp at the given offset from ``START``."""
    return START + timedelta(**offset)


def amount(value: object) -> Decimal | None:
    return None if value is None else round(Decimal(str(value)), 8)


def to_epoch_millis(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def tick(
    number: int, timestamp: datetime, price: object, symbol: str = "AAA", **overrides
) -> dict:
    """Build a tick row with ``created_at`` one second after its event time."""
    row = {
        "id": number,
        "symbol": symbol,
        "price": amount(price),
        "timestamp_ms": to_epoch_millis(timestamp),
        "event_time": timestamp,
        "volume": amount(overrides.pop("volume", 1)),
        "created_at": timestamp + timedelta(seconds=1),
    }
    return row | overrides


def candle(
    number: int,
    start: datetime,
    price: object,
    symbol: str = "AAA",
    minutes: int = 1,
    **overrides,
) -> dict:
    """Build a stored candle row for a window containing a single tick."""
    end = start + timedelta(minutes=minutes)
    row = {"id": number, "symbol": symbol, "window_start": start, "window_end": end}
    row |= dict.fromkeys(CANDLE_PRICE_COLUMNS, amount(price))
    return (
        row
        | {"total_volume": amount(1), "trade_count": 1, "created_at": end}
        | overrides
    )


def message(tick_row: dict) -> str:
    """Serialize a tick row as a JSON message."""
    return json.dumps(
        {
            "symbol": tick_row["symbol"],
            "price": f"{tick_row['price']:f}",
            "timestamp": tick_row["timestamp_ms"],
            "event_time": tick_row["event_time"].isoformat(),
            "volume": None if tick_row["volume"] is None else f"{tick_row['volume']:f}",
        }
    )


def make_topic_record(
    offset: int, payload: str | None, sent_at: datetime = START, partition: int = 0
) -> dict:
    return {
        "partition_id": partition,
        "log_offset": offset,
        "sent_at": sent_at,
        "payload": payload,
    }


def make_ticker_frame(number: int, payload: str, received_at: datetime = START) -> dict:
    return {"frame_id": number, "received_at": received_at, "payload": payload}


def _to_arrow_table(table_spec: TableSpec, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(table_spec.schema.toNullable())
    )


def create_dataframe(
    spark: SparkSession, table_spec: TableSpec, rows: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(
        _to_arrow_table(table_spec, rows), table_spec.schema.toNullable()
    )


def write_parquet_atomically(
    path: Path, table_spec: TableSpec, rows: Iterable[dict]
) -> str:
    """Write a Parquet file atomically so a running stream never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(_to_arrow_table(table_spec, rows), temp_path)
    return str(temp_path.rename(path))


def write_data_folder(
    data_dir: Path, tables: Mapping[TableSpec, Iterable[dict]]
) -> str:
    for table_spec, rows in tables.items():
        write_parquet_atomically(
            data_dir / f"{table_spec.name}.parquet", table_spec, rows
        )
    return str(data_dir)


def read_rows(data_dir: str, table_spec: TableSpec) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_spec.name}.parquet").to_pylist()
