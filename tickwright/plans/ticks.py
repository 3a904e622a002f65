"""Jobs that clean, backfill, archive and export ticks."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.times import covering_ranges
from tickwright.operators.messages import (
    accepted,
    decode_messages,
    encode_ticks,
    normalise_frames,
    rejected,
    drop_accepted_payloads,
)
from tickwright.operators.quality import check_columns, sort_out_ticks, tick_rules
from tickwright.operators.ticks import deduplicate, filter_by_symbol_and_time
from tickwright.operators.topic import find_missing_ticks
from tickwright.schemas import (
    CLEAN_TICKS,
    DEDUPLICATED_TICKS,
    DELIVERED_TICKS,
    QUARANTINED_TICKS,
    REJECTED_MESSAGES,
    TICK_ARCHIVE,
    TICK_VALUES,
    TICKS,
)
from tickwright.session import checkpoint_df, create_empty_df, run_concurrently
from tickwright.sources.store import PriceStore
from tickwright.sources.tables import Table, WriteResult

_DAYS_PER_MONTH = 30
_MILLIS_PER_DAY = 86_400_000
_FILE_LISTING_SCHEMA = (
    "table_name string, event_date date, file_path string, file_size long"
)


def _export_parquet(df: DataFrame, output_dir: str, *partition_by: str) -> DataFrame:
    """Write ``df`` as Parquet to ``output_dir``, which must not exist yet, and read it back."""
    df.write.partitionBy(*partition_by).parquet(output_dir)
    return df.sparkSession.read.schema(df.schema).parquet(output_dir).select(df.columns)


def quarantine_frames(frames: DataFrame, output_dir: str) -> DataFrame:
    """Write frames that cannot be published to a new directory, partitioned by rejection reason."""
    rejected_frames = (
        rejected(normalise_frames(frames)).drop("message").hint("rebalance", "reason")
    )
    return _export_parquet(rejected_frames, output_dir, "reason")


def export_range(
    ticks: DataFrame, start: datetime, end: datetime, output_dir: str
) -> DataFrame:
    """Write the message columns of ticks with ``start <= event_time < end`` to a new directory."""
    return _export_parquet(
        filter_by_symbol_and_time(ticks, start=start, end=end).select(*TICK_VALUES),
        output_dir,
    )


def export_messages(ticks: DataFrame, output_dir: str) -> DataFrame:
    """Write ticks as JSON Lines to a new directory and return the messages with their tick IDs."""
    messages = encode_ticks(ticks)
    messages.select("message").write.text(output_dir)
    return messages


def dump_payloads(records: DataFrame, output_dir: str) -> None:
    """Write each delivery's raw payload as a line of text, skipping payloads with line breaks."""
    records.select("payload").filter(~F.col("payload").rlike(r"[\r\n]")).write.text(
        output_dir
    )


def validate_ticks(ticks: DataFrame, store: PriceStore) -> dict[str, int]:
    """Write each tick to the clean or quarantine table and return violation counts per rule."""
    check_columns(ticks, TICKS)
    valid_ticks, invalid_ticks = sort_out_ticks(ticks)
    write_results = run_concurrently(
        store.spark,
        {
            "clean": lambda: store.table(CLEAN_TICKS).replace(valid_ticks),
            "broken": lambda: store.table(QUARANTINED_TICKS).replace(
                invalid_ticks.hint("rebalance")
            ),
        },
    )
    violation_counts = [
        F.count_if(F.array_contains("broken_rules", rule)).alias(rule)
        for rule in tick_rules()
    ]
    return write_results["broken"].read().agg(*violation_counts).first().asDict()


def write_deduplicated(ticks: DataFrame, store: PriceStore) -> WriteResult:
    """Deduplicate ``ticks`` and overwrite the deduplicated ticks table."""
    return store.table(DEDUPLICATED_TICKS).replace(deduplicate(ticks))


def replay_topic(records: DataFrame, store: PriceStore) -> WriteResult:
    """Backfill missing ticks from the topic into the tick table and record rejected messages.

    The topic retains far less history than the table, so only stored ticks near the topic's
    timestamps are compared.
    """
    decoded = checkpoint_df(drop_accepted_payloads(decode_messages(records)))
    table = store.table(DELIVERED_TICKS).settled()
    timestamp_ms = F.col("timestamp_ms")
    time_ranges = covering_ranges(
        accepted(decoded), "timestamp_ms", _epoch_day(timestamp_ms)
    )
    existing_ticks = table.read().filter(
        reduce(
            or_, (timestamp_ms.between(*bounds) for bounds in time_ranges), F.lit(False)
        )
    )
    rejected_messages = rejected(decoded).select(REJECTED_MESSAGES.columns).distinct()
    write_results = run_concurrently(
        store.spark,
        {
            "ticks": lambda: table.append(find_missing_ticks(decoded, existing_ticks)),
            "rejects": lambda: store.table(REJECTED_MESSAGES).insert_missing(
                rejected_messages
            ),
        },
    )
    return write_results["ticks"]


def _epoch_day(timestamp_ms: Column) -> Column:
    """Convert epoch milliseconds to an epoch day, clamped to within 100,000 days of 1970."""
    return F.greatest(
        F.lit(-100_000),
        F.least(F.floor(timestamp_ms / _MILLIS_PER_DAY), F.lit(100_000)),
    )


def archive_days(ticks: DataFrame, store: PriceStore) -> DataFrame:
    """Overwrite the archive's daily partitions with whole days of ticks and return per-day stats.

    Compacts the consumer's many small files into a few large ones, each sorted by time.
    """
    archive = store.table(TICK_ARCHIVE)
    archive.replace_periods(ticks)
    return (
        archive.read()
        .groupBy(F.col("event_time").cast("date").alias("event_date"))
        .agg(
            F.count("*").alias("tick_count"),
            F.count_distinct("symbol").alias("symbol_count"),
            F.min("event_time").alias("first_event_time"),
            F.max("event_time").alias("last_event_time"),
        )
    )


def measure_footprint(tables: Sequence[Table]) -> DataFrame:
    """Return row, file and byte counts per table and day, with projected monthly growth.

    The projection prefers days with data on both adjacent days, as the others may be partial.
    """
    file_listings = [
        table.read().select(
            F.lit(table.name).alias("table_name"),
            F.col(table.layout.time_column).cast("date").alias("event_date"),
            "_metadata.file_path",
            "_metadata.file_size",
        )
        for table in tables
        if table.periods()
    ]
    stored_bytes = F.col("stored_bytes")
    table_window = Window.partitionBy("table_name")
    date_window = table_window.orderBy("event_date")
    adjacent_date_diff = F.date_diff(
        F.lead("event_date").over(date_window), F.lag("event_date").over(date_window)
    )
    avg_daily_bytes = F.coalesce(
        F.avg(F.when(F.col("is_full_day"), stored_bytes)).over(table_window),
        F.avg(stored_bytes).over(table_window),
    )
    return (
        reduce(
            DataFrame.unionByName,
            file_listings,
            create_empty_df(tables[0].spark, _FILE_LISTING_SCHEMA),
        )
        .groupBy("table_name", "event_date", "file_path", "file_size")
        .count()
        .groupBy("table_name", "event_date")
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("file_count"),
            F.sum("file_size").alias("stored_bytes"),
        )
        .withColumn("bytes_per_row", stored_bytes / F.col("row_count"))
        .withColumn("is_full_day", adjacent_date_diff.eqNullSafe(2))
        .withColumn(
            "projected_month_bytes",
            F.round(avg_daily_bytes * _DAYS_PER_MONTH).cast("long"),
        )
    )
