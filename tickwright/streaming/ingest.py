"""Streaming ingestion from the raw feed to the topic, the tick table and downstream tables."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.joins import LookupTable
from tickwright.operators.messages import (
    accepted,
    decode_messages,
    normalise_frames,
    rejected,
    drop_accepted_payloads,
)
from tickwright.operators.ticks import LOOKBACK, is_late, late_ticks
from tickwright.operators.topic import assign_offsets, get_end_offsets
from tickwright.plans.database import create_tick_tables, insert_delivered_ticks
from tickwright.schemas import (
    DELIVERED_TICKS,
    DISTINCT_TICKS,
    LATE_TICKS,
    REJECTED_FRAMES,
    REJECTED_LINES,
    REJECTED_MESSAGES,
    TICK_VALUES,
    TIMELY_TICKS,
)
from tickwright.session import cached, checkpoint_df, run_concurrently, session_settings
from tickwright.sources.database import Database
from tickwright.sources.kafka import KafkaTopic
from tickwright.sources.store import PriceStore
from tickwright.sources.tables import BatchKey, Table
from tickwright.streaming.runtime import (
    StreamJob,
    start_parquet_append,
    start_foreach_batch,
    observe_row_counts,
)

# Files rarely pack evenly into one task per core, so use smaller tasks to avoid stragglers.
_MIN_TASKS = "spark.sql.files.minPartitionNum"
_TASKS_PER_CORE = 4


def start_publisher(
    frames: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    topic: Table | KafkaTopic | None = None,
    partitions: int = 3,
    symbols: DataFrame | None = None,
) -> StreamJob:
    """Publish a tick message for each valid frame and write the rest to ``rejected_frames``.

    Messages are written exactly once to the store's topic directory unless another ``topic`` is
    given. File-backed topics use consecutive offsets per partition. If ``symbols`` is given, frames
    for other symbols are skipped; changes to that table apply to unread frames after a restart.
    """
    topic, rejects_table = topic or store.topic, store.table(REJECTED_FRAMES)
    allowed_symbols = (
        None if symbols is None else LookupTable(symbols.select("symbol").distinct())
    )
    end_offsets = [0] * partitions
    if isinstance(topic, Table) and topic.settled().periods():
        existing_offsets = dict(get_end_offsets(topic.read()).collect())
        end_offsets = [
            existing_offsets.get(partition, 0) for partition in range(partitions)
        ]

    def send_messages(messages: DataFrame, batch_key: BatchKey) -> int:
        if not isinstance(topic, Table):
            topic.send(messages)
            return messages.count()
        if topic.has_applied(batch_key):
            return 0
        records, end_offsets[:] = assign_offsets(messages, end_offsets)
        return topic.append(records, batch_key, regroup=False).count

    def publish_batch(normalised: DataFrame, batch_key: BatchKey) -> dict[str, int]:
        with cached(normalised):
            valid_frames = accepted(normalised)
            if allowed_symbols:
                valid_frames = checkpoint_df(
                    allowed_symbols.join_to(valid_frames, ["symbol"], "left_semi")
                )
            messages = valid_frames.selectExpr(
                "frame_id", "received_at AS sent_at", "message AS payload"
            )
            writes = {
                topic.name: partial(send_messages, messages, batch_key),
                rejects_table.name: lambda: rejects_table.append(
                    rejected(normalised), batch_key
                ).count,
            }
            return run_concurrently(store.spark, writes)

    normalised = observe_rejects(normalise_frames(frames))
    return start_foreach_batch("publisher", normalised, publish_batch, store, every)


def start_consumer(
    records: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    database: Database | None = None,
) -> StreamJob:
    """Store each valid message as a tick and write the rest to ``rejected_messages``.

    Both tables deduplicate on partition and offset, so a record is stored once no matter how often
    or how late it is redelivered. If ``database`` is given, ticks are written there instead.
    """
    rejects_table = store.table(REJECTED_MESSAGES)
    if database is not None:
        create_tick_tables(database)

    def insert_ticks(ticks: DataFrame) -> int:
        if database is not None:
            return insert_delivered_ticks(database, ticks)
        return (
            store.table(DELIVERED_TICKS)
            .insert_missing(ticks, same_time="sent_at")
            .count
        )

    def consume_batch(decoded: DataFrame, _: BatchKey) -> dict[str, int]:
        with cached(decoded.distinct()) as messages:
            writes = {
                DELIVERED_TICKS.name: lambda: insert_ticks(accepted(messages)),
                rejects_table.name: lambda: rejects_table.insert_missing(
                    rejected(messages)
                ).count,
            }
            return run_concurrently(store.spark, writes)

    decoded = observe_rejects(decode_messages(records))
    return start_foreach_batch("consumer", decoded, consume_batch, store, every)


def start_restore(
    lines: DataFrame, store: PriceStore, every: timedelta | None = None
) -> StreamJob:
    """Store each valid message line as a tick and write the rest to ``rejected_lines``.

    Lines have no unique key, so duplicates are preserved. Each file is ingested once.
    """
    ticks_table = store.ticks
    rejects_table = store.table(REJECTED_LINES)

    def restore_batch(decoded: DataFrame, batch_key: BatchKey) -> dict[str, int]:
        # Write sequentially: concurrent writes would both hit a cold cache and reparse or block.
        with cached(decoded):
            return {
                ticks_table.name: ticks_table.append(
                    accepted(decoded), batch_key
                ).count,
                rejects_table.name: rejects_table.append(
                    rejected(decoded).hint("rebalance"), batch_key
                ).count,
            }

    decoded = observe_rejects(decode_messages(lines))
    decoded = decoded.withColumn(
        "file", F.when(F.col("reason").isNotNull(), F.col("file"))
    )
    min_tasks = str(_TASKS_PER_CORE * store.spark.sparkContext.defaultParallelism)
    with session_settings(
        store.spark, {_MIN_TASKS: store.spark.conf.get(_MIN_TASKS, min_tasks)}
    ):
        return start_foreach_batch("restore", decoded, restore_batch, store, every)


def observe_rejects(parsed: DataFrame) -> DataFrame:
    """Count rejected rows for the batch reports and drop the payloads of accepted rows."""
    return observe_row_counts(
        drop_accepted_payloads(parsed), rejected=F.col("reason").isNotNull()
    )


def timely(ticks: DataFrame, allowance: timedelta) -> DataFrame:
    """Return ticks that arrive within ``allowance``, counting late ones for the batch reports."""
    return observe_row_counts(ticks, late=is_late(allowance)).filter(
        ~is_late(allowance)
    )


def start_deduplication(
    ticks: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    allowance: timedelta = LOOKBACK,
) -> StreamJob:
    """Deduplicate on-time ticks and append them to ``distinct_ticks``.

    Duplicates within a batch are combined before the shuffle. Duplicates across batches are checked
    against the target table, so ticks are not copied into streaming state and can be out of order.
    """
    table = store.table(DISTINCT_TICKS)

    def insert_new_ticks(new_ticks: DataFrame, _: BatchKey) -> dict[str, int]:
        return {table.name: table.insert_missing(new_ticks.distinct()).count}

    tick_values = timely(ticks, allowance).select(*TICK_VALUES)
    return start_foreach_batch(table.name, tick_values, insert_new_ticks, store, every)


def start_late_split(
    ticks: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    allowance: timedelta = LOOKBACK,
) -> list[StreamJob]:
    """Route on-time ticks to ``timely_ticks`` and late ones, with their delay, to ``late_ticks``."""
    return [
        start_parquet_append(TIMELY_TICKS.name, timely(ticks, allowance), store, every),
        start_parquet_append(
            LATE_TICKS.name, late_ticks(ticks, allowance), store, every
        ),
    ]
