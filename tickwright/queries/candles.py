"""Reports that build, merge and validate candles."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.times import DAY, MINUTE, floor_datetime
from tickwright.operators import candles, quality
from tickwright.operators.ticks import get_max_timestamp
from tickwright.plans import candles as jobs
from tickwright.schemas import (
    CANDLE_KEY,
    CANDLE_VALUE_COLUMNS,
    STORED_CANDLES,
    TICKER_FRAMES,
    TICKS,
    TOPIC_RECORDS,
)
from tickwright.session import checkpoint_df
from tickwright.sources.inputs import read_input, stream_input
from tickwright.sources.store import PriceStore
from tickwright.streaming.candles import (
    run_flow,
    start_candle_service,
    start_topic_candles,
)
from tickwright.streaming.runtime import run_jobs

logger = logging.getLogger(__name__)


def _read_candle_tables(store: PriceStore) -> DataFrame:
    candles_1min, candles_5min = (
        store.candles(minutes).read().withColumn("interval_minutes", F.lit(minutes))
        for minutes in (1, 5)
    )
    return candles_1min.union(candles_5min).select(
        "interval_minutes", *CANDLE_VALUE_COLUMNS
    )


def _create_scratch_candle_store(
    spark: SparkSession, data_dir: str, minutes: int
) -> PriceStore:
    """Create a scratch store seeded with the candles in ``data_dir`` for the given interval."""
    store = PriceStore.scratch(spark)
    stored_candles = read_input(spark, data_dir, STORED_CANDLES[minutes])
    store.candles(minutes).append(stored_candles, regroup=False)
    return store


def minute_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all ticks into 1-minute and 5-minute candles without writing them."""
    return candles.candles_at_intervals(read_input(spark, data_dir, TICKS), (1, 5))


def candles_long_intervals(
    spark: SparkSession, data_dir: str, intervals: tuple[int, ...] = (15, 60, 1440)
) -> DataFrame:
    """Aggregate all ticks into 15-minute, hourly and daily candles."""
    return candles.candles_at_intervals(read_input(spark, data_dir, TICKS), intervals)


def candles_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored 1-minute candles into hourly candles."""
    hourly_candles = candles.roll_up(read_input(spark, data_dir, STORED_CANDLES[1]), 60)
    return hourly_candles.withColumnRenamed("window_start", "hour_start")


def long_range_candles(
    spark: SparkSession, data_dir: str, minutes: int = 240
) -> DataFrame:
    """Roll up the coarsest compatible candle table into 4-hour candles for long-range charts."""
    source_spec = STORED_CANDLES[candles.coarsest_source(STORED_CANDLES, minutes)]
    return candles.roll_up(read_input(spark, data_dir, source_spec), minutes)


def candle_batch_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one batch cycle at the latest 5-minute boundary and return the candles written."""
    ticks = read_input(spark, data_dir, TICKS)
    store = PriceStore.scratch(spark)
    rows_written = jobs.run_cycle(
        ticks, store, now=floor_datetime(get_max_timestamp(ticks), 5 * MINUTE)
    )
    logger.info("rows written: %s", rows_written)
    return _read_candle_tables(store)


def rebuild_candle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild both candle tables from all ticks and return their union."""
    store = PriceStore.scratch(spark)
    rows_written = jobs.rebuild_history(read_input(spark, data_dir, TICKS), store)
    logger.info("rows written: %s", rows_written)
    return _read_candle_tables(store)


def candles_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recomputed 1-minute candles and return all rows with their merge ``outcome``."""
    store = _create_scratch_candle_store(spark, data_dir, 1)
    table = store.candles(1)
    previous_max_id = table.last_id()
    existing_keys = checkpoint_df(
        table.read().select(*CANDLE_KEY, F.lit(True).alias("was_stored")).distinct()
    )
    jobs.upsert_candles(read_input(spark, data_dir, TICKS), store, 1)
    outcome = (
        F.when(F.col("id") <= previous_max_id, "kept")
        .when(F.col("was_stored"), "replaced")
        .otherwise("inserted")
    )
    merged_candles = table.read().join(existing_keys, [*CANDLE_KEY], "left")
    return merged_candles.select(*CANDLE_VALUE_COLUMNS, outcome.alias("outcome"))


def candles_append_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the 5-minute candles missing from the stored table and return them."""
    store = _create_scratch_candle_store(spark, data_dir, 5)
    appended, conflict_count = jobs.append_new_candles(
        read_input(spark, data_dir, TICKS), store, 5
    )
    logger.info(
        "%d candles appended, %d already stored", appended.count, conflict_count
    )
    return appended.read().select(*CANDLE_VALUE_COLUMNS)


def candles_backfill_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the latest stored day of 5-minute candles; return all with a ``rebuilt`` flag."""
    store = _create_scratch_candle_store(spark, data_dir, 5)
    table = store.candles(5)
    previous_max_id = table.last_id()
    if partitions := table.periods():
        day = floor_datetime(
            get_max_timestamp(table.read_periods(partitions[-1:]), "window_start"), DAY
        )
        jobs.backfill(read_input(spark, data_dir, TICKS), store, day, day + DAY, 5)
    return table.read().select(
        *CANDLE_VALUE_COLUMNS, (F.col("id") > previous_max_id).alias("rebuilt")
    )


def candles_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the stored 1-minute candles to the last closed minute and return the rows written."""
    ticks = read_input(spark, data_dir, TICKS)
    store = _create_scratch_candle_store(spark, data_dir, 1)
    previous_max_id = store.candles(1).last_id()
    jobs.catch_up(ticks, store, now=get_max_timestamp(ticks))
    return (
        store.candles(1)
        .read()
        .filter(F.col("id") > previous_max_id)
        .select(*CANDLE_VALUE_COLUMNS)
    )


def late_tick_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the 1-minute candles affected by late ticks and return them with their changes."""
    return jobs.repair_late_candles(
        read_input(spark, data_dir, TICKS), PriceStore.scratch(spark)
    )


def candle_service_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ticks through the candle service and return the union of both candle tables."""
    store = PriceStore.scratch(spark)
    run_jobs([start_candle_service(stream_input(spark, data_dir, TICKS), store)])
    return _read_candle_tables(store)


def stream_topic_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the topic stream directly into 5-minute candles and return them."""
    store = PriceStore.scratch(spark)
    run_jobs([start_topic_candles(stream_input(spark, data_dir, TOPIC_RECORDS), store)])
    return store.candles(5).read().select(*CANDLE_VALUE_COLUMNS)


def frames_to_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw frames through the full pipeline and return the 1-minute candles."""
    store = PriceStore.scratch(spark)
    run_flow(stream_input(spark, data_dir, TICKER_FRAMES), store)
    return store.candles(1).read().select(*CANDLE_VALUE_COLUMNS)


def candle_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the stored candles and return one row per candle and violated rule."""
    violations_1min, violations_5min = (
        quality.candle_violations(read_input(spark, data_dir, spec), minutes)
        for minutes, spec in STORED_CANDLES.items()
    )
    return violations_1min.union(violations_5min)


def candle_tick_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored 1-minute candles against tick counts per symbol and day."""
    stored_candles = read_input(spark, data_dir, STORED_CANDLES[1])
    return quality.reconcile_with_ticks(
        stored_candles, read_input(spark, data_dir, TICKS)
    )


def candle_interval_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stored 5-minute candle against the 1-minute candles in its window."""
    candles_1min, candles_5min = (
        read_input(spark, data_dir, spec) for spec in STORED_CANDLES.values()
    )
    return quality.interval_consistency(candles_5min, candles_1min, 5)
