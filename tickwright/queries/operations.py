"""Operational reports on tables, latency, data freshness and workload."""

from __future__ import annotations

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.operators import estimates, monitoring
from tickwright.operators.ticks import get_latest_rows, get_max_timestamp
from tickwright.plans.store import check_data_flow, create_store, describe_store
from tickwright.plans.ticks import measure_footprint
from tickwright.schemas import (
    FEED_SESSIONS,
    JOB_METRICS,
    MESSAGE_TRACES,
    STORED_CANDLES,
    TICK_ORDER,
    TICKER_FRAMES,
    TICKS,
    TOPIC_RECORDS,
)
from tickwright.session import run_concurrently
from tickwright.sources.inputs import read_for_parsing, read_input, stream_input
from tickwright.sources.store import PriceStore
from tickwright.streaming.candles import start_candle_service
from tickwright.streaming.health import start_feed_sessions
from tickwright.streaming.ingest import start_consumer
from tickwright.streaming.runtime import run_jobs


def _read_stored_candles(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    return {
        minutes: read_input(spark, data_dir, spec)
        for minutes, spec in STORED_CANDLES.items()
    }


def create_price_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a store from the recorded ticks and candles and return a profile of its columns."""
    store = PriceStore.scratch(spark)
    ticks = read_input(spark, data_dir, TICKS)
    database = f"store_{uuid.uuid4().hex}"
    create_store(store, ticks, _read_stored_candles(spark, data_dir), database)
    return describe_store(store, database)


def data_flow_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's row count and latest timestamp, plus the topic's total message count."""
    return check_data_flow(spark, data_dir)


def newest_rows_check(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the latest ticks and 1-minute candles as a quick check that data is flowing."""
    ticks = get_latest_rows(read_input(spark, data_dir, TICKS), TICK_ORDER, count)
    candles = get_latest_rows(
        _read_stored_candles(spark, data_dir)[1], ("window_start", "id"), count
    )
    candles = candles.withColumnRenamed("window_start", "row_time")
    return (
        ticks.withColumnsRenamed({"event_time": "row_time", "price": "close_price"})
        .withColumn("stage", F.lit("tick"))
        .unionByName(
            candles.withColumn("stage", F.lit("candle")), allowMissingColumns=True
        )
        .select("stage", "recency", "symbol", "row_time", "open_price", "close_price")
    )


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ticks and candles to a store and return bytes per day and projected monthly growth."""
    store = PriceStore.scratch(spark)
    table_dfs = {
        store.candles(minutes): df
        for minutes, df in _read_stored_candles(spark, data_dir).items()
    }
    table_dfs[store.ticks] = read_input(spark, data_dir, TICKS)
    run_concurrently(
        spark,
        {
            table.name: partial(table.append, table_dfs[table], regroup=False)
            for table in table_dfs
        },
    )
    return measure_footprint(list(table_dfs))


def job_run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer and the candle service and return metrics for each micro-batch."""
    store = PriceStore.scratch(spark)
    metrics = store.table(JOB_METRICS)
    consumer = start_consumer(stream_input(spark, data_dir, TOPIC_RECORDS), store)
    run_jobs(
        [consumer, start_candle_service(stream_input(spark, data_dir, TICKS), store)],
        metrics,
    )
    rows_written = F.aggregate(
        F.map_values("written"), F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    return (
        metrics.read()
        .withColumn("rows_written", rows_written)
        .drop("dropped", "written")
    )


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the tick stream and return each symbol's sessions of feed activity."""
    store = PriceStore.scratch(spark)
    run_jobs([start_feed_sessions(stream_input(spark, data_dir, TICKS), store)])
    return store.table(FEED_SESSIONS).read()


def symbol_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age of the latest tick and the longest gap between ticks for each symbol."""
    ticks = read_input(spark, data_dir, TICKS)
    return monitoring.compute_freshness(ticks, get_max_timestamp(ticks))


def storage_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly percentiles of event-to-storage latency for ticks."""
    return monitoring.compute_storage_latencies(read_input(spark, data_dir, TICKS))


def latency_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily latency statistics for each pipeline stage to help locate bottlenecks."""
    return monitoring.compute_stage_latencies(
        read_for_parsing(spark, data_dir, TICKER_FRAMES),
        read_for_parsing(spark, data_dir, TOPIC_RECORDS),
        read_input(spark, data_dir, TICKS),
        read_input(spark, data_dir, STORED_CANDLES[1]),
    )


def hop_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the traced latency of each hop from feed to insert, per topic partition."""
    traces = read_input(spark, data_dir, MESSAGE_TRACES)
    return monitoring.compute_hop_latencies(
        traces, read_input(spark, data_dir, TOPIC_RECORDS)
    )


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median and tail storage latency for each symbol."""
    return estimates.estimate_latency_percentiles(read_input(spark, data_dir, TICKS))


def aggregation_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latency from window end to candle write, per table and hour."""
    delays_1min, delays_5min = (
        monitoring.compute_candle_delays(candles, minutes)
        for minutes, candles in _read_stored_candles(spark, data_dir).items()
    )
    return delays_1min.union(delays_5min)


def cycle_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input tick and output candle counts for a batch cycle run at each minute."""
    return monitoring.compute_cycle_workloads(read_input(spark, data_dir, TICKS))


def out_of_order_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and maximum lateness of out-of-order ticks for each symbol."""
    return monitoring.compute_out_of_order_stats(read_input(spark, data_dir, TICKS))


def activity_counts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of symbols and price levels per hour and per day."""
    return estimates.estimate_activity_counts(read_input(spark, data_dir, TICKS))
