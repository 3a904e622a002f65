"""Pipeline health metrics: volume, throughput, latency and freshness."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.times import (
    HOUR,
    MICROS_PER_SECOND,
    MICROSECOND,
    MINUTE,
    SECOND,
    add_minutes,
    interval_literal,
    floor_time,
    interval_to_micros,
    timestamp_literal,
    interval_to_seconds,
)
from tickwright.operators.joins import salted_join
from tickwright.operators.messages import accepted, decode_messages, normalise_frames
from tickwright.operators.ordered import (
    compute_exact_percentiles,
    running_max,
    assign_range_blocks,
    with_running_aggregates,
)
from tickwright.operators.ticks import LOOKBACK, arrival_time
from tickwright.schemas import RECORD_KEY
from tickwright.session import checkpoint_df, checkpoint_with_aggregates

LATENCY_PERCENTILES = {"p50_micros": 50, "p95_micros": 95, "p99_micros": 99}

# Latency SLO for each stage, measured from the event time (from the window end for candles).
FEED_LATENCY_SLO = timedelta(milliseconds=100)
TOPIC_LATENCY_SLO = timedelta(milliseconds=200)
STORAGE_LATENCY_SLO = SECOND
CANDLE_LATENCY_SLO = 70 * SECOND

# Maps each pipeline hop to (start timestamp column, end timestamp column, SLO in milliseconds).
HOPS = {
    "feed": ("event_time", "received_at", 100),
    "publish": ("received_at", "sent_at", 10),
    "fetch": ("sent_at", "fetched_at", 50),
    "insert": ("fetched_at", "finished_at", 20),
}


def summarise_stage(df: DataFrame, time_col: str) -> DataFrame:
    """Return one row with the row count as ``total`` and the latest timestamp as ``newest_at``."""
    return df.agg(F.count("*").alias("total"), F.max(time_col).alias("newest_at"))


def compute_frame_rates(frames: DataFrame) -> DataFrame:
    """Compute the feed's frame count, payload bytes and mean and peak rates for each minute."""
    return (
        frames.groupBy(floor_time("received_at", SECOND).alias("second"))
        .agg(
            F.count("*").alias("frames"),
            F.sum(F.octet_length("payload")).alias("bytes"),
        )
        .groupBy(floor_time("second", MINUTE).alias("minute_start"))
        .agg(
            F.sum("frames").alias("frame_count"),
            (F.sum("frames") / 60).alias("mean_per_second"),
            F.max("frames").alias("peak_per_second"),
            F.sum("bytes").alias("payload_bytes"),
        )
    )


def with_latency(
    df: DataFrame, event_col: str = "event_time", arrival_col: str = "created_at"
) -> DataFrame:
    """Add ``latency`` in microseconds, dropping rows with a null arrival time."""
    arrived = df.filter(F.col(arrival_col).isNotNull())
    return arrived.withColumn(
        "latency", interval_to_micros(F.col(arrival_col) - F.col(event_col))
    )


def compute_storage_latencies(
    ticks: DataFrame, slo: timedelta = STORAGE_LATENCY_SLO
) -> DataFrame:
    """Compute exact latency percentiles and SLO breach counts per ingestion hour."""
    latencies = with_latency(ticks).select(
        floor_time("created_at", HOUR).alias("hour_start"), "latency", _is_slow(slo)
    )
    return _aggregate_latency_stats(latencies, ["hour_start"]).withColumnRenamed(
        "row_count", "tick_count"
    )


def compute_stage_latencies(
    frames: DataFrame, records: DataFrame, ticks: DataFrame, candles: DataFrame
) -> DataFrame:
    """Compute exact latency percentiles and SLO breach counts per stage and arrival date.

    Only valid frames and messages are counted, and redeliveries are not deduplicated.
    """
    stages = {
        "feed": (
            accepted(normalise_frames(frames)),
            "event_time",
            "received_at",
            FEED_LATENCY_SLO,
        ),
        "topic": (
            accepted(decode_messages(records)),
            "event_time",
            "sent_at",
            TOPIC_LATENCY_SLO,
        ),
        "storage": (ticks, "event_time", "created_at", STORAGE_LATENCY_SLO),
        "candle": (candles, "window_end", "created_at", CANDLE_LATENCY_SLO),
    }
    stage_latencies = [
        with_latency(df, event_col, arrival_col).select(
            F.lit(stage).alias("stage"),
            F.col(arrival_col).cast("date").alias("arrival_date"),
            "latency",
            _is_slow(slo),
        )
        for stage, (df, event_col, arrival_col, slo) in stages.items()
    ]
    return _aggregate_latency_stats(
        reduce(DataFrame.union, stage_latencies), ["stage", "arrival_date"]
    )


def compute_hop_latencies(traces: DataFrame, records: DataFrame) -> DataFrame:
    """Compute exact latency percentiles and SLO breach counts per hop and topic partition.

    A trace counts towards each hop for which it has both timestamps. Clock skew can produce
    negative latencies.
    """
    send_times = records.select(*RECORD_KEY, "sent_at").distinct()
    hops = [
        F.struct(
            F.lit(hop).alias("hop"),
            interval_to_micros(F.col(end_col) - F.col(start_col)).alias("latency"),
            F.lit(1000 * slo_ms).alias("goal"),
        )
        for hop, (start_col, end_col, slo_ms) in HOPS.items()
    ]
    latencies = (
        salted_join(traces, send_times, RECORD_KEY, "trace_id", "left")
        .select("partition_id", F.inline(F.array(*hops)))
        .filter(F.isnotnull("latency"))
        .selectExpr("hop", "partition_id", "latency", "latency >= goal AS is_slow")
    )
    return _aggregate_latency_stats(latencies, ["hop", "partition_id"])


def _is_slow(slo: timedelta) -> Column:
    return (F.col("latency") >= slo // MICROSECOND).alias("is_slow")


def _aggregate_latency_stats(latencies: DataFrame, keys: list[str]) -> DataFrame:
    latencies = checkpoint_df(latencies)
    totals = latencies.groupBy(keys).agg(
        F.count("*").alias("row_count"),
        F.max("latency").alias("max_micros"),
        F.count_if("is_slow").alias("slow_count"),
    )
    return totals.join(
        compute_exact_percentiles(latencies, keys, "latency", LATENCY_PERCENTILES), keys
    ).select(*keys, "row_count", *LATENCY_PERCENTILES, "max_micros", "slow_count")


def compute_candle_delays(
    candles: DataFrame, interval_minutes: int, slo: timedelta = CANDLE_LATENCY_SLO
) -> DataFrame:
    """Compute hourly statistics on the delay from a candle's window end to its write time."""
    delay = F.col("delay")
    return (
        candles.withColumn(
            "delay", interval_to_micros(F.col("created_at") - F.col("window_end"))
        )
        .groupBy(floor_time("window_start", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("candle_count"),
            F.count_if(delay.isNull()).alias("unknown_count"),
            F.count_if(delay < 0).alias("early_count"),
            F.count_if(delay > slo // MICROSECOND).alias("slow_count"),
            (F.avg(delay) / MICROS_PER_SECOND).alias("mean_delay_seconds"),
            (F.max(delay) / MICROS_PER_SECOND).alias("max_delay_seconds"),
        )
        .select(F.lit(interval_minutes).alias("interval_minutes"), "*")
    )


def compute_freshness(
    ticks: DataFrame, now: datetime, stale_after: timedelta = LOOKBACK
) -> DataFrame:
    """Compute each symbol's latest tick age and longest gap between ticks, in whole seconds.

    Gaps are computed between one-second buckets within each day and then between days, which bounds
    window partition size regardless of tick volume. Sub-second gaps round down to 0.
    """

    def merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
        previous_end = F.lag("last").over(Window.partitionBy(*keys).orderBy("first"))
        return (
            spans.withColumn(
                "gap",
                F.greatest("gap", interval_to_seconds(F.col("first") - previous_end)),
            )
            .groupBy(*keys)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.max("gap").alias("gap"),
            )
        )

    first, last = F.col("first"), F.col("last")
    per_second_spans = (
        ticks.groupBy("symbol", floor_time("event_time", SECOND).alias("second"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumns({"gap": F.when(first < last, 0), "day": first.cast("date")})
    )
    return merge_spans(merge_spans(per_second_spans, "symbol", "day"), "symbol").select(
        "symbol",
        last.alias("last_event_time"),
        interval_to_seconds(timestamp_literal(now) - last).alias("age_seconds"),
        (last < timestamp_literal(now) - interval_literal(stale_after)).alias(
            "is_stale"
        ),
        F.col("gap").alias("longest_gap_seconds"),
    )


def compute_cycle_workloads(
    ticks: DataFrame, lookback_minutes: int = LOOKBACK // MINUTE
) -> DataFrame:
    """Count the ticks read and candles built by each candle cycle, assuming one cycle per minute.

    A tick is read by every cycle from the first one after both its event time and arrival time to
    the last one whose lookback includes it. Tick counts are pre-aggregated before the explode.
    """
    minute = F.col("minute")
    arrival_minute_ceil = floor_time(
        arrival_time() + interval_literal(MINUTE - MICROSECOND), MINUTE
    )
    last_cycle = add_minutes(minute, lookback_minutes)
    cycles = F.sequence("first_cycle", last_cycle, interval_literal(MINUTE))
    minute_bit = F.expr("shiftleft(1L, minute(minute))")
    return (
        ticks.withColumn("minute", floor_time("event_time", MINUTE))
        .withColumn(
            "first_cycle", F.greatest(add_minutes(minute, 1), arrival_minute_ceil)
        )
        .filter(F.col("first_cycle") <= last_cycle)
        .groupBy("symbol", minute, "first_cycle")
        .count()
        .withColumns(
            {"five_minutes": floor_time(minute, 5 * MINUTE), "minute_bit": minute_bit}
        )
        .repartition("symbol", "five_minutes")
        .withColumn("cycle_time", F.explode(cycles))
        .groupBy("symbol", "five_minutes", "cycle_time")
        .agg(
            F.sum("count").alias("ticks"),
            F.bit_count(F.bit_or("minute_bit")).alias("minutes"),
        )
        .groupBy("cycle_time")
        .agg(
            F.sum("ticks").alias("tick_count"),
            F.sum("minutes").alias("candles_1min"),
            F.count("*").alias("candles_5min"),
        )
    )


def compute_out_of_order_stats(
    ticks: DataFrame, allowed_lateness: timedelta = LOOKBACK
) -> DataFrame:
    """Compute each symbol's out-of-order tick counts and maximum lateness.

    A tick is out of order if it was stored after one with a later event time.
    """
    order = ["created_at", "id"]
    stored = ticks.filter(F.col("created_at").isNotNull()).select(
        "symbol", "event_time", *order
    )
    stored, stats = checkpoint_with_aggregates(stored, count=F.count("*"))
    blocks = assign_range_blocks(stored, ["symbol", *order], stats["count"])
    event_time = F.col("event_time")
    lateness = F.col("setback")
    return (
        with_running_aggregates(
            blocks, ["symbol"], order, front=running_max(event_time)
        )
        .withColumn("setback", _lateness_micros(event_time, F.col("front")))
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            F.count_if(lateness > 0).alias("behind_count"),
            F.count_if(lateness > allowed_lateness // MICROSECOND).alias(
                "beyond_lookback_count"
            ),
            F.max(lateness).alias("max_setback_micros"),
        )
    )


def _lateness_micros(event_time: Column, high_watermark: Column) -> Column:
    return F.when(
        event_time < high_watermark, interval_to_micros(high_watermark - event_time)
    ).otherwise(0)
