"""Reports that select, clean and archive ticks."""

from __future__ import annotations

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.functions.times import DAY, floor_datetime, add_clamped
from tickwright.operators import ticks as selection
from tickwright.plans.candles import expire_ticks
from tickwright.plans.ticks import (
    archive_days,
    export_range,
    validate_ticks,
    write_deduplicated,
)
from tickwright.queries import FEATURED_SYMBOL
from tickwright.schemas import (
    DISTINCT_TICKS,
    LATE_TICKS,
    QUARANTINED_TICKS,
    STORED_CANDLES,
    SUBSCRIPTIONS,
    TICK_ORDER,
    TICK_VALUES,
    TICKS,
)
from tickwright.session import new_temp_dir
from tickwright.sources.inputs import (
    resolve_input_path,
    read_input,
    read_with_inferred_schema,
    stream_input,
)
from tickwright.sources.store import PriceStore
from tickwright.streaming.ingest import start_deduplication, start_late_split
from tickwright.streaming.runtime import run_jobs

logger = logging.getLogger(__name__)


def subscribed_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks for symbols with at least one subscription."""
    ticks = read_input(spark, data_dir, TICKS).select("id", *TICK_VALUES)
    return selection.filter_subscribed_ticks(
        ticks, read_input(spark, data_dir, SUBSCRIPTIONS)
    )


def subscription_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscription's feed streams with their tick count and latest event time."""
    subscriptions = read_input(spark, data_dir, SUBSCRIPTIONS)
    return selection.compute_subscription_coverage(
        subscriptions, read_input(spark, data_dir, TICKS)
    )


def last_ticks_per_symbol(
    spark: SparkSession, data_dir: str, count: int = 100
) -> DataFrame:
    """Return the latest ``count`` ticks for each symbol."""
    return selection.get_latest_ticks_per_symbol(
        read_input(spark, data_dir, TICKS), count
    )


def recent_symbol_ticks(
    spark: SparkSession, data_dir: str, symbol: str = FEATURED_SYMBOL, count: int = 100
) -> DataFrame:
    """Return the latest ``count`` ticks for one symbol."""
    ticks = selection.filter_by_symbol_and_time(
        read_input(spark, data_dir, TICKS), [symbol]
    )
    return selection.get_latest_rows(ticks, TICK_ORDER, count)


def ticks_range_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the ticks of the last complete day."""
    ticks = read_input(spark, data_dir, TICKS)
    midnight = floor_datetime(selection.get_max_timestamp(ticks), DAY)
    return export_range(ticks, midnight - DAY, midnight, new_temp_dir(spark, "export"))


def tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write deduplicated ticks and return them with their occurrence counts."""
    return write_deduplicated(
        read_input(spark, data_dir, TICKS), PriceStore.scratch(spark)
    ).read()


def tick_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid ticks and return one row per tick and violated rule."""
    store = PriceStore.scratch(spark)
    ticks = read_with_inferred_schema(
        spark, resolve_input_path(spark, data_dir, TICKS), TICKS
    )
    logger.info("ticks that break each rule: %s", validate_ticks(ticks, store))
    quarantined = store.table(QUARANTINED_TICKS).read()
    return quarantined.select(
        "id", F.explode("broken_rules").alias("rule_name"), "symbol"
    )


def tick_archive_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive ticks in daily partitions and return summary statistics for each day."""
    return archive_days(read_input(spark, data_dir, TICKS), PriceStore.scratch(spark))


def tick_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire ticks before yesterday in a scratch copy and return counts by symbol and day."""
    ticks = read_input(spark, data_dir, TICKS)
    store = PriceStore.scratch(spark)
    store.ticks.append(ticks, regroup=False)
    for minutes, spec in STORED_CANDLES.items():
        store.candles(minutes).append(read_input(spark, data_dir, spec), regroup=False)
    added_candles = expire_ticks(
        store,
        add_clamped(floor_datetime(selection.get_max_timestamp(ticks), DAY), -DAY),
    )

    def select_counts(df: DataFrame, time_column: str, *count_exprs: str) -> DataFrame:
        return df.selectExpr(
            "symbol", f"CAST({time_column} AS DATE) AS event_date", *count_exprs
        )

    count_dfs = [
        select_counts(ticks, "event_time", "1 AS deleted_count"),
        select_counts(
            store.ticks.read(), "event_time", "-1 AS deleted_count", "1 AS kept_count"
        ),
    ]
    for minutes, candles in added_candles.items():
        count_exprs = f"1 AS added_{minutes}min", f"trade_count AS covered_{minutes}min"
        count_dfs.append(select_counts(candles.read(), "window_start", *count_exprs))
    count_columns = ["kept_count", "deleted_count"]
    count_columns += [
        f"{metric}_{minutes}min"
        for metric in ("added", "covered")
        for minutes in added_candles
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), count_dfs)
        .groupBy("symbol", "event_date")
        .agg(*[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_columns])
    )


def stream_tick_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the tick stream and return the distinct ticks that arrived on time."""
    store = PriceStore.scratch(spark)
    run_jobs([start_deduplication(stream_input(spark, data_dir, TICKS), store)])
    return store.read(DISTINCT_TICKS)


def stream_late_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the tick stream into on-time and late tables and return the late ticks."""
    store = PriceStore.scratch(spark)
    run_jobs(start_late_split(stream_input(spark, data_dir, TICKS), store))
    return store.read(LATE_TICKS).drop("price", "timestamp_ms", "volume")
