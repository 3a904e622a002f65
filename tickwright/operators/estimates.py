"""Approximate aggregates using mergeable sketches, which shuffle one summary per group and task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.decimals import AMOUNT
from tickwright.functions.times import HOUR, floor_time
from tickwright.operators.joins import LookupTable
from tickwright.operators.monitoring import LATENCY_PERCENTILES, with_latency
from tickwright.session import checkpoint_with_aggregates

PRICE_PERCENTILES = {"p05": 5, "p25": 25, "p50": 50, "p75": 75, "p95": 95}

# 2^14 HyperLogLog registers give a standard error of 0.8% and are near exact at low cardinality.
_SKETCH_BITS = 14
# Below this, a price with eight decimals has at most 15 digits and round-trips through a double.
_EXACT_DOUBLE_LIMIT = 10**7


def estimate_latency_percentiles(ticks: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate median and tail storage latency per symbol, with rank error up to ``1 / accuracy``."""
    fractions = [percent / 100 for percent in LATENCY_PERCENTILES.values()]
    estimates = F.percentile_approx("latency", fractions, accuracy)
    return (
        with_latency(ticks)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("tick_count"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(LATENCY_PERCENTILES)
            ],
        )
    )


def estimate_activity_counts(ticks: DataFrame) -> DataFrame:
    """Count ticks and estimate distinct symbols and price levels per hour and per day.

    Ticks are aggregated once into hourly sketches, which are unioned to produce the daily ones.
    """
    hour = F.col("hour")
    distinct_keys = {"active_symbols": ["symbol"], "price_levels": ["symbol", "price"]}
    periods = F.create_map(
        F.lit("hour"), hour, F.lit("day"), hour.cast("date").cast("timestamp_ntz")
    )
    return (
        ticks.groupBy(floor_time("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("tick_count"),
            *[
                F.hll_sketch_agg(F.xxhash64(*columns), _SKETCH_BITS).alias(name)
                for name, columns in distinct_keys.items()
            ],
        )
        .select(
            F.explode(periods).alias("grain", "period_start"),
            "tick_count",
            *distinct_keys,
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("tick_count").alias("tick_count"),
            *[
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in distinct_keys
            ],
        )
    )


def estimate_daily_price_quantiles(ticks: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate daily price quantiles per symbol.

    Each estimate is an observed price, with rank error up to ``1 / accuracy``.
    """
    group_keys = ["symbol", "event_date"]
    prices = ticks.select(
        "symbol", F.col("event_time").cast("date").alias("event_date"), "price"
    )
    price_as_double = F.col("price").cast("double")
    fractions = [percent / 100 for percent in PRICE_PERCENTILES.values()]
    estimates = F.percentile_approx(price_as_double, fractions, accuracy)
    quantiles, metrics = checkpoint_with_aggregates(
        prices.groupBy(*group_keys).agg(
            F.count("*").alias("tick_count"),
            *[
                estimates[index].alias(name)
                for index, name in enumerate(PRICE_PERCENTILES)
            ],
        ),
        largest=F.max(F.greatest(*[F.abs(name) for name in PRICE_PERCENTILES])),
    )
    if (metrics["largest"] or 0) < _EXACT_DOUBLE_LIMIT:
        return quantiles.withColumns(
            {name: F.col(name).cast(AMOUNT) for name in PRICE_PERCENTILES}
        )

    # The sketch stores doubles, so join very large estimates back to recover the exact prices.
    exact_prices = [
        F.min(F.when(price_as_double == F.col(name), F.col("price"))).alias(name)
        for name in PRICE_PERCENTILES
    ]
    return (
        LookupTable(quantiles)
        .join_to(prices, group_keys)
        .groupBy(*group_keys, "tick_count")
        .agg(*exact_prices)
    )
