"""Per-symbol time series for charts: forward fill, volume changes, averages and volatility."""

from __future__ import annotations

import math
import sys
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions.decimals import relative_change, integer_divide
from tickwright.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    add_minutes,
    interval_literal,
    floor_datetime,
    floor_time,
    interval_to_micros,
    timestamp_literal,
    interval_to_seconds,
)
from tickwright.operators.candles import group_by_window, summarise
from tickwright.operators.ordered import (
    BLOCK_COLUMN,
    previous_value,
    preceding_rows_frame,
    assign_daily_blocks,
    assign_range_blocks,
    with_row_number,
    with_running_aggregates,
    with_rolling_aggregates,
)
from tickwright.schemas import (
    CANDLE_KEY,
    CANDLE_ORDER,
    CANDLE_SERIES_ORDER,
    TICK_ORDER,
    TICK_SERIES_ORDER,
)

_HOUR_KEY = ("symbol", "hour_start")


def forward_fill_minutes(
    ticks: DataFrame, now: datetime, max_idle_minutes: int = 60
) -> DataFrame:
    """Return 1-minute closes up to ``now``, forward-filled for at most ``max_idle_minutes``."""
    start = F.col("window_start")
    last_minute = timestamp_literal(floor_datetime(now, MINUTE))
    closes = summarise(ticks, 1).filter(start <= last_minute)

    # Replicate a close into the previous time bucket if it could end a fill that starts there.
    bucket_size = max(DAY, max_idle_minutes * MINUTE)
    next_start = F.lead(start).over(
        Window.partitionBy("symbol", "stretch").orderBy(start)
    )
    fill_end = F.least(
        add_minutes(next_start, -1), add_minutes(start, max_idle_minutes), last_minute
    )
    idle_minutes = F.col("idle_minutes")
    return (
        closes.select(
            *CANDLE_KEY, F.col("last.price").alias("close_price"), "trade_count"
        )
        .withColumn("own", floor_time(start, bucket_size))
        .withColumn(
            "earlier", floor_time(add_minutes(start, -max_idle_minutes), bucket_size)
        )
        .withColumn("stretch", F.explode(F.array_distinct(F.array("own", "earlier"))))
        .withColumn(
            "fills",
            integer_divide(interval_to_seconds(fill_end - start), 60).cast("int"),
        )
        .filter(F.col("stretch") == F.col("own"))
        .withColumn("idle_minutes", F.explode(F.sequence(F.lit(0), "fills")))
        .select(
            "symbol",
            add_minutes(start, idle_minutes).alias("window_start"),
            "close_price",
            F.when(idle_minutes == 0, F.col("trade_count"))
            .otherwise(0)
            .alias("trade_count"),
            idle_minutes,
        )
    )


def compute_volume_changes(ticks: DataFrame, minutes: int = 5) -> DataFrame:
    """Return each window's closing 24-hour volume and its change from the previous close.

    Tick volume is a rolling 24-hour total, so summing it would count each trade many times.
    """
    closes = group_by_window(ticks.filter(F.col("volume").isNotNull()), minutes).agg(
        F.max_by("volume", F.struct(*TICK_ORDER)).alias("closing_volume")
    )
    volume = F.col("closing_volume")
    return with_running_aggregates(
        assign_daily_blocks(closes, "window_start"),
        ["symbol"],
        ["window_start"],
        before=previous_value(volume),
    ).select(*CANDLE_KEY, volume, (volume - F.col("before")).alias("volume_change"))


def _assign_hourly_blocks(ticks: DataFrame) -> tuple[DataFrame, WindowSpec, WindowSpec]:
    """Return ticks in blocks per symbol and hour, plus in-block and cross-block window specs."""
    blocks = assign_range_blocks(
        ticks.select(*TICK_SERIES_ORDER, "price"), TICK_SERIES_ORDER
    )
    return (
        blocks.withColumn("hour_start", floor_time("event_time", HOUR)),
        Window.partitionBy("hour_start", BLOCK_COLUMN, "symbol").orderBy(*TICK_ORDER),
        Window.partitionBy(*_HOUR_KEY).orderBy(BLOCK_COLUMN),
    )


def compute_time_weighted_prices(ticks: DataFrame) -> DataFrame:
    """Compute the time-weighted average price (TWAP) per symbol and hour."""
    blocks, in_block, across_blocks = _assign_hourly_blocks(ticks)
    hour_end = F.col("hour_start") + interval_literal(HOUR)

    def weight_price(price_col: str, start_col: str, end: Column) -> Column:
        return F.col(price_col) * interval_to_micros(end - F.col(start_col)).cast(
            "decimal(10,0)"
        )

    # A block's last price applies until the next block starts or the hour ends.
    block_end = F.coalesce(F.lead("first_time").over(across_blocks), hour_end)
    covered_micros = interval_to_micros(hour_end - F.min("first_time"))
    weighted_sum = F.coalesce(F.sum("inner_area"), F.lit(0)) + F.sum("last_area")
    return (
        blocks.withColumn("until", F.lead("event_time").over(in_block))
        .groupBy(*_HOUR_KEY, BLOCK_COLUMN)
        .agg(
            F.sum(weight_price("price", "event_time", F.col("until")))
            .cast("double")
            .alias("inner_area"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.max(F.when(F.col("until").isNull(), F.col("price"))).alias("last_price"),
        )
        .withColumn(
            "last_area",
            weight_price("last_price", "last_time", block_end).cast("double"),
        )
        .groupBy(*_HOUR_KEY)
        .agg(
            covered_micros.alias("covered_micros"),
            (weighted_sum / covered_micros).alias("weighted_price"),
        )
    )


def compute_hourly_volatility(ticks: DataFrame) -> DataFrame:
    """Compute realised volatility and maximum drawdown per symbol and hour from positive prices."""
    blocks, in_block, across_blocks = _assign_hourly_blocks(
        ticks.filter(F.col("price") > 0)
    )
    price = F.col("price")
    next_price = F.col("next_price")

    # ``greatest`` and ``least`` skip nulls, so both metrics are 0 when there is no adjacent row.
    def squared_return(later: Column, earlier: Column) -> Column:
        log_return = F.log1p(
            relative_change(F.greatest(later, earlier), F.least(later, earlier))
        )
        return log_return * log_return

    def drawdown(low: Column, peak: Column) -> Column:
        return F.abs(relative_change(low, F.greatest(peak, low)))

    previous_peak = F.max("high").over(preceding_rows_frame(across_blocks))
    return (
        blocks.withColumns(
            {
                "next_price": F.lead(price).over(in_block),
                "peak": F.max(price).over(
                    in_block.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "number": F.row_number().over(in_block),
            }
        )
        .groupBy(*_HOUR_KEY, BLOCK_COLUMN)
        .agg(
            F.count("*").alias("tick_count"),
            F.sum(squared_return(next_price, price)).alias("inner_variance"),
            F.max(drawdown(price, F.col("peak"))).alias("inner_fall"),
            F.min_by(price, "number").alias("open"),
            F.max_by(price, "number").alias("close"),
            F.max(price).alias("high"),
            F.min(price).alias("low"),
        )
        .withColumns(
            {
                "step_variance": squared_return(
                    F.col("open"), F.lag("close").over(across_blocks)
                ),
                "step_fall": drawdown(F.col("low"), previous_peak),
            }
        )
        .groupBy(*_HOUR_KEY)
        .agg(
            F.sum("tick_count").alias("tick_count"),
            F.sqrt(F.sum(F.col("inner_variance") + F.col("step_variance"))).alias(
                "volatility"
            ),
            F.max(F.greatest("inner_fall", "step_fall")).alias("max_drawdown"),
        )
    )


def _get_positive_closes(candles: DataFrame) -> DataFrame:
    closes = candles.filter(F.col("close_price") > 0).select(
        *CANDLE_SERIES_ORDER, "close_price"
    )
    closes = closes.withColumn("close", F.col("close_price").cast("double"))
    return assign_range_blocks(closes, CANDLE_SERIES_ORDER)


def compute_moving_average_bands(
    candles: DataFrame, window_size: int = 20, deviations: float = 2
) -> DataFrame:
    """Compute a moving average and Bollinger Bands of the last ``window_size`` positive closes."""

    def build_aggregates(window: WindowSpec) -> dict[str, Column]:
        rolling_window = window.rowsBetween(1 - window_size, 0)
        return {
            "moving_average": F.avg("close").over(rolling_window),
            "width": deviations * F.stddev_pop("close").over(rolling_window),
        }

    average = F.col("moving_average")
    width = F.col("width")
    return (
        with_rolling_aggregates(
            _get_positive_closes(candles),
            ["symbol"],
            CANDLE_ORDER,
            window_size - 1,
            build_aggregates,
        )
        .filter(F.col("position") >= window_size)
        .select(
            *CANDLE_KEY,
            "close_price",
            average,
            (average - width).alias("lower_band"),
            (average + width).alias("upper_band"),
        )
    )


def compute_exponential_averages(
    candles: DataFrame, spans: Mapping[str, int]
) -> DataFrame:
    """Compute an exponential moving average (EMA) of positive closes for each entry in ``spans``.

    With decay ``d = 1 - 2 / (span + 1)``, the EMA at step ``k`` is ``d^k`` times a running sum of
    weighted closes divided by ``d^step``, so a window function can compute it. The series is split
    into runs short enough that ``d^-step`` does not overflow. Each run's sum is carried over to
    later runs until its weight underflows a double.
    """
    if min(spans.values()) < 2:
        raise ValueError("a span must cover at least two candles")
    decays = {name: 1 - 2 / (span + 1) for name, span in spans.items()}
    run_length = min(4096, int(math.log(1e-200) / math.log(min(decays.values()))))
    max_run_offset = math.ceil(
        math.log(sys.float_info.min) / math.log(max(decays.values())) / run_length
    )

    position = F.col("position")
    step = F.col("step")
    run_offset = F.col("ahead")
    terms = {
        name: F.when(position == 1, 1.0).otherwise(1 - decay)
        * F.col("close")
        / F.pow(decay, step)
        for name, decay in decays.items()
    }
    runs = (
        with_row_number(
            _get_positive_closes(candles), ["symbol"], CANDLE_ORDER, "position"
        )
        .withColumns(
            {"run": integer_divide(position, run_length), "step": position % run_length}
        )
        .withColumns(terms)
        .select(*CANDLE_KEY, "close_price", "run", "step", *decays)
    )
    carryover = (
        runs.groupBy("symbol", "run")
        .agg(*[F.sum(name).alias(name) for name in decays])
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(max_run_offset))))
        .select(
            "symbol",
            (F.col("run") + run_offset).alias("run"),
            (-run_offset).alias("step"),
            *[
                (
                    F.col(name)
                    * decay**run_length
                    * F.pow(decay**run_length, run_offset - 1)
                ).alias(name)
                for name, decay in decays.items()
            ],
        )
    )
    cumulative_window = (
        Window.partitionBy("symbol", "run")
        .orderBy(step)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    averages = {
        name: F.sum(name).over(cumulative_window) * F.pow(decay, step)
        for name, decay in decays.items()
    }
    return (
        runs.unionByName(carryover, allowMissingColumns=True)
        .withColumns(averages)
        .filter(step >= 0)
        .select(*CANDLE_KEY, "close_price", *decays)
    )
