"""Build the datasets for the market dashboard's charts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.decimals import (
    AMOUNT_SUM,
    format_dollars,
    exact_mean,
    integer_divide,
)
from tickwright.functions.times import DAY, HOUR, MINUTE, floor_time, timestamp_literal
from tickwright.operators.candles import (
    candle_columns,
    candles_from_summaries,
    merge_summaries,
    merge_aggregates,
    summarise,
    summary_aggregates,
)
from tickwright.operators.joins import LookupTable, lookup_join
from tickwright.operators.ordered import with_global_rank
from tickwright.operators.prices import latest_prices, filter_trailing_window
from tickwright.session import checkpoint_df, checkpoint_with_aggregates

SERIES_SPAN = HOUR
CANDLESTICK_SPAN = 6 * HOUR
ACTIVITY_SPAN = DAY
HISTOGRAM_BINS = 20

_CANDLE_PANELS = {
    f"candle_{name}": f"{name}_price" for name in ("open", "close", "high", "low")
}


def _latest_prices_as_of(ticks: DataFrame, now: datetime) -> DataFrame:
    return latest_prices(ticks.filter(F.col("event_time") <= timestamp_literal(now)))


def _filter_recent(candles: DataFrame, now: datetime, lookback: timedelta) -> DataFrame:
    return filter_trailing_window(candles, now, lookback, "window_start")


def current_price_tiles(
    ticks: DataFrame, now: datetime, lookback: timedelta = SERIES_SPAN
) -> DataFrame:
    """Return each symbol's latest price, both numeric and formatted as dollars.

    ``trend`` holds the one-minute closing prices in the lookback window.
    """
    closes = F.sort_array(F.collect_list(F.struct("window_start", "last.price")))
    trends = (
        _filter_recent(
            summarise(filter_trailing_window(ticks, now, lookback), 1), now, lookback
        )
        .groupBy("symbol")
        .agg(closes["price"].alias("trend"))
    )
    return (
        _latest_prices_as_of(ticks, now)
        .join(trends, "symbol", "left")
        .select(
            "symbol",
            "price",
            format_dollars(F.col("price")).alias("price_text"),
            F.coalesce("trend", F.array()).alias("trend"),
        )
    )


def price_series(
    candles: DataFrame, now: datetime, lookback: timedelta = SERIES_SPAN
) -> DataFrame:
    """Return the mean price per symbol and minute over the lookback window."""
    return (
        _filter_recent(candles, now, lookback)
        .groupBy("symbol", floor_time("window_start", MINUTE).alias("minute_start"))
        .agg(exact_mean("avg_price").alias("avg_price"))
    )


def volume_series(
    candles: DataFrame, now: datetime, lookback: timedelta = SERIES_SPAN
) -> DataFrame:
    """Return the total volume per symbol and minute over the lookback window."""
    return (
        _filter_recent(candles, now, lookback)
        .groupBy("symbol", floor_time("window_start", MINUTE).alias("minute_start"))
        .agg(F.sum("total_volume").alias("total_volume"))
    )


def candlesticks(
    candles: DataFrame,
    symbol: str,
    now: datetime,
    lookback: timedelta = CANDLESTICK_SPAN,
) -> DataFrame:
    """Return one symbol's high, low, mean open and mean close per recent five-minute bucket."""
    return (
        _filter_recent(candles.filter(F.col("symbol") == symbol), now, lookback)
        .groupBy(floor_time("window_start", 5 * MINUTE).alias("bucket_start"))
        .agg(
            F.max("high_price").alias("high_price"),
            F.min("low_price").alias("low_price"),
            exact_mean("open_price").alias("open_price"),
            exact_mean("close_price").alias("close_price"),
        )
    )


def recent_candles(
    candles: DataFrame, symbol: str, now: datetime, lookback: timedelta = SERIES_SPAN
) -> DataFrame:
    """Return one symbol's recent candles with a ``recency`` rank, where 1 is the latest.

    The lookback keeps the single window partition small.
    """
    recency_window = Window.partitionBy("symbol").orderBy(
        F.desc("window_start"), F.desc("id")
    )
    symbol_candles = _filter_recent(
        candles.filter(F.col("symbol") == symbol), now, lookback
    )
    return symbol_candles.select(
        F.row_number().over(recency_window).alias("recency"), *candles.columns
    )


def price_summary(ticks: DataFrame, page_size: int = 10) -> DataFrame:
    """Rank all symbols by latest price, descending, adding ``place`` and ``page_number``."""
    latest_ticks = latest_prices(ticks).select(
        "symbol", "price", "volume", "event_time"
    )
    page_number = integer_divide(F.col("place") - 1, page_size) + 1
    return with_global_rank(latest_ticks, "price", "symbol").withColumn(
        "page_number", page_number.cast("int")
    )


def _price_bin_index(num_bins: int) -> Column:
    """Return the 1-based bin index of ``price`` in equal-width bins from ``low`` to ``high``."""
    price = F.col("price")
    low = F.col("low")
    high = F.col("high")
    bin_index = integer_divide((price - low) * num_bins, high - low) + 1
    return (
        F.when(low == high, 1)
        .when(price == high, num_bins)
        .otherwise(bin_index)
        .cast("int")
    )


def price_histogram(ticks: DataFrame, num_bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Build an equal-width price histogram for each symbol, including empty bins.

    A symbol whose prices are all equal has a single bin.
    """
    low = F.col("low")
    high = F.col("high")
    bin_number = F.col("bin_number")
    price_ranges = ticks.groupBy("symbol").agg(
        F.min("price").alias("low"), F.max("price").alias("high")
    )
    symbol_bin_count = F.when(low == high, 1).otherwise(num_bins)

    def get_bin_edge(index: Column) -> Column:
        return (low + (high - low) * index / num_bins).cast("double")

    return (
        lookup_join(ticks, price_ranges, ["symbol"])
        .groupBy(
            "symbol", "low", "high", _price_bin_index(num_bins).alias("bin_number")
        )
        .count()
        .groupBy("symbol", "low", "high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(bin_number, "count"))).alias(
                "counts"
            )
        )
        .withColumn("bin_number", F.explode(F.sequence(F.lit(1), symbol_bin_count)))
        .select(
            "symbol",
            bin_number,
            get_bin_edge(bin_number - 1).alias("bin_low"),
            get_bin_edge(bin_number).alias("bin_high"),
            F.coalesce(F.try_element_at("counts", bin_number), F.lit(0)).alias(
                "tick_count"
            ),
        )
    )


def activity_heatmap(
    candles: DataFrame, now: datetime, lookback: timedelta = ACTIVITY_SPAN
) -> DataFrame:
    """Return the tick count per symbol and hour over the lookback window."""
    return (
        _filter_recent(candles, now, lookback)
        .groupBy("symbol", floor_time("window_start", HOUR).alias("hour_start"))
        .agg(F.sum("trade_count").alias("trade_count"))
    )


def activity_by_hour_of_day(candles: DataFrame) -> DataFrame:
    """Pivot tick counts to one row per symbol, with hour-of-day columns ``h00`` to ``h23``."""
    hours = range(24)
    pivoted = (
        candles.withColumn("hour", F.hour("window_start"))
        .groupBy("symbol")
        .pivot("hour", list(hours))
        .agg(F.sum("trade_count"))
    )
    return pivoted.toDF("symbol", *[f"h{hour:02d}" for hour in hours]).fillna(0)


def _unpivot_panels(rows: DataFrame, bucket: str, **panel_columns: str) -> DataFrame:
    """Unpivot ``rows`` into ``panel`` and ``amount``, given each panel's source column."""
    keys = [name for name in ("filter_id", "symbol") if name in rows.columns]
    value_columns = [
        F.col(column).cast(AMOUNT_SUM).alias(panel)
        for panel, column in panel_columns.items()
    ]
    wide = rows.select(*keys, F.col(bucket).alias("bucket"), *value_columns)
    return wide.unpivot([*keys, "bucket"], list(panel_columns), "panel", "amount")


def dashboard_panels(
    ticks: DataFrame, now: datetime, featured_symbol: str
) -> DataFrame:
    """Build all panels as of ``now`` in long format: ``panel``, ``symbol``, ``bucket``, ``amount``.

    All time series are computed in one pass over the last day's ticks. The candlestick panels cover
    only ``featured_symbol``.
    """
    minute_summaries = checkpoint_df(
        summarise(filter_trailing_window(ticks, now, ACTIVITY_SPAN), 1)
    )
    featured_summaries = minute_summaries.filter(F.col("symbol") == featured_symbol)
    latest_ticks = _latest_prices_as_of(ticks, now)

    panel_dfs = [
        _unpivot_panels(
            latest_ticks, "event_time", current_price="price", current_volume="volume"
        ),
        _unpivot_panels(
            _filter_recent(
                candles_from_summaries(minute_summaries, 1, 1), now, SERIES_SPAN
            ),
            "window_start",
            price_series="avg_price",
            volume_series="total_volume",
        ),
        _unpivot_panels(
            _filter_recent(
                candles_from_summaries(featured_summaries, 1, 5), now, CANDLESTICK_SPAN
            ),
            "window_start",
            **_CANDLE_PANELS,
        ),
        _unpivot_panels(
            merge_summaries(_filter_recent(minute_summaries, now, ACTIVITY_SPAN), 60),
            "window_start",
            activity="trade_count",
        ),
    ]
    return reduce(DataFrame.unionByName, panel_dfs).select(
        "panel", "symbol", "bucket", "amount"
    )


class _TimeSegments:
    """Ticks bucketed into non-overlapping time segments, identified by ``day`` and ``start``.

    Segments are split at midnight and at every filter's range bounds, so each lies entirely inside
    or outside a filter's range. Ticks are aggregated once per segment, even when filters overlap.
    """

    def __init__(self, ticks: DataFrame, filters: DataFrame) -> None:
        day = F.col("day")
        event_date = F.col("event_time").cast("date")
        boundaries_by_day = (
            filters.select(F.explode(F.array("range_start", "range_end")).alias("cut"))
            .groupBy(F.col("cut").cast("date").alias("day"))
            .agg(F.collect_set("cut").alias("cuts"))
        )
        last_boundary = F.array_max(
            F.filter("cuts", lambda boundary: boundary <= F.col("event_time"))
        )
        dated_ticks = lookup_join(
            ticks.withColumn("day", event_date), boundaries_by_day, ["day"], "left"
        )
        self.ticks = dated_ticks.withColumn(
            "start", F.coalesce(last_boundary, day.cast("timestamp_ntz"))
        )

        tick_days, day_bounds = checkpoint_with_aggregates(
            ticks.select(event_date.alias("day")).distinct(),
            first=F.min(F.unix_date(day)),
            last=F.max(F.unix_date(day)),
        )
        range_start_day, range_end_day = (
            F.unix_date(F.col(f"range_{bound}").cast("date"))
            for bound in ("start", "end")
        )
        first_day = F.greatest(range_start_day, F.lit(day_bounds["first"] or 0))
        last_day = F.least(range_end_day, F.lit(day_bounds["last"] or 0))
        self._filter_days = LookupTable(
            filters.filter(first_day <= last_day)
            .withColumn("day", F.explode(F.sequence(first_day, last_day)))
            .withColumn("day", F.date_from_unix_date(day))
            .join(tick_days, "day", "left_semi")
        )

    def by_filter(
        self, *aggregates: Column, also_by: Collection[Column] = ()
    ) -> DataFrame:
        """Aggregate ticks by symbol, segment and ``also_by``, then join to each matching filter."""
        segment_start = F.col("start")
        matches_all_symbols = F.col("symbols").isNull() | (F.size("symbols") == 0)
        segment_stats = self.ticks.groupBy(
            *also_by, segment_start, "day", "symbol"
        ).agg(*aggregates)
        return (
            self._filter_days.join_to(segment_stats, ["day"])
            .filter(
                F.col("range_start").isNull() | (F.col("range_start") <= segment_start)
            )
            .filter(F.col("range_end").isNull() | (segment_start < F.col("range_end")))
            .filter(matches_all_symbols | F.array_contains("symbols", F.col("symbol")))
        )


def filter_slices(ticks: DataFrame, filters: DataFrame) -> DataFrame:
    """Return the tick count and the min, max and last price per saved filter and symbol."""
    segment_summaries = _TimeSegments(ticks, filters).by_filter(*summary_aggregates())
    return segment_summaries.groupBy("filter_id", "symbol").agg(
        F.sum("trade_count").alias("tick_count"),
        F.min("low_price").alias("min_price"),
        F.max("high_price").alias("max_price"),
        F.max("last")["price"].alias("last_price"),
    )


def filtered_panels(
    ticks: DataFrame, filters: DataFrame, panel_prefix: str | None = None
) -> DataFrame:
    """Build all panels for each filter, in the dashboard's long format plus ``filter_id``.

    Ticks are restricted only by the filter's symbols and time range. ``panel_prefix`` selects the
    panels whose names start with it, such as ``candle`` or ``bin``.
    """
    segments = _TimeSegments(ticks, filters)
    keys = ["filter_id", "symbol"]
    minute_start = floor_time("event_time", MINUTE).alias("window_start")
    segment_summaries = segments.by_filter(
        *summary_aggregates(of_last=["volume"]), also_by=[minute_start]
    )
    minute_summaries = checkpoint_df(
        segment_summaries.groupBy("window_start", *keys).agg(*merge_aggregates())
    )

    def downsample(interval: timedelta) -> DataFrame:
        window_start = floor_time("window_start", interval).alias("window_start")
        return minute_summaries.groupBy(window_start, *keys).agg(*merge_aggregates())

    overall_summaries = checkpoint_df(
        minute_summaries.groupBy(keys).agg(*merge_aggregates())
    )
    price_ranges = overall_summaries.selectExpr(
        *keys, "low_price AS low", "high_price AS high", "last.event_time"
    )
    price_counts = segments.by_filter(
        F.count("*").alias("ticks"), also_by=[F.col("price")]
    )
    bin_name = F.concat(F.lit("bin_"), _price_bin_index(HISTOGRAM_BINS)).alias("panel")
    panel_dfs = [
        _unpivot_panels(
            overall_summaries,
            "last.event_time",
            current_price="last.price",
            current_volume="last.volume",
        ),
        _unpivot_panels(
            minute_summaries.select("filter_id", *candle_columns(1)),
            "window_start",
            price_series="avg_price",
            volume_series="total_volume",
        ),
        _unpivot_panels(
            downsample(5 * MINUTE).select("filter_id", *candle_columns(5)),
            "window_start",
            **_CANDLE_PANELS,
        ),
        _unpivot_panels(downsample(HOUR), "window_start", activity="trade_count"),
        lookup_join(price_counts, price_ranges, keys)
        .groupBy(*keys, bin_name, F.col("event_time").alias("bucket"))
        .agg(F.sum("ticks").cast(AMOUNT_SUM).alias("amount")),
    ]
    rows = reduce(DataFrame.unionByName, panel_dfs).filter(
        F.col("panel").startswith(panel_prefix or "")
    )
    return rows.select("filter_id", "panel", "symbol", "bucket", "amount")
