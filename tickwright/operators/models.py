"""Lightweight market models: range forecasting, regime clustering and anomaly detection."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwright.functions.decimals import relative_change
from tickwright.functions.times import EPOCH, timestamp_literal, seconds
from tickwright.operators.candles import roll_up
from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import assign_range_blocks, with_rolling_aggregates
from tickwright.schemas import (
    CANDLE_KEY,
    CANDLE_ORDER,
    CANDLE_SERIES_ORDER,
    TICK_ORDER,
    TICK_SERIES_ORDER,
)
from tickwright.session import checkpoint_df, checkpoint_with_aggregates

_RANGE_LOOKBACKS = (1, 5, 20)

# Minimum baseline spread per signal, which avoids dividing by zero for a constant series.
_MIN_BASELINE_SPREAD = {"price": 1e-4, "volume": 1e-3, "rhythm": 0.1}
_BASELINE_QUANTILES = [0.02, 0.5, 0.98]
_ANOMALY_THRESHOLD = 5.0


def forecast_ranges(candles: DataFrame, holdout_divisor: int = 5) -> DataFrame:
    """Forecast the relative high-low range of the latest candles from each symbol's history.

    The latest ``1 / holdout_divisor`` of the window starts is held out and returned. The rest is
    used to fit a linear regression on rolling means. Ranges are square-root transformed so that
    outliers contribute without dominating the model or subsequent forecasts. Falls back to the
    previous range when there is no training data.
    """
    low = F.col("low_price")
    high = F.col("high_price")
    start = F.col("window_start")
    ranges = candles.filter((low > 0) & (low <= high)).select(
        *CANDLE_SERIES_ORDER, relative_change(high, low).alias("actual_range")
    )
    is_training = start < timestamp_literal(_get_holdout_start(ranges, holdout_divisor))
    features = [f"mean_of_{lookback}" for lookback in _RANGE_LOOKBACKS]

    def build_lag_features(window: WindowSpec) -> dict[str, Column]:
        means = [
            F.avg("label").over(window.rowsBetween(-lookback, -1))
            for lookback in _RANGE_LOOKBACKS
        ]
        return {
            "previous_range": F.lag("actual_range").over(window),
            **dict(zip(features, means)),
        }

    labelled = ranges.withColumn("label", F.sqrt("actual_range"))
    examples, stats = checkpoint_with_aggregates(
        with_rolling_aggregates(
            assign_range_blocks(labelled, CANDLE_SERIES_ORDER),
            ["symbol"],
            CANDLE_ORDER,
            max(_RANGE_LOOKBACKS),
            build_lag_features,
        ).filter(F.col("position") > 1),
        training_rows=F.count_if(is_training),
    )
    forecast = F.col("previous_range")
    if stats["training_rows"]:
        vectors = examples.withColumn("features", array_to_vector(F.array(*features)))
        model = LinearRegression(solver="normal", regParam=1e-6).fit(
            vectors.filter(is_training)
        )
        feature_weights = zip(model.coefficients.tolist(), features)
        sqrt_forecast = model.intercept + sum(
            weight * F.col(name) for weight, name in feature_weights
        )
        # Correct the back-transformation bias: E[X^2] = E[X]^2 + Var(X).
        forecast = (
            F.greatest(sqrt_forecast, F.lit(0.0)) ** 2 + model.summary.meanSquaredError
        )
    return examples.filter(~is_training).select(
        *CANDLE_KEY, "actual_range", "previous_range", forecast.alias("predicted_range")
    )


def _get_holdout_start(candles: DataFrame, holdout_divisor: int) -> datetime:
    """Return the first of the latest ``ceil(n / holdout_divisor)`` distinct window starts."""
    starts = checkpoint_df(candles.select("window_start").distinct())
    day = F.col("window_start").cast("date")
    daily_counts = sorted(starts.groupBy(day).count().collect(), reverse=True)
    remaining = -(-sum(count for _, count in daily_counts) // holdout_divisor)
    for date, count in daily_counts:
        if remaining <= count:
            latest_starts = starts.filter(day == date.isoformat()).orderBy(
                F.desc("window_start")
            )
            return latest_starts.limit(remaining).agg(F.min("window_start")).first()[0]
        remaining -= count
    return EPOCH


def cluster_hourly_regimes(
    candles: DataFrame, num_regimes: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster hourly candles with k-means on their standardised price range and change.

    Regimes are numbered by ascending price range, so 0 is the least volatile.
    """
    low = F.col("low_price")
    high = F.col("high_price")
    open_price = F.col("open_price")
    features = ["price_range", "price_change"]
    hourly_features, stats = checkpoint_with_aggregates(
        roll_up(candles.filter((low > 0) & open_price.between(low, high)), 60).select(
            "symbol",
            F.col("window_start").alias("hour_start"),
            ((high - low).cast("double") / open_price.cast("double")).alias(
                "price_range"
            ),
            relative_change(F.col("close_price"), open_price).alias("price_change"),
        ),
        **{f"mean_{name}": F.avg(name) for name in features},
        **{f"spread_{name}": F.stddev_pop(name) for name in features},
    )
    standardised = [
        (F.col(name) - stats[f"mean_{name}"]) / stats[f"spread_{name}"]
        for name in features
        if stats[f"spread_{name}"]
    ]
    if not standardised:
        return hourly_features.withColumn("regime", F.lit(0))

    vectors = hourly_features.withColumn(
        "features", array_to_vector(F.array(*standardised))
    )
    model = KMeans(k=num_regimes, seed=seed, maxIter=100, tol=5e-3).fit(vectors)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    regime_ids = [sorted(centroids).index(centroid) for centroid in centroids]
    return model.transform(vectors).select(
        *hourly_features.columns, F.lit(regime_ids)[F.col("prediction")].alias("regime")
    )


def _signed_log(col_name: str) -> Column:
    """Apply a signed log transform that stays finite for zero and negative values."""
    return F.signum(col_name) * F.log1p(F.abs(col_name) * 1e8)


def score_anomalies(ticks: DataFrame) -> DataFrame:
    """Score each tick's price change, volume change and time gap against its symbol's baseline.

    A score of 1 is the boundary of the interval containing 96% of the symbol's ticks. ``score`` is
    the maximum of the three scores, and ``is_anomaly`` flags scores above 5. Scores are normalised
    per symbol, so the threshold is independent of volatility. Changes are measured against the
    median of the previous three ticks, so the reversion after a spike is not also flagged.
    """
    levels = ticks.select(
        "id",
        "symbol",
        "event_time",
        "price",
        *[_signed_log(name).alias(f"{name}_level") for name in ("price", "volume")],
    )

    def build_signals(window: WindowSpec) -> dict[str, Column]:
        def subtract_rolling_median(level_col: str) -> Column:
            lag1, lag2, lag3 = (
                F.lag(level_col, offset).over(window) for offset in (1, 2, 3)
            )
            median = F.greatest(
                F.least(lag1, lag2), F.least(F.greatest(lag1, lag2), lag3)
            )
            return F.col(level_col) - median

        time_gap = F.col("event_time") - F.lag("event_time").over(window)
        return {
            "price_signal": subtract_rolling_median("price_level"),
            "volume_signal": subtract_rolling_median("volume_level"),
            "rhythm_signal": F.sqrt(seconds(time_gap)),
        }

    signals = checkpoint_df(
        with_rolling_aggregates(
            assign_range_blocks(levels, TICK_SERIES_ORDER),
            ["symbol"],
            TICK_ORDER,
            3,
            build_signals,
        ).drop("price_level", "volume_level", "position")
    )
    baselines = signals.groupBy("symbol").agg(
        *[
            F.percentile_approx(f"{name}_signal", _BASELINE_QUANTILES, 1000).alias(
                f"usual_{name}"
            )
            for name in _MIN_BASELINE_SPREAD
        ]
    )

    def score_signal(name: str) -> Column:
        low, median, high = (F.col(f"usual_{name}")[index] for index in range(3))
        deviation = F.col(f"{name}_signal") - median
        spread = F.when(deviation < 0, median - low).otherwise(high - median)
        scaled = F.abs(deviation) / F.greatest(
            spread, F.lit(_MIN_BASELINE_SPREAD[name])
        )
        return F.coalesce(scaled, F.lit(0.0)).alias(f"{name}_score")

    return (
        lookup_join(signals, baselines, ["symbol"])
        .select(
            "id",
            "symbol",
            "event_time",
            "price",
            *map(score_signal, _MIN_BASELINE_SPREAD),
        )
        .withColumn(
            "score", F.greatest(*[f"{name}_score" for name in _MIN_BASELINE_SPREAD])
        )
        .withColumn("is_anomaly", F.col("score") > _ANOMALY_THRESHOLD)
    )
