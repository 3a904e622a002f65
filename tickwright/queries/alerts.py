"""Reports on price alerts and anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwright.operators import alerts
from tickwright.operators.clipping import find_price_outliers
from tickwright.operators.models import score_anomalies
from tickwright.operators.move_alerts import detect_move_alerts
from tickwright.plans.dashboard import check_alerts
from tickwright.schemas import ALERT_RULES, CROSSINGS, TICKS
from tickwright.sources.inputs import read_input, stream_input
from tickwright.sources.store import PriceStore
from tickwright.streaming.alerts import finish_crossing_alerts, start_crossing_alerts
from tickwright.streaming.runtime import run_jobs


def _read_rules_and_ticks(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, ALERT_RULES), read_input(spark, data_dir, TICKS)


def price_alert_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every rule against the latest prices, queue notifications and return the statuses."""
    return check_alerts(
        *_read_rules_and_ticks(spark, data_dir), PriceStore.scratch(spark)
    )


def alert_threshold_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each rule, returning its hit count, first and last hit times and extreme price."""
    return alerts.threshold_hits(*_read_rules_and_ticks(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group threshold breaches into episodes with a start time, clear time and extreme price."""
    return alerts.episodes(*_read_rules_and_ticks(spark, data_dir))


def alert_crossing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all historical threshold crossings, including late ticks, to audit the live alerts."""
    rules, ticks = _read_rules_and_ticks(spark, data_dir)
    prices = ticks.select("id", "symbol", "event_time", "price")
    return alerts.crossings(alerts.get_valid_rules(rules), prices)


def stream_alert_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming alert job over all ticks and return the threshold crossings."""
    store = PriceStore.scratch(spark)
    rules = read_input(spark, data_dir, ALERT_RULES)
    run_jobs(
        [start_crossing_alerts(stream_input(spark, data_dir, TICKS), rules, store)]
    )
    finish_crossing_alerts(rules, store)
    return store.table(CROSSINGS).read().drop("created_at")


def price_move_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticks whose price has moved 1% since the symbol's previous move alert."""
    return detect_move_alerts(read_input(spark, data_dir, TICKS))


def bad_price_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per symbol and day by clipping iteratively until none remain."""
    return find_price_outliers(read_input(spark, data_dir, TICKS))


def tick_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each tick against its symbol's typical price moves, volume moves and tick intervals."""
    return score_anomalies(read_input(spark, data_dir, TICKS))
