"""Test the output that batch jobs write to the store, including on reruns."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.builders import (
    START,
    amount,
    at,
    candle,
    message,
    make_topic_record,
    create_dataframe,
    tick,
)
from tests.comparison import assert_same_rows
from tickwright.plans import ticks as tick_jobs
from tickwright.plans.dashboard import check_alerts, refresh_dashboard
from tickwright.plans.store import create_store, refused_rows
from tickwright.schemas import (
    ALERT_RULES,
    CLEAN_TICKS,
    DASHBOARD_PANELS,
    NOTIFICATIONS,
    QUARANTINED_TICKS,
    REJECTED_MESSAGES,
    STORED_CANDLES,
    TICKS,
    TOPIC_RECORDS,
)
from tickwright.sources.tables import Table


@pytest.fixture
def ticks(spark):
    """Return two ticks per minute for twenty minutes, each with a price equal to its ID."""
    return create_dataframe(
        spark, TICKS, [tick(i, at(seconds=30 * i), i) for i in range(40)]
    )


def _store_candles(store, *window_starts, minutes: int = 1) -> None:
    rows = [
        candle(i, start, 99, trade_count=99) for i, start in enumerate(window_starts)
    ]
    store.candles(minutes).append(
        create_dataframe(store.spark, STORED_CANDLES[minutes], rows)
    )


def _assert_counts(store, minutes: int, counts_by_minute: dict[int, int]) -> None:
    expected = [
        (at(minutes=minute), count) for minute, count in counts_by_minute.items()
    ]
    assert_same_rows(
        store.candles(minutes).read().select("window_start", "trade_count"), expected
    )


def test_create_store_rejects_invalid_rows_and_is_idempotent(spark, store):
    rows = [
        tick(1, START, 1),
        tick(1, START, 2),
        tick(2, START, None),
        tick(3, START, 1, "L" * 21),
    ]
    ticks = create_dataframe(spark, TICKS, rows)
    candles = {
        1: create_dataframe(
            spark, STORED_CANDLES[1], [candle(2, START, 2), candle(1, START, 1)]
        )
    }

    assert list(create_store(store, ticks, candles).values()) == [1, 1, 0]
    assert list(create_store(store, ticks, candles).values()) == [0, 0, 0]

    reasons = refused_rows(store, store.ticks).read().select("reason")
    assert_same_rows(reasons, [("repeated_id",), ("missing_value",), ("long_symbol",)])
    reasons = refused_rows(store, store.candles(1)).read().select("reason")
    assert_same_rows(reasons, [("repeated_symbol_window_start",)])
    join_sql = "SELECT price, close_price FROM latest_prices JOIN stored_candles_1min USING (symbol)"
    assert_same_rows(spark.sql(join_sql), [(1, 1)])


def test_replay_topic_is_idempotent(spark, ticks, store):
    store.ticks.append(ticks)
    payloads = [message(tick(0, START, 5)), message(tick(0, at(hours=1), 6)), "broken"]
    records = create_dataframe(
        spark,
        TOPIC_RECORDS,
        [make_topic_record(*args) for args in enumerate(payloads)] * 2,
    )

    [inserted] = tick_jobs.replay_topic(records, store).read().collect()
    assert inserted.price == 6 and inserted.id > 39 and inserted.created_at
    assert tick_jobs.replay_topic(records, store).count == 0
    assert_same_rows(store.read(REJECTED_MESSAGES).select("payload"), [("broken",)])


def test_triggered_alert_notifies_once_per_tick(spark, ticks, store):
    rule = {"rule_id": 1, "symbol": "AAA", "comparator": ">", "threshold": amount(30)}
    rules = create_dataframe(
        spark, ALERT_RULES, [rule, rule | {"rule_id": 2, "comparator": "<"}]
    )
    for snapshot in (ticks.filter("id < 35"), ticks, ticks):
        check_alerts(rules, snapshot, store)
    assert_same_rows(
        store.read(NOTIFICATIONS).select("rule_id", "tick_id"), [(1, 34), (1, 39)]
    )


def test_dashboard_refresh_overwrites_all_panels_as_of_given_time(ticks, store):
    for as_of in (at(minutes=19), at(minutes=2)):
        refresh_dashboard(ticks, store, as_of, "AAA")
    assert store.read(DASHBOARD_PANELS).agg(F.max("bucket")).first()[0] == at(minutes=2)


def test_validation_splits_ticks_into_clean_and_quarantined(spark, store):
    rows = [tick(1, START, 1), tick(2, START, 0, "lower"), tick(3, START, None)]
    counts = tick_jobs.validate_ticks(create_dataframe(spark, TICKS, rows), store)
    assert {rule for rule in counts if counts[rule]} == {
        "bad_symbol",
        "bad_price",
        "missing_value",
    }
    assert_same_rows(store.read(CLEAN_TICKS).select("id"), [(1,)])
    assert_same_rows(store.read(QUARANTINED_TICKS).select("id"), [(2,), (3,)])


def test_validation_raises_on_schema_mismatch(ticks, store):
    with pytest.raises(
        ValueError, match="price should be .* but is double; volume .* missing"
    ):
        tick_jobs.validate_ticks(
            ticks.drop("volume").withColumn("price", F.lit(1.0)), store
        )


def test_archive_rerun_overwrites_only_matching_date_partition(spark, ticks, store):
    tick_jobs.archive_days(
        ticks.union(create_dataframe(spark, TICKS, [tick(50, at(days=1), 1)])), store
    )
    daily_counts = tick_jobs.archive_days(ticks.filter("id < 10"), store).select(
        "event_date", "tick_count"
    )
    assert_same_rows(daily_counts, [(START.date(), 10), (at(days=1).date(), 1)])


def test_export_raises_if_path_exists(ticks, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        tick_jobs.export_range(ticks, START, at(minutes=1), str(tmp_path))


def test_footprint_matches_partition_sizes_on_disk(spark, store):
    store.ticks.append(
        create_dataframe(spark, TICKS, [tick(day, at(days=day), 1) for day in range(3)])
    )
    partition_dirs = sorted(Path(store.ticks.path).iterdir())
    sizes = [
        sum(file.stat().st_size for file in path.glob("*.parquet"))
        for path in partition_dirs
    ]
    footprint = (
        tick_jobs.measure_footprint([store.ticks]).orderBy("event_date").collect()
    )
    assert [row.stored_bytes for row in footprint] == sizes
    assert {row.projected_month_bytes for row in footprint} == {30 * sizes[1]}
