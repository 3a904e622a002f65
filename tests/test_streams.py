"""Streaming jobs match their reference SQL regardless of batch boundaries and restarts."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from functools import partial
from itertools import pairwise
from operator import itemgetter

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.builders import (
    START,
    at,
    make_ticker_frame,
    message,
    make_topic_record,
    create_dataframe,
    tick,
    write_parquet_atomically,
)
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.market import arrival
from tickwright import schemas
from tickwright.operators.messages import parse_published_messages
from tickwright.operators.ticks import LOOKBACK
from tickwright.operators.topic import compute_partition_health
from tickwright.plans.ticks import replay_topic
from tickwright.queries import (
    alerts_sql,
    candles_sql,
    messages_sql,
    operations_sql,
    prices_sql,
    shared_sql,
    ticks_sql,
)
from tickwright.queries.operations import job_run_metrics
from tickwright.schemas import (
    CANDLE_VALUE_COLUMNS,
    TICK_VALUES,
    TICKER_FRAMES,
    TICKS,
    TOPIC_RECORDS,
)
from tickwright.session import session_settings
from tickwright.sources.inputs import read_input, stream_lines, stream_location
from tickwright.sources.store import PriceStore
from tickwright.sources.tables import PERIOD_SETTING, Table
from tickwright.streaming import alerts, candles, health, ingest, prices, runtime
from tickwright.streaming.runtime import run_jobs
from tickwright.streaming.takeover import start_consumer_group_takeover

_ARRIVAL_TIME_GETTERS = {
    TICKS: arrival,
    TICKER_FRAMES: itemgetter("received_at"),
    TOPIC_RECORDS: itemgetter("sent_at"),
}


@pytest.fixture
def interrupted(spark, market, store, tmp_path):
    """Run jobs on the edge-case market data in three batches, restarting them for each batch.

    Deleting the second run's checkpoint commit simulates a crash after the write, so the third
    run replays that batch. Rows are ordered by arrival time unless ``shuffled`` is set.
    """

    def run(
        start_and_wait: Callable,
        *table_specs: schemas.TableSpec,
        shuffled: bool = False,
    ) -> list:
        reports = []
        for batch_index, fractions in enumerate(pairwise([0, 0.4, 0.75, 1])):
            for spec in table_specs:
                rows = sorted(market[spec], key=_ARRIVAL_TIME_GETTERS[spec])
                if shuffled:
                    random.Random(0).shuffle(rows)
                start, end = (int(fraction * len(rows)) for fraction in fractions)
                write_parquet_atomically(
                    tmp_path / spec.name / f"{batch_index}.parquet",
                    spec,
                    rows[start:end],
                )
            streams = [
                stream_location(spark, tmp_path / spec.name, spec)
                for spec in table_specs
            ]
            reports += start_and_wait(*streams, PriceStore(spark, store.root))
            if batch_index == 1:
                for commit_file in tmp_path.glob(
                    "store/_jobs/*/checkpoint/commits/*1*"
                ):
                    commit_file.unlink()
        return reports

    return run


def _make_job_runner(start_job: Callable) -> Callable:
    return lambda *args: run_jobs([start_job(*args)])


def _count_late_ticks(market) -> int:
    return sum(arrival(row) > row["event_time"] + LOOKBACK for row in market[TICKS])


def test_publisher(interrupted, store, awkward_data):
    reports = interrupted(_make_job_runner(ingest.start_publisher), TICKER_FRAMES)
    assert [report.batch_id for report in reports] == [0, 1, 1, 2]
    published_df = parse_published_messages(store.topic.read())
    assert_matches_sql(published_df, messages_sql.PUBLISH_TICKER_STREAM, awkward_data)
    rejected_df = store.read(schemas.REJECTED_FRAMES).select(
        "frame_id", "reason", "payload"
    )
    assert_matches_sql(rejected_df, messages_sql.FRAME_REJECTS, awkward_data)
    _assert_offsets_count_messages(store.topic.read())


def _assert_offsets_count_messages(records_df) -> None:
    health_df = compute_partition_health(
        records_df.withColumns({"sent_at": F.lit(0), "payload": F.lit("")})
    )
    metrics_df = health_df.select(
        "partition_id", "first_offset", "missing_offsets", "redelivery_count"
    )
    assert_same_rows(metrics_df, [(partition, 0, 0, 0) for partition in range(3)])


def test_updated_symbol_list_applies_to_unprocessed_frames(spark, store, tmp_path):
    for batch_index, allowed_symbol in enumerate("AB"):
        frames = [
            make_ticker_frame(10 * batch_index + n, f'{{"s": "{symbol}"}}')
            for n, symbol in enumerate("AABB")
        ]
        write_parquet_atomically(
            tmp_path / "feed" / f"{batch_index}.parquet", TICKER_FRAMES, frames
        )
        frames_df = stream_location(spark, tmp_path / "feed", TICKER_FRAMES)
        symbols_df = spark.createDataFrame([(allowed_symbol,)], "symbol string")
        run_jobs([ingest.start_publisher(frames_df, store, symbols=symbols_df)])
    assert_same_rows(store.topic.read().select("frame_id"), [(0,), (1,), (12,), (13,)])
    _assert_offsets_count_messages(store.topic.read())


def test_consumer_writes_no_duplicates_after_replay(spark, store):
    records = [
        make_topic_record(offset, message(tick(0, at(seconds=offset), 1)))
        for offset in range(3)
    ]
    store.topic.append(create_dataframe(spark, TOPIC_RECORDS, records))
    replay_topic(store.topic.read().filter("log_offset < 2"), store)
    run_jobs([ingest.start_consumer(store.topic.stream(), store)])
    assert_same_rows(
        store.read(schemas.DELIVERED_TICKS).select("log_offset"), [(0,), (1,), (2,)]
    )


def test_restore_keeps_duplicate_lines_and_reports_cover_all_batches(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(runtime, "_KEPT_REPORTS", 1)
    (tmp_path / "lines").mkdir()
    for file_index in range(3):
        (tmp_path / "lines" / f"{file_index}.json").write_text(
            f"{message(tick(0, START, 1))}\nbad\n"
        )

    def restore() -> list:
        lines_df = stream_lines(spark, tmp_path / "lines", maxFilesPerTrigger="1")
        return run_jobs([ingest.start_restore(lines_df, PriceStore(spark, store.root))])

    assert [
        (report.rows_processed, report.written["ticks"]) for report in restore()
    ] == [(4, 2), (2, 1)]
    for commit_file in tmp_path.glob("store/_jobs/*/checkpoint/commits/*2*"):
        commit_file.unlink()
    assert [report.written["ticks"] for report in restore()] == [0]
    assert store.ticks.read().count() == store.read(schemas.REJECTED_LINES).count() == 3


def test_consumer_group_takeover_resumes_from_committed_offsets(
    spark, interrupted, store, awkward_data
):
    retained_df = read_input(spark, awkward_data, TOPIC_RECORDS)
    commits_df = read_input(spark, awkward_data, schemas.OFFSET_COMMITS)

    def run_takeover(records_df, target_store) -> list:
        return run_jobs(
            [
                start_consumer_group_takeover(
                    records_df, retained_df, commits_df, target_store
                )
            ]
        )

    interrupted(run_takeover, TOPIC_RECORDS, shuffled=True)
    stored_df = store.read(schemas.GROUP_TICKS).select(
        *schemas.GROUP_TICKS.key, *TICK_VALUES
    )
    assert_matches_sql(stored_df, messages_sql.CONSUMER_GROUP_TAKEOVER, awkward_data)

    scratch_store = PriceStore.scratch(spark)
    new_commits_df = store.read(schemas.GROUP_COMMITS)
    records_df = stream_location(
        spark, f"{awkward_data}/topic_records.parquet", TOPIC_RECORDS
    )
    [report] = run_jobs(
        [
            start_consumer_group_takeover(
                records_df, retained_df, commits_df.union(new_commits_df), scratch_store
            )
        ]
    )
    assert new_commits_df.count() > 0 and set(report.written.values()) == {0}


def test_consumer(interrupted, store, market, awkward_data):
    interrupted(_make_job_runner(ingest.start_consumer), TOPIC_RECORDS)
    ticks_df = store.read(schemas.DELIVERED_TICKS)
    stored_df = ticks_df.select(*schemas.RECORD_KEY, *TICK_VALUES)
    assert_matches_sql(stored_df, messages_sql.STORE_TICK_STREAM, awkward_data)
    distinct_id_count = (
        ticks_df.filter(F.col("created_at").isNotNull()).select("id").distinct().count()
    )
    offsets = {row["log_offset"] for row in market[TOPIC_RECORDS]}
    assert distinct_id_count + store.read(schemas.REJECTED_MESSAGES).count() == len(
        offsets
    )


def test_candle_service(interrupted, store, awkward_data):
    start_job = partial(candles.start_candle_service, intervals=(1, 5, 240))
    with session_settings(store.spark, {PERIOD_SETTING: "1"}):
        interrupted(_make_job_runner(start_job), TICKS)
    for minutes in (1, 5, 240):
        sql = f"SELECT * FROM {shared_sql.candles(shared_sql.ON_TIME_TICKS, minutes)}"
        assert_matches_sql(
            store.candles(minutes).read().select(*CANDLE_VALUE_COLUMNS),
            sql,
            awkward_data,
        )
    sql = f"SELECT {shared_sql.TICK_VALUE_COLUMNS} FROM {shared_sql.latest(shared_sql.ON_TIME_TICKS)}"
    assert_matches_sql(
        store.latest_prices.read().select(*TICK_VALUES), sql, awkward_data
    )


def test_candle_service_retries_partially_failed_cycle(
    spark, store, tmp_path, monkeypatch
):
    def run() -> None:
        ticks_df = stream_location(spark, tmp_path / "ticks", TICKS)
        run_jobs([candles.start_candle_service(ticks_df, store, intervals=[1])])

    def fail(*_, **__):
        raise OSError("disk full")

    write_parquet_atomically(
        tmp_path / "ticks" / "0.parquet", TICKS, [tick(1, START, 1)]
    )
    run()
    write_parquet_atomically(
        tmp_path / "ticks" / "1.parquet", TICKS, [tick(2, START, 2)]
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(Table, "append", fail)
        run()
    run()
    assert_same_rows(
        store.candles(1).read().select("close_price", "trade_count"), [(2, 2)]
    )


def test_topic_candles_with_out_of_order_input(interrupted, store, awkward_data):
    reports = interrupted(
        _make_job_runner(candles.start_topic_candles), TOPIC_RECORDS, shuffled=True
    )
    candles_df = store.candles(5).read().select(*CANDLE_VALUE_COLUMNS)
    assert_matches_sql(candles_df, candles_sql.STREAM_TOPIC_CANDLES, awkward_data)
    assert {reason for report in reports for reason in report.dropped} == {
        "rejected",
        "late",
    }


def test_end_to_end_flow(interrupted, store, awkward_data):
    interrupted(candles.run_flow, TICKER_FRAMES)
    candles_df = store.candles(1).read().select(*CANDLE_VALUE_COLUMNS)
    assert_matches_sql(candles_df, candles_sql.FRAMES_TO_CANDLES, awkward_data)


def test_flow_runs_stages_concurrently_until_stopped(spark, store, tmp_path):
    write_parquet_atomically(
        tmp_path / "feed" / "0.parquet",
        TICKER_FRAMES,
        [make_ticker_frame(1, '{"s": "A", "c": 5}')],
    )
    frames_df = stream_location(spark, tmp_path / "feed", TICKER_FRAMES)
    stop_event = threading.Event()
    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            candles.run_flow, frames_df, store, timedelta(seconds=0.5), None, stop_event
        )
        deadline = time.monotonic() + 120
        latest_prices_table = PriceStore(spark, store.root).latest_prices
        while not (
            latest_prices_table.exists() or future.done() or time.monotonic() > deadline
        ):
            time.sleep(0.2)
        stop_event.set()
    assert {report.job for report in future.result()} == {
        "publisher",
        "consumer",
        "candle_service",
    }
    assert not spark.streams.active
    assert_same_rows(
        store.candles(5).read().select("symbol", "close_price"), [("A", 5)]
    )


def test_deduplication(interrupted, store, market, awkward_data):
    reports = interrupted(_make_job_runner(ingest.start_deduplication), TICKS)
    deduplicated_df = store.read(schemas.DISTINCT_TICKS)
    assert_matches_sql(deduplicated_df, ticks_sql.STREAM_TICK_DEDUP, awkward_data)
    dropped_by_batch = {report.batch_id: report.rows_dropped for report in reports}
    assert sum(dropped_by_batch.values()) == _count_late_ticks(market)


def test_late_split(interrupted, store, market, awkward_data):
    interrupted(lambda *args: run_jobs(ingest.start_late_split(*args)), TICKS)
    late_df = store.read(schemas.LATE_TICKS).drop("price", "timestamp_ms", "volume")
    assert_matches_sql(late_df, ticks_sql.STREAM_LATE_TICKS, awkward_data)
    assert store.read(schemas.TIMELY_TICKS).count() == len(
        market[TICKS]
    ) - _count_late_ticks(market)


def test_live_prices(interrupted, store, awkward_data):
    interrupted(_make_job_runner(prices.start_live_prices), TICKS)
    latest_df = store.read(schemas.LIVE_PRICES).drop("id")
    assert_matches_sql(latest_df, prices_sql.STREAM_LATEST_PRICES, awkward_data)


def test_trailing_statistics_with_out_of_order_input(interrupted, store, awkward_data):
    interrupted(
        _make_job_runner(prices.start_trailing_statistics), TICKS, shuffled=True
    )
    statistics_df = store.read(schemas.TRAILING_STATISTICS)
    assert_matches_sql(
        statistics_df, prices_sql.STREAM_TRAILING_HOUR_STATS, awkward_data
    )


@pytest.mark.parametrize(
    ("start", "layout"),
    [
        (prices.start_trailing_statistics, TICKS),
        (candles.start_topic_candles, TOPIC_RECORDS),
    ],
)
def test_future_event_time_does_not_drop_other_ticks(
    spark, store, tmp_path, start, layout
):
    ticks = [
        tick(0, START, 1),
        tick(1, at(days=400), 1, created_at=at(hours=1)),
        tick(2, at(minutes=55), 1, created_at=at(hours=1)),
        tick(3, at(minutes=56), 1, created_at=at(hours=1)),
    ]
    for row in ticks:
        record = (
            row
            if layout == TICKS
            else make_topic_record(row["id"], message(row), row["created_at"])
        )
        write_parquet_atomically(
            tmp_path / "input" / f"{row['id']}.parquet", layout, [record]
        )
        job = start(stream_location(spark, tmp_path / "input", layout), store)
        [report] = run_jobs([job])
        assert report.rows_dropped == 0
        assert sum(report.written.values()) > 0


@pytest.mark.parametrize("shuffled", [False, True])
def test_crossing_alerts(spark, interrupted, store, awkward_data, shuffled):
    rules_df = read_input(spark, awkward_data, schemas.ALERT_RULES)
    run_job = _make_job_runner(
        lambda ticks_df, target_store: alerts.start_crossing_alerts(
            ticks_df, rules_df, target_store
        )
    )
    interrupted(run_job, TICKS, shuffled=shuffled)
    assert store.read(schemas.CROSSINGS).count() > 0
    alerts.finish_crossing_alerts(rules_df, store)
    crossings_df = store.read(schemas.CROSSINGS).drop("created_at")
    assert_matches_sql(crossings_df, alerts_sql.STREAM_ALERT_CROSSINGS, awkward_data)


def test_feed_sessions_with_out_of_order_input(interrupted, store, awkward_data):
    interrupted(_make_job_runner(health.start_feed_sessions), TICKS, shuffled=True)
    sessions_df = store.read(schemas.FEED_SESSIONS)
    assert_matches_sql(sessions_df, operations_sql.STREAM_FEED_SESSIONS, awkward_data)


def test_delivery_check(interrupted, store, awkward_data):
    interrupted(_make_job_runner(health.start_delivery_check), TOPIC_RECORDS, TICKS)
    statuses_df = store.read(schemas.DELIVERY_STATUSES).drop("sent_at", "timestamp_ms")
    assert_matches_sql(statuses_df, messages_sql.STREAM_DELIVERY_CHECK, awkward_data)


def test_metrics_count_each_row_once(spark, market, awkward_data):
    metrics_by_job = {
        row.job: row for row in job_run_metrics(spark, awkward_data).collect()
    }
    assert metrics_by_job["consumer"].rows_processed == len(market[TOPIC_RECORDS])
    assert metrics_by_job["candle_service"].rows_processed == len(market[TICKS])
    assert metrics_by_job["candle_service"].rows_dropped == _count_late_ticks(market)
    assert all(
        row.rows_written > 0 and row.rows_per_second > 0
        for row in metrics_by_job.values()
    )
