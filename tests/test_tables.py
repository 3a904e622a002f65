"""Tests for atomic table writes and partition-pruned reads."""

from __future__ import annotations

import re
from itertools import count
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.builders import START, at, candle, create_dataframe
from tests.comparison import physical_plan
from tickwright.functions.times import EPOCH, time_ranges
from tickwright.schemas import build_candle_layout
from tickwright.session import session_settings
from tickwright.sources.folders import HadoopPath
from tickwright.sources.tables import PERIOD_SETTING, BatchKey, Table

LAYOUT = build_candle_layout(1)
STORED_PRICES = {at(days=-1): 1, START: 2, at(minutes=1): 3}


def _make_candles(spark, prices: dict):
    rows = [candle(0, start, price) for start, price in prices.items()]
    return create_dataframe(spark, LAYOUT, rows).drop("id", "created_at")


def _prices(df) -> dict:
    pairs = df.select("window_start", "close_price").collect()
    assert len(pairs) == len(dict(pairs))
    return dict(pairs)


@pytest.fixture
def table(spark, store):
    store.candles(1).append(_make_candles(spark, STORED_PRICES))
    return store.candles(1)


def test_append_assigns_unique_ids_and_created_at(spark, table):
    previous_last_id = table.last_id()
    new_rows = (
        table.append(_make_candles(spark, {at(minutes=2): 4, at(days=1): 5}))
        .read()
        .collect()
    )
    assert len({row.id for row in new_rows}) == 2
    assert all(row.id > previous_last_id and row.created_at for row in new_rows)


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read(end=at(hours=-12)).inputFiles()
    updates = {START: 20, at(days=1): 40}
    assert table.upsert(_make_candles(spark, updates)) == 2
    assert _prices(Table(spark, table.path, LAYOUT).read()) == STORED_PRICES | updates
    assert set(unaffected_files) < set(table.read().inputFiles())


def test_direct_parquet_read_has_no_duplicate_keys_after_repeated_upserts(spark, table):
    for price in range(10, 15):
        Table(spark, table.path, LAYOUT).upsert(_make_candles(spark, {START: price}))
    assert _prices(spark.read.parquet(table.path)) == STORED_PRICES | {START: 14}
    assert table.read().select("id").distinct().count() == 3


@pytest.mark.parametrize("failing_move", range(6))
def test_upsert_is_atomic_when_any_rename_fails(
    spark, table, monkeypatch, failing_move
):
    move_counter = count()
    original_move_to = HadoopPath.move_to

    def flaky_move_to(self, target):
        if "last_id" not in target.path and next(move_counter) == failing_move:
            raise OSError("power cut")
        original_move_to(self, target)

    updates = {at(days=-1): 10, START: 20}
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(HadoopPath, "move_to", flaky_move_to)
        table.upsert(_make_candles(spark, updates))
    expected = STORED_PRICES | updates if failing_move else STORED_PRICES
    assert _prices(Table(spark, table.path, LAYOUT).settled().read()) == expected


def test_failed_upsert_preserves_existing_rows(spark, table):
    failing_df = _make_candles(spark, {START: 20}).withColumn(
        "symbol", F.raise_error(F.lit("disk full"))
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(failing_df)
    assert _prices(table.read()) == STORED_PRICES
    assert not list(Path(table.path).parent.glob("_staging/**/*.parquet"))


def test_task_retry_writes_no_duplicates(spark, store):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = _make_candles(spark, STORED_PRICES)
    flaky_df = df.mapInArrow(fail_on_first_attempt, df.schema)
    write_result = store.candles(1).append(flaky_df, regroup=False)
    assert (write_result.count, _prices(write_result.read())) == (3, STORED_PRICES)
    assert write_result.read().select("id").distinct().count() == 3


def test_upsert_rejects_null_in_required_column(spark, table):
    with pytest.raises(ValueError, match="1 rows lack"):
        table.upsert(_make_candles(spark, {START: 20, at(minutes=1): None}))
    assert _prices(table.read()) == STORED_PRICES


def test_insert_missing_preserves_existing_rows(spark, table):
    assert (
        table.insert_missing(_make_candles(spark, {START: 20, at(minutes=2): 4})).count
        == 1
    )
    assert _prices(table.read()) == STORED_PRICES | {at(minutes=2): 4}


def test_replace_range_preserves_rest_of_partition(spark, table):
    table.replace_range(
        _make_candles(spark, {at(minutes=-5): 9}), at(days=-2), at(minutes=1)
    )
    assert _prices(table.read()) == {at(minutes=-5): 9, at(minutes=1): 3}


def test_batch_append_is_idempotent_per_writer(spark, table):
    df = _make_candles(spark, {at(minutes=2): 4})
    batch_keys = [
        BatchKey("one", 0),
        BatchKey("one", 0),
        BatchKey("other", 0),
        BatchKey("one", 1),
    ]
    counts = [
        Table(spark, table.path, LAYOUT).append(df, batch_key).count
        for batch_key in batch_keys
    ]
    assert counts == [1, 0, 1, 1]


def test_range_read_prunes_partitions(spark, store):
    with session_settings(spark, {PERIOD_SETTING: "1"}):
        store.candles(1).append(
            _make_candles(spark, {at(hours=hour): hour for hour in range(3)})
        )
    df = Table(spark, store.candles(1).path, LAYOUT).read(at(hours=1), at(hours=2))
    assert (_prices(df), len(df.inputFiles())) == ({at(hours=1): 1}, 1)
    assert re.search(r"PartitionFilters: .*period1h", physical_plan(df))


def test_outlier_timestamp_scans_only_its_own_partition(spark, table):
    table.append(_make_candles(spark, {EPOCH: 9}))
    df = table.read_ranges(
        time_ranges(_make_candles(spark, {EPOCH: 0, START: 0}), "window_start")
    )
    assert _prices(df) == {EPOCH: 9, START: 2}
    assert not set(df.inputFiles()) & set(
        table.read(at(days=-2), at(hours=-12)).inputFiles()
    )


def test_cleanup_deletes_only_files_from_current_run(spark, table):
    reopened_table = Table(spark, table.path, LAYOUT)
    for price in (20, 21, 22):
        reopened_table.upsert(_make_candles(spark, {START: price}))
    [replaced_dir] = Path(table.path).parent.glob("_staging/*/done/*/replaced")
    assert _prices(spark.read.parquet(str(replaced_dir))) == {
        START: 2,
        at(minutes=1): 3,
    }
    assert _prices(reopened_table.read()) == STORED_PRICES | {START: 22}
