"""Tests with hand-computed results, for rules that the reference SQL could also get wrong."""

from __future__ import annotations

from tests.builders import START, amount, at, make_topic_record, create_dataframe, tick
from tests.comparison import assert_same_rows
from tickwright.operators.charts import filtered_panels
from tickwright.operators.prices import latest_prices, compute_lookback_changes
from tickwright.operators.topic import assign_offsets, resolve_start_offsets
from tickwright.schemas import DASHBOARD_FILTERS, OFFSET_COMMITS, TICKS, TOPIC_RECORDS


def test_panel_filter_with_bounds_not_aligned_to_minutes(spark):
    ticks = [
        tick(1, at(seconds=10), 99),
        tick(2, at(seconds=20), 10, volume=2),
        tick(3, at(seconds=30), 11, volume=3),
        tick(4, at(seconds=70), 30, volume=None),
        tick(5, at(seconds=80), 99),
        tick(6, at(seconds=30), 99, "aaa"),
    ]
    saved_filter = dict(
        zip(
            DASHBOARD_FILTERS.columns,
            (7, ["AAA", None], at(seconds=20), at(seconds=80)),
        )
    )
    panels_df = filtered_panels(
        create_dataframe(spark, TICKS, ticks),
        create_dataframe(spark, DASHBOARD_FILTERS, [saved_filter]),
    )
    expected_by_bucket = {
        at(seconds=70): dict(
            current_price=30, current_volume=None, bin_1=1, bin_2=1, bin_20=1
        ),
        at(minutes=1): dict(price_series=30, volume_series=None),
        START: dict(price_series=10.5, volume_series=5, activity=3)
        | dict(candle_open=10, candle_close=30, candle_high=30, candle_low=10),
    }
    expected = [
        (7, panel, "AAA", bucket, amount(value))
        for bucket, panel_values in expected_by_bucket.items()
        for panel, value in panel_values.items()
    ]
    assert_same_rows(panels_df, expected)


def test_group_start_offsets_respect_rewinds_and_skipped_records(spark):
    record_fields = [
        (5, at(days=-2), 1),
        (6, START, 1),
        (7, at(seconds=1), 1),
        (0, at(hours=1), 2),
    ]
    records = [
        make_topic_record(offset, None, sent_at, partition)
        for offset, sent_at, partition in record_fields
    ]
    commits = [
        (1, "a", 0, 9, START),
        (2, "a", 0, 4, START),
        (3, "b", 0, 1, at(days=-1)),
    ]
    start_offsets_df = resolve_start_offsets(
        create_dataframe(
            spark,
            OFFSET_COMMITS,
            [dict(zip(OFFSET_COMMITS.columns, c)) for c in commits],
        ),
        create_dataframe(spark, TOPIC_RECORDS, records),
    )
    assert_same_rows(
        start_offsets_df, [("a", 0, 4), ("a", 1, 7), ("b", 0, 1), ("b", 1, 6)]
    )


def test_assign_offsets_continues_from_uneven_end_offsets(spark):
    records_df, end_offsets = assign_offsets(spark.range(4, numPartitions=3), [5, 0, 2])
    assert_same_rows(records_df.drop("id"), [(1, 0), (2, 2), (0, 5), (1, 1)])
    assert end_offsets == [6, 2, 3]


def test_timestamp_ties_are_broken_by_highest_id(spark):
    rows = [
        tick(9, START, 1),
        tick(8, START, 2),
        tick(2, at(hours=1), 4),
        tick(3, at(hours=1), 3),
    ]
    ticks_df = create_dataframe(spark, TICKS, rows)
    assert_same_rows(latest_prices(ticks_df).select("id", "price"), [(3, 3)])
    changes_df = compute_lookback_changes(ticks_df, at(hours=1), [1, 2])
    assert_same_rows(
        changes_df, [("AAA", 1, 3, 1, START, 200.0), ("AAA", 2, 3, None, None, None)]
    )
