"""Test scans and shuffles in the physical plans of the most frequently used reports."""

from __future__ import annotations

import re

import pytest

from tests.comparison import physical_plan
from tickwright.operators.candles import build_candles
from tickwright.operators.prices import latest_prices
from tickwright.queries.catalog import REPORTS
from tickwright.schemas import TICKS
from tickwright.sources.inputs import read_input


def _count_plan_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "reduce_ticks", [lambda ticks: build_candles(ticks, 1), latest_prices]
)
def test_ticks_are_partially_aggregated_before_single_shuffle(
    spark, recorded_data, reduce_ticks
):
    plan = physical_plan(reduce_ticks(read_input(spark, recorded_data, TICKS)))
    assert (_count_plan_nodes(plan, "Exchange"), _count_plan_nodes(plan, "Window")) == (
        1,
        0,
    )
    assert "partial_max" in plan


def test_latest_prices_filters_to_latest_timestamp_before_sort(spark, recorded_data):
    plan = physical_plan(latest_prices(read_input(spark, recorded_data, TICKS)))
    nodes = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert nodes.index("BroadcastHashJoin") < nodes.index("Sort")


@pytest.mark.parametrize("name", ["candles_long_intervals", "price_change_lookbacks"])
def test_multiple_intervals_share_single_scan(spark, recorded_data, name):
    assert (
        _count_plan_nodes(
            physical_plan(REPORTS[name](spark, recorded_data)), "Scan parquet"
        )
        == 1
    )


def test_price_change_history_does_not_rescan_ticks(spark, recorded_data):
    plan = physical_plan(REPORTS["price_change_history"](spark, recorded_data))
    assert _count_plan_nodes(plan, "Scan parquet") == 0


def test_time_filter_is_pushed_down_and_columns_are_pruned(spark, recorded_data):
    plan = physical_plan(REPORTS["price_stats_last_hour"](spark, recorded_data))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(event_time", plan)
    assert (
        "ReadSchema: struct<symbol:string,price:decimal(20,8),event_time:timestamp_ntz>"
        in plan
    )


def test_symbol_filter_is_pushed_down_and_top_n_avoids_full_sort(spark, recorded_data):
    plan = physical_plan(REPORTS["recent_symbol_ticks"](spark, recorded_data))
    assert re.search(r"PushedFilters: .*EqualTo\(symbol", plan)
    assert _count_plan_nodes(plan, "TakeOrderedAndProject") == 1


def test_subscribed_ticks_are_not_shuffled(spark, recorded_data):
    assert (
        _count_plan_nodes(
            physical_plan(REPORTS["subscribed_ticks"](spark, recorded_data)), "Exchange"
        )
        == 0
    )
