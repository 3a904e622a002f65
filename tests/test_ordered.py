"""Test block-wise aggregates and salted joins against standard windows and joins."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import create_dataframe
from tests.comparison import assert_same_rows, physical_plan
from tickwright.operators import ordered
from tickwright.operators.joins import BROADCAST_LIMIT_SETTING, lookup_join
from tickwright.schemas import ALERT_RULES, TICK_ORDER, TICK_SERIES_ORDER, TICKS
from tickwright.session import session_settings


@pytest.fixture
def ticks(spark, market):
    return create_dataframe(spark, TICKS, market[TICKS])


def _symbol_window():
    return Window.partitionBy("symbol").orderBy(*TICK_ORDER)


def test_ticks_with_same_symbol_and_timestamp_are_split_across_blocks(ticks):
    block_sizes = (
        ordered.assign_range_blocks(ticks, TICK_SERIES_ORDER)
        .groupBy(ordered.BLOCK_COLUMN)
        .count()
        .collect()
    )
    assert max(size for _, size in block_sizes) < ticks.count() / 10


def test_running_aggregates_match_window_functions(ticks):
    volume = F.col("volume")
    preceding_window = ordered.preceding_rows_frame(_symbol_window())
    actual = ordered.with_running_aggregates(
        ordered.assign_range_blocks(ticks, TICK_SERIES_ORDER),
        ["symbol"],
        TICK_ORDER,
        total=ordered.running_total(volume),
        peak=ordered.running_max(volume),
        before=ordered.previous_value(volume),
    )
    reference_aggs = [F.sum(volume), F.max(volume), F.last(volume, ignorenulls=True)]
    assert_same_rows(
        actual.select("id", "total", "peak", "before"),
        ticks.select("id", *[agg.over(preceding_window) for agg in reference_aggs]),
    )


@pytest.mark.parametrize("run_length", [1, 7])
def test_rolling_aggregates_span_run_boundaries(ticks, run_length):
    def build_aggregates(window):
        return {"recent": F.sum("price").over(window.rowsBetween(-4, 0))}

    blocks = ordered.assign_daily_blocks(ticks, "event_time")
    actual = ordered.with_rolling_aggregates(
        blocks, ["symbol"], TICK_ORDER, 4, build_aggregates, run_length
    )
    expected = ticks.withColumns(build_aggregates(_symbol_window()))
    assert_same_rows(actual.select("id", "recent"), expected.select("id", "recent"))


def test_global_rank_puts_nulls_last_and_breaks_ties(ticks):
    expected_rank = F.row_number().over(
        Window.orderBy(F.desc_nulls_last("volume"), "id")
    )
    ranked = ordered.with_global_rank(ticks, "volume", "id")
    assert_same_rows(ranked.select("id", "place"), ticks.select("id", expected_rank))


def test_exact_percentiles_use_nearest_rank(ticks, market):
    percentiles = {"low": 1, "middle": 50, "top": 100}
    for symbol, *actual in ordered.compute_exact_percentiles(
        ticks, ["symbol"], "price", percentiles
    ).collect():
        prices = sorted(
            row["price"] for row in market[TICKS] if row["symbol"] == symbol
        )
        ranks = [
            math.ceil(len(prices) * percentile / 100)
            for percentile in percentiles.values()
        ]
        assert actual == [prices[rank - 1] for rank in ranks]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_is_salted_above_broadcast_limit(spark, ticks, market, how):
    rules = create_dataframe(spark, ALERT_RULES, market[ALERT_RULES])
    with session_settings(spark, {BROADCAST_LIMIT_SETTING: "10"}):
        joined = lookup_join(ticks, rules, ["symbol"], how)
    assert_same_rows(joined, ticks.join(rules, "symbol", how))
    assert "Broadcast" not in physical_plan(joined)
