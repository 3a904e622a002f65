"""Evaluate alert rules that fire when a symbol's price is above or below a threshold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.operators.joins import LookupTable
from tickwright.operators.ordered import (
    BLOCK_COLUMN,
    previous_value,
    preceding_rows_frame,
    assign_range_blocks,
    with_running_aggregates,
)
from tickwright.operators.prices import latest_prices
from tickwright.schemas import TICK_ORDER, TICK_SERIES_ORDER


def _is_valid_rule() -> Column:
    has_required_fields = F.col("symbol").isNotNull() & F.col("threshold").isNotNull()
    return F.coalesce(
        has_required_fields & F.col("comparator").isin(">", "<"), F.lit(False)
    )


def _by_direction(if_above: Column, if_below: Column) -> Column:
    return F.when(F.col("comparator") == ">", if_above).otherwise(if_below)


def _breaches_threshold(price_column: str) -> Column:
    return _by_direction(
        F.col(price_column) > F.col("threshold"),
        F.col(price_column) < F.col("threshold"),
    )


def get_valid_rules(rules: DataFrame) -> LookupTable:
    """Return a lookup table of the rules with a symbol, a threshold and a supported comparator."""
    return LookupTable(rules.filter(_is_valid_rule()))


def filter_watched_ticks(valid_rules: LookupTable, ticks: DataFrame) -> DataFrame:
    """Keep only ticks whose symbol matches a rule from :func:`get_valid_rules`."""
    return valid_rules.join_to(ticks, ["symbol"], "left_semi")


def rule_statuses(rules: DataFrame, ticks: DataFrame) -> DataFrame:
    """Evaluate each rule against its symbol's latest tick: invalid, no_data, firing or quiet."""
    latest_ticks = latest_prices(ticks, rules.filter(_is_valid_rule())).select(
        F.col("symbol").alias("watched"),
        F.col("id").alias("tick_id"),
        "price",
        "event_time",
    )
    status = (
        F.when(~_is_valid_rule(), "invalid")
        .when(F.col("tick_id").isNull(), "no_data")
        .when(_breaches_threshold("price"), "firing")
        .otherwise("quiet")
    )
    keyed_rules = rules.withColumn("watched", F.when(_is_valid_rule(), F.col("symbol")))
    return keyed_rules.join(latest_ticks, "watched", "left").select(
        "rule_id", "symbol", status.alias("status"), "price", "event_time", "tick_id"
    )


def threshold_hits(rules: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return each valid rule's breach count, first and last breach times and most extreme price."""
    valid_rules = get_valid_rules(rules)
    hit_stats = (
        valid_rules.join_to(ticks, ["symbol"])
        .filter(_breaches_threshold("price"))
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("hit_count"),
            F.min("event_time").alias("first_hit_at"),
            F.max("event_time").alias("last_hit_at"),
            F.max("price").alias("highest"),
            F.min("price").alias("lowest"),
        )
    )
    return valid_rules.rows.join(hit_stats, "rule_id", "left").select(
        "rule_id",
        "symbol",
        F.coalesce("hit_count", F.lit(0)).alias("hit_count"),
        "first_hit_at",
        "last_hit_at",
        _by_direction(F.col("highest"), F.col("lowest")).alias("extreme_price"),
    )


def episodes(rules: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return one row per valid rule and run of consecutive ticks that breach its threshold.

    Uses gaps-and-islands within each block of ticks: a run and the tick that clears it share the
    same count of preceding non-breaching ticks. Only segments at block boundaries are then merged.
    """
    valid_rules = get_valid_rules(rules)
    blocks = assign_range_blocks(
        filter_watched_ticks(valid_rules, ticks.select(*TICK_SERIES_ORDER, "price")),
        TICK_SERIES_ORDER,
    )
    is_hit = F.col("hit")
    price = F.col("price")
    segment_id = F.col("piece")
    partition_keys = [BLOCK_COLUMN, "rule_id", "symbol"]
    block_window = Window.partitionBy(*partition_keys).orderBy(*TICK_ORDER)
    segments = (
        valid_rules.join_to(blocks.repartition(BLOCK_COLUMN, "symbol"), ["symbol"])
        .withColumn("hit", _breaches_threshold("price"))
        .withColumns(
            {
                "piece": F.count_if(~is_hit).over(preceding_rows_frame(block_window)),
                "may_clear": F.lag(is_hit, default=True).over(block_window),
                "number": F.row_number().over(block_window),
            }
        )
        .filter(is_hit | F.col("may_clear"))
        .groupBy(*partition_keys, "comparator", segment_id)
        .agg(
            F.min_by("id", "number").alias("id"),
            F.min("event_time").alias("event_time"),
            F.max(F.when(~is_hit, F.col("event_time"))).alias("cleared_at"),
            F.count_if(is_hit).alias("tick_count"),
            F.max(F.when(is_hit, price)).alias("highest"),
            F.min(F.when(is_hit, price)).alias("lowest"),
        )
    )

    # A block's interior segments are already complete, so keep them out of the rule-wide partition.
    inner_block = F.when(
        (segment_id > 0) & F.col("cleared_at").isNotNull(), F.col(BLOCK_COLUMN)
    )
    merge_window = Window.partitionBy("rule_id", "inner_block").orderBy(
        BLOCK_COLUMN, segment_id
    )
    return (
        segments.withColumn("inner_block", inner_block)
        .withColumn(
            "episode", F.count("cleared_at").over(preceding_rows_frame(merge_window))
        )
        .groupBy("rule_id", "comparator", "inner_block", "episode")
        .agg(
            F.min_by("id", BLOCK_COLUMN).alias("first_tick_id"),
            F.min("event_time").alias("started_at"),
            F.max("cleared_at").alias("cleared_at"),
            F.sum("tick_count").alias("tick_count"),
            _by_direction(F.max("highest"), F.min("lowest")).alias("extreme_price"),
        )
        .filter(F.col("tick_count") > 0)
        .drop("comparator", "inner_block", "episode")
    )


def crossings(valid_rules: LookupTable, ticks: DataFrame) -> DataFrame:
    """Return, per rule, the ticks that breach its threshold when the previous tick did not.

    ``valid_rules`` comes from :func:`get_valid_rules`. The output keeps the tick columns, renames
    ``id`` to ``tick_id`` and adds ``rule_id`` and ``previous_price``.
    """
    blocks = assign_range_blocks(
        filter_watched_ticks(valid_rules, ticks), TICK_SERIES_ORDER
    )
    lagged_ticks = with_running_aggregates(
        blocks, ["symbol"], TICK_ORDER, previous_price=previous_value(F.col("price"))
    )
    return (
        valid_rules.join_to(lagged_ticks, ["symbol"])
        .filter(
            _breaches_threshold("price")
            & ~F.coalesce(_breaches_threshold("previous_price"), F.lit(False))
        )
        .select("rule_id", *ticks.columns, "previous_price")
        .withColumnRenamed("id", "tick_id")
    )
