"""Order-dependent aggregates over series that are too large for a single task.

The data is skewed: one symbol may account for a third of all ticks, so no window here spans a whole
series. Each series is first partitioned into consecutive blocks by :func:`assign_range_blocks` or
:func:`assign_daily_blocks`. Window functions then run within each block, and only one summary row
per block is propagated across blocks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tickwright.functions.decimals import integer_divide
from tickwright.operators.joins import lookup_join
from tickwright.session import checkpoint_with_aggregates

BLOCK_COLUMN = "_block"

_ROWS_PER_BLOCK = 4_000_000
_BLOCKS_PER_CORE = 8
_MAX_BLOCKS = 65_536
_SAMPLES_PER_BLOCK = 16
_JSON_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def assign_daily_blocks(df: DataFrame, time_col: str) -> DataFrame:
    """Assign one block per calendar day, for series with at most one row per fixed window."""
    return df.withColumn(BLOCK_COLUMN, F.col(time_col).cast("date"))


def assign_range_blocks(
    df: DataFrame, order: Sequence[str], row_count: int | None = None
) -> DataFrame:
    """Assign rows to blocks of roughly equal size by ranges of ``order``, regardless of skew.

    Put the series keys first in ``order`` so that long series are split and short ones stay intact.
    Boundaries come from a bounded sample and affect only the distribution of work, never results.
    Pass ``row_count`` if it is already known.
    """
    blocks = df.withColumns({BLOCK_COLUMN: F.lit(0), "_position": F.struct(*order)})
    boundary_schema = ArrayType(blocks.schema["_position"].dataType)
    boundaries = _compute_range_boundaries(
        df, order, df.count() if row_count is None else row_count
    )

    # Binary search that stays within codegen. Each step embeds only the boundaries it can reach.
    for bit in reversed(range(len(boundaries).bit_length())):
        step_boundaries = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        boundary = F.get(
            F.from_json(
                F.lit(f"[{step_boundaries}]"), boundary_schema, _JSON_TIMESTAMP_OPTIONS
            ),
            BLOCK_COLUMN,
        )
        branch = F.when(boundary <= F.col("_position"), 1).otherwise(0)
        blocks = blocks.withColumn(BLOCK_COLUMN, 2 * F.col(BLOCK_COLUMN) + branch)
    return blocks.drop("_position")


def _compute_range_boundaries(
    df: DataFrame, order: Sequence[str], row_count: int
) -> list[str]:
    """Return the lower bound of each block after the first, as JSON, in ascending order."""
    sample_size = _choose_block_count(df.sparkSession, row_count) * _SAMPLES_PER_BLOCK
    boundaries = F.filter(
        F.sort_array(F.collect_list(F.struct(*order))),
        lambda _, index: (index + 1) % _SAMPLES_PER_BLOCK == 0,
    )
    sample = df.sample(min(1.0, sample_size / max(row_count, 1)), seed=0)
    return sample.agg(
        F.transform(
            boundaries, lambda boundary: F.to_json(boundary, _JSON_TIMESTAMP_OPTIONS)
        )
    ).first()[0]


def _choose_block_count(spark: SparkSession, row_count: int) -> int:
    min_blocks = _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(_MAX_BLOCKS, max(min_blocks, row_count // _ROWS_PER_BLOCK))


def preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    """Return a window frame covering all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """An aggregate over the rows before the current one. Null values are skipped."""

    value: Column
    over_rows: Callable[[str], Column]
    over_block: Callable[[str, Column], Column]


def running_total(value: Column) -> RunningAggregate:
    """Build an aggregate for the sum of the preceding values."""
    return RunningAggregate(value, F.sum, lambda name, _: F.sum(name))


def running_max(value: Column) -> RunningAggregate:
    """Build an aggregate for the maximum of the preceding values."""
    return RunningAggregate(value, F.max, lambda name, _: F.max(name))


def previous_value(value: Column) -> RunningAggregate:
    """Build an aggregate for the last non-null preceding value."""
    return RunningAggregate(
        value,
        lambda name: F.last(name, ignorenulls=True),
        lambda name, sort_key: F.max_by(
            name, F.when(F.col(name).isNotNull(), sort_key)
        ),
    )


def with_running_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add aggregates over all preceding rows with the same ``keys`` (null for the first row).

    Each block gets one seed row that summarises the preceding blocks, so rows are shuffled once.
    """
    df = blocks.withColumns({name: agg.value for name, agg in aggregates.items()})

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        frame = preceding_rows_frame(window)
        return {
            name: agg.over_rows(name).over(frame) for name, agg in aggregates.items()
        }

    sort_key = F.struct(*order)
    seeds = (
        df.groupBy(BLOCK_COLUMN, *keys)
        .agg(
            *[
                agg.over_block(name, sort_key).alias(name)
                for name, agg in aggregates.items()
            ]
        )
        .withColumns(
            aggregate_preceding(Window.partitionBy(*keys).orderBy(BLOCK_COLUMN))
        )
        .select(BLOCK_COLUMN, *keys, *aggregates, F.lit(True).alias("_seed"))
    )
    block_window = Window.partitionBy(BLOCK_COLUMN, *keys).orderBy(
        F.desc("_seed"), *order
    )
    return (
        df.withColumn("_seed", F.lit(False))
        .unionByName(seeds, allowMissingColumns=True)
        .withColumns(aggregate_preceding(block_window))
        .filter(~F.col("_seed"))
        .drop("_seed", BLOCK_COLUMN)
    )


def with_row_number(
    blocks: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each series."""
    counted = with_running_aggregates(
        blocks, keys, order, **{output_col: running_total(F.lit(1).cast("long"))}
    )
    return counted.withColumn(output_col, F.coalesce(output_col, F.lit(0)) + 1)


def with_global_rank(df: DataFrame, score_col: str, tie_break: str) -> DataFrame:
    """Add ``place``, a 1-based global rank by descending ``score_col`` with nulls last."""
    keyed = df.withColumns(
        {"_unscored": F.col(score_col).isNull(), "_negated": -F.col(score_col)}
    )
    keyed, stats = checkpoint_with_aggregates(keyed, count=F.count("*"))
    order = ["_unscored", "_negated", tie_break]
    blocks = assign_range_blocks(keyed, order, stats["count"])
    block_sizes = dict(blocks.groupBy(BLOCK_COLUMN).count().collect())
    offsets = accumulate(
        (block_sizes.get(block, 0) for block in range(max(block_sizes, default=0))),
        initial=0,
    )
    local_rank = F.row_number().over(Window.partitionBy(BLOCK_COLUMN).orderBy(*order))
    global_rank = (
        F.from_json(F.lit(json.dumps(list(offsets))), "array<int>")[F.col(BLOCK_COLUMN)]
        + local_rank
    )
    return blocks.select(*df.columns, global_rank.alias("place"))


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    **aggregates: RunningAggregate,
) -> DataFrame:
    """For each left row, aggregate the right rows with the same ``keys`` at or before its time.

    Both inputs need an ``at`` timestamp and a ``sequence`` tie-breaker. They are unioned into one
    series, so each is read once and the cost is linear regardless of how many rows match.
    """
    values = [agg.value.alias(name) for name, agg in aggregates.items()]
    merged = left.withColumn("_asks", F.lit(True)).unionByName(
        right.select(*keys, "at", "sequence", *values, F.lit(False).alias("_asks")),
        allowMissingColumns=True,
    )
    order = ["at", "_asks", "sequence"]
    merged_aggregates = {
        name: agg._replace(value=F.col(name)) for name, agg in aggregates.items()
    }
    merged, stats = checkpoint_with_aggregates(merged, count=F.count("*"))
    blocks = assign_range_blocks(merged, [*keys, *order], stats["count"])
    aggregated = with_running_aggregates(blocks, keys, order, **merged_aggregates)
    return aggregated.filter("_asks").drop("_asks", "at", "sequence")


def with_rolling_aggregates(
    blocks: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    lookback_rows: int,
    build_aggregates: Callable[[WindowSpec], Mapping[str, Column]],
    chunk_size: int = 4096,
) -> DataFrame:
    """Add each row's ``position`` and window aggregates looking back at most ``lookback_rows``.

    Each series is split into fixed-size chunks, and each chunk is prefixed with copies of the
    preceding ``lookback_rows`` rows.
    """
    chunk_size = max(chunk_size, lookback_rows)
    primary_chunk = integer_divide(F.col("position"), chunk_size)
    overlap_chunk = integer_divide(F.col("position") + lookback_rows, chunk_size)
    return (
        with_row_number(blocks, keys, order, "position")
        .withColumn("_run", F.explode(F.sequence(primary_chunk, overlap_chunk)))
        .withColumns(
            dict(
                build_aggregates(Window.partitionBy(*keys, "_run").orderBy("position"))
            )
        )
        .filter(F.col("_run") == primary_chunk)
        .drop("_run")
    )


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per group, with one column per entry in ``percentiles``.

    Block row counts identify the block containing each rank, so only those blocks are sorted.
    """
    blocks = assign_range_blocks(df.select(*keys, value_col), [value_col])
    group_window = Window.partitionBy(*keys)
    cumulative_count = F.sum("count").over(group_window.orderBy(BLOCK_COLUMN))
    targets = (
        blocks.groupBy(*keys, BLOCK_COLUMN)
        .count()
        .withColumns(
            {
                "before": cumulative_count - F.col("count"),
                "size": F.sum("count").over(group_window),
            }
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("rank", F.expr("(size * percent + 99) div 100 - before"))
        .filter(F.col("rank").between(1, F.col("count")))
        .select(*keys, BLOCK_COLUMN, "percent", "rank")
    )
    block_window = Window.partitionBy(*keys, "percent").orderBy(value_col)
    percentile_exprs = [
        F.min(F.when(F.col("percent") == percentile, F.col(value_col))).alias(name)
        for name, percentile in percentiles.items()
    ]
    return (
        lookup_join(blocks, targets, [*keys, BLOCK_COLUMN])
        .groupBy(*keys, "percent", "rank", value_col)
        .count()
        .withColumn("reached", F.sum("count").over(block_window))
        .filter(F.col("reached") >= F.col("rank"))
        .groupBy(*keys)
        .agg(*percentile_exprs)
    )
