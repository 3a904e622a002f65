"""Pairwise correlation of symbol returns, and grouping of correlated symbols.

A self-join on the window would shuffle symbols x symbols x windows rows. Instead, the returns are
partitioned into *tiles* of a few hundred symbols by one week. One task multiplies two tiles as
dense matrices, and another incrementally merges the weekly results for that tile pair. Only then
are symbol pairs expanded into rows, and only those that pass the filters. Tile size is bounded
regardless of the number of symbols or the length of the history.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import partial, reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.functions.times import DAY, add_minutes, floor_time
from tickwright.operators.graph import find_connected_components
from tickwright.operators.joins import lookup_join
from tickwright.schemas import CANDLE_KEY
from tickwright.session import checkpoint_with_aggregates

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_PAIR_KEY = ["symbol_a", "symbol_b"]
_WEEKLY_MOMENTS_SCHEMA = (
    "left int, right int, rows array<string>, columns array<string>, moments binary"
)
_CORRELATION_SCHEMA = (
    "symbol_a string, symbol_b string, shared_count long, correlation double"
)
# Below this ratio of centred to raw sums of squares, cancellation makes the result unreliable.
_CANCELLATION_THRESHOLD = 1e-4


def compute_candle_returns(candles: DataFrame, minutes: int) -> DataFrame:
    """Compute the return (``change``) between positive closes exactly ``minutes`` apart."""
    closes = candles.where(F.col("close_price") > 0).select(
        *CANDLE_KEY, "id", "close_price"
    )
    is_earlier = F.col("earlier")

    def latest_close(condition: Column) -> Column:
        return F.max_by("close_price", F.when(condition, F.col("id")))

    # Decimal division maps equal ratios to equal doubles, so constant returns stay exactly constant.
    return (
        closes.withColumn("earlier", F.explode(F.array(F.lit(False), F.lit(True))))
        .withColumn(
            "window_start",
            add_minutes("window_start", is_earlier.cast("int") * minutes),
        )
        .groupBy(*CANDLE_KEY)
        .agg(
            (
                (latest_close(~is_earlier) - latest_close(is_earlier))
                / latest_close(is_earlier)
            )
            .cast("double")
            .alias("change")
        )
        .where(F.col("change").isNotNull())
    )


def compute_correlations(
    returns: DataFrame,
    min_shared: int = 10,
    tile_symbols: int = 256,
    at_least: float = -1.0,
) -> DataFrame:
    """Compute each symbol pair's Pearson correlation over the windows where both have a return.

    Pairs are omitted if they share fewer than ``min_shared`` windows, if either series is constant,
    or if the correlation is below ``at_least``.
    """
    returns, metrics = checkpoint_with_aggregates(
        returns, symbols=F.approx_count_distinct("symbol")
    )
    num_tiles = max(1, math.ceil(metrics["symbols"] / tile_symbols))
    return (
        returns.withColumns(
            {
                "week": floor_time("window_start", 7 * DAY),
                "tile": F.pmod(F.hash("symbol"), F.lit(num_tiles)),
            }
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_tiles - 1))))
        .withColumns(
            {"left": F.least("tile", "partner"), "right": F.greatest("tile", "partner")}
        )
        .drop("partner")
        .groupBy("week", "left", "right")
        .applyInArrow(_compute_weekly_moments, _WEEKLY_MOMENTS_SCHEMA)
        .repartition("left", "right")
        .sortWithinPartitions("left", "right")
        .mapInArrow(
            partial(_merge_weekly_moments, min_shared, at_least), _CORRELATION_SCHEMA
        )
    )


class _Moments(NamedTuple):
    """Pairwise moments, stored as six matrices indexed by two sorted lists of symbols.

    For each pair they hold the shared count, both means, both centred sums of squares and the
    centred sum of cross products.
    """

    rows: np.ndarray
    columns: np.ndarray
    matrices: np.ndarray

    def plus(self, other: _Moments) -> _Moments:
        """Merge with ``other``, adding the centred sums and correcting for the difference in means."""
        rows = np.union1d(self.rows, other.rows)
        columns = np.union1d(self.columns, other.columns)
        first, second = np.zeros((2, 6, len(rows), len(columns)))
        for aligned, moments in ((first, self), (second, other)):
            indices = np.ix_(
                rows.searchsorted(moments.rows), columns.searchsorted(moments.columns)
            )
            aligned[:, *indices] = moments.matrices
        merged = first + second
        mean_deltas = second[1:3] - first[1:3]
        weight = second[0] / np.maximum(merged[0], 1)
        merged[1:3] = first[1:3] + mean_deltas * weight
        merged[3:] += (
            mean_deltas[[0, 1, 0]] * mean_deltas[[0, 1, 1]] * first[0] * weight
        )
        return _Moments(rows, columns, merged)


def _compute_weekly_moments(key: tuple, returns: pa.Table) -> pa.Table:
    """Compute the :class:`_Moments` of a tile pair for one week, serialised as a single row."""
    tiles = [side.as_py() for side in key[1:]]
    pivoted = returns.to_pandas().pivot(
        index=["tile", "symbol"], columns="window_start", values="change"
    )
    sides = [pivoted[pivoted.index.get_level_values("tile") == tile] for tile in tiles]
    mask_a, mask_b = (side.notna().to_numpy(float) for side in sides)
    a, b = (side.fillna(0.0).to_numpy() for side in sides)

    shared_counts = mask_a @ mask_b.T
    means = np.array([a @ mask_b.T, mask_a @ b.T]) / np.maximum(shared_counts, 1)
    raw_squares = np.array([a**2 @ mask_b.T, mask_a @ b.T**2])
    centred_squares = raw_squares - shared_counts * means**2
    cross_products = a @ b.T - shared_counts * means[0] * means[1]

    is_unstable = (shared_counts > 1) & (
        centred_squares < _CANCELLATION_THRESHOLD * raw_squares
    ).any(axis=0)
    for row in np.flatnonzero(is_unstable.any(axis=1)):
        unstable_cols = np.flatnonzero(is_unstable[row])
        shared_mask = mask_a[row] * mask_b[unstable_cols]
        values = np.array(np.broadcast_arrays(a[row], b[unstable_cols]))
        first_values = np.take_along_axis(
            values, shared_mask.argmax(axis=1)[None, :, None], axis=2
        )
        offsets = ((values - first_values) * shared_mask).sum(axis=2) / shared_counts[
            row, unstable_cols
        ]
        means[:, row, unstable_cols] = first_values[..., 0] + offsets
        centred = (values - first_values - offsets[..., None]) * shared_mask
        centred_squares[:, row, unstable_cols] = (centred**2).sum(axis=2)
        cross_products[row, unstable_cols] = (centred[0] * centred[1]).sum(axis=1)

    symbols = (side.index.get_level_values("symbol").tolist() for side in sides)
    columns = [pa.array([tile], pa.int32()) for tile in tiles]
    columns += [pa.array([names], pa.list_(pa.string())) for names in symbols]
    columns.append(
        pa.array(
            [
                np.array(
                    [shared_counts, *means, *centred_squares, cross_products]
                ).tobytes()
            ]
        )
    )
    return pa.table(columns, ["left", "right", "rows", "columns", "moments"])


def _merge_weekly_moments(
    min_shared: int, at_least: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def unpack_moments(record: dict) -> _Moments:
        rows, columns = (np.array(record[axis], object) for axis in ("rows", "columns"))
        matrices = np.frombuffer(record["moments"]).reshape(6, len(rows), len(columns))
        return _Moments(rows, columns, matrices)

    weekly_records = (record for batch in batches for record in batch.to_pylist())
    for (left, right), pair_records in groupby(
        weekly_records, lambda record: (record["left"], record["right"])
    ):
        merged = reduce(_Moments.plus, map(unpack_moments, pair_records))
        shared_counts, _, _, squares_a, squares_b, cross_products = merged.matrices
        keep_mask = (shared_counts >= min_shared) & (squares_a > 0) & (squares_b > 0)
        correlation = np.clip(
            cross_products / np.sqrt(np.where(keep_mask, squares_a * squares_b, 1)),
            -1,
            1,
        )
        keep_mask &= correlation >= at_least
        pair_indices = np.nonzero(np.triu(keep_mask, 1) if left == right else keep_mask)
        symbols = np.sort(
            [merged.rows[pair_indices[0]], merged.columns[pair_indices[1]]], axis=0
        )
        yield pa.record_batch(
            {
                **{
                    column: pa.array(side, pa.string())
                    for column, side in zip(_PAIR_KEY, symbols)
                },
                "shared_count": shared_counts[pair_indices].astype(np.int64),
                "correlation": correlation[pair_indices],
            }
        )


def group_connected_symbols(symbols: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each symbol with the smallest symbol and the size of its connected component."""
    roots = find_connected_components(edges, *_PAIR_KEY).toDF("symbol", "group_symbol")
    sizes = roots.groupBy("group_symbol").agg((F.count("*") + 1).alias("size"))
    members = symbols.join(roots, "symbol", "left").select(
        "symbol", F.coalesce("group_symbol", "symbol").alias("group_symbol")
    )
    return lookup_join(members, sizes, ["group_symbol"], "left").select(
        "symbol", "group_symbol", F.coalesce("size", F.lit(1)).alias("group_size")
    )
