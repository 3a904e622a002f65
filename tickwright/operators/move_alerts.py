"""Price move alerts, triggered when a price moves a given threshold from the last alert's price.

Each alert resets the anchor (reference price) for the next, so a naive implementation needs a
single task per symbol. However, for any initial anchor, the first alert in a block of ticks must be
a new high or low of that block, and it determines the block's remaining alerts. The job therefore
has three steps:

1. In parallel, list each block's *openings* (candidate first alerts): every new high or low, with
   the block's final anchor and alert count if that tick triggers first. The list stops once the
   price range spans two thresholds, since any anchor would have triggered by then.
2. Scan each symbol's openings in order to propagate the actual initial anchor to each block.
3. In parallel, replay each block's ticks from that anchor.

A slow, steady drift makes every tick an opening. Such a block emits only its low and high, which is
enough for the scan to skip it if no alert triggers. Otherwise the scan stops there, the block is
evaluated with its now-known anchor, and the scan is rerun.

Prices are represented as unscaled integers, in units of their last decimal place.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from decimal import Decimal
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.operators.joins import lookup_join
from tickwright.operators.ordered import BLOCK_COLUMN, assign_range_blocks
from tickwright.schemas import TICK_ORDER, TICK_SERIES_ORDER
from tickwright.session import checkpoint_df, checkpoint_with_aggregates

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BASIS_POINTS_PER_UNIT = 10_000
_PRICE_TYPE = pa.decimal128(20, 8)
_BLOCK_KEY = ["symbol", BLOCK_COLUMN]
_CHUNK_SIZE = 512
_OPENING_SCHEMA = (
    f"symbol string, {BLOCK_COLUMN} int, step long, price decimal(20,8), last_anchor decimal(20,8), "
    "alerts long"
)
_ENTRY_STATE_SCHEMA = f"symbol string, {BLOCK_COLUMN} int, anchor decimal(20,8), alerts_before long, waits boolean"
_ALERT_SCHEMA = (
    "id long, symbol string, event_time timestamp_ntz, price decimal(20,8), "
    "anchor_price decimal(20,8), alert_number long"
)


def detect_move_alerts(
    ticks: DataFrame, basis_points: int = 100, max_openings: int = 2048
) -> DataFrame:
    """Return ticks with a positive price at least ``basis_points`` away from the symbol's anchor.

    The anchor starts at the symbol's first price and resets to the price of each alert.
    ``max_openings`` limits the openings emitted per block and does not affect the result.
    """
    if not 0 < basis_points < _BASIS_POINTS_PER_UNIT:
        raise ValueError(
            f"the move must lie between 0 and {_BASIS_POINTS_PER_UNIT} basis points"
        )
    valid_ticks = ticks.filter(F.col("price") > 0).select(
        "id", "symbol", "event_time", "price"
    )
    blocks = assign_range_blocks(valid_ticks, TICK_SERIES_ORDER)

    def compute_openings(input_blocks: DataFrame) -> DataFrame:
        return input_blocks.groupBy(_BLOCK_KEY).applyInArrow(
            lambda rows: _TickBlock(rows, basis_points).openings(max_openings),
            _OPENING_SCHEMA,
        )

    openings = checkpoint_df(compute_openings(blocks))
    while True:
        entry_states, stats = checkpoint_with_aggregates(
            openings.repartition("symbol")
            .sortWithinPartitions(*_BLOCK_KEY, "step")
            .mapInArrow(
                partial(_propagate_anchors, move=basis_points), _ENTRY_STATE_SCHEMA
            ),
            waiting=F.count_if("waits"),
        )
        if not stats["waiting"]:
            break
        resolved_openings = compute_openings(
            lookup_join(blocks, entry_states.filter("waits"), _BLOCK_KEY)
        )
        openings = checkpoint_df(openings.union(resolved_openings).hint("rebalance"))
    grouped_blocks = lookup_join(blocks, entry_states, _BLOCK_KEY).groupBy(_BLOCK_KEY)
    return grouped_blocks.applyInArrow(
        lambda rows: _TickBlock(rows, basis_points).replay(), _ALERT_SCHEMA
    )


class _TickBlock:
    """One symbol's ticks in one block, with per-chunk min/max prices for data skipping."""

    def __init__(self, rows: pa.Table, move: int) -> None:
        self._rows = rows.sort_by([(name, "ascending") for name in TICK_ORDER])
        self._move = move
        self._prices = _to_units(self._rows["price"].combine_chunks())
        chunk_starts = np.arange(0, len(rows), _CHUNK_SIZE)
        self._lows = np.minimum.reduceat(self._prices, chunk_starts)
        self._highs = np.maximum.reduceat(self._prices, chunk_starts)
        self._endings: dict[int, tuple[int, int]] = {}

    def openings(self, max_openings: int) -> pa.Table:
        """Return all candidate first alerts, or only the actual one if the anchor is known.

        If there are more than ``max_openings``, return just the low and high with 0 alerts.
        """
        if "anchor" in self._rows.column_names:
            indices, steps = [self._next_firing(-1, self._entry_anchor())], [-1]
        else:
            indices = steps = self._new_extremes().tolist()
        if len(indices) > max_openings:
            indices, steps = [self._prices.argmin(), self._prices.argmax()], [0, 1]
            last_indices, alert_counts = indices, [0, 0]
        else:
            last_indices, alert_counts = map(list, zip(*map(self._ending, indices)))
        return pa.table(
            {
                **{
                    name: pa.repeat(self._rows[name][0], len(indices))
                    for name in _BLOCK_KEY
                },
                "step": steps,
                "price": _to_prices(self._prices[indices]),
                "last_anchor": _to_prices(self._prices[last_indices]),
                "alerts": alert_counts,
            }
        )

    def replay(self) -> pa.Table:
        """Return the block's alerts, starting from its initial anchor and prior alert count."""
        anchors = [self._entry_anchor()]
        alert_indices = []
        index = -1
        while (index := self._next_firing(index, anchors[-1])) is not None:
            alert_indices.append(index)
            anchors.append(self._prices[index])
        alert_numbers = (
            self._rows["alerts_before"][0].as_py() + 1 + np.arange(len(alert_indices))
        )
        return (
            self._rows.select(["id", "symbol", "event_time", "price"])
            .take(np.array(alert_indices, np.int64))
            .append_column("anchor_price", _to_prices(anchors[:-1]))
            .append_column("alert_number", pa.array(alert_numbers))
        )

    def _entry_anchor(self) -> int:
        return int(self._rows["anchor"][0].as_py().scaleb(_PRICE_TYPE.scale))

    def _new_extremes(self) -> np.ndarray:
        lows = np.minimum.accumulate(self._prices)
        highs = np.maximum.accumulate(self._prices)
        indices = np.flatnonzero(
            np.append(True, (lows[1:] < lows[:-1]) | (highs[1:] > highs[:-1]))
        )
        # The tolerance covers floating-point error; a few extra openings are harmless.
        max_price_ratio = (
            (_BASIS_POINTS_PER_UNIT + self._move)
            / (_BASIS_POINTS_PER_UNIT - self._move)
            * (1 + 1e-9)
        )
        return indices[
            : np.count_nonzero(highs[indices] < lows[indices] * max_price_ratio) + 1
        ]

    def _ending(self, start_index: int) -> tuple[int, int]:
        """Return the last alert's index and the alert count, given an alert at ``start_index``.

        Results are memoised because alert sequences from different starts converge quickly.
        """
        path, next_index = [], start_index
        while next_index is not None and next_index not in self._endings:
            path.append(next_index)
            next_index = self._next_firing(next_index, self._prices[next_index])
        last_index, alert_count = (
            (path[-1], 0) if next_index is None else self._endings[next_index]
        )
        for extra_alerts, alert_index in enumerate(reversed(path), start=1):
            self._endings[alert_index] = last_index, alert_count + extra_alerts
        return self._endings[start_index]

    def _next_firing(self, after_index: int, anchor: int) -> int | None:
        lower, upper = _get_alert_thresholds(int(anchor), self._move)

        def find_first_breach(
            lows: np.ndarray, highs: np.ndarray, start: int, end: int | None
        ) -> int | None:
            breaches = np.flatnonzero(
                (lows[start:end] <= lower) | (highs[start:end] >= upper)
            )
            return start + int(breaches[0]) if len(breaches) else None

        prices = self._prices
        chunk = (after_index + 1) // _CHUNK_SIZE + 1
        breach_index = find_first_breach(
            prices, prices, after_index + 1, chunk * _CHUNK_SIZE
        )
        if (
            breach_index is None
            and (chunk := find_first_breach(self._lows, self._highs, chunk, None))
            is not None
        ):
            return find_first_breach(
                prices, prices, chunk * _CHUNK_SIZE, (chunk + 1) * _CHUNK_SIZE
            )
        return breach_index


def _get_alert_thresholds(anchor: int, move: int) -> tuple[int, int]:
    """Return the nearest prices below and above ``anchor`` that trigger an alert."""
    distance = -(-anchor * move // _BASIS_POINTS_PER_UNIT)
    return anchor - distance, anchor + distance


def _propagate_anchors(
    batches: Iterator[pa.RecordBatch], move: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows(batch: pa.RecordBatch) -> Iterable[tuple]:
        units = (_to_units(batch[name]).tolist() for name in ("price", "last_anchor"))
        return zip(
            *(batch[name].to_pylist() for name in _BLOCK_KEY),
            *units,
            batch["alerts"].to_pylist(),
        )

    rows = (row for batch in batches for row in iter_rows(batch))
    for symbol, symbol_rows in groupby(rows, itemgetter(0)):
        anchor, total_alerts, entry_states = None, 0, []
        for block, block_rows in groupby(symbol_rows, itemgetter(1)):
            openings = [row[2:] for row in block_rows]
            anchor = anchor or openings[0][0]
            lower, upper = _get_alert_thresholds(anchor, move)
            exit_states = (
                exit_state
                for price, *exit_state in openings
                if not lower < price < upper
            )
            last_anchor, alert_count = next(exit_states, (anchor, None))
            entry_states.append((block, anchor, total_alerts, alert_count == 0))
            if alert_count == 0:
                break
            anchor = last_anchor
            total_alerts = total_alerts + (alert_count or 0)
        blocks, anchors, alerts_before, pending_flags = zip(*entry_states)
        yield pa.record_batch(
            {
                "symbol": [symbol] * len(blocks),
                BLOCK_COLUMN: pa.array(blocks, pa.int32()),
                "anchor": _to_prices(anchors),
                "alerts_before": alerts_before,
                "waits": pending_flags,
            }
        )


def _to_units(prices: pa.Array) -> np.ndarray:
    """Convert positive prices to unscaled int64 values, or Python integers if any overflows."""
    words = np.frombuffer(
        prices.buffers()[1], np.int64, 2 * len(prices), 16 * prices.offset
    )
    low, high = words[::2], words[1::2]
    if high.any() or (low < 0).any():
        return (high.astype(object) << 64) + low.astype(np.uint64).astype(object)
    return low.copy()


def _to_prices(units: Iterable[int]) -> pa.Array:
    return pa.array(
        [Decimal(int(unit)).scaleb(-_PRICE_TYPE.scale) for unit in units], _PRICE_TYPE
    )
