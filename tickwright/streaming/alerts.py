"""Streaming alerts for price threshold crossings.

Detecting a crossing requires the previous tick, which may arrive late. A tick is therefore
evaluated only once the allowed lateness has elapsed, so no alert is retracted as long as ticks are
processed in arrival order. If a batch contains a tick older than the watermark, as can happen in a
backfill, all ticks from that point on are re-evaluated and the crossings are corrected.

Monitored ticks are stored in a table rather than keyed state, so many tasks can share a hot symbol.
"""

from __future__ import annotations

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.times import in_range, timestamp_literal, add_clamped, utc_now
from tickwright.operators.alerts import crossings, filter_watched_ticks, get_valid_rules
from tickwright.operators.prices import latest_prices
from tickwright.operators.ticks import LOOKBACK, arrival_time, get_max_timestamp
from tickwright.schemas import CROSSINGS, EVALUATED_TICKS, MONITORED_TICKS
from tickwright.session import cached
from tickwright.sources.store import PriceStore
from tickwright.sources.tables import BatchKey
from tickwright.streaming.ingest import timely
from tickwright.streaming.runtime import StreamJob, start_foreach_batch

logger = logging.getLogger(__name__)

_JOB = "crossing_alerts"


class _CrossingEvaluator:
    """Detects crossings in monitored ticks, tracking the last evaluated tick for each symbol."""

    def __init__(self, rules: DataFrame, store: PriceStore) -> None:
        self.rules = get_valid_rules(rules)
        self.watched = store.job_table(_JOB, MONITORED_TICKS)
        self._judged = store.job_table(_JOB, EVALUATED_TICKS)
        self._crossings = store.table(CROSSINGS)

    def advance(
        self, watermark: datetime, min_event_time: datetime | None = None
    ) -> int:
        """Evaluate pending ticks before ``watermark``, reprocessing from ``min_event_time`` if needed."""
        evaluated_df = self._judged.settled().read()
        start = evaluated_df.agg(F.max("judged_until")).first()[0] or datetime.min
        end = max(start, watermark)
        reprocess = min_event_time is not None and min_event_time < start
        previous_df = evaluated_df.drop("judged_until")
        if reprocess:
            logger.warning(
                "ticks came out of order; judging again from %s", min_event_time
            )
            start = min_event_time
            previous_df = latest_prices(self.watched.read(end=min_event_time))

        ticks_df = previous_df.unionByName(self.watched.settled().read(start, end))
        crossings_df = crossings(self.rules, ticks_df).filter(
            in_range("event_time", start, None)
        )
        if reprocess:
            existing_df = (
                self._crossings.settled()
                .read(start, end)
                .select(*CROSSINGS.key, "created_at")
            )
            crossings_df = crossings_df.join(existing_df, [*CROSSINGS.key], "left")
            timestamped_df = crossings_df.withColumn(
                "created_at", F.coalesce("created_at", utc_now())
            )
            rows_written = self._crossings.replace_range(timestamped_df, start, end)
        else:
            rows_written = self._crossings.insert_missing(crossings_df).count
        if end < datetime.max:
            self._judged.replace(
                latest_prices(ticks_df).withColumn(
                    "judged_until", timestamp_literal(end)
                )
            )
        return rows_written


def start_crossing_alerts(
    ticks: DataFrame,
    rules: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    allowance: timedelta = LOOKBACK,
) -> StreamJob:
    """Start a job that appends a row to ``crossings`` whenever a price crosses a rule's threshold.

    ``allowance`` is the allowed lateness: lowering it reduces alert latency but drops more late
    ticks. Pending ticks persist across restarts. Changes to ``rules`` take effect on restart.
    """
    evaluator = _CrossingEvaluator(rules, store)

    def process_batch(batch_df: DataFrame, batch_key: BatchKey) -> dict[str, int]:
        with cached(batch_df):
            watermark = add_clamped(
                get_max_timestamp(batch_df, "arrived_at"), -allowance
            )
            monitored_df = filter_watched_ticks(evaluator.rules, batch_df)
            evaluator.watched.append(monitored_df, batch_key)
            min_event_time = monitored_df.agg(F.min("event_time")).first()[0]
        return {CROSSINGS.name: evaluator.advance(watermark, min_event_time)}

    arrived_at = arrival_time().alias("arrived_at")
    on_time_df = timely(ticks, allowance).select(*MONITORED_TICKS.columns, arrived_at)
    return start_foreach_batch(_JOB, on_time_df, process_batch, store, every)


def finish_crossing_alerts(rules: DataFrame, store: PriceStore) -> int:
    """Evaluate all pending ticks. Call this only after the feed has permanently ended."""
    return _CrossingEvaluator(rules, store).advance(datetime.max)
