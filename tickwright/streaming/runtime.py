"""Utilities to start, monitor and stop streaming jobs.

Each ``start_*`` function in this package takes a trigger interval, ``every``. If set, the job runs
a batch at that interval until stopped; otherwise it processes the available input and exits. A
job's checkpoint and internal tables are kept in the store under ``_jobs/<name>``.
"""

from __future__ import annotations

import logging
import threading
import time
from collections import Counter, deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickwright.functions.times import to_naive_utc
from tickwright.schemas import JOB_METRICS
from tickwright.session import is_local, session_settings
from tickwright.sources.store import PriceStore
from tickwright.sources.tables import BatchKey, Table

logger = logging.getLogger(__name__)

_TALLY = "tally"
_KEPT_REPORTS = 1000
# Keep streaming state on executor disks with RocksDB so it can exceed executor memory.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class BatchReport(NamedTuple):
    """Metrics for one batch, including rows ``dropped`` by reason and ``written`` by table."""

    job: str
    run_id: str
    batch_id: int
    started_at: datetime
    rows_processed: int
    rows_dropped: int
    duration_ms: int
    rows_per_second: float
    dropped: dict[str, int]
    written: dict[str, int]

    def plus(self, other: BatchReport) -> BatchReport:
        """Combine this report with a later one, keeping this batch's ID and start time."""
        rows_processed = self.rows_processed + other.rows_processed
        duration_ms = self.duration_ms + other.duration_ms
        return self._replace(
            rows_processed=rows_processed,
            rows_dropped=self.rows_dropped + other.rows_dropped,
            duration_ms=duration_ms,
            rows_per_second=1000 * rows_processed / max(duration_ms, 1),
            dropped=dict(Counter(self.dropped) + Counter(other.dropped)),
            written=dict(Counter(self.written) + Counter(other.written)),
        )

    def __str__(self) -> str:
        return (
            f"{self.job} batch {self.batch_id}: {self.rows_processed} rows in "
            f"{self.duration_ms} ms, dropped {self.dropped}, written {self.written}"
        )


@dataclass
class StreamJob:
    """A running streaming query."""

    name: str
    query: StreamingQuery
    _written: dict[int, dict[str, int]] = field(default_factory=dict)
    _last_reported: int = -1

    def new_reports(self) -> list[BatchReport]:
        """Return reports for the batches completed since the last call."""
        reports = []
        for progress in self.query.recentProgress:
            if (
                progress.batchId <= self._last_reported
                or "addBatch" not in progress.durationMs
            ):
                continue
            self._last_reported = progress.batchId
            observed_counts = progress.observedMetrics.get(_TALLY)
            dropped = observed_counts.asDict() if observed_counts else {}
            rows_processed = dropped.pop("processed", progress.numInputRows)
            duration_ms = progress.durationMs["triggerExecution"]
            reports.append(
                BatchReport(
                    job=self.name,
                    run_id=str(progress.runId),
                    batch_id=progress.batchId,
                    started_at=to_naive_utc(datetime.fromisoformat(progress.timestamp)),
                    rows_processed=rows_processed,
                    rows_dropped=sum(dropped.values()),
                    duration_ms=duration_ms,
                    rows_per_second=1000 * rows_processed / max(duration_ms, 1),
                    dropped=dropped,
                    written=self._written.pop(progress.batchId, {}),
                )
            )
        return reports

    def stop(self, timeout: timedelta = timedelta(minutes=1)) -> None:
        """Stop after the current batch. A batch that exceeds ``timeout`` is replayed on restart."""
        deadline = time.monotonic() + timeout.total_seconds()
        while self.query.isActive and self.query.status["isTriggerActive"]:
            if time.monotonic() > deadline:
                break
            time.sleep(0.05)
        self.query.stop()


def run_jobs(
    jobs: Sequence[StreamJob],
    metrics: Table | None = None,
    stop_event: threading.Event | None = None,
) -> list[BatchReport]:
    """Wait until all jobs finish, one fails or ``stop_event`` is set, then stop the remaining jobs.

    Each batch report is logged and appended to ``metrics`` if given. The returned reports cover all
    batches; in long runs, each job's oldest reports are aggregated into one.
    """
    totals: dict[str, BatchReport] = {}
    reports: deque[BatchReport] = deque()

    def collect_reports() -> None:
        new_reports = [report for job in jobs for report in job.new_reports()]
        for report in new_reports:
            logger.info("%s", report)
        if new_reports and metrics is not None:
            metrics.append(
                metrics.spark.createDataFrame(new_reports, JOB_METRICS.schema)
            )
        reports.extend(new_reports)
        while len(reports) > _KEPT_REPORTS:
            oldest = reports.popleft()
            totals[oldest.job] = (
                totals[oldest.job].plus(oldest) if oldest.job in totals else oldest
            )

    try:
        while not (stop_event and stop_event.is_set()):
            terminated = [job.query.awaitTermination(1) for job in jobs]
            if all(terminated):
                break
            collect_reports()
    finally:
        for job in jobs:
            job.stop()
        collect_reports()
    return [*totals.values(), *reports]


def observe_row_counts(rows: DataFrame, **dropped: Column) -> DataFrame:
    """Observe the total row count and the count for each drop reason, for the batch reports."""
    counts = [
        F.count_if(condition).alias(reason) for reason, condition in dropped.items()
    ]
    return rows.observe(_TALLY, F.count("*").alias("processed"), *counts)


def start_foreach_batch(
    name: str,
    rows: DataFrame,
    batch_handler: Callable[[DataFrame, BatchKey], dict[str, int]],
    store: PriceStore,
    every: timedelta | None,
) -> StreamJob:
    """Start a query that passes each batch's new or updated rows to ``batch_handler``.

    The handler returns the rows written per table. Retried batches keep the same :class:`BatchKey`.
    """
    write_counts: dict[int, dict[str, int]] = {}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        batch_key = BatchKey(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId"), batch_id
        )
        # Stateful streams disable adaptive query execution, but the downstream writes need it.
        with session_settings(spark, {"spark.sql.adaptive.enabled": "true"}):
            write_counts[batch_id] = batch_handler(batch_df, batch_key)

    writer = rows.writeStream.outputMode("update").foreachBatch(process_batch)
    return StreamJob(name, _start_query(name, writer, store, every), write_counts)


def start_parquet_append(
    name: str, rows: DataFrame, store: PriceStore, every: timedelta | None
) -> StreamJob:
    """Append a stream of ticks exactly once to the store's Parquet directory ``name``."""
    rows_with_day = rows.withColumn("day", F.col("event_time").cast("date"))
    writer = rows_with_day.writeStream.format("parquet").option(
        "path", store.folder(name)
    )
    return StreamJob(name, _start_query(name, writer.partitionBy("day"), store, every))


def _start_query(
    name: str, writer: DataStreamWriter, store: PriceStore, every: timedelta | None
) -> StreamingQuery:
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    # A query keeps the settings it was started with.
    with session_settings(store.spark, _get_query_settings(store.spark)):
        return writer.option(
            "checkpointLocation", store.folder(f"_jobs/{name}/checkpoint")
        ).start()


def _get_query_settings(spark: SparkSession) -> dict[str, str]:
    defaults = dict(_STATE_DEFAULTS)
    if is_local(spark):
        # Streaming shuffle partitions are not coalesced, and the default 200 is too many locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return {key: spark.conf.get(key, value) for key, value in defaults.items()}
