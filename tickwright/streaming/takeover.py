"""Take over the topic's consumer groups, resuming from their committed offsets."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.functions.times import (
    MICROSECOND,
    interval_literal,
    timestamp_literal,
    utc_now,
)
from tickwright.operators.joins import LookupTable
from tickwright.operators.messages import accepted, decode_messages, rejected
from tickwright.operators.topic import resolve_start_offsets
from tickwright.schemas import GROUP_COMMITS, GROUP_REJECTS, GROUP_TICKS
from tickwright.session import cached, run_concurrently
from tickwright.sources.store import PriceStore
from tickwright.sources.tables import BatchKey
from tickwright.streaming.ingest import observe_rejects
from tickwright.streaming.runtime import StreamJob, start_foreach_batch

_GROUP_PARTITION_KEY = ["group_name", "partition_id"]


def start_consumer_group_takeover(
    records: DataFrame,
    retained_records: DataFrame,
    commits: DataFrame,
    store: PriceStore,
    every: timedelta | None = None,
    name: str = "takeover",
) -> StreamJob:
    """Write unread ticks to ``group_ticks`` and commit offsets for each group in ``commits``.

    ``records`` is a streaming read of the topic and ``retained_records`` a batch read. Each record
    is decoded once for all groups. New offsets go to ``group_commits`` after a batch is stored;
    include them in ``commits`` for the next takeover. A restarted takeover resumes from its
    checkpoint, so takeovers of different groups need different names.
    """
    ticks_table = store.table(GROUP_TICKS)
    rejects_table = store.table(GROUP_REJECTS)
    commits_table = store.table(GROUP_COMMITS).settled()
    last_commit_id, last_commit_time = commits.agg(
        F.max("commit_id"), F.max("committed_at")
    ).first()
    start_offsets = LookupTable(resolve_start_offsets(commits, retained_records))
    groups = LookupTable(
        commits.select("group_name").distinct().withColumn("any", F.lit(True))
    )

    def consume_batch(decoded: DataFrame, _: BatchKey) -> dict[str, int]:
        with cached(decoded.distinct()) as messages:
            # Every group reads partitions added after startup from the earliest offset.
            partitions = messages.select(
                "partition_id", F.isnotnull("partition_id").alias("any")
            )
            assignments = groups.join_to(partitions.distinct(), ["any"]).drop("any")
            assignments = LookupTable(
                start_offsets.join_to(assignments, _GROUP_PARTITION_KEY, "left")
            )
            unread = assignments.join_to(messages, ["partition_id"]).filter(
                "start_offset IS NULL OR log_offset >= start_offset"
            )
            writes = {
                ticks_table.name: lambda: ticks_table.insert_missing(
                    accepted(unread), "sent_at"
                ).count,
                rejects_table.name: lambda: rejects_table.insert_missing(
                    rejected(unread)
                ).count,
            }
            write_counts = run_concurrently(store.spark, writes)
            return (
                write_counts
                if assignments.is_empty
                else write_counts | {commits_table.name: commit_offsets(unread)}
            )

    def commit_offsets(consumed: DataFrame) -> int:
        existing_commits = commits_table.read()
        next_commit_id = (
            max(
                last_commit_id, existing_commits.agg(F.max("commit_id")).first()[0] or 0
            )
            + 1
        )
        next_offsets = consumed.select(
            *_GROUP_PARTITION_KEY, (F.col("log_offset") + 1).alias("committed_offset")
        )
        # Batches can be out of offset order; include this takeover's commits to avoid rewinding.
        prior_offsets = existing_commits.filter(
            F.col("commit_id") > last_commit_id
        ).select(next_offsets.columns)
        max_offsets = (
            next_offsets.union(prior_offsets)
            .groupBy(_GROUP_PARTITION_KEY)
            .max("committed_offset")
        )
        commit_metadata = {
            "commit_id": F.monotonically_increasing_id() + next_commit_id,
            "committed_at": F.greatest(
                utc_now(),
                timestamp_literal(last_commit_time) + interval_literal(MICROSECOND),
            ),
        }
        return commits_table.upsert(
            max_offsets.toDF(*next_offsets.columns).withColumns(commit_metadata)
        )

    decoded = observe_rejects(decode_messages(records))
    return start_foreach_batch(name, decoded, consume_batch, store, every)
