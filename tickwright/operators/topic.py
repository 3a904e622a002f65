"""Offsets, contents and health metrics for the message topic and its consumers.

Delivery is at-least-once: rows with the same ``partition_id`` and ``log_offset`` are duplicate
deliveries of one *record*.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.functions.decimals import integer_divide
from tickwright.operators.joins import lookup_join
from tickwright.operators.messages import accepted, decode_messages
from tickwright.operators.ordered import (
    as_of_join,
    previous_value,
    running_max,
    assign_range_blocks,
    with_running_aggregates,
)
from tickwright.schemas import RECORD_KEY, TICK_VALUES
from tickwright.session import checkpoint_with_aggregates

_SEND_ORDER = ("sent_at", *RECORD_KEY)


def get_earliest_records(records: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` records with the lowest offsets in each topic partition.

    Each input split is pruned first, so no single task has to process all duplicates of a record.
    """

    def filter_lowest_offsets(df: DataFrame, *partition_by: str) -> DataFrame:
        rank = F.dense_rank().over(
            Window.partitionBy(*partition_by).orderBy("log_offset")
        )
        return (
            df.withColumn("rank", rank)
            .filter(F.col("rank") <= limit)
            .select(records.columns)
        )

    candidates = filter_lowest_offsets(
        records.withColumn("split", F.spark_partition_id()), "partition_id", "split"
    )
    return filter_lowest_offsets(candidates.distinct(), "partition_id")


def count_messages_by_outcome(records: DataFrame) -> DataFrame:
    """Count records and deliveries per partition and ``outcome`` (accepted or rejection reason)."""
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return (
        decode_messages(records)
        .groupBy("partition_id", outcome)
        .agg(
            F.count_distinct("log_offset").alias("record_count"),
            F.count("*").alias("delivery_count"),
        )
    )


def get_day_snapshots(records: DataFrame) -> DataFrame:
    """Return the price and 24-hour statistics from each symbol's latest valid message."""
    snapshot_cols = ("price", "open_price", "high_price", "low_price", "trades")
    return (
        accepted(decode_messages(records, day_figures=True))
        .groupBy("symbol")
        .agg(F.max(F.struct("event_time", *RECORD_KEY, *snapshot_cols)).alias("newest"))
        .select("symbol", "newest.*")
        .drop(*RECORD_KEY)
    )


def find_missing_ticks(decoded: DataFrame, ticks: DataFrame) -> DataFrame:
    """Return topic ticks missing from ``ticks``, keeping the first sent per symbol and timestamp.

    Each tick retains its record key and send time so that the consumer does not store it again.
    """
    join_keys = ["timestamp_ms", "symbol"]
    first_sent = F.min(F.struct(*_SEND_ORDER, "price", "event_time", "volume"))
    return (
        accepted(decoded)
        .groupBy(*join_keys)
        .agg(first_sent.alias("tick"))
        .join(
            ticks.select(join_keys).distinct().withColumn("stored", F.lit(True)),
            join_keys,
            "left",
        )
        .filter(F.col("stored").isNull())
        .select(*join_keys, "tick.*")
        .select(*TICK_VALUES, *_SEND_ORDER)
    )


def get_end_offsets(records: DataFrame) -> DataFrame:
    """Return the ``end_offset`` (the next offset to be written) for each ``partition_id``."""
    return records.groupBy("partition_id").agg(
        (F.max("log_offset") + 1).alias("end_offset")
    )


def sum_end_offsets(records: DataFrame) -> DataFrame:
    """Return a single row whose ``total`` is the sum of all partitions' end offsets."""
    return get_end_offsets(records).agg(
        F.coalesce(F.sum("end_offset"), F.lit(0)).alias("total")
    )


def assign_offsets(
    messages: DataFrame, end_offsets: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Assign partitions and offsets round-robin, returning the records and the new end offsets.

    Row counts per input split provide global row numbers without shuffling the messages.
    ``messages`` is read twice, so its partitioning must be stable (e.g. cached or checkpointed).
    """

    def get_element(values: Sequence[int], index: Column) -> Column:
        return F.from_json(F.lit(json.dumps(values)), "array<long>")[index.cast("int")]

    split_id = F.spark_partition_id()
    num_partitions = len(end_offsets)
    first_partition = end_offsets.index(min(end_offsets))
    split_sizes = dict(messages.groupBy(split_id).count().collect())
    prefix_sums = [
        0,
        *accumulate(
            split_sizes.get(i, 0) for i in range(max(split_sizes, default=0) + 1)
        ),
    ]
    # The lower 33 bits of this ID are the row index within the split.
    row_index = (
        get_element(prefix_sums, split_id) + F.monotonically_increasing_id() % 2**33
    )
    partition = (F.col("turn") + first_partition) % num_partitions
    offset = get_element(end_offsets, partition) + integer_divide(
        F.col("turn"), num_partitions
    )
    key_exprs = {"partition_id": partition, "log_offset": offset}
    added_counts = [
        len(
            range(
                (i - first_partition) % num_partitions, prefix_sums[-1], num_partitions
            )
        )
        for i in range(num_partitions)
    ]
    records = messages.withColumn("turn", row_index).withColumns(key_exprs).drop("turn")
    return records, [end + count for end, count in zip(end_offsets, added_counts)]


def resolve_start_offsets(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Resolve the ``start_offset`` for each consumer group and partition.

    Uses the group's latest commit in the partition, even if it is a rewind. Without one, falls back
    to the partition's end offset as of the group's latest commit in any partition. A missing row
    means the group starts from the beginning.
    """
    consumer_key = ["group_name", "partition_id"]
    latest_commit = F.max(F.struct("committed_at", "commit_id", "committed_offset"))
    committed_offsets = commits.groupBy(consumer_key).agg(
        latest_commit["committed_offset"].alias("committed")
    )

    # Cross join groups with the topic's distinct days, so each record matches a group at most once.
    dated_records = records.select(
        *_SEND_ORDER, F.col("sent_at").cast("date").alias("day")
    )
    days = dated_records.select("day", F.isnotnull("day").alias("any")).distinct()
    last_commit_times = commits.groupBy("group_name").agg(
        F.max("committed_at").alias("stopped_at")
    )
    group_days = lookup_join(
        days, last_commit_times.withColumn("any", F.lit(True)), ["any"]
    )
    last_commit_day = F.col("stopped_at").cast("date")
    daily_max_offsets = dated_records.groupBy("day", "partition_id").agg(
        F.max("log_offset").alias("log_offset")
    )
    earlier_offsets = lookup_join(
        daily_max_offsets, group_days.filter(F.col("day") < last_commit_day), ["day"]
    )
    same_day_offsets = lookup_join(
        dated_records, group_days.filter(F.col("day") == last_commit_day), ["day"]
    )
    fallback_offsets = (
        earlier_offsets.unionByName(
            same_day_offsets.filter("sent_at <= stopped_at").drop("sent_at")
        )
        .groupBy(consumer_key)
        .agg((F.max("log_offset") + 1).alias("passed"))
    )
    start_offset = F.coalesce("committed", "passed").alias("start_offset")
    return committed_offsets.join(fallback_offsets, consumer_key, "full").select(
        *consumer_key, start_offset
    )


def compute_partition_health(records: DataFrame) -> DataFrame:
    """Compute each partition's share of records, offset gaps, redeliveries and resends.

    A record with a non-null payload is a resend unless it is that payload's first occurrence.
    Counting first occurrences is therefore enough and avoids a self-join on payload.
    """
    first_occurrence_counts = (
        records.filter(F.col("payload").isNotNull())
        .groupBy(F.unhex(F.sha2("payload", 256)))
        .agg(F.min(F.struct(*_SEND_ORDER))["partition_id"].alias("partition_id"))
        .groupBy("partition_id")
        .agg(F.count("*").alias("first_count"))
    )
    partition_stats, totals = checkpoint_with_aggregates(
        records.groupBy(*RECORD_KEY, F.col("payload").isNotNull().alias("filled"))
        .count()
        .groupBy("partition_id")
        .agg(
            F.count("*").alias("record_count"),
            F.sum(F.col("count") - 1).alias("redelivery_count"),
            F.min("log_offset").alias("first_offset"),
            (F.max("log_offset") + 1).alias("end_offset"),
            F.count_if("filled").alias("filled_count"),
        )
        .join(first_occurrence_counts, "partition_id", "left"),
        records=F.sum("record_count"),
    )
    record_count = F.col("record_count")
    return partition_stats.select(
        "partition_id",
        record_count,
        "redelivery_count",
        "first_offset",
        "end_offset",
        (F.col("end_offset") - F.col("first_offset") - record_count).alias(
            "missing_offsets"
        ),
        (F.col("filled_count") - F.coalesce("first_count", F.lit(0))).alias(
            "resent_count"
        ),
        (record_count / (totals["records"] or 1)).alias("load_share"),
    )


def compute_consumer_lag(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Compute consumer lag for each commit against the partition's ``end_offset`` at that time.

    Within a group and partition, ``rewound`` flags a commit whose offset is lower than the previous
    one, and ``is_current`` flags the latest commit.
    """
    consumer_key = ["group_name", "partition_id"]
    order_by = ["committed_at", "commit_id"]
    end_offsets = as_of_join(
        commits.select(
            "commit_id",
            "partition_id",
            F.col("committed_at").alias("at"),
            F.col("commit_id").alias("sequence"),
        ),
        records.withColumns({"at": F.col("sent_at"), "sequence": F.col("log_offset")}),
        ["partition_id"],
        end_offset=running_max(F.col("log_offset") + 1),
    ).drop("partition_id")
    latest_commits = commits.groupBy(*consumer_key).agg(
        F.max(F.struct(*order_by))["commit_id"].alias("commit_id")
    )
    blocks = assign_range_blocks(commits, [*consumer_key, *order_by])
    offset = F.col("committed_offset")
    return (
        with_running_aggregates(
            blocks, consumer_key, order_by, before=previous_value(offset)
        )
        .join(end_offsets, "commit_id")
        .join(
            latest_commits.select("commit_id", F.lit(True).alias("last")),
            "commit_id",
            "left",
        )
        .select(
            "commit_id",
            *consumer_key,
            "committed_at",
            "end_offset",
            (F.col("end_offset") - offset).alias("offset_lag"),
            F.coalesce(offset < F.col("before"), F.lit(False)).alias("rewound"),
            F.col("last").isNotNull().alias("is_current"),
        )
    )
