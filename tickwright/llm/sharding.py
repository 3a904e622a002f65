"""Shard documents on a consistent-hash ring with virtual nodes and bounded loads.

A key maps to the first virtual node at or after its hash. If that node's shard is full, the ring is
probed clockwise for a shard with spare capacity (Mirrokni, Thorup and Zadimoghaddam, 2018). No
shard exceeds its capacity, and changing the number of shards or rows moves few documents.

Rows with the same initial node share a probe sequence. Spark therefore counts the rows per node,
allocations are computed from those counts alone, and a row's rank within its node determines its
shard.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.frames import KeyedDocuments
from tickwright.operators.joins import salted_join
from tickwright.session import checkpoint_df

VIRTUAL_NODES = 256
MAX_RING_NODES = 1 << 20

_NUM_SALTS = 256
_ALLOCATION_SCHEMA = "shared boolean, node int, first_rank long, end_rank long, shard int, first_slot long"


class HashRing:
    """A 64-bit consistent-hash ring of ``shards`` shards with ``virtual_nodes`` nodes each.

    A shard holds at most ``1 + slack`` times the mean number of rows, rounded up. With zero slack,
    shard row counts differ by at most one.
    """

    def __init__(
        self, shards: int, virtual_nodes: int = VIRTUAL_NODES, slack: float = 0.0
    ) -> None:
        if (
            min(shards, virtual_nodes) < 1
            or shards * virtual_nodes > MAX_RING_NODES
            or slack < 0
        ):
            raise ValueError(
                f"a ring needs 1 to {MAX_RING_NODES} nodes and a slack of 0 or more"
            )
        self.shards, self.slack = shards, slack
        names = (
            b"%d:%d" % (shard, n)
            for shard in range(shards)
            for n in range(virtual_nodes)
        )
        points = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64).view(
            np.int64
        )
        ring_order = np.argsort(points)
        self.points = points[ring_order]
        self.owners = (ring_order // virtual_nodes).tolist()
        self._seniority = (ring_order % virtual_nodes).tolist()

    def first_node(self, position: Column) -> Column:
        """Return the index of the first node at or after ``position`` on the ring."""
        points = self.points

        def successor(positions: pa.Array) -> pa.Array:
            return pa.array(
                np.searchsorted(points, positions.to_numpy()) % len(points), pa.int32()
            )

        return F.arrow_udf(successor, "int")(position)

    def capacities(self, n_rows: int) -> list[int]:
        """Return each shard's capacity for a total of ``n_rows`` rows."""
        if self.slack:
            return [math.ceil((1 + self.slack) * n_rows / self.shards)] * self.shards
        return [
            n_rows // self.shards + (shard < n_rows % self.shards)
            for shard in range(self.shards)
        ]

    def stops(self, row_counts: Mapping[tuple[bool, int], int]) -> Iterator[tuple]:
        """Yield allocations of rank ranges to shards, given row counts by ``(shared, node)``.

        Rows with duplicate keys (``shared``) are assigned first, while shards have the capacity to
        co-locate them. In each phase, every node fills its own shard before any overflow is placed.
        """
        capacities = self.capacities(sum(row_counts.values()))
        loads = [0] * self.shards
        assigned = dict.fromkeys(row_counts, 0)
        groups = sorted(
            row_counts, key=lambda group: (self._seniority[group[1]], group)
        )
        n_nodes = len(self.owners)
        for shared, max_probes in (
            (True, 1),
            (True, n_nodes),
            (False, 1),
            (False, n_nodes),
        ):
            for group in (group for group in groups if group[0] == shared):
                for probe in range(max_probes):
                    if assigned[group] == row_counts[group]:
                        break
                    shard = self.owners[(group[1] + probe) % n_nodes]
                    n_rows = min(
                        row_counts[group] - assigned[group],
                        capacities[shard] - loads[shard],
                    )
                    if n_rows:
                        yield *group, assigned[group], assigned[
                            group
                        ] + n_rows, shard, loads[shard]
                        assigned[group] += n_rows
                        loads[shard] += n_rows


def _assign_initial_nodes(positions: DataFrame, ring: HashRing) -> DataFrame:
    """Return each row's initial node, a duplicate-key flag, and a salt to split the node's rows."""
    duplicate_keys = positions.groupBy("position").count().filter("count > 1")
    return salted_join(
        positions, duplicate_keys, ["position"], "row_key", "left"
    ).select(
        "row_key",
        F.col("count").isNotNull().alias("shared"),
        ring.first_node(F.col("position")).alias("node"),
        F.pmod(F.xxhash64("row_key"), F.lit(_NUM_SALTS)).alias("salt"),
    )


def assign_shards(
    docs: DataFrame, ring: HashRing, key: Column | str = "text"
) -> DataFrame:
    """Assign each document a ``shard`` and a contiguous, zero-based ``slot`` within that shard.

    Rows with equal ``key`` are co-located unless duplicate-key rows alone fill the shard, in which
    case balance takes priority. The result depends on ids and keys, not on input order or
    partitioning. Only key hashes are shuffled, and only per-node counts are collected to the driver.

    Null is treated as a regular key. Duplicate rows and rows without an id each get their own slot,
    in input order. Empty input returns an empty DataFrame.
    """
    keyed = KeyedDocuments(docs)
    positions = checkpoint_df(keyed.select(F.xxhash64(key).alias("position")))
    row_nodes = checkpoint_df(_assign_initial_nodes(positions, ring))
    node_keys = ["shared", "node"]
    salted_keys = ["shared", "node", "salt"]

    counts = {
        (shared, node): n
        for shared, node, n in row_nodes.groupBy(node_keys).count().collect()
    }
    allocations = docs.sparkSession.createDataFrame(
        list(ring.stops(counts)), _ALLOCATION_SCHEMA
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy(node_keys).orderBy("salt")
    ) - F.col("count")
    salt_offsets = (
        row_nodes.groupBy(salted_keys)
        .count()
        .select(*salted_keys, rank_offset.alias("ahead"))
    )
    rank = (
        F.col("ahead")
        + F.row_number().over(Window.partitionBy(salted_keys).orderBy("row_key"))
        - 1
    )
    assignments = (
        row_nodes.join(salt_offsets, salted_keys)
        .withColumn("rank", rank)
        .join(F.broadcast(allocations), node_keys)
        .filter("first_rank <= rank AND rank < end_rank")
        .selectExpr("row_key", "shard", "first_slot + rank - first_rank AS slot")
    )
    return keyed.with_columns_of(assignments)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of :func:`assign_shards` to a new Parquet dataset partitioned by shard.

    Multiple tasks can write each shard, and each file is sorted by slot.
    """
    (
        sharded_df.repartition("shard", F.floor(F.col("slot") / rows_per_file))
        .sortWithinPartitions("shard", "slot")
        .write.option("maxRecordsPerFile", rows_per_file)
        .parquet(path, partitionBy="shard")
    )
