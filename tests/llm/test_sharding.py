"""Test hash ring balance, overflow order and limited data movement when resharding."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents
from tickwright.llm.sharding import HashRing, assign_shards, write_shards


def collect_shard_assignments(sharded_df, num_shards):
    assignments = {
        doc_id: (row.shard, row.slot)
        for doc_id, row in collect_by_id(sharded_df).items()
    }
    shard_sizes = Counter(shard for shard, _ in assignments.values())
    assert set(assignments.values()) == {
        (s, slot) for s in range(num_shards) for slot in range(shard_sizes[s])
    }
    return assignments, [shard_sizes[shard] for shard in range(num_shards)]


def test_balances_shards_and_colocates_duplicates_regardless_of_partitioning(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"text {i}" for i in range(900)),
        *(f"copy {i % 30}" for i in range(90)),
    ]
    docs_df = documents(spark, texts)
    assignments, shard_sizes = collect_shard_assignments(
        assign_shards(docs_df, HashRing(16)), 16
    )
    assert max(shard_sizes) - min(shard_sizes) == 1
    shards_by_text = defaultdict(set)
    for doc_id, (shard, _) in assignments.items():
        shards_by_text[texts[doc_id]].add(shard)
    assert {len(shards) for shards in shards_by_text.values()} == {1}
    assert (
        collect_shard_assignments(
            assign_shards(docs_df.repartition(7), HashRing(16)), 16
        )[0]
        == assignments
    )


def test_hot_key_overflows_clockwise(spark):
    ring = HashRing(6, virtual_nodes=4, slack=0.5)
    docs_df = documents(spark, ["same"] * 100)
    key_hash = docs_df.selectExpr("xxhash64(text)").first()[0]
    node_index = sum(point < key_hash for point in ring.points)
    shard_order = list(
        dict.fromkeys(ring.owners[node_index:] + ring.owners[:node_index])
    )
    _, shard_sizes = collect_shard_assignments(assign_shards(docs_df, ring), 6)
    assert [shard_sizes[shard] for shard in shard_order] == [25, 25, 25, 25, 0, 0]


@pytest.mark.parametrize(("slack", "most_moved"), [(0.0, 0.16), (0.5, 0.08)])
def test_adding_a_shard_reassigns_few_rows(spark, slack, most_moved):
    docs_df = documents(spark, map(str, range(8000)))
    before, after = (
        collect_shard_assignments(assign_shards(docs_df, HashRing(n, slack=slack)), n)[
            0
        ]
        for n in (16, 17)
    )
    move_targets = [after[i][0] for i in before if before[i][0] != after[i][0]]
    assert len(move_targets) < most_moved * 8000
    assert not slack or set(move_targets) == {16}


def test_write_shards_preserves_all_rows(spark, tmp_path):
    sharded_df = assign_shards(
        documents(spark, map(str, range(40))), HashRing(3), "doc_id"
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=5)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *sharded_df.columns
    )
    assert collect_by_id(written_df) == collect_by_id(sharded_df)
    assert len(list(tmp_path.glob("shards/shard=0/*.parquet"))) >= 3
