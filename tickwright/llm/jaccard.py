"""Exact Jaccard similarity self-join on word n-grams, using vertical partitioning.

The globally ordered n-gram hash space is split into *fragments*. The overlap of two documents is
computed per fragment, and the partial overlaps are summed per pair (Rong et al., "Fast and Scalable
Distributed Set Similarity Joins for Big Data Analytics", 2017). Four optimisations reduce the cost:

1. Documents with identical n-gram sets are deduplicated to one representative.
2. Each fragment is processed in task-sized *slices*. Within a slice, n-grams unique to one document
   are dropped, and n-grams with identical posting lists are merged into one weighted *bundle*.
3. Prefix filtering: with bundles sorted by ascending document frequency, a pair can match only if
   enough of both sets remains from their first shared bundle onwards. This prunes pairs that share
   only boilerplate without generating them.
4. When computing connected components, pairs already known to be connected are skipped, and a
   peripheral document stops generating candidates in a cluster once it has joined that cluster.

None of these introduces false negatives. N-grams and bundles are identified by 64-bit hashes, and
sets by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwright.llm.frames import (
    KeyedDocuments,
    make_text_udf,
    utf8,
    with_struct_fields,
)
from tickwright.llm.texts import (
    HashSet,
    TextBatch,
    list_array,
    counts_to_offsets,
    iter_chunk_slices,
    run_starts,
    splitmix64,
    struct_array,
)
from tickwright.operators.graph import find_connected_components
from tickwright.operators.joins import salted_join
from tickwright.session import checkpoint_df, checkpoint_with_aggregates

SHINGLE_WORDS = 5
MIN_PERCENT = 75

_FRAGMENT_SHIFT = 61
_SLICE_SHINGLES = 1_500_000
_MAX_SLICE_TASKS = 1 << 18
_BLOCK_BYTES = 6 << 20
# To avoid skew, hot n-grams are partitioned by document, and each forms its own bundle.
_HOLDERS_PER_MARK = 4
_CROWDED_MARKS = 64
_MAX_CROWDED = 1 << 20
# Initial number of documents per bundle to compare against, and its growth factor per iteration.
_FIRST_ANCHORS = 32
_ANCHOR_GROWTH = 8


def _shingle_sets(batch: pa.Array, length: int) -> list[np.ndarray]:
    """Return the distinct n-gram hashes of each text, in ascending order."""
    shingle_sets = []
    for chunk in iter_chunk_slices(batch):
        words = TextBatch.of(batch[chunk]).lower().words()
        shingle_starts, hashes = words.shingles(length)
        for start, end in pairwise(
            np.searchsorted(shingle_starts, words.offsets).tolist()
        ):
            doc_hashes = np.sort(hashes[start:end])
            shingle_sets.append(doc_hashes[run_starts(doc_hashes)])
    return shingle_sets


def _compute_set_stats(length: int, batch: pa.Array) -> pa.Array:
    """Return the size and digest of each text's shingle set.

    The first row's ``marks`` samples the batch's repeated hashes, for detecting hot n-grams.
    """
    shingle_sets = _shingle_sets(batch, length)
    sample = np.sort(np.concatenate(shingle_sets))[::_HOLDERS_PER_MARK]
    repeated_hashes = sample[1:][sample[1:] == sample[:-1]].view(np.int64)
    return struct_array(
        size=pa.array(map(len, shingle_sets), pa.int64()),
        digest=pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        marks=list_array(
            [len(repeated_hashes)] + [0] * (len(shingle_sets) - 1), repeated_hashes
        ),
    )


def _pack_hashes(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)


def _unpack_hashes(column: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)


def _partition_shingles(
    length: int, slices: int, crowded: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield packed hashes and delta-encoded row keys for each block of documents and each slice."""
    blocks = (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch["text"], _BLOCK_BYTES)
    )
    for block in blocks:
        block = block.sort_by("row_key")
        sets_by_digest: dict[bytes, tuple[int, np.ndarray]] = {}
        for key, doc_hashes in zip(
            block["row_key"].to_pylist(), _shingle_sets(block["text"], length)
        ):
            sets_by_digest.setdefault(
                xxhash.xxh3_128_digest(doc_hashes), (key, doc_hashes)
            )
        doc_keys, shingle_sets = zip(*sets_by_digest.values())
        hashes = np.concatenate(shingle_sets)
        keys = np.repeat(
            np.array(doc_keys, np.int64).view(np.uint64), list(map(len, shingle_sets))
        )

        slice_ids = hashes >> np.uint64(32)
        is_hot = crowded.value.members(hashes)
        slice_ids[is_hot] = splitmix64(keys[is_hot]) >> np.uint64(32)
        slice_ids = (slice_ids * np.uint64(slices) >> np.uint64(32)).astype(
            np.min_scalar_type(slices)
        )
        order = np.argsort(slice_ids, kind="stable")
        slice_ids = slice_ids[order]
        hashes = hashes[order]
        keys = keys[order]
        starts = run_starts(slice_ids)
        deltas = np.diff(keys, prepend=np.uint64(0))
        deltas[starts] = keys[starts]
        yield pa.record_batch(
            {
                "slice": slice_ids[starts].astype(np.int32),
                "hashes": _pack_hashes(hashes, starts),
                "steps": _pack_hashes(deltas, starts),
            }
        )


def _bundle_slice(crowded: Broadcast, rows: pa.Table) -> pa.Table:
    """Count the n-grams per document and bundle in one slice.

    A bundle id is a hash of the bundle's posting list, with the fragment id in the high bits.
    """
    hashes = _unpack_hashes(rows["hashes"])
    deltas = _unpack_hashes(rows["steps"])
    lengths = pc.binary_length(rows["steps"]).to_numpy() // deltas.itemsize
    keys = np.cumsum(deltas)
    row_starts = counts_to_offsets(lengths)[:-1]
    keys -= np.repeat(keys[row_starts] - deltas[row_starts], lengths)

    order = np.argsort(hashes)
    hashes = hashes[order]
    is_repeat = hashes[1:] == hashes[:-1]
    is_shared = np.append(is_repeat, False) | np.append(False, is_repeat)
    is_shared[crowded.value.members(hashes)] = True
    hashes = hashes[is_shared]
    keys = keys[order[is_shared]]

    starts = run_starts(hashes)
    shingles = hashes[starts]
    low_mask = np.uint64((1 << _FRAGMENT_SHIFT) - 1)
    posting_hashes = np.add.reduceat(splitmix64(~splitmix64(keys)), starts)
    bundle_ids = shingles & ~low_mask | posting_hashes & low_mask
    is_hot = crowded.value.members(shingles)
    bundle_ids[is_hot] = shingles[is_hot]
    bundle_ids = np.repeat(bundle_ids, np.diff(starts, append=len(hashes)))
    postings = pa.table(
        {"row_key": keys.view(np.int64), "bundle": bundle_ids.view(np.int64)}
    )
    counts = postings.group_by(["row_key", "bundle"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "weight"})


class JaccardJoin:
    """Self-join that links ``docs`` with a Jaccard similarity of at least ``min_percent`` percent.

    Each document is represented by its set of ``shingle_words``-word n-grams, with ASCII letters
    lowercased. A shorter document yields one shingle of all its words. A null or blank text has an
    empty set and never matches. Every row is treated as a separate document, even if its ``doc_id``
    is duplicated or null.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = SHINGLE_WORDS,
        min_percent: int = MIN_PERCENT,
    ) -> None:
        if shingle_words < 1 or not 0 < min_percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )
        self._docs = KeyedDocuments(docs)
        self._words = shingle_words
        self._percent = min_percent
        set_stats_udf = make_text_udf(
            partial(_compute_set_stats, shingle_words),
            "size long, digest binary, marks array<long>",
            _BLOCK_BYTES,
        )
        set_stats = with_struct_fields(
            self._docs.select("doc_id", "text"), set_stats_udf(utf8())
        )
        self._sets, metrics = checkpoint_with_aggregates(
            set_stats.drop("text"), shingles=F.sum("size")
        )
        self._classes = checkpoint_df(
            self._sets.filter("size > 0")
            .groupBy("digest", "size")
            .agg(F.min("row_key").alias("row_key"))
        )
        self._bundles = checkpoint_df(
            self._in_order_of_rarity(self._held(metrics["shingles"] or 0))
        )

    def components(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id`` (min reachable id)."""
        members = self._docs.keys_to_ids(self._members(self._roots()), "leader")
        return members.selectExpr(
            "doc_id", "size AS n_shingles", "leader AS component_id"
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each component, with its original columns."""
        return self._docs.without(
            self._members(self._roots()).filter("row_key != leader")
        )

    def links(self) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct sets, and a document-to-representative mapping.

        The pairs have ``doc_a``, ``doc_b`` and ``jaccard``; the mapping has ``doc_id`` and
        ``class_id``. Unlike :meth:`components`, this is quadratic in near-duplicate cluster size.
        """
        prefixes = self._prefixes()
        matches = self._verified(
            self._meetings(prefixes, prefixes).filter("anchor < row_key")
        )
        pairs = matches.selectExpr(
            "row_key", "anchor AS doc_a", "row_key AS doc_b", "jaccard"
        )
        pairs = self._docs.keys_to_ids(self._docs.keys_to_ids(pairs, "doc_a"), "doc_b")
        members = self._docs.keys_to_ids(self._members(), "leader")
        return pairs.drop("row_key"), members.selectExpr("doc_id", "leader AS class_id")

    def _held(self, shingles: int) -> DataFrame:
        """Return the bundles of representatives with enough shared n-grams to possibly match."""
        hash_counts = (
            self._sets.select(F.explode("marks").alias("hash")).groupBy("hash").count()
        )
        frequent = hash_counts.filter(F.col("count") >= _CROWDED_MARKS)
        most_frequent = frequent.sort(F.desc("count")).limit(_MAX_CROWDED)
        sc = hash_counts.sparkSession.sparkContext
        hashes = most_frequent.toArrow()["hash"].to_numpy().view(np.uint64)
        hot_hashes = sc.broadcast(HashSet(np.sort(hashes)))

        num_slices = max(
            math.ceil(shingles / _SLICE_SHINGLES), 8 * sc.defaultParallelism
        )
        partition_fn = partial(_partition_shingles, self._words, num_slices, hot_hashes)
        return (
            self._docs.select(utf8().alias("text"))
            .mapInArrow(partition_fn, "slice int, hashes binary, steps binary")
            .repartitionById(min(num_slices, _MAX_SLICE_TASKS), "slice")
            .groupBy("slice")
            .applyInArrow(
                lambda rows: _bundle_slice(hot_hashes, rows),
                "row_key long, bundle long, weight long",
            )
            .repartition("row_key")
            .groupBy("row_key", "bundle")
            .agg(F.sum("weight").alias("weight"))
            .withColumn("shared", F.sum("weight").over(Window.partitionBy("row_key")))
            .join(self._classes, "row_key")
            .filter(100 * F.col("shared") >= self._percent * F.col("size"))
            .select("row_key", "size", "bundle", "weight")
        )

    @staticmethod
    def _in_order_of_rarity(postings: DataFrame) -> DataFrame:
        """Return shared bundles with ``rest``, a per-document running weight, most common first."""
        postings = checkpoint_df(postings)
        doc_freqs = postings.groupBy("bundle").count().filter("count > 1")
        freq_window = Window.partitionBy("row_key").orderBy(F.desc("count"), "bundle")
        shared = salted_join(postings, doc_freqs, ["bundle"], "row_key")
        return shared.withColumn("rest", F.sum("weight").over(freq_window)).drop(
            "count"
        )

    def _prefixes(self) -> DataFrame:
        """Return each document's prefix bundles, with the max matching set size as ``reach``."""
        max_match_size = F.expr(
            f"rest * {100 + self._percent} DIV {self._percent} - size"
        )
        prefixes = self._bundles.filter(
            100 * F.col("rest") >= self._percent * F.col("size")
        )
        return prefixes.select(
            "bundle",
            "row_key",
            "size",
            max_match_size.alias("reach"),
            F.col("row_key").alias("root"),
        )

    @staticmethod
    def _meetings(prefixes: DataFrame, anchors: DataFrame) -> DataFrame:
        """Return cross-component candidate pairs that share a bundle and pass the size filter."""
        anchors = anchors.selectExpr(
            "bundle",
            "row_key AS anchor",
            "size AS anchor_size",
            "reach AS anchor_reach",
            "root AS anchor_root",
        )
        return (
            salted_join(prefixes, anchors, ["bundle"], "row_key")
            .filter(
                "root != anchor_root AND size <= anchor_reach AND anchor_size <= reach"
            )
            .selectExpr("anchor", "row_key", "size + anchor_size AS sizes")
            .distinct()
        )

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Sum per-fragment overlaps and keep the ``candidates`` that meet the Jaccard threshold."""
        segments = self._bundles.groupBy(
            "row_key", F.shiftrightunsigned("bundle", _FRAGMENT_SHIFT).alias("fragment")
        ).agg(
            F.map_from_entries(F.collect_list(F.struct("bundle", "weight"))).alias(
                "weights"
            )
        )
        anchor_segments = segments.toDF("anchor", "fragment", "anchor_weights")
        shared_weights = F.map_zip_with(
            "anchor_weights", "weights", lambda _, a, b: F.when(a == b, a).otherwise(0)
        )
        partial_overlap = F.aggregate(
            F.map_values(shared_weights), F.lit(0).cast("long"), lambda acc, x: acc + x
        )
        overlap = F.col("overlap")
        union = F.col("sizes") - F.col("overlap")
        return (
            salted_join(
                checkpoint_df(candidates), anchor_segments, ["anchor"], "row_key"
            )
            .join(segments, ["row_key", "fragment"])
            .groupBy("anchor", "row_key", "sizes")
            .agg(F.sum(partial_overlap).alias("overlap"))
            .filter(100 * overlap >= self._percent * union)
            .select("anchor", "row_key", (overlap / union).alias("jaccard"))
        )

    def _roots(self) -> DataFrame:
        """Compute the connected components of the representatives.

        Each bundle's documents are first compared with its most central one (the largest
        ``reach - size``), which connects most of a cluster. Any missing edge has an endpoint
        outside the bundle's largest component. Those documents are compared with a growing number
        of the bundle's documents, most central first, until they join that component or run out of
        candidates. For a document that matches a given fraction of a cluster, the number of
        candidate pairs is therefore independent of the cluster size.
        """
        prefixes = self._prefixes()
        centrality_key = F.struct(
            F.col("size") - F.col("reach"), "row_key", "size", "reach", "root"
        )
        hubs = (
            prefixes.groupBy("bundle")
            .agg(F.min(centrality_key).alias("hub"))
            .select("bundle", "hub.*")
        )
        roots = find_connected_components(
            self._verified(self._meetings(prefixes, hubs)), "anchor", "row_key"
        )

        anchor_limit = _FIRST_ANCHORS
        while True:
            unresolved, metrics = checkpoint_with_aggregates(
                self._contested(prefixes, roots), most=F.max("holders")
            )
            if metrics["most"] is None:
                return roots
            edges = self._verified(self._outsider_meetings(unresolved, anchor_limit))
            roots = find_connected_components(
                roots.union(edges.select("anchor", "row_key")), "node", "root"
            )
            if metrics["most"] <= anchor_limit:
                return roots
            prefixes = unresolved.filter(F.col("holders") > anchor_limit).select(
                prefixes.columns
            )
            anchor_limit *= _ANCHOR_GROWTH

    def _outsider_meetings(self, unresolved: DataFrame, anchor_limit: int) -> DataFrame:
        """Generate candidate pairs for the documents outside each bundle's largest component.

        Each is paired with about ``anchor_limit`` of the bundle's documents. The smaller side of
        the join supplies the anchors.
        """
        is_outside = F.col("root") != F.col("largest")
        within_limit = F.col("place") < anchor_limit
        outside_is_larger = F.col("outsiders") > anchor_limit
        return self._meetings(
            unresolved.filter(
                F.when(outside_is_larger, is_outside).otherwise(within_limit)
            ),
            unresolved.filter(
                F.when(outside_is_larger, within_limit).otherwise(is_outside)
            ),
        )

    @staticmethod
    def _contested(prefixes: DataFrame, roots: DataFrame) -> DataFrame:
        """Return the prefixes that could still merge two components, with per-bundle statistics.

        ``place`` is an approximate rank in ``[0, holders)``, with the most central documents first.
        Ties are broken by hash, so that no task has to sort all the documents of a bundle.
        """
        labelled = checkpoint_df(
            prefixes.join(roots.toDF("row_key", "known"), "row_key", "left")
            .withColumn("root", F.coalesce("known", "root"))
            .withColumn("slack", F.col("reach") - F.col("size"))
            .drop("known")
        )
        size_bounds = F.min("size").alias("size"), F.max("reach").alias("reach")
        bundle_stats = (
            labelled.groupBy("bundle", "root")
            .agg(F.count("*").alias("members"), *size_bounds)
            .groupBy("bundle")
            .agg(
                F.max(F.struct("members", "root"))["root"].alias("largest"),
                F.sum("members").alias("holders"),
                (F.sum("members") - F.max("members")).alias("outsiders"),
                *size_bounds,
            )
            .filter("outsiders > 0 AND size <= reach")
            .withColumnsRenamed({"size": "least_size", "reach": "most_reach"})
        )
        slack_window = Window.partitionBy("bundle").orderBy(F.desc("slack"))
        slack_ranks = (
            labelled.groupBy("bundle", "slack")
            .agg(F.count("*").alias("tied"))
            .join(bundle_stats, "bundle")
            .withColumn("ahead", F.sum("tied").over(slack_window) - F.col("tied"))
        )
        tiebreaker = F.shiftrightunsigned(F.xxhash64("row_key"), 48) / (1 << 16)
        return (
            salted_join(labelled, slack_ranks, ["bundle", "slack"], "row_key")
            .filter("size <= most_reach AND least_size <= reach")
            .withColumn("place", F.col("ahead") + F.floor(tiebreaker * F.col("tied")))
        )

    def _members(self, roots: DataFrame | None = None) -> DataFrame:
        """Add ``leader`` to each row: its representative, or its root if ``roots`` is given."""
        representatives = self._classes.select(
            "digest", F.col("row_key").alias("leader")
        )
        if roots is not None:
            representatives = representatives.join(
                roots.toDF("leader", "root"), "leader", "left"
            ).select("digest", F.coalesce("root", "leader").alias("leader"))
        members = salted_join(
            self._sets.drop("marks"), representatives, ["digest"], "row_key", "left"
        )
        return members.withColumn("leader", F.coalesce("leader", "row_key"))
