"""Detect benchmark contamination in training data and remove the affected spans or documents.

The hashes of the benchmark's word n-grams (windows) are broadcast. Every document window is looked
up by hash, and each candidate match is verified against the benchmark text so that hash collisions
cannot cause false positives. The documents are never shuffled.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
"""

from __future__ import annotations

import string
from functools import cache, partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.frames import (
    split_for_broadcast,
    unique_column_name,
    make_text_udf,
    utf8,
    with_struct_fields,
)
from tickwright.llm.texts import (
    ALPHANUMERIC_MASK,
    HashSet,
    TextBatch,
    WordBatch,
    count_between,
    struct_array,
)
from tickwright.operators.joins import LookupTable
from tickwright.session import checkpoint_df

WINDOW_WORDS = 10
BROADCAST_TEXT_BYTES = 16 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SPANS_TYPE = "array<struct<start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_CONTAMINATION_SCHEMA = f"n_words long, n_hit long, spans {_SPANS_TYPE}, item_ids array<string>, clean_text binary"


class _BenchmarkWindowIndex:
    """Index from word-window hashes to their benchmark items and byte offsets."""

    def __init__(self, items: pa.Table, window_words: int) -> None:
        self._item_ids = items["item_id"].to_pylist()
        texts = TextBatch.of(items["words"])
        words = texts.words(ALPHANUMERIC_MASK)
        window_starts, hashes = words.shingles(window_words)
        sort_order = np.argsort(hashes)
        window_starts = window_starts[sort_order]
        self._data = texts.data
        self._items = (
            np.searchsorted(words.offsets, window_starts, "right") - 1
        ).astype(np.uint32)
        lengths = np.minimum(words.counts, window_words)[self._items]
        self._starts = words.starts[window_starts].astype(np.uint32)
        self._ends = words.ends[window_starts + lengths - 1].astype(np.uint32)
        self.lengths = np.unique(lengths).tolist()
        self.hash_set = HashSet(hashes[sort_order])

    def items_with(self, window: bytes, window_hash: np.uint64) -> set[str | None]:
        """Return the IDs of items with an exact match for ``window`` (space-separated words)."""
        hashes = self.hash_set.hashes
        entries = range(
            hashes.searchsorted(window_hash), hashes.searchsorted(window_hash, "right")
        )
        return {
            self._item_ids[self._items[entry]]
            for entry in entries
            if self._data[self._starts[entry] : self._ends[entry]] == window
        }


def _remove_spans(
    texts: TextBatch, words: WordBatch, row: int, spans: np.ndarray
) -> bytes:
    spans = spans + words.offsets[row]
    starts = [texts.offsets[row], *words.ends[spans[:, 1] - 1]]
    ends = [*words.starts[spans[:, 0]], texts.offsets[row + 1] - 1]
    return b"".join(texts.data[start:end] for start, end in zip(starts, ends))


def _scan_batch(
    shared: Broadcast, batch: pa.Array, earlier_spans: pa.Array, earlier_items: pa.Array
) -> pa.Array:
    """Match a batch against one benchmark chunk and merge in the matches from previous chunks."""
    index: _BenchmarkWindowIndex = shared.value
    texts = TextBatch.of(batch)
    lowercased = texts.lower()
    words = lowercased.words(ALPHANUMERIC_MASK)
    match_mask = np.zeros(len(words.starts), bool)
    item_ids = [set(ids) for ids in earlier_items.to_pylist()]
    for start, matches in zip(words.offsets, earlier_spans.to_pylist()):
        for span in matches:
            match_mask[start + span["start"] : start + span["end"]] = True

    lookup_item_ids = cache(index.items_with)
    for length in index.lengths:
        window_starts, hashes = words.windows(length)
        candidates = index.hash_set.members(hashes)
        rows = np.searchsorted(words.offsets, window_starts[candidates], "right") - 1
        for row, start, window_hash in zip(
            rows, window_starts[candidates], hashes[candidates]
        ):
            window = slice(start, start + length)
            bounds = zip(words.starts[window].tolist(), words.ends[window].tolist())
            if matches := lookup_item_ids(
                b" ".join(lowercased.data[a:b] for a, b in bounds), window_hash
            ):
                match_mask[window] = True
                item_ids[row] |= matches

    match_counts = count_between(np.flatnonzero(match_mask), words.offsets)
    spans = [()] * len(texts)
    clean_texts = [None] * len(texts)
    for row in np.flatnonzero(match_counts):
        doc_mask = match_mask[words.offsets[row] : words.offsets[row + 1]]
        runs = np.flatnonzero(np.diff(doc_mask, prepend=False, append=False)).reshape(
            -1, 2
        )
        spans[row] = [tuple(run) for run in runs.tolist()]
        clean_texts[row] = _remove_spans(texts, words, row, runs)
    return struct_array(
        n_words=words.counts,
        n_hit=match_counts,
        spans=pa.array(spans, _ARROW_SPANS_TYPE),
        item_ids=pa.array(
            [sorted(ids - {None}) for ids in item_ids], pa.list_(pa.string())
        ),
        clean_text=pa.array(clean_texts, pa.binary()),
    )


def _scan_benchmark_chunks(
    docs: DataFrame, parts: list[DataFrame], window_words: int
) -> DataFrame:
    """Scan ``docs`` against one benchmark chunk at a time, accumulating the matches."""
    result_df = docs.withColumns(
        {
            "spans": F.array().cast(_SPANS_TYPE),
            "item_ids": F.array().cast("array<string>"),
        }
    )
    for i, chunk in enumerate(parts):
        result_df = checkpoint_df(result_df) if i else result_df
        index = _BenchmarkWindowIndex(chunk.toArrow(), window_words)
        scan = partial(_scan_batch, docs.sparkSession.sparkContext.broadcast(index))
        result_df = with_struct_fields(
            result_df,
            make_text_udf(scan, _CONTAMINATION_SCHEMA)(utf8(), "spans", "item_ids"),
        )
    return result_df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item. A
    document word is matched if it falls within an occurrence of a window. The added columns are
    ``n_words``, ``n_hit``, ``contaminated``, ``spans`` (zero-based, half-open ranges of matched
    words), ``item_ids`` (distinct, sorted as strings) and ``clean_text`` (text with spans removed).

    Each broadcast holds up to roughly ``broadcast_bytes`` of benchmark text, plus an index four
    times that size. Larger benchmarks are chunked, with one extra pass over the documents per chunk.

    Null and empty texts have no words in either input. Document rows are evaluated independently,
    and duplicate items count once. Items with a null ID still match but are not in ``item_ids``.
    """
    lowercased = F.translate(
        utf8().cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    items_df = benchmark.select(
        F.col("item_id").cast("string"),
        F.array_join(F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0), " ")
        .cast("binary")
        .alias("words"),
    ).distinct()
    row_bytes = F.octet_length("words") + F.octet_length(utf8("item_id")) + 1

    chunks = split_for_broadcast(checkpoint_df(items_df), row_bytes, broadcast_bytes)
    scan = partial(_scan_benchmark_chunks, window_words=window_words)
    if len(chunks) == 1:
        result_df = scan(docs, chunks)
    else:
        # Only the few texts that match at least one chunk need to be checkpointed between chunks.
        hash_col = unique_column_name(docs, "text_hash")
        hashed_df = docs.withColumn(hash_col, F.xxhash64("text"))
        match_dfs = (
            checkpoint_df(scan(hashed_df, [chunk]).filter("n_hit > 0").select(hash_col))
            for chunk in chunks
        )
        candidates = LookupTable(reduce(DataFrame.union, match_dfs).distinct())
        clean_df = scan(
            candidates.join_to(hashed_df, [hash_col], "left_anti"), [items_df.limit(0)]
        )
        result_df = (
            scan(candidates.join_to(hashed_df, [hash_col], "left_semi"), chunks)
            .union(clean_df)
            .drop(hash_col)
        )
    clean_text = F.coalesce(F.col("clean_text").cast("string"), F.col("text"))
    return result_df.withColumns(
        {"clean_text": clean_text, "contaminated": F.col("n_hit") > 0}
    )


def _find_contamination_nested(
    docs: DataFrame, benchmark: DataFrame, window_words: int
) -> DataFrame:
    """Find contamination, nesting the input columns in a ``doc`` struct to avoid name collisions."""
    return find_contamination(
        docs.select(F.struct("*").alias("doc"), "text"), benchmark, window_words
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents flagged by :func:`find_contamination`, returning only the input columns."""
    return (
        _find_contamination_nested(docs, benchmark, window_words)
        .filter("NOT contaminated")
        .select("doc.*")
    )


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove contaminated spans from ``text``, preserving all rows and other columns."""
    annotated_df = _find_contamination_nested(docs, benchmark, window_words)
    cleaned_doc = F.col("doc").withField("text", F.col("clean_text"))
    return annotated_df.select(cleaned_doc.alias("doc")).select("doc.*")
