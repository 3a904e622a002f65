"""Toxicity classification by compression distance, with one Zstandard dictionary per class.

Each window of a text is compressed with both the toxic and the ordinary (non-toxic) dictionary. A
logistic regression, fitted on all labelled documents, converts the number of windows that each
dictionary compresses better into a probability. Longer texts need more toxic windows to reach a
probability of 0.5.

Zstandard's built-in trainer selects the most frequent strings. Both classes share those, so any
difference in compressed size is noise. This trainer also uses greedy set cover over each class's
documents, but selects *segments* (word prefixes) that are rare in the other class. Near misses of
each segment are added to the other dictionary, so only a full segment match gives an advantage.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass, replace
from functools import cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.frames import (
    limit_arrow_batch_size,
    make_text_udf,
    utf8,
    with_struct_fields,
)
from tickwright.llm.texts import (
    TextBatch,
    count_between,
    counts_to_offsets,
    struct_array,
)
from tickwright.operators.joins import LookupTable
from tickwright.session import checkpoint_df, checkpoint_with_aggregates

SAMPLES_PER_CLASS = 8000
# Zstandard stores fewer than 64 literals uncompressed, so each extra matched byte reduces the size.
WINDOW_BYTES = 60

_SEGMENT_BYTES = range(5, 13)
_MIN_LIFT = 12
# Minimum coverage for a segment, as a document count and as a fraction of the sample.
_MIN_COVER, _MIN_COVERED_SHARE = 1.0, 0.001
_OTHER_CLASS_PENALTY = 0.25
_NORMALIZATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
# Zero padding lets the match finder reach a window's last bytes, and avoids raw block storage.
_PADDING = 24
_MIN_DISTANCE = 1 << 14


def _compressed_sizes(dictionary: bytes, windows: np.ndarray) -> np.ndarray:
    # Size the tables for the whole dictionary, and search deep enough for all same-prefix entries.
    content = dictionary.rstrip(b"\xff")
    min_match = _SEGMENT_BYTES[0]
    prefix_counts = Counter(
        content[start : start + min_match] for start in range(len(content))
    )
    table_log = len(dictionary).bit_length()
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=min_match,
        search_log=max(6, max(prefix_counts.values(), default=0).bit_length() + 1),
        window_log=14,
        chain_log=table_log,
        hash_log=table_log,
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    compressor = zstandard.ZstdCompressor(
        dict_data=zstd_dict, compression_params=params
    )
    rows = windows.view(f"V{windows.shape[1]}").ravel().tolist()
    return np.fromiter(map(len, map(compressor.compress, rows)), np.int64, len(rows))


def _compare_compression(toxic: bytes, ordinary: bytes, batch: pa.Array) -> pa.Array:
    texts = TextBatch.of(batch, b" ", b" ").lower().translate(_NORMALIZATION_TABLE)
    windows, _, counts = texts.windows(WINDOW_BYTES, _SEGMENT_BYTES[-1] - 1)
    windows = np.pad(windows, ((0, 0), (0, _PADDING)))
    gains = _compressed_sizes(ordinary, windows) - _compressed_sizes(toxic, windows)
    return struct_array(
        n_windows=counts,
        toxic_windows=count_between(
            np.flatnonzero(gains > 0), counts_to_offsets(counts)
        ),
        ordinary_windows=count_between(
            np.flatnonzero(gains < 0), counts_to_offsets(counts)
        ),
    )


def _extract_word_prefixes(batch: pa.Array) -> pa.Array:
    """Return each text's distinct word prefixes, truncated to the maximum segment length."""
    word_lists = (
        text.lower().translate(_NORMALIZATION_TABLE).split()
        for text in batch.to_pylist()
    )
    prefixes = (
        {(b" %b " % word)[: _SEGMENT_BYTES[-1]] for word in set(words)}
        for words in word_lists
    )
    return pa.array(map(list, prefixes), pa.list_(pa.binary()))


def _match_candidates(candidates: list[bytes], batch: pa.Array) -> pa.Array:
    """For each text, return the packed int32 indices of the candidates matching a word prefix."""
    segment_ids = {segment: index for index, segment in enumerate(candidates)}
    short_prefixes = {segment[: _SEGMENT_BYTES[0]] for segment in candidates}

    @cache
    def match_prefix(prefix: bytes) -> list[int]:
        return [
            segment_ids[prefix[:size]]
            for size in _SEGMENT_BYTES
            if prefix[:size] in segment_ids
        ]

    rows = []
    for prefixes in _extract_word_prefixes(batch).to_pylist():
        filtered = (
            prefix
            for prefix in prefixes
            if prefix[: _SEGMENT_BYTES[0]] in short_prefixes
        )
        matched_ids = {index for prefix in filtered for index in match_prefix(prefix)}
        rows.append(np.array(sorted(matched_ids), np.int32).tobytes())
    return pa.array(rows, pa.binary())


def _greedy_set_cover(
    rows: list[bytes], costs: np.ndarray, min_gain: float
) -> list[int]:
    """Select candidates greedily until none reaches ``min_gain``, halving covered rows' weights."""
    row_matches = [np.frombuffer(row, np.int32) for row in rows]
    ids = np.frombuffer(b"".join(rows), np.int32)
    row_ends = np.cumsum(list(map(len, row_matches)))
    row_weights = np.ones(len(row_matches))
    gains = np.bincount(ids, minlength=len(costs)) - costs
    selected: list[int] = []
    while gains.max(initial=0) >= min_gain:
        selected.append(int(gains.argmax()))
        for covered_row in np.searchsorted(
            row_ends, np.flatnonzero(ids == selected[-1]), "right"
        ):
            row_weights[covered_row] /= 2
            gains[row_matches[covered_row]] -= row_weights[covered_row]
        gains[selected[-1]] = 0
    return selected


def _count_segments_by_class(sample: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return ``toxic`` and ``ordinary`` word counts per segment, and the totals per class."""
    sums = {
        label: F.coalesce(F.sum(label), F.lit(0)) for label in ("toxic", "ordinary")
    }
    agg_exprs = [total.alias(label) for label, total in sums.items()]
    prefixes = make_text_udf(_extract_word_prefixes, "array<binary>")("text")
    word_counts, totals = checkpoint_with_aggregates(
        sample.select("toxic", F.expr("1 - toxic AS ordinary"), prefixes.alias("words"))
        .select("toxic", "ordinary", F.explode("words").alias("word"))
        .groupBy("word")
        .agg(*agg_exprs),
        **sums,
    )
    segment_counts = (
        word_counts.withColumn("size", F.explode(F.lit(list(_SEGMENT_BYTES))))
        .filter(F.col("size") <= F.length("word"))
        .groupBy(F.substring("word", 1, "size").alias("segment"))
        .agg(*agg_exprs)
    )
    return checkpoint_df(segment_counts), totals


def _select_discriminative_segments(
    sample: DataFrame,
) -> tuple[list[bytes], list[bytes]]:
    """Select the toxic and ordinary segments, collecting candidate indices instead of texts."""
    counts, totals = _count_segments_by_class(sample)

    def select_for_class(target: str, other: str, texts: DataFrame) -> list[bytes]:
        cost = _OTHER_CLASS_PENALTY * F.col(other)
        min_gain = max(_MIN_COVER, _MIN_COVERED_SHARE * texts.count())
        # A segment's count bounds its coverage, so those below min_gain could never be selected.
        eligible = (
            counts.filter(
                F.col(target) * totals[other]
                >= (F.col(other) + 1) * _MIN_LIFT * totals[target]
            )
            .filter(F.col(target) > 2)
            .filter(F.col(target) - cost >= min_gain)
            .sort(cost - F.col(target), F.desc("segment"))
            .select("segment", cost.alias("cost"))
            .toArrow()
        )
        candidates = eligible["segment"].to_pylist()
        match_udf = make_text_udf(partial(_match_candidates, candidates), "binary")
        rows = sorted(texts.select(match_udf("text")).toArrow()[0].to_pylist())
        selected = [
            candidates[i]
            for i in _greedy_set_cover(rows, eligible["cost"].to_numpy(), min_gain)
        ]
        # Extensions of a selected segment are redundant, and their near misses would cancel it out.
        return [
            segment
            for segment in selected
            if sum(map(segment.startswith, selected)) == 1
        ]

    return (
        select_for_class("toxic", "ordinary", sample.filter("toxic = 1")),
        select_for_class("ordinary", "toxic", sample.filter("toxic = 0")),
    )


def _build_dictionary_content(
    target_segments: list[bytes], other_segments: list[bytes]
) -> bytes:
    near_misses = [
        part for segment in other_segments for part in (segment[:-1], segment[1:])
    ]
    return b"\xff".join([b"", *near_misses, *target_segments])


def _build_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> list[bytes]:
    """Build both dictionaries, padded so that every match offset costs the same to encode.

    All content lies between ``distance`` and ``2 * distance`` bytes before the window.
    """
    contents = _build_dictionary_content(toxic, ordinary), _build_dictionary_content(
        ordinary, toxic
    )
    max_span = max(map(len, contents)) + WINDOW_BYTES + _PADDING
    distance = max(_MIN_DISTANCE, 1 << max_span.bit_length())
    return [content + b"\xff" * distance for content in contents]


def _feature_columns() -> list[Column]:
    return [
        F.lit(1.0),
        F.log1p("toxic_windows"),
        F.log1p("ordinary_windows"),
        F.log("n_windows"),
    ]


def _calibrate(window_counts: DataFrame, ridge: float = 0.1) -> tuple[float, ...]:
    """Fit a logistic regression by Newton's method on a histogram of all labelled documents."""
    bin_key = F.array(
        *(F.round(value, 1) for value in _feature_columns()), F.col("toxic")
    )
    histogram = sorted(window_counts.groupBy(bin_key).count().collect())
    weights = np.zeros(len(_feature_columns()))
    table = np.array([[*key, count] for key, count in histogram]).reshape(
        -1, len(weights) + 2
    )
    # Add one synthetic intercept-only example so the model predicts non-toxic without any labels.
    table = np.vstack([table, [1, *weights[1:], 0, 1]])
    features = table[:, :-2]
    labels = table[:, -2]
    counts = table[:, -1]
    for _ in range(100):
        scores = 0.5 + 0.5 * np.tanh(features @ weights / 2)
        gradient = features.T @ (counts * (scores - labels)) + ridge * weights
        hessian = (features.T * counts * scores * (1 - scores)) @ features
        step = np.linalg.solve(hessian + ridge * np.eye(len(weights)), gradient)
        weights -= step / max(np.abs(step).max(), 1)
    return tuple(weights.tolist())


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier with per-class dictionaries and logistic regression weights."""

    toxic_dictionary: bytes
    ordinary_dictionary: bytes
    weights: tuple[float, ...] = ()

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_per_kind: int = SAMPLES_PER_CLASS,
    ) -> ToxicityModel:
        """Train on the ``docs`` that have a 0 or 1 label in ``labels`` (``doc_id``, ``toxic``).

        The dictionaries are fitted on at most ``sample_per_kind`` full texts per class, sampled by
        a hash of their id. The logistic regression is fitted on all labelled documents.

        Label rows containing nulls are ignored, and conflicting labels resolve to toxic. With no
        toxic labels, the model predicts every document as non-toxic.
        """
        texts = limit_arrow_batch_size(docs).select("doc_id", utf8().alias("text"))
        labels = checkpoint_df(
            labels.select(
                "doc_id", (F.col("toxic").cast("int") != 0).cast("int").alias("toxic")
            )
            .dropna()
            .groupBy("doc_id")
            .agg(F.max("toxic").alias("toxic"))
            .join(docs.select("doc_id").distinct(), "doc_id")
        )
        shuffled = labels.sort(F.xxhash64("doc_id"))
        class_samples = [
            shuffled.filter(F.col("toxic") == label).limit(sample_per_kind)
            for label in (0, 1)
        ]
        sample = checkpoint_df(
            texts.join(F.broadcast(DataFrame.union(*class_samples)), "doc_id")
            .groupBy("doc_id", "toxic")
            .agg(F.min("text").alias("text"))
            .select("toxic", "text")
            .distinct()
        )
        model = cls(*_build_dictionaries(*_select_discriminative_segments(sample)))
        return replace(
            model,
            weights=_calibrate(model._measure_labelled(texts, LookupTable(labels))),
        )

    def _measure_labelled(self, texts: DataFrame, labels: LookupTable) -> DataFrame:
        """Compute window counts for the labelled texts.

        If the labels are too large to broadcast, drop the text before joining to avoid shuffling it.
        """
        if labels.fits:
            return self.measure(labels.join_to(texts, ["doc_id"]))
        return labels.join_to(
            self.measure(texts).drop("text"), ["doc_id"], skewed=False
        )

    def measure(self, docs: DataFrame) -> DataFrame:
        """Add ``n_windows`` and the number of windows that each dictionary compresses better."""
        compare = partial(
            _compare_compression, self.toxic_dictionary, self.ordinary_dictionary
        )
        schema = "n_windows long, toxic_windows long, ordinary_windows long"
        return with_struct_fields(docs, make_text_udf(compare, schema)(utf8()))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add window counts, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= 0.5``).

        The score depends only on the text, which is never truncated. Null text is scored as an
        empty string, which has no evidence for either class. Rows are scored independently.
        """
        logit = sum(
            weight * value for weight, value in zip(self.weights, _feature_columns())
        )
        score = 1 / (1 + F.exp(-logit))
        return self.measure(docs).withColumns(
            {"score": score, "predicted": (score >= 0.5).cast("int")}
        )

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents predicted to be non-toxic, preserving the input columns."""
        scored = self.score(docs.select(F.struct("*").alias("doc"), "text"))
        return scored.filter("predicted = 0").select("doc.*")
