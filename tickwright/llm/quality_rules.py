"""Quality rules based on text statistics and a per-language band of n-gram perplexity.

A Kneser-Ney model is trained on the whole corpus and broadcast as sorted hash arrays, so the texts
are never shuffled. A model assigns high probability to its own training text, however unusual. To
avoid this leakage, each language is split into two folds by text hash, and each fold is scored with
the counts from the other.

Very high perplexity indicates noise or markup, and very low perplexity indicates templates. It is
normalised by the number of words containing a letter or digit; otherwise a separator between all
words would halve it. Each band extends a multiple of the interquartile range (IQR) beyond the
language's quartiles. Unlike a fixed quantile, this removes almost nothing from a clean corpus. The
lower bound is more lenient because good prose with near-duplicates in the other fold has lower
perplexity than other prose.

A large group of duplicates would dominate both quartiles and push everything else out of the band.
Texts with the same minimum shingle hash, which covers exact duplicates and most near-duplicates,
are therefore grouped into a *family* that contributes only its mean to the quartiles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwright.llm.frames import (
    KeyedDocuments,
    split_for_broadcast,
    release_memory,
    make_text_udf,
    utf8,
)
from tickwright.llm.kneser_ney import (
    UNIFORM_BITS,
    LanguageModel,
    SortedWeights,
    language_hash,
)
from tickwright.llm.texts import (
    ALPHANUMERIC_MASK,
    HashSet,
    TextBatch,
    WordBatch,
    count_between,
    counts_to_offsets,
    group_rows_by_value,
    splitmix64,
    struct_array,
)
from tickwright.operators.joins import lookup_join
from tickwright.session import checkpoint_df

_SYMBOL_MASK = bytes(byte in b"#*$%&|<>" for byte in range(256))
_UTF8_CONTINUATION_MASK = bytes(0x80 <= byte < 0xC0 for byte in range(256))
_NON_NEWLINE_MASK = bytes(byte != ord("\n") for byte in range(256))
_TEXT_STATS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_spelled long, family long"
)
_SCORING_BATCH_BYTES = 16 << 20


def _salt_hashes_by_text(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Add a per-text salt to the hashes so that they match only within the same text."""
    return hashes + np.repeat(
        splitmix64(np.arange(len(counts), dtype=np.uint64)), counts
    )


def _count_duplicate_lines(texts: TextBatch, words: WordBatch) -> np.ndarray:
    lines = texts.words(_NON_NEWLINE_MASK)
    is_duplicate = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate[
        np.unique(_salt_hashes_by_text(lines.hashes, lines.counts), return_index=True)[
            1
        ]
    ] = False
    return count_between(np.flatnonzero(is_duplicate), lines.offsets)


def _count_repeated_words(words: WordBatch, window_size: int = 3) -> np.ndarray:
    window_starts, hashes = words.windows(window_size)
    hashes = _salt_hashes_by_text(hashes, count_between(window_starts, words.offsets))
    sorted_hashes = np.sort(hashes)
    repeated_starts = window_starts[
        HashSet(sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]).members(
            hashes
        )
    ]
    is_repeated = np.zeros(len(words.starts), bool)
    is_repeated[repeated_starts[:, None] + np.arange(window_size)] = True
    return count_between(np.flatnonzero(is_repeated), words.offsets)


def _count_spelled_words(texts: TextBatch, words: WordBatch) -> np.ndarray:
    is_alphanumeric = np.frombuffer(texts.translate(ALPHANUMERIC_MASK).data, bool)
    has_alphanumeric = np.logical_or.reduceat(is_alphanumeric, words.starts)
    return count_between(np.flatnonzero(has_alphanumeric), words.offsets)


def _compute_family_hashes(words: WordBatch, shingle_size: int = 5) -> np.ndarray:
    shingle_starts, hashes = words.shingles(shingle_size)
    min_hashes = np.zeros(len(words.counts), np.uint64)
    non_empty_rows = np.flatnonzero(words.counts)
    min_hashes[non_empty_rows] = np.minimum.reduceat(
        hashes, np.searchsorted(shingle_starts, words.offsets[non_empty_rows])
    )
    return min_hashes.view(np.int64)


def _compute_text_stats(batch: pa.Array) -> pa.Array:
    texts = TextBatch.of(batch)
    words = texts.words()
    word_bytes = np.diff(counts_to_offsets(words.ends - words.starts)[words.offsets])
    return struct_array(
        n_words=words.counts,
        word_chars=word_bytes - texts.count_bytes(_UTF8_CONTINUATION_MASK),
        n_symbols=texts.count_bytes(_SYMBOL_MASK),
        n_dup_lines=_count_duplicate_lines(texts, words),
        n_repeat_words=_count_repeated_words(words),
        n_spelled=_count_spelled_words(texts, words),
        family=_compute_family_hashes(words),
    )


def _compute_bits_saved(
    shard: Broadcast, batch: pa.Array, languages: pa.Array
) -> pa.Array:
    bits_saved = np.zeros(len(batch))
    for language, row_indices in group_rows_by_value(languages):
        bits_saved[row_indices] = shard.value.sums(language, batch.take(row_indices))
    return pa.array(bits_saved)


@dataclass(frozen=True)
class QualityRules:
    """A document quality filter based on length, repetition and perplexity.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent
    of them in 3-word windows that repeat within the text. The perplexity band extends
    ``band_width`` IQRs beyond the language's quartiles, using an IQR of at least ``min_spread``
    bits. Its lower bound is at most ``low_share`` times the lower quartile. A model larger than
    ``broadcast_bytes`` is applied in shards of that size, with one pass over the documents each.

    Null text has no words and fails the base rules. Text containing only ASCII punctuation and
    whitespace has no perplexity and is not kept. A null language is treated as a separate language.
    Duplicate rows all count in the model but only once in the bands, and each gets a result.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    order: int = 5
    band_width: float = 3.0
    min_spread: float = 0.25
    low_share: float = 0.6
    broadcast_bytes: int = 64 << 20

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, counts, perplexity, band, ``base_failed`` and ``kept``.

        The counts are ``n_words`` (whitespace-delimited), ``word_chars``, ``n_symbols`` (any of
        ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
        ``n_repeat_words``. ``log_perplexity``, ``band_low`` and ``band_high`` are in bits per word.
        """
        return self._verdicts(KeyedDocuments(docs)).drop("row_key")

    def filter(self, docs: DataFrame) -> DataFrame:
        """Return the documents that :meth:`judge` marks as kept, preserving the input columns."""
        keyed_docs = KeyedDocuments(docs)
        return keyed_docs.without(self._verdicts(keyed_docs).filter("NOT kept"))

    def _measures(self, docs: KeyedDocuments) -> DataFrame:
        own_fold, other_fold = (
            F.concat_ws(
                ":", (F.crc32(utf8()) + offset) % 2, F.col("lang").cast("string")
            )
            for offset in (0, 1)
        )
        model = LanguageModel.train(
            docs.select(own_fold.alias("lang"), "text"), self.order
        )
        scoring_model_key = language_hash(other_fold).alias("model")
        texts_df = docs.select(
            "doc_id", language_hash(), scoring_model_key, utf8().alias("text")
        )

        def broadcast_shard(shard: DataFrame) -> tuple[Broadcast, Column]:
            weights = SortedWeights(shard.toArrow(), self.order)
            release_memory()
            broadcast_weights = shard.sparkSession.sparkContext.broadcast(weights)
            bits_saved_udf = make_text_udf(
                partial(_compute_bits_saved, broadcast_weights),
                "double",
                _SCORING_BATCH_BYTES,
            )
            return broadcast_weights, bits_saved_udf("text", "model").alias("saved")

        first_shard, *remaining_shards = split_for_broadcast(
            model.weights, F.lit(12), self.broadcast_bytes
        )
        broadcast_weights, bits_saved = broadcast_shard(first_shard)
        baseline_bits = ((F.octet_length("text") + 1.0) * UNIFORM_BITS).alias("bits")
        counts = make_text_udf(_compute_text_stats, _TEXT_STATS_SCHEMA)("text").alias(
            "counts"
        )
        metrics_df = checkpoint_df(
            texts_df.select(
                "row_key", "doc_id", "language", baseline_bits, counts, bits_saved
            )
        )
        for shard in remaining_shards:
            broadcast_weights.unpersist()
            broadcast_weights, bits_saved = broadcast_shard(shard)
            accumulated_df = metrics_df.withColumn("bits", F.expr("bits - saved")).drop(
                "saved"
            )
            metrics_df = checkpoint_df(
                accumulated_df.join(texts_df.select("row_key", bits_saved), "row_key")
            )
        broadcast_weights.unpersist()
        bits_per_word = F.try_divide(F.expr("bits - saved"), "counts.n_spelled").alias(
            "log_perplexity"
        )
        return metrics_df.select(
            "row_key", "doc_id", "language", "counts.*", bits_per_word
        )

    def _verdicts(self, docs: KeyedDocuments) -> DataFrame:
        metrics_df = self._measures(docs)
        log_perplexity = F.col("log_perplexity")
        word_count = F.col("n_words")
        # Round to bound the size of the per-language histogram used by the exact percentile.
        quartiles = F.percentile(F.round(log_perplexity, 2), [0.25, 0.75])
        margin = self.band_width * F.greatest(
            quartiles[1] - quartiles[0], F.lit(self.min_spread)
        )
        family_means_df = metrics_df.groupBy("language", "family").agg(
            F.avg(log_perplexity).alias("log_perplexity")
        )
        lower_bound = F.least(quartiles[0] - margin, self.low_share * quartiles[0])
        bands_df = family_means_df.groupBy("language").agg(
            lower_bound.alias("band_low"), (quartiles[1] + margin).alias("band_high")
        )
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * word_count
        )
        base_failed = (word_count < self.min_words) | is_repetitive
        in_band = log_perplexity.between(
            F.col("band_low"), F.col("band_high")
        ).eqNullSafe(True)
        with_bands_df = lookup_join(metrics_df, bands_df, ["language"]).drop(
            "language", "n_spelled", "family"
        )
        return with_bands_df.withColumns(
            {"base_failed": base_failed, "kept": ~base_failed & in_band}
        )
