"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), one per language.

The models are byte-level, so they cover any script without truncating a vocabulary. All n-grams are
counted and smoothed in Spark, with no pruning.

A model is a table of ``key`` and ``weight``. Each n-gram has a weight equal to the log2 ratio of
its interpolated probability to its backed-off probability. An n-gram that is also a context has a
second weight: the log2 of its backoff. A text's log-probability is then a sum over its n-grams of
all orders, so a model can be sharded arbitrarily and the partial sums added up.

An n-gram is encoded as an integer: a leading 1 followed by its bytes. Its key is that integer XORed
with a hash of the language.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwright.llm.frames import limit_arrow_batch_size, scratch_tables, utf8
from tickwright.llm.texts import (
    ValueCounts,
    TextBatch,
    counts_to_offsets,
    iter_chunk_slices,
    group_rows_by_value,
)
from tickwright.operators.joins import lookup_join
from tickwright.session import new_temp_dir

# Bits per token under the uniform distribution, which the unigrams are interpolated with.
UNIFORM_BITS = 8

# Neither byte occurs in UTF-8.
_START, _END = b"\xff", b"\xfe"
_EMPTY_GRAM = 1
_MAX_BUFFERED_NGRAMS = 1 << 20


def language_hash(lang: Column | None = None) -> Column:
    """Return the hash that identifies ``lang`` in a model. Null counts as a separate language."""
    return F.xxhash64((F.col("lang") if lang is None else lang).cast("string")).alias(
        "language"
    )


def _iter_highest_order_ngrams(
    texts: pa.Array, order: int, start_padding: int
) -> Iterator[tuple[np.ndarray, ...]]:
    for chunk in iter_chunk_slices(texts):
        ngrams, counts = TextBatch.of(
            texts[chunk], _START * start_padding, _END
        ).byte_grams(order)
        yield ngrams | 1 << 8 * order, counts


def _suffix(ngram: Column | np.ndarray, length: int) -> Column | np.ndarray:
    return ngram % (1 << 8 * length) + (1 << 8 * length)


def _count_partition_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate n-gram counts within a partition, flushing whenever the buffer is full."""
    counters: dict[int, ValueCounts] = defaultdict(ValueCounts)

    def flush() -> Iterator[pa.RecordBatch]:
        while counters:
            language, counter = counters.popitem()
            languages = np.full(len(counter.values), language)
            yield pa.record_batch(
                {"language": languages, "gram": counter.values, "count": counter.counts}
            )

    for batch in batches:
        for language, row_indices in group_rows_by_value(batch["language"]):
            for ngrams, _ in _iter_highest_order_ngrams(
                batch["text"].take(row_indices), order, order - 1
            ):
                counters[language].add(ngrams)
        if (
            sum(len(counter.values) for counter in counters.values())
            > _MAX_BUFFERED_NGRAMS
        ):
            yield from flush()
    yield from flush()


def _count_highest_order_ngrams(docs: DataFrame, order: int) -> DataFrame:
    return (
        limit_arrow_batch_size(docs)
        .select(language_hash(), utf8().alias("text"))
        .mapInArrow(
            partial(_count_partition_ngrams, order),
            "language long, gram long, count long",
        )
        .groupBy("language", "gram")
        .agg(F.sum("count").alias("count"))
    )


def _compute_adjusted_counts(counts: DataFrame, order: int) -> DataFrame:
    """Return raw counts for the highest order and continuation counts for the lower orders."""
    counts_by_order = [counts.withColumn("length", F.lit(order))]
    for length in range(order - 1, 0, -1):
        counts = counts.groupBy(
            "language", _suffix(F.col("gram"), length).alias("gram")
        ).count()
        counts_by_order.append(counts.withColumn("length", F.lit(length)))
    return reduce(DataFrame.union, counts_by_order)


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate the discounts for counts 1, 2 and 3+, using half the count if data is too sparse."""
    count_of_counts = {k: F.count_if(F.col("count") == k) for k in range(1, 5)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )

    def estimate_discount(k: int) -> Column:
        estimate = k - (k + 1) * scale * F.try_divide(
            count_of_counts[k + 1], count_of_counts[k]
        )
        return F.when((estimate > 0) & (estimate < k), estimate).otherwise(k / 2)

    return counts.groupBy("language", "length").agg(
        F.array(*map(estimate_discount, (1, 2, 3))).alias("discounts")
    )


def _smooth_counts(counts: DataFrame) -> DataFrame:
    """Compute each n-gram's discounted probability (``share``) and its context's ``backoff``.

    ``leads`` is true for exactly one n-gram per context.
    """
    context_window = Window.partitionBy("language", "context")
    discount = F.col("discounts")[F.least("count", F.lit(3)).cast("int") - 1]
    total = F.sum("count").over(context_window)
    return (
        lookup_join(counts, _estimate_discounts(counts), ["language", "length"])
        .withColumn("context", F.shiftright("gram", 8))
        .select(
            "language",
            "length",
            "gram",
            ((F.col("count") - discount) / total).alias("share"),
            (F.sum(discount).over(context_window) / total).alias("backoff"),
            (F.col("gram") == F.min("gram").over(context_window)).alias("leads"),
        )
    )


def _weights(smoothed: DataFrame, order: int) -> DataFrame:
    """Interpolate each order with the next lower one and convert probabilities to log2 weights."""
    backoff_prob = F.col("backoff") * F.col("lower")
    ngrams_by_order = [
        smoothed.where("length = 1").withColumn("lower", F.lit(0.5**UNIFORM_BITS))
    ]
    for length in range(2, order + 1):
        lower_order = ngrams_by_order[-1].select(
            "language",
            F.col("gram").alias("suffix"),
            (F.col("share") + backoff_prob).alias("lower"),
        )
        higher_order = smoothed.where(F.col("length") == length)
        higher_order = higher_order.withColumn(
            "suffix", _suffix(F.col("gram"), length - 1)
        )
        ngrams_by_order.append(
            higher_order.join(lower_order, ["language", "suffix"]).drop("suffix")
        )

    def to_log_weights(df: DataFrame, ngram: Column, factor: Column) -> DataFrame:
        key = ngram.bitwiseXOR(F.col("language"))
        return df.select(key.alias("key"), F.log2(factor).cast("float").alias("weight"))

    ngrams = reduce(DataFrame.unionByName, ngrams_by_order)
    ngram_weights = to_log_weights(
        ngrams, F.col("gram"), 1 + F.col("share") / backoff_prob
    )
    return ngram_weights.union(
        to_log_weights(
            smoothed.where("leads"), F.shiftright("gram", 8), F.col("backoff")
        )
    )


@dataclass(frozen=True)
class LanguageModel:
    """A model with ``weights`` (``key``, ``weight``) for all n-grams of up to ``order`` bytes."""

    weights: DataFrame
    order: int

    @classmethod
    def train(
        cls, docs: DataFrame, order: int, path: str | None = None
    ) -> LanguageModel:
        """Train on the full ``text`` of every row, per ``lang``. Null text is treated as empty.

        The model is written to the new directory ``path``, by default under the shared directory.
        """
        if not 2 <= order <= 7:
            raise ValueError("the order must be 2 to 7")
        path = path or new_temp_dir(docs.sparkSession, "language-model")
        with scratch_tables(docs.sparkSession) as materialize:
            counts = materialize(
                _compute_adjusted_counts(
                    materialize(_count_highest_order_ngrams(docs, order)), order
                )
            )
            _weights(materialize(_smooth_counts(counts)), order).write.parquet(path)
        return cls.load(docs.sparkSession, path, order)

    @classmethod
    def load(cls, spark: SparkSession, path: str, order: int) -> LanguageModel:
        """Load a model of the given ``order`` that :meth:`train` wrote to ``path``."""
        return cls(spark.read.schema("key long, weight float").parquet(path), order)


def get_lookup_keys(language: int, texts: pa.Array, order: int) -> np.ndarray:
    """Return the distinct keys that :meth:`SortedWeights.sums` looks up for ``texts``."""
    counter = ValueCounts()
    for ngrams, _ in _iter_highest_order_ngrams(texts, order, order):
        counter.add(ngrams)
    ngrams_by_order = [counter.values]
    for length in range(order - 1, -1, -1):
        ngrams_by_order.append(pd.unique(_suffix(ngrams_by_order[-1], length)))
    return np.concatenate(ngrams_by_order) ^ language


class SortedWeights:
    """A model shard stored as parallel arrays of sorted keys and their weights."""

    def __init__(self, shard: pa.Table, order: int) -> None:
        keys = np.concatenate([*shard["key"].chunks, [np.iinfo(np.int64).max]])
        weights = np.concatenate([*shard["weight"].chunks, [0]], dtype=np.float32)[
            keys.argsort()
        ]
        keys.sort()
        is_first = np.append(True, keys[1:] != keys[:-1])
        duplicate_indices = np.flatnonzero(~is_first)
        weights[duplicate_indices - 1] += weights[duplicate_indices]
        self._keys = keys[is_first]
        self._weights = weights[is_first]
        self._order = order

    def sums(self, language: int, texts: pa.Array) -> np.ndarray:
        """Sum this shard's weights per text, in bits saved relative to the uniform distribution."""
        unigram_backoff = self._find(language, np.array([_EMPTY_GRAM]))
        return np.concatenate(
            [
                np.add.reduceat(
                    self._with_suffixes(language, ngrams),
                    counts_to_offsets(counts)[:-1],
                )
                + unigram_backoff * (counts - 1)
                for ngrams, counts in _iter_highest_order_ngrams(
                    texts, self._order, self._order
                )
            ]
        )

    def _with_suffixes(
        self, language: int, ngrams: np.ndarray, depth: int = 0
    ) -> np.ndarray:
        codes, uniques = pd.factorize(ngrams)
        weights = self._find(language, uniques)
        suffix_length = self._order - depth - 1
        if suffix_length:
            weights += self._with_suffixes(
                language, _suffix(uniques, suffix_length), depth + 1
            )
        return weights[codes]

    def _find(self, language: int, ngrams: np.ndarray) -> np.ndarray:
        keys = ngrams ^ language
        weights = np.zeros(len(ngrams))
        sort_indices = np.argsort(keys)
        positions = np.searchsorted(self._keys, keys[sort_indices])
        weights[sort_indices] = np.where(
            self._keys[positions] == keys[sort_indices], self._weights[positions], 0
        )
        return weights
