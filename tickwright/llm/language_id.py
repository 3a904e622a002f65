"""Language identification with a byte-level bidirectional gated recurrent network.

Each text is split into windows, which are run through the network in batches. The network predicts
language probabilities for every byte, and these are mean-pooled over the document. Spark collects a
bounded sample of windows for training, and inference runs on the executors without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.frames import limit_arrow_batch_size, make_text_udf, utf8
from tickwright.llm.recurrent import ByteTagger
from tickwright.llm.texts import (
    TextBatch,
    count_between,
    list_array,
    counts_to_offsets,
    run_starts,
    struct_array,
)
from tickwright.session import checkpoint_with_aggregates

UNDETERMINED = "und"
WINDOW_BYTES = 96
WINDOWS_PER_LANGUAGE = 4096
MAX_LANGUAGES = 256

_LETTER_PATTERN = r"\p{L}"
_LANES = 512


def _sample_windows(docs: DataFrame, max_windows: int) -> dict[str, np.ndarray]:
    """Sample up to ``max_windows`` windows per language, selecting texts and offsets by hash."""
    labelled = docs.select(F.col("lang").cast("string"), utf8().alias("text")).filter(
        F.col("lang").isNotNull() & F.col("text").cast("string").rlike(_LETTER_PATTERN)
    )
    num_windows = F.ceil(F.octet_length("text") / WINDOW_BYTES)
    sampling_rates = labelled.groupBy("lang").agg(
        (2.0 * max_windows / F.approx_count_distinct("text")).alias("per_text")
    )
    sampling_rates, metrics = checkpoint_with_aggregates(
        sampling_rates, languages=F.count("*")
    )
    if metrics["languages"] > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")

    hash_fraction = F.pmod(F.hash("text"), F.lit(1 << 30)) / (1 << 30)
    num_samples = F.least(F.floor(F.col("per_text") + hash_fraction), num_windows)
    start = (
        F.pmod(F.crc32("text") + F.col("draw"), num_windows).cast("int") * WINDOW_BYTES
        + 1
    )
    sample = (
        labelled.join(F.broadcast(sampling_rates), "lang")
        .filter(num_samples > 0)
        .withColumn("draw", F.explode(F.sequence(F.lit(1), num_samples)))
        .select("lang", F.substring("text", start, WINDOW_BYTES).alias("window"))
        .groupBy("lang", F.pmod(F.xxhash64("window"), F.lit(max_windows)))
        .agg(F.min("window").alias("window"))
        .toArrow()
    )
    by_language: dict[str, list[bytes]] = {}
    for language, window in sorted(
        zip(sample["lang"].to_pylist(), sample["window"].to_pylist())
    ):
        by_language.setdefault(language, []).append(window.ljust(WINDOW_BYTES, b"\0"))
    return {
        language: np.frombuffer(b"".join(windows), np.uint8).reshape(-1, WINDOW_BYTES)
        for language, windows in by_language.items()
    }


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained byte tagger and the language corresponding to each label index."""

    languages: tuple[str, ...]
    tagger: ByteTagger

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        windows_per_language: int = WINDOWS_PER_LANGUAGE,
        hidden_size: int = 16,
        steps_per_language: int = 50,
    ) -> LanguageIdentifier:
        """Train on at most ``windows_per_language`` windows of ``text`` for each ``lang``.

        Rows with a null language or no letters are ignored, and duplicate texts count once.
        If no rows remain, the model predicts ``und`` for every text.
        """
        sample = _sample_windows(docs, windows_per_language)
        if not sample:
            return cls(
                (UNDETERMINED,),
                ByteTagger.random(1, hidden_size, np.random.default_rng(0)),
            )
        steps = steps_per_language * len(sample)
        return cls(
            tuple(sample), ByteTagger.train(list(sample.values()), hidden_size, steps)
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add per-language ``probabilities``, the top language ``lang_pred`` and its ``score``.

        Predictions use the full text and no other column. A text that is null or has no letters is
        labelled ``und`` with score 0. Ties resolve to the first language in code point order.
        """
        pooled = make_text_udf(self._pool, "array<double>")(utf8())
        probs = F.col("probabilities")
        languages = F.lit(list(self.languages))
        top_language = languages[
            F.array_position(probs, F.array_max(probs)).cast("int") - 1
        ]
        is_determined = utf8().cast("string").rlike(_LETTER_PATTERN) & (
            top_language != UNDETERMINED
        )
        docs = limit_arrow_batch_size(docs).withColumn("probabilities", pooled)
        return docs.withColumns(
            {
                "probabilities": F.map_from_arrays(languages, probs),
                "lang_pred": F.when(is_determined, top_language).otherwise(
                    UNDETERMINED
                ),
                "score": F.when(is_determined, F.array_max(probs)).otherwise(0.0),
            }
        )

    def segment(self, docs: DataFrame) -> DataFrame:
        """Add ``segments``: the ``start`` byte offset and ``lang`` of each single-language span.

        A null or empty text has no segments.
        """
        segment_udf = make_text_udf(
            self._runs, "array<struct<start: long, lang: string>>"
        )
        return limit_arrow_batch_size(docs).withColumn("segments", segment_udf(utf8()))

    def _label(
        self, windows: np.ndarray, lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield per-byte probabilities and a non-padding mask for each mini-batch of windows."""
        for start in range(0, len(windows), _LANES):
            batch_slice = slice(start, start + _LANES)
            mask = np.arange(WINDOW_BYTES)[:, None] < lengths[batch_slice]
            yield self.tagger.probabilities(
                windows[batch_slice].T.astype(np.intp, order="C")
            ), mask

    def _pool(self, batch: pa.Array) -> pa.Array:
        windows, lengths, counts = TextBatch.of(batch, after=b"").windows(WINDOW_BYTES)
        window_sums = [
            (probs * mask).sum(axis=1).T
            for probs, mask in self._label(windows, lengths)
        ]
        doc_sums = np.add.reduceat(
            np.concatenate(window_sums, dtype=float), counts_to_offsets(counts)[:-1]
        )
        doc_probs = doc_sums / np.maximum(doc_sums.sum(axis=1, keepdims=True), 1e-9)
        return list_array(np.full(len(counts), len(self.languages)), doc_probs.ravel())

    def _runs(self, batch: pa.Array) -> pa.Array:
        texts = TextBatch.of(batch, after=b"")
        predictions = self._label(*texts.windows(WINDOW_BYTES)[:2])
        labels = np.concatenate(
            [probs.argmax(axis=0).T[mask.T] for probs, mask in predictions]
        )
        starts = np.union1d(run_starts(labels), texts.offsets)[:-1]
        counts = count_between(starts, texts.offsets)
        segments = struct_array(
            start=starts - np.repeat(texts.offsets[:-1], counts),
            lang=pa.array(self.languages).take(labels[starts]),
        )
        return list_array(counts, segments)
