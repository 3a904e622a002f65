"""Score documents by their perplexity under a Kneser-Ney model trained on trusted text.

The model remains a distributed table, so it need not fit on one machine. Each language's documents
are hash-partitioned into blocks. Each block emits one lookup key per distinct n-gram, the keys are
joined to the model's shards, and the matched weights are cogrouped with the block and summed per
document. However frequent an n-gram is, it contributes only one row per block to the join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.frames import limit_arrow_batch_size, utf8
from tickwright.llm.kneser_ney import (
    UNIFORM_BITS,
    LanguageModel,
    SortedWeights,
    language_hash,
    get_lookup_keys,
)
from tickwright.operators.joins import LookupTable, lookup_join
from tickwright.session import checkpoint_df, checkpoint_with_aggregates

ORDER = 4
TRUSTED_QUANTILE = 0.98
BLOCK_BYTES = 24 << 20

_BLOCK_KEYS = ["language", "block"]
_SCORES_SCHEMA = (
    "doc_id long, language long, text_hash long, n_tokens long, perplexity double"
)
_CALIBRATION_FOLDS = 5
_MAX_TASKS = 1 << 18


def _compress(texts: pa.Array) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdCompressor().compress, texts.to_pylist()), pa.binary()
    )


def _decompress_block(block: pa.Table) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(map(decompress, block["packed"].to_pylist()), pa.binary())


def _assign_blocks(docs: DataFrame, block_bytes: int) -> tuple[DataFrame, int]:
    """Return compressed documents with block ids, and a task count of about one per block."""
    size = F.sum(F.octet_length(utf8()) + 64).alias("size")
    sizes_df, totals = checkpoint_with_aggregates(
        docs.groupBy(language_hash()).agg(size), all=F.sum("size")
    )
    parallelism = docs.sparkSession.sparkContext.defaultParallelism
    target_bytes = min(block_bytes, (totals["all"] or 1) / (4 * parallelism))
    block_counts_df = sizes_df.select(
        "language", F.ceil(F.col("size") / target_bytes).alias("blocks")
    )
    texts_df = docs.select(
        F.col("doc_id").cast("long"), language_hash(), utf8().alias("text")
    )
    compressed_df = lookup_join(texts_df, block_counts_df, ["language"]).select(
        "language",
        F.pmod(F.xxhash64("doc_id", "text"), F.col("blocks")).alias("block"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.arrow_udf(_compress, "binary")("text").alias("packed"),
    )
    return compressed_df, min(
        math.ceil((totals["all"] or 1) / target_bytes), _MAX_TASKS
    )


def compute_perplexities(
    docs: DataFrame, model: LanguageModel, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and per-token ``perplexity`` for each row.

    ``n_tokens`` counts the text's bytes plus an end marker. Null text is treated as empty.
    Perplexity is null for languages missing from the model. The ``language`` and ``text_hash``
    hashes are included for grouping.
    """
    order = model.order

    def emit_lookup_keys(block_key: tuple, rows: pa.Table) -> pa.Table:
        keys = get_lookup_keys(block_key[0].as_py(), _decompress_block(rows), order)
        return pa.table(
            [*(pa.repeat(part, len(keys)) for part in block_key), keys],
            [*_BLOCK_KEYS, "key"],
        )

    def score_block(block_key: tuple, rows: pa.Table, weights: pa.Table) -> pa.Table:
        texts = _decompress_block(rows)
        token_counts = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
        bits_saved = SortedWeights(weights, order).sums(block_key[0].as_py(), texts)
        null_mask = np.full(len(texts), weights.num_rows == 0)
        perplexity = pa.array(
            np.exp2(UNIFORM_BITS - bits_saved / token_counts), mask=null_mask
        )
        metadata = rows.select(["doc_id", "language", "text_hash"])
        return metadata.append_column("n_tokens", [token_counts]).append_column(
            "perplexity", perplexity
        )

    compressed_df, num_partitions = _assign_blocks(
        limit_arrow_batch_size(docs), block_bytes
    )
    blocks = compressed_df.repartition(num_partitions, *_BLOCK_KEYS).groupBy(
        _BLOCK_KEYS
    )
    lookup_keys_df = blocks.applyInArrow(
        emit_lookup_keys, "language long, block long, key long"
    )
    weights_df = lookup_keys_df.join(
        model.weights.hint("shuffle_hash"), "key"
    ).repartition(num_partitions, *_BLOCK_KEYS)
    return blocks.cogroup(weights_df.groupBy(_BLOCK_KEYS)).applyInArrow(
        score_block, _SCORES_SCHEMA
    )


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    order: int = ORDER,
    trusted_quantile: float = TRUSTED_QUANTILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``perplexity``, ``cutoff``, ``bucket`` and ``kept`` per row.

    The model is trained on 80% of the documents whose ``doc_id`` is in ``trusted_ids``. Each
    language's ``cutoff`` is the ``trusted_quantile`` of perplexity in the held-out 20%, and
    documents above it are not kept. Identical texts share a fold and count once in the cutoff.
    ``bucket`` is ``head``, ``middle`` or ``tail``, by perplexity tertile over all documents in the
    language.

    A null language is treated as a separate language. If a language lacks trusted text for a model
    or a cutoff, the affected values are null and its documents are kept. Null or empty text is never
    kept. Duplicate rows each get a result; duplicate and null trusted ids have no effect.
    """
    trusted_lookup = LookupTable(
        trusted_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    )
    num_folds = F.lit(_CALIBRATION_FOLDS)
    texts_df = docs.select(F.col("doc_id").cast("long"), "lang", utf8().alias("text"))
    trusted_df = trusted_lookup.join_to(texts_df, ["doc_id"], "left_semi", skewed=False)
    model = LanguageModel.train(
        trusted_df.filter(F.pmod(F.xxhash64("text"), num_folds) != 0), order
    )
    scores_df = checkpoint_df(compute_perplexities(texts_df, model))

    # Round up to bound the size of the per-language histogram used by the exact percentile.
    perplexity = F.col("perplexity")
    rounded_perplexity = F.pow(2, F.ceil(F.log2(perplexity) * 1000) / 1000)
    cutoffs_df = (
        trusted_lookup.join_to(scores_df, ["doc_id"], "left_semi", skewed=False)
        .filter((F.pmod("text_hash", num_folds) == 0) & (F.col("n_tokens") > 1))
        .groupBy("language", "text_hash")
        .agg(F.max(perplexity).alias("perplexity"))
        .groupBy("language")
        .agg(F.percentile(rounded_perplexity, trusted_quantile).alias("cutoff"))
    )
    tertiles_df = scores_df.groupBy("language").agg(
        F.percentile(rounded_perplexity, [1 / 3, 2 / 3]).alias("thirds")
    )
    bucket = (
        F.when(perplexity <= F.col("thirds")[0], "head")
        .when(perplexity <= F.col("thirds")[1], "middle")
        .when(perplexity.isNotNull(), "tail")
    )
    is_kept = (F.col("n_tokens") > 1) & F.coalesce(
        perplexity <= F.col("cutoff"), F.lit(True)
    )
    return lookup_join(
        scores_df, tertiles_df.join(cutoffs_df, "language", "left"), ["language"]
    ).select(
        "doc_id",
        "n_tokens",
        "perplexity",
        "cutoff",
        bucket.alias("bucket"),
        is_kept.alias("kept"),
    )
