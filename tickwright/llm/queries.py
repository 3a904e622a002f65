"""Reports that apply each corpus operator to the tables in a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwright.llm import decontamination, sentence_pieces, sharding
from tickwright.llm.frames import utf8
from tickwright.llm.jaccard import JaccardJoin
from tickwright.llm.language_id import LanguageIdentifier
from tickwright.llm.licenses import scan_licenses
from tickwright.llm.quality_classifier import classify_quality
from tickwright.llm.quality_rules import QualityRules
from tickwright.llm.toxicity import ToxicityModel
from tickwright.llm.warc import WarcWriter, read_archive
from tickwright.session import checkpoint_df, new_temp_dir

PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 16


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a data folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_sentencepiece_model_path(tokenizer_folder: str | None = None) -> str:
    """Return the SentencePiece model path in the given folder, defaulting to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL)


def _in_fold(fold: int, num_folds: int) -> Column:
    return F.crc32(utf8("doc_id")) % num_folds == fold


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words in each document overlap a benchmark passage, and which items match."""
    contamination_df = decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's detected licences, their category and the matched sentence ids."""
    scanned_df = scan_licenses(read_table(spark, folder, "documents"))
    return scanned_df.select("doc_id", "licenses", "category", "sentence_ids")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, holding out 20% of the labels for evaluation."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(0, 5)
    model = ToxicityModel.train(
        docs, read_table(spark, folder, "labels").filter(~is_held_out)
    )
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        "predicted",
        "toxic_windows",
        "n_windows",
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster duplicates and near-duplicates at 75% Jaccard similarity of 5-word shingles."""
    return JaccardJoin(read_table(spark, folder, "documents")).components()


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's counts and perplexity, and whether it passes the quality rules."""
    results_df = QualityRules().judge(read_table(spark, folder, "documents"))
    perplexity_cols = ["log_perplexity", "band_low", "band_high"]
    return results_df.select(
        *results_df.drop(*perplexity_cols).columns, *perplexity_cols
    )


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared folder and read back the record metadata."""
    archive_dir = new_temp_dir(spark, "archive")
    WarcWriter().write(read_table(spark, folder, "pages"), archive_dir)
    return read_archive(spark, archive_dir, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def trusted_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """Classify documents by perplexity under a model trained on those labelled high quality."""
    trusted_df = read_table(spark, folder, "labels").filter("quality = 1")
    return classify_quality(read_table(spark, folder, "documents"), trusted_df)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out 25% of the documents for evaluation."""
    docs = read_table(spark, folder, "documents")
    is_held_out = _in_fold(2, 4)
    predictions_df = LanguageIdentifier.train(docs.filter(~is_held_out)).predict(docs)
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def shard_assignments(spark: SparkSession, folder: str) -> DataFrame:
    """Assign documents to 16 shards whose row counts differ by at most one.

    Identical texts share a shard as long as it has capacity.
    """
    metadata_df = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(utf8()).cast("long") + 1).alias("size"),
        F.crc32(utf8()).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    sharded_df = sharding.assign_shards(
        checkpoint_df(metadata_df), sharding.HashRing(SHARDS), "text_hash"
    )
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and decoded text."""
    docs = read_table(spark, folder, "documents")
    return sentence_pieces.encode(
        docs, resolve_sentencepiece_model_path(), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
