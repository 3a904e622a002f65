"""Turn raw documents into token ids for training.

The pipeline runs toxicity filtering, quality filtering, near-duplicate removal and benchmark
decontamination, then tokenizes the remaining documents. Each stage reads the full output of the
previous stage and writes its result under the directory set by ``spark.checkpoint.dir``.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tickwright.llm import sentence_pieces
from tickwright.llm.decontamination import drop_contaminated
from tickwright.llm.jaccard import JaccardJoin
from tickwright.llm.quality_rules import QualityRules
from tickwright.llm.queries import resolve_sentencepiece_model_path, read_table
from tickwright.llm.toxicity import ToxicityModel
from tickwright.session import build_session, new_temp_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the ``labels`` table and drop the documents it flags."""
    return ToxicityModel.train(docs, read_table(spark, sf_dir, "labels")).filter(docs)


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and those outside their language's perplexity band."""
    return QualityRules().filter(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return JaccardJoin(docs).deduplicated()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``ids``, a token count and a lossless round-trip flag."""
    encoded = sentence_pieces.encode(
        docs, resolve_sentencepiece_model_path(), with_decoded=True
    )
    lossless = encoded["decoded"].eqNullSafe(encoded["text"])
    return encoded.withColumn("lossless", lossless).drop("text", "decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("quality_rules", drop_poor_quality),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = new_temp_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.data).write.parquet(
        arguments.output
    )
