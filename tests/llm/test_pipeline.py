"""Test the pipeline on injected bad documents, and every stage and operator on edge-case inputs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
)
from tests.llm.test_toxicity import add_insults
from tickwright.llm.language_id import LanguageIdentifier
from tickwright.llm.licenses import scan_licenses
from tickwright.llm.quality_classifier import classify_quality
from tickwright.llm.sharding import HashRing, assign_shards

CONFLICTING_COLUMNS = [
    "row_key",
    "ROW_KEY_",
    "fields",
    "doc",
    "score",
    "n_words",
    "size",
    "count",
    "spans",
]
CONFLICTING_COLUMNS += [
    "ids",
    "shard",
    "category",
    "probabilities",
    "language",
    "toxic",
    "_salt",
    "a.b",
]

OPERATORS = {
    "licenses": scan_licenses,
    "classifier": lambda docs: classify_quality(docs, docs),
    "languages": lambda docs: LanguageIdentifier.train(
        docs, steps_per_language=2
    ).predict(docs),
    "shards": lambda docs: assign_shards(docs, HashRing(4)),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Write the input tables. Documents with IDs below 200 are clean; the rest must be dropped."""
    rng = random.Random(15)
    passage = generate_text(rng, 20)
    clean = [generate_text(rng, 200) for _ in range(200)]
    toxic = [add_insults(rng, generate_text(rng, 200)) for _ in range(40)]
    low_quality = [
        None,
        "too short",
        "ka ri to " * 40,
        generate_text(rng, 100).replace(" ", " | "),
    ]
    duplicates = [clean[0], clean[1].upper().lower() + " ka ri", f"to mu {clean[1]}"]
    texts = [
        *clean,
        *toxic,
        *low_quality,
        *duplicates,
        f"{generate_text(rng, 180)} {passage}",
    ]
    labels = [(i, int(i >= 200)) for i in range(100, 230)]
    tables = {
        "documents": documents(spark, texts),
        "labels": spark.createDataFrame(labels, "doc_id long, toxic int"),
        "benchmark": spark.createDataFrame([(0, passage)], "item_id long, text string"),
    }
    data_dir = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return str(data_dir)


@pytest.fixture(scope="module")
def awkward(spark):
    """Build documents with edge-case texts, nulls, duplicate rows and IDs, and conflicting column names."""
    text = generate_text(random.Random(16), 100)
    rows = [
        (i, edge_case_text, None) for i, edge_case_text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(100, text, "ka")] * 2 + [
        (100, "other", "ka"),
        (None, text, "ka"),
        (None, None, None),
    ]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("own"))
    )


def test_drops_bad_documents_and_encodes_clean_documents(spark, folder):
    results = collect_by_id(corpus_pipeline.run(spark, folder))
    assert set(results) == set(range(200))
    assert all(
        row.lossless and row.n_tokens == len(row.ids) > 200 for row in results.values()
    )


@pytest.mark.parametrize(
    ("name", "rows"),
    [
        ("toxicity", 14),
        ("quality_rules", 3),
        ("near_duplicates", 12),
        ("decontamination", 14),
    ],
)
def test_filter_stages_preserve_columns_of_edge_case_input(
    spark, folder, awkward, name, rows
):
    stage = dict(corpus_pipeline.STAGES)[name]
    filtered_df = stage(spark, awkward, folder)
    assert filtered_df.columns == awkward.columns
    assert [row[3:] for row in filtered_df.collect()] == [
        ("own",) * len(CONFLICTING_COLUMNS)
    ] * rows


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_return_empty_output_for_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, documents(spark, []), folder
        ).collect()
        == []
    )


def test_tokenization_stage_encodes_every_edge_case_row(spark, folder, awkward):
    encoded_rows = corpus_pipeline.encode_pieces(spark, awkward, folder).collect()
    assert len(encoded_rows) == 14 and all(
        row.ids and row.score == "own" for row in encoded_rows
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_standalone_operators_preserve_row_count_of_edge_case_input(
    spark, awkward, name
):
    result_df = OPERATORS[name](awkward)
    assert len(set(result_df.columns)) == len(result_df.columns)
    assert len(result_df.collect()) == 14
    assert OPERATORS[name](documents(spark, [])).collect() == []
