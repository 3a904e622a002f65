"""Test corpus reports on recorded data against SQL, reference libraries and held-out rows."""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections import Counter
from statistics import mean

import pyarrow.parquet as pq
import pytest
import sentencepiece

from tests.comparison import assert_matches_sql
from tests.llm.corpus import collect_by_id
from tickwright.llm import queries, queries_sql


def _read_rows_by_key(data_dir, table, key="doc_id"):
    return {
        row[key]: row
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    }


@pytest.fixture(scope="module")
def docs(recorded_data):
    return _read_rows_by_key(recorded_data, "documents")


@pytest.fixture(scope="module")
def labels(recorded_data):
    return _read_rows_by_key(recorded_data, "labels")


@pytest.mark.parametrize("name", ["benchmark_overlap", "jaccard_components"])
def test_report_matches_sql(spark, recorded_data, name):
    result_df = getattr(queries, name)(spark, recorded_data)
    assert_matches_sql(result_df, getattr(queries_sql, name.upper()), recorded_data)


def test_quality_counts_match_sql_and_high_quality_documents_are_kept(
    spark, recorded_data, labels
):
    quality_df = queries.quality_verdicts(spark, recorded_data)
    counts_df = quality_df.select(quality_df.columns[:6])
    assert_matches_sql(counts_df, queries_sql.QUALITY_COUNTS, recorded_data)
    results = collect_by_id(quality_df.filter("NOT base_failed"))
    assert (
        mean(results[i].kept for i in results.keys() & labels if labels[i]["quality"])
        > 0.97
    )


def test_trusted_perplexity_predicts_quality_labels(spark, recorded_data, labels):
    results = collect_by_id(queries.trusted_perplexity(spark, recorded_data))
    assert mean(results[i].kept == row["quality"] for i, row in labels.items()) > 0.93


def test_toxicity_accuracy_on_held_out_labels(spark, recorded_data, docs, labels):
    results = collect_by_id(queries.toxicity_scores(spark, recorded_data))
    held_out = {i for i in docs if zlib.crc32(b"%d" % i) % 5 == 0}
    assert {i for i, row in results.items() if row.held_out} == held_out
    assert (
        mean(
            results[i].predicted == labels[i]["toxic"] for i in held_out & labels.keys()
        )
        > 0.93
    )


def test_language_accuracy_on_held_out_documents(spark, recorded_data, docs):
    results = collect_by_id(queries.predicted_languages(spark, recorded_data))
    held_out = {i for i in docs if zlib.crc32(b"%d" % i) % 4 == 2}
    assert {i for i, row in results.items() if row.held_out} == held_out
    assert mean(results[i].lang_pred == docs[i]["lang"] for i in held_out) > 0.95


def test_detects_license_in_every_document_with_a_notice(spark, recorded_data, docs):
    results = collect_by_id(queries.license_notices(spark, recorded_data))
    notice_phrases = ("icensed under", "Released under", "All rights reserved")
    expected_ids = {
        i
        for i, row in docs.items()
        if any(phrase in row["text"] for phrase in notice_phrases)
    }
    assert {i for i, row in results.items() if row.licenses} == expected_ids


def test_archive_round_trip_preserves_payloads(spark, recorded_data):
    results = collect_by_id(queries.archive_round_trip(spark, recorded_data), "page_id")
    for page_id, page in _read_rows_by_key(recorded_data, "pages", "page_id").items():
        payload = page["html"].encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert results[page_id][1:3] == (len(payload), digest)


def test_shards_are_balanced(spark, recorded_data, docs):
    results = collect_by_id(queries.shard_assignments(spark, recorded_data))
    shard_sizes = Counter(row.shard for row in results.values())
    assert (
        sorted(shard_sizes) == list(range(16))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )
    for doc_id, row in docs.items():
        text_bytes = row["text"].encode()
        assert results[doc_id][1:3] == (len(text_bytes) + 1, zlib.crc32(text_bytes))


def test_token_digests_match_sentencepiece(spark, recorded_data, docs):
    tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=queries.resolve_sentencepiece_model_path()
    )
    results = collect_by_id(queries.sentencepiece_round_trip(spark, recorded_data))
    for doc_id, row in docs.items():
        ids = tokenizer.encode(row["text"], add_eos=True)
        texts = " ".join(map(str, ids)), tokenizer.decode(ids)
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert results[doc_id][1:] == (len(ids), *digests)
