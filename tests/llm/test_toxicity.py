"""Test the toxicity model's accuracy on held-out data. All insults are synthetic."""

from __future__ import annotations

import random
import string

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tickwright.llm.toxicity import WINDOW_BYTES, ToxicityModel, _build_dictionaries
from tickwright.operators.joins import BROADCAST_LIMIT_SETTING
from tickwright.session import session_settings

INSULTS = ["grobwit", "Snarfle", "dulpgax", "vexmud"]
LABELS_SCHEMA = "doc_id long, toxic int"


def add_insults(rng, text):
    words = text.split()
    for _ in range(2 + len(words) // 60):
        words.insert(rng.randint(0, len(words)), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and labels. Every fifth text is toxic, and the first 400 are labelled."""
    rng = random.Random(7)
    texts = [
        generate_text(rng, rng.randint(10, 300), "ka" if i % 2 else "br")
        for i in range(600)
    ]
    texts = [text if i % 5 else add_insults(rng, text) for i, text in enumerate(texts)]
    labels = [(i, int(i % 5 == 0)) for i in range(400)] + [
        (0, 1),
        (5, 0),
        (None, 1),
        (401, None),
    ]
    return documents(spark, texts), spark.createDataFrame(labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(corpus):
    return ToxicityModel.train(*corpus, sample_per_kind=250)


def test_classifies_held_out_documents(corpus, model):
    results = collect_by_id(model.score(corpus[0]))
    assert sum(results[i].predicted == (i % 5 == 0) for i in range(400, 600)) >= 198
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in results.values()
    )


def test_training_is_independent_of_partitioning_and_join_strategy(corpus, model):
    docs_df, labels_df = corpus
    with session_settings(docs_df.sparkSession, {BROADCAST_LIMIT_SETTING: "0"}):
        assert (
            ToxicityModel.train(docs_df.repartition(3), labels_df.repartition(5), 250)
            == model
        )


def test_detects_insult_at_any_offset(spark, model):
    texts = [
        "k" * offset + " grobwit" for offset in (*range(2 * WINDOW_BYTES), 500_000)
    ]
    assert (
        model.measure(documents(spark, texts)).filter("toxic_windows = 0").count() == 0
    )


def test_learns_every_insult_in_large_vocabulary(spark):
    rng = random.Random(11)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=11)) for _ in range(900)]
    toxic_texts = [
        f"{generate_text(rng, 8)} {insult}" for insult in insults for _ in range(3)
    ]
    texts = toxic_texts + [generate_text(rng, 60) for _ in toxic_texts]
    labels_df = spark.createDataFrame(
        [(i, int(i < len(toxic_texts))) for i in range(len(texts))], LABELS_SCHEMA
    )
    trained_model = ToxicityModel.train(documents(spark, texts), labels_df)
    assert (
        trained_model.measure(documents(spark, insults))
        .filter("toxic_windows = 0")
        .count()
        == 0
    )
    held_out_toxic = [f"{generate_text(rng, 8)} {insult}" for insult in insults]
    held_out_clean = [generate_text(rng, 60) for _ in range(300)]
    filtered_df = trained_model.filter(
        documents(spark, held_out_clean + held_out_toxic)
    )
    assert set(collect_by_id(filtered_df)) == set(range(len(held_out_clean)))


@pytest.mark.parametrize("stem", ["", "grob"])
def test_matches_every_entry_in_large_dictionaries(spark, stem):
    rng = random.Random(12)
    words = [
        stem + "".join(rng.choices(string.ascii_lowercase, k=11)) for _ in range(4000)
    ]
    segments = [f" {word[:11]}".encode() for word in words]
    large_model = ToxicityModel(*_build_dictionaries(segments[:2000], segments[2000:]))
    results = collect_by_id(
        large_model.measure(documents(spark, map(bytes.decode, segments)))
    )
    window_counts = [
        (results[i].toxic_windows, results[i].ordinary_windows)
        for i in range(len(words))
    ]
    assert window_counts == [(1, 0)] * 2000 + [(0, 1)] * 2000


def test_edge_case_texts_are_not_toxic(spark, model):
    results = collect_by_id(model.score(documents(spark, EDGE_CASE_TEXTS)))
    assert [row.predicted for row in results.values()] == [0] * len(EDGE_CASE_TEXTS)
    assert results[0].score == results[1].score


@pytest.mark.parametrize("wanted", ["false", "toxic = 0"])
def test_keeps_all_documents_when_trained_without_toxic_labels(corpus, wanted):
    docs_df, labels_df = corpus
    assert (
        ToxicityModel.train(docs_df, labels_df.filter(wanted)).filter(docs_df).count()
        == 600
    )
