"""Test the network with numerical gradient checks and language identification on held-out data."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)
from tickwright.llm.language_id import LanguageIdentifier
from tickwright.llm.recurrent import ByteTagger


def test_backpropagation_matches_numerical_gradients():
    rng = np.random.default_rng(8)
    tagger = ByteTagger(*(w.astype(float) for w in ByteTagger.random(3, 4, rng)))
    batch = rng.integers(1, 6, (7, 5), np.uint8)
    labels = np.array([0, 1, 2, 0, 1])
    batch[4:, 0] = 0

    def compute_loss(network):
        true_label_probs = network.probabilities(batch)[labels, :, np.arange(5)].T
        return -np.log(true_label_probs[batch != 0]).mean()

    for name, gradient in tagger.gradients(batch, labels)._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        tagger_plus, tagger_minus = (
            tagger._replace(**{name: getattr(tagger, name) + d})
            for d in (delta, -delta)
        )
        assert np.sum(gradient * delta) == pytest.approx(
            (compute_loss(tagger_plus) - compute_loss(tagger_minus)) / 2, rel=1e-5
        )


def test_padding_does_not_change_predictions():
    rng = np.random.default_rng(9)
    tagger = ByteTagger.random(3, 8, rng)
    batch = rng.integers(1, 256, (6, 2), np.uint8)
    padded_probs = tagger.probabilities(np.pad(batch, ((0, 20), (0, 0))))
    np.testing.assert_allclose(
        padded_probs[:, :6], tagger.probabilities(batch), atol=1e-5
    )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(10)
    languages = rng.choices(list(SYLLABLES), weights=[8, 1, 1], k=400)
    rows = [
        (i, generate_text(rng, rng.randint(3, 80), lang), lang)
        for i, lang in enumerate(languages)
    ]
    rows += [(-1, "no language", None), (-2, None, "ka"), (-3, "123", "digits")]
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA)


@pytest.fixture(scope="module")
def identifier(corpus):
    return LanguageIdentifier.train(corpus.filter("doc_id < 300"))


def test_identifies_language_of_held_out_documents(corpus, identifier):
    assert identifier.languages == tuple(sorted(SYLLABLES))
    rows = identifier.predict(corpus.filter("doc_id >= 300")).collect()
    assert sum(row.lang_pred == row.lang for row in rows) >= 99
    for row in rows:
        assert sum(row.probabilities.values()) == pytest.approx(1)
        assert (
            row.score
            == row.probabilities[row.lang_pred]
            == max(row.probabilities.values())
        )


def test_segments_mixed_language_text_and_pools_all_positions(spark, identifier):
    rng = random.Random(11)
    prefix = generate_text(rng, 3000)
    suffix = generate_text(rng, 9000, "жу")
    docs = documents(spark, [None, f"{prefix} {suffix}", ""])
    results = collect_by_id(identifier.segment(identifier.predict(docs)))
    prefix_fraction = len(prefix) / (len(prefix) + len(suffix.encode()))
    assert results[1].lang_pred == "жу"
    assert results[1].probabilities["ka"] == pytest.approx(prefix_fraction, abs=0.02)
    boundary = next(
        segment.start for segment in results[1].segments if segment.lang == "жу"
    )
    assert boundary == pytest.approx(len(prefix), abs=96)
    assert results[0].segments == results[2].segments == []


def test_texts_without_letters_are_undetermined(spark, identifier):
    results = collect_by_id(
        identifier.predict(documents(spark, [*EDGE_CASE_TEXTS, "12 ½ 😀"]))
    )
    undetermined_ids = {
        i for i, row in results.items() if (row.lang_pred, row.score) == ("und", 0)
    }
    assert undetermined_ids == {0, 1, 2, 3, len(EDGE_CASE_TEXTS)}


def test_untrained_model_always_predicts_undetermined(corpus):
    untrained_model = LanguageIdentifier.train(corpus.filter("doc_id < 0"))
    predictions_df = (
        untrained_model.predict(corpus).select("lang_pred", "score").distinct()
    )
    assert predictions_df.collect() == [("und", 0)]
