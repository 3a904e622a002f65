"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    ascii_lower,
    split_on_whitespace,
    collect_by_id,
    documents,
    generate_text,
)
from tickwright.llm import jaccard
from tickwright.llm.jaccard import JaccardJoin


def shingles(text, shingle_size):
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def brute_force_similar_pairs(sets, threshold_percent):
    return {
        (a, b): len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        for a, b in combinations(range(len(sets)), 2)
        if sets[a]
        and 100 * len(sets[a] & sets[b]) >= threshold_percent * len(sets[a] | sets[b])
    }


def assert_components(join, texts, shingle_size, threshold_percent):
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    labels = list(range(len(shingle_sets)))
    for a, b in brute_force_similar_pairs(shingle_sets, threshold_percent):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    results = collect_by_id(join.components())
    assert [results[i][1:] for i in range(len(shingle_sets))] == list(
        zip(map(len, shingle_sets), labels)
    )
    return labels


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.random()}"
    return " ".join(words)


def test_components_match_reference_for_duplicates_chains_clusters_and_boilerplate(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_CROWDED_MARKS", 4)
    rng = random.Random(2)
    cluster_text, boilerplate, chain_text = (
        generate_text(rng, n_words) for n_words in (90, 80, 400)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:5],
        "A B",
        "a  b\n",
        "a b c",
        "É",
        "é",
        *[cluster_text] * 30,
    ]
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(1, 4)) for _ in range(120)
    ]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(5, 40))}" for _ in range(60)
    ]
    texts += [
        " ".join(chain_text.split()[start : start + 74]) for start in range(0, 200, 10)
    ]
    texts += [
        " ".join(chain_text.split()[300 : 300 + n_words])
        for n_words in (18, 24, 34, 44)
    ]
    rng.shuffle(texts)
    labels = assert_components(JaccardJoin(documents(spark, texts)), texts, 5, 75)
    assert 20 < len(set(labels)) < len(labels) - 100


@pytest.mark.parametrize("percent", [50, 75])
def test_finds_all_similar_pairs_among_densely_overlapping_sets(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(jaccard, "_ANCHOR_GROWTH", 6)
    rng = random.Random(percent)
    vocabulary = [f"w{i}" for i in range(18 if percent == 75 else 36)]
    texts = [" ".join(rng.sample(vocabulary, rng.randint(3, 12))) for _ in range(200)]
    join = JaccardJoin(documents(spark, texts), 1, percent)
    assert_components(join, texts, 1, percent)

    shingle_sets = [shingles(text, 1) for text in texts]
    canonical_ids = [shingle_sets.index(shingle_set) for shingle_set in shingle_sets]
    pairs_df, members_df = join.links()
    assert dict(members_df.collect()) == dict(enumerate(canonical_ids))
    assert {(a, b): similarity for a, b, similarity in pairs_df.collect()} == {
        (a, b): similarity
        for (a, b), similarity in brute_force_similar_pairs(
            shingle_sets, percent
        ).items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    }


def test_outliers_are_not_compared_with_every_member_of_large_cluster(
    spark, monkeypatch
):
    rng = random.Random(3)
    text = " ".join(f"w{i}" for i in range(28))
    texts = [
        apply_random_edits(rng, text, n_edits)
        for n_edits in [1] * 750 + [4] * 240 + [5] * 10
    ]
    candidate_counts = []
    original_verified = JaccardJoin._verified

    def count_and_verify(join, pairs_df):
        candidate_counts.append(pairs_df.count())
        return original_verified(join, pairs_df)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    labels = assert_components(JaccardJoin(documents(spark, texts), 1), texts, 1, 75)
    assert labels.count(0) == 990
    assert sum(candidate_counts) < 20 * len(texts)


def test_finds_single_edge_to_least_central_cluster_member(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(28)]
    prefix = " ".join(words[:8])
    suffix = " ".join(words[8:])
    texts = [f"{prefix} {apply_random_edits(rng, suffix, 1)}" for _ in range(100)]
    texts += [
        " ".join(["a", "b", "c", *words[3:]]),
        " ".join(["d", "e", "f", "g", *words[4:]]),
    ]
    assert set(
        assert_components(JaccardJoin(documents(spark, texts), 1), texts, 1, 75)
    ) == {0}


def test_rows_with_duplicate_or_null_ids_are_handled_separately(spark):
    rows = [
        (5, "a b"),
        (5, "a b"),
        (5, "c d"),
        (None, "a b"),
        (None, "e"),
        (-3, "c d"),
        (9, None),
    ]
    join = JaccardJoin(
        spark.createDataFrame([(*row, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    actual = [(row.doc_id, row.component_id) for row in join.components().collect()]
    expected = [(5, 5), (5, 5), (5, -3), (None, 5), (None, None), (-3, -3), (9, 9)]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    deduplicated_rows = [row[:2] for row in join.deduplicated().collect()]
    assert sorted(deduplicated_rows, key=str) == [
        (-3, "c d"),
        (5, "a b"),
        (9, None),
        (None, "e"),
    ]
