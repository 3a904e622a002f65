"""Test the language model against a reference implementation, plus the two quality operators using it."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter, defaultdict
from statistics import quantiles

import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    SYLLABLES,
    split_on_whitespace,
    collect_by_id,
    documents,
    generate_text,
)
from tickwright.llm.kneser_ney import LanguageModel
from tickwright.llm.quality_classifier import classify_quality, compute_perplexities
from tickwright.llm.quality_rules import QualityRules


class ReferenceKneserNeyModel:
    """Dictionary-based reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            count_of_counts = Counter(counts.values())
            self.discounts[length] = [
                0,
                *(self.discount(count_of_counts, k) for k in (1, 2, 3)),
            ]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def discount(count_of_counts, count):
        if not count_of_counts[count] or not count_of_counts[1] + count_of_counts[2]:
            return count / 2
        scale = count_of_counts[1] / (count_of_counts[1] + 2 * count_of_counts[2])
        estimate = (
            count
            - (count + 1) * scale * count_of_counts[count + 1] / count_of_counts[count]
        )
        return estimate if 0 < estimate < count else count / 2

    def grams(self, text):
        data = b"\xff" * (self.order - 1) + (text or "").encode() + b"\xfe"
        return [
            data[start : start + self.order]
            for start in range(len(data) - self.order + 1)
        ]

    def probability(self, ngram):
        if not ngram:
            return 1 / 256
        lower_order_prob = self.probability(ngram[1:])
        followers = self.followers.get(ngram[:-1])
        if not followers:
            return lower_order_prob
        discounts = self.discounts[len(ngram)]
        count = followers.get(ngram, 0)
        discount_mass = sum(
            discounts[min(follower_count, 3)] for follower_count in followers.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(followers.values())

    def bits(self, text):
        return -sum(math.log2(self.probability(ngram)) for ngram in self.grams(text))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    samples = [
        (generate_text(rng, 30, lang), lang) for lang in ("ka", "жу") for _ in range(15)
    ]
    samples += [(text, None) for text in EDGE_CASE_TEXTS[:7]]
    return [(i, *row) for i, row in enumerate(samples)]


def train_reference_models(rows, order):
    return {
        lang: ReferenceKneserNeyModel(
            [text for _, text, doc_lang in rows if doc_lang == lang], order
        )
        for lang in {row[2] for row in rows}
    }


def test_reference_model_probabilities_sum_to_one(rows):
    model = train_reference_models(rows, 3)["ka"]
    for context in (b"ka", b"\xff\xff", b"qa", b"qq"):
        total = sum(model.probability(context + bytes([byte])) for byte in range(256))
        assert total == pytest.approx(1)


def test_sharded_join_perplexity_matches_reference_on_unseen_text(spark, rows):
    model = LanguageModel.train(spark.createDataFrame(rows, DOCUMENTS_SCHEMA), 4)
    unseen_rows = [(50 + i, text, "ka") for i, text in enumerate(EDGE_CASE_TEXTS[:8])]
    unseen_rows += [
        (70, generate_text(random.Random(4), 50), "ka"),
        (71, rows[0][1], "жу"),
    ]
    docs = spark.createDataFrame(
        [*rows, *unseen_rows, (99, "abc", "new")], DOCUMENTS_SCHEMA
    )
    results = collect_by_id(compute_perplexities(docs, model, block_bytes=4000))
    reference_models = train_reference_models(rows, 4)
    for doc_id, text, lang in [*rows, *unseen_rows]:
        bits = math.log2(results[doc_id].perplexity) * results[doc_id].n_tokens
        assert bits == pytest.approx(reference_models[lang].bits(text), rel=1e-5)
    assert results[99].perplexity is None


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 20_000])
def test_sorted_array_perplexity_matches_reference_regardless_of_sharding(
    spark, rows, broadcast_bytes
):
    rules = QualityRules(broadcast_bytes=broadcast_bytes)
    results = collect_by_id(rules.judge(spark.createDataFrame(rows, DOCUMENTS_SCHEMA)))
    folds = {text: zlib.crc32((text or "").encode()) % 2 for _, text, _ in rows}
    for doc_id, text, lang in rows:
        training_texts = [
            other_text
            for _, other_text, other_lang in rows
            if other_lang == lang and folds[other_text] != folds[text]
        ]
        bits = ReferenceKneserNeyModel(training_texts, rules.order).bits(text)
        n_words = sum(
            bool(re.search(r"[^\W_]|[^\0-\x7F]", word))
            for word in split_on_whitespace(text)
        )
        expected_bits_per_word = (
            pytest.approx(bits / n_words, rel=1e-5) if n_words else None
        )
        assert results[doc_id].log_perplexity == expected_bits_per_word


def reference_text_stats(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
    }


def test_text_stats_and_base_rules_match_reference(spark):
    rng = random.Random(5)
    tokens = [
        "a",
        "A",
        "b",
        "é",
        "#<",
        "long" * 9,
        "long" * 9 + "er",
        " ",
        " ",
        " ",
        "\n",
        "\r",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randint(0, 400))) for _ in range(60)]
    distinct_words = [f"w{i}" for i in range(60)]
    texts += [" ".join(distinct_words[:count]) for count in (49, 50)]
    texts += [
        " ".join(distinct_words[:count] + distinct_words[:20]) for count in (59, 60)
    ]
    texts += [*EDGE_CASE_TEXTS, "a b c", "a b c", "a a a a", "x\n \nx\n \nx\r\nx"]
    for doc_id, row in collect_by_id(
        QualityRules().judge(documents(spark, texts))
    ).items():
        expected = reference_text_stats(texts[doc_id])
        assert {name: row[name] for name in expected} == expected
        assert not (row.base_failed and row.kept)


@pytest.fixture(scope="module")
def mixed(spark):
    """Build a corpus of prose in two languages (IDs below 400), followed by assorted synthetic noise."""
    rng = random.Random(6)
    samples = [
        (generate_text(rng, 150, lang), lang)
        for lang in ("ka", "жу")
        for _ in range(200)
    ]
    samples.append((" ".join(f"{rng.getrandbits(32):x}" for _ in range(80)), "ka"))
    samples.append((generate_text(rng, 150).replace(" ", " | "), "ka"))
    samples.append((generate_text(rng, 60, "br"), "жу"))
    samples += [(None, "ka"), ("sole text of its language", "new")]
    samples.append((" ".join(rng.choices(SYLLABLES["ka"], k=60)), "ka"))
    return spark.createDataFrame(
        [(i, *row) for i, row in enumerate(samples)], DOCUMENTS_SCHEMA
    )


def test_perplexity_bands_reject_high_and_low_outliers_and_keep_prose(mixed):
    results = collect_by_id(QualityRules().judge(mixed))
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(range(400))
    assert (
        results[400].log_perplexity > results[400].band_high
        and not results[400].base_failed
    )
    assert (
        results[405].log_perplexity < results[405].band_low
        and not results[405].base_failed
    )
    assert results[0].band_high != results[200].band_high
    for ids in ([*range(200), 400, 401, 405], [*range(200, 400), 402]):
        q1, _, q3 = quantiles(
            [results[i].log_perplexity for i in ids], method="inclusive"
        )
        expected_band = pytest.approx((0.6 * q1, q3 + 3 * max(q3 - q1, 0.25)), abs=0.04)
        assert all(
            (results[i].band_low, results[i].band_high) == expected_band for i in ids
        )


def test_rejects_separator_heavy_noise_seen_in_training(spark):
    rng = random.Random(7)
    texts = [generate_text(rng, 150) for _ in range(230)]
    texts[200:] = [" | ".join(dict.fromkeys(text.split())) for text in texts[200:]]
    texts.append(" ".join("".join(rng.choices("+-=.", k=5)) for _ in range(80)))
    results = collect_by_id(QualityRules().judge(documents(spark, texts)))
    assert not any(row.base_failed for row in results.values())
    assert {doc_id for doc_id, row in results.items() if row.kept} == set(range(200))
    assert results[230].log_perplexity is None


@pytest.mark.parametrize("added_words", [0, 2])
def test_prose_stays_within_perplexity_band_despite_heavy_duplication(
    spark, added_words
):
    rng = random.Random(8)
    texts = [generate_text(rng, 150) for _ in range(100)]
    template = generate_text(rng, 150, "br")
    texts += [f"{template} {generate_text(rng, added_words)}" for _ in range(400)]
    assert set(collect_by_id(QualityRules().filter(documents(spark, texts)))) >= set(
        range(100)
    )


def test_keeps_prose_with_low_perplexity_caused_by_near_duplicates(spark):
    rng = random.Random(9)
    texts = [generate_text(rng, 150) for _ in range(200)]
    texts += [f"{texts[0]} {generate_text(rng, 2)}" for _ in range(100)]
    results = collect_by_id(QualityRules().judge(documents(spark, texts)))
    assert results[0].log_perplexity < min(
        results[i].log_perplexity for i in range(1, 200)
    )
    assert all(row.kept for row in results.values())


def test_duplicate_trusted_documents_do_not_skew_cutoff(spark, mixed):
    calibration_row = mixed.filter(
        "doc_id < 200 AND pmod(xxhash64(text), 5) = 0"
    ).first()
    duplicates = [(1000 + i, calibration_row.text, "ka") for i in range(3000)]
    skewed_df = mixed.union(spark.createDataFrame(duplicates, DOCUMENTS_SCHEMA))
    trusted_df = skewed_df.filter("doc_id NOT BETWEEN 400 AND 999")
    baseline, skewed = (
        collect_by_id(classify_quality(docs, trusted_df)) for docs in (mixed, skewed_df)
    )
    assert skewed[0].cutoff == pytest.approx(baseline[0].cutoff)


def test_classifier_keeps_unseen_prose_and_rejects_noise(spark, mixed):
    trusted_df = spark.createDataFrame(
        [(i,) for i in [*range(0, 400, 2), 0, None]], "doc_id long"
    )
    results = collect_by_id(classify_quality(mixed, trusted_df))
    assert sum(results[i].kept for i in range(1, 400, 2)) >= 170
    assert [results[i].kept for i in range(400, 405)] == [
        False,
        False,
        False,
        False,
        True,
    ]
    assert (results[400].bucket, results[404].bucket, results[404].cutoff) == (
        "tail",
        None,
        None,
    )
    assert min(Counter(results[i].bucket for i in range(400)).values()) > 110
