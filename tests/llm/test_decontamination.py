"""Test decontamination against a brute-force n-gram search."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    documents,
    generate_text,
)
from tickwright.llm import decontamination
from tickwright.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_contamination(text, items):
    words, hit_positions, matched_ids, ngram_index = tokenize(text), set(), set(), {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - 9, 1) if item_words else 0):
            ngram_index.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if item_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions.update(range(start, start + length))
                matched_ids |= item_ids
    return (
        len(words),
        hit_positions,
        sorted(str(item_id) for item_id in matched_ids - {None}),
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 1200])
def test_contamination_matches_reference_regardless_of_benchmark_sharding(
    spark, broadcast_bytes
):
    rng = random.Random(1)
    items = [(i, generate_text(rng, rng.choice([3, 9, 10, 11, 40]))) for i in range(20)]
    items += [
        items[2],
        (100, items[2][1]),
        (21, None),
        (22, "?!"),
        (23, "漢字"),
        (None, "No Id"),
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "no id",
        items[0][1].split()[0],
        " ".join(items[0][1].split()[1:]),
    ]
    for _, item_text in items[:20]:
        words = item_text.split()
        texts.append(
            f"{generate_text(rng, 5)} {', '.join(words).upper()}! {items[2][1]}"
        )
        texts.append(" ".join(words[:9]) + " gap " + " ".join(words[9:]))

    result_df = find_contamination(
        documents(spark, texts),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        10,
        broadcast_bytes,
    )
    for doc_id, row in collect_by_id(result_df).items():
        n_words, hit_positions, item_ids = reference_contamination(texts[doc_id], items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert {
            position for span in row.spans for position in range(*span)
        } == hit_positions
        assert (
            row.contaminated == bool(hit_positions) == (row.clean_text != texts[doc_id])
        )


def test_removes_contaminated_spans_or_documents(spark):
    docs = documents(
        spark, ["É: Red, green; BLUE. So red green blue", "red green", None]
    )
    benchmark_df = spark.createDataFrame([(1, "red green blue")], BENCHMARK_SCHEMA)
    cleaned_by_id = collect_by_id(remove_contaminated_spans(docs, benchmark_df))
    assert [cleaned_by_id[i].text for i in range(3)] == ["É: . So ", "red green", None]
    assert set(collect_by_id(drop_contaminated(docs, benchmark_df))) == {1, 2}
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 3


def test_hash_collision_is_not_a_match():
    items = pa.table({"item_id": ["7"], "words": [b"red green"]})
    window_index = decontamination._BenchmarkWindowIndex(items, 10)
    (window_hash,) = window_index.hash_set.hashes
    assert window_index.items_with(b"red green", window_hash) == {"7"}
    assert window_index.items_with(b"red grain", window_hash) == set()
    assert window_index.items_with(b"red green", window_hash + np.uint64(1)) == set()
