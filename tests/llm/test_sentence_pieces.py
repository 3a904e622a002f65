"""Test encoding and decoding against the sentencepiece library."""

from __future__ import annotations

import random

import pytest
import sentencepiece

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_by_id,
    documents,
    generate_text,
)
from tickwright.llm.queries import resolve_sentencepiece_model_path
from tickwright.llm.sentence_pieces import decode, encode


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=resolve_sentencepiece_model_path()
    )


@pytest.mark.parametrize("add_bos", [False, True])
def test_token_ids_and_round_trip_match_sentencepiece(spark, library, add_bos):
    rng = random.Random(12)
    pieces = [library.id_to_piece(i) for i in range(len(library))]
    texts = [*EDGE_CASE_TEXTS, "<s> </s> <unk> <0x41>", "�\U0010ffff﻿"]
    texts += [f"{' ' * n}a{' ' * (n // 2)}" for n in range(70)] + [
        "=" * n for n in range(70)
    ]
    texts += [
        generate_text(rng, 200, lang).replace(" ", sep)
        for lang in SYLLABLES
        for sep in (" ", "")
    ]
    texts += ["".join(rng.choices(pieces, k=rng.randint(1, 60))) for _ in range(400)]
    texts += [
        "".join(chr(rng.randint(1, 0xD7FF)) for _ in range(40)) for _ in range(40)
    ]
    encoded_df = encode(
        documents(spark, texts),
        resolve_sentencepiece_model_path(),
        add_bos,
        not add_bos,
        True,
    )
    for doc_id, row in collect_by_id(encoded_df).items():
        ids = library.encode(texts[doc_id] or "", add_bos=add_bos, add_eos=not add_bos)
        assert (row.ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            library.decode(ids),
        )


def test_encodes_batch_of_only_null_and_empty_texts(spark, library):
    encoded_df = encode(
        documents(spark, [None, ""]),
        resolve_sentencepiece_model_path(),
        with_decoded=True,
    )
    assert [(row.ids, row.decoded) for row in encoded_df.collect()] == [
        ([library.eos_id()], "")
    ] * 2


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(13)
    candidate_ids = [0, 1, 2, 28705, 259, 261, 262, *range(3, 259, 7)]
    sequences = [rng.choices(candidate_ids, k=rng.randint(1, 8)) for _ in range(600)]
    rows = [*enumerate(sequences), (-1, None), (-2, []), (-3, [None, 262])]
    results = collect_by_id(
        decode(
            spark.createDataFrame(rows, "doc_id long, ids array<int>"),
            resolve_sentencepiece_model_path(),
        )
    )
    assert [results[i].decoded for i in range(600)] == [
        library.decode(ids) for ids in sequences
    ]
    assert [results[i].decoded for i in (-1, -2, -3)] == ["", "", "in"]
