"""SentencePiece encoding and decoding for byte-pair encoding (BPE) vocabularies.

A text starts as one symbol per character. Adjacent pairs that form a piece are merge candidates.
The highest-scoring candidate (leftmost on ties) is merged repeatedly until none remain.

A merge cannot span two bytes that are never adjacent in any piece. Each Arrow batch is split at
these boundaries, and each distinct chunk is encoded once. The ``sentencepiece`` library is used
only to load the model, normalise the texts and verify the results.
"""

from __future__ import annotations

import heapq
import re
from functools import lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwright.llm.frames import make_text_udf, utf8, with_struct_fields
from tickwright.llm.texts import (
    TextBatch,
    count_between,
    list_array,
    counts_to_offsets,
    indices_within_groups,
    struct_array,
)

CHECK_EVERY = 32

_SPACE = "\N{LOWER ONE EIGHTH BLOCK}"
_NO_MERGE = np.iinfo(np.int32).max
_LOCKSTEP_SYMBOLS = 48
_BATCH_BYTES = 5 << 19
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )


class _MergeTable:
    """Lookup table from symbol pairs to their BPE merge rank and merged symbol."""

    def __init__(
        self, symbols: dict[str, int], scores: np.ndarray, symbol_count: int
    ) -> None:
        self._symbol_count = symbol_count
        merges = {
            symbols[piece[:split]] * symbol_count + symbols[piece[split:]]: symbol
            for piece, symbol in symbols.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        }
        ranks = np.unique(-scores, return_inverse=True)[1]
        self._by_pair = {
            pair: (int(ranks[symbol]), symbol) for pair, symbol in merges.items()
        }
        self._pairs = pd.Index(list(merges), dtype=np.int64)
        # Missing pairs get index -1, which selects the trailing no-merge sentinel.
        self._ranks, self._results = np.array(
            [*self._by_pair.values(), (_NO_MERGE, -1)], np.int32
        ).T

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Merge in place within consecutive chunks of the given lengths. Freed slots become -1."""
        starts = counts_to_offsets(lengths)[:-1]
        is_long = lengths > _LOCKSTEP_SYMBOLS
        for start, end in zip(starts[is_long], (starts + lengths)[is_long]):
            symbols[start:end] = self._merge_by_heap(symbols[start:end].tolist())
        self._merge_in_lockstep(symbols, starts[~is_long], lengths[~is_long])

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left.astype(np.int64) * self._symbol_count + right
        return (
            self._pairs.get_indexer(pairs.ravel()).astype(np.int32).reshape(pairs.shape)
        )

    def _merge_in_lockstep(
        self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Run vectorised merges on short chunks, each held as a row of symbols and of pair ids.

        Each iteration merges the best pair in every row. The shortened rows are then batched with
        the chunks of the next smaller length.
        """
        max_width = int(lengths.max(initial=1))
        rows = np.empty((0, max_width), np.int32)
        pair_ids = np.empty((0, max_width - 1), np.int32)
        offsets = np.empty(0, np.int64)
        for width in range(max_width, 1, -1):
            columns = np.arange(width)
            positions = starts[lengths == width, None] + columns
            new_rows = symbols[positions]
            symbols[positions] = -1
            rows = np.concatenate([rows, new_rows])
            offsets = np.append(offsets, positions[:, 0])
            pair_ids = np.concatenate(
                [pair_ids, self._find(new_rows[:, :-1], new_rows[:, 1:])]
            )

            best = self._ranks[pair_ids].argmin(axis=1)
            merged = self._results[pair_ids[np.arange(len(best)), best]]
            active = merged >= 0
            symbols[offsets[~active, None] + columns] = rows[~active]
            rows = rows[active]
            pair_ids = pair_ids[active]
            offsets = offsets[active]
            best = best[active]

            rows = np.where(columns[:-1] < best[:, None], rows[:, :-1], rows[:, 1:])
            pair_ids = np.where(
                columns[:-2] < best[:, None], pair_ids[:, :-1], pair_ids[:, 1:]
            )
            rows[np.arange(len(best)), best] = merged[active]
            for left in (best - 1, best):
                row = np.flatnonzero((left >= 0) & (left < width - 2))
                pair_ids[row, left[row]] = self._find(
                    rows[row, left[row]], rows[row, left[row] + 1]
                )
        symbols[offsets] = rows[:, 0]

    def _merge_by_heap(self, symbols: list[int]) -> list[int]:
        """Merge a single chunk of any length using a priority queue of candidate pairs."""
        count = len(symbols)
        prev_index = list(range(-1, count))
        next_index = list(range(1, count + 1))
        heap: list[tuple[int, int, int]] = []

        def get_candidate(left: int) -> tuple[int, int, int] | None:
            if left < 0 or symbols[left] < 0 or next_index[left] == count:
                return None
            merge = self._by_pair.get(
                symbols[left] * self._symbol_count + symbols[next_index[left]]
            )
            return merge and (merge[0], left, merge[1])

        heap.extend(filter(None, map(get_candidate, range(count))))
        heapq.heapify(heap)
        while heap:
            _, left, merged = best = heapq.heappop(heap)
            if get_candidate(left) != best:
                continue
            right = next_index[left]
            symbols[left], symbols[right] = merged, -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            for neighbour in filter(
                None, (get_candidate(prev_index[left]), get_candidate(left))
            ):
                heapq.heappush(heap, neighbour)
        return symbols


class _Tokenizer:
    """Encodes and decodes Arrow arrays with a SentencePiece model."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        ids = list(range(len(processor)))
        pieces = processor.id_to_piece(ids)
        self._byte_ids = np.array([i for i in ids if processor.is_byte(i)], np.int32)
        if len(self._byte_ids) != 256 or any(map(processor.is_unused, ids)):
            raise ValueError("the model must have byte fallback and no unused pieces")
        reserved_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
        )
        symbols = {
            pieces[i]: i for i in ids if not any(check(i) for check in reserved_checks)
        }

        surfaces = [processor.decode([i]).encode() for i in ids]
        for piece, i in symbols.items():
            surfaces[i] = piece.replace(_SPACE, " ").encode()
        for byte, i in enumerate(self._byte_ids):
            surfaces[i] = bytes([byte])
        self._surfaces = pa.array(surfaces, pa.binary())
        self._visible = np.array([bool(surface) for surface in surfaces])
        adds_space = processor.normalize("a").startswith(_SPACE)
        self._has_added_space = np.array(
            [adds_space and p.startswith(_SPACE) for p in pieces]
        )

        # Out-of-vocabulary (OOV) characters get symbols above the id range and use byte fallback.
        oov_chars = sorted(
            {character for piece in symbols for character in piece} - set(symbols)
        )
        symbols |= {character: len(ids) + i for i, character in enumerate(oov_chars)}
        unknown = len(ids) + len(oov_chars)
        self._merges = _MergeTable(
            symbols, np.array([processor.get_score(i) for i in ids]), unknown + 1
        )
        self._by_code_point = np.full(0x110000, unknown, np.int32)
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece, symbol in symbols.items():
            encoded = list(piece.encode())
            self._separable[encoded[:-1], encoded[1:]] = False
            if len(piece) == 1:
                self._by_code_point[ord(piece)] = symbol

    def encode(self, texts: list[str], add_bos: bool, add_eos: bool) -> pa.ListArray:
        normalised = pa.array(map(self.library.normalize, texts), pa.string())
        chunks, chunk_offsets = self._cut(
            TextBatch.of(normalised.cast(pa.binary()), after=b"")
        )
        distinct = chunks.dictionary_encode()
        encoded = self._encode_chunks(distinct.dictionary).take(distinct.indices)
        ids = encoded.flatten().to_numpy()
        counts = np.diff(encoded.offsets.to_numpy()[chunk_offsets])
        if add_bos:
            ids = np.insert(ids, counts_to_offsets(counts)[:-1], self.library.bos_id())
            counts = counts + 1
        if add_eos:
            ids = np.insert(ids, counts_to_offsets(counts)[1:], self.library.eos_id())
            counts = counts + 1
        return list_array(counts, ids)

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        offsets = counts_to_offsets(id_lists.value_lengths().to_numpy())
        # Bytes separated by a control token must not combine into one character.
        bounds = np.union1d(offsets, np.flatnonzero(~self._visible[ids]))
        runs = pc.binary_join(
            list_array(np.diff(bounds), self._surfaces.take(ids)), b""
        )
        parts = list(map(_decode_utf8, runs.to_pylist()))
        texts = []
        for start, end in pairwise(np.searchsorted(bounds, offsets)):
            visible_ids = (
                i for i in ids[bounds[start] : bounds[end]] if self._visible[i]
            )
            prefix_length = next(
                (int(self._has_added_space[i]) for i in visible_ids), 0
            )
            texts.append("".join(parts[start:end])[prefix_length:])
        return pa.array(texts, pa.string())

    def _cut(self, texts: TextBatch) -> tuple[pa.Array, np.ndarray]:
        """Split where no merge can cross. Return the chunks and each text's chunk offset."""
        data = np.frombuffer(texts.data, np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.ravel()[
            (data[:-1].astype(np.uint16) << 8) | data[1:]
        ]
        is_boundary[texts.offsets] = True
        bounds = np.flatnonzero(is_boundary)
        buffers = pa.py_buffer(bounds), pa.py_buffer(texts.data)
        chunks = pa.LargeStringArray.from_buffers(len(bounds) - 1, *buffers)
        return chunks, np.searchsorted(bounds, texts.offsets)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        lengths = pc.utf8_length(chunks).to_numpy()
        joined = pc.binary_join(
            list_array([len(chunks)], chunks.cast(pa.string())), ""
        )[0].as_py()
        symbols = self._by_code_point[
            np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        ]
        self._merges.apply(symbols, lengths)

        # Store each symbol at its first byte's offset. OOV characters get one fallback id per byte.
        data = np.frombuffer(joined.encode(), np.uint8)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        ids = np.full(len(data), -1, np.int32)
        ids[char_offsets[:-1]] = symbols
        oov_indices = np.flatnonzero(symbols >= len(self._surfaces))
        widths = char_offsets[oov_indices + 1] - char_offsets[oov_indices]
        fallback = np.repeat(char_offsets[oov_indices], widths) + indices_within_groups(
            widths
        )
        ids[fallback] = self._byte_ids[data[fallback]]
        valid = np.flatnonzero(ids >= 0)
        return list_array(
            count_between(valid, char_offsets[counts_to_offsets(lengths)]), ids[valid]
        )


@lru_cache(maxsize=1)
def _load_tokenizer(model: bytes) -> _Tokenizer:
    return _Tokenizer(model)


def _broadcast_model(df: DataFrame, model_path: str) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())


def _verify_against_library(actual: pa.Array, expected: list) -> None:
    if actual.to_pylist() != expected:
        raise ValueError(
            "the sentencepiece library disagrees; is this a plain BPE model?"
        )


def _decode_and_verify(
    tokenizer: _Tokenizer, ids: pa.ListArray, check_every: int
) -> pa.Array:
    texts = tokenizer.decode(ids)
    sample = ids[::check_every].to_pylist()
    _verify_against_library(
        texts[::check_every], [tokenizer.library.decode(row) or "" for row in sample]
    )
    return texts


def encode(
    docs: DataFrame,
    model_path: str,
    add_bos: bool = False,
    add_eos: bool = True,
    with_decoded: bool = False,
    check_every: int = CHECK_EVERY,
) -> DataFrame:
    """Tokenize each text without truncation, adding ``ids`` and ``n_tokens`` columns to ``docs``.

    ``with_decoded`` also adds the round-tripped text as ``decoded``. The first row of each batch
    and every ``check_every``-th row after it are verified against the ``sentencepiece`` library,
    and a mismatch fails the job. ``model_path`` only needs to be readable on the driver.

    Null text is encoded as an empty string, yielding only the ids requested by ``add_bos`` and
    ``add_eos``. Rows are encoded independently, and empty input returns an empty DataFrame.
    """
    model = _broadcast_model(docs, model_path)

    def encode_batch(batch: pa.Array) -> pa.Array:
        tokenizer = _load_tokenizer(model.value)
        texts = batch.to_pylist()
        ids = tokenizer.encode(texts, add_bos, add_eos)
        expected = tokenizer.library.encode(
            texts[::check_every], add_bos=add_bos, add_eos=add_eos, num_threads=1
        )
        _verify_against_library(ids[::check_every], expected)
        fields = {"ids": ids, "n_tokens": ids.value_lengths().cast(pa.int64())}
        if with_decoded:
            fields["decoded"] = _decode_and_verify(tokenizer, ids, check_every)
        return struct_array(**fields)

    schema = "ids array<int>, n_tokens long" + ", decoded string" * with_decoded
    text = F.make_valid_utf8(utf8().cast("string"))
    return with_struct_fields(
        docs, make_text_udf(encode_batch, schema, _BATCH_BYTES)(text)
    )


def decode(df: DataFrame, model_path: str, check_every: int = CHECK_EVERY) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` column, verifying a sample as in :func:`encode`.

    Control ids and nulls produce no text, and each invalid UTF-8 byte is replaced with U+FFFD.
    An id outside the model's vocabulary fails the job.
    """
    model = _broadcast_model(df, model_path)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode_and_verify(_load_tokenizer(model.value), ids, check_every)

    ids = F.array_compact(F.coalesce("ids", F.array())).cast("array<int>")
    return df.withColumn("decoded", F.arrow_udf(decode_batch, "string")(ids))
