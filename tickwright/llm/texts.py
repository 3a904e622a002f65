"""Array views of the texts in an Arrow batch: their bytes, words, windows and hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

CHUNK_BYTES = 1 << 20

# ``bytes.translate`` table: 0 for ASCII whitespace and 1 for all other bytes.
NON_WHITESPACE_MASK = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
# ``bytes.translate`` table: 1 for ASCII letters and digits, and for all non-ASCII bytes.
ALPHANUMERIC_MASK = bytes(byte > 0x7F or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHORT_SPAN = 32


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``chunk_bytes`` bytes each, to limit task memory."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = run_starts((np.cumsum(sizes) - sizes) // chunk_bytes).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(counts, dtype=np.int64))


def indices_within_groups(counts: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its group, given the group sizes."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def count_between(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the sorted ``positions`` in each half-open interval between adjacent ``offsets``."""
    return np.diff(np.searchsorted(positions, offsets))


def list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Group ``values`` into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine the named arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def group_rows_by_value(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct value of an integer column with its row indices."""
    values = np.asarray(column)
    return (
        (int(value), np.flatnonzero(values == value)) for value in np.unique(values)
    )


class ValueCounts:
    """Distinct integer ``values`` in ascending order, and their ``counts``."""

    def __init__(self) -> None:
        self.values = np.empty(0, np.int64)
        self.counts = np.empty(0, np.int64)

    def add(self, new_values: np.ndarray) -> None:
        new_values = np.sort(new_values)
        starts = run_starts(new_values)
        values = np.append(self.values, new_values[starts])
        counts = np.append(self.counts, np.diff(starts, append=len(new_values)))
        order = np.argsort(values, kind="stable")
        starts = run_starts(values[order])
        self.values, self.counts = values[order[starts]], np.add.reduceat(
            counts[order], starts
        )


class HashSet:
    """Sorted 64-bit hashes with a prefilter that rejects most non-members in one lookup."""

    def __init__(self, sorted_hashes: np.ndarray) -> None:
        self.hashes = sorted_hashes
        bits = min(len(sorted_hashes).bit_length() + 5, 25)
        self._shift = np.uint64(64 - bits)
        self._occupied = np.zeros(1 << bits, bool)
        self._occupied[sorted_hashes >> self._shift] = True

    def members(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the ``hashes`` that are in the set."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        nearest = self.hashes.take(
            np.searchsorted(self.hashes, hashes[candidates]), mode="clip"
        )
        return candidates[nearest == hashes[candidates]]


@dataclass(frozen=True)
class WordBatch:
    """The words in a batch of texts. Text ``i`` spans words ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``length``-word n-gram within each text."""
        count = max(len(self.hashes) - length + 1, 0)
        hashes = self.hashes[:count].copy()
        for step in range(1, length):
            hashes *= _HASH_MULTIPLIER
            hashes += self.hashes[step : step + count]
        text_ends = np.repeat(self.offsets[1:], self.counts)[:count]
        starts = np.flatnonzero(np.arange(length, count + length) <= text_ends)
        return starts, hashes[starts]

    def shingles(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Like :meth:`windows`, but a non-empty text under ``length`` words yields one shingle."""
        starts, hashes = self.windows(length)
        short_texts = np.flatnonzero((self.counts > 0) & (self.counts < length))
        short_starts = self.offsets[short_texts]
        counts = self.counts[short_texts]
        short_hashes = self.hashes[short_starts]
        for step in range(1, length - 1):
            mask = counts > step
            short_hashes[mask] = (
                short_hashes[mask] * _HASH_MULTIPLIER
                + self.hashes[short_starts[mask] + step]
            )
        positions = np.searchsorted(starts, short_starts)
        return np.insert(starts, positions, short_starts), np.insert(
            hashes, positions, short_hashes
        )


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one buffer. Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, before: bytes = b"", after: bytes = b"\n"
    ) -> TextBatch:
        """Pack binary ``texts``, wrapping each in ``before`` and ``after``. Null counts as empty."""
        framed = [b"".join((before, text or b"", after)) for text in texts.to_pylist()]
        return cls(
            b"".join(framed), counts_to_offsets(np.fromiter(map(len, framed), np.int64))
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> TextBatch:
        """Lowercase ASCII letters, leaving all other characters unchanged."""
        return TextBatch(self.data.lower(), self.offsets)

    def translate(self, table: bytes) -> TextBatch:
        return TextBatch(self.data.translate(table), self.offsets)

    def count_bytes(self, table: bytes) -> np.ndarray:
        """Count the bytes in each text that ``table`` maps to 1."""
        mask = np.frombuffer(self.data.translate(table), bool)
        return count_between(np.flatnonzero(mask), self.offsets)

    def words(self, table: bytes = NON_WHITESPACE_MASK) -> WordBatch:
        """Split into runs of bytes that ``table`` maps to 1. Each text must end in a delimiter."""
        in_word = np.frombuffer(b"\0" + self.data.translate(table), bool)
        bounds = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = bounds[::2].copy()
        ends = bounds[1::2].copy()
        return WordBatch(
            starts,
            ends,
            self._hash(starts, ends),
            np.searchsorted(starts, self.offsets),
        )

    def byte_grams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return byte n-grams of ``length`` (at most 8) as integers, and their count per text."""
        is_valid_start = np.ones(len(self.data), bool)
        sizes = np.diff(self.offsets)
        for from_end in range(1, length):
            is_valid_start[self.offsets[1:][sizes >= from_end] - from_end] = False
        ngrams = self._eight_bytes(">u8") >> np.uint64(64 - 8 * length)
        return ngrams.view(np.int64)[is_valid_start], np.maximum(sizes - length + 1, 0)

    def windows(
        self, width: int, overlap: int = 0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return zero-padded byte windows, their unpadded lengths, and the window count per text.

        Every text has at least one window.
        """
        stride = width - overlap
        counts = np.maximum(-((overlap - np.diff(self.offsets)) // stride), 1)
        starts = np.repeat(self.offsets[:-1], counts) + stride * indices_within_groups(
            counts
        )
        lengths = np.minimum(np.repeat(self.offsets[1:], counts) - starts, width)
        rows = sliding_window_view(
            np.frombuffer(self.data + bytes(width), np.uint8), width
        )[starts]
        last_rows = np.cumsum(counts) - 1
        rows[last_rows] *= np.arange(width) < lengths[last_rows, None]
        return rows, lengths, counts

    def _eight_bytes(self, dtype: str) -> np.ndarray:
        return np.ndarray(len(self.data), dtype, self.data + bytes(8), strides=(1,))

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        blocks = self._eight_bytes("<u8")
        lengths = ends - starts
        first_blocks = blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = splitmix64(first_blocks + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_SPAN, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        spans = zip(starts[pending].tolist(), ends[pending].tolist())
        digests = (
            xxhash.xxh3_64_intdigest(self.data[start:end]) for start, end in spans
        )
        hashes[pending] = np.fromiter(digests, np.uint64)
        return hashes
