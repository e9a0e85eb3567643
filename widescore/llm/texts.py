"""Split batches of texts into words and word shingles, stored as flat arrays of byte offsets and 64-bit hashes.

Null texts are treated as empty strings throughout.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from widescore.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_weight,
)

# Texts are processed in slices of this many bytes to keep each task's temporary arrays small.
SLICE_BYTES = 2 * 1024 * 1024

_LANE = 8
_LONG_SPAN = 64
_LANE_MASKS = np.array([(1 << 8 * size) - 1 for size in range(_LANE + 1)], np.uint64)


class Ragged(NamedTuple):
    """A ragged array stored contiguously: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def lists(self) -> list[np.ndarray]:
        """Return a view of each list."""
        bounds = self.offsets.tolist()
        return [self.values[start:end] for start, end in zip(bounds, bounds[1:])]

    def part(self, row_slice: slice) -> "Ragged":
        """Return a view of a contiguous range of lists."""
        offsets = self.offsets[row_slice.start : row_slice.stop + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_binary(self) -> pa.Array:
        """Return each list as an Arrow binary value, without copying the data."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str = np.uint8
) -> Ragged:
    """Reinterpret each value of a non-null string or binary column as a list of ``dtype`` values."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return Ragged(values, (offsets - offsets[0]) // values.itemsize)


def slice_text_batch(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at row boundaries into slices of about ``target_bytes`` bytes."""
    return slice_by_weight(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, target_bytes
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each byte span. Hashing of short spans is vectorised, eight bytes at a time."""
    lanes = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(_LANE, np.uint8)), strides=(1,)
    )
    lengths = ends - starts
    hashes = (
        mix64(lanes[starts] & _LANE_MASKS[np.minimum(lengths, _LANE)])
        + lengths.astype(np.uint64) * GOLDEN_GAMMA
    )
    pending = np.flatnonzero(lengths > _LANE)
    for offset in range(_LANE, _LONG_SPAN, _LANE):
        remaining = lengths[pending] - offset
        lane = (
            lanes[starts[pending] + offset] & _LANE_MASKS[np.minimum(remaining, _LANE)]
        )
        hashes[pending] = mix64(hashes[pending] ^ lane)
        pending = pending[remaining > _LANE]
    for span in pending:
        hashes[span] = xxhash.xxh3_64_intdigest(data[starts[span] : ends[span]])
    return hashes


class Words(NamedTuple):
    """Byte spans of the words in the lowercased ``texts``, with ``offsets`` delimiting each text's words."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashed(self) -> Ragged:
        """Return the word hashes of each text."""
        return Ragged(
            hash_spans(self.texts.values, self.starts, self.ends), self.offsets
        )


def split_on_whitespace(texts: pa.Array) -> Words:
    """Lowercase A-Z and split each text on ASCII whitespace."""
    lowercased = _append_separator(pc.ascii_lower(texts))
    data = lowercased.values
    return _words_from_mask(lowercased, (data != ord(" ")) & ~between(data, "\t", "\r"))


def split_alphanumeric_words(texts: pa.Array) -> Words:
    """Lowercase each text and split it on ASCII non-alphanumerics and U+2000 to U+203F, dropping punctuation."""
    lowercased = _append_separator(pc.utf8_lower(texts))
    data = lowercased.values
    word_mask = (data >= 0x80) | between(data, "a", "z") | between(data, "0", "9")
    punctuation_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] == 0x80))
    word_mask[punctuation_starts[:, None] + np.arange(3)] = False
    return _words_from_mask(lowercased, word_mask)


def between(data: np.ndarray, low: str, high: str) -> np.ndarray:
    """Return a mask of the bytes within an inclusive range of ASCII characters."""
    return (data >= ord(low)) & (data <= ord(high))


def hash_shingles(words: Ragged, size: int) -> Ragged:
    """Hash each text's shingles of ``size`` words, in order. A shorter non-empty text produces one shingle."""
    n_words = words.lengths
    n_shingles = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    padded_offsets = lengths_to_offsets(n_words + size - 1)
    padded = np.zeros(padded_offsets[-1] + size - 1, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], n_words)] = words.values
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for position in range(size):
        hashes *= GOLDEN_GAMMA
        hashes += padded[position : position + len(hashes)]
    return Ragged(
        mix64(hashes[concat_ranges(padded_offsets[:-1], n_shingles)]),
        lengths_to_offsets(n_shingles),
    )


def distinct(lists: Ragged) -> Ragged:
    """Return the distinct values of each list in ascending order."""
    sorted_lists = Ragged(lists.values.copy(), lists.offsets)
    for values in sorted_lists.lists():
        values.sort()
    is_first = np.ones(len(sorted_lists.values) + 1, bool)
    is_first[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
    is_first[lists.offsets] = True
    unique_indices = np.flatnonzero(is_first[:-1])
    return Ragged(
        sorted_lists.values[unique_indices],
        np.searchsorted(unique_indices, lists.offsets),
    )


def _append_separator(texts: pa.Array) -> Ragged:
    return from_binary(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", " ")
    )


def _words_from_mask(texts: Ragged, word_mask: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(texts, starts, ends, np.searchsorted(starts, texts.offsets))
