"""Tokenizer file lookup and pre-tokenization of texts into independently encoded chunks.

Most chunks are recurring words, so each distinct chunk needs to be encoded only once.
"""

import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from widescore.llm.arrays import lengths_to_offsets
from widescore.llm.texts import Ragged, from_binary


def vocabulary_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable.

    The file is read on the driver and sent to the tasks, so executors need no local copy.
    """
    return str(Path(folder or os.environ["TOKENIZER_DIR"], file_name))


class Chunks(NamedTuple):
    """A dictionary-encoded batch of texts: the ``distinct`` chunks and each text's ``positions`` in that dictionary."""

    distinct: pa.StringArray
    positions: Ragged

    @classmethod
    def cut(cls, texts: Ragged, split_mask: np.ndarray) -> "Chunks":
        """Split UTF-8 texts before each byte where ``split_mask`` is true."""
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = Ragged(texts.values, chunk_offsets).to_binary().dictionary_encode()
        positions = Ragged(
            encoded.indices.to_numpy(), np.searchsorted(chunk_offsets, texts.offsets)
        )
        return cls(encoded.dictionary.cast(pa.string()), positions)


class ChunkCache:
    """Memoize a function of distinct chunks, clearing the cache once it exceeds ``max_bytes``."""

    def __init__(
        self,
        compute: Callable[[pa.StringArray], pa.Array],
        max_bytes: int = 32 * 1024 * 1024,
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.string())
        self._results = compute(self._chunks)

    def __call__(self, chunks: pa.StringArray) -> pa.Array:
        if self._chunks.nbytes + self._results.nbytes > self._max_bytes:
            self._chunks, self._results = self._chunks[:0], self._results[:0]
        indices = pc.index_in(chunks, self._chunks).fill_null(-1).to_numpy()
        cache_misses = chunks.filter(indices < 0)
        indices = np.where(
            indices < 0, len(self._chunks) + np.cumsum(indices < 0) - 1, indices
        )
        self._chunks = pa.concat_arrays([self._chunks, cache_misses])
        self._results = pa.concat_arrays([self._results, self._compute(cache_misses)])
        return self._results.take(indices)


def gather_sequences(
    table: pa.Array, positions: Ragged, dtype: np.dtype | str
) -> Ragged:
    """For each list of positions, decode those entries of a binary ``table`` as ``dtype`` and concatenate them."""
    gathered = from_binary(table.take(positions.values), dtype)
    return Ragged(gathered.values, gathered.offsets[positions.offsets])


def sum_by_text(table: np.ndarray, positions: Ragged) -> np.ndarray:
    """For each list of positions, sum those entries of an integer ``table``."""
    return np.diff(lengths_to_offsets(table[positions.values])[positions.offsets])


def id_type(vocabulary_size: int) -> np.dtype:
    """Return the narrowest little-endian dtype, uint16 or uint32, that fits every token id in the vocabulary."""
    return np.dtype("<u2" if vocabulary_size <= 2**16 else "<u4")
