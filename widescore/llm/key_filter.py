"""A Bloom filter that lets a task discard non-matching keys before materialising them as rows for a join."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, expr, lit, pmod, shiftright

from widescore.runtime import MAX_BROADCAST_ROWS

# The key's three lowest 6-bit groups each select a bit in one 64-bit word; its remaining bits select the word.
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18


class KeyFilter(NamedTuple):
    """A blocked Bloom filter. Its size is capped, so the false positive rate rises for very large key sets."""

    words: np.ndarray

    @classmethod
    def of(cls, keys: DataFrame) -> "KeyFilter":
        """Build a filter from the 64-bit hashes in the ``key`` column."""
        words = np.zeros(min(keys.count() + 1, MAX_BROADCAST_ROWS), np.int64)
        word_idx = pmod(shiftright("key", _WORD_SHIFT), lit(len(words))).alias("word")
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        word_masks = (
            keys.groupBy(word_idx)
            .agg(bit_or(expr(bitmask_sql)).alias("bits"))
            .toArrow()
        )
        words[word_masks["word"].to_numpy()] = word_masks["bits"].to_numpy()
        return cls(words)

    def admits(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the signed 64-bit hashes that the filter might contain."""
        words = self.words[(keys >> _WORD_SHIFT) % len(self.words)]
        return np.all(
            [words >> (keys >> shift & 63) & 1 for shift in _BIT_SHIFTS], axis=0
        )
