"""Compact windows: one record for all subsequences of a text that share a min-hash (Peng, Wang and Deng, 2023).

In the Cartesian tree of a text's token hashes, the node at ``centre`` with the subtree ``left..right`` is the minimum
of every subsequence that contains ``centre`` and stays within those bounds. Only nodes that span at least ``width``
tokens are needed, and a text of ``n`` tokens has about ``2 * n / (width + 1)`` of them.
"""

from typing import NamedTuple

import numpy as np

from widescore.llm.arrays import (
    find_covered_intervals,
    merge_intervals,
    concat_ranges,
    find_runs,
)

_POSITION = 0xFFFFFFFF

# Equal minima within this distance are merged into one node, so repetitive text does not produce a node per repeat.
_TIE_SEARCH_DISTANCE = 8


class CompactWindows(NamedTuple):
    """Tree nodes in text order. Positions are relative to the batch, and ``left`` and ``right`` are inclusive."""

    text: np.ndarray
    left: np.ndarray
    centre: np.ndarray
    last_tie: np.ndarray
    right: np.ndarray

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's half-open interval of start positions for subsequences of exactly ``width`` tokens."""
        return (
            np.maximum(self.left, self.centre - width + 1),
            np.minimum(self.last_tie, self.right - width + 1) + 1,
        )


def find_compact_windows(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> CompactWindows:
    """Find the nodes spanning at least ``width`` tokens in the Cartesian tree of each text's 32-bit token hashes.

    These nodes are the sliding-window minima, with ties broken by leftmost position. They form the top of the tree,
    so each subtree ends at the nearest smaller such node on either side, or at the text boundary.
    """
    sort_keys = hashes.astype(np.uint64) << 32 | np.arange(len(hashes), dtype=np.uint64)
    n_starts = np.maximum(np.diff(offsets) - width + 1, 0)
    minima = _sliding_minima(sort_keys, width)[concat_ranges(offsets[:-1], n_starts)]
    nodes = minima[find_runs(minima)[0]]
    centres = (nodes & _POSITION).astype(np.int64)
    text_indices = np.searchsorted(offsets, centres, side="right") - 1
    left = np.maximum(
        np.append(centres, -1)[_find_previous_smaller(nodes)] + 1, offsets[text_indices]
    )
    next_smaller = len(nodes) - 1 - _find_previous_smaller(nodes[::-1])[::-1]
    right = (
        np.minimum(
            np.append(centres, offsets[-1])[next_smaller], offsets[text_indices + 1]
        )
        - 1
    )
    first, n_ties = find_runs(
        text_indices,
        nodes >> 32,
        np.cumsum(np.diff(centres, prepend=0) > _TIE_SEARCH_DISTANCE),
    )
    return CompactWindows(
        text_indices[first],
        left[first],
        centres[first],
        centres[first + n_ties - 1],
        right[first],
    )


def find_quorum_intervals(
    starts: np.ndarray, ends: np.ndarray, hash_ids: np.ndarray, min_votes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ranges where intervals from at least ``min_votes`` hash functions overlap."""
    merged = [
        merge_intervals(starts[hash_ids == hash_id], ends[hash_ids == hash_id])
        for hash_id in np.unique(hash_ids)
    ]
    return find_covered_intervals(
        *map(np.concatenate, zip((starts[:0], ends[:0]), *merged)), min_votes
    )


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _find_previous_smaller(values: np.ndarray) -> np.ndarray:
    """Return the index of each value's nearest smaller predecessor, or -1 if none, using pointer jumping."""
    previous = np.arange(len(values)) - 1
    pending = np.arange(1, len(values))
    while len(pending := pending[values[previous[pending]] > values[pending]]):
        previous[pending] = previous[previous[pending]]
        pending = pending[previous[pending] >= 0]
    return previous
