"""A BM25 inverted index that retrieves all entries above a threshold using block-max WAND (Ding and Suel, 2011).

Scores are normalized by each entry's self-score, so one threshold works for both short and long entries. Posting
lists are split into blocks aligned on entry IDs (Dimopoulos et al., 2013), which allows vectorizing over thousands of
queries: blocks whose score upper bound is below the threshold are pruned, and WAND traverses the rest.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from widescore.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    find_runs,
)
from widescore.llm.texts import Ragged

# Number of most common terms whose block maxima are stored in a dense matrix and summed by matrix multiplication.
_DENSE_TERMS = 96
_BOUNDS_PER_BATCH = 1_000_000

# Tolerance on upper bounds, so that rounding error never prunes an entry exactly at the threshold.
_ROUNDING_TOLERANCE = 1e-5


class Bm25Index:
    """An inverted index over ``entries``, each a non-empty list of word hashes."""

    def __init__(
        self, entries: Ragged, block_size: int = 8, k1: float = 1.2, b: float = 0.75
    ):
        lengths = entries.lengths
        self.n_entries = len(lengths)
        self.n_blocks = -(-len(lengths) // block_size)
        self.words, token_terms = np.unique(entries.values, return_inverse=True)
        self._postings, term_freqs = np.unique(
            token_terms * self.n_entries + lengths_to_parent_indices(lengths),
            return_counts=True,
        )
        terms, self._entries = np.divmod(self._postings, self.n_entries)
        doc_freqs = np.bincount(terms)[terms]
        idf = np.log1p((self.n_entries - doc_freqs + 0.5) / (doc_freqs + 0.5))
        weights = (
            idf
            * term_freqs
            * (k1 + 1)
            / (term_freqs + k1 * (1 - b + b * lengths[self._entries] / lengths.mean()))
        )
        self._weights = weights / np.bincount(self._entries, weights)[self._entries]

        block_ids = self._entries // block_size
        starts, sizes = find_runs(terms, block_ids)
        terms = terms[starts]
        self._block_nos = block_ids[starts]
        self._block_postings = lengths_to_offsets(sizes)
        self._block_keys = terms * self.n_blocks + self._block_nos
        self._block_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_blocks = lengths_to_offsets(np.bincount(terms))

        self._dense_rows = np.argsort(
            np.argsort(-np.diff(self._term_blocks), kind="stable")
        )
        self._dense = np.zeros((_DENSE_TERMS, self.n_blocks), np.float32)
        is_dense = self._dense_rows[terms] < _DENSE_TERMS
        self._dense[self._dense_rows[terms[is_dense]], self._block_nos[is_dense]] = (
            self._block_maxima[is_dense]
        )

    def terms_of(self, word_hashes: np.ndarray) -> np.ndarray:
        """Return the term ID of each word hash, or -1 for out-of-vocabulary words."""
        return pc.index_in(word_hashes, pa.array(self.words)).fill_null(-1).to_numpy()

    def search(
        self, queries: Ragged, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return ``(query, entry, score)`` arrays for all pairs scoring at least ``threshold``.

        The threshold must be positive, and each query must be a list of distinct term IDs.
        """
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        batch_size = max(1, _BOUNDS_PER_BATCH // (self.n_blocks + _DENSE_TERMS))
        for batch_start in range(0, len(queries.offsets) - 1, batch_size):
            batch = queries.part(slice(batch_start, batch_start + batch_size))
            query_ids, block_ids = np.nonzero(
                self._block_bounds(batch) >= threshold - _ROUNDING_TOLERANCE
            )
            for pair_ids, entries, scores in self._walk(
                batch, query_ids, block_ids, threshold
            ):
                results.append((batch_start + query_ids[pair_ids], entries, scores))
        return tuple(map(np.concatenate, zip(*results)))

    def scores(self, terms: np.ndarray, entries: np.ndarray) -> np.ndarray:
        """Score the given entries against the distinct terms of one query, without applying a threshold."""
        keys = terms.astype(np.int64)[:, None] * self.n_entries + entries
        postings = np.minimum(
            np.searchsorted(self._postings, keys), len(self._postings) - 1
        )
        return (self._weights[postings] * (self._postings[postings] == keys)).sum(
            axis=0
        )

    def _block_bounds(self, queries: Ragged) -> np.ndarray:
        """Compute the upper bound on entry scores for each query and block."""
        query_ids = lengths_to_parent_indices(queries.lengths)
        term_ranks = self._dense_rows[queries.values]
        term_mask = np.zeros((len(queries.lengths), _DENSE_TERMS + 1), np.float32)
        term_mask[query_ids, np.minimum(term_ranks, _DENSE_TERMS)] = 1
        bounds = term_mask[:, :_DENSE_TERMS] @ self._dense
        query_ids = query_ids[term_ranks >= _DENSE_TERMS]
        sparse_terms = queries.values[term_ranks >= _DENSE_TERMS]
        n_blocks = self._term_blocks[sparse_terms + 1] - self._term_blocks[sparse_terms]
        blocks = concat_ranges(self._term_blocks[sparse_terms], n_blocks)
        flat_indices = (
            np.repeat(query_ids * self.n_blocks, n_blocks) + self._block_nos[blocks]
        )
        np.add.at(
            bounds.ravel(), flat_indices, self._block_maxima[blocks].astype(np.float32)
        )
        return bounds

    def _walk(
        self,
        queries: Ragged,
        query_ids: np.ndarray,
        block_ids: np.ndarray,
        threshold: float,
    ):
        """Run vectorized WAND over the given query-block pairs; yield ``(pair, entry, score)`` arrays of the hits."""
        lengths = queries.lengths[query_ids]
        pair_ids = lengths_to_parent_indices(lengths)
        terms = queries.values[
            concat_ranges(queries.offsets[query_ids], lengths)
        ].astype(np.int64)
        keys = terms * self.n_blocks + block_ids[pair_ids]
        blocks = np.minimum(
            np.searchsorted(self._block_keys, keys), len(self._block_keys) - 1
        )
        cursors = np.array([pair_ids, terms, blocks, self._block_postings[blocks]])[
            :, self._block_keys[blocks] == keys
        ]
        while cursors.size:
            cursors = cursors[
                :,
                np.argsort(
                    cursors[0] * self.n_entries + self._entries[cursors[3]],
                    kind="stable",
                ),
            ]
            pair_ids, terms, blocks, postings = cursors
            starts, sizes = find_runs(pair_ids)
            entries = self._entries[postings]
            maxima = self._block_maxima[blocks]
            bounds = np.cumsum(maxima)
            bounds -= np.repeat(bounds[starts] - maxima[starts], sizes)
            # The pivot is the first entry at which the cursors' cumulative upper bound reaches the threshold.
            pivots = np.minimum.reduceat(
                np.where(
                    bounds >= threshold - _ROUNDING_TOLERANCE, entries, self.n_entries
                ),
                starts,
            )
            is_aligned = entries[starts] == pivots
            scores = np.add.reduceat(
                self._weights[postings] * (entries == np.repeat(pivots, sizes)), starts
            )
            is_hit = is_aligned & (scores >= threshold)
            yield pair_ids[starts[is_hit]], pivots[is_hit], scores[is_hit]
            targets = terms * self.n_entries + np.repeat(pivots + is_aligned, sizes)
            cursors[3] = np.maximum(postings, np.searchsorted(self._postings, targets))
            cursors = cursors[:, cursors[3] < self._block_postings[blocks + 1]]
