"""Exact nearest-neighbour search over sparse unit vectors using a block-max inverted index."""

from __future__ import annotations

import numpy as np

from cardsieve.llm.arrays import parent_indices, concat_ranges, find_runs
from cardsieve.llm.softmax import SparseRows


class BlockMaxIndex:
    """Inverted index that splits each feature's postings into blocks and stores their maxima.

    Summed over a query's features, the weighted maxima give an upper bound on the cosine similarity
    of any vector in a block. Blocks are scored in descending order of their bounds until none can
    improve the current top k. Values must be positive. Keep similar vectors in adjacent rows for
    tighter bounds.
    """

    def __init__(self, vectors: SparseRows, n_features: int, block_size: int = 64):
        self._block_size = block_size
        self._n_blocks = -(-len(vectors.lengths) // block_size)
        order = np.argsort(vectors.features, kind="stable")
        features = vectors.features[order]
        self._rows = parent_indices(vectors.lengths)[order]
        self._values = vectors.values[order]
        # A segment is the part of one feature's posting list that falls in one block.
        self._starts, self._lengths = find_runs(features, self._rows // block_size)
        self._blocks = self._rows[self._starts] // block_size
        self._maxima = np.maximum.reduceat(self._values, self._starts)
        self._first_segments = np.searchsorted(
            features[self._starts], np.arange(n_features + 1)
        )

    def nearest(
        self, features: np.ndarray, values: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and cosine similarities of the ``k`` nearest vectors.

        Only vectors sharing a feature with the query are considered. Ties are broken by row index.
        """
        first_segments = self._first_segments[features]
        n_segments = self._first_segments[features + 1] - first_segments
        segments = concat_ranges(first_segments, n_segments)
        weights = np.repeat(values, n_segments)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(
            blocks, weights * self._maxima[segments], self._n_blocks
        )
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]

        rows = np.empty(0, np.int64)
        similarities = np.empty(0)
        batch_size = 2
        while len(pending):
            # Double the number of blocks per batch to keep the number of array operations low.
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            slots = np.full(self._n_blocks, -1)
            slots[batch] = np.arange(len(batch))
            in_batch = slots[blocks] >= 0
            scores = self._score(segments[in_batch], weights[in_batch], slots)
            slot, offset = np.divmod(np.flatnonzero(scores), self._block_size)
            rows = np.concatenate([rows, batch[slot] * self._block_size + offset])
            similarities = np.concatenate([similarities, scores[scores > 0]])
            top_k = np.lexsort([rows, -similarities])[:k]
            rows = rows[top_k]
            similarities = similarities[top_k]
            if len(rows) == k:
                pending = pending[upper_bounds[pending] >= similarities[-1]]
        return rows, similarities

    def _score(
        self, segments: np.ndarray, weights: np.ndarray, slots: np.ndarray
    ) -> np.ndarray:
        """Compute cosine similarities for the selected blocks, positioned by ``slots``."""
        lengths = self._lengths[segments]
        postings = concat_ranges(self._starts[segments], lengths)
        block, offset = np.divmod(self._rows[postings], self._block_size)
        products = np.repeat(weights, lengths) * self._values[postings]
        return np.bincount(slots[block] * self._block_size + offset, products)
