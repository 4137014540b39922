"""Exact nearest-neighbour search over sparse vectors by cosine similarity, using a block-max inverted index.

Short posting lists are scanned in full, giving each entry a partial score. The long lists of common terms are split
into blocks of entries, and the index stores each term's maximum weight per block. This gives an upper bound on a
block's scores, so a block is only scored if one of its entries could reach the current top k (Ding and Suel, "Faster
top-k document retrieval using block-max indexes", 2011). Each step is vectorised over a batch of queries.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from skyledger.llm.batches import lengths_to_offsets, concat_ranges, chunk_by_size

BLOCK_ENTRIES = 64
# A posting list is long if it covers more than this fraction of the entries, up to this maximum number of lists.
LONG_LIST_SHARE, MOST_LONG_LISTS = 1 / 32, 1024
# Approximate number of postings and scores processed per batch of queries.
WORK_AT_ONCE = 1 << 19
# Similarities are rounded to this many decimals so that ties do not depend on floating-point summation order.
DECIMALS = 12


class SparseVectors(NamedTuple):
    """``count`` sparse vectors in coordinate (COO) format: row, term and positive weight, sorted by row."""

    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray
    count: int

    def lengths(self) -> np.ndarray:
        return np.sqrt(np.bincount(self.rows, self.weights**2, self.count))

    def normalised(self) -> SparseVectors:
        return self._replace(weights=self.weights / self.lengths()[self.rows])


class Neighbours(NamedTuple):
    """Query index, entry index and cosine similarity of each match, sorted by query and descending similarity."""

    queries: np.ndarray
    entries: np.ndarray
    cosines: np.ndarray


class BlockMaxIndex:
    """An inverted index of unit vectors whose term ids are less than ``n_terms``."""

    def __init__(self, vectors: SparseVectors, n_terms: int):
        rows, terms, weights, count = vectors
        list_lengths = np.bincount(terms, minlength=n_terms)
        longest = np.argsort(-list_lengths, kind="stable")[:MOST_LONG_LISTS]
        long_lists = longest[list_lengths[longest] > LONG_LIST_SHARE * count]
        self._long_number = np.full(n_terms, -1, np.int32)
        self._long_number[long_lists] = np.arange(len(long_lists))
        is_long = self._long_number[terms] >= 0
        dense_weights = np.zeros(
            (
                BLOCK_ENTRIES * max(-(-count // BLOCK_ENTRIES), 1),
                max(len(long_lists), 1),
            )
        )
        dense_weights[rows[is_long], self._long_number[terms[is_long]]] = weights[
            is_long
        ]

        # Cluster entries by their highest-weighted common term to keep the upper bounds of all other blocks low.
        self._entry_at = np.lexsort(
            (dense_weights.max(axis=1), dense_weights.argmax(axis=1))
        )
        self._blocks = dense_weights[self._entry_at].reshape(
            -1, BLOCK_ENTRIES, dense_weights.shape[1]
        )
        self._maxima = self._blocks.max(axis=1)

        short_postings = np.flatnonzero(~is_long)
        short_postings = short_postings[
            np.argsort(terms[short_postings], kind="stable")
        ]
        self._places = np.argsort(self._entry_at)[rows[short_postings]].astype(np.int32)
        self._weights = weights[short_postings]
        self._starts = lengths_to_offsets(
            np.bincount(terms[short_postings], minlength=n_terms)
        )

    def nearest(self, queries: SparseVectors, count: int) -> Neighbours:
        """Return the top ``count`` entries sharing a term with each unit query vector. Ties go to the lower index."""
        row_offsets = np.searchsorted(queries.rows, np.arange(queries.count + 1))
        posting_counts = np.bincount(
            queries.rows, np.diff(self._starts)[queries.terms], queries.count
        ).astype(np.int64)
        results = [
            Neighbours(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        ]
        for chunk in chunk_by_size(posting_counts + len(self._entry_at), WORK_AT_ONCE):
            rows, terms, weights = (
                values[row_offsets[chunk.start] : row_offsets[chunk.stop]]
                for values in queries[:3]
            )
            scores = self._scores(
                SparseVectors(
                    rows - chunk.start, terms, weights, chunk.stop - chunk.start
                ),
                count,
            )
            top_k = self._best(scores, count)
            results.append(top_k._replace(queries=top_k.queries + chunk.start))
        return Neighbours(*map(np.concatenate, zip(*results, strict=True)))

    def _scores(self, queries: SparseVectors, count: int) -> np.ndarray:
        """Return scores by query and index position: exact cosines for top-k candidates, lower bounds elsewhere."""
        rows, terms, weights, n_queries = queries
        list_lengths = self._starts[terms + 1] - self._starts[terms]
        postings = concat_ranges(self._starts[terms], list_lengths)
        flat_indices = (
            np.repeat(rows * len(self._entry_at), list_lengths) + self._places[postings]
        )
        products = np.repeat(weights, list_lengths) * self._weights[postings]
        scores = np.bincount(
            flat_indices, products, n_queries * len(self._entry_at)
        ).astype(float, copy=False)
        scores, block_scores = scores.reshape(n_queries, -1), scores.reshape(
            n_queries, -1, BLOCK_ENTRIES
        )

        dense_weights = np.zeros((n_queries, self._maxima.shape[1]))
        is_long = self._long_number[terms] >= 0
        dense_weights[rows[is_long], self._long_number[terms[is_long]]] = weights[
            is_long
        ]
        max_gains = dense_weights @ self._maxima.T
        upper_bounds = block_scores.max(axis=2) + max_gains

        def score_blocks(mask: np.ndarray) -> None:
            for block_index, block in enumerate(self._blocks):
                query_indices = np.flatnonzero(
                    mask[:, block_index] & (max_gains[:, block_index] > 0)
                )
                block_scores[query_indices, block_index] += (
                    dense_weights[query_indices] @ block.T
                )

        is_top_block = (
            np.arange(len(self._blocks)) == upper_bounds.argmax(axis=1)[:, None]
        )
        score_blocks(is_top_block)
        score_blocks(~is_top_block & (upper_bounds >= _top_k_threshold(scores, count)))
        return scores

    def _best(self, scores: np.ndarray, count: int) -> Neighbours:
        queries, positions = np.nonzero(
            (scores >= _top_k_threshold(scores, count)) & (scores > 0)
        )
        entries = self._entry_at[positions]
        cosines = scores[queries, positions].round(DECIMALS)
        order = np.lexsort((entries, -cosines, queries))
        order = order[
            np.arange(len(queries)) - np.searchsorted(queries, queries) < count
        ]
        return Neighbours(queries[order], entries[order], cosines[order])


def _top_k_threshold(scores: np.ndarray, count: int) -> np.ndarray:
    """Return each row's ``count``-th highest score, minus a rounding tolerance."""
    rank = max(scores.shape[1] - count, 0)
    return np.partition(scores, rank, axis=1)[:, rank, None] - 2 * 10.0**-DECIMALS
