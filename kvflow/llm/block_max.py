"""An inverted index for exact top-k dot product search with block-max pruning.

As in block-max MaxScore (Dimopoulos, Nepomnyachiy and Suel, WSDM 2013), a query's short posting
lists are scanned in full. Its long lists hold most postings but little weight, so a block of them
is scored only if its upper bound reaches the top-k threshold. Long lists are stored as a dense
matrix and queries are batched, so scoring a block is a single matrix multiplication.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from kvflow.llm.arrays import sizes_to_offsets, concat_ranges, run_starts

BLOCK_SIZE = 512

# A posting list is long if it covers at least 1 / _LONG_LIST of the vectors and is among the
# _MOST_LONG_LISTS longest.
_LONG_LIST, _MOST_LONG_LISTS = 20, 1024
_VECTORS_PER_BATCH = 384
_SMALL_COUNT = 4

# Lower the pruning threshold by far more than the float32 rounding error. Candidates are then
# rescored in a fixed summation order, so scores do not depend on how queries are batched.
_SAFETY_MARGIN = 0.999
_MIN_PRODUCT = 1e-30


class SparseVectors(NamedTuple):
    """Sparse vectors with positive weights; vector ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def stretches(self) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each batch's slice and its entries' batch-relative rows, terms and weights."""
        n_vectors = len(self.offsets) - 1
        bounds = np.linspace(
            0, n_vectors, -(-n_vectors // _VECTORS_PER_BATCH) + 1, dtype=int
        )
        for start, end in pairwise(bounds.tolist()):
            rows = np.repeat(
                np.arange(end - start), np.diff(self.offsets[start : end + 1])
            )
            entries = slice(self.offsets[start], self.offsets[end])
            yield slice(start, end), rows, self.terms[entries], self.weights[entries]


class BlockMaxIndex:
    """Index that blocks vectors by their longest posting list, then by their long-list norm.

    Searches share one score buffer, so each must finish before the next begins.
    """

    def __init__(
        self, vectors: SparseVectors, n_terms: int, tie_order: np.ndarray | None = None
    ):
        n_vectors = len(vectors.offsets) - 1
        lengths = np.zeros(n_terms, np.int64)
        for _, _, terms, _ in vectors.stretches():
            np.add.at(lengths, terms, 1)
        long_terms = np.argsort(-lengths, kind="stable")[:_MOST_LONG_LISTS]
        long_terms = long_terms[lengths[long_terms] * _LONG_LIST >= n_vectors]
        self._columns = np.full(n_terms, -1, np.int16)
        self._columns[long_terms], lengths[long_terms] = np.arange(len(long_terms)), 0
        self._list_starts = sizes_to_offsets(lengths)

        self._tie_order = np.arange(n_vectors) if tie_order is None else tie_order
        self._vector_at = self._block_order(vectors, n_vectors)
        self._dense = np.zeros(
            (-(-n_vectors // BLOCK_SIZE) * BLOCK_SIZE, len(long_terms)), np.float32
        )
        self._places, self._weights = self._fill(vectors, np.argsort(self._vector_at))
        blocks = self._dense.reshape(
            len(self._dense) // BLOCK_SIZE, BLOCK_SIZE, len(long_terms)
        )
        self._maxima = blocks.max(axis=1)
        self._longest = np.sqrt(np.einsum("bvt,bvt->bv", blocks, blocks).max(axis=1))
        self._sums = np.empty((_VECTORS_PER_BATCH, len(self._dense)), np.float32)

    def _block_order(self, vectors: SparseVectors, n_vectors: int) -> np.ndarray:
        min_columns = np.full(n_vectors, _MOST_LONG_LISTS, np.int16)
        squared_norms = np.zeros(n_vectors)
        for batch, rows, terms, weights in vectors.stretches():
            is_long = (columns := self._columns[terms]) >= 0
            np.minimum.at(min_columns[batch], rows[is_long], columns[is_long])
            np.add.at(
                squared_norms[batch],
                rows[is_long],
                np.square(weights[is_long], dtype=float),
            )
        return np.lexsort((-squared_norms, min_columns))

    def _fill(
        self, vectors: SparseVectors, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Write long lists to the dense blocks and return the short lists' positions and weights."""
        write_offsets = self._list_starts.copy()
        posting_positions = np.empty(
            write_offsets[-1], np.min_scalar_type(len(positions))
        )
        posting_weights = np.empty(write_offsets[-1], np.float32)
        for batch, rows, terms, weights in vectors.stretches():
            is_long = (columns := self._columns[terms]) >= 0
            self._dense[positions[batch][rows[is_long]], columns[is_long]] = weights[
                is_long
            ]
            short_entries = np.flatnonzero(~is_long)[
                np.argsort(terms[~is_long], kind="stable")
            ]
            term_starts = run_starts(terms[short_entries])
            short_terms = terms[short_entries[term_starts]]
            counts = np.diff(term_starts, append=len(short_entries))
            slots = concat_ranges(write_offsets[short_terms], counts)
            write_offsets[short_terms] += counts
            posting_positions[slots] = positions[batch][rows[short_entries]]
            posting_weights[slots] = weights[short_entries]
        return posting_positions, posting_weights

    def nearest(
        self, queries: SparseVectors, k: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and scores of each query's top ``k`` vectors by positive dot product.

        Results are sorted by descending score. Ties are broken by ``tie_order``, or else by id.
        """
        for batch, rows, terms, weights in queries.stretches():
            n_queries, is_long = (
                batch.stop - batch.start,
                (columns := self._columns[terms]) >= 0,
            )
            query_weights = np.zeros((n_queries, self._dense.shape[1]), np.float32)
            query_weights[rows[is_long], columns[is_long]] = weights[is_long]
            short_scores = self._sums[:n_queries]
            is_short = ~is_long
            short_maxima = self._read_short_lists(
                short_scores, rows[is_short], terms[is_short], weights[is_short]
            )
            for row, positions in enumerate(
                self._finalists(query_weights, short_scores, short_maxima, k)
            ):
                query_columns = np.flatnonzero(query_weights[row] > 0)
                term_scores = self._dense[
                    positions[:, None], query_columns
                ] * query_weights[row, query_columns].astype(float)
                scores = term_scores.sum(axis=1) + short_scores[row, positions]
                vector_ids = self._vector_at[positions]
                top_k = np.lexsort((self._tie_order[vector_ids], -scores))[:k]
                yield vector_ids[top_k], scores[top_k]

    def _read_short_lists(
        self,
        scores: np.ndarray,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Write the short lists' partial scores to ``scores`` and return their block maxima."""
        starts = self._list_starts[terms]
        ends = self._list_starts[terms + 1]
        list_slices = list(map(slice, starts.tolist(), ends.tolist()))
        sizes = ends - starts
        weights = weights.astype(np.float32)
        block_starts = np.arange(0, scores.shape[1], BLOCK_SIZE)
        block_maxima = np.empty((len(scores), len(block_starts)), np.float32)

        def concat_slices(values: np.ndarray, slices: list[slice]) -> np.ndarray:
            return np.frombuffer(
                b"".join(map(memoryview(values).__getitem__, slices)), values.dtype
            )

        # Finish one query at a time, while its scores are still in the CPU cache.
        for row, (start, end) in enumerate(
            pairwise(rows.searchsorted(range(len(scores) + 1)))
        ):
            term_scores = np.repeat(weights[start:end], sizes[start:end])
            term_scores *= concat_slices(self._weights, list_slices[start:end])
            scores[row] = 0
            np.add.at(
                scores[row],
                concat_slices(self._places, list_slices[start:end]),
                term_scores,
            )
            np.maximum.reduceat(scores[row], block_starts, out=block_maxima[row])
        return block_maxima

    def _finalists(
        self,
        query_weights: np.ndarray,
        short_scores: np.ndarray,
        short_maxima: np.ndarray,
        k: int,
    ) -> list[np.ndarray]:
        """Return each query's candidate positions, which score near or above its ``k``-th best."""
        long_bounds = np.minimum(
            query_weights @ self._maxima.T,
            np.outer(np.linalg.norm(query_weights, axis=1), self._longest),
        )
        upper_bounds = long_bounds + short_maxima
        candidates = [np.empty((3, 0))]
        top_scores = np.full((len(query_weights), k), _MIN_PRODUCT, np.float32)
        # Initialize the pruning thresholds from the short-list scores alone.
        thresholds = (
            np.partition(np.hstack([top_scores, short_maxima]), -k, axis=1)[:, -k]
            * _SAFETY_MARGIN
        )
        for block in range(upper_bounds.shape[1]):
            if not len(active := np.flatnonzero(upper_bounds[:, block] >= thresholds)):
                continue
            scores = self._read_block(block, query_weights[active])
            scores += short_scores[
                active, block * BLOCK_SIZE : (block + 1) * BLOCK_SIZE
            ]
            has_candidate = scores.max(axis=1) >= thresholds[active]
            active = active[has_candidate]
            scores = scores[has_candidate]
            # Using only the maxima of small groups is cheaper and raises the threshold almost as far.
            group_maxima = scores.reshape(
                len(active), _SMALL_COUNT, BLOCK_SIZE // _SMALL_COUNT
            ).max(axis=1)
            top_scores[active] = np.partition(
                np.hstack([top_scores[active], group_maxima]), -k, axis=1
            )[:, -k:]
            thresholds[active] = np.maximum(
                thresholds[active], top_scores[active, 0] * _SAFETY_MARGIN
            )
            rows, columns = np.divmod(
                np.flatnonzero(scores >= thresholds[active, None]), BLOCK_SIZE
            )
            candidates.append(
                [active[rows], block * BLOCK_SIZE + columns, scores[rows, columns]]
            )
        query_ids, positions, scores = np.hstack(candidates)
        selected = np.flatnonzero(scores >= thresholds[query_ids.astype(int)])
        selected = selected[np.argsort(query_ids[selected])]
        query_starts = np.searchsorted(
            query_ids[selected], np.arange(1, len(thresholds))
        )
        return np.split(positions[selected].astype(int), query_starts)

    def _read_block(self, block: int, query_weights: np.ndarray) -> np.ndarray:
        return (
            query_weights @ self._dense[block * BLOCK_SIZE : (block + 1) * BLOCK_SIZE].T
        )
