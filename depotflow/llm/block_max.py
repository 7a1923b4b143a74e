"""Exact top-k inner product search within one task, using block-max pruning to skip most vectors.

Each dimension is split into a positive and a negative term. The query-weighted sum of a block's
term maxima is an upper bound on the score of any vector in that block (Mallia et al., 2024).
"""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from depotflow.llm import arrays

_LONG = np.iinfo(np.int64)


class Queries(NamedTuple):
    """A batch of queries. ``has_floor`` marks those with a k-th best score and id as a threshold."""

    ids: np.ndarray
    vectors: np.ndarray
    has_floor: np.ndarray
    floor_score: np.ndarray
    floor_id: np.ndarray


def upper_bounds(
    queries: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> np.ndarray:
    """Return the maximum possible inner product for each query and bounding box."""
    dtype = _select_exact_dtype(queries, maxima, minima)
    queries, maxima, minima = (
        array.astype(dtype) for array in (queries, maxima, minima)
    )
    return _clip_to_int64(
        np.maximum(queries, 0) @ maxima.T + np.minimum(queries, 0) @ minima.T
    )


class BlockIndex:
    """An index of vectors in consecutive blocks of the given ``sizes``, with per-block term maxima."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, sizes: np.ndarray):
        self._ids = ids
        self._vectors = vectors
        self._bounds = arrays.offsets(sizes)
        self._least_id = np.minimum.reduceat(ids, self._bounds[:-1])
        self._highest = np.maximum.reduceat(vectors, self._bounds[:-1])
        self._lowest = np.minimum.reduceat(vectors, self._bounds[:-1])
        self.blocks_scored = 0

    def search(self, queries: Queries, k: int, skip_own_id: bool) -> list[np.ndarray]:
        """Return the query id, vector id and score of each query's top ``k`` above its threshold.

        Each query scores blocks through their forward index in descending order of upper bound,
        until the next bound is below its k-th best score.
        """
        dtype = _select_exact_dtype(queries.vectors, self._highest, self._lowest)
        query_vectors = queries.vectors.astype(dtype)
        vectors = self._vectors.astype(dtype)
        bounds = upper_bounds(queries.vectors, self._highest, self._lowest)
        order = np.argsort(-bounds, axis=1, kind="stable")
        top_k = _TopKAccumulator(queries, k, dtype)

        # Advance all queries together, doubling the number of blocks at each step, so that one
        # matrix product scores a block for all the queries that have reached it.
        for step in range(len(self._least_id).bit_length()):
            blocks = order[:, (1 << step) - 1 : (2 << step) - 1]
            query = np.indices(blocks.shape)[0].ravel()
            block = blocks.ravel()
            (active,) = top_k.beaten_by(
                query, bounds[query, block], self._least_id[block]
            ).nonzero()
            active = active[np.argsort(block[active], kind="stable")]
            self.blocks_scored += len(active)
            for start, stop in pairwise(arrays.run_bounds(block[active])):
                query_idx = query[active[start:stop]]
                block_idx = block[active[start]]
                rows = slice(*self._bounds[block_idx : block_idx + 2])
                ids = self._ids[rows]
                scores = _clip_to_int64(query_vectors[query_idx] @ vectors[rows].T)
                is_candidate = top_k.beaten_by(query_idx[:, None], scores, ids)
                if skip_own_id:
                    is_candidate &= queries.ids[query_idx, None] != ids
                row, column = np.nonzero(is_candidate)
                top_k.offer(query_idx[row], ids[column], scores[row, column])
            top_k.settle()
        query, ids, scores = top_k.entries
        return [queries.ids[query], ids, scores.astype(np.int64)]


class _TopKAccumulator:
    """Tracks the running top ``k`` entries for each query."""

    _MOST_OFFERS = 1 << 20

    def __init__(self, queries: Queries, k: int, score_type: type):
        self._k = k
        self._last_id = queries.floor_id.copy()
        self._last_score = queries.floor_score.astype(score_type)
        self._last_score[~queries.has_floor] = -math.inf
        self.entries = [
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, score_type),
        ]
        self._offers, self._offered = [], 0

    def beaten_by(
        self, query: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> np.ndarray:
        threshold = self._last_score[query]
        return (scores > threshold) | (
            (scores == threshold) & (ids < self._last_id[query])
        )

    def offer(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        self._offers.append((query, ids, scores))
        self._offered += len(query)
        if self._offered > self._MOST_OFFERS:
            self.settle()

    def settle(self) -> None:
        query, ids, scores = map(np.concatenate, zip(self.entries, *self._offers))
        order = np.lexsort((ids, -scores, query))
        rank = arrays.concat_ranges(1, np.diff(arrays.run_bounds(query[order])))
        top_k = order[rank <= self._k]
        kth = order[rank == self._k]
        self.entries = [query[top_k], ids[top_k], scores[top_k]]
        self._last_score[query[kth]], self._last_id[query[kth]] = scores[kth], ids[kth]
        self._offers, self._offered = [], 0


def _select_exact_dtype(
    queries: np.ndarray, maxima: np.ndarray, minima: np.ndarray
) -> type:
    """Return float64 to use BLAS, or ``object`` if a sum could exceed its exact integer range."""
    max_l1_norm = np.abs(queries, dtype=np.float64).sum(axis=1).max()
    max_abs_score = max_l1_norm * max(float(maxima.max()), -float(minima.min()))
    return np.float64 if max_abs_score < 2.0**52 else object


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return np.clip(scores, _LONG.min, _LONG.max) if scores.dtype == object else scores
