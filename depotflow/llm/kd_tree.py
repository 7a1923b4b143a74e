"""K-d trees over small count vectors (Bentley, 1975), built and searched a level at a time."""

from collections.abc import Iterator

import numpy as np

from depotflow.llm import arrays

LEAF_POINTS = 8
# Approximate limit on the (query, node) or (query, point) pairs a search holds per tree level.
_BATCH_PAIRS = 1 << 16


class KdForest:
    """One k-d tree per group of ``sizes`` consecutive ``points``. Tree ``t`` has root node ``t``.

    Each node is split at the mean of its highest-variance dimension, so identical points stay in
    the same leaf and the bounding boxes of siblings never overlap.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray):
        self._points = points
        self._order = np.arange(len(points))
        self.points_tested = 0
        levels = []
        starts = arrays.offsets(sizes)[:-1]
        num_nodes = 0
        while len(sizes):
            positions = arrays.concat_ranges(starts, sizes)
            node_ids = arrays.parent_indices(sizes)
            coords = points[self._order[positions]]
            offsets = arrays.offsets(sizes)[:-1]
            sums = np.add.reduceat(coords, offsets, dtype=np.int64)
            sq_sums = np.add.reduceat(
                np.square(coords, dtype=np.int16), offsets, dtype=np.int64
            )
            scaled_variance = sq_sums * sizes[:, None] - sums**2
            should_split = (sizes > LEAF_POINTS) & scaled_variance.any(axis=1)
            num_nodes += len(sizes)
            left_child = np.where(
                should_split, num_nodes + 2 * (np.cumsum(should_split) - 1), -1
            )
            bbox = np.minimum.reduceat(coords, offsets), np.maximum.reduceat(
                coords, offsets
            )
            levels.append((starts, sizes, left_child, *bbox))

            axis = scaled_variance.argmax(axis=1)[node_ids]
            is_right = (
                coords[np.arange(len(coords)), axis] * sizes[node_ids]
                > sums[node_ids, axis]
            )
            sort_order = np.argsort(2 * node_ids + is_right, kind="stable")
            self._order[positions] = self._order[positions[sort_order]]
            right_sizes = np.add.reduceat(is_right, offsets, dtype=np.int64)
            starts = np.column_stack([starts, starts + sizes - right_sizes])[
                should_split
            ].ravel()
            sizes = np.column_stack([sizes - right_sizes, right_sizes])[
                should_split
            ].ravel()
        self._start, self._size, self._left, self._low, self._high = map(
            np.concatenate, zip(*levels)
        )

    def search(
        self,
        queries: np.ndarray,
        tree_ids: np.ndarray,
        max_excess: int,
        max_deficit: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Range-search each query's tree, yielding batches of (query index, point index) pairs.

        Summed over all dimensions, a query may be above a point by ``max_excess`` and below it by
        ``max_deficit``; excess plus deficit is the L1 distance. Nodes whose bounding box is out of
        range are pruned.
        """

        def is_in_range(
            query_ids: np.ndarray, low: np.ndarray, high: np.ndarray
        ) -> np.ndarray:
            coords = queries[query_ids]
            excess = np.maximum(coords - high, 0).sum(axis=1, dtype=np.int16)
            deficit = np.maximum(low - coords, 0).sum(axis=1, dtype=np.int16)
            return (excess <= max_excess) & (deficit <= max_deficit)

        stack = [(np.arange(len(queries)), tree_ids)]
        while stack:
            query_ids, node_ids = stack.pop()
            num_pairs = np.where(
                self._left[node_ids] < 0, self._size[node_ids], 1
            ).sum()
            if num_pairs > _BATCH_PAIRS and len(query_ids) > 1:
                stack += zip(np.array_split(query_ids, 2), np.array_split(node_ids, 2))
                continue
            in_range = is_in_range(query_ids, self._low[node_ids], self._high[node_ids])
            query_ids, node_ids = query_ids[in_range], node_ids[in_range]
            left_child = self._left[node_ids]
            is_leaf = self._left[node_ids] < 0
            if not is_leaf.all():
                children = np.column_stack([left_child, left_child + 1])[~is_leaf]
                stack.append((query_ids[~is_leaf].repeat(2), children.ravel()))

            sizes = self._size[node_ids[is_leaf]]
            point_ids = self._order[
                arrays.concat_ranges(self._start[node_ids[is_leaf]], sizes)
            ]
            query_ids, candidates = (
                query_ids[is_leaf].repeat(sizes),
                self._points[point_ids],
            )
            self.points_tested += len(point_ids)
            in_range = is_in_range(query_ids, candidates, candidates)
            yield query_ids[in_range], point_ids[in_range]
