"""Order vectors by recursive bisection so that similar vectors sort close together."""

import numpy as np

_KMEANS_ITERATIONS = 3
# Minimum fraction of points on each side of a split, which bounds the tree depth.
_MIN_SPLIT_FRACTION = 1 / 16


class Bisection:
    """Bisecting k-means tree over ``vectors``, with at most ``max_leaf_size`` vectors per leaf.

    ``leaves`` holds the row indices of each leaf, from left to right.
    """

    def __init__(self, vectors: np.ndarray, max_leaf_size: int):
        points = vectors.astype(np.float64)
        self.leaves: list[np.ndarray] = []

        def build_subtree(indices: np.ndarray) -> tuple | int:
            if len(indices) <= max_leaf_size:
                self.leaves.append(indices)
                return len(self.leaves) - 1
            direction, threshold, order, left_size = _split(points[indices])
            return (
                direction,
                threshold,
                build_subtree(indices[order[:left_size]]),
                build_subtree(indices[order[left_size:]]),
            )

        self._root = build_subtree(np.arange(len(points)))

    def places(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's sort keys: leaf ID and projection onto its last split direction."""
        points = vectors.astype(np.float64)
        leaf_ids = np.zeros(len(points), np.int64)
        projections = np.zeros(len(points))
        stack = [(self._root, np.arange(len(points)))]
        while stack:
            node, indices = stack.pop()
            if isinstance(node, int):
                leaf_ids[indices] = node
            elif len(indices):
                direction, threshold, left, right = node
                projections[indices] = points[indices] @ direction
                is_right = projections[indices] > threshold
                stack += [(left, indices[~is_right]), (right, indices[is_right])]
        return leaf_ids, projections


def _split(points: np.ndarray) -> tuple[np.ndarray, float, np.ndarray, int]:
    """Split by 2-means; return the direction, threshold, projection order and left-side size."""
    centred = points - points.mean(axis=0)
    direction = centred[np.square(centred).sum(axis=1).argmax()]
    is_right = centred @ direction > 0
    for _ in range(_KMEANS_ITERATIONS):
        if is_right.all() or not is_right.any():
            is_right = np.arange(len(points)) >= len(points) // 2
            break
        left_centroid = points[~is_right].mean(axis=0)
        right_centroid = points[is_right].mean(axis=0)
        direction = right_centroid - left_centroid
        is_right = points @ direction > (left_centroid + right_centroid) @ direction / 2

    projections = points @ direction
    min_size = max(int(_MIN_SPLIT_FRACTION * len(points)), 1)
    left_size = min(
        max(len(points) - int(is_right.sum()), min_size), len(points) - min_size
    )
    order = np.argsort(projections, kind="stable")
    return (
        direction,
        projections[order[left_size - 1 : left_size + 1]].mean(),
        order,
        left_size,
    )
