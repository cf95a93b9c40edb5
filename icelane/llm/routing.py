"""Learned space partitioning from a bounded sample (Dong, Indyk, Razenshteyn and Wagner 2020).

The sample's k-nearest-neighbour graph is split into balanced partitions with a small edge cut. A
small classifier is then trained on those partitions so that any other point can be routed to one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 10
GRAPH_BLOCK_ROWS = 512
SMOOTHING_STEPS = 8
SWAP_PASSES = 8

TRAINING_STEPS = 300
TRAINING_BATCH = 512
LEARNING_RATE = 0.05


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbours, including the point itself."""
    k = min(GRAPH_NEIGHBOURS + 1, len(points))
    half_sq_norms = (points**2).sum(axis=1) / 2
    neighbours = np.empty((len(points), k), np.int64)
    for start in range(0, len(points), GRAPH_BLOCK_ROWS):
        block = slice(start, start + GRAPH_BLOCK_ROWS)
        distance_scores = half_sq_norms - points[block] @ points.T
        np.fill_diagonal(distance_scores[:, start:], -np.inf)
        neighbours[block] = np.argpartition(distance_scores, k - 1, axis=1)[:, :k]
    return neighbours


def _bisect(
    points: np.ndarray, src: np.ndarray, dst: np.ndarray, size: int
) -> np.ndarray:
    """Return a mask of `size` points with a small edge cut. Edges must be listed in both directions.

    Points are ordered by their projection on the first principal component, smoothed over the graph.
    The two sides then swap equal numbers of their highest-gain points while that reduces the cut.
    """
    num_points = len(points)
    centred = points - points.mean(axis=0)
    projection = centred @ centred[0]
    for _ in range(SMOOTHING_STEPS):
        projection = centred @ (projection / (np.abs(projection).max() or 1) @ centred)
    degrees = np.bincount(src, minlength=num_points)
    for _ in range(SMOOTHING_STEPS):
        projection = (projection + np.bincount(src, projection[dst], num_points)) / (
            degrees + 1
        )
    mask = np.zeros(num_points, bool)
    mask[np.argsort(projection, kind="stable")[:size]] = True

    for _ in range(SWAP_PASSES):
        is_cut = mask[src] != mask[dst]
        gains = 2 * np.bincount(src, is_cut, num_points) - degrees
        by_gain = np.argsort(-gains, kind="stable")
        max_swaps = min(size, num_points - size)
        leaving = by_gain[mask[by_gain]][:max_swaps]
        entering = by_gain[~mask[by_gain]][:max_swaps]
        # Moving neighbours together invalidates their gains, so apply only half of the improving swaps.
        num_swaps = (np.count_nonzero(gains[leaving] + gains[entering] > 0) + 1) // 2
        new_mask = mask.copy()
        new_mask[leaving[:num_swaps]], new_mask[entering[:num_swaps]] = False, True
        if np.count_nonzero(new_mask[src] != new_mask[dst]) >= np.count_nonzero(is_cut):
            break
        mask = new_mask
    return mask


def _bisect_recursively(
    points: np.ndarray, src: np.ndarray, dst: np.ndarray, num_partitions: int
) -> np.ndarray:
    labels = np.zeros(len(points), np.int64)
    if num_partitions > 1:
        num_left = num_partitions // 2
        is_left = _bisect(points, src, dst, len(points) * num_left // num_partitions)
        for side, offset, count in (
            (is_left, 0, num_left),
            (~is_left, num_left, num_partitions - num_left),
        ):
            is_internal = side[src] & side[dst]
            local_indices = np.cumsum(side) - 1
            edges = local_indices[src[is_internal]], local_indices[dst[is_internal]]
            labels[side] = offset + _bisect_recursively(points[side], *edges, count)
    return labels


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign each point a partition by recursive bisection. Partition sizes differ by at most one."""
    src = np.repeat(np.arange(len(points)), graph.shape[1])
    dst = graph.ravel()
    src, dst = src[src != dst], dst[src != dst]
    return _bisect_recursively(
        points, np.concatenate([src, dst]), np.concatenate([dst, src]), num_partitions
    )


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts which partitions contain a vector's neighbours."""

    weights: np.ndarray
    biases: np.ndarray

    @property
    def partitions(self) -> int:
        return len(self.biases)

    def home(self, vectors: np.ndarray) -> np.ndarray:
        return np.argmax(vectors @ self.weights + self.biases, axis=1).astype(np.int32)

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Rank all partitions for each vector by descending probability."""
        logits = vectors @ self.weights + self.biases
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


def _fit_softmax(
    points: np.ndarray, labels: np.ndarray, num_classes: int, seed: int
) -> np.ndarray:
    """Fit softmax weights to multiple labels per point using Adam. The last row holds the biases."""
    rng = np.random.default_rng(seed)
    inputs = np.column_stack([points, np.ones(len(points), np.float32)])
    weights, grad_mean, grad_sq_mean = np.zeros(
        (3, inputs.shape[1], num_classes), np.float32
    )
    for step in range(1, TRAINING_STEPS + 1):
        batch = rng.integers(len(points), size=TRAINING_BATCH)
        logits = inputs[batch] @ weights
        errors = np.exp(logits - logits.max(axis=1, keepdims=True))
        errors /= errors.sum(axis=1, keepdims=True)
        for targets in labels[batch].T:
            errors[np.arange(TRAINING_BATCH), targets] -= 1 / labels.shape[1]
        gradient = inputs[batch].T @ errors / TRAINING_BATCH
        grad_mean += 0.1 * (gradient - grad_mean)
        grad_sq_mean += 0.01 * (gradient**2 - grad_sq_mean)
        update = (
            grad_mean
            / (1 - 0.9**step)
            / (np.sqrt(grad_sq_mean / (1 - 0.99**step)) + 1e-8)
        )
        weights -= LEARNING_RATE * (1 - step / TRAINING_STEPS) * update
    return weights.astype(np.float64)


def fit_router(sample: np.ndarray, num_partitions: int, seed: int) -> Router:
    """Partition the sample and fit a router to predict the partitions of each point and its neighbours."""
    centre = np.median(sample, axis=0)
    scale = np.abs(sample - centre).mean() or 1.0
    points = ((sample - centre) / scale).astype(np.float32)
    graph = build_knn_graph(points)
    params = _fit_softmax(
        points,
        partition_graph(points, graph, num_partitions)[graph],
        num_partitions,
        seed,
    )
    weights = params[:-1] / scale
    return Router(weights, params[-1] - centre @ weights)
