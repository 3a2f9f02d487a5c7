"""Learned partitioning of a vector space, fitted on a bounded sample.

The sample's k-NN graph is split into balanced partitions with a small edge cut. A softmax classifier is then trained
to predict which partitions contain a vector's neighbours, which extends the partitioning to unseen vectors.
See Dong et al., "Learning space partitions for nearest neighbor search" (2020).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GRAPH_NEIGHBOURS = 10
MAX_IMBALANCE = 0.1

_ROWS_PER_BATCH = 256
_POWER_ITERATIONS = 10
_REFINEMENT_SWEEPS = 20
_TRAINING_STEPS = 100
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 1e-3
_MAX_ABS_INPUT = 100


@dataclass(frozen=True)
class Router:
    """A softmax classifier that predicts partitions from centred and scaled vectors."""

    centre: np.ndarray
    scale: float
    weights: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Return logits of shape (vectors, partitions). Higher values are more probable."""
        return _build_features(vectors, self.centre, self.scale) @ self.weights

    def ranking(self, vectors: np.ndarray) -> np.ndarray:
        """Return all partition ids for each vector, sorted by descending probability."""
        return np.argsort(-self.logits(vectors), axis=1, kind="stable")


def fit_router(sample: np.ndarray, num_partitions: int) -> Router:
    """Fit a router with up to ``num_partitions`` partitions on a non-empty sample.

    Fewer partitions are used if they would average under ``3 * GRAPH_NEIGHBOURS`` distinct points each.
    """
    points = np.unique(sample, axis=0)
    centre = np.median(points, axis=0)
    scale = float(np.median(np.abs(points - centre).mean(axis=1))) or 1.0
    features = _build_features(points, centre, scale)
    num_partitions = max(1, min(num_partitions, len(points) // (3 * GRAPH_NEIGHBOURS)))
    if num_partitions == 1:
        return Router(centre, scale, np.zeros((features.shape[1], 1), np.float32))
    graph = build_knn_graph(features)
    assignments = partition_graph(features, graph, num_partitions)
    # Soft labels give half the weight to a point's own partition and half to its neighbours' partitions.
    one_hot = np.eye(num_partitions, dtype=np.float32)[assignments]
    neighbour_mean = (
        sum(one_hot[neighbours] for neighbours in graph.T) / GRAPH_NEIGHBOURS
    )
    return Router(
        centre, scale, _fit_softmax_regression(features, (one_hot + neighbour_mean) / 2)
    )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's ``GRAPH_NEIGHBOURS`` nearest neighbours, excluding itself."""
    half_squared_norms = (points**2).sum(axis=1) / 2
    neighbour_batches = []
    for start in range(0, len(points), _ROWS_PER_BATCH):
        distances = (
            half_squared_norms - points[start : start + _ROWS_PER_BATCH] @ points.T
        )
        np.fill_diagonal(distances[:, start:], np.inf)
        neighbour_batches.append(
            np.argpartition(distances, GRAPH_NEIGHBOURS, axis=1)[
                :, :GRAPH_NEIGHBOURS
            ].copy()
        )
    return np.concatenate(neighbour_batches)


def partition_graph(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign points to partitions, reducing the edge cut while keeping sizes within ``MAX_IMBALANCE`` of the mean."""
    assignments = np.empty(len(points), np.int64)
    smoothed = (
        points + sum(points[neighbours] for neighbours in graph.T) / graph.shape[1]
    )
    for partition, indices in enumerate(
        _bisect(smoothed, np.arange(len(points)), num_partitions)
    ):
        assignments[indices] = partition

    nodes = np.repeat(np.arange(len(points)), graph.shape[1])
    src = np.concatenate([nodes, graph.ravel()])
    dst = np.concatenate([graph.ravel(), nodes])
    sizes = np.bincount(assignments, minlength=num_partitions).tolist()
    mean_size = len(points) / num_partitions
    for sweep in range(_REFINEMENT_SWEEPS):
        edge_counts = np.bincount(
            src * num_partitions + assignments[dst],
            minlength=len(points) * num_partitions,
        ).reshape(-1, num_partitions)
        best_partitions = edge_counts.argmax(axis=1)
        gains = (
            edge_counts.max(axis=1) - edge_counts[np.arange(len(points)), assignments]
        )
        # Freeze half the points in each sweep so that neighbours do not oscillate between partitions.
        gains[sweep % 2 :: 2] = 0
        for node in np.argsort(-gains, kind="stable")[: np.count_nonzero(gains)]:
            current = assignments[node]
            target = best_partitions[node]
            if (
                max(sizes[target] + 1 - mean_size, mean_size - sizes[current] + 1)
                <= MAX_IMBALANCE * mean_size
            ):
                assignments[node], sizes[current], sizes[target] = (
                    target,
                    sizes[current] - 1,
                    sizes[target] + 1,
                )
    return assignments


def _build_features(
    vectors: np.ndarray, centre: np.ndarray, scale: float
) -> np.ndarray:
    scaled = np.clip((vectors - centre) / scale, -_MAX_ABS_INPUT, _MAX_ABS_INPUT)
    return np.column_stack([scaled, np.ones(len(vectors))]).astype(np.float32)


def _bisect(
    points: np.ndarray, indices: np.ndarray, num_partitions: int
) -> list[np.ndarray]:
    """Split ``indices`` into equal-sized partitions by recursive bisection on the first principal component."""
    if num_partitions == 1:
        return [indices]
    centred = points[indices] - points[indices].mean(axis=0)
    direction = centred[np.abs(centred).sum(axis=1).argmax()]
    for _ in range(_POWER_ITERATIONS):
        direction = centred.T @ (centred @ direction)
        direction /= np.abs(direction).max() or 1
    half = num_partitions // 2
    left, right = np.split(
        indices[np.argsort(centred @ direction, kind="stable")],
        [len(indices) * half // num_partitions],
    )
    return _bisect(points, left, half) + _bisect(points, right, num_partitions - half)


def _fit_softmax_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimise the cross-entropy with Adam."""
    weights, first_moment, second_moment = np.zeros(
        (3, features.shape[1], targets.shape[1]), np.float32
    )
    for step in range(1, _TRAINING_STEPS + 1):
        logits = features @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = (
            features.T
            @ (exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets)
            / len(features)
            + _WEIGHT_DECAY * weights
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            _LEARNING_RATE
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
    return weights
