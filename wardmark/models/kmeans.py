"""In-memory weighted k-means for fixed-size aggregates, where many restarts cost less than one Spark job."""

from __future__ import annotations

import numpy as np

_MAX_ITERATIONS = 300


def kmeans(
    points: np.ndarray, weights: np.ndarray, k: int, restarts: int, seed: int = 0
) -> np.ndarray:
    """Return the centroids of the best of several k-means++ runs. ``k`` is capped at the number of distinct points."""
    rng = np.random.default_rng(seed)
    k = min(k, len(np.unique(points, axis=0)))
    runs = [_run_lloyd(points, weights, k, rng) for _ in range(restarts)]
    return min(
        runs,
        key=lambda centroids: weights
        @ squared_distances(points, centroids).min(axis=1),
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return sum(
        (points[:, [axis]] - centroids[:, axis]) ** 2 for axis in range(points.shape[1])
    )


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    centroids = rng.choice(points, 1, p=weights / weights.sum())
    labels = None
    for _ in range(_MAX_ITERATIONS):
        # k-means++ initialisation. On later iterations, this also reseeds any empty clusters.
        while len(centroids) < k:
            sampling_weights = weights * squared_distances(points, centroids).min(
                axis=1
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, 1, p=sampling_weights / sampling_weights.sum()),
                ]
            )
        new_labels = squared_distances(points, centroids).argmin(axis=1)
        if np.array_equal(new_labels, labels):
            break
        labels = new_labels
        membership_weights = (labels == np.unique(labels)[:, None]) * weights
        centroids = (
            membership_weights @ points / membership_weights.sum(axis=1, keepdims=True)
        )
    return centroids
