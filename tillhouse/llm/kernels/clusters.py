"""K-means clustering, and a two-level variant that can represent far more clusters than the centroids it stores."""

from dataclasses import dataclass
from math import ceil, sqrt
from typing import Self

import numpy as np

_DISTANCES_PER_STEP = 1 << 22


def k_means(points: np.ndarray, num_clusters: int, iterations: int = 8) -> np.ndarray:
    """Fit up to ``num_clusters`` distinct centroids. K-means++ seeding gives duplicate points at most one seed."""
    rng = np.random.default_rng(0)
    seeds, min_distances = [], np.ones(len(points))
    while len(seeds) < num_clusters and min_distances.any():
        seeds.append(
            points[rng.choice(len(points), p=min_distances / min_distances.sum())]
        )
        distances = ((points - seeds[-1]) ** 2).sum(axis=1, dtype=float)
        min_distances = (
            np.minimum(min_distances, distances) if len(seeds) > 1 else distances
        )
    centroids = np.array(seeds)
    for _ in range(iterations):
        labels = _find_nearest_centroids(points, centroids)
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        np.add.at(sums, labels, points)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (
        (points**2).sum(axis=-1, keepdims=True)
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1)
    )


def _split_into_chunks(
    points: np.ndarray, distances_per_point: int
) -> list[np.ndarray]:
    return np.array_split(
        points, 1 + len(points) * distances_per_point // _DISTANCES_PER_STEP
    )


def _find_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = _split_into_chunks(points, len(centroids))
    return np.concatenate(
        [_squared_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


@dataclass(frozen=True)
class Clusters:
    """Two-level clusters: each centroid is a ``coarse`` plus a ``fine`` vector (Babenko and Lempitsky, 2016)."""

    coarse: np.ndarray
    fine: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, k: int) -> Self:
        coarse = k_means(sample, ceil(sqrt(k)))
        return cls(
            coarse,
            k_means(
                sample - coarse[_find_nearest_centroids(sample, coarse)],
                ceil(k / len(coarse)),
            ),
        )

    def nearest(self, points: np.ndarray, k: int) -> np.ndarray:
        """Return the ids of up to ``k`` nearest clusters for each point."""
        cluster_ids = []
        for chunk in _split_into_chunks(
            points, len(self.coarse) + k * (len(self.fine) + points.shape[1])
        ):
            coarse_ids = _squared_distances(chunk, self.coarse).argsort(axis=1)[:, :k]
            distances = _squared_distances(
                chunk[:, None] - self.coarse[coarse_ids], self.fine
            )
            rank, fine_ids = np.divmod(
                distances.reshape(len(chunk), -1).argsort(axis=1)[:, :k], len(self.fine)
            )
            cluster_ids.append(
                np.take_along_axis(coarse_ids, rank, axis=1) * len(self.fine) + fine_ids
            )
        return np.concatenate(cluster_ids)
