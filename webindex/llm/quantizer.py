"""Coarse quantizer for an IVF vector index: k-means centroids and the number of lists to probe."""

import math
from dataclasses import dataclass

import numpy as np

KMEANS_ITERATIONS = 8
MIN_SAMPLES_PER_LIST = 40
NUM_VALIDATION_QUERIES = 300


@dataclass(frozen=True)
class Quantizer:
    """Inverted list centroids, the number of lists to probe, and the stored vectors' random rotation."""

    centroids: np.ndarray
    probes: int
    rotation: np.ndarray

    def nearest_list(self, vectors: np.ndarray) -> np.ndarray:
        return squared_distances(vectors, self.centroids).argmin(axis=1)

    def lists_to_probe(
        self, vectors: np.ndarray, list_sizes: np.ndarray, min_rows: int
    ) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Return each vector's nearest lists covering ``min_rows`` rows, and the rest to probe."""
        rankings = np.argsort(
            squared_distances(vectors, self.centroids), axis=1, kind="stable"
        )
        num_required = (np.cumsum(list_sizes[rankings], axis=1) < min_rows).sum(
            axis=1
        ) + 1
        nearest_lists = [
            ranking[:count] for ranking, count in zip(rankings, num_required)
        ]
        return nearest_lists, [
            ranking[count : self.probes]
            for ranking, count in zip(rankings, num_required)
        ]


def fit_quantizer(
    sample: np.ndarray, total_rows: int, k: int, target_recall: float
) -> Quantizer:
    """Fit about ``sqrt(total_rows)`` inverted lists, or as many as the sample can support."""
    rng = np.random.default_rng(0)
    sample = rng.permutation(np.unique(sample, axis=0))
    num_lists = max(1, min(math.isqrt(total_rows), len(sample) // MIN_SAMPLES_PER_LIST))
    # Hold the validation queries out of the fit to avoid overestimating recall.
    num_queries = min(NUM_VALIDATION_QUERIES, len(sample) // 4)
    centroids = _fit_kmeans(sample[num_queries:], num_lists)
    exhaustive = num_lists == 1 or target_recall == 1 or len(sample) <= k
    nprobe = (
        num_lists
        if exhaustive
        else _estimate_nprobe(sample, num_queries, centroids, k, target_recall)
    )
    rotation, _ = np.linalg.qr(rng.standard_normal((sample.shape[1],) * 2))
    return Quantizer(centroids, nprobe, rotation)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared Euclidean distances between rows, subject to floating-point error."""
    left_sq_norms = np.square(left).sum(axis=1)
    right_sq_norms = np.square(right).sum(axis=1)
    return left_sq_norms[:, None] - 2 * left @ right.T + right_sq_norms


def _fit_kmeans(vectors: np.ndarray, num_clusters: int) -> np.ndarray:
    centroids = vectors[:num_clusters].copy()
    for _ in range(KMEANS_ITERATIONS):
        assignments = squared_distances(vectors, centroids).argmin(axis=1)
        sums = np.column_stack(
            [np.bincount(assignments, column, num_clusters) for column in vectors.T]
        )
        cluster_sizes = np.bincount(assignments, minlength=num_clusters)[:, None]
        np.divide(sums, cluster_sizes, out=centroids, where=cluster_sizes > 0)
    return centroids


def _estimate_nprobe(
    sample: np.ndarray,
    num_queries: int,
    centroids: np.ndarray,
    k: int,
    target_recall: float,
) -> int:
    """Estimate how many lists the validation queries must probe for ``target_recall`` on the sample."""
    distances = squared_distances(sample[:num_queries], sample)
    np.fill_diagonal(distances, np.inf)
    neighbours = np.argpartition(distances, k - 1, axis=1)[:, :k]
    centroid_distances = squared_distances(sample, centroids)
    list_ranks = (
        np.argsort(np.argsort(centroid_distances[:num_queries], axis=1), axis=1) + 1
    )
    required_probes = np.take_along_axis(
        list_ranks, centroid_distances.argmin(axis=1)[neighbours], axis=1
    )
    return int(np.quantile(required_probes, target_recall, method="higher"))
