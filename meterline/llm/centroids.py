"""In-memory parts of the nearest-neighbour index: balanced centroids and their search graph.

Vectors and centroids have unit length. Distances are squared Euclidean, equal to 2 - 2 cos.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Number of row-centroid inner products computed per chunk.
_PRODUCTS_PER_CHUNK = 2_000_000
# Number of vector components processed per chunk when computing distances for individual pairs.
_COMPONENTS_PER_CHUNK = 2_000_000
_SPLIT_ROUNDS = 6
_REFINING_ROUNDS = 4


def chunks(count: int, chunk_size: int) -> Iterator[slice]:
    """Split `count` items into consecutive slices of up to `chunk_size` items (minimum 1)."""
    chunk_size = max(1, chunk_size)
    return (slice(start, start + chunk_size) for start in range(0, count, chunk_size))


def _row_chunks(vectors: np.ndarray, centroids: np.ndarray) -> Iterator[slice]:
    return chunks(
        len(vectors), _PRODUCTS_PER_CHUNK // max(len(centroids), 32 * vectors.shape[1])
    )


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each vector's `k` nearest centroids, nearest first."""
    k = min(k, len(centroids))
    nearest = np.empty((len(vectors), k), np.int32)
    for chunk in _row_chunks(vectors, centroids):
        neg_similarity = -(vectors[chunk] @ centroids.T)
        top_k = np.argpartition(neg_similarity, k - 1, axis=1)[:, :k]
        order = np.take_along_axis(neg_similarity, top_k, axis=1).argsort(
            axis=1, kind="stable"
        )
        nearest[chunk] = np.take_along_axis(top_k, order, axis=1)
    return nearest


def pair_products(
    left: np.ndarray, right: np.ndarray, pairs: tuple[np.ndarray, ...]
) -> np.ndarray:
    """Compute inner products for the given row pairs. Equal rows give bit-identical results."""
    products = np.empty(len(pairs[0]), left.dtype)
    for chunk in chunks(len(products), _COMPONENTS_PER_CHUNK // left.shape[1]):
        products[chunk] = (left[pairs[0][chunk]] * right[pairs[1][chunk]]).sum(axis=1)
    return products


def fit_balanced_centroids(
    sample: np.ndarray, max_centroids: int, seed: int
) -> np.ndarray:
    """Fit up to `max_centroids` centroids that each cover a roughly equal share of the sample.

    The sample is recursively bisected with 2-means, forcing a balanced split at each step so that
    the centroids follow the density of the data. A few k-means iterations then refine them.
    """
    rng = np.random.default_rng(seed)
    leaves = []
    pending = [(sample, min(max_centroids, len(sample)))]
    while pending:
        vectors, k = pending.pop()
        if k == 1:
            leaves.append(_normalize(vectors.sum(axis=0), otherwise=vectors[0]))
            continue
        split_index = len(vectors) * (k // 2) // k
        direction = rng.standard_normal(vectors.shape[1], dtype=vectors.dtype)
        for _ in range(_SPLIT_ROUNDS):
            vectors = vectors[np.argpartition(vectors @ direction, split_index)]
            direction = vectors[split_index:].mean(axis=0) - vectors[:split_index].mean(
                axis=0
            )
        pending += [
            (vectors[:split_index], k // 2),
            (vectors[split_index:], k - k // 2),
        ]

    centroids = np.stack(leaves)
    for _ in range(_REFINING_ROUNDS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_centroids(sample, centroids, 1)[:, 0], sample)
        centroids = np.stack(
            [_normalize(*pair) for pair in zip(sums, centroids, strict=True)]
        )
    return np.unique(centroids, axis=0)


def _normalize(vector: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
    norm = np.linalg.norm(vector)
    return vector / norm if norm > 0 else otherwise


def assign_posting_lists(
    vectors: np.ndarray, centroids: np.ndarray, replicas: int, slack: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened posting list ids, nearest first, and the number of lists per vector.

    A boundary vector is assigned to up to `replicas` lists whose centroids are within 1 + `slack`
    times its nearest distance. A centroid is skipped if it is closer to an already selected
    centroid than to the vector, since queries will usually probe both.
    """
    nearest = _find_nearest_centroids(vectors, centroids, 4 * replicas)
    selected_mask = np.zeros(nearest.shape, bool)
    selected_mask[:, 0] = True
    for chunk in _row_chunks(vectors, centroids):
        candidates = centroids[nearest[chunk]]
        chunk_mask = selected_mask[chunk]
        distances = 2 - 2 * (candidates @ vectors[chunk, :, None])[:, :, 0]
        pairwise_distances = 2 - 2 * (candidates @ candidates.transpose(0, 2, 1))
        for rank in range(1, nearest.shape[1]):
            is_redundant = (
                chunk_mask & (pairwise_distances[:, rank] < distances[:, rank, None])
            ).any(axis=1)
            on_boundary = distances[:, rank] <= (1 + slack) * distances[:, 0]
            chunk_mask[:, rank] = (
                on_boundary & ~is_redundant & (chunk_mask.sum(axis=1) < replicas)
            )
    return nearest[selected_mask], selected_mask.sum(axis=1)


class CentroidGraph:
    """A graph linking each centroid to its `degree` nearest, plus a ring to ensure connectivity."""

    def __init__(
        self, centroids: np.ndarray, degree: int = 24, entry_points: int = 16
    ) -> None:
        self.centroids = centroids
        ring_successors = np.roll(np.arange(len(centroids), dtype=np.int32), -1)
        self._links = np.column_stack(
            [_find_nearest_centroids(centroids, centroids, degree + 1), ring_successors]
        )
        self._entries = np.linspace(0, len(centroids) - 1, entry_points).astype(int)

    def select(
        self, queries: np.ndarray, slack: float, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, centroid) index pairs that remain after distance-ratio pruning.

        Each query keeps any number of centroids within 1 + `slack` times its nearest distance,
        and always keeps its `beam` nearest.
        """
        query_indices = [np.empty(0, int)]
        centroid_indices = [np.empty(0, int)]
        for chunk in _row_chunks(queries, self.centroids):
            rows, cols = np.nonzero(self._explore(queries[chunk], slack, beam))
            query_indices.append(rows + chunk.start)
            centroid_indices.append(cols)
        return np.concatenate(query_indices), np.concatenate(centroid_indices)

    def _explore(self, queries: np.ndarray, slack: float, beam: int) -> np.ndarray:
        """Expand selected centroids until the frontier is empty and return the selection mask."""
        distances = np.full((len(queries), len(self.centroids)), np.inf, np.float32)
        expanded, discovered = np.zeros((2, *distances.shape), bool)
        discovered[:, self._entries] = True
        kth = min(beam, len(self.centroids)) - 1
        while True:
            unscored = np.nonzero(discovered & np.isinf(distances))
            # The lower bound keeps the ratio meaningful when a query coincides with a centroid.
            distances[unscored] = np.maximum(
                2 - 2 * pair_products(queries, self.centroids, unscored), 1e-6
            )
            ratio_cutoff = (1 + slack) * distances.min(axis=1)
            cutoff = np.maximum(
                ratio_cutoff, np.partition(distances, kth, axis=1)[:, kth]
            )
            selected_mask = discovered & (distances <= cutoff[:, None])
            query_indices, frontier = np.nonzero(selected_mask & ~expanded)
            if not len(query_indices):
                return selected_mask
            expanded[query_indices, frontier] = True
            for neighbours in self._links.T:
                discovered[query_indices, neighbours[frontier]] = True
