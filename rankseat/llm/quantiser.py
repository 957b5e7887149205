"""Coarse inverted lists with product-quantised residuals (IVF-PQ).

Based on Jégou et al., "Product quantization for nearest neighbor search" (2011).
"""

from dataclasses import dataclass

import numpy as np

_CODEBOOK_SIZE = 256
_POINTS_PER_CENTROID = 32
_KMEANS_ITERATIONS = 8
_CALIBRATION_PAIRS = 4096


@dataclass(frozen=True)
class ProductQuantiser:
    """Inverted list ``centroids``, ordered by locality, and per-subspace ``codebooks``."""

    centroids: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, subspace_width: int
    ) -> "ProductQuantiser":
        """Fit the quantiser on a randomly ordered sample of vectors with the same dimension."""
        num_subspaces = -(-sample.shape[1] // subspace_width)
        points = _normalise_and_pad(sample, num_subspaces * subspace_width)
        centroids = _order_by_locality(_kmeans(points, lists))
        residuals = points - centroids[_nearest_centroids(points, centroids)]
        subvectors = np.split(residuals, num_subspaces, axis=1)
        return cls(
            centroids,
            np.array([_kmeans(subvector, _CODEBOOK_SIZE) for subvector in subvectors]),
        )

    def points(self, vectors: np.ndarray) -> np.ndarray:
        """L2-normalise vectors, then pad or truncate them to the index dimension.

        Neither padding nor truncation increases pairwise distances.
        """
        return _normalise_and_pad(vectors, self.centroids.shape[1])

    def nearest_lists(self, points: np.ndarray, num_probes: int) -> np.ndarray:
        """Return each point's ``num_probes`` nearest lists, starting with its assigned list."""
        return np.argsort(
            _partial_squared_distances(points, self.centroids), axis=1, kind="stable"
        )[:, :num_probes]

    def encode(
        self, points: np.ndarray, list_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's PQ code and L2 reconstruction error."""
        subvectors = self._subspaces(points - self.centroids[list_ids])
        codes = np.array(list(map(_nearest_centroids, subvectors, self.codebooks)))
        decoded = np.take_along_axis(self.codebooks, codes[:, :, None], axis=1)
        return codes.T.astype(np.uint8), np.sqrt(
            np.square(subvectors - decoded).sum(axis=(0, 2))
        )

    def squared_distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute squared distances from a list's codes to unquantised queries by table lookup."""
        residuals = queries - self.centroids[list_id]
        distances = np.tile(np.square(residuals).sum(axis=1), (len(codes), 1))
        for subvector, codebook, subspace_codes in zip(
            self._subspaces(residuals), self.codebooks, codes.T
        ):
            lookup_table = (
                np.square(codebook).sum(axis=1, keepdims=True)
                - 2 * codebook @ subvector.T
            )
            distances += lookup_table.take(subspace_codes, axis=0)
        return distances

    def sufficient_probes(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> int:
        """Estimate the probes needed to reach ``recall`` on pairs with similarity exactly ``cosine``.

        Closer pairs have higher recall. Synthetic neighbours are generated by rotating sampled
        vectors along directions in which the sample itself varies.
        """
        rng = np.random.default_rng(0)
        indices = rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
        queries, tails, heads = self.points(sample)[indices]
        tangents = heads - tails + 1e-3 * rng.standard_normal(queries.shape)
        tangents -= queries * (tangents * queries).sum(axis=1, keepdims=True)
        neighbours = cosine * queries + np.sqrt(1 - cosine**2) * self.points(tangents)
        query_dists, neighbour_dists = (
            _partial_squared_distances(side.astype(np.float32), self.centroids)
            for side in (queries, neighbours)
        )
        min_ranks = np.minimum(
            _rank_of(query_dists, neighbour_dists.argmin(axis=1)),
            _rank_of(neighbour_dists, query_dists.argmin(axis=1)),
        )
        return 1 + int(np.quantile(min_ranks, recall, method="higher"))

    def _subspaces(self, residuals: np.ndarray) -> np.ndarray:
        return residuals.reshape(len(residuals), len(self.codebooks), -1).swapaxes(0, 1)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two to keep its squares in range."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _normalise_and_pad(vectors: np.ndarray, width: int) -> np.ndarray:
    vectors = rescale_vectors(vectors)
    normalised = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))[:, :width]
    return np.pad(
        normalised.astype(np.float32), ((0, 0), (0, width - normalised.shape[1]))
    )


def _partial_squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared distances to ``centres``, omitting each point's own squared norm."""
    return points @ (-2 * centres.T) + np.square(centres).sum(axis=1)


def _nearest_centroids(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    blocks = np.array_split(points, 1 + len(points) * len(centres) // 2**18)
    return np.concatenate(
        [_partial_squared_distances(block, centres).argmin(axis=1) for block in blocks]
    )


def _rank_of(distances: np.ndarray, lists: np.ndarray) -> np.ndarray:
    return (distances < np.take_along_axis(distances, lists[:, None], axis=1)).sum(
        axis=1
    )


def _order_by_locality(centres: np.ndarray) -> np.ndarray:
    """Order ``centres`` by recursively bisecting them along their principal axis."""
    if len(centres) < 3:
        return centres
    deviations = centres - centres.mean(axis=0)
    principal_axis = np.linalg.svd(deviations, full_matrices=False).Vh[0]
    halves = np.array_split(
        centres[np.argsort(deviations @ principal_axis, kind="stable")], 2
    )
    return np.concatenate([_order_by_locality(half) for half in halves])


def _kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    points = points[: num_clusters * _POINTS_PER_CENTROID]
    centres = points[:num_clusters].copy()
    for _ in range(_KMEANS_ITERATIONS):
        labels = _nearest_centroids(points, centres)
        sums = np.zeros_like(centres)
        sizes = np.bincount(labels, minlength=len(centres))
        np.add.at(sums, labels, points)
        centres[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centres
