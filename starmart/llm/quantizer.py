"""Inverted file index with product-quantized residuals (IVF-PQ), based on Jégou, Douze and Schmid (2011)."""

from typing import NamedTuple

import numpy as np

_CODEWORDS = 256
_ITERATIONS = 8
_CHUNK_ROWS = 2048
# Tolerance for floating-point error in the distance bounds.
TOLERANCE = 1e-6


class Quantizer(NamedTuple):
    """IVF-PQ model: ``centres`` holds one centroid per inverted list, ``codebooks`` one codebook per subspace."""

    centres: np.ndarray
    codebooks: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, lists: int, subspaces: int, radius: float
    ) -> "Quantizer":
        """Train on a sample, dropping centroids within ``radius`` of another since every search would probe both."""
        sample = resize_vectors(sample, -(-sample.shape[1] // subspaces) * subspaces)
        centroids = _k_means(sample, lists)
        centroids = centroids[
            ~np.triu(_squared_distances(centroids, centroids) < radius**2, 1).any(
                axis=0
            )
        ]
        residuals = sample - centroids[_nearest(sample, centroids)]
        return cls(
            centroids,
            np.stack(
                [_k_means(part, _CODEWORDS) for part in np.hsplit(residuals, subspaces)]
            ),
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each vector's list id, PQ code (one byte per subspace) and reconstruction error."""
        lists = _nearest(resize_vectors(vectors, self.centres.shape[1]), self.centres)
        codes, squared_error = [], 0
        for part, codebook in zip(
            self._residual_parts(vectors, lists), self.codebooks, strict=True
        ):
            codes.append(_nearest(part, codebook))
            squared_error += np.square(part - codebook[codes[-1]]).sum(axis=1)
        return lists, np.column_stack(codes).astype(np.uint8), np.sqrt(squared_error)

    def probes(
        self, vectors: np.ndarray, lists: np.ndarray, radius: float
    ) -> np.ndarray:
        """Return a mask of the inverted lists to probe for each vector.

        A list is probed if its boundary with the vector's own list is within half the radius. This is sufficient:
        if two vectors within the radius lie on opposite sides of a boundary, one of them must be that close to it.
        """
        distances = _squared_distances(
            resize_vectors(vectors, self.centres.shape[1]), self.centres
        )
        centroid_dists = np.sqrt(_squared_distances(self.centres[lists], self.centres))
        return (
            distances - np.take_along_axis(distances, lists[:, None], axis=1)
            <= radius * centroid_dists + TOLERANCE
        )

    def distances(
        self, queries: np.ndarray, list_id: int, codes: np.ndarray
    ) -> np.ndarray:
        """Compute asymmetric distances from exact queries to one list's codes, with one table lookup per subspace."""
        squared = np.zeros((len(codes), len(queries)))
        parts = self._residual_parts(queries, list_id)
        for part, codebook, code in zip(parts, self.codebooks, codes.T, strict=True):
            unique_codes, index = np.unique(code, return_inverse=True)
            squared += _squared_distances(codebook[unique_codes], part)[index]
        return np.sqrt(squared.T)

    def _residual_parts(
        self, vectors: np.ndarray, lists: np.ndarray | int
    ) -> list[np.ndarray]:
        return np.hsplit(
            resize_vectors(vectors, self.centres.shape[1]) - self.centres[lists],
            len(self.codebooks),
        )


def resize_vectors(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Truncate or zero-pad vectors. Neither increases distances, so lower bounds also hold for the originals."""
    return (
        vectors[:, :dim]
        if vectors.shape[1] >= dim
        else np.pad(vectors, ((0, 0), (0, dim - vectors.shape[1])))
    )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.maximum(
        np.square(left).sum(axis=1)[:, None]
        + np.square(right).sum(axis=1)
        - 2 * left @ right.T,
        0,
    )


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    half_squared_norms = np.square(centroids).sum(axis=1) / 2
    chunks = np.split(points, range(_CHUNK_ROWS, len(points), _CHUNK_ROWS))
    return np.concatenate(
        [(chunk @ centroids.T - half_squared_norms).argmax(axis=1) for chunk in chunks]
    )


def _k_means(points: np.ndarray, n_clusters: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized with the first ``n_clusters`` points.

    The points are assumed to be in random order. An empty cluster keeps its previous centroid.
    """
    centroids = points[:n_clusters].copy()
    for _ in range(_ITERATIONS):
        labels = _nearest(points, centroids)
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.column_stack(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        )
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids
