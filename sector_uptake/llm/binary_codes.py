"""One-bit quantization of randomly rotated vectors (RaBitQ: Gao and Long, SIGMOD 2024) and IVF cell assignment."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

_PRODUCTS_PER_BATCH = 1 << 22
# Inner products of unit vectors quantized to this step are exact in double precision, regardless of summation order.
_QUANTIZATION_STEP = 2.0**-24
# Cells only guide the search, so k-means stops once an iteration improves mean cosine similarity by less than this.
_CONVERGENCE_TOLERANCE = 2e-3


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows and return them as float32."""
    scaled = rescale_rows(vectors)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale rows by powers of two to avoid overflow or underflow when squaring. Cosine similarities are unchanged."""
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


@dataclass(frozen=True)
class RandomRotation:
    """A random rotation into a multiple of 64 dimensions, used to quantize vectors to their sign bits."""

    matrix: np.ndarray

    @classmethod
    def random(cls, width: int, seed: int, min_bits: int = 64) -> RandomRotation:
        bits = 64 * math.ceil(max(width, min_bits) / 64)
        basis, _ = np.linalg.qr(
            np.random.default_rng(seed).standard_normal((bits, width))
        )
        return cls(basis.T.astype(np.float32))

    @property
    def bits(self) -> int:
        return self.matrix.shape[1]

    def rotate(self, unit_vectors: np.ndarray) -> np.ndarray:
        return unit_vectors @ self.matrix

    def encode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return codes packed into 64-bit words and correction factors (the cosine between each vector and its code)."""
        rotated = self.rotate(unit_vectors)
        return np.packbits(rotated > 0, axis=1).view(np.int64), np.abs(rotated).sum(
            axis=1
        ) / math.sqrt(self.bits)

    def estimates(
        self, codes: np.ndarray, factors: np.ndarray, rotated: np.ndarray
    ) -> np.ndarray:
        """Return unbiased cosine similarity estimates between each encoded vector and each ``rotated`` unit vector."""
        signs = np.unpackbits(codes.view(np.uint8), axis=1).astype(np.float32) * 2 - 1
        return signs / (factors[:, None] * math.sqrt(self.bits)) @ rotated.T

    def margins(
        self, factors: np.ndarray, min_cosine: float, deviations: float
    ) -> np.ndarray:
        """Return a confidence bound on the underestimation error for pairs with similarity of at least ``min_cosine``.

        The error is the product of the code's component orthogonal to its vector, the corresponding component of the
        other vector, and the cosine between two random directions.
        """
        error_scale = (
            np.sqrt(np.maximum(1 - factors**2, 0))
            / factors
            * math.sqrt(1 - min_cosine**2)
        )
        return error_scale * deviations / math.sqrt(self.bits - 1) + 1e-5


def fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit centroids with spherical k-means, initialized from the first rows of a shuffled sample of unit vectors."""
    centroids = sample[:num_cells].copy()
    mean_cosine = -1.0
    while True:
        assignments = nearest_cells(sample, centroids, 1)[:, 0]
        prev_mean_cosine = mean_cosine
        mean_cosine = float(
            np.einsum("ij,ij->i", sample, centroids[assignments]).mean()
        )
        if mean_cosine - prev_mean_cosine < _CONVERGENCE_TOLERANCE:
            return centroids
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, sample)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_rows(sums[is_nonzero])


def nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Return the ``k`` nearest cells for each vector, with the nearest one first."""
    batch_size = max(1, _PRODUCTS_PER_BATCH // len(centroids))
    nearest = [
        np.argpartition(
            -(unit_vectors[start : start + batch_size] @ centroids.T),
            [0, k - 1],
            axis=1,
        )[:, :k].astype(np.int32)
        for start in range(0, len(unit_vectors), batch_size)
    ]
    return np.concatenate(nearest)


def cell_probe_mask(
    unit_vectors: np.ndarray,
    assigned_centroids: np.ndarray,
    centroids: np.ndarray,
    min_cosine: float,
) -> np.ndarray:
    """Return a boolean mask of the cells each vector should probe. ``assigned_centroids`` has one row per vector.

    For any two vectors with similarity of at least ``min_cosine``, one always probes the other's cell. If x is assigned
    to centroid a and y to b, the margins x.(a - b) and y.(b - a) sum to at most |x - y| |a - b|, so one of them is at
    most half of that. The result for a vector and a cell is independent of the rest of the batch.
    """
    unit_vectors, assigned_centroids, centroids = (
        np.rint(rows.astype(np.float64) / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        for rows in (unit_vectors, assigned_centroids, centroids)
    )
    tolerance = 16 * _QUANTIZATION_STEP * math.sqrt(unit_vectors.shape[1])
    margins = (
        np.einsum("ij,ij->i", unit_vectors, assigned_centroids)[:, None]
        - unit_vectors @ centroids.T
    )
    centroid_distances = np.sqrt(
        np.maximum(2 - 2 * (assigned_centroids @ centroids.T), 0) + tolerance
    )
    return margins <= centroid_distances * math.sqrt((1 - min_cosine) / 2) + tolerance
