"""Binary vector codes from iterative quantization (Gong and Lazebnik, 2011), split for multi-index hashing."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_BITS_PER_ROTATION = 64
_ROTATION_ITERATIONS = 25
_SIGNATURE_BITS = 96
_CALIBRATION_PAIRS = 5_000
# The substring width targets about this many vectors per bucket, clamped to these bounds.
_VECTORS_PER_BUCKET = 64
_LEAST_WIDTH = 8
_MOST_WIDTH = 24
_LEAST_TABLES, _MOST_TABLES = 8, 128


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize non-zero rows, rescaling them first to avoid overflow and underflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    """Zero-pad shorter vectors and sum longer ones block-wise, approximately preserving angles."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dimensions)))
    return padded.reshape(len(vectors), -1, dimensions).sum(axis=1)


def learn_rotation(projected: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn the ITQ rotation for centered points by alternating sign quantization and orthogonal Procrustes."""
    rotation = np.linalg.qr(rng.normal(size=(projected.shape[1],) * 2))[0]
    for _ in range(_ROTATION_ITERATIONS):
        u, _, vt = np.linalg.svd(
            projected.T @ np.where(projected @ rotation > 0, 1.0, -1.0)
        )
        rotation = u @ vt
    return rotation


def _generate_neighbours(
    points: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Perturb each point to the given cosine similarity: about half towards another point, the rest randomly."""
    directions = 1e-3 * rng.normal(size=points.shape) + rng.permutation(
        points
    ) * rng.integers(2, size=(len(points), 1))
    directions -= points * (directions * points).sum(axis=1, keepdims=True)
    directions /= np.linalg.norm(directions, axis=1, keepdims=True).clip(1e-300)
    return cosine * points + math.sqrt(1 - cosine**2) * directions


@dataclass(frozen=True)
class BinaryCodes:
    """Binary encoder that produces one ``width``-bit substring per hash table.

    ``recall`` is the fraction of calibration pairs, generated at the similarity threshold, that shared
    a substring. The Hamming distance between signatures was below ``radius`` for every calibration pair.
    """

    centre: np.ndarray
    planes: np.ndarray
    n_tables: int
    width: int
    radius: int = 0
    recall: float = 0.0

    @property
    def signature_tables(self) -> int:
        """Number of leading substrings that form the signature used for Hamming distances."""
        return min(self.n_tables, math.ceil(_SIGNATURE_BITS / max(self.width, 1)))

    def encode(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Encode each unit vector as a row of substrings, one per hash table."""
        bits = (
            resize_vectors(unit_vectors, len(self.centre)) - self.centre
        ) @ self.planes[:, : self.n_tables * self.width] > 0
        return (
            bits.reshape(len(unit_vectors), self.n_tables, self.width)
            @ (1 << np.arange(self.width))
        ).astype(np.int32)


def fit_codes(
    sample: np.ndarray,
    threshold: float,
    n_vectors: int,
    target_recall: float,
    seed: int = 0,
) -> BinaryCodes:
    """Fit binary codes on a sample of unit vectors, sized for searching up to ``n_vectors`` at a time.

    Multiple randomly initialized rotations provide enough bits for all tables. Centering can widen the angles
    between neighbours, so the substring width is reduced until the calibration pairs reach ``target_recall``.
    """
    rng = np.random.default_rng(seed)
    centroid = sample.mean(axis=0)
    max_width = int(
        np.clip(math.log2(n_vectors / _VECTORS_PER_BUCKET), _LEAST_WIDTH, _MOST_WIDTH)
    )
    collision_prob = min((1 - math.acos(threshold) / math.pi) ** max_width, 0.9)
    n_tables = int(
        np.clip(
            math.ceil(math.log((1 - target_recall) / 4) / math.log1p(-collision_prob)),
            _LEAST_TABLES,
            _MOST_TABLES,
        )
    )
    centered = sample - centroid
    pca_axes = np.linalg.eigh(centered.T @ centered)[1][:, -_BITS_PER_ROTATION:]
    n_rotations = math.ceil(n_tables * max_width / pca_axes.shape[1])
    planes = np.hstack(
        [
            pca_axes @ learn_rotation(centered @ pca_axes, rng)
            for _ in range(n_rotations)
        ]
    )
    # The learned hyperplanes avoid the training sample, so perturb the calibration points to avoid bias.
    points = _generate_neighbours(
        sample[rng.integers(len(sample), size=_CALIBRATION_PAIRS)], threshold, rng
    )
    neighbours = _generate_neighbours(points, threshold, rng)
    for width in range(max_width, -1, -1):
        codes = BinaryCodes(centroid, planes, n_tables, width)
        diff_bits = codes.encode(points) ^ codes.encode(neighbours)
        if (
            measured_recall := float((diff_bits == 0).any(axis=1).mean())
        ) >= target_recall:
            break
    hamming_distances = np.bitwise_count(diff_bits[:, : codes.signature_tables]).sum(
        axis=1
    )
    return replace(
        codes, radius=int(hamming_distances.max()) + 1, recall=measured_recall
    )
