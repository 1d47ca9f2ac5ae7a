"""Binary codes for vectors by iterative quantisation (Gong and Lazebnik, 2011).

Each code is split into disjoint keys, one per table of a multi-index. Two codes whose Hamming
distance is less than the number of tables must share a key, and most more distant pairs still do.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 20
_MAX_COMPONENTS = 128
_MAX_TABLES = 256

# Fixed-point scale for vector components, and the number of vectors projected per batch.
_GRID_SCALE = 1 << 20
_PROJECTION_BATCH_ROWS = 512

# Hamming radius margin, in standard deviations above the mean distance of pairs at the threshold.
_RADIUS_STDDEVS = 6


@dataclass(frozen=True)
class Quantiser:
    """Binary quantiser with one column of ``planes`` per bit.

    Codes whose Hamming distance exceeds ``radius`` are not compared.
    """

    centre: np.ndarray
    planes: np.ndarray
    tables: int
    radius: float

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's key in each hash table.

        Projections are sums of integers, which doubles add exactly in any order. A vector lying on
        a hyperplane therefore gets the same bit in every batch and on every machine.
        """
        centred = np.rint(
            (l2_normalise(resize_vectors(vectors, len(self.centre))) - self.centre)
            * _GRID_SCALE
        )
        planes = np.rint(self.planes * _GRID_SCALE)
        key_bits = self.planes.shape[1] // self.tables
        weights = 1 << np.arange(key_bits, dtype=np.uint32)
        keys = np.empty((len(vectors), self.tables), np.uint32)
        for start in range(0, len(vectors), _PROJECTION_BATCH_ROWS):
            rows = slice(start, start + _PROJECTION_BATCH_ROWS)
            bits = centred[rows] @ planes > 0
            keys[rows] = bits.reshape(len(bits), self.tables, key_bits) @ weights
        return keys


def fit_quantiser(
    sample: np.ndarray, threshold: float, recall: float, key_bits: int
) -> Quantiser:
    """Learn enough rotations to reach the target ``recall`` for pairs at the similarity threshold.

    Recall is measured by pairing each sample vector with a synthetic neighbour exactly at the
    threshold. If no allowed number of tables reaches the target, the key width is reduced from
    ``key_bits`` until one does.
    """
    rng = np.random.default_rng(0)
    sample = l2_normalise(sample)
    centre = sample.mean(axis=0)
    centred = sample - centre
    neighbours = _generate_synthetic_neighbours(sample, threshold, rng) - centre
    _, components = np.linalg.eigh(centred.T @ centred)
    components = components[:, -_MAX_COMPONENTS:]
    planes = np.zeros((len(centre), 0))
    bit_diffs = np.zeros((len(sample), 0), bool)
    for key_width in range(key_bits, 0, -1):
        has_collision = np.zeros(len(sample), bool)
        for num_tables in range(1, _MAX_TABLES + 1):
            num_bits = num_tables * key_width
            while planes.shape[1] < num_bits:
                new_planes = components @ learn_rotation(centred @ components, rng)
                planes = np.hstack([planes, new_planes])
                bit_diffs = np.hstack(
                    [
                        bit_diffs,
                        (centred @ new_planes > 0) != (neighbours @ new_planes > 0),
                    ]
                )
            has_collision |= ~bit_diffs[:, num_bits - key_width : num_bits].any(axis=1)
            if (
                min(
                    has_collision.mean(),
                    _estimate_random_plane_recall(threshold, key_width, num_tables),
                )
                >= recall
            ):
                return Quantiser(
                    centre,
                    planes[:, :num_bits],
                    num_tables,
                    _estimate_hamming_radius(bit_diffs[:, :num_bits]),
                )
    # Zero-bit keys put all vectors in one bucket, which guarantees full recall.
    return Quantiser(centre, planes[:, :0], 1, 0)


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation by alternating binary code assignment and orthogonal Procrustes updates."""
    rotation, _ = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2))
    points = points.astype(np.float32)
    rotation = rotation.astype(np.float32)
    for _ in range(_ITERATIONS):
        u, _, vt = np.linalg.svd(points.T @ np.sign(points @ rotation))
        rotation = u @ vt
    return rotation


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def resize_vectors(vectors: np.ndarray, dimensions: int) -> np.ndarray:
    return np.pad(
        vectors[:, :dimensions], ((0, 0), (0, max(dimensions - vectors.shape[1], 0)))
    )


def _generate_synthetic_neighbours(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Rotate each vector towards another sample vector to mimic how real neighbours differ."""
    directions = (
        rng.permutation(sample) - sample + 1e-3 * rng.standard_normal(sample.shape)
    )
    directions -= sample * (directions * sample).sum(axis=1, keepdims=True)
    return cosine * sample + np.sqrt(1 - cosine**2) * l2_normalise(directions)


def _estimate_random_plane_recall(
    cosine: float, key_width: int, num_tables: int
) -> float:
    """Estimate recall for random hyperplanes. Learned ones overfit, especially on small samples."""
    return 1 - (1 - (1 - np.arccos(cosine) / np.pi) ** key_width) ** num_tables


def _estimate_hamming_radius(bit_diffs: np.ndarray) -> float:
    distances = bit_diffs.sum(axis=1)
    return max(
        distances.mean() + _RADIUS_STDDEVS * distances.std(), bit_diffs.shape[1] / 3
    )
